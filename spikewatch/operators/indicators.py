"""The five per-asset indicators, computed without a hot task for a busy coin.

Definitions (``t`` = ``ingested_at`` in whole epoch seconds, rounded down):

* ``vol_spike_ratio``: ``total_volume / mean(total_volume over [t - 30 d, t])``
  of the same coin, both ends and same-second rows included, NULL volumes left
  out; NULL unless the volume is known and the mean is positive.
* ``price_velocity``: percent change per minute against the previous row of
  the coin, however old; NULL for a first row, a non-positive previous price,
  or zero elapsed whole seconds.
* ``rsi_14``: ``100 - 100 / (1 + G / L)`` with ``G``, ``L`` the plain means of
  gains and losses over the row and up to 13 rows before it; 100 when ``L = 0``.
  Never NULL.
* ``macro_delta_rate``: ``fed_funds_rate`` minus the coin's latest non-NULL rate
  at ``t'`` in ``[t - 7 d, t - 1]`` (latest ``ingested_at`` among equal ``t'``).
* ``mcap_dominance_pct``: ``market_cap`` as a percent of the batch total, the
  batch being all rows sharing the full ``ingested_at`` value.

A row may stand for several equal ones in a row (its ``weight``).  Snapshots
that are repeated once for each candle of their day are thus computed once,
with the results that the repeated rows would have.

How it scales.  A window over a coin's whole history would put the busiest
coins, a large share of all rows, in one task each.  Rows are dealt by coin
and slice of time instead.  A slice is a day, for busier coins an hour or a
minute, so that it stays small however many rows a coin has.  What a slice
needs from earlier ones comes from a table with a row for each coin and slice:

* 30-day mean: every volume is added when it is seen and taken off when it has
  left the frame, so the mean follows from running sums: within the slice, and
  over the slices before it.  Volumes are summed as decimals, which leaves
  nothing behind when a volume is taken off and doesn't depend on the order.
* Previous row and relative strength: the last 14 rows of earlier slices.
* Rate: the latest rate of earlier slices.

Rows are ordered within a coin by ``order`` (``ingested_at`` at full precision,
then any tie-break such as ``open_time`` with NULLs first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.stamps import SECONDS_PER_DAY

RATIO_WINDOW_SECONDS = 30 * SECONDS_PER_DAY
RATE_WINDOW_SECONDS = 7 * SECONDS_PER_DAY
RSI_ROWS = 14

#: What a row's indicators without a rate can reach back to: whole days of its
#: volume frame (and one more, as it starts within a day), and earlier instants.
REACH_DAYS = RATIO_WINDOW_SECONDS // SECONDS_PER_DAY + 1
REACH_ROWS = RSI_ROWS

KEY = "coin_id"

#: Lengths of a slice in seconds; each divides the one before it.
SLICE_LENGTHS = (SECONDS_PER_DAY, 3600, 60)
#: Rows of a slice, if a coin's rows are spread evenly over its busiest day.
SLICE_ROWS = 500_000

#: Volumes are summed as a whole part and a fraction.  Sums have ten digits more.
#: A volume beyond these digits is summed as a double and counted.
WHOLE, FRACTION = "decimal(28,0)", "decimal(28,28)"
SUMS = ("_whole", "_fraction", "_huge", "_n_huge", "_n")


def volume_parts(volume: Column, weight: Column | None = None) -> dict[str, Column]:
    """The columns ``SUMS`` of a row; their sums give a mean by :func:`mean_volume`."""
    whole = volume.try_cast(WHOLE)
    huge = volume.isNotNull() & whole.isNull()
    times = F.lit(1) if weight is None else weight
    exact = times.cast("decimal(5,0)")
    return {
        "_whole": F.coalesce(whole, F.lit(0).cast(WHOLE)) * exact,
        "_fraction": F.coalesce((volume - whole.cast("double")).try_cast(FRACTION), F.lit(0).cast(FRACTION)) * exact,
        "_huge": F.when(huge, volume * times).otherwise(0.0),
        "_n_huge": F.when(huge, times).otherwise(0).cast("long"),
        "_n": F.when(volume.isNotNull(), times).otherwise(0).cast("long"),
    }


def mean_volume(total: dict[str, Column]) -> Column:
    """The mean of the volumes whose parts add up to ``total``; NULL for none."""
    huge = F.when(total["_n_huge"] > 0, total["_huge"]).otherwise(0.0)
    return F.try_divide(total["_whole"].cast("double") + total["_fraction"].cast("double") + huge, total["_n"])


def spike_ratio(volume: Column, mean: Column) -> Column:
    return F.when(volume.isNotNull() & (mean > 0), volume / mean)


def add_indicators(
    df: DataFrame,
    order: Sequence[Column] = (),
    *,
    weight: str | None = None,
    slice_seconds: int | None = None,
    ratio_window: int = RATIO_WINDOW_SECONDS,
    rate_window: int = RATE_WINDOW_SECONDS,
    rate_col: str | None = "fed_funds_rate",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Append the five indicator columns to ``df``, keeping every row.

    ``df`` needs ``coin_id``, ``ingested_at`` (timestamp), ``current_price``,
    ``total_volume`` and ``market_cap`` (and ``rate_col`` unless it is None, in
    which case ``macro_delta_rate`` is NULL).  ``order`` lists tie-break columns
    after ``ingested_at``; rows must be unique per coin in that order.
    ``weight`` names a column that says how many equal rows each row stands
    for; the indicators are those of the first of them.  ``slice_seconds``
    fixes the slice of every coin, by default found from its busiest day.
    ``keep`` lists further columns to return: ``recent``, the 14 rows before
    each for :func:`relative_strength`, and ``frame`` plus a name of ``SUMS``,
    what the volumes of the 30 days add up to for :func:`mean_volume`.
    """
    # Shares first: the coin steps add up to 14 earlier rows to each row, which needn't be dealt by batch then.
    with_shares = add_mcap_dominance(df, weight)
    return _coin_indicators(with_shares, list(order), weight, slice_seconds, ratio_window, rate_window, rate_col).select(
        *df.columns,
        "vol_spike_ratio",
        "price_velocity",
        "rsi_14",
        "macro_delta_rate",
        "mcap_dominance_pct",
        *keep,
    )


def add_mcap_dominance(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Share of the batch's total market cap, in percent (batch = same ``ingested_at``).

    A batch is one ingest run of about one page of coins, so this partitioning
    is fine-grained and has no hot key.
    """
    cap = F.col("market_cap")
    total = F.sum(cap if weight is None else cap * F.col(weight)).over(Window.partitionBy("ingested_at"))
    return df.withColumn("mcap_dominance_pct", F.when(cap.isNotNull() & (total > 0), cap / total * 100.0))


def relative_strength(recent: Column, price: Column, repeats: Column | int = 0) -> Column:
    """The RSI of a row with ``price`` after the ``recent`` rows.

    ``repeats`` is how many equal rows come between the row's own price change
    and the row itself.  A change counts while it is fewer than 14 rows old.
    """
    age = F.lit(repeats) if isinstance(repeats, int) else repeats
    none = F.struct(price.alias("later"), age.cast("long").alias("age"), F.lit(0.0).alias("gain"), F.lit(0.0).alias("loss"))

    def older(total: Column, row: Column) -> Column:
        change = F.when(total["age"] < RSI_ROWS, total["later"] - row["price"]).otherwise(0.0)
        return F.struct(
            row["price"].alias("later"),
            (total["age"] + row["weight"]).alias("age"),
            (total["gain"] + F.greatest(change, F.lit(0.0))).alias("gain"),
            (total["loss"] + F.greatest(-change, F.lit(0.0))).alias("loss"),
        )

    def strength(total: Column) -> Column:
        return F.when(total["loss"] == 0, 100.0).otherwise(100.0 - 100.0 / (1.0 + total["gain"] / total["loss"]))

    return F.aggregate(F.reverse(recent), none, older, strength)


def repeated_strengths(recent: Column, price: Column, weight: Column) -> Column:
    """The RSI of the 2nd to 14th of ``weight`` equal rows; from the 15th on it is 100, as no change is young enough."""

    def count(total: Column, row: Column) -> Column:
        young = (total["age"] < RSI_ROWS).cast("int")
        return F.struct((total["age"] + row["weight"]).alias("age"), (total["rows"] + young).alias("rows"))

    # The rows whose change still counts for the 2nd: one or two, if they were repeated as well.
    start = F.struct(F.lit(1).cast("long").alias("age"), F.lit(0).alias("rows"))
    reached = F.aggregate(F.reverse(recent), start, count, lambda total: total["rows"])
    near = F.slice(recent, F.greatest(F.size(recent) - reached + 1, F.lit(1)), reached)
    repeats = F.sequence(F.lit(1), F.least(weight.cast("int"), F.lit(RSI_ROWS)) - 1)
    with_near = F.transform(F.array(near), lambda rows: F.transform(repeats, lambda k: relative_strength(rows, price, k)))
    return F.when(weight > 1, F.get(with_near, F.lit(0)))


def _with_slices(df: DataFrame, seconds: int | None) -> DataFrame:
    """Add ``_t``, whole epoch seconds, and ``_slice``, the second at which the row's slice starts."""
    t = F.unix_seconds("ingested_at")
    if seconds is None:
        a_day = df.groupBy(KEY, F.floor(t / SECONDS_PER_DAY)).count().groupBy(KEY).agg(F.max("count").alias("_busiest"))
        # Fewer coins than rows of the table / SLICE_ROWS.
        busy = a_day.where(F.col("_busiest") > SLICE_ROWS)
        length = F.lit(SLICE_LENGTHS[0])
        for longer, shorter in zip(SLICE_LENGTHS, SLICE_LENGTHS[1:]):
            length = F.when(F.col("_busiest") * longer > SLICE_ROWS * SECONDS_PER_DAY, shorter).otherwise(length)
        df = df.join(F.broadcast(busy), KEY, "left").withColumn("_length", length).drop("_busiest")
    else:
        df = df.withColumn("_length", F.lit(seconds))
    return df.withColumns({"_t": t, "_slice": t - F.pmod(t, F.col("_length"))}).drop("_length")


def _slice_context(base: DataFrame, row_order: list[str], ratio_window: int) -> DataFrame:
    """One row per coin and slice with all that the slice needs from earlier ones."""
    by_slice = Window.partitionBy(KEY, "_slice")
    tails = (
        base.select(KEY, "_slice", *row_order, "_row")
        .withColumn("_rank", F.row_number().over(by_slice.orderBy(*[F.col(c).desc() for c in row_order])))
        .where(F.col("_rank") <= RSI_ROWS)
        .groupBy(KEY, "_slice")
        .agg(F.sort_array(F.collect_list(F.struct("_rank", "_row")), asc=False)["_row"].alias("_tail"))
    )
    totals = base.groupBy(KEY, "_slice").agg(*[F.sum(c).alias(c) for c in SUMS], F.max("_rated").alias("_rated"))
    # Volumes leave the frame together one frame later, where the coin may have no row.
    leaving = totals.select(KEY, (F.col("_slice") + ratio_window).alias("_slice"), *[(-F.col(c)).alias(c) for c in SUMS])
    in_turn = Window.partitionBy(KEY).orderBy("_slice")
    earlier = in_turn.rangeBetween(Window.unboundedPreceding, -1)
    every = totals.join(tails, [KEY, "_slice"]).unionByName(leaving, allowMissingColumns=True)
    every = every.withColumns({f"{c}_before": F.sum(c).over(earlier) for c in SUMS} | {"_rated_before": F.max("_rated").over(earlier)})
    before = F.flatten(F.collect_list("_tail").over(in_turn.rowsBetween(-RSI_ROWS, -1)))
    return every.where(F.col("_tail").isNotNull()).select(KEY, "_slice", *[f"{c}_before" for c in SUMS], "_rated_before", _newest(before).alias("_tail_before"))


def _newest(rows: Column) -> Column:
    """The last 14 elements of an array."""
    return F.slice(rows, F.greatest(F.size(rows) - (RSI_ROWS - 1), F.lit(1)), RSI_ROWS)


def _coin_indicators(
    df: DataFrame, order: list[Column], weight: str | None, slice_seconds: int | None, ratio_window: int, rate_window: int, rate_col: str | None
) -> DataFrame:
    volume, price = F.col("total_volume"), F.col("current_price")
    rate = F.col(rate_col) if rate_col else F.lit(None).cast("double")
    times = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    base = _with_slices(df, slice_seconds).withColumns(volume_parts(volume, times if weight else None))
    ties = {f"_tie{k}": c for k, c in enumerate(order)}
    base = base.withColumns(
        {
            "_rated": F.when(rate.isNotNull(), F.struct(F.col("_t").alias("t"), F.col("ingested_at").alias("at"), rate.alias("rate"))),
            "_row": F.struct(price.alias("price"), F.col("_t").alias("t"), times.alias("weight")),
            **ties,
        }
    )
    row_order = ["ingested_at", *ties]
    context = _slice_context(base, row_order, ratio_window)

    # Every volume comes once more, one frame later, to be taken off.  Doubled
    # seconds leave room to do so right after the last second of the frame.
    leaving = base.where(volume.isNotNull()).select(
        KEY, (F.col("_slice") + ratio_window).alias("_slice"), (2 * (F.col("_t") + ratio_window) + 1).alias("_key"), *[(-F.col(c)).alias(c) for c in SUMS]
    )
    events = base.withColumns({"_key": 2 * F.col("_t"), "_seen": F.lit(True)}).unionByName(leaving, allowMissingColumns=True)
    by_key = Window.partitionBy(KEY, "_slice").orderBy("_key")
    sums = {c: F.sum(c).over(by_key.rangeBetween(Window.unboundedPreceding, 0)) for c in SUMS}
    sums["_rated"] = F.max("_rated").over(by_key.rangeBetween(Window.unboundedPreceding, -2))
    rows = events.withColumns(sums).where("_seen")
    in_slice = Window.partitionBy(KEY, "_slice").orderBy(*row_order)
    rows = rows.withColumn("_recent", F.collect_list("_row").over(in_slice.rowsBetween(-RSI_ROWS, -1)))

    rows = rows.join(context, [KEY, "_slice"])
    total = {c: F.col(c) + F.coalesce(F.col(f"{c}_before"), F.lit(0)) for c in SUMS}
    rows = rows.withColumn("recent", _newest(F.concat("_tail_before", "_recent")))
    last = F.get("recent", F.size("recent") - 1)
    # Percent per minute; a first row or one of the same second has no speed.
    elapsed = F.col("_t") - last["t"]
    velocity = F.when((last["price"] > 0) & (elapsed > 0), (price / last["price"] - 1) * (100 * 60) / elapsed)
    rated = F.greatest("_rated", "_rated_before")
    return rows.withColumns(
        {
            **{f"frame{c}": total[c] for c in SUMS},
            "vol_spike_ratio": spike_ratio(volume, mean_volume(total)),
            "price_velocity": velocity,
            "rsi_14": relative_strength(F.col("recent"), price),
            "macro_delta_rate": F.when(rate.isNotNull() & (rated["t"] >= F.col("_t") - rate_window), rate - rated["rate"]),
        }
    )
