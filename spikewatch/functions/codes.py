"""Fixed code maps of the feeds and the dashboard thresholds."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange pair -> coin id.  Only these two pairs are priced by candles;
# any other text, including lower-case or padded pairs, is outside the map.
PAIR_TO_COIN = {"BTCUSDT": "bitcoin", "ETHUSDT": "ethereum"}

# Macro series id -> indicator label.
SERIES_TO_INDICATOR = {
    "FEDFUNDS": "fed_funds_rate",
    "CPIAUCSL": "cpi",
    "DGS10": "treasury_10y",
}

# Indicators that get a column in the wide macro table, in column order.
MACRO_COLUMNS = ("cpi", "fed_funds_rate", "treasury_10y")

# Dashboard thresholds on the volume spike ratio: above AMBER is amber,
# above RED is red; a ratio equal to a threshold takes the lower grade.
AMBER_RATIO = 2.5
RED_RATIO = 5.0

# Coins shown on the dominance panel.
DOMINANCE_COINS = ("bitcoin", "ethereum")

# Bad-payload reasons, in the order they are tested.
REASONS = ("invalid_json", "unknown_series", "wrong_shape", "bad_element", "bad_number")


def lookup(mapping: dict[str, str], key: Column | str) -> Column:
    """Literal map lookup; a key outside the map gives NULL."""
    k = F.col(key) if isinstance(key, str) else key
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return m[k]


def severity(ratio: Column | str) -> Column:
    """red above RED_RATIO, amber above AMBER_RATIO, otherwise none."""
    r = F.col(ratio) if isinstance(ratio, str) else ratio
    return (
        F.when(r > RED_RATIO, F.lit("red"))
        .when(r > AMBER_RATIO, F.lit("amber"))
        .otherwise(F.lit("none"))
    )
