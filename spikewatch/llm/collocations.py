"""Phrases whose words stand together far more often than chance would have it.

Every place in a text starts a phrase, and sorting those places by the words
that follow brings equal phrases together: the size of a group is the count of
its phrase.  Places are dealt out by their leading words, so each group is
sorted in one task, with a three-way quicksort that goes one word deeper in
the groups that are large enough and leaves the others alone.

Words and phrases are handled as 64-bit hashes, which differ by language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.llm import frames
from spikewatch.llm.textbytes import Words, column_bytes, lower_ascii, mix, slices

MOST_WORDS, LEAST_COUNT, TOP = 5, 100, 2000
NO_LANGUAGE = "und"

#: Bits that tell which word pairs may be frequent.  Pairs that share a bit with a frequent one cost time only.
PAIR_BITS = 1 << 26
_BITS_A_ROW = 1 << 15
#: A word is common if it makes up more than one in so many words, so there are fewer common words than that.
COMMON_SHARE = 1000
#: Words of text for each group of places that is sorted at once.
GROUP_WORDS = 2_000_000

_SPLITS = np.zeros(256, bool)
_SPLITS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


def _placed(rows: pa.RecordBatch) -> tuple[np.ndarray, Words, np.ndarray, np.ndarray]:
    """Lower-cased bytes of the texts, their words, a hash of each, and the number of the piece that each stands in."""
    data, offsets = column_bytes(rows.column("text"))
    data = np.where(_SPLITS[data], np.uint8(10), lower_ascii(data))
    words = Words(data, offsets)
    langs = rows.column("lang").dictionary_encode()
    own = Words(*column_bytes(pa.array([f"lang:{x.encode().hex()}" for x in langs.dictionary.to_pylist()])))
    seeds = own.hashes()[langs.indices.to_numpy()]
    hashes = mix(words.hashes() ^ seeds[words.text]) if len(words) else np.zeros(0, np.uint64)
    piece = np.cumsum(data == 10)[words.starts] + words.text
    return data, words, np.maximum(hashes, np.uint64(1)), piece


def _pairs(hashes: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that are followed by another in their piece, and a hash of each such pair."""
    at = np.flatnonzero(piece[1:] == piece[:-1])
    return at, mix(hashes[at] * np.uint64(3) + hashes[at + 1])


def _count_words(batch: pa.RecordBatch) -> Iterator[dict]:
    for rows in slices(batch):
        data, words, hashes, _ = _placed(rows)
        keys, first, n = np.unique(hashes, return_index=True, return_counts=True)
        raw = data.tobytes()
        text = [raw[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        yield {"lang": rows.column("lang").take(pa.array(words.text[first])), "word": text, "key": keys.view(np.int64), "n": n}


def _dealt(group: np.ndarray, columns: dict[str, np.ndarray]) -> dict:
    """A row for each group, with its values of every column as a list: far fewer rows than values."""
    order = np.argsort(group, kind="stable")
    groups, first = np.unique(group[order], return_index=True)
    ends = pa.array(np.append(first, len(group)).astype(np.int32))
    return {"part": groups} | {name: pa.ListArray.from_arrays(ends, pa.array(values[order])) for name, values in columns.items()}


def _joined(table: pa.Table, name: str) -> np.ndarray:
    """All values of a column of lists."""
    return table.column(name).combine_chunks().flatten().to_numpy()


def _frequent_pairs(texts: DataFrame, groups: int, least: int) -> DataFrame:
    """``key`` of every pair of neighbouring words that occurs ``least`` times."""

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slices(batch):
            _, _, hashes, piece = _placed(rows)
            keys, n = np.unique(_pairs(hashes, piece)[1], return_counts=True)
            yield _dealt((keys % np.uint64(groups)).astype(np.int64), {"key": keys.view(np.int64), "n": n.astype(np.int32)})

    def total(table: pa.Table) -> pa.Table:
        keys, back = np.unique(_joined(table, "key"), return_inverse=True)
        return pa.table({"key": keys[np.bincount(back, _joined(table, "n"), len(keys)) >= least]})

    counted = frames.map_arrow(texts, work, "part bigint, key array<bigint>, n array<int>")
    return counted.groupBy("part").applyInArrow(total, "key bigint")


def _frequent_pair_bits(pairs: DataFrame) -> np.ndarray:
    """``PAIR_BITS`` bits, of which those of the pairs' keys are set; never more, however many pairs there are."""
    place = F.pmod("key", F.lit(PAIR_BITS)) + 1
    rows = pairs.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((PAIR_BITS // _BITS_A_ROW, _BITS_A_ROW // 8), np.uint8)
    for row in rows.collect():
        out[row["row"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _leading(phrases: np.ndarray, common: np.ndarray) -> np.ndarray:
    """How many words decide where a phrase is sorted: those up to the first that isn't common."""
    return np.minimum(np.cumprod(np.isin(phrases, common), axis=1).sum(1) + 1, MOST_WORDS)


def _combined(phrases: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """A hash of the first ``size`` words of each phrase."""
    h = np.zeros(len(phrases), np.uint64)
    for k in range(phrases.shape[1]):
        h = np.where(k < size, mix(h * np.uint64(3) + phrases[:, k]), h)
    return h


def _places(bits: np.ndarray, common: np.ndarray, groups: int):
    """A function from texts to what follows each place, as far as pairs may be frequent, equal ones counted."""

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in slices(batch):
            _, _, hashes, piece = _placed(rows)
            at, pair = _pairs(hashes, piece)
            place = (pair % np.uint64(PAIR_BITS)).astype(np.int64)
            at = at[(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)]
            joined = np.zeros(len(hashes) + MOST_WORDS, bool)
            joined[at] = True
            phrases = np.zeros((len(at), MOST_WORDS), np.uint64)
            phrases[:, 0], on = hashes[at] if len(at) else 0, np.ones(len(at), bool)
            for k in range(1, MOST_WORDS):
                on = on & joined[at + k - 1]
                phrases[on, k] = hashes[at[on] + k]
            _, first, n = np.unique(_combined(phrases, MOST_WORDS), return_index=True, return_counts=True)
            phrases = phrases[first]
            group = _combined(phrases, _leading(phrases, common)) % np.uint64(groups)
            words = {f"w{k}": np.ascontiguousarray(phrases[:, k]).view(np.int64) for k in range(MOST_WORDS)}
            yield _dealt(group.astype(np.int64), {"n": n.astype(np.int64)} | words)

    return work


def frequent_phrases(phrases: np.ndarray, n: np.ndarray, shortest: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Beginnings of ``shortest`` words or more that occur ``least`` times.

    ``phrases`` has a row of words each, 0 after the last, that occurs ``n``
    times.  Returns for each beginning found a row that has it, its number of
    words and its count.
    """
    order, found = np.arange(len(phrases)), []
    todo = [(0, len(phrases), 0)]
    while todo:
        start, end, depth = todo.pop()
        rows = order[start:end]
        word = phrases[rows, depth]
        pivot = word[len(word) // 2] if len(word) else 0
        less, same = word < pivot, word == pivot
        for part, deeper in ((rows[less], 0), (rows[same], 1), (rows[~(less | same)], 0)):
            end = start + len(part)
            order[start:end] = part
            count = int(n[part].sum())
            if count >= least and (pivot or not deeper):
                if deeper and depth + 1 >= shortest:
                    found.append((part[0], depth + 1, count))
                if depth + deeper < phrases.shape[1]:
                    todo.append((start, end, depth + deeper))
            start = end
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def _sorted_counts(common: np.ndarray, least: int):
    """A function from one group of places to its phrases, of those of common words only with what the group adds to their count."""
    columns = frames.arrow_schema("words array<bigint>, n bigint")

    def listed(phrases: np.ndarray, size: np.ndarray) -> pa.Array:
        inside = np.arange(MOST_WORDS) < size[:, None]
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)), pa.array(phrases[inside].view(np.int64)))

    def work(table: pa.Table) -> pa.Table:
        phrases = np.stack([_joined(table, f"w{k}").view(np.uint64) for k in range(MOST_WORDS)], axis=1)
        n, leading, out = _joined(table, "n"), _leading(phrases, common), []
        for size in range(1, MOST_WORDS + 1):
            rows = np.flatnonzero(leading == size)
            own, times = phrases[rows], n[rows]
            row, words, count = frequent_phrases(own, times, max(size, 2), least)
            out.append((own[row], words, count))
            for short in range(2, size):  # common words only: other groups have places with this beginning too
                _, first, back = np.unique(_combined(own, short), return_index=True, return_inverse=True)
                if len(first):
                    out.append((own[first], np.full(len(first), short), np.bincount(back, times).astype(np.int64)))
        return pa.Table.from_batches([frames.record_batch({"words": listed(p, w), "n": c}, columns) for p, w, c in out], columns)

    return work


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """``lang, word, key, n`` of all words, and ``words, n`` of the phrases of two to five words that occur ``least`` times.

    ``words`` lists the keys of a phrase's words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    counted = frames.map_arrow(texts, _count_words, "lang string, word string, key bigint, n bigint")
    words = frames.written(counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "word-counts")
    total = words.agg(F.sum("n")).first()[0] or 0
    # Fewer than COMMON_SHARE rows.
    common = np.array([r["key"] for r in words.where(F.col("n") * COMMON_SHARE > total).select("key").collect()], np.int64).view(np.uint64)
    groups = 1 + total // GROUP_WORDS
    bits = _frequent_pair_bits(_frequent_pairs(texts, groups, least))
    schema = "part bigint, n array<bigint>, " + ", ".join(f"w{k} array<bigint>" for k in range(MOST_WORDS))
    places = frames.map_arrow(texts, _places(bits, common, groups), schema)
    found = places.groupBy("part").applyInArrow(_sorted_counts(common, least), "words array<bigint>, n bigint")
    found = found.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return words, frames.written(found, "phrase-counts")



def score_of(a: str, n: str, l: str, r: str) -> Column:
    """``floor(1000 * a * n / (l * r))`` in whole numbers of up to 38 digits."""
    return F.expr(f"(1000BD * cast({a} as decimal(16,0)) * cast({n} as decimal(16,0))) div (cast({l} as decimal(18,0)) * cast({r} as decimal(18,0)))")


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of every language of ``docs`` (``text``, ``lang``).

    Texts are lower-cased (A to Z) and split at punctuation and line ends; a
    phrase has two to five words between two splits and occurs ``a >= least``
    times in its language, overlaps included.  Cut in two, it scores
    ``floor(1000 * a * n / (l * r))``, with the counts ``l`` and ``r`` of its
    parts and ``n`` of all words.  The cut that scores lowest counts, the first
    of equal ones.  A phrase that never occurs outside a longer one is left
    out.  Ties go to the higher ``a``, then to the phrase that sorts first.
    Rows without a language form one, ``und``; null and empty texts have no
    phrase, repeated rows count each time, and other columns are ignored.
    """
    words, phrases = count_phrases(docs, least)
    # A phrase that is as frequent as one with another word before or after it never stands alone.
    longer = phrases.where(F.size("words") > 2).select(F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "n")
    longer = longer.groupBy("words").agg(F.max("n").alias("longest"))
    alone = phrases.join(longer, "words", "left").where(F.col("longest").isNull() | (F.col("longest") < F.col("n"))).select("words", F.col("n").alias("a"))
    # The words themselves, with their counts.
    spelled = alone.select("words", "a", F.posexplode("words").alias("place", "key")).join(words.where(F.col("n") >= least), "key")
    spelled = spelled.groupBy("words", "a", "lang").agg(F.array_sort(F.collect_list(F.struct("place", "word", "n"))).alias("spelled"))
    # Counts of both parts of every cut; parts of one word have theirs already.
    cut = spelled.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cut = cut.withColumns({"head": F.expr("slice(words, 1, k)"), "tail": F.expr("slice(words, k + 1, size(words) - k)")})
    for part, name, end in (("head", "l", 1), ("tail", "r", -1)):
        known = phrases.select(F.col("words").alias(part), F.col("n").alias(f"{name}_long"))
        # Parts of one word look for nothing, so that no task gets all phrases with a common word.
        cut = cut.withColumn(part, F.when(F.size(part) > 1, F.col(part))).join(known, part, "left")
        cut = cut.withColumn(name, F.coalesce(f"{name}_long", F.element_at("spelled", end)["n"]))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    scored = cut.join(totals, "lang").withColumn("score", score_of("a", "n", "l", "r"))
    best = scored.groupBy("lang", "words", "a", "n", "spelled").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    named = best.select("lang", F.array_join(F.col("spelled.word"), " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return find_collocations(frames.documents(spark, data_dir))
