"""Language of a text by interpolated Kneser-Ney models of its characters.

Every language has a model of four-character sequences inside words.  A text
goes to the language whose model needs the fewest bits per character.  The
models keep every sequence counted, however rare, so they are tables in the
shared folder and no task or driver holds them whole: texts are packed into
bags, and each bag is joined to the sequences that occur in it.  How sure a
prediction is gets calibrated on a bounded sample of the labelled texts.
"""

from __future__ import annotations

import pickle
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import frames
from spikewatch.llm.textbytes import Words, column_bytes, slices

ORDER = 4
UNKNOWN = "und"

#: Bytes of text whose words make up one bag.
BAG_BYTES = 8 << 20
#: Bytes of text counted at once, and counts that a task holds before it hands them on to be summed.
COUNTED_BYTES, HELD_COUNTS = 1 << 20, 500_000
#: Labelled texts that calibrate the score.
CALIBRATION_TEXTS = 2000


class _Letters:
    """Which code points are letters; made once in a worker."""

    table: np.ndarray | None = None

    @classmethod
    def get(cls) -> np.ndarray:
        if cls.table is None:
            cls.table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        return cls.table


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, bytes]:
    """The words, the number of the distinct word that each is, and the distinct words as one text."""
    words = Words(data, offsets)
    h = words.hashes()
    order = np.argsort(h)
    new = np.ones(len(h), bool)
    new[1:] = h[order[1:]] != h[order[:-1]]
    kind = np.empty(len(h), np.int64)
    kind[order] = np.cumsum(new) - 1
    raw, first = data.tobytes(), order[new]
    return words, kind, b"\n\n\n".join([b"", *[raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())], b""])


def _sequences(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For every letter and word end of the distinct words its word and its packed four-character sequence.

    Other characters end a word.
    """
    points = np.frombuffer(text.decode().lower().encode("utf-32-le"), np.uint32)
    letter = _Letters.get()[points]
    folded = np.where(letter, np.where(points < 0x10000, points, points * np.uint32(40503) & np.uint32(0xFFFF)), 0x20).astype(np.uint64)
    packed = folded[ORDER - 1 :].copy()
    for k in range(1, ORDER):
        packed |= folded[ORDER - 1 - k : len(folded) - k] << np.uint64(16 * k)
    scored = letter.copy()
    scored[1:] |= letter[:-1]
    at = np.flatnonzero(scored[ORDER - 1 :])
    of = (np.cumsum(points == 10)[ORDER - 1 :] // 3 - 1)[at]
    return of, packed[at]


def count_sequences(docs: DataFrame) -> DataFrame:
    """``lang, sequence, n`` over all texts of ``docs`` (``text``, ``lang``), summed in each task first."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
        return keys[order[starts]], np.add.reduceat(n[order], starts) if len(starts) else n[:0]

    def summed(kept: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[dict]:
        for lang, parts in kept.items():
            keys, n = merged(parts)
            yield {"lang": [lang] * len(keys), "sequence": keys.view(np.int64), "n": n}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        kept, held = {}, 0
        for batch in batches:
            for rows in slices(batch, most=COUNTED_BYTES):
                words, kind, text = _distinct_words(*column_bytes(rows.column("text")))
                of, packed = _sequences(text)
                langs = rows.column("lang").dictionary_encode()
                spoken = langs.indices.to_numpy()[words.text]
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    times = np.bincount(kind[spoken == k], minlength=int(kind.max(initial=-1)) + 1)[of] if len(of) else np.zeros(0, np.int64)
                    part = merged([(packed[times > 0], times[times > 0].astype(np.int64))])
                    kept.setdefault(lang, []).append(part)
                    held += len(part[0])
                if held > HELD_COUNTS:
                    yield from summed(kept)
                    kept, held = {}, 0
        yield from summed(kept)

    counted = frames.map_parts(docs.select("lang", "text"), work, "lang string, sequence bigint, n bigint")
    return counted.groupBy("lang", "sequence").agg(F.sum("n").alias("n"))


def _last(size: int) -> F.Column:
    """The last ``size`` characters of a packed sequence."""
    return F.col("sequence").bitwiseAND(F.lit((1 << 16 * size) - 1 if size < ORDER else -1).cast("bigint"))


def _by_lang(column: pa.Array, field: str, langs: int) -> np.ndarray:
    """A row of numbers by language from each list of ``lang`` and ``field``; 0 where a language isn't listed."""
    out = np.zeros((len(column), langs))
    listed = pc.list_flatten(column)
    out[pc.list_parent_indices(column).to_numpy(), pc.struct_field(listed, "lang").to_numpy()] = pc.struct_field(listed, field).to_numpy()
    return out


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The words of about ``BAG_BYTES`` of text as one row, with the distinct sequences in them."""

    keys, parts, sequences, size = [], [], [], 0

    def bag() -> dict:
        return {"bag": [uuid.uuid4().hex], "keys": [keys], "words": [pickle.dumps(parts)], "sequences": [np.unique(np.concatenate(sequences))]}

    for batch in batches:
        for rows in slices(batch):
            data, offsets = column_bytes(rows.column("text"))
            words, kind, text = _distinct_words(data, offsets)
            # The order of a text's words doesn't matter, and the steps between sorted ones pack well.
            n_kinds = int(kind.max(initial=0)) + 1
            steps = np.diff(np.sort(words.text * n_kinds + kind), prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8)
            parts.append((words.counts, n_kinds, zlib.compress(steps.T.tobytes(), 5), zlib.compress(text, 5)))
            keys += rows.column("key").to_pylist()
            sequences.append(np.unique(_sequences(text)[1]).astype(np.int64))
            size += len(data)
            if size >= BAG_BYTES:
                yield bag()
                keys, parts, sequences, size = [], [], [], 0
    if parts:
        yield bag()


@dataclass
class LanguageModels:
    """Counts in the shared folder, and the few numbers that every sequence needs.

    ``sequences`` has ``size, sequence, found`` and ``contexts`` has ``size,
    context, followed``: lists with an entry for each language that has the
    sequence, or sequences after that context.
    """

    langs: list[str]
    sequences: DataFrame
    contexts: DataFrame
    #: By size and language.
    discounts: np.ndarray
    letters: int
    sharpness: float = 20.0

    @classmethod
    def fit(cls, counts: DataFrame) -> LanguageModels:
        """From ``lang, sequence, n``.

        The longest sequences have their own counts.  A shorter one counts the
        distinct characters seen before it, so that a character known from one
        context only isn't taken as likely elsewhere.
        """
        langs = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
        rows = counts.select((F.array_position(F.lit(langs), F.col("lang")) - 1).cast("int").alias("lang"), "sequence", "n")
        every = rows.withColumn("size", F.lit(ORDER))
        for size in range(ORDER - 1, 0, -1):
            rows = frames.written(rows.groupBy("lang", _last(size).alias("sequence")).agg(F.count("*").alias("n")), "shorter-sequences")
            every = every.union(rows.withColumn("size", F.lit(size)))
        sequences = every.groupBy("size", "sequence").agg(F.collect_list(F.struct("lang", "n")).alias("found"))
        contexts = every.groupBy("size", F.shiftrightunsigned("sequence", 16).alias("context"), "lang").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        contexts = contexts.groupBy("size", "context").agg(F.collect_list(F.struct("lang", "total", "kinds")).alias("followed"))
        discounts = np.zeros((ORDER, len(langs)))
        for r in every.groupBy("size", "lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect():
            discounts[r["size"] - 1, r["lang"]] = np.clip((r["once"] + 0.5) / (r["once"] + 2 * r["twice"] + 1), 0.1, 0.9)
        return cls(langs, frames.written(sequences, "sequences"), frames.written(contexts, "contexts"), discounts, rows.select("sequence").distinct().count())

    def _chances(self, wanted: DataFrame) -> DataFrame:
        """``sequence, chance``: how likely the last character of each distinct ``sequence`` is after the others, by language."""
        n_langs, shorter = len(self.langs), None
        for size in range(1, ORDER + 1):
            own = wanted.select(_last(size).alias("sequence")).distinct().withColumn("context", F.shiftrightunsigned("sequence", 16))
            own = own.join(self.sequences.where(F.col("size") == size).drop("size"), "sequence", "left")
            own = own.join(self.contexts.where(F.col("size") == size).drop("size"), "context", "left")
            if shorter is None:
                own = own.withColumn("chance", F.array_repeat(F.lit(1.0 / self.letters), n_langs))
            else:
                own = own.withColumn("end", _last(size - 1)).join(shorter.withColumnRenamed("sequence", "end"), "end")

            def work(batch: pa.RecordBatch, discount: np.ndarray = self.discounts[size - 1]) -> Iterator[dict]:
                n = _by_lang(batch.column("found"), "n", n_langs)
                total, kinds = (_by_lang(batch.column("followed"), x, n_langs) for x in ("total", "kinds"))
                left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
                chance = np.maximum(n - discount, 0) / np.maximum(total, 1) + left * batch.column("chance").flatten().to_numpy().reshape(-1, n_langs)
                yield {"sequence": batch.column("sequence"), "chance": list(chance)}

            found = frames.map_arrow(own.select("sequence", "found", "followed", "chance"), work, "sequence bigint, chance array<double>")
            shorter = frames.written(found, "chances")
        return shorter

    def cross_entropies(self, texts: DataFrame) -> DataFrame:
        """``key, entropy, size`` for every row of ``texts`` (``key``, ``text``): nats per character in every language, and the characters scored."""
        n_langs, kind = len(self.langs), dict(texts.dtypes)["key"]
        bags = frames.written(frames.map_parts(texts.select("key", "text"), _bags, f"bag string, keys array<{kind}>, words binary, sequences array<bigint>"), "bags")
        inside = bags.select(F.col("bag").alias("of_bag"), F.explode("sequences").alias("sequence"))
        chances = self._chances(frames.written(inside.select("sequence").distinct(), "wanted-sequences"))
        schema = f"key {kind}, entropy array<double>, size bigint"
        columns = frames.arrow_schema(schema)

        def score(bag: pa.Table, found: pa.Table) -> pa.Table:
            found = found.sort_by("sequence").combine_chunks()
            sequences, logs = found["sequence"].to_numpy(), np.log(found["chance"].combine_chunks().flatten().to_numpy().reshape(-1, n_langs))
            entropy, sizes = [], []
            for counts, n_kinds, steps, words in pickle.loads(bag["words"][0].as_py()):
                steps = np.ascontiguousarray(np.frombuffer(zlib.decompress(steps), np.uint8).reshape(8, -1).T)
                text, kinds = np.divmod(np.cumsum(steps.view("<i8").ravel()), n_kinds)
                of, packed = _sequences(zlib.decompress(words))
                at = np.searchsorted(sequences, packed.astype(np.int64))
                size = np.bincount(text, np.bincount(of, minlength=n_kinds)[kinds], len(counts))
                total = np.empty((len(counts), n_langs))
                for k in range(n_langs):
                    total[:, k] = np.bincount(text, np.bincount(of, logs[at, k], n_kinds)[kinds], len(counts))
                entropy.extend(-total / np.maximum(size, 1)[:, None])
                sizes.append(size.astype(np.int64))
            return pa.Table.from_batches([frames.record_batch({"key": bag["keys"].combine_chunks().flatten(), "entropy": entropy, "size": np.concatenate(sizes)}, columns)])

        return bags.select("bag", "keys", "words").groupBy("bag").cogroup(inside.join(chances, "sequence").groupBy("of_bag")).applyInArrow(score, schema)


def _shares(entropy: np.ndarray, sharpness: float) -> np.ndarray:
    """Probability of each language from the cross-entropies of a text."""
    x = -sharpness * (entropy - entropy.min(1, keepdims=True))
    return np.exp(x) / np.exp(x).sum(1, keepdims=True)


def train(docs: DataFrame, calibration: int = CALIBRATION_TEXTS) -> LanguageModels:
    """Models for every language that labels a row of ``docs`` (``text``, ``lang``) with letters.

    Rows without text or label teach nothing.  Repeated rows count each time.
    Without any labelled text the models know no language.
    """
    docs = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    models = LanguageModels.fit(frames.written(count_sequences(docs), "character-counts"))
    # The sharpness that makes the chances of sample labels most likely.
    mark = F.xxhash64("text", "lang")
    # Find out first which texts come first, so that few are moved.
    last = docs.select(mark.alias("mark")).orderBy("mark").limit(calibration).agg(F.max("mark")).first()[0]
    sample = docs.where(mark <= F.lit(last)).orderBy(mark).limit(calibration).withColumnRenamed("lang", "key")
    sample = models.cross_entropies(sample).where("size > 0").toPandas() if models.langs else ()
    if len(sample):
        entropy, label = np.array(sample["entropy"].tolist()), np.searchsorted(models.langs, sample["key"])
        losses = {}
        for sharpness in 2.0 ** np.arange(0, 9):
            losses[float(sharpness)] = -np.log(np.maximum(_shares(entropy, sharpness)[np.arange(len(label)), label], 1e-6)).mean()
        models.sharpness = min(losses, key=losses.get)
    return models


def predict(docs: DataFrame, models: LanguageModels, reject_below: float = 0.5) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``lang_pred`` is ``und`` for a text that is null or has no letter, with
    score 0, and for one whose best language has a chance under
    ``reject_below``.  Models that know no language give ``und`` for every
    text.  Only the text decides; other columns are ignored.
    """
    langs, sharpness = models.langs, models.sharpness
    if not langs:
        return docs.select(F.col("doc_id").cast("bigint"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("key"), F.col("text").cast("string"))
    scored = models.cross_entropies(texts).withColumn("least", F.array_min("entropy"))
    # The same share of the best language as in calibration.
    others = F.aggregate("entropy", F.lit(0.0), lambda total, x: total + F.exp(sharpness * (F.col("least") - x)))
    scored = scored.withColumn("score", F.when(F.col("size") > 0, 1 / others).otherwise(0.0))
    best = F.element_at(F.lit(langs), F.array_position("entropy", F.col("least")).cast("int"))
    known = (F.col("size") > 0) & (F.col("score") >= reject_below)
    return scored.select(F.col("key").alias("doc_id"), F.when(known, best).otherwise(UNKNOWN).alias("lang_pred"), "score")


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A quarter of the documents, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by models that never saw the held-out ones."""
    docs = frames.documents(spark, data_dir)
    models = train(docs.where(~is_held_out()))
    return predict(docs, models, reject_below=0.0).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
