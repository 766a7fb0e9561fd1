"""Quality of texts from the quality of their lines.

A linear-chain conditional random field calls every line good or bad from how
the line and its neighbours look, and from what it calls the lines around it.
The chances of the lines, weighed by their length, add up to the quality of
the text, so a short odd line doesn't spoil a long clean text.

The chances before and after a line are products of 2 x 2 matrices.  The first
line of a text has a matrix that forgets what came before it, so the lines of
many texts form one long chain, and all products are found together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.llm import frames
from spikewatch.llm.textbytes import Words, column_bytes, lower_ascii, slices

#: Labelled texts, and lines in them, that the model is fitted on at most.
TRAINING_TEXTS, TRAINING_LINES = 6000, 300_000
GOOD_FROM = 0.3


def _flags(chars: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(chars.encode())] = True
    return found


#: Kinds of characters whose share of a line is looked at.
KINDS = {
    "symbols": _flags("#*$%&|<>@^~_=+{}[]\\/"),
    "points": _flags(".,;:!?'\"()-"),
    "loud": _flags("!?"),
    "capitals": _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": _flags("0123456789"),
}
#: Beside those shares: one for every line, no word, log of the words, word length, words equal to the one before, words without a letter, a repeated line.
OWN_FEATURES = len(KINDS) + 7
#: Each line also has the features of the lines before and after it, in which "one for every line" tells whether there is such a line.
FEATURES = 3 * OWN_FEATURES


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, sizes, first)``: a row and the bytes for every line, and the first line of every text.

    Lines end at a line feed.  An empty text is one empty line.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[np.flatnonzero(data == 10) + 1] = True
    cut[offsets] = False
    inner = np.flatnonzero(cut)
    starts = np.sort(np.concatenate([offsets[:-1], inner]), kind="stable")
    first = np.searchsorted(inner, offsets[:-1]) + np.arange(len(offsets) - 1)
    ends = np.append(starts[1:], len(data))
    sizes = ends - starts

    def per_line(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[ends] - total[starts]

    words = Words(data, offsets)
    hashes = words.hashes(lower_ascii(data))
    at = np.searchsorted(words.starts, starts)
    n_words = np.searchsorted(words.starts, ends) - at

    def per_word(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[at + n_words] - total[at]

    same = np.zeros(len(words), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    lettered = np.concatenate([[0], np.cumsum((data | 0x20) - 97 < 26, dtype=np.int64) + np.cumsum(data >= 0x80, dtype=np.int64)])
    bare = lettered[words.ends] == lettered[words.starts]
    # A line is told by the sum of its words' hashes, each times its odd place in the line.
    place = np.arange(len(words)) - np.repeat(at, n_words)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * (2 * place + 1).astype(np.uint64), dtype=np.uint64)])
    line = total[at + n_words] - total[at]
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(starts))))
    order = np.lexsort((line, text))
    again = np.zeros(len(starts), bool)
    again[order[1:]] = (np.diff(text[order]) == 0) & (line[order][1:] == line[order][:-1])

    chars = sizes - per_line((data == 10) | (data == 32))
    own = np.stack(
        [
            np.ones(len(starts)),
            n_words == 0,
            np.log1p(n_words),
            np.minimum(_share(chars, n_words), 40) / 10,
            _share(per_word(same), n_words),
            _share(per_word(bare), n_words),
            again & (n_words > 0),
            *[_share(per_line(kind[data]), chars) for kind in KINDS.values()],
        ],
        axis=1,
    ).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first] = 0
    after[first[1:] - 1] = 0
    return np.concatenate([own, before, after], axis=1), sizes, first


def _products(m: np.ndarray) -> np.ndarray:
    """The product of the first ``k`` of the matrices, for every ``k``, up to a factor."""
    m, step = m.copy(), 1
    while step < len(m):
        m[step:] = m[:-step] @ m[step:]
        m /= m.max(axis=(1, 2), keepdims=True)
        step *= 2
    return m


@dataclass
class LineModel:
    """``weights`` of the features for a good line; log weights of a text's first line and of going from one kind to the next.

    Kind 0 is bad and 1 is good.
    """

    weights: np.ndarray
    start: np.ndarray
    step: np.ndarray
    #: Log odds of a good text whose lines are all bad, and what good lines add to it.
    text_odds: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def blank(cls) -> LineModel:
        return cls(np.zeros(FEATURES), np.zeros(2), np.zeros((2, 2)))

    def chances(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every line the chance of each kind, and of each pair of kinds of the line before and this one."""
        score = np.clip(features @ self.weights, -30, 30)
        logs = np.repeat(self.step[None], len(score), 0)
        logs[first] = self.start
        logs[:, :, 1] += score[:, None]
        m = np.exp(logs - logs.max(axis=(1, 2), keepdims=True))
        before = _products(m).sum(1)
        # The same from the end, where factors change places.
        turned = _products(m[::-1].transpose(0, 2, 1))[::-1].transpose(0, 2, 1).sum(2)
        after = np.ones_like(before)
        after[:-1] = turned[1:]
        own = before * after
        earlier = np.ones_like(before)
        earlier[1:] = before[:-1]
        pairs = earlier[:, :, None] * m * after[:, None, :]
        return own / own.sum(1, keepdims=True), pairs / pairs.sum((1, 2), keepdims=True)

    @classmethod
    def fit(cls, features: np.ndarray, first: np.ndarray, good: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> LineModel:
        """The model under which the kinds ``good`` (0 or 1 for every line) are likeliest, with a penalty on large weights."""
        middle, spread, n = features.mean(0), np.maximum(features.std(0), 0.01), len(good)
        middle[0] = 0  # the feature that is one for every line takes up the middles of the others
        scaled = (features - middle) / spread
        scaled[:, 0] = 1
        seen_pairs = np.zeros((n, 2, 2))
        seen_pairs[np.arange(1, n), good[:-1], good[1:]] = 1
        seen_pairs[first] = 0
        within = np.ones(n, bool)
        within[first] = False
        values = np.zeros(FEATURES + 6)
        speed, size = np.zeros_like(values), np.zeros_like(values)
        for k in range(1, rounds + 1):
            model = cls(values[:FEATURES], values[FEATURES : FEATURES + 2], values[FEATURES + 2 :].reshape(2, 2))
            own, pairs = model.chances(scaled, first)
            opening = np.bincount(good[first], minlength=2) - own[first].sum(0)
            steps = (seen_pairs - pairs)[within].sum(0)
            slope = np.concatenate([(good - own[:, 1]) @ scaled, opening, steps.ravel()]) / n - penalty * values
            speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
            values = values + 0.1 * (speed / (1 - 0.9**k)) / (np.sqrt(size / (1 - 0.99**k)) + 1e-8)
        weights = values[:FEATURES] / np.append(1.0, spread[1:])
        weights[0] -= weights @ middle
        return cls(weights, values[FEATURES : FEATURES + 2], values[FEATURES + 2 :].reshape(2, 2))

    def good_share(self, features: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The chance that a line is good, averaged over the bytes of each text."""
        own, _ = self.chances(features, first)
        weight = sizes + 1.0
        return np.add.reduceat(own[:, 1] * weight, first) / np.add.reduceat(weight, first)

    def fit_texts(self, share: np.ndarray, good: np.ndarray, rounds: int = 50) -> None:
        """Find how likely a text is good, given the good share of its lines."""
        x, odds = np.stack([np.ones_like(share), share], axis=1), np.zeros(2)
        for _ in range(rounds):  # Newton's method, with a penalty that keeps the odds finite
            chance = 1 / (1 + np.exp(-x @ odds))
            curve = x.T @ (x * (chance * (1 - chance))[:, None]) + 0.01 * np.eye(2)
            odds = odds + np.linalg.solve(curve, x.T @ (good - chance) - 0.01 * odds)
        self.text_odds = tuple(odds.tolist())

    def score(self, features: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The chance that each text is good."""
        level, slope = self.text_odds
        return 1 / (1 + np.exp(-(level + slope * self.good_share(features, sizes, first))))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, lines: int = TRAINING_LINES) -> LineModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Every line counts as what its text is labelled.  At most ``texts`` labelled
    texts teach, drawn by a hash of their id, and of those as many as have
    ``lines`` lines together.  Labels without an id or a quality are left out;
    of several for one id the lowest holds.  Without labels of both kinds the
    model gives every text 0.5.
    """
    known = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int")).where("doc_id is not null and quality in (0, 1)")
    drawn = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    # No more than `texts` rows.
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id")

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for part in slices(batch):
            features, sizes, first = line_features(*column_bytes(part.column("text")))
            each = np.split(features, first[1:])
            yield {"doc_id": part.column("doc_id"), "quality": part.column("quality"), "lines": [len(x) for x in each], "sizes": np.split(sizes, first[1:]), "features": [x.tobytes() for x in each]}

    made = frames.map_arrow(rows, work, "doc_id bigint, quality int, lines bigint, sizes array<bigint>, features binary")
    # One window over the few drawn texts.
    in_turn = Window.orderBy(F.xxhash64("doc_id"), "doc_id", "features").rowsBetween(Window.unboundedPreceding, 0)
    taken = made.withColumn("total", F.sum("lines").over(in_turn)).where(F.col("total") <= lines).toPandas()
    if taken["quality"].nunique() < 2:
        return LineModel.blank()
    features = np.concatenate([np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in taken["features"]])
    lines_of, good = taken["lines"].to_numpy(), taken["quality"].to_numpy()
    first = np.cumsum(lines_of) - lines_of
    model = LineModel.fit(features, first, np.repeat(good, lines_of))
    model.fit_texts(model.good_share(features, np.concatenate(taken["sizes"].to_list()), first), good)
    return model


def score_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id``, ``text``): how good its text is, from 0 to 1.

    Null and empty texts are judged as one empty line.  Repeated rows agree,
    and other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for part in slices(batch):
            yield {"doc_id": part.column("doc_id"), "score": model.score(*line_features(*column_bytes(part.column("text"))))}

    return frames.map_arrow(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), work, "doc_id bigint, score double")


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that never saw the labels of the held-out ones."""
    docs, labels = frames.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(docs, labels.where(~is_held_out()))
    scored = score_lines(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
