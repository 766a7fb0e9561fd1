"""Quality filtering by rules that vote, weighed by how well they agree.

Simple rules look at each text and vote keep, reject or abstain.  No rule is
trusted as such: expectation maximisation over the votes of all documents
estimates how often each rule is right on good and on bad texts, and a
document is kept by its posterior probability of being good.  One odd feature
thus doesn't lose a clean document, and several weak signs together do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import frames
from spikewatch.llm.textbytes import Words, column_bytes, prefix_hash, powers, mix, slices, word_windows

MIN_WORDS = 50
MOST_REPEATED_PCT = 50

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
UPPER, LETTER = np.zeros(256, bool), np.zeros(256, bool)
UPPER[65:91] = True
LETTER[65:91] = LETTER[97:123] = True

#: Counted beside those of the result: ``n_lines`` lines with a word,
#: ``n_bare`` words without a letter, and ASCII punctuation, capitals and letters.
FEATURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint, n_punctuation bigint, n_upper bigint, n_letters bigint, n_bare bigint"


@dataclass(frozen=True)
class Rule:
    """Votes keep while ``share`` is at most ``keep``, reject from ``reject`` on, and abstains between."""

    name: str
    share: str
    keep: float
    reject: float


#: Shares are SQL expressions over the features of a text.
RULES = (
    Rule("symbols", "n_symbols / n_words", 0.02, 0.1),
    Rule("punctuation", "n_punctuation / word_chars", 0.08, 0.2),
    Rule("capitals", "n_upper / greatest(n_letters, 1)", 0.15, 0.5),
    Rule("repeated_words", "n_repeat_words / n_words", 0.1, 0.3),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.05, 0.3),
    Rule("bare_signs", "n_bare / n_words", 0.1, 0.25),
    Rule("word_length", "abs(word_chars / n_words - 6)", 2.5, 5.0),
)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def text_features(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text; see :func:`score_quality` for what they mean."""
    words = Words(data, offsets)
    hashes = words.hashes()
    in_word = np.zeros(len(data) + 1, np.int8)
    np.add.at(in_word, words.starts, 1)
    np.subtract.at(in_word, words.ends, 1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    out = {
        "n_words": words.counts,
        "word_chars": _per_text(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_text(SYMBOLS[data], offsets),
        "n_punctuation": _per_text(PUNCTUATION[data], offsets),
        "n_upper": _per_text(UPPER[data], offsets),
        "n_letters": _per_text(LETTER[data], offsets),
    }
    # Words of signs and digits only; any byte of a non-ASCII character counts as a letter here.
    lettered = np.concatenate([[0], np.cumsum(LETTER[data] | (data >= 0x80), dtype=np.int64)])
    bare = lettered[words.ends] == lettered[words.starts]
    out["n_bare"] = np.bincount(words.text[bare], minlength=words.n_texts)
    # Lines with a word; those beyond the distinct ones of their text repeat an earlier one.
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[np.flatnonzero(data == 10) + 1] = True
    starts = np.flatnonzero(cut)[:-1] if len(data) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    ends = ends - (data[ends - 1] == 10) if len(starts) else ends
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    total, (_, inverse) = prefix_hash(data), powers(len(data) + 1)
    text = np.searchsorted(offsets, starts, "right") - 1
    line = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    order = np.lexsort((line, text))
    again = (np.diff(text[order]) == 0) & (line[order][1:] == line[order][:-1])
    out["n_lines"] = np.bincount(text, minlength=words.n_texts)
    out["n_dup_lines"] = np.bincount(text[order][1:][again], minlength=words.n_texts)
    # Words in three-word windows that occur twice or more in their text.
    start, h = word_windows(hashes, words, 3)
    h = mix(h + words.text[start].astype(np.uint64)) if len(start) else h
    ranked = np.sort(h)
    double = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    covered = np.zeros(len(words), bool)
    if len(double):
        found = double[np.minimum(np.searchsorted(double, h), len(double) - 1)] == h
        for k in range(3):
            covered[start[found] + k] = True
    out["n_repeat_words"] = np.bincount(words.text[covered], minlength=words.n_texts)
    return out


def _features(batch: pa.RecordBatch) -> Iterator[dict]:
    for rows in slices(batch):
        yield {name: rows.column(name) for name in rows.schema.names if name != "text"} | text_features(*column_bytes(rows.column("text")))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of being good for each vote pattern.

    ``patterns`` has a row for each distinct combination of votes (1 keep, 0
    reject, -1 abstain) and ``counts`` says how many documents cast it.  Rules
    are taken as independent given the true quality.  The first guess is the
    share of keep votes, which also settles which class is the good one.
    """
    keep, reject = (patterns == 1).astype(float), (patterns == 0).astype(float)
    votes = keep.sum(1) + reject.sum(1)
    good = np.where(votes > 0, (keep.sum(1) + 0.5) / (votes + 1), 0.5)
    for _ in range(rounds):
        a, b = counts * good, counts * (1 - good)
        prior = (a.sum() + 1) / (counts.sum() + 2)
        # Chance of a keep vote, of those cast, on good and on bad texts; a rule is taken to be right more often than not.
        on_good = np.clip((a @ keep + 4) / (a @ (keep + reject) + 5), 0.5, 0.999)
        on_bad = np.clip((b @ keep + 1) / (b @ (keep + reject) + 2), 0.001, 0.999)
        odds = np.log(prior / (1 - prior)) + keep @ np.log(on_good / on_bad) + reject @ np.log((1 - on_good) / (1 - on_bad))
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-9:
            break
        good = new
    return good


def score_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, counts of each text, ``base_failed``, ``quality`` (0 to 1), ``kept`` and ``row_key``.

    A word is a run without ASCII white space.  ``word_chars`` are the code
    points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    the lines with a word that equal an earlier one, ``n_repeat_words`` the
    words in three-word windows that occur twice or more in the text.  A text
    with under 50 words, or half of them repeated, fails at once; null and
    empty texts do.  Each row is judged by itself, so repeated rows agree, and
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), frames.row_key().alias("row_key"))
    counted = frames.written(frames.map_arrow(texts, _features, f"doc_id bigint, row_key bigint, {FEATURES}"), "text-features")
    voted = counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PCT * F.col("n_words")))
    names = [f"vote_{rule.name}" for rule in rules]
    for name, rule in zip(names, rules):
        share = F.when(F.col("n_words") > 0, F.expr(rule.share))
        voted = voted.withColumn(name, F.when(share <= rule.keep, 1).when(share >= rule.reject, 0).otherwise(-1))
    # At most 3 ** len(rules) distinct patterns, however many documents.
    seen = voted.groupBy(*names).count().toPandas()
    good = fit_votes(seen[names].to_numpy(), seen["count"].to_numpy(float))
    rows = [(*map(int, votes), float(p)) for votes, p in zip(seen[names].to_numpy(), good)]
    table = spark.createDataFrame(rows, ", ".join(f"{name} int" for name in names) + ", quality double")
    judged = voted.join(F.broadcast(table), names)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)).drop(*names)


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns.

    Rows without an id, or with the same one, are judged by their own text;
    repeated rows stay once.
    """
    return frames.keep_rows(docs, score_quality(docs, **options).where("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    scored = score_quality(frames.documents(spark, data_dir))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return scored.select(*first)
