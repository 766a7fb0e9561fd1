"""Phrases against counts of every phrase in plain Python, on texts made up here."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from spikewatch.llm import collocations


def plainly(rows, least, top):
    count, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(len(words)):
                for size in range(1, min(5, len(words) - k) + 1):
                    count[lang or "und", *words[k : k + size]] += 1
    known = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    inside = {q for p, a in known.items() for q in (p[:-1], (p[0], *p[2:])) if known.get(q, 0) == a}
    out = []
    for lang in total:
        found = []
        for p, a in known.items():
            if p[0] == lang and p not in inside:
                cuts = [(1000 * a * total[lang] // (count[p[: k + 1]] * count[lang, *p[k + 1 :]]), k, count[p[: k + 1]], count[lang, *p[k + 1 :]]) for k in range(1, len(p) - 1)]
                score, _, l, r = min(cuts)
                found.append((-score, -a, " ".join(p[1:]).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, total[lang], -score) for k, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["The", "of", "and", "é", "日本", "New", "york", "city", "x"] + [f"w{k}" for k in range(30)]
    weights = [30, 20, 20, 5, 5, 2, 2, 2, 2] + [1] * 30
    out = [(None, "aa"), ("", None), (" \t\n.,", "aa"), ("alone", "cc")]
    for k in range(300):
        words = rng.choices(vocabulary, weights, k=rng.randint(1, 60))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice([["New", "York", "City", "Hall"], ["the", "the", "the", "the", "the", "the"], ["of", "the", "and", "of", "the"]])
        out.append(("".join(w + rng.choice([" "] * 9 + ["  ", "\t", ". ", ",", "\n"]) for w in words), rng.choice(["aa", "bb", None])))
    return [*out, *out[5:30]]


@pytest.mark.parametrize("share,group", [(1000, 2_000_000), (20, 300)])
def test_phrases_equal_plain_counts(spark, rows, monkeypatch, share, group):
    """Also with common words, whose phrases are counted in several groups."""
    monkeypatch.setattr(collocations, "COMMON_SHARE", share)
    monkeypatch.setattr(collocations, "GROUP_WORDS", group)
    docs = spark.createDataFrame([(x, lang, 1, "k") for x, lang in rows], "text string, lang string, n int, key string").repartition(3)
    for least, top in ((5, 2000), (20, 7)):
        assert sorted(map(tuple, collocations.find_collocations(docs, least, top).collect())) == plainly(rows, least, top)


def test_beginnings_are_counted_and_small_groups_left():
    rng = np.random.default_rng(2)
    phrases, n = rng.integers(1, 4, (400, 5)).astype(np.uint64), rng.integers(1, 5, 400)
    for row, end in enumerate(rng.integers(1, 6, 400)):
        phrases[row, end:] = 0
    want = collections.Counter()
    for row, times in zip(phrases.tolist(), n.tolist()):
        for size in range(2, len([w for w in row if w]) + 1):
            want[tuple(row[:size])] += times
    row, size, count = collocations.frequent_phrases(phrases, n, 2, 10)
    found = {tuple(phrases[r, :s].tolist()): c for r, s, c in zip(row, size, count)}
    assert found == {p: c for p, c in want.items() if c >= 10} and len(found) == len(row)


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    """Counts near 10**12 with products far above 2**63, through the same expression."""
    a, n, l, r = 10**11 + 7, 10**13 + 9, 10**12 + 3, 10**12 + 1
    row = spark.createDataFrame([(a, n, l, r)], "a bigint, n bigint, l bigint, r bigint").select(collocations.score_of("a", "n", "l", "r")).first()
    assert row[0] == 1000 * a * n // (l * r)
