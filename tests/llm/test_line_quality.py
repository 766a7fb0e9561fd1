"""Line chances against all ways to call the lines, and quality of made-up texts that the model never saw."""

from __future__ import annotations

import itertools
import random

import numpy as np

from spikewatch.llm import line_quality
from spikewatch.llm.line_quality import FEATURES, OWN_FEATURES, LineModel, line_features


def as_column(texts):
    data = [x.encode() for x in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])


def test_chances_equal_a_sum_over_all_ways():
    rng = np.random.default_rng(1)
    for sizes in ([1], [4], [1, 1, 3], [5, 2, 1]):
        n, first = sum(sizes), np.cumsum([0, *sizes[:-1]])
        features = rng.normal(size=(n, FEATURES))
        model = LineModel(rng.normal(size=FEATURES) / 5, rng.normal(size=2), rng.normal(size=(2, 2)))
        own, pairs = model.chances(features, first)
        for a, size in zip(first, sizes):
            total, want, want_pairs = 0.0, np.zeros((size, 2)), np.zeros((size, 2, 2))
            for kinds in itertools.product((0, 1), repeat=size):
                log = model.start[kinds[0]] + sum(model.step[i, j] for i, j in zip(kinds, kinds[1:]))
                weight = np.exp(log + sum(features[a + k] @ model.weights for k in range(size) if kinds[k]))
                total += weight
                for k in range(size):
                    want[k, kinds[k]] += weight
                    if k:
                        want_pairs[k, kinds[k - 1], kinds[k]] += weight
            assert np.allclose(own[a : a + size], want / total)
            assert np.allclose(pairs[a + 1 : a + size], want_pairs[1:] / total)


def test_lines_know_their_neighbours():
    features, sizes, first = line_features(*as_column(["", "one two\n\nTWO two!!\none two", "x\n", "é"]))
    assert sizes.tolist() == [0, 8, 1, 10, 7, 2, 2] and first.tolist() == [0, 1, 5, 6]
    own = features[:, :OWN_FEATURES]
    assert own[:, 1].tolist() == [1, 0, 1, 0, 0, 0, 0]  # lines without a word
    assert own[:, 6].tolist() == [0, 0, 0, 0, 1, 0, 0]  # the repeated line
    inside = [1, 2, 3]
    assert (features[inside, 2 * OWN_FEATURES :] == own[[2, 3, 4]]).all()
    assert (features[[2, 3, 4], OWN_FEATURES : 2 * OWN_FEATURES] == own[inside]).all()
    assert not features[first, OWN_FEATURES : 2 * OWN_FEATURES].any() and not features[[0, 4, 5, 6], 2 * OWN_FEATURES :].any()


def test_unseen_texts_are_told_apart(spark):
    rng = random.Random(7)

    def line(good):
        words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(12)]
        return " ".join(words) + "." if good else " ".join(w.upper() + "##$" for w in words)

    made = [(k, "\n".join(line(k % 3 > 0) for _ in range(rng.randint(1, 9))), k % 3 > 0) for k in range(300)]
    docs = spark.createDataFrame([(k, x, 1) for k, x, _ in made], "doc_id bigint, text string, score int")
    labels = spark.createDataFrame([(k, int(good)) for k, _, good in made if k < 200] + [(0, None), (None, 1), (7777, 1)], "doc_id bigint, quality int")
    model = line_quality.train(docs, labels)
    # One odd line in a long clean text, an odd text, and texts without words.
    odd = [(1000, "\n".join([line(True)] * 3 + [line(False)[:20]] + [line(True) for _ in range(9)]), 1), (1001, None, 1), (1002, "", 1), (None, "\n" * 50, 1)]
    rows = [*docs.collect(), *odd, odd[0]]
    found = [tuple(r) for r in line_quality.score_lines(spark.createDataFrame(rows, docs.schema), model).collect()]
    score = dict(found)
    assert all((score[k] > 0.5) == good for k, _, good in made[200:]) and score[1000] > 0.5
    assert score[1001] == score[1002] and all(0 <= x <= 1 for x in score.values()) and len(found) == len(rows)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    model = line_quality.train(docs, none)
    assert [r["score"] for r in line_quality.score_lines(docs, model).collect()] == [0.5, 0.5]
    assert line_quality.score_lines(docs.limit(0), model).count() == 0


def test_held_out_documents_are_scored_well(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    found = line_quality.document_line_quality(spark, data_dir)
    rows = found.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").where("held_out").collect()
    assert found.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    assert rows and np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9
