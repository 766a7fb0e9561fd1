"""Links between vectors and between messages; all rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from spikewatch.llm import components, quoted_replies, vector_links


@pytest.mark.parametrize("part_rows", [vector_links.PART_ROWS, 3])
def test_vector_links_equal_brute_force(spark, part_rows):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 16))
    vectors = [*base, *(base[:20] + rng.normal(scale=0.12, size=(20, 16))), *(3 * base[:5]), base[0]]
    rows = [(k, [float(x) for x in v], k % 2 if k < 30 else (k - 30) % 20 % 2) for k, v in enumerate(vectors)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None), (104, [1.0, None], 0)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_links.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), part_rows=part_rows).collect()}
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    label = np.array([r[2] for r in rows[: len(vectors)]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = components.forest_roots(*np.nonzero(near), len(vectors))
    assert near.any() and found == {k: (int(near[k].sum()), int(root[k])) for k in range(len(vectors))} | {k: (0, k) for k in range(100, 105)}


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (7, 7)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in components.components(links).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_quotes_lead_to_conversations(spark):
    messages = [
        (1, 1, "Shall we move the meeting?\n\nFriday suits me."),
        (2, 2, "Yes.\n\nOn Monday Ada wrote:\n> Shall we move\n> the  meeting?"),
        (3, 3, "Good.\n\n> Yes.\n>> Shall we move the meeting?"),
        (4, 4, None),
        (5, 5, "> never written by anyone\nSo what?"),
    ]
    found = quoted_replies.thread_messages(spark.createDataFrame(messages, "message_id bigint, at bigint, text string")).collect()
    assert {r["message_id"]: (r["conversation_id"], r["position"], r["parent_id"]) for r in found} == {1: (1, 1, None), 2: (1, 2, 1), 3: (1, 3, 2), 4: (4, 1, None), 5: (5, 1, None)}
    assert {r["message_id"]: r["own_text"] for r in found}[2] == "Yes."


def test_messages_without_an_id_stay(spark):
    messages = [(1, 1, "Shall we?"), (None, 2, "Yes.\n\n> Shall we?"), (None, 2, "No."), (None, None, None)]
    found = quoted_replies.thread_messages(spark.createDataFrame(messages, "message_id bigint, at bigint, text string")).collect()
    assert sorted((r["message_id"] or 0, r["conversation_id"] or 0, r["position"], r["own_text"]) for r in found) == [(0, 0, 1, ""), (0, 0, 1, "No."), (0, 0, 1, "Yes."), (1, 1, 1, "Shall we?")]
