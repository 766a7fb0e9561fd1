"""Texts arranged for filling in the middle against a character-by-character version; all rows are made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from spikewatch.llm import middle_fill

SCHEMA = "doc_id bigint, text string, n string, form string, output string"


def plainly(doc_id, text):
    """What the definition says, with Python's own strings."""
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    out = f"<S>{s}<P>{p}<M>{m}" if h[3] % 100 < 20 else f"<P>{p}<S>{s}<M>{m}"
    return doc_id, len(text), "spm" if h[3] % 100 < 20 else "psm", a, b - a, out


def test_every_form_equals_the_definition_and_is_restored(spark):
    rng = random.Random(4)
    texts = [None, "", "a", "é", "日本", "🙂", "a <M> b", "<P>", "<", "<P", "ends with <S", "\0\n", "🙂" * 20_000 + "x"]
    texts += ["".join(rng.choices(["a", "é", "日", "🙂", "<", "P", ">", " "], k=rng.randint(1, 90))) for _ in range(500)]
    rows = [(k, x, "n", "f", "o") for k, x in enumerate(texts)]
    rows += [rows[5], (None, "no id", None, None, None), (None, "none either", None, None, None)]
    made = middle_fill.fill_in_middle(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = made.withColumn("restored", middle_fill.restored_text(F.col("form"), F.col("output"))).collect()
    assert sorted(map(str, (tuple(r)[:-1] for r in found))) == sorted(str(plainly(r[0], r[1])) for r in rows)
    assert sorted(r["restored"] for r in found) == sorted(r[1] or "" for r in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_characters_are_found_in_runs_of_any_length():
    rng = random.Random(5)
    for size in range(40):
        text = "".join(rng.choices("aé日🙂", k=size))
        data = np.frombuffer(text.encode(), np.uint8)
        ends = np.cumsum([0, *(len(c.encode()) for c in text)])
        found = middle_fill.CharacterEnds(data)
        assert found.after(np.arange(size + 1)).tolist() == ends.tolist()
        assert found.count(ends).tolist() == list(range(size + 1))


def test_empty_table_and_the_whole_query(spark, tiny_dir):
    none = spark.createDataFrame([], SCHEMA)
    assert middle_fill.fill_in_middle(none).count() == 0
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    for r in middle_fill.document_middles(spark, tiny_dir).collect():
        assert r["restored_sha256"] == hashlib.sha256(docs[r["doc_id"]].encode()).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(plainly(r["doc_id"], docs[r["doc_id"]])[-1].encode()).hexdigest()
