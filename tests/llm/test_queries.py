"""The queries over whole tables, each against the definition in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from spikewatch.llm import boundary_bpe, components, language_models, pieces, quality_votes, repeated_passages, shingle_join, source_mix, token_counts, token_files, vector_links

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, tiny_dir):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}


def test_token_counts_of_documents(spark, tiny_dir, texts):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(pieces.tokenizer_path("word_bpe_49k.json"))
    found = token_counts.document_token_counts(spark, tiny_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]]["text"] or ""
        n = len(direct.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 2048)


def test_digests_of_encoded_documents(spark, tiny_dir, texts):
    bpe = boundary_bpe.BoundaryBpe(pieces.read_bytes(pieces.tokenizer_path("byte_bpe_multi_50k.tiktoken")))._bpe
    found = boundary_bpe.document_encoding_digests(spark, tiny_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]]["text"] or ""
        ids = np.array(bpe.encode_ordinary(text), "<u4").tobytes()
        assert r["n_tokens"] == len(ids) // 4 and r["ids_sha256"] == hashlib.sha256(ids).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_groups_of_documents(spark, tiny_dir, texts):
    ids, sets = sorted(texts), []
    for k in ids:
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), texts[k]["text"] or ""))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    alike = [(a, b) for a in range(len(ids)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = components.forest_roots(*np.array(alike).T, len(ids))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.document_groups(spark, tiny_dir).collect()}
    assert alike and found == {k: (len(sets[i]), ids[root[i]]) for i, k in enumerate(ids)}


def test_token_files_of_documents(spark, tiny_dir, texts):
    from tokenizers import Tokenizer

    direct, start, want = Tokenizer.from_file(pieces.tokenizer_path("byte_bpe_50k.json")), 0, []
    for k in sorted(texts):
        ids = [*direct.encode(texts[k]["text"] or "", add_special_tokens=False).ids, 0]
        want.append((k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r)[:4] for r in token_files.token_file_digests(spark, tiny_dir).collect()) == want


def test_repeats_of_documents(spark, tiny_dir, texts):
    first, want = {}, {}
    for k in sorted(texts):
        text = (texts[k]["text"] or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first.setdefault(text[i : i + 50], k) < k:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        want[k] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    assert {r["doc_id"]: tuple(r)[1:5] for r in repeated_passages.document_repeats(spark, tiny_dir).collect()} == want


def test_links_of_embeddings(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").orderBy("vec_id").collect()
    unit = np.array([r["embedding"] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([-1 if r["label"] is None else r["label"] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(near, False)
    root = components.forest_roots(*np.nonzero(near), len(rows))
    want = {r["vec_id"]: (int(near[k].sum()), rows[root[k]]["vec_id"], bool(root[k] == k)) for k, r in enumerate(rows)}
    assert {r["vec_id"]: tuple(r)[1:4] for r in vector_links.embedding_links(spark, f"{data_root}/sf0.1").collect()} == want


def test_sources_are_mixed_to_their_targets(spark, tiny_dir, texts):
    sizes = defaultdict(int)
    for r in texts.values():
        sizes[r["source"]] += len(WORD.findall(r["text"] or ""))
    names = sorted(sizes, key=lambda x: (x is None, (x or "").encode("utf-32-be")))
    weight = {x: (3, 1, 2)[k % 3] for k, x in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        share = left / sum(weight[x] for x in open_)
        full = {x for x in open_ if weight[x] * share > 2 * sizes[x]}
        target |= {x: 2.0 * sizes[x] for x in full} if full else {x: weight[x] * share for x in open_}
        left, open_ = left - sum(2 * sizes[x] for x in full), open_ - full if full else set()
    taken = defaultdict(int)
    for r in source_mix.document_mix(spark, tiny_dir).collect():
        source = texts[r["doc_id"]]["source"]
        assert r["target"] == pytest.approx(target[source]) and r["source_size"] == sizes[source]
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]]["text"] or "")) and r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    largest = max(len(WORD.findall(r["text"] or "")) for r in texts.values())
    assert all(abs(taken[x] - target[x]) <= 2 * largest for x in names)


def test_held_out_documents_get_their_language(spark, tiny_dir, texts):
    found = language_models.document_languages(spark, tiny_dir).collect()
    assert len(found) == len(texts) and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    known = [r["lang_pred"] == texts[r["doc_id"]]["lang"] for r in found if r["held_out"] and texts[r["doc_id"]]["lang"] and r["lang_pred"] != "und"]
    assert np.mean(known) > 0.9


def test_votes_reject_what_no_base_rule_does(spark):
    """Made-up texts without repeats: clean ones, and ones full of signs and capitals."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeiorstln", k=6))
    clean = [" ".join(word() for _ in range(90)) for _ in range(60)]
    odd = [" ".join(word().upper() + "#$" for _ in range(90)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate([*clean, *odd])), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality_votes.score_quality(docs).collect()}
    assert found == {k: (False, k < 60) for k in range(80)}


def test_every_stage_of_the_pipeline_works_on_what_the_last_one_kept(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, columns = {r["doc_id"] for r in docs.collect()}, docs.columns
        docs = stage(spark, docs, tiny_dir).cache()
        assert 0 < len({r["doc_id"] for r in docs.collect()}) and {r["doc_id"] for r in docs.collect()} <= before, name
        assert docs.columns == columns or k == len(corpus_pipeline.STAGES) - 1, name
