"""Text operations against brute force, round trips and held-out accuracy, on small odd rows made up here."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from spikewatch.llm import boundary_bpe, frames, language_models, pieces, quality_votes, repeated_passages, shingle_join, source_mix, suffix_array, token_counts, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n string, row string, key string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choice(["an", "the", "or", "é", "st", "ing", "日"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, long = text(120), text(20_000)
    near = base.split()
    near[60] = "other"
    texts = [None, "", " \n\t", "one", "One", base, base, " ".join(near), base + " " + text(40), text(30) + "\n" + base[:300], long, long[5000:9000], "a" * 500, "a" * 300, "x  y  z", "<|endoftext|> it's"]
    texts += [text(rng.randint(1, 80)) for _ in range(40)]
    out = [(k, x, "aa" if k % 2 else None, ["s", "t", None][k % 3], "n", "r", "k") for k, x in enumerate(texts)]
    return [*out, out[5], (None, base, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def last(doc_id):
    return 1 << 62 if doc_id is None else doc_id


def test_groups_equal_brute_force(docs, rows):
    sets = []
    for _, text, *_ in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if x == old else x for x in root]
    low = {r: min(last(rows[k][0]) for k in range(len(rows)) if root[k] == r) for r in set(root)}
    want = sorted((last(row[0]), len(sets[k]), low[root[k]]) for k, row in enumerate(rows))
    assert sorted((last(r[0]), r[1], last(r[2])) for r in shingle_join.group_similar(docs).collect()) == want


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("n", [2, 3, 7, 20, 147, 230, 900, 6000])
def test_similar_sets_meet_whatever_is_frequent(n, percent):
    rng = np.random.default_rng(n)
    for share in (0.0, 0.5, 1.0):
        for swapped in (False, True):  # shingles replaced, or only left out
            a = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
            gone = (100 - percent) * n // (100 + percent) if swapped else (100 - percent) * n // 100
            b = np.sort(np.append(rng.permutation(a)[gone:], rng.integers(0, 1 << 64, gone * swapped, dtype=np.uint64)))
            common = len(np.intersect1d(a, b))
            assert 100 * common >= percent * (len(a) + len(b) - common)
            frequent = np.sort(rng.choice(a, int(share * n), replace=False))
            bounds = np.array([0, n, n + len(b)])
            own, found, sketch = shingle_join.signatures(bounds, np.concatenate([a, b]), frequent, rng.integers(9, 99, len(frequent)), percent)
            entry = np.zeros(len(own), shingle_join._ENTRY)
            entry["signature"], entry["key"], entry["n"], entry["low"], entry["high"] = found, own, np.diff(bounds)[own], *sketch.T
            entry = np.unique(entry[np.argsort(found)])
            left, right = shingle_join._alike(entry, np.unique(entry["signature"], return_inverse=True)[1], percent)
            assert (entry["key"][left] != entry["key"][right]).any(), (share, swapped)


def test_long_texts_at_the_threshold_are_linked_and_others_are_not(spark):
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in rng.integers(0, 1 << 40, 9000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[: 2 + 85 * 8997 // 100 + 2])), (3, " ".join(words[:7600]))]
    found = spark.createDataFrame(rows, "doc_id bigint, text string").transform(shingle_join.group_similar)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {1: (8997, 1), 2: (7648, 1), 3: (7597, 1)}
    apart = [(1, rows[0][1]), (2, " ".join(words[: 85 * 8997 // 100 + 3]))]
    found = spark.createDataFrame(apart, "doc_id bigint, text string").transform(shingle_join.group_similar)
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 2}


def test_repeats_equal_brute_force(docs, rows):
    texts, first = [(last(r[0]), (r[1] or "").encode()) for r in rows], {}
    for doc, text in texts:
        for k in range(len(text) - 49):
            first[text[k : k + 50]] = min(first.get(text[k : k + 50], doc), doc)
    want = []
    for doc, text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < doc:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        want.append((doc, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    assert sorted((last(r[0]), *r[1:]) for r in repeated_passages.measure_repeats(docs).collect()) == sorted(want)


def test_suffixes_are_in_order():
    rng = np.random.default_rng(0)
    for _ in range(300):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 70))
        assert suffix_array.suffix_array(text, 100).tolist() == sorted(range(len(text)), key=lambda k: text[k:].tolist())


def test_halves_join_to_the_whole_encoding():
    bpe, rng = boundary_bpe.BoundaryBpe(pieces.read_bytes(pieces.tokenizer_path("byte_bpe_multi_50k.tiktoken")), leaf=8), random.Random(1)
    for _ in range(800):
        text = "".join(rng.choice(["a", "é", "  ", " ", "\n", "'s", "12", "!", " ", "日", "the ", "🙂"]) for _ in range(rng.randint(0, 150)))
        ids = bpe.encode(text.encode())
        assert ids.tolist() == bpe._bpe.encode_ordinary(text) and bpe.decode(ids) == text.encode()


def test_token_files_and_counts_equal_direct_encoding(spark, docs, rows):
    from tokenizers import Tokenizer

    path, name = frames.new_folder(spark, "test-tokens"), pieces.tokenizer_path("byte_bpe_50k.json")
    token_files.write_tokens(docs, path, pieces.read_bytes(name))
    direct = Tokenizer.from_file(name)
    direct.encode_special_tokens = True
    want = sorted((last(r[0]), zlib.crc32(np.array([*direct.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4").tobytes())) for r in rows)
    read = token_files.read_tokens(spark, path).orderBy("start").collect()
    assert sorted((last(r["doc_id"]), zlib.crc32(np.array(r["ids"], "<u4").tobytes())) for r in read) == want
    assert [r["start"] for r in read] == [sum(x["n_tokens"] for x in read[:k]) for k in range(len(read))]

    name, cache = pieces.tokenizer_path("word_bpe_49k.json"), frames.new_folder(spark, "test-counts")
    direct, known = Tokenizer.from_file(name), []
    for _ in range(2):  # the second run finds every text in the cache
        counts = token_counts.count_tokens(docs, cache, pieces.read_bytes(name)).collect()
        assert sorted((last(r[0]), r[2]) for r in counts) == sorted((last(r[0]), len(direct.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
        known.append(spark.read.parquet(cache).count())
    assert known[0] == known[1] == len({r[1] or "" for r in rows})


def test_quality_counts_equal_brute_force(docs, rows):
    def counts(text):
        w = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        seen = collections.Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    found = quality_votes.score_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted((last(r[0]), *r[1:]) for r in found) == sorted((last(r[0]), *counts(r[1] or "")) for r in rows)


def test_mix_meets_targets_and_ignores_partitions(docs):
    once = sorted(map(str, source_mix.with_copies(docs).select("doc_id", "size", "target", "copies").collect()))
    again = source_mix.with_copies(docs.repartition(7)).select("doc_id", "size", "target", "copies").collect()
    assert once == sorted(map(str, again)) and max(r["copies"] for r in again) <= 2


def test_held_out_languages(spark):
    """Two made-up languages with syllables of their own."""
    rng, syllables = random.Random(2), {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ei", "ung", "ver"]}
    made = [(k, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*made, (900, None, "aa"), (901, "12 !", None)], "doc_id bigint, text string, lang string")
    models = language_models.train(docs.where("doc_id < 60"))
    found = {r["doc_id"]: r["lang_pred"] for r in language_models.predict(docs, models, reject_below=0.0).collect()}
    assert found[900] == found[901] == "und" and all(found[k] == lang for k, _, lang in made if k >= 60)


def test_rare_languages_keep_their_sequences(spark):
    """A made-up language with one short text beside one with many; chances add up over all letters seen."""
    rng = random.Random(6)
    made = [(k, " ".join("".join(rng.choices(["ka", "to", "mi", "ra"], k=3)) for _ in range(50)), "aa") for k in range(40)]
    docs = spark.createDataFrame([*made, (100, "zwolg", "bb")], "doc_id bigint, text string, lang string")
    models = language_models.train(docs)
    assert models.langs == ["aa", "bb"]
    assert {r["doc_id"]: r["lang_pred"] for r in language_models.predict(docs, models, reject_below=0.0).collect()} == {k: "aa" for k in range(40)} | {100: "bb"}
    # After "lg" of the one text every letter, seen or not, has its share of one whole.
    start = sum(ord(c) << 16 * k for k, c in zip((3, 2, 1), "olg"))
    wanted = spark.createDataFrame([(start + ord(c),) for c in "katomirzwlg "], "sequence bigint")
    total = np.sum([r["chance"] for r in models._chances(wanted).collect()], axis=0)
    assert np.allclose(total, 1)


def test_chances_equal_a_plain_kneser_ney_calculation(spark, monkeypatch):
    """Also when every count is handed on at once; sequences are written as strings here."""
    monkeypatch.setattr(language_models, "HELD_COUNTS", 0)
    monkeypatch.setattr(language_models, "COUNTED_BYTES", 100)
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices(rng.choice(["abcd", "abxy"]), k=rng.randint(1, 6))) for _ in range(12)) for _ in range(40)]
    counts = [collections.Counter() for _ in range(5)]
    for word in " ".join(texts).split():
        padded = "   " + word + " "
        counts[4].update(padded[k - 3 : k + 1] for k in range(3, len(padded)))
    for size in (3, 2, 1):
        counts[size].update(x[1:] for x in counts[size + 1])

    def chance(text):
        if not text:
            return 1 / len(counts[1])
        own = counts[len(text)]
        once, twice = (sum(n == k for n in own.values()) for k in (1, 2))
        discount = min(max((once + 0.5) / (once + 2 * twice + 1), 0.1), 0.9)
        after = [n for x, n in own.items() if x[:-1] == text[:-1]]
        if not after:
            return chance(text[1:])
        return (max(own[text] - discount, 0) + discount * len(after) * chance(text[1:])) / sum(after)

    models = language_models.train(spark.createDataFrame([(x, "aa") for x in texts], "text string, lang string").repartition(3))
    wanted = [*counts[4], "zzza", " zab", "abca", "xxxx"]
    packed = {sum(ord(c) << 16 * k for k, c in zip((3, 2, 1, 0), x)): x for x in wanted}
    found = models._chances(spark.createDataFrame([(k,) for k in packed], "sequence bigint")).collect()
    assert {packed[r["sequence"]]: pytest.approx(r["chance"][0]) for r in found} == {x: chance(x) for x in wanted}


def test_without_labels_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "aa")], "doc_id bigint, text string, lang string")
    for known in (docs, docs.limit(0)):
        assert [tuple(r)[1:] for r in language_models.predict(docs, language_models.train(known)).collect()] == [("und", 0.0)] * 2


def test_filters_judge_rows_and_keep_their_columns(spark):
    """Rows without an id or with the same one, and columns named like those used inside; all made up."""
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("aeiorstln", k=6)) for _ in range(90))
    a, b, c, d = (text() for _ in range(4))
    rows = [(1, a), (1, b), (2, a + " more"), (None, c), (None, c + " more"), (None, d), (None, a), (3, None), (4, ""), (1, b), (5, "# $ " * 60)]
    names = ["source", "size", "copies", "row_key", "component", "doc", "key", "_row", "_id", "_group", "_kept", "had"]
    docs = spark.createDataFrame([(k, x, *[f"{name} {x}" for name in names]) for k, x in rows], "doc_id bigint, text string, " + ", ".join(f"{x} string" for x in names))
    whole = lambda found: all(r[name] == f"{name} {r['text']}" for r in found for name in names)

    found = shingle_join.keep_one_of_each(docs, size=5, percent=80).collect()
    kept = collections.Counter((r["doc_id"], r["text"]) for r in found)
    assert whole(found) and docs.columns == list(found[0].asDict())
    assert sum(kept[None, x] for x in (c, c + " more")) == 1
    assert {k: n for k, n in kept.items() if k[1] not in (c, c + " more")} == {k: 1 for k in [(1, a), (1, b), (None, d), (3, None), (4, ""), (5, "# $ " * 60)]}

    found = quality_votes.keep_good(docs).collect()
    assert whole(found) and sorted((last(r["doc_id"]), r["text"]) for r in found) == sorted({(last(k), x) for k, x in rows if x and len(x) > 300})
    assert whole(source_mix.mix_documents(docs).collect())

    found = repeated_passages.remove_repeats(docs.where("doc_id in (1, 2, 3)").dropDuplicates(["text"])).collect()
    assert {r["_id"]: r["text"] for r in found} == {f"_id {a}": a, f"_id {b}": b, f"_id {a} more": " more", "_id None": None}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for made in (shingle_join.group_similar(none), repeated_passages.measure_repeats(none), quality_votes.score_quality(none), source_mix.mix_documents(none)):
        assert made.count() == 0
