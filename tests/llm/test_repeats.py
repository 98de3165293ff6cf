"""Repeated passages against a brute-force version. All texts are made up for the tests."""

import hashlib
import random

import numpy as np

from launchlens.llm import queries, repeats


def brute_force(rows, window):
    """{doc_id: (number of words, kept words)} by comparing every run of words with every earlier document."""
    split = {i: (t or "").encode().split() for i, t in rows}
    runs = {i: {tuple(w[k:k + window]) for k in range(len(w) - window + 1)} for i, w in split.items()}
    out = {}
    for i, w in split.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if any(tuple(w[k:k + window]) in runs[j] for j in runs if j < i):
                gone.update(range(k, k + window))
        out[i] = (len(w), [x for k, x in enumerate(w) if k not in gone])
    return out


def corpus(seed=5, n=60):
    rng = random.Random(seed)
    draw = lambda k: [rng.choice(["ba", "ke", "li", "no se", "É", "x\x1cy"]) + str(rng.randrange(30)) for _ in range(k)]
    shared = [draw(rng.randint(13, 70)) for _ in range(4)]
    texts = [None, "", " \t\r\n", "a b c", "loop " * 60, "loop " * 13, "loop " * 12, " ".join(draw(3000))]
    for _ in range(n):
        parts = [draw(rng.randint(0, 30)), rng.choice(shared), draw(rng.randint(0, 9)), rng.choice(shared)[rng.randrange(5):]]
        texts.append(rng.choice([" ", "\n", " \t "]).join(chain_words(parts)))
    texts += [texts[-1], texts[-1], texts[7]]
    ids = rng.sample(range(-50, 1000), len(texts))
    return list(zip(ids, texts))


def chain_words(parts):
    return [w for p in parts for w in p]


def test_removes_what_earlier_documents_hold(spark, tmp_path):
    rows = corpus()
    expected = brute_force(rows, 13)
    assert sum(len(k) < n for n, k in expected.values()) > 40
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, hashes string, n_words int").repartition(5)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in repeats.remove_repeats(frame).collect()}
    assert {i: (r.n_words, r.text.encode().split(b" ") if r.text else []) for i, r in got.items()} == expected
    for i, r in got.items():
        assert r.n_removed == sum(s.end - s.start for s in r.removed) == r.n_words - len(expected[i][1])
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))
    digests = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert digests == {i: (n, n - len(k), hashlib.sha256(b" ".join(k)).hexdigest()) for i, (n, k) in expected.items()}


def test_small_ranges_and_groups_change_nothing(spark, monkeypatch):
    rows = corpus(6, 30)
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(repeats, "BYTES_A_RANGE", 500)
    got = {r.doc_id: r.n_removed for r in repeats.remove_repeats(frame, 5).collect()}
    assert got == {i: n - len(k) for i, (n, k) in brute_force(rows, 5).items()}


def test_odd_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(20))
    frame = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text), (4, text)], "doc_id long, text string")
    assert sorted((r.doc_id or -1, r.n_removed) for r in repeats.remove_repeats(frame).collect()) == [(-1, 0), (-1, 0), (3, 0), (3, 0), (4, 20)]
    assert repeats.remove_repeats(frame.limit(0)).collect() == []


def test_rolling_hash_depends_on_the_run_only():
    words = np.random.default_rng(1).integers(0, 2 ** 63, 500).astype(np.uint64)
    hashes = repeats.window_hashes(words, 13)
    assert len(hashes) == 488 and len(set(hashes.tolist())) == 488
    assert all(repeats.window_hashes(words[k:k + 13], 13)[0] == hashes[k] for k in range(0, 488, 37))
