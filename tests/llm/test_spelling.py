"""Spelling variants against a brute-force version. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from launchlens.llm import spelling


def one_edit(word):
    letters = "abcdefghijklmnopqrstuvwxyzéãñÉÃÑ"
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return near - {word}


def brute_force(texts):
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in one_edit(w) if v in counts] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) if v else None for w, v in near.items()}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def made_up_texts(seed, n):
    rng = random.Random(seed)
    stems = ["".join(rng.choice("aeiounrstélcydbz") for _ in range(rng.randint(4, 9))) for _ in range(40)]
    pool = stems * 20
    for w in stems:
        for v in rng.sample(sorted(one_edit(w.lower())), 12):
            pool += [v] * rng.randint(1, 9)
            pool += rng.sample(sorted(one_edit(v)), 2) * 3
    rng.shuffle(pool)
    return [" ".join(pool[k::n]).title() if k % 2 else "-".join(pool[k::n]) for k in range(n)] + [None, "", "12 !?", "x" * 3000 + " " + "x" * 3001, "ÉCOLE école " * 3] + ["x" * 3000] * 2 + ["x" * 3001] * 7


def test_near_words_forms_and_roots(spark):
    texts = made_up_texts(4, 30)
    expected = brute_force(texts)
    assert sum(v[0] is not None for v in expected.values()) > 50 and any(v[1] != v[0] for v in expected.values() if v[0])
    frame = spark.createDataFrame([(t, "a", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(frame).collect()}
    assert got == expected
    assert spelling.spelling_variants(frame.limit(0)).collect() == []


def test_small_blocks_and_single_words(monkeypatch):
    monkeypatch.setattr(spelling, "PAIRS_AT_ONCE", 7)
    vectors = np.random.default_rng(3).integers(0, 3, (60, 4))
    zero, one = np.zeros(60, np.int64), np.ones(60, np.int64)
    found = [(int(a), int(b)) for x, y in spelling.search(zero, vectors, (np.arange(60), zero, one, one)) for a, b in zip(x, y)]
    change = vectors[None] - vectors[:, None]
    near = (np.maximum(change, 0).sum(2) <= 1) & (np.maximum(-change, 0).sum(2) <= 1)
    assert sorted(found) == sorted(zip(*(x.tolist() for x in np.nonzero(near))))
