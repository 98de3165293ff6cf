"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

import math
import os
import random
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from launchlens.llm import boilerplate, contamination, huffman, language, lengths, mixture, mtree, queries, sharding, simhash, tokens, toxicity

DOCS = "doc_id long, text string, lang string, source string, shard string, score double"


def documents(spark, texts, langs=None, sources=None):
    """Documents with extra columns whose names operators use for results."""
    rows = [(i, t, (langs or ["en"] * len(texts))[i], (sources or ["a"] * len(texts))[i], "x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n, stems="ba ke li mo nu ra se ti vo za".split()):
    return [("".join(rng.choice(stems) for _ in range(rng.randint(1, 4)))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


ODD_TEXTS = ["", None, " ", "a  b", "a   b", "x ", "a\n b\n \n c", "\t\ta", "naïve café  ", "<|endoftext|> end", "it's 12,5 %", "x" * 5000, "same text", "same text"]


def test_words_encode_like_whole_texts(vocabulary):
    encoder = tokens.TextEncoder(vocabulary, remembered=50)
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + [rng.choice([" ", "  ", "\n", " \n "]).join(words(rng, 40)) for _ in range(20)]
    expected = [np.array(encoder._tokenizer.encode(t, add_special_tokens=False).ids, dtype=encoder.dtype).tobytes() for t in texts]
    assert list(encoder.encode(texts)) == expected


def test_words_around_line_breaks_are_known_words(vocabulary):
    class Counting:
        sent: list[str] = []

        def encode_batch_fast(self, texts, **options):
            self.sent += texts
            return tokenizer.encode_batch_fast(texts, **options)

    encoder = tokens.TextEncoder(vocabulary)
    tokenizer, encoder._tokenizer = encoder._tokenizer, Counting()
    text = " ".join(f"{a}.\n{b}" for a, b in combinations(["one", "two", "three", "four", "five"], 2))
    assert next(encoder.encode([text])) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=encoder.dtype).tobytes()
    assert sorted(Counting.sent) == ["\n", "."]


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([5, 9, 12, 13, 16, 45, 0, 3])
    assert (huffman.code_lengths(counts) * counts).sum() == 8 + 17 + 25 + 33 + 58 + 103  # the sums of each merge
    skewed = np.array([1 << i for i in range(20)])
    bits = huffman.code_lengths(skewed, 6)
    assert bits.max() == 6 and sum(2.0 ** -b for b in bits.tolist()) == 1
    with pytest.raises(ValueError):
        huffman.code_lengths(skewed, 4)


def test_token_files_round_trip(spark, vocabulary):
    texts = [*ODD_TEXTS, " ".join(words(random.Random(2), 4000))]
    df = documents(spark, texts).orderBy(F.desc("doc_id"))
    folder = huffman.write_token_files(df, vocabulary)
    got = huffman.read_token_files(spark, folder).orderBy("doc_id").collect()
    encoder, start = tokens.TextEncoder(vocabulary), 0
    for row, text in zip(got, texts, strict=True):
        ids = [*encoder._tokenizer.encode(text or "", add_special_tokens=False).ids, tokens.END_ID]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, dtype="<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    sums = {r.doc_id: r.ids_crc32 for r in huffman.token_digests(spark, folder).collect()}
    assert sums == {r.doc_id: zlib.crc32(bytes(r.ids)) for r in got}
    assert huffman.token_digests(spark, huffman.write_token_files(df.limit(0), vocabulary)).count() == 0


def test_language_by_rank_order(spark):
    rng = random.Random(3)
    kinds = {"aa": "ba ke li mo nu".split(), "bb": "sch ung ein ver".split()}
    texts, langs = [], []
    for i in range(60):
        lang = ("aa", "bb")[i % 2]
        texts.append(" ".join(words(rng, 30, kinds[lang])))
        langs.append(lang)
    df = documents(spark, [*texts, None, "12 %% 7", ""], [*langs, "aa", None, "bb"])
    learned = language.learn_profiles(df.filter("doc_id < 40"))
    got = {r.doc_id: (r.lang_pred, r.lang_score) for r in language.identify_language(df, learned).collect()}
    assert all(got[i][0] == langs[i] and 0 <= got[i][1] <= 1 for i in range(60))
    assert [got[i] for i in (60, 61, 62)] == [("und", 0.0)] * 3
    nothing = language.identify_language(df, language.learn_profiles(df.limit(0)))
    assert nothing.filter("lang_pred <> 'und'").count() == 0


def test_counting_ngrams_takes_no_more_memory_for_more_texts():
    texts = [" ".join(words(random.Random(i % 7), 2000, ["ba", "ke", "li", "mo", "nu"])) for i in range(700)]
    tracemalloc.start()
    grams, counts = language.total_counts(texts, letters_at_once=50_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    whole, n = language.gram_counts(" ".join(texts))
    assert peak < 10_000_000 and grams.tolist() == whole.tolist()
    # Only n-grams across two texts may be counted apart.
    assert np.abs(counts - n).max() <= 200


def test_top_products_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-50, 50, (700, 6))
    vectors[100:300] = vectors[100]  # ties
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 6), (902, [])], "vec_id long, v array<long>")
    got = mtree.top_products(df, df.filter("vec_id % 50 = 0"), 10)
    expected = []
    for q in range(0, 700, 50):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:10]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, got.collect())) == expected
    assert mtree.top_products(df.limit(0), df.limit(0)).count() == 0
    # One tree with many small pages gives the same.
    monkeypatch.setattr(mtree, "LEAF_SIZE", 8)
    tree = mtree.MTree(np.arange(700), vectors, int((vectors ** 2).sum(axis=1).max()))
    for q in range(0, 700, 50):
        best = []
        tree.search(vectors[q], q, 10, best)
        assert [(q, n + 1, -i, s) for n, (s, i) in enumerate(best)] == [r for r in expected if r[0] == q]


def test_usable_vectors(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, None), (3, [float("nan")]), (4, [float("inf")]), (5, [None]), (6, [])], "i int, v array<float>")
    assert [r.i for r in df.filter(mtree.usable(F.col("v"))).collect()] == [1]


def test_linked_fingerprints_equal_brute_force(spark):
    rng = random.Random(5)
    fps = {rng.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for x in list(fps):
        for bits in (1, 2, 3, 4):
            fps.add(x ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = {x - (1 << 64) if x >> 63 else x: x for x in fps}
    df = spark.createDataFrame([(s,) for s in signed], "fp long")
    got = {tuple(sorted((signed[r.a], signed[r.b]))) for r in simhash.linked_fingerprints(df).collect()}
    assert got == {tuple(sorted(p)) for p in combinations(fps, 2) if (p[0] ^ p[1]).bit_count() <= 3}


def test_fingerprint_search_sends_no_copies_through_the_driver(spark, tmp_path):
    spark.range(1000).select((F.xxhash64("id")).alias("fp")).write.parquet(str(tmp_path / "fingerprints"))
    links = simhash.linked_fingerprints(spark.read.parquet(str(tmp_path / "fingerprints")))
    links.collect()
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_groups(spark):
    rng = random.Random(6)
    base = words(rng, 400)
    near = [*base[:-1], "changed"]
    texts = [" ".join(words(rng, 300)), " ".join(base), " ".join(near), " ".join(base).upper(), None, "", " \n"]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}
    assert simhash.near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0


def test_near_duplicate_groups_are_not_broadcast(spark):
    texts = [" ".join(words(random.Random(i // 2), 50)) for i in range(40)]
    groups = simhash.near_duplicate_groups(documents(spark, texts))
    groups.collect()
    plan = groups._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_fingerprint_bits_by_hand():
    from xxhash import xxh64_intdigest
    shingles = [b"a b c", b"b c d", b"c d e"]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(b" A b\tC\nd  e ") == expected
    assert simhash.fingerprint(b"One two") == xxh64_intdigest(b"one two", 42)


def test_mixture_reaches_targets(spark):
    texts = ["w " * n for n in range(20, 220)] + [None, ""]
    df = documents(spark, texts, [("en", "de", None)[i % 3] for i in range(202)], [("big", "big", "small")[i % 7 % 3] for i in range(202)])
    targets = {"source": spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0)], "source string, share double")}
    rows = mixture.sample_to_targets(df, targets).collect()
    by_source = {s: sum(r.n_tokens * r.probability for r in rows if r.source == s) for s in ("big", "small")}
    assert len(rows) == 202 and math.isclose(by_source["big"], by_source["small"], rel_tol=1e-4)
    assert max(r.probability for r in rows) == 1 and all(r.sampled for r in rows if r.probability == 1)
    assert mixture.sample_to_targets(df.limit(0)).count() == 0


def test_rare_values_do_not_thin_out_the_mixture(spark):
    usual = ["word " * 5000] * 100
    langs, sources = [("en", "de")[i % 5 == 0] for i in range(100)], [f"s{i % 5}" for i in range(100)]

    def kept(texts, langs, sources):
        rows = mixture.sample_to_targets(documents(spark, texts, langs, sources)).collect()
        return sum(r.n_tokens * r.probability for r in rows) / sum(r.n_tokens for r in rows)

    # One short text without a source or language, and one in a language that its source never has otherwise.
    odd = kept([*usual, "one", "two"], [*langs, None, "en"], [*sources, None, "s0"])
    assert kept(usual, langs, sources) > 0.5 and odd > 1 / mixture.MOST_GAIN ** 3


def test_topics_and_word_counts(spark):
    texts = ["The court sat", "A new compiler", "Best price", "a vaccine", "One molecule", "naïve café  au lait", "我们 去北京 ok", "ไป", "", None]
    got = mixture.sample_to_targets(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.topic for r in got] == ["law", "computing", "commerce", "health", "science", *["general"] * 5]
    assert [r.n_tokens for r in got] == [3, 3, 2, 2, 2, 4, 6, 2, 0, 0]


def test_boilerplate_by_host(spark):
    pages = [(i, "big", ["menu", f"text {i}", "menu"] if i % 2 else [f"text {i}"]) for i in range(40)]
    pages += [(100, "small", ["menu", "own"]), (101, None, None), (102, None, [])]
    df = spark.createDataFrame(pages, "page_id long, host string, lines array<string>")
    got = {r.page_id: (r.lines, r.dropped) for r in boilerplate.drop_boilerplate(df, 0.3, 5).collect()}
    assert got[1] == (["text 1"], 2) and got[2] == (["text 2"], 0)
    assert got[100] == (["menu", "own"], 0) and got[101] == ([], 0) and got[102] == ([], 0)
    html = spark.createDataFrame([("<p>One <b>two</b></p><script>x</script><div>Three<br>four</div>", "http://u@Site.org:80/a"), (None, None)], "html string, url string")
    seen = html.select(boilerplate.visible_lines("html").alias("l"), boilerplate.host_of("url").alias("h")).collect()
    assert [tuple(r) for r in seen] == [(["One two", "Three", "four"], "site.org"), ([], "")]


def test_boilerplate_of_small_sites(spark):
    pages = [(i, "three", ["menu", f"text {i}"]) for i in range(3)] + [(i, "four", ["menu"] if i < 13 else ["own"]) for i in range(10, 14)]
    df = spark.createDataFrame(pages, "page_id long, host string, lines array<string>")
    got = {r.page_id: r.lines for r in boilerplate.drop_boilerplate(df).collect()}
    assert got == {0: ["text 0"], 1: ["text 1"], 2: ["text 2"], 10: ["menu"], 11: ["menu"], 12: ["menu"], 13: ["own"]}


def test_contamination_tolerates_replaced_words(spark):
    rng = random.Random(7)
    item = [f"w{i}" for i in range(15)]
    long_item = words(rng, 60, [f"q{i}" for i in range(40)])
    texts, expected = [], set()
    for i, places in enumerate(random.Random(8).sample(list(combinations(range(15), 3)), 40)):
        texts.append(" ".join(["before", *["other" if k in places else w.upper() for k, w in enumerate(item)], "after."]))
        expected.add((i, 1))
    texts += [" ".join(long_item[20:40]), " ".join(item[:6]), None, "", " ".join(words(rng, 500))]
    expected.add((40, 2))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long_item)), (3, None), (4, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.find_contamination(documents(spark, texts), benchmark).collect()}
    assert got == expected
    assert contamination.find_contamination(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_contamination_inside_long_items_and_of_short_ones(spark):
    long_item = [f"w{i}" for i in range(40)]
    items, texts, expected = [(0, " ".join(long_item))], [], set()
    for places in combinations(range(15), 3):
        texts.append(" ".join(["x", *["other" if k in places else w for k, w in enumerate(long_item[12:27])], "y"]))
        expected.add((len(texts) - 1, 0))
    for n in (1, 3, 5, 8, 9, 10, 11, 12, 13, 14):
        item = [f"s{n}w{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        for places in combinations(range(n), n // 5 if n >= 8 else 0):
            texts.append(" ".join(["x", *["other" if k in places else w for k, w in enumerate(item)]]))
            expected.add((len(texts) - 1, n))
    items.append((99, "北京是中国的首都吗"))
    texts += ["他问北京是中国的首都吗。", "北京是首都"]
    expected.add((len(texts) - 2, 99))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.find_contamination(documents(spark, texts), benchmark).collect()}
    assert got == expected


def test_rare_languages_get_a_profile(spark):
    df = documents(spark, [f"common text {i}" for i in range(3000)] + ["seldom"], ["en"] * 3000 + ["xx"])
    assert {r.lang for r in language.learn_profiles(df, 10).select("lang").distinct().collect()} == {"en", "xx"}


def test_one_row_of_each_group_stays_without_and_with_repeated_ids(spark):
    rng = random.Random(12)
    one, two, three = (" ".join(words(rng, 200)) for _ in range(3))
    rows = [(None, one), (None, two), (5, two), (7, three), (7, three), (7, three)]
    df = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    got = corpus_pipeline.keep_one_of_each_group(spark, df, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, one), (5, two), (7, three)]


def test_totals_by_limit_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lengths, "BAND", 16)
    sizes = [random.Random(9 + i).randint(0, 90) for i in range(300)]
    histogram = lengths.length_histogram(spark.createDataFrame([(n,) for n in sizes], "n_tokens long"))
    rows = lengths.totals_by_limit(histogram).collect()
    assert {r.context_limit for r in rows} == set(sizes)
    for r in rows:
        fit = [n for n in sizes if n <= r.context_limit]
        assert (r.longer, r.tokens_within, r.tokens_cut) == (300 - len(fit), sum(fit), sum(min(n, r.context_limit) for n in sizes))
        assert math.isclose(r.within, len(fit) / 300)


def test_encoded_lengths(spark, vocabulary):
    got = {r.doc_id: r.n_tokens for r in lengths.encoded_lengths(documents(spark, [None, "", "one two"]), vocabulary).collect()}
    assert got == {0: 0, 1: 0, 2: 2}


def test_lexicon_matches_one_edit():
    lexicon = toxicity.Lexicon(["grubble$", "snork", "zap"])

    def near(a, b):
        if abs(len(a) - len(b)) > 1:
            return False
        return any(b == a[:i] + c + a[i + d:] for i in range(len(a) + 1) for d in (0, 1) for c in ("", *set(b)))

    rng = random.Random(10)
    for _ in range(300):
        word = list("grubble")
        for _ in range(rng.randint(0, 2)):
            word[rng.randrange(len(word))] = rng.choice(["", "x", "b", "ll"])
        text = "".join(word)
        assert (lexicon.match(text) is not None) == near("grubble", text), text
    assert lexicon.match("snorking") == (1, 0) and lexicon.match("snirking") == (1, 1)
    assert lexicon.match("zapped") == (2, 0) and lexicon.match("zip") is None


def test_digits_and_signs_inside_words_count_as_one_edit():
    # Made-up words stand for insults.
    scorer = toxicity.Scorer(["grubble$"], [(1.0, 1.0)], (0.0, 0.0))
    for text in ("gru8ble", "(gru*ble)!", "gru$ble,", "you/gru8ble", "gr.ubble"):
        assert scorer.hits(text) == {(0, 1): False}, text
    assert scorer.hits("well-grubble 2") == {(0, 0): False} and not scorer.hits("gr8bl3 12 a-b")


def test_toxicity_is_learned_and_quotation_counts_less(spark):
    rng = random.Random(11)
    texts = [" ".join([*words(rng, 20), "you", "grubble" if i % 4 == 0 else "fine", *words(rng, 20)]) for i in range(200)]
    df = documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.learn_scorer(df)
    asked = documents(spark, ["you grubbel and gruble fool", 'he wrote "what a grubble" in the letter', "a fine day", None, "you are a grubble"])
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(asked, model).collect()}
    assert got[4] > 0.7 > got[1] > got[2] == got[3] and got[0] > got[2]
    assert toxicity.score_toxicity(asked, toxicity.learn_scorer(df.limit(0))).filter("toxicity > 0.7").count() == 0


def test_shards_move_only_to_the_new_one(spark):
    df = spark.range(4000).select(F.when(F.col("id") < 3990, F.col("id")).alias("key"), F.lit("x").alias("slot"))
    placed = sharding.assign_shards(df, "key", [1.0, 1.0, 2.0]).withColumn("grown", sharding.shard_of(F.col("key"), [1.0, 1.0, 2.0, 1.0])).collect()
    assert len(placed) == 4000 and all(r.grown in (r.shard, 3) for r in placed)
    sizes = [sorted(r.slot for r in placed if r.shard == s) for s in range(3)]
    assert all(s == list(range(len(s))) for s in sizes) and abs(len(sizes[2]) - 2000) < 150
    with pytest.raises(ValueError):
        sharding.assign_shards(df, "key", [])


def test_raking_equals_plain_proportional_fitting(spark):
    rng = np.random.default_rng(20)
    tokens = rng.integers(1, 1000, (4, 3, 5)).astype(float) * (rng.random((4, 3, 5)) < 0.7)
    tokens[0, 0] = tokens[1, 1] = 5000  # sources and languages go together
    cells = [(f"s{i}", f"l{j}", f"t{k}", int(tokens[i, j, k])) for i, j, k in zip(*np.nonzero(tokens))]
    shares = {"source": rng.random(4), "lang": rng.random(3), "topic": rng.random(5)}
    targets = {d: spark.createDataFrame([(f"{d[0]}{i}", float(x)) for i, x in enumerate(v)], f"{d} string, share double") for d, v in shares.items()}
    got = {(r.source, r.lang, r.topic): r.factor for r in mixture.rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), targets).collect()}
    fitted = tokens / tokens.sum()
    for _ in range(2000):
        for axis, v in enumerate(shares.values()):
            others = tuple({0, 1, 2} - {axis})
            fitted *= np.expand_dims(v / v.sum() / fitted.sum(others), others)
    for (s, l, t, n) in cells:
        assert math.isclose(got[s, l, t], fitted[int(s[1]), int(l[1]), int(t[1])] * tokens.sum() / n, rel_tol=1e-3, abs_tol=1e-5)


def test_default_targets_move_the_shares(spark):
    sources = ["big"] * 90 + ["small"] * 10
    rows = mixture.sample_to_targets(documents(spark, ["one two three four"] * 100, ["en"] * 100, sources)).collect()
    chance = {r.source: r.probability for r in rows}
    assert chance["small"] == 1 and 0.4 < chance["big"] < 0.6
    unnamed = spark.createDataFrame([(None, f"text {i}", "en", "small" if i % 50 == 0 else "big") for i in range(1000)], "doc_id long, text string, lang string, source string")
    assert 300 < mixture.sample_to_targets(unnamed).filter("sampled").count() < 800  # drawn one by one


def test_copies_of_an_article_are_no_boilerplate(spark):
    pages = [(i, "three", ["A", "long", "article"]) for i in range(3)] + [(10 + i, "big", ["menu", "copied text"]) for i in range(6)]
    pages += [(20 + i, "big", ["menu", f"text {i}"]) for i in range(14)]
    df = spark.createDataFrame(pages, "page_id long, host string, lines array<string>")
    got = {r.page_id: r.lines for r in boilerplate.drop_boilerplate(df).collect()}
    assert got == {i: [x for x in lines if x != "menu"] for i, _, lines in pages}
    assert boilerplate.drop_boilerplate(df.limit(0)).collect() == []


def test_boilerplate_lists_too_long_to_send(spark, monkeypatch):
    monkeypatch.setattr(boilerplate, "LINES_TO_SEND", 0)
    test_copies_of_an_article_are_no_boilerplate(spark)
    test_boilerplate_by_host(spark)


def test_contamination_anywhere_in_a_long_text(spark):
    item = [f"w{i}" for i in range(15)]
    texts = [" ".join(["x"] * at + [w if k % 6 else "other" for k, w in enumerate(item)] + ["y"] * (900 - at)) for at in range(270, 330, 3)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.share for r in contamination.find_contamination(documents(spark, texts), benchmark).collect()}
    assert got == dict.fromkeys(range(len(texts)), 12 / 15)


def test_no_letter_means_no_language(spark):
    learned = language.learn_profiles(documents(spark, ["plain words"] * 9))
    got = language.identify_language(documents(spark, ["❤️ 12", "é", "12"]), learned).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und", "en", "und"]


def test_repeated_query_ids_are_searched_once(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(12)], "vec_id long, v array<long>")
    queries_ = vectors.filter("vec_id = 3")
    got = mtree.top_products(vectors, queries_.union(queries_)).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [11, 10, 9, 8, 7, 6, 5, 4, 2, 1]


def test_document_shards_report_sizes_and_checksums(spark, tmp_path):
    texts = ["é", None, "", "same", "same"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_shards(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        assert (got[i]["size"], got[i].text_crc32, got[i].law) == (len(raw) + 16, zlib.crc32(raw), "key")
        assert 0 <= got[i].shard < 40 and got[i].grown_shard in (got[i].shard, 40)
