"""Benchmark passages inside training documents, found by spaced seeds.

A seed mask names the words of a nine-word span that are hashed; the others may differ. The two masks
below together leave a hit in any 15 words of which any three were replaced. Items of fewer than 15 words
are also sought by runs of four words. Hashes of all spans of the documents are joined to those of the
benchmark, and each hit is verified on every window of 15 words that holds it: in one of them, at least
80% of the words must stand at the same places. Everything is built from SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scripts import UNSPACED
from .storage import saved

SPAN = 9
MASKS = ((0, 1, 2, 6, 8), (0, 3, 6, 7, 8))
WINDOW_WORDS = 15
MIN_SHARE = 0.8
#: Items of fewer than WINDOW_WORDS words are compared whole. With a fifth of the words replaced, a run of RUN words or
#: a mask still hits if they have WORD_FOR_WORD words or more; shorter ones must stand there word for word.
RUN = 4
WORD_FOR_WORD = 8
#: The words of a span that each kind of seed hashes: the masks, then runs of 1 to RUN words.
SHAPES = (*MASKS, *[tuple(range(n)) for n in range(1, RUN + 1)])
#: Words of a document that travel together with each of their spans, beside a margin that holds any window around one.
BLOCK, MARGIN = 300, 2 * WINDOW_WORDS
#: Benchmark spans per pass over the documents; a row is about 120 bytes, so a pass broadcasts up to 60 MB.
SPANS_AT_ONCE = 500_000


def word_hashes(text: str) -> Column:
    """32-bit hashes of the text's lower-case words, in order; letters and digits make words, and so does each
    letter of a script without spaces."""
    lower = F.lower(F.coalesce(F.col(text), F.lit("")))
    # Texts of single bytes alone have no such letters, and splitting them is faster.
    spaced = F.filter(F.split(lower, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    mixed = F.regexp_extract_all(lower, F.lit(rf"[{UNSPACED}&&[\p{{L}}\p{{N}}]]|[\p{{L}}\p{{N}}&&[^{UNSPACED}]]++"), F.lit(0))
    return F.transform(F.when(F.octet_length(lower) == F.length(lower), spaced).otherwise(mixed), lambda w: F.hash(w))


def seeds(hashes: Column, shapes: list[int]) -> Column:
    """For each of ``shapes`` (numbers in SHAPES), one hash per word: that of the span that begins there, null where
    the text ends before it."""
    def under(number: int) -> Column:
        shape = SHAPES[number]
        return F.transform(hashes, lambda _, i: F.when(i + shape[-1] < F.size(hashes), F.xxhash64(F.lit(number), *[F.get(hashes, i + o) for o in shape])))

    return F.concat(*[under(k) for k in shapes])


def benchmark_spans(benchmark: DataFrame, item: str = "item_id") -> DataFrame:
    """``seed``, its ``shape``, the item, and ``window``: the hashes of all words that a window around the span can
    hold, which begin ``back`` words before it."""
    items = benchmark.select(F.col(item).alias("item"), word_hashes("text").alias("h")).withColumn("n", F.size("h"))
    spans = items.select("item", "h", "n", F.posexplode(seeds(F.col("h"), list(range(len(SHAPES))))).alias("k", "seed"))
    spans = spans.withColumns({"at": F.col("k") % F.col("n"), "shape": F.floor(F.col("k") / F.col("n")).cast("int")})
    short = F.col("n") < WINDOW_WORDS
    run = short & (F.col("shape") == len(MASKS) - 1 + F.least("n", F.lit(RUN)))
    spans = spans.filter(F.col("seed").isNotNull() & ((F.col("shape") < len(MASKS)) | run))
    begin = F.when(short, F.lit(0)).otherwise(F.greatest(F.col("at") - (WINDOW_WORDS - SPAN), F.lit(0)))
    window = F.slice("h", begin + 1, F.when(short, F.col("n")).otherwise(F.col("at") + WINDOW_WORDS - begin))
    return spans.select("seed", "shape", "item", (F.col("at") - begin).alias("back"), window.alias("window")).distinct()


def best_share(hashes: Column, begin: Column, window: Column) -> Column:
    """The greatest share of words in place, over all runs of WINDOW_WORDS words of ``window`` laid on ``hashes`` at ``begin``."""
    same = F.transform(window, lambda w, i: F.coalesce(F.get(hashes, begin + i) == w, F.lit(False)).cast("long"))

    def most(bits: Column) -> Column:
        return F.greatest(*[F.bit_count(F.shiftright(bits, i).bitwiseAND(F.lit((1 << WINDOW_WORDS) - 1))) for i in range(WINDOW_WORDS - SPAN + 1)])

    # One bit per word; places past either end count as words that differ.
    found = F.aggregate(same, F.lit(0).cast("long"), lambda bits, x: bits * 2 + x, most)
    return found / F.least(F.size(window), F.lit(WINDOW_WORDS))


def blocks(hashes: Column) -> Column:
    """The words in pieces of BLOCK words and a margin on both sides, so that long texts cost no more a word than short
    ones. Every window lies whole in one of them."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - 1, F.lit(0)), F.lit(BLOCK))
    return F.transform(starts, lambda at: F.slice(hashes, F.greatest(at - MARGIN, F.lit(0)) + 1, BLOCK + MARGIN + F.least(at, F.lit(MARGIN))))


def find_contamination(documents: DataFrame, benchmark: DataFrame, item: str = "item_id") -> DataFrame:
    """``doc_id``, the benchmark item, and ``share``: the greatest share of a window's words found in place.

    One row per document and item that share a passage. Null and empty texts match nothing. Items of a few
    words are found wherever these stand, also in ordinary phrases. Repeated rows give one result. An empty
    benchmark or table gives no rows; other columns are ignored.
    """
    spans, _ = saved(benchmark_spans(benchmark, item), "benchmark-spans")
    passes = max(1, -(-spans.count() // SPANS_AT_ONCE))
    shapes = sorted(r.shape for r in spans.select("shape").distinct().collect()) or [0]
    docs = documents.select("doc_id", word_hashes("text").alias("h")).select("doc_id", F.explode(blocks(F.col("h"))).alias("h"))
    docs = docs.select("doc_id", "h", F.posexplode(seeds(F.col("h"), shapes)).alias("k", "seed"))

    def matches(part: DataFrame) -> DataFrame:
        hits = docs.join(F.broadcast(part), "seed")
        share = best_share(F.col("h"), F.col("k") % F.size("h") - F.col("back"), F.col("window"))
        found = hits.select("doc_id", "item", share.alias("share"), F.size("window").alias("n"))
        return found.filter(F.col("share") >= F.when(F.col("n") < WORD_FOR_WORD, 1.0).otherwise(MIN_SHARE)).drop("n")

    parts = [spans.filter(F.pmod(F.xxhash64("seed", "item"), F.lit(passes)) == k) for k in range(passes)]
    found = reduce(DataFrame.unionAll, [matches(p) for p in parts])
    return found.groupBy("doc_id", F.col("item").alias(item)).agg(F.max("share").alias("share"))
