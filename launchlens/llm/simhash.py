"""Near-duplicate groups by SimHash fingerprints, searched with anchor points of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in one of their
halves. Each half is matched through anchors: the words of a code that covers all 32-bit words at
distance 1 (a perfect Hamming code on 31 bits, and both values of the last bit). A half is at home at its
nearest anchor. A half one bit away lies within the covering radius plus that one bit, so copies of it go
to every anchor within distance 2, and fingerprints are compared only where a home and a copy meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from .storage import saved
from .workers import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: each bit is 1 where more than half of the shingles' hashes have it.

    A-Z are lower-cased and words end at ASCII white space. Fewer words than a shingle count as one
    shingle; no word gives 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    line, n = b" ".join(words), max(0, len(words) - shingle_words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:n].tolist()]
    hashes = [xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts, (ends[len(words) - n - 1:] - 1).tolist())]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint of the whole ``text`` as a signed 64-bit integer."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, shingle_words) for x in batch["text"].to_pylist()], dtype=np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, fp long")


def _syndrome(half: Column) -> Column:
    """Which of the 31 coded bits (from 1) leads to the code word at distance 1; 0 for a code word."""
    out = F.lit(0).cast("long")
    for j in range(5):
        mask = sum(1 << (i - 1) for i in range(1, 32) if i >> j & 1)
        out = out + F.bit_count(half.bitwiseAND(F.lit(mask))).cast("long") % 2 * (1 << j)
    return out


def _flip(position: Column) -> Column:
    """The word with one bit at ``position`` (from 1), or none at 0."""
    return F.when(position == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), (position - 1).cast("int")))


def home_anchor(half: Column) -> Column:
    """The anchor nearest to a 32-bit half."""
    return half.bitwiseXOR(_flip(_syndrome(half)))


def anchors_near(half: Column) -> Column:
    """All anchors within distance 2 of a half: its home, two flips that make a code word, and the free bit."""
    syndrome = _syndrome(half)
    pairs = F.transform(F.sequence(F.lit(1).cast("long"), F.lit(31).cast("long")),
                        lambda i: half.bitwiseXOR(_flip(i)).bitwiseXOR(_flip(i.bitwiseXOR(syndrome))))
    return F.array_distinct(F.concat(pairs, F.array(home_anchor(half).bitwiseXOR(F.lit(1 << 31)))))


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct ``fp`` that differ in at most MAX_BITS bits; a pair may come twice.

    The join is always a merge join: Spark takes the copies, over 60 for each fingerprint, for as small as the
    fingerprints themselves, and would broadcast them through the driver.
    """
    halves = distinct.select("fp", F.posexplode(F.array(
        F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fp", 32))).alias("side", "half"))
    side = F.col("side").cast("long") * (1 << 32)
    homes = halves.select((home_anchor(F.col("half")) + side).alias("anchor"), F.col("fp").alias("a"))
    copies = halves.select("side", F.col("fp").alias("b"), F.explode(anchors_near(F.col("half"))).alias("near")).select(
        (F.col("near") + side).alias("anchor"), "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
    return homes.join(copies.hint("merge"), (homes["anchor"] == copies["anchor"]) & close).select("a", "b")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``: the least doc_id that links of MAX_BITS bits lead to.

    Texts are used whole. A null, empty or blank text has fingerprint 0 and is linked like any other;
    repeated rows stay repeated; other columns are ignored. Equal fingerprints are merged before the
    search, so a text with very many copies costs no more than one.
    """
    rows, _ = saved(fingerprints(documents, shingle_words), "fingerprints")
    distinct, _ = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    links = linked_fingerprints(distinct)
    # Merge joins, as fingerprints take several times as much memory in a broadcast as they do on disk.
    labels = components(links.union(links.select("b", "a")).distinct()).hint("merge")
    least = distinct.join(labels, distinct["fp"] == labels["v"]).groupBy("label").agg(F.min("first_doc").alias("component_id"))
    groups = (distinct.join(labels, distinct["fp"] == labels["v"], "left").join(least, "label", "left")
              .select(F.col("fp").alias("_fp"), F.coalesce("component_id", "first_doc").alias("component_id")))
    return rows.join(groups.hint("merge"), rows["fp"] == groups["_fp"]).select("doc_id", "fp", "component_id")
