"""Removing passages that an earlier document holds already.

Every run of ``window`` words has a Rabin-Karp hash. Spark gathers equal hashes, and a run belongs to the
document with the least id that holds it; in every later document its words go. Runs that overlap or touch
merge into one longest interval. Hashes travel in packed arrays, 8 bytes a run, dealt out by their value into
ranges of about equal size. A task first settles the copies among its own documents, so a passage that
millions of documents share reaches its range once from each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workers import ship_package

WINDOW = 13
#: Odd multiplier of the rolling hash; sums are taken modulo 2 to the 64th.
BASE = np.uint64(0x9E3779B97F4A7C13)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Words that a task gathers before it settles and sends their hashes: about 300 MB of working memory.
WORDS_AT_ONCE = 2_000_000
#: Text whose hashes make up one range.
BYTES_A_RANGE = 16 << 20
REMEMBERED_WORDS = 1_000_000

_CLAIMS = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("ids", pa.binary()), ("runs", pa.binary()), ("hashes", pa.binary())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("hashes", pa.binary())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("text", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                   ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


class WordHashes(dict):
    """The 64-bit hash of a word, remembered until a million words are known."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """The rolling hash of every ``window`` consecutive word hashes; none if there are fewer."""
    if len(words) < window:
        return np.empty(0, np.uint64)
    powers = np.full(len(words), BASE, np.uint64)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64)])
    powers[1:] = INVERSE
    rolled = (sums[window:] - sums[:-window]) * np.cumprod(powers, dtype=np.uint64)[:len(words) - window + 1]
    rolled ^= rolled >> np.uint64(32)  # spreads the higher bits, so that any part of the hash can deal it out
    return rolled * np.uint64(0xD6E8FEB86659FD93)


def held_earlier(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which runs a document with a lesser id holds too."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    by_hash = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], by_hash[1:] != by_hash[:-1]]))
    least = np.repeat(np.minimum.reduceat(ids[order], first), np.diff(np.append(first, len(hashes))))
    found = np.zeros(len(hashes), bool)
    found[order] = ids[order] > least
    return found


def _dealt(hashes: np.ndarray, ids: np.ndarray, settled: bool, parts: int) -> list[tuple]:
    """Runs packed for the part that they go to: that of their hash or, once settled, that of their document.

    They stand in order of documents, so each id is written once with its number of runs.
    """
    part = (ids.astype(np.uint64) if settled else hashes >> np.uint64(20)) % np.uint64(parts)
    order = np.lexsort((ids, part))
    hashes, ids, part = hashes[order], ids[order], part[order]
    rows = []
    for a, b in _stretches(part):
        first = np.flatnonzero(np.diff(ids[a:b], prepend=ids[a] - 1))
        rows.append((int(part[a]), settled, ids[a:b][first].tobytes(), np.diff(np.append(first, b - a)).astype("<u4").tobytes(), hashes[a:b].tobytes()))
    return rows


def _stretches(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each stretch of equal values."""
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def _claims(ids: list[int], sizes: list[int], words: np.ndarray, window: int, parts: int) -> Iterator[pa.RecordBatch]:
    """What one task sends: copies that it has settled, dealt out by document, and all other runs by hash."""
    sizes, ends = np.array(sizes), np.cumsum(sizes)
    hashes = window_hashes(words, window)
    starts = np.arange(len(hashes))
    document = np.searchsorted(ends, starts, "right")
    whole = starts + window <= ends[document] if len(starts) else np.zeros(0, bool)
    hashes, owner = hashes[whole], np.array(ids, np.int64)[document[whole]]
    settled = held_earlier(hashes, owner)
    rows = [row for done in (True, False) for row in _dealt(hashes[settled == done], owner[settled == done], done, parts)]
    for k in range(0, len(rows), 1000):
        yield _table(rows[k:k + 1000], _CLAIMS).to_batches()[0]


def _unpacked(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and ids of packed runs."""
    hashes = [np.frombuffer(r["hashes"], np.uint64) for r in rows]
    ids = [np.repeat(np.frombuffer(r["ids"], np.int64), np.frombuffer(r["runs"], "<u4")) for r in rows]
    return np.concatenate([np.empty(0, np.uint64), *hashes]), np.concatenate([np.empty(0, np.int64), *ids])


def _later_copies(table: pa.Table, parts: int) -> pa.Table:
    """For one part: the runs that an earlier document holds, packed for the part of their document."""
    rows = table.to_pylist()
    hashes, ids = _unpacked([r for r in rows if not r["settled"]])
    later = held_earlier(hashes, ids)
    return _table([*(tuple(r.values()) for r in rows if r["settled"]), *_dealt(hashes[later], ids[later], True, parts)], _CLAIMS)


def _by_document(table: pa.Table) -> pa.Table:
    """The different hashes of each document in one row."""
    hashes, ids = _unpacked(table.to_pylist())
    order = np.argsort(ids, kind="stable")
    hashes, ids = hashes[order], ids[order]
    return _table([(int(ids[a]), np.unique(hashes[a:b]).tobytes()) for a, b in _stretches(ids)], _FOUND)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def repeated_runs(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, hashes): for every document that repeats runs of an earlier one, the hashes of these runs, packed."""
    docs = _texts(documents).filter("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // BYTES_A_RANGE))
    ship_package(docs.sparkSession)

    def claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids, sizes, words, gathered = WordHashes(), [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = (text or b"").split()  # bytes are split at ASCII white space only
                ids.append(doc_id)
                sizes.append(len(found))
                words.append(np.fromiter(map(known.__getitem__, found), np.uint64, len(found)))
                gathered += len(found)
                if gathered >= WORDS_AT_ONCE:
                    yield from _claims(ids, sizes, np.concatenate(words), window, parts)
                    ids, sizes, words, gathered = [], [], [], 0
        if ids:
            yield from _claims(ids, sizes, np.concatenate(words), window, parts)

    packed = "part int, settled boolean, ids binary, runs binary, hashes binary"
    later = docs.mapInArrow(claims, packed).groupBy("part").applyInArrow(lambda table: _later_copies(table, parts), packed)
    return later.groupBy("part").applyInArrow(_by_document, "doc_id long, hashes binary")


def without(words: list[bytes], hashes: np.ndarray, repeated: np.ndarray, window: int) -> tuple[list[bytes], list[dict]]:
    """The words outside all repeated runs, and the longest removed intervals, whose end is exclusive."""
    hits = np.flatnonzero(np.isin(hashes, repeated))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, hits, 1)
    np.add.at(edges, hits + window, -1)
    gone = np.concatenate([[0], (np.cumsum(edges)[:-1] > 0).astype(np.int8), [0]])
    starts, ends = np.flatnonzero(np.diff(gone) == 1).tolist(), np.flatnonzero(np.diff(gone) == -1).tolist()
    kept = chain.from_iterable(words[a:b] for a, b in zip([0, *ends], [*starts, len(words)], strict=True))
    return list(kept), [{"start": a, "end": b} for a, b in zip(starts, ends, strict=True)]


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text, n_words, n_removed, removed): each document without the words of runs that a document with a
    lesser id holds too. ``text`` has its other words, joined by one space; ``removed`` lists the intervals.

    Runs are judged on the input, so a run stays gone where the earlier copy loses words itself. A text that is
    null or has no word gives an empty text. Rows that share an id don't remove each other's words. Rows without
    an id have no place in the order: they keep all words and take none from others. Other columns are not used.
    """
    found = repeated_runs(documents, window)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text, repeated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words, spans, n = (text or b"").split(), [], 0
                if repeated:
                    n = len(words)
                    hashes = window_hashes(np.fromiter(map(known.__getitem__, words), np.uint64, n), window)
                    words, spans = without(words, hashes, np.frombuffer(repeated, np.uint64), window)
                    n -= len(words)
                rows.append((doc_id, b" ".join(words), len(words) + n, n, spans))
            yield from _table(rows, _KEPT).to_batches()

    joined = _texts(documents).join(found, "doc_id", "left").select("doc_id", "text", F.col("hashes").alias("repeated"))
    cleaned = joined.mapInArrow(kept, "doc_id long, text binary, n_words long, n_removed long, removed array<struct<start: long, end: long>>")
    return cleaned.withColumn("text", F.col("text").cast("string"))
