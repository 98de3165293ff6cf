"""Token files: ids under one canonical, length-limited Huffman code built from counts over the corpus.

A token folder holds two Parquet tables:

* ``codebook``: ``id`` and ``bits``, the code length of every id that occurs. The codes follow from the
  lengths alone: ids in order of (bits, id) take consecutive codes.
* ``documents``, in ascending document id: the bit stream of each document (it starts on a byte), its
  number of ids, and the bit offset of every block of 1,024 ids after the first. A reader can start at any
  block, so documents and blocks decode independently of each other.

Spark's own writer commits the files, so a lost executor or a repeated task leaves no half-written part.
Decoding looks up as many bits as the longest code has, and takes one id from every block at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import tokens
from .storage import discard, new_folder, saved

BLOCK_IDS = 1024
MAX_BITS = 18
#: Ids that one numpy pass encodes or decodes; bounds a task's memory when texts are long.
IDS_AT_ONCE = 2_000_000


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` (package-merge); 0 for ids that never occur."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    level, is_leaf = leaves, []
    for _ in range(max_bits - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        is_leaf.append(rank < len(leaves))
        level = both[rank]
    take, bits = 2 * len(leaves) - 2, np.zeros(len(leaves), dtype=np.uint8)
    for flags in reversed(is_leaf):
        n = int(flags[:take].sum())
        bits[:n] += 1
        take = 2 * (take - n)
    bits[:take] += 1
    lengths[order] = bits
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id, in the low bits of an integer."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    bits = lengths[order].astype(np.int64)
    top = int(bits.max(initial=1))
    # Left-aligned to the longest code, each code starts where the space of the one before it ends.
    space = np.left_shift(1, top - bits)
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = (np.cumsum(space) - space) >> (top - bits)
    return codes


def encode_ids(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Bit stream and block offsets of each document; ``ids`` holds the documents' ids one after another."""
    bits = lengths[ids].astype(np.int64)
    before = np.concatenate([[0], np.cumsum(bits)])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    n_bytes = (before[edges[1:]] - before[edges[:-1]] + 7) // 8
    starts = np.concatenate([[0], np.cumsum(n_bytes)])
    at = before[:-1] + np.repeat(starts[:-1] * 8 - before[edges[:-1]], sizes)
    word, used = at >> 5, at & 31
    value = codes[ids] << (64 - bits - used).astype(np.uint64)
    # Codes never share a bit, so sums put them together; doubles hold these 32-bit sums exactly.
    n_words = int(starts[-1] // 4 + 2)
    out = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), n_words)
    out += np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words)
    stream = out.astype(">u4").tobytes()
    local = at - np.repeat(starts[:-1] * 8, sizes)
    payloads = [stream[a:b] for a, b in zip(starts, starts[1:])]
    blocks = [local[a + BLOCK_IDS:b:BLOCK_IDS].astype("<u4").tobytes() for a, b in zip(edges, edges[1:])]
    return payloads, blocks


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For every possible run of ``width`` bits: the id it begins with and that id's code length."""
    width = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    reach = np.left_shift(1, width - lengths[order].astype(np.int64))
    ids, bits = np.zeros(1 << width, dtype=np.uint32), np.ones(1 << width, dtype=np.uint8)
    ids[: reach.sum()] = np.repeat(order, reach)
    bits[: reach.sum()] = np.repeat(lengths[order], reach)
    return ids, bits, width


def decode_ids(payloads: list[bytes], blocks: list[bytes], sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ids of all documents one after another."""
    symbol, bits, width = table
    raw = b"".join(payloads)
    words = np.frombuffer(raw + b"\0" * (8 + -len(raw) % 4), dtype=">u4").astype(np.uint64)
    n_blocks = -(-sizes // BLOCK_IDS)
    start = np.cumsum([0, *map(len, payloads)])[:-1] * 8
    first = np.cumsum(n_blocks) - n_blocks
    inner = np.ones(int(n_blocks.sum()), dtype=bool)
    inner[first[n_blocks > 0]] = False
    at = np.repeat(start, n_blocks)
    at[inner] += np.frombuffer(b"".join(blocks), dtype="<u4").astype(np.int64)
    number = np.arange(len(at)) - np.repeat(first, n_blocks)
    left = np.minimum(np.repeat(sizes, n_blocks) - number * BLOCK_IDS, BLOCK_IDS)
    to = np.repeat(np.cumsum(sizes) - sizes, n_blocks) + number * BLOCK_IDS
    order = np.argsort(-left, kind="stable")
    at, to, left = at[order], to[order], left[order]
    out = np.empty(int(sizes.sum()), dtype="<u4")
    active = np.searchsorted(-left, -np.arange(int(left.max(initial=0))), side="left")
    for step, n in enumerate(active):
        here = at[:n]
        word = here >> 5
        both = (words[word] << np.uint64(32)) | words[word + 1]
        seen = (both >> (64 - width - (here & 31)).astype(np.uint64)) & np.uint64((1 << width) - 1)
        out[to[:n] + step] = symbol[seen]
        at[:n] += bits[seen]
    return out


def _groups(sizes: np.ndarray) -> Iterator[slice]:
    """Runs of documents with about IDS_AT_ONCE ids each."""
    run = np.cumsum(sizes) // IDS_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
    yield from (slice(a, b) for a, b in zip(edges, edges[1:]) if b > a)


def tokenise(documents: DataFrame, vocabulary_json: str) -> DataFrame:
    """``doc_id`` and the ids of its whole text with the end id, as packed little-endian integers."""
    vocabulary = tokens.share(documents.sparkSession, vocabulary_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(vocabulary)
        end = np.array([tokens.END_ID], dtype=encoder.dtype).tobytes()
        for batch in batches:
            ids = [x + end for x in encoder.encode(batch["text"].to_pylist())]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids binary")


def count_ids(encoded: DataFrame, id_type: str, size: int) -> np.ndarray:
    """How often each id occurs in the corpus; the result is as long as the vocabulary."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype=id_type)
            total += np.bincount(ids, minlength=size)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used])], names=["id", "n"])

    found = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, dtype=np.int64)
    counts[found["id"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return counts


def write_token_files(documents: DataFrame, vocabulary_json: str, max_bits: int = MAX_BITS) -> str:
    """Encode every whole text of ``documents`` (``doc_id``, ``text``) and return the new token folder.

    A null text counts as empty and still gets the end id; equal ``doc_id`` are kept as separate rows, in
    the order of their ids; an empty table gives a folder with no rows. Other columns are ignored.
    """
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    size = max(Tokenizer.from_str(vocabulary_json).get_vocab_size(), tokens.END_ID + 1)
    id_type = tokens.id_type(size)
    encoded, path = saved(tokenise(documents, vocabulary_json), "ids", "zstd")
    lengths = code_lengths(count_ids(encoded, id_type, size), max_bits)
    codes = canonical_codes(lengths)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["ids"]).to_numpy().astype(np.int64) // np.dtype(id_type).itemsize
            for some in _groups(sizes):
                part = batch.slice(some.start, some.stop - some.start)
                ids = np.frombuffer(b"".join(part["ids"].to_pylist()), dtype=id_type)
                payload, blocks = encode_ids(ids, sizes[some], lengths, codes)
                yield pa.record_batch([part["doc_id"], pa.array(sizes[some]), pa.array(blocks, pa.binary()), pa.array(payload, pa.binary())],
                                      names=["doc_id", "n_tokens", "blocks", "payload"])

    folder = new_folder(spark, "tokens")
    used = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(used, "id int, bits int").coalesce(1).write.parquet(f"{folder}/codebook")
    # Sorted before packing: the ranges are found by reading ids of documents alone.
    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(lambda batches: _number(pack(batches)), "part int, part_start long, doc_id long, n_tokens long, blocks binary, payload binary")
     .write.option("compression", "none").parquet(f"{folder}/documents"))
    discard(spark, path)
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (packed as ``<u4``)."""
    table = decoding_table(_lengths(spark, folder))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes, ids in _decoded(batches, table):
            edges = np.concatenate([[0], np.cumsum(sizes)]) * 4
            raw = ids.tobytes()
            packed = pa.array([raw[a:b] for a, b in zip(edges, edges[1:])], pa.binary())
            yield pa.record_batch([batch["doc_id"], batch["start"], batch["n_tokens"], packed], names=["doc_id", "start", "n_tokens", "ids"])

    return _with_starts(spark, folder).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_token_files`, with the unsigned crc32 of each document's ids in place of the ids."""
    table = decoding_table(_lengths(spark, folder))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes, ids in _decoded(batches, table):
            edges = np.concatenate([[0], np.cumsum(sizes)]) * 4
            raw = memoryview(ids).cast("B")
            sums = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())
            yield pa.record_batch([batch["doc_id"], batch["start"], batch["n_tokens"], sums], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return _with_starts(spark, folder).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _lengths(spark: SparkSession, folder: str) -> np.ndarray:
    book = spark.read.parquet(f"{folder}/codebook").toPandas()  # one row per id of the vocabulary at most
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 1, dtype=np.uint8)
    lengths[book["id"].to_numpy(dtype=np.int64)] = book["bits"].to_numpy(dtype=np.uint8)
    return lengths


def _decoded(batches: Iterable[pa.RecordBatch], table: tuple[np.ndarray, np.ndarray, int]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        sizes = batch["n_tokens"].to_numpy()
        for some in _groups(sizes):
            part = batch.slice(some.start, some.stop - some.start)
            yield part, sizes[some], decode_ids(part["payload"].to_pylist(), part["blocks"].to_pylist(), sizes[some], table)


def _number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the file part's number and the ids that the part holds before each document."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = batch["n_tokens"].to_numpy()
        starts = before + np.cumsum(sizes) - sizes
        before += int(sizes.sum())
        yield pa.record_batch([pa.array(np.full(len(sizes), part, dtype=np.int32)), pa.array(starts), *batch.columns],
                              names=["part", "part_start", *batch.schema.names])


def _with_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The files' rows with the number of ids before each document; the parts follow each other in order."""
    rows = spark.read.parquet(f"{folder}/documents")
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    # One row per file part, so this table does not grow with the documents.
    parts = parts.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before"))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.col("_before")).alias("start"), "n_tokens", "blocks", "payload")
