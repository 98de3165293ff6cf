"""Token counts of a corpus for every context limit, from one exact histogram of encoded lengths.

Documents are encoded once and added up by length. Running sums over the lengths then answer, for any
limit, how many documents fit, how many tokens remain when longer ones are cut, and which length any share
of the documents stays within, without looking at the documents again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import checkpoint
from . import tokens

#: Neighbouring lengths that one task adds up.
BAND = 256


def encoded_lengths(documents: DataFrame, vocabulary_json: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each whole text; null texts have 0."""
    vocabulary = tokens.share(documents.sparkSession, vocabulary_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(vocabulary)
        for batch in batches:
            sizes = np.array([len(x) for x in encoder.encode(batch["text"].to_pylist())], dtype=np.int64)
            yield pa.record_batch([batch["doc_id"], pa.array(sizes // encoder.dtype.itemsize)], names=["doc_id", "n_tokens"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """``n_tokens`` and ``documents``: how many documents have each length."""
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """One row per length L that occurs, read as a context limit:

    * ``documents`` of this length, ``longer`` ones, and ``within``, the share of documents up to L;
    * ``tokens_within``, the tokens of documents up to L;
    * ``tokens_cut``, the tokens of all documents when each is cut to L.

    A limit between two lengths follows from the row below it: ``longer`` stays, and ``tokens_cut`` grows
    by ``longer`` with every token. An empty histogram gives no rows.
    """
    # Both sums below read the histogram; without this the documents would be encoded for each.
    bands = checkpoint(histogram).withColumn("band", F.floor(F.col("n_tokens") / BAND))
    tokens_here = F.col("n_tokens") * F.col("documents")
    sums = bands.groupBy("band").agg(F.sum("documents").alias("d"), F.sum(tokens_here).alias("t"))
    # One row per BAND lengths: the longest text of the corpus bounds this table.
    ordered, everything = Window.orderBy("band"), Window.partitionBy()
    sums = sums.select("band", (F.sum("d").over(ordered) - F.col("d")).alias("d_before"), (F.sum("t").over(ordered) - F.col("t")).alias("t_before"),
                       F.sum("d").over(everything).alias("all"))
    inside = Window.partitionBy("band").orderBy("n_tokens")
    running = bands.withColumns({"d": F.sum("documents").over(inside), "t": F.sum(tokens_here).over(inside)}).join(F.broadcast(sums), "band")
    up_to, longer = F.col("d") + F.col("d_before"), F.col("all") - F.col("d") - F.col("d_before")
    tokens_within = F.col("t") + F.col("t_before")
    return running.select(F.col("n_tokens").alias("context_limit"), "documents", longer.alias("longer"), (up_to / F.col("all")).alias("within"),
                          tokens_within.alias("tokens_within"), (tokens_within + longer * F.col("n_tokens")).alias("tokens_cut"))
