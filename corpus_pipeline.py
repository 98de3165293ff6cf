"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet and read
again before the next one starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.llm import contamination, huffman, language, mixture, queries, simhash
from launchlens.llm.storage import saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` becomes the language found in the text."""
    learned = language.learn_profiles(docs.select("text", "lang"))
    found = language.identify_language(docs, learned).filter(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_id`` of its own for every row, as ids can be null or repeated; written, so that it stays."""
    return saved(docs.select(*COLUMNS).withColumn("row_id", F.monotonically_increasing_id()), "numbered-documents")[0]


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the least id, rows without an id last.

    Of rows that share an id and a group one stays; rows of one id in different groups are different documents.
    """
    rows = numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    groups = simhash.near_duplicate_groups(rows.select(key.alias("doc_id"), "text"))
    return rows.join(groups.filter("doc_id = component_id").select("doc_id.row_id"), "row_id", "left_semi").select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark. Items of fewer than four words, such as names, are no
    passages: clean documents hold them as well."""
    rows, benchmark = numbered(docs), spark.read.parquet(f"{folder}/benchmark.parquet")
    passages = benchmark.filter(F.size(contamination.word_hashes("text")) >= contamination.RUN)
    found = contamination.find_contamination(rows.select(F.col("row_id").alias("doc_id"), "text"), passages)
    return rows.join(found.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select(*COLUMNS)


def sample_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares of the tokens."""
    return mixture.sample_to_targets(docs).filter("sampled").select(*COLUMNS)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as compressed token files, with what a reader gets back from them."""
    return huffman.token_digests(spark, huffman.write_token_files(docs, queries.vocabulary_text()))


STAGES = [
    ("identify language", keep_identified),
    ("remove near duplicates", keep_one_of_each_group),
    ("remove benchmark passages", drop_contaminated),
    ("sample to target mixture", sample_mixture),
    ("write token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
