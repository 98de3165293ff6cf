"""Corpus jobs over a folder of tables: each reads its tables, applies one operator and returns its result.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import boilerplate, contamination, huffman, language, lengths, mixture, mtree, repeats, sharding, simhash, tokens, toxicity

VOCABULARY = "byte_bpe_50k.json"
SHARDS = 40
TOXIC_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's text; by default from the folder that TOKENIZER_DIR names."""
    return tokens.load_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def fold(key: str, folds: int) -> Column:
    """The part, from 0, that a row falls into by the crc32 of its key as text; fixes which rows are held out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def write_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write the corpus as compressed token files and describe what a reader gets back from them: where each
    document starts, how many ids it has, and their checksum."""
    written = huffman.write_token_files(_table(spark, folder, "documents"), vocabulary_text(vocabulary))
    return huffman.token_digests(spark, written)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning, to measure it."""
    return languages_of(_table(spark, folder, "documents"))


def languages_of(documents: DataFrame) -> DataFrame:
    held_out = fold("doc_id", 4) == 2
    learned = language.learn_profiles(documents.filter(~held_out).select("text", "lang"))
    found = language.identify_language(documents.select("doc_id", "text"), learned)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the greatest inner product, in 1/1024 units."""
    rows = _table(spark, folder, "embeddings").filter(mtree.usable(F.col("embedding")))
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("v"))
    return mtree.top_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def sampled_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its sampling probability for the target mixture, and whether it was drawn."""
    rated = mixture.sample_to_targets(_table(spark, folder, "documents"), with_text=False)
    return rated.select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def clean_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every page without the lines that its site repeats."""
    pages = _table(spark, folder, "pages").select("page_id", boilerplate.host_of("url").alias("host"), boilerplate.visible_lines("html").alias("lines"))
    cleaned = boilerplate.drop_boilerplate(pages)
    return cleaned.select("page_id", "host", F.array_join("lines", "\n").alias("text"), "dropped")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return contamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def tokens_by_context_limit(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Documents and tokens that fit each context limit, and what remains when longer documents are cut."""
    encoded = lengths.encoded_lengths(_table(spark, folder, "documents"), vocabulary_text(vocabulary))
    return lengths.totals_by_limit(lengths.length_histogram(encoded))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out from learning, to measure it."""
    documents, held_out = _table(spark, folder, "documents"), fold("doc_id", 3) == 1
    drawn = toxicity.draw(_table(spark, folder, "labels").filter(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id")
    model = toxicity.learn_scorer(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """The shard and slot of every document, its size and checksum, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign_shards(sized, "doc_id", [1.0] * shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"),
                         sharding.shard_of(F.col("doc_id"), [1.0] * (shards + 1)).cast("int").alias("grown_shard"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in a passage of an earlier one, and a checksum of the others."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), "removed")
