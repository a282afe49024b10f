"""The corpus operators, bound to a folder of tables.

Each function reads whole tables from ``base_dir`` and describes its operator's
output in one row per document, page or search result, with digests in place of
long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm import (
    bpe, cross_polytope, mixing, phrases, repeats, sharding, simhash, token_counts, top_k, toxicity, warc,
)
from growthlens.sources import table_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document, and what is left without passages that earlier documents hold."""
    kept = repeats.without_repeats(table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def highest_inner_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth vector with all others."""
    return top_k.top_k(table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of each document, with digests of its identifiers and of the text they decode to."""
    decoded = bpe.encode(table(spark, base_dir, "documents"), bpe.default_vocabulary(), decoded=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(table(spark, base_dir, "documents"), shingle_words=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each document, and whether its label was kept for testing."""
    scored = toxicity.score_texts(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    held_out = F.coalesce(toxicity.is_held_out(F.col("doc_id")), F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "passages")


def token_file_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document, counted in flat token files."""
    return token_counts.document_token_counts(table(spark, base_dir, "documents"), bpe.default_vocabulary())


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix with target weights for the sources takes of each document."""
    return mixing.mix(table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector."""
    return cross_polytope.nearest(table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's record, as read back from a content-addressed archive."""
    return warc.archived_pages(table(spark, base_dir, "pages"))


def sharded_documents(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Each document's shard and place there, and the shard it would have if there were one more."""
    dealt = sharding.assign(table(spark, base_dir, "documents"), [1.0] * shards, [1.0] * (shards + 1))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, base_dir, "documents"))
