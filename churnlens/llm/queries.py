"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import alignment, bpe, credentials, decontamination, html_text, likelihood, nearest, passages, quality, sharding, simhash, suffixes, whitening
from churnlens.sources.tables import read_table


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    tokens = bpe.decode(bpe.encode(_documents(spark, data_dir), rank_file()).drop("text"), rank_file())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, data_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the quality filter keeps, with their site's prior and their own probability of being bad."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    return quality.good_documents(docs, read_table(spark, data_dir, "labels")).drop("text")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document in a shuffle into 16 shards, and its shard if there were 17."""
    placed = sharding.shuffled_shards(_documents(spark, data_dir), 16)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(F.col("doc_id"), 17).alias("grown_shard"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = credentials.with_secrets(_documents(spark, data_dir)).drop("text")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in credentials.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(of(*credentials.KINDS[:3])), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.leaks(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier in the corpus."""
    return suffixes.remove_repeated_strings(_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of words that an earlier document has."""
    return passages.remove_repeated_passages(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings most like every hundredth one, by inner product in steps of 1/1024."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(finite).select("vec_id", F.transform("vector", lambda x: F.floor(x * 1024)).alias("vector"))
    return nearest.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of all documents; a seventh of them, by checksum of doc_id, is not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return likelihood.log_likelihoods(_documents(spark, data_dir), held_out)


def _finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along the four directions of largest variance, in steps of 1/256 and scaled to variance one."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    steps = rows.where(_finite(F.col("vector"))).select("vec_id", F.transform("vector", lambda x: F.floor(x * 256)).alias("vector"))
    return whitening.whiten(steps, 4).withColumn("deviation", F.col("deviation").try_cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other surroundings."""
    pages = html_text.with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common these links are."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    return alignment.align(_documents(spark, data_dir), rank_file("byte_bpe_50k.json"), rank_file("piece_bpe_32k.model"), digest).withColumnRenamed(
        "groups", "groups_sha256")
