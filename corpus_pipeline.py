"""Clean a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written and read again before the next one starts.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bpe, credentials, decontamination, quality, simhash
from churnlens.llm.batches import stored
from churnlens.llm.queries import rank_file
from churnlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are probably of low quality or toxic."""
    return quality.good_documents(docs, read_table(spark, data_dir, "labels")).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a number of each row's own; stored, so that it stays the same."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the smallest doc_id, or without any if none has one."""
    rows = _numbered(docs)
    place = F.struct(F.isnull("doc_id").alias("unknown"), F.coalesce("doc_id", F.lit(0)).alias("id"), "_row")
    groups = simhash.near_duplicates(rows.select(place.alias("doc_id"), "text"))
    dropped = groups.where("doc_id._row <> component_id._row").select("doc_id._row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = _numbered(docs)
    leaks = decontamination.leaks(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"))
    found = stored(leaks.select(F.col("doc_id").alias("_row")).distinct(), "leaks")
    return rows.join(found, "_row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, and bring n_chars up to date."""
    return credentials.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the texts by their token ids."""
    return bpe.encode(docs, rank_file()).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
