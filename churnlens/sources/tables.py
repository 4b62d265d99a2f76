"""Readers for the tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources.schemas import BASE_TABLE_NAMES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file name pattern) that a file stream of the table reads.

    A table that is a folder of part files is streamed by its own path; one
    that is a single file by its parent folder and name.
    """
    path = table_path(data_dir, name)
    single = any(f.endswith(f"/{name}.parquet") for f in spark.read.parquet(path).inputFiles()[:1])
    return (data_dir, f"{name}.parquet") if single else (path, None)


def read_base_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five base tables as delivered, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in BASE_TABLE_NAMES}
