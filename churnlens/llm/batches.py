"""Shared helpers: Arrow batches of bounded size and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from churnlens.session import new_job_folder

#: Text bytes that a Python worker holds at a time (a single longer text is taken alone).
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def add_columns(df: DataFrame, column: str, fields: list[StructField],
                compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Append columns that ``compute`` derives from ``column``, slice by slice.

    A column of ``df`` that has the name of a new one is replaced.
    """
    kept = df.drop(*[f.name for f in fields])
    names = [*kept.columns, *[f.name for f in fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(column))], names=names)

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *fields]))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later passes start from these files, so a lost executor costs a re-read
    and not a recomputation.
    """
    path = new_job_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
