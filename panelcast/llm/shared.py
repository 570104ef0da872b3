"""Helpers used by several corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import scratch_dir


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back, so that
    later steps neither recompute it nor depend on the executors that made it."""
    path = scratch_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """Only the columns an operator reads, so that no other column can clash with its own."""
    return docs.select("doc_id", "text", *more)


def matching_rows(docs: DataFrame, rows: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` (doc_id, text) that ``rows`` (doc_id, row_text: hash of the text) names, or
    with ``how`` left_anti all others.  Missing ids match each other."""
    named = rows.select(F.col("doc_id").alias("named_id"), F.col("row_text").alias("named_text")).distinct()
    return docs.join(named, F.col("doc_id").eqNullSafe(F.col("named_id")) & (F.xxhash64("text") == F.col("named_text")), how)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices that bound the memory of what is derived from them."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def has_rows(df: DataFrame) -> bool:
    return not df.isEmpty()


def share(key, parts: int):
    """A stable pseudo-random bucket in 0..parts-1 for a key column."""
    return F.pmod(F.xxhash64(key), F.lit(parts))
