"""Shared steps of the text operators: bounded batches and written work tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from fleetbook.session import new_work_dir

# Bytes of text handled at once inside a task; one longer text is a batch of its own.
BATCH_BYTES = 2_000_000
# Rows per Arrow batch, so that a batch of long texts still fits a worker.
BATCH_ROWS = 1000

# A word is a run of digits, letters a to z and bytes outside ASCII; the rest parts words.
TO_WORDS = bytes(b if 0x30 <= b < 0x3A or 0x61 <= b < 0x7B or b >= 0x80 else b + 32 if 0x41 <= b < 0x5B else 0x20
                 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, with only A-Z lower-cased."""
    return text.translate(TO_WORDS).split()


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small enough for rows that hold whole texts."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def written_at(df: DataFrame, purpose: str, compression: str = "snappy") -> tuple[DataFrame, str]:
    """Write a table to a new folder of the shared work folder; the table read back, and that folder."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def written(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared work folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    return written_at(df, purpose, compression)[0]


def _cuts(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about BATCH_BYTES of text each."""
    if not len(column):
        return
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // BATCH_BYTES
    at = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    yield from zip(at, at[1:])


def map_texts(df: DataFrame, text: str, keep: list[str], added: str,
              function: Callable[[list[str]], list]) -> DataFrame:
    """Add columns computed from whole texts.

    ``function`` gets a list of texts (null read as empty) and returns one
    sequence per column of the DDL text ``added``. Only the ``keep`` columns
    stay beside them, so other columns of the input never clash.
    """
    spark = df.sparkSession
    bound_batches(spark)
    place = keep.index(text) if text in keep and df.schema[text].dataType == StringType() else len(keep)
    rows = df.select(*[df[f"`{c}`"] for c in keep],
                     *[df[f"`{text}`"].cast("string").alias("__text")][:place == len(keep)])
    schema = StructType([*rows.schema.fields[:len(keep)], *StructType.fromDDL(added).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            for low, high in _cuts(column):
                made = function(column.slice(low, high - low).fill_null("").to_pylist())
                kept = [batch.column(i).slice(low, high - low) for i in range(len(keep))]
                fields = list(arrow)[len(keep):]
                yield pa.RecordBatch.from_arrays(
                    [k.cast(f.type) for k, f in zip(kept, arrow)]
                    + [pa.array(m, f.type) for m, f in zip(made, fields)], schema=arrow)

    return rows.mapInArrow(run, schema)
