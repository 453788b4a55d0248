"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.session import checkpoint_root

#: Arrow batches reach Python in pieces of this size, whatever the length of the texts.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table below ``root``, with the session set for bounded Arrow batches."""
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def cut(frame: DataFrame) -> DataFrame:
    """Write the frame to the shared checkpoint folder and go on from there."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def map_batches(frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str) -> DataFrame:
    """Apply a function of one Arrow batch to every batch of the frame."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None:
                yield out
    return frame.mapInArrow(run, schema)


def partitions(frame: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
