"""Periods of days: who had which values when, laid over each other and merged.

A timeline has one row per id and period, ``valid_from_date`` to ``valid_to_date`` inclusive.
The periods of an id follow each other without gaps up to the open end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions import open_ended, previous_day, to_day
from lakestar.operators.temporal import latest_per_key

#: Where the time before a first record begins.
FIRST_DAY = dt.date(1000, 1, 1)
FROM, TO = "valid_from_date", "valid_to_date"


def timeline(records: DataFrame, id_col: str, values: list[str]) -> DataFrame:
    """The record that counts for each id on each day: the newest ``valid_from`` up to that day."""
    days = latest_per_key(records.select(id_col, *values, "valid_from", to_day("valid_from").alias(FROM)),
                          [id_col, FROM], [F.col("valid_from").desc()])
    following = Window.partitionBy(id_col).orderBy(FROM)
    return days.select(id_col, *values, FROM, open_ended(previous_day(F.lead(FROM).over(following))).alias(TO))


def from_the_first_day(periods: DataFrame, id_col: str) -> DataFrame:
    """Add the period before an id's first record, with null values."""
    before = periods.groupBy(id_col).agg(F.min(FROM).alias(TO)).select(
        id_col, F.lit(FIRST_DAY).alias(FROM), previous_day(TO).alias(TO))
    return periods.unionByName(before, allowMissingColumns=True)


def overlay(periods: DataFrame, values: DataFrame, ref: str, id_col: str) -> DataFrame:
    """Cut each period where the row of ``values`` that ``ref`` names changes, and add its columns.

    ``values`` is a timeline by ``id_col``.  Ids that it lacks, and days before its first record,
    give null.
    """
    other = from_the_first_day(values, id_col).withColumnsRenamed({FROM: "_from", TO: "_to", id_col: "_id"})
    meets = (F.col(ref) == F.col("_id")) & (F.col(FROM) <= F.col("_to")) & (F.col("_from") <= F.col(TO))
    return (periods.join(other, meets, "left")
            .withColumn(FROM, F.greatest(FROM, "_from")).withColumn(TO, F.least(TO, "_to")).drop("_from", "_to", "_id"))


def merge_equal(periods: DataFrame, id_col: str, values: list[str]) -> DataFrame:
    """One row for each longest run of an id's periods with equal values, null equal to null."""
    order = Window.partitionBy(id_col).orderBy(FROM)
    own = F.struct(*values)
    starts = F.when(F.lag(FROM).over(order).isNull() | ~own.eqNullSafe(F.lag(own).over(order)), 1).otherwise(0)
    runs = periods.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(order))
    return runs.groupBy(id_col, "_run", *values).agg(F.min(FROM).alias(FROM), F.max(TO).alias(TO)).drop("_run")
