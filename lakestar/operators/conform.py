"""Conformance joins: lookup labels and the city / state / country snowflake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.operators.temporal import as_of_history, join_as_of
from lakestar.sources.tables import distinct_rows, load_date


def lookup_table(lookup_codes: DataFrame, lookup: str, id_name: str, label_name: str) -> DataFrame:
    """``(id_name, label_name)`` pairs of one lookup of lookup_codes, names as stored.

    (lookup, code_id) identifies a lookup_codes row, so the pairs have unique
    ids and the left join adds no rows.
    """
    return (lookup_codes.where(F.col("lookup") == lookup)
            .select(F.col("code_id").alias(id_name), F.col("code_name").alias(label_name)))


def join_lookup(df: DataFrame, lookup: DataFrame, key: Column | str, id_name: str) -> DataFrame:
    """Left join a lookup on a key column or expression; a miss gives a null label."""
    k = F.col(key) if isinstance(key, str) else key
    return df.join(lookup, k == lookup[id_name], "left").drop(lookup[id_name])


def geography_histories(sources) -> dict:
    """Per-table timelines of what was known on each load day (see ``as_of_history``).

    A timeline has at most one row per source row.
    """
    def hist(table, id_col, cols):
        rows = (sources[table].repartition(id_col)
                .transform(lambda df: distinct_rows(df, table))
                .withColumn("_loaded", load_date()))
        return as_of_history(rows, id_col, "_loaded", "valid_from", cols)

    return {
        "city": hist("cities", "city_id", ["city_name", "state_province_id"]),
        "state": hist("state_provinces", "state_province_id",
                      ["state_province_name", "sales_territory", "country_id"]),
        "country": hist("countries", "country_id",
                        ["country_name", "continent", "region", "subregion"]),
    }


def attach_geography(df: DataFrame, histories: dict, city_key: str, at: Column,
                     levels: tuple[str, ...] = ("city", "state", "country")) -> DataFrame:
    """Add city, state province and country attributes known on day ``at``.

    Each level is resolved with the record known on that day, so a city that
    moved to another state on day d moves for loads from d on.  Keys of the
    intermediate levels are dropped.
    """
    out = join_as_of(df, histories["city"], city_key, at, "city_id")
    if "state" in levels:
        out = join_as_of(out, histories["state"], "state_province_id", at)
        if "country" in levels:
            out = join_as_of(out, histories["country"], "country_id", at)
        out = out.drop("country_id")
    return out.drop("state_province_id")
