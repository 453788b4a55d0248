"""Operators on small hand-built rows, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lakestar.functions import whole_number, whole_number_text_ok
from lakestar.operators.keys import assign_dense_keys
from lakestar.operators.temporal import as_of_history, close_intervals, point_in_time_keys

D = dt.date
T = dt.datetime


def test_dense_keys_over_many_blocks_match_global_order(spark):
    rng = random.Random(3)
    loads = [D(1900, 1, 1)] + [D(2020, 1, d) for d in range(1, 6)]
    rows = [(rng.choice(loads), rng.randint(1, 400), T(2020, 1, 1) + dt.timedelta(seconds=i))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "load_date date, id long, valid_from timestamp_ntz")
    keyed = assign_dense_keys(df, ["load_date", "id", "valid_from"], "k", offset=10,
                              ids_per_block=30)
    got = sorted((r["load_date"], r["id"], r["valid_from"], r["k"]) for r in keyed.collect())
    expected = [(*r, 11 + i) for i, r in enumerate(sorted(rows))]
    assert got == expected


def test_dense_keys_of_a_single_column(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "id long")
    keyed = assign_dense_keys(df, ["id"], "k", offset=5, counted=df)
    assert sorted((r["id"], r["k"]) for r in keyed.collect()) == [(1, 6), (2, 7), (3, 8)]


def _versions(spark):
    # The worked example: entity 10 changes twice on 2020-01-16, entity 30 is new.
    rows = [
        (1, 10, T(2013, 1, 1), D(1900, 1, 1)),
        (2, 20, T(2013, 1, 1), D(1900, 1, 1)),
        (3, 10, T(2020, 1, 16, 8), D(2020, 1, 16)),
        (4, 10, T(2020, 1, 16, 16), D(2020, 1, 16)),
        (5, 30, T(2020, 2, 1, 9), D(2020, 2, 1)),
    ]
    return spark.createDataFrame(rows, "k long, id long, valid_from timestamp_ntz, "
                                       "load_date date").withColumn(
        "valid_from_date", F.to_date("valid_from"))


def test_type2_intervals_worked_example(spark):
    scd = close_intervals(_versions(spark), "id", ["valid_from", "k"], "valid_from_date",
                          "valid_to", "active", "Y", "F", "k")
    got = {r["k"]: (r["valid_to"], r["active"]) for r in scd.collect()}
    assert got == {1: (D(2020, 1, 15), "F"), 2: (D(9999, 12, 31), "Y"),
                   3: (D(2020, 1, 15), "F"), 4: (D(9999, 12, 31), "Y"),
                   5: (D(9999, 12, 31), "Y")}


def test_point_in_time_worked_example(spark):
    q = spark.createDataFrame([(10, D(2020, 1, 15)), (10, D(2020, 1, 16)), (30, D(2020, 1, 31)),
                               (99, D(2020, 3, 1))], "id long, at date")
    out = point_in_time_keys(q, _versions(spark), "id", "at", None, "k")
    got = {(r["id"], r["at"]): r["k"] for r in out.collect()}
    assert got == {(10, D(2020, 1, 15)): 1, (10, D(2020, 1, 16)): 4,
                   (30, D(2020, 1, 31)): None, (99, D(2020, 3, 1)): None}


def test_point_in_time_known_by_matches_brute_force(spark):
    rng = random.Random(11)
    versions, k = [], 0
    for ident in range(1, 8):
        for _ in range(rng.randint(1, 9)):
            k += 1
            start = T(2020, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 60))
            lag = rng.choice([0, 0, 0, 1, 3, 14, 30])
            versions.append((k, ident, start, start.date() + dt.timedelta(days=lag)))
    vdf = spark.createDataFrame(versions, "k long, id long, valid_from timestamp_ntz, "
                                          "load_date date").withColumn(
        "valid_from_date", F.to_date("valid_from"))
    queries = sorted({(rng.randint(1, 9), D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 70)),
                       D(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 90)))
                      for _ in range(400)})
    qdf = spark.createDataFrame(queries, "id long, at date, known date")
    out = point_in_time_keys(qdf, vdf, "id", "at", "known", "k")
    got = {(r["id"], r["at"], r["known"]): r["k"] for r in out.collect()}

    def brute(ident, at, known):
        ok = [v for v in versions if v[1] == ident and v[2].date() <= at and v[3] <= known]
        return max(ok, key=lambda v: (v[2], v[0]))[0] if ok else None

    assert len(got) == len(queries)
    assert all(got[q] == brute(*q) for q in queries)


def test_as_of_history_takes_newest_known_row(spark):
    rows = [(1, "a", T(2013, 1, 1), D(1900, 1, 1)), (1, "b", T(2020, 1, 10), D(2020, 1, 10)),
            # Lands late and is older than "b": it never becomes the known record.
            (1, "c", T(2020, 1, 5), D(2020, 1, 20))]
    df = spark.createDataFrame(rows, "id long, name string, valid_from timestamp_ntz, "
                                     "loaded date")
    hist = as_of_history(df, "id", "loaded", "valid_from", ["name"])
    got = sorted((r["known_from"], r["known_to"], r["name"]) for r in hist.collect())
    assert got == [(D(1900, 1, 1), D(2020, 1, 9), "a"), (D(2020, 1, 10), D(2020, 1, 19), "b"),
                   (D(2020, 1, 20), D(9999, 12, 31), "b")]


def test_whole_number_text(spark):
    texts = ["2.0", " 7 ", "10.00", "", None, "NULL", "null", "N/A", "2.5", "abc", "-3.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r[0], r[1]) for r in df.select(whole_number("t"), whole_number_text_ok("t")).collect()]
    assert got == [(2, True), (7, True), (10, True), (None, True), (None, True), (None, True),
                   (None, True), (None, False), (None, False), (None, False), (-3, True)]
