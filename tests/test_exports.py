"""Typed landing with quarantine, and the history / change-feed split."""

from __future__ import annotations

import tempfile

from lakestar.sources import exports
from tests.helpers import assert_matches_sql


def test_land_exports_counts(spark, small_root, duck_small):
    dest = tempfile.mkdtemp(prefix="lakestar-land-")
    got = exports.land_exports(spark, small_root, dest)
    ok = ("(trim({x}) IS NULL OR trim({x}) = '' OR upper(trim({x})) = 'NULL' "
          "OR regexp_matches(trim({x}), '^[+-]?[0-9]+(\\.0*)?$'))")
    bad = {"customer_records": f"NOT ({ok.format(x='buying_group_id')} AND "
                               f"{ok.format(x='alternate_contact_person_id')})",
           "supplier_records": f"NOT {ok.format(x='delivery_method_id')}"}
    parts = []
    for t in ("sales_orders", "sales_order_lines", "customer_records", "supplier_records",
              "stock_items", "cities", "state_provinces", "countries", "lookup_codes"):
        cond = bad.get(t, "FALSE")
        parts.append(f"SELECT '{t}' AS table_name, count(*) AS rows_read, "
                     f"count(*) FILTER (WHERE NOT ({cond})) AS rows_landed, "
                     f"count(*) FILTER (WHERE {cond}) AS rows_rejected FROM {t}")
    assert_matches_sql(got, duck_small, " UNION ALL ".join(parts))
    landed = spark.read.parquet(f"{dest}/landed/customer_records")
    assert dict(landed.dtypes)["buying_group_id"] == "bigint"
    assert "folder_date" in landed.columns


def test_split_history_and_feed_counts(spark, small_root, duck_small):
    dest = tempfile.mkdtemp(prefix="lakestar-split-")
    got = exports.split_history_and_feed(spark, small_root, dest)
    parts = []
    for t in ("customer_records", "supplier_records", "cities", "state_provinces",
              "countries"):
        parts.append(f"""SELECT '{t}' AS table_name,
            CASE WHEN CAST(valid_from AS DATE) <= DATE '2019-12-31' THEN 'history' ELSE 'feed'
            END AS phase,
            CASE WHEN CAST(valid_from AS DATE) > DATE '2019-12-31'
                 THEN CAST(valid_from AS DATE) END AS change_date,
            count(*) AS row_count FROM {t} GROUP BY 1, 2, 3""")
    assert_matches_sql(got, duck_small, " UNION ALL ".join(parts))
    history = (spark.read.option("header", True).option("sep", "|").option("multiLine", True)
               .option("escape", '"').csv(f"{dest}/history/countries"))
    assert "country_name" in history.columns
