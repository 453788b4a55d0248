"""SQL statements of item and geography histories, order reports, controls and facts of misplaced lines.

Like those of ``sql_equivalents``, they state results plainly and run on DuckDB over views
named after the source tables.
"""

from lakestar.plans.sql_equivalents import _LOOKUPS, _RESTATED, _WAREHOUSE
from lakestar.sources.tables import SCHEMAS

_ITEM_VERSIONS = """
iv AS (SELECT stock_item_id, color_id, outer_package_id, brand, supplier_id, lead_time_days, unit_price,
              TIMESTAMP '2013-01-01' AS valid_from, DATE '1900-01-01' AS ld FROM stock_items
       UNION ALL
       SELECT DISTINCT stock_item_id, color_id, outer_package_id, brand, supplier_id, lead_time_days, unit_price,
              valid_from, folder_date FROM stock_item_changes),
ik AS (SELECT *, CAST(row_number() OVER (ORDER BY ld, stock_item_id, valid_from) AS BIGINT) AS stock_item_key FROM iv),
iname AS (SELECT ik.stock_item_key, max_by(s.supplier_name, s.valid_from) AS supplier_name
          FROM ik JOIN supplier_records s ON s.supplier_id = ik.supplier_id
                                         AND coalesce(s.folder_date, DATE '1900-01-01') <= ik.ld
          GROUP BY 1),
item_versions AS (
  SELECT ik.*, CAST(valid_from AS DATE) AS valid_from_date,
         coalesce(CAST(CAST(lead(valid_from) OVER w AS DATE) - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to_date,
         CASE WHEN lead(stock_item_key) OVER w IS NULL THEN 'Y' ELSE 'N' END AS is_active_member
  FROM ik WINDOW w AS (PARTITION BY stock_item_id ORDER BY valid_from, stock_item_key))"""

STOCK_ITEM_VERSIONS = f"""WITH {_LOOKUPS},{_ITEM_VERSIONS}
SELECT v.stock_item_key, v.stock_item_id, col.code_name AS color_name, pt.code_name AS package_type_name, v.brand,
       v.supplier_id, n.supplier_name, v.lead_time_days, v.unit_price, v.valid_from_date, v.valid_to_date, v.is_active_member
FROM item_versions v
LEFT JOIN lk col ON col.lookup = 'colors' AND col.code_id = v.color_id
LEFT JOIN lk pt ON pt.lookup = 'package_types' AND pt.code_id = v.outer_package_id
LEFT JOIN iname n ON n.stock_item_key = v.stock_item_key"""

FACT_SALES_ITEM_VERSIONS = f"""{_WAREHOUSE},{_RESTATED},{_ITEM_VERSIONS}
SELECT r.order_date_key, r.customer_key, v.stock_item_key, s.supplier_key, r.order_line_id, r.order_id, r.quantity,
       r.unit_price, r.sales_order_path_date
FROM restated r JOIN fl ON fl.order_line_id = r.order_line_id
LEFT JOIN item_versions v ON v.stock_item_id = fl.stock_item_id
                         AND fl.order_date BETWEEN v.valid_from_date AND v.valid_to_date
LEFT JOIN suppliers_scd s ON s.supplier_id = v.supplier_id AND fl.order_date BETWEEN s.valid_from_date AND s.valid_to_date"""

# Each customer's names on every day on which anything changed anywhere, then runs of equal ones.
CUSTOMER_HISTORY_WITH_GEOGRAPHY = """WITH
c AS (SELECT *, CAST(row_number() OVER (ORDER BY ld, customer_id, valid_from) AS BIGINT) AS customer_key
      FROM (SELECT DISTINCT customer_id, delivery_city_id, valid_from, coalesce(folder_date, DATE '1900-01-01') AS ld
            FROM customer_records)),
days AS (SELECT DISTINCT CAST(valid_from AS DATE) AS day
         FROM (SELECT valid_from FROM customer_records UNION ALL SELECT valid_from FROM cities
               UNION ALL SELECT valid_from FROM state_provinces UNION ALL SELECT valid_from FROM countries)),
cd AS (SELECT d.customer_id, d.day, d.day + INTERVAL 1 DAY AS tomorrow, c.customer_key, c.delivery_city_id
       FROM (SELECT * FROM (SELECT DISTINCT customer_id FROM c), days) d
       ASOF JOIN c ON c.customer_id = d.customer_id AND d.day + INTERVAL 1 DAY > c.valid_from),
ct AS (SELECT cd.*, g.city_name, g.state_province_id
       FROM cd ASOF LEFT JOIN cities g ON g.city_id = cd.delivery_city_id AND cd.tomorrow > g.valid_from),
st AS (SELECT ct.*, g.state_province_name, g.sales_territory, g.country_id
       FROM ct ASOF LEFT JOIN state_provinces g ON g.state_province_id = ct.state_province_id AND ct.tomorrow > g.valid_from),
named AS (SELECT st.*, g.country_name
          FROM st ASOF LEFT JOIN countries g ON g.country_id = st.country_id AND st.tomorrow > g.valid_from),
firsts AS (SELECT *, lag(day) OVER w IS NULL OR lag(customer_key) OVER w <> customer_key
                  OR lag(city_name) OVER w IS DISTINCT FROM city_name
                  OR lag(state_province_name) OVER w IS DISTINCT FROM state_province_name
                  OR lag(sales_territory) OVER w IS DISTINCT FROM sales_territory
                  OR lag(country_name) OVER w IS DISTINCT FROM country_name AS starts
           FROM named WINDOW w AS (PARTITION BY customer_id ORDER BY day))
SELECT customer_id, customer_key, city_name, state_province_name, sales_territory, country_name, day AS valid_from_date,
       coalesce(CAST(lead(day) OVER (PARTITION BY customer_id ORDER BY day) - INTERVAL 1 DAY AS DATE), DATE '9999-12-31')
         AS valid_to_date
FROM firsts WHERE starts"""

BACKORDER_FULFILMENT = """WITH RECURSIVE
walk AS (SELECT order_id AS start, order_id AS here, [order_id] AS way, false AS loops
         FROM sales_orders WHERE backorder_order_id IS NOT NULL
         UNION ALL
         SELECT w.start, n.order_id, list_append(w.way, n.order_id), list_contains(w.way, n.order_id)
         FROM walk w JOIN sales_orders o ON o.order_id = w.here JOIN sales_orders n ON n.order_id = o.backorder_order_id
         WHERE NOT w.loops),
ends AS (SELECT start, bool_or(loops) AS loops, max_by(here, len(way)) AS last, max(len(way)) - 1 AS steps FROM walk GROUP BY 1)
SELECT e.start AS order_id, CASE WHEN NOT loops THEN last END AS final_order_id,
       CAST(CASE WHEN NOT loops THEN steps END AS INTEGER) AS backorder_count,
       CASE WHEN NOT loops THEN f.picking_completed_when END AS completed_when,
       CAST(CASE WHEN NOT loops THEN CAST(f.picking_completed_when AS DATE) - o.order_date END AS INTEGER) AS days_taken
FROM ends e JOIN sales_orders o ON o.order_id = e.start LEFT JOIN sales_orders f ON f.order_id = e.last"""

_LINES = """
fact_lines AS (SELECT DISTINCT l.order_line_id, l.order_id, l.stock_item_id, l.quantity, l.unit_price, l.tax_rate,
                      o.order_date, o.salesperson_person_id
               FROM sales_order_lines l JOIN sales_orders o ON o.order_id = l.order_id AND o.folder_date = l.folder_date)"""

STOCK_ITEMS_BOUGHT_TOGETHER = f"""WITH {_LINES},
bought AS (SELECT DISTINCT order_id, stock_item_id FROM fact_lines WHERE stock_item_id IN (SELECT stock_item_id FROM stock_items)),
pairs AS (SELECT a.stock_item_id, b.stock_item_id AS other_stock_item_id, count(*) AS order_count
          FROM bought a JOIN bought b ON b.order_id = a.order_id AND b.stock_item_id <> a.stock_item_id GROUP BY 1, 2)
SELECT stock_item_id, CAST(rank AS INTEGER) AS rank, other_stock_item_id, order_count
FROM (SELECT *, row_number() OVER (PARTITION BY stock_item_id ORDER BY order_count DESC, other_stock_item_id) AS rank FROM pairs)
WHERE rank <= 10"""

SALES_WITH_TAX_BY_MONTH = f"""WITH {_LINES},
sums AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
                CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue,
                CAST(sum(CAST(quantity * unit_price AS DECIMAL(24,2)) * CAST(tax_rate * 0.01 AS DECIMAL(12,4))) AS DECIMAL(38,6))
                  AS tax_amount
         FROM fact_lines GROUP BY 1)
SELECT month, revenue, tax_amount, CAST(revenue AS DECIMAL(38,6)) + tax_amount AS revenue_with_tax FROM sums"""

SALESPERSON_PERFORMANCE = f"""WITH {_LINES}
SELECT l.salesperson_person_id, p.full_name, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue
FROM fact_lines l LEFT JOIN people p ON p.person_id = l.salesperson_person_id GROUP BY 1, 2"""

CATCH_UP_MISSED_FACTS = f"""{_WAREHOUSE},
missed AS (SELECT DISTINCT l.order_line_id, l.order_id, l.stock_item_id, l.quantity, l.unit_price, o.customer_id, o.order_date,
                  o.folder_date AS f
           FROM sales_order_lines l JOIN sales_orders o ON o.order_id = l.order_id AND o.folder_date <> l.folder_date)
SELECT CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS order_date_key,
       c.customer_key, i.stock_item_key, s.supplier_key, m.order_line_id, m.order_id, m.quantity, m.unit_price,
       m.f AS sales_order_path_date
FROM missed m
LEFT JOIN customers_scd c ON c.customer_id = m.customer_id AND m.order_date BETWEEN c.valid_from_date AND c.valid_to_date
LEFT JOIN items i ON i.stock_item_id = m.stock_item_id
LEFT JOIN suppliers_scd s ON s.supplier_id = i.supplier_id AND m.order_date BETWEEN s.valid_from_date AND s.valid_to_date"""

RECONCILE_WAREHOUSE_WITH_SOURCES = f"""{_WAREHOUSE},
received AS (SELECT folder_date, count(*) AS n FROM sales_order_lines GROUP BY 1),
judged AS (SELECT l.folder_date, count(*) AS n, count(f.order_line_id) AS loaded,
                  count(*) FILTER (WHERE f.order_line_id IS NULL AND o.order_id IS NULL) AS orphans,
                  count(*) FILTER (WHERE f.order_line_id IS NULL AND o.folder_date <> l.folder_date) AS elsewhere,
                  count(*) FILTER (WHERE f.order_line_id IS NULL AND o.folder_date = l.folder_date) AS unexplained,
                  CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(38,2)) AS revenue,
                  CAST(coalesce(sum(f.quantity * f.unit_price), 0) AS DECIMAL(38,2)) AS loaded_revenue
           FROM ln l LEFT JOIN facts f ON f.order_line_id = l.order_line_id LEFT JOIN sales_orders o ON o.order_id = l.order_id
           GROUP BY 1)
SELECT folder_date, r.n AS rows_received, r.n - j.n AS repeated_rows, loaded AS loaded_lines, orphans AS without_order,
       elsewhere AS other_folder, unexplained, revenue AS received_revenue, loaded_revenue
FROM received r JOIN judged j USING (folder_date)"""


def _changes(table: str, record_id: str, fields: list[str]) -> str:
    values = ", ".join(f"coalesce(CAST({f} AS VARCHAR), chr(1)) AS {f}" for f in fields)
    return f"""SELECT '{table}' AS table_name, record_id, valid_from, column_name, nullif(old_value, chr(1)) AS old_value,
       nullif(new_value, chr(1)) AS new_value, changed_by
FROM (SELECT *, lag(new_value) OVER (PARTITION BY record_id, column_name ORDER BY valid_from) AS old_value
      FROM (UNPIVOT (SELECT DISTINCT {record_id} AS record_id, valid_from, last_edited_by AS changed_by, {values} FROM {table})
            ON {', '.join(fields)} INTO NAME column_name VALUE new_value))
WHERE old_value <> new_value"""


RECORD_CHANGE_LOG = " UNION ALL ".join(
    _changes(table, key, [name for name, _ in SCHEMAS[table]
                          if name not in (key, "valid_from", "valid_to", "folder_date", "last_edited_by")])
    for table, key in (("customer_records", "customer_id"), ("supplier_records", "supplier_id")))

ORDERS_OVER_CREDIT_LIMIT = """WITH
worth AS (SELECT order_id, sum(quantity * unit_price) AS value
          FROM (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM sales_order_lines) GROUP BY 1),
o AS (SELECT o.order_id, o.customer_id, o.order_date, coalesce(w.value, 0) AS value, c.credit_limit, c.payment_days
      FROM (SELECT *, order_date + INTERVAL 1 DAY AS tomorrow FROM sales_orders) o
      ASOF LEFT JOIN customer_records c ON c.customer_id = o.customer_id AND o.tomorrow > c.valid_from
      LEFT JOIN worth w ON w.order_id = o.order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.credit_limit, CAST(sum(p.value) AS DECIMAL(38,2)) AS owed
FROM o JOIN o p ON p.customer_id = o.customer_id AND (p.order_date, p.order_id) <= (o.order_date, o.order_id)
               AND o.order_date - p.order_date <= o.payment_days
GROUP BY ALL HAVING sum(p.value) > o.credit_limit"""

CUSTOMER_MONTHLY_SNAPSHOT = f"""{_WAREHOUSE},
seen AS (SELECT customer_id, date_trunc('month', min(day)) AS first
         FROM (SELECT customer_id, order_date AS day FROM sales_orders
               UNION ALL SELECT customer_id, CAST(valid_from AS DATE) FROM customer_records) GROUP BY 1),
months AS (SELECT customer_id, CAST(unnest(generate_series(CAST(first AS TIMESTAMP),
             (SELECT CAST(date_trunc('month', max(order_date)) AS TIMESTAMP) FROM sales_orders), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM seen),
sold AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT order_id) AS n,
                coalesce(sum(quantity * unit_price), 0) AS revenue FROM fl GROUP BY 1, 2)
SELECT m.month, m.customer_id, c.customer_key, coalesce(s.n, 0) AS order_count,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce((SELECT sum(revenue) FROM sold p WHERE p.customer_id = m.customer_id AND p.month <= m.month
                      AND p.month > m.month - INTERVAL 12 MONTH), 0) AS DECIMAL(38,2)) AS revenue_12_months,
       CAST(date_diff('month', (SELECT max(month) FROM sold p WHERE p.customer_id = m.customer_id AND p.month <= m.month),
                      m.month) AS INTEGER) AS months_since_order
FROM months m LEFT JOIN sold s ON s.customer_id = m.customer_id AND s.month = m.month
LEFT JOIN customers_scd c ON c.customer_id = m.customer_id AND last_day(m.month) BETWEEN c.valid_from_date AND c.valid_to_date"""
