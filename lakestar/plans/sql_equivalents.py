"""Plain SQL statements of what several warehouse queries return.

They run on any SQL engine with window functions (tested with DuckDB) over
views named after the source tables, and serve as independent statements of
the expected results in the test suite.  They favour clarity over speed: the
point-in-time joins here compare every version of an entity with every order.
"""

_LOAD = "coalesce(folder_date, DATE '1900-01-01')"
_WHOLE = ("CASE WHEN regexp_matches(trim({x}), '^[+-]?[0-9]+(\\.0*)?$') "
          "THEN TRY_CAST(regexp_extract(trim({x}), '^([+-]?[0-9]+)', 1) AS BIGINT) END")

_LOOKUPS = """
lk AS (SELECT DISTINCT lookup, code_id, code_name FROM lookup_codes),
ci AS (SELECT DISTINCT city_id, city_name, state_province_id, valid_from,
              coalesce(folder_date, DATE '1900-01-01') AS ld FROM cities),
sp AS (SELECT DISTINCT state_province_id, state_province_name, sales_territory, country_id,
              valid_from, coalesce(folder_date, DATE '1900-01-01') AS ld FROM state_provinces),
co AS (SELECT DISTINCT country_id, country_name, continent, region, subregion, valid_from,
              coalesce(folder_date, DATE '1900-01-01') AS ld FROM countries)"""

_CUSTOMER_VERSIONS = f"""
cv AS (SELECT DISTINCT customer_id, customer_name, customer_category_id, buying_group_id,
              delivery_method_id, credit_limit, standard_discount_percentage, delivery_city_id,
              valid_from, folder_date, {_LOAD} AS ld
       FROM customer_records),
cpick AS (SELECT cv.customer_id, cv.valid_from, ci.city_name, ci.state_province_id,
                 row_number() OVER (PARTITION BY cv.customer_id, cv.valid_from
                                    ORDER BY ci.valid_from DESC) AS rn
          FROM cv JOIN ci ON ci.city_id = cv.delivery_city_id AND ci.ld <= cv.ld),
spick AS (SELECT cv.customer_id, cv.valid_from, sp.state_province_name, sp.sales_territory,
                 sp.country_id,
                 row_number() OVER (PARTITION BY cv.customer_id, cv.valid_from
                                    ORDER BY sp.valid_from DESC) AS rn
          FROM cv JOIN cpick c ON c.customer_id = cv.customer_id
                              AND c.valid_from = cv.valid_from AND c.rn = 1
                  JOIN sp ON sp.state_province_id = c.state_province_id AND sp.ld <= cv.ld),
copick AS (SELECT cv.customer_id, cv.valid_from, co.country_name, co.continent, co.region,
                  co.subregion,
                  row_number() OVER (PARTITION BY cv.customer_id, cv.valid_from
                                     ORDER BY co.valid_from DESC) AS rn
           FROM cv JOIN spick s ON s.customer_id = cv.customer_id
                               AND s.valid_from = cv.valid_from AND s.rn = 1
                   JOIN co ON co.country_id = s.country_id AND co.ld <= cv.ld),
customers AS (
  SELECT CAST(row_number() OVER (ORDER BY cv.ld, cv.customer_id, cv.valid_from) AS BIGINT)
           AS customer_key,
         cv.customer_id, cv.customer_name, cat.code_name AS customer_category_name,
         bg.code_name AS buying_group_name, dm.code_name AS delivery_method_name,
         cv.credit_limit, cv.standard_discount_percentage, c.city_name, s.state_province_name,
         s.sales_territory, o.country_name, o.continent, o.region, o.subregion,
         CAST(cv.valid_from AS DATE) AS valid_from_date, cv.valid_from, cv.ld
  FROM cv
  LEFT JOIN lk cat ON cat.lookup = 'customer_categories' AND cat.code_id = cv.customer_category_id
  LEFT JOIN lk bg ON bg.lookup = 'buying_groups'
                  AND bg.code_id = {_WHOLE.format(x='cv.buying_group_id')}
  LEFT JOIN lk dm ON dm.lookup = 'delivery_methods' AND dm.code_id = cv.delivery_method_id
  LEFT JOIN cpick c ON c.customer_id = cv.customer_id AND c.valid_from = cv.valid_from
                   AND c.rn = 1
  LEFT JOIN spick s ON s.customer_id = cv.customer_id AND s.valid_from = cv.valid_from
                   AND s.rn = 1
  LEFT JOIN copick o ON o.customer_id = cv.customer_id AND o.valid_from = cv.valid_from
                    AND o.rn = 1)"""

_SUPPLIER_VERSIONS = f"""
sv AS (SELECT DISTINCT supplier_id, supplier_name, supplier_category_id, delivery_method_id,
              payment_days, delivery_city_id, phone_number, bank_account_name, valid_from,
              folder_date, {_LOAD} AS ld
       FROM supplier_records),
scity AS (SELECT sv.supplier_id, sv.valid_from, ci.city_name,
                 row_number() OVER (PARTITION BY sv.supplier_id, sv.valid_from
                                    ORDER BY ci.valid_from DESC) AS rn
          FROM sv JOIN ci ON ci.city_id = sv.delivery_city_id AND ci.ld <= sv.ld),
suppliers AS (
  SELECT CAST(row_number() OVER (ORDER BY sv.ld, sv.supplier_id, sv.valid_from) AS BIGINT)
           AS supplier_key,
         sv.supplier_id, sv.supplier_name, cat.code_name AS supplier_category_name,
         sv.payment_days, dm.code_name AS delivery_method_name, c.city_name, sv.phone_number,
         sv.bank_account_name, CAST(sv.valid_from AS DATE) AS valid_from_date, sv.valid_from,
         sv.ld
  FROM sv
  LEFT JOIN lk cat ON cat.lookup = 'supplier_categories' AND cat.code_id = sv.supplier_category_id
  LEFT JOIN lk dm ON dm.lookup = 'delivery_methods'
                  AND dm.code_id = {_WHOLE.format(x='sv.delivery_method_id')}
  LEFT JOIN scity c ON c.supplier_id = sv.supplier_id AND c.valid_from = sv.valid_from
                   AND c.rn = 1)"""

_SCD = """
{name}_scd AS (
  SELECT *,
         coalesce(CAST(lead(valid_from_date) OVER w - INTERVAL 1 DAY AS DATE),
                  DATE '9999-12-31') AS valid_to_date,
         CASE WHEN lead({key}) OVER w IS NULL THEN 'Y' ELSE '{flag}' END AS is_active_member
  FROM {name} WINDOW w AS (PARTITION BY {id} ORDER BY valid_from, {key}))"""

_CUSTOMER_SCD = _SCD.format(name="customers", key="customer_key", flag="F", id="customer_id")
_SUPPLIER_SCD = _SCD.format(name="suppliers", key="supplier_key", flag="N", id="supplier_id")

_ITEMS = """
supinit AS (SELECT supplier_id, supplier_name FROM (
              SELECT DISTINCT supplier_id, supplier_name, valid_from,
                     row_number() OVER (PARTITION BY supplier_id ORDER BY valid_from DESC) AS rn
              FROM (SELECT DISTINCT * FROM supplier_records WHERE folder_date IS NULL))
            WHERE rn = 1),
items AS (
  SELECT CAST(row_number() OVER (ORDER BY si.stock_item_id) AS BIGINT) AS stock_item_key,
         si.stock_item_id, col.code_name AS color_name, pt.code_name AS package_type_name,
         si.brand, s.supplier_name, si.lead_time_days, DATE '2013-01-01' AS valid_from_date,
         si.supplier_id
  FROM stock_items si
  LEFT JOIN lk col ON col.lookup = 'colors' AND col.code_id = si.color_id
  LEFT JOIN lk pt ON pt.lookup = 'package_types' AND pt.code_id = si.outer_package_id
  LEFT JOIN supinit s ON s.supplier_id = si.supplier_id)"""

_FACTS = """
ln AS (SELECT DISTINCT order_line_id, order_id, stock_item_id, quantity, unit_price, folder_date
       FROM sales_order_lines),
fl AS (SELECT ln.order_line_id, ln.order_id, ln.stock_item_id, ln.quantity, ln.unit_price,
              o.customer_id, o.order_date, o.folder_date AS f
       FROM ln JOIN sales_orders o ON o.order_id = ln.order_id AND o.folder_date = ln.folder_date),
cinit AS (SELECT customer_id, customer_key FROM (
            SELECT customer_id, customer_key,
                   row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) AS rn
            FROM customers WHERE ld = DATE '1900-01-01') WHERE rn = 1),
sinit AS (SELECT supplier_id, supplier_key FROM (
            SELECT supplier_id, supplier_key,
                   row_number() OVER (PARTITION BY supplier_id ORDER BY valid_from DESC) AS rn
            FROM suppliers WHERE ld = DATE '1900-01-01') WHERE rn = 1),
cpit AS (SELECT fl.order_line_id, c.customer_key,
                row_number() OVER (PARTITION BY fl.order_line_id
                                   ORDER BY c.valid_from DESC, c.customer_key DESC) AS rn
         FROM fl JOIN customers c ON c.customer_id = fl.customer_id
                                 AND c.valid_from_date <= fl.order_date AND c.ld <= fl.f
         WHERE fl.f > DATE '2019-12-31'),
spit AS (SELECT fl.order_line_id, s.supplier_key,
                row_number() OVER (PARTITION BY fl.order_line_id
                                   ORDER BY s.valid_from DESC, s.supplier_key DESC) AS rn
         FROM fl JOIN items i ON i.stock_item_id = fl.stock_item_id
                 JOIN suppliers s ON s.supplier_id = i.supplier_id
                                 AND s.valid_from_date <= fl.order_date AND s.ld <= fl.f
         WHERE fl.f > DATE '2019-12-31'),
facts AS (
  SELECT CAST(year(fl.order_date) * 10000 + month(fl.order_date) * 100 + day(fl.order_date)
              AS INTEGER) AS order_date_key,
         CASE WHEN fl.f <= DATE '2019-12-31' THEN ci.customer_key ELSE cp.customer_key END
           AS customer_key,
         i.stock_item_key,
         CASE WHEN fl.f <= DATE '2019-12-31' THEN si.supplier_key ELSE sp.supplier_key END
           AS supplier_key,
         fl.order_line_id, fl.order_id, fl.quantity, fl.unit_price,
         fl.f AS sales_order_path_date
  FROM fl
  LEFT JOIN cinit ci ON ci.customer_id = fl.customer_id
  LEFT JOIN items i ON i.stock_item_id = fl.stock_item_id
  LEFT JOIN sinit si ON si.supplier_id = i.supplier_id
  LEFT JOIN cpit cp ON cp.order_line_id = fl.order_line_id AND cp.rn = 1
  LEFT JOIN spit sp ON sp.order_line_id = fl.order_line_id AND sp.rn = 1)"""

_CUSTOMER_COLS = ("customer_key, customer_id, customer_name, customer_category_name, "
                  "buying_group_name, delivery_method_name, credit_limit, "
                  "standard_discount_percentage, city_name, state_province_name, "
                  "sales_territory, country_name, continent, region, subregion, valid_from_date")
_SUPPLIER_COLS = ("supplier_key, supplier_id, supplier_name, supplier_category_name, "
                  "payment_days, delivery_method_name, city_name, phone_number, "
                  "bank_account_name, valid_from_date")
_FACT_COLS = ("order_date_key, customer_key, stock_item_key, supplier_key, order_line_id, "
              "order_id, quantity, unit_price, sales_order_path_date")

_WAREHOUSE = (f"WITH {_LOOKUPS},{_CUSTOMER_VERSIONS},{_SUPPLIER_VERSIONS},{_ITEMS},"
              f"{_CUSTOMER_SCD},{_SUPPLIER_SCD},{_FACTS}")

DIM_CUSTOMERS_ALL_VERSIONS = f"""WITH {_LOOKUPS},{_CUSTOMER_VERSIONS}
SELECT {_CUSTOMER_COLS} FROM customers"""

DIM_CUSTOMERS_INITIAL = f"""WITH {_LOOKUPS},{_CUSTOMER_VERSIONS}
SELECT {_CUSTOMER_COLS} FROM customers WHERE ld = DATE '1900-01-01'"""

DIM_SUPPLIERS_ALL_VERSIONS = f"""WITH {_LOOKUPS},{_SUPPLIER_VERSIONS}
SELECT {_SUPPLIER_COLS} FROM suppliers"""

DIM_SUPPLIERS_INITIAL = f"""WITH {_LOOKUPS},{_SUPPLIER_VERSIONS}
SELECT {_SUPPLIER_COLS} FROM suppliers WHERE ld = DATE '1900-01-01'"""

SCD2_CUSTOMERS = f"""WITH {_LOOKUPS},{_CUSTOMER_VERSIONS},{_CUSTOMER_SCD}
SELECT {_CUSTOMER_COLS}, valid_to_date, is_active_member FROM customers_scd"""

SCD2_SUPPLIERS = f"""WITH {_LOOKUPS},{_SUPPLIER_VERSIONS},{_SUPPLIER_SCD}
SELECT {_SUPPLIER_COLS}, valid_to_date, is_active_member FROM suppliers_scd"""

DIM_STOCK_ITEMS = f"""WITH {_LOOKUPS},{_ITEMS}
SELECT stock_item_key, stock_item_id, color_name, package_type_name, brand, supplier_name,
       lead_time_days, valid_from_date FROM items"""

DIM_DATE = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
       CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) + 1 AS INTEGER) AS week_day,
       dayname(d) AS week_day_name, CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year
FROM (SELECT CAST(unnest(generate_series(make_date(year(min(order_date)), 1, 1),
                                          make_date(year(max(order_date)), 12, 31),
                                          INTERVAL 1 DAY)) AS DATE) AS d
      FROM sales_orders)"""

FACT_SALES_ALL = f"""{_WAREHOUSE}
SELECT {_FACT_COLS} FROM facts"""

SALES_BY_CATEGORY_YEAR = f"""{_WAREHOUSE}
SELECT c.customer_category_name, CAST(f.order_date_key // 10000 AS INTEGER) AS year,
       count(*) AS line_count, count(DISTINCT f.order_id) AS order_count,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.quantity * f.unit_price) AS DECIMAL(38,2)) AS revenue
FROM facts f LEFT JOIN customers_scd c ON c.customer_key = f.customer_key
GROUP BY 1, 2"""

SALES_BY_SUPPLIER_CATEGORY_YEAR = f"""{_WAREHOUSE}
SELECT s.supplier_category_name, CAST(f.order_date_key // 10000 AS INTEGER) AS year,
       count(*) AS line_count, count(DISTINCT f.order_id) AS order_count,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.quantity * f.unit_price) AS DECIMAL(38,2)) AS revenue
FROM facts f LEFT JOIN suppliers_scd s ON s.supplier_key = f.supplier_key
GROUP BY 1, 2"""

SALES_BY_CUSTOMER = f"""{_WAREHOUSE}
SELECT f.customer_key, c.customer_id, c.customer_name, c.customer_category_name,
       count(*) AS line_count, count(DISTINCT f.order_id) AS order_count,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.quantity * f.unit_price) AS DECIMAL(38,2)) AS revenue
FROM facts f LEFT JOIN customers_scd c ON c.customer_key = f.customer_key
GROUP BY 1, 2, 3, 4"""

RUNNING_MONTHLY_SALES = f"""{_WAREHOUSE},
m AS (SELECT CAST(date_trunc('month', strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d'))
                  AS DATE) AS month,
             sum(quantity * unit_price) AS revenue FROM facts GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))
                       AS DATE) AS month FROM m),
full_m AS (SELECT months.month, coalesce(m.revenue, 0) AS revenue
           FROM months LEFT JOIN m USING (month))
SELECT month, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(month) ORDER BY month) AS DECIMAL(38,2))
         AS revenue_ytd,
       CAST(sum(revenue) OVER (ORDER BY month) AS DECIMAL(38,2)) AS revenue_running
FROM full_m"""

LATEST_CUSTOMERS = """
SELECT * EXCLUDE (folder_date, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) AS rn
  FROM customer_records) WHERE rn = 1"""

CUSTOMER_ORDER_SPAN = """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS order_count, count(DISTINCT order_date) AS active_days
FROM sales_orders GROUP BY customer_id"""

_MEASURES = """count(*) AS line_count, count(DISTINCT f.order_id) AS order_count,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.quantity * f.unit_price) AS DECIMAL(38,2)) AS revenue"""
_ORDER_DATE = "CAST(strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d') AS DATE)"


def _latest(table: str, key: str) -> str:
    return f"""
SELECT * EXCLUDE (folder_date, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY valid_from DESC) AS rn
  FROM {table}) WHERE rn = 1"""


LATEST_SUPPLIERS = _latest("supplier_records", "supplier_id")
LATEST_CITIES = _latest("cities", "city_id")
LATEST_STATE_PROVINCES = _latest("state_provinces", "state_province_id")
LATEST_COUNTRIES = _latest("countries", "country_id")

# The customer and supplier loads of 2020-07-01 and 2020-04-20.
DIM_CUSTOMERS_INCREMENT = f"""WITH {_LOOKUPS},{_CUSTOMER_VERSIONS}
SELECT {_CUSTOMER_COLS} FROM customers WHERE ld = DATE '2020-07-01'"""

DIM_SUPPLIERS_INCREMENT = f"""WITH {_LOOKUPS},{_SUPPLIER_VERSIONS}
SELECT {_SUPPLIER_COLS} FROM suppliers WHERE ld = DATE '2020-04-20'"""

# Keys issued before the load of 2020-07-01.
MAX_SURROGATE_KEY = """
SELECT 'customers' AS dimension, CAST(count(*) AS BIGINT) AS max_key
FROM (SELECT DISTINCT * FROM customer_records
      WHERE folder_date IS NULL OR folder_date < DATE '2020-07-01')
UNION ALL
SELECT 'suppliers', CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM supplier_records
      WHERE folder_date IS NULL OR folder_date < DATE '2020-07-01')"""

# Customers as they stood on 2020-06-30.
CUSTOMERS_AS_OF_DATE = f"""WITH {_LOOKUPS},{_CUSTOMER_VERSIONS},{_CUSTOMER_SCD}
SELECT {_CUSTOMER_COLS}, valid_to_date, is_active_member FROM customers_scd
WHERE valid_from_date <= DATE '2020-06-30' AND DATE '2020-06-30' <= valid_to_date"""

# Geography known on 2020-06-30.
GEOGRAPHY_AS_OF = f"""WITH {_LOOKUPS},
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_id
                                                   ORDER BY valid_from DESC) AS rn
                     FROM ci WHERE ld <= DATE '2020-06-30') WHERE rn = 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state_province_id
                                                   ORDER BY valid_from DESC) AS rn
                     FROM sp WHERE ld <= DATE '2020-06-30') WHERE rn = 1),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country_id
                                                   ORDER BY valid_from DESC) AS rn
                     FROM co WHERE ld <= DATE '2020-06-30') WHERE rn = 1)
SELECT c.city_id, c.city_name, s.state_province_name, s.sales_territory, k.country_name,
       k.continent, k.region, k.subregion
FROM c LEFT JOIN s ON s.state_province_id = c.state_province_id
       LEFT JOIN k ON k.country_id = s.country_id"""

CUSTOMER_VERSION_AT_ORDER = f"""WITH {_LOOKUPS},{_CUSTOMER_VERSIONS},{_CUSTOMER_SCD}
SELECT o.order_id, o.customer_id, o.order_date, c.customer_key
FROM sales_orders o LEFT JOIN customers_scd c
  ON c.customer_id = o.customer_id AND c.valid_from_date <= o.order_date
 AND o.order_date <= c.valid_to_date"""

FACT_SALES_INITIAL = f"""WITH {_LOOKUPS},{_CUSTOMER_VERSIONS},{_SUPPLIER_VERSIONS},{_ITEMS},
cinit AS (SELECT customer_id, customer_key FROM (
            SELECT customer_id, customer_key,
                   row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) AS rn
            FROM customers WHERE ld = DATE '1900-01-01') WHERE rn = 1),
sinit AS (SELECT supplier_id, supplier_key FROM (
            SELECT supplier_id, supplier_key,
                   row_number() OVER (PARTITION BY supplier_id ORDER BY valid_from DESC) AS rn
            FROM suppliers WHERE ld = DATE '1900-01-01') WHERE rn = 1),
ln AS (SELECT DISTINCT order_line_id, order_id, stock_item_id, quantity, unit_price
       FROM sales_order_lines)
SELECT CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date)
            AS INTEGER) AS order_date_key,
       ci.customer_key, i.stock_item_key, si.supplier_key, ln.order_line_id, o.order_id,
       ln.quantity, ln.unit_price, o.folder_date AS sales_order_path_date
FROM ln JOIN sales_orders o ON o.order_id = ln.order_id AND o.folder_date <= DATE '2019-12-31'
LEFT JOIN cinit ci ON ci.customer_id = o.customer_id
LEFT JOIN items i ON i.stock_item_id = ln.stock_item_id
LEFT JOIN sinit si ON si.supplier_id = i.supplier_id"""

FACT_SALES_HISTORICAL_DAY = f"""{_WAREHOUSE}
SELECT {_FACT_COLS} FROM facts WHERE sales_order_path_date = DATE '2016-05-02'"""

FACT_SALES_POINT_IN_TIME_DAY = f"""{_WAREHOUSE}
SELECT {_FACT_COLS} FROM facts WHERE sales_order_path_date = DATE '2020-03-02'"""

HISTORICAL_FACT_BACKFILL = f"""{_WAREHOUSE}
SELECT {_FACT_COLS} FROM facts WHERE sales_order_path_date <= DATE '2019-12-31'"""

_RESTATED = """
rc AS (SELECT fl.order_line_id, c.customer_key,
              row_number() OVER (PARTITION BY fl.order_line_id
                                 ORDER BY c.valid_from DESC, c.customer_key DESC) AS rn
       FROM fl JOIN customers c ON c.customer_id = fl.customer_id
                               AND c.valid_from_date <= fl.order_date),
rs AS (SELECT fl.order_line_id, s.supplier_key,
              row_number() OVER (PARTITION BY fl.order_line_id
                                 ORDER BY s.valid_from DESC, s.supplier_key DESC) AS rn
       FROM fl JOIN items i ON i.stock_item_id = fl.stock_item_id
               JOIN suppliers s ON s.supplier_id = i.supplier_id
                               AND s.valid_from_date <= fl.order_date),
restated AS (
  SELECT f.order_date_key, rc.customer_key, f.stock_item_key, rs.supplier_key,
         f.order_line_id, f.order_id, f.quantity, f.unit_price, f.sales_order_path_date
  FROM facts f
  LEFT JOIN rc ON rc.order_line_id = f.order_line_id AND rc.rn = 1
  LEFT JOIN rs ON rs.order_line_id = f.order_line_id AND rs.rn = 1)"""

RESTATED_FACT_SALES = f"""{_WAREHOUSE},{_RESTATED}
SELECT {_FACT_COLS} FROM restated"""

LATE_VERSION_FACT_DRIFT = f"""{_WAREHOUSE},{_RESTATED}
SELECT f.order_line_id, f.order_id, f.sales_order_path_date,
       f.customer_key AS loaded_customer_key, r.customer_key AS restated_customer_key,
       f.supplier_key AS loaded_supplier_key, r.supplier_key AS restated_supplier_key
FROM facts f JOIN restated r ON r.order_line_id = f.order_line_id
WHERE f.sales_order_path_date >= DATE '2020-01-01'
  AND (f.customer_key IS DISTINCT FROM r.customer_key
       OR f.supplier_key IS DISTINCT FROM r.supplier_key)"""

FACT_KEY_MISSES = f"""{_WAREHOUSE}
SELECT CAST(date_trunc('month', sales_order_path_date) AS DATE) AS month,
       count(*) AS fact_rows, count(*) FILTER (WHERE customer_key IS NULL) AS null_customer_key,
       count(*) FILTER (WHERE stock_item_key IS NULL) AS null_stock_item_key,
       count(*) FILTER (WHERE supplier_key IS NULL) AS null_supplier_key
FROM facts GROUP BY 1"""

SALES_BY_ORDER = f"""{_WAREHOUSE}
SELECT f.order_id, f.order_date_key, f.customer_key, {_MEASURES}
FROM facts f GROUP BY 1, 2, 3"""

SALES_BY_PRODUCT = f"""{_WAREHOUSE}
SELECT f.stock_item_key, i.stock_item_id, i.color_name, i.brand, {_MEASURES}
FROM facts f LEFT JOIN items i ON i.stock_item_key = f.stock_item_key GROUP BY 1, 2, 3, 4"""

SALES_BY_SUPPLIER = f"""{_WAREHOUSE}
SELECT f.supplier_key, s.supplier_id, s.supplier_name, s.supplier_category_name, {_MEASURES}
FROM facts f LEFT JOIN suppliers_scd s ON s.supplier_key = f.supplier_key
GROUP BY 1, 2, 3, 4"""

SALES_BY_TERRITORY_MONTH = f"""{_WAREHOUSE}
SELECT c.sales_territory, CAST(date_trunc('month', {_ORDER_DATE}) AS DATE) AS month,
       {_MEASURES}
FROM facts f LEFT JOIN customers_scd c ON c.customer_key = f.customer_key GROUP BY 1, 2"""

SALES_BY_BUYING_GROUP_QUARTER = f"""{_WAREHOUSE}
SELECT c.buying_group_name, CAST(year({_ORDER_DATE}) AS INTEGER) AS year,
       CAST(quarter({_ORDER_DATE}) AS INTEGER) AS quarter, {_MEASURES}
FROM facts f LEFT JOIN customers_scd c ON c.customer_key = f.customer_key GROUP BY 1, 2, 3"""

TOP_STOCK_ITEMS_PER_MONTH = f"""{_WAREHOUSE},
per AS (SELECT CAST(date_trunc('month', {_ORDER_DATE}) AS DATE) AS month, i.stock_item_id,
               CAST(sum(f.quantity * f.unit_price) AS DECIMAL(38,2)) AS revenue,
               CAST(sum(f.quantity) AS BIGINT) AS total_quantity
        FROM facts f JOIN items i ON i.stock_item_key = f.stock_item_key
        GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month
                                             ORDER BY revenue DESC NULLS LAST,
                                                      stock_item_id) AS INTEGER) AS rank
           FROM per)
SELECT month, rank, stock_item_id, revenue, total_quantity FROM ranked WHERE rank <= 10"""

SALES_BY_CATEGORY_ASOF_VS_CURRENT = f"""{_WAREHOUSE},
lines AS (SELECT f.quantity * f.unit_price AS v, c.customer_category_name AS at_sale,
                 cur.customer_category_name AS now_cat
          FROM facts f
          JOIN sales_orders o ON o.order_id = f.order_id
          LEFT JOIN customers_scd c ON c.customer_key = f.customer_key
          LEFT JOIN customers_scd cur ON cur.customer_id = o.customer_id
                                     AND cur.is_active_member = 'Y'),
a AS (SELECT at_sale AS cat, sum(v) AS r FROM lines GROUP BY 1),
b AS (SELECT now_cat AS cat, sum(v) AS r FROM lines GROUP BY 1)
SELECT coalesce(a.cat, b.cat) AS customer_category_name,
       CAST(coalesce(a.r, 0) AS DECIMAL(38,2)) AS revenue_as_of_sale,
       CAST(coalesce(b.r, 0) AS DECIMAL(38,2)) AS revenue_current
FROM a FULL JOIN b ON a.cat IS NOT DISTINCT FROM b.cat"""

EMPTY_VERSION_INTERVALS = f"""{_WAREHOUSE}
SELECT 'customers' AS dimension, customer_key AS surrogate_key, customer_id AS natural_id,
       valid_from_date, valid_to_date
FROM customers_scd WHERE valid_to_date < valid_from_date
UNION ALL
SELECT 'suppliers', supplier_key, supplier_id, valid_from_date, valid_to_date
FROM suppliers_scd WHERE valid_to_date < valid_from_date"""

VALIDATE_ORDER_LINES = """
WITH l AS (SELECT order_line_id, order_id, stock_item_id, unit_price, quantity, folder_date,
                  count(*) AS copies
           FROM sales_order_lines GROUP BY ALL),
x AS (SELECT l.*, o.order_id AS oid, o.folder_date AS ofolder,
             EXISTS (SELECT 1 FROM stock_items s WHERE s.stock_item_id = l.stock_item_id) AS item_ok
      FROM l LEFT JOIN sales_orders o ON o.order_id = l.order_id)
SELECT order_line_id, 'orphan_order' AS problem, folder_date FROM x WHERE oid IS NULL
UNION ALL SELECT order_line_id, 'other_folder', folder_date FROM x
  WHERE oid IS NOT NULL AND ofolder <> folder_date
UNION ALL SELECT order_line_id, 'unknown_stock_item', folder_date FROM x WHERE NOT item_ok
UNION ALL SELECT order_line_id, 'null_price', folder_date FROM x WHERE unit_price IS NULL
UNION ALL SELECT order_line_id, 'zero_quantity', folder_date FROM x WHERE quantity <= 0
UNION ALL SELECT order_line_id, 'repeated', folder_date FROM x WHERE copies > 1"""

_OK_TEXT = ("(trim({x}) IS NULL OR trim({x}) = '' OR upper(trim({x})) = 'NULL' "
            "OR regexp_matches(trim({x}), '^[+-]?[0-9]+(\\.0*)?$'))")

VALIDATE_CUSTOMER_RECORDS = f"""
WITH r AS (SELECT customer_id, valid_from, folder_date, buying_group_id,
                  alternate_contact_person_id, delivery_city_id, customer_category_id,
                  delivery_method_id, count(*) AS copies
           FROM customer_records GROUP BY ALL),
x AS (SELECT r.*, {_WHOLE.format(x='r.buying_group_id')} AS bg FROM r),
lk AS (SELECT DISTINCT lookup, code_id FROM lookup_codes)
SELECT customer_id, valid_from, 'bad_number_text' AS problem, folder_date FROM x
  WHERE NOT ({_OK_TEXT.format(x='buying_group_id')}
             AND {_OK_TEXT.format(x='alternate_contact_person_id')})
UNION ALL SELECT customer_id, valid_from, 'unknown_city', folder_date FROM x
  WHERE delivery_city_id IS NULL OR delivery_city_id NOT IN (SELECT city_id FROM cities
                                                             WHERE city_id IS NOT NULL)
UNION ALL SELECT customer_id, valid_from, 'unknown_category', folder_date FROM x
  WHERE customer_category_id IS NULL OR customer_category_id NOT IN (
    SELECT code_id FROM lk WHERE lookup = 'customer_categories')
UNION ALL SELECT customer_id, valid_from, 'unknown_delivery_method', folder_date FROM x
  WHERE delivery_method_id IS NULL OR delivery_method_id NOT IN (
    SELECT code_id FROM lk WHERE lookup = 'delivery_methods')
UNION ALL SELECT customer_id, valid_from, 'unknown_buying_group', folder_date FROM x
  WHERE bg IS NOT NULL AND bg NOT IN (SELECT code_id FROM lk WHERE lookup = 'buying_groups')
UNION ALL SELECT customer_id, valid_from, 'repeated', folder_date FROM x WHERE copies > 1"""

VALIDATE_SUPPLIER_RECORDS = f"""
WITH r AS (SELECT supplier_id, valid_from, folder_date, delivery_method_id, delivery_city_id,
                  supplier_category_id, count(*) AS copies
           FROM supplier_records GROUP BY ALL),
x AS (SELECT r.*, {_WHOLE.format(x='r.delivery_method_id')} AS dm FROM r),
lk AS (SELECT DISTINCT lookup, code_id FROM lookup_codes)
SELECT supplier_id, valid_from, 'bad_number_text' AS problem, folder_date FROM x
  WHERE NOT {_OK_TEXT.format(x='delivery_method_id')}
UNION ALL SELECT supplier_id, valid_from, 'unknown_city', folder_date FROM x
  WHERE delivery_city_id IS NULL OR delivery_city_id NOT IN (SELECT city_id FROM cities
                                                             WHERE city_id IS NOT NULL)
UNION ALL SELECT supplier_id, valid_from, 'unknown_category', folder_date FROM x
  WHERE supplier_category_id IS NULL OR supplier_category_id NOT IN (
    SELECT code_id FROM lk WHERE lookup = 'supplier_categories')
UNION ALL SELECT supplier_id, valid_from, 'unknown_delivery_method', folder_date FROM x
  WHERE dm IS NOT NULL AND dm NOT IN (SELECT code_id FROM lk WHERE lookup = 'delivery_methods')
UNION ALL SELECT supplier_id, valid_from, 'repeated', folder_date FROM x WHERE copies > 1"""

LINES_IN_OTHER_FOLDER = """
SELECT l.order_line_id, l.order_id, l.folder_date AS line_folder_date,
       o.folder_date AS order_folder_date,
       CAST(datediff('day', o.folder_date, l.folder_date) AS INTEGER) AS days_apart
FROM (SELECT DISTINCT order_line_id, order_id, folder_date FROM sales_order_lines) l
JOIN sales_orders o ON o.order_id = l.order_id AND o.folder_date <> l.folder_date"""


def _repeat(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS total_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows")


REPEATED_ROW_COUNTS = "SELECT *, total_rows - distinct_rows AS repeated_rows FROM (" + \
    " UNION ALL ".join(_repeat(t) for t in (
        "sales_orders", "sales_order_lines", "customer_records", "supplier_records",
        "stock_items", "cities", "state_provinces", "countries", "lookup_codes")) + ")"

_VERSIONED = (("customer_records", "customer_id"), ("supplier_records", "supplier_id"),
              ("cities", "city_id"), ("state_provinces", "state_province_id"),
              ("countries", "country_id"))

LATE_LANDED_VERSIONS = " UNION ALL ".join(
    f"""SELECT DISTINCT '{t}' AS table_name, {k} AS natural_id, valid_from, folder_date,
       CAST(datediff('day', CAST(valid_from AS DATE), folder_date) AS INTEGER) AS lag_days
FROM {t} WHERE folder_date IS NOT NULL AND folder_date > CAST(valid_from AS DATE)"""
    for t, k in _VERSIONED)

COUNT_AFTER_CUTOFF = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name,
       count(*) FILTER (WHERE CAST(valid_from AS DATE) > DATE '2019-12-31') AS rows_after_cutoff
FROM {t}""" for t, _ in _VERSIONED)

DISTINCT_CHANGE_DATES = "SELECT change_date, CAST(count(DISTINCT t) AS INTEGER) AS table_count " \
    "FROM (" + " UNION ALL ".join(
        f"SELECT CAST(valid_from AS DATE) AS change_date, '{t}' AS t FROM {t}"
        for t, _ in _VERSIONED) + ") WHERE change_date > DATE '2019-12-31' GROUP BY 1"

UNKNOWN_REFERENCES = " UNION ALL ".join(
    f"""SELECT '{s}.{c}' AS source, count(*) AS bad_rows, count(DISTINCT {c}) AS bad_ids
FROM (SELECT DISTINCT * FROM {s}) x
WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {tc} FROM {t} WHERE {tc} IS NOT NULL)"""
    for s, c, t, tc in (
        ("sales_orders", "customer_id", "customer_records", "customer_id"),
        ("sales_order_lines", "order_id", "sales_orders", "order_id"),
        ("sales_order_lines", "stock_item_id", "stock_items", "stock_item_id"),
        ("stock_items", "supplier_id", "supplier_records", "supplier_id"),
        ("customer_records", "delivery_city_id", "cities", "city_id"),
        ("supplier_records", "delivery_city_id", "cities", "city_id"),
        ("cities", "state_province_id", "state_provinces", "state_province_id"),
        ("state_provinces", "country_id", "countries", "country_id")))

CLEAN_STOCK_ITEM_NAMES = """
SELECT stock_item_id, replace(replace(stock_item_name, '"', ''), '\\', '') AS stock_item_name
FROM stock_items"""

CREDIT_LIMIT_CHANGES = """
WITH r AS (SELECT DISTINCT customer_id, valid_from, credit_limit FROM customer_records),
x AS (SELECT *, lag(credit_limit) OVER w AS old_credit_limit, row_number() OVER w AS n
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, valid_from, CAST(valid_from AS DATE) AS change_date, old_credit_limit,
       credit_limit AS new_credit_limit
FROM x WHERE n > 1 AND old_credit_limit IS DISTINCT FROM credit_limit"""

_CUSTOMER_CONTENT = (
    "customer_id, customer_name, bill_to_customer_id, customer_category_id, buying_group_id, "
    "primary_contact_person_id, alternate_contact_person_id, delivery_method_id, "
    "delivery_city_id, postal_city_id, credit_limit, account_opened_date, "
    "standard_discount_percentage, is_statement_sent, is_on_credit_hold, payment_days, "
    "phone_number, fax_number, delivery_run, run_position, website_url, "
    "delivery_address_line1, delivery_address_line2, delivery_postal_code, delivery_location, "
    "postal_address_line1, postal_address_line2, postal_postal_code")

UNCHANGED_VERSIONS = f"""
WITH r AS (SELECT DISTINCT * FROM customer_records),
x AS (SELECT customer_id, valid_from, lag(valid_from) OVER w AS previous_valid_from,
             struct_pack({_CUSTOMER_CONTENT}) AS cur,
             lag(struct_pack({_CUSTOMER_CONTENT})) OVER w AS prev
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, valid_from, previous_valid_from FROM x
WHERE previous_valid_from IS NOT NULL AND cur IS NOT DISTINCT FROM prev"""

SALES_STAR = f"""{_WAREHOUSE}
SELECT f.order_date_key, f.customer_key, f.stock_item_key, f.supplier_key, f.order_line_id,
       f.order_id, f.quantity, f.unit_price, f.sales_order_path_date, c.customer_id,
       c.customer_name, c.customer_category_name, c.buying_group_name, c.sales_territory,
       c.country_name, i.stock_item_id, i.color_name, i.brand, s.supplier_id, s.supplier_name,
       s.supplier_category_name, CAST(year({_ORDER_DATE}) AS INTEGER) AS year,
       CAST(quarter({_ORDER_DATE}) AS INTEGER) AS quarter,
       CAST(month({_ORDER_DATE}) AS INTEGER) AS month
FROM facts f
LEFT JOIN customers_scd c ON c.customer_key = f.customer_key
LEFT JOIN suppliers_scd s ON s.supplier_key = f.supplier_key
LEFT JOIN items i ON i.stock_item_key = f.stock_item_key"""

CURRENT_CUSTOMERS_LATEST_GEOGRAPHY = f"""WITH
lk AS (SELECT DISTINCT lookup, code_id, code_name FROM lookup_codes),
cur AS ({LATEST_CUSTOMERS}),
lci AS ({LATEST_CITIES}),
lsp AS ({LATEST_STATE_PROVINCES}),
lco AS ({LATEST_COUNTRIES})
SELECT cur.customer_id, cur.customer_name, cat.code_name AS customer_category_name,
       bg.code_name AS buying_group_name, dm.code_name AS delivery_method_name,
       cur.credit_limit, lci.city_name, lsp.state_province_name, lsp.sales_territory,
       lco.country_name, CAST(cur.valid_from AS DATE) AS valid_from_date
FROM cur
LEFT JOIN lk cat ON cat.lookup = 'customer_categories' AND cat.code_id = cur.customer_category_id
LEFT JOIN lk bg ON bg.lookup = 'buying_groups'
                AND bg.code_id = {_WHOLE.format(x='cur.buying_group_id')}
LEFT JOIN lk dm ON dm.lookup = 'delivery_methods' AND dm.code_id = cur.delivery_method_id
LEFT JOIN lci ON lci.city_id = cur.delivery_city_id
LEFT JOIN lsp ON lsp.state_province_id = lci.state_province_id
LEFT JOIN lco ON lco.country_id = lsp.country_id"""

# Facts of the incremental folders (2020-01-01 on), as the range load and the fact stream write.
INCREMENTAL_FACTS = f"""{_WAREHOUSE}
SELECT {_FACT_COLS} FROM facts WHERE sales_order_path_date >= DATE '2020-01-01'"""

INITIAL_WAREHOUSE_BUILD = f"""{_WAREHOUSE},
hist AS (SELECT count(*) AS n FROM facts WHERE sales_order_path_date <= DATE '2019-12-31'),
cal AS ({DIM_DATE})
SELECT 'dim_customers' AS table_name, count(*) AS row_count, max(customer_key) AS max_key
FROM customers WHERE ld = DATE '1900-01-01'
UNION ALL SELECT 'dim_suppliers', count(*), max(supplier_key) FROM suppliers
WHERE ld = DATE '1900-01-01'
UNION ALL SELECT 'dim_stock_items', count(*), max(stock_item_key) FROM items
UNION ALL SELECT 'dim_date', count(*), CAST(NULL AS BIGINT) FROM cal
UNION ALL SELECT 'fact_sales', n, CAST(NULL AS BIGINT) FROM hist"""

# The daily load of 2020-07-01 after every earlier day.
DAILY_INCREMENTAL_LOAD = f"""{_WAREHOUSE}
SELECT 'dim_customers' AS table_name,
       count(*) FILTER (WHERE ld = DATE '2020-07-01') AS rows_added,
       count(*) FILTER (WHERE ld <= DATE '2020-07-01') AS max_key FROM customers
UNION ALL
SELECT 'dim_suppliers', count(*) FILTER (WHERE ld = DATE '2020-07-01'),
       count(*) FILTER (WHERE ld <= DATE '2020-07-01') FROM suppliers
UNION ALL
SELECT 'fact_sales', count(*), CAST(NULL AS BIGINT) FROM facts
WHERE sales_order_path_date = DATE '2020-07-01'"""

REPLAY_DAILY_LOADS = f"""{_WAREHOUSE},
days AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2021-04-17',
                                            INTERVAL 1 DAY)) AS DATE) AS process_date)
SELECT d.process_date,
       (SELECT count(*) FROM customers c WHERE c.ld = d.process_date) AS customer_versions,
       (SELECT count(*) FROM suppliers s WHERE s.ld = d.process_date) AS supplier_versions,
       (SELECT count(*) FROM facts f WHERE f.sales_order_path_date = d.process_date)
         AS fact_rows,
       (SELECT count(*) FROM customers c WHERE c.ld <= d.process_date) AS max_customer_key,
       (SELECT count(*) FROM suppliers s WHERE s.ld <= d.process_date) AS max_supplier_key
FROM days d"""

PUBLISH_WAREHOUSE_VIEWS = f"""{_WAREHOUSE}
SELECT 'dim_customers' AS view_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'dim_customers_scd', count(*) FROM customers_scd
UNION ALL SELECT 'dim_suppliers', count(*) FROM suppliers
UNION ALL SELECT 'dim_suppliers_scd', count(*) FROM suppliers_scd
UNION ALL SELECT 'dim_stock_items', count(*) FROM items
UNION ALL SELECT 'dim_date', count(*) FROM ({DIM_DATE})
UNION ALL SELECT 'fact_sales', count(*) FROM facts
UNION ALL SELECT 'latest_customers', count(DISTINCT customer_id) FROM customer_records
UNION ALL SELECT 'latest_suppliers', count(DISTINCT supplier_id) FROM supplier_records
UNION ALL SELECT 'latest_cities', count(DISTINCT city_id) FROM cities
UNION ALL SELECT 'latest_state_provinces', count(DISTINCT state_province_id) FROM state_provinces
UNION ALL SELECT 'latest_countries', count(DISTINCT country_id) FROM countries"""

INGEST_NEW_PARTITIONS = """
SELECT 'sales_orders' AS table_name, folder_date, count(*) AS row_count
FROM sales_orders GROUP BY 2
UNION ALL SELECT 'sales_order_lines', folder_date, count(*) FROM sales_order_lines GROUP BY 2"""

_OK_NUMBER = ("(trim({x}) IS NULL OR trim({x}) = '' OR upper(trim({x})) = 'NULL' "
              "OR regexp_matches(trim({x}), '^[+-]?[0-9]+(\\.0*)?$'))")
_BAD = {"customer_records": f"NOT ({_OK_NUMBER.format(x='buying_group_id')} AND "
                            f"{_OK_NUMBER.format(x='alternate_contact_person_id')})",
        "supplier_records": f"NOT {_OK_NUMBER.format(x='delivery_method_id')}"}

LAND_SOURCE_EXPORTS = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT ({_BAD.get(t, 'FALSE')})) AS rows_landed,
       count(*) FILTER (WHERE {_BAD.get(t, 'FALSE')}) AS rows_rejected FROM {t}"""
    for t in ("sales_orders", "sales_order_lines", "customer_records", "supplier_records",
              "stock_items", "cities", "state_provinces", "countries", "lookup_codes"))

PREPARE_HISTORY_AND_FEED = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name,
       CASE WHEN CAST(valid_from AS DATE) <= DATE '2019-12-31' THEN 'history' ELSE 'feed' END
         AS phase,
       CASE WHEN CAST(valid_from AS DATE) > DATE '2019-12-31' THEN CAST(valid_from AS DATE) END
         AS change_date,
       count(*) AS row_count FROM {t} GROUP BY 1, 2, 3""" for t, _ in _VERSIONED)

STREAM_LATEST_CUSTOMERS = f"""
SELECT customer_id, customer_name, credit_limit, payment_days, delivery_city_id,
       customer_category_id, buying_group_id, valid_from FROM ({LATEST_CUSTOMERS})"""

STREAM_DAILY_SALES_TOTALS = """
SELECT o.order_date, count(*) AS line_count, count(DISTINCT l.order_id) AS order_count,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM sales_order_lines) l
JOIN sales_orders o ON o.order_id = l.order_id GROUP BY 1"""
