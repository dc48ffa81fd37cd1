"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes one job's result over the raw tables, registered as
views under their own names.  Tests run the job in Spark and the SQL in
DuckDB over the same Parquet files and compare the rows.  The SQL is written
from the definitions of the results, independently of the Spark plans.
"""

from __future__ import annotations

# --- shared fragments ------------------------------------------------------------

_TOKEN = r"regexp_extract(export_file, '_(\d{8}T\d{6})/', 1)"

_NEWEST_ORDERS_EXPORT = f"""
newest_orders AS (
  SELECT * EXCLUDE (tok) FROM (SELECT *, {_TOKEN} AS tok FROM food_orders)
  WHERE tok = (SELECT max({_TOKEN}) FROM food_orders)
)"""

_NEWEST_LINES_EXPORT = f"""
newest_lines AS (
  SELECT * EXCLUDE (tok) FROM (SELECT *, {_TOKEN} AS tok FROM order_details)
  WHERE tok = (SELECT max({_TOKEN}) FROM order_details)
)"""

_TIME = r"'^\s*(\d{1,2}):([0-5]\d):([0-5]\d)\s*$'"


def _padded(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {_TIME}) "
            f"AND CAST(regexp_extract({col}, {_TIME}, 1) AS INTEGER) <= 23 "
            f"THEN lpad(regexp_extract({col}, {_TIME}, 1), 2, '0') || ':' || "
            f"regexp_extract({col}, {_TIME}, 2) || ':' || regexp_extract({col}, {_TIME}, 3) END")


_CUR_ORDERS = f"""{_NEWEST_ORDERS_EXPORT},
cur_orders AS (
  SELECT DISTINCT id AS order_id, order_date, order_hour, member_id, restaurant_id, total_order
  FROM newest_orders
)"""

_PADDED_ORDERS = f"""{_CUR_ORDERS},
padded_orders AS (
  SELECT order_id, order_date, {_padded('order_hour')} AS order_hour, member_id, restaurant_id, total_order
  FROM cur_orders
)"""

_CUR_LINES = f"""{_NEWEST_LINES_EXPORT},
cur_lines AS (SELECT DISTINCT id AS order_detail_id, order_id, meal_id FROM newest_lines)"""

_CUR_MEMBERS = """
cur_members AS (
  SELECT DISTINCT id AS member_id, first_name, surname, sex, email, city_id, monthly_budget FROM members
)"""

_CUR_TOTALS = """
cur_totals AS (SELECT DISTINCT * FROM monthly_member_totals)"""

_ORDERS_ENRICHED = f"""{_PADDED_ORDERS},
orders_enr AS (
  SELECT o.order_id, o.order_date, o.order_hour, o.member_id, o.total_order,
         r.id AS restaurant_id, r.restaurant_name, t.restaurant_type, c.city AS restaurant_city,
         o.total_order * r.income_persentage AS commission_earned
  FROM padded_orders o
  LEFT JOIN restaurants r ON o.restaurant_id = r.id
  LEFT JOIN restaurant_types t ON r.restaurant_type_id = t.id
  LEFT JOIN cities c ON r.city_id = c.id
)"""

_LINES_ENRICHED = f"""{_CUR_LINES},
lines_enr AS (
  SELECT l.order_detail_id, l.order_id, m.id AS meal_id, m.meal_name, m.price, m.hot_cold,
         mt.meal_type, st.serve_type
  FROM cur_lines l
  LEFT JOIN meals m ON l.meal_id = m.id
  LEFT JOIN meal_types mt ON m.meal_type_id = mt.id
  LEFT JOIN serve_types st ON m.serve_type_id = st.id
)"""

_MEMBERS_ENRICHED = f"""{_CUR_MEMBERS},
members_enr AS (
  SELECT m.member_id, m.first_name, m.surname, m.sex, m.email, m.monthly_budget, c.city AS member_city
  FROM cur_members m LEFT JOIN cities c ON m.city_id = c.id
)"""

_SPENDING = f"""{_CUR_TOTALS},
spending AS (
  SELECT *,
         CASE WHEN monthly_budget <> 0 THEN CAST(total_expense AS DOUBLE) / CAST(monthly_budget AS DOUBLE) END
           AS spending_ratio,
         CASE WHEN total_expense > monthly_budget THEN 1 ELSE 0 END AS is_overspending
  FROM cur_totals
)"""


def _mean_double(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / count({col})"


def _round2(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(38,2))"


def _half_away(num: str, den: str) -> str:
    """Integer quotient num/den rounded half away from zero (num, den integers, den > 0)."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def _exact_mean2(col: str) -> str:
    """Exact mean of a cents column rounded half away from zero, in integer arithmetic."""
    cents = f"CAST(sum({col}) * 100 AS HUGEINT)"
    return (f"CAST(CAST({_half_away(cents, f'count({col})')} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))"
            f" AS DECIMAL(38,2))")


# --- silver ------------------------------------------------------------------------

CURRENT_ORDERS_SQL = f"WITH {_CUR_ORDERS} SELECT * FROM cur_orders"
CURRENT_ORDER_DETAILS_SQL = f"WITH {_CUR_LINES} SELECT * FROM cur_lines"
CURRENT_MEMBERS_SQL = f"WITH {_CUR_MEMBERS} SELECT * FROM cur_members"
CURRENT_MEMBER_TOTALS_SQL = f"WITH {_CUR_TOTALS} SELECT * FROM cur_totals"
CONFORMED_ORDERS_SQL = f"WITH {_PADDED_ORDERS} SELECT * FROM padded_orders"

CONFORMED_MEALS_SQL = r"""
SELECT id AS meal_id, restaurant_id, serve_type_id, meal_type_id,
       CASE lower(regexp_replace(hot_cold, '^\s+|\s+$', '', 'g'))
            WHEN 'hot' THEN 'Hot' WHEN 'cold' THEN 'Cold' END AS hot_cold,
       meal_name, price
FROM meals"""

ORDERS_ENRICHED_SQL = f"""WITH {_ORDERS_ENRICHED}
SELECT order_id, order_date, order_hour, member_id, total_order, restaurant_id, restaurant_name,
       restaurant_type, restaurant_city FROM orders_enr"""

ORDERS_WITH_COMMISSION_SQL = f"""WITH {_ORDERS_ENRICHED}
SELECT order_id, order_date, order_hour, member_id, total_order, restaurant_id, restaurant_name,
       restaurant_type, restaurant_city, commission_earned FROM orders_enr"""

ORDER_DETAILS_ENRICHED_SQL = f"WITH {_LINES_ENRICHED} SELECT * FROM lines_enr"
MEMBERS_ENRICHED_SQL = f"WITH {_MEMBERS_ENRICHED} SELECT * FROM members_enr"

ORDERS_WITH_MEMBERS_SQL = f"""WITH {_ORDERS_ENRICHED}, {_MEMBERS_ENRICHED}
SELECT o.order_id, o.order_date, o.order_hour, o.member_id, o.total_order, o.restaurant_id,
       o.restaurant_name, o.restaurant_type, o.restaurant_city, m.first_name, m.surname, m.sex,
       m.email, m.monthly_budget, m.member_city
FROM orders_enr o LEFT JOIN members_enr m ON o.member_id = m.member_id"""

MEMBER_SPENDING_SQL = f"WITH {_SPENDING} SELECT * FROM spending"

# Change since the same member's previous calendar month (null when not uploaded).
MEMBER_SPENDING_TREND_SQL = f"""WITH {_SPENDING}
SELECT c.member_id, c.year, c.month, c.monthly_budget, c.total_expense, c.spending_ratio,
       p.total_expense AS prev_total_expense, c.total_expense - p.total_expense AS expense_change,
       p.spending_ratio AS prev_spending_ratio, c.spending_ratio - p.spending_ratio AS spending_ratio_change
FROM spending c
LEFT JOIN spending p
  ON p.member_id = c.member_id AND p.year * 12 + p.month = c.year * 12 + c.month - 1"""

MEMBER_BUDGET_STATUS_SQL = f"""WITH {_CUR_TOTALS}
SELECT member_id, first_name, surname, city, year, month, order_count, meals_count, monthly_budget,
       total_expense, balance, commission,
       coalesce(total_expense > monthly_budget, false) AS is_overspending,
       CASE WHEN monthly_budget <> 0 THEN CAST(
            CAST(sign(monthly_budget) * {_half_away("CAST(total_expense * 100 AS HUGEINT) * 1000",
                                                     "abs(CAST(monthly_budget * 100 AS HUGEINT))")}
                 AS DECIMAL(38,0)) * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(38,1))
       END AS pct_of_budget_used
FROM cur_totals"""

# --- checks -------------------------------------------------------------------------

_PK_PART = "SELECT '{t}' AS table_name, id AS key_value, count(*) AS row_count FROM {src} GROUP BY id"

PRIMARY_KEY_VIOLATIONS_SQL = f"""WITH {_NEWEST_ORDERS_EXPORT}, {_NEWEST_LINES_EXPORT},
counts AS (
  {_PK_PART.format(t='cities', src='cities')} UNION ALL
  {_PK_PART.format(t='meal_types', src='meal_types')} UNION ALL
  {_PK_PART.format(t='serve_types', src='serve_types')} UNION ALL
  {_PK_PART.format(t='restaurant_types', src='restaurant_types')} UNION ALL
  {_PK_PART.format(t='restaurants', src='restaurants')} UNION ALL
  {_PK_PART.format(t='meals', src='meals')} UNION ALL
  {_PK_PART.format(t='food_orders', src='newest_orders')} UNION ALL
  {_PK_PART.format(t='order_details', src='newest_lines')}
)
SELECT table_name, key_value, CAST(row_count AS BIGINT) AS row_count FROM counts
WHERE key_value IS NULL OR row_count > 1"""

NULL_NAME_COUNTS_SQL = """
SELECT 'cities' AS table_name, 'city' AS column_name, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count FROM cities
UNION ALL SELECT 'meal_types', 'meal_type', CAST(count(*) FILTER (WHERE meal_type IS NULL) AS BIGINT) FROM meal_types
UNION ALL SELECT 'serve_types', 'serve_type', CAST(count(*) FILTER (WHERE serve_type IS NULL) AS BIGINT) FROM serve_types
UNION ALL SELECT 'restaurant_types', 'restaurant_type', CAST(count(*) FILTER (WHERE restaurant_type IS NULL) AS BIGINT) FROM restaurant_types
UNION ALL SELECT 'restaurants', 'restaurant_name', CAST(count(*) FILTER (WHERE restaurant_name IS NULL) AS BIGINT) FROM restaurants"""

_FK_PART = ("SELECT '{child}' AS child_table, '{col}' AS child_column, c.{col} AS missing_id, "
            "CAST(count(*) AS BIGINT) AS row_count FROM {csrc} c "
            "WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT id FROM {psrc} WHERE id IS NOT NULL) "
            "GROUP BY c.{col}")

ORPHAN_REFERENCES_SQL = f"""WITH {_NEWEST_ORDERS_EXPORT}, {_NEWEST_LINES_EXPORT},
co AS (SELECT DISTINCT * EXCLUDE (export_file) FROM newest_orders),
cl AS (SELECT DISTINCT * EXCLUDE (export_file) FROM newest_lines)
{_FK_PART.format(child='restaurants', col='restaurant_type_id', csrc='restaurants', psrc='restaurant_types')}
UNION ALL {_FK_PART.format(child='restaurants', col='city_id', csrc='restaurants', psrc='cities')}
UNION ALL {_FK_PART.format(child='meals', col='restaurant_id', csrc='meals', psrc='restaurants')}
UNION ALL {_FK_PART.format(child='meals', col='serve_type_id', csrc='meals', psrc='serve_types')}
UNION ALL {_FK_PART.format(child='meals', col='meal_type_id', csrc='meals', psrc='meal_types')}
UNION ALL {_FK_PART.format(child='food_orders', col='restaurant_id', csrc='co', psrc='restaurants')}
UNION ALL {_FK_PART.format(child='order_details', col='order_id', csrc='cl', psrc='co')}
UNION ALL {_FK_PART.format(child='order_details', col='meal_id', csrc='cl', psrc='meals')}"""

# --- reports over exports --------------------------------------------------------------

SNAPSHOT_CHANGES_SQL = f"""
WITH t AS (SELECT DISTINCT *, {_TOKEN} AS tok FROM food_orders),
ranked AS (SELECT tok, dense_rank() OVER (ORDER BY tok DESC) AS rk FROM (SELECT DISTINCT tok FROM t)),
old AS (SELECT t.* FROM t JOIN ranked USING (tok) WHERE rk = 2),
new AS (SELECT t.* FROM t JOIN ranked USING (tok) WHERE rk = 1 AND EXISTS (SELECT 1 FROM ranked WHERE rk = 2))
SELECT coalesce(n.id, o.id) AS order_id,
       CASE WHEN o.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
       o.total_order AS old_total, n.total_order AS new_total
FROM old o FULL OUTER JOIN new n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.order_date IS DISTINCT FROM n.order_date OR o.order_hour IS DISTINCT FROM n.order_hour
   OR o.member_id IS DISTINCT FROM n.member_id OR o.restaurant_id IS DISTINCT FROM n.restaurant_id
   OR o.total_order IS DISTINCT FROM n.total_order"""

LATE_ORDERS_SQL = f"""
WITH t AS (SELECT *, {_TOKEN} AS tok FROM food_orders),
exports AS (SELECT DISTINCT tok, strptime(tok, '%Y%m%dT%H%M%S') AS instant FROM t),
newest AS (SELECT max(tok) AS tok FROM t),
cur AS (SELECT DISTINCT id, order_date FROM t WHERE tok = (SELECT tok FROM newest) AND order_date IS NOT NULL),
firsts AS (SELECT id, min(tok) AS first_tok FROM t GROUP BY id),
scored AS (
  SELECT c.id AS order_id, c.order_date, e1.instant AS first_exported_at,
         (SELECT count(*) FROM exports e
          WHERE e.instant >= CAST(c.order_date + INTERVAL 1 DAY AS TIMESTAMP) AND e.instant < e1.instant) AS missed
  FROM cur c JOIN firsts f ON c.id = f.id JOIN exports e1 ON e1.tok = f.first_tok
)
SELECT order_id, order_date, first_exported_at, CAST(missed AS INTEGER) AS missed_exports
FROM scored WHERE missed > 0"""

MOST_EXPORTED_ORDER_ROWS_SQL = """
WITH pick AS (SELECT id FROM food_orders GROUP BY id ORDER BY count(*) DESC, id ASC LIMIT 1)
SELECT id, order_date, order_hour, member_id, restaurant_id, total_order, export_file
FROM food_orders WHERE id = (SELECT id FROM pick)"""

RESTAURANT_PREVIEW_SQL = "SELECT * FROM restaurants ORDER BY id LIMIT 5"

RAW_ROW_COUNTS_SQL = """
SELECT 'members' AS tbl, CAST(count(*) AS BIGINT) AS row_count FROM members
UNION ALL SELECT 'monthly_member_totals', count(*) FROM monthly_member_totals
UNION ALL SELECT 'food_orders', count(*) FROM food_orders
UNION ALL SELECT 'order_details', count(*) FROM order_details
UNION ALL SELECT 'meals', count(*) FROM meals
UNION ALL SELECT 'restaurants', count(*) FROM restaurants"""

# --- member totals ---------------------------------------------------------------------

REBUILT_MEMBER_TOTALS_SQL = f"""WITH {_PADDED_ORDERS}, {_CUR_LINES}, {_CUR_MEMBERS},
lc AS (SELECT order_id, count(*) AS n FROM cur_lines WHERE order_id IS NOT NULL GROUP BY order_id),
placed AS (
  SELECT o.*, coalesce(lc.n, 0) AS lines, o.total_order * r.income_persentage AS comm
  FROM padded_orders o LEFT JOIN lc ON lc.order_id = o.order_id
  LEFT JOIN restaurants r ON r.id = o.restaurant_id
  WHERE o.member_id IS NOT NULL AND o.order_date IS NOT NULL
),
monthly AS (
  SELECT member_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS order_count, CAST(sum(lines) AS BIGINT) AS meals_count,
         CAST(sum(total_order) AS DECIMAL(38,2)) AS total_expense, CAST(sum(comm) AS DECIMAL(38,8)) AS commission
  FROM placed GROUP BY ALL
)
SELECT t.member_id, m.first_name, m.surname, m.sex, m.email, c.city, t.year, t.month, t.order_count,
       t.meals_count, m.monthly_budget, t.total_expense,
       CAST(m.monthly_budget - t.total_expense AS DECIMAL(38,2)) AS balance, t.commission
FROM monthly t LEFT JOIN cur_members m ON m.member_id = t.member_id LEFT JOIN cities c ON c.id = m.city_id"""

MEMBER_TOTALS_RECONCILIATION_SQL = f"""WITH rebuilt AS ({REBUILT_MEMBER_TOTALS_SQL}),
{_CUR_TOTALS}
SELECT coalesce(u.member_id, r.member_id) AS member_id, coalesce(u.year, r.year) AS year,
       coalesce(u.month, r.month) AS month,
       CAST(u.total_expense AS DECIMAL(38,2)) AS uploaded_expense, r.total_expense AS rebuilt_expense,
       u.order_count AS uploaded_orders, r.order_count AS rebuilt_orders,
       CASE WHEN r.member_id IS NULL THEN 'only_uploaded' WHEN u.member_id IS NULL THEN 'only_rebuilt'
            WHEN u.total_expense IS NOT DISTINCT FROM r.total_expense
             AND u.order_count IS NOT DISTINCT FROM r.order_count THEN 'match' ELSE 'mismatch' END AS status
FROM cur_totals u FULL OUTER JOIN rebuilt r
  ON u.member_id = r.member_id AND u.year = r.year AND u.month = r.month"""

# --- marts -------------------------------------------------------------------------------

def _revenue_mart(keys: str, with_avg: bool = True) -> str:
    avg = f", {_mean_double('total_order')} AS avg_order_value" if with_avg else ""
    return f"""WITH {_ORDERS_ENRICHED}
SELECT {keys}, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(total_order) AS DECIMAL(38,2)) AS total_revenue{avg}
FROM orders_enr GROUP BY ALL"""


MART_REVENUE_BY_RESTAURANT_SQL = _revenue_mart("restaurant_name, restaurant_type, restaurant_city")
MART_REVENUE_BY_CUISINE_SQL = _revenue_mart("restaurant_type")
MART_REVENUE_BY_CITY_SQL = _revenue_mart("restaurant_city", with_avg=False)
MART_REVENUE_BY_HOUR_SQL = _revenue_mart("substr(order_hour, 1, 2) AS hour_of_day", with_avg=False)
MART_REVENUE_BY_MONTH_SQL = _revenue_mart("CAST(date_trunc('month', order_date) AS DATE) AS order_month",
                                          with_avg=False)

MART_REVENUE_BY_MEAL_TYPE_SQL = f"""WITH {_LINES_ENRICHED}
SELECT meal_type, serve_type, CAST(count(*) AS BIGINT) AS times_ordered,
       CAST(sum(price) AS DECIMAL(38,2)) AS total_revenue, {_mean_double('price')} AS avg_price
FROM lines_enr GROUP BY ALL"""

MART_TOP_SPENDERS_SQL = f"""WITH {_CUR_TOTALS}
SELECT member_id, first_name, surname, city, CAST(sum(total_expense) AS DECIMAL(38,2)) AS lifetime_expense,
       {_mean_double('monthly_budget')} AS avg_monthly_budget,
       CAST(count(*) FILTER (WHERE total_expense > monthly_budget) AS BIGINT) AS months_overspent
FROM cur_totals GROUP BY ALL"""

MART_OVERSPEND_SEGMENTS_SQL = f"""WITH {_CUR_TOTALS},
per_member AS (
  SELECT member_id, count(*) FILTER (WHERE total_expense > monthly_budget) AS months_overspent
  FROM cur_totals GROUP BY member_id)
SELECT CAST(months_overspent AS BIGINT) AS months_overspent, CAST(count(*) AS BIGINT) AS num_members
FROM per_member GROUP BY 1"""

MART_SPENDING_BY_CITY_SQL = f"""WITH {_CUR_TOTALS}
SELECT city, CAST(count(DISTINCT member_id) AS BIGINT) AS num_members,
       CAST(sum(total_expense) AS DECIMAL(38,2)) AS total_expense,
       {_mean_double('total_expense')} AS avg_expense_per_member_month
FROM cur_totals GROUP BY city"""

# --- gold ---------------------------------------------------------------------------------

def _gold_revenue(keys: str, with_avg: bool = True) -> str:
    avg = f", {_exact_mean2('total_order')} AS avg_order_value" if with_avg else ""
    return f"""WITH {_ORDERS_ENRICHED}
SELECT {keys}, CAST(count(order_id) AS BIGINT) AS total_orders,
       {_round2('sum(total_order)')} AS total_revenue,
       {_round2('sum(commission_earned)')} AS total_commission{avg}
FROM orders_enr GROUP BY ALL"""


GOLD_REVENUE_BY_CUISINE_SQL = _gold_revenue("restaurant_type")
GOLD_REVENUE_BY_RESTAURANT_SQL = _gold_revenue("restaurant_name, restaurant_type, restaurant_city")
GOLD_REVENUE_BY_CITY_SQL = _gold_revenue("restaurant_city", with_avg=False)
GOLD_REVENUE_BY_MONTH_SQL = _gold_revenue("CAST(date_trunc('month', order_date) AS DATE) AS order_month")

# Means of a DOUBLE ratio are rounded from their shortest decimal text, as Spark does.
_RATIO_MEAN2 = "CAST(round(CAST(CAST(round(avg(spending_ratio), 10) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(38,2))"

GOLD_TOP_SPENDERS_SQL = f"""WITH {_SPENDING}
SELECT member_id, first_name, surname, city, {_round2('sum(total_expense)')} AS lifetime_expense,
       {_RATIO_MEAN2} AS avg_spending_ratio, CAST(sum(is_overspending) AS BIGINT) AS months_overspent
FROM spending GROUP BY ALL"""

GOLD_SPENDING_BY_CITY_SQL = f"""WITH {_SPENDING}
SELECT city, {_round2('sum(total_expense)')} AS total_spending, {_exact_mean2('monthly_budget')} AS avg_budget,
       {_RATIO_MEAN2} AS avg_spending_ratio, CAST(sum(is_overspending) AS BIGINT) AS overspend_count
FROM spending GROUP BY city"""

TOP10_RESTAURANTS_SQL = f"""SELECT * FROM ({GOLD_REVENUE_BY_RESTAURANT_SQL})
ORDER BY total_revenue DESC NULLS LAST, restaurant_name ASC NULLS LAST, restaurant_type ASC NULLS LAST,
         restaurant_city ASC NULLS LAST LIMIT 10"""

TOP10_SPENDERS_SQL = f"""SELECT * FROM ({GOLD_TOP_SPENDERS_SQL})
ORDER BY lifetime_expense DESC NULLS LAST, member_id ASC NULLS LAST, first_name ASC NULLS LAST,
         surname ASC NULLS LAST, city ASC NULLS LAST LIMIT 10"""

# --- landed files ----------------------------------------------------------------------------

_STAGE_NOW = """
stage_now AS (
  SELECT s.* FROM staged_lines s
  JOIN (SELECT file_path, max(landed_at) AS landed_at FROM staged_lines GROUP BY file_path) v
    USING (file_path, landed_at)
)"""

LANDING_MANIFEST_SQL = f"""WITH {_STAGE_NOW}
SELECT file_path, landed_at, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS size_bytes
FROM stage_now GROUP BY file_path, landed_at"""

# Fields of a line: each field follows a comma of ',' || line; quoted fields lose their
# quotes and doubled quotes; NULL and empty become null.
_FIELDS = r"""list_transform(
    regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,"]*)', 1),
    lambda f: nullif(nullif(CASE WHEN f LIKE '"%"' AND length(f) >= 2
                            THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, ''), 'NULL'))"""

_ORDER_LINES = rf"""{_STAGE_NOW},
olines AS (
  SELECT file_path, landed_at, line_no, line, {_FIELDS} AS f
  FROM stage_now
  WHERE file_path LIKE 'landing/orders/%'
    AND regexp_replace(line, '\r$', '') <> ''
    AND regexp_replace(line, '\r$', '') <> 'id,date,hour,member_id,restaurant_id,total_order'
),
otyped AS (
  SELECT *,
    CASE WHEN regexp_matches(f[1], '^[+-]?\d+$') THEN TRY_CAST(f[1] AS BIGINT) END AS order_id,
    CASE WHEN regexp_matches(f[2], '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN TRY_CAST(f[2] AS DATE) END AS order_date,
    {_padded('f[3]')} AS order_hour,
    CASE WHEN regexp_matches(f[4], '^[+-]?\d+$') THEN TRY_CAST(f[4] AS BIGINT) END AS member_id,
    CASE WHEN regexp_matches(f[5], '^[+-]?\d+$') THEN TRY_CAST(f[5] AS BIGINT) END AS restaurant_id,
    CASE WHEN regexp_matches(f[6], '^[+-]?(\d+(\.\d{{0,2}})?|\.\d{{1,2}})$') THEN TRY_CAST(f[6] AS DECIMAL(18,2)) END
      AS total_order
  FROM olines
),
ojudged AS (
  SELECT *, CASE
    WHEN len(f) <> 6 THEN 'field_count'
    WHEN f[1] IS NULL THEN 'null_id'
    WHEN order_id IS NULL OR (f[2] IS NOT NULL AND order_date IS NULL) OR (f[3] IS NOT NULL AND order_hour IS NULL)
      OR (f[4] IS NOT NULL AND member_id IS NULL) OR (f[5] IS NOT NULL AND restaurant_id IS NULL)
      OR (f[6] IS NOT NULL AND total_order IS NULL) THEN 'bad_value' END AS reason
  FROM otyped
)"""

STAGED_GOOD_ORDERS_SQL = f"""WITH {_ORDER_LINES}
SELECT order_id, order_date, order_hour, member_id, restaurant_id, total_order, file_path, line_no
FROM ojudged WHERE reason IS NULL"""

STAGED_BAD_ORDER_LINES_SQL = f"""WITH {_ORDER_LINES}
SELECT file_path, landed_at, line_no, line, reason FROM ojudged WHERE reason IS NOT NULL"""

STAGED_MEMBERS_BY_POSITION_SQL = rf"""WITH {_STAGE_NOW},
mlines AS (
  SELECT file_path, landed_at, line_no, {_FIELDS} AS f FROM stage_now
  WHERE file_path LIKE 'landing/members/%' AND regexp_replace(line, '\r$', '') <> ''
),
firsts AS (SELECT file_path, landed_at, min(line_no) AS first_no FROM mlines GROUP BY ALL)
SELECT CASE WHEN regexp_matches(f[1], '^[+-]?\d+$') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
       f[2] AS first_name, f[3] AS surname, f[4] AS sex, f[5] AS email,
       CASE WHEN regexp_matches(f[6], '^[+-]?\d+$') THEN TRY_CAST(f[6] AS BIGINT) END AS city_id,
       CASE WHEN regexp_matches(f[7], '^[+-]?(\d+(\.\d*)?|\.\d+)$') THEN TRY_CAST(f[7] AS DECIMAL(18,2)) END
         AS monthly_budget,
       m.file_path, m.line_no
FROM mlines m JOIN firsts USING (file_path, landed_at) WHERE m.line_no > first_no"""

LANDING_LOAD_COUNTS_SQL = f"""WITH {_ORDER_LINES}
SELECT file_path, landed_at, CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rows_rejected
FROM ojudged GROUP BY file_path, landed_at"""

# --- landed lines merged into current tables --------------------------------------

# The same rules over every version of every file, not only over what the stage holds now.
_ALL_ORDER_LINES = _ORDER_LINES.replace(_STAGE_NOW, "\nstage_now AS (SELECT * FROM staged_lines)")

MERGED_ORDERS_SQL = f"""WITH {_PADDED_ORDERS}, {_ALL_ORDER_LINES},
winners AS (
  SELECT * FROM ojudged WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, line_no DESC, file_path DESC) = 1
)
SELECT order_id, order_date, order_hour, member_id, restaurant_id, total_order FROM winners
UNION ALL
SELECT * FROM padded_orders WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM winners)"""

# --- patterns ---------------------------------------------------------------------

CUISINE_TRENDS_SQL = f"""WITH {_ORDERS_ENRICHED},
monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, restaurant_type,
         count(*) AS total_orders, sum(total_order) AS total_revenue
  FROM orders_enr GROUP BY ALL
),
of_month AS (SELECT order_month, sum(total_revenue) AS revenue FROM monthly GROUP BY ALL)
SELECT m.order_month, m.restaurant_type, m.total_orders, m.total_revenue,
       CAST(m.total_revenue AS DOUBLE) / nullif(CAST(o.revenue AS DOUBLE), 0), m.total_revenue - p.total_revenue
FROM monthly m JOIN of_month o ON m.order_month IS NOT DISTINCT FROM o.order_month
LEFT JOIN monthly p ON p.order_month = m.order_month - INTERVAL 1 MONTH
  AND p.restaurant_type IS NOT DISTINCT FROM m.restaurant_type"""

OVERSPEND_BY_CUISINE_SQL = f"""WITH {_ORDERS_ENRICHED}, {_CUR_TOTALS},
marked AS (
  SELECT o.*, CASE WHEN t.member_id IS NOT NULL THEN coalesce(t.total_expense > t.monthly_budget, false) END AS over
  FROM orders_enr o LEFT JOIN cur_totals t
    ON o.member_id = t.member_id AND year(o.order_date) = t.year AND month(o.order_date) = t.month
),
revenue AS (SELECT over, CAST(sum(total_order) AS DOUBLE) AS revenue FROM marked GROUP BY ALL)
SELECT m.over, restaurant_type, count(*), count(DISTINCT member_id), sum(total_order),
       CAST(sum(total_order) AS DOUBLE) / nullif(any_value(r.revenue), 0)
FROM marked m JOIN revenue r ON m.over IS NOT DISTINCT FROM r.over GROUP BY m.over, restaurant_type"""

MEALS_ORDERED_TOGETHER_SQL = f"""WITH {_CUR_LINES},
bought AS (SELECT DISTINCT order_id, meal_id FROM cur_lines
           WHERE order_id IS NOT NULL AND meal_id IN (SELECT id FROM meals)),
pairs AS (SELECT a.meal_id, b.meal_id AS companion_id, count(*) AS n
          FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.meal_id <> b.meal_id GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY meal_id ORDER BY n DESC, companion_id) AS position FROM pairs)
SELECT meal_id, position, companion_id, n, n / (SELECT count(*) FROM bought b WHERE b.meal_id = p.meal_id)
FROM placed p WHERE position <= 5"""

# --- activity ---------------------------------------------------------------------

REVENUE_SUBTOTALS_SQL = f"""WITH {_ORDERS_ENRICHED},
leveled AS (
  SELECT 'all' AS level, NULL AS a, NULL AS b, NULL AS c, * FROM orders_enr
  UNION ALL SELECT 'city', restaurant_city, NULL, NULL, * FROM orders_enr
  UNION ALL SELECT 'cuisine', NULL, restaurant_type, NULL, * FROM orders_enr
  UNION ALL SELECT 'city_cuisine', restaurant_city, restaurant_type, NULL, * FROM orders_enr
  UNION ALL SELECT 'restaurant', restaurant_city, restaurant_type, restaurant_name, * FROM orders_enr
)
SELECT level, a, b, c, count(*), count(DISTINCT member_id), sum(total_order) FROM leveled GROUP BY level, a, b, c"""

ACTIVE_MEMBERS_SQL = f"""WITH {_CUR_ORDERS},
seen AS (SELECT DISTINCT order_date AS day, member_id FROM cur_orders WHERE order_date IS NOT NULL AND member_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM seen)
SELECT d.day, count(DISTINCT member_id) FILTER (WHERE s.day = d.day),
       count(DISTINCT member_id) FILTER (WHERE s.day > d.day - 7), count(DISTINCT member_id)
FROM days d JOIN seen s ON s.day <= d.day AND s.day > d.day - 30 GROUP BY d.day"""

MEMBER_ORDER_STREAKS_SQL = f"""WITH {_CUR_ORDERS},
known AS (SELECT * FROM cur_orders WHERE order_date IS NOT NULL AND member_id IS NOT NULL),
begun AS (
  SELECT *, coalesce(order_date - max(order_date) OVER (PARTITION BY member_id ORDER BY order_date
                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) > 30, true) AS begins
  FROM known
),
starts AS (SELECT DISTINCT member_id, order_date AS streak_start FROM begun WHERE begins),
placed AS (SELECT k.*, s.streak_start FROM known k ASOF JOIN starts s ON k.member_id = s.member_id AND k.order_date >= s.streak_start)
SELECT member_id, streak_start, max(order_date), count(*), count(DISTINCT order_date),
       (SELECT max(order_date) FROM known) - max(order_date) <= 30
FROM placed GROUP BY member_id, streak_start"""

UNUSUAL_RESTAURANT_DAYS_SQL = f"""WITH {_CUR_ORDERS},
sold AS (SELECT restaurant_id, order_date, count(*) AS n FROM cur_orders
         WHERE order_date IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY ALL),
calendar AS (SELECT restaurant_id, CAST(unnest(generate_series(min(order_date), (SELECT max(order_date) FROM sold), INTERVAL 1 DAY)) AS DATE) AS day
             FROM sold GROUP BY restaurant_id),
days AS (SELECT c.restaurant_id, c.day, coalesce(n, 0) AS n FROM calendar c
         LEFT JOIN sold s ON s.restaurant_id = c.restaurant_id AND s.order_date = c.day),
earlier AS (SELECT d.restaurant_id, d.day, d.n, list(e.n) AS ns FROM days d JOIN days e
            ON e.restaurant_id = d.restaurant_id AND e.day < d.day AND e.day >= d.day - 56 AND (d.day - e.day) % 7 = 0
            GROUP BY ALL HAVING count(*) = 8),
typical AS (SELECT *, list_median(ns) AS m FROM earlier),
judged AS (SELECT *, greatest(1.0, list_median([abs(x - m) FOR x IN ns])) AS dev FROM typical)
SELECT restaurant_id, day, n, CAST(m AS DOUBLE), CAST(dev AS DOUBLE) FROM judged WHERE m > 0 AND abs(n - m) > 3 * dev"""

DUPLICATE_MEMBERS_SQL = f"""WITH RECURSIVE {_CUR_MEMBERS},
clean AS (SELECT member_id AS id, coalesce(lower(trim(first_name)), '') AS f, coalesce(lower(trim(surname)), '') AS s,
                 lower(trim(email)) AS e FROM cur_members WHERE trim(email) <> ''),
matches AS (SELECT a.id AS a, b.id AS b FROM clean a JOIN clean b ON abs(length(a.e) - length(b.e)) <= 1
            WHERE levenshtein(a.e, b.e) <= 1 AND levenshtein(a.e, b.e) + levenshtein(a.f, b.f) + levenshtein(a.s, b.s) <= 2),
reached AS (SELECT a, b FROM matches UNION SELECT r.a, m.b FROM reached r JOIN matches m ON r.b = m.a),
persons AS (SELECT a AS member_id, min(b) AS person_id, count(*) AS id_count FROM reached GROUP BY a)
SELECT * FROM persons WHERE id_count > 1"""


RESTAURANT_SETTLEMENT_SQL = f"""WITH exported AS (
  SELECT DISTINCT {_TOKEN} AS tok, id, order_date, restaurant_id, total_order FROM food_orders
),
instants AS (SELECT tok, row_number() OVER (ORDER BY tok DESC) AS age FROM (SELECT DISTINCT tok FROM exported)),
payouts AS (
  SELECT i.age, o.restaurant_id, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
         count(*) AS orders, sum(o.total_order) AS revenue,
         CAST(round(sum(o.total_order * r.income_persentage), 2) AS DECIMAL(38,2)) AS commission
  FROM exported o JOIN instants i ON i.tok = o.tok AND i.age <= 2
  JOIN restaurants r ON r.id = o.restaurant_id AND r.income_persentage IS NOT NULL
  WHERE o.order_date IS NOT NULL AND o.total_order IS NOT NULL
  GROUP BY ALL
)
SELECT restaurant_id, order_month, coalesce(n.orders, 0), coalesce(n.revenue, 0), coalesce(n.commission, 0),
       coalesce(n.revenue - n.commission, 0), coalesce(p.revenue - p.commission, 0),
       coalesce(n.revenue - n.commission, 0) - coalesce(p.revenue - p.commission, 0)
FROM (SELECT * FROM payouts WHERE age = 1) n
FULL JOIN (SELECT * FROM payouts WHERE age = 2) p USING (restaurant_id, order_month)"""

ORACLE_SQL = {
    "current_orders": CURRENT_ORDERS_SQL,
    "current_order_details": CURRENT_ORDER_DETAILS_SQL,
    "current_members": CURRENT_MEMBERS_SQL,
    "current_member_totals": CURRENT_MEMBER_TOTALS_SQL,
    "silver_conform": CONFORMED_ORDERS_SQL,
    "meals_conformed": CONFORMED_MEALS_SQL,
    "check_primary_keys": PRIMARY_KEY_VIOLATIONS_SQL,
    "check_not_null": NULL_NAME_COUNTS_SQL,
    "check_foreign_keys": ORPHAN_REFERENCES_SQL,
    "snapshot_changes": SNAPSHOT_CHANGES_SQL,
    "orders_enriched": ORDERS_ENRICHED_SQL,
    "order_details_enriched": ORDER_DETAILS_ENRICHED_SQL,
    "members_enriched": MEMBERS_ENRICHED_SQL,
    "orders_with_members": ORDERS_WITH_MEMBERS_SQL,
    "silver_order_commission": ORDERS_WITH_COMMISSION_SQL,
    "silver_member_spending": MEMBER_SPENDING_SQL,
    "mart_member_budget_status": MEMBER_BUDGET_STATUS_SQL,
    "member_spending_trend": MEMBER_SPENDING_TREND_SQL,
    "member_totals_rebuild": REBUILT_MEMBER_TOTALS_SQL,
    "member_totals_reconciliation": MEMBER_TOTALS_RECONCILIATION_SQL,
    "late_order_report": LATE_ORDERS_SQL,
    "gold_revenue_by_cuisine": GOLD_REVENUE_BY_CUISINE_SQL,
    "gold_revenue_by_restaurant": GOLD_REVENUE_BY_RESTAURANT_SQL,
    "gold_revenue_by_city": GOLD_REVENUE_BY_CITY_SQL,
    "gold_revenue_by_month": GOLD_REVENUE_BY_MONTH_SQL,
    "gold_top_spenders": GOLD_TOP_SPENDERS_SQL,
    "gold_spending_by_city": GOLD_SPENDING_BY_CITY_SQL,
    "top10_restaurants": TOP10_RESTAURANTS_SQL,
    "top10_spenders": TOP10_SPENDERS_SQL,
    "record_lookup": MOST_EXPORTED_ORDER_ROWS_SQL,
    "table_preview": RESTAURANT_PREVIEW_SQL,
    "row_count_audit": RAW_ROW_COUNTS_SQL,
    "mart_revenue_by_restaurant": MART_REVENUE_BY_RESTAURANT_SQL,
    "mart_revenue_by_cuisine": MART_REVENUE_BY_CUISINE_SQL,
    "mart_revenue_by_city": MART_REVENUE_BY_CITY_SQL,
    "mart_revenue_by_hour": MART_REVENUE_BY_HOUR_SQL,
    "mart_revenue_by_month": MART_REVENUE_BY_MONTH_SQL,
    "mart_revenue_by_meal_type": MART_REVENUE_BY_MEAL_TYPE_SQL,
    "mart_top_spenders": MART_TOP_SPENDERS_SQL,
    "mart_overspend_risk_segments": MART_OVERSPEND_SEGMENTS_SQL,
    "mart_spending_by_city": MART_SPENDING_BY_CITY_SQL,
    "landing_manifest": LANDING_MANIFEST_SQL,
    "csv_skip_bad_rows": STAGED_GOOD_ORDERS_SQL,
    "order_drop_quarantine": STAGED_BAD_ORDER_LINES_SQL,
    "csv_typed": STAGED_MEMBERS_BY_POSITION_SQL,
    "landing_load_counts": LANDING_LOAD_COUNTS_SQL,
    "orders_upsert": MERGED_ORDERS_SQL,
    "cuisine_trends": CUISINE_TRENDS_SQL,
    "overspend_by_cuisine": OVERSPEND_BY_CUISINE_SQL,
    "meals_ordered_together": MEALS_ORDERED_TOGETHER_SQL,
    "revenue_subtotals": REVENUE_SUBTOTALS_SQL,
    "active_members": ACTIVE_MEMBERS_SQL,
    "member_order_streaks": MEMBER_ORDER_STREAKS_SQL,
    "unusual_restaurant_days": UNUSUAL_RESTAURANT_DAYS_SQL,
    "duplicate_members": DUPLICATE_MEMBERS_SQL,
    "restaurant_settlement": RESTAURANT_SETTLEMENT_SQL,
}
