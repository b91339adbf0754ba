"""The exploration and profiling jobs stated as plain SQL over the input tables."""

PANEL = ("date", "store_id", "product_id", "category", "region", "units_sold",
         "inventory_level", "price", "is_promo", "is_holiday", "weather")
PANEL_TYPES = ("date", "string", "string", "string", "string", "bigint", "bigint", "double",
               "int", "int", "string")
REST = ("category", "region", "units_sold", "inventory_level", "price", "is_promo",
        "is_holiday", "weather")
REST_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in REST)
SERIES_ORDER = f"date ASC NULLS LAST, {REST_ORDER}"
WEATHER_LAST = ", ".join(f"{c} ASC NULLS FIRST" for c in REST if c != "weather")
ALL_COLS = ", ".join(PANEL)
KEYED = "store_id IS NOT NULL AND product_id IS NOT NULL"

FORWARD_FILL_WEATHER_SQL = f"""
SELECT date, store_id, product_id, category, region, units_sold, inventory_level, price,
       is_promo, is_holiday,
       last_value(weather IGNORE NULLS) OVER (
         PARTITION BY store_id, product_id
         ORDER BY date ASC NULLS LAST, {WEATHER_LAST}, weather ASC NULLS FIRST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS weather
FROM store_daily
"""

FORWARD_FILL_WEATHER_TABLE_WIDE_SQL = f"""
SELECT date, store_id, product_id, category, region, units_sold, inventory_level, price,
       is_promo, is_holiday,
       last_value(weather IGNORE NULLS) OVER (
         ORDER BY date ASC NULLS LAST, store_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
                  {WEATHER_LAST}, weather ASC NULLS FIRST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS weather
FROM store_daily
"""

SERIES_FIRST_ATTRIBUTES_SQL = f"""
SELECT {ALL_COLS},
       first_value(category) OVER w AS first_category,
       first_value(region) OVER w AS first_region
FROM store_daily
WINDOW w AS (PARTITION BY store_id, product_id ORDER BY {SERIES_ORDER}
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

EDA_FEATURES_SQL = f"""
WITH filled AS ({FORWARD_FILL_WEATHER_SQL})
SELECT date, store_id, product_id, category, region, units_sold,
       coalesce(inventory_level, 0) AS inventory_level, price,
       CAST(coalesce(is_promo, 0) AS INTEGER) AS is_promo, is_holiday, weather,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, dayname(date) AS weekday,
       CAST(coalesce(inventory_level, 0) <= 0 AS INTEGER) AS empty_shelf,
       CASE WHEN units_sold IS NULL OR coalesce(inventory_level, 0) + units_sold = 0 THEN NULL
            ELSE units_sold / (coalesce(inventory_level, 0) + units_sold) END
         AS sell_through_rate
FROM filled
"""

EMPTY_SHELF_RATE_BY_REGION_SQL = """
WITH r AS (
  SELECT region, avg(CASE WHEN coalesce(inventory_level, 0) <= 0 THEN 1 ELSE 0 END)
           AS empty_shelf_rate
  FROM store_daily WHERE region IS NOT NULL GROUP BY region
)
SELECT region, empty_shelf_rate,
       CAST(row_number() OVER (ORDER BY empty_shelf_rate DESC, region ASC) AS INTEGER) AS rank
FROM r
"""

DAILY_SALES_SQL = """
SELECT date, CAST(sum(coalesce(units_sold, 0)) AS BIGINT) AS units_sold
FROM store_daily WHERE date IS NOT NULL GROUP BY date
"""

DAILY_SALES_BY_CATEGORY_SQL = """
SELECT date, category, CAST(sum(coalesce(units_sold, 0)) AS BIGINT) AS units_sold
FROM store_daily WHERE date IS NOT NULL AND category IS NOT NULL GROUP BY date, category
"""

PROMO_AVERAGE_SALES_SQL = """
SELECT CAST(coalesce(is_promo, 0) AS INTEGER) AS is_promo, count(*) AS rows,
       avg(units_sold) AS avg_units
FROM store_daily GROUP BY 1
"""

WEEKDAY_SALES_PROFILE_SQL = """
SELECT dayname(date) AS weekday, count(*) AS rows, avg(coalesce(units_sold, 0)) AS avg_units,
       avg(CASE WHEN coalesce(units_sold, 0) > coalesce(inventory_level, 0) THEN 1 ELSE 0 END)
         AS stockout_share
FROM store_daily WHERE date IS NOT NULL GROUP BY 1
"""

SERIES_ATTRIBUTE_CHANGES_SQL = f"""
WITH k AS (SELECT * FROM store_daily WHERE {KEYED}),
counts AS (
  SELECT store_id, product_id, category, count(*) AS n
  FROM k WHERE category IS NOT NULL GROUP BY ALL
),
mode AS (
  SELECT store_id, product_id, n FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id
                                 ORDER BY n DESC, category ASC) AS rn FROM counts)
  WHERE rn = 1
),
stats AS (
  SELECT store_id, product_id, count(DISTINCT category) AS categories,
         count(DISTINCT region) AS regions, count(*) AS rows
  FROM k GROUP BY ALL
)
SELECT s.store_id, s.product_id, CAST(s.categories AS BIGINT) AS categories,
       CAST(s.regions AS BIGINT) AS regions,
       CAST(s.rows - coalesce(m.n, 0) AS BIGINT) AS changed_rows
FROM stats s LEFT JOIN mode m ON s.store_id = m.store_id AND s.product_id = m.product_id
WHERE s.categories > 1 OR s.regions > 1
"""

MIN_HISTORY_FILTER_SQL = f"""
SELECT d.* FROM store_daily d
JOIN (SELECT store_id, product_id FROM store_daily WHERE {KEYED}
      GROUP BY 1, 2 HAVING count(*) >= 30) q
  ON d.store_id = q.store_id AND d.product_id = q.product_id
"""

LIMIT_SERIES_SQL = f"""
WITH first_series AS (
  SELECT DISTINCT store_id, product_id FROM store_daily WHERE {KEYED}
  ORDER BY store_id, product_id LIMIT 20
),
long_enough AS (
  SELECT d.store_id, d.product_id FROM store_daily d
  JOIN first_series f ON d.store_id = f.store_id AND d.product_id = f.product_id
  GROUP BY 1, 2 HAVING count(*) >= 30
)
SELECT d.* FROM store_daily d
JOIN long_enough q ON d.store_id = q.store_id AND d.product_id = q.product_id
"""

DISTINCT_SERIES_SQL = f"""
SELECT store_id, product_id,
       CAST(dense_rank() OVER (ORDER BY store_id) AS INTEGER) AS store_rank,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY product_id) AS INTEGER)
         AS product_rank
FROM (SELECT DISTINCT store_id, product_id FROM store_daily WHERE {KEYED})
"""

PREVIEW_ORDER = (f"store_id ASC NULLS FIRST, product_id ASC NULLS FIRST, date ASC NULLS LAST, "
                 f"{REST_ORDER}")

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {PREVIEW_ORDER}) AS INTEGER) AS rank, {ALL_COLS}
FROM store_daily ORDER BY rank LIMIT 5
"""

SERIES_CATALOG_SQL = f"""
WITH k AS (SELECT * FROM store_daily WHERE {KEYED}),
firsts AS (
  SELECT store_id, product_id, category, region,
         row_number() OVER (PARTITION BY store_id, product_id ORDER BY {SERIES_ORDER}) AS rn
  FROM k
),
stats AS (
  SELECT store_id, product_id, min(date) AS first_date, max(date) AS last_date,
         CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT date) AS BIGINT) AS distinct_dates,
         CAST(sum(coalesce(units_sold, 0)) AS BIGINT) AS total_units
  FROM k GROUP BY ALL
)
SELECT s.*, f.category AS first_category, f.region AS first_region
FROM stats s JOIN firsts f ON s.store_id = f.store_id AND s.product_id = f.product_id
WHERE f.rn = 1
"""

FUTURE_DATES_SQL = """
SELECT DISTINCT date, false AS is_future FROM store_daily WHERE date IS NOT NULL
UNION ALL
SELECT CAST(m.d + CAST(t.i AS INTEGER) AS DATE), true
FROM (SELECT max(date) AS d FROM store_daily) m, range(1, 31) t(i)
"""

DUPLICATE_KEY_REPORT_SQL = f"""
WITH v AS (
  SELECT {ALL_COLS}, count(*) AS n FROM store_daily WHERE date IS NOT NULL GROUP BY ALL
)
SELECT date, store_id, product_id, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS versions,
       min(units_sold) AS min_units_sold, max(units_sold) AS max_units_sold
FROM v GROUP BY date, store_id, product_id HAVING sum(n) > 1
"""

TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS total_rows FROM store_daily"
    for c, t in zip(PANEL, PANEL_TYPES))

MISSING_VALUE_PROFILE_SQL = """
WITH f AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT {i} AS ord, '{c}' AS column_name, avg(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"
    f" AS null_fraction FROM store_daily" for i, c in enumerate(PANEL)) + """
)
SELECT CAST(row_number() OVER (ORDER BY null_fraction DESC, ord) AS INTEGER) AS rank,
       column_name, null_fraction
FROM f WHERE null_fraction > 0
"""


def _as_value(c: str) -> str:
    return (f"CAST(date_diff('day', DATE '1970-01-01', {c}) AS DOUBLE)" if c == "date"
            else f"CAST({c} AS DOUBLE)")


def _describe(source: str, columns, keys: str = "") -> str:
    prefix = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    parts = []
    for c in columns:
        std = "CAST(NULL AS DOUBLE)" if c == "date" else \
            "CASE WHEN count(v) >= 2 THEN stddev_samp(v) END"
        parts.append(
            f"SELECT {prefix}'{c}' AS column_name, count(v) AS count, avg(v) AS mean, "
            f"{std} AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, "
            f"quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
            f"FROM (SELECT {prefix}{_as_value(c)} AS v FROM {source}) {group}")
    return "\nUNION ALL\n".join(parts)


NUMERIC = ("date", "units_sold", "inventory_level", "price", "is_promo", "is_holiday")
DESCRIBE_NUMERIC_SQL = _describe("store_daily", NUMERIC)

TEXT = ("store_id", "product_id", "category", "region", "weather")
DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM store_daily) AS count,
       (SELECT count(DISTINCT {c}) FROM store_daily) AS unique,
       (SELECT {c} FROM store_daily WHERE {c} IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, 1 ASC LIMIT 1) AS top,
       coalesce((SELECT count(*) FROM store_daily WHERE {c} IS NOT NULL GROUP BY {c}
                 ORDER BY count(*) DESC, {c} ASC LIMIT 1), 0) AS freq""" for c in TEXT)

SALES_DISTRIBUTION_BY_WEATHER_SQL = """
WITH r AS (
  SELECT weather, units_sold FROM store_daily
  WHERE weather IS NOT NULL AND units_sold IS NOT NULL
),
q AS (
  SELECT weather, count(*) AS n, quantile_cont(units_sold, 0.25) AS q1,
         quantile_cont(units_sold, 0.5) AS median, quantile_cont(units_sold, 0.75) AS q3
  FROM r GROUP BY weather
)
SELECT q.weather, q.n, q.q1, q.median, q.q3,
       min(units_sold) FILTER (WHERE units_sold >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(units_sold) FILTER (WHERE units_sold <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE units_sold < q1 - 1.5 * (q3 - q1)
                           OR units_sold > q3 + 1.5 * (q3 - q1)) AS outliers
FROM r JOIN q ON r.weather = q.weather
GROUP BY q.weather, q.n, q.q1, q.median, q.q3
"""


def _describe_series() -> str:
    from shelfwise.plans.inventory_sql import POSITION_CTE
    columns = ("date", "units_sold", "inventory_level", "forecast")
    return (f"WITH {POSITION_CTE},\nkeyed AS (SELECT * FROM position WHERE {KEYED})\n"
            + _describe("keyed", columns, keys="store_id, product_id"))


DESCRIBE_SERIES_SQL = _describe_series()

LOST_SALES_BY_REGION_SQL = """
WITH r AS (
  SELECT region, CAST(date_trunc('month', date) AS DATE) AS month,
         greatest(coalesce(units_sold, 0), 0) AS u,
         greatest(greatest(coalesce(units_sold, 0), 0) - coalesce(inventory_level, 0), 0) AS l
  FROM store_daily WHERE region IS NOT NULL AND date IS NOT NULL
)
SELECT region, month, count(*) AS rows, CAST(sum(u) AS BIGINT) AS demand_units,
       CAST(sum(l) AS BIGINT) AS lost_units,
       CASE WHEN sum(u) = 0 THEN NULL ELSE sum(l) / sum(u) END AS lost_share
FROM r GROUP BY region, month
"""

DEMAND_CLASSIFICATION_SQL = """
WITH s AS (
  SELECT store_id, product_id, count(*) AS rows,
         count(CASE WHEN coalesce(units_sold, 0) > 0 THEN 1 END) AS selling_rows,
         avg(CASE WHEN coalesce(units_sold, 0) > 0 THEN CAST(units_sold AS DOUBLE) END) AS m,
         stddev_pop(CASE WHEN coalesce(units_sold, 0) > 0 THEN CAST(units_sold AS DOUBLE) END)
           AS sd
  FROM store_daily WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY store_id, product_id
),
c AS (
  SELECT *, CASE WHEN selling_rows = 0 THEN NULL ELSE rows / selling_rows END AS adi,
         CASE WHEN selling_rows > 0 THEN (sd / m) * (sd / m) END AS cv2
  FROM s
)
SELECT store_id, product_id, rows, selling_rows, adi, cv2,
       CASE WHEN selling_rows = 0 THEN 'no_demand'
            WHEN adi < 1.32 AND cv2 < 0.49 THEN 'smooth'
            WHEN adi < 1.32 THEN 'erratic'
            WHEN cv2 < 0.49 THEN 'intermittent'
            ELSE 'lumpy' END AS demand_class
FROM c
"""
