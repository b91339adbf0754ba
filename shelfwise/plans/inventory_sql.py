"""The inventory jobs stated as plain SQL over the input tables.

Each constant answers the same question as the job of the same name and
serves as an independent statement of its result in tests.
"""

SERIES_ORDER = """date ASC NULLS LAST, category ASC NULLS FIRST, region ASC NULLS FIRST,
    units_sold ASC NULLS FIRST, inventory_level ASC NULLS FIRST, price ASC NULLS FIRST,
    is_promo ASC NULLS FIRST, is_holiday ASC NULLS FIRST, weather ASC NULLS FIRST"""

JOIN_FORECAST_SQL = """
SELECT d.date, d.store_id, d.product_id, d.category, d.region, d.units_sold,
       d.inventory_level, d.price, d.is_promo, d.is_holiday, d.weather, f.forecast
FROM store_daily d
LEFT JOIN demand_forecast f
  ON d.date = f.date AND d.store_id = f.store_id AND d.product_id = f.product_id
"""

MATCHED_FORECASTS_SQL = """
SELECT d.date, d.store_id, d.product_id, d.units_sold, f.forecast
FROM store_daily d
JOIN demand_forecast f
  ON d.date = f.date AND d.store_id = f.store_id AND d.product_id = f.product_id
WHERE f.forecast IS NOT NULL
"""

ROLLED_CTE = f"""
joined AS ({JOIN_FORECAST_SQL}),
rolled AS (
  SELECT date, store_id, product_id, category, region,
         coalesce(units_sold, 0) AS units_sold,
         coalesce(inventory_level, 0) AS inventory_level,
         price, is_promo, is_holiday, weather,
         forecast AS given_forecast,
         coalesce(forecast, CASE WHEN store_id IS NOT NULL AND product_id IS NOT NULL THEN
           avg(coalesce(units_sold, 0)) OVER (
             PARTITION BY store_id, product_id
             ORDER BY {SERIES_ORDER}, forecast ASC NULLS FIRST
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END) AS forecast,
         forecast IS NULL AS used_fallback,
         CAST(row_number() OVER (
             PARTITION BY store_id, product_id
             ORDER BY {SERIES_ORDER}, forecast ASC NULLS FIRST) - 1 AS INTEGER) AS seq
  FROM joined
)"""

ROLLING_FORECAST_FALLBACK_SQL = f"""
WITH {ROLLED_CTE}
SELECT date, store_id, product_id, units_sold, given_forecast, forecast, used_fallback
FROM rolled
"""

POSITION_CTE = f"""{ROLLED_CTE},
position AS (
  SELECT date, store_id, product_id, category, region, units_sold, inventory_level, price,
         is_promo, is_holiday, weather, forecast, seq,
         inventory_level - units_sold AS ending_inventory,
         inventory_level - forecast AS forecast_ending_inventory,
         inventory_level - units_sold < 0 AS stockout,
         inventory_level - units_sold > 2 * (SELECT avg(units_sold) FROM rolled) AS overstock
  FROM rolled
)"""

INVENTORY_POSITION_SQL = f"""
WITH {POSITION_CTE}
SELECT * EXCLUDE (seq) FROM position
"""

KPI_AGGS = """avg(CAST(stockout AS INTEGER)) AS stockout_rate,
       avg(CAST(overstock AS INTEGER)) AS overstock_rate,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS total_sales,
       coalesce(sum(forecast), 0.0) AS total_forecast,
       avg(ending_inventory) AS avg_inventory"""

KPI_BY_PRODUCT_SQL = f"""
WITH {POSITION_CTE}
SELECT store_id, product_id, {KPI_AGGS}
FROM position WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY store_id, product_id
"""

KPI_BY_CATEGORY_SQL = f"""
WITH {POSITION_CTE}
SELECT category, {KPI_AGGS}
FROM position WHERE category IS NOT NULL GROUP BY category
"""

KPI_BY_REGION_SQL = f"""
WITH {POSITION_CTE}
SELECT region, {KPI_AGGS}
FROM position WHERE region IS NOT NULL GROUP BY region
"""

KPI_ALL_LEVELS_SQL = f"""
WITH {POSITION_CTE}
SELECT 'product' AS level, store_id, product_id, CAST(NULL AS VARCHAR) AS category,
       CAST(NULL AS VARCHAR) AS region, {KPI_AGGS}
FROM position WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY store_id, product_id
UNION ALL
SELECT 'category', NULL, NULL, category, NULL, {KPI_AGGS}
FROM position WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'region', NULL, NULL, NULL, region, {KPI_AGGS}
FROM position WHERE region IS NOT NULL GROUP BY region
"""

KPI_BY_PRODUCT_NO_FALLBACK_SQL = f"""
WITH joined AS ({JOIN_FORECAST_SQL}),
filled AS (
  SELECT store_id, product_id, coalesce(units_sold, 0) AS units_sold,
         coalesce(inventory_level, 0) AS inventory_level, forecast
  FROM joined
),
position AS (
  SELECT *, inventory_level - units_sold AS ending_inventory,
         inventory_level - units_sold < 0 AS stockout,
         inventory_level - units_sold > 2 * (SELECT avg(units_sold) FROM filled) AS overstock
  FROM filled
)
SELECT store_id, product_id, {KPI_AGGS}
FROM position WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY store_id, product_id
"""

FORECAST_COVERAGE_SQL = f"""
WITH joined AS ({JOIN_FORECAST_SQL}),
actual AS (
  SELECT store_id, product_id, count(*) AS rows, count(forecast) AS matched_rows
  FROM joined WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY store_id, product_id
),
orphans AS (
  SELECT f.store_id, f.product_id, count(*) AS orphan_forecasts
  FROM demand_forecast f
  WHERE f.store_id IS NOT NULL AND f.product_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM store_daily d
    WHERE d.date = f.date AND d.store_id = f.store_id AND d.product_id = f.product_id)
  GROUP BY f.store_id, f.product_id
),
series AS (
  SELECT store_id, product_id FROM actual
  UNION
  SELECT store_id, product_id FROM demand_forecast
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT s.store_id, s.product_id,
       CAST(coalesce(a.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(a.matched_rows, 0) AS BIGINT) AS matched_rows,
       CAST(coalesce(a.rows, 0) - coalesce(a.matched_rows, 0) AS BIGINT) AS fallback_rows,
       CAST(coalesce(o.orphan_forecasts, 0) AS BIGINT) AS orphan_forecasts
FROM series s
LEFT JOIN actual a ON a.store_id = s.store_id AND a.product_id = s.product_id
LEFT JOIN orphans o ON o.store_id = s.store_id AND o.product_id = s.product_id
"""

TOP_STOCKOUT_SERIES_SQL = f"""
WITH {POSITION_CTE},
kpi AS (
  SELECT store_id, product_id, {KPI_AGGS}
  FROM position WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY store_id, product_id
)
SELECT CAST(row_number() OVER (ORDER BY stockout_rate DESC, total_sales DESC,
                                        store_id, product_id) AS INTEGER) AS rank,
       store_id, product_id, stockout_rate, total_sales
FROM kpi
ORDER BY rank
LIMIT 20
"""

FIRST_SERIES_SAMPLE_SQL = f"""
WITH {POSITION_CTE},
first_series AS (
  SELECT store_id, product_id FROM position
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  ORDER BY store_id, product_id LIMIT 1
)
SELECT p.date, p.units_sold, p.forecast
FROM position p JOIN first_series f ON p.store_id = f.store_id AND p.product_id = f.product_id
"""

FORECAST_LOOKUP_SQL = f"""
WITH {POSITION_CTE},
chosen AS (
  SELECT 'S000001' AS store_id,
         (SELECT min(product_id) FROM store_daily WHERE store_id = 'S000001') AS product_id
)
SELECT p.date, p.units_sold, p.forecast
FROM position p JOIN chosen c ON p.store_id = c.store_id AND p.product_id = c.product_id
WHERE p.date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
"""

FORECAST_BIAS_BY_CATEGORY_SQL = """
WITH pairs AS (
  SELECT d.category, CAST(date_trunc('month', d.date) AS DATE) AS month,
         coalesce(d.units_sold, 0) AS u, f.forecast
  FROM store_daily d
  JOIN demand_forecast f
    ON d.date = f.date AND d.store_id = f.store_id AND d.product_id = f.product_id
  WHERE f.forecast IS NOT NULL AND d.category IS NOT NULL
)
SELECT category, month, count(*) AS pairs, avg(forecast - u) AS mean_error,
       avg(abs(forecast - u)) AS mean_abs_error,
       CASE WHEN sum(u) = 0 THEN NULL ELSE sum(forecast) / sum(u) - 1 END AS bias_ratio
FROM pairs GROUP BY category, month
"""

STOCKOUT_RUNS_SQL = f"""
WITH {POSITION_CTE},
keyed AS (SELECT * FROM position WHERE store_id IS NOT NULL AND product_id IS NOT NULL),
runs AS (
  SELECT store_id, product_id,
         seq - row_number() OVER (PARTITION BY store_id, product_id ORDER BY seq) AS run
  FROM keyed WHERE stockout
),
lengths AS (
  SELECT store_id, product_id, run, count(*) AS len FROM runs GROUP BY ALL
),
per_series AS (
  SELECT store_id, product_id, sum(len) AS stockout_rows, count(*) AS stockout_runs,
         max(len) AS longest_run
  FROM lengths GROUP BY ALL
)
SELECT s.store_id, s.product_id,
       CAST(coalesce(p.stockout_rows, 0) AS BIGINT) AS stockout_rows,
       CAST(coalesce(p.stockout_runs, 0) AS BIGINT) AS stockout_runs,
       CAST(coalesce(p.longest_run, 0) AS BIGINT) AS longest_run
FROM (SELECT DISTINCT store_id, product_id FROM keyed) s
LEFT JOIN per_series p ON s.store_id = p.store_id AND s.product_id = p.product_id
"""
