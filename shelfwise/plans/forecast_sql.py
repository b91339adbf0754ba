"""The exactly stated forecasting jobs as plain SQL over the input tables."""

KEYED = "store_id IS NOT NULL AND product_id IS NOT NULL"

QUALIFYING_CTE = f"""
series AS (
  SELECT store_id, product_id FROM store_daily WHERE {KEYED}
  GROUP BY store_id, product_id HAVING count(*) >= 30 AND count(date) = count(*)
),
points AS (
  SELECT d.date, d.store_id, d.product_id, d.category, d.region,
         CAST(coalesce(d.units_sold, 0) AS DOUBLE) AS y,
         CAST(date_diff('day', DATE '1970-01-01', d.date) AS DOUBLE) AS x
  FROM store_daily d JOIN series s ON d.store_id = s.store_id AND d.product_id = s.product_id
)"""

FORECAST_TREND_ONLY_SQL = f"""
WITH {QUALIFYING_CTE},
lines AS (
  SELECT store_id, product_id, regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
         avg(y) AS mean_y, var_pop(x) AS var_x
  FROM points GROUP BY store_id, product_id
)
SELECT p.date, p.store_id, p.product_id,
       CASE WHEN l.var_x = 0 THEN l.mean_y ELSE l.a + l.b * p.x END AS forecast
FROM points p JOIN lines l ON p.store_id = l.store_id AND p.product_id = l.product_id
"""

FORECAST_STATUS_SQL = f"""
SELECT store_id, product_id, count(*) AS rows,
       CASE WHEN count(*) < 30 THEN 'too_short'
            WHEN count(date) < count(*) THEN 'failed' ELSE 'ok' END AS status
FROM store_daily WHERE {KEYED} GROUP BY store_id, product_id
"""

FORECAST_ACCURACY_SQL = """
WITH pairs AS (
  SELECT CAST(coalesce(d.units_sold, 0) AS DOUBLE) AS y, f.forecast AS f
  FROM store_daily d
  JOIN demand_forecast f
    ON d.date = f.date AND d.store_id = f.store_id AND d.product_id = f.product_id
  WHERE f.forecast IS NOT NULL
)
SELECT count(*) AS n, avg((y - f) * (y - f)) AS mse, sqrt(avg((y - f) * (y - f))) AS rmse,
       avg(abs(y - f) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
       avg(CASE WHEN y <> 0 THEN abs(y - f) / abs(y) END) AS mape_nonzero
FROM pairs
"""
