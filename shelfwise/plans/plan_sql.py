"""Transfers, purchase orders, version history and the monthly report stated as plain SQL."""

from shelfwise.plans.cleaning_sql import INGEST_FEED_LATEST_SQL, clean_select
from shelfwise.plans.inventory_sql import POSITION_CTE
from shelfwise.plans.replenishment_sql import GRID_CTE, KEYED

STOCK_TRANSFER_PLAN_SQL = f"""
WITH {POSITION_CTE},
last AS (
  SELECT * FROM position WHERE date IS NOT NULL AND {KEYED}
  QUALIFY row_number() OVER (PARTITION BY date, store_id, product_id ORDER BY seq DESC) = 1),
takers AS (
  SELECT date, product_id, store_id, -ending_inventory AS units,
         sum(-ending_inventory) OVER (PARTITION BY date, product_id ORDER BY store_id) AS stop
  FROM last WHERE stockout),
givers AS (
  SELECT *, sum(units) OVER (PARTITION BY date, product_id ORDER BY store_id) AS stop
  FROM (SELECT date, product_id, store_id, CAST(trunc(
          ending_inventory - 2 * (SELECT avg(units_sold) FROM rolled)) AS BIGINT) AS units
        FROM last WHERE overstock)
  WHERE units > 0)
SELECT g.date, g.product_id, g.store_id AS from_store, t.store_id AS to_store,
       CAST(least(g.stop, t.stop) - greatest(g.stop - g.units, t.stop - t.units) AS BIGINT) AS units
FROM givers g JOIN takers t ON g.date = t.date AND g.product_id = t.product_id
WHERE least(g.stop, t.stop) > greatest(g.stop - g.units, t.stop - t.units)
"""

PURCHASE_ORDER_PLAN_SQL = GRID_CTE + f""",
best AS (
  SELECT g.store_id, g.product_id, g.policy_id, p.safety_stock_factor AS s
  FROM grid g JOIN reorder_policies p USING (policy_id)
  WHERE p.lead_time_days = 2 AND p.holding_cost = 0.1 AND p.stockout_cost = 1.0
    AND p.order_cost = 10.0 AND p.initial_inventory IS NULL
  QUALIFY row_number() OVER (PARTITION BY g.store_id, g.product_id
                             ORDER BY round(g.total_cost, 6), g.policy_id) = 1),
today AS (
  SELECT *, greatest(0, inventory_level - units_sold) AS on_hand
  FROM position WHERE date IS NOT NULL AND {KEYED}
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY seq DESC) = 1)
SELECT t.store_id, t.product_id, t.date AS as_of_date, b.policy_id, t.on_hand, t.forecast,
       CAST(trunc((b.s * t.forecast) * 2) AS BIGINT) AS reorder_point,
       CASE WHEN t.on_hand < trunc((b.s * t.forecast) * 2)
            THEN CAST(trunc(greatest(1.0, (t.forecast * 2) * b.s)) AS BIGINT) ELSE 0 END AS order_qty
FROM today t JOIN best b ON t.store_id = b.store_id AND t.product_id = b.product_id
"""

VALUES_AS_TEXT = """CAST({'a': category, 'b': region, 'c': units_sold, 'd': inventory_level, 'e': price,
  'f': is_promo, 'g': is_holiday, 'h': revenue, 'i': stockout_flag} AS VARCHAR)"""

FEED_VERSION_HISTORY_SQL = f"""
WITH clean AS (
  {clean_select("date", "store_id", "product_id", "category", "region", "units_sold",
                "inventory_level", "price", "holiday_promotion", "holiday_promotion",
                ", source_file, loaded_at")}
  FROM inventory_feed),
loads AS (
  SELECT *, {VALUES_AS_TEXT} AS shown FROM clean WHERE date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY date, store_id, product_id, loaded_at
    ORDER BY source_file DESC, units_sold DESC, inventory_level DESC, category DESC NULLS LAST,
             region DESC NULLS LAST, price DESC NULLS LAST, is_promo DESC, is_holiday DESC) = 1),
started AS (
  SELECT * FROM loads
  QUALIFY lag(shown) OVER (PARTITION BY date, store_id, product_id ORDER BY loaded_at)
          IS DISTINCT FROM shown)
SELECT date, store_id, product_id, category, region, units_sold, inventory_level, price, is_promo,
       is_holiday, revenue, stockout_flag,
       CAST(row_number() OVER key AS INTEGER) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER key AS valid_to
FROM started WINDOW key AS (PARTITION BY date, store_id, product_id ORDER BY loaded_at)
"""

LABEL = "translate(trim({0}), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS {0}"

MONTHLY_SALES_REPORT_SQL = f"""
WITH latest AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, {LABEL.format("region")},
         {LABEL.format("category")}, units_sold, revenue, stockout_flag
  FROM ({INGEST_FEED_LATEST_SQL})),
levels AS (
  SELECT month, 'chain' AS level, NULL AS region, NULL AS category, units_sold, revenue, stockout_flag
  FROM latest
  UNION ALL SELECT month, 'region', region, NULL, units_sold, revenue, stockout_flag
  FROM latest WHERE region IS NOT NULL
  UNION ALL SELECT month, 'category', NULL, category, units_sold, revenue, stockout_flag
  FROM latest WHERE category IS NOT NULL
  UNION ALL SELECT month, 'region_category', region, category, units_sold, revenue, stockout_flag
  FROM latest WHERE region IS NOT NULL AND category IS NOT NULL),
months AS (
  SELECT month, level, region, category, CAST(sum(units_sold) AS BIGINT) AS units_sold,
         round(sum(revenue), 2) AS revenue, avg(CAST(stockout_flag AS INTEGER)) AS stockout_rate
  FROM levels GROUP BY ALL)
SELECT m.*, (m.revenue - p.revenue) / nullif(p.revenue, 0) AS revenue_change
FROM months m LEFT JOIN months p
  ON p.month = m.month - INTERVAL 1 MONTH AND p.level = m.level
  AND p.region IS NOT DISTINCT FROM m.region AND p.category IS NOT DISTINCT FROM m.category
"""

MONTHLY_REPORT_REVISIONS_SQL = f"""
WITH versions AS ({FEED_VERSION_HISTORY_SQL}),
timed AS (
  SELECT *, timezone('UTC', date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 1 DAY) AS closes
  FROM versions),
closed AS (SELECT * FROM timed WHERE valid_from <= closes AND (valid_to IS NULL OR valid_to > closes))
SELECT CAST(date_trunc('month', n.date) AS DATE) AS month, {LABEL.format("n.region").replace("AS n.", "AS ")},
       CAST(coalesce(sum(c.units_sold), 0) AS BIGINT) AS closed_units,
       CAST(sum(n.units_sold) AS BIGINT) AS current_units,
       coalesce(sum(c.revenue), 0) AS closed_revenue, sum(n.revenue) AS current_revenue,
       count(*) FILTER (c.version IS NULL) AS late_rows,
       count(*) FILTER (c.version <> n.version) AS restated_rows
FROM timed n LEFT JOIN closed c
  ON c.date = n.date AND c.store_id IS NOT DISTINCT FROM n.store_id
  AND c.product_id IS NOT DISTINCT FROM n.product_id
WHERE n.valid_to IS NULL GROUP BY 1, 2
"""

UNIFIED_DAILY_SALES_SQL = f"""
WITH own AS ({clean_select("date", "store_id", "product_id", "category", "region", "units_sold",
                           "inventory_level", "price", "holiday_promotion", "holiday_promotion",
                           ", source_file, loaded_at, 'inventory_feed' AS source_table")}
  FROM inventory_feed),
partner AS ({clean_select("day", "store", "sku", "product_category", "store_region", "quantity", "stock",
                          "unit_price", "promo", "holiday", ", NULL AS source_file, NULL AS loaded_at, "
                          "'partner_feed' AS source_table")}
  FROM (SELECT * REPLACE (CASE WHEN regexp_matches(trim(day), '^[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}$')
          THEN strftime(try_strptime(trim(day), '%d.%m.%Y'), '%Y-%m-%d') ELSE day END AS day)
        FROM partner_feed)),
plain AS (
  SELECT * REPLACE (
    translate(trim(store_id), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS store_id,
    translate(trim(product_id), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product_id,
    {LABEL.format("category")}, {LABEL.format("region")})
  FROM (FROM own UNION ALL FROM partner))
SELECT * EXCLUDE (source_file, loaded_at, stockout_flag, source_table), stockout_flag, source_table
FROM plain WHERE date IS NOT NULL AND store_id <> '' AND product_id <> ''
QUALIFY row_number() OVER (
  PARTITION BY date, store_id, product_id
  ORDER BY source_table, loaded_at DESC NULLS LAST, source_file DESC NULLS LAST, units_sold DESC,
           inventory_level DESC, category DESC NULLS LAST, region DESC NULLS LAST, price DESC NULLS LAST,
           is_promo DESC, is_holiday DESC) = 1
"""
