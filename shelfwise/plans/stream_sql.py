"""What the streaming jobs hold once the whole feed has been read, as plain SQL."""

from shelfwise.plans.cleaning_sql import INGEST_FEED_LATEST_SQL, clean_select

STREAM_INGEST_FEED_SQL = INGEST_FEED_LATEST_SQL

STREAM_DAILY_SALES_SQL = f"""
WITH latest AS ({INGEST_FEED_LATEST_SQL})
SELECT date, CAST(sum(units_sold) AS BIGINT) AS units_sold FROM latest GROUP BY date
"""

STREAM_STOCKOUT_ALERTS_SQL = f"""
WITH clean AS (
  {clean_select("date", "store_id", "product_id", "category", "region", "units_sold",
                "inventory_level", "price", "holiday_promotion", "holiday_promotion",
                ", loaded_at")}
  FROM inventory_feed
)
SELECT DISTINCT date, store_id, product_id, units_sold, inventory_level, loaded_at
FROM clean WHERE date IS NOT NULL AND units_sold > inventory_level
"""

STREAM_REGION_STOCKOUT_RATE_SQL = f"""
WITH latest AS ({INGEST_FEED_LATEST_SQL})
SELECT region, count(*) AS rows, avg(CAST(stockout_flag AS INTEGER)) AS stockout_rate
FROM latest WHERE region IS NOT NULL GROUP BY region
"""
