"""The cleaning and feed jobs stated as plain SQL over the raw tables."""

PLAIN_DECIMAL = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$'"


def parse_date(c: str) -> str:
    t = f"trim({c})"
    return f"""CASE
      WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
        THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE)
      WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
        THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE)
      WHEN regexp_matches({t}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$')
        THEN CAST(try_strptime({t}, '%Y/%m/%d') AS DATE)
    END"""


def is_decimal(c: str) -> str:
    return f"coalesce(regexp_matches(trim({c}), {PLAIN_DECIMAL}), false)"


def parse_count(c: str) -> str:
    return (f"CASE WHEN {is_decimal(c)} THEN CAST(trunc(CAST(trim({c}) AS DOUBLE)) AS BIGINT)"
            f" ELSE 0 END")


def parse_price(c: str) -> str:
    return f"CASE WHEN {is_decimal(c)} THEN CAST(trim({c}) AS DOUBLE) ELSE 0.0 END"


def is_flag(c: str) -> str:
    return f"({is_decimal(c)} OR coalesce(lower(trim({c})) IN ('true', 'false'), false))"


def parse_flag(c: str) -> str:
    return (f"CAST(CASE WHEN {is_decimal(c)} THEN trunc(CAST(trim({c}) AS DOUBLE))"
            f" WHEN lower(trim({c})) = 'true' THEN 1 ELSE 0 END AS INTEGER)")


def clean_select(date, store, product, category, region, units, stock, price, promo, holiday,
                 extra: str = "") -> str:
    units_e, stock_e = parse_count(units), parse_count(stock)
    return f"""SELECT {parse_date(date)} AS date, {store} AS store_id, {product} AS product_id,
       {category} AS category, {region} AS region,
       {units_e} AS units_sold, {stock_e} AS inventory_level, {parse_price(price)} AS price,
       {parse_flag(promo)} AS is_promo, {parse_flag(holiday)} AS is_holiday,
       ({units_e}) * ({parse_price(price)}) AS revenue,
       ({units_e}) > ({stock_e}) AS stockout_flag{extra}"""


CLEAN_RETAIL_SQL = clean_select(
    "date", "store_id", "product_id", "category", "region", "units_sold", "inventory_level",
    "price", "holiday_promotion", "holiday_promotion") + "\nFROM inventory_feed"

CLEAN_PARTNER_FEED_SQL = clean_select(
    "day", "store", "sku", "product_category", "store_region", "quantity", "stock",
    "unit_price", "promo", "holiday") + "\nFROM partner_feed"

FEED_QUALITY_REPORT_SQL = f"""
SELECT source_file, count(*) AS rows,
       CAST(sum(CASE WHEN ({parse_date('date')}) IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_date,
       CAST(sum(CASE WHEN {is_decimal('units_sold')} THEN 0 ELSE 1 END) AS BIGINT) AS bad_units,
       CAST(sum(CASE WHEN {is_decimal('inventory_level')} THEN 0 ELSE 1 END) AS BIGINT)
         AS bad_inventory,
       CAST(sum(CASE WHEN {is_decimal('price')} THEN 0 ELSE 1 END) AS BIGINT) AS bad_price,
       CAST(sum(CASE WHEN {is_flag('holiday_promotion')} THEN 0 ELSE 1 END) AS BIGINT)
         AS bad_flag,
       min(loaded_at) AS first_loaded_at
FROM inventory_feed GROUP BY source_file
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH r AS (
  SELECT {parse_date('date')} AS d, CAST(timezone('UTC', loaded_at) AS DATE) AS load_date
  FROM inventory_feed
)
SELECT load_date, count(*) AS rows,
       CAST(sum(CASE WHEN load_date - d > 1 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(max(load_date - d) AS INTEGER) AS max_lateness_days
FROM r WHERE d IS NOT NULL GROUP BY load_date
"""

INGEST_FEED_LATEST_SQL = f"""
WITH clean AS (
  {clean_select("date", "store_id", "product_id", "category", "region", "units_sold",
                "inventory_level", "price", "holiday_promotion", "holiday_promotion",
                ", source_file, loaded_at")}
  FROM inventory_feed
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY date, store_id, product_id
    ORDER BY loaded_at DESC, source_file DESC, units_sold DESC, inventory_level DESC,
             category DESC NULLS LAST, region DESC NULLS LAST, price DESC NULLS LAST,
             is_promo DESC, is_holiday DESC) AS rn
  FROM clean WHERE date IS NOT NULL
)
SELECT date, store_id, product_id, category, region, units_sold, inventory_level, price,
       is_promo, is_holiday, revenue, stockout_flag, source_file, loaded_at
FROM ranked WHERE rn = 1
"""

PUBLISH_TABLES_SQL = """
SELECT 'retail_cleaned' AS table_name, count(*) AS row_count FROM store_daily
UNION ALL SELECT 'inventory_clean', count(*) FROM store_daily
UNION ALL SELECT 'forecast', count(*) FROM demand_forecast
"""
