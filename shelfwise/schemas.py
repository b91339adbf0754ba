"""Column names and schemas shared by the operators."""

from pyspark.sql import types as T

#: The series key: one store and product pair.
SERIES_KEYS = ("store_id", "product_id")

#: The typed daily panel, in table order.
PANEL_COLUMNS = (
    "date", "store_id", "product_id", "category", "region", "units_sold",
    "inventory_level", "price", "is_promo", "is_holiday", "weather",
)

PANEL_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("inventory_level", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("is_promo", T.IntegerType()),
    T.StructField("is_holiday", T.IntegerType()),
    T.StructField("weather", T.StringType()),
])

FORECAST_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("forecast", T.DoubleType()),
])

#: The canonical clean table produced from raw feeds.
CLEAN_COLUMNS = (
    "date", "store_id", "product_id", "category", "region", "units_sold",
    "inventory_level", "price", "is_promo", "is_holiday", "revenue",
    "stockout_flag",
)

CLEAN_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("inventory_level", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("is_promo", T.IntegerType()),
    T.StructField("is_holiday", T.IntegerType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("stockout_flag", T.BooleanType()),
])

#: The landing feed as the daily files arrive: every field is text.
FEED_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "date", "store_id", "product_id", "category", "region",
        "inventory_level", "units_sold", "price", "weather_condition",
        "holiday_promotion", "source_file")]
    + [T.StructField("loaded_at", T.TimestampType())]
)

POLICY_SCHEMA = T.StructType([
    T.StructField("policy_id", T.LongType()),
    T.StructField("policy_name", T.StringType()),
    T.StructField("lead_time_days", T.IntegerType()),
    T.StructField("safety_stock_factor", T.DoubleType()),
    T.StructField("holding_cost", T.DoubleType()),
    T.StructField("stockout_cost", T.DoubleType()),
    T.StructField("order_cost", T.DoubleType()),
    T.StructField("initial_inventory", T.LongType()),
])

KPI_COLUMNS = (
    "stockout_rate", "overstock_rate", "total_sales", "total_forecast",
    "avg_inventory",
)
