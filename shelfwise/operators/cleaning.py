"""Cleaning raw feeds into the canonical daily table.

Raw headers are matched to ten roles by alias; the values are parsed by
native expressions (see ``shelfwise.functions.parsing``) in one projection,
so cleaning is a single map-only stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import parsing as P
from shelfwise.functions.measures import revenue, stockout_flag
from shelfwise.schemas import CLEAN_COLUMNS

#: Header aliases per canonical role, in priority order.
ROLE_ALIASES: dict[str, tuple[str, ...]] = {
    "date": ("date", "day", "timestamp"),
    "store_id": ("store_id", "store id", "store", "storeid"),
    "product_id": ("product_id", "product id", "product", "sku"),
    "units_sold": ("units_sold", "units sold", "units", "sales", "quantity"),
    "inventory_level": ("inventory_level", "inventory level", "inventory", "stock",
                        "stock_level"),
    "price": ("price", "unit_price", "unit price", "sale_price"),
    "is_promo": ("promo", "promotion", "is_promo", "on_promo", "holiday/promotion",
                 "holiday_promotion"),
    "is_holiday": ("holiday", "is_holiday", "holiday_flag"),
    "category": ("category", "product_category"),
    "region": ("region", "store_region"),
}

REQUIRED_ROLES = ("date", "store_id", "product_id")


def resolve_role(headers: Sequence[str], aliases: Sequence[str]) -> str | None:
    """The header chosen for one role, or None.

    First an alias equal to a trimmed, lower-cased header (aliases in
    priority order); else the first alias that, with spaces removed, is a
    substring of such a header with spaces removed, the leftmost header
    winning.
    """
    normal = [h.strip().lower() for h in headers]
    for alias in aliases:
        for header, n in zip(headers, normal):
            if n == alias:
                return header
    squeezed = [n.replace(" ", "") for n in normal]
    for alias in aliases:
        a = alias.replace(" ", "")
        for header, s in zip(headers, squeezed):
            if a in s:
                return header
    return None


def resolve_columns(headers: Sequence[str],
                    overrides: Mapping[str, str] | None = None) -> dict[str, str | None]:
    """Map every role to a header; roles resolve independently.

    ``overrides`` pins a role to a named header when the alias rules misfire.
    """
    mapping = {role: resolve_role(headers, aliases) for role, aliases in ROLE_ALIASES.items()}
    mapping.update(overrides or {})
    return mapping


def resolution_report(spark: SparkSession, tables: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per (table, role) with the chosen header, from the tables' headers."""
    rows = [(name, role, header)
            for name, headers in tables.items()
            for role, header in resolve_columns(headers).items()]
    return spark.createDataFrame(rows, "source_table string, role string, source_column string")


def _expressions(mapping: Mapping[str, str | None], layouts=P.DATE_LAYOUTS) -> dict[str, Column]:
    missing = [r for r in REQUIRED_ROLES if not mapping.get(r)]
    if missing:
        raise ValueError(f"no column resolves to the required roles {missing}")

    def src(role: str) -> Column | None:
        header = mapping.get(role)
        return F.col(f"`{header}`") if header else None

    def text(role: str, default: str | None) -> Column:
        c = src(role)
        return c.cast("string") if c is not None else F.lit(default).cast("string")

    def count(role: str) -> Column:
        c = src(role)
        return P.parse_count(c) if c is not None else F.lit(0).cast("long")

    def flag(role: str) -> Column:
        c = src(role)
        return P.parse_flag(c) if c is not None else F.lit(0)

    price = P.parse_price(src("price")) if src("price") is not None \
        else F.lit(None).cast("double")
    return {
        "date": P.parse_date(src("date"), layouts),
        "store_id": text("store_id", None),
        "product_id": text("product_id", None),
        "category": text("category", "UNKNOWN"),
        "region": text("region", "UNKNOWN"),
        "units_sold": count("units_sold"),
        "inventory_level": count("inventory_level"),
        "price": price,
        "is_promo": flag("is_promo"),
        "is_holiday": flag("is_holiday"),
    }


def parsed_date(raw: DataFrame, mapping: Mapping[str, str | None] | None = None) -> Column:
    """The cleaned date of a raw row (null when unparseable)."""
    mapping = mapping or resolve_columns(raw.columns)
    return _expressions(mapping)["date"]


def clean_feed(raw: DataFrame, mapping: Mapping[str, str | None] | None = None,
               keep: Sequence[str] = (), layouts=P.DATE_LAYOUTS) -> DataFrame:
    """Clean raw text rows into the 12 canonical columns, one row per input row.

    Nothing is dropped or deduplicated.  ``keep`` carries raw columns such
    as ``source_file`` and ``loaded_at`` through unchanged; ``layouts`` are
    the accepted ways to write a date.
    """
    mapping = mapping or resolve_columns(raw.columns)
    typed = raw.select(*[e.alias(k) for k, e in _expressions(mapping, layouts).items()], *keep)
    out = typed.withColumns({"revenue": revenue("units_sold", "price"),
                             "stockout_flag": stockout_flag("units_sold", "inventory_level")})
    return out.select(*CLEAN_COLUMNS, *keep)


def feed_quality(raw: DataFrame, mapping: Mapping[str, str | None] | None = None,
                 file_col: str = "source_file", loaded_col: str = "loaded_at") -> DataFrame:
    """Per landing file: rows, and rows whose fields would be defaulted or nulled."""
    mapping = mapping or resolve_columns(raw.columns)
    m = {k: F.col(f"`{v}`") for k, v in mapping.items() if v}

    def bad(ok: Column) -> Column:
        return F.sum((~ok).cast("int"))

    flag_col = m.get("is_promo", m.get("is_holiday"))
    return raw.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"),
        bad(P.parse_date(m["date"]).isNotNull()).alias("bad_date"),
        bad(P.is_plain_decimal(m["units_sold"])).alias("bad_units"),
        bad(P.is_plain_decimal(m["inventory_level"])).alias("bad_inventory"),
        bad(P.is_plain_decimal(m["price"])).alias("bad_price"),
        bad(P.is_flag_text(flag_col)).alias("bad_flag"),
        F.min(loaded_col).alias("first_loaded_at"),
    ).select(file_col, *[F.col(c).cast("long") for c in
                         ("rows", "bad_date", "bad_units", "bad_inventory", "bad_price",
                          "bad_flag")], "first_loaded_at")


def late_arrivals(raw: DataFrame, date_col: str = "date",
                  loaded_col: str = "loaded_at") -> DataFrame:
    """Per UTC load day: parsed rows, rows more than a day late, and the worst lateness."""
    rows = raw.select(P.parse_date(date_col).alias("d"),
                      P.utc_day(loaded_col).alias("load_date")).where(F.col("d").isNotNull())
    lateness = F.datediff("load_date", "d")
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((lateness > 1).cast("int")).cast("long").alias("late_rows"),
        F.max(lateness).cast("int").alias("max_lateness_days"))


#: Version order for the same (date, store, product): later loads win, then
#: the later file, then larger counts.
VERSION_ORDER = ("loaded_at", "source_file", "units_sold", "inventory_level")


def latest_versions(clean: DataFrame, keys: Sequence[str] = ("date", "store_id", "product_id"),
                    order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Keep one row per key: the greatest by ``order`` (remaining columns break
    exact ties so the choice is deterministic).

    ``max_by`` combines partially before the shuffle, so a key with many
    copies costs one buffer per task rather than a hot window partition.
    """
    rest = [c for c in clean.columns if c not in keys and c not in order]
    rank = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    payload = F.struct(*[F.col(c) for c in clean.columns if c not in keys])
    out = clean.groupBy(*keys).agg(F.max_by(payload, rank).alias("_v"))
    return out.select(*keys, "_v.*").select(*clean.columns)
