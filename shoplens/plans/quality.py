"""Data-quality checks of the raw shop tables: keys, nulls, references, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplens.sinks.versioned import VersionedStore
from shoplens.sources.tables import (KEYS, NULLABLE, ORDER_ITEMS, ORDERS, PAGEVIEWS, PRODUCTS, REFUNDS,
                                     SCHEMAS, SESSIONS, SHOP_TABLES, read_raw, table_path)

# Child column -> parent key links implied by the shop's joins.
REFERENCES = [
    (PAGEVIEWS, "website_session_id", SESSIONS, "website_session_id"),
    (ORDERS, "website_session_id", SESSIONS, "website_session_id"),
    (ORDER_ITEMS, "order_id", ORDERS, "order_id"),
    (REFUNDS, "order_id", ORDERS, "order_id"),
    (REFUNDS, "order_item_id", ORDER_ITEMS, "order_item_id"),
    (ORDERS, "primary_product_id", PRODUCTS, "product_id"),
    (ORDER_ITEMS, "product_id", PRODUCTS, "product_id"),
]


def required_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if f.name not in NULLABLE.get(table, set())]


def constraint_check(df: DataFrame, table: str) -> DataFrame:
    """Key uniqueness and NOT NULL violations of one raw table, in one pass.

    unique_key violations = rows - distinct non-null keys (exact repeats
    count); not_null violations = rows where the column is NULL.
    """
    key = KEYS[table][0]
    cols = required_columns(table)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct(key).alias("_keys"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols])
    entries = [F.struct(F.lit("unique_key").alias("rule"), F.lit(key).alias("column_name"),
                        (F.col("_rows") - F.col("_keys")).alias("violations"))]
    entries += [F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                         F.col(f"_null_{c}").alias("violations")) for c in cols]
    return agg.select(F.explode(F.array(*entries)).alias("r")).select(
        F.lit(table).alias("table_name"), "r.rule", "r.column_name",
        F.col("r.violations").cast("long").alias("violations"))


def raw_constraint_check(spark: SparkSession, folder: str, tables=SHOP_TABLES) -> DataFrame:
    """``constraint_check`` over every raw table, unioned."""
    out = None
    for t in tables:
        part = constraint_check(read_raw(spark, folder, t), t)
        out = part if out is None else out.unionByName(part)
    return out


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct child rows whose reference finds no parent row (anti join)."""
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    return child.distinct().join(keys, column, "left_anti")


def referential_check(spark: SparkSession, folder: str, quarantine_root: str,
                      references=REFERENCES) -> DataFrame:
    """Orphan rows and keys per link; orphan rows are written to a quarantine run folder.

    Output: child_table, child_column, parent_table, orphan_rows, orphan_keys,
    counted from the quarantined rows as written.
    """
    store = VersionedStore(spark, quarantine_root)
    out = None
    for child_t, col, parent_t, parent_key in references:
        bad = orphans(read_raw(spark, folder, child_t), col, read_raw(spark, folder, parent_t), parent_key)
        back = store.write(f"{child_t}__{col}", bad)
        counts = back.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(col).alias("orphan_keys"))
        part = counts.select(F.lit(child_t).alias("child_table"), F.lit(col).alias("child_column"),
                             F.lit(parent_t).alias("parent_table"), "orphan_rows", "orphan_keys")
        out = part if out is None else out.unionByName(part)
    store.commit()
    return out


def order_item_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose header disagrees with their items on count, money or primary item."""
    per = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("price_usd").alias("_p"), F.sum("cogs_usd").alias("_c"),
        F.count_if(F.col("is_primary_item") == 1).alias("primary_items"),
        F.min(F.when(F.col("is_primary_item") == 1, F.col("product_id"))).alias("_primary_product"))
    rows = orders.select("order_id", "items_purchased", "price_usd", "cogs_usd", "primary_product_id") \
        .join(per, "order_id", "left")
    zero = F.lit(0).cast("decimal(22,2)")
    item_count = F.coalesce(F.col("item_count"), F.lit(0)).cast("long")
    item_price = F.coalesce(F.col("_p").cast("decimal(22,2)"), zero)
    item_cogs = F.coalesce(F.col("_c").cast("decimal(22,2)"), zero)
    primary_items = F.coalesce(F.col("primary_items"), F.lit(0)).cast("long")
    matches = (primary_items == 1) & F.coalesce(F.col("_primary_product") == F.col("primary_product_id"),
                                                F.lit(False))
    out = rows.select("order_id", "items_purchased", item_count.alias("item_count"), "price_usd",
                      item_price.alias("item_price_usd"), "cogs_usd", item_cogs.alias("item_cogs_usd"),
                      primary_items.alias("primary_items"), matches.alias("primary_matches"))
    return out.filter((F.col("item_count") != F.col("items_purchased"))
                      | (F.col("item_price_usd") != F.col("price_usd"))
                      | (F.col("item_cogs_usd") != F.col("cogs_usd")) | ~F.col("primary_matches"))


def table_audit(spark: SparkSession, folder: str, tables) -> DataFrame:
    """Row count, column names and emptiness of each table present in ``folder``."""
    out = None
    for t in tables:
        try:
            df = spark.read.parquet(table_path(folder, t))
            names = ", ".join(df.columns)
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count", F.lit(names).alias("columns"),
            (F.col("row_count") == 0).alias("is_empty"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "table_name string, row_count long, columns string, is_empty boolean")
    return out


def validate_table(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of a raw table with ``_reason``: NULL when good, else why it is quarantined.

    Bad rows miss a required value, or share their key with a different row;
    every row of such a key is bad. Rows without a key share nothing and are
    each judged by themselves. One aggregate per key does both the
    de-duplication and the conflict test (the smallest and largest row of a
    key differ exactly when the key holds different rows), with map-side
    pre-aggregation; only the rare conflicting keys are joined back to
    recover all their distinct rows.
    """
    key = KEYS[table][0]
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    keyless = df.filter(F.col(key).isNull()).distinct()
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    single = per_key.filter(F.col("_lo") == F.col("_hi")).select("_lo.*")
    conflict_keys = per_key.filter(F.col("_lo") != F.col("_hi")).select(key)
    conflicts = df.join(conflict_keys, key, "left_semi").distinct().withColumn("_conflict", F.lit(True))
    rows = single.unionByName(keyless).withColumn("_conflict", F.lit(False)).unionByName(conflicts)
    missing = None
    for c in required_columns(table):
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    reason = F.when(missing, F.lit("null_required")).when(F.col("_conflict"), F.lit("key_conflict"))
    return rows.withColumn("_reason", reason).drop("_conflict")


def raw_load_validate(spark: SparkSession, folder: str, out_root: str, tables=SHOP_TABLES) -> DataFrame:
    """Load, de-duplicate and validate the raw tables; write good and quarantined rows.

    Each table is checked in one pass and written once, split into
    ``status=valid`` and ``status=quarantined`` folders (the latter keeps a
    ``reason``). The run is committed as a new version; counts come from
    what was written.
    """
    store = VersionedStore(spark, out_root)
    out = None
    for t in tables:
        raw = read_raw(spark, folder, t)
        checked = validate_table(raw, t).withColumn(
            "status", F.when(F.col("_reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined")))
        written = store.write(f"{t}__checked", checked.withColumnRenamed("_reason", "reason"),
                              partition_by=["status"])
        store.register(t, f"{store.path_for(t + '__checked')}/status=valid")
        store.register(f"{t}__quarantine", f"{store.path_for(t + '__checked')}/status=quarantined")
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        counts = written.agg(F.count_if(F.col("status") == "quarantined").alias("rows_quarantined"),
                             F.count_if(F.col("status") == "valid").alias("rows_written"))
        part = (read.crossJoin(counts)
                .select(F.lit(t).alias("table_name"), "rows_read",
                        (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_written"))
                        .alias("duplicate_rows_dropped"),
                        "rows_quarantined", "rows_written"))
        out = part if out is None else out.unionByName(part)
    store.commit()
    return out
