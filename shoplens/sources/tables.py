"""Raw shop tables: declared schemas, keys and de-duplicating readers.

The exports carry exact repeated rows. Every table has a first-column key, and
rows that share it are copies. Repeats are removed by grouping on whole rows
after partitioning by key: later joins on the key reuse the partitioning, and a
filter on any grouped column moves below the grouping into the Parquet scan, so a
dated report reads and shuffles only its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSIONS = "web_sessions"
PAGEVIEWS = "web_pageviews"
PRODUCTS = "shop_products"
ORDERS = "shop_orders"
ORDER_ITEMS = "shop_order_items"
REFUNDS = "item_refunds"
DUMP_LINES = "dump_lines"

MONEY = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    SESSIONS: T.StructType([
        T.StructField("website_session_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("is_repeat_session", T.IntegerType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("http_referer", T.StringType()),
    ]),
    PAGEVIEWS: T.StructType([
        T.StructField("website_pageview_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("pageview_url", T.StringType()),
    ]),
    PRODUCTS: T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("product_name", T.StringType()),
    ]),
    ORDERS: T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("primary_product_id", T.LongType()),
        T.StructField("items_purchased", T.LongType()),
        T.StructField("price_usd", MONEY),
        T.StructField("cogs_usd", MONEY),
    ]),
    ORDER_ITEMS: T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("is_primary_item", T.IntegerType()),
        T.StructField("price_usd", MONEY),
        T.StructField("cogs_usd", MONEY),
    ]),
    REFUNDS: T.StructType([
        T.StructField("order_item_refund_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("refund_amount_usd", MONEY),
    ]),
    DUMP_LINES: T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
}

# Primary key of each raw table: the first column.
KEYS: dict[str, list[str]] = {
    SESSIONS: ["website_session_id"],
    PAGEVIEWS: ["website_pageview_id"],
    PRODUCTS: ["product_id"],
    ORDERS: ["order_id"],
    ORDER_ITEMS: ["order_item_id"],
    REFUNDS: ["order_item_refund_id"],
    DUMP_LINES: ["file_name", "line_no"],
}

# Raw columns that may legitimately be NULL; every other column is required.
NULLABLE: dict[str, set[str]] = {
    SESSIONS: {"utm_source", "utm_campaign", "utm_content", "device_type", "http_referer"},
}

# Long columns that no analysis filters on: left out of the grouping, so that they are only read where used.
CARRIED: dict[str, str] = {SESSIONS: "http_referer"}

SHOP_TABLES = [SESSIONS, PAGEVIEWS, PRODUCTS, ORDERS, ORDER_ITEMS, REFUNDS]

# Most rows that one task should compare to find repeats: about 200 MB for pageviews and what is summed up with them.
ROWS_PER_TASK = 500_000


def table_path(folder: str, name: str) -> str:
    """Location of one table (a Parquet file or folder) inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference), as stored."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def task_count(df: DataFrame, rows_per_task: int) -> int | None:
    """How many tasks should share the rows of a large stored table; None if Spark's own choice will do.

    Spark merges shuffle partitions by their compressed bytes until there is about one per core. Rows take many
    times that in memory, so a large table needs a number of tasks that grows with its rows. It is never below the
    session's shuffle partitions, with which joins on the key then agree.
    """
    spark = df.sparkSession
    needed = -(-df.count() // rows_per_task)
    if needed <= spark.sparkContext.defaultParallelism:
        return None
    return max(needed, int(spark.conf.get("spark.sql.shuffle.partitions")))


def distinct_rows(df: DataFrame, name: str, tasks: int | None = None) -> DataFrame:
    """The exact repeated rows of a raw table counted once, by so many tasks if ``tasks`` is given."""
    keys, carried = KEYS[name], CARRIED.get(name)
    dealt = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    if carried is None:
        return dealt.distinct()
    grouped = dealt.groupBy(*[c for c in df.columns if c != carried]).agg(F.first(carried).alias(carried))
    return grouped.select(*df.columns)


@dataclass
class ShopTables:
    """The raw shop tables of one data folder, read lazily.

    ``raw(name)`` gives rows as stored; the properties give them with exact
    repeats removed, which is how every analysis reads them.
    """

    spark: SparkSession
    folder: str
    rows_per_task: int = ROWS_PER_TASK
    _cache: dict = field(default_factory=dict, repr=False)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    def clean(self, name: str) -> DataFrame:
        if name not in self._cache:
            raw = self.raw(name)
            self._cache[name] = distinct_rows(raw, name, task_count(raw, self.rows_per_task))
        return self._cache[name]

    @property
    def sessions(self) -> DataFrame:
        return self.clean(SESSIONS)

    @property
    def pageviews(self) -> DataFrame:
        return self.clean(PAGEVIEWS)

    @property
    def products(self) -> DataFrame:
        return self.clean(PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.clean(ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.clean(ORDER_ITEMS)

    @property
    def refunds(self) -> DataFrame:
        return self.clean(REFUNDS)

    @property
    def dump_lines(self) -> DataFrame:
        return self.raw(DUMP_LINES)
