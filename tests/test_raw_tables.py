"""Reading, loading and validating raw tables: filters reach the scan, no row gets lost, empty tables work."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import quality
from shoplens.session import shared_dir
from shoplens.sinks.versioned import read_if_present
from shoplens.sources.tables import PAGEVIEWS, REFUNDS, SCHEMAS, SHOP_TABLES, ShopTables, read_raw, table_path


@pytest.mark.parametrize("name,column", [("billing_exposures", "pageview_url"), ("next_page_clicks", "created_at"),
                                         ("cross_sell_matrix", "is_primary_item")])
def test_filters_reach_the_parquet_scan(spark, sf0001, name, column):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.replace("PushedFilters", "\nPushedFilters").splitlines()
              if line.startswith("PushedFilters")]
    assert any(column in line.split("ReadSchema")[0] for line in pushed), pushed


def test_rows_without_a_key_are_quarantined_not_lost(spark):
    at = dt.datetime(2022, 1, 1)
    rows = [(None, at, 1, 1, 5), (None, at, 2, 1, 5), (None, at, 2, 1, 5), (7, at, 3, 1, 5)]
    refunds = spark.createDataFrame(
        [(*r[:4], None if r[0] is None else 5) for r in rows],
        "item_refund_id long, created_at timestamp_ntz, order_item_id long, order_id long, refund long")
    refunds = refunds.selectExpr("item_refund_id AS order_item_refund_id", "created_at", "order_item_id", "order_id",
                                 "CAST(refund AS decimal(12,2)) AS refund_amount_usd")
    checked = quality.validate_table(refunds, REFUNDS).collect()
    assert sorted((r.order_item_id, r._reason) for r in checked) == [
        (1, "null_required"), (2, "null_required"), (3, None)]


def test_load_with_an_empty_table(spark, sf0001, tmp_path):
    for table in SHOP_TABLES:
        rows = read_raw(spark, sf0001, table)
        (rows.limit(0) if table == REFUNDS else rows.limit(50)).write.parquet(f"{tmp_path}/in/{table}.parquet")
    counts = {r.table_name: r for r in quality.raw_load_validate(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert set(counts) == set(SHOP_TABLES) and counts[REFUNDS].rows_read == counts[REFUNDS].rows_written == 0


def test_only_a_missing_path_counts_as_absent(spark, tmp_path):
    assert read_if_present(spark, f"{tmp_path}/nothing", SCHEMAS[REFUNDS]) is None
    with pytest.raises(AnalysisException):
        read_if_present(spark, "nosuch scheme://x", "not a schema !")


def test_cluster_without_a_shared_folder_is_an_error():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())


def test_tasks_of_a_large_table_share_its_rows(spark, tmp_path):
    ids = spark.range(6000).union(spark.range(1000))  # the first thousand come twice
    ids.selectExpr("id AS website_pageview_id", "TIMESTAMP_NTZ'2022-01-01 00:00:00' AS created_at",
                   "id DIV 3 AS website_session_id", "'/home' AS pageview_url"
                   ).write.parquet(table_path(str(tmp_path), PAGEVIEWS))
    pageviews = ShopTables(spark, str(tmp_path), rows_per_task=100).pageviews
    sizes = [r["count"] for r in pageviews.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 6000
    assert max(sizes) < 200
