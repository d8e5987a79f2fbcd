"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the raw shop tables as ``<table>.parquet``. Every job
reads the whole tables it needs, de-duplicates exact repeats, and applies one
analysis with its standard parameters. The analyses themselves live in
``shoplens.plans`` and take DataFrames and parameters, for reuse with other
ranges, pages or segments.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions import columns as C
from shoplens.plans import (attribution, audience, automated, behaviour, bounce, buyers, experiments, funnels, measures, model, paths,
                            predictive, quality, raw_update, refresh, views, warehouse)
from shoplens.session import new_run_dir, shared_dir
from shoplens.streaming import daily_merge
from shoplens.sinks.versioned import VersionedStore
from shoplens.sources import dump
from shoplens.sources.tables import DUMP_LINES, SHOP_TABLES, ShopTables


def _tables(spark: SparkSession, data_dir: str) -> ShopTables:
    return ShopTables(spark, data_dir)


def _store_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps its versioned output for one source folder, under the shared folder.

    Keyed by the source so that runs over different inputs never share a
    manifest or a "current" version.
    """
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/shoplens/{job}/source={source}"


def _dim(t: ShopTables) -> DataFrame:
    return model.session_dimension(t.sessions, t.pageviews)


# ---- dimensional model -------------------------------------------------------

def dim_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session dimension: one row per session with pageviews."""
    t = _tables(spark, data_dir)
    return model.dim_session_activity(t.sessions, t.pageviews)


def channel_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing channel of each modelled session by the shop's ordered rules."""
    t = _tables(spark, data_dir)
    return model.channel_group(t.sessions, t.pageviews)


def channel_group_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel by the variant rules that call untagged visits with a referrer organic."""
    t = _tables(spark, data_dir)
    return model.channel_group_by_referrer(t.sessions, t.pageviews)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension spanning the days of the session data."""
    return model.calendar_for(_tables(spark, data_dir).sessions)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact table."""
    return model.fact_orders(_tables(spark, data_dir).orders)


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order item fact table."""
    return model.fact_order_items(_tables(spark, data_dir).order_items)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension, written as a new version that replaces the earlier one."""
    t = _tables(spark, data_dir)
    store = VersionedStore(spark, _store_root(spark, "dim_customer", data_dir))
    written = store.write("dim_customer", buyers.dim_customer(t.sessions, t.pageviews, t.orders))
    store.commit()
    return written


# ---- reporting views ---------------------------------------------------------

def daily_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship daily report per session date and channel; orders dated by order time."""
    t = _tables(spark, data_dir)
    return views.daily_channel_summary(_dim(t), model.fact_orders(t.orders))


def daily_channel_summary_by_session_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report crediting each order to its session's date."""
    t = _tables(spark, data_dir)
    return views.daily_channel_summary(_dim(t), model.fact_orders(t.orders), attribute_to="session")


def customer_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders numbered per buyer, with buyer type and days since the previous order."""
    t = _tables(spark, data_dir)
    return views.customer_loyalty(model.fact_orders(t.orders), _dim(t))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed in their buyer's first-order month cohort."""
    return views.customer_cohorts(model.fact_orders(_tables(spark, data_dir).orders))


def session_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with landing page, visitor type and conversion flag."""
    t = _tables(spark, data_dir)
    return views.session_landing_pages(t.sessions, t.pageviews, model.fact_orders(t.orders))


def billing_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing page views with visitor type and order flag, for the billing test."""
    t = _tables(spark, data_dir)
    return views.billing_exposures(t.sessions, t.pageviews, t.orders)


# ---- bounce ------------------------------------------------------------------

def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rate of sessions active before the cutoff, one pageview over all time."""
    return bounce.bounce_rate(_tables(spark, data_dir).pageviews)


def bounce_rate_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rate counting only pageviews before the cutoff."""
    return bounce.bounce_rate_truncated(_tables(spark, data_dir).pageviews)


def bounce_by_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rate per tested landing page, every view of a listed page a landing."""
    t = _tables(spark, data_dir)
    return bounce.bounce_by_landing_page(t.sessions, t.pageviews)


def bounce_by_landing_page_first_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rate per tested landing page, first used pageview only."""
    t = _tables(spark, data_dir)
    return bounce.bounce_by_landing_page(t.sessions, t.pageviews, first_only=True)


def bounce_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly pooled bounce rate and volume of the tested landing pages."""
    t = _tables(spark, data_dir)
    return bounce.bounce_weekly(t.sessions, t.pageviews)


# ---- funnels -----------------------------------------------------------------

def funnel_step_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-to-step checkout click-through rates for the search segment."""
    t = _tables(spark, data_dir)
    return funnels.funnel_step_rates(t.sessions, t.pageviews)


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout funnel with session total for the search segment."""
    t = _tables(spark, data_dir)
    return funnels.funnel_summary(t.sessions, t.pageviews)


def funnel_by_entry_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout funnel split by entry page during the landing test."""
    t = _tables(spark, data_dir)
    return funnels.funnel_by_entry_page(t.sessions, t.pageviews)


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout funnel per device type over all sessions."""
    t = _tables(spark, data_dir)
    return funnels.funnel_by_device(t.sessions, t.pageviews)


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each checkout step after viewing each product page."""
    return funnels.product_funnel(_tables(spark, data_dir).pageviews)


def next_page_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where product-list views lead next around the second product's launch, in pageviews."""
    return funnels.next_page_clicks(_tables(spark, data_dir).pageviews)


def next_page_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sessions whose product-list view leads to a product page, in sessions."""
    return funnels.next_page_sessions(_tables(spark, data_dir).pageviews)


def cart_pre_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart click-through and order economics around the cross-sell launch."""
    t = _tables(spark, data_dir)
    return funnels.cart_pre_post(t.pageviews, t.orders)


# ---- experiments -------------------------------------------------------------

def landing_test_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home page against first lander conversion, per visitor type."""
    t = _tables(spark, data_dir)
    return experiments.landing_test_rates(t.sessions, t.pageviews, t.orders)


def conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected extra orders from the landing-page test."""
    t = _tables(spark, data_dir)
    return experiments.conversion_lift(t.sessions, t.pageviews, t.orders)


def revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected extra revenue from the billing-page test, an order once per billing view."""
    t = _tables(spark, data_dir)
    return experiments.revenue_lift(t.pageviews, t.orders)


def revenue_lift_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing-test revenue lift counting each exposed session's orders once."""
    t = _tables(spark, data_dir)
    return experiments.revenue_lift(t.pageviews, t.orders, per_session=True)


def billing_test_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion z-test of the billing-page test."""
    t = _tables(spark, data_dir)
    return experiments.billing_test_significance(t.pageviews, t.orders)


# ---- behaviour ---------------------------------------------------------------

def cross_sell_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per primary product holding each product as an add-on."""
    t = _tables(spark, data_dir)
    return behaviour.cross_sell_matrix(t.orders, t.order_items)


def repeat_session_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of extra sessions of new visitors within the range."""
    return behaviour.repeat_session_histogram(_tables(spark, data_dir).sessions)


def days_to_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first visits to the next session by id."""
    return behaviour.days_to_return(_tables(spark, data_dir).sessions)


def days_to_second_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between new visitors' first and second session."""
    return behaviour.days_to_second_session(_tables(spark, data_dir).sessions)


def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average sessions per hour of day and weekday."""
    return behaviour.hour_weekday_heatmap(_tables(spark, data_dir).sessions)


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, confidence and lift of product pairs bought together."""
    return behaviour.product_pair_affinity(_tables(spark, data_dir).order_items)


# ---- buyers ------------------------------------------------------------------

def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by recency, frequency and revenue."""
    return buyers.rfm_scores(_tables(spark, data_dir).orders)


def repeat_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders expected from each buyer in the next 90 days."""
    t = _tables(spark, data_dir)
    return buyers.repeat_purchase_forecast(t.sessions, t.orders)


# ---- dashboard measures --------------------------------------------------------

def _daily(t: ShopTables) -> DataFrame:
    return views.daily_channel_summary(_dim(t), model.fact_orders(t.orders))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline sessions, orders, revenue, order value and conversion."""
    return measures.executive_kpis(_daily(_tables(spark, data_dir)))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and its running total."""
    return measures.cumulative_revenue(_daily(_tables(spark, data_dir)))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, order share, revenue and conversion per channel."""
    return measures.channel_performance(_daily(_tables(spark, data_dir)))


def buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers split into one-time and repeat buyers."""
    return measures.buyer_summary(_tables(spark, data_dir).orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of first-order month cohorts by months since."""
    return measures.cohort_retention(views.customer_cohorts(model.fact_orders(_tables(spark, data_dir).orders)))


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers ranked by revenue with cumulative share and top-fifth flag."""
    return measures.revenue_pareto(_tables(spark, data_dir).orders)


def new_repeat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first-time against repeat buyer orders."""
    return measures.new_repeat_orders(_tables(spark, data_dir).orders)


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and conversion per landing page and visitor type."""
    t = _tables(spark, data_dir)
    return measures.landing_page_conversion(t.sessions, t.pageviews, t.orders)


def billing_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per billing page version and visitor type, with totals."""
    t = _tables(spark, data_dir)
    return measures.billing_conversion(t.sessions, t.pageviews, t.orders)


def billing_session_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sessions reaching a billing page by visitor type."""
    t = _tables(spark, data_dir)
    return measures.billing_session_volume(t.sessions, t.pageviews)


def revenue_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly new-billing-page revenue against the old page's conversion."""
    t = _tables(spark, data_dir)
    return measures.revenue_vs_baseline(t.sessions, t.pageviews, t.orders)


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders, revenue, cost, margin, order value and items per order."""
    return measures.sales_summary(_tables(spark, data_dir).orders)


def top_traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten source and campaign pairs with most modelled sessions."""
    t = _tables(spark, data_dir)
    return measures.top_traffic_sources(t.sessions, t.pageviews)


def product_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue, margin, refunds and net revenue per product."""
    t = _tables(spark, data_dir)
    return measures.product_profitability(t.products, t.order_items, t.refunds)


def user_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer orders, revenue, margin, refunds and net revenue."""
    t = _tables(spark, data_dir)
    return measures.user_lifetime_value(t.orders, t.refunds)


def refund_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly refund rate per product by order month."""
    t = _tables(spark, data_dir)
    return measures.refund_rate_by_month(t.order_items, t.refunds)


def first_last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue credited to first-visit and ordering-visit channels."""
    t = _tables(spark, data_dir)
    return measures.first_last_touch_attribution(t.sessions, t.orders)


def device_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, orders, conversion and revenue per session by device and channel."""
    t = _tables(spark, data_dir)
    return measures.device_channel_conversion(t.sessions, t.orders)


def weekly_channel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sessions and orders per channel with week-on-week change."""
    t = _tables(spark, data_dir)
    return measures.weekly_channel_trend(t.sessions, t.orders)


def monthly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sessions, orders, conversion, revenue per session and order value."""
    t = _tables(spark, data_dir)
    return measures.monthly_kpi_trend(t.sessions, t.orders)


def referrer_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, orders and conversion per parsed referring host."""
    t = _tables(spark, data_dir)
    return measures.referrer_host_traffic(t.sessions, t.orders)


def landing_page_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of new-visitor sessions per landing page."""
    t = _tables(spark, data_dir)
    return measures.landing_page_trend(t.sessions, t.pageviews)


def product_launch_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly orders and revenue per product by weeks since launch."""
    t = _tables(spark, data_dir)
    return measures.product_launch_sales(t.products, t.orders)


def channel_mix_by_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and conversion per channel and landing page."""
    t = _tables(spark, data_dir)
    return measures.channel_mix_by_landing_page(t.sessions, t.pageviews, t.orders)


def product_refund_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly refund rate per product against its trailing average, with spike flags."""
    t = _tables(spark, data_dir)
    return measures.product_refund_spikes(t.order_items, t.refunds)


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors per day."""
    return measures.approx_daily_unique_visitors(_tables(spark, data_dir).sessions)


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate session duration quantiles per month."""
    return measures.approx_session_duration_quantiles(_tables(spark, data_dir).pageviews)


# ---- click paths -------------------------------------------------------------

def page_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-to-page click counts over all sessions."""
    return paths.page_transition_matrix(_tables(spark, data_dir).pageviews)


def exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit rate per page."""
    return paths.exit_pages(_tables(spark, data_dir).pageviews)


def top_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent full click paths."""
    return paths.top_click_paths(_tables(spark, data_dir).pageviews)


def late_pageview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of out-of-order pageviews and their largest delay."""
    return paths.late_pageview_report(_tables(spark, data_dir).pageviews)


def automated_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of crawlers and monitoring tools, to be left out of reports."""
    t = _tables(spark, data_dir)
    return automated.automated_visits(t.sessions, t.pageviews, t.orders)


# ---- incremental session dimension ---------------------------------------------

def session_dim_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session dimension kept in day-versioned state; merges the daily batches after the last committed one."""
    t = _tables(spark, data_dir)
    state = daily_merge.DailySessionState(spark, _store_root(spark, "session_dim_incremental_merge", data_dir))
    state.merge(t.pageviews)
    return state.dimension(t.sessions)


# ---- visitors over time ----------------------------------------------------------

def visitor_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each channel's new visitors who are still away after each number of days."""
    return behaviour.visitor_return_curve(_tables(spark, data_dir).sessions)


def ordered_checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly checkout funnel of steps reached in true order and within half an hour."""
    t = _tables(spark, data_dir)
    return funnels.ordered_checkout_funnel(t.sessions, t.pageviews)


def page_audience_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated visitors per month and page, and those of them without an order, from stored daily summaries."""
    t = _tables(spark, data_dir)
    stored = audience.DailyAudiences(spark, new_run_dir(spark, "page_audiences"))
    stored.add_days(t.sessions, t.pageviews, t.orders)
    return stored.estimate(C.month_start("day")).withColumnRenamed("period", "month_start")


def billing_test_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reading of the billing test with a p-value that may be looked at every day."""
    t = _tables(spark, data_dir)
    return experiments.billing_test_monitor(t.pageviews, t.orders)


def loyalty_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer's loyalty tier over time, written as a new version that replaces the earlier one."""
    store = VersionedStore(spark, _store_root(spark, "loyalty_tiers", data_dir))
    written = store.write("loyalty_tier_history", buyers.loyalty_tier_history(_tables(spark, data_dir).orders))
    store.commit()
    return written


# ---- data quality --------------------------------------------------------------

def raw_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key uniqueness and not-null violations of the raw tables."""
    return quality.raw_constraint_check(spark, data_dir)


def referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan rows and keys per table link; orphans go to a quarantine folder."""
    return quality.referential_check(spark, data_dir, _store_root(spark, "referential_quarantine", data_dir))


def order_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose header disagrees with their items."""
    t = _tables(spark, data_dir)
    return quality.order_item_reconciliation(t.orders, t.order_items)


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, columns and emptiness of each loaded table."""
    return quality.table_audit(spark, data_dir, SHOP_TABLES + [DUMP_LINES])


def raw_load_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated load of the raw tables with quarantine and per-table counts."""
    return quality.raw_load_validate(spark, data_dir, _store_root(spark, "raw_validated", data_dir))


# ---- warehouse -----------------------------------------------------------------

def _warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Where the versioned warehouse of one source folder lives, under the shared folder."""
    return _store_root(spark, "warehouse", data_dir)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the star schema; one row per written table with its row count."""
    t = _tables(spark, data_dir)
    root = _warehouse_root(spark, data_dir)
    built = warehouse.build_warehouse(t, root)
    warehouse.publish_views(spark, t, root)
    return built


def reporting_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse and republish the five reporting views with their sizes."""
    t = _tables(spark, data_dir)
    root = _warehouse_root(spark, data_dir)
    warehouse.build_warehouse(t, root)
    return warehouse.publish_views(spark, t, root)


# ---- dump ingestion ------------------------------------------------------------

def dump_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines without transaction commands, whole-line comments and blank lines."""
    return dump.dump_clean(_tables(spark, data_dir).dump_lines)


def dump_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines routed to their INSERT block's table, written one folder per table."""
    routed = dump.dump_split(_tables(spark, data_dir).dump_lines)
    store = VersionedStore(spark, _store_root(spark, "dump_split", data_dir))
    back = store.write("lines", routed, partition_by=["table_name"])
    store.commit()
    return back.select("table_name", "file_name", "line_no", "line")


def dump_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines inside blocks that are not one complete tuple of the right width."""
    return dump.dump_rejects(_tables(spark, data_dir).dump_lines)


def dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingestion: typed raw tables and rejects written; accepted records returned."""
    lines = _tables(spark, data_dir).dump_lines
    store = VersionedStore(spark, _store_root(spark, "dump_ingest", data_dir))
    records = store.write("records", dump.accepted_records(lines))
    store.write("rejects", dump.dump_rejects(lines))
    for name in dump.DUMP_TABLES:
        store.write(name, dump.cast_table(records, name))
    store.commit()
    return records


def dump_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six raw tables brought up to date from the dump files; where each of their rows came from."""
    t = _tables(spark, data_dir)
    return raw_update.update_raw_tables(t, t.dump_lines, VersionedStore(spark, _store_root(spark, "raw_updated", data_dir)))


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole nightly run from dump files to lasting reports; the new daily channel report as later sessions read it."""
    t = _tables(spark, data_dir)
    raw = VersionedStore(spark, _store_root(spark, "nightly_raw", data_dir))
    reports = _store_root(spark, "nightly_reports", data_dir)
    refresh.nightly_refresh(t, t.dump_lines, raw, _store_root(spark, "nightly_warehouse", data_dir), reports)
    warehouse.open_reports(spark, reports)
    return spark.table("daily_channel_summary")


def report_change_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily channel report, correct it from the records that dump files change, and list what changed."""
    t = _tables(spark, data_dir)
    raw = VersionedStore(spark, _store_root(spark, "raw_updated", data_dir))
    report = refresh.StoredReport(spark, new_run_dir(spark, "daily_report"))
    report.build(t)
    raw_update.update_raw_tables(t, t.dump_lines, raw)
    changed = report.correct(t, refresh.StoredTables(spark, raw), raw.current("dump_updates"))
    return changed.select("report_date", "channel_group", *[f"{side}_{c}" for c in refresh.FIGURES for side in ("old", "new")])


# ---- attribution, experiments and prediction ---------------------------------------

def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue attributed to channels by Markov removal effects."""
    t = _tables(spark, data_dir)
    return attribution.markov_channel_attribution(t.sessions, t.orders)


def bootstrap_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals of the landing and billing test lifts."""
    t = _tables(spark, data_dir)
    return experiments.bootstrap_lift_interval(t.sessions, t.pageviews, t.orders)


def conversion_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session scored with a learnt probability of ordering."""
    t = _tables(spark, data_dir)
    return predictive.conversion_propensity_model(t.sessions, t.pageviews, t.orders)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-week daily revenue forecast per channel."""
    return predictive.daily_revenue_forecast(_daily(_tables(spark, data_dir)))
