"""Predictive jobs: session conversion propensity and daily revenue forecasts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.functions.workers import ship_by_value
from shoplens.operators.sessions import session_summary

CATEGORICAL = ["source", "campaign", "device", "landing", "visitor"]
FORECAST_SCHEMA = ("channel_group string, forecast_date date, forecast_revenue_usd double, "
                   "lower_usd double, upper_usd double")


def _tag(c: Column) -> Column:
    """Tag value with case, surrounding spaces and empty text folded: 'none' when missing."""
    v = F.lower(F.trim(c))
    return F.when(c.isNull() | (v == F.lit("")), F.lit("none")).otherwise(v)


def _page(c: Column) -> Column:
    """URL path without query string, case or trailing slash; 'none' without pageviews."""
    path = F.regexp_replace(F.lower(F.trim(c)), r"\?.*$", "")
    path = F.regexp_replace(path, r"(.)/+$", "$1")
    return F.when(c.isNull(), F.lit("none")).otherwise(path)


def session_features(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session: normalised categorical features and the 0/1 label ``converted``."""
    landing = session_summary(pageviews).select("website_session_id", "landing_page")
    ordered = orders.select("website_session_id").distinct().withColumn("_o", F.lit(1.0))
    s = sessions.select("website_session_id", "created_at", "utm_source", "utm_campaign", "device_type",
                        "is_repeat_session")
    rows = s.join(landing, "website_session_id", "left").join(ordered, "website_session_id", "left")
    return rows.select(
        "website_session_id", "created_at",
        _tag(F.col("utm_source")).alias("source"), _tag(F.col("utm_campaign")).alias("campaign"),
        _tag(F.col("device_type")).alias("device"), _page(F.col("landing_page")).alias("landing"),
        C.user_type().alias("visitor"), F.coalesce(F.col("_o"), F.lit(0.0)).alias("converted"))


def propensity_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    """Indexing, one-hot encoding and a regularised logistic regression."""
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="converted", regParam=reg_param, maxIter=max_iter),
    ])


def fit_propensity(features: DataFrame, train_end="2023-07-01") -> PipelineModel:
    """Fit on sessions that started before ``train_end``; later sessions are held out."""
    return propensity_pipeline().fit(features.filter(F.col("created_at") < C.ts(train_end)))


def conversion_propensity_model(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame,
                                train_end="2023-07-01") -> DataFrame:
    """Score every session with its learnt probability of ordering.

    Output: website_session_id, created_at, converted, propensity, is_holdout
    (sessions from ``train_end`` on were not used for fitting).
    """
    features = session_features(sessions, pageviews, orders)
    model = fit_propensity(features, train_end)
    scored = model.transform(features)
    return scored.select("website_session_id", "created_at", F.col("converted").cast("int").alias("converted"),
                         vector_to_array("probability")[1].alias("propensity"),
                         (F.col("created_at") >= C.ts(train_end)).alias("is_holdout"))


def fit_and_forecast(series: pd.DataFrame, horizon: int, z: float = 1.96) -> pd.DataFrame:
    """Least-squares trend plus weekday effects on one channel's daily revenue, then forecast.

    ``series`` has channel_group, report_date, revenue and last_date (the
    report's last date). Days without a row count as zero revenue.
    """
    channel = series["channel_group"].iloc[0]
    first = pd.Timestamp(series["report_date"].min())
    last = pd.Timestamp(series["last_date"].iloc[0])
    days = pd.date_range(first, last, freq="D")
    y = series.assign(report_date=pd.to_datetime(series["report_date"])).set_index("report_date")["revenue"] \
        .reindex(days, fill_value=0.0).to_numpy(dtype=float)

    def design(dates: pd.DatetimeIndex) -> np.ndarray:
        t = (dates - first).days.to_numpy(dtype=float)
        weekday = np.zeros((len(dates), 6))
        for i, d in enumerate(dates.dayofweek):
            if d < 6:
                weekday[i, d] = 1.0
        return np.column_stack([np.ones(len(dates)), t, weekday])

    x = design(days)
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    dof = max(len(y) - x.shape[1], 1)
    sigma = float(np.sqrt(np.sum((y - x @ coef) ** 2) / dof))
    future = pd.date_range(last + pd.Timedelta(days=1), periods=horizon, freq="D")
    pred = design(future) @ coef
    return pd.DataFrame({"channel_group": channel, "forecast_date": future.date, "forecast_revenue_usd": pred,
                         "lower_usd": pred - z * sigma, "upper_usd": pred + z * sigma})


def daily_revenue_forecast(daily: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast each channel's daily revenue for ``horizon`` days after the report ends.

    ``daily`` is the daily channel report. Each channel's series has one row
    per day, so a group is bounded by the calendar, not by traffic; the fit
    runs per channel in ``applyInPandas``.
    """
    per = daily.groupBy("channel_group", "report_date").agg(F.sum("total_revenue_usd").alias("revenue"))
    last = daily.agg(F.max("report_date").alias("last_date"))
    return (per.crossJoin(F.broadcast(last))
            .groupBy("channel_group")
            .applyInPandas(lambda pdf: fit_and_forecast(pdf, horizon), FORECAST_SCHEMA))


ship_by_value(__name__)
