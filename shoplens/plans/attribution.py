"""Multi-touch attribution of orders to channels by Markov-chain removal effects.

Each buyer's journey is the channel sequence of their sessions in time
order, up to their first order (then it ends in 'conversion'), or all their
sessions (then it ends in 'null'). Transition counts between states
('start', channels, 'conversion', 'null') are counted on the cluster; the
resulting matrix has at most (channels + 3)^2 cells whatever the traffic, and
the removal effects are solved on that small matrix: the conversion
probability from 'start' with and without each channel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import columns as C
from shoplens.functions.workers import ship_by_value
from shoplens.operators.sequence import DEFAULT_HOT_ROWS, sequence_within
from shoplens.operators.spread_join import join_values

START, CONVERSION, NULL = "start", "conversion", "null"
EFFECT_SCHEMA = "channel_group string, removal_effect double, attribution_share double"


def channel_transitions(sessions: DataFrame, orders: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """(from_state, to_state, transitions) over all user journeys."""
    first_order = orders.groupBy("user_id").agg(F.min("created_at").alias("_first_order"))
    visits = sessions.select("user_id", "website_session_id", "created_at", C.channel_group().alias("channel"))
    s = (join_values(visits, first_order, "user_id", hot_rows=hot_rows)
         .filter(F.col("_first_order").isNull() | (F.col("created_at") <= F.col("_first_order"))))
    seq = sequence_within(s, "user_id", ["created_at", "website_session_id"], carry=["channel"],
                          hot_rows=hot_rows)
    end = F.when(F.col("_first_order").isNotNull(), F.lit(CONVERSION)).otherwise(F.lit(NULL))
    steps = seq.select(F.explode(F.array(
        F.when(F.col("pos") == 1, F.struct(F.lit(START).alias("f"), F.col("channel").alias("t"))),
        F.struct(F.col("channel").alias("f"), F.coalesce(F.col("next_channel"), end).alias("t")))).alias("x"))
    return (steps.filter(F.col("x").isNotNull())
            .groupBy(F.col("x.f").alias("from_state"), F.col("x.t").alias("to_state"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def conversion_probability(counts: pd.DataFrame, removed: str | None = None) -> float:
    """P(reaching 'conversion' from 'start'); a removed channel sends its visitors to 'null'."""
    states = sorted(set(counts["from_state"]) | set(counts["to_state"]) - {CONVERSION, NULL})
    transient = [s for s in states if s not in (CONVERSION, NULL) and s != removed]
    index = {s: i for i, s in enumerate(transient)}
    n = len(transient)
    q = np.zeros((n, n))
    r = np.zeros(n)
    totals = counts.groupby("from_state")["transitions"].sum()
    for row in counts.itertuples(index=False):
        if row.from_state not in index:
            continue
        p = row.transitions / totals[row.from_state]
        if row.to_state == CONVERSION:
            r[index[row.from_state]] += p
        elif row.to_state in index:
            q[index[row.from_state], index[row.to_state]] += p
    if START not in index:
        return 0.0
    x = np.linalg.lstsq(np.eye(n) - q, r, rcond=None)[0]
    return float(x[index[START]])


def removal_effects(counts: pd.DataFrame) -> pd.DataFrame:
    """Removal effect of each channel and its normalised attribution share."""
    base = conversion_probability(counts)
    channels = sorted((set(counts["from_state"]) | set(counts["to_state"])) - {START, CONVERSION, NULL})
    effects = [(c, 0.0 if base == 0 else 1.0 - conversion_probability(counts, removed=c) / base) for c in channels]
    total = sum(e for _, e in effects)
    return pd.DataFrame({"channel_group": [c for c, _ in effects],
                         "removal_effect": [e for _, e in effects],
                         "attribution_share": [e / total if total > 0 else None for _, e in effects]})


def markov_channel_attribution(sessions: DataFrame, orders: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Per channel: removal effect, share, and the orders and revenue that share attributes.

    Output: channel_group, removal_effect, attribution_share,
    attributed_orders, attributed_revenue_usd.
    """
    counts = channel_transitions(sessions, orders, hot_rows)
    effects = (counts.withColumn("_all", F.lit(1))
               .groupBy("_all").applyInPandas(lambda pdf: removal_effects(pdf), EFFECT_SCHEMA))
    totals = orders.agg(F.count(F.lit(1)).alias("_orders"), F.sum("price_usd").alias("_revenue"))
    return effects.crossJoin(F.broadcast(totals)).select(
        "channel_group", "removal_effect", "attribution_share",
        (F.col("attribution_share") * F.col("_orders")).alias("attributed_orders"),
        (F.col("attribution_share") * F.col("_revenue").cast("double")).alias("attributed_revenue_usd"))


ship_by_value(__name__)
