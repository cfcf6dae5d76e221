"""Fraud ring detection and claim anomaly ranking.

Both are screening tools for prioritizing investigations. A high score is not proof of fraud.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    inline,
    lag,
    lit,
    log,
    max_by,
    min_by,
    split,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from claimhouse.functions.insurance import incurred_amount, is_fraud, is_reopening
from claimhouse.functions.measures import sum_money, safe_divide
from claimhouse.functions.text import blank_to_null, normalize_code
from claimhouse.operators.graph import connected_components
from claimhouse.operators.joins import lookup_join, with_policy_columns
from claimhouse.operators.ordering import with_rank
from claimhouse.reports.reserving import claim_history_window
from claimhouse.session import materialize, materialize_with_metric

ROLES = ("customer", "agent", "adjuster")

# A pair needs at least this many shared claims to be tested, and this many shared fraud claims to form an edge.
MIN_SHARED_FRAUDS = 2

# Family-wise error rate: the maximum probability of reporting any ring when fraud is random, at any portfolio size.
SIGNIFICANCE_LEVEL = 0.05

# Floor on a feature's standard deviation within a peril, so a near-constant feature cannot dominate the score.
MIN_STDDEV = 0.25


def _claim_parties(
    claims: DataFrame, policies: DataFrame, identity_clusters: DataFrame
) -> DataFrame:
    """Return each claim's customer, agent and adjuster as `role:id`, resolving customers to their identity cluster."""
    cluster_ids = identity_clusters.select("customer_id", "cluster_id")
    policyholders = lookup_join(
        policies.select("policy_id", "customer_id", "agent_id"),
        cluster_ids,
        "customer_id",
        "policy_id",
    )
    joined = with_policy_columns(
        claims,
        policyholders,
        coalesce("cluster_id", "customer_id").alias("customer_id"),
        "agent_id",
    )
    party_columns = [
        concat(lit(f"{role}:"), blank_to_null(f"{role}_id")).alias(role)
        for role in ROLES
    ]
    fraud_flag = when(is_fraud(), 1).otherwise(0)
    return joined.select(
        "claim_id",
        *party_columns,
        fraud_flag.alias("fraud"),
        incurred_amount().alias("cost"),
    )


def _g_statistic(fraud_count: Column, claim_count: Column, base_rate: float) -> Column:
    """Compute the G-test statistic for the observed fraud count against `base_rate`."""

    def log_ratio_term(observed: Column, rate: float) -> Column:
        return coalesce(
            observed * log(safe_divide(observed, claim_count * rate)), lit(0.0)
        )

    return 2 * (
        log_ratio_term(fraud_count, base_rate)
        + log_ratio_term(claim_count - fraud_count, 1 - base_rate)
    )


def _find_suspicious_pairs(pair_claims: DataFrame, base_rate: float) -> DataFrame:
    """Find pairs of parties whose shared claims have a fraud rate significantly above the portfolio's.

    At any sample size, the probability of reaching a G statistic (`surprise`) of G by chance is at most exp(-G / 2).
    `p_value` is that bound multiplied by the number of pairs tested (Bonferroni correction).
    """
    fraud_count = F.sum("fraud")
    claim_count = count("*")
    has_excess_fraud = (fraud_count >= MIN_SHARED_FRAUDS) & (
        fraud_count > claim_count * base_rate
    )
    g_statistic = when(
        has_excess_fraud, _g_statistic(fraud_count, claim_count, base_rate)
    )
    pairs = pair_claims.groupBy("one", "other").agg(
        claim_count.alias("claims"), g_statistic.alias("surprise")
    )
    pairs = pairs.where(col("claims") >= MIN_SHARED_FRAUDS).drop("claims")
    pairs, pair_count = materialize_with_metric(pairs, "pairs", count("*"))
    return pairs.withColumn("p_value", pair_count * exp(-col("surprise") / 2)).where(
        col("p_value") <= SIGNIFICANCE_LEVEL
    )


def _aggregate_rings(pair_claims: DataFrame, ring_edges: DataFrame) -> DataFrame:
    """Aggregate edge scores, fraud claims and incurred amounts by ring, counting each claim once per ring."""
    ring_claims = lookup_join(
        pair_claims.where(col("fraud") == 1),
        ring_edges,
        ["one", "other"],
        "claim_id",
        "inner",
    )
    losses = (
        ring_claims.select("component", "claim_id", "cost")
        .distinct()
        .groupBy("component")
        .agg(
            count("*").alias("ring_fraud_claims"),
            sum_money("cost").alias("ring_incurred"),
        )
    )
    scores = ring_edges.groupBy("component").agg(
        F.round(F.sum("surprise"), 3).alias("ring_score"),
        F.min("p_value").alias("ring_p_value"),
    )
    return scores.join(losses, "component")


def fraud_rings(
    claims: DataFrame, policies: DataFrame, identity_clusters: DataFrame
) -> DataFrame:
    """Return one row per fraud ring member, with the ring's size, fraud claim count, incurred amount and score.

    Two parties share an edge if the fraud rate of their shared claims is significantly above the portfolio's. Claim
    volume or a high number of counterparties, as with a house agent, does not by itself create an edge. A ring is a
    connected component of this graph. `identity_clusters` is the output of `find_identity_clusters`, so a person with
    several customer IDs is treated as one party.

    `ring_p_value` bounds the probability that any pair in the portfolio scores as high as the ring's strongest edge
    by chance.
    """
    parties, base_rate = materialize_with_metric(
        _claim_parties(claims, policies, identity_clusters), "parties", avg("fraud")
    )
    pairs = [
        struct(col(left).alias("one"), col(right).alias("other"))
        for left, right in combinations(ROLES, 2)
    ]
    pair_claims = parties.select(
        "claim_id", "fraud", "cost", inline(array(pairs))
    ).dropna(subset=["one", "other"])
    edges = materialize(_find_suspicious_pairs(pair_claims, base_rate or 0.0), "ties")

    members = materialize(
        connected_components(edges.select("one", "other")), "ring_members"
    )
    ring_edges = lookup_join(
        edges, members.select(col("node").alias("one"), "component"), "one", "other"
    )
    rings = _aggregate_rings(pair_claims, ring_edges)
    role_and_id = split("node", ":", 2)
    return lookup_join(members, rings, "component", "node").select(
        col("component").alias("ring_id"),
        role_and_id[0].alias("member_role"),
        role_and_id[1].alias("member_id"),
        col("size").alias("ring_size"),
        "ring_fraud_claims",
        "ring_incurred",
        "ring_score",
        "ring_p_value",
    )


def _build_anomaly_features(history: DataFrame, policies: DataFrame) -> DataFrame:
    """Build amount, delay and edit features per claim, using asinh as a log scale that handles zeros and negatives."""
    is_reopened = is_reopening(lag("claim_status").over(claim_history_window()))
    latest_columns = [
        "policy_id",
        "peril_type",
        "loss_date",
        "close_date",
        "fnol_lag_days",
        "cost",
    ]
    claims = (
        history.withColumns({"reopened": is_reopened, "cost": incurred_amount()})
        .groupBy("claim_id")
        .agg(
            max_by(struct(latest_columns), "modified_date").alias("final"),
            min_by("cost", when(col("cost") > 0, col("modified_date"))).alias(
                "first_cost"
            ),
            count("*").alias("edits"),
            count_if("reopened").alias("reopenings"),
        )
        .select("*", "final.*")
    )
    abs_cost = when(col("cost") != 0, F.abs("cost"))
    features = {
        "incurred": abs_cost,
        "negative_balance": (col("cost") < 0).cast("int"),
        "percent_of_limit": 100 * safe_divide(abs_cost, "coverage_limit"),
        "cost_growth": safe_divide(abs_cost, "first_cost"),
        "notice_lag": col("fnol_lag_days"),
        "days_to_close": datediff("close_date", "loss_date"),
        "edits": col("edits"),
        "reopenings": col("reopenings"),
    }
    return with_policy_columns(claims, policies, "coverage_limit").select(
        "claim_id",
        "policy_id",
        "peril_type",
        "cost",
        coalesce(normalize_code("peril_type"), lit("")).alias("peer_group"),
        struct([asinh(value).alias(name) for name, value in features.items()]).alias(
            "signals"
        ),
    )


def _z_score(feature: str) -> Column:
    """Compute a feature's z-score within its peer group."""
    value, mean, stddev = (
        col(column)[feature] for column in ("signals", "mean", "spread")
    )
    return coalesce((value - mean) / greatest(stddev, lit(MIN_STDDEV)), lit(0.0))


def rank_claim_anomalies(history: DataFrame, policies: DataFrame) -> DataFrame:
    """Rank all claims by distance from the mean for their peril, and report each claim's most extreme feature.

    The distance is the Euclidean norm of the feature z-scores. A null feature has a z-score of 0.
    """
    claims = materialize(_build_anomaly_features(history, policies), "signals")
    features = {
        name: col("signals")[name] for name in claims.schema["signals"].dataType.names
    }
    peer_stats = claims.groupBy("peer_group").agg(
        struct([avg(value).alias(name) for name, value in features.items()]).alias(
            "mean"
        ),
        struct(
            [stddev_pop(value).alias(name) for name, value in features.items()]
        ).alias("spread"),
    )
    z_scores = {name: _z_score(name) for name in features}
    reasons = [
        struct(
            F.abs(z).alias("size"),
            when(z < 0, f"low {name}").otherwise(f"high {name}").alias("text"),
        )
        for name, z in z_scores.items()
    ]
    scored = lookup_join(claims, peer_stats, "peer_group", "claim_id").select(
        "claim_id",
        "policy_id",
        "peril_type",
        col("cost").alias("incurred"),
        F.round(sqrt(sum(z**2 for z in z_scores.values())), 6).alias("anomaly_score"),
        greatest(*reasons)["text"].alias("main_reason"),
    )
    return with_rank(scored, "anomaly_score", "claim_id", "anomaly_rank")
