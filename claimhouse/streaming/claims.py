"""Streaming jobs for incoming claims: totals per status, weekly counts, alerts, and the claim-policy join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    struct,
    weekday,
    when,
)

from claimhouse.entities import CLAIMS, POLICY
from claimhouse.functions.insurance import is_catastrophe, is_fraud, is_reopening
from claimhouse.functions.measures import sum_counts, sum_money
from claimhouse.functions.parsing import read_date
from claimhouse.operators.dedup import first_per_key
from claimhouse.operators.joins import prefilter_by_keys, with_policy_columns
from claimhouse.operators.merge import upsert_latest, join_old_and_new
from claimhouse.operators.records import (
    get_landed_records,
    get_latest_records,
    get_recency_columns,
)
from claimhouse.operators.shaping import drop_blank_keys, union_by_name
from claimhouse.operators.versions import get_successive_states, state_order_window
from claimhouse.schemas import (
    BIGINT,
    DATE,
    DIMENSION_KEYS,
    MONEY,
    TEXT,
    TIMESTAMP,
    MONEY_TOTAL,
    columns,
    extend,
    pick,
)
from claimhouse.sources.tables import Table
from claimhouse.sources.warehouse import Warehouse
from claimhouse.streaming.job import StreamJob, TableUpdate
from claimhouse.vocabulary import YES


def _latest_state_table(job: StreamJob) -> Table:
    """Return the state table that holds each claim's latest values for the job's input columns."""
    schema = pick(extend(CLAIMS.clean, landed_at=TIMESTAMP), *job.inputs[CLAIMS])
    return job.warehouse.keyed_table(f"{job.folder}/latest_claims", schema)


def _first_rows_for_new_keys(df: DataFrame, key: str, state_table: Table) -> DataFrame:
    """Return the earliest landed row for each key that is not yet in `state_table`."""
    earliest_df = first_per_key(drop_blank_keys(df, key), [key], ["landed_at"])
    return state_table.align(earliest_df).join(
        state_table.read().select(key), key, "left_anti"
    )


def _insert_new_keys(table: Table, new_df: DataFrame) -> TableUpdate:
    """Build an update that inserts `new_df`, whose keys must not already be in the table."""
    return TableUpdate(
        table,
        union_by_name([table.read(), table.align(new_df.select(table.schema.names))]),
    )


class StatusTotals(StreamJob):
    """Maintains counts and amounts per claim status, regardless of row order or batch boundaries.

    Each batch retracts its claims' previous contributions and adds their new ones, so the totals are
    never recomputed from all claims.
    """

    inputs = {
        CLAIMS: [
            "claim_id",
            "claim_status",
            "reserve_amount",
            "settlement_amount",
            "fraud_flag",
            "cat_event_name",
            "modified_date",
            "landed_at",
        ]
    }
    COUNTS = ("claim_count", "fraud_claims", "cat_claims")
    AMOUNTS = ("reserve_total", "settlement_total")

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        schema = columns(
            claim_status=TEXT,
            **dict.fromkeys(self.COUNTS, BIGINT),
            **dict.fromkeys(self.AMOUNTS, MONEY_TOTAL),
        )
        self.totals = warehouse.table(f"{self.folder}/totals", schema)
        self.claims = _latest_state_table(self)
        self.tables = [self.totals, self.claims]

    def updates(self, batch_df: DataFrame) -> list[TableUpdate]:
        existing_df = self.claims.read()
        incoming_df = self.claims.align(
            self.shared(
                get_latest_records(CLAIMS, batch_df).select(existing_df.columns)
            )
        )
        joined_df = join_old_and_new(
            existing_df, incoming_df, "claim_id", new_keys_only=True
        )
        old_recency, new_recency = (
            struct([f"{side}.{name}" for name in get_recency_columns(CLAIMS)])
            for side in ("old", "new")
        )
        signed_claim = explode(create_map(lit(1), "new", lit(-1), "old")).alias(
            "sign", "claim"
        )
        changes_df = (
            joined_df.where(new_recency > old_recency)
            .select(signed_claim)
            .where(col("claim").isNotNull())
            .select("sign", "claim.*")
        )

        sign = col("sign")
        deltas_df = changes_df.select(
            "claim_status",
            sign.alias("claim_count"),
            when(is_fraud(), sign).alias("fraud_claims"),
            when(is_catastrophe(), sign).alias("cat_claims"),
            (col("reserve_amount") * sign).alias("reserve_total"),
            (col("settlement_amount") * sign).alias("settlement_total"),
        )
        agg_exprs = [sum_counts(name).alias(name) for name in self.COUNTS]
        agg_exprs += [sum_money(name).alias(name) for name in self.AMOUNTS]
        totals_df = (
            union_by_name([deltas_df, self.totals.read()])
            .groupBy("claim_status")
            .agg(*agg_exprs)
        )
        latest_df = upsert_latest(
            existing_df, incoming_df, "claim_id", get_recency_columns(CLAIMS)
        )
        return [
            TableUpdate(self.totals, totals_df.where(col("claim_count") > 0)),
            TableUpdate(self.claims, latest_df),
        ]

    def result(self) -> DataFrame:
        return self.totals.read()


class WeeklyClaimCounts(StreamJob):
    """Counts new claims by loss week and risk state, to reveal catastrophe events that have not been named yet.

    Batches must arrive in landing order. Weekly counts are never finalized, as claims can arrive years after a loss.
    """

    inputs = {
        CLAIMS: ["claim_id", "policy_id", "loss_date", "cat_event_name", "landed_at"]
    }

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        schema = columns(
            week_start=DATE, risk_state=TEXT, new_claims=BIGINT, cat_claims=BIGINT
        )
        self.counts = warehouse.table(f"{self.folder}/counts", schema)
        self.seen = warehouse.keyed_table(
            f"{self.folder}/seen_claims", columns(claim_id=TEXT)
        )
        self.tables = [self.counts, self.seen]

    def updates(self, batch_df: DataFrame) -> list[TableUpdate]:
        new_claims_df = self.shared(
            _first_rows_for_new_keys(batch_df, "claim_id", self.seen)
        )
        losses_df = new_claims_df.withColumn("loss_date", read_date("loss_date")).where(
            col("loss_date").isNotNull()
        )
        policies_df = (
            self.warehouse.silver(POLICY).read().select("policy_id", "risk_state")
        )
        enriched_df = with_policy_columns(
            losses_df,
            prefilter_by_keys(policies_df, losses_df.select("policy_id")),
            "risk_state",
        )
        deltas_df = enriched_df.select(
            date_sub("loss_date", weekday("loss_date")).alias("week_start"),
            "risk_state",
            lit(1).alias("new_claims"),
            when(is_catastrophe(), 1).alias("cat_claims"),
        )
        counts_df = (
            union_by_name([deltas_df, self.counts.read()])
            .groupBy("week_start", "risk_state")
            .agg(
                sum_counts("new_claims").alias("new_claims"),
                sum_counts("cat_claims").alias("cat_claims"),
            )
        )
        return [
            TableUpdate(self.counts, counts_df),
            _insert_new_keys(self.seen, new_claims_df),
        ]

    def result(self) -> DataFrame:
        return self.counts.read()


class ClaimAlerts(StreamJob):
    """Emits an alert when a claim is reopened or newly flagged as fraud.

    Batches must contain complete landings and arrive in landing order.
    """

    inputs = {
        CLAIMS: [
            "claim_id",
            "claim_status",
            "reserve_amount",
            "fraud_flag",
            "modified_date",
            "landed_at",
        ]
    }

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        schema = columns(
            claim_id=TEXT,
            landed_at=TIMESTAMP,
            alert=TEXT,
            claim_status=TEXT,
            reserve_amount=MONEY,
        )
        self.alerts = warehouse.table(f"{self.folder}/alerts", schema)
        self.claims = _latest_state_table(self)
        self.tables = [self.alerts, self.claims]

    def updates(self, batch_df: DataFrame) -> list[TableUpdate]:
        batch_df = self.shared(batch_df)
        existing_df = self.claims.read()
        incoming_df = self.claims.align(get_landed_records(CLAIMS, batch_df))
        window = state_order_window("claim_id")
        window_cols = {
            "before": lag(struct("claim_status", "fraud_flag")).over(window),
            "is_latest": lead("landed_at").over(window).isNull(),
        }
        states_df = get_successive_states(
            incoming_df, "claim_id", existing_df
        ).withColumns(window_cols)
        transitions_df = self.shared(states_df.where(~col("is_stored")))
        alert_types = array(
            when(is_reopening(col("before.claim_status")), "reopened"),
            when(is_fraud() & ~col("before.fraud_flag").eqNullSafe(YES), "fraud"),
        )
        alerts_df = transitions_df.withColumn("alert", explode(alert_types)).where(
            col("alert").isNotNull()
        )
        latest_df = upsert_latest(
            existing_df,
            self.claims.align(transitions_df.where("is_latest")),
            "claim_id",
        )
        return [
            TableUpdate(self.alerts, alerts_df, Table.stage_addition),
            TableUpdate(self.claims, latest_df),
        ]

    def result(self) -> DataFrame:
        return self.alerts.read()


class ClaimPolicyJoin(StreamJob):
    """Joins each claim's first row to its policy's first row. Unmatched claims stay in state with no timeout.

    Each feed must arrive in landing order, but either may lag the other by any amount.
    """

    inputs = {
        CLAIMS: ["claim_id", "policy_id", "landed_at"],
        POLICY: ["policy_id", *DIMENSION_KEYS, "landed_at"],
    }
    OF_CLAIM = {"claim_id": TEXT, "policy_id": TEXT, "claim_landed_at": TIMESTAMP}
    OF_POLICY = {**dict.fromkeys(DIMENSION_KEYS, TEXT), "policy_landed_at": TIMESTAMP}

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse, name)
        schema = columns(**self.OF_CLAIM, **self.OF_POLICY, match_status=TEXT)
        self.matches = warehouse.keyed_table(f"{self.folder}/matches", schema)
        self.policies = warehouse.keyed_table(
            f"{self.folder}/policies", columns(policy_id=TEXT, **self.OF_POLICY)
        )
        self.tables = [self.matches, self.policies]

    def updates(self, batch_df: DataFrame) -> list[TableUpdate]:
        batch_df = self.shared(batch_df)
        claims_df, policies_df = (
            self.rows_of(entity, batch_df) for entity in (CLAIMS, POLICY)
        )
        existing_policies_df = self.policies.read()
        existing_claims_df = self.matches.read()
        new_policies_df = _first_rows_for_new_keys(
            policies_df, "policy_id", self.policies
        )
        new_policies_df = self.shared(
            new_policies_df.withColumnRenamed("landed_at", "policy_landed_at")
        )
        new_claims_df = _first_rows_for_new_keys(claims_df, "claim_id", self.matches)
        new_claims_df = new_claims_df.withColumnRenamed("landed_at", "claim_landed_at")

        unmatched_df = existing_claims_df.where(col("match_status") == "orphan").select(
            *self.OF_CLAIM
        )
        resolved_df = with_policy_columns(
            unmatched_df, new_policies_df, *self.OF_POLICY, how="inner"
        )
        policy_lookup_df = union_by_name(
            [
                new_policies_df,
                prefilter_by_keys(existing_policies_df, claims_df.select("policy_id")),
            ]
        )
        joined_df = union_by_name(
            [
                resolved_df,
                with_policy_columns(new_claims_df, policy_lookup_df, *self.OF_POLICY),
            ]
        )

        is_late = col("policy_landed_at") > col("claim_landed_at")
        match_status = (
            when(is_late, "late").when(~is_late, "on_time").otherwise("orphan")
        )
        joined_df = self.matches.align(
            joined_df.withColumn("match_status", match_status)
        )
        merged_df = upsert_latest(
            existing_claims_df, joined_df, "claim_id", ["policy_landed_at"]
        )
        return [
            TableUpdate(self.matches, merged_df),
            _insert_new_keys(self.policies, new_policies_df),
        ]

    def result(self) -> DataFrame:
        return self.matches.read()
