"""Streaming jobs produce the same final table regardless of micro-batch boundaries and interruptions."""

from __future__ import annotations

import json
from datetime import date, datetime
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from claimhouse.entities import CLAIMS, CUSTOMER, POLICY, Entity
from claimhouse.operators import joins
from claimhouse.operators.shaping import with_load_date
from claimhouse.plans.gold import load_gold
from claimhouse.plans.silver import load_silver
from claimhouse.reports.queries import claims_by_status
from claimhouse.sources.archive import Archive, get_landed_schema
from claimhouse.sources.tables import StagedWrite
from claimhouse.sources.warehouse import Warehouse
from claimhouse.streaming.catalog import create_stream_job
from claimhouse.streaming.job import COALESCE_CACHED_PLAN_CONF, StreamJob
from tests.messy import LANDING_TIMES
from tests.support import (
    assert_same_table,
    bronze,
    landed,
    rows_of,
    run_selected,
    run_sql,
    settings,
    stop_at,
    write_csv,
    write_parquet,
)

# Map each job to the SQL query that produces its expected final table.
ORDER_INDEPENDENT_JOBS = {
    "silver_claims": "stream_silver_claims_upsert",
    "silver_customer": "stream_silver_customer_upsert",
    "policy_validation": "stream_policy_landing_validation",
    "status_totals": "stream_claim_status_totals",
}
ORDER_DEPENDENT_JOBS = {
    "policy_history": "stream_dim_policy_scd2",
    "claim_history": "stream_fact_claims_scd2",
    "star": "fact_claims_backfill",
    "weekly_surges": "stream_weekly_loss_surges",
    "claim_alerts": "stream_claim_alerts",
    "policy_match": "stream_claim_policy_match",
}
FINAL_TABLES = ORDER_INDEPENDENT_JOBS | ORDER_DEPENDENT_JOBS


class StreamJobHarness:
    """Feeds archive rows to a streaming job in batches, recreating the job on each run to simulate a restart."""

    def __init__(self, warehouse, name: str, archive: str):
        self.warehouse = warehouse
        self.name = name
        self.archive = archive
        self.inboxes = {
            entity: f"{warehouse.path}/inbox/{entity.name}"
            for entity in self.job.inputs
        }
        for inbox in self.inboxes.values():
            Path(inbox).mkdir(parents=True)
        if name in ("claim_history", "weekly_surges"):
            policies = Archive(warehouse.spark, archive).current(POLICY)
            warehouse.silver(POLICY).replace(
                with_load_date(policies, "silver_load_date", date(2026, 1, 1))
            )

    @property
    def job(self) -> StreamJob:
        return create_stream_job(self.warehouse, self.name)

    def deliver(self, select_rows, only: Entity | None = None) -> None:
        for entity in [only] if only else self.inboxes:
            inbox = Path(self.inboxes[entity])
            table = select_rows(
                pq.read_table(f"{self.archive}/bronze_{entity.name}.parquet")
            )
            pq.write_table(table, inbox / f"{len(list(inbox.iterdir()))}.parquet")

    def run(self, **options) -> None:
        self.job.start(self.inboxes, **options).awaitTermination()

    def assert_final_table(self) -> None:
        expected = run_sql(self.archive, FINAL_TABLES[self.name])
        assert_same_table(
            self.job.result().select(expected.schema.names).toArrow(), expected
        )


def landed_between(start: datetime = datetime.min, end: datetime = datetime.max):
    return lambda table: table.filter(
        (pc.field("landed_at") >= start) & (pc.field("landed_at") < end)
    )


@pytest.fixture(scope="module")
def fed_shuffled_rows(request, spark, messy_archive):
    def run_job(name: str) -> StreamJobHarness:
        harness = StreamJobHarness(Warehouse.in_scratch(spark), name, messy_archive)
        for start in range(3):
            harness.deliver(
                lambda table, start=start: table.take(
                    pa.array(range(start, len(table), 3))
                )
            )
        harness.run(max_files_per_batch=1)
        return harness

    return run_selected(request, run_job)


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_out_of_order_rows_produce_expected_table(fed_shuffled_rows, name):
    fed_shuffled_rows[name].result().assert_final_table()


@pytest.fixture(scope="module")
def fed_many_batches(request, spark, messy_archive):
    def run_job(name: str) -> StreamJobHarness:
        harness = StreamJobHarness(Warehouse.in_scratch(spark), name, messy_archive)
        for start, end in pairwise([*LANDING_TIMES[::2], datetime.max]):
            harness.deliver(landed_between(start, end))
            harness.run()
        return harness

    return run_selected(request, run_job)


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS)
def test_multiple_batches_produce_expected_table(fed_many_batches, name):
    fed_many_batches[name].result().assert_final_table()


@pytest.mark.parametrize("name", FINAL_TABLES)
def test_batch_is_applied_exactly_once_despite_interruptions(
    warehouse, messy_archive, name
):
    harness = StreamJobHarness(warehouse, name, messy_archive)
    harness.deliver(landed_between(end=LANDING_TIMES[4]))
    harness.run()
    harness.deliver(landed_between(start=LANDING_TIMES[4]))

    for _ in harness.job.tables[1:]:
        with stop_at(StagedWrite, "publish", after_calls=1):
            harness.run()
    with stop_at(StreamJob, "process", when_done=True):
        harness.run()
    harness.run()

    harness.assert_final_table()
    if name == "policy_validation":
        failed_df = (
            harness.job.result()
            .where("check_status = 'FAIL'")
            .selectExpr("date(landed_at)")
        )
        assert rows_of(harness.job.log.read(), "run_date") == rows_of(failed_df) != []


@pytest.fixture(scope="module")
def fed_a_small_batch(request, spark, sample_archive):
    def run_job(name: str) -> StreamJobHarness:
        harness = StreamJobHarness(Warehouse.in_scratch(spark), name, sample_archive)
        for select_rows in (
            landed_between(end=datetime(2025, 12, 1)),
            landed_between(start=datetime(2025, 12, 1)),
        ):
            harness.deliver(select_rows)
            harness.run()
        return harness

    def is_micro_batch(df) -> bool:
        return not df.inputFiles()

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(joins, "fits_broadcast", is_micro_batch)
        return run_selected(request, run_job)


@pytest.mark.parametrize("name", FINAL_TABLES)
def test_small_batch_against_tables_too_large_to_broadcast(fed_a_small_batch, name):
    fed_a_small_batch[name].result().assert_final_table()


def test_micro_batch_size_estimate_allows_broadcast(warehouse, messy_archive):
    harness = StreamJobHarness(warehouse, "claim_alerts", messy_archive)
    broadcast_checks = []
    harness.deliver(landed_between())
    job = harness.job
    job.process = lambda batch_df, batch_id: broadcast_checks.append(
        joins.fits_broadcast(batch_df.select("claim_id"))
    )
    job.start(harness.inboxes).awaitTermination()
    assert broadcast_checks == [True]


@pytest.mark.parametrize("order", [(CLAIMS, POLICY), (POLICY, CLAIMS)], ids=str)
def test_claims_join_to_policies_when_one_stream_lags(warehouse, messy_archive, order):
    harness = StreamJobHarness(warehouse, "policy_match", messy_archive)
    for entity in order:
        harness.deliver(landed_between(), only=entity)
        harness.run()
    harness.assert_final_table()


def test_small_batch_writes_few_files_despite_many_shuffle_partitions(
    spark, warehouse, messy_archive
):
    harness = StreamJobHarness(warehouse, "status_totals", messy_archive)
    harness.deliver(landed_between())
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        harness.run()
    assert len(harness.job.totals.read().inputFiles()) == 1
    assert len(harness.job.claims.read().inputFiles()) <= warehouse.buckets
    assert spark.conf.get(COALESCE_CACHED_PLAN_CONF) == "false"


def test_rejects_tables_out_of_sync_with_checkpoint(spark, warehouse, tmp_path):
    job = create_stream_job(warehouse, "claim_alerts")
    job.alerts.stage(job.alerts.read()).noting(**{job.batch_note: 5}).publish()
    with pytest.raises(RuntimeError, match="lost their checkpoint"):
        job.start({CLAIMS: str(tmp_path)})
    with pytest.raises(RuntimeError, match="ahead of its checkpoint"):
        job.process(bronze(spark, CLAIMS), batch_id=4)


def test_running_job_ingests_new_csv_files(warehouse, tmp_path):
    job = create_stream_job(warehouse, "claim_alerts")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = job.start({CLAIMS: str(inbox)}, interval="100 milliseconds", raw_files=True)
    try:
        for month, status in (("01", "Closed"), ("02", "Open")):
            claim = {
                "claim_id": "C1",
                "claim_status": status,
                "modified_date": f"2024-{month}-01",
            }
            write_csv(tmp_path / "draft.csv", CLAIMS.source.names, claim)
            (tmp_path / "draft.csv").rename(inbox / f"claims_2024{month}15220000.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.result(), "claim_id", "landed_at", "alert") == [
        ("C1", datetime(2024, 2, 15, 22), "reopened")
    ]


def test_customers_can_be_streamed_from_json_arrays(warehouse, tmp_path):
    job = create_stream_job(warehouse, "silver_customer")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    records = [
        {
            "id": "K1",
            "address": {"state": " tx"},
            "meta": {"modifiedDate": "2024-01-01"},
        }
    ]
    (inbox / "customer_20240115220000.json").write_text(json.dumps(records, indent=1))
    job.start({CUSTOMER: str(inbox)}, raw_files=True).awaitTermination()
    assert rows_of(job.result(), "customer_id", "address_state") == [("K1", "TX")]


def test_streaming_and_batch_loads_can_alternate_on_same_tables(
    spark, warehouse, tmp_path
):
    def make_claim(status: str, modified_date: str, landed_at: str) -> dict:
        return landed(
            CLAIMS,
            "C1",
            f"2024-{modified_date}",
            f"2024-{landed_at}",
            claim_status=status,
        )

    def run_stream(name: str, *records: dict) -> None:
        write_parquet(
            tmp_path / name / "rows.parquet", list(records), get_landed_schema(CLAIMS)
        )
        create_stream_job(warehouse, name).start(
            {CLAIMS: str(tmp_path / name)}
        ).awaitTermination()

    run_stream("silver_claims", make_claim("Open", "01-05", "01-31"))
    assert rows_of(claims_by_status(spark, warehouse.path)) == [("Open", 1)]
    load_gold(warehouse, CLAIMS, date(2024, 2, 1))
    load_silver(
        warehouse,
        CLAIMS,
        bronze(spark, CLAIMS, make_claim("Open", "02-20", "02-28")),
        date(2024, 3, 1),
    )
    load_gold(warehouse, CLAIMS, date(2024, 3, 1))

    late_stale_claim = make_claim("Denied", "02-10", "03-15")
    run_stream(
        "claim_history", late_stale_claim, make_claim("Closed", "03-20", "03-31")
    )
    fact = warehouse.gold(CLAIMS, with_state=True)
    assert rows_of(
        fact.read(),
        "version_no",
        "claim_status",
        "scd_start_date",
        "gold_load_date",
        "is_current",
    ) == [
        (1, "Open", date(2024, 2, 1), date(2024, 2, 1), 0),
        (2, "Closed", date(2024, 3, 31), date(2024, 3, 31), 1),
    ]
    assert (fact.notes["rows"], fact.notes["current_rows"]) == (2, 1)
