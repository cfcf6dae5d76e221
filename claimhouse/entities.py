"""The five warehouse entities. The loads are generic; all entity-specific configuration is defined here."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import StructType

from claimhouse import schemas
from claimhouse.functions.contact import (
    normalize_city,
    normalize_phone,
    normalize_state,
    normalize_zip,
)
from claimhouse.functions.insurance import fnol_lag_days, orphan_prefix_flag
from claimhouse.functions.parsing import read_flag, read_score
from claimhouse.functions.text import blank_to_null
from claimhouse.schemas import DATE, INT, SCD2_COLUMN_TYPES, extend
from claimhouse.vocabulary import CREDIT_SCORE_SENTINELS, NO, NUMBER_SENTINELS


@dataclass(frozen=True, eq=False, repr=False)
class Entity:
    """The schemas and load rules for one entity across Bronze, Silver and Gold.

    Attributes:
        name: Table name in the source, Bronze and Silver.
        gold_name: Table name in Gold.
        source: Flat schema with the source system's types. The first column is the business key.
        clean: Schema after type casting and cleansing.
        star: Schema of the business columns in Gold.
        incremental: Whether Silver upserts rows newer than the watermark, which excludes rows without a date.
            Otherwise the table is fully refreshed.
        trusted: Whether Bronze is read with the source types and copied as is, without deduplication.
        keyed_landings: Whether batches come from a keyed table, so rows sharing a key within a batch are identical.
        restamped: Whether every Silver row gets the latest run date instead of the date it was loaded.
        cleansers: Cleansing functions for the columns that need more than the default parsing for their type.
        derived: Expressions for the columns computed from the cleansed ones.
        sentinels: Per column, the placeholder values that mean "unknown" and are accepted even in strict mode.
        profiled: Maps each blank-count metric in Bronze validation to the column it counts.
        required: Non-key columns in which a blank value fails Bronze validation.
        tracked: Columns whose changes create an SCD Type 2 version in Gold, each with the value substituted for
            null in comparisons.
        amount: Monetary column that is summed in load reports.
    """

    name: str
    gold_name: str
    source: StructType
    clean: StructType
    star: StructType
    incremental: bool = False
    trusted: bool = False
    keyed_landings: bool = False
    restamped: bool = False
    cleansers: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    sentinels: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    profiled: Mapping[str, str] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    tracked: Mapping[str, object] = field(default_factory=dict)
    amount: str | None = None

    @property
    def key(self) -> str:
        return self.source.names[0]

    @property
    def bronze(self) -> StructType:
        """Bronze schema. Untrusted feeds are read as strings, so that a malformed value does not drop its row."""
        return self.source if self.trusted else schemas.to_string_schema(self.source)

    @property
    def silver(self) -> StructType:
        return extend(self.clean, silver_load_date=DATE)

    @property
    def gold(self) -> StructType:
        return extend(
            self.star,
            **(SCD2_COLUMN_TYPES if self.tracked else {}),
            gold_load_date=DATE,
        )

    @property
    def history(self) -> StructType:
        """Schema of the per-batch SCD2 history. Versions are numbered because several can start on the same day."""
        return extend(self.star, version_no=INT, **SCD2_COLUMN_TYPES)

    @property
    def gold_state(self) -> StructType:
        """Storage schema of an SCD2 Gold table. A current version also records the recency of its key's latest row."""
        return extend(
            self.gold, version_no=INT, modified_date=DATE, landed_at=schemas.TIMESTAMP
        )

    @property
    def silver_mark(self) -> str:
        """Name of the Silver load watermark. The ingestion watermark uses the entity name."""
        return f"silver_{self.name}"

    def __repr__(self) -> str:
        return self.name


COVERAGE = Entity(
    name="coverage",
    gold_name="dim_coverage",
    source=schemas.COVERAGE_SOURCE,
    clean=schemas.COVERAGE_CLEAN,
    star=schemas.COVERAGE_STAR,
    trusted=True,
    profiled={"null_coverage_name": "coverage_name"},
    amount="max_limit",
)

AGENT = Entity(
    name="agent",
    gold_name="dim_agent",
    source=schemas.AGENT_SOURCE,
    clean=schemas.AGENT_CLEAN,
    star=schemas.AGENT_STAR,
    cleansers={"agent_phone": normalize_phone, "is_active": read_flag},
    profiled={"null_first_name": "agent_first_name"},
    amount="ytd_premium_written",
)

CUSTOMER = Entity(
    name="customer",
    gold_name="dim_customer",
    source=schemas.CUSTOMER_SOURCE,
    clean=schemas.CUSTOMER_CLEAN,
    star=schemas.CUSTOMER_STAR,
    incremental=True,
    restamped=True,
    cleansers={
        "phone": normalize_phone,
        "address_city": normalize_city,
        "address_state": normalize_state,
        "zip_code": normalize_zip,
    },
    sentinels={"credit_score": CREDIT_SCORE_SENTINELS},
    profiled={"null_first_name": "first_name", "null_email": "email"},
)

POLICY = Entity(
    name="policy",
    gold_name="dim_policy",
    source=schemas.POLICY_SOURCE,
    clean=schemas.POLICY_CLEAN,
    star=schemas.POLICY_STAR,
    incremental=True,
    keyed_landings=True,
    cleansers={"cancellation_reason": blank_to_null, "underwriting_score": read_score},
    sentinels={"underwriting_score": NUMBER_SENTINELS},
    profiled={
        "null_customer_id": "customer_id",
        "null_annual_premium": "annual_premium",
    },
    required=("customer_id",),
    tracked={"annual_premium": None, "policy_status": None, "coverage_limit": None},
    amount="annual_premium",
)

CLAIMS = Entity(
    name="claims",
    gold_name="fact_claims",
    source=schemas.CLAIMS_SOURCE,
    clean=schemas.CLAIMS_CLEAN,
    star=schemas.CLAIMS_STAR,
    incremental=True,
    keyed_landings=True,
    cleansers={
        "adjuster_id": blank_to_null,
        "adjuster_notes": blank_to_null,
        "cat_event_name": blank_to_null,
    },
    derived={"fnol_lag_days": fnol_lag_days, "is_orphaned_claim": orphan_prefix_flag},
    sentinels={
        "reserve_amount": NUMBER_SENTINELS,
        "settlement_amount": NUMBER_SENTINELS,
    },
    profiled={"null_policy_id": "policy_id", "null_loss_date": "loss_date"},
    tracked={
        "claim_status": None,
        "reserve_amount": 0,
        "settlement_amount": 0,
        "fraud_flag": NO,
    },
    amount="settlement_amount",
)

ENTITIES = (COVERAGE, AGENT, CUSTOMER, POLICY, CLAIMS)

# Customers are delivered as JSON files; the other four are tables in the source database.
DATABASE_ENTITIES = (COVERAGE, AGENT, POLICY, CLAIMS)
INCREMENTAL_ENTITIES = tuple(entity for entity in ENTITIES if entity.incremental)

# Each incremental entity has one watermark for ingestion and one for its Silver load.
WATERMARK_NAMES = tuple(
    name
    for entity in INCREMENTAL_ENTITIES
    for name in (entity.name, entity.silver_mark)
)
