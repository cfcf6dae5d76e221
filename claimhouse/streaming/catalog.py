"""Registry of a warehouse's streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from claimhouse.entities import CLAIMS, CUSTOMER, POLICY
from claimhouse.sources.warehouse import Warehouse
from claimhouse.streaming.claims import (
    ClaimAlerts,
    ClaimPolicyJoin,
    StatusTotals,
    WeeklyClaimCounts,
)
from claimhouse.streaming.job import StreamJob
from claimhouse.streaming.layers import (
    ClaimHistory,
    StreamingStarSchema,
    PolicyHistory,
    SilverUpsert,
)
from claimhouse.streaming.validation import LandingValidation

STREAM_JOBS: dict[str, Callable[[Warehouse, str], StreamJob]] = {
    "star": StreamingStarSchema,
    "silver_customer": partial(SilverUpsert, entity=CUSTOMER),
    "silver_policy": partial(SilverUpsert, entity=POLICY),
    "silver_claims": partial(SilverUpsert, entity=CLAIMS),
    "policy_history": PolicyHistory,
    "claim_history": ClaimHistory,
    "policy_validation": partial(LandingValidation, entity=POLICY),
    "claim_validation": partial(LandingValidation, entity=CLAIMS),
    "status_totals": StatusTotals,
    "weekly_surges": WeeklyClaimCounts,
    "claim_alerts": ClaimAlerts,
    "policy_match": ClaimPolicyJoin,
}


def create_stream_job(warehouse: Warehouse, name: str) -> StreamJob:
    """Create the named job, with its tables and checkpoint in the warehouse. Policy lookups read from Silver."""
    return STREAM_JOBS[name](warehouse, name)
