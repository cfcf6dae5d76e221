"""Build SCD Type 2 history from many landings in one pass, as if each had been loaded incrementally.

All windows share the same partitioning and ordering, so any number of landings costs one shuffle and one sort.
The input comes from `get_landed_records`, which drops most redundant rows for heavily resent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
)

from claimhouse.operators.merge import (
    SCD_OPEN_END_DATE,
    RECENCY_COLUMNS,
    TrackedColumns,
    tracked_columns_struct,
)
from claimhouse.operators.shaping import pack_columns, union_by_name, unpack_columns


def state_order_window(key: str) -> WindowSpec:
    """Return the window that orders each key's rows in the output of `get_successive_states`."""
    return Window.partitionBy(key).orderBy(desc("is_stored"), "landed_at")


def _union_stored_state(
    landings: DataFrame, stored_state: DataFrame | None
) -> DataFrame:
    incoming = landings.withColumn("is_stored", lit(False))
    return (
        incoming
        if stored_state is None
        else union_by_name([incoming, stored_state.withColumn("is_stored", lit(True))])
    )


def _filter_running_latest(df: DataFrame, key: str) -> DataFrame:
    recency = struct(*RECENCY_COLUMNS)
    preceding_max = F.max(recency).over(
        state_order_window(key).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_newer", coalesce(recency > preceding_max, lit(True)))
        .where("_newer")
        .drop("_newer")
    )


def get_successive_states(
    landings: DataFrame, key: str, stored_state: DataFrame | None = None
) -> DataFrame:
    """Return the rows that were the latest for their key on arrival, dropping duplicates and stale late arrivals.

    `stored_state` holds each key's state from earlier landings. Its rows sort first and have `is_stored` set.
    """
    return _filter_running_latest(_union_stored_state(landings, stored_state), key)


def build_versions(
    landings: DataFrame,
    key: str,
    tracked: TrackedColumns,
    open_versions: DataFrame | None = None,
) -> DataFrame:
    """Build a numbered version with a validity period for each key's initial state and each tracked column change.

    A version has the values of the state that opened it, except that `modified_date` and `landed_at` come from
    the key's latest state. To extend an earlier result, pass its current rows as `open_versions`. If they are
    co-partitioned by key with `landings`, neither side is shuffled.
    """
    window = state_order_window(key)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = tracked_columns_struct(tracked)
    start_date = col("landed_at").cast("date")
    first_version_no = lit(1)
    if open_versions is not None:
        start_date = coalesce("scd_start_date", start_date)
        first_version_no = coalesce(first("version_no").over(window), first_version_no)

    combined = _union_stored_state(landings, open_versions)
    scd_cols = ["scd_start_date", "version_no", "scd_end_date", "is_current"]
    changes = (
        _filter_running_latest(
            pack_columns(
                combined, [key, "is_stored", *RECENCY_COLUMNS, *tracked, *scd_cols]
            ),
            key,
        )
        .withColumns(
            {
                "_opens": ~tracked_values.eqNullSafe(lag(tracked_values).over(window)),
                "_modified": last("modified_date").over(unbounded_window),
                "_landed": last("landed_at").over(unbounded_window),
                "scd_start_date": start_date,
            }
        )
        .where("_opens")
    )
    next_start_date = lead("scd_start_date").over(window)
    versions = changes.withColumns(
        {
            "version_no": first_version_no + row_number().over(window) - 1,
            "scd_end_date": coalesce(next_start_date, lit(SCD_OPEN_END_DATE)),
            "is_current": next_start_date.isNull().cast("int"),
            "modified_date": col("_modified"),
            "landed_at": col("_landed"),
        }
    )
    return (
        unpack_columns(versions)
        .select(*dict.fromkeys(combined.columns + scd_cols))
        .drop("is_stored")
    )
