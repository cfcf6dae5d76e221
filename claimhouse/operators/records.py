"""Convert raw Bronze rows to typed records: latest, first, daily or all landed records per key.

Each function takes an entity's flattened Bronze columns, or any subset that includes the key and ordering columns.
Only `modified_date` is parsed before deduplication; the other columns are cleansed afterwards.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimhouse.entities import Entity
from claimhouse.functions.parsing import read_date
from claimhouse.operators.dedup import drop_resends, first_per_key, latest_per_key
from claimhouse.operators.shaping import conform_to_schema, drop_blank_keys
from claimhouse.operators.skew import reduce_hot_key_rows


def cleanse(entity: Entity, df: DataFrame) -> DataFrame:
    """Cast and cleanse the entity's columns, keeping any others. Add derived columns if all source columns exist."""
    clean_schema = entity.clean
    target_schema = StructType(
        [
            clean_schema[field.name] if field.name in clean_schema.names else field
            for field in df.schema
        ]
    )
    typed_df = conform_to_schema(df, target_schema, entity.cleansers)
    if not entity.derived or not set(entity.source.names) <= set(target_schema.names):
        return typed_df
    output_cols = clean_schema.names + [
        name for name in target_schema.names if name not in clean_schema.names
    ]
    return typed_df.select(
        [
            entity.derived[name]().alias(name) if name in entity.derived else name
            for name in output_cols
        ]
    )


def get_recency_columns(entity: Entity) -> list[str]:
    """Return the ordering columns: modified date, landing time if incremental, and raw tiebreakers if needed."""
    order = ["modified_date", "landed_at"] if entity.incremental else ["modified_date"]
    if entity.keyed_landings:
        return order
    return order + [
        name
        for name in entity.source.names
        if name not in (entity.key, "modified_date")
    ]


def filter_keyed_rows(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Drop raw rows with a blank key and parse `modified_date` as a date."""
    return drop_blank_keys(bronze, entity.key).withColumn(
        "modified_date", read_date("modified_date")
    )


def _filter_dated_rows(df: DataFrame) -> DataFrame:
    return df.where(col("modified_date").isNotNull())


def get_latest_raw_records(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return the latest raw row per key. Rows with a null `modified_date` rank last and are kept only for snapshots."""
    latest = latest_per_key(
        filter_keyed_rows(entity, bronze), [entity.key], get_recency_columns(entity)
    )
    return _filter_dated_rows(latest) if entity.incremental else latest


def get_latest_records(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return the latest cleansed record per key."""
    return cleanse(
        entity, bronze if entity.trusted else get_latest_raw_records(entity, bronze)
    )


def get_distinct_keys(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return the keys that `get_latest_records` would produce, without ranking each key's rows."""
    valid_df = (
        _filter_dated_rows(filter_keyed_rows(entity, bronze))
        if entity.incremental
        else drop_blank_keys(bronze, entity.key)
    )
    return valid_df.select(entity.key).distinct()


def get_first_records(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return the earliest cleansed record per key."""
    return cleanse(
        entity,
        first_per_key(
            _filter_dated_rows(filter_keyed_rows(entity, bronze)),
            [entity.key],
            get_recency_columns(entity),
        ),
    )


def build_daily_history(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return the latest record per key for each day on which it was modified.

    A key has at most one row per day, however often it was resent. The output is partitioned by key and sorted by
    date, so a matching window needs no further shuffle or sort.
    """
    date_col, *order = get_recency_columns(entity)
    get_latest_per_day = partial(
        latest_per_key, key=[entity.key, date_col], order=order
    )
    reduced_df = reduce_hot_key_rows(
        filter_keyed_rows(entity, bronze), entity.key, get_latest_per_day
    )
    return cleanse(
        entity,
        _filter_dated_rows(get_latest_per_day(reduced_df.repartition(entity.key))),
    )


def get_landed_records(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return cleansed policy or claim records from all landings, dropping most redundant rows for hot keys."""
    deduplicate = partial(
        drop_resends, key=entity.key, arrived="landed_at", modified="modified_date"
    )
    return cleanse(
        entity,
        _filter_dated_rows(
            reduce_hot_key_rows(
                filter_keyed_rows(entity, bronze), entity.key, deduplicate
            )
        ),
    )
