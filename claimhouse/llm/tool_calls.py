"""Convert chat logs with tool calls to canonical JSON transcripts, using only DataFrame expressions.

Logs store results in arrival order and calls in the order the model listed them. A transcript places each call after
its dependencies, and each result immediately after its call.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from claimhouse.llm.json_schema import Schema, error_if, empty_errors, find_violations
from claimhouse.operators.joins import lookup_join
from claimhouse.session import materialize, materialize_with_metric

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, tool_call_id string, "
    "tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
)

_MAX_TURN = 2**63 - 1
_CALL_KEYS = ["conversation", "call_id"]
_DEPENDENCY_KEYS = ["conversation", "needed"]


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the positions of the first call and the first result for each call ID."""
    first_calls = (
        calls.dropna(subset="call_id")
        .groupBy(_CALL_KEYS)
        .agg(F.min(struct("place", "needs")).alias("first"))
    )
    first_results = results.groupBy(_CALL_KEYS).agg(
        F.min("place").alias("result_place")
    )
    linked = first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEYS, "left")
    return linked.select(
        *_CALL_KEYS,
        col("first.place").alias("call_place"),
        "first.needs",
        "result_place",
    )


def _find_deferred_calls(edges: DataFrame) -> DataFrame:
    """Find calls that depend on a call in the same or a later turn, with that `turn` and the dependency `path` from it.

    Each iteration follows one more edge. Propagation stops at a call that is already in a later turn, so ordered logs
    need one iteration regardless of chain length. A path that revisits a call is marked `is_cycle` and not extended.
    """
    iteration_results = []
    frontier = edges.withColumn(
        "wait", struct(col("needed_turn").alias("turn"), empty_errors().alias("path"))
    )
    while True:
        path = array_append("wait.path", col("needed"))
        extended_paths = frontier.where(col("wait.turn") >= col("turn")).select(
            *_CALL_KEYS,
            array_contains(path, col("call_id")).alias("is_cycle"),
            struct("wait.turn", path.alias("path")).alias("wait"),
        )
        max_delays = extended_paths.groupBy(*_CALL_KEYS, "is_cycle").agg(
            F.max("wait").alias("wait")
        )
        delays, num_deferred = materialize_with_metric(
            max_delays, "call-delays", count_if(~col("is_cycle"))
        )
        iteration_results.append(delays)
        if not num_deferred:
            return reduce(DataFrame.union, iteration_results).select(
                *_CALL_KEYS, "is_cycle", "wait.*"
            )
        frontier = edges.join(
            delays.where("NOT is_cycle").withColumnRenamed("call_id", "needed"),
            _DEPENDENCY_KEYS,
        )


def _order_by_dependencies(links: DataFrame) -> DataFrame:
    """Add `moved_to` (the turn and level a call is deferred to, if any) and `faults` (its dependency errors)."""
    dependencies = links.select(
        *_CALL_KEYS, "call_place.turn", explode("needs").alias("needed")
    )
    call_turns = links.select(*_CALL_KEYS, "call_place.turn").toDF(
        *_DEPENDENCY_KEYS, "needed_turn"
    )
    edges = materialize(
        lookup_join(dependencies, call_turns, _DEPENDENCY_KEYS, "call_id"),
        "call-dependencies",
    )
    delays = _find_deferred_calls(edges)

    cycle_call_ids = F.slice(
        "path", array_position("path", col("call_id")).cast("int"), array_size("path")
    )
    level = array_size("path").alias("level")
    findings = [
        delays.where("NOT is_cycle").select(
            *_CALL_KEYS, struct("turn", level).alias("moved_to")
        ),
        delays.where("is_cycle")
        .select("conversation", explode(cycle_call_ids), lit("cycle"))
        .toDF(*_CALL_KEYS, "fault"),
        edges.where(isnull("needed_turn")).select(
            *_CALL_KEYS, lit("unknown_dependency").alias("fault")
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), findings
    )
    summary = combined.groupBy(_CALL_KEYS).agg(
        F.max("moved_to").alias("moved_to"), collect_set("fault").alias("faults")
    )
    return links.drop("needs").join(summary, _CALL_KEYS, "left")


def _serialize_entries(
    df: DataFrame,
    entry_type: str,
    use_call_position: Column,
    errors: Column,
    **fields: Column,
) -> DataFrame:
    """Serialise rows as JSON objects with sorted keys and attach sort keys. Within a turn, messages precede calls."""
    fields = (
        fields
        | {"type": lit(entry_type)}
        | ({} if entry_type == "message" else {"problems": col("problems")})
    )
    payload = struct(*(fields[name].alias(name) for name in sorted(fields)))
    position = when(use_call_position, col("call_place")).otherwise(col("place"))
    moved_to = when(use_call_position, col("moved_to"))
    entry = struct(
        coalesce(moved_to["turn"], position["turn"]).alias("turn"),
        coalesce(moved_to["level"], lit(0)).alias("level"),
        position.alias("place"),
        lit(entry_type).alias("kind"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("json"),
        col("problems"),
    )
    return df.withColumn("problems", sort_array(errors)).select(
        "conversation", entry.alias("entry")
    )


def _serialize_calls(calls: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    calls = calls.withColumn("arguments", try_parse_json("call.arguments"))
    is_first = col("place").eqNullSafe(col("call_place"))
    argument_errors = when(isnull("arguments"), array(lit("malformed_arguments")))
    for name, schema in tools.items():
        argument_errors = argument_errors.when(
            col("call.name") == name, find_violations(col("arguments"), schema)
        )
    link_errors = concat(
        error_if(isnull("result_place"), "no_result"),
        coalesce("faults", empty_errors()),
    )
    id_errors = array(when(isnull("call_id"), "no_id").otherwise("repeated_id"))
    return _serialize_entries(
        calls,
        "tool_call",
        is_first,
        concat(
            argument_errors.otherwise(array(lit("unknown_tool"))),
            when(is_first, link_errors).otherwise(id_errors),
        ),
        id=col("call_id"),
        name=col("call.name"),
        arguments=coalesce("arguments", col("call.arguments").cast("variant")),
        depends_on=col("needs"),
    )


def _serialize_results(results: DataFrame) -> DataFrame:
    is_first = col("place").eqNullSafe(col("result_place"))
    errors = when(isnull("call_place"), array(lit("no_call")))
    errors = errors.otherwise(error_if(~is_first, "repeated_result"))
    return _serialize_entries(
        results, "tool_result", is_first, errors, id=col("call_id"), content=col("text")
    )


def format_tool_chats(
    messages: DataFrame, tools: Mapping[str, Schema], turns_per_part: int = 1000
) -> DataFrame:
    """Link, order, validate and serialise messages matching `MESSAGES_SCHEMA`. `tools` maps names to JSON Schemas.

    A message with role `tool` is the result of the call in the same conversation whose ID matches its `tool_call_id`.
    Returns `conv_id`, `part`, `transcript` (a compact JSON array with sorted keys, including within arguments),
    `n_entries`, `n_calls`, `problems` and `is_valid`. To bound row size, each conversation is split into parts spanning
    `turns_per_part` turn numbers; links and ordering are preserved across parts.

    Invalid entries are kept and list their errors in `problems`: `no_id`, `repeated_id`, `no_result`, `no_call`,
    `repeated_result`, `unknown_dependency`, `cycle`, `unknown_tool`, `malformed_arguments` (the raw string is kept)
    or schema violations in the arguments. If several calls or results share an ID, the earliest is linked.

    Null roles and texts are serialised as null, but a message containing only calls produces no entry of its own. Null
    turns sort last, and null `conv_id`s form a single conversation. Ties are broken by content hash, and identical rows
    are deduplicated. Texts are never truncated, and other columns are ignored.
    """
    df = messages.select(
        struct("conv_id").alias("conversation"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        *("role", "text", "tool_calls"),
        col("tool_call_id").alias("call_id"),
    )

    def build_position(slot: Column, *content_cols: str) -> Column:
        return struct("turn", slot.alias("slot"), xxhash64(*content_cols).alias("tie"))

    calls = df.select(
        "conversation", "turn", posexplode("tool_calls").alias("slot", "call")
    ).withColumns(
        {
            "call_id": col("call.id"),
            "place": build_position(col("slot"), "call"),
            "needs": sort_array(
                array_distinct(
                    array_compact(coalesce("call.depends_on", empty_errors()))
                )
            ),
        }
    )
    df = df.withColumn("place", build_position(lit(-1), "role", "text"))
    is_result = col("role").eqNullSafe("tool")
    results = df.where(is_result)
    links = materialize(
        _order_by_dependencies(
            materialize(_link_calls_to_results(calls, results), "call-links")
        ),
        "ordered-calls",
    )

    has_only_calls = (coalesce("text", lit("")) == "") & (
        coalesce(array_size("tool_calls"), lit(0)) > 0
    )
    chat_messages = df.where(~is_result & ~has_only_calls).withColumns(
        {
            name: lit(None).cast(links.schema[name].dataType)
            for name in ("call_place", "moved_to")
        }
    )
    entries = [
        _serialize_entries(
            chat_messages,
            "message",
            lit(False),
            empty_errors(),
            role=col("role"),
            content=col("text"),
        ),
        _serialize_calls(lookup_join(calls, links, _CALL_KEYS, "place"), tools),
        _serialize_results(lookup_join(results, links, _CALL_KEYS, "place")),
    ]
    part = expr(f"entry.turn DIV {turns_per_part:d}").alias("part")
    entries_by_part = reduce(DataFrame.union, entries).groupBy("conversation", part)
    errors = sort_array(array_distinct(flatten("entries.problems")))
    return entries_by_part.agg(
        sort_array(collect_set("entry")).alias("entries")
    ).select(
        "conversation.conv_id",
        "part",
        concat(lit("["), array_join("entries.json", ","), lit("]")).alias("transcript"),
        array_size("entries").alias("n_entries"),
        array_size(
            F.filter("entries.kind", lambda entry_type: entry_type == "tool_call")
        ).alias("n_calls"),
        errors.alias("problems"),
        (array_size(errors) == 0).alias("is_valid"),
    )
