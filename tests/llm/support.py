"""Synthetic text generators and brute-force reference implementations shared across tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Sequence
from itertools import combinations

import duckdb

from claimhouse.session import run_in_parallel
from tests.support import make_df

SYLLABLES = {
    "aa": "th er an in on ed ing wh st ly".split(),
    "bb": "sch ung ei ü ber ge keit tz pf ä".split(),
    "cc": "ción ñ ado ue ll os ez rr ja ó".split(),
}


def random_words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def random_ideographs(rng: random.Random, count: int) -> str:
    return "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(count))


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_replacements: int
) -> list[str]:
    indices = set(rng.sample(range(len(words)), num_replacements))
    return [
        random_words(rng, 1)[0] if i in indices else word
        for i, word in enumerate(words)
    ]


def shingles(words: Sequence[str], width: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_neighbors_and_components(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> tuple[list[set[int]], list[set[int]]]:
    """Compare all pairs and return each item's neighbors and connected component as sets of indices."""
    neighbors = [set() for _ in items]
    components = [{node} for node in range(len(items))]
    for i, j in combinations(range(len(items)), 2):
        if is_linked(items[i], items[j]):
            neighbors[i].add(j)
            neighbors[j].add(i)
            if components[i] is not components[j]:
                components[i] |= components[j]
                for node in components[j]:
                    components[node] = components[i]
    return neighbors, components


def min_id(ids: Sequence[Hashable]) -> Hashable:
    return min((value for value in ids if value is not None), default=None)


def run_with_empty_input_check(
    spark, ddl: str, rows: Sequence[tuple], operator: Callable
) -> list:
    """Collect the operator's output for `rows`, and assert that empty input yields no rows and the same schema."""

    def run(records: Sequence[tuple]):
        result_df = operator(make_df(spark, ddl, *records))
        return result_df.dtypes, result_df.collect()

    (dtypes, result), empty_result = run_in_parallel(
        spark, lambda: run(rows), lambda: run([])
    )
    assert empty_result == (dtypes, [])
    return result


def run_duckdb(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(query).fetchall()
