"""Block-wise rank and lag match a plain window function regardless of block boundaries."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc_nulls_last, lag, rank, struct

from claimhouse.operators.ordering import with_previous_row, with_rank
from tests.support import make_df, rows_of

VALUE_DISTRIBUTIONS = {
    "one value": [7],
    "a dominant value": [5] * 12 + [None, 1, 9],
    "mostly null": [None] * 5 + [1],
    "many values": [None, *range(150)],
}


@pytest.fixture(params=VALUE_DISTRIBUTIONS)
def rows(request, spark, at_any_size):
    rng = Random(2)
    return make_df(
        spark,
        "id int, value int",
        *(
            (row_id, rng.choice(VALUE_DISTRIBUTIONS[request.param]))
            for row_id in range(300)
        ),
    )


def test_with_rank_matches_window_rank(rows):
    expected = rows.withColumn(
        "rank", rank().over(Window.orderBy(desc_nulls_last("value")))
    )
    assert rows_of(with_rank(rows, "value", "id", "rank")) == rows_of(expected)


def test_with_previous_row_matches_window_lag(rows):
    expected = rows.withColumn(
        "previous", lag(struct("id")).over(Window.partitionBy("value").orderBy("id"))
    )
    assert rows_of(with_previous_row(rows, ["value"], ["id"], "previous")) == rows_of(
        expected
    )
