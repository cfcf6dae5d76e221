"""Edge-case tests for column expressions. All phone numbers and addresses are synthetic."""

from __future__ import annotations

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimhouse.functions import contact, insurance, parsing, text
from claimhouse.functions.measures import sum_money, safe_divide
from tests.support import make_df, rows_of, settings

BLANKS = dict.fromkeys([None, "", "   "])

CASES = {
    "phone": (
        contact.normalize_phone,
        BLANKS
        | dict.fromkeys(
            ["212.555.0147", "+1 (212) 555-0147", "001-212-555-0147"], "(212) 555-0147"
        )
        | {
            "555-0147": "() 555-0147",
            "212-555-0147x89": "(555) 014-7x89",
            "12345": "() 1-2345",
            "--": "() -",
        },
    ),
    "strict phone": (
        partial(contact.normalize_phone, strict=True),
        {
            "+1 212 555 0147": "(212) 555-0147",
            "555-0147": None,
            "212-555-0147x89": None,
        },
    ),
    "zip": (
        contact.normalize_zip,
        BLANKS | {"02139-4307": "02139", "021 39": "02139", "501": "501", "-": ""},
    ),
    "city": (
        contact.normalize_city,
        {None: None, "  ": "", " NEW YORK ": "New york", "éCOLE": "École", "x": "X"},
    ),
    "state": (contact.normalize_state, {None: None, "  ": "", " tx ": "TX"}),
    "email": (contact.normalize_email, BLANKS | {" Ann@Mail.TEST ": "ann@mail.test"}),
    "blank": (text.blank_to_null, BLANKS | {" a ": " a ", "\t": "\t"}),
    "empty": (text.empty_to_null, {None: None, "": None, " ": " "}),
    "is blank": (
        text.is_blank,
        dict.fromkeys(BLANKS, True) | {"\n": False, "a": False},
    ),
    "date": (
        parsing.read_date,
        BLANKS
        | {
            "2024-02-29": date(2024, 2, 29),
            "  0001-01-01 ": date(1, 1, 1),
            "9999-12-31": date(9999, 12, 31),
        }
        | dict.fromkeys(
            [
                "2023-02-29",
                "0000-01-01",
                "2024-1-01",
                "2024-01",
                "2024-01-01T00",
                "2024-01-01\n",
            ]
        ),
    ),
    "whole number": (
        parsing.read_int,
        BLANKS
        | {" +712 ": 712, "-2147483648": -(2**31), "0000000000007": 7}
        | dict.fromkeys(["712.5", "712.0", "2147483648", "N/A", "1e3", "\t1", "١٢"]),
    ),
    "money": (
        parsing.read_money,
        BLANKS
        | {
            "1.005": Decimal("1.01"),
            " -1.005 ": Decimal("-1.01"),
            "9999999999999.994": Decimal("9999999999999.99"),
        }
        | dict.fromkeys(
            [
                "9999999999999.995",
                "$90.00",
                "1,250.00",
                ".5",
                "5.",
                "1e3",
                "NaN",
                "unknown",
            ]
        ),
    ),
    "score": (
        parsing.read_score,
        BLANKS
        | {
            "72.9": 72,
            " -0.5": 0,
            "71.99999999999999999999": 71,
            "2147483648.0": None,
            "N/A": None,
        },
    ),
    "bit": (
        parsing.read_bit,
        BLANKS | {"1": True, " 0 ": False, "true": None, "2": None},
    ),
    "flag": (
        parsing.read_flag,
        dict.fromkeys([*BLANKS, "False", "1"], 0) | {"True": 1, " tRUE ": 1},
    ),
    "flag with other words": (
        partial(parsing.read_flag, truthy=("TRUE", "1")),
        {"1": 1, "0": 0},
    ),
    "orphan prefix": (
        insurance.orphan_prefix_flag,
        {"POL9000001": "Y"}
        | dict.fromkeys([None, "POL0000009", "pol9000001", " POL9"], "N"),
    ),
}


def apply(spark, column_fn, values) -> dict:
    df = make_df(spark, "value string", *((value,) for value in values))
    return dict(df.select("value", column_fn("value")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", CASES)
def test_edge_cases(spark, case, ansi):
    column_fn, expected = CASES[case]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply(spark, column_fn, expected) == expected


@given(
    st.lists(
        st.from_regex(r" ?[+-]?[0-9]{0,15}\.?[0-9]{0,5}[ e]?", fullmatch=True),
        min_size=60,
    )
)
def test_read_money_matches_python_reference(spark, values):
    def parse_money(value: str) -> Decimal | None:
        if not re.fullmatch(r"[+-]?\d+(\.\d+)?", value.strip()):
            return None
        rounded = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**13 else None

    assert apply(spark, parsing.read_money, values) == {
        value: parse_money(value) for value in values
    }


@given(
    st.lists(
        st.from_regex(r" ?[0-9]{4}-[01]?[0-9]-[0-3]?[0-9][ T]?", fullmatch=True),
        min_size=60,
    )
)
def test_read_date_matches_python_reference(spark, values):
    def parse_date(value: str) -> date | None:
        try:
            return date.fromisoformat(value.strip())
        except ValueError:
            return None

    assert apply(spark, parsing.read_date, values) == {
        value: parse_date(value) for value in values
    }


@given(st.lists(st.text(" -.+()0123456789x\t\U0001f4de", max_size=18), min_size=60))
def test_normalize_phone_matches_python_reference(spark, values):
    def format_phone(value: str) -> str | None:
        cleaned = re.sub(r"[ \-.+()]", "", value)
        return (
            f"({cleaned[-10:-7]}) {cleaned[-7:-4]}-{cleaned[-4:]}"
            if value.strip(" ")
            else None
        )

    assert apply(spark, contact.normalize_phone, values) == {
        value: format_phone(value) for value in values
    }


def test_exposure_ends_at_expiration_cancellation_or_valuation_date(spark):
    effective_date = date(2024, 1, 1)
    policies_df = make_df(
        spark,
        "name string, effective_date date, expiration_date date, cancellation_date date",
        ("expired", effective_date, date(2024, 1, 11), None),
        ("cancelled", effective_date, date(2025, 1, 1), date(2024, 1, 4)),
        ("running", effective_date, date(2025, 1, 1), None),
        ("endless", effective_date, None, date(2024, 1, 4)),
    )
    exposure_df = policies_df.select("name", insurance.exposure_days(date(2024, 1, 31)))
    assert dict(exposure_df.collect()) == {
        "expired": 10,
        "cancelled": 3,
        "running": 31,
        "endless": None,
    }


def test_sum_of_nulls_is_zero_and_division_by_zero_is_null(spark):
    amounts_df = make_df(spark, "amount decimal(15,2)", (None,))
    total = sum_money("amount")
    assert rows_of(amounts_df.agg(total, safe_divide(total, total))) == [(0, None)]
