"""Generate a small archive of edge cases: low-cardinality keys, many ties and duplicates, and all kinds of invalid values.

All names, contact details and corrupted strings are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from random import Random

from claimhouse import schemas
from claimhouse.entities import (
    AGENT,
    CLAIMS,
    COVERAGE,
    CUSTOMER,
    DATABASE_ENTITIES,
    POLICY,
    Entity,
)
from tests.support import write_archive

MISSING = [None, "", "  "]
LANDING_TIMES = [
    datetime(2022, 3, 13, 2, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 6, 30, 9, 0, 0, 1),
    datetime(2024, 6, 30, 9, 0, 0, 2),
    datetime(2024, 12, 31, 21),
    datetime(2025, 7, 31, 21),
    datetime(2025, 12, 31, 21),
    datetime(2026, 1, 1),
]
DAYS = [
    "1899-12-31",
    "2020-06-15",
    "2022-01-01",
    "2023-01-01",
    "2023-12-30",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
]
DAYS += ["2024-12-31", "2025-01-01", "2025-12-31", "2026-01-01"]

# Maps each data type to (parseable strings, malformed or edge-case strings).
VALUES_BY_TYPE = {
    schemas.DATE: (
        DAYS[1:],
        [
            " 2024-01-01 ",
            DAYS[0],
            "2023-02-29",
            "2024-1-1",
            "2024-01-01\n",
            "2024-01-01T10",
        ],
    ),
    schemas.MONEY: (
        ["0", "100", "100.00", "250.5", "9000"],
        [
            "-20.005",
            " +7.125 ",
            "N/A",
            " unknown",
            "$9.00",
            "1,250.00",
            "1e3",
            ".5",
            "5.",
            "9999999999999.995",
            "\t1",
        ],
    ),
    schemas.INT: (
        ["6", "12", "12", "72"],
        [" +12 ", "72.9", "-0.5", "N/A", "null", "2147483648", "١٢"],
    ),
    schemas.BIT: (["1", "0"], ["true", "2"]),
    schemas.TEXT: (
        ["a", "b"],
        [
            " a",
            "A",
            'say "hi", \\',
            "two\r\nlines\n",
            "Ünï 日本",
            "\U0001f600",
            "￮",
            "#",
        ],
    ),
}
PHONES = [f"100-555-{number:04d}" for number in range(25)]
IRREGULAR_PHONES = ["+1 (100) 555.0001", "555-0147", "100-555-0147x89", "12345", "--"]
VALUES_BY_COLUMN = {
    "claim_status": (
        ["Open", "Closed", "Closed", "Denied", "Reopened", "Under Review"],
        ["OPEN", "Closed "],
    ),
    "policy_status": (["Active", "Cancelled", "Expired"], ["cancelled"]),
    "fraud_flag": (["N", "N", "Y"], ["y"]),
    "cat_event_name": ([None, "Storm A", "Storm B"], [" Storm A"]),
    "policy_id": (
        [f"POL{number}" for number in range(100)] + ["POL1"] * 50,
        ["POL9999", "pol9", "POL1 "],
    ),
    "customer_id": ([f"CUS{number}" for number in range(3)], ["CUS999", "CUS1 "]),
    "agent_id": ([f"AGE{number}" for number in range(10)], ["AGE999"]),
    "coverage_id": (["COV0", "COV1"], ["COV2", "COV999"]),
    "risk_state": (["TX", "CA", "NY"], [" tx "]),
    "licensed_states": (["TX,CA", "NY", " ca , tx"], [",", "TXCA"]),
    "is_active": (["True", "False"], [" tRUE ", "1"]),
    "phone": (PHONES, IRREGULAR_PHONES),
    "agent_phone": (PHONES, IRREGULAR_PHONES),
    "email": (
        [f"p{number}@mail.test" for number in range(30)] + ["none@mail.test"] * 10,
        [" P1@MAIL.TEST "],
    ),
    "zip_code": (["02139-4307", "501"], ["021 39", "-"]),
    "address_city": (["NEW TOWN"], [" éCOLE DU LAC ", "x"]),
}


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, valid_values: list, edge_cases: list, edge_case_rate: float = 0.25):
        return self.random.choice(
            edge_cases + MISSING
            if self.random.random() < edge_case_rate
            else valid_values
        )

    def key(self, entity: Entity, number: int) -> str:
        return f"{entity.name[:3].upper()}{number}"

    def raw_row(self, entity: Entity, key: str | None) -> dict:
        choices = {
            name: VALUES_BY_COLUMN.get(
                name, VALUES_BY_TYPE[entity.clean[name].dataType]
            )
            for name in entity.source.names
        }
        return {
            name: self.pick(valid_values, edge_cases)
            for name, (valid_values, edge_cases) in choices.items()
        } | {entity.key: key}

    def typed_row(self, entity: Entity, key: str) -> dict:
        converters = {
            schemas.DATE: date.fromisoformat,
            schemas.MONEY: Decimal,
            schemas.INT: int,
            schemas.BIT: "1".__eq__,
        }
        typed_values = {
            field.name: self.random.choice(
                [
                    *map(converters[field.dataType], VALUES_BY_TYPE[field.dataType][0]),
                    None,
                ]
            )
            for field in entity.source
            if field.dataType in converters
        }
        row = self.raw_row(entity, key) | typed_values
        return row | {name: row[name] or "x" for name in entity.source.names[:3]}

    def feed(self, entity: Entity, num_keys: int) -> list[dict]:
        """Generate a change feed in which each key recurs in some landing batches with a few values updated.

        Blank keys appear only from 2025 onward. To simulate skew, a third of the rows are duplicates for one hot key.
        """
        state_by_key = {
            key: self.raw_row(entity, key)
            for key in [self.key(entity, n) for n in range(num_keys)] + MISSING
        }
        rows = []
        for landed_at in LANDING_TIMES:
            recent_days = [day for day in DAYS if day <= landed_at.date().isoformat()][
                -4:
            ]
            for key, state in state_by_key.items():
                new_values = self.raw_row(entity, key)
                state |= {
                    name: value
                    for name, value in new_values.items()
                    if self.random.random() < 0.2
                }
                state["modified_date"] = self.pick(
                    recent_days, [f" {recent_days[-1]}", "2023-02-29"], 0.15
                )
                has_required_fields = all(
                    (state[name] or "").strip()
                    for name in (entity.key, *entity.required)
                )
                if self.random.random() < 0.55 and (
                    has_required_fields or landed_at.year >= 2025
                ):
                    rows += [state | {"landed_at": landed_at}] * self.random.choice(
                        [1, 1, 3]
                    )
                    if not entity.keyed_landings and self.random.random() < 0.5:
                        changed_column = self.random.choice(entity.source.names)
                        rows.append(
                            state
                            | {
                                changed_column: new_values[changed_column],
                                "landed_at": landed_at,
                            }
                        )
        hot_key_rows = [row for row in rows if row[entity.key] == self.key(entity, 2)]
        rows += hot_key_rows * (len(rows) // 2 // max(len(hot_key_rows), 1))
        self.random.shuffle(rows)
        return rows

    def nested(self, row: dict, paths: dict[str, str]) -> dict:
        record = {name: value for name, value in row.items() if name not in paths}
        for name, path in paths.items():
            parent, _, leaf = path.rpartition(".")
            (record.setdefault(parent, {}) if parent else record)[leaf] = row[name]
        return record | {
            parent: None
            for parent in ("address", "profile", "meta")
            if self.random.random() < 0.05
        }

    def customer_files(self) -> list[dict]:
        def generate_records() -> list[dict]:
            rows = [
                self.raw_row(CUSTOMER, self.key(CUSTOMER, self.random.randrange(12)))
                for _ in range(6)
            ]
            return [self.nested(row, schemas.CUSTOMER_JSON_PATHS) for row in rows]

        bodies = [
            json.dumps(generate_records()),
            json.dumps(generate_records(), indent=2, ensure_ascii=False),
            "[]",
        ]
        bodies += [json.dumps(generate_records())[:-9], ""]
        bodies += [
            '{"id": "X"}',
            '[{"id": "X"}] ]',
            '[{"id": "X"}, null]',
            '[{"id": "X"}, 1]',
        ]
        bodies += [
            '[{"id": 7, "ID": "X", "address": "here", "profile": {"creditScore": 700, "pet": [1]}}]'
        ]
        return [
            {"file_name": f'part "{number}".json', "body": body}
            for number, body in enumerate(bodies)
        ]

    def source_lines(self, entity: Entity) -> list[dict]:
        def generate_line() -> str:
            fields = [
                self.pick(*VALUES_BY_TYPE[field.dataType], 0.06) or ""
                for field in entity.source
            ]
            fields[0] = self.key(entity, self.random.randrange(20))
            return "|".join(
                self.random.choice([fields] * 10 + [fields[:-1], [*fields, ""]])
            )

        return [
            {
                "file_name": f"{entity.name}_{part}",
                "line_no": line_no,
                "entity": entity.name,
                "line": generate_line(),
            }
            for part in (10, 9)
            for line_no in range(1, 25)
        ]


def write_messy_archive(archive_dir: Path, seed: int) -> str:
    generator = _MessyDataGenerator(seed)
    row_counts = {COVERAGE: 3, AGENT: 14, POLICY: 110, CLAIMS: 170}
    sources = {
        entity: [
            generator.typed_row(entity, generator.key(entity, number))
            for number in range(row_count)
        ]
        for entity, row_count in row_counts.items()
    }
    sources[CLAIMS].append(
        generator.typed_row(CLAIMS, "any") | {"claim_id": "", "modified_date": None}
    )
    agent_keys = [
        generator.key(AGENT, number) for number in range(14)
    ] * 3 + MISSING * (seed % 2)
    return write_archive(
        archive_dir,
        coverages=sources[COVERAGE],
        source_agent=sources[AGENT],
        source_policy=sources[POLICY],
        source_claims=sources[CLAIMS],
        bronze_agent=[generator.raw_row(AGENT, key) for key in agent_keys],
        bronze_customer=[
            generator.nested(row, schemas.CUSTOMER_ARCHIVE_PATHS)
            for row in generator.feed(CUSTOMER, 50)
        ],
        bronze_policy=generator.feed(POLICY, 95),
        bronze_claims=generator.feed(CLAIMS, 160),
        load_marks=[
            {"table_name": "claims", "last_load_date": datetime(2024, 12, 31, 21, 30)},
            {"table_name": "Policy", "last_load_date": datetime(2025, 1, 1)},
            {"table_name": "silver_policy", "last_load_date": datetime(2024, 2, 29)},
            {
                "table_name": "silver_claims",
                "last_load_date": datetime(2030, 3, 10, 2, 30, 0, 5),
            },
        ],
        source_lines=[
            line
            for entity in DATABASE_ENTITIES
            for line in generator.source_lines(entity)
        ],
        customer_files=generator.customer_files(),
    )
