"""Synthetic tables with dirty data and heavy skew: a single key or row accounts for a third of each table."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lapsewise.sources.datasets import MEDICAL
from tests.made_up_files import DELIVERIES

FILES_PER_TABLE = 3

NUMERIC_STRINGS = [
    "0",
    "1",
    "2",
    " 52 ",
    "+2",
    "3.",
    ".5",
    "1.2E1",
    "\t7\xa0",
    "-1",
    "-1.0",
    "-3",
    "30",
    "45",
] * 3
INVALID_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "1,250",
    "1d",
    "0x1",
    "nan",
    "inf",
    "1e999",
    "٣",
]
BOOLEAN_STRINGS = ["True", " yes\n", "NO", "false", "1", "0", "2", "maybe", "", None]
PRODUCTS = ["Family Pool", " multiFAMILY ", "solo", "", None]
CITIES = [" Pune", "PUNE\xa0", "Cafe\u0301", "Café", "a  b", "\U0001f3e0", "\uff5e"]
MISSING_CITY_VALUES = ["nan", " NaN ", "", " ", None, "Unknown"]
POLICY_IDS = [f"HP{i:012d}" for i in range(150)]


def write_edge_case_tables(folder: Path) -> None:
    """Write each table as a multi-file Parquet directory with its rows shuffled."""
    draw = random.Random(7)
    generators = {
        "policyholders": _generate_policyholders,
        "medical_records": _generate_medical_records,
        "plan_quotes": _generate_plan_quotes,
        "source_files": _generate_source_files,
        "policies": _generate_policies,
        "premium_profiles": _generate_premium_profiles,
        "insurance_claims": _generate_insurance_claims,
        "score_log": _generate_score_log,
    }
    for name, generate in generators.items():
        rows = generate(draw)
        draw.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        table = table.cast(pa.schema(map(_to_storage_field, table.schema)))
        (folder / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                table[part::FILES_PER_TABLE],
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )


def _to_storage_field(field: pa.Field) -> pa.Field:
    is_measure = field.type in (pa.int64(), pa.null()) and field.name not in (
        "row_no",
        "file_id",
        "score_id",
    )
    return field.with_type(pa.int32()) if is_measure else field


def _sample_row(draw: random.Random, **choices: list) -> dict:
    return {name: draw.choice(values) for name, values in choices.items()}


def _assign_row_numbers(draw: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + [rows[0]] * (len(rows) // 2) + draw.sample(rows, 10)
    row_numbers = draw.sample(
        [*range(-50, len(rows)), *range(2**62, 2**62 + 100)], len(rows)
    )
    return [{"row_no": row_no, **row} for row_no, row in zip(row_numbers, rows)]


def _add_duplicates(draw: random.Random, rows: list[dict]) -> list[dict]:
    return rows + [rows[0]] * (len(rows) // 2) + draw.sample(rows, 20)


def _generate_policyholders(draw: random.Random) -> list[dict]:
    choices = {
        "age": [None, 0, 120, *range(18, 70, 3)],
        "weight_kg": [None, nan, inf, -inf, 61.5, 70.25, 88.0],
        "height_m": [None, 1.7],
        "income_lpa": [
            None,
            nan,
            inf,
            0.0,
            -1.0,
            1e9,
            *(draw.uniform(1, 30) for _ in range(40)),
        ],
        "smoker": BOOLEAN_STRINGS,
        "city": [
            *(CITIES + MISSING_CITY_VALUES) * 3,
            *(f"town {i}" for i in range(120)),
        ],
        "occupation": ["10", "2", "B", "a", "", None],
        "agent_note": [
            None,
            None,
            "",
            'said "no",\nthen left',
            "n" * 30_000 + "a",
            "n" * 30_000 + "b",
        ],
    }
    rows = [_sample_row(draw, **choices) for _ in range(400)]
    missing_value_duplicates = [
        {**rows[1], "weight_kg": missing_value} for missing_value in (None, nan, inf)
    ]
    return _assign_row_numbers(draw, rows + missing_value_duplicates)


def _generate_medical_records(draw: random.Random) -> list[dict]:
    choices = dict.fromkeys(MEDICAL.numbers, [0, 0, 1, None])
    choices |= {
        "age": [None, *range(18, 66)],
        "height": [170],
        "weight": [None],
        "premiumprice": [None, 9_000, 31_000],
    }
    return _assign_row_numbers(draw, [_sample_row(draw, **choices) for _ in range(90)])


def _generate_plan_quotes(draw: random.Random) -> list[dict]:
    mostly_numeric = NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS
    choices = {
        "age": mostly_numeric,
        "oi": mostly_numeric,
        "monthly_premium": mostly_numeric,
        "pre_existing_conditions": BOOLEAN_STRINGS,
        "policy_tier_encoded": mostly_numeric,
        "provider_type_encoded": mostly_numeric,
        "recommended_policy": PRODUCTS,
        "policy_tier": PRODUCTS,
        "deductible": INVALID_NUMERIC_STRINGS,
    }
    return _assign_row_numbers(draw, [_sample_row(draw, **choices) for _ in range(500)])


def _generate_source_files(draw: random.Random) -> list[dict]:
    timestamps = [None, datetime(2024, 5, 1), datetime(2021, 1, 1)]
    return [
        {
            "file_id": 10 * i,
            "dataset": dataset,
            "file_path": path,
            "file_bytes": data,
            "sent_at": draw.choice(timestamps),
        }
        for i, (dataset, path, data) in enumerate(DELIVERIES)
    ]


def _generate_policies(draw: random.Random) -> list[dict]:
    choices = {
        "policy_start_date": [
            None,
            date(2021, 1, 1),
            date(2022, 3, 9),
            date(2025, 1, 1),
        ],
        "policy_end_date": [None, date(2022, 1, 1), date(2024, 7, 4), date(2026, 5, 1)],
        "policy_type": PRODUCTS,
        "sum_insured": [None, 150_000, 500_000, 2_000_000_000],
        "renewal_status": ["continued", "ended"],
        "churnlabel": [0, 0, 0, 1, 1, None, None, 2],
        "agent": ["A", "A", "A", "a", "unknown", None],
        "channel": ["web", " Web", "bank", "", "unknown", None],
    }
    rows = [
        {"policy_id": policy_id, **_sample_row(draw, **choices)}
        for policy_id in POLICY_IDS
    ]
    rows[-1] |= {"churnlabel": None, "channel": "only while running"}
    return rows


def _generate_premium_profiles(draw: random.Random) -> list[dict]:
    choices = {
        "age": [None, *range(20, 70)],
        "home_region": ["North", " north ", "nan", None],
        "annual_premium": [None, 5_000, 12_000, 40_000],
        "insurance_plan": ["prime", "Prime", "plus", None],
    }
    return _add_duplicates(
        draw,
        [
            {"policy_id": id_, **_sample_row(draw, **choices)}
            for id_ in [*POLICY_IDS[10:], "HP-orphan"]
        ],
    )


def _generate_insurance_claims(draw: random.Random) -> list[dict]:
    choices = {
        "policy_id": [
            *POLICY_IDS,
            *POLICY_IDS[:1] * 80,
            None,
            None,
            "HP-orphan",
            POLICY_IDS[1].lower(),
        ],
        "claim_date": [None, date(2023, 2, 3)],
        "claim_amount": [None, 0, -500, *range(1_000, 90_000, 7_000)],
        "claim_type": ["ward stay", " Ward Stay", "operation", "nan", None],
    }
    claim_versions = [
        {
            "claim_id": f"HC{i:012d}",
            **_sample_row(draw, **choices),
            "updated_at": datetime(2024, 1, 1, microsecond=version),
        }
        for i in range(200)
        for version in range(draw.randint(1, 4))
    ]
    return _add_duplicates(draw, claim_versions)


def _generate_score_log(draw: random.Random) -> list[dict]:
    around_midnight = [
        datetime(2024, 3, 1, 23, 59) + timedelta(minutes=i) for i in range(3)
    ]
    shared_choices = {
        "policy_id": [*POLICY_IDS, *POLICY_IDS[-1:] * 70, None, "HP-orphan"],
        "scored_at": [None, datetime(2021, 1, 1), *around_midnight],
    }
    model_specs = {
        "smooth": (400, [draw.random() for _ in range(900)], [0, 1]),
        "tied": (200, [0.0, 0.25, 0.5, 1.0, None, nan, -0.1, 1.5], [0, 1, 1, None, 2]),
        "one outcome": (9, [0.2, 0.5, 0.9], [0]),
        "never valid": (3, [nan], [1]),
    }
    rows = [
        {
            "model_name": name,
            **_sample_row(draw, score=scores, observed_churn=labels, **shared_choices),
        }
        for name, (n_rows, scores, labels) in model_specs.items()
        for _ in range(n_rows)
    ]
    return _add_duplicates(draw, [{"score_id": i, **row} for i, row in enumerate(rows)])
