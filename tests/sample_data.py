"""Small input tables for tests. All stores, names and counts are synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from covercast.sources.schemas import SCHEMAS

Tables = dict[str, list[tuple]]

START = date(2023, 12, 25)
HISTORY_DAYS = 90

# IDs that differ in case, contain CSV special characters, or sort differently in UTF-16 and UTF-8.
BUSY_STORES = [
    "air_a",
    "air_A",
    "air_b ",
    'air_c,"d"',
    "air_e\nf",
    "air_＊",
    "air_🍜",
    "air_g",
]
CONSTANT = "air_constant"
ONE_DAY = "air_once"
NEVER_OPEN = "air_new"
UNLISTED = "air_unlisted"
UNREQUESTED = "air_unrequested"

MALFORMED_IDS = [
    "",
    "air_a",
    "a_2024-03-25",
    "air_a_2024-03-25_copy",
    "air_a_2024/03/25",
    "air_a_2024-3-25",
    "air_a_2023-02-29",
    "air_a_0000-01-01",
    "air_a_2024-03-25\n",
    "air_a_2024-03-25 ",
    "air_a_２０２４-03-25",
]


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``START``, which is a Monday."""
    return START + timedelta(days=offset)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows as a Parquet file with the named table's schema."""
    records = [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name])), path)


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write all input tables to ``data_dir``; those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_synthetic_tables(num_stores: int = 12, num_days: int = 140) -> Tables:
    """Generate stores of increasing size with weekend peaks, low noise and a 14-day horizon."""
    store_ids = [f"air_{i:02d}" for i in range(num_stores)]
    return {
        "air_visit_data": [
            (store, day(t), 10 + 4 * s + 15 * (t % 7 >= 5) + (7 * s + 13 * t) % 5)
            for s, store in enumerate(store_ids)
            for t in range(num_days)
        ],
        "air_store_info": [
            (store, "Grill", "North Town", 30.0, 130.0) for store in store_ids
        ],
        "date_info": _make_calendar(range(num_days + 14)),
        "sample_submission": [
            (f"{store}_{day(t)}", 0.0)
            for store in store_ids
            for t in range(num_days, num_days + 14)
        ],
    }


def make_edge_case_tables() -> Tables:
    """Generate tables with nulls, duplicates, key skew, ties, unusual text and non-finite values."""
    rng = random.Random(7)
    requested = [*BUSY_STORES, CONSTANT, ONE_DAY, NEVER_OPEN, UNLISTED, "_"]
    request_days = range(HISTORY_DAYS - 2, HISTORY_DAYS + 9)
    id_mappings = [
        (store, f"hpg_{i}") for i, store in enumerate([*BUSY_STORES[:5], UNLISTED])
    ]
    tables = {
        "air_visit_data": _make_visits(rng),
        "air_reserve": _make_bookings(
            rng, [*BUSY_STORES[:4], CONSTANT, UNLISTED, NEVER_OPEN]
        ),
        "hpg_reserve": _make_bookings(rng, [f"hpg_{i}" for i in range(8)]),
        "air_store_info": _make_stores(
            [*BUSY_STORES, CONSTANT, ONE_DAY, NEVER_OPEN, UNREQUESTED]
        ),
        "hpg_store_info": _make_stores([f"hpg_{i}" for i in (5, 0, 1, 2, 3, 6, 9)]),
        "store_id_relation": id_mappings,
        "date_info": _make_calendar(
            [offset for offset in range(7, 96) if offset not in (40, 82)]
        ),
        "sample_submission": [
            *[
                (f"{store}_{day(offset)}", 0.0)
                for store in requested
                for offset in request_days
            ],
            *[(malformed_id, None) for malformed_id in MALFORMED_IDS],
        ],
        "forecast_run_a": _make_forecasts(rng, requested[1:], range(64, 88)),
        "forecast_run_b": _make_forecasts(
            rng, requested[:-2], [*range(66, 75), *range(77, 92)]
        ),
        "visit_updates": _make_updates(rng),
        "reserve_csv_lines": _make_export_lines(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_calendar(day_offsets) -> list[tuple]:
    return [
        (day(offset), f"{day(offset):%A}", int(offset % 9 == 6))
        for offset in day_offsets
    ]


def _make_visits(rng: random.Random) -> list[tuple]:
    rows = [(ONE_DAY, day(80), 4), (NEVER_OPEN, day(3), None), (NEVER_OPEN, day(4), -1)]
    rows += [(CONSTANT, day(offset), 7) for offset in range(10, 60)]
    for size, store in enumerate([*BUSY_STORES, UNLISTED, UNREQUESTED], start=2):
        for offset in rng.sample(range(HISTORY_DAYS), 70):
            baseline = 3 * size + 6 * (offset % 7 >= 5) + rng.randrange(6)
            anomaly = rng.choice(
                [None, -3, 0, 1, 2 * baseline, 3 * baseline, 10 * baseline]
            )
            rows.append(
                (store, day(offset), baseline if rng.random() < 0.8 else anomaly)
            )
    return rows + rng.sample(rows, 40) + [rows[-1]] * (len(rows) // 2)


def _make_bookings(rng: random.Random, stores: list[str]) -> list[tuple]:
    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    rows = []
    for store in rng.choices(stores, weights=[5] + [1] * (len(stores) - 1), k=900):
        visit_ts = datetime.combine(
            day(rng.randrange(100)), time(rng.choice([0, 12, 19, 23]))
        )
        reserve_ts = visit_ts - timedelta(hours=rng.choice([-30, 0, 1, 7, 19, 24, 200]))
        rows.append(
            (
                store,
                maybe_null(visit_ts),
                maybe_null(reserve_ts),
                maybe_null(rng.randrange(-2, 12)),
            )
        )
    # The first timestamp falls in the Los Angeles DST gap; the second has fractional seconds.
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    subsecond_ts = datetime(2024, 3, 9, 23, 59, 59, 999_000)
    rows += [(stores[1], dst_gap_ts, subsecond_ts, 3), (stores[1], None, None, None)]
    return rows + rng.sample(rows, 60)


def _make_stores(store_ids: list[str]) -> list[tuple]:
    genres = [
        "Grill",
        "grill",
        None,
        "",
        'Stew, "Soup"',
        "＊Fish",
        "🍜Fish",
        "Grill",
        " Tea ",
    ]
    areas = [
        "North Town",
        "North End",
        " Bay",
        "Cape",
        None,
        "",
        "Hill\r\nTop \\",
        "Ri　ver\rEnd",
    ]
    latitudes = [35.1, 35.1, 36.7, math.nan, 33.3, None, 41.9, math.inf]
    return [
        (
            store,
            genres[n % 9],
            areas[n % 8],
            latitudes[n % 8],
            None if n == 4 else 139.1 + n % 3,
        )
        for n, store in enumerate(store_ids)
    ]


def _make_forecasts(rng: random.Random, stores: list[str], day_offsets) -> list[tuple]:
    edge_values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.1,
        -7.5,
        -7.5,
        0.0,
        60.0,
        60.0,
        1e-9,
    ]

    def draw_value():
        return rng.choice(edge_values) if rng.random() < 0.4 else rng.uniform(0, 50)

    rows = [
        (f"{store}_{day(offset)}", draw_value())
        for store in stores
        for offset in day_offsets
    ]
    extra_day_row = (f"{stores[0]}_{day(max(day_offsets) + 1)}", 12.5)
    return [
        *rng.sample(rows, len(rows) - 20),
        extra_day_row,
        *[(malformed_id, 5.0) for malformed_id in MALFORMED_IDS],
    ]


def _make_updates(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice([*BUSY_STORES[:3], CONSTANT, NEVER_OPEN]),
            day(rng.choice([-40, *range(30, 42)])),
            rng.choice([None, -1, 0, 7, 7, 20, 21, 400]),
            datetime(2024, 3, 10, rng.choice([1, 2, 3]), 30),
        )
        for _ in range(120)
    ]
    return rows + rows[:10]


# Synthetic CSV export lines, most deliberately malformed, each with its expected parse status.
_ID = "air_0123456789abcdef"
_DUE = "2024-03-10 02:30:00"
_MADE = "2024-02-29 23:59:59"
EXPORT_LINES = [
    (f"{_ID},{_DUE},{_MADE},4", "ok"),
    (f"{_ID},{_DUE},{_MADE},4", "ok"),
    (f'"hpg_0123456789abcdef","{_DUE}","{_MADE}","007"\r', "ok"),
    (f'{_ID},,"",', "ok"),
    (f"{_ID},{_DUE},{_MADE},999999999", "ok"),
    (None, "field_count"),
    ("", "field_count"),
    (f"{_ID},{_DUE},{_MADE}", "field_count"),
    (f'{_ID},{_DUE},{_MADE},"1,000"', "field_count"),
    (f" {_ID},bad,{_MADE},4", "store_id"),
    (f"﻿{_ID},{_DUE},{_MADE},4", "store_id"),
    (f"{_ID.upper()},{_DUE},{_MADE},4", "store_id"),
    (f'""{_ID}"",{_DUE},{_MADE},4', "store_id"),
    (f"{_ID}\n,{_DUE},{_MADE},4", "store_id"),
    (f"{_ID},2023-02-29 12:00:00,{_MADE},bad", "timestamp"),
    (f"{_ID},{_DUE},2024-03-01 24:00:00,4", "timestamp"),
    (f"{_ID},{_DUE},2024-03-01 23:59:60,4", "timestamp"),
    (f"{_ID},2024-03-01T12:00:00,{_MADE},4", "timestamp"),
    (f"{_ID},2024-03-01 12:00,{_MADE},4", "timestamp"),
    (f'{_ID},",{_MADE},4', "timestamp"),
    (f"{_ID},{_DUE},{_MADE},4\r\r", "size"),
    (f"{_ID},{_DUE},{_MADE},-4", "size"),
    (f"{_ID},{_DUE},{_MADE},４", "size"),
    (f"{_ID},{_DUE},{_MADE},1234567890", "size"),
]


def _make_export_lines() -> list[tuple]:
    lines = ["air_store_id,visit_datetime,reserve_datetime,reserve_visitors"]
    lines += [text for text, _ in EXPORT_LINES]
    numbered_lines = list(enumerate(lines, start=1))
    return [
        (name, *line) for name in ("a.csv", "b.csv", "b.csv") for line in numbered_lines
    ]
