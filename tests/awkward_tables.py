"""Synthetic tables that are much dirtier than real data: NaN, infinities, ties, duplicates and unusual strings.

Dates and versions cluster around the date and timestamp boundaries used by the built-in queries.
"""

import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

from nearpass.days import epoch_seconds
from nearpass.queries import dataset
from nearpass.queries.storage import FIRST_SUMMARY_VERSION, SCANNED_DAYS, TREE_DAYS
from nearpass.schemas import MEASURES
from tests.rows import (
    NOON,
    approach,
    response_body,
    feed_object,
    raw,
    response,
    run,
    history_row,
    write_parquet_file,
)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_IDS = [
    "",
    " ",
    "1",
    "01",
    "1 ",
    "a",
    "A",
    "é",
    *map(str, range(10, 30)),
    "～",
    "\U0001f600",
]
_NAMES = [
    "",
    "  ",
    "Eros",
    " eros ",
    "EROS\t",
    "É",
    "é",
    "two\nlines",
    "x" * 40_000,
    "～",
    "\U0001f600",
]
_BODIES = ["Earth", "Earth", "EARTH", " earth", "", " ", "Mars", "İo"]
_EDGE_CASE_NUMBERS = [
    0.0,
    -0.0,
    -1.0,
    0.14,
    1.0,
    0.995,
    1e6,
    math.nan,
    math.inf,
    -math.inf,
]
_BAD_DATES = [
    "",
    "2026",
    "2026-8-15",
    "2026-02-30",
    " 2026-08-15",
    "2026-08-15\n",
    "15.08.2026",
    "20260230",
    None,
]
_JSON_TEXTS = ["", "abc", " +1.5e3 ", "1d", "NaN", ".5", "5.", "1_0"]
_JSON_VALUES = [None, True, 0, -3, 2.5e-3, *_JSON_TEXTS, [], [1], {}, {"A": {}}]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    "{} {}",
    '{"near_earth_objects": {',
    '{"near_earth_objects": []}',
]


def _boundary_dates(*boundaries: date) -> list[date]:
    return [
        boundary + timedelta(days=offset)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]


_FEED_DAYS = _boundary_dates(
    dataset.FETCHED_DAYS.start, dataset.SCHEDULED_DAYS.end, dataset.FETCHED_DAYS.end
)
_RAW_DAYS = _boundary_dates(
    dataset.SCHEDULED_DAYS.start,
    dataset.FETCHED_DAYS.start,
    TREE_DAYS.end,
    dataset.SCHEDULED_DAYS.end,
)
_HISTORY_DAYS = _RAW_DAYS[2:] + _boundary_dates(
    dataset.REPORT_DAYS.start, SCANNED_DAYS.start, SCANNED_DAYS.end
)
_BOUNDARY_VERSIONS = [
    epoch_seconds(dataset.AS_OF_TIME),
    FIRST_SUMMARY_VERSION,
    epoch_seconds(dataset.LOAD_TIME),
]


def write_edge_case_tables(folder: Path, seed: int) -> None:
    rng = Random(seed)
    tables = {
        dataset.HISTORY: _with_duplicates(rng, _random_history(rng)),
        dataset.RAW: _with_duplicates(rng, [_random_raw_row(rng) for _ in range(500)]),
        dataset.RESPONSES: _with_duplicates(
            rng, [_random_response(rng) for _ in range(90)]
        ),
        dataset.RUN_LOG: [_random_run(rng) for _ in range(45)],
    }
    for table, rows in tables.items():
        write_parquet_file(Path(dataset.path(str(folder), table)), rows)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(all_rows, len(all_rows))


def _random_values(rng: Random) -> dict:
    """Generate column values. Half of the rows share default values, so reloads often change nothing."""
    values = {"is_potentially_hazardous": rng.randint(0, 1), "name": ""}
    if rng.random() < 0.5:
        values["name"] = (
            rng.choice(_NAMES) if rng.random() < 0.05 else str(rng.randrange(10_000))
        )
        values["orbiting_body"] = rng.choice(_BODIES)
        values |= {
            name: rng.choice([rng.choice(_EDGE_CASE_NUMBERS), rng.lognormvariate(5, 6)])
            for name in MEASURES
        }
    return values


def _random_history(rng: Random) -> list[dict]:
    """Generate skewed history rows, a third of which are versions of a single hot key."""
    version_keys = {
        (rng.choice(_IDS), rng.choice(_HISTORY_DAYS), rng.randrange(40))
        for _ in range(800)
    }
    version_keys |= {("1", dataset.REPORT_DAYS.end, seq) for seq in range(400)}
    return [
        history_row(
            neo_id,
            day,
            rng.choice(_BOUNDARY_VERSIONS) + rng.randint(-1, 1 + seq // 10),
            seq,
            **_random_values(rng),
        )
        for neo_id, day, seq in sorted(version_keys)
    ]


def _random_raw_row(rng: Random) -> dict:
    feed_date = rng.choice(_RAW_DAYS[:-2] + _RAW_DAYS[-1:])
    approach_date = rng.choice(
        [feed_date, feed_date, feed_date, rng.choice(_RAW_DAYS), rng.choice(_BAD_DATES)]
    )
    nulls = {
        name: None
        for name in ("name", "orbiting_body", *MEASURES)
        if rng.random() < 0.1
    }
    return raw(
        rng.choice([*_IDS, None]),
        approach_date,
        feed_date,
        **_random_values(rng) | nulls,
    )


def _random_response(rng: Random) -> dict:
    feed_date = rng.choice(_FEED_DAYS)
    objects = [_random_feed_object(rng, feed_date) for _ in range(rng.randrange(5))]
    columns = {
        "fetched_at": NOON
        + timedelta(seconds=rng.choice([-0.25, 0, 0.75, 3599.5, 3600, 50_000]))
    }
    if rng.random() < 0.15:
        columns["http_status"] = rng.choice([None, 304, 399, 400, 429, 503])
    if rng.random() < 0.15:
        columns["body"] = rng.choice(
            [
                *_MALFORMED_BODIES,
                "{}",
                response_body(None, feed_date),
                response_body(7, feed_date),
                response_body(objects),
            ]
        )
    return response(objects, feed_date, rng.choice([1, 2, 3, 5, 8, 13]), **columns)


def _random_feed_object(rng: Random, feed_date: date) -> object:
    dates = [
        feed_date,
        feed_date,
        feed_date,
        feed_date + timedelta(days=1),
        rng.choice(_BAD_DATES),
    ]
    first_approach = approach(
        rng.choice(dates), rng.choice(["5.0", 5, "0", rng.uniform(1, 9)])
    )
    other_approaches = [
        approach(feed_date, rng.choice(_JSON_VALUES)) for _ in range(rng.randrange(3))
    ]
    entry = feed_object(
        rng.choice([*_IDS[:5], None]),
        name=rng.choice(["Rock", "Rock", *_NAMES[-2:], None]),
        absolute_magnitude_h=rng.choice([rng.uniform(15, 30), 20, "21.5", None]),
        estimated_diameter={
            "kilometers": {
                "estimated_diameter_max": rng.choice([0, rng.random(), "0.5"])
            }
        },
        close_approach_data=[first_approach, *other_approaches],
        extra=rng.choice(
            [[[[[[{"deep": [None]}]]]]], {"a.b": 1, "a": {"b": "1"}}, *_JSON_VALUES]
        ),
    )
    if rng.random() < 0.25:
        parent = rng.choice(
            [
                entry,
                entry,
                first_approach,
                first_approach["miss_distance"],
                entry["estimated_diameter"],
            ]
        )
        key = rng.choice(list(parent))
        if (
            key in ("id", "name", "close_approach_date", "orbiting_body")
            or rng.random() < 0.5
        ):
            del parent[key]
        else:
            parent[key] = rng.choice(_JSON_VALUES)
    return entry if rng.random() < 0.98 else rng.choice(_JSON_VALUES)


def _random_run(rng: Random) -> dict:
    stage = rng.choice(["extract", "extract", "extract", "load", "Extract"])
    status = rng.choice([*["success"] * 6, "failed", "running", "SUCCESS", None])
    return run(rng.choice(_RAW_DAYS), stage, status, rng.randint(1, 2))
