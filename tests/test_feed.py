"""Test flattening and validation of feed responses. The malformed bodies and values are synthetic."""

import json

import pytest
from pyspark.errors import SparkRuntimeException

from nearpass.operators.feed import (
    all_approaches,
    validate_unique_responses,
    flatten,
    violations,
)
from nearpass.quality.feed import (
    default_usage,
    fetch_differences,
    listing_audit,
    schema_census,
)
from nearpass.schemas import BUSINESS_COLUMNS
from tests.compare import get_physical_plan
from tests.rows import (
    DAY,
    approach,
    response_body,
    day,
    make_df,
    feed_object,
    response,
    collect_sorted_tuples,
)

DEFAULTS = (0.0, 0.0, 0, str(DAY), 0.0, 0.0, "Earth")

INVALID_BODY_CASES = [
    (None, "bad_json"),
    ("", "bad_json"),
    ("<html>busy</html>", "bad_json"),
    ("[]", "bad_json"),
    ("null", "bad_json"),
    ('"{}"', "bad_json"),
    ("{} {}", "bad_json"),
    ("{},{}", "bad_json"),
    ("{}]", "bad_json"),
    ("{'a': 1}", "bad_json"),
    ('{"a": 1,}', "bad_json"),
    ('{"a": NaN}', "bad_json"),
    (response_body([feed_object()])[:-1], "bad_json"),
    ('{"near_earth_objects": null}', "bad_shape"),
    ('{"near_earth_objects": []}', "bad_shape"),
    (response_body({}), "bad_shape"),
    (response_body("[]"), "bad_shape"),
    (response_body(False), "bad_shape"),
    (" {}\n", None),
    ('{"Near_Earth_Objects": 5}', None),
    (response_body(None), None),
    (response_body([]), None),
    (response_body(5, day(1)), None),
]

INVALID_ELEMENT_CASES = [
    (None, "missing_id"),
    ("text", "missing_id"),
    ([feed_object()], "missing_id"),
    ({"ID": "a", "name": "Rock"}, "missing_id"),
    ({"id": None, "close_approach_data": []}, "missing_name"),
    (feed_object(close_approach_data=[]), "bad_approaches"),
    (feed_object(close_approach_data=None, estimated_diameter=None), "bad_approaches"),
    (feed_object(close_approach_data=[None, approach()]), "bad_approaches"),
    (feed_object(close_approach_data=approach()), "bad_approaches"),
    (
        feed_object(estimated_diameter=None, is_potentially_hazardous_asteroid=None),
        "bad_measure",
    ),
    (feed_object(estimated_diameter={"kilometers": []}), "bad_measure"),
    (
        feed_object(close_approach_data=[approach(relative_velocity="fast")]),
        "bad_measure",
    ),
    *(
        (feed_object(km=km), "bad_measure")
        for km in (None, True, "", "1d", "NaN", "Infinity", "0x10", "1,5", "1\n", [1])
    ),
    *(
        (feed_object(is_potentially_hazardous_asteroid=flag), "bad_flag")
        for flag in (None, "true", 1)
    ),
    (feed_object(None, name=None), None),
    (feed_object(on="not a date"), None),
    (feed_object(close_approach_data=[approach(), "junk"]), None),
]


def flatten_feed_objects(spark, *objects):
    rows = collect_sorted_tuples(
        flatten(make_df(spark, [response(objects)])), "pos", *BUSINESS_COLUMNS
    )
    return [row[1:] for row in rows]


def test_flatten_uses_only_first_approach(spark):
    approaches = [approach(day(3), "9.5", orbiting_body="Mars"), approach(DAY, "1.0")]
    entry = feed_object(
        is_potentially_hazardous_asteroid=True,
        close_approach_data=approaches,
        unknown={"x": 1},
    )
    assert flatten_feed_objects(spark, entry) == [
        ("a", "Rock", 0.1, 0.2, 1, str(day(3)), 50_000.0, 9.5, "Mars")
    ]


def test_missing_keys_use_defaults_at_any_depth(spark):
    minimal_entry = {"id": "a", "name": "Rock"}
    empty_nested_entry = minimal_entry | {
        "estimated_diameter": {"kilometers": {}},
        "close_approach_data": [{"miss_distance": {}}],
    }
    assert (
        flatten_feed_objects(spark, minimal_entry, empty_nested_entry)
        == [("a", "Rock", *DEFAULTS)] * 2
    )


def test_explicit_nulls_are_not_replaced_with_defaults(spark):
    entry = feed_object(
        None, name=None, close_approach_data=[approach(None, orbiting_body=None)]
    )
    assert flatten_feed_objects(spark, entry) == [
        (None, None, 0.1, 0.2, 0, None, 50_000.0, 1e6, None)
    ]


def test_parses_measures_from_numbers_and_decimal_strings(spark):
    raw_values = [
        7,
        -0.25,
        1e300,
        10**40,
        0.1 + 0.2,
        "7",
        " +1.5E3 ",
        ".5",
        "5.",
        "-2e-2",
        "0.30000000000000004",
    ]
    assert [
        row[7]
        for row in flatten_feed_objects(
            spark, *(feed_object(km=km) for km in raw_values)
        )
    ] == list(map(float, raw_values))


def test_flatten_is_independent_of_whitespace_key_order_and_escaping(spark):
    name = ' "Ж"\n\\ \U0001f600 '
    document = json.loads(response_body([feed_object(name=name)]))
    bodies = [
        json.dumps(document),
        json.dumps(document, indent=3, sort_keys=True, ensure_ascii=False),
    ]
    first_row, second_row = collect_sorted_tuples(
        flatten(make_df(spark, [response(body=body) for body in bodies])),
        *BUSINESS_COLUMNS,
    )
    assert first_row == second_row and first_row[1] == name


def test_deduplicates_responses_but_keeps_duplicate_objects(spark):
    duplicate_responses = [response([feed_object(), "junk", feed_object()])] * 2
    assert collect_sorted_tuples(
        flatten(make_df(spark, duplicate_responses)), "pos"
    ) == [(0,), (2,)]
    assert collect_sorted_tuples(
        violations(make_df(spark, duplicate_responses)), "pos"
    ) == [(1,)]


def test_reports_response_level_violations(spark):
    cases = [(response(body=body), reason) for body, reason in INVALID_BODY_CASES]
    cases += [
        (response(["junk"], http_status=status), "http_error")
        for status in (None, 400, 503)
    ]
    cases += [(response([feed_object()], http_status=399), None)]
    violations_df = violations(make_df(spark, [row for row, _ in cases]))
    expected = [(row["response_id"], -1, reason) for row, reason in cases if reason]
    assert (
        collect_sorted_tuples(violations_df, "response_id", "pos", "reason") == expected
    )


def test_reports_element_level_violations(spark):
    violations_df = violations(
        make_df(spark, [response([element for element, _ in INVALID_ELEMENT_CASES])])
    )
    expected = [
        (pos, reason) for pos, (_, reason) in enumerate(INVALID_ELEMENT_CASES) if reason
    ]
    assert collect_sorted_tuples(violations_df, "pos", "reason") == expected


@pytest.mark.parametrize(
    "operator", [flatten, violations, all_approaches, default_usage, listing_audit]
)
def test_response_body_is_parsed_once(spark, small_tables, operator):
    plan = get_physical_plan(
        operator(spark.read.parquet(f"{small_tables}/feed_responses.parquet"))
    )
    assert plan.count("parseJson") == 1


def test_closest_approach_is_first_with_minimum_positive_distance(spark):
    entries = [approach(km=km) for km in ("0", 9, "junk", "3.0", 3, -1)] + [None]
    responses = [
        response(
            [
                feed_object(close_approach_data=entries),
                feed_object(km=0),
                {"id": "b", "name": "Bare"},
            ]
        )
    ]
    assert collect_sorted_tuples(
        all_approaches(make_df(spark, responses)),
        "pos",
        "approach_pos",
        "miss_distance_km",
        "is_closest",
    ) == [
        (0, 0, 0.0, False),
        (0, 1, 9.0, False),
        (0, 2, None, False),
        (0, 3, 3.0, True),
        (0, 4, 3.0, False),
        (0, 5, -1.0, False),
        (0, 6, None, False),
        (1, 0, 0.0, False),
    ]


def test_explicit_value_equal_to_default_is_not_counted_as_defaulted(spark):
    first_approaches = [approach(), {}, approach(orbiting_body=None), approach()]
    usage_df = default_usage(
        make_df(
            spark,
            [
                response(
                    [
                        feed_object(close_approach_data=[entry])
                        for entry in first_approaches
                    ]
                )
            ],
        )
    )
    assert collect_sorted_tuples(usage_df.filter("column_name = 'orbiting_body'")) == [
        (DAY, "orbiting_body", 4, 1, 1, 0.25)
    ]


def test_element_count_must_match_total_across_all_days(spark):
    def make_response(element_count, attempt):
        objects_by_date = {
            str(DAY): [feed_object(), "junk"],
            str(day(1)): [feed_object()],
            "no list": 5,
        }
        return response(
            attempt=attempt,
            body=json.dumps(
                {"element_count": element_count, "near_earth_objects": objects_by_date}
            ),
        )

    responses = [
        make_response(3, 1),
        make_response(2, 2),
        make_response("3", 2),
        make_response(3, 3) | {"http_status": 500},
    ]
    assert collect_sorted_tuples(
        listing_audit(make_df(spark, responses * 2)).drop("feed_date")
    ) == [
        (1, 1, 2, 1, 0),
        (2, 2, 4, 2, 2),
        (3, 0, 0, 0, 0),
    ]


def test_schema_census_profiles_deeply_nested_fields(spark):
    nested_value = "7"
    for _ in range(10):
        nested_value = [nested_value]
    responses = [
        response([{"Deep": nested_value, "n": 7}, "no object"]),
        response([{"n": None}, {"n": 7.5}], day(2)),
    ]
    assert collect_sorted_tuples(schema_census(make_df(spark, responses * 2))) == [
        *((f"Deep{'[]' * depth}", "array", 1, DAY, DAY) for depth in range(10)),
        (f"Deep{'[]' * 10}", "string", 1, DAY, DAY),
        ("n", "null", 1, day(2), day(2)),
        ("n", "number", 2, DAY, day(2)),
    ]


def test_refetch_is_compared_with_last_valid_fetch(spark):
    responses = [
        response(
            [
                feed_object("same", km="5.0"),
                feed_object("moved", km=1),
                feed_object("gone", km=2),
            ],
            attempt=1,
        ),
        response([feed_object("never"), "junk"], attempt=2),
        response(
            [
                feed_object("same", km=5),
                feed_object("moved", km=3),
                feed_object("new", km=4),
            ],
            attempt=3,
        ),
    ]
    assert collect_sorted_tuples(
        fetch_differences(make_df(spark, responses)).drop(
            "feed_date", "close_approach_date"
        )
    ) == [
        (3, "gone", "removed", 2.0, None),
        (3, "moved", "changed", 1.0, 3.0),
        (3, "new", "added", None, 4.0),
    ]


def with_ignored_field(value: str) -> dict:
    return response(
        body=response_body([feed_object()])[:-1] + f', "ignored": {value}}}'
    )


def test_parses_valid_json_exceeding_fast_parser_limits(spark):
    valid_values = ["9" * 3_000, f"[0.{'3' * 3_000}]"]
    malformed_values = ["9" * 3_000 + "x", "[" * 9_000 + "]" * 8_999]
    responses_df = make_df(
        spark, [with_ignored_field(value) for value in valid_values + malformed_values]
    )
    assert collect_sorted_tuples(flatten(responses_df), "neo_id") == [("a",)] * len(
        valid_values
    )
    assert collect_sorted_tuples(violations(responses_df), "reason") == [
        ("bad_json",)
    ] * len(malformed_values)


@pytest.mark.parametrize(
    "value",
    ["[" * 9_000 + "]" * 9_000, json.dumps({"k" * 60_000: 1})],
    ids=["depth", "key"],
)
def test_unsupported_valid_json_raises_error_stating_parser_limits(spark, value):
    with pytest.raises(
        SparkRuntimeException, match="is valid JSON, but has more than 999 levels"
    ):
        violations(make_df(spark, [with_ignored_field(value)])).collect()
