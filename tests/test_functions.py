from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tidemark.functions import parsing, text, times
from tidemark.functions.maps import merge_maps, create_string_map


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"given {data_type}")
        assert dict(df.select("given", column_fn(F.col("given"))).collect()) == cases

    return assert_cases


def test_blank_to_null_trims_only_spaces(check):
    check(
        text.blank_to_null, {" a ": "a", "  ": None, "": None, None: None, "\ta": "\ta"}
    )


def test_normalise_name_changes_only_ascii_characters(check):
    check(text.normalise_name, {" A--b & C. ": "a b c", "ÄB c": "Äb c", "_": ""})


def test_split_code_splits_at_first_separator(check):
    cases = {"A|B|C": ["A", "B|C"], "A": ["", "A"], "|": ["", ""], "é|ü": ["é", "ü"]}
    check(
        lambda code: array(*text.split_code(code, "|")), {**cases, None: [None, None]}
    )


@pytest.mark.parametrize(
    ("start", "length", "expected"),
    [(2, 2, "bc"), (0, 3, "ab"), (-5, 3, ""), (3, 9, "cd"), (2, 0, ""), (2, -1, None)],
)
def test_substring_follows_sql_standard(check, start, length, expected):
    check(
        lambda col: text.sql_substring(col, lit(start), lit(length)), {"abcd": expected}
    )


def test_remove_suffix_removes_one_occurrence(check):
    cases = {"é.war.war": "é.war", ".war": "", "a.warm": "a.warm"}
    check(lambda col: text.remove_suffix(col, ".war"), cases)


def test_integer_parsing_is_strict(check):
    invalid = ["", "+", "1.0", "1e3", "\t1", "1\n", "٣", "2147483648", "1,000", None]
    valid = {"007": 7, "+5": 5, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    check(parsing.parse_int, {**dict.fromkeys(invalid), **valid})


def test_timestamp_parsing_is_strict(check):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024-01-05T10:00:00",
        "2024-01-05 10:00",
        "0000-01-01",
    ]
    invalid += ["2024-01-05 24:00:00", "2024-01-05 23:59:60", "\t2024-01-05", "now", ""]
    valid = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-03-31 01:30:00": datetime(2024, 3, 31, 1, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    check(parsing.parse_timestamp, {**dict.fromkeys(invalid), **valid})


def test_json_extraction_requires_single_valid_object_with_string_value(check):
    invalid = [
        None,
        "",
        "s",
        '"s"',
        '[{"s":"a"}]',
        '{"s":1}',
        '{"s":{"s":"a"}}',
        '{"S":"a"}',
    ]
    invalid += [
        '{"s":"a"',
        '{"s":"a","n":[1',
        '{"s":"a"}]',
        '{"s":"a"},{}',
        '{"s":"a",}',
    ]
    invalid += ["{'s':'a'}", '{"s":"a","n":NaN}', '{"n":{"s":"a"}}', '{"s":"a"} x']
    invalid += [
        '{"s":"a","n":01}',
        '{"s":"a\tb"}',
        '{"n":"s","m":"a"}',
        '{"s":"a""n":1}',
    ]
    invalid += ['{"s":"a"},{"_closing":true}]']
    valid = {
        ' {"n":1 ,\n"s" : " a "} ': " a ",
        '{"s":"\\u00f4\\"\\ud83d\\ude00"}': 'ô"\U0001f600',
        '{"\\u0073":""}': "",
        '{"s":"null","n":1,"n":2}': "null",
        '{"s":"a","_closing":[]}': "a",
        "{" + '"n":1,' * 5_000 + '"s":"a"' + ',"n":1' * 5_000 + "}": "a",
    }
    check(
        lambda col: parsing.extract_json_string(col, "s"),
        {**dict.fromkeys(invalid), **valid},
    )


def test_time_arithmetic_ignores_daylight_saving(check):
    dst_gap_ts = datetime(2024, 3, 31, 1, 30, 0, 999_999)
    midnight = datetime(2024, 3, 31)
    start = times.local_time(midnight)
    check(
        times.hour_start,
        {dst_gap_ts: datetime(2024, 3, 31, 1), None: None},
        "timestamp_ntz",
    )
    check(
        lambda end: times.seconds_between(start, end),
        {dst_gap_ts: 5_400},
        "timestamp_ntz",
    )
    check(
        lambda end: times.millis_between(end, start),
        {dst_gap_ts: -5_400_999},
        "timestamp_ntz",
    )
    boundary_cases = {
        date.min: datetime(1, 1, 1, 0, 0, 1),
        date.max: datetime(9999, 12, 31, 0, 0, 1),
    }
    check(
        lambda d: times.from_epoch_millis(times.epoch_millis(d, lit(1_000))),
        boundary_cases,
        "date",
    )


def test_local_time_rejects_timezone_aware_datetimes(spark):
    with pytest.raises(ValueError, match="without a zone"):
        times.local_time(datetime(2024, 1, 1, tzinfo=timezone.utc))


def test_merge_maps_uses_last_value_even_if_null(spark):
    null_map = lit(None).cast("map<string,string>")
    maps = [
        create_string_map({"a": "1", "b": "1", "c": "1"}),
        null_map,
        create_string_map({"b": None, "c": "3"}),
    ]
    (merged,) = spark.range(1).select(merge_maps(create_string_map({}), *maps)).first()
    assert merged == {"a": "1", "b": None, "c": "3"}
