"""Tests for master-data queries and jobs, using synthetic businesses and hand-computed results."""

from datetime import date, datetime

from pyspark.sql.functions import col, lit

from tests.support import to_multiset, write_tables
from tidemark.plans.defaults import RUN_TIME, SINCE, TASK
from tidemark.plans.master.queries import company_group_totals, golden_businesses
from tidemark.plans.refresh import audit, jobs, queries
from tidemark.plans.staging.keys import generate_new_parties
from tidemark.plans.staging.queries import attribute_timeline
from tidemark.sources.extracts import write_extract
from tidemark.sources.store import Store
from tidemark.sources.tables import read_table, read_tables

OLD_TIMESTAMP = datetime(2020, 1, 1)


def business(who, modified=SINCE, loaded=None, deleted=False):
    return who, "B", deleted, modified, loaded


def number(who, value):
    return who, "id", "COREG", value, None, None, False


def name(who, value, name_type="LEGAL"):
    return who, "name", name_type, None, value, None, False


def attribute(
    who, code, value, year=2000, deleted=False, modified=OLD_TIMESTAMP, loaded=None
):
    return (
        who,
        f"CM-{code}",
        date(year, 1, 1),
        value,
        value,
        value,
        deleted,
        modified,
        loaded,
    )


def organisation(key, system=3):
    return {
        "fkpartyidentifier": key,
        "sourcesystemidentifier": system,
        "organisationname": "old",
    }


def test_timeline_merges_adjacent_periods_with_equal_values(spark, tmp_path):
    versions = [
        ("A", 2001),
        (" A ", 2002),
        ("B", 2003),
        ("C", 2003),
        ("", 2004),
        ("D", 2005),
    ]
    rows = [attribute("p", "VATRN", *version) for version in versions]
    rows += [attribute("p", "VATRN", "X", year, deleted=True) for year in (2005, 2006)]
    actual = attribute_timeline(
        spark, write_tables(tmp_path, person_attr=rows)
    ).collect()
    assert sorted(row[2:] for row in actual) == [
        (date(2001, 1, 1), date(2003, 1, 1), "A"),
        (date(2003, 1, 1), date(2004, 1, 1), "C"),
        (date(2004, 1, 1), None, None),
    ]


def test_candidates_and_conflicts_when_business_is_also_a_provider(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        person=[business("a"), business("b")] * 2,
        party=[(1, "a", 3), (2, "b", 4)],
        person_child=[
            number("a", "1"),
            number("a", "2"),
            name("a", "Acme"),
            number("b", "3"),
        ]
        * 2,
        ref_data=[("CM-DATAC|a", "Acme", False, SINCE)],
    )
    assert to_multiset(
        row[:3] for row in queries.refresh_candidates(spark, data_dir).collect()
    ) == to_multiset(
        [(1, "1", "Acme"), (1, "2", "Acme"), (1, None, "Acme"), (2, "3", None)]
    )
    conflict = (1, "businessregistrationnumber", 3, 3, True)
    assert queries.refresh_conflicts(spark, data_dir).collect() == [conflict]


def test_group_totals_include_root_company(spark, tmp_path):
    parent_attrs = [
        attribute(*link) for link in (("b", "PARNT", "a"), ("c", "PARNT", "b"))
    ]
    employee_attrs = [
        attribute(per_id, "NOEMP", count)
        for per_id, count in zip("abc", ("5", "many", "7"))
    ]
    case = ("c", "case", "CM-INSOLVNCY", None, None, 1, False)
    data_dir = write_tables(
        tmp_path, person_attr=parent_attrs + employee_attrs, person_child=[case]
    )
    assert company_group_totals(spark, data_dir).collect() == [("a", 3, 2, 12, 1)]


def test_golden_record_applies_each_survivorship_rule(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        person=[business("a", None), business("b"), business("c"), business("alone")],
        person_child=[
            *[
                number(per_id, value)
                for per_id, value in zip("aabc", ("1", " 1", "1", "1 "))
            ],
            *[
                name(per_id, value)
                for per_id, value in zip("abc", ("Acme", "Acme ", "Zenith"))
            ],
            *[
                name(per_id, value, "DBA")
                for per_id, value in zip("abc", ("Z", "A", " "))
            ],
        ],
        person_attr=[attribute("b", "NOEMP", "9"), attribute("c", "NOEMP", "+10")],
    )
    cluster, singleton = sorted(golden_businesses(spark, data_dir).collect())
    assert cluster[:8] == ("a", 3, "1", "only", "Acme", "commonest", "A", "newest")
    assert cluster[8:] == (None, None, 10, "greatest", None, None)
    assert singleton == ("alone", 1, *[None] * 12)


def test_catch_up_applies_late_rows_and_history_reflects_scheduled_runs(
    spark, tmp_path
):
    late_timestamps = {
        "modified": datetime(2024, 10, 30),
        "loaded": datetime(2024, 11, 1),
    }
    per_ids = [
        "on time",
        "late",
        "late attribute",
        "late but superseded",
        "late provider",
    ]
    data_dir = write_tables(
        tmp_path / "in",
        person=[
            business("on time", datetime(2024, 11, 5), datetime(2024, 11, 6)),
            business("late", **late_timestamps),
            *[business(per_id, OLD_TIMESTAMP) for per_id in per_ids[2:]],
        ],
        party=[(key, per_id, 3) for key, per_id in enumerate(per_ids)],
        person_child=[
            row
            for per_id in per_ids
            for row in (number(per_id, "1"), name(per_id, "new"))
        ],
        person_attr=[
            *[
                attribute(per_id, "VATRN", "V", **late_timestamps)
                for per_id in per_ids[2:4]
            ],
            attribute("late but superseded", "VATRN", "W", year=2001),
        ],
        ref_data=[
            (
                "CM-MTROP|late provider",
                "loses to its business",
                False,
                *late_timestamps.values(),
            )
        ],
        organisation=map(organisation, range(5)),
    )
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        master_df = queries.late_change_catch_up(spark, data_dir, output=output_dir)
        assert [
            (row.organisationname, row.modifiedby)
            for row in sorted(master_df.collect())
        ] == [
            ("new", "refresh"),
            ("new", "catch_up"),
            ("new", "catch_up"),
            ("old", None),
            ("new", "catch_up"),
        ]
    assert Store(spark, output_dir).notes["run_time"] == RUN_TIME.isoformat()

    history_df = queries.organisation_history(spark, data_dir, output=output_dir)
    periods_df = history_df.select(
        "fkpartyidentifier", "organisationname", "valid_from", "valid_to"
    )
    assert to_multiset(periods_df) == to_multiset(
        [
            (0, "old", SINCE, datetime(2024, 12, 1)),
            (0, "new", datetime(2024, 12, 1), None),
        ]
        + [(key, "old", SINCE, None) for key in range(1, 5)]
    )


def test_reverted_value_starts_new_validity_period(spark):
    days = [datetime(2024, 1, day) for day in (1, 2, 3, 4)]
    snapshots = {
        day: spark.range(2).select(
            lit(value).alias("value"), col("id").alias("modifiedby")
        )
        for day, value in zip(days, "aaba")
    }
    assert to_multiset(audit.build_validity_periods(snapshots)) == to_multiset(
        [("a", days[0], days[2]), ("b", days[2], days[3]), ("a", days[3], None)]
    )


def test_retirement_is_idempotent(spark, tmp_path, stopped):
    delete_flags = [
        ("gone", True),
        ("gone", None),
        ("back", True),
        ("back", False),
        ("unsure", None),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        person=[business(per_id, deleted=flag) for per_id, flag in delete_flags],
        party=[(1, "gone", 3), (2, "back", 3), (3, "unsure", 3)],
        organisation=[
            *map(organisation, (1, 1, 2, 3, None)),
            organisation(1, system=4),
        ],
    )
    with stopped():
        jobs.retire_organisations(spark, data_dir, str(tmp_path / "out"))
    for _ in range(2):
        actual_df = queries.organisation_retirement(
            spark, data_dir, output=str(tmp_path / "out")
        )
        assert to_multiset(
            (*row[:2], *row[-2:]) for row in actual_df.collect()
        ) == to_multiset(
            [(1, 3, True, SINCE)] * 2
            + [(*key, False, None) for key in ((2, 3), (3, 3), (None, 3), (1, 4))]
        )


def test_merge_extracts_inserts_business_without_surrogate_key(
    spark, tmp_path, stopped
):
    data_dir = write_tables(
        tmp_path / "in",
        person=[business("keyed"), business("new")],
        party=[(1, "keyed", 3)],
        person_child=[number("keyed", "1"), number("new", "2")],
        person_attr=[
            attribute("new", "NOEMP", "12"),
            attribute("keyed", "NOEMP", "a dozen"),
        ],
        organisation=[organisation(1), organisation(10**9)],
    )
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "out")
    write_extract(read_table(spark, data_dir, "person_attr"), landing_dir)
    with stopped(3):
        jobs.merge_extracts(
            spark, landing_dir, data_dir, output_dir, SINCE, TASK, RUN_TIME
        )
    store = jobs.merge_extracts(
        spark, landing_dir, data_dir, output_dir, SINCE, TASK, RUN_TIME
    )
    master_rows = sorted(jobs.load_master_with_identifiers(store).collect())
    assert [(row.numberofemployees, *row[-3:]) for row in master_rows] == [
        (None, "updated", "keyed", False),
        (None, "untouched", None, False),
        (12, "inserted", "new", True),
    ]
    assert store.version == 3
    assert store.read(jobs.REJECTS).collect() == [
        ("numberofemployees", "keyed", None, "a dozen")
    ]
    assert (
        read_table(spark, [f"store:{output_dir}", data_dir], jobs.MASTER).count() == 3
    )


def test_surrogate_keys_are_allocated_from_gap_when_max_key_is_used(spark, tmp_path):
    existing_keys = [2**63 - 1, -(2**63), 0]
    party_rows = [(key, "other", 3) for key in existing_keys]
    data_dir = write_tables(tmp_path, person=map(business, "abc"), party=party_rows)
    new_parties = generate_new_parties(
        **read_tables(spark, data_dir, "person", "party")
    ).collect()
    assert (
        len({row.skpartyidentifier for row in new_parties} - {None, *existing_keys})
        == 3
    )
