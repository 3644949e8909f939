"""Tests for refresh rules on hand-written businesses, and for job recovery and idempotency."""

from collections import defaultdict
from datetime import date, datetime

import pytest

from tests.support import (
    to_multiset,
    connect_duckdb,
    saved_plans,
    count_table_scans,
    fetch_sql_rows,
    write_tables,
)
from tidemark.plans.defaults import RUN_TIME, SINCE, TASK
from tidemark.plans.refresh import jobs, queries
from tidemark.plans.refresh.apply import MATCH_KEY
from tidemark.plans.statements import build_statement
from tidemark.sources.store import Store

OLD_TIMESTAMP = datetime(2020, 1, 1)
VAT = "companyvatregistrationnumber"
EMPLOYEES = "numberofemployees"
TYPE = "organisationtypecode"
OLD = {
    VAT: "old",
    EMPLOYEES: 77,
    TYPE: "old",
    "organisationname": "old",
    "legalentitycode": "old",
}
OLD |= {"modifiedby": "old", "createdby": "old"}


def attribute(code, value, year=2000, deleted=False, modified=OLD_TIMESTAMP):
    value_fields = dict.fromkeys(["adhoc_char_val", "char_val", "char_val_fk1"], value)
    version_fields = {
        "effdt": date(year, 1, 1),
        "deleteflag": deleted,
        "modifiedon": modified,
    }
    return {"char_type_cd": f"CM-{code}", **value_fields, **version_fields}


def name(name_type, value):
    return {"kind": "name", "type_cd": name_type, "entity_name": value}


# Unless overridden, each business is active, registered, and modified exactly at the watermark.
RULES = {
    "a match is stamped and loses the fields that staging lacks": (
        {},
        {
            "modifiedby": TASK,
            "modifiedon": RUN_TIME,
            "createdby": "old",
            "legalentitycode": None,
        },
    ),
    "without a registration names and attributes are lost": (
        {
            "registered": False,
            "children": [name("PRIM", "A")],
            "attrs": [attribute("VATRN", "1")],
        },
        {"organisationname": None, VAT: None, EMPLOYEES: None},
    ),
    "an absent attribute is kept if there is another": (
        {"attrs": [attribute("SIC", "S1")]},
        {VAT: "old", EMPLOYEES: 77, TYPE: "old"},
    ),
    "without any attribute all three are cleared": (
        {},
        {VAT: None, EMPLOYEES: None, TYPE: None},
    ),
    "blank and null values clear": (
        {"attrs": [attribute("NOEMP", " "), attribute("VATRN", None)]},
        {EMPLOYEES: None, VAT: None, TYPE: "old"},
    ),
    "no value is a marker": (
        {"attrs": [attribute("NOEMP", "-1"), attribute("VATRN", "~")]},
        {EMPLOYEES: -1, VAT: "~"},
    ),
    "ties take the greatest text": (
        {"attrs": [attribute("NOEMP", "9"), attribute("NOEMP", "10")]},
        {EMPLOYEES: 9},
    ),
    "an unreadable count gives null": (
        {"attrs": [attribute("NOEMP", "many")]},
        {EMPLOYEES: None},
    ),
    "a deleted row on the live date clears": (
        {"attrs": [attribute("VATRN", "A"), attribute("VATRN", "A", deleted=True)]},
        {VAT: None},
    ),
    "a later deleted row hides nothing": (
        {
            "attrs": [
                attribute("VATRN", "A"),
                attribute("VATRN", "B", 2001, deleted=True),
            ]
        },
        {VAT: "A"},
    ),
    "a type is translated": (
        {"attrs": [attribute("EPMTY", " LTD ")]},
        {TYPE: "PRIVATE"},
    ),
    "an unmapped type clears": ({"attrs": [attribute("EPMTY", "NEW")]}, {TYPE: None}),
    "the greatest typed name wins": (
        {
            "children": [
                name("PRIM", "Zeta"),
                name("ALT", "Al"),
                name(None, "Zz"),
                name("DBA", "z"),
            ]
        },
        {"organisationname": "Zeta", "tradingname": "z"},
    ),
    "the later insolvency wins": (
        {
            "children": [
                {"kind": "case", "type_cd": "CM-INSOLVNCY", "case_id": n}
                for n in (1, 2)
            ]
        },
        {"liquidationdate": datetime(2002, 1, 1)},
    ),
    "a current attribute marks a change": (
        {"modified": OLD_TIMESTAMP, "attrs": [attribute("VATRN", "A", modified=SINCE)]},
        {VAT: "A"},
    ),
    "a superseded version marks none": (
        {
            "modified": OLD_TIMESTAMP,
            "attrs": [
                attribute("VATRN", "A", modified=SINCE),
                attribute("VATRN", "B", 2001),
            ],
        },
        OLD,
    ),
    "a deleted business is skipped": ({"deleted": True}, OLD),
    "only the master system's row changes": ({"system": 4}, OLD),
    "a provider brings just its name": (
        {"modified": OLD_TIMESTAMP, "role": "CM-DATAC"},
        {"organisationname": "Provider", VAT: None, "businessregistrationnumber": None},
    ),
    "ZZ is a reserved prefix": ({"modified": OLD_TIMESTAMP, "role": "CM-DATAC"}, OLD),
    "an id may hold a | itself": (
        {"modified": OLD_TIMESTAMP, "role": "CM-MTROP"},
        {"organisationname": "Provider"},
    ),
}


@pytest.fixture(scope="module")
def ruled(spark, tmp_path_factory, odd_rows) -> Store:
    tables = defaultdict(list, code_lists=odd_rows["code_lists"])
    tables["case_attr"] = [(n, "CM-INSDT", 1, f"200{n}-01-01", False) for n in (1, 2)]
    for key, (per_id, (overrides, _)) in enumerate(RULES.items()):
        system, base_fields = overrides.get("system", 3), {
            "per_id": per_id,
            "deleteflag": False,
        }
        registration = [{"kind": "id", "type_cd": "COREG", "per_id_nbr": "R1"}]
        children = overrides.get("children", []) + registration * overrides.get(
            "registered", True
        )
        tables["person"] += [
            (per_id, "B", "deleted" in overrides, overrides.get("modified", SINCE))
        ]
        tables["party"] += [(key, per_id, system)]
        tables["person_child"] += [base_fields | child for child in children]
        tables["person_attr"] += [
            base_fields | row for row in overrides.get("attrs", [])
        ]
        tables["ref_data"] += [
            (f"{overrides.get('role')}|{per_id}", "Provider", False, SINCE)
        ]
        tables["organisation"] += [OLD | dict(zip(MATCH_KEY, (key, system)))]
    base_dir = tmp_path_factory.mktemp("rules")
    data_dir = write_tables(base_dir / "in", **tables)
    return jobs.refresh_master(
        spark, data_dir, str(base_dir / "out"), SINCE, TASK, RUN_TIME
    )


@pytest.fixture(scope="module")
def master_by_rule(ruled) -> dict:
    return dict(zip(RULES, sorted(ruled.read(jobs.MASTER).collect()), strict=True))


@pytest.mark.parametrize("rule", RULES)
def test_refresh_applies_rule(master_by_rule, rule):
    _, expected = RULES[rule]
    assert {field: master_by_rule[rule][field] for field in expected} == expected


def test_unparseable_values_are_written_to_rejects(ruled):
    expected_reject = (
        "numberofemployees",
        "an unreadable count gives null",
        None,
        "many",
    )
    assert to_multiset(ruled.read("rejects")) == to_multiset([expected_reject])


@pytest.mark.parametrize("since", [SINCE, None])
def test_stale_reject_is_removed_when_person_has_any_attribute_row(
    spark, tmp_path, since
):
    invalid_attr = attribute("NOEMP", "many")
    updated_attrs = {
        "corrected": [attribute("NOEMP", "5")],
        "deleted": [attribute("NOEMP", "many", deleted=True)],
        "unflagged": [attribute("NOEMP", "many", deleted=None)],
        "undated": [invalid_attr | {"effdt": None}],
        "uncoded": [invalid_attr | {"char_type_cd": None}],
        "other attribute": [attribute("OTHER", "many")],
        "repeated": [invalid_attr, invalid_attr],
        "no rows": [],
        None: [invalid_attr],
    }
    person_rows = [(per_id, "B", False, SINCE) for per_id in updated_attrs]
    for run, attrs_by_id in enumerate(
        [dict.fromkeys(updated_attrs, [invalid_attr]), updated_attrs]
    ):
        attr_rows = [
            row | {"per_id": per_id}
            for per_id in attrs_by_id
            for row in attrs_by_id[per_id]
        ]
        data_dir = write_tables(
            tmp_path / f"in{run}", person=person_rows, person_attr=attr_rows
        )
        store = jobs.refresh_master(
            spark, data_dir, str(tmp_path / "out"), since, TASK, RUN_TIME
        )
    assert to_multiset(store.read("rejects").select("per_id")) == to_multiset(
        [("repeated",), ("no rows",)]
    )


def test_only_active_cases_of_changed_persons_are_validated(spark, tmp_path):
    links = [
        ("a", 1, False),
        ("a", 1, False),
        ("b", 1, False),
        ("a", 2, True),
        ("a", 3, None),
    ]
    links += [("a", None, False), (None, 4, False), ("unchanged", 5, False)]
    data_dir = write_tables(
        tmp_path / "in",
        person=[(per_id, "B", False, SINCE) for per_id in ("a", "b", None)],
        person_child=[
            (per_id, "case", "CM-INSOLVNCY", None, None, *link)
            for per_id, *link in links
        ],
        case_attr=[
            (case_id, "CM-INSDT", 1, "soon", False)
            for case_id in (1, 1, 2, 3, 4, 5, None)
        ],
    )
    store = jobs.refresh_master(
        spark, data_dir, str(tmp_path / "out"), SINCE, TASK, RUN_TIME
    )
    assert to_multiset(store.read("rejects")) == to_multiset(
        [("liquidationdate", None, 1, "soon")]
    )


def test_failed_refresh_preserves_master_and_rerun_is_idempotent(
    spark, odd_dir, tmp_path, stopped
):
    output_dir = str(tmp_path)
    expected = to_multiset(
        queries.organisation_refresh(spark, odd_dir, output=output_dir)
    )
    with stopped():
        jobs.refresh_master(
            spark, odd_dir, output_dir, None, "reload", datetime(2026, 1, 1)
        )
    assert to_multiset(Store(spark, output_dir).read(jobs.MASTER)) == expected
    assert (
        to_multiset(queries.organisation_refresh(spark, odd_dir, output=output_dir))
        == expected
    )


def expected_master_snapshots(data_dir: str) -> list[list[tuple]]:
    """Replay the refresh SQL to get master snapshots: initial, after each run, after catch-up."""
    with connect_duckdb(data_dir) as connection:
        snapshots = [connection.sql("FROM organisation").fetchall()]

        def run_refresh(
            since: datetime | None, task: str, run_time: datetime, load_filter: str
        ) -> None:
            for table in jobs.CAPTURED_TABLES:
                relation = connection.read_parquet(f"{data_dir}/{table}.parquet")
                relation.filter(load_filter).create_view(table)
            sql = build_statement("organisation_refresh").replace(
                "2025-01-01", str(run_time)
            )
            watermark_filter = f"changed_at >= '{since}'" if since else "true"
            sql = sql.replace("changed_at >= '2024-10-01'", watermark_filter)
            sql = sql.replace("'refresh'", repr(task))
            connection.sql(sql).to_table(snapshot_table := f"master_{len(snapshots)}")
            connection.table(snapshot_table).create_view("organisation")
            snapshots.append(connection.table(snapshot_table).fetchall())

        connection.sql(build_statement("late_parties")).to_table("due")
        for since, run_time in zip(
            (SINCE, *queries.MONTHLY_RUNS), queries.MONTHLY_RUNS
        ):
            run_refresh(
                since, TASK, run_time, f"loadedon IS NULL OR loadedon < '{run_time}'"
            )
        connection.table("due").create_view("party")
        run_refresh(None, "catch_up", datetime(2025, 1, 2), "true")
        return snapshots


def assert_periods_cover(periods: list[tuple], snapshots: list[list[tuple]]) -> None:
    for as_of, snapshot in zip((SINCE, *queries.MONTHLY_RUNS), snapshots):
        effective_rows = [
            row[:15] for row in periods if row[15] <= as_of < (row[16] or datetime.max)
        ]
        assert to_multiset(effective_rows) == to_multiset(
            {row[:15] for row in snapshot}
        )
    assert not {row[:16] for row in periods} & {(*row[:15], row[16]) for row in periods}


def test_scheduled_refresh_resumes_without_repeating_runs(
    spark, odd_dir, tmp_path, stopped
):
    output_dir = str(tmp_path)
    with stopped(2):
        queries.incremental_refresh(spark, odd_dir, output=output_dir)
    assert Store(spark, output_dir).notes == {
        "first_since": "2024-10-01T00:00:00",
        "run_time": "2024-11-01T00:00:00",
    }
    *snapshots, catch_up_snapshot = expected_master_snapshots(odd_dir)
    for _ in range(2):
        master_df = queries.incremental_refresh(spark, odd_dir, output=output_dir)
        assert to_multiset(master_df) == to_multiset(snapshots[-1])
        assert Store(spark, output_dir).version == 3

    assert to_multiset(
        queries.late_change_catch_up(spark, odd_dir, output=output_dir)
    ) == to_multiset(catch_up_snapshot)
    periods = queries.organisation_history(spark, odd_dir, output=output_dir).collect()
    assert_periods_cover(periods, snapshots)


@pytest.fixture(scope="module")
def caught_up(spark, tmp_path_factory) -> tuple[Store, list[str]]:
    """Run catch-up on late-arriving and borderline rows; return the store and physical plans."""
    late_timestamps = (OLD_TIMESTAMP, SINCE)
    load_only_timestamps = (None, SINCE)
    late_vat = attribute("VATRN", "A") | {"loadedon": SINCE}
    businesses = {
        "late twice": ([late_timestamps, late_timestamps], []),
        "late attribute": ([load_only_timestamps], [late_vat]),
        "superseded": (
            [load_only_timestamps],
            [late_vat, attribute("VATRN", "B", 2001), attribute("NOEMP", "x")],
        ),
        "never loaded": ([(OLD_TIMESTAMP, None)], []),
        None: ([late_timestamps], [late_vat]),
    }
    tables = defaultdict(list)
    for per_id, (timestamp_pairs, attributes) in businesses.items():
        tables["person"] += [
            (per_id, "B", False, *timestamps) for timestamps in timestamp_pairs
        ]
        tables["person_attr"] += [row | {"per_id": per_id} for row in attributes]
        tables["person_child"] += [(per_id, "id", "COREG", "R1", None, None, False)]
    tables["ref_data"] = [
        (code, "Late", False, *late_timestamps)
        for code in ("CM-DATAC|provider", "", None)
    ]
    tables["ref_data"] += [
        ("CM-DATAA|provider", "Older", False, OLD_TIMESTAMP, OLD_TIMESTAMP)
    ]
    for key, per_id in enumerate([*businesses, "provider"]):
        tables["party"] += [(key, per_id, 3)]
        tables["organisation"] += [
            OLD | dict(zip(MATCH_KEY, (key, 3))) | {"createdby": per_id}
        ]
    base_dir = tmp_path_factory.mktemp("late")
    data_dir = write_tables(base_dir / "in", **tables)
    output_dir = str(base_dir / "out")
    jobs.refresh_on_schedule(spark, data_dir, output_dir, SINCE, TASK, RUN_TIME)
    with saved_plans() as plans:
        return (
            jobs.catch_up_late_changes(
                spark, data_dir, output_dir, "catch_up", RUN_TIME
            ),
            plans,
        )


def test_catch_up_fully_refreshes_only_parties_with_late_changes(caught_up):
    store, _ = caught_up
    refreshed_df = store.read(jobs.MASTER).filter("modifiedby = 'catch_up'")
    assert to_multiset(
        refreshed_df.select("createdby", VAT, "organisationname")
    ) == to_multiset(
        [
            ("late twice", None, None),
            ("late attribute", "A", None),
            ("provider", None, "Older"),
        ]
    )
    assert store.read("rejects").isEmpty()


def test_catch_up_scans_captured_tables_twice_and_other_tables_once(caught_up):
    _, plans = caught_up
    single_scans = dict.fromkeys(
        ["person_child", "case_attr", "party", "code_lists"], 1
    )
    assert count_table_scans(plans) == single_scans | dict.fromkeys(
        jobs.CAPTURED_TABLES, 2
    )


def test_upsert_is_idempotent(spark, odd_dir, tmp_path, stopped):
    with stopped(after=True):
        queries.organisation_upsert(spark, odd_dir, output=str(tmp_path))
    rerun_rows = queries.organisation_upsert(
        spark, odd_dir, output=str(tmp_path)
    ).collect()
    expected_rows = fetch_sql_rows(odd_dir, build_statement("organisation_upsert"))
    assert to_multiset(row[:-1] for row in rerun_rows) == to_multiset(
        row[:-1] for row in expected_rows
    )
    assert {row.action for row in rerun_rows} == {"updated", "untouched"}


def test_registration_update_changes_one_column_and_quarantines_ambiguous_values(
    spark, tmp_path
):
    registrations = [("a", "A"), ("a", "A"), ("b", "B"), ("b", None)]
    keys = [{"fkpartyidentifier": key, "sourcesystemidentifier": 3} for key in (1, 2)]
    data_dir = write_tables(
        tmp_path / "in",
        party=[(1, "a", 3), (2, "b", 5)],
        person_child=[
            (per_id, "id", "COREG", number, None, None, False)
            for per_id, number in registrations
        ],
        organisation=[
            OLD | key | {"businessregistrationnumber": "old"} for key in keys
        ],
    )
    store = jobs.update_registrations(spark, data_dir, str(tmp_path / "out"))
    master_df = store.read(jobs.MASTER).select("businessregistrationnumber", *OLD)
    assert to_multiset(master_df) == to_multiset(
        [("A", *OLD.values()), ("old", *OLD.values())]
    )
    assert to_multiset(store.read("ambiguous_registrations")) == to_multiset(
        [(2, "B"), (2, None)]
    )
