import os
from datetime import date

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.support import assert_matches_sql, to_multiset, fetch_sql_rows, write_tables
from tidemark.plans.staging import jobs, queries
from tidemark.plans.statements import build_statement, prepend_ctes
from tidemark.sources.extracts import write_extract
from tidemark.sources.store import Store
from tidemark.sources.tables import read_table

HEADER = "per_id,char_type_cd,effdt,adhoc_char_val,char_val,char_val_fk1,deleteflag,modifiedon,loadedon"


def test_each_extract_file_is_loaded_once(spark, odd_dir, tmp_path, stopped):
    landing_dir = tmp_path / "landing"
    output = str(tmp_path / "out")
    source_df = read_table(spark, odd_dir, "person_attr")
    write_extract(source_df, str(landing_dir))
    with stopped():
        jobs.load_attribute_extracts(spark, str(landing_dir), output)
    jobs.load_attribute_extracts(spark, str(landing_dir), output)
    (landing_dir / "late one.csv").write_text(
        f'{HEADER}\nnew,X,2024-01-02,"",,,true,,\n'
    )
    jobs.load_attribute_extracts(spark, str(landing_dir), output)
    store = jobs.load_attribute_extracts(spark, str(landing_dir), output)

    valid_df = source_df.dropna(subset=jobs.REQUIRED_COLUMNS)
    late_row = ("new", "X", date(2024, 1, 2), "", None, None, True, None, None)
    assert store.version == 2
    assert to_multiset(store.read("person_attr")) == to_multiset(
        valid_df
    ) + to_multiset([late_row])
    quarantine = store.read("quarantine").collect()
    assert to_multiset(row[:-1] for row in quarantine) == to_multiset(
        source_df
    ) - to_multiset(valid_df)
    for row in quarantine:
        assert row.missing_column == next(
            n for n in jobs.REQUIRED_COLUMNS if row[n] is None
        )


def test_overwritten_file_is_reloaded_only_if_rows_changed(spark, tmp_path):
    file = tmp_path / "landing" / "daily.csv"
    output = str(tmp_path / "out")
    file.parent.mkdir()
    for mtime, (per_id, newline) in enumerate(
        [("a", "\n"), ("b", "\n"), ("b", "\r\n")], 1
    ):
        file.write_bytes(
            f'{HEADER}{newline}{per_id},X,2024-01-02,"1\n2",,,true,,{newline}'.encode()
        )
        os.utime(file, (mtime, mtime))
        store = jobs.load_attribute_extracts(spark, str(file.parent), output)
    loaded_df = store.read("person_attr").select("per_id", "adhoc_char_val")
    assert to_multiset(loaded_df) == to_multiset([("a", "1\n2"), ("b", "1\n2")])


@pytest.mark.parametrize(
    "content",
    [
        HEADER.replace("per_id", "person") + "\n1,X,,,,,,,\n",
        f"{HEADER}\n1,X,soon,,,,,,\n",
    ],
)
def test_invalid_header_or_value_fails_load(spark, tmp_path, content):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.load_attribute_extracts(
            spark, str(tmp_path / "landing"), str(tmp_path / "out")
        )
    assert Store(spark, str(tmp_path / "out")).version == 0


def test_compaction_handles_out_of_order_and_replayed_batches(spark, odd_dir, tmp_path):
    source_df = read_table(spark, odd_dir, "person_attr")
    for batch_id in (2, 0, 1, 2):
        batch_df = source_df.filter(
            pmod(xxhash64(*source_df.columns), lit(3)) == batch_id
        )
        store = jobs.compact_attributes(batch_df, str(tmp_path))
    assert_matches_sql(
        store.read("person_attr"), odd_dir, build_statement("staging_compaction")
    )


def test_surrogate_keys_are_unique_and_stable(spark, odd_dir, odd_rows, tmp_path):
    output = str(tmp_path / "out")
    assigned = queries.party_key_assignment(spark, odd_dir, output=output).collect()
    unmatched_sql = "SELECT per_id, 3 FROM live_businesses ANTI JOIN party_keys ON identifier = per_id"
    expected = fetch_sql_rows(
        odd_dir, prepend_ctes(unmatched_sql, "live_businesses", "party_keys")
    )
    assert expected and to_multiset(row[:2] for row in assigned) == to_multiset(
        expected
    )

    updated_source = write_tables(
        tmp_path / "in", person=[*odd_rows["person"], ("newcomer", "B", False)]
    )
    for _ in range(2):
        party = (
            jobs.assign_party_keys(spark, updated_source, output)
            .read("party")
            .collect()
        )
        before = to_multiset(odd_rows["party"]) + to_multiset(
            (key, per_id, system) for per_id, system, key in assigned
        )
        assert [row[1] for row in (to_multiset(party) - before).elements()] == [
            "newcomer"
        ]
        assert (
            len({row.skpartyidentifier for row in party})
            == len(party)
            == before.total() + 1
        )
