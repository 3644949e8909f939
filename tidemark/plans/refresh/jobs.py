"""Jobs that write the organisation master.

Each job starts from the master stored at its output, or from the source master on the first run,
and commits its tables atomically. A failed or interrupted run leaves the previous master unchanged.
Unparseable employee counts and insolvency dates are treated as null and written to ``rejects``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidemark.operators.reshape import flag_keys, union_by_name
from tidemark.operators.skew import salted_join
from tidemark.operators.versions import existed_before
from tidemark.plans.refresh import apply
from tidemark.plans.refresh.changes import (
    STAGING_TABLES,
    find_deleted_parties,
    filter_to_late_arrivals,
    filter_to_recent,
    resolve_changes,
)
from tidemark.plans.staging.jobs import assign_party_keys, load_attribute_extracts
from tidemark.plans.staging.keys import resolve_keys
from tidemark.plans.staging.persons import (
    get_attributes_for_all_persons,
    get_registrations,
)
from tidemark.plans.staging.quality import find_unparseable_values
from tidemark.sources.scratch import materialize, releasing_scratch
from tidemark.sources.store import Append, Change, Replace, Store, Upsert
from tidemark.sources.tables import (
    Source,
    Tables,
    conform_to_schema,
    read_table,
    read_tables,
    prepend_output_stores,
)

MASTER = "organisation"
REJECTS = "rejects"
ARCHIVE = "archive"
PARTY_KEY = ["fkpartyidentifier"]
REFRESH_TABLES = (*STAGING_TABLES, MASTER)
# Tables that record when each row was loaded into staging.
CAPTURED_TABLES = ("person", "person_attr", "ref_data")


def materialize_changes(tables: Tables, since: datetime | None) -> DataFrame:
    """Materialize the resolved changes, so a small result joins without shuffling the master."""
    return materialize(resolve_changes(filter_to_recent(tables, since), since))


def load_current_master(store: Store, tables: Tables) -> DataFrame:
    """Load the stored master, falling back to the source master if none exists yet."""
    return (
        conform_to_schema(store.read(MASTER), MASTER)
        if MASTER in store
        else tables[MASTER]
    )


def compute_changes_and_rejects(
    filtered_tables: Tables, since: datetime | None
) -> tuple[DataFrame, Upsert]:
    """Compute the resolved changes and the ``rejects`` upsert in one pass over the attributes."""
    attributes = materialize(
        get_attributes_for_all_persons(filtered_tables["person_attr"])
    )
    changes = materialize(resolve_changes(filtered_tables, since, attributes))
    return changes, build_rejects_upsert(filtered_tables, attributes)


def build_refresh_update(
    store: Store,
    filtered_tables: Tables,
    since: datetime | None,
    task: str,
    run_time: datetime,
) -> dict[str, Change]:
    """Build the writes for a refresh: the full master initially, then only the changed parties."""
    changes, rejects = compute_changes_and_rejects(filtered_tables, since)
    master = load_current_master(store, filtered_tables)
    if MASTER not in store or store.read(MASTER).columns != master.columns:
        update = Replace(
            apply.apply_changes(master, changes, task, run_time), PARTY_KEY
        )
    else:
        affected_rows = store.read(MASTER, near=changes).join(
            changes, PARTY_KEY, "left_semi"
        )
        update = Upsert(
            apply.apply_changes(affected_rows, changes, task, run_time), PARTY_KEY
        )
    return {MASTER: update, REJECTS: rejects}


def build_rejects_upsert(filtered_tables: Tables, attributes: DataFrame) -> Upsert:
    """Build the upsert that quarantines unparseable values of the processed persons and cases.

    It replaces all earlier rejects for those persons and cases, so corrected values are removed.
    ``attributes`` has one row per person, including persons with no active values left.
    """
    persons = filtered_tables["person_attr"]
    cases = filtered_tables["case_attr"]
    processed_keys = union_by_name(
        attributes.select("per_id"), cases.select("case_id").distinct()
    )
    return Upsert(
        find_unparseable_values(persons, cases, attributes),
        ["per_id", "case_id"],
        processed_keys,
    )


@releasing_scratch()
def refresh_master(
    spark: SparkSession,
    source: Source,
    output: str,
    since: datetime | None,
    task: str,
    run_time: datetime,
) -> Store:
    """Apply all changes made at or after ``since`` and write ``organisation``."""
    tables = read_tables(spark, source, *REFRESH_TABLES)
    store = Store(spark, output)
    store.commit(
        build_refresh_update(
            store, filter_to_recent(tables, since), since, task, run_time
        )
    )
    return store


@releasing_scratch()
def refresh_on_schedule(
    spark: SparkSession,
    source: Source,
    output: str,
    first_since: datetime,
    task: str,
    run_time: datetime,
) -> Store:
    """Refresh from the stored watermark and commit the master with ``run_time`` as the new one.

    Staging is read as of ``run_time``, so a later rerun gives the same result.
    The run is a no-op if ``run_time`` is at or before the stored watermark.
    """
    store = Store(spark, output)
    last_run = store.notes.get("run_time")
    since = datetime.fromisoformat(last_run) if last_run else first_since
    if last_run and run_time <= since:
        return store
    tables = read_tables(spark, source, *REFRESH_TABLES)
    for name in CAPTURED_TABLES:
        tables[name] = tables[name].filter(existed_before(run_time, "loadedon"))
    store.commit(
        build_refresh_update(
            store, filter_to_recent(tables, since), since, task, run_time
        ),
        first_since=store.notes.get("first_since", first_since.isoformat()),
        run_time=run_time.isoformat(),
    )
    return store


def load_scheduled_runs(
    spark: SparkSession, output: str
) -> tuple[datetime, dict[datetime, Store]]:
    """Return the initial watermark at ``output`` and each completed run's snapshot by run time."""
    latest, runs = Store(spark, output), {}
    if "first_since" not in latest.notes:
        raise LookupError(f"no scheduled refresh has finished under {output}")
    for snapshot in (
        Store(spark, output, version) for version in range(1, latest.version + 1)
    ):
        if "run_time" in snapshot.notes:
            runs.setdefault(
                datetime.fromisoformat(snapshot.notes["run_time"]), snapshot
            )
    return datetime.fromisoformat(latest.notes["first_since"]), runs


@releasing_scratch()
def catch_up_late_changes(
    spark: SparkSession, source: Source, output: str, task: str, run_time: datetime
) -> Store:
    """Refresh the parties with late-arriving rows that the scheduled runs missed.

    ``output`` must hold a scheduled refresh. All candidates of an affected party are considered,
    late or not. The watermark is unchanged, so scheduled runs resume from the repaired master.
    """
    first_since, runs = load_scheduled_runs(spark, output)
    tables = read_tables(spark, source, *REFRESH_TABLES)
    filtered_tables = filter_to_late_arrivals(tables, [first_since, *runs])
    store = Store(spark, output)
    store.commit(build_refresh_update(store, filtered_tables, None, task, run_time))
    return store


@releasing_scratch()
def upsert_master(
    spark: SparkSession,
    source: Source,
    output: str,
    since: datetime | None,
    task: str,
    run_time: datetime,
) -> Store:
    """Upsert the changes into ``organisation``, recording each row's ``action``."""
    tables = filter_to_recent(read_tables(spark, source, *REFRESH_TABLES), since)
    store = Store(spark, output)
    changes, rejects = compute_changes_and_rejects(tables, since)
    master = apply.upsert_changes(
        load_current_master(store, tables), changes, task, run_time
    )
    store.commit({MASTER: Replace(master), REJECTS: rejects})
    return store


def merge_extracts(
    spark: SparkSession,
    folder: str,
    source: Source,
    output: str,
    since: datetime | None,
    task: str,
    run_time: datetime,
) -> Store:
    """Load the delivered extracts, assign missing party keys and upsert into the master.

    Each step commits to ``output``, which the next step reads. If interrupted, rerun the job.
    """
    load_attribute_extracts(spark, folder, output)
    source = prepend_output_stores(source, output)
    assign_party_keys(
        spark, source, output, read_table(spark, source, MASTER).select(PARTY_KEY)
    )
    return upsert_master(spark, source, output, since, task, run_time)


def load_master_with_identifiers(store: Store) -> DataFrame:
    """Load the master written by ``merge_extracts``, adding ``partyidentifier`` and ``new_key``."""
    parties = store.read("party").select("skpartyidentifier", "partyidentifier")
    assigned = flag_keys(store.read("assigned"), "skpartyidentifier", "new_key")
    keys = parties.join(assigned, "skpartyidentifier", "left")
    keys = keys.withColumnRenamed("skpartyidentifier", "fkpartyidentifier")
    return salted_join(store.read(MASTER), keys, PARTY_KEY, "left").fillna(
        False, "new_key"
    )


@releasing_scratch()
def retire_organisations(spark: SparkSession, source: Source, output: str) -> Store:
    """Move organisations whose business and provider rows are all deleted to ``archive``."""
    tables = read_tables(spark, source, "person", "ref_data", "party", MASTER)
    store = Store(spark, output)
    deleted = materialize(apply.add_match_key(find_deleted_parties(tables)))
    master = tables[MASTER]
    if MASTER in store:
        master = store.read(MASTER, near=deleted).join(deleted, PARTY_KEY, "left_semi")
    retained = master.join(deleted, apply.MATCH_KEY, "left_anti")
    archived = conform_to_schema(master, MASTER).join(deleted, apply.MATCH_KEY)
    store.commit(
        {
            MASTER: Upsert(retained, PARTY_KEY, retired=deleted),
            ARCHIVE: Append(archived),
        }
    )
    return store


@releasing_scratch()
def update_registrations(spark: SparkSession, source: Source, output: str) -> Store:
    """Update the registration numbers in ``organisation``, recording each row's ``outcome``.

    Editing a number does not mark a business as changed, so the refresh alone never picks it up.
    A party with multiple numbers keeps its old one; the candidates are written to
    ``ambiguous_registrations``.
    """
    tables = read_tables(spark, source, "person_child", "party", MASTER)
    store = Store(spark, output)
    field = "businessregistrationnumber"
    pairs = resolve_keys(
        get_registrations(tables["person_child"]), tables["party"], "per_id"
    )
    pairs = materialize(pairs)
    candidates = materialize(
        pairs.groupBy("fkpartyidentifier").agg(
            F.max(field).alias(field), count("*").alias("numbers")
        )
    )
    ambiguous = pairs.join(
        candidates.filter(col("numbers") > 1), "fkpartyidentifier", "left_semi"
    )
    master = apply.apply_registrations(load_current_master(store, tables), candidates)
    store.commit(
        {MASTER: Replace(master), "ambiguous_registrations": Replace(ambiguous)}
    )
    return store
