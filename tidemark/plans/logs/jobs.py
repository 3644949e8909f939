"""Jobs that load raw log files or delivered lines into tables of log records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from tidemark.plans.logs.records import (
    RECORD_FIELDS,
    classify_lines,
    assemble_records,
    with_detail,
)
from tidemark.plans.logs.server_log import ASSEMBLED_LOG_TABLE, RawLog
from tidemark.sources.deliveries import LEDGER, find_pending_delivery
from tidemark.sources.scratch import releasing_scratch
from tidemark.sources.store import Replace, Store, Upsert
from tidemark.sources.tables import Source, read_table
from tidemark.sources.text_files import add_line_position, read_lines, get_relative_path

RECORDS = "records"


def fold_logs(spark: SparkSession, source: Source, output: str) -> Store:
    """Assemble delivered lines into records and save them for the log queries to reuse.

    Each run overwrites the ``folded_log`` table. Late-arriving lines are not included until
    the next run.
    """
    log = RawLog(read_table(spark, source, "server_log"))
    store = Store(spark, output)
    store.commit({ASSEMBLED_LOG_TABLE: Replace(log.records("layout", *RECORD_FIELDS))})
    return store


@releasing_scratch()
def ingest_logs(
    spark: SparkSession,
    folder: str,
    output: str,
    log_name: Callable[[Column], Column] = lambda path: path,
) -> Store:
    """Incrementally load log files from a folder and its subfolders into the ``records`` table.

    Previously loaded files are skipped unless modified, in which case their records are replaced.
    Each log is identified by its relative path, optionally transformed by ``log_name``. Spark
    cannot read files whose names start with a dot or an underscore, so such files fail the job.
    """
    store = Store(spark, output)
    delivery = find_pending_delivery(store, folder)
    if delivery.count or LEDGER not in store:
        name = log_name(get_relative_path(spark, col("file"), folder))
        log_files = delivery.files.select("file", name.alias("log_file"))
        lines = add_line_position(delivery.recent_rows(read_lines(spark, folder))).join(
            log_files, "file"
        )
        records = with_detail(
            assemble_records(classify_lines(lines), RECORD_FIELDS)
        ).drop("position")
        ledger_upsert = Upsert(delivery.files, ["file"])
        store.commit(
            {
                RECORDS: Upsert(records, ["log_file"], retired=log_files),
                LEDGER: ledger_upsert,
            }
        )
    return store
