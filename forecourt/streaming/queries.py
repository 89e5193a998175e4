"""Stream queries over the given tables.

The given tables are static, so each query first lays them out as a landing
folder of arriving files (the steps below), then runs the library's stream
job over that folder, runs it a second time to show a restart neither skips
nor repeats a file, and returns the job's output. The files are a backlog: each
micro-batch takes a fixed share of them, so that their number, and with it
what every batch costs besides its rows, doesn't grow with the backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import checkpoint_dir, new_run_dir
from forecourt.plans.loads import open_warehouse, published_fact_with_ids
from forecourt.schema import DIMENSIONS, SALES_COLUMNS
from forecourt.sources.tables import read_drop_lines, read_staging
from forecourt.streaming import jobs

RECORD_COLUMNS = ["file_name", "line_no", *SALES_COLUMNS]
#: In how many micro-batches a backlog is worked off, at most.
BACKLOG_BATCHES = 6


def _in_order(spark: SparkSession, rows: DataFrame, landing: str, order: list[str], rows_per_file: int) -> int:
    """Write rows as files in the given order, none of them sharing a value of it; their times tell the order.

    Returns how many files a micro-batch should take.
    """
    rows.repartitionByRange(max(2, rows.count() // rows_per_file), *order).write.parquet(landing)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted(fs.listStatus(path), key=lambda s: s.getPath().getName())
    for i, status in enumerate(files):
        fs.setTimes(status.getPath(), status.getModificationTime() // 1000 * 1000 - 1_000_000_000 + i * 1000, -1)
    return -(-len(files) // BACKLOG_BATCHES)


def land_drop_files(spark: SparkSession, tables_dir: str, landing: str) -> int:
    """Write the landed lines as files that each hold whole CSV files, in landing order."""
    lines = read_drop_lines(spark, tables_dir).select("file_name", "line_no", "line", "landed_at")
    return _in_order(spark, lines, landing, ["landed_at", "file_name"], 100_000)


def land_staging(spark: SparkSession, tables_dir: str, landing: str) -> int:
    """Write the staged rows as files of date-code ranges, oldest first."""
    return _in_order(spark, read_staging(spark, tables_dir), landing, ["Date_ID"], 500_000)


def _twice(start) -> None:
    for _ in range(2):
        start().awaitTermination()


def drop_file_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-ingest")
    files = land_drop_files(spark, tables_dir, f"{root}/landing")
    _twice(
        lambda: jobs.ingest_drop_files(
            jobs.drop_line_stream(spark, f"{root}/landing", files),
            f"{root}/bronze",
            f"{root}/quarantine",
            f"{root}/checkpoint",
        )
    )
    return spark.read.parquet(f"{root}/bronze").select(*RECORD_COLUMNS)


def streaming_late_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-late")
    files = land_drop_files(spark, tables_dir, f"{root}/landing")
    _twice(
        lambda: jobs.ingest_drop_files(
            jobs.drop_line_stream(spark, f"{root}/landing", files),
            f"{root}/bronze",
            f"{root}/quarantine",
            f"{root}/checkpoint",
            late_after_days=14,
            late_path=f"{root}/late",
        )
    )
    return jobs.late_records(spark, f"{root}/late")


def streaming_record_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-dedup")
    files = land_drop_files(spark, tables_dir, f"{root}/landing")
    _twice(
        lambda: jobs.dedup_records(jobs.drop_line_stream(spark, f"{root}/landing", files), f"{root}/out", f"{root}/checkpoint")
    )
    return jobs.deduplicated_records(spark, f"{root}/out")


def streaming_units_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "stream-units")
    files = land_staging(spark, tables_dir, f"{root}/landing")
    _twice(
        lambda: jobs.units_report(jobs.staging_stream(spark, f"{root}/landing", files), f"{root}/out", f"{root}/checkpoint")
    )
    return jobs.current_units_report(spark, f"{root}/out")


def staging_stream_gold_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    wh = open_warehouse(spark, tables_dir, "stream-gold", dims=DIMENSIONS, fact=True)
    landing = f"{wh.root}/landing"
    files = land_staging(spark, tables_dir, landing)
    _twice(lambda: jobs.upsert_gold_stream(jobs.staging_stream(spark, landing, files), wh, f"{wh.root}/stream-checkpoint"))
    return published_fact_with_ids(wh)
