"""Structured Streaming jobs over landed files and staged rows.

Sources are Spark file streams over a landing folder (each landed CSV file
arrives as whole lines in one Parquet file, so a micro-batch holds whole
files). Every job keeps its progress in a checkpoint folder: a restart reads
each input file exactly once. Outputs are written per micro-batch with
dynamic partition overwrite keyed by the batch id, so a batch replayed after
a failure replaces its own output instead of duplicating it.

Stateful jobs (record dedup, the units report) keep their per-key state in
Spark's checkpointed state store. The dedup passes each record on once; the
units report emits changed keys, and the latest row per key is current.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from forecourt.functions.columns import utc_date
from forecourt.functions.csv_lines import parse_lines
from forecourt.operators.pipeline import load_gold, load_marks, write_silver_batch
from forecourt.operators.storage import Warehouse, write_partition
from forecourt.operators.watermarks import GOLD, LoadWindow, current_value, window_filter
from forecourt.plans.quality import sale_date
from forecourt.schema import DROP_LINE_SCHEMA, SALES_COLUMNS, SALES_SCHEMA

RECORD_COLUMNS = ["file_name", "line_no", *SALES_COLUMNS]
LATE_COLUMNS = ["file_name", "line_no", "Date_ID", "sale_date", "landed_at", "late_days"]


def drop_line_stream(spark: SparkSession, landing_path: str, files_per_batch: int = 1) -> DataFrame:
    """Landed CSV lines as a stream, whole files per micro-batch."""
    return spark.readStream.schema(DROP_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_path)


def staging_stream(spark: SparkSession, staging_path: str, files_per_batch: int = 1) -> DataFrame:
    """Staged sales rows as a stream."""
    return spark.readStream.schema(SALES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(staging_path)


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    write_partition(df, path, "batch_id", batch_id)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> StreamingQuery:
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def late_days() -> Column:
    return F.datediff(utc_date("landed_at"), F.col("sale_date"))


def ingest_drop_files(
    lines: DataFrame, bronze_path: str, quarantine_path: str, checkpoint: str, late_after_days: int | None = None,
    late_path: str | None = None,
) -> StreamingQuery:
    """Parse landed files as they arrive: records to bronze, malformed lines to quarantine.

    With ``late_after_days`` set, records whose sale date lies more than that
    many days before landing go to ``late_path`` instead of bronze.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        try:
            recs = parsed.where(F.col("kind") == "record")
            if late_after_days is not None:
                recs = recs.withColumn("sale_date", sale_date()).withColumn("late_days", late_days())
                is_late = F.coalesce(F.col("late_days") > late_after_days, F.lit(False))
                _write_partition(recs.where(is_late).select(*LATE_COLUMNS), late_path, batch_id)
                recs = recs.where(~is_late)
            _write_partition(recs.select(*RECORD_COLUMNS), bronze_path, batch_id)
            rejected = parsed.where(F.col("kind") == "rejected").select("file_name", "line_no", "line", "reason")
            _write_partition(rejected, quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    return _run(lines, handle, checkpoint)


def late_records(spark: SparkSession, late_path: str) -> DataFrame:
    """The records that ``ingest_drop_files`` has held back as late."""
    schema = "file_name string, line_no int, Date_ID string, sale_date date, landed_at timestamp, late_days int"
    return spark.read.schema(schema).parquet(late_path).select(*LATE_COLUMNS)


def dedup_records(lines: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Pass each distinct record on once, when it is first seen, and count its repeats.

    Records are equal when all 12 sales fields are equal (NULL equal to NULL);
    the first occurrence is the least (landed_at, file_name, line_no) of the
    micro-batch that brings it. ``records`` under ``out_path`` never holds a
    record twice; ``repeats`` has the new count of records that came again.
    """
    # The time is that of the micro-batch, also when it is replayed.
    recs = parse_lines(lines).where(F.col("kind") == "record").withColumn("seen_at", F.current_timestamp())
    agg = recs.groupBy(*SALES_COLUMNS).agg(
        F.min(F.struct("landed_at", "file_name", "line_no")).alias("first"),
        F.count(F.lit(1)).alias("n_seen"),
        (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = batch.where("is_new").select("first.file_name", "first.line_no", *SALES_COLUMNS, "n_seen")
            _write_partition(new, f"{out_path}/records", batch_id)
            _write_partition(batch.where("NOT is_new").select(*SALES_COLUMNS, "n_seen"), f"{out_path}/repeats", batch_id)
        finally:
            batch.unpersist()

    return _run(agg, handle, checkpoint, mode="update")


def deduplicated_records(spark: SparkSession, out_path: str) -> DataFrame:
    """What ``dedup_records`` has passed on, with how often each record was seen until now."""
    schema = StructType([*DROP_LINE_SCHEMA[:2], *SALES_SCHEMA, StructField("n_seen", LongType())])
    both = [spark.read.schema(schema).parquet(f"{out_path}/{part}").select(*schema.names) for part in ("records", "repeats")]
    found = both[0].unionByName(both[1]).groupBy(*SALES_COLUMNS).agg(*[F.max(c).alias(c) for c in ("file_name", "line_no", "n_seen")])
    return found.select(*RECORD_COLUMNS, "n_seen")


def units_report(rows: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Keep units per (Year, BranchName) current as staged rows arrive."""
    agg = rows.groupBy("Year", "BranchName").agg(F.sum("Units_Sold").alias("Total_Units_Sold"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch, out_path, batch_id)

    return _run(agg, handle, checkpoint, mode="update")


def current_units_report(spark: SparkSession, out_path: str) -> DataFrame:
    """The last emitted total of each (Year, BranchName)."""
    rows = spark.read.parquet(out_path)
    return rows.groupBy("Year", "BranchName").agg(F.max_by("Total_Units_Sold", "batch_id").alias("Total_Units_Sold"))


def upsert_gold_stream(rows: DataFrame, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Apply arriving staged rows to the gold star, one micro-batch at a time.

    The stream takes rows with a valid Date_ID above the gold mark at its first
    start, which is kept in the checkpoint; later micro-batches may bring more
    rows of dates that earlier ones had. Each is enriched, upserted into the
    four dimensions and merged into the fact. The star is published with the
    number of the stream's last micro-batch, so a replayed one changes nothing.
    Several streams, told apart by the id in their checkpoints, and other loads
    can feed one warehouse.
    """
    marked = f"{checkpoint}/gold_mark"
    if not wh.fs.exists(marked):
        wh.fs.create(marked, load_marks(wh).get(GOLD) or "")
    lower = wh.fs.read(marked) or None

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream = json.loads(wh.fs.read(f"{checkpoint}/metadata"))["id"]
        if wh.star().streams.get(stream, -1) >= batch_id:
            return
        batch = batch.persist()
        try:
            window = LoadWindow(lower, current_value(batch, above=lower))
            if not window.empty:
                silver_rows = write_silver_batch(wh, window_filter(batch, window), f"{stream}-{batch_id}")
                load_gold(wh, silver_rows, window.upper, {stream: batch_id})
        finally:
            batch.unpersist()

    return _run(rows, handle, checkpoint)
