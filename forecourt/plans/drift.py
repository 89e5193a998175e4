"""What the source holds by now that the copied layers don't: late, changed and deleted sales.

Both sides are summed up as digests, one for each date code and hash bucket of
its rows. Only rows under digests that differ are then compared in full, so a
check of an unchanged history shuffles digests alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import checkpoint_dir, new_run_dir
from forecourt.functions.columns import is_valid_date_id
from forecourt.operators.watermarks import BRONZE, last_values
from forecourt.schema import SALES_COLUMNS
from forecourt.sources.tables import read_bronze, read_staging, read_watermarks

#: Digests for each date code.
_BUCKETS = 256
_REPORT = ["Year", "BranchName"]


def dated(lower: str | None, upper: str | None) -> Column:
    """Valid date codes above ``lower`` and at most ``upper``; a missing one sets no bound."""
    code = F.col("Date_ID")
    known = is_valid_date_id(code)
    if lower is not None:
        known &= code > F.lit(lower)
    return known if upper is None else known & (code <= F.lit(upper))


def row_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sales rows that two tables hold in different numbers, with ``old_copies`` and ``new_copies``."""
    checkpoint_dir(old.sparkSession)
    columns = [F.col(c) for c in SALES_COLUMNS]
    sides = old.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        new.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    # A hash passes over NULLs; the flags say where they are.
    rows = sides.withColumn("hash", F.xxhash64(*columns, *[c.isNull() for c in columns]))
    rows = rows.withColumn("bucket", F.pmod("hash", F.lit(_BUCKETS)).cast("int"))
    surplus = F.col("new") - F.col("old")
    halves = [F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("hash", 32)]
    digests = rows.groupBy("Date_ID", "bucket").agg(F.sum(surplus).alias("n"), *[F.sum(surplus * h).alias(f"h{i}") for i, h in enumerate(halves)])
    differing = digests.where("n != 0 OR h0 != 0 OR h1 != 0").select(F.col("Date_ID").alias("d"), F.col("bucket").alias("b")).checkpoint()
    found = rows.join(differing, F.col("Date_ID").eqNullSafe(F.col("d")) & (F.col("bucket") == F.col("b")), "left_semi")
    copies = found.groupBy(*SALES_COLUMNS).agg(F.sum("old").alias("old_copies"), F.sum("new").alias("new_copies"))
    return copies.where("old_copies != new_copies")


def bronze_source_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that came late, changed or vanished in the source after their dates were copied to bronze."""
    bronze = read_bronze(spark, tables_dir)
    lower = bronze.agg(F.min("batch_id")).first()[0]
    covered = dated(lower, last_values(read_watermarks(spark, tables_dir)).get(BRONZE))
    found = row_differences(bronze.where(covered), read_staging(spark, tables_dir).where(covered))
    return found.withColumnsRenamed({"old_copies": "bronze_copies", "new_copies": "staging_copies"})


def units_report(rows: DataFrame, copies: Column | None = None) -> DataFrame:
    """Per year and branch name: units sold, the sales that have units, and all sales.

    ``copies`` says how often each row counts, by default once; rows that were
    removed count below 0.
    """
    n = F.lit(1) if copies is None else copies
    return rows.groupBy(*_REPORT).agg(
        F.coalesce(F.sum(F.col("Units_Sold") * n), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(F.col("Units_Sold").isNotNull(), n)), F.lit(0)).cast("long").alias("n_units"),
        F.sum(n).cast("long").alias("n_sales"),
    )


def update_units_report(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored report after adding ``changes``, a report of the rows added and removed since.

    Groups without sales stay as rows of zeros.
    """
    sums = [F.sum(c).alias(c) for c in ("units", "n_units", "n_sales")]
    return stored.unionByName(changes).groupBy(*_REPORT).agg(*sums)


def units_report_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored report over bronze up to date with the source, by the sales removed and added since."""
    folder = new_run_dir(spark, "units-report")
    bronze = read_bronze(spark, tables_dir)
    units_report(bronze).write.parquet(f"{folder}/1")
    stored = spark.read.parquet(f"{folder}/1")

    source = read_staging(spark, tables_dir).where(dated(bronze.agg(F.min("batch_id")).first()[0], None))
    changed = row_differences(bronze, source)
    changes = units_report(changed, F.col("new_copies") - F.col("old_copies"))
    update_units_report(stored, changes).write.parquet(f"{folder}/2")
    updated = spark.read.parquet(f"{folder}/2")

    before = stored.select(*[F.col(c).alias(f"old_{c}") for c in _REPORT], F.when(F.col("n_units") > 0, F.col("units")).alias("Previous_Units"))
    same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in _REPORT]
    return updated.join(before, same[0] & same[1], "left").select(
        *_REPORT, "Previous_Units", F.when(F.col("n_units") > 0, F.col("units")).alias("Total_Units_Sold"), "n_sales"
    )
