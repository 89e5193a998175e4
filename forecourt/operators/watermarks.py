"""High-water marks and the load window.

The load log records, per stage, the highest ``Date_ID`` a run loaded. A run's
window is ``last < Date_ID <= current`` with ``current`` the greatest valid
``Date_ID`` in the source; with no recorded value there is no lower bound.
Late rows at or below the mark and rows with a NULL or invalid ``Date_ID`` are
outside every window.

The bounds are two scalars computed by small aggregates (one over the log, one
over the source's ``Date_ID`` column only) and then applied to the source as
literals, so the comparison reaches the Parquet scan (or the database, for a
JDBC source) as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import is_valid_date_id
from forecourt.schema import WATERMARK_SCHEMA

BRONZE = "bronze"
GOLD = "gold"


@dataclass(frozen=True)
class LoadWindow:
    """Bounds of one load: rows with ``lower < Date_ID <= upper``."""

    lower: str | None
    upper: str | None

    @property
    def empty(self) -> bool:
        return self.upper is None or (self.lower is not None and self.upper <= self.lower)

    def condition(self, column: str = "Date_ID"):
        c = F.col(column)
        if self.upper is None:
            return F.lit(False)
        cond = is_valid_date_id(c) & (c <= F.lit(self.upper))
        if self.lower is not None:
            cond = cond & (c > F.lit(self.lower))
        return cond


def last_values(log: DataFrame) -> dict[str, str | None]:
    """Greatest non-NULL ``last_value`` per stage (the log is run-sized, not data-sized)."""
    rows = (
        log.where(F.col("last_value").isNotNull())
        .groupBy("stage")
        .agg(F.max("last_value").alias("v"))
        .collect()
    )
    return {r["stage"]: r["v"] for r in rows}


def last_value(log: DataFrame, stage: str) -> str | None:
    return last_values(log.where(F.col("stage") == stage)).get(stage)


def current_value(source: DataFrame, column: str = "Date_ID", above: str | None = None) -> str | None:
    """Greatest valid ``Date_ID`` in the source, or only among codes above ``above``.

    A load only needs the newest code when it lies above its mark; with
    ``above`` given, ``Date_ID > above`` is pushed into the scan, so Parquet
    skips row groups whose statistics lie at or below the mark instead of
    reading the whole column on every run. The window that follows is the
    same: when no code lies above the mark it is empty either way.
    """
    rows = source.select(column)
    if above is not None:
        rows = rows.where(F.col(column) > F.lit(above))
    row = rows.where(is_valid_date_id(column)).agg(F.max(column).alias("m")).first()
    return row["m"] if row else None


def window_filter(df: DataFrame, window: LoadWindow, column: str = "Date_ID") -> DataFrame:
    """Rows of the window."""
    return df.where(window.condition(column))


def load_window(source: DataFrame, log: DataFrame, stage: str) -> LoadWindow:
    return LoadWindow(last_value(log, stage), current_value(source))


def watermark_rows(
    spark: SparkSession, log: DataFrame, entries: list[tuple[str, str | None]], now: dt.datetime | None = None
) -> DataFrame:
    """New log rows for ``(stage, value)`` entries, numbered after the log's last run."""
    row = log.agg(F.max("run_id").alias("m")).first()
    start = (row["m"] or 0) if row else 0
    now = now or dt.datetime.now(dt.timezone.utc)
    data = [(start + i + 1, stage, value, now) for i, (stage, value) in enumerate(entries)]
    return spark.createDataFrame(data, WATERMARK_SCHEMA)
