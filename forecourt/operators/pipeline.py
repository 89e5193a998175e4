"""The medallion load: staging -> bronze -> silver -> four dimensions -> fact.

``run_incremental_load`` is the one entry point. Its steps, each safe
to repeat after a stop:

1. Bronze ingest: staging rows above the bronze mark and at most the
   newest valid ``Date_ID`` are written as the bronze partition named after
   the batch's lower bound, then the bronze mark is recorded. A retry writes
   the same partition again and so replaces it.
2. Silver: the gold window (above the gold mark) is enriched and
   written as the silver partition named after the window's lower bound, and
   read back from there, which cuts the lineage for what follows.
3. Gold: the four dimensions are upserted, then the fact is keyed and merged
   on its four keys. Only parts of the fact with the window's date keys are
   read and replaced.
4. The five tables are published together with the window's upper bound, and
   the gold mark is recorded. Until then readers and reruns see the star as it
   was, so a rerun repeats the gold step from there with all rows that are in
   staging by then. A run that finds the published star ahead of the log
   records its mark first, so no batch is merged twice.

The newest ``Date_ID`` is read once per run. An empty window changes nothing
and records nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.dimensions import build_dimension, incoming_members, key_map, upsert_dimension
from forecourt.operators.facts import batch_facts, merge_facts
from forecourt.operators.storage import StaleStarError, Star, Warehouse
from forecourt.operators.watermarks import (
    BRONZE,
    GOLD,
    LoadWindow,
    current_value,
    last_values,
    watermark_rows,
    window_filter,
)
from forecourt.plans.quality import split_bad_ids
from forecourt.plans.reports import silver
from forecourt.schema import DATE, DIMENSIONS, FACT_COLUMNS, FACT_SCHEMA, SALES_COLUMNS, DimensionSpec, dimension_schema

FACT_TABLE = "fact_sales"


@dataclass
class RunReport:
    bronze: LoadWindow | None = None
    gold: LoadWindow | None = None


def ingest_bronze(wh: Warehouse, staging: DataFrame, upper: str | None = None) -> LoadWindow | None:
    """Copy staging rows newer than the bronze mark into bronze; record the new mark.

    ``upper`` is the newest ``Date_ID`` to take; by default, of all.
    """
    log = wh.read_log()
    mark = last_values(log).get(BRONZE)
    window = LoadWindow(mark, upper or current_value(staging, above=mark))
    if window.empty:
        return None
    wh.write_batch("bronze", window_filter(staging, window).select(*SALES_COLUMNS), window.lower)
    wh.append_log(watermark_rows(wh.spark, log, [(BRONZE, window.upper)]))
    return window


def read_batch(wh: Warehouse, layer: str, batch_id: str | None) -> DataFrame:
    df = wh.read_layer(layer)
    return df.where(F.col("batch_id").cast("string").eqNullSafe(F.lit(batch_id).cast("string")))


def write_silver_batch(wh: Warehouse, rows: DataFrame, batch_id: str | None) -> DataFrame:
    """Enrich ``rows`` and replace silver's partition ``batch_id``; return it as stored."""
    wh.write_batch("silver", silver(rows), batch_id)
    return read_batch(wh, "silver", batch_id).drop("batch_id")


def load_dimensions(wh: Warehouse, silver_rows: DataFrame, star: Star) -> dict[str, tuple]:
    """Upsert all four dimensions of ``star`` from ``silver_rows``; by table, what ``publish`` takes.

    Each dimension reads only silver and itself, so the four loads are
    submitted as concurrent Spark jobs; their small stages then share the
    cluster instead of queueing one after another.
    """

    def load(spec: DimensionSpec) -> tuple:
        stored = wh.read_gold(spec.table, dimension_schema(spec), star).select(*spec.columns)
        updated = upsert_dimension(stored, incoming_members(silver_rows, spec), spec)
        return wh.write_part(spec.table, updated.select(*spec.columns))

    return _concurrently(load)


def _concurrently(load: Callable[[DimensionSpec], tuple]) -> dict[str, tuple]:
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        futures = {spec.table: pool.submit(load, spec) for spec in DIMENSIONS}
        return {table: f.result() for table, f in futures.items()}


def load_fact(wh: Warehouse, silver_rows: DataFrame, dims: dict[str, DataFrame], star: Star) -> tuple:
    """Merge the window's sales into the fact of ``star``; what ``publish`` takes.

    Parts without the window's date keys are taken over as they are. Every
    sale of a window has a date key, so facts without one never match.
    """
    key = DATE.surrogate_key
    days = key_map(dims[DATE.name], DATE).join(silver_rows.select(DATE.natural_key).distinct(), DATE.natural_key)
    low, high = days.agg(F.min(key), F.max(key)).first()
    schema, parts = star.tables.get(FACT_TABLE, (FACT_SCHEMA.json(), ()))
    touched = tuple(p for p in parts if p.touches(low, high))
    merged = merge_facts(wh.read_parts(schema, touched).select(*FACT_COLUMNS), batch_facts(silver_rows, dims))
    schema, new = wh.write_part(FACT_TABLE, merged.select(*FACT_COLUMNS), key)
    return schema, (*(p for p in parts if p not in touched), *new)


def build_gold(wh: Warehouse, silver_rows: DataFrame, star: Star) -> dict[str, tuple]:
    """Dimensions first, then the fact, as they follow from ``star``; what ``publish`` takes."""
    tables = load_dimensions(wh, silver_rows, star)
    dims = {spec.name: wh.read_parts(*tables[spec.table]) for spec in DIMENSIONS}
    return tables | {FACT_TABLE: load_fact(wh, silver_rows, dims, star)}


def load_gold(wh: Warehouse, silver_rows: DataFrame, mark: str, streams: dict[str, int] | None = None) -> int:
    """Load gold from ``silver_rows``, publish it, then record the gold mark; returns how many attempts it took.

    When another load has published meanwhile, this one runs again from the
    newest star. The mark never falls behind what is published.
    """
    attempts = 0
    while True:
        attempts += 1
        star = wh.star()
        if streams and all(star.streams.get(s, -1) >= batch for s, batch in streams.items()):
            return attempts
        reached = max(mark, star.mark or "")
        try:
            wh.publish(build_gold(wh, silver_rows, star), reached, star, streams)
        except StaleStarError:
            continue
        wh.append_log(watermark_rows(wh.spark, wh.read_log(), [(GOLD, reached)]))
        return attempts


def load_marks(wh: Warehouse) -> dict[str, str | None]:
    """The recorded marks; a published star whose mark isn't recorded yet gets it now."""
    log = wh.read_log()
    marks = last_values(log)
    published = wh.star().mark
    if published is not None and (marks.get(GOLD) or "") < published:
        wh.append_log(watermark_rows(wh.spark, log, [(GOLD, published)]))
        marks[GOLD] = published
    return marks


def run_incremental_load(wh: Warehouse, staging: DataFrame, quarantine_bad_ids: bool = False) -> RunReport:
    """Take new staging rows through bronze, silver, the dimensions and the fact.

    With ``quarantine_bad_ids`` the window's rows with an ID off its format
    are written to the ``bad_ids`` quarantine (one partition per window)
    instead of being loaded into gold.
    """
    wh.ensure_namespaces()
    report = RunReport()
    marks = load_marks(wh)
    mark = marks.get(GOLD)
    both = [marks.get(BRONZE), mark]
    upper = current_value(staging, above=None if None in both else min(both))
    report.bronze = ingest_bronze(wh, staging, upper) if upper else None
    window = LoadWindow(mark, upper)
    if window.empty:
        return report
    report.gold = window
    rows = window_filter(staging, window)
    if quarantine_bad_ids:
        rows, bad = split_bad_ids(rows)
        wh.write_quarantine("bad_ids", bad, window.lower)
    silver_rows = write_silver_batch(wh, rows, window.lower)
    load_gold(wh, silver_rows, window.upper)
    return report


def full_refresh(wh: Warehouse, staging: DataFrame) -> None:
    """Rebuild silver, the four dimensions and the fact from every valid staging row.

    Keys restart at 1 in natural-key order. Both marks are set to the newest
    valid ``Date_ID`` after everything is published.
    """
    wh.ensure_namespaces()
    upper = current_value(staging)
    rows = window_filter(staging, LoadWindow(None, upper))
    wh.overwrite_silver(silver(rows))
    silver_rows = wh.read_layer("silver").drop("batch_id")

    tables = _concurrently(lambda spec: wh.write_part(spec.table, build_dimension(silver_rows, spec)))
    dims = {spec.name: wh.read_parts(*tables[spec.table]) for spec in DIMENSIONS}
    tables[FACT_TABLE] = wh.write_part(FACT_TABLE, batch_facts(silver_rows, dims).select(*FACT_COLUMNS), DATE.surrogate_key)
    wh.publish(tables, upper)
    if upper is not None:
        wh.append_log(watermark_rows(wh.spark, wh.read_log(), [(BRONZE, upper), (GOLD, upper)]))


def attach_tables(
    wh: Warehouse, log: DataFrame, dims: dict[str, str] | None = None, fact: str | None = None
) -> None:
    """Adopt an existing warehouse state: copy the load log, take gold tables in place.

    ``dims`` maps dimension names to Parquet paths; ``fact`` is the fact's
    path. Tables that don't exist are left out; the first load creates them.
    """
    wh.ensure_namespaces()
    wh.append_log(log)
    tables = {spec.table: (dims[spec.name], None) for spec in DIMENSIONS if dims and spec.name in dims}
    if fact is not None:
        tables[FACT_TABLE] = fact, DATE.surrogate_key
    wh.adopt_gold({t: (path, key) for t, (path, key) in tables.items() if wh.fs.exists(path)}, last_values(log).get(GOLD))
