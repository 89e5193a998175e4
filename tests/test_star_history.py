"""Version comparisons, repairs, load checks and the daily load, on given and on made-up tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from forecourt.operators.pipeline import FACT_TABLE
from forecourt.operators.storage import Warehouse
from forecourt.plans import  repairs, versions
from forecourt.plans.loads import open_warehouse
from forecourt.schema import BRANCH, DIMENSIONS, FACT_SCHEMA, dimension_schema
from forecourt.sources.tables import read_staging


def test_repairs_change_nothing_the_second_time(spark, odd):
    wh = open_warehouse(spark, odd, "repair-twice", dims=DIMENSIONS, fact=True)
    rows = wh.read_gold(FACT_TABLE).count()
    repairs.repair_star(wh)
    assert repairs.repair_star(wh).isEmpty() and wh.read_gold(FACT_TABLE).count() == rows
    staging = read_staging(spark, odd)
    repairs.backfill_late_sales(wh, staging)
    version = wh.star().version
    repairs.backfill_late_sales(wh, staging)
    assert wh.star().version == version


def test_repair_repoints_facts(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), namespace="repair_small")
    branches = [("A", "x", 1), ("A", "y", 2), (None, "z", 3), ("B", "b", 4), ("C", "c", 4), ("C", "c", 5)]
    facts = [(10, 1, 10.0, key, 1, 1, 1) for key in (1, 2, 2, 3, 4, 5, 9, None)]
    tables = {s.table: wh.write_part(s.table, spark.createDataFrame([], dimension_schema(s))) for s in DIMENSIONS}
    tables[BRANCH.table] = wh.write_part(BRANCH.table, spark.createDataFrame(branches, dimension_schema(BRANCH)))
    wh.publish(tables | {FACT_TABLE: wh.write_part(FACT_TABLE, spark.createDataFrame(facts, FACT_SCHEMA))})
    removed = repairs.repair_star(wh).collect()
    assert sorted(map(tuple, removed), key=lambda r: r[2]) == [("branch", "A", 2, 1, 2), ("branch", None, 3, None, 1)]
    found = [r.dim_branch_key for r in wh.read_gold(FACT_TABLE).collect()]
    assert sorted(found, key=lambda k: k or 0) == [None, None, 1, 1, 1, 4, 5, 9]
    assert sorted(r.dim_branch_key for r in wh.read_gold(BRANCH.table).collect()) == [1, 4, 4, 5]


def test_fact_changes_pair_each_row_once(spark):
    def fact(*rows):
        return spark.createDataFrame([(revenue, 1, float(revenue), 1, 1, day, None) for revenue, day in rows], FACT_SCHEMA)

    found = versions.fact_changes(fact((5, 1), (5, 1), (6, 1), (7, None)), fact((5, 1), (8, 1), (9, 2)))
    assert sorted(map(tuple, found.select(F.coalesce("dim_date_key", F.lit(0)), "inserted", "replaced", "kept", "deleted").collect())) == [
        (0, 0, 0, 0, 1), (1, 0, 1, 1, 1), (2, 1, 0, 0, 0),
    ]
