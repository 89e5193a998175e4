"""The incremental load over two small hand-made batches, and its edge cases.

All rows are made up for the test.
"""

import tempfile

import pytest
from pyspark.sql import functions as F
from forecourt.operators.pipeline import FACT_TABLE, run_incremental_load
from forecourt.operators.storage import Warehouse
from forecourt.operators.watermarks import GOLD, last_values
from forecourt.plans.reports import units_by_year_branch_of
from forecourt.schema import BRANCH, DEALER, DIMENSIONS, SALES_SCHEMA

BATCH_1 = [
    ("BR0002", "DLR0002", "Alp-M1", 900, 3, "DT00001", 30, 12, 2021, "North Yard", "Oak, Elm Cars", "Alpha"),
    ("BR0004", "DLR0004", "Bet-M2", 1000, 4, "DT00001", 31, 12, 2021, "South Yard", "Pine Cars", "Beta"),
    ("BR0002", "DLR0004", "Alp-M1", 500, 1, "DT00002", 1, 1, 2022, "North Yard", "Pine Cars", "Alpha"),
]
# A rename, new IDs sorting before old ones (one model without a hyphen), zero
# units with a two-hyphen model, and a late correction at the watermark.
BATCH_2 = [
    ("BR0002", "DLR0002", "Alp-M1", 700, 2, "DT00003", 2, 1, 2022, "North Depot", "Oak, Elm Cars", "Alpha"),
    ("BR0001", "DLR0001", "GAMMA7", 1200, 5, "DT00003", 2, 1, 2022, "East Yard", "Ash Cars", "Gamma"),
    ("BR0004", "DLR0004", "Bet-M2-X", 400, 0, "DT00004", 3, 1, 2022, "South Yard", "Pine Cars", "Beta"),
    ("BR0002", "DLR0004", "Alp-M1", 800, 2, "DT00002", 1, 1, 2022, "North Depot", "Pine Cars", "Alpha"),
]


def new_warehouse(spark):
    root = tempfile.mkdtemp(prefix="forecourt-golden-")
    return Warehouse(spark, root, namespace=root.rsplit("/", 1)[-1])


def rows_of(wh, table):
    return sorted(tuple(r) for r in wh.read_gold(table).collect())


@pytest.fixture(scope="module")
def loaded(spark):
    wh = new_warehouse(spark)
    run_incremental_load(wh, spark.createDataFrame(BATCH_1, SALES_SCHEMA))
    assert last_values(wh.read_log()) == {"bronze": "DT00002", "gold": "DT00002"}
    staging = spark.createDataFrame(BATCH_1 + BATCH_2, SALES_SCHEMA)
    run_incremental_load(wh, staging)
    return wh, staging


def test_final_star(loaded):
    wh, _ = loaded
    assert last_values(wh.read_log())[GOLD] == "DT00004"
    assert rows_of(wh, "dim_branch") == [
        ("BR0001", "East Yard", 3),
        ("BR0002", "North Depot", 1),
        ("BR0004", "South Yard", 2),
    ]
    assert rows_of(wh, "dim_dealer") == [
        ("DLR0001", "Ash Cars", 3),
        ("DLR0002", "Oak, Elm Cars", 1),
        ("DLR0004", "Pine Cars", 2),
    ]
    assert rows_of(wh, "dim_model") == [
        ("Alp-M1", "Alp", 1),
        ("Bet-M2", "Bet", 2),
        ("Bet-M2-X", "Bet", 3),
        ("GAMMA7", "GAMMA7", 4),
    ]
    assert rows_of(wh, "dim_date") == [("DT00001", 1), ("DT00002", 2), ("DT00003", 3), ("DT00004", 4)]


def test_fact_rows(loaded):
    wh, _ = loaded
    got = {(r.Revenue, r.Units_Sold, r.RevPerUnit, r.dim_branch_key, r.dim_dealer_key, r.dim_date_key, r.dim_model_key) for r in wh.read_gold(FACT_TABLE).collect()}
    assert got == {
        (900, 3, 300.0, 1, 1, 1, 1),
        (1000, 4, 250.0, 2, 2, 1, 2),
        (500, 1, 500.0, 1, 2, 2, 1),
        (700, 2, 350.0, 1, 1, 3, 1),
        (1200, 5, 240.0, 3, 3, 3, 4),
        (400, 0, None, 2, 2, 4, 3),
    }


def test_report_over_silver(loaded):
    wh, _ = loaded
    silver_rows = wh.read_layer("silver")
    got = [tuple(r) for r in units_by_year_branch_of(silver_rows).collect()]
    assert got == [
        (2021, "South Yard", 4),
        (2021, "North Yard", 3),
        (2022, "East Yard", 5),
        (2022, "North Depot", 2),
        (2022, "North Yard", 1),
        (2022, "South Yard", 0),
    ]


def test_rerun_changes_nothing(loaded):
    wh, staging = loaded
    before = {t: rows_of(wh, t) for t in ["dim_branch", "dim_dealer", "dim_model", "dim_date", FACT_TABLE]}
    versions = {t: wh.current_version(t) for t in before}
    report = run_incremental_load(wh, staging)
    assert report.gold is None and report.bronze is None
    assert {t: wh.current_version(t) for t in before} == versions
    assert {t: rows_of(wh, t) for t in before} == before


def test_latest_name_wins_and_null_name_overwrites(spark):
    wh = new_warehouse(spark)
    first = [
        ("BR1", "D1", "A-M1", 1, 1, "DT00001", 1, 1, 2020, "Old", "Dealer", "A"),
        ("BR1", "D1", "A-M1", 1, 1, "DT00002", 1, 1, 2020, "Newer", "Dealer", "A"),
        ("BR1", "D1", "A-M1", 1, 1, "DT00002", 1, 1, 2020, "Newest", "Dealer", "A"),
    ]
    run_incremental_load(wh, spark.createDataFrame(first, SALES_SCHEMA))
    assert rows_of(wh, "dim_branch") == [("BR1", "Newest", 1)]
    second = first + [("BR1", "D1", "A-M1", 1, 1, "DT00003", 1, 1, 2020, None, "Dealer", "A")]
    run_incremental_load(wh, spark.createDataFrame(second, SALES_SCHEMA))
    assert rows_of(wh, "dim_branch") == [("BR1", None, 1)]


def test_empty_batch_changes_nothing(spark):
    wh = new_warehouse(spark)
    run_incremental_load(wh, spark.createDataFrame(BATCH_1, SALES_SCHEMA))
    log_rows = wh.read_log().count()
    versions = {spec.table: wh.current_version(spec.table) for spec in DIMENSIONS}
    bad_codes = [("BR9", "D9", "Z-M1", 1, 1, "dt00009", 1, 1, 2020, "X", "Y", "Z")]
    run_incremental_load(wh, spark.createDataFrame(BATCH_1 + bad_codes, SALES_SCHEMA))
    assert wh.read_log().count() == log_rows
    assert {spec.table: wh.current_version(spec.table) for spec in DIMENSIONS} == versions


def test_keys_do_not_depend_on_partitioning(spark):
    from forecourt.operators.keys import assign_dense_keys

    ids = spark.range(0, 5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000).alias("k"))
    want = {f"K{i:05d}": i + 11 for i in range(5000)}
    for parts in (1, 4, 17):
        got = assign_dense_keys(ids.repartition(parts), "k", 11, "key", num_partitions=parts)
        assert {r.k: r.key for r in got.collect()} == want


def test_branch_and_dealer_specs_name_their_columns():
    assert BRANCH.columns == ["Branch_ID", "BranchName", "dim_branch_key"]
    assert DEALER.columns == ["Dealer_ID", "DealerName", "dim_dealer_key"]


def test_bad_ids_can_be_quarantined(spark):
    wh = new_warehouse(spark)
    good = [
        ("BR000001", "DLR0000001", "Abc-M1", 100, 1, "DT00001", 1, 1, 2020, "North", "Oak", "Abc"),
        ("BR000002", "DLR0000002", "Abc-M2", 200, 2, "DT00002", 2, 1, 2020, "South", "Elm", "Abc"),
    ]
    bad = ("branch-7", "DLR-12", "Abc M 1", 150, 1, "DT00002", 2, 1, 2020, "West", "Fir", "Abc")
    run_incremental_load(wh, spark.createDataFrame(good + [bad], SALES_SCHEMA), quarantine_bad_ids=True)
    held = spark.read.parquet(wh.quarantine_path("bad_ids")).collect()
    assert [r.Branch_ID for r in held] == ["branch-7"]
    assert {r.Branch_ID for r in wh.read_gold("dim_branch").collect()} == {"BR000001", "BR000002"}
    assert wh.read_gold(FACT_TABLE).count() == 2
