"""A load stopped after any write, then rerun, ends as a clean run does.

The rows are the made-up two-batch scenario of test_golden.
"""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from forecourt.operators import pipeline
from forecourt.operators.pipeline import FACT_TABLE, full_refresh, run_incremental_load
from forecourt.operators.storage import Warehouse
from forecourt.plans.loads import published_fact_with_ids
from forecourt.schema import FACT_KEYS, SALES_SCHEMA
from test_golden import BATCH_1, BATCH_2

TABLES = ["dim_branch", "dim_dealer", "dim_model", "dim_date", FACT_TABLE]


class Stop(Exception):
    pass


def new_warehouse(spark):
    root = tempfile.mkdtemp(prefix="forecourt-restart-")
    return Warehouse(spark, root, namespace=root.rsplit("/", 1)[-1])


def state(wh):
    tables = {t: sorted(tuple(r) for r in wh.read_gold(t).collect()) for t in TABLES}
    marks = pipeline.last_values(wh.read_log())
    bronze = sorted(tuple(r) for r in wh.read_layer("bronze").drop("batch_id").collect())
    return tables, marks, bronze


def two_loads(spark, wh):
    run_incremental_load(wh, spark.createDataFrame(BATCH_1, SALES_SCHEMA))
    run_incremental_load(wh, spark.createDataFrame(BATCH_1 + BATCH_2, SALES_SCHEMA))


@pytest.fixture(scope="module")
def clean(spark):
    wh = new_warehouse(spark)
    two_loads(spark, wh)
    return state(wh)


# Writes of the second load, in order: bronze batch, bronze mark, silver batch,
# four dimensions and the fact, the star they make up, the gold mark.
STOPS = range(10)


@pytest.fixture(scope="module")
def first(spark):
    """A warehouse after the first batch."""
    wh = new_warehouse(spark)
    run_incremental_load(wh, spark.createDataFrame(BATCH_1, SALES_SCHEMA))
    return wh


def stopped_load(spark, first, monkeypatch, stop_after, load):
    """A copy of ``first`` after a ``load`` that stopped right after one of its writes."""
    wh = new_warehouse(spark)
    shutil.copytree(first.root, wh.root, dirs_exist_ok=True)
    writes = iter(range(100))

    def counting(original):
        def wrapper(self, *args, **kwargs):
            result = original(self, *args, **kwargs)
            if next(writes) == stop_after:
                raise Stop
            return result

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("write_batch", "append_log", "write_part", "publish"):
            patch.setattr(Warehouse, name, counting(getattr(Warehouse, name)))
        with pytest.raises(Stop):
            load(wh, spark.createDataFrame(BATCH_1 + BATCH_2, SALES_SCHEMA))
    return wh


@pytest.mark.parametrize("stop_after", STOPS)
def test_stop_and_rerun(spark, first, clean, monkeypatch, stop_after):
    wh = stopped_load(spark, first, monkeypatch, stop_after, run_incremental_load)
    run_incremental_load(wh, spark.createDataFrame(BATCH_1 + BATCH_2, SALES_SCHEMA))
    assert state(wh) == clean


@pytest.mark.parametrize("stop_after", [2, 6, 7, 8, 9])
def test_rows_that_arrive_after_a_stop(spark, first, monkeypatch, stop_after):
    same_day = ("BR0009", "DLR0009", "Alp-M9", 300, 1, "DT00004", 3, 1, 2022, "New Yard", "Fir Cars", "Alpha")
    later = [("BR0002", "DLR0009", "Alp-M1", n, 1, "DT00005", 4, 1, 2022, "North Depot", "Fir Cars", "Alpha") for n in (1, 2)]
    wh = stopped_load(spark, first, monkeypatch, stop_after, run_incremental_load)
    run_incremental_load(wh, spark.createDataFrame([*BATCH_1, *BATCH_2, same_day, *later], SALES_SCHEMA))
    fact = wh.read_gold(FACT_TABLE)
    assert fact.dropna(subset=FACT_KEYS).count() == fact.count()
    # Once the star is published with DT00004, its other rows are late.
    published = stop_after >= STOPS[-2]
    assert sorted(r.Revenue for r in fact.collect()) == sorted([900, 1000, 500, 700, 1200, 400, 1, 2] + [300] * (not published))
    dealer = wh.read_gold("dim_dealer").where("Dealer_ID = 'DLR0009'").first().dim_dealer_key
    assert fact.where(F.col("dim_dealer_key") == dealer).count() == 3 - published


@pytest.mark.parametrize("stop_after", [1, 5, 6])
def test_stopped_refresh_keeps_the_star(spark, first, monkeypatch, stop_after):
    wh = stopped_load(spark, first, monkeypatch, stop_after, full_refresh)
    if stop_after < 5:  # four dimensions and the fact are written, the star isn't
        assert state(wh)[0] == state(first)[0]
    run_incremental_load(wh, spark.createDataFrame(BATCH_1 + BATCH_2, SALES_SCHEMA))
    names = published_fact_with_ids(wh)
    assert sorted((r.Dealer_ID, r.Revenue) for r in names.collect())[:2] == [("DLR0001", 1200), ("DLR0002", 700)]


def test_a_load_leaves_other_dates_alone(spark):
    wh = new_warehouse(spark)
    run_incremental_load(wh, spark.createDataFrame(BATCH_1, SALES_SCHEMA))
    first = wh.current_version(FACT_TABLE)[1]
    run_incremental_load(wh, spark.createDataFrame(BATCH_1 + BATCH_2, SALES_SCHEMA))
    parts = wh.current_version(FACT_TABLE)[1]
    assert len(parts) == 2 and set(first) < set(parts)


def test_tables_by_name_in_a_new_session(spark):
    wh = new_warehouse(spark)
    two_loads(spark, wh)
    later = Warehouse(spark.newSession(), wh.root, wh.namespace + "_later")
    later.ensure_namespaces()
    for store in (wh, later):
        assert store.spark.table(store.table_name("silver", "sales")).count() == wh.read_layer("silver").count() == 6
        for table in TABLES:
            assert sorted(map(tuple, store.spark.table(store.table_name("gold", table)).collect())) == state(wh)[0][table]
    full_refresh(wh, spark.createDataFrame(BATCH_1 + BATCH_2, SALES_SCHEMA))
    assert spark.table(wh.table_name("silver", "sales")).count() == 7
    assert spark.table(wh.table_name("gold", FACT_TABLE)).count() == 7
