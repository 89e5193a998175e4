"""Properties of the load over the generated staging table."""

import tempfile

import pytest
from pyspark.sql import functions as F

from forecourt.operators.pipeline import FACT_TABLE, full_refresh, run_incremental_load
from forecourt.operators.storage import Warehouse
from forecourt.plans.gold import fact_with_natural_keys
from forecourt.schema import DIMENSIONS
from forecourt.sources.tables import read_staging

FACT_VIEW = ["Branch_ID", "BranchName", "Dealer_ID", "DealerName", "Date_ID", "Model_ID", "model_category", "Revenue", "Units_Sold", "RevPerUnit"]


def warehouse(spark):
    root = tempfile.mkdtemp(prefix="forecourt-prop-")
    return Warehouse(spark, root, namespace=root.rsplit("/", 1)[-1])


def star_by_natural_keys(wh):
    dims = {spec.name: wh.read_gold(spec.table) for spec in DIMENSIONS}
    fact = fact_with_natural_keys(wh.read_gold(FACT_TABLE), dims).select(*FACT_VIEW)
    members = {
        spec.name: sorted(
            (tuple(r) for r in dims[spec.name].drop(spec.surrogate_key).collect()), key=repr
        )
        for spec in DIMENSIONS
    }
    return sorted((tuple(r) for r in fact.collect()), key=repr), members


@pytest.mark.parametrize("split", ["DT00400", "DT01500"])
def test_two_loads_equal_one_full_refresh(spark, sf0001, split):
    staging = read_staging(spark, sf0001)
    split_loads = warehouse(spark)
    run_incremental_load(split_loads, staging.where(F.col("Date_ID") <= split))
    run_incremental_load(split_loads, staging)
    refreshed = warehouse(spark)
    full_refresh(refreshed, staging)
    assert star_by_natural_keys(split_loads) == star_by_natural_keys(refreshed)


def test_keys_are_dense_and_unique(spark, sf0001):
    wh = warehouse(spark)
    staging = read_staging(spark, sf0001)
    run_incremental_load(wh, staging.where(F.col("Date_ID") <= "DT01000"))
    run_incremental_load(wh, staging)
    for spec in DIMENSIONS:
        keys = sorted(r[0] for r in wh.read_gold(spec.table).select(spec.surrogate_key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_fact_lookup_keeps_every_window_row(spark, sf0001):
    wh = warehouse(spark)
    staging = read_staging(spark, sf0001)
    run_incremental_load(wh, staging)
    valid = staging.where(F.col("Date_ID").rlike(r"^DT[0-9]{5}\z")).count()
    assert wh.read_gold(FACT_TABLE).count() == valid
