"""The physical plans have the shape the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

import forecourt.operators.keys as keys
from forecourt.operators.dimensions import incoming_members
from forecourt.plans import gold, pending, reports
from forecourt.schema import BRANCH
from forecourt.sources.tables import read_staging


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_member_extraction_reads_three_columns(spark, sf001):
    plan = incoming_members(read_staging(spark, sf001), BRANCH)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Branch_ID:string,Date_ID:string,BranchName:string>" in plan


def test_report_reads_only_its_columns(spark, sf001):
    plan = executed(reports.units_by_year_branch(spark, sf001))
    assert "ReadSchema: struct<Units_Sold:bigint,Year:int,BranchName:string>" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, d: reports.units_by_year_branch(spark, d),
        lambda spark, d: pending.fact_key_lookup(spark, d),
        lambda spark, d: gold.gold_fact_natural_keys(spark, d),
    ],
)
def test_no_python_in_load_and_report_plans(spark, sf001, build):
    plan = executed(build(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_limit_runs_before_the_shuffle(spark, sf001):
    plan = executed(reports.top_dealers_per_branch(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_members_are_not_keyed_in_one_task(spark):
    members = spark.range(0, 5000).select(F.format_string("M%05d", "id").alias("m"))
    keyed = keys.assign_dense_keys(members, "m", 1, "k", num_partitions=8)
    plan = executed(keyed)
    assert "SinglePartition" not in plan and "Window" not in plan
    assert sorted(r.k for r in keyed.collect()) == list(range(1, 5001))


@pytest.mark.parametrize("build", [gold.gold_revenue_by_branch, gold.gold_units_by_model_category, gold.orphan_fact_keys])
def test_facts_are_summed_before_they_are_joined(spark, sf001, build):
    plan = executed(build(spark, sf001))
    fact = plan[plan.index("Join") :].split("gold_fact_sales")[0]
    assert "HashAggregate" in fact
