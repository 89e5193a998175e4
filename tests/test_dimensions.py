"""The latest name of each member."""

import random

from forecourt.operators.dimensions import incoming_members, names_by_date
from forecourt.schema import DEALER

SCHEMA = "Dealer_ID string, DealerName string, Date_ID string"


def test_latest_names_whatever_the_dates(spark):
    rng = random.Random(5)
    dates = [None, "", "DT", "DT00001", "DT00009", "DT00010", "DT99999", "DT000100", "DT1234x", "dt00011", "EU00001"]
    rows = [(rng.choice([None, *"abcdefgh"]), rng.choice([None, "", "x", "y", "Z"]), rng.choice(dates[: rng.randint(1, 11)])) for _ in range(120)]
    lowest_first = lambda v: (v is not None, v or "")
    names, latest = {}, {}
    for key, name, date in rows:
        if key is not None:
            names[key, name] = max(names.get((key, name)), date, key=lowest_first)
            latest[key] = max(latest.get(key, (None, None)), (date, name), key=lambda v: tuple(map(lowest_first, v)))
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = names_by_date(df.where("Dealer_ID IS NOT NULL"), "Dealer_ID", "DealerName").collect()
    assert len(found) == len(names)
    assert {(r.Dealer_ID, r.DealerName): r.Date_ID for r in found} == names
    members = incoming_members(df, DEALER).collect()
    assert {r.Dealer_ID: r.DealerName for r in members} == {key: name for key, (_, name) in latest.items()}
    assert len(members) == len(latest)


def test_sales_are_not_sorted_to_find_latest_names(spark, tmp_path):
    spark.createDataFrame([("a", "x", "DT00001")], SCHEMA).write.parquet(f"{tmp_path}/sales")
    members = incoming_members(spark.read.parquet(f"{tmp_path}/sales"), DEALER)
    plan = members._jdf.queryExecution().sparkPlan().toString().split("\n")
    assert "HashAggregate" in [line for line in plan if "Aggregate" in line][-1]
