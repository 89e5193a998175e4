"""What the source changed since it was copied, and how the copies catch up."""

import duckdb
import pytest
from forecourt.plans import drift
from forecourt.schema import  SALES_SCHEMA


def sale(branch, revenue, units, date="DT00001", name="North"):
    """A made-up sale."""
    return (branch, None, "A-M1", revenue, units, date, 1, 1, 2020, name, "Dealer", "A")


def test_differences_are_exactly_the_late_changed_and_deleted_rows(spark):
    same = [sale("BR1", 5, None), sale("BR1", None, 5), sale("BR2", 1, 1), sale("BR2", 1, 1), sale(None, 7, 7, None)]
    old = [*same, sale("BR3", 10, 1), sale("BR4", 1, 1), sale("BR5", 2, None)]
    new = [*same, sale("BR3", 11, 1), sale("BR2", 1, 1), sale("BR5", None, 2), sale("BR6", 3, 3, "DT00009")]
    found = drift.row_differences(*(spark.createDataFrame(rows, SALES_SCHEMA) for rows in (old, new))).collect()
    assert sorted((r.Branch_ID, r.Revenue or 0, r.old_copies, r.new_copies) for r in found) == [
        ("BR2", 1, 2, 3), ("BR3", 10, 1, 0), ("BR3", 11, 0, 1), ("BR4", 1, 1, 0), ("BR5", 0, 0, 1), ("BR5", 2, 1, 0), ("BR6", 3, 0, 1),
    ]
