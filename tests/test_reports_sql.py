"""Staging reports against their expected SQL, on generated and on odd data."""

import pytest
from forecourt.plans import gold, reports

REPORTS = [
    "units_by_year_branch",
    "revenue_by_branch_year",
    "monthly_sales_trend",
    "revenue_by_model_category_year",
    "top_dealers_per_branch",
    "revenue_rollup_category_model",
    "dealers_per_branch_year",
    "new_dealers_per_month",
    "avg_price_by_model",
    "branch_revenue_share",
    "year_over_year_branch_units",
    "model_category_split",
    "silver_build",
]


def test_units_report_order(spark, odd):
    rows = reports.units_by_year_branch(spark, odd).collect()
    key = [
        (
            r.Year is not None,
            r.Year or 0,
            r.Total_Units_Sold is None,
            -(r.Total_Units_Sold or 0),
            r.BranchName is not None,
            (r.BranchName or "").encode(),
        )
        for r in rows
    ]
    assert key == sorted(key)
