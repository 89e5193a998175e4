"""Schemas and star layout of the car-sales warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The sales record in the source system's header order.
SALES_COLUMNS = [
    "Branch_ID",
    "Dealer_ID",
    "Model_ID",
    "Revenue",
    "Units_Sold",
    "Date_ID",
    "Day",
    "Month",
    "Year",
    "BranchName",
    "DealerName",
    "Product_Name",
]

SALES_SCHEMA = T.StructType(
    [
        T.StructField("Branch_ID", T.StringType()),
        T.StructField("Dealer_ID", T.StringType()),
        T.StructField("Model_ID", T.StringType()),
        T.StructField("Revenue", T.LongType()),
        T.StructField("Units_Sold", T.LongType()),
        T.StructField("Date_ID", T.StringType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("BranchName", T.StringType()),
        T.StructField("DealerName", T.StringType()),
        T.StructField("Product_Name", T.StringType()),
    ]
)

SALES_SCHEMA_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_SCHEMA.fields)

# One landed CSV line: the landing zone is presented as a table of lines.
DROP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# The load log: one row per recorded high-water mark.
WATERMARK_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("last_value", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

SILVER_EXTRA = ["model_category", "RevPerUnit"]
SILVER_SCHEMA = T.StructType(
    [*SALES_SCHEMA.fields, T.StructField("model_category", T.StringType()), T.StructField("RevPerUnit", T.DoubleType())]
)

FACT_MEASURES = ["Revenue", "Units_Sold", "RevPerUnit"]


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is cut from the sales record.

    ``attribute`` is the single descriptive column the dimension carries
    (``None`` for the date dimension, which is keys only).
    """

    name: str
    natural_key: str
    attribute: str | None
    surrogate_key: str

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def columns(self) -> list[str]:
        cols = [self.natural_key]
        if self.attribute:
            cols.append(self.attribute)
        cols.append(self.surrogate_key)
        return cols


BRANCH = DimensionSpec("branch", "Branch_ID", "BranchName", "dim_branch_key")
DEALER = DimensionSpec("dealer", "Dealer_ID", "DealerName", "dim_dealer_key")
MODEL = DimensionSpec("model", "Model_ID", "model_category", "dim_model_key")
DATE = DimensionSpec("date", "Date_ID", None, "dim_date_key")

# Order matters: it is the fact table's key column order.
DIMENSIONS = [BRANCH, DEALER, DATE, MODEL]
DIMENSIONS_BY_NAME = {d.name: d for d in DIMENSIONS}

FACT_KEYS = [BRANCH.surrogate_key, DEALER.surrogate_key, DATE.surrogate_key, MODEL.surrogate_key]
FACT_COLUMNS = FACT_MEASURES + FACT_KEYS

FACT_SCHEMA = T.StructType(
    [
        T.StructField("Revenue", T.LongType()),
        T.StructField("Units_Sold", T.LongType()),
        T.StructField("RevPerUnit", T.DoubleType()),
    ]
    + [T.StructField(k, T.LongType()) for k in FACT_KEYS]
)


def dimension_schema(spec: DimensionSpec) -> T.StructType:
    fields = [T.StructField(spec.natural_key, T.StringType())]
    if spec.attribute:
        fields.append(T.StructField(spec.attribute, T.StringType()))
    fields.append(T.StructField(spec.surrogate_key, T.LongType()))
    return T.StructType(fields)
