"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date codes are 'DT' and exactly five ASCII digits; they compare as strings.
DATE_ID_PATTERN = r"^DT[0-9]{5}\z"

# Expected ID formats, matched against the whole value, case significant.
BRANCH_ID_PATTERN = r"^BR[0-9]{6}\z"
DEALER_ID_PATTERN = r"^DLR[0-9]{7}\z"
MODEL_ID_PATTERN = r"^[^-]+-M[0-9]+\z"

# Unicode white space as Java's \p{IsWhite_Space} sees it.
_WS = r"\p{IsWhite_Space}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_date_id(c: str | Column = "Date_ID") -> Column:
    """True for 'DT' + five digits; NULL input gives false."""
    c = _col(c)
    return F.coalesce(c.rlike(DATE_ID_PATTERN), F.lit(False))


def model_category(c: str | Column = "Model_ID") -> Column:
    """Model code up to its first hyphen; the whole code without one.

    A leading hyphen gives the empty string and NULL stays NULL, exactly as
    ``split(code, '-')[0]`` would.
    """
    return F.substring_index(_col(c), "-", 1)


def rev_per_unit(revenue: str | Column = "Revenue", units: str | Column = "Units_Sold") -> Column:
    """Unrounded revenue per unit; NULL for zero units or a NULL operand."""
    return F.try_divide(_col(revenue).cast("double"), _col(units).cast("double"))


def is_blank(c: str | Column) -> Column:
    """Empty or only Unicode white space (false for NULL)."""
    return F.coalesce(_col(c).rlike(rf"^{_WS}*\z"), F.lit(False))


def is_padded(c: str | Column) -> Column:
    """Not blank, with leading or trailing Unicode white space."""
    c = _col(c)
    return F.coalesce(~is_blank(c) & c.rlike(rf"^{_WS}|{_WS}\z"), F.lit(False))


def latest_value(attribute: str, order: str = "Date_ID") -> Column:
    """The attribute on the row with the greatest ``order`` value.

    Ties go to the greatest attribute, NULL lowest: struct ordering compares
    field by field with NULL first. Being a plain aggregate, it is combined
    map-side, so a key holding a third of the rows does not land in one task.
    """
    return F.max(F.struct(F.col(order).alias("o"), F.col(attribute).alias("v")))["v"]


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))
