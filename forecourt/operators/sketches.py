"""One-pass summaries: distinct counts and quantiles.

Both use Spark's built-in mergeable sketches (HLL via DataSketches,
Greenwald-Khanna via ``percentile_approx``) and combine partial sketches
map-side, so a hot group is summarised in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(column: str, lg_config_k: int = 14) -> Column:
    """Distinct count estimate from a DataSketches HLL sketch (exact while small)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_config_k))


def approx_quantiles(column: str, quantiles: list[float], accuracy: int = 10000) -> Column:
    """Quantile values (taken from the data) with rank error at most n / accuracy."""
    return F.percentile_approx(F.col(column), quantiles, accuracy)
