"""Dimension loading: incoming members, lookup and the SCD type 1 upsert.

One loader serves all four dimensions; a ``DimensionSpec`` names the natural
key, the attribute and the surrogate key.

Rules:

* Incoming members are one per distinct non-NULL natural key of the batch.
  A branch or dealer takes the name on its row with the greatest ``Date_ID``,
  ties to the greatest name with NULL lowest; a model's category is derived
  from its code; the date dimension has no attribute.
* Every stored member stays with its key. A stored member whose natural key
  equals an incoming one takes the incoming attribute, NULL included.
  Members with a NULL natural key never match and are left alone.
* Incoming keys absent from the store become new members keyed above the
  stored maximum, dense and in natural-key order.

The merge is a left join of the stored members to the (small) incoming set
plus an anti join for the new ones: no member is ever compared with another
in the same group, and the incoming side is aggregated map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import is_valid_date_id, latest_value, model_category
from forecourt.operators.keys import assign_dense_keys, next_key
from forecourt.schema import MODEL, DimensionSpec


def incoming_members(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per distinct non-NULL natural key of ``rows``, with its attribute."""
    nk = spec.natural_key
    base = rows.where(F.col(nk).isNotNull())
    if spec.attribute is None:
        return base.select(nk).distinct()
    if spec is MODEL or spec.attribute == "model_category":
        return base.select(nk).distinct().withColumn(spec.attribute, model_category(nk))
    return names_by_date(base, nk, spec.attribute).groupBy(nk).agg(latest_value(spec.attribute).alias(spec.attribute))


def names_by_date(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``key, name, Date_ID``: each name of a key once, with its greatest date.

    Valid codes are compared as numbers first, so that sales go into a small
    hash table. To find the greatest string among them, every task would have
    to sort all its sales by key.
    """
    valid = is_valid_date_id("Date_ID")
    day = F.when(valid, F.substring("Date_ID", 3, 5).try_cast("int"))
    newest = rows.groupBy(key, name, F.when(~valid, F.col("Date_ID")).alias("other")).agg(F.max(day).alias("day"))
    date = F.coalesce("other", F.concat(F.lit("DT"), F.lpad(F.col("day").cast("string"), 5, "0")))
    return newest.groupBy(key, name).agg(F.max(date).alias("Date_ID"))


def new_members(incoming: DataFrame, stored: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Incoming members whose natural key no stored member has."""
    nk = spec.natural_key
    return incoming.join(stored.select(nk).where(F.col(nk).isNotNull()), nk, "left_anti")


def update_existing(stored: DataFrame, incoming: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Stored members, with the incoming attribute where the natural key matches."""
    if spec.attribute is None:
        return stored.select(*spec.columns)
    nk, attr = spec.natural_key, spec.attribute
    inc = incoming.select(F.col(nk).alias("__nk"), F.col(attr).alias("__attr"))
    joined = stored.join(inc, stored[nk] == inc["__nk"], "left")
    return joined.select(
        stored[nk].alias(nk),
        F.when(F.col("__nk").isNotNull(), F.col("__attr")).otherwise(stored[attr]).alias(attr),
        stored[spec.surrogate_key].alias(spec.surrogate_key),
    )


def upsert_dimension(stored: DataFrame, incoming: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension after an SCD type 1 upsert of ``incoming``."""
    start = next_key(stored, spec.surrogate_key)
    fresh = new_members(incoming, stored, spec)
    keyed = assign_dense_keys(fresh, spec.natural_key, start, spec.surrogate_key)
    return update_existing(stored, incoming, spec).unionByName(keyed.select(*spec.columns))


def build_dimension(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """A dimension built from scratch: keys 1, 2, ... in natural-key order."""
    members = incoming_members(rows, spec)
    return assign_dense_keys(members, spec.natural_key, 1, spec.surrogate_key).select(*spec.columns)


def key_map(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Natural key -> smallest surrogate key, over members with a non-NULL natural key."""
    nk, sk = spec.natural_key, spec.surrogate_key
    return dim.where(F.col(nk).isNotNull()).groupBy(nk).agg(F.min(sk).alias(sk))


def member_by_key(dim: DataFrame, spec: DimensionSpec, columns: list[str]) -> DataFrame:
    """Surrogate key -> the member with the smallest natural key (NULL lowest)."""
    sk = spec.surrogate_key
    picked = F.min(F.struct(*[F.col(c) for c in columns]))
    agg = dim.where(F.col(sk).isNotNull()).groupBy(sk).agg(picked.alias("__m"))
    return agg.select(sk, *[F.col("__m")[c].alias(c) for c in columns])
