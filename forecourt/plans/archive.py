"""Archived CSV exports, whose quoted names may hold line breaks.

A line break inside quotes tears a record over several lines. Such a record
starts on a line that ends within a quoted field and goes on to the next line
with an odd number of quotes, where the quotes come out even again. Only lines
with an odd number are put in order per file; all others are parsed one by one.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.config import checkpoint_dir
from forecourt.functions.columns import is_valid_date_id
from forecourt.functions.csv_lines import FIELD, parse_lines
from forecourt.plans.load_checks import new_warehouse
from forecourt.plans.quality import sale_date
from forecourt.schema import SALES_COLUMNS
from forecourt.sources.tables import read_archive_lines, read_staging

_QUOTED = r'(?:[^"]++|"")*+'
#: A line that ends within a quoted field, and one that can end such a field.
_OPENS = rf'^(?:(?:{FIELD}),)*+"{_QUOTED}\z'
_CLOSES = rf'^{_QUOTED}"(?:,(?:{FIELD}))*+\r?\z'


def torn_records(lines: DataFrame) -> DataFrame:
    """Records that cover several lines: ``file_name, line_no`` of the first, ``last_no``, ``n_lines`` and the sales columns."""
    quotes = F.length(F.regexp_replace("line", '[^"]', ""))
    odd = lines.where((F.col("line_no") > 1) & (quotes % 2 == 1))
    order = Window.partitionBy("file_name").orderBy("line_no")
    found = odd.select("file_name", "line_no", "line", F.lead(F.struct("line_no", "line")).over(order).alias("next"))
    found = found.where(F.col("line").rlike(_OPENS) & F.col("next.line").rlike(_CLOSES))
    spans = found.select("file_name", F.col("line_no").alias("first_no"), F.col("next.line_no").alias("last_no"))

    every = spans.withColumn("line_no", F.explode(F.sequence("first_no", "last_no")))
    joined = every.join(lines, ["file_name", "line_no"]).groupBy("file_name", "first_no", "last_no").agg(
        F.count("*").cast("int").alias("n_lines"), F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts")
    )
    text = F.array_join(F.transform("parts", lambda p: p["line"]), "\n")
    parsed = parse_lines(joined.select("file_name", F.col("first_no").alias("line_no"), "last_no", "n_lines", text.alias("line")))
    records = parsed.where(F.col("kind") == "record").drop("line", "kind", "reason")

    # Where one record's last line could start another, reading has gone past it: every second one counts.
    chained = F.coalesce(F.lag("last_no").over(order) == F.col("line_no"), F.lit(False))
    chain = records.withColumn("chain", F.sum((~chained).cast("int")).over(order))
    place = F.row_number().over(Window.partitionBy("file_name", "chain").orderBy("line_no"))
    return chain.withColumn("place", place).where("place % 2 = 1").drop("chain", "place")


def repaired_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All records, torn ones put together, and the rejected lines with the reason."""
    checkpoint_dir(lines.sparkSession)
    torn = torn_records(lines).checkpoint()
    used = torn.select("file_name", F.explode(F.sequence("line_no", "last_no")).alias("line_no"))
    single = parse_lines(lines.join(used, ["file_name", "line_no"], "left_anti").select("file_name", "line_no", "line"))
    columns = ["file_name", "line_no", "n_lines", *SALES_COLUMNS]
    records = single.where(F.col("kind") == "record").withColumn("n_lines", F.lit(1)).select(*columns).unionByName(torn.select(*columns))
    return records, single.where(F.col("kind") == "rejected").select("file_name", "line_no", "line", "reason")


def torn_record_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load archived exports, putting records torn by line breaks together; rejected lines go to a quarantine."""
    records, rejected = repaired_records(read_archive_lines(spark, tables_dir))
    new_warehouse(spark, "archive").write_quarantine("csv_lines", rejected)
    return records


def breaks_in_order(dates: list[dt.date]) -> list[bool]:
    """Which dates to take out so that the others never go back, as few as possible.

    Of several choices, the one that keeps the earlier date at the first difference counts.
    """
    length, tails = [0] * len(dates), []
    for i in range(len(dates) - 1, -1, -1):  # the longest rising series from each date on
        day = -dates[i].toordinal()
        at = bisect_right(tails, day)
        tails[at : at + 1] = [day]
        length[i] = at + 1
    need, last, out = len(tails), dt.date.min, []
    for day, n in zip(dates, length):
        keep = n == need and day >= last
        out.append(not keep)
        if keep:
            need, last = need - 1, day
    return out


def date_order_breaks(sales: DataFrame) -> DataFrame:
    """Per valid date code its first calendar date, and whether it is out of order.

    There are at most 100,000 codes, so one task can look at them all.
    """

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = pd.concat([pd.DataFrame({"Date_ID": [], "first_date": []}), *batches]).sort_values("Date_ID")
        yield codes.assign(out_of_order=breaks_in_order(codes["first_date"].tolist()))

    dated = sales.where(is_valid_date_id()).groupBy("Date_ID").agg(F.min(sale_date()).alias("first_date"))
    return dated.where(F.col("first_date").isNotNull()).coalesce(1).mapInPandas(mark, "Date_ID string, first_date date, out_of_order boolean")


def date_code_order_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest date codes of staging and archive whose removal puts the others in calendar order."""
    columns = ["Date_ID", "Day", "Month", "Year"]
    archived, _ = repaired_records(read_archive_lines(spark, tables_dir))
    return date_order_breaks(read_staging(spark, tables_dir).select(*columns).unionByName(archived.select(*columns)))
