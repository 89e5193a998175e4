"""Records torn by line breaks, and dates out of order, against plain step-by-step versions."""

import datetime as dt
import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest

from forecourt.plans.archive import breaks_in_order, repaired_records, torn_record_repair
from forecourt.plans.models import cut_in_periods

FIELDS = 12


def fields(text):
    """A line's fields by reading it character by character; None if it ends within quotes, False if it is malformed."""
    out, i = [], 0
    while True:
        if text[i : i + 1] == '"':
            value, i = "", i + 1
            while True:
                if i == len(text):
                    return None
                if text[i : i + 2] == '""':
                    value, i = value + '"', i + 2
                elif text[i] == '"':
                    i += 1
                    break
                else:
                    value, i = value + text[i], i + 1
        else:
            end = min([text.find(c, i) for c in ',"' if text.find(c, i) >= 0], default=len(text))
            value, i = text[i:end] or None, end
        out.append(value)
        if i == len(text):
            return out
        if text[i] != ",":
            return False
        i += 1


def record(text):
    found = fields(text.removesuffix("\r"))
    numbers = [3, 4, 6, 7, 8]
    fits = lambda v, bits: v is None or bool(re.fullmatch("[+-]?[0-9]+", v)) and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)
    ok = found and len(found) == FIELDS and all(fits(found[i], 64 if i < 5 else 32) for i in numbers)
    return [int(v) if i in numbers and v else v for i, v in enumerate(found)] if ok else None


def read(lines):
    """(number of the first line, lines, fields) of each record, reading from the top."""
    out, i = [], 1
    while i < len(lines):
        n = 1
        if lines[i] not in ("", "\r"):
            found = record(lines[i])
            if found is None and fields(lines[i]) is None:
                odd = next((j for j in range(i + 1, len(lines)) if lines[j].count('"') % 2), None)
                found = odd and record("\n".join(lines[i : odd + 1]))
                n = odd - i + 1 if found else 1
            if found:
                out.append((i + 1, n, *found))
        i += n
    return out


def assert_read(rows, files):
    got = {name: [] for name in files}
    for r in rows:
        got[r.file_name].append(tuple(r)[1:])
    for name, lines in files.items():
        assert sorted(got[name]) == read(lines), name


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_archived_files_match_reading_from_the_top(spark, request, data):
    tables = request.getfixturevalue(data)
    files = dict(duckdb.sql(f"SELECT file_name, list(line ORDER BY line_no) FROM '{tables}/sales_archive_lines.parquet' GROUP BY ALL").fetchall())
    assert_read(torn_record_repair(spark, tables).collect(), files)


def test_made_up_lines_match_reading_from_the_top(spark):
    rng = random.Random(3)
    start = "BR1,D1,A-M1,1,1,DT00001,1,1,2020,"
    parts = [
        f'{start}"No\nrth",Oak,A', f'{start}"No\n\r\nr""th","O\nak",A\r', f"{start}N,O,A", f'{start}N,"Oak, Elm",A', f'{start}"N,O,A', "", "\r",
        'x"y', '"', '",,,,,,,,,,,"', f'{start}N,O,"', '"",', f'{start}N,"O\n1,2"', '",D1,A-M1,1,1,DT00001,1,1,2020,N,O,"\n"',
    ]
    files = {f"{i}.csv": ["header", *"\n".join(rng.choices(parts, k=12)).split("\n")] for i in range(60)}
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    records, rejected = repaired_records(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    found = records.collect()
    assert_read(found, files)
    kept = sum(r.n_lines for r in found) + sum(line in ("", "\r") for lines in files.values() for line in lines[1:])
    assert rejected.count() >= len(rows) - len(files) - kept


def test_fewest_dates_are_taken_out():
    rng = random.Random(1)
    for _ in range(300):
        days = [dt.date(2020, 1, rng.randint(1, 6)) for _ in range(rng.randint(0, 8))]
        kept = next(
            c for n in range(len(days), -1, -1) for c in combinations(range(len(days)), n) if all(days[a] <= days[b] for a, b in zip(c, c[1:]))
        )
        assert breaks_in_order(days) == [i not in kept for i in range(len(days))]


def test_periods_match_trying_every_split():
    rng = np.random.default_rng(2)
    for n in range(1, 9):
        for _ in range(20):
            values = rng.choice([13.0, 13.1, 13.3], n) + rng.normal(0, 0.02, n) * rng.integers(0, 2)
            totals = {}
            for k in range(n):
                for cuts in combinations(range(1, n), k):
                    bounds = [0, *cuts, n]
                    totals[tuple(bounds)] = sum(((v := values[a:b]) - v.mean()) @ (v - v.mean()) + 0.02 for a, b in zip(bounds, bounds[1:]))
            least = min(totals.values())
            found = cut_in_periods(values, 0.02)
            bounds = (0, *(b + 1 for _, b in found))
            assert totals[bounds] == pytest.approx(least)
            assert len(bounds) == min(len(b) for b, t in totals.items() if t < least + 1e-12)
