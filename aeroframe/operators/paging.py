"""Ordered previews, pages with navigation links, searches and samples.

One of the first pages is cut with ``orderBy(...).offset(start).limit(size)``,
which Spark runs as a distributed top-k: each task keeps its best ``end`` rows.
For a deep page, rows are counted between some keys of the table first, and
only the rows around the page are sorted. Pages are meant to be small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ascending(columns: Sequence[str]) -> list[Column]:
    """Ascending sort keys with nulls last (strings compare in binary order)."""
    return [F.col(c).asc_nulls_last() for c in columns]


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stated order."""
    return df.orderBy(*ascending(order_by)).limit(n)


# Rows that one task may sort for a page, and keys that part a larger table.
SORTED_ROWS = 10_000
CUTS = 32


def sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """One value that sorts like ``columns``, ascending with nulls last."""
    parts = []
    for name in columns:
        value = F.unix_micros(name) if isinstance(df.schema[name].dataType, T.TimestampType) else F.col(name)
        parts += [F.col(name).isNull(), value]
    return F.struct(*(part.alias(f"k{i}") for i, part in enumerate(parts)))


def rows_at(df: DataFrame, order_by: Sequence[str], start: int, end: int, total: int, sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """The rows at positions ``start`` .. ``end - 1`` of the ``total`` rows, in any order.

    Up to ``sorted_rows`` rows are sorted at once. In a larger table, some
    random rows part the sort order into ranges, and one pass counts the rows
    in each. Only the ranges that the page touches are looked at further. Rows
    that equal such a key in all columns are interchangeable and need no sort.
    """
    end = min(end, total)
    if start >= end:
        return df.limit(0)
    if min(end, total) <= sorted_rows:
        return df.orderBy(*ascending(order_by)).offset(start).limit(end - start)
    key = sort_key(df, order_by)
    types = df.select(key.alias("key")).schema["key"].dataType
    drawn = [row.key for row in df.select(key.alias("key")).orderBy(F.rand(total)).limit(CUTS).distinct().collect()]
    bounds = [F.struct(*(F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, types, strict=True))) for row in drawn]
    counts = df.agg(*(F.count_if(test) for bound in bounds for test in (key < bound, key <= bound))).first()
    equal = {(counts[2 * i], counts[2 * i + 1]) for i in range(len(bounds))}
    # A cut lies before or after the rows that equal a bound: position -> (rows before it, first sort value there).
    cuts = {0: (F.lit(False), None), total: (F.lit(True), None)}
    cuts |= {counts[2 * i]: (key < bound, drawn[i][1]) for i, bound in enumerate(bounds) if 0 < counts[2 * i]}
    cuts |= {counts[2 * i + 1]: (key <= bound, drawn[i][1]) for i, bound in enumerate(bounds) if counts[2 * i + 1] < total}
    places, found = sorted(cuts), []
    first = F.col(order_by[0])
    by_time = isinstance(df.schema[order_by[0]].dataType, T.TimestampType)
    value = lambda x: F.timestamp_micros(F.lit(x)) if by_time else F.lit(x)
    for low, high in zip(places[:-1], places[1:], strict=True):
        if low < end and start < high:
            rows = df.where(~cuts[low][0] & cuts[high][0])
            # The same limits on the first column alone can be pushed to the files.
            if cuts[low][1] is not None:
                rows = rows.where((first >= value(cuts[low][1])) | first.isNull())
            if cuts[high][1] is not None:
                rows = rows.where(first <= value(cuts[high][1]))
            here, until = max(start - low, 0), min(end, high) - low
            found.append(rows.limit(until - here) if (low, high) in equal else rows_at(rows, order_by, here, until, high - low, sorted_rows))
    return reduce(DataFrame.union, found)


def page(df: DataFrame, order_by: Sequence[str], start: int, end: int, total: int | None = None,
         folders: Sequence[str] = (), sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """Rows at 0-based positions ``start`` .. ``end - 1`` with a ``position`` column.

    Rows that tie on every sort key must be interchangeable in the output
    for positions to be well defined; callers sort on all output columns.
    ``folders`` are partition columns of the table that ascend with the first
    sort column (nulls last); a page then reads only the folders it shows. They
    are not returned.
    """
    start = max(int(start), 0)
    end = max(int(end), start)
    rows, skipped = df, 0
    if folders:
        sizes = df.groupBy(*folders).count().orderBy(*ascending(folders)).collect()  # one for each folder
        ends = list(accumulate(row["count"] for row in sizes))
        shown = [(row, upto) for row, upto in zip(sizes, ends, strict=True) if upto - row["count"] < end and start < upto]
        inside = [reduce(Column.__and__, (F.col(name).eqNullSafe(F.lit(row[name])) for name in folders)) for row, _ in shown]
        rows = df.where(reduce(Column.__or__, inside, F.lit(False))).drop(*folders)
        skipped, total = (shown[0][1] - shown[0][0]["count"], shown[-1][1]) if shown else (0, 0)
    elif total is None and end > sorted_rows:
        total = df.count()
    total = end if total is None else total
    cut = rows_at(rows, order_by, start - skipped, end - skipped, total - skipped, sorted_rows)
    # The cut holds at most a page of rows, so numbering it in one window is cheap.
    number = F.row_number().over(Window.orderBy(*ascending(order_by)))
    return cut.withColumn("position", (number - 1 + F.lit(start)).cast("bigint"))


def navigation(start: int, end: int, size: int, total: int) -> dict[str, object]:
    """Bounds and visibility of the next and previous page links.

    Next adds ``size`` to both bounds; Previous subtracts it and clamps each
    bound at 0. A link shows when its end bound is above 0 and the total is
    above its start bound.
    """
    next_start, next_end = start + size, end + size
    prev_start, prev_end = max(start - size, 0), max(end - size, 0)
    return {
        "next_start": next_start,
        "next_end": next_end,
        "prev_start": prev_start,
        "prev_end": prev_end,
        "has_next": next_end > 0 and total > next_start,
        "has_prev": prev_end > 0 and total > prev_start,
    }


def paginate(df: DataFrame, order_by: Sequence[str], start: int = 0, end: int = 15, size: int = 15,
             folders: Sequence[str] = ()) -> DataFrame:
    """One page of ``df`` with the total and the navigation links on every row."""
    total = df.count()
    links = navigation(start, end, size, total)
    out = page(df, order_by, start, end, total, folders).withColumn("total", F.lit(total).cast("bigint"))
    for name, value in links.items():
        kind = "boolean" if isinstance(value, bool) else "bigint"
        out = out.withColumn(name, F.lit(value).cast(kind))
    return out


def equality_filter(df: DataFrame, filters: Mapping[str, object] | None) -> DataFrame:
    """Rows equal to every given filter value (AND). Null columns never match.

    Plain column equalities reach the Parquet scan as pushed filters.
    """
    out = df
    for name, value in (filters or {}).items():
        if value is None:
            continue
        out = out.where(F.col(name) == F.lit(value))
    return out


def search(
    df: DataFrame, filters: Mapping[str, object] | None, order_by: Sequence[str], start: int, end: int, folders: Sequence[str] = ()
) -> DataFrame:
    """Filtered matches at positions ``start`` .. ``end - 1`` with the total match count."""
    matches = equality_filter(df, filters)
    total = matches.count()
    return page(matches, order_by, start, end, total, folders).withColumn("total", F.lit(total).cast("bigint"))


def hash_sample(df: DataFrame, fraction: float, seed: int, key: Sequence[str]) -> DataFrame:
    """Rows whose seeded hash of ``key`` falls below ``fraction``.

    Unlike a Bernoulli sample, the choice depends only on each row's key
    values, not on partition layout, so it is repeatable on any cluster.
    Rows with equal keys are chosen together.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(1_000_000))
    return df.where(bucket < F.lit(int(round(fraction * 1_000_000))))


def sample_rows(df: DataFrame, fraction: float, seed: int, n: int, order_by: Sequence[str],
                key: Sequence[str] | None = None) -> DataFrame:
    """A seeded sample, then its first ``n`` rows in the given order.

    Without ``key`` the sample is Spark's seeded Bernoulli sample; with
    ``key`` it is the layout-independent ``hash_sample``.
    """
    sampled = hash_sample(df, fraction, seed, key) if key else df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sampled.orderBy(*ascending(order_by)).limit(n)
