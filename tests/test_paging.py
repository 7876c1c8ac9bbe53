"""Deep pages equal the same positions of a full sort."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from aeroframe.operators import paging
from aeroframe.plans import history_jobs as H


@pytest.fixture(scope="module")
def table(spark):
    draw = random.Random(3)
    day = lambda: None if draw.random() < 0.05 else dt.date(2016, 1, 1) + dt.timedelta(draw.randrange(40))
    when = lambda: None if draw.random() < 0.05 else dt.datetime(2016, 3, 27, 1, 30) + dt.timedelta(minutes=draw.randrange(600))
    number = lambda: draw.choice([None, float("nan"), -0.0, 0.0, 1.5, float(draw.randrange(9))])
    rows = [(day(), when(), draw.choice(["a", "B", "é", "", None]), number()) for _ in range(3000)]
    rows += [(dt.date(2016, 1, 9), None, "same", 1.0)] * 1500  # one row in a third of the table
    return spark.createDataFrame(rows, "day date, at timestamp, name string, x double").repartition(7).cache()


@pytest.mark.parametrize("order", [["day", "at", "name", "x"], ["at", "x", "day", "name"], ["x", "name", "at", "day"]])
def test_pages_equal_a_full_sort(table, order):
    total = table.count()
    everything = [str(tuple(r)) for r in table.select(*order).orderBy(*paging.ascending(order)).collect()]
    for start in (0, 1490, total - 10, total):
        found = paging.page(table.select(*order), order, start, start + 15, sorted_rows=200).collect()
        assert [r.position for r in found] == list(range(start, min(start + 15, total)))
        assert [str(tuple(r)[:-1]).replace("-0.0", "0.0") for r in found] == [row.replace("-0.0", "0.0") for row in everything[start : start + 15]]


def test_a_deep_page_sorts_few_rows_and_pushes_its_limits_down(spark, scratch):
    spark.range(50_000).selectExpr("id div 5 AS a", "id AS b").write.parquet(f"{scratch}/t")
    found = paging.page(spark.read.parquet(f"{scratch}/t"), ["a", "b"], 40_000, 40_015, sorted_rows=5000)
    assert [r.b for r in found.collect()] == list(range(40_000, 40_015))
    assert "GreaterThanOrEqual(a," in found._jdf.queryExecution().toString()


def test_a_page_reads_only_the_months_it_shows(spark, smallest, scratch):
    H.ingest_history(spark, smallest, f"{scratch}/flight_history.parquet")
    total = H.history(spark, smallest).count()
    for start in (0, total // 2, total - 20):
        found, wanted = (H.paginate_flights(spark, folder, start, start + 15) for folder in (scratch, smallest))
        assert found.orderBy("position").collect() == wanted.orderBy("position").collect()
        plan = found._jdf.queryExecution().toString()
        assert "PartitionFilters: [" in plan and "Year" in plan
    found, wanted = (H.search_flights(spark, folder, {"Carrier": "AA"}, 30, 45) for folder in (scratch, smallest))
    assert found.orderBy("position").collect() == wanted.orderBy("position").collect()
