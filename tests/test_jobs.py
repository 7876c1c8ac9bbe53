"""Laws of the batch jobs that write: daily partitions, re-ingest, batch/stream agreement."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from aeroframe.plans import history_jobs as H
from aeroframe.plans import model_jobs as M
from aeroframe.plans import request_jobs as R
from aeroframe.sources import messages
from aeroframe.streaming.scoring import ScoringPaths, read_store, start_scoring
from aeroframe.streaming.jobs import run_to_end
from tests.compare import rows_of_spark


def request_dates(spark, folder, n):
    raw = spark.read.parquet(f"{folder}/form_requests.parquet")
    days = raw.where("submitted_at IS NOT NULL").groupBy(F.to_date("submitted_at").alias("d")).count()
    return [r.d.isoformat() for r in days.orderBy(F.desc("count"), "d").limit(n).collect()]


def test_daily_predictions_replace_only_their_date(spark, smallest, scratch):
    out = f"{scratch}/daily"
    first, second = request_dates(spark, smallest, 2)
    a = R.daily_batch_predictions(spark, smallest, first, out).count()
    b = R.daily_batch_predictions(spark, smallest, second, out).count()
    again = R.daily_batch_predictions(spark, smallest, first, out).count()
    assert a > 0 and b > 0 and again == a
    assert R.daily_batch_predictions(spark, smallest, "1999-01-01", out).count() == 0
    assert spark.read.parquet(out).count() == a + b


def test_reingest_replaces_and_keeps_every_row(spark, smallest, scratch):
    out = f"{scratch}/ingest"
    first = H.ingest_history(spark, smallest, out).count()
    second = H.ingest_history(spark, smallest, out)
    source = M.history(spark, smallest)
    cols = source.columns
    assert rows_of_spark(second.select(*cols)) == rows_of_spark(source)
    assert second.count() == first == source.count()
    bad = second.where("NOT (Year <=> year(FlightDate)) OR NOT (Month <=> month(FlightDate))").count()
    assert bad == 0


def test_batch_and_stream_scoring_agree(spark, smallest, scratch):
    model = M.history_model(spark, smallest)
    batch = R.score_form_requests(spark, smallest, f"{scratch}/scored")
    durable = R.publish(spark, smallest, f"{scratch}/pub")
    topic = spark.read.text(f"{scratch}/pub/topic")
    records = topic.select(F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
                           F.current_timestamp().alias("msg_time"), F.col("value").cast("binary").alias("value"))
    os.makedirs(f"{scratch}/records")
    records.write.mode("overwrite").parquet(f"{scratch}/records/part")
    paths = ScoringPaths(f"{scratch}/stream")
    run_to_end(start_scoring(messages.record_stream(spark, f"{scratch}/records/part"), model, paths))
    streamed = read_store(spark, paths).select("Identifier", F.col("Prediction").alias("streamed"))
    # Ids repeat when a form request was resubmitted; compare each published id's own prediction.
    published = durable.select("UUID").distinct().count()
    joined = batch.join(streamed, batch.UUID == streamed.Identifier)
    assert streamed.count() == published
    assert joined.where("Prediction != streamed").count() == 0


def test_reports_prune_the_partitioned_copy(spark, smallest, scratch):
    copy = f"{scratch}/tables"
    os.makedirs(copy)
    H.ingest_history(spark, smallest, f"{copy}/flight_history.parquet")
    flat = rows_of_spark(H.flight_detail(spark, smallest))
    pruned = H.flight_detail(spark, copy)
    assert rows_of_spark(pruned) == flat
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        pruned.explain()
    partition_filters = buffer.getvalue().split("PartitionFilters: [")[1].split("]")[0]
    assert "Year" in partition_filters and "Month" in partition_filters
    assert rows_of_spark(H.monthly_totals(spark, copy)) == rows_of_spark(H.monthly_totals(spark, smallest))
    day = spark.read.parquet(f"{smallest}/flight_history.parquet").where("FlightDate IS NOT NULL").first().FlightDate
    a = H.search_flights(spark, copy, {"FlightDate": day.isoformat()}, 0, 50)
    b = H.search_flights(spark, smallest, {"FlightDate": day.isoformat()}, 0, 50)
    assert rows_of_spark(a) == rows_of_spark(b) and a.count() > 0


ENRICHED_FIELDS_SQL = r"""
WITH p AS (SELECT *, trim(FlightDate) AS t FROM form_requests),
d AS (SELECT *, try_cast(CASE
        WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}$') THEN t
        WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$')
             THEN substr(t, 1, 10)
        WHEN regexp_matches(t, '^\d{8}$') THEN substr(t, 1, 4) || '-' || substr(t, 5, 2) || '-' || substr(t, 7, 2)
      END AS DATE) AS fd FROM p),
l AS (SELECT Origin, Dest, max(Distance) AS Distance FROM route_distances GROUP BY ALL)
SELECT d.request_id, d.submitted_at, d.Origin, d.Dest, d.Carrier, d.FlightNum, fd AS FlightDate,
       dayofyear(fd)::INTEGER AS DayOfYear, dayofmonth(fd)::INTEGER AS DayOfMonth, isodow(fd)::INTEGER AS DayOfWeek,
       CASE WHEN regexp_matches(trim(d.DepDelay), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
            THEN try_cast(trim(d.DepDelay) AS DOUBLE) END AS DepDelay,
       coalesce(l.Distance, 0.0) AS Distance
FROM d LEFT JOIN l ON d.Origin = l.Origin AND d.Dest = l.Dest
WHERE fd IS NOT NULL
"""


def test_published_rows_match_the_enrichment_sql(spark, sf001, scratch):
    from tests.compare import duck
    published = R.publish(spark, sf001, f"{scratch}/pub")
    cols = ["Origin", "Dest", "Carrier", "FlightNum", "FlightDate", "DayOfYear", "DayOfMonth", "DayOfWeek",
            "DepDelay", "Distance"]
    con = duck(sf001)
    expected = con.execute(ENRICHED_FIELDS_SQL).df()
    expected["FlightDate"] = expected["FlightDate"].dt.date
    got = published.toPandas()
    assert len(got) == len(expected)
    from tests.compare import canon
    key = lambda frame: sorted(tuple(canon(v) for v in row) for row in frame[cols].itertuples(index=False))
    assert key(got) == key(expected)
    supplied = expected[expected.request_id.notna()]
    assert set(supplied.request_id) <= set(got.UUID)
    stamped = got[~got.UUID.isin(set(expected.request_id.dropna()))]
    assert len(stamped) == expected.request_id.isna().sum() and stamped.UUID.is_unique


def test_command_line_runs_a_table_job(spark, smallest, scratch):
    from aeroframe.__main__ import main
    main(["run", "airline_fleet", "--tables", smallest, "--out", f"{scratch}/fleet"])
    written = spark.read.parquet(f"{scratch}/fleet")
    assert rows_of_spark(written) == rows_of_spark(H.airline_fleet(spark, smallest))


def test_store_stream_restart_changes_nothing(spark, smallest, scratch):
    from aeroframe.plans import store_jobs as S
    first = rows_of_spark(S.current_responses(spark, smallest, f"{scratch}/store"))
    again = rows_of_spark(S.current_responses(spark, smallest, f"{scratch}/store"))
    assert first == again and len(first) > 0


def test_scored_requests_and_daily_rows_match_the_enrichment_sql(spark, sf001, scratch):
    from tests.compare import canon, duck
    con = duck(sf001)
    expected = con.execute(ENRICHED_FIELDS_SQL).df()
    expected["FlightDate"] = expected["FlightDate"].dt.date
    scored = R.score_form_requests(spark, sf001, f"{scratch}/scored").toPandas()
    cols = ["Origin", "Dest", "Carrier", "FlightDate", "DayOfYear", "DayOfMonth", "DayOfWeek", "DepDelay", "Distance"]
    key = lambda frame, c: sorted(tuple(canon(v) for v in row) for row in frame[c].itertuples(index=False))
    assert key(scored, cols) == key(expected, cols)
    assert set(scored.Prediction) <= {0.0, 1.0, 2.0, 3.0}

    day = R.busiest_request_date(R.form_requests(spark, sf001))
    daily = R.daily_batch_predictions(spark, sf001, day, f"{scratch}/daily").toPandas()
    todays = expected[expected.submitted_at.dt.date.astype(str) == day].rename(columns={"submitted_at": "Timestamp"})
    daily_cols = ["Timestamp", "Carrier", "FlightDate", "Origin", "Dest", "Distance", "DepDelay"]
    assert key(daily, daily_cols) == key(todays, daily_cols) and len(daily) > 0
