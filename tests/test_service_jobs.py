"""The service from form to answer, later flights, and stores that are scored anew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aeroframe.plans import model_jobs as M
from aeroframe.plans import request_jobs as R
from aeroframe.plans import service_jobs as V
from aeroframe.plans import store_jobs as S
from aeroframe.streaming import jobs as J
from tests.compare import rows_of_spark


def test_every_published_form_is_answered_once(spark, smallest, scratch):
    answers = J.serve_form_requests(spark, smallest, f"{scratch}/service")
    first = rows_of_spark(answers)
    assert len(first) > 0 and answers.where("status != 'OK' OR Prediction IS NULL OR label IS NULL").count() == 0
    assert answers.select("Identifier").distinct().count() == len(first)
    assert rows_of_spark(J.serve_form_requests(spark, smallest, f"{scratch}/service")) == first

    forms = R.score_form_requests(spark, smallest, f"{scratch}/scored")
    newest = forms.groupBy("UUID").agg(F.max("Timestamp").alias("Timestamp"))
    same = ["Timestamp", "Origin", "Dest", "Carrier", "FlightDate", "DepDelay", "Distance", "Prediction"]
    wanted = forms.join(newest, ["UUID", "Timestamp"]).select("UUID", *same)
    supplied = answers.withColumnRenamed("SearchTimestamp", "Timestamp").withColumnRenamed("Identifier", "UUID")
    supplied = supplied.join(spark.read.parquet(f"{smallest}/form_requests.parquet").where("submitted_at IS NOT NULL")
                             .select(F.col("request_id").alias("UUID")).distinct(), "UUID").select("UUID", *same)
    assert supplied.count() > 0 and supplied.exceptAll(wanted.distinct()).count() == 0


def test_later_flights_are_measured_by_a_model_that_never_saw_them(spark, smallest):
    rows = M.later_flight_accuracy(spark, smallest).orderBy("class").collect()
    later = M.usable_rows(M.history(spark, smallest)).where("FlightDate >= '2016-07-01'").count()
    assert [r["class"] for r in rows] == [0, 1, 2, 3]
    assert sum(r.label_count for r in rows) == sum(r.predicted_count for r in rows) == later
    assert rows[0].accuracy == pytest.approx(sum(r.correct for r in rows) / later)
    with pytest.raises(ValueError, match="both parts"):
        M.later_flight_accuracy(spark, smallest, "2030-01-01")


def test_rescoring_changes_only_predictions_and_only_once(spark, smallest, scratch):
    store = f"{scratch}/store"
    before = S.current_responses(spark, smallest, store)
    others = [c for c in before.columns if c != "Prediction"]
    old, kept = rows_of_spark(before.select("Identifier", "Prediction")), rows_of_spark(before.select(*others))
    first = V.rescore_stored_responses(spark, smallest, store)
    assert rows_of_spark(first.select("Identifier", "old_Prediction")) == old
    assert first.where("changed").count() > 0 and first.where("Prediction IS NULL").count() == 0
    after = S.current_responses(spark, smallest, store)
    assert rows_of_spark(after.select(*others)) == kept
    assert rows_of_spark(after.select("Identifier", "Prediction")) == rows_of_spark(first.select("Identifier", "Prediction"))
    assert V.rescore_stored_responses(spark, smallest, store).where("changed").count() == 0
