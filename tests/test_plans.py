"""Physical-plan guards: no Python in any job plan, broadcast lookups, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from aeroframe.plans import history_jobs as H
from aeroframe.plans import model_jobs as M
from aeroframe.plans import request_jobs as R
from aeroframe.plans import store_jobs as S

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas",
                "AggregateInPandas", "WindowInPandas"]

JOBS = [
    H.with_route, H.bucketize_delay, H.null_profile, H.history_delay_classes, H.calendar_consistency,
    H.validate_training_rows, H.fit_category_index, H.category_cardinality, H.assemble_features, H.preview_rows,
    H.paginate_flights, H.flight_detail, H.search_flights, H.search_airplanes, H.monthly_totals,
    H.flights_per_airplane, H.list_airlines, H.airline_fleet, H.airline_profile, H.manufacturer_totals,
    H.weather_delay_histogram, H.carrier_delay_summary, H.route_delay_summary,
    R.coerce_requests, R.with_calendar, R.with_distance, R.read_distances, R.distance_key_conflicts,
    R.unknown_route_requests, R.unseen_category_requests, R.apply_category_index, R.regress_delay,
    R.distance_disagreements, R.delay_regression_quality,
    S.lookup_responses, S.request_status, S.prediction_lookup, S.with_delay_label, S.project_responses,
    S.to_store_types, S.decode_requests, S.flatten_requests, S.quarantine_bad_messages,
    M.score_flights, M.training_accuracy, M.prediction_distribution, M.delay_class_counts, M.sample_predictions,
    M.prediction_confusion, M.feature_importances,
]


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


PAIR_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cross_join_in_the_plan(spark, smallest, job):
    plan = plan_of(job(spark, smallest))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIR_NODES if n in plan]


def test_distance_lookup_is_broadcast_and_scans_are_pruned(spark, smallest):
    plan = plan_of(R.with_distance(spark, smallest))
    assert "BroadcastHashJoin" in plan
    request_scan = next(line for line in plan.splitlines() if "form_requests.parquet" in line)
    assert "ReadSchema: struct<request_id:string,Dest:string,Origin:string>" in request_scan


def test_flight_lookup_pushes_its_filters(spark, smallest):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = plan_of(H.flight_detail(spark, smallest))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(line for line in plan.splitlines() if "flight_history.parquet" in line)
    pushed = scan.split("PushedFilters: [")[1]
    assert "EqualTo(Carrier" in pushed and "EqualTo(FlightDate" in pushed and "EqualTo(FlightNum" in pushed
