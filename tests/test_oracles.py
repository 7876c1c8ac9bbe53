"""Each job compared with its expected-result SQL on whole tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import os

import pytest

from aeroframe.streaming import jobs as J

from aeroframe.plans import history_jobs as H
from aeroframe.plans import request_jobs as R
from aeroframe.plans import service_jobs as V
from aeroframe.plans import store_jobs as S
from tests.compare import assert_same, duck

CASES = [
    (H.with_route, H.ROUTE_OF_EACH_FLIGHT_SQL),
    (H.bucketize_delay, H.DELAY_CLASS_OF_EACH_FLIGHT_SQL),
    (H.read_history, H.HISTORY_ROWS_SQL),
    (H.null_profile, H.NULLS_PER_COLUMN_SQL),
    (H.history_delay_classes, H.FLIGHTS_PER_DELAY_CLASS_SQL),
    (H.calendar_consistency, H.CALENDAR_DISAGREEMENTS_SQL),
    (H.validate_training_rows, H.UNUSABLE_TRAINING_ROWS_SQL),
    (H.fit_category_index, H.CATEGORY_VOCABULARY_SQL),
    (H.category_cardinality, H.VOCABULARY_SIZES_SQL),
    (H.preview_rows, H.FIRST_FLIGHTS_SQL),
    (H.paginate_flights, H.FIRST_PAGE_OF_FLIGHTS_SQL),
    (H.flight_detail, H.FIRST_FLIGHT_DETAIL_SQL),
    (H.search_flights, H.FIRST_PAGE_OF_SEARCH_SQL),
    (H.search_airplanes, H.FIRST_PAGE_OF_AIRPLANES_SQL),
    (H.monthly_totals, H.FLIGHTS_PER_MONTH_SQL),
    (H.flights_per_airplane, H.FLIGHTS_OF_EACH_AIRPLANE_SQL),
    (H.list_airlines, H.FLYING_CARRIERS_SQL),
    (H.airline_fleet, H.FLEET_OF_EACH_CARRIER_SQL),
    (H.airline_profile, H.FLEET_WITH_PROFILE_SQL),
    (H.manufacturer_totals, H.AIRPLANES_PER_MANUFACTURER_SQL),
    (H.weather_delay_histogram, H.WEATHER_DELAY_BINS_SQL),
    (H.carrier_delay_summary, H.CARRIER_DELAY_PROFILE_SQL),
    (H.route_delay_summary, H.ROUTE_DELAY_PROFILE_SQL),
    (R.coerce_requests, R.COERCED_FORM_FIELDS_SQL),
    (R.with_calendar, R.REQUEST_CALENDAR_SQL),
    (R.read_distances, R.ONE_DISTANCE_PER_PAIR_SQL),
    (R.distance_key_conflicts, R.CONFLICTING_DISTANCES_SQL),
    (R.with_distance, R.REQUEST_DISTANCE_SQL),
    (R.unknown_route_requests, R.UNKNOWN_ROUTES_SQL),
    (R.unseen_category_requests, R.UNSEEN_REQUEST_VALUES_SQL),
    (R.apply_category_index, R.REQUEST_CATEGORY_INDEXES_SQL),
    (R.distance_disagreements, R.FLOWN_VERSUS_LISTED_DISTANCE_SQL),
    (S.current_responses, S.CURRENT_RESPONSE_PER_ID_SQL),
    (S.lookup_responses, S.POLLED_STORED_RESPONSES_SQL),
    (S.request_status, S.STATUS_PER_POLLED_ID_SQL),
    (S.prediction_lookup, S.ANSWER_PER_POLL_SQL),
    (S.with_delay_label, S.LABELLED_PREDICTIONS_SQL),
    (S.project_responses, S.KEYED_STORE_ROWS_SQL),
    (S.to_store_types, S.STORE_TYPED_ROWS_SQL),
    (S.quarantine_bad_messages, S.QUARANTINED_RECORDS_SQL),
    (S.decode_requests, S.DECODED_RECORDS_SQL),
    (S.flatten_requests, S.FLAT_REQUESTS_SQL),
    (H.assemble_features, H.FEATURE_VECTOR_OF_EACH_FLIGHT_SQL),
    (H.ingest_history, H.PARTITIONED_COPY_SQL),
    (V.served_prediction_accuracy, V.ANSWERS_AGAINST_OUTCOMES_SQL),
    (V.response_wait_times, V.WAIT_FOR_FIRST_ANSWER_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are not present")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


STREAM_CASES = [(J.read_request_stream, S.RECORD_TEXT_SQL), (J.append_responses, S.DOCUMENTS_PER_WRITE_SQL)]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_job_matches_expected_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)
