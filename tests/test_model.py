"""Laws of the delay model on whole tables of the smallest scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aeroframe.functions.delay import delay_class
from aeroframe.plans import model_jobs as M
from aeroframe.plans.model import ForestParams, feature_pipeline, usable_rows
from aeroframe.plans.parity import feature_parity
from aeroframe.plans.vocabulary import collect_labels, fit_category_index


@pytest.fixture(scope="module")
def report(spark, smallest):
    return M.train_delay_model(spark, smallest).orderBy("class").collect()


def test_training_report_laws(spark, smallest, report):
    usable = usable_rows(M.history(spark, smallest)).count()
    assert [r["class"] for r in report] == [0, 1, 2, 3]
    assert sum(r.label_count for r in report) == usable
    assert sum(r.predicted_count for r in report) == usable
    largest_share = max(r.label_count for r in report) / usable
    assert report[0].training_accuracy >= largest_share - 0.01


def test_accuracy_and_distribution_agree(spark, smallest, report):
    acc = M.training_accuracy(spark, smallest).first()
    assert acc.accuracy == pytest.approx(report[0].training_accuracy)
    dist = {r.Prediction: r["count"] for r in M.prediction_distribution(spark, smallest).collect()}
    assert sum(dist.values()) == acc.rows
    counts = {r.Prediction: r.flights for r in M.delay_class_counts(spark, smallest).collect()}
    assert set(counts) == {0.0, 1.0, 2.0, 3.0} and sum(counts.values()) == acc.rows
    assert all(counts[k] == dist.get(k, 0) for k in counts)


def test_confusion_adds_up_to_the_report(spark, smallest, report):
    pairs = M.prediction_confusion(spark, smallest).collect()
    assert len(pairs) == 16
    for r in report:
        assert sum(p.flights for p in pairs if p.label == r["class"]) == r.label_count
        assert sum(p.flights for p in pairs if p.Prediction == r["class"]) == r.predicted_count


def test_reloaded_bundle_scores_the_same(spark, smallest):
    r = M.save_and_reload_model(spark, smallest).first()
    assert r.rows == M.history(spark, smallest).count()
    assert r.mismatches == 0 and r.vocabulary_mismatches == 0


def test_every_flight_gets_a_prediction(spark, smallest):
    scored = M.score_flights(spark, smallest)
    assert scored.count() == M.history(spark, smallest).count()
    assert scored.where(F.col("Prediction").isNull()).count() == 0


def test_sample_is_ordered_bounded_and_repeatable(spark, smallest):
    a = M.sample_predictions(spark, smallest, fraction=0.05).collect()
    b = M.sample_predictions(spark, smallest, fraction=0.05).collect()
    assert len(a) == 6 and a == b
    times = [r.CRSDepTime for r in a if r.CRSDepTime is not None]
    assert times == sorted(times)


def test_error_mode_stops_before_fitting(spark, smallest):
    flights = M.history(spark, smallest)
    with pytest.raises(ValueError):
        M.fit_and_save(spark, flights, ForestParams(num_trees=2), on_invalid="error")


def test_separable_label_is_learned_exactly(spark, smallest):
    flights = usable_rows(M.history(spark, smallest), ["DepDelay", "Distance", "FlightDate", "Carrier", "Origin", "Dest"])
    standin = flights.withColumn("ArrDelay", F.col("DepDelay") * 2.0)
    scored = M.train_reload_and_score(spark, standin, M.all_features())
    wrong = scored.where(F.col("Prediction") != delay_class(F.col("DepDelay") * 2.0)).count()
    assert wrong == 0


def test_training_and_serving_vectors_agree(spark, smallest):
    from aeroframe.functions.calendar import calendar_columns
    flights = usable_rows(M.history(spark, smallest), ["DepDelay", "Distance", "FlightDate", "Carrier", "Origin", "Dest"])
    cal = calendar_columns("FlightDate", monday=0)
    message = F.to_json(F.struct("Origin", "Dest", "Carrier", "FlightNum", F.expr("uuid()").alias("UUID"),
                                 cal["DayOfWeek"].alias("DayOfWeek"), "DepDelay", "Distance",
                                 F.date_format("FlightDate", "yyyy-MM-dd").alias("FlightDate")))
    features = feature_pipeline(collect_labels(fit_category_index(M.history(spark, smallest))))
    r = feature_parity(features, flights.withColumn("message", message)).first()
    assert r.rows == flights.count() and r.mismatches == 0
    broken = flights.withColumn("message", F.lit('{"Origin": "X"'))  # deliberately truncated, made up for the test
    assert feature_parity(features, broken).first().mismatches == flights.count()


def test_regression_matches_least_squares(spark, smallest):
    import numpy as np
    from aeroframe.plans.request_jobs import fit_delay_regression, regress_delay
    flights = M.history(spark, smallest).toPandas()
    flights = flights.dropna(subset=["ArrDelay", "DepDelay", "Distance", "FlightDate"])
    dates = pd_dates(flights["FlightDate"])
    X = np.column_stack([np.ones(len(flights)), flights["DepDelay"], flights["Distance"], dates.day,
                         dates.dayofweek + 1, dates.dayofyear]).astype(float)
    coef, *_ = np.linalg.lstsq(X, flights["ArrDelay"].to_numpy(float), rcond=None)
    model = fit_delay_regression(M.history(spark, smallest))
    assert model.intercept == pytest.approx(coef[0], rel=1e-6, abs=1e-6)
    assert list(model.coefficients) == pytest.approx(list(coef[1:]), rel=1e-6, abs=1e-9)
    out = regress_delay(spark, smallest)
    assert out.count() == spark.read.parquet(f"{smallest}/form_requests.parquet").count()
    assert out.where("Delay IS NOT NULL AND (DepDelay IS NULL OR FlightDate IS NULL)").count() == 0


def pd_dates(series):
    import pandas as pd
    return pd.to_datetime(series).dt


def test_held_out_accuracy_beats_the_majority_class(spark, smallest):
    usable = usable_rows(M.history(spark, smallest))
    train_rows, held_out = usable.randomSplit([0.8, 0.2], seed=7)
    model = M.train(train_rows, ForestParams())
    scored = model.score(held_out).withColumn("label", delay_class("ArrDelay"))
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == F.col("Prediction")).alias("ok")).first()
    largest = scored.groupBy("label").count().agg(F.max("count")).first()[0]
    assert stats.ok / stats.n > largest / stats.n


def test_training_laws_hold_on_odd_rows(spark, data_root):
    import os
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("odd tables are not present")
    rows = M.train_delay_model(spark, odd).collect()
    usable = sum(r.label_count for r in rows)
    assert sum(r.predicted_count for r in rows) == usable == usable_rows(M.history(spark, odd)).count()
    assert rows[0].training_accuracy >= max(r.label_count for r in rows) / usable - 0.01


def forest_walk(bundle: str, vectors):
    """Predictions by walking the saved forest's node table: sum of normalized leaf counts, argmax."""
    import glob

    import numpy as np
    import pandas as pd

    (stage,) = glob.glob(f"{bundle}/pipeline/stages/*RandomForest*")
    nodes = pd.read_parquet(f"{stage}/data")
    trees = {}
    for tree_id, group in nodes.groupby("treeID"):
        trees[tree_id] = {n["id"]: n for n in group["nodeData"]}
    votes = np.zeros((len(vectors), 4))
    for tree in trees.values():
        for i, x in enumerate(vectors):
            node = tree[0]
            while node["leftChild"] >= 0:
                split = node["split"]
                v = x[split["featureIndex"]]
                cut = split["leftCategoriesOrThreshold"]
                if split["numCategories"] < 0:
                    left = v <= cut[0]  # NaN compares false and goes right
                else:
                    left = v in set(cut)
                node = tree[node["leftChild"] if left else node["rightChild"]]
            stats = np.asarray(node["impurityStats"], dtype=float)
            votes[i, : len(stats)] += stats / stats.sum()
    return votes.argmax(axis=1).astype(float)


def test_scores_match_an_independent_tree_walk(spark, smallest):
    model = M.history_model(spark, smallest)
    flights = M.history(spark, smallest)
    rows = model.score(model.feature_arrays(flights)).select("features", "Prediction").collect()
    walked = forest_walk(model.meta["path"], [r.features for r in rows])
    assert len(rows) == flights.count()
    assert [r.Prediction for r in rows] == list(walked)


def test_accuracy_agrees_with_the_ml_evaluator(spark, smallest, report):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    scored = M.scored_usable(spark, smallest)
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="Prediction", metricName="accuracy")
    assert evaluator.evaluate(scored) == pytest.approx(report[0].training_accuracy)


def test_regression_quality_matches_least_squares(spark, smallest):
    import numpy as np
    from aeroframe.plans.request_jobs import delay_regression_quality
    flights = M.history(spark, smallest).toPandas().dropna(subset=["ArrDelay", "DepDelay", "Distance", "FlightDate"])
    dates = pd_dates(flights["FlightDate"])
    X = np.column_stack([np.ones(len(flights)), flights["DepDelay"], flights["Distance"], dates.day,
                         dates.dayofweek + 1, dates.dayofyear]).astype(float)
    y = flights["ArrDelay"].to_numpy(float)
    coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ coef
    q = delay_regression_quality(spark, smallest).first()
    assert q.rows == len(y)
    assert q.rmse == pytest.approx(np.sqrt(np.mean(resid ** 2)), rel=1e-6)
    assert q.r2 == pytest.approx(1 - np.sum(resid ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-6)


def test_feature_importances_cover_the_nine_features(spark, smallest):
    rows = M.feature_importances(spark, smallest).collect()
    assert [r["rank"] for r in rows] == list(range(1, 10))
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert rows[0].feature == "DepDelay"


def test_empty_history_is_refused_before_fitting(spark, smallest):
    empty = M.history(spark, smallest).limit(0)
    with pytest.raises(ValueError, match="no usable rows"):
        M.fit_and_save(spark, empty, ForestParams(num_trees=2))
    from aeroframe.plans.request_jobs import fit_delay_regression
    with pytest.raises(ValueError, match="no rows"):
        fit_delay_regression(empty)


def test_bins_are_raised_to_fit_every_category(spark):
    import datetime as dt
    from aeroframe.plans.model import train
    # Made-up flights over 72 routes, trained with a bin setting below the route count.
    rows = [(float(i % 7 - 3) * 10, float(i % 7 - 3) * 5, 100.0 + i, dt.date(2016, 1, 1 + i % 28),
             "C1", f"A{i % 8:02d}", f"B{i % 9:02d}") for i in range(400)]
    df = spark.createDataFrame(rows, "ArrDelay double, DepDelay double, Distance double, FlightDate date, "
                                     "Carrier string, Origin string, Dest string")
    model = train(df, ForestParams(num_trees=2, max_bins=8))
    routes = len({(r[5], r[6]) for r in rows})
    assert model.meta["max_bins"] == routes + 1
    assert model.score(df).where("Prediction IS NULL").count() == 0


def test_scored_flights_carry_their_own_values(spark, data_root):
    import os
    from tests.compare import duck, rows_of_duck, rows_of_spark
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    sql = """SELECT Carrier, FlightDate, FlightNum, Origin, Dest, CRSDepTime, ArrDelay,
                    CASE WHEN ArrDelay IS NULL THEN NULL WHEN ArrDelay < -15 THEN 0.0 WHEN ArrDelay < 0 THEN 1.0
                         WHEN ArrDelay < 30 THEN 2.0 ELSE 3.0 END::DOUBLE AS label
             FROM flight_history"""
    _, expected = rows_of_duck(duck(folder), sql)
    scored = M.score_flights(spark, folder)
    assert rows_of_spark(scored.drop("Prediction")) == expected
    assert scored.where("Prediction IS NULL OR Prediction NOT IN (0.0, 1.0, 2.0, 3.0)").count() == 0


def test_sampled_rows_are_scored_rows(spark, smallest):
    from tests.compare import rows_of_spark
    cols = ["CRSDepTime", "Carrier", "Origin", "Dest", "DepDelay", "ArrDelay", "label", "Prediction"]
    scored = set(rows_of_spark(M.scored_usable(spark, smallest).select(*cols)))
    sample = rows_of_spark(M.sample_predictions(spark, smallest, fraction=0.05))
    assert sample and all(row in scored for row in sample)


def test_the_forest_does_not_depend_on_how_rows_arrive(spark, smallest):
    from aeroframe.plans.model import ForestParams, train, usable_rows
    rows = usable_rows(M.history(spark, smallest))
    params = ForestParams(num_trees=3, part_rows=400)
    forests = [train(rows.repartition(parts), params) for parts in (3, 13)]
    assert forests[0].meta["parts"] == forests[1].meta["parts"] > 3
    trees = [forest.pipeline.stages[-1].toDebugString.split("\n", 1)[1] for forest in forests]
    assert trees[0] == trees[1]


def test_a_fit_keeps_no_node_id_of_every_row_and_tree(spark, smallest):
    from aeroframe.plans.model import train
    forest = train(usable_rows(M.history(spark, smallest)), ForestParams(num_trees=2)).pipeline.stages[-1]
    assert spark.sparkContext.getCheckpointDir() and not forest.getOrDefault("cacheNodeIds")
