"""Training and history-scoring jobs of the delay model.

A session keeps one trained bundle per history table and forest setting:
the training job saves it to the shared folder and loads it back once, and
every scoring query of the same session reuses that loaded copy instead of
fitting again.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
import uuid
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroframe.functions.delay import delay_class, delay_label
from aeroframe.operators.paging import ascending, sample_rows
from aeroframe.operators.profile import UnusableRowsError, history_audit
from aeroframe.plans.model import DelayModel, ForestParams, train, usable_rows
from aeroframe.session import new_work_dir, shared_dir, spread, table_path, use_utc
from aeroframe.sources.history import read_history

log = logging.getLogger(__name__)

_MODELS: dict[tuple, DelayModel] = {}


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Identity of a table: its path and the names, sizes and times of all its files.

    Spark lists the files, so any storage it reads will do. Contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    of_file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return (path, *files.agg(F.count(F.lit(1)), F.sum(of_file)).first())


def history(spark: SparkSession, folder: str, keep_partitions: bool = False) -> DataFrame:
    """The flight history table of ``folder`` under the fixed schema.

    With ``keep_partitions``, a Year/Month-partitioned copy keeps those two
    columns for pruning.
    """
    use_utc(spark)
    return read_history(spark, table_path(folder, "flight_history"), keep_partitions)


def bundle_dir(spark: SparkSession, history_path: str, params: ForestParams) -> str:
    """The bundle folder of one history table and forest setting.

    Retraining the same table with the same setting replaces that bundle.
    """
    key = json.dumps([os.path.abspath(history_path) if "://" not in history_path else history_path, asdict(params)])
    return f"{shared_dir(spark)}/aeroframe/bundles/{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def fit_and_save(spark: SparkSession, flights: DataFrame, params: ForestParams, on_invalid: str = "error",
                 bundle: str | None = None) -> DelayModel:
    """Audit the history, train on usable rows, save the bundle (replacing it) and load it back.

    The null profile and the per-column count of unusable rows are logged,
    kept in ``meta`` and saved with the model as ``report``. Any unusable row stops the job before fitting, unless
    ``on_invalid`` is 'skip'.
    """
    nulls, report = history_audit(flights)
    log.info("history nulls: %s", nulls)
    log.info("unusable training rows: %s", report)
    if on_invalid not in ("error", "skip"):
        raise ValueError("on_invalid must be 'error' or 'skip'")
    if on_invalid == "error" and report["any"] > 0:
        raise UnusableRowsError(f"{report['any']} history rows cannot be used for training: {report}")
    if report["usable"] == 0:
        raise ValueError("the history has no usable rows to train on")
    bundle = bundle or new_work_dir(spark, "models")
    model = train(usable_rows(flights), params)
    model.save(bundle)
    report_text = json.dumps({"nulls": nulls, "unusable": report, "parts": model.meta["parts"]})
    spark.createDataFrame([(report_text,)], "value string").coalesce(1).write.mode("overwrite").text(f"{bundle}/report")
    loaded = DelayModel.load(bundle)
    loaded.meta |= {"nulls": nulls, "unusable": report, "fitted": model}
    return loaded


def history_model(spark: SparkSession, folder: str, params: ForestParams = ForestParams(), refit: bool = False,
                  bundle: str | None = None) -> DelayModel:
    """The session's trained and reloaded model for the history in ``folder``.

    A fit saves the model as ``bundle``, from which another process can serve.
    """
    path = table_path(folder, "flight_history")
    key = (fingerprint(spark, path), params)
    if refit or key not in _MODELS:
        model = fit_and_save(spark, history(spark, folder), params, "skip", bundle or bundle_dir(spark, path, params))
        model.meta["fit"] = uuid.uuid4().hex  # tells this fit apart from any later refit
        _MODELS[key] = model
    return _MODELS[key]


def scored_usable(spark: SparkSession, folder: str) -> DataFrame:
    """Usable history rows with their actual class ``label`` and ``Prediction``."""
    model = history_model(spark, folder)
    usable = spread(usable_rows(history(spark, folder)))
    return model.score(usable).withColumn("label", delay_class("ArrDelay"))


def class_report(scored: DataFrame) -> DataFrame:
    """Per class 0..3: label count, predicted count and the overall training accuracy.

    One aggregation pass computes all counts.
    """
    aggs = []
    for k in range(4):
        aggs += [
            F.count_if(F.col("label") == float(k)).alias(f"l{k}"),
            F.count_if(F.col("Prediction") == float(k)).alias(f"p{k}"),
        ]
    wide = scored.agg(*aggs, F.count_if(F.col("label") == F.col("Prediction")).alias("correct"),
                      F.count(F.lit(1)).alias("rows"))
    accuracy = F.try_divide(F.col("correct"), F.col("rows"))
    rows = [
        F.struct(F.lit(k).alias("class"), F.col(f"l{k}").alias("label_count"),
                 F.col(f"p{k}").alias("predicted_count"), accuracy.alias("training_accuracy"))
        for k in range(4)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def train_delay_model(spark: SparkSession, folder: str, bundle: str | None = None) -> DataFrame:
    """Train on the whole history, save the bundle, and report class counts and accuracy."""
    history_model(spark, folder, refit=True, bundle=bundle)
    return class_report(scored_usable(spark, folder))


def training_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of usable training rows whose predicted class equals the actual class."""
    s = scored_usable(spark, folder)
    wide = s.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == F.col("Prediction")).alias("correct"))
    return wide.select("rows", "correct", F.try_divide(F.col("correct"), F.col("rows")).alias("accuracy"))


def prediction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Usable history rows per predicted class (classes never predicted are absent)."""
    return scored_usable(spark, folder).groupBy("Prediction").agg(F.count(F.lit(1)).alias("count"))


def delay_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows per predicted class 0..3 with the class names users see; empty classes count 0."""
    s = scored_usable(spark, folder)
    wide = s.agg(*[F.count_if(F.col("Prediction") == float(k)).alias(f"c{k}") for k in range(4)])
    rows = [
        F.struct(F.lit(float(k)).alias("Prediction"), delay_label(F.lit(float(k))).alias("label"),
                 F.col(f"c{k}").alias("flights"))
        for k in range(4)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def prediction_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Usable training rows per (actual class, predicted class), all 16 pairs, zeros included."""
    s = scored_usable(spark, folder)
    pairs = [(a, p) for a in range(4) for p in range(4)]
    wide = s.agg(*[F.count_if((F.col("label") == float(a)) & (F.col("Prediction") == float(p))).alias(f"c{a}{p}")
                   for a, p in pairs])
    rows = [F.struct(F.lit(float(a)).alias("label"), F.lit(float(p)).alias("Prediction"), F.col(f"c{a}{p}").alias("flights"))
            for a, p in pairs]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def later_flight_accuracy(spark: SparkSession, folder: str, cutoff: str = "2016-07-01",
                          params: ForestParams = ForestParams()) -> DataFrame:
    """Train on flights before ``cutoff`` and measure the model, per class, on the later ones.

    ``baseline_accuracy`` is what always answering the training part's most
    frequent class would reach. If either part has no usable row, the job stops.
    """
    early = F.col("FlightDate") < F.lit(date.fromisoformat(cutoff))
    usable = usable_rows(history(spark, folder))
    sizes = usable.agg(F.count_if(early), F.count_if(~early)).first()
    if min(sizes) == 0:
        raise ValueError(f"{sizes[0]} usable flights before {cutoff} and {sizes[1]} from then on: both parts need some")
    model = train(usable.where(early), params)
    scored = model.score(spread(usable)).withColumn("label", delay_class("ArrDelay"))

    label, predicted = F.col("label"), F.col("Prediction")
    per_class = lambda condition: F.array(*[F.count_if(condition(float(k))) for k in range(4)])
    counts = scored.agg(
        per_class(lambda k: early & (label == k)).alias("learned"),
        F.count_if(early & (label == predicted)).alias("learned_correct"),
        per_class(lambda k: ~early & (label == k)).alias("labels"),
        per_class(lambda k: ~early & (predicted == k)).alias("predictions"),
        per_class(lambda k: ~early & (label == k) & (predicted == k)).alias("hits"),
    )
    total = lambda name: F.aggregate(name, F.lit(0).cast("bigint"), lambda a, b: a + b)
    usual = F.array_position("learned", F.array_max("learned"))  # the lowest class on ties
    overall = counts.select(
        F.posexplode(F.arrays_zip("labels", "predictions", "hits")).alias("class", "of"),
        (total("hits") / total("labels")).alias("accuracy"),
        (F.element_at("labels", usual.cast("int")) / total("labels")).alias("baseline_accuracy"),
        (F.col("learned_correct") / total("learned")).alias("train_accuracy"),
    )
    return overall.select(
        "class", F.col("of.labels").alias("label_count"), F.col("of.predictions").alias("predicted_count"), F.col("of.hits").alias("correct"),
        F.try_divide(F.col("of.hits"), F.col("of.predictions")).alias("precision"),
        F.try_divide(F.col("of.hits"), F.col("of.labels")).alias("recall"),
        "accuracy", "baseline_accuracy", "train_accuracy",
    )


FEATURE_NAMES = ["DepDelay", "Distance", "DayOfMonth", "DayOfWeek", "DayOfYear",
                 "Carrier_index", "Origin_index", "Dest_index", "Route_index"]


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """The forest's importance of each of the nine features, largest first."""
    forest = history_model(spark, folder).pipeline.stages[-1]
    weights = forest.featureImportances.toArray().tolist()
    rows = [(name, float(w)) for name, w in zip(FEATURE_NAMES, weights)]
    table = spark.createDataFrame(rows, "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return table.withColumn("rank", rank.cast("int"))


def score_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every history row with its actual class and the model's predicted class."""
    model = history_model(spark, folder)
    scored = model.score(spread(history(spark, folder)))
    return scored.select(
        "Carrier", "FlightDate", "FlightNum", "Origin", "Dest", "CRSDepTime", "ArrDelay",
        delay_class("ArrDelay").alias("label"), "Prediction",
    )


def sample_predictions(spark: SparkSession, folder: str, fraction: float = 0.001, seed: int = 18, n: int = 6) -> DataFrame:
    """A seeded sample of training rows with their predictions, earliest scheduled departure first.

    A row's place in its file decides, so the same files give the same rows
    whatever the partitions. Only the rows shown are scored.
    """
    cols = ["CRSDepTime", "Carrier", "Origin", "Dest", "DepDelay", "ArrDelay", "label", "Prediction"]
    placed = history(spark, folder).select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    shown = sample_rows(usable_rows(placed), fraction, seed, n, ["CRSDepTime", "file", "row"], key=["file", "row"])
    scored = history_model(spark, folder).score(shown).withColumn("label", delay_class("ArrDelay"))
    return scored.orderBy(*ascending(["CRSDepTime", "file", "row"])).select(*cols)


def compare_saved_copy(spark: SparkSession, model: DelayModel, flights: DataFrame, bundle: str) -> DataFrame:
    """Save ``model`` over ``bundle`` (replacing what is there), load it and compare on ``flights``.

    Returns one row: rows scored, rows whose predictions differ, and
    vocabulary values whose index differs between the copies.
    """
    model.save(bundle)
    reloaded = DelayModel.load(bundle)
    before = model.score(spread(flights)).withColumnRenamed("Prediction", "__before")
    both = reloaded.score(before)
    a = {(c, v): i for c, v, i in model.vocabulary()}
    b = {(c, v): i for c, v, i in reloaded.vocabulary()}
    vocab_mismatches = sum(1 for k in set(a) | set(b) if a.get(k) != b.get(k))
    return both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("__before").eqNullSafe(F.col("Prediction"))).alias("mismatches"),
    ).withColumn("vocabulary_mismatches", F.lit(vocab_mismatches).cast("bigint"))


def save_and_reload_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the model as it was fitted, load it, and count differing predictions."""
    model = history_model(spark, folder)
    return compare_saved_copy(spark, model.meta["fitted"], history(spark, folder), model.meta.get("path") or new_work_dir(spark, "models"))


def train_reload_and_score(spark: SparkSession, training: DataFrame, params: ForestParams) -> DataFrame:
    """Train on ``training``, save the bundle, and score ``training`` with the reloaded copy only."""
    bundle = new_work_dir(spark, "models")
    fitted = train(training, params)
    fitted.save(bundle)
    return DelayModel.load(bundle).score(training)


def all_features(params: ForestParams = ForestParams()) -> ForestParams:
    """The same forest, letting every split consider all nine features."""
    return replace(params, feature_subset="all")
