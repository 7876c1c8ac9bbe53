"""The arrival-delay classifier: one feature path, one saved bundle.

The bundle is a folder with two saved ML objects:

* ``pipeline`` - a PipelineModel: a SQL stage that derives the route code and
  the calendar features from FlightDate (Monday = 1), one category indexer
  per column built from the ranked vocabularies (unseen and null values get
  the vocabulary size), the assembler that packs the nine features in
  their fixed order (null numbers become NaN) and the random forest.
* ``label_rule`` - the Bucketizer that turns arrival delay into the class the
  forest learns.

Training, batch scoring and the request stream all call ``DelayModel.score``,
so a flight gets the same vector whichever way it arrives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.delay import label_bucketizer
from aeroframe.plans.vocabulary import collect_labels, fit_category_index, indexer_models
from aeroframe.schemas import CATEGORY_COLUMNS, DEFAULT_MAX_BINS, REQUIRED_TRAINING_COLUMNS

# Internal columns the model adds; all are dropped from scored output.
ROUTE = "f_route"
NUMERIC = ["f_dep_delay", "f_distance", "f_day_of_month", "f_day_of_week", "f_day_of_year"]
CATEGORY_INPUTS = ["Carrier", "Origin", "Dest", ROUTE]
INDEXES = ["f_carrier_index", "f_origin_index", "f_dest_index", "f_route_index"]
FEATURES = "f_features"
RAW = "f_raw"
PROBABILITY = "f_probability"
LABEL = "f_label"
INTERNAL = [ROUTE, *NUMERIC, *INDEXES, FEATURES, RAW, PROBABILITY, LABEL]

# The SQL stage of the bundle: route code, the two numeric inputs and the
# calendar fields of FlightDate with Monday = 1.
FEATURE_SQL = f"""
SELECT *,
       concat(Origin, '-', Dest) AS {ROUTE},
       CAST(DepDelay AS DOUBLE) AS {NUMERIC[0]},
       CAST(Distance AS DOUBLE) AS {NUMERIC[1]},
       CAST(dayofmonth(FlightDate) AS DOUBLE) AS {NUMERIC[2]},
       CAST(weekday(FlightDate) + 1 AS DOUBLE) AS {NUMERIC[3]},
       CAST(dayofyear(FlightDate) AS DOUBLE) AS {NUMERIC[4]}
FROM __THIS__
"""

# Class count of the label; attached as metadata so the forest needs no
# extra pass to discover it.
NUM_CLASSES = 4


@dataclass(frozen=True)
class ForestParams:
    """Random forest settings; the defaults are the training job's."""

    num_trees: int = 20
    max_depth: int = 5
    impurity: str = "gini"
    feature_subset: str = "auto"
    max_bins: int = DEFAULT_MAX_BINS
    max_memory_mb: int = 1024
    seed: int = 18
    part_rows: int = 500_000  # training rows in a partition, about
    min_parts: int = 8


@dataclass
class DelayModel:
    """A fitted feature pipeline and forest, plus the saved label rule."""

    pipeline: PipelineModel
    label_rule: Bucketizer
    meta: dict = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``Prediction`` (class 0..3 as a double) to every row of ``df``.

        ``df`` needs DepDelay, Distance, FlightDate, Carrier, Origin and Dest.
        A null number is scored as missing (NaN) and a null or unseen
        category as the extra index; every row gets a prediction.
        """
        base = df.drop("Prediction") if "Prediction" in df.columns else df
        return self.pipeline.transform(base).drop(*INTERNAL)

    def feature_arrays(self, df: DataFrame) -> DataFrame:
        """The nine-number feature vector of every row as ``array<double>``."""
        return feature_arrays(PipelineModel(self.pipeline.stages[:-1]), df)

    def labelled(self, df: DataFrame, delay_col: str = "ArrDelay", name: str = "label") -> DataFrame:
        """Add the class of ``delay_col`` with the saved label rule."""
        return apply_label_rule(self.label_rule, df, delay_col, name)

    def save(self, path: str) -> None:
        """Save the bundle, replacing any bundle already at ``path``."""
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        self.label_rule.write().overwrite().save(f"{path}/label_rule")

    @classmethod
    def load(cls, path: str) -> "DelayModel":
        """Load a saved bundle."""
        return cls(PipelineModel.load(f"{path}/pipeline"), Bucketizer.load(f"{path}/label_rule"), {"path": path})

    def vocabulary(self) -> list[tuple[str, str, int]]:
        """(column, value, index) of every category value the model knows."""
        indexers = self.pipeline.stages[1 : 1 + len(CATEGORY_COLUMNS)]
        return [
            (column, value, i)
            for column, indexer in zip(CATEGORY_COLUMNS, indexers)
            for i, value in enumerate(indexer.labels)
        ]


def apply_label_rule(rule: Bucketizer, df: DataFrame, delay_col: str, name: str) -> DataFrame:
    """Class of ``delay_col`` by ``rule``; adding 0.0 first puts -0.0 in class 2."""
    tmp = "f_signless_delay"
    staged = df.withColumn(tmp, F.col(delay_col) + F.lit(0.0))
    return rule.copy({rule.inputCol: tmp, rule.outputCol: name}).transform(staged).drop(tmp)


def feature_pipeline(labels: list[list[str]]) -> PipelineModel:
    """The model's feature stages alone, from ranked vocabularies (no forest)."""
    return PipelineModel(
        [
            SQLTransformer(statement=FEATURE_SQL),
            *indexer_models(labels, CATEGORY_INPUTS, INDEXES),
            VectorAssembler(inputCols=NUMERIC + INDEXES, outputCol=FEATURES, handleInvalid="keep"),
        ]
    )


def feature_arrays(features: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply feature stages and expose the vector as ``features array<double>``."""
    staged = features.transform(df)
    return staged.withColumn("features", vector_to_array(F.col(FEATURES))).drop(*INTERNAL)


def usable_rows(history: DataFrame, required: Sequence[str] = REQUIRED_TRAINING_COLUMNS) -> DataFrame:
    """Rows whose required columns are non-null (and, for doubles, not NaN)."""
    types = dict(history.dtypes)
    cond = F.lit(True)
    for c in required:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return history.where(cond)


def needed_bins(labels: list[list[str]], max_bins: int) -> int:
    """Bins the forest needs: every category value plus one for unseen values."""
    return max([max_bins] + [len(v) + 1 for v in labels])


def train(training: DataFrame, params: ForestParams = ForestParams(), delay_col: str = "ArrDelay") -> DelayModel:
    """Fit vocabularies and the forest on ``training`` (usable rows, repeats counted).

    Only the seven model inputs are read, into a layout that depends on the
    rows alone (see ``laid_out``). It is cached for the passes of the fit. A lost block is computed
    again with the same rows in the same order.
    """
    inputs = dict.fromkeys([delay_col, "DepDelay", "Distance", "FlightDate", "Carrier", "Origin", "Dest"])
    rows = training.select(*inputs)
    parts = max(params.min_parts, -(-rows.count() // params.part_rows))
    rows = laid_out(rows, parts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _fit(rows, params, delay_col)
    finally:
        rows.unpersist()
    model.meta["parts"] = parts
    return model


def laid_out(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` in ``parts`` partitions by hash, each in a fixed order.

    The forest draws its samples by partition and position, so the same rows
    give the same forest on any cluster, whatever files they come from.
    """
    return rows.repartition(parts, *rows.columns).sortWithinPartitions(*rows.columns)


def _fit(training: DataFrame, params: ForestParams, delay_col: str) -> DelayModel:
    """Vocabularies, then the pipeline with the forest, over cached training columns."""
    labels = collect_labels(fit_category_index(training))
    rule = label_bucketizer("ArrDelay", "label")
    labelled = apply_label_rule(rule, training, delay_col, LABEL)
    labelled = labelled.withColumn(
        LABEL,
        F.col(LABEL).alias(LABEL, metadata={"ml_attr": {"type": "nominal", "name": LABEL, "num_vals": NUM_CLASSES}}),
    )
    forest = RandomForestClassifier(
        featuresCol=FEATURES,
        labelCol=LABEL,
        predictionCol="Prediction",
        rawPredictionCol=RAW,
        probabilityCol=PROBABILITY,
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        impurity=params.impurity,
        featureSubsetStrategy=params.feature_subset,
        maxBins=needed_bins(labels, params.max_bins),
        maxMemoryInMB=params.max_memory_mb,
        seed=params.seed,
        # Node ids of every row and tree would take more memory than the rows themselves,
        # and walking these shallow trees again is cheap.
        cacheNodeIds=False,
    )
    stages = [*feature_pipeline(labels).stages, forest]
    fitted = Pipeline(stages=stages).fit(labelled)
    return DelayModel(fitted, rule, {"max_bins": needed_bins(labels, params.max_bins)})
