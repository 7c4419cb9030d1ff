"""Features, forest fits and cross-validation with MLlib.

Category indexes are fitted on training rows only (most frequent first, ties by value); a
value unseen in training encodes as an all-zero block. Fits are made reproducible by fixing
the partitioning and row order of the training rows: MLlib's forest samples per partition,
so the same seed on differently partitioned data grows different trees.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.prepare import check_no_leak

# Model inputs of the tip study: ten numeric features, then two one-hot blocks.
TRIP_NUMERIC_FEATURES = [
    "trip_distance", "trip_duration_min", "fare_amount", "tolls_amount", "congestion_surcharge",
    "airport_fee", "passenger_count", "pickup_hour", "pickup_dow", "pickup_month",
]
TRIP_CATEGORICAL_FEATURES = ["origin_zone", "day_type"]


@dataclass(frozen=True)
class ClassifierSpec:
    """Any MLlib classifier that predicts probabilities, with the columns it learns from.

    ``estimator`` carries its own settings; its label and feature columns are set here."""

    estimator: Estimator
    numeric: list[str] = field(default_factory=lambda: list(TRIP_NUMERIC_FEATURES))
    categorical: list[str] = field(default_factory=lambda: list(TRIP_CATEGORICAL_FEATURES))
    label: str = "label"
    fit_partitions: int = 8

    def classifier(self) -> Estimator:
        return self.estimator.copy({self.estimator.labelCol: self.label, self.estimator.featuresCol: "features"})


@dataclass(frozen=True)
class ForestSpec:
    """Random forest settings: 50 trees of depth 8, seed 42, Gini, 32 bins, bootstrap and
    automatic feature subsets by default."""

    num_trees: int = 50
    max_depth: int = 8
    seed: int = 42
    impurity: str = "gini"
    max_bins: int = 32
    bootstrap: bool = True
    feature_subset: str = "auto"
    numeric: list[str] = field(default_factory=lambda: list(TRIP_NUMERIC_FEATURES))
    categorical: list[str] = field(default_factory=lambda: list(TRIP_CATEGORICAL_FEATURES))
    label: str = "label"
    fit_partitions: int = 8

    def classifier(self) -> Estimator:
        return RandomForestClassifier(
            labelCol=self.label, featuresCol="features", numTrees=self.num_trees, maxDepth=self.max_depth,
            seed=self.seed, impurity=self.impurity, maxBins=self.max_bins, bootstrap=self.bootstrap,
            featureSubsetStrategy=self.feature_subset,
        )


Spec = ForestSpec | ClassifierSpec


def complete_rows(df: DataFrame, numeric: list[str]) -> DataFrame:
    """Rows whose numeric features are all present and not NaN, those cast to double."""
    cond = F.lit(True)
    for c in numeric:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    out = df.filter(cond)
    for c in numeric:
        out = out.withColumn(c, F.col(c).cast("double"))
    return out


def category_index(train: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, n_train, idx): training rows per value, idx from 0 in order of
    frequency, ties by value. Each window partition holds one column's distinct values."""
    long = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("__cv")
    ).select("__cv.column_name", "__cv.value").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_train"))
    w = Window.partitionBy("column_name").orderBy(F.col("n_train").desc(), F.col("value").asc())
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def one_hot_columns(df: DataFrame, index: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each categorical column by one 0/1 double column per value seen in training,
    named ``<column>_<value>``, in value order. The index is small (one row per category
    value), so its values are read on the driver to build the projection."""
    seen: dict[str, list[str]] = {c: [] for c in cols}
    for row in index.select("column_name", "value").orderBy("column_name", "value").collect():
        seen.setdefault(row["column_name"], []).append(row["value"])
    out = df
    for c in cols:
        for v in seen.get(c, []):
            out = out.withColumn(f"{c}_{v}", F.when(F.col(c) == v, F.lit(1.0)).otherwise(F.lit(0.0)))
    return out.drop(*cols)


def classifier_pipeline(spec: Spec) -> Pipeline:
    """String index (fitted on the training rows, unseen values kept apart) -> one-hot ->
    assemble -> classifier. One-hot slots are named ``<column>_<value>``."""
    check_no_leak(spec.numeric + spec.categorical)
    stages = []
    encoded = []
    for c in spec.categorical:
        stages.append(StringIndexer(inputCol=f"{c}__raw", outputCol=f"{c}__idx", handleInvalid="keep", stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=c, dropLast=True))
        encoded.append(c)
    stages.append(VectorAssembler(inputCols=spec.numeric + encoded, outputCol="features", handleInvalid="error"))
    stages.append(spec.classifier())
    return Pipeline(stages=stages)


def model_input(df: DataFrame, spec: Spec, key: str = "trip_id", keep: list[str] | None = None) -> DataFrame:
    """The columns the pipeline reads, categorical columns renamed for the indexer, and ``keep``."""
    cats = [F.col(c).alias(f"{c}__raw") for c in spec.categorical]
    return complete_rows(df, spec.numeric).select(key, *(keep or []), F.col(spec.label).cast("double").alias(spec.label), *spec.numeric, *cats)


def stable_order(df: DataFrame, spec: Spec, key: str = "trip_id") -> DataFrame:
    """Fixed partition count and row order, so a seeded fit is reproducible."""
    return df.repartition(spec.fit_partitions, key).sortWithinPartitions(key)


def fit_classifier(train: DataFrame, spec: Spec, key: str = "trip_id") -> PipelineModel:
    """Fit the pipeline on the training rows in a fixed order. The ordered input is cached
    for the duration of the fit, because the indexers and the forest's set-up passes each
    read it; the forest caches its own binned copy for the tree iterations."""
    ordered = stable_order(model_input(train, spec, key), spec, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return classifier_pipeline(spec).fit(ordered)
    finally:
        ordered.unpersist()


def score_rows(
    model: PipelineModel, df: DataFrame, spec: Spec, key: str = "trip_id", threshold: float = 0.5, keep: list[str] | None = None
) -> DataFrame:
    """(key, keep..., label, score, prediction): class-1 probability and score > threshold."""
    keep = keep or []
    scored = model.transform(model_input(df, spec, key, keep))
    score = vector_to_array(F.col("probability"))[1]
    return scored.select(
        key, *keep, F.col(spec.label).cast("int").alias("label"), score.alias("score"),
        F.when(score > threshold, F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )


def slot_names(model: PipelineModel, spec: Spec) -> list[str]:
    """What each place of the feature vector holds: the numeric features, then for each category
    the values that its indexer learned, most frequent first. Places beyond these are ``f_<index>``."""
    indexers = [stage for stage in model.stages if isinstance(stage, StringIndexerModel)]
    learned = [f"{column}_{value}" for column, indexer in zip(spec.categorical, indexers, strict=True) for value in indexer.labels]
    known = spec.numeric + learned
    return known + [f"f_{place}" for place in range(len(known), model.stages[-1].numFeatures)]


def feature_importances(model: PipelineModel, spec: Spec) -> list[tuple[str, float]]:
    """Impurity importances of the fitted trees, named by slot (non-negative, sum 1); none for a
    model without trees."""
    if not hasattr(model.stages[-1], "featureImportances"):
        return []
    return list(zip(slot_names(model, spec), model.stages[-1].featureImportances.toArray().tolist(), strict=True))
