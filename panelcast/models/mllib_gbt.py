"""Spark MLlib's gradient-boosted trees, set up to match the other boosters' settings.

MLlib weights its first tree 1.0 and fits each later tree to the gradient of
squared error, which is twice the residual. A step size of half the learning
rate therefore shrinks every later tree's contribution to ``learning_rate`` times
the residual fit, as in the histogram boosters.

Features are assembled into one vector; a category index becomes K indicator
slots (none dropped). A plain numeric code carries no category metadata, so it
is split as a number and any number of districts trains.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from panelcast.models.binning import MAX_BINS
from panelcast.models.boosting import BoosterSpec


def feature_stages(numeric: list[str], category: str | None = None, drop_last: bool = False) -> list:
    """Stages that assemble ``_features`` from the numeric columns and the category's indicators."""
    if not category:
        return [VectorAssembler(inputCols=numeric, outputCol="_features", handleInvalid="error")]
    one_hot = OneHotEncoder(
        inputCols=[category], outputCols=["_onehot"], dropLast=drop_last, handleInvalid="error" if drop_last else "keep"
    )
    return [one_hot, VectorAssembler(inputCols=[*numeric, "_onehot"], outputCol="_features", handleInvalid="error")]


def gbt_pipeline(spec: BoosterSpec, numeric: list[str], label: str, category: str | None = None) -> Pipeline:
    stages = feature_stages(numeric, category)
    stages.append(
        GBTRegressor(
            labelCol=label,
            featuresCol="_features",
            predictionCol="prediction",
            maxIter=spec.n_trees,
            stepSize=spec.learning_rate / 2.0,
            maxDepth=spec.max_depth,
            seed=spec.seed,
            minInstancesPerNode=max(spec.min_rows_per_leaf, 1),
            maxBins=MAX_BINS,
            lossType="squared",
            subsamplingRate=1.0,
            featureSubsetStrategy="all",
        )
    )
    return Pipeline(stages=stages)


def fit_gbt(
    train: DataFrame, spec: BoosterSpec, numeric: list[str], label: str, category: str | None = None
) -> PipelineModel:
    return gbt_pipeline(spec, numeric, label, category).fit(train)


def score_gbt(model: PipelineModel, df: DataFrame, output: str = "prediction") -> DataFrame:
    scored = model.transform(df)
    cols = [c for c in df.columns if c != output]
    return scored.select(*cols, scored["prediction"].alias(output))
