"""Model jobs: bin edges, histograms, split search, boosters, comparison and persistence.

Two encodings of the district feed the models, both derived from the feature
table: ``frequency`` puts the frequency-ordered code in as a plain number
(18 features), ``one_hot`` adds K indicators of the alphabetical code to the
17 shared features (handled by the boosters as one category index).
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.models.binning import add_bins, edges_frame, quantile_edges
from panelcast.models.boosting import (
    KINDS,
    BoostedTrees,
    BoosterSpec,
    FeatureLayout,
    fit_boosters,
    load_model,
    make_layout,
    save_model,
)
from panelcast.models.mllib_gbt import fit_gbt, score_gbt
from panelcast.models.splits import exact_best_splits
from panelcast.operators.encoding import encode
from panelcast.operators.ingest import union_all
from panelcast.operators.metrics import regression_metrics, rounded_report
from panelcast.operators.stats import quote, string_literal
from panelcast.plans.common import MODEL_SPECS
from panelcast.plans.features import BASE_FEATURES, LABEL_FEATURES, FeatureSet, feature_set, with_frequency_code
from panelcast.session import at_once, new_run_dir
from panelcast.sources.tables import read_model_specs, table_path

ONE_HOT, FREQUENCY = "one_hot", "frequency"
FREQ_COLUMN = "district_freq_code"
LABEL = "pm2_5"
STANDARD_MODEL = "leafwise_50"
MLLIB_KIND = "distributed_gbt"


@dataclass
class TrainingSet:
    """Feature-table rows with both district codes, and the fitted dictionaries."""

    features: FeatureSet
    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def training_set(spark: SparkSession, data_dir: str, write_to: str | None = None) -> TrainingSet:
    return coded_training_set(feature_set(spark, data_dir, write_to=write_to))


def coded_training_set(fs: FeatureSet) -> TrainingSet:
    return TrainingSet(fs, with_frequency_code(fs, FREQ_COLUMN))


def numeric_features(encoding: str) -> list[str]:
    """Numeric model columns of an encoding, in model order."""
    return [*BASE_FEATURES, FREQ_COLUMN] if encoding == FREQUENCY else list(BASE_FEATURES)


def model_specs(spark: SparkSession, data_dir: str) -> dict[str, BoosterSpec]:
    rows = read_model_specs(spark, table_path(data_dir, MODEL_SPECS)).collect()
    return {r["model_name"]: (BoosterSpec.from_row(r)) for r in rows}


def layout_for(ts: TrainingSet, encoding: str, edges: list[list[float]] | None = None) -> FeatureLayout:
    numeric = numeric_features(encoding)
    if encoding == ONE_HOT:
        return make_layout(ts.train, numeric, "district_code", ts.features.n_categories, edges)
    return make_layout(ts.train, numeric, edges=edges)


@dataclass
class Trained:
    """A fitted model of either family, scored through one interface."""

    spec: BoosterSpec
    encoding: str
    booster: BoostedTrees | None = None
    pipeline: object | None = None

    def score(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        if self.booster is not None:
            return self.booster.transform(df, output)
        return score_gbt(self.pipeline, df, output)


def train_models(ts: TrainingSet, specs: list[BoosterSpec], encoding: str) -> list[Trained]:
    """Fit every spec on the same train rows; histogram boosters share their passes.

    Spark's own booster is fitted at the same time, as its jobs do not depend on the others.
    """
    fitted = _fit(ts, specs, encoding)
    return [fitted[s.name] for s in specs]


def _fit(ts: TrainingSet, specs: list[BoosterSpec], encoding: str) -> dict[str, Trained]:
    unknown = {s.kind for s in specs} - {*KINDS, MLLIB_KIND}
    if unknown:
        raise ValueError(f"unknown model kinds {sorted(unknown)}")

    def boosters(chosen: list[BoosterSpec]) -> list[Trained]:
        models = fit_boosters(ts.train, LABEL, layout_for(ts, encoding), chosen)
        return [Trained(spec, encoding, booster=model) for spec, model in zip(chosen, models)]

    def distributed_gbt(spec: BoosterSpec) -> list[Trained]:
        category = "district_code" if encoding == ONE_HOT else None
        return [Trained(spec, encoding, pipeline=fit_gbt(ts.train, spec, numeric_features(encoding), LABEL, category))]

    fits = [functools.partial(distributed_gbt, s) for s in specs if s.kind == MLLIB_KIND]
    if hist_specs := [s for s in specs if s.kind in KINDS]:
        fits.append(functools.partial(boosters, hist_specs))
    return {trained.spec.name: trained for group in at_once(ts.rows.sparkSession, fits) for trained in group}


def scored_rows(trained: Trained, rows: DataFrame) -> DataFrame:
    return trained.score(rows).select(
        "site_id", "ts", "district", "hour", "split", F.col(LABEL).alias("actual"), "prediction"
    )


# ---- jobs -------------------------------------------------------------------------------
def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantile edges of each model feature over the feature table's train rows."""
    train = feature_set(spark, data_dir).table.where(F.col("split") == "train")
    edges = quantile_edges(train, LABEL_FEATURES)
    return edges_frame(spark, LABEL_FEATURES, edges)


def root_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual sums and counts per feature bin at the root of the first tree."""
    ts = training_set(spark, data_dir)
    numeric = numeric_features(FREQUENCY)
    train = ts.train
    edges = quantile_edges(train, numeric)
    mean = train.agg(F.avg(LABEL)).first()[0]
    binned = add_bins(train, numeric, edges).withColumn("_res", F.col(LABEL) - F.lit(mean))
    args = []
    for i, name in enumerate(LABEL_FEATURES):
        args += [string_literal(name), f"_b{i}", "_res", quote(LABEL)]
    stacked = binned.selectExpr(f"stack({len(LABEL_FEATURES)}, {', '.join(args)}) AS (feature, bin_index, r, y)")
    return stacked.groupBy("feature", "bin_index").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sum("r").alias("sum_residual"),
        F.sum(F.col("y").cast("double")).alias("sum_label"),
    )


def best_first_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each model feature, the exact root split of the train target by squared error."""
    ts = training_set(spark, data_dir)
    return exact_best_splits(ts.train, dict(zip(LABEL_FEATURES, numeric_features(FREQUENCY))), LABEL)


def _metrics(scored: DataFrame, by=("split",)) -> DataFrame:
    return regression_metrics(scored, "actual", "prediction", by=list(by))


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """MLlib's booster ('distributed_gbt_50') on the frequency-coded features, per split."""
    ts = training_set(spark, data_dir)
    spec = model_specs(spark, data_dir)["distributed_gbt_50"]
    (trained,) = train_models(ts, [spec], FREQUENCY)
    return _metrics(scored_rows(trained, ts.rows)).select("split", "n_rows", "mae", "mse", "rmse", "r2")


def boosted_test_errors(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    ts = training_set(spark, data_dir)
    spec = model_specs(spark, data_dir)[model_name]
    (trained,) = train_models(ts, [spec], FREQUENCY)
    m = regression_metrics(scored_rows(trained, ts.test), "actual", "prediction")
    return m.select(F.lit(model_name).alias("model_name"), "n_rows", "mae", "mse", "rmse", "r2")


def boost_leafwise(spark: SparkSession, data_dir: str) -> DataFrame:
    return boosted_test_errors(spark, data_dir, "leafwise_50")


def boost_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    return boosted_test_errors(spark, data_dir, "depthwise_50")


def boost_oblivious(spark: SparkSession, data_dir: str) -> DataFrame:
    return boosted_test_errors(spark, data_dir, "oblivious_50")


def _standard_model(spark: SparkSession, data_dir: str, ts: TrainingSet, encoding: str = FREQUENCY) -> Trained:
    spec = model_specs(spark, data_dir)[STANDARD_MODEL]
    return train_models(ts, [spec], encoding)[0]


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = training_set(spark, data_dir)
    scored = scored_rows(_standard_model(spark, data_dir, ts), ts.test)
    return scored.select("site_id", "ts", "actual", "prediction")


def train_test_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = training_set(spark, data_dir)
    scored = scored_rows(_standard_model(spark, data_dir, ts), ts.rows)
    return _metrics(scored).select("split", "n_rows", "r2")


def compare_model_rows(spark: SparkSession, data_dir: str, ts: TrainingSet | None = None) -> DataFrame:
    """Every configured model on the one-hot features: test MAE, MSE, RMSE and R2."""
    ts = ts or training_set(spark, data_dir)
    specs = list(model_specs(spark, data_dir).values())
    scored = [
        scored_rows(trained, ts.test).select(
            F.lit(trained.spec.name).alias("model_name"), F.lit(trained.spec.kind).alias("kind"), "actual", "prediction"
        )
        for trained in train_models(ts, specs, ONE_HOT)
    ]
    errors = regression_metrics(union_all(scored), "actual", "prediction", by=["model_name", "kind"])
    return errors.select("model_name", "kind", "n_rows", "mae", "mse", "rmse", "r2").checkpoint()


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_model_rows(spark, data_dir)


def best_model(comparison: DataFrame, metric: str = "rmse") -> DataFrame:
    """The model with the smallest ``metric``; ties to the smallest name (code points)."""
    w = Window.orderBy(F.col(metric).asc_nulls_last(), F.col("model_name").asc())
    ranked = comparison.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).select("model_name", "rmse", "mae", "r2")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return best_model(compare_model_rows(spark, data_dir))


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded_report(compare_model_rows(spark, data_dir), "model_name")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save, load in a fresh session and score: predictions before and after."""
    ts = training_set(spark, data_dir)
    trained = _standard_model(spark, data_dir, ts)
    path = new_run_dir(spark, "saved-model")
    save_model(spark, trained.booster, f"{path}/model")
    ts.features.frequency.write.parquet(f"{path}/dictionary_frequency")
    trained.booster.transform(ts.test, "prediction_saved").drop(FREQ_COLUMN).write.parquet(f"{path}/rows")

    fresh = spark.newSession()
    loaded = load_model(fresh, f"{path}/model")
    dictionary = fresh.read.parquet(f"{path}/dictionary_frequency")
    coded = encode(fresh.read.parquet(f"{path}/rows"), dictionary, "district", FREQ_COLUMN)
    scored = loaded.transform(coded, "prediction_loaded")
    return scored.select("site_id", "ts", "prediction_saved", "prediction_loaded")
