"""Train, evaluate and release models that predict the energy cost of an asset's daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lakeworks.governance.lineage import compute_table_digest
from lakeworks.ml.regression import (
    LinearModel,
    assign_acceptance_band,
    add_interaction,
    fit_linear_model,
    fit_linear_models,
    compute_regression_metrics,
)
from lakeworks.ml.releases import CandidateModel, ModelRegistry
from lakeworks.ml.splits import write_splits
from lakeworks.operators.columns import union_batches, replace_nans_with_nulls
from lakeworks.sinks.tables import overwrite_table
from lakeworks.sources.csv_files import read_csv
from lakeworks.sources.tables import SCHEMAS, read_table, table_path
from lakeworks.workspace import new_temp_path

# Input columns. The product of the three energy factors is kWh; load is a fraction.
ENERGY_FACTORS = ("rated_power_kw", "avg_load_pct", "runtime_hours")
RAW_FEATURES = (*ENERGY_FACTORS, "asset_age_years")
LABEL = "energy_cost_usd"

MODEL_FEATURES = {"raw": RAW_FEATURES, "with_kwh": (*RAW_FEATURES, "kwh")}

# Maximum RMSE, in dollars, for each acceptance band.
RMSE_THRESHOLDS = {"pass": 12.0, "partial": 25.0}


def with_features(df: DataFrame) -> DataFrame:
    """Apply the feature engineering shared by training and inference.

    Cost depends on energy use, a product that a linear model cannot learn from the individual
    factors, so ``kwh`` is added as an interaction term.
    """
    return add_interaction(replace_nans_with_nulls(df), "kwh", ENERGY_FACTORS)


def predict_costs(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Train on the labelled rows and add ``predicted_cost_usd`` to the unlabelled rows."""
    model = fit_linear_model(
        with_features(labelled_df), MODEL_FEATURES["with_kwh"], LABEL
    )
    prediction = model.prediction.alias("predicted_cost_usd")
    return with_features(unlabelled_df).select(*unlabelled_df.columns, prediction)


def predict_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cost of each unlabelled row with a model trained on all labelled rows."""
    labelled_df = read_table(spark, data_dir, "energy_train")
    unlabelled_df = read_table(spark, data_dir, "energy_test_features")
    return predict_costs(labelled_df, unlabelled_df).select(
        "row_id", "predicted_cost_usd"
    )


def predict_from_csv(
    spark: SparkSession, labelled_path: str, unlabelled_path: str
) -> DataFrame:
    """Train and predict from CSV files, returning ``row_id`` and ``predicted_cost_usd``."""
    labelled_df = read_csv(
        spark, labelled_path, SCHEMAS["energy_train"], multi_line=False
    )
    unlabelled_df = read_csv(
        spark, unlabelled_path, SCHEMAS["energy_test_features"], multi_line=False
    )
    return predict_costs(labelled_df, unlabelled_df).select(
        "row_id", "predicted_cost_usd"
    )


def evaluate_energy_models(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Evaluate the models with and without the kWh feature on a holdout set.

    Rows with missing values are dropped. Those whose ``row_id`` is divisible by ``folds`` form the
    holdout set, and the rest form the training set.
    """
    features_df = with_features(read_table(spark, data_dir, "energy_train")).dropna()
    is_holdout = col("row_id") % folds == 0
    models = fit_linear_models(
        features_df.filter(~is_holdout), list(MODEL_FEATURES.values()), LABEL
    )
    scores = []
    for name, model in zip(MODEL_FEATURES, models):
        metrics_df = _evaluate_on_holdout(model, features_df.filter(is_holdout))
        train_rows = lit(model.train_rows).cast("bigint").alias("train_rows")
        scores.append(metrics_df.select(lit(name).alias("model_name"), train_rows, "*"))
    return union_batches(scores).withColumn(
        "band", assign_acceptance_band(col("rmse"), RMSE_THRESHOLDS)
    )


def _evaluate_on_holdout(model: LinearModel, holdout_df: DataFrame) -> DataFrame:
    if not model.train_rows:
        null_metrics = dict.fromkeys(("mae", "rmse"), lit(None).cast("double"))
        return holdout_df.agg(count("*").alias("test_rows")).withColumns(null_metrics)
    predictions_df = holdout_df.select("row_id", model.prediction.alias("predicted"))
    return compute_regression_metrics(
        holdout_df, predictions_df, "row_id", LABEL, "predicted"
    )


def release_models(
    labelled_df: DataFrame, registry: ModelRegistry, source: str, folds: int = 5
) -> None:
    """Write the deduplicated complete rows, fit models with and without kWh, and submit both.

    Rows whose lowest ``row_id`` among duplicates is divisible by ``folds`` form the holdout set.
    """
    complete_df = replace_nans_with_nulls(labelled_df).dropna(
        subset=[*RAW_FEATURES, LABEL]
    )
    deduped_df = complete_df.groupBy(*RAW_FEATURES, LABEL).agg(
        F.min("row_id").alias("row_id")
    )
    split = when(col("row_id") % folds == 0, "held_out").otherwise("train")
    prepared_df = deduped_df.withColumn("split", split)
    data_path = f"{registry.root}/data/{compute_table_digest(prepared_df)}"
    features_df = with_features(overwrite_table(prepared_df, data_path, ["split"]))

    names = ("with_kwh", "raw")
    train_df = features_df.filter("split = 'train'")
    models = fit_linear_models(
        train_df, [MODEL_FEATURES[name] for name in names], LABEL
    )
    for name, model in zip(names, models):
        metrics = _evaluate_on_holdout(
            model, features_df.filter("split = 'held_out'")
        ).first()
        registry.submit(
            CandidateModel(name, model, *metrics, source, data_path),
            RMSE_THRESHOLDS["pass"],
        )


def score_with_live_model(
    unlabelled_df: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """Return the live model's cost predictions and metadata, or no rows if no model is live."""
    live_model = registry.live()
    return (
        with_features(unlabelled_df)
        .filter(lit(live_model is not None))
        .select(
            "row_id",
            lit(live_model and live_model.name).cast("string").alias("model_name"),
            lit(live_model and live_model.model.train_rows)
            .cast("bigint")
            .alias("train_rows"),
            lit(live_model and live_model.rmse).cast("double").alias("rmse"),
            lit(live_model and live_model.model.prediction)
            .cast("double")
            .alias("predicted_cost_usd"),
        )
    )


def release_energy_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Release the cost model if it passes validation, and use it to score the unlabelled rows."""
    registry = ModelRegistry(spark, output or new_temp_path(spark, "energy_models"))
    labelled_df = read_table(spark, data_dir, "energy_train")
    release_models(labelled_df, registry, source=table_path(data_dir, "energy_train"))
    return score_with_live_model(
        read_table(spark, data_dir, "energy_test_features"), registry
    )


def split_energy_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled rows as training, validation and test sets, and return each row's split."""
    labelled_df = replace_nans_with_nulls(read_table(spark, data_dir, "energy_train"))
    output = output or new_temp_path(spark, "energy_splits")
    splits_df = write_splits(
        labelled_df, RAW_FEATURES, output, source=table_path(data_dir, "energy_train")
    )
    return splits_df.select("row_id", "split_name")
