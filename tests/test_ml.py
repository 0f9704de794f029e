import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size

from lakeworks.ml.finetuning import export_conversations, read_examples
from lakeworks.ml.regression import (
    LinearModel,
    fit_linear_model,
    compute_regression_metrics,
)
from lakeworks.ml.releases import CandidateModel, ModelRegistry
from lakeworks.ml.splits import DEFAULT_SPLIT_RATIOS, split_name
from lakeworks.plans import energy
from lakeworks.sources.tables import SCHEMAS, table_path
from tests.support import assert_rows, data_files, rows, table


def load_energy_features(data_dir, table_name):
    pdf = pd.read_parquet(table_path(data_dir, table_name))
    return pdf.assign(
        kwh=pdf.rated_power_kw * pdf.avg_load_pct * pdf.runtime_hours, one=1
    )


def least_squares(train, test, features):
    columns = ["one", *features]
    weights = np.linalg.lstsq(train[columns].to_numpy(float), train[energy.LABEL])[0]
    return test[columns].to_numpy(float) @ weights


def expected_predictions(data_dir):
    train = load_energy_features(data_dir, "energy_train").dropna()
    test = load_energy_features(data_dir, "energy_test_features")
    predictions = least_squares(train, test, energy.MODEL_FEATURES["with_kwh"]).tolist()
    return [
        (row_id, None if math.isnan(value) else value)
        for row_id, value in zip(test.row_id, predictions)
    ]


def test_predictions_match_numpy_least_squares(spark, data_dir):
    assert_rows(
        energy.predict_energy_cost(spark, data_dir), expected_predictions(data_dir)
    )


def test_metrics_are_computed_on_holdout_set(spark, data_dir):
    complete_rows = load_energy_features(data_dir, "energy_train").dropna()
    train = complete_rows[complete_rows.row_id % 5 != 0]
    test = complete_rows[complete_rows.row_id % 5 == 0]
    expected = []
    for name, features in energy.MODEL_FEATURES.items():
        errors = least_squares(train, test, features) - test[energy.LABEL]
        mae = float(errors.abs().mean())
        rmse = math.sqrt((errors**2).mean())
        band = "pass" if rmse <= 12 else "partial" if rmse <= 25 else "fail"
        expected.append((name, len(train), len(test), mae, rmse, band))
    assert_rows(energy.evaluate_energy_models(spark, data_dir), expected)


def test_model_reaches_pass_band_only_with_kwh_feature(spark, sample_data):
    metrics_df = energy.evaluate_energy_models(spark, sample_data)
    bands = dict(rows(metrics_df.select("model_name", "band")))
    assert bands["with_kwh"] == "pass" != bands["raw"]


def test_empty_training_set_yields_null_metrics(spark, data_with):
    holdout_only_dir = data_with(energy_train=[(5, 1.0, 1.0, 1.0, 1, 1.0)])
    metrics_df = energy.evaluate_energy_models(spark, holdout_only_dir)
    assert_rows(
        metrics_df, [(name, 0, 1, None, None, "fail") for name in energy.MODEL_FEATURES]
    )


def test_fit_handles_constant_and_collinear_features(spark):
    x = col("id") * 0.1 + 1e6
    df = spark.range(50).withColumns(
        {"x": x, "twice": x * 2, "same": lit(0.1), "y": 3 * x + 4}
    )
    model = fit_linear_model(df, ["x", "twice", "same"], "y")
    assert df.agg(F.max(F.abs(model.prediction - col("y")))).first()[0] < 1e-6
    assert (
        df.select(fit_linear_model(df.limit(0), ["x"], "y").prediction).first()[0]
        is None
    )


@pytest.mark.parametrize(("constant", "partitions"), [(0.83, 7), (0.35, 8), (0.1, 13)])
def test_constant_feature_has_zero_weight_regardless_of_partitioning(
    spark, constant, partitions
):
    noisy_label = col("id") + pmod(F.hash("id"), lit(50))
    df = spark.range(0, 1001, 1, partitions).withColumns(
        {"same": lit(constant), "y": noisy_label}
    )
    assert fit_linear_model(df, ["id", "same"], "y").weights["same"] == 0


def test_regression_metrics_fail_on_missing_prediction(spark):
    labels_df = table(spark, "id int, y double", [(1, 1.0), (2, 2.0)])
    predictions_df = table(spark, "id int, p double", [(1, 1.0)])
    with pytest.raises(PySparkException, match="no prediction for id 2"):
        compute_regression_metrics(labels_df, predictions_df, "id", "y", "p").collect()


def test_splits_match_ratios_and_depend_only_on_seed_and_values(spark):
    def assign_splits(num_rows, seed):
        df = spark.range(num_rows).repartition(num_rows % 7 + 1)
        return dict(
            rows(df.select("id", split_name(["id"], DEFAULT_SPLIT_RATIOS, seed)))
        )

    all_assignments = assign_splits(10_000, 42)
    for name, count in Counter(all_assignments.values()).items():
        assert abs(count - DEFAULT_SPLIT_RATIOS[name] * 10_000) <= 201
    assert assign_splits(500, 42).items() <= all_assignments.items()
    assert not assign_splits(500, 43).items() <= all_assignments.items()


def test_duplicate_feature_rows_share_split_and_lineage_is_recorded(
    spark, data_dir, folder
):
    assignments = energy.split_energy_dataset(spark, data_dir, folder).toPandas()
    source = load_energy_features(data_dir, "energy_train")
    assert sorted(assignments.row_id) == sorted(source.row_id)
    groups = source.merge(assignments).groupby(list(energy.RAW_FEATURES), dropna=False)
    assert groups.split_name.nunique().max() == 1
    lineage = spark.read.json(f"{folder}/lineage").first()
    assert (lineage.seed, lineage.shares.asDict()) == (42, DEFAULT_SPLIT_RATIOS)
    assert lineage.row_counts.asDict() == Counter(assignments.split_name)


def test_export_writes_one_json_line_per_conversation(spark, folder):
    # The chat turns are synthetic test data.
    short_chat_turns = [
        (1, 10, "assistant", 'ü\n"b"'),
        (1, 9, "user", ""),
        (1, 9, "user", ""),
        (2, 0, None),
    ]
    long_chat_turns = [
        (3, turn * 7 % 500, "user", f"{turn * 7 % 500}") for turn in range(600)
    ]
    turns_df = table(
        spark, SCHEMAS["conversations"], short_chat_turns + long_chat_turns
    )
    for _ in range(2):
        export_conversations(turns_df, folder)
    file_contents = [Path(folder, name).read_bytes() for name in data_files(folder)]
    examples = [
        json.loads(line) for content in file_contents for line in content.splitlines()
    ]
    expected_messages = [
        {"role": "user", "content": ""},
        {"role": "assistant", "content": 'ü\n"b"'},
    ]
    assert sorted(examples, key=lambda example: example["conv_id"]) == [
        {"conv_id": 1, "messages": expected_messages},
        {
            "conv_id": 3,
            "messages": [{"role": "user", "content": f"{n}"} for n in range(500)],
        },
    ]
    assert read_examples(spark, folder).count() == 2


def test_default_json_reader_loads_short_and_very_long_conversations(spark, folder):
    # The chat turns are synthetic test data.
    turns = [
        (1, 0, "user", "hi"),
        *[(2, turn, "user", "x" * 2**20) for turn in range(10)],
    ]
    export_conversations(table(spark, SCHEMAS["conversations"], turns), folder)
    assert_rows(
        spark.read.json(folder).select("conv_id", size("messages")), [(1, 1), (2, 10)]
    )
    assert all(
        Path(folder, name).read_bytes()[-1:] in b"\n" for name in data_files(folder)
    )


def test_release_promotes_model_that_passed_validation(spark, sample_data, folder):
    features = energy.MODEL_FEATURES["with_kwh"]
    test = load_energy_features(sample_data, "energy_test_features")
    labelled = (
        load_energy_features(sample_data, "energy_train").dropna().sort_values("row_id")
    )
    deduplicated = labelled.drop_duplicates([*energy.RAW_FEATURES, energy.LABEL])
    train = deduplicated[deduplicated.row_id % 5 != 0]
    holdout = deduplicated[deduplicated.row_id % 5 == 0]
    errors = least_squares(train, holdout, features) - holdout[energy.LABEL]
    model_metadata = ("with_kwh", len(train), math.sqrt((errors**2).mean()))
    predictions = [
        None if math.isnan(v) else v
        for v in least_squares(train, test, features).tolist()
    ]

    for _ in range(2):
        scored_df = energy.release_energy_model(spark, sample_data, folder)
    assert_rows(
        scored_df,
        [
            (row_id, *model_metadata, value)
            for row_id, value in zip(test.row_id, predictions)
        ],
    )
    assert spark.read.parquet(f"{folder}/candidates").count() == 2
    assert rows(spark.read.parquet(f"{folder}/alerts").select("name")) == [("raw",)]
    assert len(list(Path(folder, "live").iterdir())) == 1
    assert spark.read.parquet(ModelRegistry(spark, folder).live().data).count() == len(
        deduplicated
    )


def test_candidate_without_metrics_is_not_promoted(spark, sample_data, folder):
    registry = ModelRegistry(spark, folder)
    candidate = CandidateModel(
        "untested", LinearModel(1.0, {}, 1), 0, None, None, "raw", "prepared"
    )
    assert not registry.submit(candidate, max_rmse=12) and registry.live() is None
    unlabelled_df = spark.read.parquet(table_path(sample_data, "energy_test_features"))
    assert energy.score_with_live_model(unlabelled_df, registry).isEmpty()
