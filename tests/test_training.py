"""Tests for the feature table and the end-to-end training job."""

import numpy as np
import pandas as pd
import pytest

from tests.support import to_pandas, write_tables
from tillguard.plans import (
    features,
)
from tillguard.plans.training import score_with_trained_detector, train_and_evaluate
from tillguard.sources.tables import read_table


def test_feature_table_matches_individual_feature_jobs(spark, sample_rows, tmp_path):
    rows = sample_rows[np.isfinite(sample_rows.drop(columns="label")).all(axis=1)][
        :900
    ].assign(label=0)
    data_dir = write_tables(
        tmp_path, training_rows=rows.reset_index().to_dict("records")
    )
    actual = to_pandas(features.build_feature_table(spark, data_dir), "row_id").drop(
        columns="label"
    )
    jobs = (
        *(
            features.scale_features,
            features.calendar_features,
            features.bucket_velocity,
        ),
        *(
            features.hour_amount_deviation,
            features.pattern_features,
            features.pca_anomaly_features,
        ),
        *(features.cluster_distances, features.composite_anomaly),
    )
    job_outputs = pd.concat(
        [rows.elapsed_s, *(to_pandas(job(spark, data_dir), "row_id") for job in jobs)],
        axis=1,
    )
    expected = (
        job_outputs.loc[:, ~job_outputs.columns.duplicated()][actual.columns]
        .astype(float)
        .fillna(0)
    )
    assert actual.shape == (900, 82)
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-7)


def test_training_job_reads_csv_files(spark, sample_rows, tmp_path):
    export = pd.concat(
        [sample_rows.query("label == 0")[:80], sample_rows.query("label == 1")[:10]]
    )
    header = ["Time", *(f"V{i}" for i in range(1, 29)), "Amount", "Class"]
    export.to_csv(tmp_path / "fractional-classes.csv", header=header, index=False)
    with pytest.raises(ValueError, match="quarantine"):
        train_and_evaluate(spark, str(tmp_path), from_csv=True)
    export.astype({"label": int}).to_csv(
        tmp_path / "export.csv", header=header, index=False
    )
    actual = to_pandas(train_and_evaluate(spark, str(tmp_path), from_csv=True))
    assert actual.groupby("split").label.agg(["size", "sum"]).values.tolist() == [
        [18, 2],
        [57, 6],
        [15, 2],
    ]
