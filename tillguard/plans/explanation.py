"""Explainability jobs for the saved 'batch' detector."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.explain import attributions, surrogate
from tillguard.explain.prototypes import Prototypes
from tillguard.features.feature_table import (
    SCALED_INPUTS,
    fit_input_scaler,
    with_scaled_inputs,
)
from tillguard.models.isolation_forest import IsolationForest
from tillguard.models.scaling import Scaler
from tillguard.plans.inputs import (
    load_batch_detector,
    read_complete_rows,
    output_store,
    training_rows,
)
from tillguard.runtime import run_concurrently, materialize


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Shapley value of each feature for every flagged transaction."""
    detector, scored_df = _score_rows(spark, data_dir)
    return attributions.feature_attributions(scored_df.filter("is_fraud"), detector)


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute Shapley value over all complete rows."""
    df = read_complete_rows(spark, data_dir, many_passes=False)
    return attributions.attribution_summary(
        attributions.feature_attributions(df, load_batch_detector(spark, data_dir))
    )


def decision_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision path through each tree for every flagged transaction."""
    detector, scored_df = _score_rows(spark, data_dir)
    return attributions.decision_paths(scored_df.filter("is_fraud"), detector)


def surrogate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the detector's predictions with at most eight interpretable surrogate rules."""
    detector, scored_df = _score_rows(spark, data_dir)
    return surrogate.surrogate_rules(materialize(scored_df), detector.features)


def fraud_prototypes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster flagged transactions into five prototypes and summarise each. Save the prototypes and scaler."""
    scaler, prototypes, _ = _fit_prototypes(spark, data_dir)
    store = output_store(spark, output_dir, "prototypes")
    return store.write(**scaler.tables(spark), **prototypes.tables(spark)).latest(
        "prototypes"
    )


def prototype_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fraud prototypes by similarity to each transaction."""
    _, prototypes, scaled_df = _fit_prototypes(spark, data_dir)
    return prototypes.distances(scaled_df)


def _score_rows(
    spark: SparkSession, data_dir: str
) -> tuple[IsolationForest, DataFrame]:
    detector = load_batch_detector(spark, data_dir)
    return detector, detector.transform(read_complete_rows(spark, data_dir))


def _fit_prototypes(
    spark: SparkSession, data_dir: str
) -> tuple[Scaler, Prototypes, DataFrame]:
    scaler, scored_df = run_concurrently(
        spark,
        lambda: fit_input_scaler(training_rows(spark, data_dir)),
        lambda: materialize(_score_rows(spark, data_dir)[1]),
    )
    scaled_df = with_scaled_inputs(scored_df, scaler)
    return (
        scaler,
        Prototypes.fit(scaled_df.filter("is_fraud"), SCALED_INPUTS),
        scaled_df,
    )
