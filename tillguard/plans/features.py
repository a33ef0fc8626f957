"""Feature engineering jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.features import cards, components, patterns, timing
from tillguard.features.feature_table import (
    SCALED_INPUTS,
    FeatureModel,
    fit_input_scaler,
    with_scaled_inputs,
)
from tillguard.functions.numeric import double, is_finite
from tillguard.models.local_outliers import LocalOutlierFactor
from tillguard.models.pca import PrincipalAxes
from tillguard.models.scaling import AmountSegments
from tillguard.plans.inputs import read_complete_rows, output_store, training_rows
from tillguard.runtime import (
    fitting_scope,
    materialize,
    scratch_scope,
    repartition_small_scan,
)
from tillguard.sources.tables import COMPONENTS, read_table


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hour, weekday, weekend, night and cyclical time features."""
    df = timing.with_calendar(training_rows(spark, data_dir))
    return df.select("row_id", "hour_of_day", "day_of_week", *timing.CALENDAR_FEATURES)


def bucket_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction counts for each row's 30-minute and 1-hour buckets, and the time since the previous row."""
    df = training_rows(spark, data_dir).select("row_id", "elapsed_s")
    return timing.with_velocity(df).select("row_id", *timing.VELOCITY_FEATURES)


def hour_amount_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's relative deviation from the mean amount for its hour of day."""
    df = timing.with_calendar(
        training_rows(spark, data_dir).filter(timing.HAS_TIME_AND_AMOUNT)
    )
    deviations = timing.HourlyAmounts.fit(df).transform(df)
    return deviations.select(
        "row_id", "hour_of_day", "hour_mean", "amount_hour_deviation"
    )


def rolling_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with rolling statistics of prior transactions over 30-minute, 1-hour and 1-day windows."""
    stats = patterns.rolling_amount_stats(training_rows(spark, data_dir))
    amount_cols = [name for name in patterns.ROLLING_FIGURES if name != "tx_count"]
    return stats.select("row_id", "window_s", "tx_count", *amount_cols)


def percentile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts above the exact 75th, 90th, 95th and 99th percentiles."""
    df = training_rows(spark, data_dir).filter(is_finite("amount"))
    flagged_df = patterns.PatternLevels.fit_amounts(df).with_percentile_flags(df)
    return flagged_df.select("row_id", *patterns.PERCENTILE_FLAGS)


def amount_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference, relative change and acceleration of the amount across consecutive rows."""
    amount_diffs = patterns.amount_steps(training_rows(spark, data_dir))
    return patterns.with_amount_sequence(amount_diffs).select(
        "row_id", *patterns.SEQUENCE_FEATURES
    )


def pattern_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 30 amount-pattern features in one table without nulls."""
    base_features = materialize(
        patterns.amount_patterns(training_rows(spark, data_dir))
    )
    return patterns.PatternLevels.fit(base_features).transform(base_features)


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-card behavioural features over the 24 hours preceding each payment."""
    features = cards.card_features(read_table(spark, data_dir, "card_txns"))
    return features.select("txn_id", "card_id", *cards.CARD_FEATURES)


def scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the component columns and apply robust scaling to the amount. Save the fitted scaler."""
    df = training_rows(spark, data_dir)
    scaler = fit_input_scaler(df)
    scaler.save(output_store(spark, output_dir, "scaler"))
    return with_scaled_inputs(df, scaler).select("row_id", *SCALED_INPUTS)


def amount_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket transactions into low, medium and high amount tertiles."""
    df = training_rows(spark, data_dir).filter(is_finite("amount"))
    segments = AmountSegments.fit(df)
    return df.selectExpr(
        "row_id",
        f"{segments.segment} AS segment",
        f"{double(segments.low_edge)} AS low_edge",
        f"{double(segments.high_edge)} AS high_edge",
    )


def pca_project(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project the component columns with PCA, retaining 95% of the variance. Save the scaling and principal axes."""
    pca, projected_df = _fit_and_project_pca(spark, data_dir)
    pca.save(output_store(spark, output_dir, "principal-axes"))
    variance_ratios_expr = (
        f"CAST(array({', '.join(map(double, pca.variance_shares))}) AS ARRAY<DOUBLE>)"
    )
    coordinates = projected_df.selectExpr(
        "row_id", "posexplode(vector) AS (axis_no, coordinate)"
    )
    return coordinates.selectExpr(
        "*", f"{variance_ratios_expr}[axis_no] AS variance_share"
    )


def pca_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's label, first two principal components, reconstruction error and interaction terms."""
    _, projected_df = _fit_and_project_pca(spark, data_dir)
    return components.with_interactions(projected_df).selectExpr(
        "row_id",
        "label",
        "get(vector, 0) AS pc_0",
        "get(vector, 1) AS pc_1",
        "pca_reconstruction_error",
        *components.INTERACTIONS,
    )


def cluster_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit three clusters in PCA space and compute each row's distance to every centroid. Save both models."""
    pca, projected_df = _fit_and_project_pca(spark, data_dir)
    projected_df = materialize(projected_df)
    clusters = components.Clusters.fit(projected_df, pca)
    output_store(spark, output_dir, "clusters").write(
        **pca.tables(spark), **clusters.tables(spark)
    )
    return clusters.transform(projected_df).select(
        "row_id", "nearest_cluster", *components.CLUSTER_DISTANCES
    )


def lof_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's exact local outlier factor in PCA space, counting the row among its own neighbours."""
    projected_df = materialize(_fit_and_project_pca(spark, data_dir)[1])
    _, lof_scores = LocalOutlierFactor.fit_score(projected_df, counts_self=True)
    return components.with_outlier_factor(projected_df.select("row_id"), lof_scores)


def composite_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum reconstruction error, local outlier factor and cluster distance, each divided by its standard deviation."""
    _, features = components.ComponentFeatures.fit_transform(
        read_complete_rows(spark, data_dir, COMPONENTS), COMPONENTS
    )
    return features.select("row_id", *components.COMPOSITE_TERMS, "pca_composite_score")


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive all 82 features of the batch detector for every row. Save the table and the fitted feature model."""
    store = output_store(spark, output_dir, "feature-table")
    with scratch_scope(spark), store.commit() as staging:
        with fitting_scope(spark):
            model, features = FeatureModel.fit_transform(
                repartition_small_scan(training_rows(spark, data_dir), many_passes=True)
            )
            staging.write(
                "features", features.select("row_id", "label", *model.features)
            )
        staging.write_all(model.tables(spark))
    return store.latest("features")


def _fit_and_project_pca(
    spark: SparkSession, data_dir: str
) -> tuple[PrincipalAxes, DataFrame]:
    df = read_complete_rows(spark, data_dir, COMPONENTS)
    pca = PrincipalAxes.fit(df, COMPONENTS)
    return pca, pca.project(df).drop(*COMPONENTS)
