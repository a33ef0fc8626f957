"""Jobs that evaluate logged scores, select thresholds and compare models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.config import TRAINING_FOREST
from tillguard.evaluation import (
    comparison,
    curves,
    daily_thresholds,
    errors,
    permutation,
    saved_models,
    thresholds,
    trials,
    validation,
)
from tillguard.functions.clock import utc_date
from tillguard.ml.detectors import IsolationForestDetector, IsolationForestModel
from tillguard.ml.stages import is_saved
from tillguard.models import voting
from tillguard.models.local_outliers import N_NEIGHBOURS
from tillguard.operators.quantiles import describe
from tillguard.operators.sampling import IS_LABELLED, stratified_folds, stratified_split
from tillguard.plans.inputs import load_batch_detector, read_complete_rows, output_store
from tillguard.runtime import run_concurrently, create_local_df, materialize
from tillguard.sources.tables import (
    MODEL_INPUTS,
    MODEL_NAMES,
    explode_features,
    get_labelled_predictions,
    read_table,
    get_scored_predictions,
)

N_FOLDS = 5
CURVE_COLUMNS = ("threshold", "precision", "recall", "f1")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at every distinct logged score."""
    return curves.score_curve(_read_predictions(spark, data_dir)).select(*CURVE_COLUMNS)


def evaluate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute AUPRC, the random baseline and the confusion matrix. Write the curve, report and error profile."""
    store = output_store(spark, output_dir, "evaluation")
    with store.commit() as staging:

        def write_curve_and_confusion() -> tuple[DataFrame, DataFrame]:
            predictions = materialize(
                _read_predictions(spark, data_dir).select(
                    "score", "label", "prediction"
                )
            )
            confusion = staging.write(
                "confusion_matrix", errors.confusion_matrix(predictions)
            )
            return staging.write("curve", curves.score_curve(predictions)), confusion

        (curve, confusion), _ = run_concurrently(
            spark,
            write_curve_and_confusion,
            lambda: staging.write("error_profile", error_profile(spark, data_dir)),
        )
        reports = {
            "classification_report": errors.classification_report(confusion),
            "summary": errors.evaluation_summary(curve, confusion),
        }
        staging.write_all(reports)
    return store.latest("summary")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus accuracy and the macro and weighted averages."""
    return errors.classification_report(
        errors.confusion_matrix(_read_predictions(spark, data_dir))
    )


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature summary statistics for false positives and false negatives."""
    misclassified = errors.mistakes(
        get_scored_predictions(read_table(spark, data_dir, "prediction_log"))
    )
    feature_values = materialize(
        explode_features(misclassified, "error_kind", "log_id")
        .distinct()
        .drop("log_id")
    )
    return describe(feature_values, ["error_kind", "feature"])


def metrics_at_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the operating point whose precision is closest to 95%."""
    return thresholds.metrics_at_precision(
        curves.score_curve(_read_predictions(spark, data_dir))
    )


def f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises F1."""
    return thresholds.f1_threshold(
        curves.score_curve(_read_predictions(spark, data_dir))
    )


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review cost, review volume and missed-fraud cost (flat and amount-based) at every threshold."""
    curve = thresholds.with_costs(
        curves.score_curve(_read_predictions(spark, data_dir), amount="amount")
    )
    count_cols = ("true_positives", "false_positives", "false_negatives")
    cost_cols = (
        "review_cost",
        "missed_cost_flat",
        "missed_cost_amount",
        "total_cost_flat",
        "total_cost_amount",
    )
    return curve.select(
        "threshold", *count_cols, "precision", "recall", *cost_cols, "daily_reviews"
    )


def recommend_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend thresholds by cost, capacity and precision. Write the cost curve and log the cost-optimal threshold."""
    store = output_store(spark, output_dir, "thresholds")
    with store.commit() as staging:
        curve = staging.write("cost_curve", cost_curve(spark, data_dir))
        recommended = staging.write(
            "recommended_thresholds", thresholds.recommend_thresholds(curve)
        )
        cost_optimal = recommended.filter(
            "strategy = 'cost_optimal' AND threshold IS NOT NULL"
        )
        staging.write(
            "threshold_history",
            cost_optimal.selectExpr("now() AS chosen_at", "threshold", "total_cost"),
        )
    return store.latest("recommended_thresholds")


def adaptive_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's cost-optimal threshold and a moving average of the last five such thresholds."""
    predictions = _read_predictions(spark, data_dir).withColumn(
        "log_date", F.expr(utc_date("logged_at"))
    )
    return thresholds.adaptive_threshold(predictions, "log_date")


def apply_adaptive_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply daily thresholds derived from the stored history and compare costs with the served predictions.

    Extend the threshold history, write a flag for every prediction and publish the next day's threshold.
    """
    log = read_table(spark, data_dir, "prediction_log")
    store = output_store(spark, output_dir, "adaptive-threshold")
    return daily_thresholds.daily_costs(
        daily_thresholds.apply_daily_thresholds(log, store)
    )


def cross_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation of the isolation forest. Write out-of-fold scores, fold metrics and a summary."""
    folds = stratified_folds(read_complete_rows(spark, data_dir), N_FOLDS)
    store = output_store(spark, output_dir, "cross-validation")
    forest = IsolationForestDetector.of(MODEL_INPUTS, TRAINING_FOREST)
    with store.commit() as staging:
        scores = staging.write(
            "out_of_fold_scores", validation.out_of_fold_scores(folds, forest, N_FOLDS)
        )
        metrics = staging.write(
            "fold_metrics", validation.fold_metrics(scores, N_FOLDS)
        )
        staging.write("summary", validation.summarise_folds(metrics))
    return store.latest("fold_metrics")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the saved detector's AUPRC when each feature is permuted."""
    df = read_complete_rows(spark, data_dir, many_passes=False).filter(IS_LABELLED)
    return permutation.permutation_importance(
        df, IsolationForestModel.of(load_batch_detector(spark, data_dir))
    )


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Evaluate six saved models on the next export: AUPRC, the point nearest 95% precision, and feature importance.

    The models are the five candidates and the deployed 'batch' detector, each in a subdirectory of ``models_dir``.
    Missing models are first trained (or loaded, for 'batch') and saved. Return an empty DataFrame if either the
    training table or the export has too few complete, labelled rows or lacks one of the two classes.
    """
    store = output_store(spark, output_dir, "model-evaluation")
    candidates = trials.standard_candidates(MODEL_INPUTS)
    tables = ("training_rows", "next_export_rows")
    train_df, test_df = (
        read_complete_rows(spark, data_dir, table=table).filter(IS_LABELLED)
        for table in tables
    )
    has_enough_data = f"count(*) > {N_NEIGHBOURS} AND count_if(label = 0) > 0 AND count_if(label = 1) > 0"
    if not all(df.selectExpr(has_enough_data).first()[0] for df in (train_df, test_df)):
        return create_local_df(spark, [], saved_models.SUMMARY)

    def save_model(name: str) -> None:
        is_deployed = name not in candidates
        model = (
            IsolationForestModel.of(load_batch_detector(spark, data_dir))
            if is_deployed
            else candidates[name].fit(train_df)
        )
        model.save(paths[name])

    paths = {
        name: f"{models_dir or f'{store.folder}/models'}/{name}"
        for name in (*candidates, "batch")
    }
    run_concurrently(
        spark,
        *(
            partial(save_model, name)
            for name, path in paths.items()
            if not is_saved(spark, path)
        ),
    )
    return saved_models.evaluate_saved(paths, test_df, MODEL_INPUTS, store)


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare five detectors' AUPRC and runtime on one train/test split. Write scores, curves and timings."""
    split_df = stratified_split(read_complete_rows(spark, data_dir))
    scores, runs = trials.run_trial(
        split_df, trials.standard_candidates(MODEL_INPUTS), "split = 'test'"
    )
    store = output_store(spark, output_dir, "model-comparison").write(
        test_scores=scores,
        curves=curves.score_curve(scores, ["model_name"]),
        timings=comparison.timings_by_metric(runs),
    )
    split_counts = split_df.selectExpr(
        "count_if(split = 'train') AS n_train",
        "count_if(split = 'test') AS n_test",
        "count_if(split = 'test' AND label = 1) AS n_test_frauds",
    )
    count_exprs = [
        f"{count}L AS {name}" for name, count in split_counts.first().asDict().items()
    ]
    results = runs.join(
        curves.area_under_pr_curve(store.latest("curves"), ["model_name"]),
        "model_name",
        "left",
    )
    return results.selectExpr(
        "model_name", *count_exprs, "auprc", "training_s", "inference_s"
    )


def compare_models_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate five detectors on the same five folds. Write the scores, Friedman test and recommendation."""
    folds = stratified_folds(read_complete_rows(spark, data_dir), N_FOLDS)
    scores, runs = trials.run_fold_trials(
        folds, trials.standard_candidates(MODEL_INPUTS), N_FOLDS
    )
    store = output_store(spark, output_dir, "model-cross-validation")
    with store.commit() as staging:
        scores, runs = staging.write("out_of_fold_scores", scores), staging.write(
            "runs", runs
        )
        metrics = runs.select("model_name", "fold").join(
            comparison.fold_auprc(scores), ["model_name", "fold"], "left"
        )
        fold_auprc = staging.write(
            "fold_auprc",
            comparison.with_fold_spread(metrics.fillna(0, ["n_rows", "n_frauds"])),
        )
        reports = {
            "friedman_test": comparison.friedman_test(fold_auprc, len(MODEL_NAMES)),
            "recommendation": comparison.recommend_model(scores, runs, MODEL_NAMES),
        }
        staging.write_all(reports)
    return store.latest("fold_auprc")


def model_fold_auprc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-fold AUPRC, with its mean and standard deviation, from stored out-of-fold scores."""
    return comparison.with_fold_spread(
        comparison.fold_auprc(_read_fold_scores(spark, data_dir))
    )


def friedman_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether five models differ in AUPRC across the folds."""
    return comparison.friedman_test(
        comparison.fold_auprc(_read_fold_scores(spark, data_dir)), len(MODEL_NAMES)
    )


def recommend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best of five models by each of AUPRC, inference time and stability across folds."""
    runs = read_table(spark, data_dir, "model_runs")
    return comparison.recommend_model(
        _read_fold_scores(spark, data_dir), runs, MODEL_NAMES
    )


def auprc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five models' AUPRC to within 0.01, without sorting their scores."""
    return curves.estimate_average_precision(
        _read_holdout(spark, data_dir), MODEL_NAMES
    )


def adaptive_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weights of the ensemble's three base models from their weekly AUPRC."""
    return voting.adaptive_weights(_read_holdout(spark, data_dir))


def weighted_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine base and segment scores in a weighted vote, the ensemble's fallback when labels are unavailable."""
    return voting.weighted_vote(_read_holdout(spark, data_dir)).select(
        "holdout_id", "vote_score", "is_fraud"
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_predictions(read_table(spark, data_dir, "prediction_log"))


def _read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores").dropDuplicates(["holdout_id"])


def _read_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.unpivot_model_scores(
        _read_holdout(spark, data_dir), MODEL_NAMES, "fold"
    )
