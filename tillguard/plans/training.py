"""End-to-end training job, from raw rows to a saved detector with evaluation and explainability reports."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from tillguard.config import TRAINING_FOREST, CostConfig, ForestConfig
from tillguard.evaluation import errors, validation
from tillguard.evaluation.curves import score_curve
from tillguard.evaluation.permutation import permutation_importance
from tillguard.evaluation.thresholds import recommend_thresholds, with_costs
from tillguard.explain.prototypes import Prototypes
from tillguard.explain.surrogate import surrogate_rules
from tillguard.features.feature_table import FeatureModel, feature_names
from tillguard.functions.numeric import double
from tillguard.ml.detectors import IsolationForestDetector, IsolationForestModel
from tillguard.ml.features import FeatureBuilder
from tillguard.ml.stages import load_model
from tillguard.models.isolation_forest import (
    IsolationForest,
    forest_tables,
    with_anomaly_factor,
)
from tillguard.models.scaling import Scaler
from tillguard.operators import profiling
from tillguard.operators.quantiles import describe, unpivot_features
from tillguard.operators.sampling import IS_LABELLED, stratified_folds, stratified_split
from tillguard.plans.inputs import output_store, training_rows
from tillguard.plans.profiling import HISTOGRAM_COLUMNS
from tillguard.runtime import (
    is_large_table,
    run_concurrently,
    fitting_scope,
    materialize,
    scratch_scope,
    repartition_small_scan,
)
from tillguard.sources.store import StagedVersion, Store
from tillguard.sources.tables import (
    get_component_columns,
    get_numeric_columns,
    read_table,
)
from tillguard.sources.training_csv import (
    load_training_lines,
    read_csv_lines,
    with_row_ids,
)

DETECTOR_NAME = "trained"
N_FOLDS = 5


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_csv: bool = False,
) -> DataFrame:
    """Profile, split, build features, fit the forest, select a cost-optimal threshold, evaluate, explain and save.

    Reads the training table, or the CSV files (with headers) in ``data_dir`` if ``from_csv`` is set. Returns the
    score and fraud flag of every labelled row. The reports and model are written as tables to the output store.
    """
    store = output_store(spark, output_dir, "training")
    rows = (
        _load_csv(data_dir, Store(spark, f"{store.folder}/input"))
        if from_csv
        else training_rows(spark, data_dir)
    )
    return train_detector(repartition_small_scan(rows, many_passes=True), store)


def train_detector(
    rows: DataFrame,
    store: Store,
    config: ForestConfig = TRAINING_FOREST,
    costs: CostConfig = CostConfig(),
) -> DataFrame:
    """Train a detector on ``rows`` and commit the model and reports as a single store version."""
    with store.commit() as draft:
        run_concurrently(
            store.spark,
            partial(_train, rows, draft, config, costs),
            partial(_write_profile_reports, rows, draft),
        )
    return store.latest("scores")


def score_with_trained_detector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    detector_dir: str | None = None,
) -> DataFrame:
    """Score the next export with the feature model, forest and threshold saved by the training job.

    Runs the training job first if ``detector_dir`` is not given. Nothing is fitted on the export.
    """
    store = output_store(spark, output_dir, "export-scores")
    detector_store = Store(spark, detector_dir or f"{store.folder}/detector")
    if not detector_dir and not detector_store.versions():
        with scratch_scope(spark):
            train_and_evaluate(spark, data_dir, detector_store.folder)
    scored = score_export(
        repartition_small_scan(read_table(spark, data_dir, "next_export_rows")),
        detector_store,
    )
    ranked = with_anomaly_factor(
        materialize(scored.select("row_id", "label", "score", "threshold", "is_fraud"))
    )
    scores = ranked.select(
        "row_id", "label", "score", "threshold", "anomaly_factor", "is_fraud"
    )
    return store.write(scores=scores).latest("scores")


def score_with_saved_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pipeline_dir: str | None = None,
) -> DataFrame:
    """Score the next export with any fitted Spark ML pipeline. Nothing is fitted on the export.

    Without ``pipeline_dir``, first fits and saves a pipeline with the 82 features and the training job's forest.
    """
    store = output_store(spark, output_dir, "pipeline-scores")
    if not pipeline_dir:
        pipeline_store = Store(spark, f"{store.folder}/pipeline")
        if pipeline_store.last_version() is None:
            with scratch_scope(spark), pipeline_store.commit() as draft:
                # Saving copies the neighbour index, so release the materialized training features first.
                with fitting_scope(spark):
                    rows = repartition_small_scan(
                        training_rows(spark, data_dir), many_passes=True
                    )
                    forest = IsolationForestDetector.of(
                        feature_names(get_component_columns(rows)), TRAINING_FOREST
                    )
                    model = Pipeline(stages=[FeatureBuilder(), forest]).fit(rows)
                model.save(f"{draft.folder}/model")
        pipeline_dir = (
            f"{pipeline_store.version_folder(pipeline_store.last_version())}/model"
        )
    scored = load_model(spark, pipeline_dir).transform(
        repartition_small_scan(read_table(spark, data_dir, "next_export_rows"))
    )
    return store.write(
        scores=scored.select("row_id", "label", "score", "is_fraud")
    ).latest("scores")


def score_export(rows: DataFrame, store: Store) -> DataFrame:
    """Score rows that match the training schema, using the feature model and forest saved in ``store``."""
    feature_model = FeatureModel.load(store)
    forest = IsolationForest.from_tables(
        store.latest, DETECTOR_NAME, feature_model.features
    )
    return forest.transform(feature_model.transform(rows)).selectExpr(
        "*", f"{double(forest.threshold)} AS threshold"
    )


def _load_csv(path: str, store: Store) -> DataFrame:
    valid_rows = load_training_lines(read_csv_lines(store.spark, path), store)
    if valid_rows.isEmpty():
        raise ValueError(
            f"no line of {path} was accepted; the quarantine table in {store.folder} says why"
        )
    return with_row_ids(valid_rows)


def _write_profile_reports(rows: DataFrame, draft: StagedVersion) -> None:
    report_builders: dict[str, Callable[[DataFrame], DataFrame]] = {
        "missing_values": profiling.missing_profile,
        "class_distribution": profiling.class_distribution,
        "class_histograms": partial(
            profiling.class_histograms, columns=HISTOGRAM_COLUMNS
        ),
        "label_correlation": partial(
            profiling.label_correlation, columns=get_component_columns(rows)
        ),
        "class_box_stats": partial(
            profiling.class_box_stats, columns=get_component_columns(rows)
        ),
        "class_summary": partial(
            profiling.class_summary, columns=get_numeric_columns(rows)
        ),
        "time_amount_density": profiling.time_amount_density,
    }
    for name, build_report in report_builders.items():
        draft.write(name, build_report(rows))


def _train(
    rows: DataFrame, draft: StagedVersion, config: ForestConfig, costs: CostConfig
) -> None:
    spark = rows.sparkSession
    # Unlabelled rows belong to no split, but they are real transactions that the rolling features must include.
    rows_with_split = stratified_split(
        rows, test_share=0.2, validation_share=0.2
    ).unionByName(rows.filter(f"({IS_LABELLED}) IS NOT TRUE"), allowMissingColumns=True)
    # Saving copies the neighbour index, so release the features and intermediate report tables first.
    with fitting_scope(spark):
        feature_model, feature_rows = FeatureModel.fit_transform(
            rows_with_split, "split = 'train'"
        )
        _fit_and_evaluate(feature_rows, feature_model.features, draft, config, costs)
    draft.write_all(feature_model.tables(spark))


def _fit_and_evaluate(
    feature_rows: DataFrame,
    features: Sequence[str],
    draft: StagedVersion,
    config: ForestConfig,
    costs: CostConfig,
) -> None:
    spark = feature_rows.sparkSession
    train = feature_rows.filter("split = 'train'")
    fraud_rate = train.selectExpr("coalesce(avg(label), 0D)").first()[0]
    fitted_forest = IsolationForest.fit(
        train, features, replace(config, contamination=fraud_rate)
    )
    scored = feature_rows.filter("split IS NOT NULL").withColumn(
        "score", fitted_forest.score()
    )
    # Materializing the scored rows stores a second copy of the features, so large tables are rescored on each read.
    if not is_large_table(feature_rows.count()):
        scored = materialize(scored)

    def tune_and_evaluate() -> None:
        forest = replace(
            fitted_forest,
            threshold=_choose_threshold(
                scored.filter("split = 'validation'"), draft, costs
            ),
        )
        predictions = forest.flag(scored)
        threshold_expr = f"{double(forest.threshold)} AS threshold"
        scores = predictions.selectExpr(
            "row_id", "label", "split", "score", threshold_expr, "is_fraud"
        )
        test = predictions.filter("split = 'test'")
        model = IsolationForestModel.of(forest)
        run_concurrently(
            spark,
            lambda: draft.write_all(
                {"scores": scores, **forest_tables(spark, {DETECTOR_NAME: forest})}
            ),
            lambda: draft.write(
                "permutation_importance", permutation_importance(test, model)
            ),
            lambda: draft.write(
                "surrogate_rules",
                surrogate_rules(predictions.filter("split = 'train'"), features),
            ),
            lambda: _write_flagged_prototypes(
                predictions.filter("split = 'train'"), features, draft
            ),
            lambda: _write_test_reports(test, features, draft),
        )

    run_concurrently(
        spark,
        tune_and_evaluate,
        lambda: _cross_validate(train, features, draft, config),
    )


def _cross_validate(
    train: DataFrame,
    features: Sequence[str],
    draft: StagedVersion,
    config: ForestConfig,
) -> None:
    forest = IsolationForestDetector.of(features, config)
    scores = materialize(
        validation.out_of_fold_scores(stratified_folds(train, N_FOLDS), forest, N_FOLDS)
    )
    metrics = draft.write("cross_validation", validation.fold_metrics(scores, N_FOLDS))
    draft.write("cross_validation_summary", validation.summarise_folds(metrics))


def _choose_threshold(
    scored: DataFrame, draft: StagedVersion, costs: CostConfig
) -> float | None:
    curve = draft.write(
        "cost_curve", with_costs(score_curve(scored, amount="amount"), costs)
    )
    thresholds = draft.write(
        "recommended_thresholds", recommend_thresholds(curve, costs)
    )
    return thresholds.filter("strategy = 'cost_optimal'").first().threshold


def _write_test_reports(
    test: DataFrame, features: Sequence[str], draft: StagedVersion
) -> None:
    predictions = test.withColumnRenamed("is_fraud", "prediction")
    confusion_matrix = draft.write(
        "confusion_matrix", errors.confusion_matrix(predictions)
    )
    curve = draft.write("test_curve", score_curve(test))
    misclassified_values = unpivot_features(
        errors.mistakes(predictions), features, ["error_kind"]
    )
    reports = {
        "test_metrics": errors.evaluation_summary(curve, confusion_matrix),
        "classification_report": errors.classification_report(confusion_matrix),
        "error_profile": describe(misclassified_values, ["error_kind", "feature"]),
        "anomaly_factors": with_anomaly_factor(test.select("row_id", "score")),
    }
    draft.write_all(reports)


def _write_flagged_prototypes(
    train: DataFrame, features: Sequence[str], draft: StagedVersion
) -> None:
    """Write prototypes of the flagged rows, standardizing the features so that none dominates because of its scale."""
    scaler = Scaler.standard(train, features)
    flagged = train.filter("is_fraud").selectExpr(
        "row_id", *(f"{scaler.scaled(name)} AS {name}" for name in features)
    )
    scaling_tables = {"prototype_scaling": scaler.tables(draft.spark)["scaling"]}
    draft.write_all(
        Prototypes.fit(flagged, features).tables(draft.spark) | scaling_tables
    )
