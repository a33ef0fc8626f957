"""Test robust covariance estimation and outlier detection per language and source."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import to_pandas
from tillguard.llm.covariance import chi_square_quantile, robust_estimates
from tillguard.llm.quality import BASE_STATISTICS, score_quality
from tillguard.runtime import create_local_df, materialize


def collect_estimates(
    spark, cohorts: dict[str, np.ndarray]
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rows = [
        (name, point) for name, points in cohorts.items() for point in points.tolist()
    ]
    result_df = robust_estimates(
        materialize(create_local_df(spark, rows, "cohort string, point array<double>")),
        [0, 0],
    )
    params = (
        (name, estimate.center, np.reshape(estimate.whitener, (2, 2)))
        for name, _, estimate in result_df.collect()
    )
    return {
        name: (np.array(center), np.linalg.inv(whitener.T @ whitener))
        for name, center, whitener in params
    }


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_estimate_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(3)
    true_covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    inliers = rng.multivariate_normal([10, -20], true_covariance, 4_000)
    cohorts = {
        "pure": inliers,
        "mixed": np.r_[inliers, rng.normal([80, -90], 3, (2_000, 2))],
        "few": inliers[:5],
    }
    estimates = collect_estimates(spark, cohorts)
    assert set(estimates) == set(cohorts)
    for center, covariance in (estimates["pure"], estimates["mixed"]):
        assert center == pytest.approx([10, -20], abs=4)
        assert covariance / np.trace(covariance) == pytest.approx(
            true_covariance / 800, abs=0.06
        )
    assert estimates["pure"][1] == pytest.approx(true_covariance, rel=0.2)


def test_small_cohorts_match_exhaustive_minimum_covariance_determinant_search(spark):
    rng, cohorts = np.random.default_rng(4), {}
    for name in map(str, range(20)):
        angles = rng.uniform(0, 2 * np.pi, 6)
        outliers = np.c_[np.cos(angles), np.sin(angles)] * rng.uniform(40, 80, (6, 1))
        cohorts[name] = np.r_[rng.normal(size=(6, 2)), outliers] @ [[2, 1], [0, 1]]
    for name, (center, covariance) in collect_estimates(spark, cohorts).items():
        best = min(
            map(np.array, combinations(cohorts[name], 6)),
            key=lambda subset: np.linalg.det(np.cov(subset.T)),
        )
        assert center == pytest.approx(best.mean(axis=0))
        assert covariance / np.trace(covariance) == pytest.approx(
            np.cov(best.T) / np.trace(np.cov(best.T)), abs=1e-3
        )


def test_rejects_multivariate_outlier_with_typical_marginals(spark):
    def make_text(seed: int, long_ratio: float, upper_ratio: float) -> str:
        words = prose(seed, 600).split(" ")
        padded = (
            word + "xyzxyz" * (n % 100 < 100 * long_ratio)
            for n, word in enumerate(words)
        )
        return " ".join(
            word.upper() if n * 7 % 100 < 100 * upper_ratio else word
            for n, word in enumerate(padded)
        )

    # In this corpus, word length is positively correlated with the fraction of uppercase words.
    corpus = [
        make_text(seed, ratio, ratio)
        for seed, ratio in enumerate(np.linspace(0.1, 0.9, 160).tolist())
    ]
    scored = to_pandas(
        score_quality(make_documents_df(spark, [make_text(-1, 0.2, 0.8), *corpus])),
        "doc_id",
    )
    assert scored.kept.tolist() == [False, *[True] * 160]


def test_scores_per_source_and_ignores_duplicates_when_fitting(spark):
    def make_tabular_text(seed: object) -> str:
        return prose(seed).replace(" ", " | ")

    rows = [
        {"text": make_tabular_text("a"), "source": "tables"},
        {"text": prose("b"), "source": "tables"},
        {"text": prose("c").upper(), "source": "tiny"},
        {"text": prose("d"), "source": "tiny", "lang": "xx"},
        *({"text": make_tabular_text(n), "source": "tables"} for n in range(60)),
        *map(prose, range(150)),
        *[make_tabular_text("spam")] * 400,
    ]
    keep_flags = to_pandas(
        score_quality(make_documents_df(spark, rows)), "doc_id"
    ).kept.tolist()
    assert keep_flags == [True, False, False, True, *[True] * 210, *[False] * 400]


def test_small_corpus_uses_same_rule_and_base_statistics_match_reference(spark):
    texts = [
        prose(0, 50),
        prose(1, 49),
        prose(2),
        prose("huge", 400_000),
        *EDGE_CASE_TEXTS,
    ]
    scored = to_pandas(score_quality(make_documents_df(spark, texts)), "doc_id")
    assert scored.kept.tolist()[:3] == [
        True,
        False,
        True,
    ] and scored.distance.isna().equals(scored.base_failed)
    assert scored[list(BASE_STATISTICS)].values.tolist() == list(
        map(brute_force.base_statistics, texts)
    )
