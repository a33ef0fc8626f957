"""Test source mix targets, exponentially tilted sampling rates and rounding to copy counts."""

import numpy as np
import pytest

from tests.llm.corpora import make_documents_df, prose
from tests.support import assert_same_rows, to_pandas
from tillguard.llm.mixing import SOFTNESS, MixConfig, capped_targets, plan_mix


def make_corpus_df(spark, counts: dict[tuple[str, str], int]):
    strata = [stratum for stratum, count in counts.items() for _ in range(count)]
    rows = (
        {"text": prose(n, 5 + n % 11), "source": source, "lang": lang}
        for n, (source, lang) in enumerate(strata)
    )
    return make_documents_df(spark, rows)


def collect_mix_plan(docs_df, config: MixConfig):
    plan = to_pandas(plan_mix(docs_df, config).join(docs_df, "doc_id"))
    return plan.assign(expected=plan.rate * plan["size"])


def test_capped_targets_redistributes_excess():
    targets = capped_targets(
        np.array([1.0, 2, 3, 0]), np.array([900.0, 260, 0, 50]), 400
    )
    assert targets.tolist() == [140, 260, 0, 0]
    with pytest.raises(ValueError):
        capped_targets(np.array([-1.0]), np.array([1.0]), 1)


def test_exponential_tilt_meets_targets_and_preserves_language_proportions(spark):
    docs_df = make_corpus_df(
        spark, {("a", "en"): 500, ("a", "de"): 100, ("b", "en"): 150, ("b", "de"): 250}
    )
    config = MixConfig(lambda sources: [1, 2])
    plan = collect_mix_plan(docs_df, config)
    by_source = plan.groupby("source")
    assert by_source.expected.sum().tolist() == pytest.approx(
        by_source.target.first().tolist(), rel=1e-6
    )

    rates = plan.groupby(["source", "lang"]).rate.first()
    assert rates["a", "en"] / rates["a", "de"] == pytest.approx(
        rates["b", "en"] / rates["b", "de"], rel=1e-6
    )

    # Without the constraint on language proportions, German would grow from 35% to 47%.
    assert plan.expected[plan.lang == "de"].sum() / plan["size"].sum() == pytest.approx(
        0.35, abs=0.02
    )
    assert_same_rows(
        plan_mix(docs_df.repartition(7), config), plan_mix(docs_df, config)
    )


def test_source_targets_override_language_proportions_even_near_cap(spark):
    docs_df = make_corpus_df(
        spark,
        {
            ("a", "en"): 700,
            ("b", "en"): 20,
            ("b", "de"): 180,
            ("c", "fr"): 50,
            ("d", "es"): 50,
        },
    )
    plan = collect_mix_plan(docs_df, MixConfig(lambda sources: [27, 58, 0, 90]))
    by_source = plan.groupby("source")
    assert by_source.expected.sum().tolist() == pytest.approx(
        by_source.target.first().tolist(), rel=1e-6
    )
    assert by_source.copies.agg(set).to_dict() == {
        "a": {0, 1},
        "b": {2, 3},
        "c": {0},
        "d": {3},
    }


def test_rates_solve_primal_problem_and_rounding_handles_long_documents(spark):
    strata = [
        ("a", "en"),
        ("a", "en"),
        ("a", "de"),
        ("b", "en"),
        ("b", "de"),
        ("b", "de"),
        ("b", "de"),
    ]
    sizes = [
        100_000 if n == 0 else 30_000 if n % 20 == 0 else 300 + 7 * n
        for n in range(280)
    ]
    rows = (
        {"text": "word " * size, **dict(zip(("source", "lang"), strata[n % 7]))}
        for n, size in enumerate(sizes)
    )
    plan = collect_mix_plan(
        make_documents_df(spark, rows), MixConfig(lambda sources: [1, 2])
    )
    targets = plan.groupby("source").target.first().values
    assert (plan.copies * plan["size"]).groupby(
        plan.source
    ).sum().values == pytest.approx(targets, rel=0.001)

    # Each source's target leaves one free variable, its German fraction. Run a grid search over both fractions.
    words = plan.pivot_table("size", "source", "lang", "sum").values
    german_fractions = np.stack(
        np.meshgrid(*[np.linspace(0.001, 0.999, 999)] * 2), axis=-1
    ).reshape(-1, 2)
    candidates = (
        np.stack([german_fractions, 1 - german_fractions], axis=-1) * targets[:, None]
    )
    penalty = np.square(candidates.sum(axis=1) - words.sum(axis=0)) / (
        2 * SOFTNESS * words.sum(axis=0)
    )
    best = candidates[
        np.argmin(
            (candidates * np.log(candidates / words)).sum(axis=(1, 2))
            + penalty.sum(axis=1)
        )
    ]
    assert plan.pivot_table("rate", "source", "lang").values == pytest.approx(
        best / words, rel=0.01
    )
