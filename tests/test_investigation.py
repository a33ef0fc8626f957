"""Tests for risk scoring, risk factor and alert messages, and the nested case report."""

import json

import numpy as np
import pandas as pd
import pytest
from tests.support import to_pandas, table
from tillguard.investigation import similarity, worklists
from tillguard.investigation.risk import (
    RULES,
    assess_risk_broadcast,
    assess_risk,
    prefilter_by_disputed_cards,
    priority_upper_bound,
)
from tillguard.runtime import BROADCAST_ROWS, materialize_lookup, materialize
from tillguard.sources.tables import (
    read_table,
    filter_usable_payments,
    get_unique_usable_payments,
)


def test_single_card_risk_matches_hand_computed_values(spark):
    history = [
        (5 * 3600 + 3599, 0.7, "a"),
        (6 * 3600, 2.1, "a"),
        (27 * 3600, 100.0, "b"),
        (36 * 3600, 1e300, "b"),
    ]
    payments = [
        {
            "txn_id": txn_id,
            "card_id": "c",
            "epoch_s": epoch_s,
            "amount": amount,
            "merchant": merchant,
        }
        for txn_id, (epoch_s, amount, merchant) in enumerate(history)
    ]
    actual = to_pandas(assess_risk(table(spark, "card_txns", payments)), "txn_id")
    # 2.1 exceeds 3 * 0.7 in floating point, but not when compared in cents.
    np.testing.assert_allclose(actual.risk_score, [0.295, 0, 0.535, 0.24])
    assert actual.priority[2] == pytest.approx(0.448573, abs=1e-6)


def test_prefilter_keeps_disputed_cards_without_shuffle(spark, sample_dir):
    card_txns = read_table(spark, sample_dir, "card_txns")
    sample_cases = read_table(spark, sample_dir, "fraud_cases").limit(20)
    # Exceed the broadcast limit by adding cases that reference nonexistent payments.
    cases = materialize(
        sample_cases.select("txn_id").union(spark.range(-2 * BROADCAST_ROWS, 0))
    )
    filtered_df = prefilter_by_disputed_cards(card_txns, cases)
    feed = to_pandas(filter_usable_payments(card_txns))
    actual = to_pandas(filtered_df).card_id
    expected = feed.card_id[feed.card_id.isin(feed.merge(to_pandas(cases)).card_id)]
    assert (
        actual.value_counts().to_dict() == expected.value_counts().to_dict()
        and 0 < len(actual) < len(feed) / 2
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_broadcast_risk_matches_full_assessment_and_respects_upper_bound(
    spark, awkward_dir
):
    card_txns = read_table(spark, awkward_dir, "card_txns")
    assessed_df = materialize(
        assess_risk_broadcast(
            materialize_lookup(
                get_unique_usable_payments(card_txns).where("txn_id % 5 = 0")
            ),
            card_txns,
        )
    )
    actual = to_pandas(assessed_df, "txn_id")
    expected = to_pandas(assess_risk(card_txns).where("txn_id % 5 = 0"), "txn_id")
    exact_columns = [
        "history_count",
        *(rule.column for rule in RULES),
        "risk_score",
        "priority",
    ]
    pd.testing.assert_frame_equal(
        actual[exact_columns], expected[exact_columns], check_exact=True
    )
    assert (
        len(actual) > 100
        and assessed_df.where(f"priority > {priority_upper_bound()}").isEmpty()
    )


@pytest.mark.parametrize(
    ("merchants", "needs_contenders"),
    [("abcdefghijklmnopqrst", False), ("a" * 20, True)],
)
def test_queue_expands_shortlist_only_when_other_cases_could_qualify(
    spark, monkeypatch, merchants, needs_contenders
):
    # Large night payments have the highest priority bounds, but at a known merchant rank below card 20's small payment.
    payments = []
    for card, (merchant, amount) in enumerate(
        [*zip(merchants, range(5_000, 3_000, -100)), ("z", 50)]
    ):
        baseline = {
            "txn_id": 100 + card,
            "card_id": str(card),
            "merchant": "a",
            "amount": 1.0,
            "epoch_s": 0,
        }
        payments += [
            baseline,
            baseline
            | {
                "txn_id": card,
                "merchant": merchant,
                "amount": float(amount),
                "epoch_s": 60,
            },
        ]
    cases = spark.range(21).selectExpr("string(id) AS case_id", "id AS txn_id")
    if not needs_contenders:
        monkeypatch.delattr(worklists, "assessed_cases")
    queue = worklists.investigation_queue(
        cases, cases.where("txn_id = 2"), table(spark, "card_txns", payments), 2
    )
    assert to_pandas(queue, "queue_rank").txn_id.tolist() == (
        [20, 0] if needs_contenders else [1, 3]
    )


def test_similar_cases_are_exact_with_bounded_candidates_despite_outliers(
    spark, monkeypatch
):
    def checked_best_matches(candidates, n, original=similarity._best_matches):
        assert (
            candidates.groupBy("case_id").count().selectExpr("max(count)").first()[0]
            < 100
        )
        return original(candidates, n)

    monkeypatch.setattr(similarity, "SPANS_PER_PARENT", 8)
    monkeypatch.setattr(similarity, "_best_matches", checked_best_matches)
    rng = np.random.default_rng(5)
    amounts = np.r_[
        rng.uniform(1, 100, 500),
        10 ** rng.uniform(11, 16, 200),
        10 ** rng.uniform(-14, -9, 100),
    ]
    ids = np.array([f"case-{n:03d}" for n in range(len(amounts))])
    rule_flags = {rule.column: False for rule in RULES}
    cases = spark.createDataFrame(
        pd.DataFrame({"case_id": ids, "merchant": "m", "amount": amounts, **rule_flags})
    )
    actual = to_pandas(
        similarity.similar_cases(cases, cases.where("case_id < 'case-500'")),
        "case_id",
        "match_rank",
    )

    ratios = np.minimum.outer(amounts, amounts[:500]) / np.maximum.outer(
        amounts, amounts[:500]
    )
    ratios[np.arange(500), np.arange(500)] = -1
    top_indices = np.argsort(-np.rint((2 + ratios) / 3 * 1e12), axis=1, kind="stable")[
        :, :5
    ]
    assert actual.similar_case_id.tolist() == ids[top_indices].ravel().tolist()


@pytest.mark.parametrize("n_rungs", [1, 20])
def test_pool_with_n_buckets_has_n_plus_one_neighbourhoods(spark, n_rungs):
    pool_key_exprs = (f"0 AS {name}" for name in similarity.POOL_KEYS)
    buckets = spark.range(n_rungs).selectExpr(
        *pool_key_exprs, "id AS gap", "double(id) AS level", "array(id) AS members"
    )
    assert sorted(
        row.gap for row in similarity._neighbouring_buckets(buckets, 5).collect()
    ) == list(range(n_rungs + 1))
