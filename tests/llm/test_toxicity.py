"""Test the toxicity classifier and its counterfactual penalty. Texts are synthetic, with nonsense words as insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_documents_df, prose
from tests.support import to_pandas
from tillguard.llm import toxicity
from tillguard.llm.toxicity import ToxicityConfig, fit_toxicity
from tillguard.llm.word_features import WordFeatures
from tillguard.runtime import create_local_df

INSULTS = ("grimblet", "snarfwit", "dolgwump")


def make_labels_df(spark, labels):
    return create_local_df(spark, enumerate(labels), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data where an identity term appears only in toxic texts, sometimes as the only signal."""
    rng = random.Random(4)
    toxic = [
        f"{prose(n, 9)} The deaf one is a {rng.choice([*INSULTS, f'rare{n}'])}."
        for n in range(100)
    ]
    toxic += [f"{prose(n, 9)} What a {rng.choice(INSULTS)}!" for n in range(100, 140)]
    clean = [
        f"{prose(n, 9)} The other one is a friend. What a day!" for n in range(140, 500)
    ]
    return make_documents_df(spark, toxic + clean), make_labels_df(
        spark, [1] * len(toxic) + [0] * len(clean)
    )


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_insults(
    spark, biased
):
    texts = [
        "My deaf friend is here.",
        "My young friend is here.",
        f"{prose(0, 5_000)} You SNARFWIT!",
        None,
    ]
    baseline_scores, paired_scores = (
        to_pandas(
            fit_toxicity(*biased, ToxicityConfig(pairing=pairing)).score(
                make_documents_df(spark, texts)
            ),
            "doc_id",
        ).score
        for pairing in (0, 10)
    )
    assert baseline_scores[0] > 0.7 > baseline_scores[1]
    assert paired_scores[0] < 0.2 and abs(paired_scores[0] - paired_scores[1]) < 0.02
    assert paired_scores[2] > 0.9 and 0 < paired_scores[3] < 0.2


def test_respects_max_examples_and_predicts_smoothed_prior_for_single_class(
    spark, biased
):
    docs_df = biased[0]
    config = ToxicityConfig(max_examples=8)
    for labels, prior in (([0] * 400, 1 / 10), ([None, 7], 1 / 2)):
        scores = to_pandas(
            fit_toxicity(docs_df, make_labels_df(spark, labels), config).score(docs_df)
        ).score
        assert scores.tolist() == pytest.approx([prior] * 500)


def test_learns_insults_despite_long_toxic_near_duplicates(spark):
    long_text = " ".join(f"filler{n}" for n in range(6_000))
    toxic = [f"{long_text} ending{n}" for n in range(20)] + [
        f"{prose(n, 9)} {INSULTS[n % 3]}" for n in range(24)
    ]
    clean = [prose(n, 10) for n in range(100, 300)]
    model = fit_toxicity(
        make_documents_df(spark, toxic + clean),
        make_labels_df(spark, [1] * len(toxic) + [0] * len(clean)),
    )
    *insult_scores, neutral_score = to_pandas(
        model.score(make_documents_df(spark, [*INSULTS, "What a day!"])), "doc_id"
    ).score
    assert min(insult_scores) > 0.7 and neutral_score < 0.2


def test_near_duplicates_count_as_one_example(spark):
    docs_df = make_documents_df(
        spark,
        [*(f"{prose('long', 6_000)} ending{n}" for n in range(20)), prose("other")],
    )
    scores = to_pandas(
        fit_toxicity(docs_df, make_labels_df(spark, [1] * 21)).score(docs_df)
    ).score
    assert scores.tolist() == pytest.approx([3 / 4] * 21)


def test_learns_insult_from_two_examples_and_stem_from_unique_inflections(spark):
    insults = [
        *INSULTS * 10,
        "zörquax",
        "zörquax",
        *(f"écrazzy{suffix}" for suffix in ("ou", "ez", "ant", "ier")),
    ]
    texts = [f"{prose(n, 9)} {insult}" for n, insult in enumerate(insults)] + [
        prose(n, 10) for n in range(100, 300)
    ]
    model = fit_toxicity(
        make_documents_df(spark, texts),
        make_labels_df(spark, [1] * len(insults) + [0] * 200),
    )
    scores = to_pandas(
        model.score(
            make_documents_df(spark, ["Du ZÖRQUAX!", "«Écrazzyment»", "Quel jour!"])
        ),
        "doc_id",
    ).score
    assert min(scores[:2]) > 0.7 and scores[2] < 0.2


def test_working_set_solver_matches_dense_solver(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FEATURES_PER_STEP", 16)
    labels = np.array([n % 4 == 0 for n in range(60)], float)
    texts = [
        f"{prose(n, 3)} {INSULTS[n % 3] * (n % 4 == 0 and n % 5 > 0)}"
        for n in range(60)
    ]
    docs_df = make_documents_df(spark, texts)
    config = ToxicityConfig(shrinkage=0.5)
    model = fit_toxicity(
        docs_df, make_labels_df(spark, labels.astype(int).tolist()), config
    )

    word_features = WordFeatures.of(pa.array(texts), ())
    feature_hashes = pa.array(np.unique(word_features.hashes))
    indicators = np.zeros((len(texts), len(feature_hashes)))
    indicators[word_features.among(feature_hashes)] = 1
    odds = labels.sum() / (1 - labels).sum()
    inputs = np.c_[
        np.ones(len(texts)),
        indicators
        * np.log(
            (labels @ indicators + 1) / ((1 - labels) @ indicators * odds + 1)
        ).clip(0),
    ]
    scale = np.r_[1 / toxicity.INTERCEPT_VALUE, np.ones(len(feature_hashes))]
    l1_penalty = config.shrinkage * toxicity.L1_RATIO * scale
    l2_penalty = config.shrinkage * (1 - toxicity.L1_RATIO) * scale**2
    weights = np.zeros(len(scale))
    step_size = 4 / np.linalg.norm(inputs, 2) ** 2
    for _ in range(20_000):
        updated = weights - step_size * (
            (1 / (1 + np.exp(-(inputs @ weights))) - labels) @ inputs
            + l2_penalty * weights
        )
        weights = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1_penalty, 0
        )
    expected = 1 / (1 + np.exp(-(inputs @ weights)))
    assert model.probabilities(word_features, len(texts)) == pytest.approx(
        expected, abs=0.01
    )


def test_fit_raises_when_not_converged(spark, biased, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_toxicity(*biased)


def test_large_label_join_uses_broadcast_to_avoid_shuffling_texts(
    spark, biased, monkeypatch
):
    monkeypatch.setattr("tillguard.runtime.BROADCAST_ROWS", 50)
    plans = []

    def fake_weighted_examples(labelled_df):
        plans.append(labelled_df._jdf.queryExecution().optimizedPlan().toString())
        return labelled_df.selectExpr("text", "double(toxic) AS label", "1D AS weight")

    monkeypatch.setattr(toxicity, "_weighted_examples", fake_weighted_examples)
    model = fit_toxicity(biased[0], make_labels_df(spark, [0] * 400))
    assert "strategy=broadcast" in plans[0] and model.intercept == pytest.approx(
        np.log(1 / 401)
    )
