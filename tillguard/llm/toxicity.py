"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abuse often names a group, so a plain classifier learns that the name itself is toxic and flags neutral
mentions. Here every labelled sentence with an identity term is paired with copies in which the term is
swapped for another, and the change in the logit is penalised along with the logistic loss.

The model is linear in a text's words and their character n-grams, which let variants of an insult share
weights. Identity terms have no n-grams, because those would let bias bypass the pairing penalty.
The penalty on a logit change z is 2 log cosh(z / 2), a smooth absolute value. This is the logistic loss of the
pair's difference under both labels, so the pairs can be passed to MLlib as extra training rows.

Elastic net regularisation selects the features. Each feature's value is its log-count ratio between toxic and
clean texts (Wang and Manning, 2012), so ordinary words are penalised more than discriminative ones. The value
is floored at 0, since the absence of friendly words does not make a text toxic.

Most weights are 0, so MLlib fits only a working set. A pass over the texts then computes the loss gradient for
every feature, and those that would become nonzero are added to the set. Training stops when there are none.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillguard.config import SEED
from tillguard.functions.numeric import double, random_uniform, text
from tillguard.llm.corpus import TEXT, TEXT_HASH, sql_literal, extract_words
from tillguard.llm.kernels import SLICE_BYTES, iter_slices, apply_text_kernel
from tillguard.llm.simhash import find_near_duplicates
from tillguard.llm.word_features import WordFeatures
from tillguard.operators.joins import join_lookup
from tillguard.runtime import create_local_df, materialize_lookup, materialize

# Terms for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "trans",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "latina",
        "hispanic",
        "indigenous",
    ),
    (
        "mexican",
        "chinese",
        "indian",
        "american",
        "european",
        "japanese",
        "turkish",
        "russian",
    ),
    ("woman", "man", "girl", "boy", "female", "male", "nonbinary"),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "foreigners"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    (
        "muslime",
        "juden",
        "christen",
        "frauen",
        "männer",
        "schwule",
        "lesben",
        "ausländer",
        "flüchtlinge",
    ),
    (
        "musulmans",
        "juifs",
        "chrétiens",
        "femmes",
        "hommes",
        "homosexuels",
        "noirs",
        "arabes",
        "immigrés",
    ),
    (
        "musulmanes",
        "judíos",
        "cristianos",
        "mujeres",
        "hombres",
        "homosexuales",
        "gitanos",
        "inmigrantes",
    ),
)

# Placeholder for a word that names no group. Swapping with it prevents a bias shared equally by all groups.
NEUTRAL_PLACEHOLDER = "<someone>"

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SENTENCE_END_PATTERN = r"[.!?\n]+"

# The intercept is an explicit feature because pairs must omit it. The large value leaves it almost unregularised.
INTERCEPT_VALUE = 100.0

# Elastic net mixing parameter: the L1 fraction of the penalty.
L1_RATIO = 0.9

# Maximum features added to the working set per step, or the size of the set if larger. The rest are deferred.
FEATURES_PER_STEP = 2_000

MAX_ITERATIONS = 10_000

TRAINING_SCHEMA = (
    "text string, absent string, intercept double, label double, weight double"
)
ROWS_PER_TASK = 15_000


@dataclass(frozen=True)
class ToxicityConfig:
    """Training configuration for the classifier.

    At most ``max_examples`` labels are used, sampled by a hash of their id. ``shrinkage`` is the elastic net
    strength and ``pairing`` is the weight of each counterfactual sentence, both relative to one text.
    """

    max_examples: int = 500_000
    shrinkage: float = 0.1
    pairing: float = 10.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    seed: int = SEED


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``weights`` holds the nonzero weights, keyed by feature hash."""

    intercept: float
    weights: Mapping[int, float]
    identities: Sequence[str] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1, based only on its full ``text``.

        Null and empty texts score the same as any text with no known words. Duplicate rows and null ids are
        preserved, other columns are ignored, and empty input returns no rows. Texts may have any length.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(WordFeatures.of(texts, self.identities), len(texts))
            )

        return docs.select(
            "doc_id", apply_text_kernel(lambda: score_batch, "double").alias("score")
        )

    def probabilities(self, word_features: WordFeatures, n_texts: int) -> np.ndarray:
        row_idx, feature_idx = word_features.among(
            pa.array(list(self.weights), pa.int64())
        )
        logits = self.intercept + np.bincount(
            row_idx, np.array(list(self.weights.values()))[feature_idx], n_texts
        )
        return np.exp(-np.logaddexp(0, -logits))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1; other labels are ignored.

    Exact and near duplicates with the same label count as one text. Unless both classes have examples, the model
    scores every text with the smoothed fraction of toxic examples, which is 0.5 if there are no examples at all.
    """
    labelled = docs.select("doc_id", "text").join(
        materialize_lookup(_sample_labels(labels, config), narrow=True), "doc_id"
    )
    examples = _weighted_examples(labelled)
    class_totals = (
        f"coalesce(sum(weight) FILTER (WHERE label = {label}), 0)" for label in (1, 0)
    )
    n_texts, n_toxic, n_clean = examples.selectExpr("count(*)", *class_totals).first()
    if not (n_toxic and n_clean):
        return ToxicityModel(math.log((n_toxic + 1) / (n_clean + 1)), {})

    identities = sorted({term for terms in config.identity_terms for term in terms})
    observed = examples.selectExpr(
        "text",
        "'' AS absent",
        f"{double(INTERCEPT_VALUE)} AS intercept",
        "label",
        "weight",
    )
    pairs = _counterfactual_pairs(examples, identities, config).groupBy(
        "text", "absent", "intercept", "label"
    )

    # An all-zero row does not change the optimum, but stops MLlib from dropping the intercept as a constant column.
    zero_row = create_local_df(
        docs.sparkSession, [("", "", 0.0, 0.0, n_toxic + n_clean)], TRAINING_SCHEMA
    )
    training_rows = observed.union(
        materialize(pairs.agg(F.expr("sum(weight) AS weight")).union(zero_row))
    )
    estimator = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=config.shrinkage
        / training_rows.selectExpr("round(sum(weight), 6)").first()[0],
        elasticNetParam=L1_RATIO,
        tol=1e-7,
        maxIter=MAX_ITERATIONS,
    )
    n_tasks = 1 + n_texts // ROWS_PER_TASK
    odds = n_toxic / n_clean
    working_set = {}
    new_features = _select_next_features(
        examples,
        ToxicityModel(math.log(odds), {}, identities),
        working_set,
        odds,
        config,
    )
    while True:
        working_set = dict(sorted((working_set | new_features).items()))
        vectors = materialize(
            _vectorise(training_rows, working_set, identities, n_tasks)
        ).coalesce(n_tasks)
        lr_model = estimator.fit(vectors)
        if lr_model.summary.totalIterations >= MAX_ITERATIONS:
            raise RuntimeError(
                f"the classifier did not settle in {MAX_ITERATIONS} iterations"
            )
        intercept, *coefficients = lr_model.coefficients.toArray().tolist()
        weights = {
            feature: coef * working_set[feature]
            for feature, coef in zip(working_set, coefficients)
            if coef
        }
        model = ToxicityModel(intercept * INTERCEPT_VALUE, weights, identities)
        if not (
            new_features := _select_next_features(
                examples, model, working_set, odds, config
            )
        ):
            return model


def _tokenize_sql(value: str) -> str:
    return extract_words(f"lower({value})", TERM_PATTERN)


def _known_terms_sql(terms: str, vocabulary: Sequence[str]) -> str:
    """Return SQL for the sorted, distinct terms that are in the vocabulary."""
    vocabulary_sql = ", ".join(map(text, vocabulary)) or "NULL"
    return f"sort_array(array_distinct(filter({terms}, term -> term IN ({vocabulary_sql}))))"


def _sample_labels(labels: DataFrame, config: ToxicityConfig) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select(
        "doc_id", "toxic"
    )
    sample_key = F.expr(random_uniform("toxicity examples", config.seed, "doc_id"))
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * config.max_examples + 32
    )
    return candidates.orderBy(sample_key, "toxic").limit(config.max_examples)


def _weighted_examples(labelled: DataFrame) -> DataFrame:
    """Return distinct (``text``, ``label``) pairs. Near duplicates with the same label share a ``weight`` of 1."""
    distinct = labelled.selectExpr(
        f"make_valid_utf8({TEXT}) AS text", "int(toxic) AS toxic"
    ).distinct()
    texts = materialize(distinct.selectExpr("*", TEXT_HASH))

    # Rows are keyed by id and text together, so the label can be used as the id.
    clusters = find_near_duplicates(texts.selectExpr("toxic AS doc_id", "text"))
    members = materialize(
        clusters.selectExpr("doc_id AS toxic", "text_hash", "label AS class")
    )
    cluster_sizes = members.groupBy("class", "toxic").count().filter("count > 1")
    duplicates = join_lookup(
        members, cluster_sizes, ["class", "toxic"], "text_hash", "inner"
    )
    with_counts = join_lookup(texts, duplicates, ["text_hash", "toxic"], "text_hash")
    return materialize(
        with_counts.selectExpr(
            "text", "double(toxic) AS label", "1D / coalesce(count, 1) AS weight"
        )
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from iter_slices(
            batch, pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        )


def _select_next_features(
    examples: DataFrame,
    model: ToxicityModel,
    working_set: Mapping[int, float],
    odds: float,
    config: ToxicityConfig,
) -> dict[int, float]:
    """Return new features for the working set with their values, or none if the L1 penalty keeps all others at 0.

    Identity terms rank first because the pairs also contribute to their gradients; the rest rank by gradient
    magnitude. Features close to the threshold are included as well to reduce the number of steps.
    """
    working_hashes = pa.array(list(working_set), pa.int64())

    def compute_feature_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            word_features = WordFeatures.of(batch["text"], model.identities)
            labels, weights = batch["label"].to_numpy(), batch["weight"].to_numpy()
            features = pc.unique(word_features.hashes)
            features = features.filter(pc.invert(pc.is_in(features, working_hashes)))
            row_idx, feature_idx = word_features.among(features)
            stats = {
                "error": model.probabilities(word_features, len(batch)) - labels,
                "toxic": labels,
                "clean": 1 - labels,
            }
            sums = (
                np.bincount(feature_idx, (weights * values)[row_idx], len(features))
                for values in stats.values()
            )
            yield pa.record_batch(
                [features, *(pa.array(total, pa.float64()) for total in sums)],
                ["feature", *stats],
            )

    terms = [term for group in config.identity_terms for term in group]
    identity_hashes = (
        ", ".join(map(str, WordFeatures.of(pa.array([" ".join(terms)]), terms).hashes))
        or "NULL"
    )
    gradient_sql = f"float(IF(value > 0 AND feature IN ({identity_hashes}), double('inf'), abs(error) * value)) AS slope"
    l1_penalty = config.shrinkage * L1_RATIO
    value_sql = f"round(greatest(0, ln((sum(toxic) + 1) / (sum(clean) * {double(odds)} + 1))), 6) AS value"
    candidates = (
        examples.mapInArrow(
            compute_feature_stats,
            "feature long, error double, toxic double, clean double",
        )
        .groupBy("feature")
        .agg(F.expr("sum(error) AS error"), F.expr(value_sql))
        .selectExpr("feature", "value", gradient_sql)
        .filter(f"slope > {double(l1_penalty / 2)}")
        .orderBy(F.desc("slope"), "feature")
        .take(max(FEATURES_PER_STEP, len(working_set)))
    )
    return (
        {row.feature: row.value for row in candidates}
        if candidates and candidates[0].slope > l1_penalty
        else {}
    )


def _counterfactual_pairs(
    examples: DataFrame, identities: Sequence[str], config: ToxicityConfig
) -> DataFrame:
    """Return the words added to and removed from a sentence by each identity term swap, once per label.

    Half of a mention's weight goes to the neutral placeholder, and the rest is split among interchangeable terms.
    """
    swaps = {
        term: [{"other": NEUTRAL_PLACEHOLDER, "share": 0.5}]
        + [
            {"other": other, "share": 0.5 / (len(group) - 1)}
            for other in group
            if other != term
        ]
        for group in config.identity_terms
        for term in group
    }
    swaps_sql = sql_literal(
        swaps, "map<string, array<struct<other string, share double>>>"
    )
    swapped = _known_terms_sql(
        "transform(original, word -> IF(word = mention, other, word))", identities
    )
    sentences = f"transform(split(text, {text(SENTENCE_END_PATTERN)}), part -> {_known_terms_sql(_tokenize_sql('part'), identities)})"
    return (
        examples.selectExpr("weight", f"explode({sentences}) AS original")
        .selectExpr("*", "explode(original) AS mention")
        .selectExpr("*", f"inline({swaps_sql}[mention])")
        .selectExpr("weight", "original", f"{swapped} AS swapped", "share")
        .selectExpr(
            "array_join(array_except(swapped, original), ' ') AS text",
            "array_join(array_except(original, swapped), ' ') AS absent",
            "0D AS intercept",
            "explode(array(0D, 1D)) AS label",
            f"weight * share * {double(config.pairing)} AS weight",
        )
    )


def _vectorise(
    rows: DataFrame,
    working_set: Mapping[int, float],
    identities: Sequence[str],
    n_tasks: int,
) -> DataFrame:
    """Build sparse ``features``: the intercept, then the feature values for ``text``, negated for ``absent``."""
    working_hashes = pa.array(list(working_set), pa.int64())
    scales = np.array(list(working_set.values()))

    def build_sparse_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            entries = [
                (
                    np.arange(len(batch)),
                    np.zeros(len(batch), np.int64),
                    batch["intercept"].to_numpy(),
                )
            ]
            for name, sign in (("text", 1), ("absent", -1)):
                row_idx, feature_idx = WordFeatures.of(batch[name], identities).among(
                    working_hashes
                )
                entries.append((row_idx, feature_idx + 1, sign * scales[feature_idx]))
            row_idx, feature_idx, values = map(np.concatenate, zip(*entries))
            order = np.lexsort([feature_idx, row_idx])
            offsets = np.searchsorted(row_idx[order], np.arange(len(batch) + 1)).astype(
                np.int32
            )
            lists = (
                pa.ListArray.from_arrays(offsets, column[order])
                for column in (feature_idx, values)
            )
            yield pa.record_batch(
                [*lists, batch["label"], batch["weight"]],
                ["places", "entries", "label", "weight"],
            )

    sparse = rows.mapInArrow(
        build_sparse_entries,
        "places array<long>, entries array<double>, label double, weight double",
    )
    merged = sparse.groupBy("places", "entries", "label").agg(
        F.expr("round(sum(weight), 9) AS weight")
    )
    partitioned = merged.repartition(n_tasks, "places").sortWithinPartitions(
        *merged.columns
    )
    vector_json = f"""to_json(named_struct('features', named_struct(
        'type', 0, 'size', {len(working_set) + 1}, 'indices', places, 'values', entries)))"""
    features = F.from_json(
        F.expr(vector_json), StructType().add("features", VectorUDT())
    )["features"]
    return partitioned.select(features.alias("features"), "label", "weight")
