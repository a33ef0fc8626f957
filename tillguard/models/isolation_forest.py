"""Isolation forests: Spark samples the rows for each tree, tasks grow the trees, and scoring is map-only."""

import math
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.config import ForestConfig
from tillguard.functions.numeric import double, random_uniform, text
from tillguard.models.saved import TableReader
from tillguard.models.trees import NODE_COLUMNS, Trees, anomaly_score, grow_tree
from tillguard.operators.quantiles import column_quantiles
from tillguard.operators.vectors import to_matrix, assemble_vector
from tillguard.runtime import (
    collect_bounded,
    repartition_and_group,
    create_local_df,
    materialize_lookup,
    materialize,
)
from tillguard.sources.store import Store
from tillguard.sources.tables import SCHEMAS, read_table

# Size limit for forests shipped to tasks. Forest size depends on the configuration, not on data volume.
MAX_NODES = 2_000_000

TREES_PER_GROUP = 10


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest. Its score is the raw score minus ``score_offset``; higher is more anomalous."""

    features: Sequence[str]
    nodes: pa.Table
    sample_size: int
    contamination: float
    score_offset: float = 0.0
    threshold: float | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        config: ForestConfig = ForestConfig(),
        id_column: str = "row_id",
    ) -> Self:
        """Fit on rows with finite features, calibrated so that a ``contamination`` fraction of them scores above 0."""
        return fit_forests(df, features, {"forest": "true"}, config, id_column)[
            "forest"
        ]

    @classmethod
    def from_tables(
        cls, read: TableReader, name: str, features: Sequence[str] = ()
    ) -> Self:
        """Load the forest ``name`` from the ``saved_detectors`` and ``forest_nodes`` tables.

        A row is scored only if all ``features`` are finite. These default to the features that the trees split on.
        """
        name_filter = f"detector = {text(name)}"
        saved = read("saved_detectors").where(name_filter).first()
        if saved is None:
            raise LookupError(f"no detector is saved as {name!r}")
        nodes = sort_nodes(
            collect_bounded(
                read("forest_nodes").where(name_filter), MAX_NODES, "tree nodes"
            )
        )
        features = features or sorted(set(nodes["feature"].to_pylist()) - {""})
        return cls(
            features,
            nodes,
            saved.sample_size,
            saved.contamination,
            saved.score_offset,
            saved.threshold,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, name: str, features: Sequence[str] = ()
    ) -> Self:
        """Load from a directory containing the two model tables, or from the latest version of a store."""
        store = Store(spark, path)
        read = (
            store.latest
            if store.holds("saved_detectors")
            else partial(read_table, spark, path)
        )
        return cls.from_tables(read, name, features)

    def save(self, store: Store, name: str) -> None:
        store.write(**forest_tables(store.spark, {name: self}))

    @cached_property
    def trees(self) -> Trees:
        return Trees.from_nodes(self.nodes, self.features)

    def raw_score(self, condition: str = "true") -> Column:
        """Return the score before the offset, or null if an input is missing or ``condition`` is not met."""
        trees, sample_size = self.trees, self.sample_size

        @F.arrow_udf("double")
        def isolation_score(vectors: pa.Array) -> pa.Array:
            scores = np.full(len(vectors), np.nan)
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            scores[is_valid] = anomaly_score(
                trees.mean_path(to_matrix(vectors.drop_null())), sample_size
            )
            return pa.array(scores, from_pandas=True)

        return isolation_score(
            F.when(F.expr(condition), assemble_vector(self.features))
        )

    def score(self, condition: str = "true") -> Column:
        return self.raw_score(condition) - self.score_offset

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``is_fraud`` to scored rows. Rows with a null score are flagged so that they get a manual review."""
        is_anomaly = (
            "score > 0"
            if self.threshold is None
            else f"score >= {double(self.threshold)}"
        )
        return df.withColumn("is_fraud", F.expr(f"coalesce({is_anomaly}, true)"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``is_fraud``."""
        return self.flag(df.withColumn("score", self.score()))


def fit_forests(
    df: DataFrame,
    features: Sequence[str],
    subsets: Mapping[str, str],
    config: ForestConfig = ForestConfig(),
    id_column: str = "row_id",
    calibrate: bool = True,
) -> dict[str, IsolationForest]:
    """Fit one forest per entry in ``subsets`` (name to SQL condition), sharing the passes over the data.

    If ``calibrate`` is false, the offsets stay 0. This skips the scoring pass when only the ranking matters.
    """
    detector_exprs = ", ".join(
        f"IF({condition}, {text(name)}, NULL)" for name, condition in subsets.items()
    )
    train_df = df.withColumn(
        "detector", F.expr(f"explode(array({detector_exprs}))")
    ).where("detector IS NOT NULL")
    all_nodes = collect_bounded(
        grow_forests(train_df, features, config, id_column), MAX_NODES, "tree nodes"
    )
    forests = {}
    for name in subsets:
        nodes = sort_nodes(all_nodes.filter(pc.equal(all_nodes["detector"], name)))
        forests[name] = IsolationForest(
            features, nodes, _sample_size(nodes), config.contamination
        )
    if not calibrate:
        return forests
    scores_df = materialize(
        df.select(
            *(
                forests[name].raw_score(cond).alias(name)
                for name, cond in subsets.items()
            )
        )
    )
    offsets = column_quantiles(scores_df, list(subsets), [1 - config.contamination])
    return {
        name: replace(forest, score_offset=offsets[name][0] or 0.0)
        for name, forest in forests.items()
    }


def grow_forests(
    df: DataFrame, features: Sequence[str], config: ForestConfig, id_column: str
) -> DataFrame:
    """Grow one forest per value of the string column ``detector`` (of any cardinality) and return the node table.

    Trees are grown in small groups. Hash-based sampling on the row ID gives each group about as many rows
    as its trees need in total. Only the sampled rows are shuffled, regardless of table size.
    """
    n_groups = math.ceil(config.n_trees / TREES_PER_GROUP)
    rows_per_group = TREES_PER_GROUP * max(config.sample_size, 16)
    counts_df = materialize_lookup(
        df.groupBy("detector").agg(F.expr("count(*) AS population"))
    )
    sampled_df = (
        df.select(
            "detector",
            F.expr(f"{id_column} AS id"),
            assemble_vector(features).alias("vector"),
        )
        .join(counts_df, "detector")
        .selectExpr("*", f"explode(sequence(0, {n_groups - 1})) AS grove")
        .where(
            f"{random_uniform('grove', config.seed, 'detector', 'grove', 'id')} < {rows_per_group} / population"
        )
    )

    def grow_tree_group(sample: pa.Table) -> pa.Table:
        detector, group_id, population = (
            sample[name][0].as_py() for name in ("detector", "grove", "population")
        )
        matrix = to_matrix(sample.sort_by("id")["vector"])
        trees = []
        for tree_no in range(group_id, config.n_trees, n_groups):
            rng = np.random.default_rng(
                [config.seed, zlib.crc32(detector.encode()), tree_no]
            )
            row_idx = rng.permutation(len(matrix))[: config.sample_size]
            if config.bootstrap:
                # The rows are already a random sample, so bootstrapping only needs to draw the pattern of duplicates.
                row_idx = row_idx[
                    np.unique_inverse(
                        rng.integers(population, size=len(row_idx))
                    ).inverse_indices
                ]
            feature_idx = rng.permutation(len(features))[
                : max(1, int(config.feature_share * len(features)))
            ]
            nodes = grow_tree(
                matrix[np.ix_(row_idx, feature_idx)],
                [features[i] for i in feature_idx],
                rng,
            )
            trees.append(
                nodes.add_column(
                    0, "tree_no", pa.array(np.full(len(nodes), tree_no, np.int32))
                )
            )
        nodes = pa.concat_tables(trees).combine_chunks()
        return nodes.add_column(0, "detector", pa.repeat(detector, len(nodes)))

    return repartition_and_group(sampled_df, "detector", "grove").applyInArrow(
        grow_tree_group, SCHEMAS["forest_nodes"]
    )


def sort_nodes(nodes: pa.Table) -> pa.Table:
    """Return the node table of one forest in the order that ``IsolationForest`` expects."""
    return nodes.select(NODE_COLUMNS).sort_by(
        [("tree_no", "ascending"), ("node_no", "ascending")]
    )


def forest_tables(
    spark: SparkSession, forests: Mapping[str, IsolationForest]
) -> dict[str, DataFrame]:
    """Serialize named forests to the ``saved_detectors`` and ``forest_nodes`` tables."""
    detector_rows, nodes = [], []
    for name, forest in forests.items():
        calibration = (forest.contamination, forest.score_offset, forest.threshold)
        detector_rows.append(
            (name, len(forest.trees.roots), forest.sample_size, *calibration)
        )
        nodes.append(
            forest.nodes.add_column(0, "detector", pa.repeat(name, len(forest.nodes)))
        )
    return {
        "saved_detectors": create_local_df(
            spark, detector_rows, SCHEMAS["saved_detectors"]
        ),
        "forest_nodes": spark.createDataFrame(
            pa.concat_tables(nodes), SCHEMAS["forest_nodes"]
        ),
    }


def with_anomaly_factor(scored_df: DataFrame) -> DataFrame:
    """Add ``anomaly_factor``, the score min-max scaled over a materialized batch; null if all scores are equal."""
    low, high = map(double, scored_df.selectExpr("min(score)", "max(score)").first())
    return scored_df.withColumn(
        "anomaly_factor", F.expr(f"try_divide(score - {low}, {high} - {low})")
    )


def _sample_size(nodes: pa.Table) -> int:
    return pc.max(nodes["n_rows"]).as_py() or 0
