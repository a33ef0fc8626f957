"""Test minimax shard boundaries against a dynamic programming reference and verify the written shard files."""

import random
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, prose
from tests.support import to_pandas
from tillguard.llm.sharding import assign_shards, minimax_boundaries, write_shards
from tillguard.runtime import create_local_df


@pytest.mark.parametrize(
    ("n_groups", "n_shards", "summaries"),
    [(300, 7, 16), (120, 25, 16), (9, 9, 999), (3, 5, 999)],
)
def test_boundaries_minimize_max_shard_size(
    spark, monkeypatch, n_groups, n_shards, summaries
):
    monkeypatch.setattr("tillguard.llm.sharding.SUMMARIES_PER_LOOK", summaries)
    monkeypatch.setattr("tillguard.llm.sharding.NEIGHBOURS", 0)
    rng = random.Random(n_groups)
    sizes = [int(16 * rng.paretovariate(1.5)) for _ in range(n_groups)]
    *offsets, total = accumulate(sizes, initial=0)
    boundaries = minimax_boundaries(
        create_local_df(spark, zip(offsets, sizes), "start long, size long"),
        total,
        n_shards,
    )
    assert (
        set(boundaries) <= set(offsets)
        and len(boundaries) == min(n_groups, n_shards) - 1
    )
    assert np.diff([0, *boundaries, total]).max() == brute_force.smallest_capacity(
        sizes, n_shards
    )


def test_oversized_group_gets_own_shard_and_files_match_manifest(
    spark, tmp_path, small_limits
):
    docs_df = make_documents_df(
        spark, [*[prose("copied")] * 200, *map(prose, range(400))]
    ).selectExpr("*", "'old' AS shard")
    manifest = to_pandas(assign_shards(docs_df, 6), "shard", "slot")
    shard_sizes = manifest.groupby("shard")["size"].sum()
    assert manifest.doc_id[0].tolist() == list(range(200))
    assert np.ptp(shard_sizes[1:]) <= 2 * manifest["size"].max()

    write_shards(docs_df, 6, str(tmp_path / "shards"))
    for shard in range(6):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_ids = [
            doc_id
            for file in files
            for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert written_ids == manifest.doc_id[shard].tolist()
