"""Tests comparing the generic operators with brute-force results on data with hot keys and ties."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_pandas, make_vectors_df
from tillguard.operators import quantiles
from tillguard.operators.bloom import BloomFilter
from tillguard.operators.clustering import fit_centres
from tillguard.operators.folds import Max, Min, Moments, Sum
from tillguard.operators.joins import join_lookup, null_safe_join
from tillguard.operators.ordering import HotKeyBlocks, scan_per_key, with_range_number
from tillguard.operators.sampling import stratified_folds, stratified_split
from tillguard.operators.trailing import TrailingWindow
from tillguard.runtime import create_local_df


@pytest.fixture
def rng() -> np.random.Generator:
    return np.random.default_rng(3)


@pytest.fixture
def events(rng) -> pd.DataFrame:
    """Return skewed events: about half share one key and a third share one timestamp."""
    n = 900
    data = {
        "key": np.where(
            rng.random(n) < 0.5, "hot", rng.integers(20, size=n).astype(str)
        ),
        "time": np.where(rng.random(n) < 0.33, 40, rng.integers(-100, 200, size=n)),
        "id": rng.permutation(n),
        "value": np.where(
            rng.random(n) < 0.01, 1e12, rng.choice([0.1, 0.1, 2.5, -7.0], n)
        ),
        "tag": rng.choice(list("aaaaaaabcdefg"), n),
    }
    return pd.DataFrame(data).sort_values(["key", "time", "id"], ignore_index=True)


def test_scan_and_shift_cross_block_boundaries(spark, events, small_limits):
    df = spark.createDataFrame(events)
    blocks = HotKeyBlocks.plan(df, ["key"], ["time", "id"])
    assert len(blocks.cuts) > 3
    scanned_df = blocks.scan(
        df,
        before={"earlier": Sum("1")},
        through={"highest": Max("value")},
        after={"next_time": Min("time")},
        overall={"n_rows": Sum("1")},
    )
    actual = to_pandas(
        blocks.shift(scanned_df, "id", {"second_last": -2, "following": 1}), "id"
    ).loc[events.id]
    by_key = events.groupby("key")
    np.testing.assert_array_equal(actual.earlier, by_key.cumcount())
    np.testing.assert_array_equal(actual.highest, by_key.value.cummax())
    np.testing.assert_array_equal(actual.next_time, by_key.time.shift(-1))
    np.testing.assert_array_equal(actual.n_rows, by_key.id.transform("size"))
    np.testing.assert_array_equal(actual.second_last, by_key.id.shift(2))
    np.testing.assert_array_equal(actual.following, by_key.id.shift(-1))


def test_shift_handles_single_row_and_empty_blocks(spark):
    blocks = HotKeyBlocks([], ["id"], cuts=[(0, boundary) for boundary in range(20)])
    actual = to_pandas(blocks.shift(spark.range(0, 20, 3), "id", {"back": -2}), "id")
    np.testing.assert_array_equal(actual.back, [np.nan, np.nan, 0, 3, 6, 9, 12])


def test_hot_key_with_single_timestamp_is_split_into_balanced_blocks(
    spark, small_limits
):
    df = spark.range(300_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 1000) AS key", "0 AS time"
    )
    blocks = HotKeyBlocks.plan(df, ["key"], ["time", "id"])
    assert df.where(blocks.is_hot).count() == 100_000
    bucketed_df = with_range_number(
        df, "struct(xxhash64(key), time, id)", blocks.cuts, "block"
    )
    assert (
        bucketed_df.groupBy("key", "block").count().agg(F.max("count")).first()[0]
        < 20_000
    )


def test_large_lookup_join_salts_hot_key(spark, small_limits):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, NULL, id % 100) AS key")
    lookup_df = spark.range(90).selectExpr("nullif(id, 0) AS key", "-id AS value")
    joined_df = join_lookup(df, lookup_df, ["key"], "id")
    assert_same_rows(joined_df, null_safe_join(df, lookup_df, ["key"], "left"))
    salt_counts = (
        df.selectExpr("key IS NULL", HotKeyBlocks.plan(df, ["key"], []).n_blocks)
        .distinct()
        .collect()
    )
    assert (
        len(salt_counts) == 2
        and dict(salt_counts)[False] == 1
        and dict(salt_counts)[True] > 8
    )


def test_chained_scans_shuffle_once_without_hot_keys(spark):
    def trailing_count(df, plan):
        return TrailingWindow(["key"], "id", "id", 500, plan=plan).aggregate(
            df, {"n": Sum("1")}, distinct="tag"
        )

    result = scan_per_key(
        spark.range(50_000).selectExpr("id", "id % 100 AS key", "id % 7 AS tag"),
        "key",
        trailing_count,
    )
    assert result._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


@pytest.mark.parametrize("width", [1, 60])
def test_trailing_window_matches_brute_force(spark, events, small_limits, width):
    window = TrailingWindow(["key"], "time", "id", width)
    result = window.aggregate(
        spark.createDataFrame(events),
        {"m": Moments("value")},
        seen="tag",
        distinct="tag",
    )
    stat_exprs = (
        "m.n",
        Moments.mean("m"),
        Moments.deviation("m", sample=False),
        "n_distinct",
        "seen_before",
    )
    actual = {
        row[0]: tuple(row[1:]) for row in result.selectExpr("id", *stat_exprs).collect()
    }
    for row in events.itertuples():
        preceding = events[: row.Index]
        preceding = preceding[
            (preceding.key == row.key) & (preceding.time >= row.time - width)
        ]
        if preceding.empty:
            assert actual[row.id] == (0, None, None, 0, False)
            continue
        mean = statistics.mean(preceding.value)
        stddev = statistics.pstdev(preceding.value)
        expected = (
            len(preceding),
            mean,
            stddev,
            preceding.tag.nunique(),
            row.tag in set(preceding.tag),
        )
        assert actual[row.id] == pytest.approx(expected, rel=1e-12, abs=1e-12)
        assert stddev != 0 or actual[row.id][1:3] == (mean, 0)


def test_trailing_window_handles_min_and_max_bigint(spark):
    times = [-(2**63), -(2**63) + 5, 0, 2**63 - 6, 2**63 - 1]
    df = create_local_df(
        spark, [(time, "a") for time in times], "time bigint, tag string"
    )
    result = TrailingWindow([], "time", "time", 10).aggregate(
        df, {"n": Sum("1")}, distinct="tag"
    )
    assert to_pandas(result, "time")[["n", "n_distinct"]].values.tolist() == [
        [0, 0],
        [1, 1],
        [0, 0],
        [0, 0],
        [1, 1],
    ]


@pytest.mark.parametrize("large_group", [quantiles.LARGE_GROUP, 1000])
def test_quantiles_are_exact_in_groups_of_any_size(
    spark, rng, monkeypatch, large_group
):
    monkeypatch.setattr(quantiles, "LARGE_GROUP", large_group)
    groups = {
        "one": np.array([5.0]),
        "six": rng.normal(size=6),
        "just sketched": rng.normal(size=quantiles.SMALL_GROUP_THRESHOLD + 1),
        "heavy tail": rng.standard_cauchy(60_000),
        "hot value": np.where(rng.random(30_000) < 0.4, 1.0, rng.normal(size=30_000)),
        "sorted": np.arange(20_000.0),
    }
    values = pd.concat(
        pd.DataFrame({"name": name, "value": group}) for name, group in groups.items()
    )
    probabilities = {
        "least": 0,
        "third": 1 / 3,
        "middle": 0.5,
        "tail": 0.998,
        "most": 1,
    }
    actual = to_pandas(
        quantiles.quantiles(spark.createDataFrame(values), ["name"], probabilities),
        "name",
    )
    for name, group in groups.items():
        np.testing.assert_allclose(
            actual.loc[name, list(probabilities)],
            np.quantile(group, list(probabilities.values())),
            rtol=1e-9,
        )


@pytest.mark.parametrize("sizes", [(20_003, 7), (1, 2), (13, 0)])
def test_splits_and_folds_have_exact_sizes_regardless_of_partitioning(spark, sizes):
    df = spark.range(sum(sizes) + 2).selectExpr(
        "id AS row_id",
        f"CASE WHEN id < {sizes[0]} THEN 0 WHEN id < {sum(sizes)} THEN 1 END AS label",
    )
    split_df = stratified_folds(stratified_split(df, 0.2, 0.2))
    assert_same_rows(
        split_df, stratified_folds(stratified_split(df.repartition(3), 0.2, 0.2))
    )
    actual = to_pandas(split_df)
    assert len(actual) == sum(sizes)
    for label, n in enumerate(sizes):
        stratum = actual[actual.label == label]
        n_test = round(0.2 * n)
        assert [sum(stratum.split == "test"), sum(stratum.split == "validation")] == [
            n_test,
            round(0.2 * (n - n_test)),
        ]
        assert np.ptp(np.bincount(stratum.fold, minlength=5)) <= 1
    if len(actual) > 1000:
        correlations = np.corrcoef(
            [actual.row_id, actual.fold, actual.split == "test"]
        ) - np.eye(3)
        assert np.abs(correlations).max() < 0.03


@pytest.mark.parametrize("key", ["id * 1024", "concat('card ', id)"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, key):
    df = spark.range(120_000).selectExpr("id", f"{key} AS key")
    matched_ids = to_pandas(
        df.where(
            BloomFilter.of(df.where("id < 60000"), "key", 60_000).might_contain("key")
        )
    ).id
    assert (matched_ids < 60_000).sum() == 60_000 and (matched_ids >= 60_000).sum() < 60


def test_bloom_filter_handles_empty_input_and_mixed_integer_types(spark):
    df = spark.range(50).selectExpr("id", "int(id) AS narrow")
    assert df.where(BloomFilter.of(df.limit(0), "id", 0).might_contain("id")).isEmpty()
    assert df.where(BloomFilter.of(df, "id", 50).might_contain("narrow")).count() == 50


def test_kmeans_finds_outlier_clusters_and_returns_no_empty_clusters(spark, rng):
    points = np.vstack(
        [rng.normal(size=(20_000, 2)), [[5000, 0], [5001, 0], [0, -9000]]]
    )
    centres = fit_centres(make_vectors_df(spark, points), "id", 2, 3)
    np.testing.assert_allclose(
        sorted(centres.tolist(), key=sum), [[0, -9000], [0, 0], [5000.5, 0]], atol=0.05
    )

    low_cardinality_points = np.array([[-1.0]] * 10_000 + [[1.0]] * 10_000 + [[0.1]])
    centres = fit_centres(make_vectors_df(spark, low_cardinality_points), "id", 1, 5)
    np.testing.assert_allclose(np.sort(centres.ravel()), [-1, 0.1, 1])


def test_partition_size_stays_bounded_as_unskewed_input_grows(spark, monkeypatch):
    monkeypatch.setattr("tillguard.runtime.TASK_ROWS", 1_000)

    def add_row_index(df, plan):
        return plan(df, ["key"], ["id"]).scan(df, before={"earlier": Sum("1")})

    for n_rows in (4_000, 16_000):
        df = spark.range(n_rows).selectExpr("id", "id div 4 AS key")
        for scanned_df in (
            scan_per_key(df, "key", add_row_index),
            add_row_index(df, HotKeyBlocks.plan),
        ):
            actual = to_pandas(
                scanned_df.withColumn("task", F.spark_partition_id()), "id"
            )
            np.testing.assert_array_equal(actual.earlier, np.arange(n_rows) % 4)
            assert actual.task.value_counts().max() < 1_300
