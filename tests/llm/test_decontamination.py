"""Test random-walk hashing against exact edit distance, using synthetic benchmark items and corrupted copies."""

import os
import random
import re
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, prose, with_conflicting_columns
from tests.support import to_pandas, shrink_limits
from tillguard.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tillguard.llm.edit_hashing import RandomWalks, closest_passage
from tillguard.llm.item_index import ItemIndex
from tillguard.runtime import create_local_df


@pytest.fixture(params=["roomy", "outgrown"])
def any_limits(request, monkeypatch) -> None:
    """Run with the default limits, then with saturated sketches and tables too large to broadcast."""
    if request.param == "outgrown":
        shrink_limits(monkeypatch)
        monkeypatch.setattr("tillguard.runtime.BROADCAST_ROWS", 0)
        monkeypatch.setattr("tillguard.llm.item_index.MAX_PAIR_SLOTS", 2)
        monkeypatch.setattr("tillguard.llm.item_index.MAX_KEY_WORDS", 1)


def words(seed: object, n_words: int) -> list[str]:
    return re.findall(r"\w+", prose(seed, n_words))


def find_matches(
    spark, texts, items, **config_kwargs
) -> list[dict[int, tuple[int, int]]]:
    benchmark = create_local_df(spark, enumerate(items), "item_id long, text string")
    result = to_pandas(
        find_contamination(
            make_documents_df(spark, texts),
            benchmark,
            ContaminationConfig(**config_kwargs),
        ),
        "doc_id",
    )
    return [
        {match["item_id"]: (match["n_edits"], match["end_word"]) for match in row}
        for row in result.matches
    ]


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_vector_edit_distance_matches_brute_force(query, symbols):
    distance, end = closest_passage(query, symbols)
    assert (
        distance
        == brute_force.min_edit_distance(query, symbols)
        == brute_force.min_edit_distance(query, symbols[:end])
    )


def test_fuzzy_matching_meets_target_recall_without_false_positives(spark):
    rng = random.Random(6)
    items = [
        words(f"item {n}", rng.choice([5, 9, 13, 19, 28, 44, 59, 70, 150, 400]))
        for n in range(100)
    ]
    texts = []
    for n in range(1_000):
        passage = list(item := items[n % 100])
        for pos in sorted(
            rng.sample(range(len(item)), len(item) // 5 + (n >= 800)), reverse=True
        ):
            passage[pos : pos + 1] = rng.choice(
                [[], words(pos, 1), [*words(pos, 1), item[pos]]]
            )
        texts.append(
            [*words(n, rng.choice([0, 40])), *passage, *words(-n, rng.choice([0, 40]))]
        )

    result = find_matches(spark, map(" ".join, texts), map(" ".join, items))
    distances = [
        brute_force.min_edit_distance(items[n % 100], text)
        for n, text in enumerate(texts)
    ]
    expected = {
        (n, n % 100, distance)
        for n, distance in enumerate(distances)
        if distance <= len(items[n % 100]) // 5
    }
    actual = {
        (n, item, n_edits)
        for n, matches in enumerate(result)
        for item, (n_edits, _) in matches.items()
    }
    assert actual <= expected and 800 <= len(expected) < 1_000
    assert len(actual) >= 0.98 * len(expected)


def test_finds_all_items_ignoring_case_and_punctuation(spark, any_limits):
    first = words("first", 20)
    second = words("second", 30)
    items = [
        " ".join(first),
        " ".join(second),
        " ".join([*first[:9], "other", *first[10:]]),
        "too short",
        "天地玄黄宇宙",
    ]
    texts = [
        f"“{'” — '.join(first).upper()}”\n{', '.join(second)}",
        "too short",
        "千字文：天地玄黄，宇宙洪荒",
        prose(0),
    ]
    halves = [" ".join(second[:15]), " ".join(second[15:])]
    result = find_matches(spark, texts + halves, items)
    assert result == [
        {0: (0, 20), 1: (0, 50), 2: (1, 20)},
        {3: (0, 2)},
        {4: (0, 9)},
        {},
        {},
        {},
    ]


def test_finds_item_in_spam_repeating_one_of_its_bigrams(spark):
    item = f"so so {' '.join(words('item', 20))}"
    assert find_matches(spark, ["so " * 300_000 + item, "so " * 300_000], [item]) == [
        {0: (0, 300_022)},
        {},
    ]


def test_prefilter_skips_repeated_bigrams_unless_an_item_repeats_them(spark):
    spam = "so " * 80 + "la " * 80
    assert find_matches(spark, [spam], ["so " * 24]) == [{0: (0, 24)}]
    benchmark = create_local_df(
        spark,
        [(0, f"so so la la {' '.join(words('item', 20))}")],
        "item_id long, text string",
    )
    prefilter = cloudpickle.loads(
        ItemIndex.of(benchmark, ContaminationConfig()).screen.value
    )
    assert prefilter.stretches(pa.array([spam])).to_pylist() == [[]]


def test_single_scan_locates_every_item_in_benchmark_dump(spark):
    items = [words(f"item {n}", 12 + n % 3) for n in range(600)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents_df(spark, ["\n".join(map(" ".join, items)), prose(0), None])
    benchmark = create_local_df(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )
    matches = to_pandas(
        find_contamination(docs.mapInArrow(count_rows, docs.schema), benchmark),
        "doc_id",
    ).matches
    end_offsets = accumulate(map(len, items))
    assert list(matches[0]) == [
        {"item_id": n, "n_edits": 0, "end_word": end}
        for n, end in enumerate(end_offsets)
    ]
    assert matches.map(len).tolist() == [600, 0, 0] and rows_read.value == 3


def test_empty_benchmark_matches_nothing_and_zero_edit_share_requires_exact_match(
    spark,
):
    assert find_matches(spark, [prose(0), None], []) == [{}, {}]
    assert find_matches(
        spark, ["x a b c d e", "a b c d x"], ["a b c d e"], edit_share=0
    ) == [{0: (0, 6)}, {}]


def test_short_item_drops_document_only_when_covering_most_of_its_text(
    spark, any_limits
):
    items = [
        "Paris",
        "too short",
        "Too, short!",
        "a b c d",
        "a b c d e",
        "?",
        "a b c d e",
    ]
    benchmark = create_local_df(spark, enumerate(items), "item_id long, text string")
    texts = [
        "far too short here",
        "In PARIS, paris too",
        "short Parisian",
        "a b c d e f g h",
        None,
        "A b c d!",
    ]
    docs = make_documents_df(spark, texts).coalesce(1)
    result = to_pandas(find_contamination(docs, benchmark), "doc_id")
    short_matches = [
        [(match["item_id"], match["end_word"]) for match in row]
        for row in result.short_matches
    ]
    assert short_matches == [[(1, 3), (2, 3)], [(0, 2)], [], [(3, 4)], [], []]
    assert [[match["item_id"] for match in row] for row in result.matches] == [
        [],
        [],
        [],
        [4, 6],
        [],
        [3, 4, 6],
    ]
    assert to_pandas(drop_contaminated(docs, benchmark), "doc_id").index.tolist() == [
        0,
        1,
        2,
        4,
    ]


def test_drop_contaminated_preserves_conflicting_columns_and_handles_empty_input(spark):
    benchmark = create_local_df(
        spark, [(None, "a b c d e"), (1, None)], "item_id long, text string"
    )
    table = with_conflicting_columns(
        pa.table({"doc_id": [None, None, 1], "text": ["a b c d e", "x y", None]})
    )
    docs = spark.createDataFrame(table)
    assert (
        drop_contaminated(docs, benchmark).toArrow().sort_by("text").to_pylist()
        == table[1:].to_pylist()
    )
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()


def test_items_are_indexed_on_executors(spark, monkeypatch):
    driver_pid = os.getpid()
    original_keys = RandomWalks.keys

    def compute_keys_on_executor(*args):
        if os.getpid() == driver_pid:
            raise RuntimeError("walked outside a task")
        return original_keys(*args)

    monkeypatch.setattr(RandomWalks, "keys", compute_keys_on_executor)
    assert find_matches(spark, ["x a b c d e", "x y z"], ["a b c d e"]) == [
        {0: (0, 6)},
        {},
    ]
