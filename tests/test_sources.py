"""Tests for input validation and storage. All CSV lines, request bodies and cards are synthetic; many are malformed."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    to_pandas,
    count_scanned_rows,
    table,
)
from tillguard import runtime
from tillguard.plans import card_scoring, evaluation, ingestion
from tillguard.sources.card_history import (
    build_feed_entries,
    merge_card_history,
    read_card_history,
    build_request_entries,
)
from tillguard.sources.key_ranges import RangePartitionedTable
from tillguard.sources.requests import validate_requests
from tillguard.sources.store import Store
from tillguard.sources.tables import read_table


def make_csv_line(time_field: str = "1", label: str = "0") -> str:
    return ",".join([time_field, *["0.5"] * 29, label])


def body(**overrides: str | None) -> str:
    fields = {
        "card_id": '"c"',
        "amount": "1.5",
        "merchant": '"m"',
        "timestamp": "5",
    } | overrides
    return (
        "{"
        + ", ".join(
            f'"{name}": {value}' for name, value in fields.items() if value is not None
        )
        + "}"
    )


ACCEPTED_TIMES = {
    make_csv_line("-1.5e+2") + "\r": -150.0,
    make_csv_line(' " .5 " ', '"1"'): 0.5,
    make_csv_line("+7."): 7.0,
    make_csv_line("1e-999"): 0.0,
    make_csv_line("0" * 5000 + "3"): 3.0,
    make_csv_line("", ""): None,
    make_csv_line('""', "NA"): None,
    make_csv_line(" NaN", "null"): None,
}

OTHER_OUTCOMES = {
    "skipped": ["", "   ", "\r", "Time", ' "Time" ,V1'],
    "wrong number of fields": ["1,2", make_csv_line() + ",", "time,V1", "\t"],
    "not a number": [
        make_csv_line(field)
        for field in ("nan", "Inf", "1f", "0x10", '"1,5"', "1 2", '"1', ".", "\t1", "١")
    ],
    "class is not 0 or 1": [
        make_csv_line(label="1.0"),
        make_csv_line(label="2"),
        make_csv_line() + "\r\r",
    ],
    "number out of range": [make_csv_line("-1e999")],
}

VALID_BODIES = {
    body(): {
        "card_id": "c",
        "amount": 1.5,
        "merchant": "m",
        "epoch_s": 5,
        "additional_features": "{}",
    },
    " \n"
    + body(card_id='""', merchant=r'" é\n\"🛒"')
    + "\t": {"merchant": ' é\n"\U0001f6d2'},
    body(amount='"-007.50"', timestamp='"-12.000"'): {"amount": -7.5, "epoch_s": -12},
    body(amount="1e-3", timestamp="1.7e9"): {"amount": 0.001, "epoch_s": 1_700_000_000},
    body(amount="1" + "0" * 50, timestamp="5e0"): {"amount": 1e50, "epoch_s": 5},
    body(timestamp="9223372036854775807.0"): {"epoch_s": 2**63 - 1},
    body(timestamp="-9223372036854775808"): {"epoch_s": -(2**63)},
    body(timestamp="9007199254740993e0"): {"epoch_s": 9_007_199_254_740_993},
    body(timestamp="9.223372036854775807e18"): {"epoch_s": 2**63 - 1},
    body(timestamp="1200E-2"): {"epoch_s": 12},
    body(timestamp="-0.0e99999999999"): {"epoch_s": 0},
    body(amount='{"a": 1, "a": 2}, "amount": 3'): {"amount": 3.0},
    body(
        additional_features='{"b": 1e999, "n": [0.10000000000000000000001, "n1", true]}'
    ): {"additional_features": '{"b":1e999,"n":[0.10000000000000000000001,"n1",true]}'},
    body(amount='"x", "amount": 2', Amount="3", other='{"amount": 4, "amount": 5}'): {
        "amount": 2.0
    },
}

INVALID_BODIES = {
    "malformed": [
        *(
            None,
            "",
            "null",
            "5",
            f"[{body()}]",
            body()[:-1],
            body() + "x",
            body() + body(),
            body() + "]",
        ),
        *(
            body() + ",0]",
            body(amount="NaN"),
            body(amount="01"),
            body(other="'a'"),
            body(other='"a\nb"'),
        ),
        *(
            body(other="[1,]"),
            body(other='"\\x"'),
            body(additional_features='{"a": tru}'),
            body()[:-1] + ",}",
        ),
        *(body(other="{1: 2}"), body(other="1."), body(other='"' + '\\"' * 100_000)),
    ],
    "card_id": [
        "{}",
        body(card_id="5", amount=None),
        body(card_id="null"),
        body(card_id='"c", "card_id": []'),
    ],
    "amount": [
        body(amount=value)
        for value in (None, "true", '"1e3"', '" 1"', '"1\\n"', '".5"', "1e999", "[1]")
    ],
    "merchant": [body(merchant=None, Merchant='"m"'), body(merchant='{"name": "m"}')],
    "timestamp": [
        *(
            body(timestamp=value)
            for value in ("5.5", '"5.01"', "9223372036854775808", "1e30", '""', "1e-9")
        ),
        *(
            body(timestamp=value)
            for value in ("1e-400", "1.00000000000000000001e3", "1e99999999999")
        ),
    ],
    "additional_features": [
        body(additional_features=value) for value in ("null", "[]", '"{}"', "0", '""')
    ],
}


def test_requests_are_parsed_or_rejected_with_first_validation_error(spark):
    reasons = dict.fromkeys(VALID_BODIES) | {
        payload: reason
        for reason, payloads in INVALID_BODIES.items()
        for payload in payloads
    }
    validated = validate_requests(
        table(spark, "score_requests", [{"body": payload} for payload in reasons])
    ).collect()
    assert {row.body: row.error_reason for row in validated} == reasons
    null_fields = dict.fromkeys(VALID_BODIES[body()])
    for row in validated:
        assert VALID_BODIES.get(row.body, null_fields).items() <= row.asDict().items()


@pytest.mark.parametrize(
    "extras", ['{"a": [1, {"b": null}], "é": "\\"", "n": 0.1}', '{"a": 1, "a": 2}']
)
def test_additional_features_are_preserved_as_equivalent_json(spark, extras):
    validated = validate_requests(
        table(spark, "score_requests", [{"body": body(additional_features=extras)}])
    ).first()
    assert json.loads(validated.additional_features) == json.loads(extras)


def test_failed_commit_leaves_store_unchanged(spark, store):
    store.write(numbers=spark.range(2))
    with pytest.raises(OSError), store.commit() as transaction:
        transaction.write("numbers", spark.range(9))
        raise OSError("lost before the commit")
    store.write(numbers=spark.range(3), other=spark.range(1))
    assert (store.versions(), store.versions("other")) == ([0, 1], [1])
    assert (store.latest("numbers").count(), store.log("numbers").count()) == (3, 5)
    with pytest.raises(RuntimeError, match="another writer"), store.commit(1):
        pass
    with pytest.raises(FileNotFoundError):
        store.latest("unknown")


def test_card_history_does_not_depend_on_how_merges_are_batched(
    spark, awkward_dir, tmp_path, small_limits
):
    feed = build_feed_entries(read_table(spark, awkward_dir, "card_txns"))
    requests = build_request_entries(read_table(spark, awkward_dir, "score_requests"))
    store = Store(spark, str(tmp_path))
    for entries in (requests.where("source_id % 2 = 0"), feed, requests, feed):
        merge_card_history(store, entries, depth=12)
    in_arrival_order = to_pandas(feed.union(requests)).sort_values(
        ["received_at", "source", "source_id"]
    )
    expected = (
        in_arrival_order.groupby("card_id")
        .tail(12)
        .set_index(["source", "source_id"])
        .sort_index()
    )
    assert to_pandas(read_card_history(store), "source", "source_id").equals(expected)
    assert (
        store.latest("card_entries").isEmpty()
        and store.latest("card_evictions").isEmpty()
    )


def test_incremental_merge_writes_only_new_rows(spark, sample_dir, store):
    feed = runtime.materialize(
        build_feed_entries(read_table(spark, sample_dir, "card_txns"))
    )
    late_entries = runtime.materialize(feed.dropDuplicates(["card_id"]).limit(100))
    for entries in (feed.exceptAll(late_entries), late_entries):
        merge_card_history(store, entries)
    assert_same_rows(store.latest("card_entries"), late_entries)
    assert_same_rows(read_card_history(store), feed)


def test_range_lookup_reads_one_page_for_single_key_and_finds_all_keys(spark, tmp_path):
    range_table = RangePartitionedTable(
        str(tmp_path / "table"), "id", width=20_000, page_rows=500
    )
    df = spark.range(-30_000, 70_000).union(spark.range(2**63 - 2, 2**63 - 1))
    assert range_table.around(df, df.schema).isEmpty()
    range_table.append(df)
    result = range_table.around(spark.range(45_678, 45_679), df.schema)
    assert (
        to_pandas(result).id.tolist() == [45_678]
        and len(result.inputFiles()) == 1
        and count_scanned_rows(result) <= 500
    )
    keys_df = df.where("id % 97 = 0 OR id > 70000")
    assert keys_df.exceptAll(range_table.around(keys_df, df.schema)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_requests,
        evaluation.apply_adaptive_threshold,
        card_scoring.backfill_card_scores,
    ],
)
def test_rerun_with_same_output_dir_is_idempotent(spark, awkward_dir, store, job):
    first_result = job(spark, awkward_dir, store.folder).toArrow()
    assert_same_rows(job(spark, awkward_dir, store.folder), first_result)


def test_each_recommendation_is_appended_to_threshold_history(
    spark, awkward_dir, store
):
    for _ in range(2):
        recommended = to_pandas(
            evaluation.recommend_thresholds(spark, awkward_dir, store.folder),
            "strategy",
        )
    assert (
        to_pandas(store.log("threshold_history")).threshold.tolist()
        == [recommended.threshold["cost_optimal"]] * 2
    )


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own_tables(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_dir = get_table_dir(runtime.materialize(spark.range(1)))
    with runtime.scratch_scope(spark):
        (scoped_dir,) = runtime.run_concurrently(
            spark, lambda: get_table_dir(runtime.materialize(spark.range(1)))
        )
    assert outer_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not scoped_dir.exists()


def test_materialize_stages_keeps_only_input_and_final_result(spark):
    def double_ids(df):
        intermediate_df = runtime.materialize(df.selectExpr("2 * id AS id"))
        paths.extend([df.inputFiles()[0], intermediate_df.inputFiles()[0]])
        return intermediate_df

    def exists(path: str) -> bool:
        fs, hadoop_path = runtime.resolve_hadoop_path(spark, path)
        return fs.exists(hadoop_path)

    input_df = runtime.materialize(spark.range(3))
    paths = []
    assert sorted(
        row.id
        for row in runtime.materialize_stages(input_df, [double_ids] * 3).collect()
    ) == [0, 8, 16]
    assert list(map(exists, paths)) == [True] + [False] * 5
    assert runtime.materialize_stages(input_df, []) is input_df


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
