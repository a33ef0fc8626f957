"""Tests for streaming ingestion of large micro-batches."""

import pyarrow.parquet as pq

from tests.support import to_pandas
from tillguard.streaming.job import StreamJob


class RecordingProcessor(StreamJob):
    table, id_column, arrival_column = "prediction_log", "log_id", "logged_at"

    def select(self, df):
        return df

    def process(self, arrivals, batch):
        pass


def test_batch_is_deduplicated_with_bounded_task_size_without_caching(
    spark, store, monkeypatch
):
    batch_df = spark.range(0, 8_000, 1, 1).selectExpr(
        "id div 2 AS log_id", "timestamp_seconds(id div 2) AS logged_at"
    )
    monkeypatch.setattr(
        type(batch_df), "persist", lambda *_: pytest.fail("the batch was cached")
    )
    monkeypatch.setattr("tillguard.runtime.TASK_ROWS", 1_000)
    RecordingProcessor(store).handle_batch(batch_df, 0)
    arrivals = store.latest("arrivals")
    assert sorted(to_pandas(arrivals).log_id) == list(range(4_000))
    assert max(pq.read_table(path).num_rows for path in arrivals.inputFiles()) < 700
