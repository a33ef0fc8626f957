"""Base streaming job with exactly-once processing across redeliveries and restarts.

Each micro-batch commits its output and state atomically, as one store version. If the job fails
before the commit, the batch is retried from the previous state; if it fails after, the batch is
skipped. State is kept in tables rather than per key, so the work for a hot key can be parallelized.

State that is looked up by key is appended to partitioned tables outside the versions. Its rows are tagged with their
batch ID, so rows from an uncommitted batch are not read, and the duplicates written by a retry are harmless.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial
from time import time_ns
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillguard.functions.clock import DAY_S, MICROS_PER_SECOND
from tillguard.operators.ordering import assign_count_windows, split_by_time
from tillguard.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    repartition_small_scan,
    estimate_num_tasks,
)
from tillguard.sources.key_ranges import RangePartitionedTable
from tillguard.sources.store import StagedVersion, Store
from tillguard.sources.tables import SCHEMAS

MIN_TIMESTAMP = -(2**63)


@dataclass(frozen=True)
class MicroBatch:
    """An in-progress micro-batch. Its metadata (``draft.notes``) is initialized from the previous batch."""

    number: int
    started_ms: int
    store: Store
    draft: StagedVersion

    def previous(
        self, table: str, default: DataFrame | None = None
    ) -> DataFrame | None:
        """Read a state table as of the previous batch, or return ``default`` for the first batch."""
        return self.store.read(table, [self.number - 1]) if self.number else default

    def remember(self, table: RangePartitionedTable, df: DataFrame) -> None:
        table.append(df.withColumn("batch_id", F.lit(self.number)))

    def look_up(
        self, table: RangePartitionedTable, keys_df: DataFrame, template_df: DataFrame
    ) -> DataFrame:
        """Read the rows that earlier batches stored for the given keys, with the columns of ``template_df``.

        The result may include duplicates and rows for nearby keys.
        """
        if not self.number:
            return template_df.limit(0)
        stored_df = table.around(
            keys_df, template_df.withColumn("batch_id", F.lit(self.number)).schema
        )
        return stored_df.filter(f"batch_id < {self.number}").select(template_df.columns)


class StreamJob(ABC):
    """Base class for a streaming job on one input ``table``. Duplicate rows must share an ID and arrival time."""

    table: ClassVar[str]
    id_column: ClassVar[str]
    arrival_column: ClassVar[str]

    def __init__(self, store: Store):
        self.store = store
        self.spark = store.spark
        self._landing = f"{store.folder}/landing"
        self._seen = RangePartitionedTable(
            f"{store.folder}/seen_ids", "arrival_micros", DAY_S * MICROS_PER_SECOND
        )

    @abstractmethod
    def select(self, source_df: DataFrame) -> DataFrame:
        """Select the rows and columns that the job needs. Must be stateless."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write the output and updated state for a persisted batch of new, deduplicated rows."""

    def read_files(self, input_dir: str) -> DataFrame:
        """Stream the Parquet files in a directory using the table's declared schema.

        Files overlap in arrival time, so each batch reads all available files; a limit would change the results.
        """
        return self.spark.readStream.schema(SCHEMAS[self.table]).parquet(input_dir)

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on any stream. Without a trigger interval such as '1 minute', stop when caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.select(source_df).writeStream.option(
            "checkpointLocation", f"{self.store.folder}/_checkpoint"
        )
        return writer.trigger(**trigger).foreachBatch(self.handle_batch).start()

    def replay(self, df: DataFrame, stops: int = 1) -> Store:
        """Replay a static table through the stream in arrival order, restarting the query ``stops`` times."""
        for chunk_df in split_by_time(df, self.arrival_column, stops + 1):
            repartition_small_scan(chunk_df).write.mode("append").parquet(self._landing)
            self.resume_replay()
        return self.store

    def resume_replay(self) -> Store:
        """Resume the query on the replay's landing directory. Writes nothing if there are no new files."""
        self.start(self.read_files(self._landing)).awaitTermination()
        return self.store

    def handle_batch(self, raw_df: DataFrame, batch_id: int) -> None:
        if self.store.has_version(batch_id):
            return
        with scratch_scope(self.spark), self.store.commit(batch_id) as staged:
            batch = MicroBatch(batch_id, time_ns() // 1_000_000, self.store, staged)
            staged.notes.update(
                self.store.notes(batch_id - 1)
                if batch_id
                else {"latest_arrival": MIN_TIMESTAMP}
            )
            batch_df = staged.write(
                "arrivals", self._unseen(materialize(raw_df), batch)
            )
            keys_df = self._stamps(batch_df)
            steps = (
                partial(self.process, batch_df, batch),
                partial(batch.remember, self._seen, keys_df),
            )
            run_concurrently(self.spark, *steps)

    def continue_windows(
        self, batch_df: DataFrame, batch: MicroBatch, size: int, id_column: str = ""
    ) -> DataFrame:
        """Apply ``assign_count_windows`` to the open window and the new rows, continuing the window numbering."""
        pending_df = batch_df.unionByName(
            batch.previous("open_window", batch_df.limit(0))
        )
        n_closed = batch.draft.notes.get("closed_windows", 0)
        windows_df = assign_count_windows(
            pending_df,
            self.arrival_column,
            id_column or self.id_column,
            size,
            has_copies=False,
        )
        windows_df = materialize(
            windows_df.withColumn("window_no", F.expr(f"window_no + {n_closed}"))
        )
        batch.draft.write(
            "open_window", windows_df.filter("is_open").select(batch_df.columns)
        )
        batch.draft.notes["closed_windows"] = n_closed + windows_df.count() // size
        return windows_df

    def _unseen(self, raw_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Deduplicate within the batch and against all earlier batches.

        Only rows at or before the latest arrival time of earlier batches can be redeliveries, and most batches have
        none. These rows are checked against the IDs in their arrival-day partition, so no watermark has to drop data.
        """
        keys_df = self._stamps(raw_df)
        prev_max_arrival = batch.draft.notes["latest_arrival"]
        n_rows, min_arrival, max_arrival = keys_df.selectExpr(
            "count(*)", "min(arrival_micros)", "max(arrival_micros)"
        ).first()
        n_tasks = estimate_num_tasks(self.spark, n_rows)
        partitioned_df = (
            raw_df.repartition(n_tasks, self.id_column) if n_tasks > 1 else raw_df
        )
        deduped_df = partitioned_df.dropDuplicates([self.id_column]).withColumn(
            "batch_id", F.lit(batch.number)
        )
        if min_arrival is None:
            return deduped_df
        batch.draft.notes["latest_arrival"] = max(max_arrival, prev_max_arrival)
        if min_arrival > prev_max_arrival:
            return deduped_df
        seen_df = batch.look_up(
            self._seen,
            keys_df.filter(f"arrival_micros <= {prev_max_arrival}L"),
            keys_df,
        )
        return deduped_df.join(seen_df, self.id_column, "left_anti")

    def _stamps(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            self.id_column, f"unix_micros({self.arrival_column}) AS arrival_micros"
        )
