"""Spark runtime utilities: sessions, shared scratch storage, size-checked broadcasts and concurrent jobs."""

import contextvars
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import Accumulator, inheritable_thread_target
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A table is broadcast only if it is within both of these limits.
BROADCAST_ROWS = 50_000
BROADCAST_MAX_BYTES = 16 * 2**20

# Scales the broadcast row limit for narrow tables, which have only a few numeric columns.
NARROW_ROW_MULTIPLIER = 10

# Target rows per task. Spark sizes tasks by compressed shuffle bytes, a poor estimate of the memory
# needed by chained sorts and windows.
TASK_ROWS = 250_000

# Shuffles much larger than their input run in slices of this many rows. Slices grow once MAX_SLICES is reached.
SHUFFLE_ROWS_PER_SLICE = 500_000
MAX_SLICES = 6

_RUN_SCRATCH = f"scratch-{uuid.uuid4().hex}"
_scoped_scratch = contextvars.ContextVar("scoped_scratch", default=None)
_model_scratch = contextvars.ContextVar("model_scratch", default=None)
_work_counts = contextvars.ContextVar("work_counts", default=None)
_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Jobs also work with any other session."""
    builder = SparkSession.builder.appName("tillguard")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # These three settings reduce the overhead of the many short stages in model fitting.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillguard-"))
        return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, deleted when the application or enclosing scope ends."""
    scratch_dir = _scoped_scratch.get()
    if scratch_dir is None:
        scratch_dir = f"{get_shared_dir(spark)}/{_RUN_SCRATCH}"
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit so they do not accumulate in a streaming job."""
    scratch_dir = new_scratch_path(spark)
    token = _scoped_scratch.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def fitting_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Open a ``scratch_scope`` that preserves ``model_scope`` tables and explicitly retained results.

    Yields a function that writes one or more DataFrames sequentially to a single table that outlives the block.
    """
    results_dir = new_scratch_path(spark)

    def retain_results(*dfs: DataFrame) -> DataFrame:
        with _scratch_scope(results_dir):
            return materialize_slices(spark, dfs, lambda df: df)

    token = _model_scratch.set(_model_scratch.get() or results_dir)
    try:
        with scratch_scope(spark):
            yield retain_results
    finally:
        _model_scratch.reset(token)


def model_scope() -> AbstractContextManager[None]:
    """Open a scope for a fitted model's tables, which outlive every enclosing ``fitting_scope``."""
    return _scratch_scope(_model_scratch.get() or _scoped_scratch.get())


@contextmanager
def _scratch_scope(folder: str | None) -> Iterator[None]:
    token = _scoped_scratch.set(folder)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)


def materialize_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in sequence, materializing each output, and return the final result.

    Once an output is written, the stage's intermediate tables and the previous output are deleted, so peak disk
    usage depends on the largest stage rather than the number of stages. The input ``df`` is left untouched.
    """
    spark, previous_path = df.sparkSession, None
    for stage in stages:
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            df = _write_and_reload(stage(df), path)
        if previous_path:
            fs, hadoop_path = resolve_hadoop_path(spark, previous_path)
            fs.delete(hadoop_path, True)
        previous_path = path
    return df


def materialize_union(spark: SparkSession, dfs: Iterator[DataFrame]) -> DataFrame:
    """Materialize the union of one or more DataFrames, releasing shuffle files between writes.

    Intermediate tables created while iterating over ``dfs`` are deleted at the end.
    """
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        for index, df in enumerate(dfs):
            if index:
                release_shuffle_files(spark)
            df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_slices[T](
    spark: SparkSession, slices: Sequence[T], compute: Callable[[T], DataFrame]
) -> DataFrame:
    """Compute one or more slices into a single table, cleaning up intermediate data between slices."""
    path = new_scratch_path(spark)
    for current_slice in slices:
        with scratch_scope(spark):
            slice_df = compute(current_slice)
            slice_df.write.mode("append").parquet(path)
        if len(slices) > 1:
            release_shuffle_files(spark)
    return spark.read.schema(slice_df.schema).parquet(path)


def is_large_table(n_rows: int) -> bool:
    """Return whether a table is large enough that saving disk space justifies the overhead of extra stages."""
    return n_rows > SHUFFLE_ROWS_PER_SLICE


def build_slice_predicates(key: str, n_rows: int) -> list[str]:
    """Build predicates that hash-partition rows by ``key`` into slices of about ``SHUFFLE_ROWS_PER_SLICE`` rows.

    There are at most ``MAX_SLICES`` predicates, and every row matches exactly one.
    """
    n_slices = min(MAX_SLICES, -(-n_rows // SHUFFLE_ROWS_PER_SLICE))
    if n_slices <= 1:
        return ["true"]
    return [
        f"pmod(xxhash64('slice', {key}), {n_slices}) = {index}"
        for index in range(n_slices)
    ]


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss.

    Uses Parquet rather than a checkpoint to allow column pruning and give the planner accurate
    size statistics.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession))


@contextmanager
def stored_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete it on exit. Other tables created inside the block are kept."""
    path = new_scratch_path(df.sparkSession)
    try:
        yield _write_and_reload(df, path)
    finally:
        fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
        fs.delete(hadoop_path, True)


def materialize_with_derived_columns(
    df: DataFrame, n_rows: int, add_columns: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``add_columns(df)`` for reuse. Large tables store only ``df`` and derive the columns on each read."""
    return (
        add_columns(materialize(df))
        if is_large_table(n_rows)
        else materialize(add_columns(df))
    )


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver, since Spark keeps the shuffle files of finished writes until then."""
    spark.sparkContext._jvm.System.gc()


class AppendOnlyTable:
    """A scratch table for the small output of each loop iteration, so results do not accumulate in memory."""

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self.schema = schema
        self.path = new_scratch_path(spark)
        fs, hadoop_path = resolve_hadoop_path(spark, self.path)
        fs.mkdirs(hadoop_path)

    def append(self, df: DataFrame) -> None:
        df.coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


def materialize_and_check_size(
    df: DataFrame, narrow: bool = False
) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast."""
    path = new_scratch_path(df.sparkSession)
    materialized_df = _write_and_reload(df, path)
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    n_bytes = fs.getContentSummary(hadoop_path).getLength()
    return materialized_df, n_bytes <= BROADCAST_MAX_BYTES and is_broadcastable(
        materialized_df.coalesce(1).count(), narrow
    )


def is_broadcastable(n_rows: int, narrow: bool = False) -> bool:
    return n_rows <= BROADCAST_ROWS * (NARROW_ROW_MULTIPLIER if narrow else 1)


def materialize_lookup(df: DataFrame, narrow: bool = False) -> DataFrame:
    """Materialize a lookup table with one row per join key, adding a broadcast hint if it is small enough."""
    lookup_df, can_broadcast = materialize_and_check_size(df, narrow)
    return F.broadcast(lookup_df) if can_broadcast else lookup_df


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect model parameters as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        spark.sparkContext.defaultParallelism,
        int(shuffle_partitions) if shuffle_partitions.isdigit() else 1,
    )


def estimate_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for at most ``TASK_ROWS`` rows per task: one, or a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return 1 if n_rows <= TASK_ROWS else n_cores * -(-n_rows // (n_cores * TASK_ROWS))


def repartition_small_scan(df: DataFrame, many_passes: bool = False) -> DataFrame:
    """Repartition a scan with few input splits so expensive work uses every core. Larger scans are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n_cores:
        return df
    return (
        materialize(df.repartition(n_cores)) if many_passes else df.repartition(n_cores)
    )


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group rows for a compute-heavy UDF, fixing the partition count so AQE does not coalesce small partitions."""
    return df.repartition(parallelism(df.sparkSession), *keys).groupBy(*keys)


def group_by_salted_key(
    df: DataFrame, key: str, first_task_expr: str, n_tasks: int
) -> GroupedData:
    """Repartition and group by ``key`` and the zero-based salt column ``lane``.

    Each key's salt values are assigned to tasks round-robin, starting at ``first_task_expr``.
    """
    assigned_df = df.selectExpr(
        "*", f"int(({first_task_expr} + lane) % {n_tasks}) AS task"
    )
    return assigned_df.repartitionById(n_tasks, "task").groupBy("task", key, "lane")


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Accumulator]:
    """Accumulate the work counters reported by UDFs planned inside the block. Retried work is counted again."""
    accumulator = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )
    token = _work_counts.set(accumulator)
    try:
        yield accumulator
    finally:
        _work_counts.reset(token)


def get_work_reporter() -> Callable[..., None]:
    """Return a ``report(kind=n)`` callback for UDFs to increment counters. It is a no-op outside ``counting_work``."""
    accumulator = _work_counts.get()

    def report(**increments: int) -> None:
        if accumulator is not None:
            accumulator.add(Counter(increments))

    return report


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(task)
            )
            for task in tasks
        ]
        return [future.result() for future in futures]


def run_concurrently_if_small(
    spark: SparkSession, n_rows: int, *tasks: Callable[[], object]
) -> list:
    """Run tasks concurrently for small inputs and sequentially for large ones.

    On large inputs each task saturates the cluster anyway, and running one at a time limits peak disk usage.
    """
    if not is_large_table(n_rows):
        return run_concurrently(spark, *tasks)
    results = []
    for task in tasks:
        results.append(task())
        release_shuffle_files(spark)
    return results
