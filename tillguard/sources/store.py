"""Versioned Parquet storage with atomic multi-table commits.

Tables are written to a hidden staging directory, which is then renamed to the next version:
``<folder>/v00000007/<table>.parquet``. A crash leaves the last committed version intact, and nothing is
ever overwritten or deleted. As with streaming checkpoints, a store supports one writer at a time and
requires a file system with atomic renames.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillguard.runtime import run_concurrently, resolve_hadoop_path

METADATA_FILE = "_notes.json"
VERSION_GLOB = "v" + "[0-9]" * 8


class StagedVersion:
    """An uncommitted version. ``notes`` holds a small amount of JSON metadata that is committed with it."""

    def __init__(self, spark: SparkSession, folder: str, version: int):
        self.spark = spark
        self.folder = folder
        self.version = version
        self.notes: dict[str, object] = {}
        self.schemas: dict[str, StructType] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to staging and read it back. The result is only readable until the version is committed."""
        path = f"{self.folder}/{name}.parquet"
        df.write.parquet(path)
        self.schemas[name] = df.schema
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )


class Store:
    """A directory of numbered versions. Tables can be read as the ``latest`` snapshot or as an append-only ``log``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def versions(self, table: str | None = None) -> list[int]:
        """List committed versions in ascending order, optionally only those containing ``table``."""
        return sorted(map(_parse_version, self._entries(table)))

    def last_version(self, table: str | None = None) -> int | None:
        entries = self._entries(table)
        return _parse_version(entries[len(entries) - 1]) if len(entries) else None

    def holds(self, table: str) -> bool:
        return self.last_version(table) is not None

    def has_version(self, version: int) -> bool:
        fs, version_path = resolve_hadoop_path(self.spark, self.version_folder(version))
        return fs.exists(version_path)

    def version_folder(self, version: int) -> str:
        return f"{self.folder}/v{version:08d}"

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[StagedVersion]:
        """Atomically commit the tables written inside the block as ``version``, which defaults to the next one."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        staged = StagedVersion(
            self.spark, f"{self.folder}/_drafts/{uuid.uuid4().hex}", version
        )
        fs, staging_path = resolve_hadoop_path(self.spark, staged.folder)
        fs.mkdirs(staging_path)
        yield staged
        if staged.notes:
            with closing(
                fs.create(
                    resolve_hadoop_path(self.spark, f"{staged.folder}/{METADATA_FILE}")[
                        1
                    ]
                )
            ) as stream:
                stream.write(json.dumps(staged.notes).encode())
        _, version_path = resolve_hadoop_path(self.spark, self.version_folder(version))
        if fs.exists(version_path) or not fs.rename(staging_path, version_path):
            raise RuntimeError(
                f"could not commit version {version} of {self.folder}; is there another writer?"
            )
        self._schemas.update(staged.schemas)

    def write(self, **tables: DataFrame) -> "Store":
        """Commit the given tables as the next version."""
        with self.commit() as staged:
            staged.write_all(tables)
        return self

    def latest(self, table: str, default: DataFrame | None = None) -> DataFrame:
        """Read the latest version of a table, or return ``default`` if it does not exist."""
        version = self.last_version(table)
        return self.read(table, [] if version is None else [version], default)

    def log(self, table: str, default: DataFrame | None = None) -> DataFrame:
        """Read a table's rows from all versions, or return ``default`` if it does not exist."""
        return (
            self._scan(table, self.log_pattern(table))
            if self.holds(table)
            else self.read(table, [], default)
        )

    def log_pattern(self, table: str) -> str:
        """Return a glob matching all versions of a table, usable by any Parquet reader or file stream."""
        return f"{self.folder}/{VERSION_GLOB}/{table}.parquet"

    def read(
        self, table: str, versions: Sequence[int], default: DataFrame | None = None
    ) -> DataFrame:
        """Read a table's rows from the given versions, or return ``default`` if ``versions`` is empty."""
        if versions:
            return self._scan(
                table,
                *(
                    f"{self.version_folder(version)}/{table}.parquet"
                    for version in versions
                ),
            )
        if default is None:
            raise FileNotFoundError(f"{self.folder} holds no table {table}")
        return default

    def notes(self, version: int) -> dict[str, object]:
        fs, metadata_path = resolve_hadoop_path(
            self.spark, f"{self.version_folder(version)}/{METADATA_FILE}"
        )
        if not fs.exists(metadata_path):
            return {}
        with closing(fs.open(metadata_path)) as stream:
            return json.loads(stream.readAllBytes())

    def _scan(self, table: str, *paths: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schemas[table])
            if table in self._schemas
            else self.spark.read
        )
        return reader.parquet(*paths)

    def _entries(self, table: str | None) -> Sequence:
        """Return the Hadoop ``FileStatus`` entries for the matching versions, sorted by path."""
        fs, pattern = resolve_hadoop_path(
            self.spark,
            self.log_pattern(table) if table else f"{self.folder}/{VERSION_GLOB}",
        )
        return fs.globStatus(pattern) or []


def _parse_version(entry) -> int:
    return int(re.findall(r"/v(\d{8})(?=/|$)", entry.getPath().toString())[-1])
