"""Append-only Parquet tables, partitioned by key range so that point lookups read only a few pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillguard.runtime import resolve_hadoop_path, create_local_df

# Key ranges are assigned round-robin to this many partitions. Time-ordered keys fill one partition at a time,
# and sparse keys cannot create an unbounded number of directories.
N_PARTS = 1_024

# Maximum number of keys pushed down as an IN filter, which lets Parquet's page index skip non-matching pages.
MAX_LISTED_KEYS = 256


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table at ``path``, partitioned on the bigint column ``key`` into ranges of ``width`` values."""

    path: str
    key: str
    width: int
    page_rows: int = 4_096

    def append(self, df: DataFrame) -> None:
        partitioned_df = (
            df.selectExpr("*", self._part)
            .hint("rebalance", "part")
            .sortWithinPartitions("part", self.key)
        )
        writer = partitioned_df.write.option(
            "parquet.page.row.count.limit", self.page_rows
        )
        writer.mode("append").partitionBy("part").parquet(self.path)

    def around(self, keys: DataFrame, schema: StructType) -> DataFrame:
        """Read all rows matching ``keys``, and possibly some with nearby keys. Other partitions are never listed."""
        spark = keys.sparkSession
        lookup_keys = keys.selectExpr(self.key, self._part)
        key_rows = lookup_keys.distinct().limit(MAX_LISTED_KEYS + 1).collect()
        if len(key_rows) <= MAX_LISTED_KEYS:
            key_filter = F.col(self.key).isin([key for key, _ in key_rows])
        else:
            key_rows = (
                lookup_keys.groupBy("part")
                .agg(F.min(self.key).alias("low"), F.max(self.key).alias("high"))
                .collect()
            )
            key_filter = F.col(self.key).between(
                min(row.low for row in key_rows), max(row.high for row in key_rows)
            )
        partition_dirs = {f"{self.path}/part={row.part}" for row in key_rows}
        existing_dirs = [
            path
            for path in sorted(partition_dirs)
            if (resolved := resolve_hadoop_path(spark, path))[0].exists(resolved[1])
        ]
        if not existing_dirs:
            return create_local_df(spark, [], schema.toNullable().toDDL())
        return spark.read.schema(schema).parquet(*existing_dirs).filter(key_filter)

    @property
    def _part(self) -> str:
        return f"pmod({self.key} div {self.width}L, {N_PARTS}) AS part"
