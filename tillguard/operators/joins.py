"""Joins that handle arbitrarily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.operators.ordering import HotKeyBlocks
from tillguard.runtime import is_broadcastable, materialize_and_check_size


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_expr: str,
    how: str = "left",
    n_keys: int | None = None,
    narrow: bool = False,
    n_tasks: int = 1,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key. The join keys of ``df`` should be cheap to read.

    A small lookup is broadcast. Otherwise hot keys are salted with a hash of ``salt_expr``,
    and their lookup rows are replicated for each salt value.
    For a materialized lookup with a few numeric columns, pass its row count as ``n_keys`` to avoid rewriting it to check its size.
    A ``narrow`` lookup may have ``NARROW_ROW_MULTIPLIER`` times as many rows and still be broadcast.
    If the joined rows will fan out downstream, set ``n_tasks`` above 1 to fix the number of partitions.
    """
    lookup_df, is_small = (
        materialize_and_check_size(lookup, narrow)
        if n_keys is None
        else (lookup, is_broadcastable(n_keys, narrow))
    )
    if is_small:
        partitioned_df = (
            df.repartition(n_tasks, F.expr(salt_expr)) if n_tasks > 1 else df
        )
        return null_safe_join(partitioned_df, F.broadcast(lookup_df), keys, how)
    n_salts = HotKeyBlocks.plan(df, keys, []).n_blocks
    salted_df = df.selectExpr(
        "*",
        f"IF({n_salts} = 1, 0, int(pmod(xxhash64({salt_expr}), {n_salts}))) AS _salt",
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS _salt"
    )
    if n_tasks == 1:
        return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop(
            "_salt"
        )
    # Nulls also match inside a struct key, and unlike a null-safe join this preserves the input partitioning.
    join_key = f"struct({', '.join(keys)}, _salt) AS _key"
    left, right = (
        side.selectExpr("*", join_key).drop("_salt").repartition(n_tasks, "_key")
        for side in (salted_df, replicated_df)
    )
    return left.join(right.drop(*keys), "_key", how).drop("_key")
