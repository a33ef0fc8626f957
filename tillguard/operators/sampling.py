"""Stratified splits and cross-validation folds with exact sizes.

Each row gets a pseudorandom key derived from its id. The boundary keys of each class are computed once.
Rows are then assigned by comparing their key with those boundaries, so the table itself is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillguard.config import SEED
from tillguard.functions.numeric import double, random_key
from tillguard.operators.quantiles import Rank, values_at_ranks

IS_LABELLED = "label IN (0, 1)"


def stratified_split(
    df: DataFrame,
    test_share: float = 0.2,
    validation_share: float = 0.0,
    id_column: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled rows with a ``split`` column. ``validation_share`` is a fraction of the non-test rows."""
    n_test = f"round({double(test_share)} * n_values)"
    n_holdout = f"{n_test} + round({double(validation_share)} * (n_values - {n_test}))"
    holdout_share = test_share + validation_share * (1 - test_share)
    end_ranks = [
        Rank(test_share, f"{n_test} - 1"),
        Rank(holdout_share, f"{n_holdout} - 1"),
    ]
    labelled_df = df.filter(IS_LABELLED)
    split_index = _split_index_sql(
        labelled_df, random_key("split", seed, id_column), end_ranks
    )
    return labelled_df.selectExpr(
        "*", f"array('test', 'validation', 'train')[{split_index}] AS split"
    )


def stratified_folds(
    df: DataFrame, n_folds: int = 5, id_column: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a ``fold`` column. Within a class, fold sizes differ by at most one."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    end_ranks = [
        Rank(fold / n_folds, f"n_values * {fold} div {n_folds} - 1")
        for fold in range(1, n_folds)
    ]
    labelled_df = df.filter(IS_LABELLED)
    return labelled_df.selectExpr(
        "*",
        f"{_split_index_sql(labelled_df, random_key('fold', seed, id_column), end_ranks)} AS fold",
    )


def _split_index_sql(
    labelled_df: DataFrame, sort_key: str, end_ranks: Sequence[Rank]
) -> str:
    """Build SQL for a row's split index: the number of splits in its class that end before its ``sort_key``."""
    ranks = {f"end_{i}": rank for i, rank in enumerate(end_ranks)}
    boundaries_df = values_at_ranks(
        labelled_df.selectExpr("label", f"{sort_key} AS value"), ["label"], ranks
    )
    indicator_exprs = [
        f"int(label = {label}"
        + (")" if boundary is None else f" AND {sort_key} > {boundary}L)")
        for label, *boundaries in boundaries_df.select("label", *ranks).collect()
        for boundary in boundaries
    ]
    return " + ".join(indicator_exprs) or "0"
