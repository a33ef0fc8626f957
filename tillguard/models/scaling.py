"""Per-column preprocessing: median imputation, feature scaling and amount segmentation by tertile."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.functions.numeric import double, finite_or_null
from tillguard.models.saved import SavedModel, TableReader
from tillguard.operators.quantiles import column_quantiles, unpivot_features
from tillguard.operators.vectors import assemble_vector
from tillguard.runtime import create_local_df

SEGMENTS = ("low", "medium", "high")


@dataclass(frozen=True)
class MedianImputer(SavedModel):
    """Fills null, NaN and infinite values with exact medians. MLlib's imputer only approximates them."""

    medians: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        return cls(
            {
                column: median
                for column, (median,) in column_quantiles(df, columns, [0.5]).items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        imputed = {
            name: f"coalesce({finite_or_null(name)}, {double(median)})"
            for name, median in self.medians.items()
        }
        return df.withColumns({name: F.expr(expr) for name, expr in imputed.items()})

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {
            "medians": create_local_df(
                spark, self.medians.items(), "feature string, median double"
            )
        }

    @classmethod
    def from_tables(cls, read: TableReader) -> Self:
        return cls(dict(read("medians").collect()))


@dataclass(frozen=True)
class Scaler(SavedModel):
    """Maps each column to ``(value - centre) / scale``. Missing values become null."""

    statistics: Mapping[str, tuple[float | None, float]]

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Centre on the mean and scale by the population standard deviation. A constant column becomes 0."""
        stats = _mean_and_stddev(df, columns, unit=1.0)
        if overflowed := [
            name for name, pair in stats.items() if not all(map(math.isfinite, pair))
        ]:
            stats |= _mean_and_stddev(df, overflowed, unit=2.0**600)
        return cls({name: stats.get(name, (None, 1.0)) for name in columns})

    @classmethod
    def robust(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Centre on the median and scale by the interquartile range, both of which are robust to outliers."""
        quartiles = column_quantiles(df, columns, [0.25, 0.5, 0.75])
        return cls(
            {
                name: (median, 1.0 if q1 == q3 else q3 - q1)
                for name, (q1, median, q3) in quartiles.items()
            }
        )

    def __or__(self, other: Self) -> Self:
        return type(self)({**self.statistics, **other.statistics})

    def scaled(self, column: str) -> str:
        """Return the SQL expression for one scaled column."""
        centre, scale = self.statistics[column]
        return f"({finite_or_null(column)} - {double(centre)}) / {double(scale)}"

    def vector(self) -> Column:
        """Assemble all scaled columns into one array column."""
        return assemble_vector([self.scaled(name) for name in self.statistics])

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        rows = [
            (index, name, *pair)
            for index, (name, pair) in enumerate(self.statistics.items())
        ]
        return {
            "scaling": create_local_df(
                spark, rows, "place int, feature string, centre double, scale double"
            )
        }

    @classmethod
    def from_tables(cls, read: TableReader) -> Self:
        return cls(
            {
                row.feature: (row.centre, row.scale)
                for row in sorted(read("scaling").collect())
            }
        )


@dataclass(frozen=True)
class AmountSegments(SavedModel):
    """Buckets amounts into low, medium and high segments by tertile. Equal amounts always share a segment."""

    low_edge: float | None
    high_edge: float | None

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        return cls(
            *column_quantiles(df, ["amount"], [Fraction(1, 3), Fraction(2, 3)])[
                "amount"
            ]
        )

    @property
    def segment(self) -> str:
        """SQL expression for the segment of a finite ``amount``."""
        low, medium, high = SEGMENTS
        return f"""CASE WHEN amount <= {double(self.low_edge)} THEN '{low}'
                        WHEN amount <= {double(self.high_edge)} THEN '{medium}' ELSE '{high}' END"""

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        edges_df = create_local_df(
            spark,
            [(self.low_edge, self.high_edge)],
            "low_edge double, high_edge double",
        )
        return {"amount_segments": edges_df}

    @classmethod
    def from_tables(cls, read: TableReader) -> Self:
        return cls(*read("amount_segments").first())


def _mean_and_stddev(
    df: DataFrame, columns: Sequence[str], unit: float
) -> dict[str, tuple[float, float]]:
    """Return (mean, stddev) per column, computed in multiples of ``unit``. Constant columns give (exact value, 1)."""
    aggregates = [
        "min(value)",
        f"avg(value / {double(unit)})",
        f"stddev_pop(value / {double(unit)})",
    ]
    stats = (
        unpivot_features(df, columns)
        .groupBy("feature")
        .agg(*map(F.expr, aggregates))
        .collect()
    )
    return {
        name: (mean * unit, std * unit) if std else (min_value, 1.0)
        for name, min_value, mean, std in stats
    }
