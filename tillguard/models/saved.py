"""Common interface for saving and loading fitted models."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillguard.sources.store import Store

TableReader = Callable[[str], DataFrame]


class SavedModel(ABC):
    """A model persisted as a set of named tables. A composite model includes the tables of all its components."""

    @abstractmethod
    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Return the fitted state as DataFrames keyed by table name."""

    @classmethod
    @abstractmethod
    def from_tables(cls, read: TableReader) -> Self:
        """Restore the model, using ``read`` to load each of its ``tables`` by name."""

    def save(self, store: Store) -> None:
        """Commit the model as the store's next version."""
        store.write(**self.tables(store.spark))

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the latest saved version of the model."""
        return cls.from_tables(store.latest)
