"""Hot-swap detectors in a running scoring stream.

A release is a store version containing a detector saved as 'live', the name used by all training and retraining
jobs. Versions are committed with an atomic rename, so readers never see a partially written detector.
"""

from dataclasses import dataclass
from typing import Self

from tillguard.features.cards import LIVE_INPUTS
from tillguard.models.isolation_forest import IsolationForest, forest_tables
from tillguard.sources.store import Store

LIVE_DETECTOR_NAME = "live"


@dataclass(frozen=True)
class Release:
    """A detector with its ``name`` in the audit log and the store ``version`` it was loaded from."""

    detector: IsolationForest
    name: str = LIVE_DETECTOR_NAME
    version: int | None = None

    def publish(self, store: Store) -> None:
        """Commit this detector to the store. Streams polling the store use it from their next micro-batch."""
        with store.commit() as staged:
            staged.write_all(
                forest_tables(store.spark, {LIVE_DETECTOR_NAME: self.detector})
            )
            staged.notes["release_name"] = self.name

    def or_newer(self, store: Store | None) -> Self:
        """Return the store's latest release, or this one if there is none. Trees are loaded only if the version changed."""
        version = store.last_version("saved_detectors") if store else None
        if version in (None, self.version):
            return self
        detector = IsolationForest.from_tables(
            lambda table: store.read(table, [version]), LIVE_DETECTOR_NAME, LIVE_INPUTS
        )
        return type(self)(
            detector,
            store.notes(version).get("release_name", LIVE_DETECTOR_NAME),
            version,
        )
