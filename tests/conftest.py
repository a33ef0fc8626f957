import os
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tests.awkward import build_edge_case_tables
from tests.support import shrink_limits, write_tables
from tillguard.runtime import build_session
from tillguard.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "8g",
        # Disable the optimising JIT compiler (C2): its overhead outweighs the gain on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone far from UTC to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{sample_dir}/training_rows.parquet")
        .set_index("row_id")
        .sort_index()
    )


@pytest.fixture(scope="session")
def detector_tables(sample_dir) -> dict[str, list[dict]]:
    table_names = ("saved_detectors", "forest_nodes")
    return {
        name: pd.read_parquet(f"{sample_dir}/{name}.parquet").to_dict("records")
        for name in table_names
    }


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, detector_tables) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **build_edge_case_tables(),
        **detector_tables,
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, detector_tables) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(build_edge_case_tables(), []),
        **detector_tables,
    )


@pytest.fixture
def small_limits(monkeypatch) -> None:
    shrink_limits(monkeypatch)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
