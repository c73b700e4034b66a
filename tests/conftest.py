import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reviewlake.session import session_builder
from reviewlake.sources.folder import TABLE_SCHEMAS
from reviewlake.storage.warehouse import Warehouse
from tests.awkward_data import EdgeCaseGenerator
from tests.rows import InputDataBuilder
from tests.support import get_sample_data_dir

REPO_ROOT = Path(__file__).resolve().parents[1]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Python workers need to import the library and the tests' network stub.
    search_path = [str(REPO_ROOT), *filter(None, [os.environ.get("PYTHONPATH")])]
    os.environ["PYTHONPATH"] = os.pathsep.join(search_path)
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # A large UTC offset exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    # The directory name deliberately contains URI and glob special characters.
    return Warehouse(spark, str(tmp_path / "shop [50%25]"))


@pytest.fixture
def inputs(spark: SparkSession, tmp_path: Path) -> InputDataBuilder:
    return InputDataBuilder(spark, tmp_path / "inputs")


@pytest.fixture(scope="session")
def data_dirs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the directories of the 'awkward', 'empty' and sample datasets, keyed by name."""
    edge_case_inputs, empty_inputs = (
        InputDataBuilder(spark, tmp_path_factory.mktemp(name))
        for name in ("awkward", "empty")
    )
    EdgeCaseGenerator(seed=1).fill(edge_case_inputs)
    for table in TABLE_SCHEMAS:
        empty_inputs.add(table)
    sample_dirs = {
        name: get_sample_data_dir(name) for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    return {
        "awkward": str(edge_case_inputs.folder),
        "empty": str(empty_inputs.folder),
    } | sample_dirs


@pytest.fixture
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    return data_dirs[request.param]
