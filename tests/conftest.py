"""Shared Spark session and test data fixtures."""

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from panelkit.learning.matrix import cached_matrix
from panelkit.operators.canaries import with_uniform_canaries
from panelkit.operators.labels import select_labelled_months
from panelkit.runtime import build_session
from panelkit.schema import CUSTOMER
from panelkit.sources.tables import read_panel
from panelkit.sources.workspace import Workspace
from tests.helpers import NO_COALESCE_CONF, local, make_synthetic_panel, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def planted(tmp_path_factory) -> str:
    """Return a directory with a narrow synthetic panel in which customers churn after their activity drops."""
    data_dir = tmp_path_factory.mktemp("planted")
    make_synthetic_panel().to_parquet(data_dir / "customer_months.parquet", index=False)
    return str(data_dir)


@pytest.fixture(scope="module")
def matrix(spark, planted):
    """Yield a cached feature matrix for one labelled month of the synthetic panel, with three noise columns."""
    with cached_matrix(
        with_uniform_canaries(
            select_labelled_months(read_panel(spark, planted), 202101), 3, seed=1
        )
    ) as cached:
        yield cached


@pytest.fixture(scope="module")
def table(matrix):
    """Return ``matrix`` as a pandas DataFrame sorted by customer."""
    return local(
        matrix.frame.withColumn("features", vector_to_array(F.col("features"))),
        CUSTOMER,
    )


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small inputs exercise the same code paths as large ones."""
    with settings(spark, NO_COALESCE_CONF):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))
