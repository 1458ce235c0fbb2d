"""Shared fixtures: the Spark session, the sample tables, and the data and models derived from them."""

import os

import pytest

from rentlens.features.matrix import rent_matrix
from rentlens.models.forest import fit_forest
from rentlens.models.presets import AUDIT_FOREST
from rentlens.models.training import train_rent_forest
from rentlens.session import build_session
from rentlens.sources.reports import JobOutput
from rentlens.sources.tables import Tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folders sf0.001 and sf0.01."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tables(spark, data_dir):
    return Tables(spark, data_dir)


@pytest.fixture(scope="session")
def records(tables):
    return tables["property_records"].toArrow().to_pandas().set_index("property_id")


@pytest.fixture(scope="session")
def naive_error(records):
    """Return the validation MAE of a baseline that always predicts the mean training rent."""
    return (
        (
            records[records.split == "val"].rent
            - records[records.split == "train"].rent.mean()
        )
        .abs()
        .mean()
    )


@pytest.fixture(scope="session")
def matrix(tables):
    return rent_matrix(tables["property_records"])


@pytest.fixture(scope="session")
def small_forest(matrix):
    return fit_forest(matrix.train, AUDIT_FOREST)


@pytest.fixture(scope="session")
def model_dir(matrix, tmp_path_factory):
    """Train the standard rent random forest and return the directory it is saved in."""
    directory = str(tmp_path_factory.mktemp("models"))
    train_rent_forest(matrix, directory, folds=0)
    return directory


@pytest.fixture
def output(spark, tmp_path):
    return JobOutput(spark, tmp_path / "output")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small tables shuffle into many partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins by treating every table as over the size threshold."""
    monkeypatch.setattr("rentlens.operators.joins.BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
