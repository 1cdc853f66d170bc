"""Shared fixtures: the Spark session and the datasets that every job is tested against.

``handmade`` and ``empty`` are generated here; any other name is a directory under ``TEST_DATA_DIR``. Select
datasets with ``TEST_TABLES``, for example ``TEST_TABLES=sf0.01,empty``.
"""

import os

import pytest

from sedge.session import build_session
from sedge.workspace import Workspace
from tests.support import handmade
from tests.support.truth import GroundTruth

TABLE_FOLDERS = os.environ.get("TEST_TABLES", "handmade,sf0.001").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def handmade_root(spark, tmp_path_factory):
    return handmade.write_tables(
        tmp_path_factory.mktemp("handmade"), **handmade.edge_case_tables()
    )


@pytest.fixture(scope="session", params=TABLE_FOLDERS)
def root(request, handmade_root, tmp_path_factory):
    if request.param == "handmade":
        return handmade_root
    if request.param == "empty":
        return handmade.write_tables(tmp_path_factory.mktemp("empty"))
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def truth(root):
    return GroundTruth(root)


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)
