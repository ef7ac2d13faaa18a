from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import awkward_tables
from tests.building import CLUSTER_LIKE_CONF
from yearbook.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark):
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(root_dir)


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    """Parametrize over the standard dataset and the edge-case dataset, the latter with cluster-like Spark config."""
    if request.param == "awkward_dir":
        request.getfixturevalue("cluster_like")
    return request.getfixturevalue(request.param)
