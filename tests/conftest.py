from __future__ import annotations

import os

import hypothesis
import pytest

from matinee.runtime.session import build_session
from matinee.runtime.tasks import SHARD_BYTES_SETTING
from tests import made_up

hypothesis.settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Allow two attempts per task so that tests can inject a failure and exercise the retry.
    return build_session("local[*,2]", settings)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """A directory of small tables containing edge-case rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """A directory of tables that are empty, except for the static model tables."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), **made_up.empty_tables()
    )


@pytest.fixture
def set_shard_bytes(spark):
    """Yield a setter for the per-task memory budget, so that small tables can exercise the large-table code paths."""
    yield lambda n_bytes: spark.conf.set(SHARD_BYTES_SETTING, n_bytes)
    spark.conf.unset(SHARD_BYTES_SETTING)
