from __future__ import annotations

import os

import pytest

from tests import odd_rows
from tests.helpers import Dataset, write_tables
from twinfold.operators import skew
from twinfold.session import build_session


@pytest.fixture(scope="session")
def spark():
    # On inputs this small, the C1 JIT compiler alone is much faster than full tiered compilation.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def unmerged_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, monkeypatch):
    """Run a test with the default plans, then with the shuffle plans for tables too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)


def load_test_dataset(scale: str) -> Dataset:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small() -> Dataset:
    return load_test_dataset("sf0.001")


@pytest.fixture(scope="session")
def medium() -> Dataset:
    return load_test_dataset("sf0.01")


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory) -> Dataset:
    """Return the small dataset with edge-case rows added."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_rows.TABLES, on_top_of=small
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Dataset:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
