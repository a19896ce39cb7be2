import os
from pathlib import Path

import pytest

from widescore import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The optimizing JIT compiler isn't worth its overhead on tiny test tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Lower every size threshold so that a few hundred rows exercise the code paths used for billions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr("widescore.functions.arrays.BLOCK_CELLS", 200)
    monkeypatch.setattr("widescore.operators.features.MIN_TASK_CELLS", 1)
    monkeypatch.setattr("widescore.operators.moments.STRIP_HEIGHT", 3)
    monkeypatch.setattr("widescore.plans.matrix.MERGE_FAN_IN", 2)
    monkeypatch.setattr("widescore.plans.ranks.HISTOGRAM_BITS", 2)
    monkeypatch.setattr("widescore.plans.value_ranges.RANGE_CELLS", 60)
    monkeypatch.setattr("widescore.plans.value_ranges.SAMPLES_PER_RANGE", 3)
    monkeypatch.setattr("widescore.sources.deliveries.LINES_PER_STRETCH", 2)


@pytest.fixture(params=["small", "as if large"])
def at_any_size(request):
    """Run a test twice: with the default size thresholds and with lowered ones."""
    if request.param != "small":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def as_if_wide(monkeypatch):
    """Lower the width thresholds so that a few features exercise the code paths used for thousands."""
    monkeypatch.setattr("widescore.functions.columns.MAX_SPELLED_OUT", 1)
    monkeypatch.setattr("widescore.operators.features.MAX_PLANNED_COLUMNS", 1)
    monkeypatch.setattr("widescore.operators.moments.MAX_ONE_PASS_WIDTH", 1)
    monkeypatch.setattr("widescore.models.linear.MAX_NEWTON_INPUTS", 1)
