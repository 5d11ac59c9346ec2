"""Fixtures shared by all tests."""

import os
import shutil
import subprocess
from pathlib import Path

import pyspark
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from smeltery import settings
from smeltery.warehouse import open_warehouse, scratch_warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import get_physical_plan, write_tables

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        # The tests run many plans on small inputs, so compilation dominates their runtime.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of realistic input tables with a few thousand rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return a directory of realistic input tables ten times the size of `sample_dir`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small input tables in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic and the edge-case input tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark):
    return scratch_warehouse(spark)


@pytest.fixture(scope="session")
def catalog(spark, tmp_path_factory):
    """Compile a catalog plugin test double and return a warehouse backed by it."""
    if not shutil.which("javac"):
        pytest.skip("needs a JDK")
    classes_dir = tmp_path_factory.mktemp("classes")
    jars = Path(pyspark.__file__).with_name("jars") / "*"
    source = Path(__file__).with_name("MemoryCatalog.java")
    subprocess.run(
        ["javac", "-proc:none", "-cp", jars, "-d", classes_dir, source], check=True
    )
    archive = Path(shutil.make_archive(str(classes_dir), "zip", classes_dir))
    spark.sql(f"ADD JAR '{shutil.copy(archive, archive.with_suffix('.jar'))}'")
    spark.conf.set("spark.sql.catalog.plugged", "MemoryCatalog")
    return open_warehouse(spark, "plugged")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []

    def with_plan_capture(write_method):
        def record_and_write(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return record_and_write

    for name in ("parquet", "text", "csv", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture
def as_if_huge(spark):
    """Force large-data code paths by lowering the hot key threshold and disabling broadcasts."""
    overrides = {
        settings.HOT_KEY_ROWS: 3,
        settings.BROADCAST_ROWS: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings.configured(spark, overrides):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def either_scale(request):
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param != "small":
        request.getfixturevalue(request.param)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_ansi_mode(spark, request):
    with settings.configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield
