"""Fixtures shared by all tests."""

import os
import shutil
import uuid

import pytest

from tallymill.runtime import sizes
from tallymill.runtime.scratch import CHECKPOINT_DIR_KEY
from tallymill.runtime.session import create_local_session
from tallymill.sources.tables import Results
from tests import odd_tables

_ROW_SELECTORS = {
    "odd": lambda rows: rows,
    "constant": lambda rows: rows[:1] * 12,
    "empty": lambda rows: [],
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(
        settings={CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared"))}
    )


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def data_dirs(small_dir, tmp_path_factory):
    dirs = {"supplied": small_dir}
    for name, select_rows in _ROW_SELECTORS.items():
        dirs[name] = str(tmp_path_factory.mktemp(name))
        odd_tables.write_all(dirs[name], select_rows)
        shutil.copy(f"{small_dir}/network_weights.parquet", dirs[name])
    return dirs


@pytest.fixture(params=["supplied", *_ROW_SELECTORS])
def any_dir(request, data_dirs):
    """Parametrize over the sample tables, edge-case rows, one row repeated with new ids, and empty tables."""
    return data_dirs[request.param]


@pytest.fixture(params=["supplied", "odd"])
def varied_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture(params=["constant", "empty"])
def degenerate_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture(scope="session")
def odd_dir(data_dirs):
    return data_dirs["odd"]


@pytest.fixture
def results(spark, tmp_path):
    return Results(spark, str(tmp_path / "results"))


@pytest.fixture(params=["local", "mounted"])
def folder_path(request, spark, tmp_path):
    """Parametrize over the test directory's local path and a ViewFS URI that only Hadoop file systems can open."""
    if request.param == "local":
        return str(tmp_path)
    mount_table = f"mount{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.parent.as_uri()
    )
    return f"viewfs://{mount_table}/data/{tmp_path.name}"


@pytest.fixture
def side_outputs(monkeypatch):
    """Capture, in order, the scratch result stores that the code under test opens for its side outputs."""
    stores = []
    original_in_scratch = Results.in_scratch

    def record_store(spark, purpose):
        stores.append(store := original_in_scratch(spark, purpose))
        return store

    monkeypatch.setattr(Results, "in_scratch", record_store)
    return stores


@pytest.fixture
def configure(spark, request):
    """Return a function that sets a Spark config value for the duration of the test."""

    def set_conf(name, value):
        spark.conf.set(name, value)
        request.addfinalizer(lambda: spark.conf.unset(name))

    return set_conf


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table code paths on small inputs: no broadcasts, salted joins and many range partitions."""
    monkeypatch.setattr(sizes, "SMALL_BYTES", -1)
    configure(sizes.ROWS_PER_TASK_SETTING, 20)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
