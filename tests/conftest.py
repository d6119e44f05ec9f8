import os
import tempfile

import pytest

from tagloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", app_name="tagloom-tests", shuffle_partitions=4,
        extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    # Tests run in local mode: give the session its own scratch folder when none is set.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


def catalog_df(spark, rows):
    return spark.createDataFrame(rows, "item_id string, tags array<string>")


def changes_df(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, item_id string, tags array<string>, overwrite boolean")


def as_dict(df, key="item_id", value="tags"):
    return {r[key]: list(r[value]) if r[value] is not None else None for r in df.collect()}
