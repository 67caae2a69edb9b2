"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from gatelens.session import local_settings, open_session
from gatelens.sources.files import Folder
from gatelens.sources.schemas import SCHEMAS_BY_TABLE
from tests.support import CATALOG, KEY_SPLITTING_CONF, make_df, settings


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose unintended dependencies on the session time zone.
    session = open_session(
        "gatelens-tests",
        local_settings() | {"spark.sql.session.timeZone": "America/New_York"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing sample datasets of several sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def catalog(spark):
    return make_df(spark, CATALOG, SCHEMAS_BY_TABLE["resource_catalog"])


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def cut_keys(spark):
    """Force hot-key splitting regardless of row count."""
    with settings(spark, KEY_SPLITTING_CONF):
        yield


@pytest.fixture(params=["whole keys", "cut keys"])
def any_slicing(request):
    """Run a test once with the default plan and once with hot-key splitting."""
    if request.param == "cut keys":
        request.getfixturevalue("cut_keys")
