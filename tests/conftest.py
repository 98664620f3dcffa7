import os
import tempfile

import pytest

from clickpath.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["user_visit_action", "action_log_lines", "user_info", "product_info", "city_info",
          "analysis_task", "ad_click_log"]


def data_dir(name: str) -> str:
    """A data folder under TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or a sibling copy."""
    path = os.path.join(DATA_ROOT, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "clickpath-tests", {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
