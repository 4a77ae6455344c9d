import os
import tempfile

import pytest

from emporium.session import build_session

TABLES = ["products", "product_categories", "roles", "users", "user_roles", "shop_orders",
          "order_lines", "catalog_lines", "order_requests", "order_actions", "user_requests",
          "ledger_blocks", "catalog_uploads", "catalog_drafts", "search_requests", "table_changes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="emporium-tests-")
    session = build_session("local[4]", app_name="emporium-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                        "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
