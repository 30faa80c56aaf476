import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from flowguard.operators.ordered import MIN_SLICE_ROWS_SETTING
from flowguard.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "flowguard tests",
        {
            # Allow one retry per task, as on a cluster that can lose executors.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
            # A large, fractional-hour UTC offset exposes results that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            # Low enough that even the small test groups are split into slices.
            MIN_SLICE_ROWS_SETTING: "40",
        },
    )
    yield session
    session.stop()


def get_sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def tables():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), only_models=True)


@pytest.fixture(scope="module")
def run_ahead(request):
    """Run the module's selected cases concurrently, since Spark is mostly idle on small tables.

    `run_ahead(param_name, fn)` maps each value of a test parameter to a future for `fn(value)`.
    """
    items = [item for item in request.session.items if item.module is request.module]
    param_sets = [item.callspec.params for item in items if hasattr(item, "callspec")]
    pool = ThreadPoolExecutor(4)

    def submit_cases(param_name, fn):
        cases = dict.fromkeys(
            params[param_name] for params in param_sets if param_name in params
        )
        return {case: pool.submit(fn, case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
