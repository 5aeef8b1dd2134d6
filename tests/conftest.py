from concurrent.futures import ThreadPoolExecutor

import pytest

from matinee import build_session
from matinee.plans import get_table_jobs
from matinee.sources.scratch import materialize
from tests.messy import make_messy_tables
from tests.support import data_folder, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            # Tests are too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    """Directory of small raw tables with malformed and edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("messy"), make_messy_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Directory in which every raw table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(make_messy_tables(), [])
    )


@pytest.fixture(scope="session")
def folder_of(messy_folder, empty_folder):
    """Resolve a dataset ('messy', 'empty' or a scale factor like 'sf0.001') to its directory."""
    generated_folders = {"messy": messy_folder, "empty": empty_folder}
    return lambda tables: generated_folders.get(tables) or data_folder(tables)


@pytest.fixture(scope="session")
def running_jobs(request, spark, folder_of):
    """Run the jobs of all selected tests concurrently, since each is mostly idle on small data."""
    jobs = get_table_jobs()

    def run_job(job, tables):
        return materialize(jobs[job](spark, folder_of(tables)))

    cases = [
        test.callspec.params for test in request.session.items if _is_job_test(test)
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(folder_of, tables):
    return folder_of(tables)


@pytest.fixture
def result(running_jobs, job, tables):
    """Return the output for the job and dataset that the test selects with ``parametrize_jobs``."""
    return running_jobs[job, tables].result()


def pytest_collection_modifyitems(items):
    """Run job tests first, so background jobs finish before any test modifies the session."""
    items.sort(key=_is_job_test, reverse=True)


def _is_job_test(test):
    return "result" in test.fixturenames
