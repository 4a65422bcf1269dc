from concurrent.futures import ThreadPoolExecutor

import pytest

from jobtide.session import build_session
from tests import awkward
from tests.support import (
    LARGE_DATA_SETTINGS,
    result_columns,
    sample_dir,
    make_isolated_session,
    write_tables,
)

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
    "-XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # No result may depend on the session's time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """A session in which even tiny groups are sliced and nothing counts as small."""
    return make_isolated_session(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    return {
        "sample": sample_dir("sf0.01"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables()),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture(scope="module")
def running_jobs(request, spark, large_spark, data_dirs):
    """Starts the jobs of all selected tests of a module, as one small job leaves cores idle."""

    def run(job, data_dir):
        session = large_spark if data_dir == "awkward" else spark
        returned = job(session, data_dirs[data_dir])
        columns = ", ".join(map(" ".join, returned.dtypes))
        assert columns == result_columns().get(job.__name__, columns)
        return returned.toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        test.nodeid: pool.submit(run, **test.callspec.params)
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_jobs, job, data_dir):
    """What the test's ``job`` returns for its ``data_dir``. The awkward tables count as large."""
    return running_jobs[request.node.nodeid].result()
