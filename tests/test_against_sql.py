"""Compare every query that has reference SQL against the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedmetrics.catalog import QUERIES, load_expected_sql
from feedmetrics.operators.lookup import BROADCAST_BYTES_CONF, ROWS_PER_SALT_CONF
from feedmetrics.session import overridden
from tests.support import assert_matches_sql

# Simulate large tables with multiple scan tasks, salted joins and broadcasting disabled. Also use
# a non-default session time zone and ANSI mode.
NON_DEFAULT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_CONF: "0",
    ROWS_PER_SALT_CONF: "20",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {"sample": data_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(tables, name):
        session = spark.newSession()
        with overridden(session, NON_DEFAULT_SETTINGS if tables == "awkward" else {}):
            assert_matches_sql(session, QUERIES[name], data_dirs[tables])

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        test: pool.submit(compare, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if load_expected_sql(query)]
)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_matches_sql(request, comparisons, tables, name):
    comparisons[request.node].result()
