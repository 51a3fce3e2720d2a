"""Run every catalogue query against sample, edge-case and empty tables."""

import re
import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from playledger.operators import joins
from playledger.queries.catalogue import QUERIES
from playledger.queries.expected_sql import expected_sql
from tests.builders import get_physical_plan, session_settings, watched_writes
from tests.comparison import assert_same_rows, run_sql
from tests.guarantees import GUARANTEES
from tests.odd_tables import EdgeCaseTableGenerator, write_tables

UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|Python|Pandas"
RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, spark, data_dir, tmp_path_factory):
    """Yield the input directory. Edge-case tables use salted shuffle joins, as large data would."""
    if request.param == "sample":
        yield f"{data_dir}/sf0.01"
    elif request.param == "empty":
        yield write_tables(tmp_path_factory.mktemp("empty"), {})
    else:
        broadcast_disabled = session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
        with broadcast_disabled, pytest.MonkeyPatch.context() as patch:
            patch.setattr(joins, "MIN_LANE_ROWS", 2)
            yield write_tables(
                tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(1).tables()
            )


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a (schema, rows) future for each selected query, keyed by name.

    Queries run concurrently because each one uses only a few cores.
    """
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    with watched_writes(check_plan):
        pool = ThreadPoolExecutor(6)
        yield {
            name: pool.submit(run_query, spark, folder, name) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


def check_plan(rows):
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(rows))


def run_query(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    check_plan(result_df)
    return ", ".join(map(" ".join, result_df.dtypes)), result_df.toArrow()


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_schema_and_rows(name, folder, results):
    (schema, rows), reference_sql = results[name].result(), expected_sql(QUERIES[name])
    assert schema == RESULT_COLUMNS.get(name, schema)
    if reference_sql:
        assert_same_rows(rows, run_sql(folder, reference_sql))
    else:
        GUARANTEES[name](rows.to_pylist(), folder)
