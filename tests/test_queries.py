"""Compare each catalog query with its reference SQL."""

import re

import pytest

from gemtally import catalog
from gemtally.functions.times import HOUR
from gemtally.operators.windows import TumblingWindow, apply_per_window
from gemtally.plans.windows import buying_profile
from gemtally.sources.tables import PURCHASES
from tests.comparing import assert_matches_sql, get_reference_sql
from tests.plans import executed_plans

QUERIES = catalog.queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# Streaming jobs are tested on the edge-case tables in test_restarts, across several micro-batches.
BATCH_QUERIES_WITH_SQL = [
    name for name in QUERIES_WITH_SQL if ".streaming." not in QUERIES[name].__module__
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_without_cross_joins_or_row_udfs(
    spark, small_dir, name
):
    with executed_plans() as plans:
        assert_matches_sql(
            QUERIES[name](spark, small_dir), get_reference_sql(QUERIES[name]), small_dir
        )
    assert plans and not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )


def test_window_profile_scans_input_only_twice_with_hot_keys(
    spark, awkward_dir, as_if_huge
):
    rows_read = spark.sparkContext.accumulator(0)
    purchases_df = PURCHASES.read(spark, awkward_dir)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = purchases_df.mapInArrow(count_rows, purchases_df.schema)
    assert apply_per_window(
        instrumented_df, ["gem_pack_id"], TumblingWindow(HOUR), buying_profile
    ).collect()
    assert rows_read.value == 2 * purchases_df.count()


@pytest.mark.parametrize("name", BATCH_QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases_with_hot_key_splitting(
    spark, awkward_dir, as_if_huge, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_reference_sql(QUERIES[name]), awkward_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
