"""Test each query that has a SQL equivalent against it on sample, edge-case and empty datasets."""

import re
from functools import partial

import pytest

from reviewlake.parallel import run_in_parallel
from reviewlake.queries.equivalent_sql import equivalent_sql
from reviewlake.queries.registry import QUERIES
from tests.support import assert_matches_sql, get_physical_plan

EQUIVALENT_SQL = equivalent_sql()


@pytest.mark.parametrize("name", EQUIVALENT_SQL)
def test_query_matches_equivalent_sql(spark, data_dirs, name):
    def check_query(dataset: str) -> None:
        data_dir = data_dirs[dataset]
        try:
            result_df = QUERIES[name](spark, data_dir)
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|EvalPython",
                get_physical_plan(result_df),
            )
            assert_matches_sql(result_df, EQUIVALENT_SQL[name], data_dir)
        except Exception as error:
            error.add_note(f"on the {dataset} tables")
            raise

    run_in_parallel(
        spark,
        *(partial(check_query, dataset) for dataset in ("sf0.01", "awkward", "empty")),
    )
