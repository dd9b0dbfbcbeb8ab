"""Compare queries with their reference SQL in DuckDB; run those without SQL on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tillbook.analyses import sql as analyses_sql
from tillbook.cli.results import QUERIES
from tillbook.models import sql as models_sql
from tillbook.plans import sql as plans_sql
from tillbook.quality import sql as quality_sql

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (analyses_sql, quality_sql, models_sql, plans_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, small_sample, awkward, empty, name):
    def check_dataset(dataset):
        assert_matches_sql(
            QUERIES[name](spark, dataset.folder), STATEMENTS[name], dataset.folder
        )

    # Planning and scheduling dominate the runtime on small tables, so use threads to overlap them.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, [small_sample, awkward, empty]))


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_estimates_and_models_return_no_rows_for_empty_tables(spark, empty, name):
    assert QUERIES[name](spark, empty.folder).collect() == []
