"""Each query that plain SQL can state must return exactly the rows of its DuckDB reference."""

import functools
import os

import duckdb
import pytest

from linkloom.plans import queries, reference_sql
from linkloom.schemas import TABLES
from tests.compare import diff

DATASETS = ["sf0.001", "odd"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@functools.cache
def _page_links(spark, folder):
    """The links of the crawled pages, which SQL cannot read out of HTML."""
    return queries.page_distinct_links(spark, folder).toPandas()


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_query_matches_reference_sql(spark, data_dir, dataset, name):
    folder = os.path.join(data_dir, dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    got = [tuple(r) for r in getattr(queries, name)(spark, folder).collect()]
    con = _duck(folder)
    if "page_links" in reference_sql.BY_QUERY[name]:
        con.register("page_links", _page_links(spark, folder))
    want = con.execute(reference_sql.BY_QUERY[name]).fetchall()
    only_spark, only_sql, n_spark, n_sql = diff(got, want)
    assert (n_spark, n_sql) == (0, 0), f"spark-only {only_spark} sql-only {only_sql}"
    assert got or name in {"tld_fan_out", "ad_list_conflicts"}, "an empty match proves nothing"
