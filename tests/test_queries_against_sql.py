"""Check every query that has a SQL equivalent against it, using tables with edge-case values."""

import pytest

from rallyframe.queries import (
    clusters,
    clusters_sql,
    experiments,
    experiments_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

_MODULES = {
    ingest: ingest_sql,
    features: features_sql,
    reports: reports_sql,
    clusters: clusters_sql,
    experiments: experiments_sql,
    streams: streams_sql,
}
CASES = [
    pytest.param(getattr(query_module, name.lower()), sql, id=name.lower())
    for query_module, sql_module in _MODULES.items()
    for name, sql in vars(sql_module).items()
    if name.isupper() and isinstance(sql, str) and hasattr(query_module, name.lower())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, rough_tables, query, sql):
    assert_same_rows(query(spark, rough_tables), run_sql(sql, rough_tables))
