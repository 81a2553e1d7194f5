"""Compare every SQL-expressible query against DuckDB on the smallest exported tables plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import duckdb
import pytest

from tests.fake_service import make_edge_case_extraction
from tests.frames import EXPORTED_TABLES, assert_same_rows, export_tables, to_tuples
from tests.samples import make_edge_case_history
from viewledger.catalogue import QUERIES
from viewledger.plain_sql import STATEMENTS, render_sql

# Each job's persisted output must exactly match the result of the simpler query it maps to.
EQUIVALENT_QUERIES = {
    "marts_full_refresh": "fact_projection",
    "incremental_fact_build": "merge_upsert",
    "stream_staging_upsert": "latest_ingest_dedup",
    "stream_fact_maintenance": "fact_projection",
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory, data_root) -> str:
    return export_tables(
        tmp_path_factory.mktemp("tables"),
        data_root / "sf0.001",
        raw_videos=make_edge_case_history(range(20, 36)),
        **make_edge_case_extraction(date(2026, 10, 9), date(2026, 10, 10)),
    )


@pytest.fixture(scope="module")
def database(tables):
    with duckdb.connect() as connection:
        for name in EXPORTED_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{tables}/{name}.parquet')"
            )
        yield connection


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, because each is too small to keep the cores busy."""
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, tables).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES if name in STATEMENTS or name in EQUIVALENT_QUERIES],
)
def test_query_matches_reference_sql(results, database, name):
    actual = results[name].result()
    expected = database.sql(
        render_sql(EQUIVALENT_QUERIES.get(name, name))
    ).to_arrow_table()

    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert expected.num_rows > 0
    expected_columns = [
        expected[field.name].cast(field.type).to_pylist() for field in actual.schema
    ]
    assert_same_rows(to_tuples(actual), zip(*expected_columns))
