"""Compare each deterministic query to its reference SQL, with extra nulls, duplicates and skew."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from haulcast.operators import joins, ordered
from haulcast.queries.sql import has_statement
from haulcast.sources.schemas import SOURCE_TABLES, TABLE_SCHEMAS
from tests.support import QUERIES, assert_same_table, run_sql, run_named_sql

HOT_ROUTE = "(SELECT mode(route_id) FROM tracking_updates)"


def build_dirty_table_sql(table_name: str) -> str:
    """Build SQL that adds nulls and duplicates and moves a third of the rows to the hot route."""
    id_column, *other_columns = TABLE_SCHEMAS[table_name]
    column_exprs = {
        c: f"if(hash({id_column}, '{c}') % 101 = 0, NULL, {c})" for c in other_columns
    }
    if table_name in ("tracking_updates", "stop_events", "route_stops"):
        column_exprs["route_id"] = (
            f"if(hash({id_column}) % 3 = 0, {HOT_ROUTE}, {column_exprs['route_id']})"
        )
    select_list = ", ".join(
        f"{expr} AS {column}" for column, expr in column_exprs.items()
    )
    with_duplicates = f"FROM {table_name} UNION ALL FROM {table_name} WHERE hash({id_column}) % 23 = 0"
    is_unique = table_name in ("routes", "route_stops", "freight_orders")
    return f"SELECT {id_column}, {select_list} FROM {table_name if is_unique else f'({with_duplicates})'}"


@pytest.fixture(scope="module")
def tables(data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("rough")
    for name in TABLE_SCHEMAS:
        sql = build_dirty_table_sql(name) if name in SOURCE_TABLES else f"FROM {name}"
        pq.write_table(run_sql(f"{data_root}/sf0.01", sql), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def comparisons(spark, tables, request):
    """Run the selected comparisons concurrently, splitting hot keys as on large tables."""

    def compare(name: str) -> None:
        expected = run_named_sql(tables, name)
        assert expected.num_rows > 0
        assert_same_table(QUERIES[name](spark, tables), expected)

    selected = [
        i.callspec.params["name"]
        for i in request.session.items
        if i.path == request.path
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(joins, "HOT_ROWS", 10)
        patch.setattr(ordered, "MIN_SLICE_ROWS", 2)
        yield {name: pool.submit(compare, name) for name in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
