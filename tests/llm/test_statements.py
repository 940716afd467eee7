"""Tests that queries run through the CLI match their DuckDB reference SQL."""

import duckdb
import pytest

from landloom import cli
from landloom.llm import queries, statements
from tests.compare import assert_frames_equal


@pytest.mark.parametrize(
    ("command", "table", "statement"),
    [
        (
            "near-duplicate-components",
            "documents",
            statements.NEAR_DUPLICATE_COMPONENTS,
        ),
        ("url-verdicts", "pages", statements.URL_VERDICTS),
    ],
    ids=["components", "urls"],
)
def test_query_matches_reference_sql(
    spark, plain_inputs, output, command, table, statement
):
    conn = duckdb.connect()
    conn.read_parquet(f"{plain_inputs}/{table}.parquet").create_view(table)
    result = cli.run(spark, command, plain_inputs, output.path, modules=[queries])
    assert_frames_equal(result, conn.sql(statement).df(), result.columns[:1])


def test_each_operator_has_one_command():
    assert len(cli.commands([queries])) == 10
