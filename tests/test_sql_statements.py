"""Check that every query with an exact result matches its reference SQL on sample, dirty and empty tables."""

from pathlib import Path

import pytest

from tallymart.catalog import commands
from tallymart.statements import collect_sql_statements
from tests.support import assert_matches_sql, settings

COMMANDS = commands()
STATEMENTS = collect_sql_statements()
EXPECTED_COLUMNS = dict(
    entry.split(": ")
    for entry in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)

parametrize_queries = pytest.mark.parametrize("name", sorted(STATEMENTS))


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_folder, name):
    assert_matches_sql(
        COMMANDS[name](spark, sample_folder), STATEMENTS[name], sample_folder
    )


@parametrize_queries
@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_sql_on_partitioned_dirty_data_in_non_default_time_zone(
    spark, awkward_folder, name
):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert_matches_sql(
            COMMANDS[name](spark, awkward_folder), STATEMENTS[name], awkward_folder
        )


@pytest.mark.parametrize("name", sorted(COMMANDS))
def test_matches_expected_schema_and_sql_on_empty_tables(spark, empty_folder, name):
    result = COMMANDS[name](spark, empty_folder)
    assert (
        ", ".join(" ".join(column) for column in result.dtypes)
        == EXPECTED_COLUMNS[name]
    )
    if name in STATEMENTS:
        assert_matches_sql(result, STATEMENTS[name], empty_folder)
