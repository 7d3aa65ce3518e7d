"""Compare the schema and all rows of every command that has a SQL equivalent against DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import shelfmine
from shelfmine.cli import get_standalone_commands
from tests.support import assert_matches_sql, collect_schema_and_rows

COMMANDS = get_standalone_commands()
SQL_STATEMENTS = {
    name.lower(): sql
    for module in pkgutil.walk_packages(shelfmine.__path__, "shelfmine.")
    if module.name.endswith("_sql")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.lower() in COMMANDS
}


def run_selected_commands(request, spark, data_dir):
    """Run the commands of the selected tests concurrently, since each one uses only a single core."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda command: collect_schema_and_rows(command(spark, data_dir)),
                COMMANDS[name],
            )
            for name in names
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    return run_selected_commands(request, spark, sample_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_command_matches_sql_on_sample_library(sample_runs, sample_dir, name):
    assert_matches_sql(sample_runs[name].result(), sample_dir, SQL_STATEMENTS[name])
