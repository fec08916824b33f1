"""Check that every query with a SQL definition returns the same rows in Spark as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest
from pyspark import TaskContext

from fleetwright import Fleet
from fleetwright.cli import COMMANDS
from fleetwright.definitions import has_sql_definition, sql_definition
from tests.support import SAMPLE_OPTIONS, as_multiset, connect_duckdb, write_snapshot

COMMANDS_WITH_SQL = [name for name in COMMANDS if has_sql_definition(name)]

# One query for each use of a salted join or sliced window.
COMMANDS_WITH_SKEW_HANDLING = [
    "cdn_setting_changes",
    "culprit_plugin_ranking",
    "db_optimise",
    "drop_safe_tables",
    "environment_post_drift",
    "first_deploy_staging",
    "fleet_db_optimise",
    "fleet_db_optimise_dry_run",
    "folder_sizes",
    "foreign_url_leftovers",
    "missing_upload_files",
    "pull_production_db",
    "pull_uploads",
    "register_local_sites",
    "resolve_zone",
    "table_safety_listing",
    "unused_upload_files",
    "zone_rule_evaluation",
]
ITERATIVE_OR_STATEFUL_COMMANDS = [
    "cleanup_cascade",
    "fleet_update",
    "heavy_meta_keys",
    "redirect_chains",
    "stream_fatal_lines",
]


def compare_with_sql(spark, data_dir, name):
    expected = connect_duckdb(data_dir).sql(sql_definition(name))
    actual_df = COMMANDS[name](spark, data_dir, **SAMPLE_OPTIONS.get(name, {}))
    assert actual_df.columns == expected.columns
    rows = as_multiset(actual_df)
    assert rows == as_multiset(expected.fetchall())
    return rows


@pytest.fixture(scope="module")
def compared(spark, request):
    """Return a getter for comparison results. Comparisons run concurrently, as small queries leave most cores idle."""
    selected_commands = dict.fromkeys(
        item.callspec.id
        for item in request.session.items
        if "compared" in item.fixturenames
    )

    @cache
    def run_comparisons(data_dir):
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(compare_with_sql, spark, data_dir, name)
                for name in selected_commands
            }

    return lambda data_dir, name: run_comparisons(data_dir)[name].result()


@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_matches_sql_on_sample_fleet(compared, sample_dir, name):
    assert compared(sample_dir, name)


@pytest.mark.parametrize("name", COMMANDS_WITH_SQL)
def test_matches_sql_on_edge_case_fleet(compared, odd_dir, name):
    assert compared(odd_dir, name)


@pytest.mark.parametrize("name", ITERATIVE_OR_STATEFUL_COMMANDS)
def test_matches_sql_on_empty_fleet(spark, tmp_path, name):
    assert not compare_with_sql(spark, write_snapshot(tmp_path, {}), name)


@pytest.mark.parametrize(
    "name",
    [
        "cdn_setting_changes",
        "orphaned_postmeta",
        "redirect_chains",
        "table_safety_listing",
    ],
)
def test_matches_sql_when_every_read_task_fails_once(
    spark, odd_dir, at_scale, monkeypatch, name
):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    def read_table_with_failures(*args, read_table=Fleet.table, **kwargs):
        df = read_table(*args, **kwargs)
        return df.mapInArrow(fail_at_end_of_first_attempt, df.schema)

    monkeypatch.setattr(Fleet, "table", read_table_with_failures)
    assert compare_with_sql(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "db_optimise",
        "fleet_health_scorecard",
        "junk_file_sweep",
        "missing_upload_files",
    ],
)
def test_single_site_result_matches_filtered_fleet_result(spark, odd_dir, name):
    expected = (
        connect_duckdb(odd_dir)
        .sql(f"SELECT * FROM ({sql_definition(name)}) WHERE site = 'big'")
        .fetchall()
    )
    assert expected and as_multiset(
        COMMANDS[name](spark, odd_dir, site="big")
    ) == as_multiset(expected)
