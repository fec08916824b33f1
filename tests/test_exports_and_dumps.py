"""Tests that exports and SQL dumps round-trip losslessly and that MySQL tables map to the declared schema."""

import sqlite3
from contextlib import closing
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from fleetwright import Fleet
from fleetwright.operators.skew import HOT_KEY_ROWS
from fleetwright.plans import databases
from fleetwright.plans.databases.exports import read_export
from fleetwright.sources.mysql import MySqlInstall
from fleetwright.sources.runs import VerificationError
from tests.support import (
    NOW,
    as_dict,
    as_multiset,
    interrupted_at,
    list_output_folders,
    php_serialize,
    session_settings,
)


def test_export_round_trips_per_site_and_ignores_unverified_or_empty_runs(
    spark, odd_workspace
):
    fleet = Fleet(spark, odd_workspace)
    expected = {
        name: as_multiset(df.filter("site = 'big'"))
        for name, df in fleet.databases("prod").items()
    }

    def read_exported_tables():
        return {
            name: as_multiset(df)
            for name, df in read_export(spark, odd_workspace, "big", NOW.date()).items()
        }

    with interrupted_at("verification"):
        databases.export_production_db(spark, odd_workspace)
    with pytest.raises(FileNotFoundError):
        read_exported_tables()
    databases.export_production_db(spark, odd_workspace)
    assert read_exported_tables() == expected

    with fleet.run("lose_production") as run:
        run.stage(
            {name: df.limit(0) for name, df in fleet.databases("prod").items()}, "prod"
        )
    assert (
        databases.export_production_db(spark, odd_workspace)
        .filter("site = 'big'")
        .first()
        .status
        == "empty"
    )
    assert read_exported_tables() == expected


def test_sql_dumps_round_trip_losslessly(spark, odd_workspace):
    with session_settings(spark, {HOT_KEY_ROWS: "70"}):
        manifest = databases.export_sql_dumps(spark, odd_workspace).filter(
            "status = 'exported'"
        )
    file_counts = as_dict(manifest, "site", "files")
    assert file_counts["big"] > 1 and min(file_counts.values()) == 1

    (dump_dir,) = list_output_folders(odd_workspace, "dumps")
    report = databases.import_sql_dumps(
        spark, odd_workspace, dump_dir=dump_dir, env="stage"
    )
    assert as_dict(report, "site", "rows_imported") == as_dict(
        manifest, "site", "rows_dumped"
    )
    before = Fleet(spark, odd_workspace.data_dir)
    after = Fleet(spark, odd_workspace)
    is_exported = F.col("site").isin(*file_counts)
    for name, df in after.databases("stage").items():
        expected = (
            before.table(name, "prod")
            .filter(is_exported)
            .union(before.table(name, "stage").filter(~is_exported))
        )
        assert as_multiset(df.drop("env")) == as_multiset(expected.drop("env"))


def test_dump_limits_statement_size_and_loads_into_empty_database(spark, workspace):
    ws = workspace(
        installs=[{"reachable": True}], wp_postmeta=[{"meta_value": "x" * 100_000}] * 40
    )
    databases.export_sql_dumps(spark, ws, env="local")
    (dump_dir,) = list_output_folders(ws, "dumps")
    script = (Path(dump_dir) / "shop.sql").read_text()
    statements = [line for line in script.split("\n") if line.startswith("INSERT")]
    assert len(statements) == 4 and max(map(len, statements)) < 1_200_000
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript(script)
        assert conn.execute(
            "SELECT sum(length(meta_value)) FROM wp_postmeta"
        ).fetchall() == [(4_000_000,)]


def test_mysql_read_is_partitioned_by_id_range_and_mapped_to_schema(spark, monkeypatch):
    """DuckDB runs the generated queries in place of a JDBC connection. The credentials are fake."""
    conn = duckdb.connect()
    conn.sql(f"""
        CREATE MACRO substring_index(t, d, n) AS
            array_to_string(if(n > 0, string_split(t, d)[:n], string_split(t, d)[n:]), d);
        CREATE VIEW x_users AS SELECT n AS ID, 'kim' AS user_login, 'made-up' AS user_pass, '' AS user_email,
            '' AS user_url, TIMESTAMP '2025-01-15' AS user_registered FROM (VALUES (3), (25)) t(n);
        CREATE VIEW x_usermeta AS
            SELECT 3 AS user_id, 'x_capabilities' AS meta_key, '{php_serialize({"editor": True})}' AS meta_value;
        """)
    jdbc_calls = []

    def fake_jdbc(reader, url, table, properties, **partition_options):
        jdbc_calls.append(partition_options)
        return spark.createDataFrame(
            conn.sql(f"SELECT COLUMNS(*)::VARCHAR FROM {table}").to_arrow_table()
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    install = MySqlInstall(
        "shop",
        "prod",
        "jdbc:mysql://db.example/shop",
        {"password": "made-up"},
        prefix="x_",
    )
    users_df = install.table(spark, "wp_users", ids_per_task=10)
    users_df = users_df.select("site", "env", "id", "user_registered", "user_role")

    assert as_multiset(users_df) == as_multiset(
        [("shop", "prod", 3, NOW, "editor"), ("shop", "prod", 25, NOW, None)]
    )
    assert jdbc_calls[-1] == {
        "column": "id",
        "lowerBound": 3,
        "upperBound": 26,
        "numPartitions": 3,
    }
    assert "made-up" not in repr(install)
    with pytest.raises(ValueError):
        MySqlInstall("shop", "prod", install.url, prefix="x; --")


def test_mysql_import_overwrites_one_install_and_rejects_empty_source(
    spark, workspace, tmp_path, monkeypatch
):
    """The MySQL server is stubbed with the snapshot's production rows. The credentials are fake."""
    options = [
        {"site": site, "env": env, "option_name": env}
        for site in ("shop", "blog")
        for env in ("prod", "local")
    ]
    ws = workspace(wp_options=options[:2] + options[3:])
    (tmp_path / "login.toml").write_text('user = "kim"\npassword = "made-up"')

    def fake_table(install, session, name="table_stats"):
        assert install.properties == {"user": "kim", "password": "made-up"}
        return (
            Fleet(session, ws.data_dir, install.site)
            .table(name, "prod")
            .withColumn("env", F.lit(install.env))
        )

    monkeypatch.setattr(MySqlInstall, "table", fake_table)
    monkeypatch.setattr(MySqlInstall, "table_stats", fake_table)
    import_options = {
        "url": "jdbc:mysql://db.example/x",
        "env": "local",
        "login_file": str(tmp_path / "login.toml"),
    }
    report = databases.import_mysql_database(spark, ws, site="shop", **import_options)
    assert as_multiset(report) == as_multiset([("shop", "local", "wp_options", 1)])
    with pytest.raises(VerificationError, match="empty"):
        databases.import_mysql_database(spark, ws, site="blog", **import_options)
    local_options_df = Fleet(spark, ws).table("wp_options", "local")
    assert as_dict(local_options_df, "site", "option_name") == {
        "shop": "prod",
        "blog": "local",
    }
