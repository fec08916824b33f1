"""Test helpers for building small snapshots and reading job outputs, plus pure Python reference implementations."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetwright import Workspace
from fleetwright.sources import storage
from fleetwright.sources.schemas import MAINTAINED_TABLES, TABLES

# The snapshot timestamp of the sample tables, and the options assumed by the SQL queries for two reports.
NOW = datetime(2025, 1, 15)
SAMPLE_OPTIONS = {
    "drop_tables_preview": {"selection": "1, 3,3,5,99"},
    "fleet_site_selection": {
        "only": ("", "*-shop-*", "wordpress-*-blog-*", "", "?e*"),
        "exclude": ("", "", "*-live", "*-?", "*.*"),
    },
}
SNAPSHOT_TABLES = [name for name in TABLES if name not in MAINTAINED_TABLES]

# Defaults for non-nullable columns. The password hash is a dummy test value.
_COLUMN_DEFAULTS = {
    "site": "shop",
    "env": "local",
    "operator_id": 1,
    "saved_at": NOW,
    "post_author": 1,
    "post_parent": 0,
    "post_type": "post",
    "post_status": "publish",
    "post_title": "",
    "post_content": "",
    "guid": "",
    "autoload": "yes",
    "user_login": "someone",
    "user_pass": "made-up-hash",
    "user_email": "",
    "user_url": "",
    "hook": "sync",
    "attempts": 0,
    "table_type": "BASE TABLE",
    "run_id": 1,
    "started_at": NOW,
    "captured_at": NOW,
    "requested_at": NOW,
    "zone_name": "shop.example",
    "method": "GET",
}
_ID_COLUMNS = ("id", "meta_id", "option_id", "action_id", "check_id", "request_id")
_DEFAULT_STATUSES = {"wp_actions": "complete", "edge_requests": 200}


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write table rows to a single Parquet file, filling in IDs and other required columns."""
    defaults = _COLUMN_DEFAULTS | {"status": _DEFAULT_STATUSES.get(table)}
    records = [
        defaults | dict.fromkeys(_ID_COLUMNS, row_id) | row
        for row_id, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(TABLES[table].ddl))
        ),
        path,
    )


def write_snapshot(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a full snapshot with one directory per table."""
    for name in SNAPSHOT_TABLES:
        write_rows(
            data_dir / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def read_snapshot_rows(data_dir: str, table: str) -> list[dict]:
    """Read the rows of a snapshot table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the snapshot tables registered as views."""
    connection = duckdb.connect()
    for name in SNAPSHOT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value


def as_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect the ``key`` and ``value`` columns into a dict, asserting that the keys are unique."""
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def list_output_folders(workspace: Workspace, name: str) -> list[str]:
    """List the completed output directories matching a name or glob across all runs in a workspace."""
    return [
        str(marker.parent)
        for marker in sorted(Path(workspace.work_dir).glob(f"runs/*/{name}/*/_SUCCESS"))
    ]


def output(
    spark: SparkSession, workspace: Workspace, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the completed output matching ``name``. Exactly one must exist."""
    (output_dir,) = list_output_folders(workspace, name)
    return spark.read.format(file_format).load(output_dir)


def is_read_from(df: DataFrame, dir_prefix: str) -> bool:
    """Return whether ``df`` reads any file under a directory whose name starts with ``dir_prefix``."""
    return any(f"/{dir_prefix}" in path for path in df.inputFiles())


class SimulatedCrash(BaseException):
    """Simulates a process crash, bypassing normal exception handling."""


@contextmanager
def interrupted_at(
    output_name: str, error: type[BaseException] = SimulatedCrash
) -> Iterator[None]:
    """Inject ``error`` when a job tries to write ``output_name``, and assert that the block raises it."""
    write_once = storage.write_once

    def write_or_fail(df: DataFrame, output_dir: str, *args: str) -> str:
        if re.search(f"/{output_name}$", output_dir):
            raise error()
        return write_once(df, output_dir, *args)

    with patch.object(storage, "write_once", write_or_fail), pytest.raises(error):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_plugin(
    name: str | None, status: str = "active", **overrides: str | None
) -> dict:
    """Build a plugin entry for an install's ``extensions`` array."""
    return {
        "kind": "plugin",
        "name": name,
        "status": status,
        "version": "1.0",
        "update_state": "none",
    } | overrides


def make_local_server(site: str) -> dict:
    """Build a registry server entry for a local install."""
    return {"command": "wp", "args": [f"--path=/srv/sites/{site}"]}


def make_success_response(result: object) -> str:
    """Build the JSON body of a successful API response."""
    return json.dumps({"success": True, "errors": [], "result": result})


def php_serialize(value: object) -> str:
    """Encode a value in PHP's serialization format."""
    if isinstance(value, list):
        value = dict(enumerate(value))
    if isinstance(value, dict):
        pairs = "".join(
            php_serialize(key) + php_serialize(item) for key, item in value.items()
        )
        return f"a:{len(value)}:{{{pairs}}}"
    if isinstance(value, str):
        return f's:{len(value.encode())}:"{value}";'
    if value is None:
        return "N;"
    return (
        f"b:{value:d};"
        if isinstance(value, bool)
        else f"{'i' if isinstance(value, int) else 'd'}:{value};"
    )


def _rewrite_value(data: bytes, transform, is_key: bool = False) -> tuple[bytes, bytes]:
    """Return the first value in ``data`` with ``transform`` applied to its non-key strings, and the remaining bytes."""
    if match := re.match(rb's:(\d+):"', data):
        rest, length = data[match.end() :], int(match[1])
        if rest[length : length + 2] != b'";':
            raise ValueError("wrong length")
        content = (
            rest[:length] if is_key else transform(rest[:length].decode()).encode()
        )
        header = match[0] if len(content) == length else b's:%d:"' % len(content)
        return header + content + b'";', rest[length + 2 :]
    if match := re.match(
        rb"i:-?\d+;" if is_key else rb"i:-?\d+;|d:-?[\d.]+(e[+-]?\d+)?;|b:[01];|N;",
        data,
    ):
        return match[0], data[match.end() :]
    if is_key or not (match := re.match(rb"a:(\d+):\{", data)):
        raise ValueError("no value")
    rewritten, rest = match[0], data[match.end() :]
    for index in range(2 * int(match[1])):
        element, rest = _rewrite_value(rest, transform, is_key=index % 2 == 0)
        rewritten += element
    if not rest.startswith(b"}"):
        raise ValueError("wrong count")
    return rewritten + b"}", rest[1:]


def is_serialized(text: str) -> bool:
    """Check whether ``text`` is a well-formed PHP-serialized value, using recursive descent."""
    try:
        return _rewrite_value(text.encode(), str)[1] == b""
    except ValueError:
        return False


def replace_serialized(text: str | None, old: str, new: str) -> str | None:
    """Replace ``old`` with ``new`` in ``text``, using recursive descent to keep PHP-serialized values valid."""
    if text is None or not is_serialized(text):
        return text and text.replace(old, new)
    return _rewrite_value(
        text.encode(), lambda inner: replace_serialized(inner, old, new)
    )[0].decode()
