"""A token-based SQL dump parser in pure Python, used as a reference for the Spark implementation."""

import re
from datetime import datetime
from decimal import Decimal

from fleetwright.sources.schemas import (
    MYSQL_COLUMNS,
    MYSQL_TABLE_NAMES,
    REQUIRED_COLUMNS,
    TABLES,
)

_TOKEN_PATTERN = re.compile(
    r"`[^`]*`|'(?:[^'\\\n]|\\.|'')*+'|-?[0-9.]+|\w+|\S", re.ASCII
)
_ESCAPE_SEQUENCES = dict(zip("0bnrtZ", "\0\b\n\r\t\x1a", strict=True))


def _require(condition: object) -> None:
    if not condition:
        raise ValueError("malformed")


def _parse_literal(token: str) -> object:
    if token.startswith("'") and len(token) > 1:
        return re.sub(
            r"\\(.)|''",
            lambda match: _ESCAPE_SEQUENCES.get(match[1], match[1] or "'"),
            token[1:-1],
        )
    return None if token == "NULL" else Decimal(token) if "." in token else int(token)


def _coerce_value(value: object, data_type: str, required: bool) -> object:
    if value is None:
        return _require(not required)
    if data_type == "TIMESTAMP_NTZ":
        _require(isinstance(value, str) and len(value) == 19)
        return (
            None
            if value == "0000-00-00 00:00:00"
            else datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        )
    limit = 2**63 if data_type == "BIGINT" else 2**31
    _require(
        isinstance(value, str)
        if data_type == "STRING"
        else isinstance(value, int) and -limit <= value < limit
    )
    return value


def _consume_list(tokens: list[str]) -> list[str]:
    """Remove a parenthesized list from the start of ``tokens`` and return its items."""
    end = tokens.index(")")
    inner = tokens[1:end]
    _require(tokens[0] == "(" and len(inner) % 2 and set(inner[1::2]) <= {","})
    del tokens[: end + 1]
    return inner[::2]


def _load_statements(
    statements: list[str], prefix: str
) -> tuple[dict[str, dict], list[str], int]:
    known_tables = {prefix + name: table for table, name in MYSQL_TABLE_NAMES.items()}
    schemas = {}
    tables = {table: {} for table in MYSQL_TABLE_NAMES}
    other_row_count = 0
    for statement in statements:
        if statement.startswith(("DROP", "LOCK", "UNLOCK", "SET", "/*!")):
            continue
        command, name, rest = statement.split("`", 2)
        command, tokens = " ".join(command.split()), _TOKEN_PATTERN.findall(rest)
        if command == "CREATE TABLE":
            _require(tokens[0] == "(" and name not in schemas)
            schemas[name] = [
                line.split("`")[1].lower()
                for line in rest.split("\n")[1:]
                if line.startswith("`")
            ]
            continue
        _require(
            command in ("INSERT INTO", "INSERT IGNORE INTO", "REPLACE INTO")
            and name in schemas
        )
        columns = (
            [token.strip("`").lower() for token in _consume_list(tokens)]
            if tokens[0] == "("
            else schemas[name]
        )
        separator = "VALUES"
        while separator == "VALUES" or tokens != [";"]:
            _require(tokens.pop(0) == separator)
            values, separator = (
                dict(
                    zip(
                        columns, map(_parse_literal, _consume_list(tokens)), strict=True
                    )
                ),
                ",",
            )
            if not (table := known_tables.get(name)):
                other_row_count += 1
                continue
            row = {
                column: _coerce_value(
                    values.get(MYSQL_COLUMNS.get(column, column)),
                    data_type,
                    column in REQUIRED_COLUMNS[table],
                )
                for column, data_type in TABLES[table].own_columns.items()
            }
            key = row[TABLES[table].key[-1]]
            _require(key not in tables[table] or command != "INSERT INTO")
            if key not in tables[table] or command == "REPLACE INTO":
                tables[table][key] = row
    _require(schemas.keys() & known_tables.keys())
    return tables, sorted(schemas.keys() - known_tables.keys()), other_row_count


def read_dump(
    lines: list[str], prefix: str
) -> tuple[str, dict[str, dict] | None, list[str] | None, int | None]:
    """Return a dump's status and, if valid, its rows by table and key, plus other tables' names and total row count."""
    lines = [text for line in lines if (text := line.strip(" \t\n\v\f\r"))]
    sql_lines = [line for line in lines if not line.startswith("--")]
    if not sql_lines:
        return "empty", None, None, None
    if not sql_lines[-1].endswith(";") or not lines[-1].startswith("-- Dump completed"):
        return "cut_off", None, None, None
    try:
        return "sound", *_load_statements(
            re.split(r"(?<=;)\n", "\n".join(sql_lines)), prefix
        )
    except ValueError:
        return "malformed", None, None, None
