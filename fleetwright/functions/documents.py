"""Helpers for validating JSON documents and editing server registries."""

import json
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetwright.functions.lists import evaluate_once
from fleetwright.functions.text import or_false, concat_strings

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "fleetwright_end_of_document"


def is_json_object(text: Column, flag: str | None = None) -> Column:
    """Whether ``text`` is exactly one whole JSON object and, if named, its member ``flag`` is true.

    Spark's parser stops at the end of the first value and ignores what follows. Here the text is parsed as
    the first element of a list, whose second element is reached only if nothing is missing or left over.
    That element holds a hash of the text, so the text cannot bring a forged one along.
    """
    checksum = F.xxhash64(text)

    def validate(parsed: Column) -> Column:
        is_complete = F.get(parsed[_END_MARKER], 1) == checksum
        return is_complete & F.get(parsed, 0)[flag] if flag else is_complete

    fields_ddl = (
        f"{_END_MARKER}: BIGINT, {flag}: BOOLEAN" if flag else f"{_END_MARKER}: BIGINT"
    )
    wrapped_json = concat_strings(
        "[", text, f',{{"{_END_MARKER}":', checksum.cast("string"), "}]"
    )
    return or_false(
        text.rlike(r"^\s*\{")
        & evaluate_once(
            F.from_json(
                wrapped_json, f"ARRAY<STRUCT<{fields_ddl}>>", _STRICT_JSON_OPTIONS
            ),
            validate,
        )
    )


class _RawJson(str):
    """JSON text that is serialized verbatim."""


def _render_json(value: object, indent: str = "") -> str:
    child_indent = indent + "  "
    if isinstance(value, dict) and value:
        members = (
            f"{child_indent}{json.dumps(key)}: {_render_json(item, child_indent)}"
            for key, item in value.items()
        )
        return "{\n" + ",\n".join(members) + f"\n{indent}}}"
    if isinstance(value, list) and value:
        return (
            "[\n"
            + ",\n".join(
                child_indent + _render_json(item, child_indent) for item in value
            )
            + f"\n{indent}]"
        )
    return value if isinstance(value, _RawJson) else json.dumps(value)


def edit_servers(document: str, edits: Iterable[Mapping[str, str | None]]) -> str:
    """Apply edits to a registry document, preserving other fields, key order and numeric precision.

    Each edit specifies a project ``folder`` (None for the top level), a server ``name`` and the server's
    ``definition`` as JSON (None to remove the server).
    """
    root = json.loads(document, parse_int=_RawJson, parse_float=_RawJson)
    for edit in edits:
        scope = root if edit["folder"] is None else root["projects"][edit["folder"]]
        if not isinstance(scope.get("mcpServers"), dict):
            scope["mcpServers"] = {}
        if edit["definition"] is None:
            scope["mcpServers"].pop(edit["name"], None)
        else:
            scope["mcpServers"].setdefault(edit["name"], json.loads(edit["definition"]))
    return _render_json(root)


@F.arrow_udf(StringType())
def _edit_batch(documents: pa.Array, edits: pa.Array) -> pa.Array:
    pairs = zip(documents.to_pylist(), edits.to_pylist())
    return pa.array(
        [
            edit_servers(doc, doc_edits) if doc_edits else None
            for doc, doc_edits in pairs
        ],
        pa.string(),
    )


def with_server_edits(document: Column, edits: Column) -> Column:
    """Apply :func:`edit_servers` to ``document``. Documents with null ``edits`` are not sent to the Python worker."""
    return F.coalesce(_edit_batch(F.when(edits.isNotNull(), document), edits), document)
