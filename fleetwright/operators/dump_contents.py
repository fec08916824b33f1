"""Validate SQL dumps and parse their five site tables into typed rows.

Blank lines and lines starting with ``--`` are skipped. The remaining lines form statements, each terminated by
the next line that ends in ``;``. Statements are distributed across tasks, so a dump may be of any size. Each
statement is parsed by a single task, just as a database has to process it as a whole.

A dump's ``state`` is the first that applies:

- ``empty``: it contains no statements.
- ``cut_off``: its last statement is unterminated, or the dump tool's closing comment is missing.
- ``malformed``: a statement cannot be parsed or references a table not yet created; a table is created twice; no
  site table is created; or a site table has an invalid value or a plain ``INSERT`` with a duplicate key.
- ``sound``: it passes all checks.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import sum_or_zero
from fleetwright.functions.text import (
    any_of,
    ascii_lower,
    or_false,
    concat_strings,
    or_default,
    string_array_literal,
)
from fleetwright.operators.ordered import forward_fill
from fleetwright.operators.skew import Lookup
from fleetwright.operators.tables import Tables, with_totals
from fleetwright.sources.dumps import CLOSING_COMMENT
from fleetwright.sources.schemas import (
    DEFAULT_PREFIX,
    INSTALL_KEYS,
    MYSQL_COLUMNS,
    MYSQL_TABLE_NAMES,
    REQUIRED_COLUMNS,
    TABLES,
)
from fleetwright.sources.storage import materialize

EMPTY = "empty"
CUT_OFF = "cut_off"
MALFORMED = "malformed"
SOUND = "sound"
OTHER_TABLE_METRICS = ("other_tables", "other_rows")

# MySQL's backslash escape sequences, and its zero date for unset values.
_ESCAPE_SEQUENCES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}
_ZERO_DATE = "'0000-00-00 00:00:00'"
_NULL = "NULL"
_WHITESPACE = " \t\n\v\f\r"

_IDENTIFIER_PATTERN = r"`([^`\n]*+)`"
_IGNORED_STATEMENT_PATTERN = r"^(?:DROP|LOCK|UNLOCK|SET|/\*!)"
_CREATE_PATTERN = rf"^CREATE\s+TABLE\s*{_IDENTIFIER_PATTERN}\s*\("
_COLUMN_LIST_PATTERN = r"\(\s*`[^`\n]*+`\s*(?:,\s*`[^`\n]*+`\s*)*+\)"
_INSERT_PATTERN = rf"^(INSERT\s+IGNORE|INSERT|REPLACE)\s+INTO\s*{_IDENTIFIER_PATTERN}\s*({_COLUMN_LIST_PATTERN})?\s*VALUES"
_VALUE_PATTERN = (
    r"'(?:[^'\\\n]++|\\[^\n]|'')*+'|NULL|-?(?:[0-9]++(?:\.[0-9]++)?|\.[0-9]++)"
)
_TUPLE_PATTERN = rf"\(\s*(?:{_VALUE_PATTERN})\s*(?:,\s*(?:{_VALUE_PATTERN})\s*)*+\)"
# Matches a statement's tuples consecutively. Any text that breaks the sequence is extracted as an empty string.
_NEXT_TUPLE_PATTERN = (
    rf"(?s)\G(?:(?:{_INSERT_PATTERN}|(?!^),)\s*({_TUPLE_PATTERN})\s*(?:(?=,)|;\z)|.+)"
)
_TIMESTAMP_PATTERN = r"^'(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?'\z"

_FILE_KEYS = ["dump_id", "part"]
_ROW_KEYS = ["dump_id", "table_name", "row_key"]


def _decode_string_literal(literal: Column) -> Column:
    """Unquote and unescape a string literal. Splitting on doubled backslashes stops them starting a new escape."""

    def unescape(segment: Column) -> Column:
        segment = F.regexp_replace(
            segment, rf"\\([^{''.join(_ESCAPE_SEQUENCES)}])|'(')", "$1$2"
        )
        for letter, character in _ESCAPE_SEQUENCES.items():
            segment = F.replace(segment, F.lit("\\" + letter), F.lit(character))
        return segment

    unquoted = F.substr(literal, F.lit(2), F.length(literal) - 2)
    unescaped = F.array_join(F.transform(F.split(unquoted, r"\\\\"), unescape), "\\")
    return F.when(literal.contains("\\"), unescaped).otherwise(
        F.replace(unquoted, F.lit("''"), F.lit("'"))
    )


def _cast_literal(literal: Column, data_type: str) -> Column:
    """Cast a SQL literal to ``data_type``. Return null if it is ``NULL`` or of an incompatible type."""
    if data_type == "STRING":
        return F.when(literal.startswith("'"), _decode_string_literal(literal))
    if data_type == "TIMESTAMP_NTZ":
        return F.when(
            literal.rlike(_TIMESTAMP_PATTERN), F.btrim(literal, F.lit("'"))
        ).try_cast(data_type)
    return F.when(literal != _NULL, literal).try_cast(data_type)


def _has_invalid_cells(table: str) -> Column:
    """Return whether any of a row's ``cells`` violates the schema. Fractional seconds require a ``precise`` table."""

    def is_invalid(literal: Column, col_name: str, data_type: str) -> Column:
        matches_type = (
            literal.startswith("'")
            if data_type == "STRING"
            else _cast_literal(literal, data_type).isNotNull()
        )
        if data_type == "TIMESTAMP_NTZ":
            matches_type = (
                matches_type & (F.col("precise") | ~literal.contains("."))
            ) | (literal == _ZERO_DATE)
        return (
            ~matches_type
            if col_name in REQUIRED_COLUMNS[table]
            else ~matches_type & (literal != _NULL)
        )

    return any_of(
        is_invalid(F.col("cells")[index], *column)
        for index, column in enumerate(TABLES[table].own_columns.items())
    )


def _row_key(table: str) -> Column:
    columns = TABLES[table].own_columns
    key = TABLES[table].key[-1]
    return _cast_literal(F.col("cells")[list(columns).index(key)], columns[key]).cast(
        "string"
    )


def _cast_row(table: str) -> Column:
    columns = enumerate(TABLES[table].own_columns.items())
    return F.struct(
        *(
            _cast_literal(F.col("cells")[index], data_type).alias(col_name)
            for index, (col_name, data_type) in columns
        )
    )


def _dispatch_by_table(build_expr: Callable[[str], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("table_name") == table, build_expr(table))
            for table in MYSQL_TABLE_NAMES
        )
    )


def blocks_to_lines(blocks: DataFrame) -> DataFrame:
    """Convert line-aligned ``text`` blocks to lines for :class:`DumpContents`, numbered from byte offset ``start``.

    Within a block, each statement's lines are merged into one, and only a trailing comment is kept. ``is_statement``
    flags lines known to be complete statements, which leaves at most two lines per block to reassemble.
    """
    position = F.col("position")
    line = F.col("line")
    last_line = F.try_element_at("lines", F.lit(-1))
    lines = F.array_remove(
        F.transform(
            F.split("text", "\n"), lambda text: F.btrim(text, F.lit(_WHITESPACE))
        ),
        "",
    )
    content_lines = F.filter("lines", lambda text: ~text.startswith("--"))
    # Blank lines have been removed, so a blank line is safe to use as the statement delimiter.
    delimited = F.transform(
        content_lines,
        lambda text: F.when(text.endswith(";"), concat_strings(text, "\n\n")).otherwise(
            text
        ),
    )
    fragments = F.array_append(
        F.split(F.array_join(delimited, "\n"), "\n\n+"),
        F.when(last_line.startswith("--"), last_line),
    )
    exploded = blocks.withColumn("lines", lines).select(
        *_FILE_KEYS,
        "start",
        F.posexplode(F.filter(fragments, lambda text: text != "")).alias(
            "position", "line"
        ),
    )
    line_no = F.col("start") + position
    is_statement = (
        ((position > 0) | (line_no == 0)) & line.endswith(";") & ~line.startswith("--")
    )
    numbered = exploded.select(
        *_FILE_KEYS, line_no.alias("line_no"), line, is_statement.alias("is_statement")
    )
    return materialize(numbered, as_table=True)


def _assemble_statements(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return terminated statements (``text``, ``place``) and per-dump stats (``whole_parts``, ``content_lines``)."""
    text = F.col("text")
    line_no = F.col("line_no")
    is_content = F.col("is_content")
    is_statement = F.col("is_statement")
    if "is_statement" not in lines.columns:
        lines = lines.withColumn("is_statement", F.lit(False))
    trimmed_text = F.when(is_statement, F.col("line")).otherwise(
        F.btrim("line", F.lit(_WHITESPACE))
    )
    trimmed = lines.select(
        *_FILE_KEYS, line_no, is_statement, trimmed_text.alias("text")
    ).filter(text != "")
    trimmed = trimmed.withColumn("is_content", ~text.startswith("--"))
    end_line_no = F.when(is_content & text.endswith(";"), line_no).alias("end")
    line_metadata = materialize(
        trimmed.select(
            "*", end_line_no, text.startswith(CLOSING_COMMENT).alias("closes")
        ).drop("text")
    )

    is_complete = F.max_by("closes", line_no) & F.max("end").eqNullSafe(
        F.max(F.when(is_content, line_no))
    )
    part_stats = line_metadata.groupBy(_FILE_KEYS).agg(
        is_complete.alias("is_whole"), F.count_if(is_content).alias("lines")
    )
    dump_stats = part_stats.groupBy("dump_id").agg(
        F.count_if("is_whole").alias("whole_parts"),
        F.sum("lines").alias("content_lines"),
    )

    # Find each line's statement end using only line numbers, so the text is shuffled just once.
    fragment_metadata = line_metadata.filter(is_content & ~is_statement).withColumn(
        "backwards", F.bitwise_not(line_no)
    )
    continued_lines = forward_fill(
        fragment_metadata, _FILE_KEYS, ["backwards"], "end", "next_end"
    ).filter(F.col("end").isNull())
    end_lookup = Lookup(
        continued_lines.select(*_FILE_KEYS, line_no, "next_end"),
        [*_FILE_KEYS, "line_no"],
    )
    statement_position = F.struct(
        "part", F.coalesce(end_line_no, "next_end").alias("end")
    ).alias("place")
    fragments = trimmed.filter(is_content & ~is_statement)
    keyed_fragments = end_lookup.join(fragments, "left", origin=line_metadata).select(
        "dump_id", statement_position, line_no, text
    )
    statement_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(line_no, text)))["text"], "\n"
    ).alias("text")
    assembled = (
        keyed_fragments.filter(F.col("place.end").isNotNull())
        .groupBy("dump_id", "place")
        .agg(statement_text)
    )
    preassembled = trimmed.filter(is_statement).select(
        "dump_id", F.struct("part", end_line_no).alias("place"), text
    )
    return assembled.unionByName(preassembled), dump_stats


def _parse_statements(statements: DataFrame) -> DataFrame:
    """Parse non-ignored statements into ``verb`` (empty if unrecognized), ``table``, ``names`` and ``tuples``."""
    text = F.col("text")
    is_create = text.rlike(_CREATE_PATTERN)
    declared_columns = F.when(
        is_create,
        F.array_join(
            F.regexp_extract_all(text, F.lit(rf"\n{_IDENTIFIER_PATTERN}"), 0), ""
        ),
    )
    tuples = F.when(
        ~is_create, F.regexp_extract_all(text, F.lit(_NEXT_TUPLE_PATTERN), 4)
    )
    return (
        statements.filter(~text.rlike(_IGNORED_STATEMENT_PATTERN))
        .select(
            "dump_id",
            "place",
            F.when(is_create, "CREATE")
            .otherwise(F.regexp_extract(text, _INSERT_PATTERN, 1))
            .alias("verb"),
            F.when(is_create, F.regexp_extract(text, _CREATE_PATTERN, 1))
            .otherwise(F.regexp_extract(text, _INSERT_PATTERN, 2))
            .alias("table"),
            ascii_lower(
                declared_columns.otherwise(F.regexp_extract(text, _INSERT_PATTERN, 3))
            ).alias("names"),
            (is_create & text.rlike(r"(?i)datetime\([1-6]\)")).alias("precise"),
            tuples.alias("tuples"),
        )
        .withColumn("names", F.regexp_extract_all("names", F.lit(_IDENTIFIER_PATTERN)))
        .withColumns(
            {
                "is_garbled": or_false(F.array_contains("tuples", "")),
                "tuple_count": F.array_size("tuples"),
            }
        )
    )


def _infer_prefixes(created_tables: DataFrame) -> DataFrame:
    """Infer each dump's table ``prefix`` as the one used by the largest number of the five site tables.

    Ties go to the ``expected`` prefix, then to the one that all others start with, since multisite subsites extend
    the main site's prefix. The result is null if still ambiguous, or if the expected prefix has fewer tables.
    """
    suffix_pattern = "|".join(map(re.escape, MYSQL_TABLE_NAMES.values()))
    prefix = F.regexp_replace("table", rf"(?:{suffix_pattern})\z", "").alias("prefix")
    candidates = (
        created_tables.filter(prefix != F.col("table"))
        .groupBy("dump_id", "expected", prefix)
        .count()
    )
    is_expected = F.col("prefix") == F.col("expected")
    candidates_by_count = candidates.groupBy("dump_id", "expected", "count").agg(
        F.bool_or(is_expected).alias("has_expected"),
        F.min("prefix").alias("first"),
        F.max("prefix").alias("last"),
    )
    common_prefix = F.when(F.col("last").startswith(F.col("first")), F.col("first"))
    inferred_prefix = F.when(F.max_by("has_expected", "count"), F.col("expected"))
    inferred_prefix = inferred_prefix.when(
        ~F.bool_or("has_expected"), F.max_by(common_prefix, "count")
    )
    return (
        candidates_by_count.groupBy("dump_id", "expected")
        .agg(inferred_prefix.alias("prefix"))
        .drop("expected")
    )


def _extract_table_definitions(
    statements: DataFrame, dumps: DataFrame, infer_prefixes: bool
) -> DataFrame:
    """Return one row per dump and created ``table``, with ``table_name`` set for the five site tables."""
    grouped_creates = statements.filter(F.col("verb") == "CREATE").groupBy(
        "dump_id", "table"
    )
    first_definition = F.min(F.struct("place", "names", "precise")).alias("definition")
    expected_prefixes = dumps.select(
        "dump_id", or_default(F.col("table_prefix"), DEFAULT_PREFIX).alias("expected")
    )
    tables = grouped_creates.agg(first_definition, F.count("*").alias("times")).join(
        expected_prefixes, "dump_id"
    )
    if infer_prefixes:
        tables = tables.join(_infer_prefixes(tables), "dump_id", "left")
    prefix = F.col("prefix" if infer_prefixes else "expected")
    name_exprs = (
        F.when(F.col("table") == concat_strings(prefix, suffix), table)
        for table, suffix in MYSQL_TABLE_NAMES.items()
    )
    return tables.select(
        "dump_id",
        "table",
        "definition",
        "times",
        F.coalesce(*name_exprs).alias("table_name"),
    )


def _tuples(statements: DataFrame, definitions: Lookup) -> DataFrame:
    """Explode statements into one row per tuple, flagging invalid tuples with ``is_wrong``.

    Typed values are stored in a column named after their table, so reading one table can prune the others.
    """
    insert_columns = F.col("names")
    declared_columns = F.col("definition.names")
    source_columns = F.when(F.size(insert_columns) > 0, insert_columns).otherwise(
        declared_columns
    )
    target_columns = _dispatch_by_table(
        lambda table: string_array_literal(
            MYSQL_COLUMNS.get(name, name) for name in TABLES[table].own_columns
        )
    )
    is_declared = (F.col("definition.place") < F.col("place")) & (
        F.array_intersect(insert_columns, declared_columns) == insert_columns
    )
    inserts = statements.filter(F.col("verb") != "CREATE")
    # A large table spans only a few statements, so weight them by tuple count to detect skewed keys.
    weighted_keys = inserts.select(
        "dump_id", "table", F.explode(F.array_repeat(F.lit(True), F.col("tuple_count")))
    )
    with_schema = definitions.join(
        inserts, "left", identity=["place"], origin=weighted_keys
    ).select(
        "dump_id",
        "place",
        "verb",
        "table_name",
        "definition.precise",
        F.array_size(source_columns).alias("width"),
        F.transform(
            target_columns,
            lambda name: F.array_position(source_columns, name).cast("int") - 1,
        ).alias("sources"),
        (F.col("is_garbled") | ~or_false(is_declared)).alias("is_wrong"),
        "tuples",
    )
    values = F.regexp_extract_all("tuple", F.lit(_VALUE_PATTERN), 0)
    cells = F.transform(
        "sources", lambda index: F.coalesce(F.get("values", index), F.lit(_NULL))
    )
    exploded = (
        with_schema.select("*", F.posexplode("tuples").alias("position", "tuple"))
        .withColumn("values", values)
        .withColumn("cells", cells)
    )
    is_invalid = (
        F.col("is_wrong")
        | or_false(F.size("values") != F.col("width"))
        | or_false(_dispatch_by_table(_has_invalid_cells))
    )
    order = F.struct("place", "position").alias("order")
    row_key = _dispatch_by_table(_row_key).alias("row_key")
    row_structs = (
        F.when(F.col("table_name") == table, _cast_row(table)).alias(table)
        for table in MYSQL_TABLE_NAMES
    )
    return exploded.select(
        "dump_id",
        "table_name",
        row_key,
        "verb",
        order,
        is_invalid.alias("is_wrong"),
        *row_structs,
    )


def _find_duplicate_keys(tuples: DataFrame) -> DataFrame:
    """Return the row keys that occur more than once.

    ``surplus`` counts the extra tuples, ``standing`` is the order of the tuple to keep, and ``inserts_again`` flags
    a plain ``INSERT`` of an existing key.

    Keys are first counted by hash, so only candidate duplicates are compared and ordered.
    """
    verb, order = F.col("verb"), F.col("order")
    hashed = tuples.filter(F.col("row_key").isNotNull()).select(
        *_ROW_KEYS, verb, order, F.xxhash64(*_ROW_KEYS).alias("mark")
    )
    duplicate_hashes = Lookup(
        hashed.groupBy("mark").count().filter(F.col("count") > 1).drop("count"),
        ["mark"],
    )
    candidates_by_key = duplicate_hashes.keep(hashed, identity=["order"]).groupBy(
        _ROW_KEYS
    )
    return candidates_by_key.agg(
        (F.count("*") - 1).alias("surplus"),
        F.coalesce(F.max(F.when(verb == "REPLACE", order)), F.min(order)).alias(
            "standing"
        ),
        or_false(F.max(F.when(verb == "INSERT", order)) > F.min(order)).alias(
            "inserts_again"
        ),
    ).filter(F.col("surplus") > 0)


class DumpContents:
    """Parse and validate the ``lines`` of the given ``dumps`` (``dump_id``, ``table_prefix``, ``parts``).

    Each line has ``dump_id``, ``part``, ``line_no`` and ``line``; lines of unlisted dumps are ignored. Every part of
    a dump must be complete. With ``infer_prefixes``, the listed prefix is only a hint and the actual prefix is
    inferred from each dump's tables. Without ``with_rows``, only :attr:`audit` is available and no values are stored.
    Lines that :func:`blocks_to_lines` has flagged as complete statements are parsed without a shuffle.

    ``audit`` has the columns of ``dumps`` plus ``state``. For a ``sound`` dump it also has the number of rows loaded
    into each of the five site tables, the names of its ``other_tables`` and their row count, ``other_rows``.
    """

    def __init__(
        self,
        dumps: DataFrame,
        lines: DataFrame,
        infer_prefixes: bool = False,
        with_rows: bool = True,
    ) -> None:
        statements, dump_stats = _assemble_statements(
            Lookup(dumps.select("dump_id"), ["dump_id"]).narrow(lines)
        )
        statements = materialize(_parse_statements(statements), as_table=True)
        definitions = Lookup(
            _extract_table_definitions(statements, dumps, infer_prefixes),
            ["dump_id", "table"],
        )
        tuples = _tuples(statements, definitions)
        self._tuples = materialize(
            tuples if with_rows else tuples.drop(*MYSQL_TABLE_NAMES), as_table=True
        )
        self._repeated = Lookup(_find_duplicate_keys(self._tuples), _ROW_KEYS)

        table_name = F.col("table_name")
        row_deltas = self._tuples.select(
            "dump_id", table_name, F.lit(1).alias("rows"), "is_wrong"
        ).union(
            self._repeated.table.select(
                "dump_id", table_name, -F.col("surplus"), "inserts_again"
            )
        )
        table_filters = {name: table_name == name for name in MYSQL_TABLE_NAMES} | {
            "other_rows": table_name.isNull()
        }
        count_exprs = (
            sum_or_zero(F.when(condition, F.col("rows"))).alias(name)
            for name, condition in table_filters.items()
        )
        row_counts = row_deltas.groupBy("dump_id").agg(
            F.count_if("is_wrong").alias("faults"), *count_exprs
        )
        table_stats = definitions.table.groupBy("dump_id").agg(
            ((F.count(table_name) > 0) & (F.max("times") == 1)).alias("is_defined"),
            F.sort_array(
                F.collect_list(F.when(table_name.isNull(), F.col("table")))
            ).alias("other_tables"),
        )
        state = (
            F.when(F.col("content_lines") == 0, EMPTY)
            .when(F.col("whole_parts") != F.col("parts"), CUT_OFF)
            .when((F.col("faults") > 0) | ~or_false(F.col("is_defined")), MALFORMED)
            .otherwise(SOUND)
        )
        metric_exprs = (
            F.when(state == SOUND, F.col(name)).alias(name)
            for name in (*MYSQL_TABLE_NAMES, *OTHER_TABLE_METRICS)
        )
        dumps_with_stats = with_totals(dumps, ["dump_id"], dump_stats, row_counts).join(
            table_stats, "dump_id", "left"
        )
        self.audit = dumps_with_stats.select(
            *dumps.columns, state.alias("state"), *metric_exprs
        )

    def tables(self, targets: DataFrame) -> Tables:
        """Return the five site tables of the valid dumps in ``targets``, keyed by target ``site`` and ``env``."""
        installs = Lookup(targets.select("dump_id", *INSTALL_KEYS), ["dump_id"])

        def build_table(name: str) -> DataFrame:
            table_tuples = self._tuples.filter(F.col("table_name") == name).select(
                *_ROW_KEYS, "order", name
            )
            joined = self._repeated.join(
                installs.join(table_tuples, identity=["order"]),
                "left",
                identity=["order"],
                origin=table_tuples,
            )
            return joined.filter(~or_false(F.col("order") != F.col("standing"))).select(
                *INSTALL_KEYS, f"{name}.*"
            )

        return {name: build_table(name) for name in MYSQL_TABLE_NAMES}
