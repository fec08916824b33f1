"""Write directories of SQL dump files in ``mysqldump`` format and read their raw text.

A directory contains one ``<site>.sql`` per site, with the site name URL-encoded. A large site may be split into
parts named ``<site>@<n>of<total>.sql``. The first part creates the tables, and each ends with the closing comment.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.text import (
    escape,
    concat_strings,
    or_default,
    string_array_literal,
)
from fleetwright.operators.skew import SALT, SALT_BUCKETS, HotKeys
from fleetwright.operators.tables import union_all
from fleetwright.sources.file_trees import list_files
from fleetwright.sources.schemas import (
    DEFAULT_PREFIX,
    MYSQL_COLUMNS,
    MYSQL_TABLE_NAMES,
    TABLES,
)
from fleetwright.sources.text_files import read_blocks

CLOSING_COMMENT = "-- Dump completed"

_HEADER = "-- MySQL dump\n/*!40101 SET NAMES utf8mb4 */;\n"
# Spark types that have a different name in MySQL, and the longest string type MySQL can use as a key.
_MYSQL_TYPES = {"STRING": "LONGTEXT", "TIMESTAMP_NTZ": "DATETIME(6)"}
_MYSQL_KEY_TEXT = "VARCHAR(191)"
# Control characters that MySQL escapes in string literals as a backslash followed by a letter.
_CONTROL_ESCAPES = {"\n": "n", "\r": "r", "\0": "0", "\x1a": "Z"}
# No more rows are added to a statement once it reaches this size, keeping it well below MySQL's packet limit.
_STATEMENT_BYTES = 1024**2
_FILE_NAME_PATTERN = (
    r"^((?:[^@%/]|%[0-9A-Fa-f]{2})+?)(?:@([0-9]{1,9})of([0-9]{1,9}))?\.sql\z"
)


def _to_sql_literal(column: str, data_type: str) -> Column:
    text = F.col(column).cast("string")
    if data_type == "STRING":
        text = escape(text, {"'": "'"})
    return F.coalesce(
        text if data_type in ("BIGINT", "INT") else concat_strings("'", text, "'"),
        F.lit("NULL"),
    )


def _to_values_tuple(table: str) -> Column:
    values = (
        _to_sql_literal(name, data_type)
        for name, data_type in TABLES[table].own_columns.items()
    )
    return concat_strings("(", F.concat_ws(",", *values), ")")


def _quote_column(column: str) -> str:
    return f"`{MYSQL_COLUMNS.get(column, column)}`"


def _insert_prefix(table: str) -> str:
    column_list = ", ".join(map(_quote_column, TABLES[table].own_columns))
    return f"INSERT INTO `{DEFAULT_PREFIX}{MYSQL_TABLE_NAMES[table]}` ({column_list}) VALUES "


def _table_ddl(table: str) -> str:
    primary_key = TABLES[table].key[-1]
    quoted_name = f"`{DEFAULT_PREFIX}{MYSQL_TABLE_NAMES[table]}`"
    types = {
        column: _MYSQL_TYPES.get(data_type, data_type)
        for column, data_type in TABLES[table].own_columns.items()
    }
    types[primary_key] = (
        types[primary_key].replace(_MYSQL_TYPES["STRING"], _MYSQL_KEY_TEXT)
        + " PRIMARY KEY"
    )
    column_defs = ",\n".join(
        f"  {_quote_column(column)} {data_type}" for column, data_type in types.items()
    )
    return f"DROP TABLE IF EXISTS {quoted_name};\nCREATE TABLE {quoted_name} (\n{column_defs}\n);\n"


def _concat_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate ``text`` into statement-sized chunks within each batch, grouping by all other columns.

    Control characters only occur inside string literals, so they are escaped here, once per statement.
    """
    for batch in batches:
        group_keys = batch.schema.names[:-1]
        statement_ids = pc.divide(
            pc.cumulative_sum(pc.binary_length(batch["text"]).cast(pa.int64())),
            _STATEMENT_BYTES,
        )
        arrow_table = pa.table(batch).append_column("statement", statement_ids)
        grouped = arrow_table.group_by(
            [*group_keys, "statement"], use_threads=False
        ).aggregate([("text", "list")])
        texts = pc.binary_join(grouped["text_list"], pa.scalar(",", batch["text"].type))
        for character, letter in _CONTROL_ESCAPES.items():
            texts = pc.replace_substring(texts, character, "\\" + letter)
        yield from grouped.select(group_keys).append_column("text", texts).to_batches()


def build_dump_chunks(tables: Mapping[str, DataFrame], sites: DataFrame) -> DataFrame:
    """Build one environment's dump files as chunks for ``write_files``, each tagged with its ``site``.

    ``sites`` lists the sites that have rows in ``tables``. Sites that are hot keys are split into parts. Rows are
    combined into statements map-side, so the shuffle moves and sorts a small number of large records.
    """
    hot_keys = HotKeys(union_all(df.select("site") for df in tables.values()), ["site"])
    values_df = union_all(
        hot_keys.split(df, TABLES[table].key).select(
            "site",
            SALT,
            SALT_BUCKETS,
            F.lit(position).alias("position"),
            _to_values_tuple(table).alias("text"),
        )
        for position, (table, df) in enumerate(tables.items(), 1)
    )
    insert_prefix = F.element_at(
        string_array_literal(map(_insert_prefix, tables)), F.col("position")
    )
    statements = values_df.mapInArrow(_concat_rows, values_df.schema).withColumn(
        "text", concat_strings(insert_prefix, F.col("text"), ";\n")
    )
    header = F.when(
        F.col(SALT) == 0, _HEADER + "".join(map(_table_ddl, tables))
    ).otherwise(_HEADER)
    header_and_footer = F.array(
        F.struct(F.lit(0).alias("position"), header.alias("text")),
        F.struct(
            F.lit(len(tables) + 1).alias("position"),
            F.lit(CLOSING_COMMENT + "\n").alias("text"),
        ),
    )
    chunks = statements.unionByName(
        hot_keys.replicate(sites.select("site")).select(
            "*", F.inline(header_and_footer)
        )
    )
    part_suffix = F.when(
        F.col(SALT_BUCKETS) > 1,
        F.format_string("@%dof%d", F.col(SALT) + 1, SALT_BUCKETS),
    ).otherwise("")
    return chunks.select(
        "site",
        dump_file_name(F.col("site"), part_suffix).alias("path"),
        "position",
        "text",
    )


def dump_file_name(site: Column, part_suffix: Column | str = "") -> Column:
    """Build a site's dump file name, percent-encoding a leading dot or underscore so that the file is not hidden."""
    encoded_site = F.regexp_replace(
        F.regexp_replace(F.url_encode(site), r"^\.", "%2E"), "^_", "%5F"
    )
    return concat_strings(encoded_site, part_suffix, ".sql")


def _parse_file_site(path: Column) -> Column:
    return F.try_url_decode(F.regexp_extract(path, _FILE_NAME_PATTERN, 1))


def _parse_file_number(path: Column, group_index: int) -> Column:
    return or_default(
        F.regexp_extract(path, _FILE_NAME_PATTERN, group_index), "1"
    ).cast("int")


def list_dumps(
    spark: SparkSession, dump_dir: str, site: str | None = None
) -> DataFrame:
    """List the ``path`` and ``size`` of the dump files in ``dump_dir``, optionally filtered to one site."""
    path = F.col("path")
    dump_files = (
        list_files(spark, dump_dir)
        .filter(path.rlike(_FILE_NAME_PATTERN))
        .select(path, "size")
    )
    return (
        dump_files
        if site is None
        else dump_files.filter(_parse_file_site(path) == site)
    )


def summarise_dump_files(dump_files: DataFrame) -> DataFrame:
    """Return each site's ``dump_id``, number of ``files``, total ``dump_bytes`` and expected number of ``parts``."""
    path, file_count = F.col("path"), F.count("*")
    by_site = dump_files.groupBy(_parse_file_site(path).alias("site"))
    expected_parts = F.greatest(F.max(_parse_file_number(path, 3)), file_count).alias(
        "parts"
    )
    site_totals = by_site.agg(
        file_count.alias("files"), F.sum("size").alias("dump_bytes"), expected_parts
    )
    return site_totals.withColumn("dump_id", F.xxhash64("site"))


def read_dump_blocks(dump_files: DataFrame, dump_dir: str) -> DataFrame:
    """Read dump files as line-aligned ``text`` blocks, each with its ``dump_id``, ``part`` and ``start`` offset."""
    path = F.col("path")
    blocks = read_blocks(dump_files, dump_dir)
    return blocks.select(
        F.xxhash64(_parse_file_site(path)).alias("dump_id"),
        _parse_file_number(path, 2).alias("part"),
        "start",
        "text",
    )
