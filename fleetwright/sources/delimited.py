"""Read and write TSV with one row per line, preserving empty fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.text import escape, unescape

_ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}


def to_tsv_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as one TSV line. Nulls are written as empty fields."""
    fields = (
        escape(F.coalesce(F.col(name).cast("string"), F.lit("")), _ESCAPES)
        for name in df.columns
    )
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def read_tsv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read TSV lines into string columns. Missing trailing fields become empty strings."""
    fields_df = spark.read.text(path).select(F.split("value", "\t").alias("fields"))
    return fields_df.select(
        *(
            unescape(F.coalesce(F.get("fields", index), F.lit("")), _ESCAPES).alias(
                name
            )
            for index, name in enumerate(columns)
        )
    )
