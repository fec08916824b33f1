"""Read an install's database and catalog directly from MySQL, using the snapshot table schemas.

Requires the MySQL JDBC connector on Spark's classpath.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.sources.schemas import (
    DEFAULT_PREFIX,
    MYSQL_COLUMNS,
    MYSQL_TABLE_NAMES,
    TABLES,
)

# The numeric partition column for each table's JDBC read.
_ID_COLUMNS = {
    "wp_posts": "id",
    "wp_postmeta": "meta_id",
    "wp_options": "option_id",
    "wp_users": "id",
    "wp_actions": "action_id",
}
# Columns that MySQL stores under a different name or in another table. A user's role is their first capability.
_DERIVED_COLUMNS = MYSQL_COLUMNS | {
    "user_role": (
        "(SELECT MIN(SUBSTRING_INDEX(SUBSTRING_INDEX(m.meta_value, '\"', 2), '\"', -1)) FROM {prefix}usermeta m"
        " WHERE m.user_id = t.id AND m.meta_key = '{prefix}capabilities')"
    ),
}


@dataclass(frozen=True)
class MySqlInstall:
    """An install whose database is at the JDBC ``url``. ``properties`` holds the user and password."""

    site: str
    env: str
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    prefix: str = DEFAULT_PREFIX

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.prefix, re.ASCII):
            raise ValueError(
                f"a table prefix has only letters, digits and underscores, unlike {self.prefix!r}"
            )

    def table(
        self,
        spark: SparkSession,
        name: str,
        ids_per_task: int = 500_000,
        max_connections: int = 16,
    ) -> DataFrame:
        """Read one of the five database tables, partitioned by ID range, over at most ``max_connections``."""
        mysql_table = self.prefix + MYSQL_TABLE_NAMES[name]
        id_column = _ID_COLUMNS[name]
        columns = (
            f"{_DERIVED_COLUMNS.get(column, column).format(prefix=self.prefix)} AS {column}"
            for column in TABLES[name].own_columns
        )
        bounds = self._query(
            spark,
            f"SELECT MIN({id_column}) AS low, MAX({id_column}) AS high FROM {mysql_table}",
        )
        min_id, max_id = (int(bound or 0) for bound in bounds.first())
        df = self._query(
            spark,
            f"SELECT {', '.join(columns)} FROM {mysql_table} t",
            column=id_column,
            lowerBound=min_id,
            upperBound=max_id + 1,
            numPartitions=min(max_connections, (max_id - min_id) // ids_per_task + 1),
        )
        return self._declared(df, name)

    def table_stats(self, spark: SparkSession) -> DataFrame:
        """Read the catalog statistics for the install's database, including views."""
        columns = ", ".join(
            f"{column} AS {column}" for column in TABLES["table_stats"].own_columns
        )
        query = f"SELECT {columns} FROM information_schema.tables WHERE table_schema = DATABASE()"
        return self._declared(self._query(spark, query), "table_stats")

    def _query(
        self, spark: SparkSession, query: str, **partition_options: str | int
    ) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "zeroDateTimeBehavior": "CONVERT_TO_NULL",
            **self.properties,
        }
        return spark.read.jdbc(
            self.url, f"({query}) AS result", properties=properties, **partition_options
        )

    def _declared(self, df: DataFrame, name: str) -> DataFrame:
        typed_cols = (
            F.col(column).cast(data_type).alias(column)
            for column, data_type in TABLES[name].own_columns.items()
        )
        return df.select(
            F.lit(self.site).alias("site"), F.lit(self.env).alias("env"), *typed_cols
        )
