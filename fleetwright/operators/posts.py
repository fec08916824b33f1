"""Count posts and extract embedded ids from their content."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.sources.schemas import INSTALL_KEYS


def count_listed_posts(posts: DataFrame) -> DataFrame:
    """Count the ``posts`` in each install's post list, which excludes pages, trashed posts and auto-drafts."""
    is_listed = (F.col("post_type") == "post") & ~F.col("post_status").isin(
        "trash", "auto-draft"
    )
    return (
        posts.filter(is_listed).groupBy(*INSTALL_KEYS).agg(F.count("*").alias("posts"))
    )


def extract_embedded_ids(df: DataFrame, text_col: str, url_prefix: str) -> DataFrame:
    """Return one row per distinct numeric id that follows the literal ``url_prefix`` in ``text_col``.

    ``embedded_id`` holds the id, and ``embedded_no`` numbers a row's ids from 1 in lexicographic order. Both
    are computed per input row, without a shuffle.
    """
    ids = F.regexp_extract_all(text_col, F.lit(f"{re.escape(url_prefix)}([0-9]+)"))
    return (
        df.filter(F.col(text_col).contains(url_prefix))
        .select(
            "*",
            F.posexplode(F.sort_array(F.array_distinct(ids))).alias(
                "embedded_no", "embedded_id"
            ),
        )
        .withColumn("embedded_no", F.col("embedded_no") + 1)
    )
