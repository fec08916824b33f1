"""Extract embedded video IDs from posts, and derive slugs and branch names from post titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.text import branch_name, slug
from fleetwright.operators.posts import extract_embedded_ids
from fleetwright.settings import PROD
from fleetwright.sources.schemas import INSTALL_KEYS
from fleetwright.sources.workspace import Fleet, Source


def embedded_video_ids(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    player: str = "player.clips.example/video/",
    env: str = PROD,
) -> DataFrame:
    """Build a download list of the distinct videos embedded in each post, with the post's URL."""
    return extract_embedded_ids(
        Fleet(spark, source, site).table("wp_posts", env), "post_content", player
    ).select(
        "site",
        F.col("id").alias("post_id"),
        F.col("embedded_id").alias("video_id"),
        F.col("embedded_no").alias("video_no"),
        F.col("guid").alias("source_url"),
    )


def title_slugs(
    spark: SparkSession,
    source: Source,
    *,
    site: str | None = None,
    kind: str = "feature",
) -> DataFrame:
    """Derive a slug and a branch name from each post's title, using the post ID as the ticket number."""
    title = F.col("post_title")
    branch = branch_name(kind, F.col("id"), title).alias("branch_name")
    return (
        Fleet(spark, source, site)
        .table("wp_posts")
        .select(*INSTALL_KEYS, "id", slug(title).alias("slug"), branch)
    )
