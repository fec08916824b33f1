"""Read and set WordPress options across installs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.numbers import or_zero
from fleetwright.functions.text import or_false
from fleetwright.sources.schemas import INSTALL_KEYS


def get_site_urls(options: DataFrame, output_col: str = "url") -> DataFrame:
    """Return each install's ``siteurl`` option as ``output_col``, skipping missing or empty values."""
    has_site_url = (F.col("option_name") == "siteurl") & (F.col("option_value") != "")
    return options.filter(has_site_url).select(
        *INSTALL_KEYS, F.col("option_value").alias(output_col)
    )


def set_option(
    options: DataFrame,
    installs: DataFrame,
    name: str,
    value: str,
    stored_options: DataFrame | None = None,
) -> DataFrame:
    """Upsert an option: update it wherever it exists, and insert it with the next id for ``installs`` that lack it.

    If ``options`` is expensive to compute, pass a table with the same option names and ids as ``stored_options``.
    """
    is_option = F.col("option_name") == name
    updated = options.withColumn(
        "option_value", F.when(is_option, value).otherwise(F.col("option_value"))
    )
    per_install = (options if stored_options is None else stored_options).groupBy(
        *INSTALL_KEYS
    )
    option_stats = per_install.agg(
        F.bool_or(is_option).alias("present"), F.max("option_id").alias("last")
    )
    inserted = (
        installs.select(*INSTALL_KEYS)
        .join(option_stats, list(INSTALL_KEYS), "left")
        .filter(~or_false(F.col("present")))
        .select(
            *INSTALL_KEYS,
            (or_zero("last") + 1).alias("option_id"),
            F.lit(name).alias("option_name"),
            F.lit(value).alias("option_value"),
            F.lit("yes").alias("autoload"),
        )
    )
    return updated.unionByName(inserted, allowMissingColumns=True)


def disable_search_indexing(
    options: DataFrame, installs: DataFrame, stored_options: DataFrame | None = None
) -> DataFrame:
    """Set ``blog_public`` to 0 to discourage search engines from indexing the ``installs``."""
    return set_option(options, installs, "blog_public", "0", stored_options)
