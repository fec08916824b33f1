"""Resolve user-entered domains to CDN zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwright.operators import responses
from fleetwright.operators.skew import Lookup
from fleetwright.sources.storage import materialize

_DOMAIN_KEYS = ["operator_id", "live_domain"]


def parse_zone_listings(captures_df: DataFrame) -> DataFrame:
    """Return one row per operator and non-empty ``zone_name``, with the first listing's position and id in ``zone``."""
    listings_df = responses.get_successful_checks(captures_df, "zones").select(
        "operator_id",
        "check_id",
        F.posexplode(responses.result(F.col("zones"), "zones")).alias("place", "item"),
    )
    return (
        listings_df.filter(F.col("item.name") != "")
        .groupBy("operator_id", F.col("item.name").alias("zone_name"))
        .agg(F.min(F.struct("check_id", "place", "item.id")).alias("zone"))
    )


def filter_captures_by_domain(captures_df: DataFrame, domain: str | None) -> DataFrame:
    """Filter captures to the zone that matches ``domain``, or to all named zones if ``domain`` is None.

    An exact name match takes precedence; otherwise the first listed zone whose name contains ``domain`` is used.
    """
    zone_name = F.col("zone_name")
    if domain is None:
        return captures_df.filter(zone_name.isNotNull())
    if captures_df.filter(zone_name == domain).isEmpty():
        candidates_df = (
            parse_zone_listings(captures_df)
            .filter(zone_name.contains(domain))
            .orderBy(zone_name != domain, "zone")
        )
        if not (best_match := domain and candidates_df.first()):
            raise ValueError(f"no zone's name contains {domain!r}")
        domain = best_match.zone_name
    return captures_df.filter(zone_name == domain)


def match_zones(installs_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add ``match_kind``, ``zone_id`` and ``zone_name`` for each install's ``live_domain``.

    An exact match takes precedence; otherwise the first listed zone whose name contains the domain is used.
    To avoid a per-operator cross join of domains and zones, each zone name is exploded into substrings of the
    same lengths as the unmatched domains, which are then equi-joined. Names are short, so the cost is linear.
    """
    zones_df = materialize(zones_df)
    domains_df = (
        installs_df.filter(F.col("live_domain") != "").select(_DOMAIN_KEYS).distinct()
    )
    exact_df = zones_df.withColumn("live_domain", F.col("zone_name"))
    unmatched_lookup = Lookup(
        domains_df.join(exact_df, _DOMAIN_KEYS, "left_anti"), _DOMAIN_KEYS
    )

    lengths_df = unmatched_lookup.table.groupBy("operator_id").agg(
        F.collect_set(F.length("live_domain")).alias("lengths")
    )
    zone_name = F.col("zone_name")
    length = F.col("length")
    substrings_df = (
        Lookup(lengths_df, ["operator_id"])
        .join(zones_df, identity=["zone_name"])
        .withColumn("length", F.explode("lengths"))
        .filter(length < F.length(zone_name))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.length(zone_name) - length + 1))
        )
        .withColumn("live_domain", F.substr(zone_name, F.col("start"), length))
    )
    first_zone_aggs = F.min("zone").alias("zone"), F.min_by(zone_name, "zone").alias(
        "zone_name"
    )
    partial_df = (
        unmatched_lookup.keep(substrings_df, identity=["zone_name"])
        .groupBy(_DOMAIN_KEYS)
        .agg(*first_zone_aggs)
    )

    matches_df = exact_df.unionByName(partial_df).select(
        *_DOMAIN_KEYS, F.col("zone.id").alias("zone_id"), "zone_name"
    )
    match_kind = (
        F.when(zone_name == F.col("live_domain"), "exact")
        .when(zone_name.isNotNull(), "partial")
        .otherwise("none")
    )
    return (
        Lookup(matches_df, _DOMAIN_KEYS)
        .join(installs_df, "left", identity=["site"])
        .withColumn("match_kind", match_kind)
    )
