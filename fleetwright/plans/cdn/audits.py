"""Zone audits and reports built from captured CDN API responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.lists import or_empty
from fleetwright.operators import probes, responses, zone_settings, zones
from fleetwright.operators.tables import with_totals
from fleetwright.operators.skew import Lookup
from fleetwright.settings import PROD
from fleetwright.sources.workspace import Fleet, Source


def _load_captures(fleet: Fleet, domain: str | None) -> DataFrame:
    captures_df = fleet.table("cdn_captures")
    return (
        captures_df
        if domain is None
        else zones.filter_captures_by_domain(captures_df, domain)
    )


def cdn_api_results(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each captured API response as a success or error, and quarantine malformed bodies."""
    fleet = Fleet(spark, source)
    captures_df = fleet.table("cdn_captures")
    parsed_df = responses.parse_envelopes(captures_df)
    with fleet.run("cdn_api_results") as run:
        run.save(
            "quarantine",
            parsed_df.filter(~F.col("readable")).select(captures_df.columns).distinct(),
        )
    return parsed_df.select(
        "check_id", "step", "readable", "ok", "error_message", "result_count"
    ).distinct()


def cdn_audit(
    spark: SparkSession, source: Source, *, domain: str | None = None
) -> DataFrame:
    """Audit the latest check of one or all zones against the standard settings and return a verdict per zone.

    A missing or unreadable setting counts as an issue. A zone without 0-RTT or without a cache ruleset
    only gets a warning. Actual and expected values are written to ``findings`` in the run directory.
    """
    fleet = Fleet(spark, source)
    captures_df = _load_captures(fleet, domain)
    # Select the latest checks using only the narrow columns, to avoid shuffling the bodies of older checks.
    settings_df = captures_df.filter(
        (F.col("step") == "settings") & F.col("zone_name").isNotNull()
    )
    latest_lookup = Lookup(
        responses.latest_per_zone(settings_df).select("check_id"), ["check_id"]
    )
    latest_df = responses.pivot_checks(
        latest_lookup.keep(captures_df, ["step"]), "settings", "tiered", "rulesets"
    )
    with fleet.run("cdn_audit", domain=domain) as run:
        findings_df = run.save(
            "findings", zone_settings.audit(latest_df, with_ruleset=True)
        )
    return zone_settings.compute_audit_verdicts(findings_df)


def cdn_zone_check(
    spark: SparkSession, source: Source, *, domain: str | None = None
) -> DataFrame:
    """Summarize each zone's latest check in one row: audit result, cache rule count and cache test result.

    ``caching`` is ``working``, ``potential issues`` or, if the check requested no page, ``not tested``.
    """
    rule_counts_df = cache_rule_inventory(spark, source, domain=domain).select(
        "check_id", "rule_count"
    )
    cache_tests_df = probes.compute_caching_verdicts(
        _load_captures(Fleet(spark, source), domain)
    )
    has_issue = F.col("has_issue")
    caching_status = (
        F.when(has_issue, "potential issues")
        .when(~has_issue, "working")
        .otherwise("not tested")
    )
    audits_df = cdn_audit(spark, source, domain=domain)
    return (
        with_totals(audits_df, ["check_id"], rule_counts_df)
        .join(cache_tests_df, "check_id", "left")
        .select(
            *audits_df.columns,
            "rule_count",
            "page_verdict",
            "asset_verdict",
            caching_status.alias("caching")
        )
    )


def cdn_audit_settings(spark: SparkSession, source: Source) -> DataFrame:
    """List the actual value, expected value and verdict of each standard setting in every check."""
    return zone_settings.audit(
        responses.pivot_checks(
            Fleet(spark, source).table("cdn_captures"), "settings", "tiered"
        )
    )


def cdn_setting_changes(
    spark: SparkSession, source: Source, *, domain: str | None = None
) -> DataFrame:
    """List each zone's setting changes between consecutive successful checks."""
    checks_df = responses.get_successful_checks(
        zones.filter_captures_by_domain(
            Fleet(spark, source).table("cdn_captures"), domain
        ),
        "settings",
    )
    changes_df = zone_settings.detect_setting_changes(checks_df)
    return changes_df.select(
        "check_id", "setting_id", "zone_name", "changed_at", "old_value", "new_value"
    )


def cache_rule_inventory(
    spark: SparkSession, source: Source, *, domain: str | None = None
) -> DataFrame:
    """List each check's cache rules in order, with a warning if it has no cache ruleset."""

    def format_rule(rule: Column) -> Column:
        return F.concat_ws(
            " — ",
            *(
                F.coalesce(rule[name], F.lit("null"))
                for name in ("action", "description")
            )
        )

    rules = responses.result(responses.body_if_successful(F.col("rules")), "rules")[
        "rules"
    ]
    return (
        responses.pivot_checks(
            _load_captures(Fleet(spark, source), domain), "rulesets", "rules"
        )
        .withColumn(
            "ruleset_id",
            responses.cache_ruleset_id(responses.body_if_successful(F.col("rulesets"))),
        )
        .withColumn("warning", F.col("ruleset_id").isNull())
        .withColumn(
            "rules",
            or_empty(F.when(~F.col("warning"), F.transform(rules, format_rule))),
        )
        .select(
            "check_id",
            "zone_name",
            "ruleset_id",
            "warning",
            F.size("rules").alias("rule_count"),
            "rules",
        )
    )


def resolve_zone(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each production site's domain to a zone by exact name, falling back to the first substring match."""
    fleet = Fleet(spark, source)
    installs_df = fleet.table("installs", PROD).select(
        "site", "operator_id", "live_domain"
    )
    matched_df = zones.match_zones(
        installs_df, zones.parse_zone_listings(fleet.table("cdn_captures"))
    )
    return matched_df.select(
        "site", "live_domain", "match_kind", "zone_id", "zone_name"
    )
