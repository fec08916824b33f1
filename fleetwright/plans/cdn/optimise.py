"""Apply the standard settings and cache rules to CDN zones.

The jobs maintain the ``cdn_settings`` and ``cdn_rules`` tables and write out the API requests without sending them.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwright.functions.text import concat_strings, string_map_literal
from fleetwright.functions.times import timestamp_literal
from fleetwright.operators import responses
from fleetwright.operators.cache_rules import STANDARD_RULES, rule_list
from fleetwright.operators.zone_settings import (
    TIERED_CACHING,
    TIERED_STANDARD,
    merge_standards,
    build_request_bodies,
)
from fleetwright.operators.zones import filter_captures_by_domain
from fleetwright.sources.runs import Run, VerificationError
from fleetwright.sources.schemas import TABLES
from fleetwright.sources.workspace import Fleet, Source

# Fields sent along with the name when creating the cache ruleset. An update sends only the rules.
_NEW_RULESET = {"kind": "zone", "phase": responses.CACHE_PHASE}
# The tiered caching and purge endpoints, and the request body that purges a zone's entire cache.
_TIERED_PATH = "argo/tiered_caching"
_PURGE_PATH = "purge_cache"
_PURGE_BODY = {"purge_everything": True}


def _latest_successful(fleet: Fleet, step: str, domain: str | None) -> DataFrame:
    captures = filter_captures_by_domain(fleet.table("cdn_captures"), domain)
    return responses.latest_per_zone(responses.get_successful_checks(captures, step))


def _stage_zone_overwrite(run: Run, table: str, df: DataFrame) -> DataFrame:
    """Stage ``table``, overwriting all rows of the zones in ``df`` and preserving the other zones."""
    other_zones = run.fleet.table(table).join(
        df.select("zone_name").distinct(), "zone_name", "left_anti"
    )
    return run.stage(
        {table: other_zones.unionByName(df.select(*TABLES[table].columns))}
    )[table]


def _with_tiered_caching(merged: DataFrame) -> DataFrame:
    setting = {
        "setting_id": F.lit(TIERED_CACHING),
        "new_value": F.lit(TIERED_STANDARD),
        "action": F.lit("set"),
    }
    tiered = merged.select("zone_name", "check_id").distinct().withColumns(setting)
    return merged.filter(F.col("setting_id") != TIERED_CACHING).unionByName(
        tiered, allowMissingColumns=True
    )


def _filter_pending_changes(fleet: Fleet, changes: DataFrame) -> DataFrame:
    """Filter out changes already stored by an earlier run, unless a later capture shows drift.

    Each change is derived from its check's capture, except for tiered caching, which the check may not have queried.
    """
    stored = fleet.table("cdn_settings").select(
        "zone_name", "setting_id", F.col("check_id").alias("stored_check")
    )
    tiered = responses.get_successful_checks(fleet.table("cdn_captures"), "tiered")
    is_off = responses.result(F.col("tiered"), "tiered")["value"] != TIERED_STANDARD
    is_newer_check = F.col("check_id") != F.col("stored_check")
    has_drifted = is_newer_check & (
        (F.col("setting_id") != TIERED_CACHING) | F.col("off")
    )
    return (
        changes.join(stored, ["zone_name", "setting_id"], "left")
        .join(tiered.select("check_id", is_off.alias("off")), "check_id", "left")
        .filter(F.col("stored_check").isNull() | has_drifted)
        .select(changes.columns)
    )


def _build_setting_requests(changes: DataFrame, purge: bool) -> DataFrame:
    """Build the API requests for ``changes``, to be sent in ``step`` order. Each ``path`` is relative to the zone."""
    setting_id = F.col("setting_id")
    path = F.when(setting_id == TIERED_CACHING, _TIERED_PATH).otherwise(
        concat_strings("settings/", setting_id)
    )
    body = F.element_at(string_map_literal(build_request_bodies()), setting_id)
    allowed_changes = changes.filter(F.col("action") != "refused")
    patches = allowed_changes.select("zone_name", F.lit(1), F.lit("PATCH"), path, body)
    zones = allowed_changes.filter(F.lit(purge)).select("zone_name").distinct()
    purges = zones.select(
        "zone_name",
        F.lit(2),
        F.lit("POST"),
        F.lit(_PURGE_PATH),
        F.lit(json.dumps(_PURGE_BODY)),
    )
    return patches.union(purges).toDF("zone_name", "step", "method", "path", "body")


def cdn_optimise(
    spark: SparkSession,
    source: Source,
    *,
    domain: str | None = None,
    keep_cache: bool = False,
) -> DataFrame:
    """Merge the standard settings into the latest captured settings of one zone or all zones.

    A non-editable setting is marked as refused without blocking the others. Tiered caching is recorded as
    enabled. The merged table is read back and verified, and changes and refusals go to a timestamped log. The
    API calls are written as ``requests``, ending with a full purge per zone unless ``keep_cache`` is set.
    Changes stored by an earlier run are not logged or requested again, unless a later capture shows drift.
    """
    fleet = Fleet(spark, source)
    with fleet.run("cdn_optimise", domain=domain, keep_cache=keep_cache) as run:
        report = run.save(
            "report", merge_standards(_latest_successful(fleet, "settings", domain))
        )
        merged = _with_tiered_caching(report)
        expected = merged.select(
            "zone_name",
            "setting_id",
            F.col("new_value").alias("setting_value"),
            "check_id",
        )
        if missing := expected.subtract(
            _stage_zone_overwrite(run, "cdn_settings", expected)
        ).first():
            raise VerificationError(
                f"{missing.zone_name}: {missing.setting_id} was not stored as {missing.setting_value}"
            )
        changes = _filter_pending_changes(
            fleet, merged.filter(~F.col("action").isin("untouched", "unchanged"))
        ).drop("check_id")
        timestamped = changes.withColumn(
            "changed_at", timestamp_literal(fleet.settings.as_of)
        )
        change_log = run.save(f"change_log-{fleet.settings.stamp}", timestamped)
        run.save("requests", _build_setting_requests(change_log, purge=not keep_cache))
    return report.drop("check_id")


def cdn_ruleset_upsert(
    spark: SparkSession, source: Source, *, domain: str | None = None
) -> DataFrame:
    """Upsert the cache ruleset of one zone or all zones, replacing any existing rules with the four standard ones.

    The HTTP method and JSON body for each zone are written as ``requests`` in the run directory.
    """
    fleet = Fleet(spark, source)
    is_new = F.col("ruleset_id").isNull()
    rules_body = {"rules": [rule.as_request() for rule in STANDARD_RULES]}
    create_body = (
        {"name": fleet.settings.cache_ruleset_name} | _NEW_RULESET | rules_body
    )
    request_columns = {
        "action": F.when(is_new, "create").otherwise("update"),
        "method": F.when(is_new, "POST").otherwise("PUT"),
        "body": F.when(is_new, json.dumps(create_body)).otherwise(
            json.dumps(rules_body)
        ),
    }
    rulesets = _latest_successful(fleet, "rulesets", domain).select(
        "zone_name", responses.cache_ruleset_id(F.col("rulesets")).alias("ruleset_id")
    )
    with fleet.run("cdn_ruleset_upsert", domain=domain) as run:
        requests = run.save("requests", rulesets.withColumns(request_columns))
        zone_rules = requests.select(
            "zone_name", "action", "ruleset_id", F.inline(rule_list())
        )
        _stage_zone_overwrite(run, "cdn_rules", zone_rules)
    return zone_rules.select(
        "zone_name",
        "rule_no",
        "action",
        "ruleset_id",
        "expression",
        "cacheable",
        "edge_ttl",
        "browser_ttl",
    )
