"""Audit, correct and track changes to CDN zone settings."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.lists import find_first_by_field
from fleetwright.functions.text import (
    or_false,
    string_array_literal,
    string_map_literal,
)
from fleetwright.operators import responses
from fleetwright.operators.ordered import forward_fill
from fleetwright.sources.storage import materialize

OK, WARN, FAIL = "OK", "WARN", "FAIL"

# The standard performance and security settings, with values as strings.
STANDARD_SETTINGS = {
    "always_use_https": "on",
    "http3": "on",
    "early_hints": "on",
    "always_online": "on",
    "websockets": "on",
    "opportunistic_encryption": "on",
    "tls_1_3": "on",
    "automatic_https_rewrites": "on",
    "0rtt": "on",
    "rocket_loader": "off",
    "browser_cache_ttl": "0",
    "ssl": "strict",
    "min_tls_version": "1.2",
    "minify": "css=off html=off js=off",
}
# Standard settings for which the API expects a non-string value.
_TYPED_STANDARDS = {
    "browser_cache_ttl": 0,
    "minify": {"css": "off", "html": "off", "js": "off"},
}
# Tiered caching has its own endpoint, and the cache ruleset is not a zone setting.
TIERED_CACHING = "tiered_caching"
TIERED_STANDARD = "on"
CACHE_RULESET = "cache_ruleset"
# Mismatches on these produce a warning instead of a failure. Not every plan offers 0-RTT.
_ADVISORY_SETTINGS = ("0rtt", CACHE_RULESET)


def build_request_bodies() -> dict[str, str]:
    """Build the JSON request body that applies each standard setting."""
    values = STANDARD_SETTINGS | _TYPED_STANDARDS | {TIERED_CACHING: TIERED_STANDARD}
    return {
        setting_id: json.dumps({"value": value}) for setting_id, value in values.items()
    }


def _find_setting(settings_col: str, setting_id: Column) -> Column:
    return find_first_by_field(F.col(settings_col), "setting_id", setting_id)


def _build_finding(
    setting_id: Column | str, actual: Column, expected: Column | str
) -> Column:
    return F.struct(
        F.lit(setting_id).alias("setting_id"),
        actual.alias("actual"),
        F.lit(expected).alias("expected"),
    )


def audit(
    checks_df: DataFrame,
    standards: Mapping[str, str] = STANDARD_SETTINGS,
    with_ruleset: bool = False,
) -> DataFrame:
    """Return one finding per check and standard setting, with ``actual``, ``expected`` and ``verdict`` columns.

    ``checks_df`` needs the ``settings`` and ``tiered`` response bodies, plus ``rulesets`` if ``with_ruleset`` is set.
    """
    tiered_value = responses.result(
        responses.body_if_successful(F.col("tiered")), "tiered"
    )["value"]
    extra_findings = [
        _build_finding(
            TIERED_CACHING, F.coalesce(tiered_value, F.lit("unknown")), TIERED_STANDARD
        )
    ]
    if with_ruleset:
        has_ruleset = (
            F.size(
                responses.cache_rulesets(
                    responses.body_if_successful(F.col("rulesets"))
                )
            )
            > 0
        )
        extra_findings.append(
            _build_finding(
                CACHE_RULESET,
                F.when(has_ruleset, "present").otherwise("missing"),
                "present",
            )
        )
    findings = F.zip_with(
        string_array_literal(standards),
        string_array_literal(standards.values()),
        lambda setting_id, expected: _build_finding(
            setting_id, _find_setting("values", setting_id)["value"], expected
        ),
    )
    verdict = (
        F.when(F.col("actual") == F.col("expected"), OK)
        .when(F.col("setting_id").isin(*_ADVISORY_SETTINGS), WARN)
        .otherwise(FAIL)
    )
    return (
        checks_df.withColumn(
            "values",
            responses.parse_setting_values(
                responses.body_if_successful(F.col("settings"))
            ),
        )
        .select(
            "check_id",
            "zone_name",
            F.inline(F.concat(findings, F.array(*extra_findings))),
        )
        .select(
            "check_id",
            "setting_id",
            "zone_name",
            "actual",
            "expected",
            verdict.alias("verdict"),
        )
    )


def compute_audit_verdicts(findings_df: DataFrame) -> DataFrame:
    """Count ``issues`` and ``warnings`` per check. A check passes if it has no issues, regardless of warnings."""
    counts_df = findings_df.groupBy("zone_name", "check_id").agg(
        F.count_if(F.col("verdict") == FAIL).cast("int").alias("issues"),
        F.count_if(F.col("verdict") == WARN).cast("int").alias("warnings"),
    )
    return counts_df.withColumn(
        "verdict", F.when(F.col("issues") == 0, "PASS").otherwise(FAIL)
    )


def merge_standards(
    checks_df: DataFrame, standards: Mapping[str, str] = STANDARD_SETTINGS
) -> DataFrame:
    """Merge the standards into each zone's successful ``settings`` response and record the ``action`` per setting.

    A non-editable setting is marked ``refused`` and keeps its value; the other changes still apply.
    """
    setting_id = F.col("setting_id")
    current = F.col("found")
    action = F.col("action")
    target = F.try_element_at(string_map_literal(standards), setting_id)
    merge_action = (
        F.when(target.isNull(), "untouched")
        .when(current.isNull(), "inserted")
        .when(current["value"] == target, "unchanged")
        .when(or_false(~current["editable"]), "refused")
        .otherwise("updated")
    )
    return (
        checks_df.select(
            "zone_name",
            "check_id",
            responses.parse_setting_values(F.col("settings")).alias("values"),
        )
        .withColumn(
            "setting_id",
            F.explode(
                F.array_union("values.setting_id", string_array_literal(standards))
            ),
        )
        .withColumn("found", _find_setting("values", setting_id))
        .withColumn("action", merge_action)
        .select(
            "zone_name",
            "setting_id",
            current["value"].alias("old_value"),
            F.when(action.isin("inserted", "updated"), target)
            .otherwise(current["value"])
            .alias("new_value"),
            "action",
            "check_id",
        )
    )


def detect_setting_changes(checks_df: DataFrame) -> DataFrame:
    """Return the settings whose value changed between a zone's consecutive successful ``settings`` responses."""
    values = responses.parse_setting_values(F.col("settings")).alias("values")
    history_df = materialize(
        checks_df.select("zone_name", "captured_at", "check_id", values)
    )
    with_previous_df = forward_fill(
        history_df, ["zone_name"], ["captured_at", "check_id"], "values", "previous"
    )
    comparisons = F.transform(
        F.array_union("previous.setting_id", "values.setting_id"),
        lambda setting_id: F.struct(
            setting_id.alias("setting_id"),
            _find_setting("previous", setting_id)["value"].alias("old_value"),
            _find_setting("values", setting_id)["value"].alias("new_value"),
        ),
    )
    changes = F.filter(
        comparisons,
        lambda setting: ~setting["old_value"].eqNullSafe(setting["new_value"]),
    )
    changed_df = with_previous_df.filter(F.col("previous") != F.col("values"))
    return changed_df.select(
        "check_id",
        "zone_name",
        F.col("captured_at").alias("changed_at"),
        F.inline(changes),
    )
