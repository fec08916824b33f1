"""Audit and correct CDN zones, and validate their traffic against the cache rules."""

from fleetwright.plans.cdn.audits import (
    cache_rule_inventory,
    cdn_api_results,
    cdn_audit,
    cdn_audit_settings,
    cdn_setting_changes,
    cdn_zone_check,
    resolve_zone,
)
from fleetwright.plans.cdn.cache_tests import (
    cache_header_test,
    cache_probe_pairs,
    static_asset_urls,
)
from fleetwright.plans.cdn.hit_model import cache_hit_model, unexpected_cache_misses
from fleetwright.plans.cdn.optimise import cdn_optimise, cdn_ruleset_upsert
from fleetwright.plans.cdn.traffic import (
    approx_cached_urls,
    cache_policy,
    cache_policy_compliance,
    cache_rule_conflicts,
    redirect_chains,
    zone_rule_evaluation,
)

__all__ = [
    "approx_cached_urls",
    "cache_header_test",
    "cache_hit_model",
    "cache_policy",
    "cache_policy_compliance",
    "cache_probe_pairs",
    "cache_rule_conflicts",
    "cache_rule_inventory",
    "cdn_api_results",
    "cdn_audit",
    "cdn_audit_settings",
    "cdn_optimise",
    "cdn_ruleset_upsert",
    "cdn_setting_changes",
    "cdn_zone_check",
    "redirect_chains",
    "resolve_zone",
    "static_asset_urls",
    "unexpected_cache_misses",
    "zone_rule_evaluation",
]
