"""Tests for CDN job outputs and for CDN results that cannot be expressed in SQL."""

import json
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from statistics import mean

import pytest

from fleetwright import Fleet, Workspace
from fleetwright.operators.cache_rules import STANDARD_RULES
from fleetwright.operators.skew import HOT_KEY_ROWS
from fleetwright.operators.zone_settings import STANDARD_SETTINGS
from fleetwright.plans import cdn
from fleetwright.plans.cdn.hit_model import score_requests
from fleetwright.plans.training import load_model
from tests.support import (
    NOW,
    as_dict,
    as_multiset,
    interrupted_at,
    output,
    list_output_folders,
    session_settings,
    read_snapshot_rows,
    connect_duckdb,
    make_success_response,
    write_rows,
)


@pytest.fixture
def two_zones(workspace):
    settings = [
        {"id": "ssl", "value": "full", "editable": False},
        {"id": "http3", "value": "off"},
        {"id": "own"},
    ]
    ruleset = {"id": "r1", "phase": "http_request_cache_settings"}
    return workspace(
        cdn_captures=[
            {
                "check_id": 1,
                "zone_name": "a.test",
                "step": "settings",
                "body": make_success_response(settings),
            },
            {
                "check_id": 1,
                "zone_name": "a.test",
                "step": "rulesets",
                "body": make_success_response([ruleset]),
            },
            {
                "check_id": 1,
                "zone_name": "a.test",
                "step": "tiered",
                "body": make_success_response({"value": "on"})[:-1],
            },
            {
                "check_id": 2,
                "zone_name": "b.test",
                "step": "settings",
                "body": make_success_response([]),
            },
            {
                "check_id": 2,
                "zone_name": "b.test",
                "step": "rulesets",
                "body": make_success_response([]),
            },
        ]
    )


def test_single_zone_audit_writes_findings(spark, two_zones):
    assert as_multiset(cdn.cdn_audit(spark, two_zones, domain="a.test")) == as_multiset(
        [("a.test", 1, 14, 1, "FAIL")]
    )
    findings = {
        row.setting_id: row[3:]
        for row in output(spark, two_zones, "findings").collect()
    }
    assert findings["ssl"] == ("full", "strict", "FAIL")
    assert findings["tiered_caching"] == ("unknown", "on", "FAIL")
    assert findings["cache_ruleset"] == ("present", "present", "OK")


def test_partial_domain_resolves_to_first_matching_zone(spark, workspace):
    names = ["www.shop.test", "shop.test"]
    listing = {
        "step": "zones",
        "zone_name": None,
        "body": make_success_response([{"id": name, "name": name} for name in names]),
    }
    checks = [
        {"zone_name": name, "step": "settings", "body": make_success_response([])}
        for name in reversed(names)
    ]
    fleet = workspace(cdn_captures=[listing, *checks])
    for domain, expected_zone in {
        "shop": "www.shop.test",
        "shop.test": "shop.test",
    }.items():
        assert as_dict(
            cdn.cdn_zone_check(spark, fleet, domain=domain), "zone_name", "caching"
        ) == {expected_zone: "not tested"}
    for domain in "blog", "":
        with pytest.raises(ValueError, match="no zone"):
            cdn.cdn_optimise(spark, fleet, domain=domain)


def test_empty_domain_does_not_match_empty_zone_name(spark, workspace):
    listing = {
        "step": "zones",
        "body": make_success_response(
            [{"id": "a", "name": ""}, {"id": "b", "name": "b.test"}]
        ),
    }
    fleet = workspace(
        installs=[{"env": "prod", "live_domain": ""}], cdn_captures=[listing]
    )
    assert as_multiset(cdn.resolve_zone(spark, fleet)) == as_multiset(
        [("shop", "", "none", None, None)]
    )


def test_numeric_settings_preserve_original_formatting(spark, workspace):
    body = '{"success": true, "result": [{"id": "min_tls_version", "value" : 1.20}, {"value": 0, "id": "ssl"}]}'
    findings_df = cdn.cdn_audit_settings(
        spark, workspace(cdn_captures=[{"step": "settings", "body": body}])
    )
    actual = as_dict(findings_df, "setting_id", "actual")
    assert (actual["min_tls_version"], actual["ssl"]) == ("1.20", "0")


def test_malformed_response_bodies_are_quarantined(spark, two_zones):
    cdn.cdn_api_results(spark, two_zones)
    assert as_dict(output(spark, two_zones, "quarantine"), "check_id", "step") == {
        1: "tiered"
    }


def test_merged_settings_are_stored_per_zone(spark, two_zones):
    def read_settings(zone):
        settings_df = (
            Fleet(spark, two_zones)
            .table("cdn_settings")
            .filter(f"zone_name = '{zone}'")
        )
        return as_dict(settings_df, "setting_id", "setting_value")

    standard = STANDARD_SETTINGS | {"tiered_caching": "on"}
    cdn.cdn_optimise(spark, two_zones, domain="a.test")
    log = {
        row.setting_id: row[2:]
        for row in output(spark, two_zones, "change_log-20250115_000000").collect()
    }
    assert (log["ssl"], log["http3"]) == (
        ("full", "full", "refused", NOW),
        ("off", "on", "updated", NOW),
    )
    assert "own" not in log and read_settings("b.test") == {}
    for domain in "b.test", None:
        cdn.cdn_optimise(spark, two_zones, domain=domain)
        assert (read_settings("a.test"), read_settings("b.test")) == (
            standard | {"ssl": "full", "own": None},
            standard,
        )


def test_merge_is_idempotent_until_newer_capture_shows_drift(spark, two_zones):
    def read_latest_output(name):
        return spark.read.parquet(list_output_folders(two_zones, name)[-1])

    first_result = as_multiset(cdn.cdn_optimise(spark, two_zones))
    assert as_multiset(cdn.cdn_optimise(spark, two_zones)) == first_result
    assert (
        read_latest_output("change_log-*").isEmpty()
        and read_latest_output("requests").isEmpty()
    )

    drifted = [
        {"id": name, "value": value}
        for name, value in (STANDARD_SETTINGS | {"http3": "off"}).items()
    ]
    capture = {
        "check_id": 3,
        "zone_name": "b.test",
        "step": "settings",
        "body": make_success_response(drifted),
    }
    write_rows(
        Path(two_zones.data_dir) / "cdn_captures.parquet" / "later.parquet",
        "cdn_captures",
        [capture],
    )
    cdn.cdn_optimise(spark, two_zones)
    assert as_dict(read_latest_output("requests"), "path", "zone_name") == {
        "settings/http3": "b.test",
        "purge_cache": "b.test",
    }


def test_restart_with_keep_cache_emits_no_purge_request(spark, two_zones):
    with interrupted_at("requests"):
        cdn.cdn_optimise(spark, two_zones)
    cdn.cdn_optimise(spark, two_zones, keep_cache=True)
    assert len(list_output_folders(two_zones, "report")) == 2
    assert output(spark, two_zones, "requests").filter("step = 2").isEmpty()


@pytest.mark.parametrize("keep_cache", [False, True])
def test_api_requests_skip_read_only_settings_and_end_with_optional_purge(
    spark, two_zones, keep_cache
):
    cdn.cdn_optimise(spark, two_zones, domain="a.test", keep_cache=keep_cache)
    requests_df = output(spark, two_zones, "requests")
    bodies = {
        path: json.loads(body)
        for path, body in as_dict(
            requests_df.filter("step = 1"), "path", "body"
        ).items()
    }
    assert len(bodies) == 14 and "settings/ssl" not in bodies
    assert bodies["settings/http3"] == bodies["argo/tiered_caching"] == {"value": "on"}
    assert bodies["settings/browser_cache_ttl"] == {"value": 0}
    assert bodies["settings/minify"] == {
        "value": {"css": "off", "html": "off", "js": "off"}
    }
    assert as_dict(requests_df.filter("step = 2"), "path", "method") == (
        {} if keep_cache else {"purge_cache": "POST"}
    )


def test_only_new_rulesets_include_name_kind_and_phase(spark, two_zones):
    cdn.cdn_ruleset_upsert(spark, two_zones)
    bodies = as_dict(output(spark, two_zones, "requests"), "method", "body")
    update_body = json.loads(bodies["PUT"])
    create_body = json.loads(bodies["POST"])
    assert list(update_body) == ["rules"] and list(create_body) == [
        "name",
        "kind",
        "phase",
        "rules",
    ]
    assert update_body["rules"] == create_body["rules"] and update_body["rules"][1][
        "action_parameters"
    ] == {"cache": False}

    cdn.cdn_ruleset_upsert(spark, two_zones, domain="a.test")
    rules_df = Fleet(spark, two_zones).table("cdn_rules").select("zone_name", "rule_no")
    assert as_multiset(rules_df) == as_multiset(
        (zone, rule_no) for zone in ("a.test", "b.test") for rule_no in range(1, 5)
    )


def test_installed_standard_rules_match_cache_policy(spark, workspace, odd_dir):
    rules_body = make_success_response(
        {"rules": [rule.as_request() for rule in STANDARD_RULES]}
    )
    overrides = {"zone_name": "shop.example", "requested_at": NOW}
    requests = [row | overrides for row in read_snapshot_rows(odd_dir, "edge_requests")]
    fleet = workspace(
        cdn_captures=[{"step": "rules", "body": rules_body}], edge_requests=requests
    )
    columns = ["request_id", "rule_no", "edge_ttl"]
    actual_df = cdn.zone_rule_evaluation(spark, fleet)
    expected_df = cdn.cache_policy(spark, fleet)
    assert as_multiset(actual_df.select(columns)) == as_multiset(
        expected_df.select(columns)
    )


def test_precedence_resolves_overlapping_rules(spark, workspace):
    fleet = workspace(edge_requests=[{"path": "/wp-content/uploads/a.jpg"}])
    assert (
        cdn.cache_policy(spark, fleet, precedence="first").first().browser_ttl == 604800
    )
    assert (
        cdn.cache_policy(spark, fleet, precedence="last").first().browser_ttl == 2592000
    )
    with pytest.raises(ValueError):
        cdn.cache_policy(spark, fleet, precedence="best")


@pytest.mark.parametrize(
    "hot_key_rows", ["1000000", "10000"], ids=["whole zones", "split zones"]
)
def test_approx_url_counts_are_close_to_exact_counts(
    spark, workspace, odd_dir, hot_key_rows
):
    hot_zone_requests = [
        {
            "path": f"/{n // 3}",
            "query_string": f"{n % 2}",
            "cache_status": "hit"[: n % 4],
        }
        for n in range(90_000)
    ]
    fleet = workspace(
        edge_requests=hot_zone_requests
        + read_snapshot_rows(odd_dir, "edge_requests")
        + [{"zone_name": "x", "path": ""}]
    )
    urls = defaultdict(set)
    cached_urls = defaultdict(set)
    for row in read_snapshot_rows(fleet.data_dir, "edge_requests"):
        if row["path"] is not None:
            for urls_by_zone in (
                (urls, cached_urls)
                if row["cache_status"] in ("HIT", "hit")
                else (urls,)
            ):
                urls_by_zone[row["zone_name"]].add(
                    (row["path"], row["query_string"] or "")
                )

    with session_settings(spark, {HOT_KEY_ROWS: hot_key_rows}):
        rows = cdn.approx_cached_urls(spark, fleet).collect()
    assert sorted(row.zone_name for row in rows) == sorted(urls) and ("x", 1, 0) in rows
    for row in rows:
        assert row.urls == pytest.approx(len(urls[row.zone_name]), rel=0.02)
        assert row.cached_urls == pytest.approx(
            len(cached_urls[row.zone_name]), rel=0.02
        )


def test_hit_model_beats_baseline_and_can_be_loaded(
    spark, sample_dir, odd_dir, tmp_path
):
    fleet = Workspace(sample_dir, str(tmp_path))
    predictions = cdn.cache_hit_model(spark, fleet).collect()
    labels = connect_duckdb(sample_dir).sql("""
        SELECT DISTINCT request_id, upper(cache_status) = 'HIT', requested_at < TIMESTAMP '2025-01-12'
        FROM edge_requests WHERE cache_status IS NOT NULL
        """)
    labels = labels.fetchall()
    assert as_multiset(row[:2] for row in predictions) == as_multiset(
        (request_id, hit) for request_id, hit, is_train in labels if not is_train
    )
    baseline_rate = mean(hit for _, hit, is_train in labels if is_train)
    mse = mean((row.probability - row.hit) ** 2 for row in predictions)
    assert mse < 0.8 * mean((baseline_rate - row.hit) ** 2 for row in predictions)
    assert output(spark, fleet, "quality").first().mean_squared_error == pytest.approx(
        mse
    )

    unseen_df = score_requests(
        load_model(spark, fleet, "cache_hit_model"),
        Fleet(spark, odd_dir).table("edge_requests"),
    )
    assert all(0 < row.probability < 1 for row in unseen_df.collect())

    scored_df = score_requests(
        load_model(spark, fleet, "cache_hit_model"),
        Fleet(spark, fleet).table("edge_requests"),
    )
    recent_requests = {
        row
        for row in scored_df.collect()
        if row.requested_at >= NOW - timedelta(days=3) and row.path is not None
    }
    misses = [
        row
        for row in recent_requests
        if row.probability >= 0.5 and (row.cache_status or "HIT").upper() != "HIT"
    ]
    cdn.unexpected_cache_misses(spark, fleet)
    miss_counts = {
        row[:2]: row.unexpected_misses
        for row in output(spark, fleet, "flagged_paths").collect()
    }
    assert misses and miss_counts == as_multiset(
        (row.zone_name, row.path) for row in misses
    )


def test_unexpected_misses_trains_missing_model_and_aggregates_by_path(
    spark, workspace
):
    start = NOW - timedelta(days=3)
    rows = [
        (1, "/a", "MISS", 5),
        (1, "/a", "MISS", 5),
        (2, "/a", "hit", 7),
        (3, "/a", "bypass", None),
    ]
    rows += [(4, "/a", None, 1), (5, "/hit", "HIT", 1), (6, None, "MISS", 1)]
    columns = "request_id", "path", "cache_status", "bytes_sent"
    fleet = workspace(
        edge_requests=[
            dict(zip(columns, row, strict=True)) | {"requested_at": start}
            for row in rows
        ]
    )
    assert as_multiset(cdn.unexpected_cache_misses(spark, fleet)) == as_multiset(
        [("shop.example", "/a", 3, 2, 5, 0.5, 2)]
    )


def test_hit_model_handles_empty_training_set(spark, workspace):
    scored_df = cdn.cache_hit_model(
        spark,
        workspace(edge_requests=[{"cache_status": "HIT"}, {"cache_status": None}]),
    )
    assert as_multiset(scored_df) == as_multiset([(1, True, 0.5)])
