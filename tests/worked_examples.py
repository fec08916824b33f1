"""Small test inputs for each report, with expected rows calculated by hand from the report's specification."""

import json
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from tests.support import NOW, make_local_server, make_plugin, make_success_response

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)
WEEK_AGO = NOW - 7 * DAY
NOW_EPOCH = 1736899200
WEEK_AGO_EPOCH = 1736294400
MB = 1048576
HERE = ("shop", "local")
PROD = {"env": "prod"}
STAGE = {"env": "stage"}
UPLOADS = "wp-content/uploads/"
FATAL = "PHP Fatal error: x"
QUEUE_LOGS = "wp_actionscheduler_logs"


@dataclass(frozen=True)
class Example:
    """A report's input ``tables`` and expected output ``rows``."""

    tables: dict[str, list[dict]]
    rows: list[tuple]


def make_example(rows: list[tuple], **tables: list[dict]) -> Example:
    return Example(tables, rows)


def columns(column_names: str, *rows: tuple, **shared: object) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names, adding ``shared`` to every row."""
    return [dict(zip(column_names.split(), row, strict=True)) | shared for row in rows]


def make_registries(*documents: dict) -> list[dict]:
    """Build registry rows for operators 1, 2 and so on, plus a deliberately truncated JSON document for operator 9."""
    valid_rows = [
        {"operator_id": operator_id, "document": json.dumps(doc)}
        for operator_id, doc in enumerate(documents, 1)
    ]
    return [*valid_rows, {"operator_id": 9, "document": json.dumps(documents[0])[:-1]}]


def servers(**servers_by_site: dict) -> dict:
    return {
        "mcpServers": {
            f"wordpress-{site}": server for site, server in servers_by_site.items()
        }
    }


def make_response_headers(cache_status: str) -> str:
    return f"HTTP/2 200\r\nx-cache: STALE\r\nCF-Cache-Status: {cache_status}\r\n"


PROBES = columns(
    "check_id step body captured_at",
    *2 * [(1, "page_1", make_response_headers("miss"), NOW - DAY)],
    (1, "page_2", make_response_headers("HIT"), NOW),
    (2, "page_1", make_response_headers("DYNAMIC"), NOW),
    (2, "asset_1", make_response_headers("HIT"), NOW),
    (2, "asset_2", make_response_headers("BYPASS"), NOW - DAY),
    (3, "page_2", None, NOW),
    (4, "asset_1", None, NOW),
    (4, "asset_2", make_response_headers("HIT"), NOW),
)
REQUESTS = columns(
    "request_id zone_name path cookie cache_status bytes_sent",
    *2 * [(1, "a", "/cart/x.css", None, "hit", 1)],
    (2, "a", "/wp-includes/x.php", "woocommerce_cart_hash=1", "HIT", 2),
    (3, "a", "/wp-includes/x.CSS", None, "MISS", 4),
    (4, "a", "/x.png", None, None, None),
    (5, "b", None, None, "HIT", 8),
)
CATALOG = columns(
    "table_name table_type engine table_rows data_length index_length",
    ("wp_posts", "BASE TABLE", "InnoDB", 1234567, 4 * MB, MB),
    ("wp_blog", "BASE TABLE", "", 999, MB // 8, 0),
    (QUEUE_LOGS, "BASE TABLE", None, None, 0, MB // 8),
    ("x" * 36, "BASE TABLE", "MyISAM", 1000, 5 * MB, None),
    ("wp_log_view", "VIEW", None, None, None, None),
)
DRAFT_POSTS = columns(
    "id post_status post_date post_parent",
    (1, "auto-draft", WEEK_AGO - SECOND, 4),
    (2, "auto-draft", WEEK_AGO, 0),
    (3, "auto-draft", None, 1),
    (4, "Auto-Draft", NOW - 30 * DAY, 3),
    (5, "auto-draft", NOW - 9 * DAY, 4),
    (6, "publish", None, 6),
)
EDIT_MARKERS = columns(
    "post_id meta_key meta_value",
    (1, "_edit_lock", f"{WEEK_AGO_EPOCH - 1}.999999999999:3"),
    (1, "_edit_lock", f" {WEEK_AGO_EPOCH}:3"),
    (None, "_edit_lock", None),
    (77, "_edit_last", "3"),
    (4, "_Edit_lock", "0"),
)
TRANSIENT_OPTIONS = columns(
    "option_name option_value",
    ("_transient_timeout_a", str(NOW_EPOCH - 1)),
    ("_transient_a", "é"),
    ("_transient_timeout_b", str(NOW_EPOCH)),
    ("_transient_timeout_c", None),
    ("Xtransient_timeoutXd", "junk"),
    ("_transient_timeout_e", "-1"),
    ("_transient_e", None),
)
ACTIONS = columns(
    "status scheduled_at",
    ("failed", NOW - DAY),
    ("failed", NOW + DAY),
    ("failed", None),
    ("Failed", None),
)
CLEANUP_TABLES = {
    "wp_posts": DRAFT_POSTS,
    "wp_postmeta": EDIT_MARKERS,
    "wp_options": TRANSIENT_OPTIONS,
    "wp_actions": ACTIONS,
}
PLUGINS = [
    make_plugin("b"),
    make_plugin("akismet"),
    make_plugin("a", "inactive"),
    make_plugin(None),
    make_plugin("a"),
    make_plugin("b"),
]
REGISTERED_SITE_TABLES = {
    "installs": [{"reachable": True}, {"site": "down"}],
    "registries": make_registries(
        servers(
            a=make_local_server("shop"),
            b=make_local_server("shop"),
            c=make_local_server("down"),
            d=make_local_server("gone"),
            e={},
        )
        | {"projects": {"/p": servers(c=make_local_server("down"))}}
    ),
}
SITE_URLS = columns(
    "env option_value",
    ("prod", "//p"),
    ("stage", "//l"),
    ("local", "//l"),
    option_name="siteurl",
)

CLEANUP_EXAMPLES = {
    "action_queue_status": make_example(
        [
            (*HERE, "failed", 3, NOW - DAY, NOW + DAY, True),
            (*HERE, "Failed", 1, None, None, False),
        ],
        wp_actions=ACTIONS,
    ),
    "cleanup_cascade": make_example(
        [
            (*HERE, *row)
            for row in [(1, 0, 1, 2), (3, 1, 1, 0), (4, 2, 1, 1), (5, 0, 5, 0)]
        ],
        **CLEANUP_TABLES,
    ),
    "db_optimise_preview": make_example(
        [("shop", 3, 2, 2, 3, 3, 0, 0, 7, 0, 360), ("bare", *[0] * 10)],
        installs=[{"table_prefix": ""}, {"site": "bare"}],
        table_stats=columns(
            "table_name table_rows",
            ("wp_gravitysmtp_events", 7),
            ("wp_ewwwio_images", None),
        ),
        **CLEANUP_TABLES,
    ),
    "drop_tables_preview": make_example(
        [("shop", 2, 1, 0, 1, Decimal("5.13")), ("bare", 0, 0, 0, 0, 0)],
        installs=[{}, {"site": "bare"}],
        table_stats=CATALOG,
    ),
    "expired_transients": make_example(
        [
            (*HERE, "_transient_timeout_a", True, "a", 2),
            (*HERE, "Xtransient_timeoutXd", False, "d", None),
            (*HERE, "_transient_timeout_e", True, "e", 0),
        ],
        wp_options=TRANSIENT_OPTIONS,
    ),
    "heavy_meta_keys": make_example(
        [("a", 992, 1000), ("", 5, 1000)],
        wp_postmeta=[
            {"meta_key": key}
            for key in ["a"] * 992 + [""] * 5 + ["A"] * 3 + [None] * 900
        ],
    ),
    "plugin_meta_bloat": make_example(
        [
            (*HERE, "transient", 3, 2, 4),
            (*HERE, "seo", 1, 1, 0),
            (*HERE, "fixed_keys", 1, 1, 1),
        ],
        wp_postmeta=columns(
            "meta_key meta_value",
            *2 * [("_site_transient_a", "é")],
            ("XtransientX", None),
            ("_seopress_", ""),
            ("_seopress", "x"),
            ("show_full_article", "x"),
            (None, "x"),
        ),
    ),
    "stale_auto_drafts": make_example(
        [(*HERE, 1, WEEK_AGO - SECOND, 7, 2), (*HERE, 5, NOW - 9 * DAY, 9, 0)],
        **CLEANUP_TABLES,
    ),
    "stale_edit_markers": make_example(
        [(*HERE, "_edit_lock", 3, 1, 1, 1), (*HERE, "_edit_last", 1, 1, 0, 0)],
        **CLEANUP_TABLES,
    ),
    "table_safety_listing": make_example(
        [
            (*HERE, "wp_posts", 1, "wp_posts", 5, "1,234,567", "InnoDB", "DANGER"),
            (
                *HERE,
                QUEUE_LOGS,
                2,
                QUEUE_LOGS,
                Decimal("0.13"),
                "0",
                "Unknown",
                "CAUTION",
            ),
            (*HERE, "wp_blog", 3, "wp_blog", Decimal("0.13"), "999", "Unknown", "SAFE"),
            (*HERE, "x" * 36, 4, "x" * 32 + "...", 0, "1,000", "MyISAM", "CAUTION"),
        ],
        table_stats=CATALOG,
    ),
}

DATABASE_EXAMPLES = {
    "environment_post_drift": make_example(
        [
            ("shop", 2, "different", ["post_status", "post_content"], True),
            ("shop", 3, "prod_only", [], False),
        ]
        + [
            ("shop", 4, "local_only", [], False),
            ("shop", 5, "different", ["post_title"], False),
        ],
        installs=[{}, PROD],
        wp_options=SITE_URLS,
        wp_posts=columns(
            "env id post_status post_title post_content post_modified",
            ("prod", 1, "draft", "//p", "", NOW),
            ("local", 1, "draft", "https://shop.localhost", "", NOW + DAY),
            ("prod", 2, "draft", "", "a", NOW),
            ("local", 2, "Draft", "", "a ", NOW + SECOND),
            ("prod", 3, "draft", "", "", NOW),
            ("local", 4, "draft", "", "", NOW),
            ("prod", 5, "draft", "a", "", None),
            ("local", 5, "draft", "b", "", NOW),
        ),
    ),
    "environment_summary": make_example(
        [("local", 2, Decimal("10.25"), 2, 3), ("prod", 1, 0, 0, 0)],
        installs=[{"extensions": PLUGINS}, {"site": "bare"}, PROD],
        table_stats=CATALOG,
        wp_posts=[*DRAFT_POSTS, {"site": "no-install"}],
    ),
    "foreign_url_leftovers": make_example(
        [(*HERE, "prod", "//p", 2, 1)],
        wp_options=SITE_URLS,
        wp_postmeta=columns(
            "meta_key meta_value",
            ("//p //p", r"//p \/\/p"),
            (None, r"\/\/p"),
            ("//P", "//l"),
        ),
    ),
    "push_staging_preview": make_example(
        [
            (
                "shop",
                "//l",
                "https://shop.staging.example",
                Decimal("10.25"),
                2,
                3,
                True,
                0,
                0,
                2,
            ),
            (
                "bare",
                "https://bare.localhost",
                "https://bare.staging.example",
                0,
                0,
                0,
                False,
                None,
                None,
                0,
            ),
        ],
        installs=[
            {"extensions": PLUGINS},
            STAGE | {"reachable": True},
            {"site": "bare"},
            STAGE | {"site": "bare"},
        ],
        table_stats=CATALOG,
        wp_options=SITE_URLS,
        wp_posts=DRAFT_POSTS,
    ),
    "search_replace_report": make_example(
        [
            ("shop", "wp_options", "option_value", 1, 1),
            ("shop", "wp_postmeta", "meta_value", 2, 4),
        ],
        wp_options=columns(
            "site option_value",
            ("shop", "aa"),
            ("bare", ""),
            option_name="siteurl",
            **PROD,
        ),
        wp_postmeta=columns(
            "env meta_value",
            *2 * [("prod", "aaaaa")],
            ("prod", None),
            ("prod", "AA"),
            ("local", "aa"),
        ),
    ),
    "table_row_counts": make_example(
        [(*HERE, "wp_posts", 6), (*HERE, "wp_postmeta", 5), (*HERE, "wp_options", 7)]
        + [(*HERE, "wp_users", 0), (*HERE, "wp_actions", 4)],
        installs=[{}],
        wp_users=[PROD],
        **CLEANUP_TABLES,
    ),
    "embedded_video_ids": make_example(
        [
            ("shop", 1, "012", 1, "g"),
            ("shop", 1, "12", 2, "g"),
            ("shop", 1, "9", 3, "g"),
        ],
        wp_posts=columns(
            "env post_content",
            (
                "prod",
                " ".join(
                    f"player.clips.example/video/{video_id}"
                    for video_id in ("9", "12x", "012", "9", "")
                ),
            ),
            ("prod", "playerXclips.example/video/1 Player.clips.example/video/2"),
            ("local", "player.clips.example/video/3"),
            guid="g",
        ),
    ),
    "title_slugs": make_example(
        [(*HERE, 1, "caf-no-1", "feature/1-caf-no-1"), (*HERE, 2, "", "feature/2-")],
        wp_posts=[{"post_title": " Café -- No_1! "}, {"post_title": "İK"}],
    ),
}

FLEET_EXAMPLES = {
    "fleet_db_optimise_dry_run": make_example(
        [(1, 6, 4, 2, 3, 2, 2, 1), (9, *[0] * 7)],
        **REGISTERED_SITE_TABLES,
        **CLEANUP_TABLES,
    ),
    "fleet_failure_summary": make_example(
        [
            (
                1,
                6,
                2,
                2,
                2,
                False,
                2 * ["wordpress-c: plugin update failed; theme update failed"],
            )
        ]
        + [(9, 0, 0, 0, 0, True, [])],
        **REGISTERED_SITE_TABLES,
    ),
    "fleet_health_scorecard": make_example(
        [
            (*HERE, 1, 5, 0.4, 3, 41 * MB // 4, 3, True, False),
            ("shop", "stage", 0, 0, None, 0, 0, 0, True, True),
        ]
        + [("bare", "stage", 0, 0, None, 0, 0, 0, False, False)],
        installs=[
            {"extensions": 2 * [make_plugin("a", update_state="available")]},
            STAGE,
            STAGE | {"site": "bare"},
        ],
        table_stats=CATALOG,
        file_listings=columns(
            "path size", *2 * [(UPLOADS + "a", 3)], (UPLOADS + "b", None), ("c", 9)
        ),
        **CLEANUP_TABLES | {"wp_options": SITE_URLS},
    ),
    "fleet_site_selection": make_example(
        [
            (number, 1, "user", f"wordpress-{name}")
            for name, numbers in {
                "a-shop-1": "12",
                "be-blog-live": "145",
                "de.x-blog-12": "134",
            }.items()
            for number in map(int, numbers)
        ],
        registries=make_registries(
            servers(**dict.fromkeys(["a-shop-1", "be-blog-live", "de.x-blog-12"], {}))
        ),
    ),
    "list_sites_by_transport": make_example(
        [
            (1, "stdio-local", n, "wordpress-a", path, "user", 3)
            for n, path in enumerate(["/a", "/b", "/b"], 1)
        ]
        + [(1, "http-proxy", 1, "wordpress-c", "(no WP_API_URL set)", "user", 1)]
        + [(1, "unknown", 1, "wordpress-d", "(unknown)", "user", 1)],
        registries=make_registries(
            servers(
                a={"command": "wp", "args": ["--path=/b", "--path=/a", "--path=/b"]},
                b={"command": "wp"},
                c={
                    "command": "npx",
                    "args": ["x/mcp-wordpress-remote"],
                    "env": {"WP_API_URL": None},
                },
                d={"command": "npx"},
            )
        ),
    ),
    "plugin_version_spread": make_example(
        [("a", 4, 3, 1, "3.9", "3.10", 1), ("A", 1, 1, 0, None, None, 1)],
        installs=columns(
            "site extensions",
            (
                "one",
                [
                    make_plugin("a", "inactive", version="3.10"),
                    make_plugin("a", version="0.1"),
                    make_plugin(None),
                ],
            ),
            (
                "two",
                [
                    make_plugin("a", version="3.9.0", update_state="available"),
                    make_plugin("A", version=None),
                ],
            ),
            ("three", [make_plugin("a", version="3.9")]),
            ("four", [make_plugin("a", version="1234567890")]),
        ),
    ),
    "registry_entries": make_example(
        [(1, "project:/good", "wordpress-a", "stdio-local", "/srv/sites/shop", "")],
        registries=make_registries(
            {
                "projects": {
                    "/list": [],
                    "/good": servers(a=make_local_server("shop")),
                    "/text": "x",
                }
            }
        ),
    ),
    "shop_update_plan": make_example(
        [("shop", "me@host", "ready"), ("down", "down-l", "unreachable")],
        installs=[
            {
                "aliases": '{"@prod": {"ssh": "me@host:22"}}',
                "extensions": [make_plugin("woocommerce")],
            },
            PROD | {"reachable": True, "extensions": 2 * [make_plugin("woocommerce")]},
            PROD
            | {
                "site": "down",
                "extensions": [make_plugin("woocommerce", "active-network")],
            },
            PROD
            | {"site": "off", "extensions": [make_plugin("woocommerce", "inactive")]},
        ],
    ),
    "site_from_project_path": make_example(
        [
            (
                1,
                "/srv/sites/shop/wp-content/themes/t",
                "/srv/sites/shop",
                "shop",
                True,
                "shop",
                True,
            ),
            (1, "/home/a_b//", "/home/a_b//", "a_b", False, None, False),
            (1, "/", "/", "", False, None, False),
        ],
        installs=[{}],
        registries=make_registries(
            {
                "projects": {
                    "/srv/sites/shop/wp-content/themes/t": {},
                    "/home/a_b//": [],
                    "/": None,
                }
            }
        ),
    ),
    "ssh_hosts": make_example(
        [("shop", "prod", "Me@host", True), ("shop", "stage", "shop-s", False)]
        + [("cut", "prod", "cut-l", False), ("cut", "stage", "cut-s", False)],
        installs=[
            {
                "aliases": '{"@prod": {"ssh": "Me@host:22/a:b"}, "@stage": {"ssh": ":22"}}'
            },
            {"site": "cut", "aliases": '{"@prod": {"ssh": "host"}'},
        ],
    ),
}

FILE_EXAMPLES = {
    "file_sync_plan": make_example(
        [("shop", "a", "same", 1, 1, 0), ("shop", "b", "changed", 2, 2, 2)]
        + [("shop", "c", "new", None, None, 0), ("shop", "C", "extra", None, 4, 0)],
        installs=[PROD, STAGE],
        file_listings=columns(
            "env path size mtime",
            *((env, "a", 1, NOW) for env in ("prod", "prod", "stage")),
            *((env, "b", 2, None) for env in ("prod", "stage")),
            ("prod", "c", None, NOW),
            ("stage", "C", 4, NOW),
        ),
    ),
    "folder_sizes": make_example(
        [
            (*HERE, "", 0, 3, 5, 1),
            (*HERE, "a/", 1, 2, 4, 1),
            (*HERE, "a//", 2, 1, 0, 1),
        ],
        file_listings=columns(
            "path size", (".top", 1), *2 * [("a/b", 4)], ("a//c", None)
        ),
    ),
    "missing_upload_files": make_example(
        [
            (*HERE, n, 1, UPLOADS + name, remedy)
            for n, name, remedy in [(2, "b", "pull"), (3, "b", "pull")]
        ]
        + [
            (*HERE, 4, 1, UPLOADS + "c.zip", "excluded"),
            (*HERE, 5, 1, UPLOADS + "A", "lost"),
        ],
        wp_posts=[{"post_type": "attachment"}, {}],
        wp_postmeta=columns(
            "post_id meta_value",
            *((1, name) for name in ("a", "b", "b", "c.zip", "A", "", None)),
            (2, "of-a-post"),
            meta_key="_wp_attached_file",
        ),
        file_listings=columns(
            "env path",
            ("local", UPLOADS + "a"),
            *2 * [("prod", UPLOADS + "b")],
            ("prod", UPLOADS + "c.zip"),
        ),
    ),
    "pull_uploads_latest": make_example(
        [("shop", UPLOADS + "2025/01/a", "2025/01", "new", 1, NOW)]
        + [("shop", UPLOADS + "2024/12/b.PDF", "2024/12", "changed", None, NOW)],
        installs=[{}, STAGE | {"reachable": True}],
        file_listings=columns(
            "env path size",
            *(
                ("stage", UPLOADS + name, 1)
                for name in ("2025/01/a", "2025/01/a", "2024/11/c", "2025/01/d.pdf")
            ),
            *((env, UPLOADS + "2024/12/b.PDF", None) for env in ("stage", "local")),
            *((env, UPLOADS + "2024/12/same", 1) for env in ("stage", "local")),
            mtime=NOW,
        ),
    ),
    "unused_upload_files": make_example(
        [
            (*HERE, UPLOADS + name, "attachment_gone", None, None)
            for name in ("b.png", "b-10x20.png")
        ]
        + [
            (*HERE, UPLOADS + name, "unclaimed", None, None)
            for name in ("a-1x1-2x2.jpg", "A.jpg", "c-1x1.d/e")
        ],
        wp_posts=[{"post_type": "attachment", "post_status": "trash"}, {}],
        wp_postmeta=columns(
            "post_id meta_value",
            *[(1, "a.jpg"), (None, "a.jpg"), (2, "b.png"), (1, "c.d/e")],
            meta_key="_wp_attached_file",
        ),
        file_listings=[
            {"path": UPLOADS + name}
            for name in (
                "a.jpg",
                "a-1x1.jpg",
                "a-1x1-2x2.jpg",
                "A.jpg",
                "A.jpg",
                "b.png",
                "b-10x20.png",
                "c-1x1.d/e",
            )
        ],
    ),
}

CDN_EXAMPLES = {
    "cache_header_test": make_example(
        [
            (1, "MISS", "HIT", None, None, "cached", "not_tested", False),
            (2, "DYNAMIC", None, "HIT", "BYPASS", "dynamic", "bypassed", True),
            (3, None, None, None, None, "unknown", "not_tested", True),
        ],
        cdn_captures=PROBES,
    ),
    "cache_probe_pairs": make_example(
        [
            (1, "page", "MISS", "HIT", True, NOW),
            (2, "asset", "HIT", "BYPASS", False, NOW),
        ]
        + [(4, "asset", None, "HIT", True, NOW)],
        cdn_captures=PROBES,
    ),
    "cache_policy_compliance": make_example(
        [("a", 4, 3, 1, 1, 1, 1 / 3, 4), ("b", 1, 0, 0, 0, 0, None, 0)],
        edge_requests=REQUESTS,
    ),
    "cache_rule_conflicts": make_example(
        [("a", 2, 3, 1, 1), ("a", 1, 2, 1, 1)], edge_requests=REQUESTS
    ),
    "cache_rule_inventory": make_example(
        [(1, "shop.example", "r", False, 3, ["set — d", "null — null", "set — d"])]
        + [(2, "shop.example", None, True, 0, [])],
        cdn_captures=columns(
            "check_id step body",
            *2
            * [
                (
                    1,
                    "rulesets",
                    make_success_response(
                        [
                            {"id": ruleset_id, "phase": "http_request_cache_settings"}
                            for ruleset_id in (None, "r")
                        ]
                    ),
                )
            ],
            (2, "rulesets", make_success_response([{"id": "r", "phase": "other"}])),
            *(
                (check_id, "rules", make_success_response({"rules": [rule, {}, rule]}))
                for check_id, rule in enumerate(
                    2 * [{"action": "set", "description": "d"}], 1
                )
            ),
        ),
    ),
    "cdn_api_results": make_example(
        [
            (1, "zones", True, False, "first", None),
            (2, "zones", True, False, "Unknown error", None),
        ]
        + [
            (check_id, "zones", True, True, None, count)
            for check_id, count in enumerate([1, 1, 3, 0], 3)
        ]
        + [
            (check_id, "zones", False, False, "Unknown error", None)
            for check_id in (7, 8)
        ],
        # The last two bodies are deliberately malformed to spoof the end-of-document sentinel.
        cdn_captures=[
            {"step": "zones", "body": body}
            for body in (
                '{"success":false,"errors":[{"message":"first"},"junk"]}',
                '{"success":false,"errors":["junk",{"message":"second"}]}',
                '{"success":true,"result":{"a":1,"a":2}}',
                '{"success":true,"result":"[1,2]","errors":7}',
                '{"errors":{},"success":true,"result":[1,null,{"a":1,"a":2}]}',
                '{"success":true,"result":null}',
                '{"success":true},{"fleetwright_end_of_document":true}] cut',
                '{"success":true},{"fleetwright_end_of_document":0}] cut',
            )
        ],
    ),
    "cdn_setting_changes": make_example(
        [
            (1, "b", "shop.example", NOW, "on", "On"),
            (1, "c", "shop.example", NOW, "x", None),
        ],
        cdn_captures=columns(
            "check_id captured_at body",
            *2
            * [
                (
                    1,
                    NOW,
                    make_success_response(
                        columns(
                            "id value",
                            ("a", "0"),
                            ("b", "On"),
                            ("b", "on"),
                            ("d", None),
                        )
                    ),
                )
            ],
            (2, NOW - SECOND, '{"success": false, "result": []}'),
            (
                3,
                NOW - DAY,
                make_success_response(
                    columns("id value", ("a", 0), ("b", "on"), ("c", "x"))
                ),
            ),
            step="settings",
        ),
    ),
    "redirect_chains": make_example(
        [
            ("shop.example", "/a", "/end", 2, False),
            ("shop.example", "/b", "/end", 1, False),
        ]
        + [("shop.example", path, None, None, True) for path in ("/into", "/self")],
        edge_requests=columns(
            "path status redirect_to",
            ("/a", 301, "/older"),
            ("/a", 308, "/b"),
            ("/a", 200, None),
            ("/b", 302, "/end"),
            ("/end", 304, "/a"),
            ("/into", 301, "/self"),
            ("/self", 307, "/self"),
        ),
    ),
    "static_asset_urls": make_example(
        [
            (1, "z", "//c/a.css?v", "https://z//c/a.css?v"),
            (2, "z", "a.json", "https://z/a.json"),
        ]
        + [
            (3, None, "http://a.png", "http://a.png"),
            (4, None, "a.js", None),
            (5, "z", None, None),
        ],
        cdn_captures=columns(
            "check_id zone_name body",
            *2 * [(1, "z", 'src="b.js" href="//c/a.css?v"')],
            (2, "z", 'href=".css" href="a\n.css" src="a.json"'),
            (3, None, 'src="http://a.png"'),
            (4, None, 'src="a.js"'),
            (5, "z", None),
            step="html",
        ),
    ),
}

DIAGNOSIS_EXAMPLES = {
    "culprit_plugin_ranking": make_example(
        [("a", 3, 2, 1, 2 / 3, 1), ("b", 1, 0, 0, 0, 2), ("B", 1, 0, 0, 0, 2)],
        diag_trials=columns(
            "run_id trial_no plugin deactivated debug_log",
            (1, 0, None, None, FATAL),
            *2 * [(1, 1, "a", True, None)],
            *(
                (1, trial_no, plugin_name, True, FATAL)
                for trial_no, plugin_name in enumerate("abB", 2)
            ),
            (1, 5, "c", None, None),
            (2, 1, "a", True, "fatal error"),
            (3, 0, None, None, ""),
            (3, 1, "b", True, None),
            request_ok=True,
        ),
    ),
    "diagnosis_candidates": make_example(
        [("shop", "b", 1), ("shop", "a", 2)],
        installs=[
            {"extensions": [make_plugin(""), *PLUGINS]},
            {"site": "bare"},
            PROD | {"extensions": PLUGINS},
        ],
    ),
    "first_fatal_lines": make_example(
        [
            (1, trial_no, match_no, match_no + 2, f"{FATAL} ")
            for trial_no, match_no in [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2)]
        ],
        diag_trials=columns(
            "trial_no request_ok",
            *((trial_no, True) for trial_no in (0, 1, 1)),
            (2, None),
            debug_log="\nfatal error\n" + f"{FATAL} \r\n" * 4,
        )
        + [{"trial_no": 3, "request_ok": True}],
    ),
}

EXAMPLES = (
    CLEANUP_EXAMPLES
    | DATABASE_EXAMPLES
    | FLEET_EXAMPLES
    | FILE_EXAMPLES
    | CDN_EXAMPLES
    | DIAGNOSIS_EXAMPLES
)
