"""Generate a small random fleet from edge cases: nulls, ties, duplicates, near-matches and malformed text.

All data here, including the passwords and the corrupt documents, is synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import NOW, php_serialize

_TICK = timedelta(microseconds=1)
_WEEK_AGO = NOW - timedelta(days=7)
# The last timestamp falls in a DST gap in the test session's time zone.
_TIMES = [
    NOW,
    NOW + timedelta(days=3),
    _WEEK_AGO,
    _WEEK_AGO - _TICK,
    _WEEK_AGO + _TICK,
    datetime(2024, 3, 10, 2, 30),
]

_SITES = [
    "big",
    "a",
    "a-b",
    "Le-shop-1",
    "te-blog-2",
    "x-shop-y",
    "é b.c",
    "under_score",
    "new\n",
    "9",
    "z-1",
    "z-2",
]
_ENVS = ["prod", "stage", "local"]
_PLUGINS = [
    *(
        "query-monitor",
        "acf-theme-code-pro",
        "wp-seopress",
        "jetpack",
        "Jetpack",
        "akismet",
        "wordfence",
        "worker",
    ),
    *("woocommerce", "mcp-adapter", "wp-system-report", "forms", "ünï", "", None),
]
_VERSIONS = [
    "3.9",
    "3.10",
    "3.9.0",
    "03.9",
    "1",
    "1234567890",
    "3.",
    "3.9\n",
    "2.0-beta",
    "٣",
    "",
    None,
]
_NUMBERS = [
    *(
        "1736899199",
        "1736899200",
        "1736294399:3",
        "1736294400:3",
        "1736899199.99999999999999",
        "1736294399.9999999999",
    ),
    *(
        " \t\n\v9999999999",
        "\u00a09999999999",
        "+9999999999",
        "-9999999999",
        ".5",
        "9e99",
        "9" * 400,
        "junk",
        "",
        None,
    ),
]
_META_KEYS = [
    *(
        "_edit_lock",
        "_edit_last",
        "_edit_lock ",
        "_EDIT_LOCK",
        "_transient_a",
        "xtransient\n",
        "_transient",
    ),
    *(
        "_site_transient_b",
        "_seopress_a",
        "😀seopress-a",
        "_jetpack_related_posts_cache",
        "show_full_article",
        "",
        None,
    ),
]
_OPTION_NAMES = [
    *(
        "_transient_timeout_a",
        "_transient_a",
        "_transient_timeout_",
        "_transient_",
        "xtransient-timeout-a",
    ),
    *(
        "😀transient_timeout_é",
        "_transient_é",
        "_transient_timeout_timeout_a",
        "_TRANSIENT_TIMEOUT_a",
    ),
]
_TABLE_NAMES = [
    *(
        "posts",
        "users",
        "links",
        "2_posts",
        "Posts",
        "actionscheduler_logs",
        "blog",
        "page_cache",
        "LOG",
    ),
    *("é", "😀", "～"),
    *(
        "gravitysmtp_events",
        "ewwwio_images",
        "aiowps_events",
        "old_aiowps_events",
        "x" * 32,
        "x" * 33,
        "😀" * 40,
    ),
]
_SIZES = [
    0,
    1,
    1023,
    1152,
    1408,
    5242,
    5243,
    131072,
    131072,
    393216,
    5 << 20,
    (1 << 30) + (1 << 27),
    1 << 45,
    None,
]
_UPLOADS = [
    *(
        "2025/01/a.jpg",
        "2025/01/A.JPG",
        "2024/12/b c.pdf",
        "2024/12/b.PDF",
        "2024/11/é.zip",
        "2025/011/c.png",
    ),
    *(".zip", "no-dot", "v1.2/x", ".git/x.docx", ".DS_Store", "x.DS_Store"),
]
_THEME_FILES = [
    "a.php",
    ".a.php",
    "x/a.php",
    "dist/a/b.js",
    "dist",
    "distant/a",
    "vendor/autoload.php",
    "lib/.git/x",
]
_OTHER_FILES = [
    *(
        ".DS_Store",
        "index.php",
        "/rooted//twice",
        "wp-content/x.log",
        "wp-content/uploads",
        "wp-content/mu-plugins/a",
    ),
    *(
        "wp-content/plugins/query-monitor/a.php",
        "wp-content/plugins/a/node_modules/b",
        "wp-content/themes/other/a.php",
    ),
]
_LOG_LINES = [
    "[14-Jan-2025 09:12:44 UTC] PHP Fatal error:  Boom in /srv/sites/a/wp-content/plugins/forms/a.php on line 3",
    "[10-Mar-2024 02:30:00 UTC] PHP Warning:  a: b",
    *(
        "[29-Feb-2025 09:12:44 UTC] PHP Notice:",
        "[14-JAN-2025 09:12:44 UTC] PHP :",
        "[14-Jan-2025 24:00:00 UTC] PHP x",
    ),
    *(
        "[14-Jan-2025 09:12:60 UTC]",
        " [14-Jan-2025 09:12:44 UTC] PHP a:",
        "[14-Jan-2025 09:12:44 CET] PHP a:",
    ),
    *(
        "Fatal error Fatal error ",
        "fatal error",
        "a\rFatal error\r",
        "#0 {main}\u2028",
        "",
        "",
    ),
]
_HEADERS = [
    *(
        "HTTP/2 200\r\ncf-cache-status: HIT\r\n",
        "CF-Cache-Status: miss",
        "cf-cache-status: MISS\n",
    ),
    *(
        "x: HIT\ncf-cache-status: none\ncf-cache-status: Dynamic",
        "stale; cf-cache-status: HIT",
    ),
    *(
        "cf-cache-status: BYPASS",
        "cf-cache-status: hıt",
        "cf-cache-status:\nHIT",
        "",
        None,
    ),
]
_PAGES = [
    *(
        '<a href="/a.css?v=1"><img src="b.png">',
        '<a href=".css" src="//cdn/x.json">',
        'href="a\n.css" src="httpx.js"',
    ),
    *(
        'href="a href="b.css"',
        'HREF="a.css" src="a.webp',
        'src="a.jpeg" href="c.css"',
        "",
        None,
    ),
]
_PATHS = [
    *(
        "/",
        "/a",
        "/b",
        "/c",
        "/d",
        "/cart",
        "/cart/a.css",
        "/wp-includes/a.JS",
        "/wp-content/uploads/a.png",
    ),
    *("/wp-content/themes/checkout", "/a.css/b", "this or that", "", None),
]
_EXPRESSIONS = [
    '(http.request.uri.path eq "/") or (http.request.uri.path contains "this or that")',
    '(http.request.uri.path.extension eq "css") or (http.cookie contains "cart")',
    *(
        '(http.cookie eq "")',
        '(http.request.uri.path contains "")',
        '(http.request.uri.path contains ") or (")',
    ),
    *(
        '(http.request.uri.path eq "/")\n',
        '(http.host eq "a") or (http.cookie eq "")',
        '(http.cookie  eq "")',
    ),
    *("", None),
]
_ZONES = [
    "big.example",
    "big.example",
    "big.example",
    "www.big.example",
    "a.test",
    "Big.example",
    "é.test",
]
_SETTING_VALUES = [
    "on",
    "on",
    "off",
    "ON",
    "strict",
    "1.2",
    1.2,
    1.0,
    0,
    "0",
    '{"css":"off"}',
    "",
    None,
]
_MINIFY_VALUES = [
    {"js": "off", "css": "off", "html": "off"},
    {"css": "on", "js": None},
    {},
    None,
]


class _EdgeCaseFleetGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, values: list, max_size: int | None = None) -> list:
        return self.random.sample(
            values, self.random.randint(0, max_size or len(values))
        )

    def odd_list(self, make_item, max_size: int) -> list | None:
        items = [
            None if self.chance(0.1) else make_item()
            for _ in range(self.random.randint(0, max_size))
        ]
        return None if self.chance(0.1) else items

    def thinned(self, fields: dict) -> dict:
        shuffled = self.random.sample(list(fields.items()), len(fields))
        return {
            key: None if self.chance(0.05) else value
            for key, value in shuffled
            if not self.chance(0.05)
        }

    def json_text(self, value: object) -> str | None:
        text = json.dumps(
            value, indent=self.pick([None, 1]), ensure_ascii=self.pick([True, False])
        )
        malformed = [
            text[:-1],
            text + "}",
            text + " x",
            f"{text},{text}",
            f"[{text}]",
            "null",
            "<html>",
            "",
            None,
        ]
        return (
            self.pick(malformed)
            if self.chance(0.2)
            else self.pick([text, f" {text}\n"])
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def installs(self, fraction: float = 0.8) -> list[dict]:
        pairs = [
            (site, env)
            for site in _SITES
            for env in _ENVS
            if site == "big" or self.chance(fraction)
        ]
        return [{"site": site, "env": env} for site, env in pairs]

    def url(self, site: str, env: str) -> str:
        return (
            f"https://{site}."
            + {"prod": "example", "stage": "staging.example", "local": "localhost"}[env]
        )

    def text(self, install: dict) -> str:
        url = self.url(
            install["site"], self.pick([install["env"], install["env"], *_ENVS])
        )
        nested = php_serialize(
            {
                url: f"é {url}/{url}",
                1: [php_serialize([url, 1.5]), None, True],
                "quote": '";}',
            }
        )
        malformed = [
            nested[:-1],
            nested + " ",
            php_serialize(url).replace("s:", "s:1", 1),
            'a:1:{N;s:1:"x";}',
        ]
        plain = [
            url,
            f"<a href='{url}'>{url}\r\n\\n\0",
            url.replace("/", "\\/"),
            url[8:],
            "NULL",
            "",
        ]
        return self.pick(
            [
                *plain,
                *malformed,
                nested,
                nested,
                php_serialize(url),
                php_serialize("other"),
            ]
        )

    def extension(self) -> dict:
        return {
            "kind": self.pick(["plugin"] * 5 + ["theme", "core", "Plugin", None]),
            "name": self.pick(_PLUGINS),
            "status": self.pick(
                ["active", "active", "inactive", "active-network", "must-use", None]
            ),
            "version": self.pick(_VERSIONS),
            "update_state": self.pick(["available", "none", None]),
            "update_version": self.pick(["9.0", None]),
        }

    def install(self, install: dict) -> dict:
        hosts = ["me@host:22/www", "host/a:b", ":22", " host", ""]
        paths = ["www", "www", ""]
        aliases = {
            f"@{env}": self.thinned({"ssh": self.pick(hosts), "path": self.pick(paths)})
            for env in _ENVS
        }
        subsites = [
            "https://b.a.localhost",
            "https://a.localhost/b/",
            "b/c",
            "x/y://z.w",
            "https:///b",
            "/b",
            "",
        ]
        constants = [
            "WP_DEBUG",
            "wp_debug",
            "WP_POST_REVISIONS",
            "SAVEQUERIES",
            "OTHER",
            None,
        ]
        return install | {
            "operator_id": self.pick([1, 1, 1, 2, 3, 4, 99]),
            "reachable": self.pick(
                [True] if install["site"] == "big" else [True, True, True, False, None]
            ),
            "table_prefix": self.pick(["wp_", "wp_", "blog_", "", None]),
            "live_domain": self.pick(
                [*_ZONES, "big", "example", "g.e", ".", "%", " a.test", "", None]
            ),
            "remote_url": self.pick(
                [
                    "https://a",
                    "https://a//",
                    "https://a/wp-json/mcp/",
                    "a/\n",
                    "/",
                    "",
                    None,
                ]
            ),
            "subsite_urls": self.odd_list(lambda: self.pick(subsites), 4),
            "aliases": self.json_text(self.thinned(aliases | {"@all": ["@prod"]})),
            "config": self.odd_list(
                lambda: {
                    "name": self.pick(constants),
                    "value": self.pick(["true", "", None]),
                },
                6,
            ),
            "extensions": self.odd_list(self.extension, 20),
        }

    def server(self) -> dict | None:
        paths = [f"--path=/srv/sites/{self.pick(_SITES)}"] * 5 + [
            "--path=",
            "--path=/srv/sites/a/",
            "--path=\t\\t\r",
        ]
        args = [
            *paths,
            "--url=https://b",
            "--url=",
            "x--path=/a",
            "@x/mcp-wordpress-remote@1",
        ]
        env_vars = self.thinned(
            {
                "WP_API_URL": self.pick(["https://a", ""]),
                "WP_API_PASSWORD": "made-up-password",
            }
        )
        server = {
            "command": self.pick(["wp", "wp", "wp", "npx", "npx", "WP"]),
            "args": self.odd_list(lambda: self.pick(args), 5),
            "type": self.pick(["stdio", "http", "", "stdio-local", "http-proxy"]),
            "env": env_vars,
        }
        return None if self.chance(0.05) else self.thinned(server)

    def servers(self) -> dict:
        names = [
            f"wordpress-{site}{suffix}"
            for site in _SITES
            for suffix in ("", "-live", "-b")
        ]
        return {
            name: self.server()
            for name in self.some(
                [*names, "wordpress-", "WordPress-a", "notes", "x"], 10
            )
        }

    def registry(self, operator_id: int) -> dict:
        folders = [
            *(
                "/srv/sites/a",
                "/srv/sites/a-b//",
                "/srv/sites/",
                "/srv/sites",
                "",
                "/x/é b.c",
                "/srv/sites/new\n",
            ),
            *(
                "/srv/sites/big/wp-content/themes/t/wp-content/themes/u",
                "/wp-content/themes/a",
            ),
        ]
        projects = self.thinned(
            {
                folder: self.thinned({"mcpServers": self.servers()})
                for folder in self.some(folders)
            }
        )
        document = self.thinned(
            {"mcpServers": self.servers(), "projects": projects, "launches": 1.5}
        )
        text = json.dumps(document) if operator_id == 1 else self.json_text(document)
        return {
            "operator_id": operator_id,
            "saved_at": self.pick(_TIMES),
            "document": text,
        }

    def post(self, install: dict, post_id: int) -> dict:
        video_ids = self.some(["12", "9x", "009", "12", "", "٣"])
        video_urls = " ".join(
            f"player.clips.example/video/{video_id}" for video_id in video_ids
        )
        return install | {
            "id": post_id,
            "post_parent": self.pick(
                [0, post_id, post_id - 1, post_id - 1, post_id - 1, post_id + 1, 999]
            ),
            "post_type": self.pick(["post", "attachment", "Post"]),
            "post_status": self.pick(
                ["publish", "publish", "trash", "auto-draft", "Auto-Draft"]
            ),
            "post_date": self.pick([*_TIMES, None]),
            "post_modified": self.pick([*_TIMES, None]),
            "post_title": self.pick(
                [
                    "Same",
                    "Same",
                    "Same",
                    " İ--Ünï \u212a 9 ",
                    "—",
                    "",
                    self.url(**install),
                ]
            ),
            "post_content": self.pick(
                [self.url(**install)] * 3
                + [self.text(install), video_urls, "playerXclips.example"]
            ),
            "guid": self.url(**install),
        }

    def meta(self, install: dict, meta_id: int) -> dict:
        key, value = self.pick(
            [
                (self.pick(_META_KEYS), self.pick(_NUMBERS)),
                (self.pick(_META_KEYS[:2]), self.pick(_NUMBERS)),
                (self.pick(_META_KEYS), self.text(install)),
                ("_wp_attached_file", self.pick([*_UPLOADS, "", None])),
            ]
        )
        post_id = self.pick([None, 0, 1, 1, 1, 2, 3, 4, 999])
        return install | {
            "meta_id": meta_id,
            "post_id": post_id,
            "meta_key": key,
            "meta_value": value,
        }

    def options(self, install: dict) -> list[dict]:
        site_url = self.url(**install)
        values = {name: self.pick(_NUMBERS) for name in self.some(_OPTION_NAMES)}
        values |= {name: self.text(install) for name in ("widgets", "theme", site_url)}
        values |= self.thinned(
            {
                "siteurl": self.pick(
                    [site_url] * 6 + ["", self.url(install["site"], "prod")]
                )
            }
        )
        values |= {
            "blog_public": self.pick(["0", "1", " 0", None])
            for _ in range(self.pick([0, 1, 1]))
        }
        return [
            install | {"option_name": name, "option_value": value}
            for name, value in values.items()
        ]

    def user(self, install: dict, user_id: int) -> dict:
        return install | {
            "id": user_id,
            "user_login": self.pick(["admin", "Admin", "admin ", "kim", "lee"]),
            "user_url": self.text(install),
            "user_role": self.pick(["administrator", "Administrator", "editor", None]),
        }

    def action(self, install: dict, action_id: int) -> dict:
        return install | {
            "action_id": action_id,
            "status": self.pick(["failed", "Failed", "failed ", "pending"]),
            "scheduled_at": self.pick([*_TIMES, None]),
            "args": self.pick([self.text(install), None]),
        }

    def table(self, install: dict, name: str) -> dict:
        return install | {
            "table_name": self.pick(["wp_", "wp_", "blog_"]) + name,
            "table_type": self.pick(["BASE TABLE"] * 5 + ["VIEW"]),
            "engine": self.pick(["InnoDB", "", None]),
            "table_rows": self.pick(_SIZES),
            "data_length": self.pick(_SIZES),
            "index_length": self.pick([0, 0, 0, 131072, None]),
        }

    def files(self, install: dict) -> list[dict]:
        theme_paths = [
            f"wp-content/themes/{install['site']}/{name}" for name in _THEME_FILES
        ]
        paths = self.some(
            [
                *(f"wp-content/uploads/{name}" for name in _UPLOADS),
                *theme_paths,
                *_OTHER_FILES,
            ]
        )
        sizes = [7, 7, 9, None]
        mtimes = [NOW] * 8 + [*_TIMES, None]
        return [
            install
            | {"path": path, "size": self.pick(sizes), "mtime": self.pick(mtimes)}
            for path in paths
        ]

    def trial(self, run_id: int, trial_no: int) -> dict:
        lines = self.random.choices(_LOG_LINES, k=self.pick([1, 3, 12]))
        log = "".join(line + self.pick(["\n", "\r\n"]) for line in lines)
        return {
            "run_id": run_id,
            "trial_no": trial_no,
            "site": _SITES[run_id % 5],
            "started_at": self.pick(_TIMES),
            "plugin": self.pick(_PLUGINS[-6:]),
            "deactivated": self.pick([True, True, True, False, None]),
            "request_ok": self.pick([True, True, True, True, False, None]),
            "debug_log": self.pick([log, log, log, log[:-1], "\n", "", None]),
        }

    def setting(self) -> dict:
        name = self.pick(
            [
                "ssl",
                "0rtt",
                "http3",
                "minify",
                "min_tls_version",
                "browser_cache_ttl",
                "SSL",
                "other",
            ]
        )
        value = self.pick(_MINIFY_VALUES if name == "minify" else _SETTING_VALUES)
        return self.thinned(
            {"id": name, "value": value, "editable": self.pick([True, False])}
        )

    def rule(self) -> dict:
        parameters = {
            "cache": self.pick([True, False]),
            "edge_ttl": self.thinned({"default": self.pick([0, 60])}),
        }
        rule = {
            "expression": self.pick(_EXPRESSIONS),
            "action": "set",
            "description": self.pick(["é", ""]),
        }
        return self.thinned(rule | {"action_parameters": self.thinned(parameters)})

    def response(self, result: object) -> str | None:
        errors = self.odd_list(
            lambda: self.thinned({"code": 1, "message": self.pick(["refused", ""])}), 2
        )
        success = self.pick([True] * 10 + [False, "true"])
        return self.json_text(
            self.thinned({"success": success, "errors": errors, "result": result})
        )

    def check(self, check_id: int) -> list[dict]:
        phases = ["http_request_cache_settings", "HTTP_REQUEST_CACHE_SETTINGS"]
        results = {
            "zones": self.odd_list(
                lambda: self.thinned(
                    {"id": self.pick("pqrs"), "name": self.pick(_ZONES)}
                ),
                2,
            ),
            "settings": self.odd_list(self.setting, 9),
            "tiered": self.thinned(
                {"id": "tiered_caching", "value": self.pick(["on", "off"])}
            ),
            "rulesets": self.odd_list(
                lambda: {"id": self.pick(["p", "q", None]), "phase": self.pick(phases)},
                3,
            ),
            "rules": self.thinned({"id": "p", "rules": self.odd_list(self.rule, 4)}),
        }
        bodies = {step: self.response(result) for step, result in results.items()} | {
            "html": self.pick(_PAGES)
        }
        bodies |= {
            step: self.pick(_HEADERS)
            for step in ("page_1", "page_2", "asset_1", "asset_2")
        }
        base_row = {
            "check_id": check_id,
            "operator_id": self.pick([1, 1, 2, 3]),
            "zone_name": self.pick([*_ZONES, None]),
        }
        steps = [step for step in bodies if self.chance(0.8)]
        return [
            base_row
            | {"step": step, "captured_at": self.pick(_TIMES), "body": bodies[step]}
            for step in steps
        ]

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "zone_name": self.pick([*_ZONES, "unchecked.test"]),
            "requested_at": self.pick(_TIMES),
            "path": self.pick(_PATHS),
            "query_string": self.pick(["a=1", "", None]),
            "cookie": self.pick(
                ["woocommerce_cart_hash=1", "WooCommerce_Cart_Hash", "", None, None]
            ),
            "status": self.pick([200, 200, 200, 301, 304, 308]),
            "redirect_to": self.pick([*_PATHS, "https://elsewhere/"]),
            "cache_status": self.pick(
                ["HIT", "hit", "hıt", "HIT\n", "MISS", "miſſ", "Bypass", None]
            ),
            "bytes_sent": self.pick([0, 100, None]),
        }

    def per_install(self, make_row, max_rows: int) -> list[dict]:
        sizes = (
            (install, 4 * max_rows if install["site"] == "big" else max_rows)
            for install in self.installs()
        )
        return [
            make_row(install, row_id)
            for install, size in sizes
            for row_id in range(size)
            if self.chance(0.8)
        ]

    def tables(self) -> dict[str, list[dict]]:
        trials = [
            self.trial(run_id, trial_no)
            for run_id in range(30)
            for trial_no in range(6)
            if self.chance(0.8)
        ]
        return {
            "installs": [self.install(install) for install in self.installs(0.75)],
            "registries": [self.registry(operator_id) for operator_id in range(1, 16)],
            "wp_posts": self.per_install(self.post, 10),
            "wp_postmeta": self.per_install(self.meta, 25),
            "wp_options": [
                option
                for install in self.installs(0.9)
                for option in self.options(install)
            ],
            "wp_users": self.per_install(self.user, 4),
            "wp_actions": self.per_install(self.action, 4),
            "table_stats": [
                self.table(install, name)
                for install in self.installs()
                for name in self.some(_TABLE_NAMES)
            ],
            "file_listings": self.with_copies(
                [file for install in self.installs(0.9) for file in self.files(install)]
            ),
            "diag_trials": self.with_copies(trials),
            "cdn_captures": self.with_copies(
                [capture for check_id in range(60) for capture in self.check(check_id)]
            ),
            "edge_requests": self.with_copies(
                [self.request(request_id) for request_id in range(300)]
            ),
        }


def generate_edge_case_fleet(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table. The output is deterministic for a given seed."""
    return _EdgeCaseFleetGenerator(seed).tables()
