"""Evaluate standard and captured per-zone cache rules against requests."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.lists import last_where
from fleetwright.functions.paths import extension
from fleetwright.functions.text import any_of, contains_any
from fleetwright.operators import responses
from fleetwright.operators.ordered import as_of_join

# Request fields that a rule can match on.
PATH = "http.request.uri.path"
EXTENSION = "http.request.uri.path.extension"
COOKIE = "http.cookie"

WEEK = 604800
MONTH = 2592000


@dataclass(frozen=True)
class Match:
    """A predicate testing whether a request field ``contains`` or equals (``eq``) any of the values."""

    field: str
    operator: str
    values: tuple[str, ...]


@dataclass(frozen=True)
class CacheRule:
    """A rule that caches requests matching any predicate. TTLs are in seconds; without an edge TTL it bypasses the cache."""

    description: str
    matches: tuple[Match, ...]
    edge_ttl: int | None = None
    browser_ttl: int | None = None

    @property
    def cacheable(self) -> bool:
        """Whether the rule caches matching requests rather than bypassing the cache."""
        return self.edge_ttl is not None

    @property
    def expression(self) -> str:
        """The rule's condition in the CDN's expression syntax."""
        terms = (
            f'({match.field} {match.operator} "{value}")'
            for match in self.matches
            for value in match.values
        )
        return " or ".join(terms)

    def as_request(self) -> dict[str, object]:
        """Return the rule as a CDN API request payload."""
        ttls = {"edge_ttl": self.edge_ttl, "browser_ttl": self.browser_ttl}
        overrides = {
            name: {"mode": "override_origin", "default": seconds}
            for name, seconds in ttls.items()
            if seconds is not None
        }
        return {
            "expression": self.expression,
            "description": self.description,
            "action": "set_cache_settings",
            "action_parameters": {"cache": self.cacheable, **overrides},
        }


# The four standard rules, in installation order.
STANDARD_RULES = (
    CacheRule(
        "Keep uploads, theme files and core files at the edge for a month",
        (
            Match(
                PATH,
                "contains",
                ("/wp-content/uploads/", "/wp-content/themes/", "/wp-includes/"),
            ),
        ),
        edge_ttl=MONTH,
        browser_ttl=WEEK,
    ),
    CacheRule(
        "Never cache shop pages or visitors with a cart",
        (
            Match(PATH, "contains", ("/cart", "/checkout", "/my-account")),
            Match(
                COOKIE,
                "contains",
                ("woocommerce_cart_hash", "woocommerce_items_in_cart"),
            ),
        ),
    ),
    CacheRule(
        "Keep style sheets, scripts and fonts at the edge for a month",
        (Match(EXTENSION, "eq", ("css", "js", "woff2", "woff", "ttf")),),
        edge_ttl=MONTH,
        browser_ttl=WEEK,
    ),
    CacheRule(
        "Keep images at the edge and in browsers for a month",
        (
            Match(
                EXTENSION,
                "eq",
                ("jpg", "jpeg", "png", "gif", "webp", "avif", "svg", "ico"),
            ),
        ),
        edge_ttl=MONTH,
        browser_ttl=MONTH,
    ),
)

_FIELDS = "|".join(map(re.escape, (PATH, EXTENSION, COOKIE)))
_TERM = rf'\((?:{_FIELDS}) (?:contains|eq) "[^"\\]*"\)'
_EXPRESSION = rf"^{_TERM}(?: or {_TERM})*+\z"


def _request_fields() -> dict[str, Column]:
    return {
        PATH: F.coalesce("path", F.lit("")),
        EXTENSION: extension(F.col("path")),
        COOKIE: F.coalesce("cookie", F.lit("")),
    }


def rule_list(rules: Sequence[CacheRule] = STANDARD_RULES) -> Column:
    """Return the rules as a literal array of structs, numbered from 1."""
    return F.array(
        *(
            F.struct(
                F.lit(rule_no).alias("rule_no"),
                F.lit(rule.expression).alias("expression"),
                F.lit(rule.cacheable).alias("cacheable"),
                F.lit(rule.edge_ttl).cast("long").alias("edge_ttl"),
                F.lit(rule.browser_ttl).cast("long").alias("browser_ttl"),
            )
            for rule_no, rule in enumerate(rules, 1)
        )
    )


def winning_rule(
    precedence: str = "last", rules: Sequence[CacheRule] = STANDARD_RULES
) -> Column:
    """Return the number of the ``first`` or ``last`` rule matching a request's path and cookie, or null if none match."""
    if precedence not in ("first", "last"):
        raise ValueError(f"precedence must be first or last, not {precedence!r}")
    fields = _request_fields()

    def evaluate_match(match: Match) -> Column:
        field = fields[match.field]
        return (
            contains_any(field, match.values)
            if match.operator == "contains"
            else field.isin(*match.values)
        )

    matched = [
        F.when(any_of(map(evaluate_match, rule.matches)), rule_no)
        for rule_no, rule in enumerate(rules, 1)
    ]
    return F.coalesce(*(matched if precedence == "first" else reversed(matched)))


def with_policy(
    requests: DataFrame, rules: Sequence[CacheRule] = STANDARD_RULES
) -> DataFrame:
    """Add the ``action``, ``edge_ttl`` and ``browser_ttl`` for each request's ``rule_no``."""
    rule = F.get(rule_list(rules), F.col("rule_no") - 1)
    action = (
        F.when(rule["cacheable"], "cache")
        .when(~rule["cacheable"], "bypass")
        .otherwise("default")
    )
    return requests.withColumns(
        {
            "action": action,
            "edge_ttl": rule["edge_ttl"],
            "browser_ttl": rule["browser_ttl"],
        }
    )


def _parse_captured_rules(body: Column) -> Column:
    """Parse captured rules into terms once for all requests, dropping rules with unsupported expressions."""

    def parse_term(text: Column) -> Column:
        tokens = F.split(F.substr(text, F.lit(2), F.length(text) - 3), " ", 3)
        return F.struct(
            tokens[0].alias("field"),
            tokens[1].alias("operator"),
            F.substr(tokens[2], F.lit(2)).alias("text"),
        )

    def parse_rule(rule: Column, index: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(rule["expression"], F.lit(_TERM), 0), parse_term
        )
        return F.struct(
            (index + 1).alias("rule_no"),
            rule["action_parameters"]["cache"].alias("cacheable"),
            rule["action_parameters"]["edge_ttl"]["default"].alias("edge_ttl"),
            F.when(rule["expression"].rlike(_EXPRESSION), terms).alias("terms"),
        )

    rules = F.transform(responses.result(body, "rules")["rules"], parse_rule)
    return F.filter(rules, lambda rule: rule["terms"].isNotNull())


def evaluate_captured_rules(requests: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the last matching rule for each distinct request, using its zone's captured rules as of the request time.

    ``checks`` must contain successful ``rules`` response bodies. Expressions other than ``or``-joined terms never match.
    """
    versions = checks.select(
        "zone_name",
        F.col("captured_at").alias("at"),
        F.col("check_id").alias("id"),
        _parse_captured_rules(F.col("rules")).alias("rules"),
    )
    fields = _request_fields()
    events = requests.select(
        "zone_name",
        F.col("requested_at").alias("at"),
        F.col("request_id").alias("id"),
        fields[PATH].alias("path"),
        fields[COOKIE].alias("cookie"),
    )

    def evaluate_term(term: Column) -> Column:
        field = (
            F.when(term["field"] == PATH, F.col("path"))
            .when(term["field"] == EXTENSION, F.col("extension"))
            .otherwise(F.col("cookie"))
        )
        return F.when(term["operator"] == "eq", field == term["text"]).otherwise(
            field.contains(term["text"])
        )

    matched_rule = last_where(
        F.col("in_force.rules"), lambda rule: F.exists(rule["terms"], evaluate_term)
    )
    return (
        as_of_join(events, versions, ["zone_name"], "at", "id", "in_force")
        .withColumn("extension", fields[EXTENSION])
        .select(
            F.col("id").alias("request_id"),
            F.col("in_force.id").alias("check_id"),
            matched_rule.alias("rule"),
        )
        .select(
            "request_id", "check_id", "rule.rule_no", "rule.cacheable", "rule.edge_ttl"
        )
    )
