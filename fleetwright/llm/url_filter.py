"""URL filtering with static allow/block rules and path templates learned from labelled pages.

Each host's paths form a tree. Numeric or id-like segments, and rare segments at high-cardinality depths, become
wildcards. Sibling branches with statistically indistinguishable bad-page rates are merged to pool their labels.
A template is rejected if its smoothed bad-page rate is high. Every step is an aggregation or a many-to-one
join, so a host's rows are never collected into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.llm.frames import checkpoint, checkpoint_with_metrics
from fleetwright.operators.skew import Lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LONG_HEXADECIMAL = "[0-9a-fA-F][0-9a-fA-F-]{15,}"
_WILDCARD = "*"
_MERGED_PLACEHOLDER = "{similar}"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class Rule:
    """A static ``verdict`` for paths with the prefix ``path``, on ``host`` and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host concatenated with the path."""
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring path templates.

    If a host has at least ``variety`` distinct segments at one depth, those on fewer than ``support`` pages become
    wildcards. Siblings with at least ``evidence`` labels each are merged if their bad-page rates are within
    ``deviations`` standard errors. A template's purity is its bad-page rate after adding ``smoothing`` pseudo-counts
    at the corpus-wide rate. A template is rejected if it has a bad page and its purity is at least ``reject_from``.
    """

    variety: int = 10
    support: int = 3
    evidence: int = 5
    deviations: float = 1.96
    smoothing: float = 4.0
    reject_from: float = 0.5


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _normalise_path(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _LONG_HEXADECIMAL, "{id}"), "[0-9]+", "{n}"
    )


def _route_key(host: Column, path: Column) -> Column:
    """Hash the host and normalised path into a compact join key."""
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), _normalise_path(path)), 256))


def _generalise_routes(routes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return one row per route and ``depth``, with its ``segment`` (or a wildcard) and its ``node`` and ``parent`` ids."""
    segments = routes.select(
        "route",
        "host",
        *_COUNT_COLUMNS,
        F.posexplode(F.split("shape", "/")).alias("depth", "segment"),
    )
    level_keys = ["host", "depth"]
    segment_counts = checkpoint(
        segments.groupBy(*level_keys, "segment").agg(F.sum("pages").alias("uses"))
    )
    cardinality = segment_counts.groupBy(level_keys).agg(F.count("*").alias("variety"))
    high_cardinality = Lookup(
        cardinality.filter(F.col("variety") >= settings.variety), level_keys
    )
    frequent = Lookup(
        high_cardinality.keep(segment_counts.filter(F.col("uses") >= settings.support)),
        [*level_keys, "segment"],
    )
    joined = frequent.join(
        high_cardinality.join(segments, "left", ["route"]),
        "left",
        ["route"],
        origin=segments,
    )
    is_wildcard = F.col("variety").isNotNull() & F.col("uses").isNull()
    generalised = joined.withColumn(
        "segment", F.when(is_wildcard, _WILDCARD).otherwise(F.col("segment"))
    )

    # A node's id is the cumulative XOR of the segment hashes along its path, so its size is independent of depth.
    segment_hash = F.xxhash64("host", "depth", "segment")
    node_id = F.bit_xor(segment_hash).over(Window.partitionBy("route").orderBy("depth"))
    return generalised.select(
        *segments.columns,
        node_id.alias("node"),
        node_id.bitwiseXOR(segment_hash).alias("parent"),
    )


def _merged_nodes(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the siblings to merge: the one with the most labels and those a z-test cannot distinguish from it."""
    parent_keys = ["host", "parent"]
    nodes = checkpoint(
        segments.groupBy(*parent_keys, "node")
        .agg(*_sum_counts())
        .filter(F.col("labelled") >= max(settings.evidence, 1))
    )
    leader = F.max(F.struct("labelled", "bad", "node")).alias("leader")
    leaders = (
        nodes.groupBy(parent_keys)
        .agg(leader, F.count("*").alias("siblings"))
        .filter(F.col("siblings") > 1)
    )
    with_leader = Lookup(leaders, parent_keys).join(nodes, identity=["node"])
    labelled, bad, leader_labelled, leader_bad = map(
        F.col, ("labelled", "bad", "leader.labelled", "leader.bad")
    )
    pooled_rate = (bad + leader_bad) / (labelled + leader_labelled)
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / leader_labelled)
    )
    is_similar = (
        F.abs(bad / labelled - leader_bad / leader_labelled)
        <= settings.deviations * std_error
    )
    similar_siblings = with_leader.filter(
        is_similar & (F.col("node") != F.col("leader.node"))
    )
    merged = similar_siblings.select(
        F.explode(F.array("node", "leader.node")).alias("node")
    ).distinct()
    return merged.withColumn("merged", F.lit(True))


def _learn_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """Learn ``template``, ``purity`` and ``rejected`` per ``route`` from pages (``host``, ``path``, ``is_bad``)."""
    host, path = F.col("host"), F.col("path")
    route_counts = pages.groupBy(
        _route_key(host, path).alias("route"),
        host,
        _normalise_path(path).alias("shape"),
    ).agg(
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    routes, corpus_totals = checkpoint_with_metrics(
        route_counts, labelled=F.sum("labelled"), bad=F.sum("bad")
    )
    segments = checkpoint(_generalise_routes(routes, settings))
    segments = Lookup(_merged_nodes(segments, settings), ["node"]).join(
        segments, "left", ["route"]
    )
    segment = (
        F.when(F.col("merged"), _MERGED_PLACEHOLDER)
        .otherwise(F.col("segment"))
        .alias("segment")
    )
    template = F.array_join(
        F.sort_array(F.collect_list(F.struct("depth", segment)))["segment"], "/"
    )
    routes = checkpoint(
        segments.groupBy("route", "host", *_COUNT_COLUMNS).agg(
            template.alias("template")
        )
    )

    prior = corpus_totals["bad"] / max(corpus_totals["labelled"], 1)
    purity = F.try_divide(
        F.col("bad") + settings.smoothing * prior,
        F.col("labelled") + settings.smoothing,
    )
    is_rejected = (F.col("bad") > 0) & (purity >= settings.reject_from)
    templates = routes.groupBy("host", "template").agg(*_sum_counts())
    scored = templates.select(
        "host", "template", purity.alias("purity"), is_rejected.alias("rejected")
    )
    return (
        Lookup(scored, ["host", "template"])
        .join(routes, identity=["route"])
        .select("route", *scored.columns[1:])
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    best_match = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK)
    ):
        host_matches = (host == rule.host.lower()) | host.endswith(
            f".{rule.host.lower()}"
        )
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        best_match = F.when(
            host_matches & path.startswith(rule.path), rule_struct
        ).otherwise(best_match)
    return best_match


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each ``url``, learning from the pages whose boolean ``is_bad`` is not null.

    Adds ``host`` (after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased), ``path`` (from there up
    to ``?`` or ``#``), the name of the longest matching ``rule`` or null, the path's ``template`` and its ``purity``,
    and the ``verdict``: the rule's verdict if one matches, else ``block`` for a rejected template, else ``allow``.
    Ties between rules of equal length are broken by the longer host, then in favour of ``block``.

    A URL that is null or lacks ``://`` has an empty host and path. URLs are never truncated. Duplicate rows are all
    counted and retained. The six output columns replace any of the same name; other columns are unchanged.
    Empty input produces empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    templates = _learn_templates(
        parsed.select("host", "path", F.col("is_bad").cast("boolean")), settings
    )

    # Pack each page into a struct to avoid column name collisions in the join.
    route = _route_key(F.col("host"), F.col("path")).alias("route")
    # Salt hot routes by a hash of the whole row, because many pages may have the same URL or a null one.
    row_hash = F.xxhash64(F.col("page").cast("string"))
    keyed_pages = parsed.select(F.struct("*").alias("page"), route).withColumn(
        "identity", row_hash
    )
    joined = Lookup(templates, ["route"]).join(keyed_pages, identity=["identity"])
    rule = _longest_matching_rule(rules, F.col("page.host"), F.col("page.path"))
    page = (
        F.col("page")
        .withField("rule", rule["name"])
        .withField(
            "verdict",
            F.coalesce(
                rule["verdict"], F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
            ),
        )
        .withField("template", F.col("template"))
        .withField("purity", F.col("purity"))
    )
    return joined.select(page.alias("page")).select("page.*")
