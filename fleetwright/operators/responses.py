"""Parse captured CDN API responses using explicit schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.functions.documents import is_json_object
from fleetwright.functions.lists import deduplicate_by_field, first_where, or_empty
from fleetwright.functions.text import or_false, concat_strings
from fleetwright.operators.ordered import first_row_per_group

# The phase of the ruleset that holds a zone's cache rules.
CACHE_PHASE = "http_request_cache_settings"

_TTL_SCHEMA = "STRUCT<mode: STRING, default: BIGINT>"
_RULE_SCHEMA = f"""STRUCT<
    expression: STRING, description: STRING, action: STRING,
    action_parameters: STRUCT<cache: BOOLEAN, edge_ttl: {_TTL_SCHEMA}, browser_ttl: {_TTL_SCHEMA}>
>"""
_MINIFY_FIELDS = ("css", "html", "js")
_MINIFY_SCHEMA = f"STRUCT<{', '.join(f'{name}: STRING' for name in _MINIFY_FIELDS)}>"
RESULT_SCHEMAS = {
    "zones": "ARRAY<STRUCT<id: STRING, name: STRING>>",
    "settings": f"ARRAY<STRUCT<id: STRING, value: STRING, parts: {_MINIFY_SCHEMA}, editable: BOOLEAN>>",
    "tiered": "STRUCT<id: STRING, value: STRING>",
    "rulesets": "ARRAY<STRUCT<id: STRING, phase: STRING>>",
    "rules": f"STRUCT<id: STRING, rules: ARRAY<{_RULE_SCHEMA}>>",
}
# Keep the errors and result as raw JSON strings so that a malformed element does not affect the others.
_ENVELOPE_SCHEMA = "success BOOLEAN, errors ARRAY<STRING>, result STRING"


def pivot_checks(captures: DataFrame, step: str, *other_steps: str) -> DataFrame:
    """Pivot to one row per check that captured ``step``, with a response body column for each given step.

    ``operator_id``, ``zone_name`` and ``captured_at`` come from ``step``. A single aggregation both
    deduplicates the rows and pivots the steps.
    """

    def get_step_value(step_name: str, column: str) -> Column:
        return F.first(
            F.when(F.col("step") == step_name, F.col(column)), ignorenulls=True
        )

    steps = (step, *other_steps)
    return (
        captures.filter(F.col("step").isin(*steps))
        .groupBy("check_id")
        .agg(
            *(
                get_step_value(step, column).alias(column)
                for column in ("operator_id", "zone_name", "captured_at")
            ),
            *(get_step_value(name, "body").alias(name) for name in steps),
        )
        .filter(F.col("captured_at").isNotNull())
    )


def is_successful(body: Column) -> Column:
    """Whether ``body`` is one whole JSON object that reports success. A cut-off body never is."""
    return is_json_object(body, flag="success")


def get_successful_checks(captures: DataFrame, step: str) -> DataFrame:
    """Like :func:`pivot_checks`, but return only the checks whose ``step`` succeeded."""
    return pivot_checks(captures, step).filter(is_successful(F.col(step)))


def latest_per_zone(df: DataFrame) -> DataFrame:
    """Return each zone's latest row by ``captured_at``, breaking ties by the highest ``check_id``."""
    return first_row_per_group(
        df, ["zone_name"], [F.desc("captured_at"), F.desc("check_id")]
    )


def body_if_successful(body: Column) -> Column:
    """Return ``body`` if it reports success, otherwise null."""
    return F.when(is_successful(body), body)


def result(body: Column, step: str) -> Column:
    """Parse the ``result`` field of a successful response using the schema for ``step``."""
    return F.from_json(body, f"result {RESULT_SCHEMAS[step]}")["result"]


def _value_text(setting: Column) -> Column:
    parts = setting["parts"]
    formatted_parts = (
        concat_strings(f"{name}=", F.coalesce(parts[name], F.lit("null")))
        for name in _MINIFY_FIELDS
    )
    return F.when(parts.isNotNull(), F.concat_ws(" ", *formatted_parts)).otherwise(
        setting["value"]
    )


def parse_setting_values(body: Column) -> Column:
    """Parse a successful settings body into ``setting_id``, ``value`` and ``editable``, keeping the first per id."""
    # A value can be a string, number or object. To fit one schema, quote numbers (so TLS version 1.0 does not
    # become 1) and move objects to a separate field.
    normalised_body = F.regexp_replace(
        body, r'("value"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"'
    )
    normalised_body = F.regexp_replace(
        normalised_body, r'"value"(?=\s*:\s*\{)', '"parts"'
    )
    values = F.transform(
        deduplicate_by_field(result(normalised_body, "settings"), "id"),
        lambda setting: F.struct(
            setting["id"].alias("setting_id"),
            _value_text(setting).alias("value"),
            setting["editable"].alias("editable"),
        ),
    )
    return or_empty(values)


def cache_rulesets(body: Column) -> Column:
    """Return the cache-phase rulesets from a successful rulesets response."""
    return or_empty(
        F.filter(
            result(body, "rulesets"), lambda ruleset: ruleset["phase"] == CACHE_PHASE
        )
    )


def cache_ruleset_id(body: Column) -> Column:
    """Return the first non-null id from :func:`cache_rulesets`, or null if there is none."""
    return first_where(cache_rulesets(body)["id"], Column.isNotNull)


def parse_envelopes(captures: DataFrame) -> DataFrame:
    """Return the captured API responses with ``readable``, ``ok``, ``error_message`` and ``result_count``."""
    envelope, ok = F.col("envelope"), F.col("ok")
    items = F.from_json("body", "result ARRAY<STRING>")["result"]
    has_result = envelope["result"].isNotNull()
    first_error = F.from_json(F.get(envelope["errors"], 0), "message STRING")
    message = F.coalesce(first_error["message"], F.lit("Unknown error"))
    return (
        captures.filter(F.col("step").isin(*RESULT_SCHEMAS))
        .withColumn("readable", is_json_object(F.col("body")))
        .withColumn(
            "envelope", F.when(F.col("readable"), F.from_json("body", _ENVELOPE_SCHEMA))
        )
        .withColumn("ok", or_false(envelope["success"]))
        .withColumn("error_message", F.when(~ok, message))
        .withColumn(
            "result_count",
            F.when(ok, F.coalesce(F.array_size(items), has_result.cast("int"))),
        )
        .drop("envelope")
    )
