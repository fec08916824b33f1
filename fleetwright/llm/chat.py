"""Chat formatting with prefix-target expansion: one training example per assistant turn.

Each example contains all turns up to and including that reply, and the loss mask covers only the reply. Each
conversation is rendered once, and its examples are prefixes of the rendered text. All processing runs in the JVM.
"""

import re
import string
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwright.llm.frames import partition_count


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start`` role ``role_end`` text ``turn_end``.

    These delimiters and the ``reserved`` strings are control strings. Within a role or text, every ``&`` and the
    first character of each control string are escaped as numeric entities such as ``&#91;`` to prevent turn injection.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(
            control.startswith(prefix)
            for control, prefix in permutations(self.controls, 2)
        ):
            raise ValueError("no control string may be empty or begin with another")
        first_chars = {control[0] for control in self.controls}
        if first_chars & set(
            "".join(control[1:] for control in self.controls) + string.digits
        ):
            raise ValueError(
                "a control string must not begin with a digit, or with a character found inside one"
            )
        if set("".join(self.controls)) & set("&#;"):
            raise ValueError(
                "the characters of entities must not occur in control strings"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped inside a turn."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def _escapes(self) -> list[tuple[Column, Column]]:
        return [
            (F.lit(raw), F.lit(f"&#{ord(raw[0])};{raw[1:]}"))
            for raw in ("&", *self.controls)
        ]

    def escape(self, text: Column) -> Column:
        """Escape ampersands and control strings in ``text``."""
        for raw, escaped in self._escapes():
            text = F.replace(text, raw, escaped)
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        for raw, escaped in reversed(self._escapes()):
            text = F.replace(text, escaped, raw)
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def split_turn(turn: Column) -> Column:
            return F.split(
                F.substr(turn, F.lit(len(self.turn_start) + 1)),
                re.escape(self.role_end),
                2,
            )

        def unescape_turn(parts: Column) -> Column:
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        return F.transform(F.transform(turns, split_turn), unescape_turn)


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, target_role: str, keep_tail: bool
) -> DataFrame:
    """Return one row per conversation with its rendered ``text`` and its example boundaries in ``cuts``."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    rendered_turn = F.concat(
        header, template.escape(F.col("text")), F.lit(template.turn_end)
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    turns_with_offsets = (
        turns.select("conv_id", "turn", role, text)
        .withColumns(
            {
                "n_turns": F.row_number().over(turn_window),
                "is_last": F.lead("role").over(turn_window).isNull(),
            }
        )
        .withColumn("written", rendered_turn)
        .withColumn(
            "stop",
            F.sum(F.length("written")).over(
                Window.partitionBy("conv_id").orderBy("n_turns")
            ),
        )
    )
    is_target = F.col("role") == target_role
    boundary = F.struct(
        "n_turns",
        "is_last",
        "stop",
        F.when(is_target, F.col("stop") - F.length("written") + F.length(header)).alias(
            "loss_start"
        ),
        F.when(is_target, F.col("stop") - len(template.turn_end)).alias("loss_stop"),
    )
    is_example_end = is_target | (F.col("is_last") & F.lit(keep_tail))
    return turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "written")))["written"], ""
        ).alias("text"),
        F.collect_list(F.when(is_example_end, boundary)).alias("cuts"),
        F.sum(F.when(is_example_end, F.col("stop"))).alias("example_chars"),
    )


def prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_tail: bool = False,
    task_chars: int = 8 * 1024**2,
) -> DataFrame:
    """Expand conversations (``conv_id``, ``turn``, ``role``, ``text``) into one example per ``target_role`` turn.

    Returns ``conv_id``, ``n_turns``, ``is_last`` (whether the example includes every turn), the example's ``text``,
    and its loss mask as the zero-based, half-open code point range ``[loss_start, loss_stop)``. The mask covers the
    escaped reply without its delimiters. With ``keep_tail``, a conversation that does not end in a reply gets an
    extra example with a null mask, so no turns are dropped.

    A null role or text is treated as empty. Turns are ordered by turn number (nulls last), then role and text.
    Duplicate rows become duplicate turns, and rows with a null id form one conversation. Other columns are ignored,
    and empty input produces empty output. Nothing is truncated: a conversation must fit in one row because its last
    example contains all of it. If its examples total more than ``task_chars`` characters, the expansion is split
    across multiple tasks.
    """
    rendered = _render_conversations(turns, template, target_role, keep_tail)
    rendered = rendered.withColumn(
        "pieces", F.least(F.ceil(F.col("example_chars") / task_chars), F.size("cuts"))
    )
    shard_boundaries = F.filter(
        "cuts", lambda x: F.pmod(F.xxhash64(x["n_turns"]), "pieces") == F.col("piece")
    )
    sharded = (
        rendered.filter(F.col("pieces") > 1)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .repartition(partition_count(turns.sparkSession), "conv_id", "piece")
        .select("conv_id", "text", shard_boundaries.alias("cuts"))
    )
    all_shards = (
        rendered.filter(F.col("pieces") == 1).select(sharded.columns).union(sharded)
    )
    example_text = F.left("text", F.col("stop").cast("int")).alias("text")
    exploded = all_shards.select("conv_id", "text", F.inline("cuts"))
    return exploded.select(
        "conv_id", "n_turns", "is_last", example_text, "loss_start", "loss_stop"
    )


def trained_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask, or null if it has no mask."""
    start = F.col("loss_start").cast("int")
    stop = F.col("loss_stop").cast("int")
    return template.unescape(F.substr("text", start + 1, stop - start))
