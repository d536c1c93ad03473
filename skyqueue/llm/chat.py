"""Formatting conversations as training windows of a token budget, in built-in functions only.

Prefix sums of the turns' tokens cut a conversation between turns, into spans that are as long as the budget
allows. Each window repeats the opening system turn and a limited history before its own, *fresh* turns. Only
fresh assistant turns are under the loss mask, so every answer is a target exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from skyqueue.errors import ConfigurationError
from skyqueue.llm.columns import clean_text


@dataclass(frozen=True)
class ChatTemplate:
    """A window is ``start``, then per turn ``role_start``, the role, ``role_end``, the text and ``turn_end``.

    Inside roles and texts, a backslash is put after each backslash and after the first character of each marker
    or ``reserved`` string. No control string survives that, and dropping the backslashes again restores the text.
    """

    start: str = "<s>"
    role_start: str = "[ROLE]"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<unk>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ConfigurationError(
                "A control string needs at least two characters and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.role_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        openings = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *openings]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, window: Column) -> Column:
        """The turns of a formatted window, as an array of unescaped ``role`` and ``text``."""
        parts = F.split(
            window, "|".join(map(re.escape, [self.role_start, self.turn_end]))
        )
        turns = F.filter(parts, lambda part, index: index % 2 == 1)
        return transform(
            transform(turns, lambda turn: F.split(turn, re.escape(self.role_end))),
            lambda turn: struct(
                self.unescape(turn[0]).alias("role"),
                self.unescape(turn[1]).alias("text"),
            ),
        )


@dataclass(frozen=True)
class WindowConfig:
    """A window's tokens, and the most turns and tokens of history that it repeats. Each marker is one token.

    Every ``block_turns``-th turn starts a window, which lets tasks share a conversation of any length.
    """

    max_tokens: int = 512
    history_turns: int = 2
    history_tokens: int = 192
    block_turns: int = 256


def estimate_tokens(text: Column) -> Column:
    """One token per run of letters or digits, and one per other visible character."""
    return regexp_count(text, lit(r"[\p{L}\p{M}\p{N}]+|\S"))


def _group_turns_into_blocks(
    conversations: DataFrame, budget: WindowConfig
) -> DataFrame:
    """Per conversation and block: its ``turns`` with their positions, the history before them and a system turn.

    Positions are counted within ranges of ``turn`` and offset by the sizes of the earlier ranges, so no task
    sorts a long conversation. One that lies in a single range and block is not shuffled a second time.
    """
    size = budget.block_turns
    stretch = expr(
        f"named_struct('conv_id', conv_id, 'range', bigint(turn) div {size}) AS stretch"
    )
    rows = conversations.select(
        stretch, "turn", clean_text("role").alias("role"), clean_text().alias("text")
    )
    whole = Window.partitionBy("stretch.conv_id")
    earlier = F.sum("count").over(whole.orderBy(asc_nulls_last("stretch.range"))) - col(
        "count"
    )
    sizes = (
        rows.groupBy("stretch")
        .count()
        .withColumns({"earlier": earlier, "n_turns": F.sum("count").over(whole)})
    )
    position = (
        col("earlier")
        + row_number().over(
            Window.partitionBy("stretch").orderBy("turn", "role", "text")
        )
        - 1
    )

    def numbered(chosen: Column) -> DataFrame:
        return rows.join(
            sizes.filter(chosen).hint("shuffle_hash"), "stretch"
        ).withColumn("position", position)

    is_short = (col("count") == col("n_turns")) & (col("n_turns") <= size)
    needed_until = f"if(position = 0 AND role = 'system', n_turns, position + {budget.history_turns})"
    blocks = expr(
        f"explode(sequence(position div {size}, least({needed_until}, n_turns - 1) div {size}))"
    )
    turns = sort_array(collect_list(struct("position", "role", "text"))).alias("turns")
    short = (
        numbered(is_short)
        .groupBy("stretch")
        .agg(turns)
        .selectExpr("stretch.conv_id", "0L AS block", "turns")
    )
    long = (
        numbered(~is_short)
        .withColumn("block", blocks)
        .groupBy("stretch.conv_id", "block")
        .agg(turns)
    )
    return short.withColumn("is_whole", lit(True)).unionByName(
        long.withColumn("is_whole", lit(False))
    )


def _window_bounds(budget: WindowConfig) -> Column:
    """Each window's ``start`` and its first ``fresh`` turn, from the prefix ``sums`` and the ``room`` for them."""
    history_start = f"""array_min(filter(
        sequence(greatest(next - {budget.history_turns}, 0), next),
        start -> start = next
            OR sums[next] - sums[start] <= {budget.history_tokens} AND sums[next + 1] - sums[start] <= room))"""
    return expr(
        f"""aggregate(
        sequence(n_history, greatest(size(dialogue) - 1, n_history)),
        cast(array() AS array<struct<start: int, fresh: int>>),
        (spans, next) -> if(
            size(spans) > 0 AND sums[next + 1] - sums[element_at(spans, -1).start] <= room,
            spans,
            array_append(spans, named_struct('start', {history_start}, 'fresh', next))))"""
    )


def _with_windows(blocks: DataFrame, budget: WindowConfig) -> DataFrame:
    """Add each block's ``windows``, each with its ``turns`` and the position of the first fresh one."""
    is_system = "turn.position = 0 AND turn.role = 'system'"
    block_start = f"block * {budget.block_turns}"
    split = blocks.selectExpr(
        "*",
        f"filter(turns, turn -> {is_system}) AS system",
        f"filter(turns, turn -> NOT ({is_system})) AS dialogue",
    )
    summed = split.selectExpr(
        "*",
        "aggregate(dialogue.n_tokens, array(0L), (sums, n) -> array_append(sums, element_at(sums, -1) + n)) AS sums",
        f"{budget.max_tokens - 1} - coalesce(get(system.n_tokens, 0), 0) AS room",
        f"size(filter(dialogue.position, position -> position < {block_start})) AS n_history",
    )
    stop = "coalesce(get(spans.fresh, index + 1), size(dialogue))"
    windows = expr(
        f"""transform(spans, (span, index) -> named_struct(
        'first_turn', if(index = 0, {block_start}, dialogue[span.fresh].position),
        'turns', concat(system, slice(dialogue, span.start + 1, {stop} - span.start))))"""
    )
    return summed.withColumn("spans", _window_bounds(budget)).withColumn(
        "windows", windows
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(
        numbers, lit(0).cast("bigint"), lambda total, number: total + number
    )


def _loss_spans(window: Column, template: ChatTemplate, mask_turn_end: bool) -> Column:
    def advance(done: Column, turn: Column) -> Column:
        start = done["at"] + length(turn["head"])
        end = start + length(turn["body"]) + len(template.turn_end)
        span = struct(
            start.alias("start"),
            (end if mask_turn_end else end - len(template.turn_end)).alias("end"),
        )
        is_target = (turn["role"] == "assistant") & (
            turn["position"] >= window["first_turn"]
        )
        spans = when(is_target, array_append(done["spans"], span)).otherwise(
            done["spans"]
        )
        return struct(end.alias("at"), spans.alias("spans"))

    no_spans = array().cast("array<struct<start: int, end: int>>")
    beginning = struct(lit(len(template.start)).alias("at"), no_spans.alias("spans"))
    return aggregate(window["turns"], beginning, advance)["spans"]


def format_conversations(
    conversations: DataFrame,
    budget: WindowConfig = WindowConfig(),
    template: ChatTemplate = ChatTemplate(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    mask_turn_end: bool = False,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    The result has a row per ``conv_id`` and ``block`` of turns, with its ``windows`` and ``is_whole``, which
    promises that the conversation has no other block; :func:`training_rows` gives a row per window.

    A window has ``first_turn``, the position of its first fresh turn; ``n_turns``, of which the first
    ``n_repeated`` were fresh earlier; ``n_tokens``; ``over_budget``; ``text``; and ``loss_spans``, half-open in
    code points, which include each answer's end marker if ``mask_turn_end``.

    A null role or text is empty. Rows are ordered by ``turn``, nulls last, then by role and text; repeated rows
    are all kept, and rows without a ``conv_id`` form one conversation. Nothing is truncated: a turn that does not
    fit beside the system turn gets a window of its own, without history, which is ``over_budget``.
    """

    def escaped(turn: Column) -> Column:
        role = template.escape(turn["role"])
        return struct(
            turn["position"].alias("position"),
            turn["role"].alias("role"),
            concat(lit(template.role_start), role, lit(template.role_end)).alias(
                "head"
            ),
            template.escape(turn["text"]).alias("body"),
            (count_tokens(role) + 3).alias("n_tokens"),
        )

    def counted(turn: Column) -> Column:
        return turn.withField("n_tokens", turn["n_tokens"] + count_tokens(turn["body"]))

    def rendered(window: Column) -> Column:
        turns = window["turns"]
        n_tokens = _array_sum(window["turns"]["n_tokens"]) + 1
        spelt = transform(
            turns,
            lambda turn: concat(turn["head"], turn["body"], lit(template.turn_end)),
        )
        return struct(
            window["first_turn"].alias("first_turn"),
            F.size(turns).alias("n_turns"),
            F.size(
                F.filter(
                    turns["position"], lambda position: position < window["first_turn"]
                )
            ).alias("n_repeated"),
            n_tokens.alias("n_tokens"),
            (n_tokens > budget.max_tokens).alias("over_budget"),
            concat(lit(template.start), array_join(spelt, "")).alias("text"),
            _loss_spans(window, template, mask_turn_end).alias("loss_spans"),
        )

    blocks = _group_turns_into_blocks(conversations, budget).withColumn(
        "turns", transform(transform("turns", escaped), counted)
    )
    windows = transform("windows", rendered).alias("windows")
    return _with_windows(blocks, budget).select("conv_id", "block", "is_whole", windows)


def explode_windows(formatted: DataFrame) -> DataFrame:
    """One row per window, with its ``conv_id``."""
    return formatted.selectExpr("conv_id", "inline_outer(windows)")


def parse_new_turns(window: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns that a window adds to its conversation, parsed back from its text."""
    return F.filter(
        template.parse(window["text"]),
        lambda turn, index: index >= window["n_repeated"],
    )


def extract_loss_text(
    window: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All of a window's text that lies under its loss mask, unescaped."""
    spans, text = window["loss_spans"], window["text"]
    masked = transform(
        spans,
        lambda span: substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return template.unescape(array_join(masked, ""))


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read the windows back into one row per conversation, to prove that formatting lost and repeated nothing.

    ``turns_sha256`` covers role, line break, text and line break of each of the ``n_turns`` turns, and
    ``loss_sha256`` the ``loss_chars`` code points under the masks. SHA-256 cannot be computed in parts, so this
    audit, unlike the formatting, gathers the blocks of a long conversation in one row.
    """
    turns = flatten(
        transform("windows", lambda window: parse_new_turns(window, template))
    )
    read = formatted.withColumns(
        {
            "lines": transform(
                turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
            ),
            "losses": transform(
                "windows", lambda window: extract_loss_text(window, template)
            ),
            "lengths": transform("windows", lambda window: length(window["text"])),
        }
    )
    lists = ("lines", "losses", "lengths")
    gathered = (
        read.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(sort_array(collect_list(struct("block", *lists))).alias("blocks"))
        .select("conv_id", *(flatten(f"blocks.{name}").alias(name) for name in lists))
    )
    return gathered.unionByName(
        read.filter("is_whole").select("conv_id", *lists)
    ).select(
        "conv_id",
        expr("bigint(size(lines)) AS n_turns"),
        expr("sha2(array_join(lines, ''), 256) AS turns_sha256"),
        expr("bigint(length(array_join(losses, ''))) AS loss_chars"),
        expr("sha2(array_join(losses, ''), 256) AS loss_sha256"),
        _array_sum(col("lengths")).alias("formatted_chars"),
        F.size("lengths").alias("n_windows"),
    )
