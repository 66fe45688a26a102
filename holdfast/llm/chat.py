"""Format conversations as training text with a loss mask, using only native Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.columns import null_to_empty
from holdfast.llm.prefix_sums import with_prefix_sum
from holdfast.llm.scratch import materialize_lookup


@dataclass(frozen=True)
class ChatTemplate:
    """Markers and escaping rules for formatting a conversation.

    A block consists of ``role_start``, the role, ``role_end``, the turn texts joined by ``separator``, and
    ``block_end``.

    In roles and texts, ``control_strings`` are escaped with a backslash after their first character, and backslashes
    are doubled. This prevents marker injection and lets every input round-trip.
    """

    role_start: str = "<|"
    role_end: str = "|>\n"
    separator: str = "<|more|>"
    block_end: str = "</s>\n"
    control_strings: Sequence[str] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs at least two characters, and no backslash"
            )
        for marker in (self.role_start, self.role_end, self.separator, self.block_end):
            if not marker.startswith(tuple(self.control_strings)):
                raise ValueError(
                    f"the marker {marker!r} does not start with a control string"
                )
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"the marker {marker!r} overlaps itself, so the end of a text could shift it"
                )

    def escape(self, text: Column) -> Column:
        pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return F.regexp_replace(text, rf"\\|{pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into (role, text) turns."""

        def parse_block(role_and_texts: Column) -> Column:
            role = self.unescape(role_and_texts[0])
            texts = F.split(role_and_texts[1], re.escape(self.separator))
            return F.transform(
                texts,
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        blocks = F.array_remove(F.split(formatted, re.escape(self.block_end)), "")
        stripped_blocks = F.transform(
            blocks, lambda block: F.substr(block, F.lit(len(self.role_start) + 1))
        )
        role_text_pairs = F.transform(
            stripped_blocks, lambda block: F.split(block, re.escape(self.role_end), 2)
        )
        return F.flatten(F.transform(role_text_pairs, parse_block))

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Extract the text covered by the loss spans, unescape it and concatenate it without a separator."""
        texts = F.transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )
        return F.array_join(texts, "")


def _split_conversations(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` to each turn. Only conversations longer than ``max_turns`` need row numbering."""
    part_counts_df = df.groupBy("conversation").agg(
        F.ceil(F.count("*") / max_turns).alias("n_parts")
    )
    oversized_df = materialize_lookup(
        part_counts_df.filter("n_parts > 1"), "long-conversations"
    )
    numbered_df = with_prefix_sum(
        df.join(oversized_df, "conversation"), F.col("conversation"), ["turn"], F.lit(1)
    )
    split_df = numbered_df.withColumn("part", F.expr(f"before DIV {max_turns}")).drop(
        "before"
    )
    unsplit_df = df.join(oversized_df, "conversation", "left_anti").withColumns(
        {"n_parts": F.lit(1), "part": F.lit(0)}
    )
    return unsplit_df.unionByName(split_df)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Group sorted turns into (role, texts) blocks of consecutive turns with the same role."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.concat(last_block.texts, F.array(turn.text))
        )
        new_block = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        merged_blocks = F.concat(
            F.slice(blocks, 1, F.size(blocks) - 1), F.array(extended_block)
        )
        return F.when(last_block.role == turn.role, merged_blocks).otherwise(
            F.concat(blocks, F.array(new_block))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_blocks(blocks: Column, template: ChatTemplate) -> Column:
    """Render each turn as (lead, body, tail, trained). The first three fields concatenate to the formatted text."""

    def render_block(block: Column) -> Column:
        header = F.concat(
            F.lit(template.role_start),
            template.escape(block.role),
            F.lit(template.role_end),
        )
        return F.transform(
            block.texts,
            lambda text, index: F.struct(
                F.when(index == 0, header).otherwise(template.separator).alias("lead"),
                template.escape(text).alias("body"),
                F.when(index == F.size(block.texts) - 1, template.block_end)
                .otherwise("")
                .alias("tail"),
                block.role.isin(*template.trained_roles).alias("trained"),
            ),
        )

    return F.flatten(F.transform(blocks, render_block))


def _loss_spans(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.at + F.length(turn.lead)
        end = start + F.length(turn.body)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn.trained, F.concat(acc.spans, span)).otherwise(acc.spans)
        return F.struct((end + F.length(turn.tail)).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        rendered,
        F.struct(F.lit(0).alias("at"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans


def format_conversations(
    df: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 1024
) -> DataFrame:
    """Format rows (conv_id, turn, role, text) into (conv_id, part, n_parts, formatted, loss_spans).

    ``loss_spans`` locates the text of the trained roles as end-exclusive code point offsets into ``formatted``.
    Conversations with more than ``max_turns`` turns are split into parts, so no task collects an unbounded group.

    Every row counts as a turn, including duplicates. Turns are sorted by number (nulls last), then by role and text.
    A null role or text is treated as empty, and rows with a null conv_id form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    if max_turns < 1:
        raise ValueError(f"max_turns must be at least 1, not {max_turns}")
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").alias("number"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    parts_df = _split_conversations(
        df.select(F.struct("conv_id").alias("conversation"), turn.alias("turn")),
        max_turns,
    )
    grouped_df = parts_df.groupBy("conversation", "part", "n_parts").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    rendered_df = grouped_df.withColumn(
        "rendered", _render_blocks(_merge_adjacent_turns(F.col("turns")), template)
    )
    formatted = F.array_join(
        F.transform("rendered", lambda x: F.concat(x.lead, x.body, x.tail)), ""
    )
    spans = _loss_spans(F.col("rendered"))
    return rendered_df.select(
        "conversation.conv_id",
        "part",
        "n_parts",
        formatted.alias("formatted"),
        spans.alias("loss_spans"),
    )


def audit_conversations(
    df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums of their turns and the text in their loss spans.

    Returns one row per conversation: conv_id, n_turns, turns_sha256 (over role, newline, text, newline for each turn),
    loss_chars, loss_sha256 and formatted_chars. Hashing needs the full input in a single value, so unlike formatting,
    this reassembles conversations that were split into parts.
    """
    turns = template.read_turns(F.col("formatted"))
    lines = F.transform(
        turns, lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    masked = template.read_masked(F.col("formatted"), F.col("loss_spans"))
    parsed = F.struct(
        "part",
        lines.alias("lines"),
        masked.alias("masked"),
        F.length("formatted").alias("n_chars"),
    )
    unsplit_df = df.filter("n_parts = 1").select(
        "conv_id", F.array(parsed).alias("read")
    )
    split_df = (
        df.filter("n_parts > 1")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(parsed)).alias("read"))
    )
    conversations_df = unsplit_df.unionByName(split_df).selectExpr(
        "conv_id",
        "flatten(read.lines) AS lines",
        "array_join(read.masked, '') AS masked",
        "read.n_chars",
    )
    return conversations_df.selectExpr(
        "conv_id",
        "bigint(size(lines)) AS n_turns",
        "sha2(array_join(lines, ''), 256) AS turns_sha256",
        "bigint(length(masked)) AS loss_chars",
        "sha2(masked, 256) AS loss_sha256",
        "aggregate(n_chars, 0L, (total, n) -> total + n) AS formatted_chars",
    )
