"""Format conversations as training text with a loss mask, and parse them back, using only Spark SQL.

A turn is ``<|turn|>role<|text|>text<|end|>``. Control strings in a role or text are escaped by
inserting a backslash after their first character, in addition to any already there. Content therefore
cannot open or close a turn, the escaping is reversible, and all other text is unchanged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count_if,
    first,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_binary,
    transform,
    when,
)

from lotwatch.llm.chat_layouts import LAYOUTS, Layouts, as_records, normalize_turns

TURN_START = "<|turn|>"
TEXT_START = "<|text|>"
TURN_END = "<|end|>"

# Delimiters of this template and of other common templates, which a tokenizer might also treat as special tokens.
CONTROL_STRINGS = (
    TURN_START,
    TEXT_START,
    TURN_END,
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


def _control_start_pattern(backslash_pattern: str) -> str:
    """Build a regex capturing a control string's first character, with ``backslash_pattern`` before its suffix."""
    branches = []
    for first_char in sorted({control[0] for control in CONTROL_STRINGS}):
        suffixes = "|".join(
            re.escape(control[1:])
            for control in CONTROL_STRINGS
            if control[0] == first_char
        )
        branches.append(f"{re.escape(first_char)}(?={backslash_pattern}(?:{suffixes}))")
    return f"({'|'.join(branches)})"


def escape(text: Column | str) -> Column:
    """Escape every control string in ``text``."""
    return regexp_replace(text, _control_start_pattern(r"\\*+"), r"$1\\")


def unescape(text: Column | str) -> Column:
    """Restore the original text from the output of ``escape``."""
    return regexp_replace(text, _control_start_pattern(r"\\++") + r"\\", "$1")


def format_conversations(
    records_df: DataFrame,
    layouts: Layouts = LAYOUTS,
    loss_roles: Sequence[str] = ("assistant",),
    positions_per_part: int | None = None,
) -> DataFrame:
    """Format ``conv_id, position, record`` rows as ``conv_id, formatted, loss_spans, skipped_records``.

    ``loss_spans`` holds the zero-based ``start`` and ``length``, in UTF-8 bytes, of the text of each
    turn whose role is in ``loss_roles``. Records are sorted by position, with nulls last and ties
    broken by role and text. Duplicate records are kept. Null ids are grouped into one conversation.
    Records that match no layout are counted in ``skipped_records``.

    Requires one shuffle, and each output row must fit in a task's memory. By default a row is a whole
    conversation. Set ``positions_per_part`` to split long conversations across tasks, with one row
    and mask per numbered ``part``. Records with a null position go into a null part.
    """
    part_cols = (
        {"part": floor(col("position") / positions_per_part)}
        if positions_per_part
        else {}
    )
    group_keys = ["conv_id", *part_cols]
    entry = struct(isnull("position").alias("unplaced"), "position", "turns")
    sorted_entries = sort_array(collect_list(when(isnotnull("turns"), entry)))
    parts_df = (
        normalize_turns(records_df, layouts)
        .withColumns(part_cols)
        .groupBy(*group_keys)
        .agg(
            flatten(sorted_entries["turns"]).alias("turns"),
            count_if(isnull("turns")).alias("skipped_records"),
        )
    )
    turns_df = parts_df.select(
        *group_keys, "skipped_records", posexplode_outer("turns").alias("index", "turn")
    )
    header = concat(lit(TURN_START), escape("turn.role"), lit(TEXT_START))
    escaped_df = turns_df.withColumns({"header": header, "body": escape("turn.text")})

    rendered = concat("header", "body", lit(TURN_END))
    length = octet_length("body")
    end_offset = F.sum(octet_length(rendered)).over(
        Window.partitionBy(*group_keys).orderBy("index")
    )
    span = struct(
        (end_offset - len(TURN_END) - length).cast("int").alias("start"),
        length.alias("length"),
    )
    spans_df = escaped_df.withColumn(
        "span", when(col("turn.role").isin(*loss_roles), span)
    )
    texts = sort_array(collect_list(struct("index", rendered.alias("text"))))["text"]
    return spans_df.groupBy(*group_keys).agg(
        array_join(texts, "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_spans"),
        first("skipped_records").alias("skipped_records"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation back into an array of ``role, text`` structs."""

    def parse_turn(raw_turn: Column) -> Column:
        parts = split(
            raw_turn.substr(lit(len(TURN_START) + 1), F.length(raw_turn)),
            re.escape(TEXT_START),
        )
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def masked_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract, unescape and concatenate the text covered by a formatted conversation's loss mask."""

    # Bind the text to a lambda variable so it is converted to bytes once rather than once per span.
    def extract_spans(text_bytes: Column) -> Column:
        spans = transform(
            loss_spans,
            lambda span: text_bytes.substr(span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )
        return array_join(transform(spans, lambda text: unescape(text)), "")

    return transform(array(to_binary(formatted, lit("utf-8"))), extract_spans)[0]


def audit_conversations(conversations_df: DataFrame) -> DataFrame:
    """Compute counts and digests for each ``format_conversations`` row, to reconcile it with its source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars``
    and ``loss_sha256`` cover the output of ``masked_text``.
    """
    parsed_df = conversations_df.select(
        "conv_id",
        parse_turns("formatted").alias("turns"),
        masked_text("formatted", "loss_spans").alias("trained"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def format_turn_table(
    turns_df: DataFrame, positions_per_part: int | None = None
) -> DataFrame:
    """Apply ``format_conversations`` to a table with one row per turn: ``conv_id, turn, role, text``."""
    records_df = as_records(turns_df, "conv_id", ["role", "text"], position="turn")
    return format_conversations(records_df, positions_per_part=positions_per_part)
