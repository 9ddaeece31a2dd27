"""Normalize chat records from multiple layouts into canonical turns using schema fingerprints.

A record is a JSON string or a variant. Its sorted nested field paths are hashed, and the hash selects
the layout that locates its roles and texts. Supporting a new layout only requires declaring it.
All logic uses column expressions, so a table with mixed layouts is converted in a single scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Maps dataset-specific role names to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _get_string(node: Column, path: str) -> Column:
    return try_variant_get(node, f"$.{path}", "string")


def _get_array(node: Column, path: str) -> Column:
    return coalesce(
        try_variant_get(node, f"$.{path}".rstrip("."), "array<variant>"), array()
    )


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed role. Its text is read from ``path``, with any text at ``addition`` appended.

    An ``optional`` turn is omitted when its text is empty.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        return {self.path: not self.optional} | (
            {self.addition: False} if self.addition else {}
        )

    def turns(self, record: Column) -> Column:
        """Extract an array of turns from a record."""
        text = concat_ws(
            "\n\n",
            *(nullif(_get_string(record, path), lit("")) for path in self.paths()),
        )
        turn_array = array(_make_turn(lit(self.role), text))
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class Messages:
    """Turns with their own ``role`` field, read from the array at ``path`` or, if unset, the record itself.

    A message's ``text`` is either a string or an array of parts whose ``text`` fields are concatenated.
    """

    path: str | None
    role: str
    text: str
    aliases: Mapping[str, str] | None = None

    def paths(self) -> dict[str, bool]:
        """Return the source field paths, all marked as required."""
        prefix = f"{self.path}[]." if self.path else ""
        return {prefix + self.role: True, prefix + self.text: True}

    def turns(self, record: Column) -> Column:
        """Extract an array of turns from a record."""

        def parse_message(message: Column) -> Column:
            role = _get_string(message, self.role)
            alias_cases = (
                when(role == alias, name)
                for alias, name in (self.aliases or {}).items()
            )
            parts = try_variant_get(
                message, f"$.{self.text}", "array<struct<text: string>>"
            )["text"]
            return _make_turn(
                coalesce(*alias_cases, role),
                coalesce(array_join(parts, ""), _get_string(message, self.text)),
            )

        return transform(
            _get_array(record, self.path) if self.path else array(record), parse_message
        )


Layouts = Mapping[str, Sequence[FixedRoleTurn | Messages]]

_SYSTEM = FixedRoleTurn("system", "system", optional=True)

LAYOUTS: Layouts = {
    "turn": [Messages(None, "role", "text")],
    "messages": [_SYSTEM, Messages("messages", "role", "content", ROLE_ALIASES)],
    "dialogue": [_SYSTEM, Messages("conversations", "from", "value", ROLE_ALIASES)],
    "instruction": [
        _SYSTEM,
        FixedRoleTurn("user", "instruction", addition="input"),
        FixedRoleTurn("assistant", "output"),
    ],
    "completion": [
        _SYSTEM,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "completion"),
    ],
    "response": [
        _SYSTEM,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "response"),
    ],
    "question": [
        FixedRoleTurn("user", "question.title", addition="question.body"),
        FixedRoleTurn("assistant", "answer.body"),
    ],
}


def field_paths(node: Column, depth: int) -> Column:
    """Return a variant's field paths, such as ``a``, ``a.b`` and ``a[].b``, up to ``depth`` levels deep."""
    fields = coalesce(
        map_entries(try_variant_get(node, "$", "map<string, variant>")), array()
    )

    def expand_field(field: Column) -> Column:
        def get_child_paths(child: Column, separator: str) -> Column:
            return transform(
                field_paths(child, depth - 1),
                lambda path: concat(field["key"], lit(separator), path),
            )

        array_paths = flatten(
            transform(
                _get_array(field["value"], ""),
                lambda element: get_child_paths(element, "[]."),
            )
        )
        return concat(
            array(field["key"]),
            get_child_paths(field["value"], "."),
            array_distinct(array_paths),
        )

    return flatten(transform(fields, expand_field)) if depth > 1 else fields["key"]


def _fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(sort_array(paths), "\n"))


def _layouts_by_path_set(layouts: Layouts) -> dict[frozenset[str], str]:
    """Map each valid set of field paths to its layout name, raising if two layouts are ambiguous."""
    layout_by_paths = {}
    for name, parts in layouts.items():
        paths = {
            path: required for part in parts for path, required in part.paths().items()
        }
        optional = [path for path, required in paths.items() if not required]
        for omitted in (
            subset
            for size in range(len(optional) + 1)
            for subset in combinations(optional, size)
        ):
            if (
                existing := layout_by_paths.setdefault(
                    frozenset(paths).difference(omitted), name
                )
            ) != name:
                raise ValueError(
                    f"the layouts {existing} and {name} cannot be told apart"
                )
    return layout_by_paths


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Convert each ``conv_id, position, record`` row to ``conv_id, position, fingerprint, layout, turns``.

    ``turns`` is an array of ``role, text`` structs, with nulls replaced by empty strings. The
    fingerprint excludes paths that no layout reads, so extra metadata is ignored. A null field still
    counts as present. Records that are null, invalid JSON or match no layout are retained with null
    ``layout`` and ``turns``; count them by fingerprint to find unsupported layouts.
    Spark's JSON parser rejects strings over 20 million characters, and variants are limited to 128 MiB.
    """
    layout_by_paths = _layouts_by_path_set(layouts)
    known_paths = sorted(frozenset().union(*layout_by_paths))
    record_paths = field_paths(
        col("record"), depth=max(path.count(".") for path in known_paths) + 1
    )
    record = (
        col("record")
        if dict(records.dtypes)["record"] == "variant"
        else try_parse_json("record")
    )
    parsed = records.select("conv_id", "position", record.alias("record"))
    fingerprinted = parsed.withColumn(
        "fingerprint", _fingerprint(array_intersect(lit(known_paths), record_paths))
    )

    fingerprints = array(*(_fingerprint(lit(list(paths))) for paths in layout_by_paths))
    layout_by_fingerprint = map_from_arrays(
        fingerprints, lit(list(layout_by_paths.values()))
    )
    with_layout = fingerprinted.withColumn(
        "layout", try_element_at(layout_by_fingerprint, col("fingerprint"))
    )
    layout_cases = (
        when(
            col("layout") == name,
            concat(*(part.turns(col("record")) for part in parts)),
        )
        for name, parts in layouts.items()
    )
    return with_layout.select(
        "conv_id",
        "position",
        "fingerprint",
        "layout",
        coalesce(*layout_cases).alias("turns"),
    )


def as_records(
    df: DataFrame, conv_id: str, fields: Sequence[str], position: str | None = None
) -> DataFrame:
    """Pack flat or nested ``fields`` into variant records. ``position`` orders rows within a conversation."""
    return df.select(
        col(conv_id).alias("conv_id"),
        (col(position) if position else lit(0)).alias("position"),
        to_variant_object(struct(*fields)).alias("record"),
    )
