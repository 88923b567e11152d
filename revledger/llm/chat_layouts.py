"""Turning prompt, instruction and message records of any known layout into turns, with built-in functions only.

A record is a JSON text. Its *fingerprint* is the hash of its nested field paths, such as ``messages[].role``. Each
distinct fingerprint is matched once against the declared layouts, and the records look theirs up. A new source
needs a new ``Layout`` and no new code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revledger.llm.runtime import unique_column_name, lookup_join, materialize

_MAX_PATH_DEPTH = 3


@dataclass(frozen=True)
class FieldSource:
    """One turn of a fixed role. Its text is that of a field and of any extra fields, with blank lines between.

    An optional turn is left out where it has no text.
    """

    role: str
    name: str
    extra: Sequence[str] = ()
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.name]

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *(
                F.nullif(_get_field(record, name), F.lit(""))
                for name in [self.name, *self.extra]
            ),
        )
        turns = F.array(_build_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageSource:
    """One turn per element of the list ``within``, or one for the record itself, with its role in a field.

    With ``part``, the text field is itself a list, and the text is that field of its elements in a row.
    """

    role: str
    text: str
    within: str | None = None
    part: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        prefix = f"{self.within}[]." if self.within else ""
        return [
            prefix + self.role,
            prefix + self.text + (f"[].{self.part}" if self.part else ""),
        ]

    def turns(self, record: Column) -> Column:
        return F.transform(
            _get_array(record, self.within) if self.within else F.array(record),
            self._turn_of,
        )

    def _turn_of(self, message: Column) -> Column:
        role = _get_field(message, self.role)
        text = _get_field(message, self.text)
        if self.part:
            parts = F.transform(
                _get_field(message, self.text, "array<variant>"),
                lambda part: _get_field(part, self.part),
            )
            text = F.coalesce(F.array_join(parts, ""), text)
        return _build_turn(
            F.coalesce(
                *(F.when(role == alias, name) for alias, name in self.aliases.items()),
                role,
            ),
            text,
        )


@dataclass(frozen=True)
class Layout:
    """Where the turns of a kind of record lie. It fits all records that have the paths which its sources require."""

    name: str
    sources: Sequence[FieldSource | MessageSource]


_SYSTEM_SOURCE = FieldSource("system", "system", extra=["system_prompt"], optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}

# The first that fits is taken.
LAYOUTS = (
    Layout(
        "message_parts",
        [
            _SYSTEM_SOURCE,
            MessageSource("role", "content", within="messages", part="text"),
        ],
    ),
    Layout(
        "messages",
        [_SYSTEM_SOURCE, MessageSource("role", "content", within="messages")],
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_SOURCE,
            MessageSource("from", "value", "conversations", aliases=_ROLE_ALIASES),
        ],
    ),
    Layout(
        "instruction_output",
        [
            _SYSTEM_SOURCE,
            FieldSource("user", "instruction", ["input"]),
            FieldSource("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_reply",
        [
            _SYSTEM_SOURCE,
            FieldSource("user", "instruction", ["context"]),
            FieldSource("assistant", "response"),
        ],
    ),
    Layout(
        "prompt_completion",
        [
            _SYSTEM_SOURCE,
            FieldSource("user", "prompt"),
            FieldSource("assistant", "completion"),
        ],
    ),
    Layout(
        "prompt_response",
        [
            _SYSTEM_SOURCE,
            FieldSource("user", "prompt"),
            FieldSource("assistant", "response"),
        ],
    ),
    Layout(
        "question_answer",
        [
            _SYSTEM_SOURCE,
            FieldSource("user", "question"),
            FieldSource("assistant", "answer"),
        ],
    ),
    Layout("message", [MessageSource("role", "content")]),
    Layout("turn", [MessageSource("role", "text")]),
)


def to_json_records(rows: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``record``, the JSON of the whole row. Without a column ``turn``, that is 0."""
    turn = F.col("turn") if "turn" in rows.columns else F.lit(0)
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return rows.select(
        "conv_id", turn.cast("long").alias("turn"), record.alias("record")
    )


def profile_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """One row per ``fingerprint``, with its ``paths``, ``n_records``, and the ``layout`` that fits or null."""
    shapes = records.groupBy(_field_paths(F.try_parse_json("record")).alias("paths"))
    fitting = []
    for layout in layouts:
        required = F.lit(
            [path for source in layout.sources for path in source.required_paths()]
        )
        fitting.append(
            F.when(F.size(F.array_except(required, "paths")) == 0, layout.name)
        )
    return shapes.agg(F.count("*").alias("n_records")).withColumns(
        {"fingerprint": F.xxhash64("paths"), "layout": F.coalesce(*fitting)}
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``layout`` and ``turns``, a list of ``role`` and ``text``, to rows with a JSON ``record``.

    A null role or text becomes empty. Both columns are null for a record that is null, no JSON or of no layout.
    """
    parsed = unique_column_name("parsed", records)
    fingerprint = unique_column_name("fingerprint", records)
    choices = materialize(
        profile_layouts(records, layouts).select("fingerprint", "layout"), "layouts"
    )
    keyed = records.drop("layout").withColumn(parsed, F.try_parse_json("record"))
    keyed = keyed.withColumn(fingerprint, F.xxhash64(_field_paths(F.col(parsed))))
    mapped = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(source.turns(F.col(parsed)) for source in layout.sources)),
        )
        for layout in layouts
    ]
    chosen = lookup_join(
        keyed, choices.toDF(fingerprint, "layout"), fingerprint, "left"
    )
    return chosen.withColumn("turns", F.coalesce(*mapped)).drop(parsed, fingerprint)


def _field_paths(record: Column) -> Column:
    return F.sort_array(_extract_paths(record, F.lit(""), _MAX_PATH_DEPTH))


def _extract_paths(value: Column, prefix: Column, depth: int) -> Column:
    """The distinct paths of the fields of an object, and of the objects and lists of objects in those."""

    def paths_from(entry: Column) -> Column:
        path = F.concat(prefix, entry["key"])
        if depth == 1:
            return F.array(path)
        listed = F.try_variant_get(entry["value"], "$", "array<variant>")
        below = F.concat(path, F.when(listed.isNull(), ".").otherwise("[]."))
        inner = F.coalesce(listed, F.array(entry["value"]))
        return F.array_prepend(
            F.flatten(
                F.transform(inner, lambda each: _extract_paths(each, below, depth - 1))
            ),
            path,
        )

    entries = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    return F.coalesce(
        F.array_distinct(F.flatten(F.transform(entries, paths_from))), F.array()
    )


def _get_field(value: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}", kind)


def _get_array(value: Column, path: str) -> Column:
    return F.coalesce(_get_field(value, path, "array<variant>"), F.array())


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
