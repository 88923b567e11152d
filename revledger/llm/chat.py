"""Formatting conversations for training, with a loss mask and an exact way back. Built-in functions only.

A null role or text is empty, and texts of any length are kept whole. Further columns are ignored, and no records
give no conversations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revledger.llm.chat_layouts import LAYOUTS, Layout, normalize_turns

TURNS_PER_PART = 4096

_ESCAPE = "\\"
_PAGE_SIZE = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, ``separator``, text, ``closing``.

    Inside a role or text, backslashes are doubled and one is put after the first character of each marker. So no
    text can forge a turn, and every text can be restored.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        tails = "".join(marker[1:] for marker in markers)
        for marker in markers:
            is_prefix = sum(other.startswith(marker) for other in markers) > 1
            if len(marker) < 2 or _ESCAPE in marker or marker[0] in tails or is_prefix:
                raise ValueError(
                    f"the marker {marker!r} is too short, has a backslash or can overlap a marker"
                )

    def escape(self, text: Column) -> Column:
        """The text as it stands between markers."""
        for plain, escaped in self._escapes():
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        for plain, escaped in reversed(self._escapes()):
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        return text

    def turns_of(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted conversation."""

        def read(turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(turn, self.separator, 1), self.opening, -1
            )
            text = F.substring_index(turn, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.closing}\E"), ""), read
        )

    def texts_under(self, formatted: Column, spans: Column) -> Column:
        """The unescaped text of each span of a loss mask."""

        # Finding a code point means scanning from the start, so a span is read from its own pages and not the whole.
        def read(pages: Column, span: Column) -> Column:
            first = (span["start"] / _PAGE_SIZE).cast("int") + 1
            count = (span["length"] / _PAGE_SIZE).cast("int") + 2
            own_pages = F.array_join(F.slice(pages, first, count), "")
            return self.unescape(
                F.substring(own_pages, span["start"] % _PAGE_SIZE + 1, span["length"])
            )

        paged_once = F.array(
            F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)
        )
        return F.flatten(
            F.transform(
                paged_once,
                lambda pages: F.transform(spans, lambda span: read(pages, span)),
            )
        )

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (_ESCAPE, 2 * _ESCAPE),
            *((marker, marker[0] + _ESCAPE + marker[1:]) for marker in astuple(self)),
        ]


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Format records (``conv_id``, ``turn``, JSON ``record``) that each hold one or more turns of a conversation.

    Returns ``conv_id``, ``part``, the ``formatted`` text, ``loss_spans`` and ``n_unmapped``. A span is the ``start``
    (from 0) and ``length``, in code points, of one escaped text of a trained role. Records that fit no layout add
    no turn and are counted in ``n_unmapped``.

    A part holds ``turns_per_part`` consecutive numbers of ``turn``, so an endless conversation does not land in one
    task; its parts in order are the whole. With ``None`` every conversation is one part.

    Turns are ordered by ``turn`` (null last, in a null part), then by their place in the record, role and text.
    Repeated rows are repeated turns. Rows without ``conv_id`` form one conversation.
    """
    mapped = normalize_turns(records.select("conv_id", "turn", "record"), layouts)
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    ).alias("part")
    turns = mapped.select(
        "conv_id",
        part,
        "turn",
        "layout",
        F.posexplode_outer("turns").alias("place", "said"),
    )

    head = F.concat(
        F.lit(template.opening),
        template.escape(F.col("said.role")),
        F.lit(template.separator),
    )
    body = template.escape(F.col("said.text"))
    rendered = F.concat(head, body, F.lit(template.closing))
    in_order = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "place", "said"
    )
    end = F.sum(F.length(rendered)).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    length = F.length(body).cast("long")
    span = F.struct(
        (F.col("end") - len(template.closing) - length).alias("start"),
        length.alias("length"),
    )
    in_sequence = F.sort_array(
        F.collect_list(F.struct("end", rendered.alias("rendered")))
    )
    return (
        turns.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(in_sequence["rendered"], "").alias("formatted"),
            F.sort_array(
                F.collect_list(F.when(F.col("said.role").isin(*trained_roles), span))
            ).alias("loss_spans"),
            F.count_if(F.isnull("layout")).alias("n_unmapped"),
        )
    )
