"""Conversation formatting and loss masking for training, treating the chat template as a black box.

A template is any function from turns to text. Rendering one more turn and diffing against the
previous output gives that turn's span. Rendering it with two placeholder texts locates its content
within the span. If the previous output is not a prefix of the new one, the template rewrites
history: the model would be trained on a context that it never saw at inference time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatelens.llm import chat_template
from gatelens.llm.chat_template import Turn
from gatelens.llm.kernels.arrays import iter_key_groups
from gatelens.operators.lookups import join_side
from gatelens.operators.slices import Slices
from gatelens.sources.scratch import materialize, release

Template = Callable[[Sequence[Turn]], str]

SCHEMA = (
    "conv_id long, part int, formatted string, rewritten_at int, "
    "spans array<struct<role: string, start: int, end: int, text_start: int, text_end: int, loss: boolean>>"
)
# The placeholders differ in their first and last characters, and templates are unlikely to alter them.
_PLACEHOLDERS = ("1", "2")
_CHARACTERS_PER_BATCH = 4 << 20
# Templates often special-case the first turns, so these are always rendered.
_OPENING_TURNS = 2
_TURN_ORDER = ("turn", "role", "text_head", "text_hash")


class Span(NamedTuple):
    """Code point offsets of a turn and its content in the output. End offsets are exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int
    loss: bool


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (
            (mid, high) if left.startswith(right[low:mid], low) else (low, mid - 1)
        )
    return low


def locate_turns(
    turns: list[Turn],
    template: Template,
    loss_roles: Sequence[str] = (),
    context: int | None = None,
    first: int = 0,
) -> tuple[str, int | None, list[Span]]:
    """Render ``turns[first:]`` and return ``(formatted, rewritten_at, spans)``.

    If a turn rewrites history, ``rewritten_at`` is its index relative to ``first`` and ``spans`` is empty.
    Every prefix is rendered in full, unless the template is known to look back at most ``context`` turns.
    """
    prefix_output = template(turns[:first]) if first else ""
    full_output = template(turns)
    formatted = full_output[_common_prefix_length(prefix_output, full_output) :]

    def iter_spans(truncate_history: bool) -> Iterator[Span]:
        """Yield each turn's span, stopping once an output no longer extends the previous one."""
        offset, prev_skip, before = 0, 0, prefix_output
        for index, (role, text) in enumerate(turns[first:], first):
            # Skip turns in pairs to preserve role alternation.
            skip = (
                max(index - _OPENING_TURNS - context, 0) // 2 * 2
                if truncate_history
                else 0
            )
            history = (
                turns[: min(index, _OPENING_TURNS)]
                + turns[_OPENING_TURNS + skip : index]
            )
            if skip != prev_skip:
                prev_skip, before = skip, template(history)
            after = template([*history, (role, text)])
            delta, end = after[len(before) :], offset + len(after) - len(before)
            matches_full_output = formatted.startswith(delta, offset) and (
                index + 1 < len(turns) or end == len(formatted)
            )
            if not after.startswith(before) or (
                truncate_history and not matches_full_output
            ):
                return
            variants = [
                template([*history, (role, placeholder)])[len(before) :]
                for placeholder in _PLACEHOLDERS
            ]
            prefix_length = min(
                _common_prefix_length(delta, variant) for variant in variants
            )
            suffix_length = min(
                _common_prefix_length(delta[prefix_length:][::-1], variant[::-1])
                for variant in variants
            )
            yield Span(
                role,
                offset,
                end,
                offset + prefix_length,
                end - suffix_length,
                role in loss_roles,
            )
            offset, before = end, after

    for truncate_history in (True, False) if context else (False,):
        spans = list(iter_spans(truncate_history))
        if first + len(spans) == len(turns):
            return formatted, None, spans
    return formatted, len(spans), []


@dataclass(frozen=True)
class ChatFormatter:
    """Renders conversations with ``template`` and marks the content of ``loss_roles`` as contributing to the loss.

    Every prefix of a conversation is rendered in full, which takes quadratic time.

    ``ignores_old_turns`` declares that the template never rewrites history, and that a turn's output depends
    only on the opening turns and the preceding ``context`` turns, not on older turns or their count.
    This is known to hold for the default template. It enables two optimisations: prefixes omit older turns, as
    long as their deltas add up to the full output, and conversations longer than ``part_turns`` turns are
    rendered in parts by separate tasks. Any other template receives each conversation whole, as part 0.
    """

    template: Template = chat_template.render
    loss_roles: tuple[str, ...] = ("assistant",)
    context: int = 6
    part_turns: int = 4096
    ignores_old_turns: bool = False

    def __post_init__(self):
        if (
            self.context % 2
            or self.part_turns % 2
            or not 0 < self.context < self.part_turns
        ):
            raise ValueError(
                "context and part_turns must be even, so that roles alternate, and a part the longer"
            )

    @property
    def _is_declared(self) -> bool:
        return self.ignores_old_turns or self.template is chat_template.render

    def format(self, turns: DataFrame) -> DataFrame:
        """Format rows of ``turn``, ``role`` and ``text`` into one ``SCHEMA`` row per ``conv_id`` and ``part``.

        ``rewritten_at`` is the index of the first turn that changed earlier output. Such a
        part gets no spans, since a wrong mask is worse than none. Ties on turn number are broken
        by role, text prefix and text hash, null turn numbers sort last, and duplicate rows are
        kept. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Empty input
        yields no rows.
        """
        role, text = (
            F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
        )
        turn = F.coalesce("turn", F.lit(2**63 - 1)).alias("turn")
        df = turns.filter(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long"), turn, role, text
        )
        df = df.withColumns(
            {"text_head": F.substring("text", 1, 32), "text_hash": F.xxhash64("text")}
        )
        parts_df = self._in_parts(df).withColumn("group", F.xxhash64("conv_id", "part"))
        sorted_df = parts_df.repartition("group").sortWithinPartitions(
            "conv_id", "part", *_TURN_ORDER
        )
        context = self.context if self._is_declared else None
        locate = partial(
            locate_turns,
            template=self.template,
            loss_roles=self.loss_roles,
            context=context,
        )
        schema = to_arrow_schema(StructType.fromDDL(SCHEMA))
        return sorted_df.mapInArrow(
            partial(_format, locate=locate, part_turns=self.part_turns, schema=schema),
            SCHEMA,
        )

    def _in_parts(self, df: DataFrame) -> DataFrame:
        """Assign each turn a ``part``, and copy it as ``borrowed`` into later parts that need it as context."""
        df = df.withColumns({"part": F.lit(0), "borrowed": F.lit(False)})
        if not self._is_declared:
            return df
        oversized_counts = materialize(
            df.groupBy("conv_id").count().filter(F.col("count") > self.part_turns)
        )
        if oversized_counts.isEmpty():
            release(oversized_counts)
            return df
        df = join_side(df, oversized_counts, ["conv_id"], spread_by="turn")
        oversized_df = df.filter(F.col("count").isNotNull())
        oversized_df = Slices.of(oversized_df, ["conv_id"], _TURN_ORDER).number(
            oversized_df, "number"
        )

        def get_part_index(row_number: Column) -> Column:
            return F.floor(
                (F.least(row_number, F.col("count")) - 1) / self.part_turns
            ).cast("int")

        row_number = F.col("number")
        last_dependent_row = F.when(
            row_number <= _OPENING_TURNS, F.col("count")
        ).otherwise(row_number + self.context)
        oversized_df = oversized_df.withColumn(
            "part",
            F.explode(
                F.sequence(
                    get_part_index(row_number), get_part_index(last_dependent_row)
                )
            ),
        )
        oversized_df = oversized_df.withColumn(
            "borrowed", F.col("part") > get_part_index(row_number)
        ).drop("number")
        return df.filter(F.col("count").isNull()).unionByName(oversized_df)


def _format(
    batches: Iterable[pa.RecordBatch],
    locate: Callable,
    part_turns: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    rows, n_chars = [], 0
    for group in iter_key_groups(batches, "group"):
        columns = group.select(
            ["conv_id", "part", "borrowed", "role", "text"]
        ).to_pydict()
        part = columns["part"][0]
        n_context_turns = sum(columns["borrowed"])
        formatted, rewritten_at, spans = locate(
            list(zip(columns["role"], columns["text"])), first=n_context_turns
        )
        if rewritten_at is not None:
            rewritten_at += part * part_turns
        rows.append(
            dict(
                zip(
                    schema.names,
                    (columns["conv_id"][0], part, formatted, rewritten_at, spans),
                )
            )
        )
        n_chars += len(formatted)
        if n_chars > _CHARACTERS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_chars = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
