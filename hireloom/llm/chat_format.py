"""Render conversations as training text with a loss mask, using a compiled chat template."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireloom.functions.arrow import map_arrow_partitions, apply_row_udf
from hireloom.functions.sql import with_columns, to_aliased_columns, select_columns
from hireloom.llm.rows import TEXT
from hireloom.llm.template_compiler import ChatTemplate, compile_template
from hireloom.operators.grouping import with_join_hint, join_null_safe, with_row_number
from hireloom.session import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CHATML_TEMPLATE = r"""
{%- for message in messages -%}
    {{- turn_start ~ message.role ~ "\n" -}}
    {%- if message.role == "assistant" -%}
        {%- generation -%} {{ message.content }} {{- turn_end if learn_to_stop -}} {%- endgeneration -%}
        {{- turn_end if not learn_to_stop -}}
    {%- else -%}
        {{- message.content ~ turn_end -}}
    {%- endif -%}
    {{- "\n" -}}
{%- endfor -%}
{{- turn_start ~ "assistant\n" if add_generation_prompt -}}
"""

_CHATML_TURN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_AUDIT_SCHEMA = """conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
    formatted_chars BIGINT"""


@dataclass(frozen=True)
class Escaper:
    """Reversibly escapes control strings so that message content cannot inject another turn.

    A backslash is inserted after the first character of each control string, including those that already have
    backslashes in that position. All other text is unchanged.
    """

    controls: tuple[str, ...] = (TURN_START, TURN_END)

    def __post_init__(self) -> None:
        if not self.controls or any(
            len(control) < 2 or "\\" in control for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )

    @cached_property
    def _gaps(self) -> re.Pattern:
        patterns = [
            rf"(?<={re.escape(control[0])})\\*+(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return re.compile("|".join(patterns))

    def escape(self, text: str) -> str:
        return (
            self._gaps.sub(r"\\\g<0>", text) if self._may_hold_control(text) else text
        )

    def unescape(self, text: str) -> str:
        return (
            self._gaps.sub(lambda match: match[0][1:], text)
            if self._may_hold_control(text)
            else text
        )

    def escape_role(self, role: str) -> str:
        """Escape a role, also percent-encoding ``%`` and newlines because it must stay on one line."""
        return self.escape(role.replace("%", "%25").replace("\n", "%0A"))

    def unescape_role(self, role: str) -> str:
        return self.unescape(role).replace("%0A", "\n").replace("%25", "%")

    def _may_hold_control(self, text: str) -> bool:
        return any(control[1:] in text for control in self.controls)


def build_chatml_template(
    train_on_turn_end: bool = False, add_generation_prompt: bool = False
) -> ChatTemplate:
    """Compile the ChatML template, with loss on assistant messages and, if ``train_on_turn_end``, their end markers."""
    options = {
        "learn_to_stop": train_on_turn_end,
        "add_generation_prompt": add_generation_prompt,
    }
    return compile_template(
        CHATML_TEMPLATE, turn_start=TURN_START, turn_end=TURN_END, **options
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    escaper: Escaper = Escaper(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render ``turns(conv_id, turn, role, text)`` to ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``.

    A conversation of up to ``turns_per_part`` turns is shuffled once and produces one row, with ``part`` 0. Longer
    ones are numbered and rendered across tasks; concatenating their parts in order gives the full text. Turns are
    ordered by ``turn``, nulls last, then by role and text, and duplicates are kept. A null role or text is treated as
    empty, rows with a null ``conv_id`` form one conversation, and other columns are ignored.
    """

    def escape_message(message: dict) -> dict:
        return {
            "role": escaper.escape_role(message["role"]),
            "content": escaper.escape(message["text"]),
        }

    def render_part(
        messages: list[dict], part: int, total_turns: int, first_message: dict | None
    ) -> tuple[str, list[tuple[int, int]]]:
        output = template.render(
            list(map(escape_message, messages)),
            part * turns_per_part,
            total_turns,
            first_message and escape_message(first_message),
        )
        return output.text, output.spans

    turns = select_columns(
        turns,
        "conv_id turn",
        role="nvl(make_valid_utf8(role), '')",
        text=f"nvl({TEXT}, '')",
    )
    schema = "text STRING, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
    output = apply_row_udf(render_part, schema, "messages", "part", "total", "opener")
    return (
        _chunk_conversations(turns, turns_per_part)
        .withColumn("output", output)
        .select("conv_id", "part", "n_parts", "output.*")
    )


def audit_chatml(formatted: DataFrame, escaper: Escaper = Escaper()) -> DataFrame:
    """Parse ChatML output and compute checksums for comparison with the source turns or another run.

    Returns, per conversation: ``n_turns``; ``turns_sha256`` over each turn's newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``. Single-part
    conversations are hashed without a shuffle. Hashing is sequential, so all parts of a longer conversation stream
    through one task, with one batch in memory at a time.
    """
    schema = StructType.fromDDL(_AUDIT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            _digest_conversation(conv_id, conv_parts, escaper)
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        return (
            pa.record_batch(list(zip(*rows)), schema=arrow_schema)
            for rows in batched(digests, 10_000)
        )

    single_part = formatted.where("n_parts = 1")
    multi_part = (
        formatted.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_arrow_partitions(single_part, audit_partition, schema).union(
        map_arrow_partitions(multi_part, audit_partition, schema)
    )


def parse_chatml(text: str, escaper: Escaper = Escaper()) -> list[tuple[str, str]]:
    """Parse ChatML into the original, unescaped role and text of each turn."""
    return [
        (escaper.unescape_role(role), escaper.unescape(content))
        for role, content in _CHATML_TURN.findall(text)
    ]


def _chunk_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Group conversations into rows of up to ``turns_per_part`` ordered ``messages``, with the ``total`` turn count.

    Each part of a multi-part conversation also includes the conversation's first message as ``opener``.
    """
    messages_agg = to_aliased_columns(
        messages="sort_array(collect_list(struct(turn IS NULL AS is_unplaced, turn, role, text)))"
    )

    def to_single_part(df: DataFrame) -> DataFrame:
        single_part = with_columns(
            df.groupBy("conv_id").agg(*messages_agg),
            part="0L",
            n_parts="1L",
            total="bigint(size(messages))",
        )
        return with_columns(
            single_part, opener="cast(NULL AS STRUCT<role: STRING, text: STRING>)"
        )

    long_conv_counts = materialize(
        turns.groupBy("conv_id")
        .agg(*to_aliased_columns(total="count(*)"))
        .where(f"total > {turns_per_part}")
    )
    if long_conv_counts.isEmpty():
        return to_single_part(turns)
    long_conv_counts = with_join_hint(
        long_conv_counts, "nvl(octet_length(string(conv_id)), 0) + 32"
    )
    long_conv_turns = join_null_safe(turns, long_conv_counts, ["conv_id"], "inner")
    long_conv_turns = with_row_number(
        long_conv_turns, ["conv_id"], ["turn IS NULL", "turn", "role", "text"], "number"
    )
    long_conv_turns = with_columns(
        long_conv_turns,
        part=f"(number - 1) DIV {turns_per_part}",
        n_parts=f"(total - 1) DIV {turns_per_part} + 1",
    )
    multi_part = long_conv_turns.groupBy("conv_id", "part", "n_parts", "total").agg(
        *messages_agg
    )
    first_messages = select_columns(
        long_conv_turns.where("number = 1"), "conv_id", opener="struct(role, text)"
    )
    return to_single_part(
        join_null_safe(turns, long_conv_counts, ["conv_id"], "left_anti")
    ).unionByName(join_null_safe(multi_part, first_messages, ["conv_id"]))


def _digest_conversation(
    conv_id: int | None, parts: Iterator[dict], escaper: Escaper
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_chatml(part["text"], escaper):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = escaper.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
