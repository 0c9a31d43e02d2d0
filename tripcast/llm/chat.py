"""Rendering conversations for training, so that they provably read back. Built-in functions only.

The grammar of a rendered conversation is::

    conversation = { opening role separator text closing }

where neither role nor text holds a marker, and a backslash stands for the character after it.
Each turn is rendered, parsed again and compared with its source. While the two differ it is
rendered with stronger escaping, so ordinary turns stay verbatim and no content can forge a turn.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    forall,
    format_string,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tripcast.llm.spans import bind_once, extract_spans, span

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around a turn, and the roles whose texts a model is trained to produce."""

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(marker) < 2 or _ESCAPE in marker for marker in self.markers):
            raise ValueError(
                "a marker needs two or more characters, none of them a backslash"
            )
        if sum(inner in outer for inner in self.markers for outer in self.markers) > 3:
            raise ValueError("no marker may contain another")

    @property
    def markers(self) -> tuple[str, str, str]:
        """The control strings."""
        return self.opening, self.separator, self.closing

    def parse(self, formatted: Column) -> Column:
        """The array of (role, text) that a string renders; null if it breaks the grammar."""
        any_marker = "|".join(map(re.escape, self.markers))
        turn = "(?s)\\A{}(.*?){}(.*)\\z".format(*map(re.escape, self.markers))

        def read_turn(chunk: Column) -> Column:
            role, text = (regexp_extract(chunk, turn, group) for group in (1, 2))
            is_sound = chunk.rlike(turn) & (regexp_count(chunk, lit(any_marker)) == 2)
            fields = struct(unescape(role).alias("role"), unescape(text).alias("text"))
            return when(is_sound, fields)

        def read(chunks: Column) -> Column:
            turns = transform(F.slice(chunks, 1, size(chunks) - 1), read_turn)
            all_sound = bind_once(
                turns, lambda parsed: when(forall(parsed, isnotnull), parsed)
            )
            return when(element_at(chunks, -1) == "", all_sound)

        return bind_once(split(formatted, re.escape(self.closing)), read)

    def escapes(self) -> list[Callable[[Column], Column]]:
        """The ways to write content, from verbatim to one in which no marker can survive."""

        def backslashes(content: Column) -> Column:
            return replace(content, lit(_ESCAPE), lit(2 * _ESCAPE))

        def markers(content: Column) -> Column:
            content = backslashes(content)
            for marker in self.markers:
                content = replace(
                    content, lit(marker), lit(marker[0] + _ESCAPE + marker[1:])
                )
            return content

        def everything(content: Column) -> Column:
            return regexp_replace(content, "(?s).", r"\\$0")

        return [lambda content: content, backslashes, markers, everything]


def unescape(content: Column) -> Column:
    """The source of a rendered role or text."""
    return regexp_replace(content, r"(?s)\\(.)", "$1")


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The array of the source texts that the loss mask covers."""
    return transform(extract_spans(formatted, loss_spans), lambda text: unescape(text))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, with a single shuffle.

    A conversation's row has its ``formatted`` text, the ``loss_spans`` of the trained texts in its
    UTF-8 bytes, and ``n_escaped``, the turns that needed escaping. If some turn reads back under no
    escaping, which takes a marker that overlaps itself, the job fails.

    A row must fit into a task. For conversations of unbounded length, ``part_turns`` gives one
    row for each ``part`` of so many turn numbers; the parts in order are the whole text.

    Null roles and texts are empty, and texts of any length are kept whole. Null turn numbers come
    last, and equal ones are ordered by role and text; repeated rows all stay. Rows without an id
    form one conversation. An empty table gives no rows. No other columns are read.
    """
    keys = ["conv_id", "part"] if part_turns else ["conv_id"]
    source = turns.selectExpr(
        "conv_id",
        f"floor(turn / {part_turns or 1}) AS part",
        "turn",
        *(f"nvl(CAST({name} AS string), '') AS {name}" for name in ("role", "text")),
    )
    rendered = source.select("*", inline(array(_escape_turn(template))))

    order = [isnull("turn").alias("is_unnumbered"), "turn", "role", "body"]
    so_far = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tail = len(template.closing.encode())
    end = F.sum(octet_length("head") + octet_length("body") + tail).over(so_far) - tail
    loss = span(col("end") - octet_length("body"), col("end"))
    loss = when(col("role").isin(list(template.trained_roles)), loss).alias("loss")
    gathered = (
        rendered.withColumn("end", end)
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("end", "head", "body", loss))).alias(
                "turns"
            ),
            count_if("is_escaped").alias("n_escaped"),
        )
    )
    closing = lit(template.closing)
    texts = transform("turns", lambda turn: concat(turn["head"], turn["body"], closing))
    return gathered.select(
        *keys,
        array_join(texts, "").alias("formatted"),
        array_compact("turns.loss").alias("loss_spans"),
        "n_escaped",
    )


def summarize_round_trip(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Sizes and SHA-256 digests of the turns and trained text that rendered conversations hold.

    They derive from ``formatted`` and ``loss_spans`` alone, to be held against the source.
    """
    trained = array_join(extract_loss_texts(col("formatted"), col("loss_spans")), "")
    recovered = conversations.select(
        "conv_id",
        template.parse(col("formatted")).alias("turns"),
        trained.alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return recovered.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape_turn(template: ChatTemplate) -> Column:
    """A turn's ``head`` and ``body`` under the weakest escaping that the parser undoes."""
    opening, separator, closing = map(lit, template.markers)

    def if_identical(attempt: Column) -> Column:
        recovered = template.parse(concat(attempt["head"], attempt["body"], closing))
        return when(recovered == array(struct("role", "text")), attempt)

    attempts = (
        struct(
            concat(opening, escape(col("role")), separator).alias("head"),
            escape(col("text")).alias("body"),
            lit(strength > 0).alias("is_escaped"),
        )
        for strength, escape in enumerate(template.escapes())
    )
    complaint = format_string(
        "the template cannot render turn %s of %s", "turn", "conv_id"
    )
    return coalesce(
        *(bind_once(one, if_identical) for one in attempts), raise_error(complaint)
    )
