"""Chat formatting: conversations to training text with a loss mask, by a declarative template.

A template says how turns are marked, which roles bear loss and which role may follow which; the
latter is a finite-state machine that every conversation is run through. Texts are escaped so that
nothing in them can pass for a control string, and ``read_turns`` gets them back unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Turns read ``<opening>role\\ntext<closing>``; both controls begin with ``guard``, which texts never contain."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    guard: str = "<|"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each role; "" is the state before the first turn.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not (len(self.guard) > 1 and self.opening.startswith(self.guard) and self.closing.startswith(self.guard)):
            raise ValueError("both controls must begin with the guard, of two characters at least")


def escape(text: Column, template: ChatTemplate) -> Column:
    """Double all backslashes, then break every guard with a single one."""
    g = template.guard
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(g), F.lit(g[0] + "\\" + g[1:]))


def unescape(text: Column, template: ChatTemplate) -> Column:
    g = template.guard
    return F.replace(F.replace(text, F.lit(g[0] + "\\" + g[1:]), F.lit(g)), F.lit("\\\\"), F.lit("\\"))


def _turn_order_valid(turns: Column, template: ChatTemplate) -> Column:
    """Run the roles through the template's state machine; unknown or null roles end in no state."""
    moves = [(f"{a}\n{b}", b) for a, following in template.follows.items() for b in following]
    table = F.create_map(*[F.lit(x) for move in moves for x in move])
    end = F.aggregate(turns, F.lit("").cast("string"),
                      lambda state, t: F.element_at(table, F.concat(state, F.lit("\n"), t["role"])))
    return F.coalesce(end.isin(*template.last), F.lit(False))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One training text per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``segments`` (array of ``text`` and ``loss``, which put together make the
    formatted text) and ``valid_order``. Rows are sorted by turn, then role and text; repeated rows
    are repeated turns. Null roles and texts count as empty. Line ends in roles are escaped.
    """
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segments(t: Column) -> Column:
        header = F.concat(F.lit(template.opening), F.replace(escape(t["role"], template), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
        return F.array(F.struct(header.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"], template).alias("text"), t["role"].isin(*template.loss_roles).alias("loss")),
                       F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")))

    return grouped.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                          _turn_order_valid(F.col("turns"), template).alias("valid_order"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Get the turns back from a formatted text, as an array of ``role`` and ``text``."""
    pieces = F.split(text, "\\Q" + template.opening + "\\E")
    pieces = F.slice(pieces, F.lit(2), F.size(pieces))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(template.closing))
        # a line end is a backslash and n behind an even number of backslashes, which doubled ones are
        lines = F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
        return F.struct(unescape(lines, template).alias("role"), unescape(body, template).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations and digest what can be read back from the result.

    ``turns_sha256`` covers role, line end, text and line end of each turn; ``loss_sha256`` all text
    that bears loss.
    """
    done = format_conversations(turns, template).select(
        "conv_id", "valid_order", formatted_text(F.col("segments")).alias("formatted"),
        loss_text(F.col("segments"), template).alias("loss"))
    done = done.withColumn("turns", read_turns(F.col("formatted"), template))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
