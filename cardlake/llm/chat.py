"""Chat conversations as training text, from a declarative template.

A finite-state machine over roles checks the order of turns; the template
says which role may follow which, how turns are marked, and which texts the
model learns to produce. Everything is built from Spark's own functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around a turn, roles under the loss mask, and the order of turns.

    ``order`` maps a role (empty: the beginning) to the roles that may follow;
    ``last`` are those that may end a conversation. Marks begin with ``<|``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",),
        "assistant": ("user", "tool"), "tool": ("assistant", "tool")})
    last: tuple[str, ...] = ("assistant",)


CHATML = Template()
# Inside texts and roles, in this order; the way back takes the reverse order.
ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "&#10;"))


def escape(text: Column, pairs: tuple = ESCAPES) -> Column:
    """Text that holds no mark, from which ``unescape`` gives the original."""
    for plain, safe in pairs:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column, pairs: tuple = ESCAPES) -> Column:
    """The text as it was before ``escape``."""
    for plain, safe in reversed(pairs):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def valid_order(roles: Column, template: Template) -> Column:
    """Run the machine over an array of roles. Its state is the last role, or
    null once a turn was out of order."""
    steps = [F.lit(x) for a, after in template.order.items() for b in after for x in (f"{a}\n{b}", b)]
    state = F.aggregate(roles, F.lit(""), lambda s, role: F.try_element_at(
        F.create_map(*steps), F.coalesce(F.concat(s, F.lit("\n"), role), F.lit("\n\n"))))
    return F.coalesce(state.isin(*template.last), F.lit(False))


def format_chats(turns: DataFrame, template: Template = CHATML, *, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: the id, ``n_turns``, ``valid`` and
    ``segments``, an array of ``text`` with its ``loss`` flag.

    The segments' texts one after another are the formatted conversation.
    Turns are ordered by number, equal numbers by role and text; repeated rows
    are turns of their own. Null roles and texts count as empty. A conversation
    whose turns are out of order is formatted too, with ``valid`` false. Rows
    with a null id form one conversation."""
    row = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                   F.coalesce(text_col, F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def parts(t: Column) -> Column:
        head = F.concat(F.lit(template.opening), escape(t["role"], ROLE_ESCAPES), F.lit("\n"))
        return F.array(segment(head, F.lit(False)), segment(escape(t["text"]), t["role"].isin(*template.learned)),
                       segment(F.lit(template.closing), F.lit(False)))

    return chats.select(
        F.col("id").alias(id_col), F.size("turns").cast("long").alias("n_turns"),
        valid_order(F.transform("turns", lambda t: t["role"]), template).alias("valid"),
        F.flatten(F.transform("turns", parts)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole conversation as text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: Template = CHATML) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    turns = F.split(text, re.escape(template.closing).replace("\\\n", "\\n"))
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)  # nothing follows the last mark

    def read(turn: Column) -> Column:
        body = F.substring(turn, F.lit(len(template.opening) + 1), F.length(turn))
        role = F.substring_index(body, "\n", 1)
        return F.struct(unescape(role, ROLE_ESCAPES).alias("role"),
                        unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))

    return F.transform(turns, read)
