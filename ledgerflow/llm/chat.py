"""Chat formatting with loss masks, in DataFrame functions only.

A declarative ``Template`` says which marks surround a turn, which roles carry
loss and which role may follow which.  ``format_chats`` turns a conversation
into text segments, each with a loss flag, and runs the role order through the
template's state machine.  ``read_chats`` reads turns back from the segments.

Texts may themselves hold control strings such as ``<|im_end|>``.  Every ``<``
followed by any number of backslashes and a ``|`` gets one more backslash, so
that no text can pass for a mark; reading removes that backslash again.

* NULL text is empty, a NULL role is the empty role, and neither ends a chat.
* Rows with equal turn numbers are ordered by role, then text; repeated rows stay.
* Rows whose conversation id is NULL form one conversation.
* Order breaking the state machine is reported in ``valid``, not repaired.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks, loss roles and allowed order of a chat format."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: State -> roles that may come next; the state after a turn is its role.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"),
        "tool": ("assistant",)})
    last: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _follows_order(roles: Column, template: Template) -> Column:
    """Run the roles through the state machine; NULL is the state after a forbidden step."""
    steps = F.array(*[F.lit(f"{state}\n{role}") for state, out in template.follows.items() for role in out])
    end = F.aggregate(roles, F.lit(""), lambda state, role: F.when(
        F.array_contains(steps, F.concat(state, F.lit("\n"), role)), role))
    return F.coalesce(end.isin(*template.last), F.lit(False))


def format_chats(turns: DataFrame, template: Template = Template(), id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: id, ``segments array<struct<text, loss>>``, ``valid``.

    The concatenation of all segment texts is the formatted conversation.  Each
    turn gives three segments: the opening mark with the role, the escaped text,
    and the closing mark; only the text of a loss role has its flag set.
    """
    role = F.coalesce(F.col(role_col), F.lit(""))
    text = F.coalesce(F.col(text_col), F.lit(""))
    chats = turns.groupBy(F.col(id_col)).agg(F.array_sort(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def of_turn(t: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.start), escape(t["role"]), F.lit(template.after_role)), F.lit(False)),
            segment(escape(t["text"]), t["role"].isin(*template.loss_roles)),
            segment(F.lit(template.end + template.after_turn), F.lit(False)))

    return chats.select(F.col(id_col), F.flatten(F.transform("turns", of_turn)).alias("segments"),
                        _follows_order(F.transform("turns", lambda t: t["role"]), template).alias("valid"))


def formatted(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: Template = Template()) -> Column:
    """Turns of a formatted conversation as ``array<struct<role, text>>``."""
    close = template.end + template.after_turn
    pieces = F.split(text, _quoted(close))
    whole = F.slice(pieces, 1, F.size(pieces) - 1)  # what follows the last closing mark is empty

    def turn(piece: Column) -> Column:
        body = F.substring(piece, len(template.start) + 1, 2**31 - 1)
        # Roles hold no line end, so the first one closes the role.
        role = F.substring_index(body, template.after_role, 1)
        rest = F.substr(body, F.length(role) + F.lit(len(template.after_role) + 1))
        return F.struct(unescape(role).alias("role"), unescape(rest).alias("text"))

    return F.transform(whole, turn)


def _quoted(mark: str) -> str:
    return "".join("\\" + c if c in r"\.[]{}()*+-?^$|" else c for c in mark)
