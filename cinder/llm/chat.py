"""Format conversations for training from a declarative template.

A template gives each role an opening and a closing string and says whether its
text counts for the loss.  The result is a list of text segments with loss
flags; only the text of a turn, never its marks, is flagged.  Control strings
inside texts are escaped, so the formatted text can be read back exactly.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How a role's turns are marked, and the states of the conversation in which it may speak."""

    opening: str
    closing: str
    loss: bool
    after: tuple[str, ...]


#: A system turn may only come first; then user and assistant take turns.
TEMPLATE = {
    "system": Turn("<<SYS>>", "<</SYS>>", False, ("start",)),
    "user": Turn("[INST]", "[/INST]", False, ("start", "system", "assistant")),
    "assistant": Turn("<s>", "</s>", True, ("user",)),
}
#: Any other role is written out between these marks; its turns break the order.
ROLE_OPENING, ROLE_END, ROLE_CLOSING = "<<ROLE>>", "<</ROLE>>", "<</TURN>>"
SEGMENT = "array<struct<text:string,loss:boolean>>"


def _controls(template: dict[str, Turn]) -> list[str]:
    return [s for t in template.values() for s in (t.opening, t.closing)] + [ROLE_OPENING, ROLE_END, ROLE_CLOSING]


def escape(text: Column, controls: list[str]) -> Column:
    """Write backslashes twice, and the n-th control string as a backslash and the n-th letter."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for n, control in enumerate(controls):
        text = F.replace(text, F.lit(control), F.lit("\\" + chr(97 + n)))
    return text


def unescape(text: Column, controls: list[str]) -> Column:
    """Undo ``escape``."""
    def plain(part: Column) -> Column:
        for n, control in enumerate(controls):
            part = F.replace(part, F.lit("\\" + chr(97 + n)), F.lit(control))
        return part
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), plain), "\\")


def format_conversations(turns: DataFrame, template: dict[str, Turn] = TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss) and valid_order.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by number, equal numbers by role and text.  Null texts and
    roles are empty; rows with a null conv_id form one conversation; repeated
    rows are repeated turns.  valid_order is false if a turn comes where the
    template's states do not allow its role.
    """
    controls = _controls(template)
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")), controls)
    segments = F.array(F.struct(F.concat(F.lit(ROLE_OPENING), escape(role, controls), F.lit(ROLE_END)), F.lit(False)),
                       F.struct(text, F.lit(False)), F.struct(F.lit(ROLE_CLOSING), F.lit(False))).cast(SEGMENT)
    for name, turn in template.items():
        marked = F.array(F.struct(F.lit(turn.opening), F.lit(False)), F.struct(text, F.lit(turn.loss)),
                         F.struct(F.lit(turn.closing), F.lit(False))).cast(SEGMENT)
        segments = F.when(role == name, marked).otherwise(segments)
    ordered = F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), segments.alias("segments"))))

    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for name, rule in template.items():
            allowed = allowed | ((turn["role"] == name) & state.isin(*rule.after))
        return F.when(allowed, turn["role"]).otherwise(F.lit("broken"))

    return (turns.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments"),
                    (F.aggregate("turns", F.lit("start"), step) != "broken").alias("valid_order")))


def read_turns(formatted: Column, template: dict[str, Turn] = TEMPLATE) -> Column:
    """The turns (role, text) of a formatted conversation, from its text alone."""
    controls = _controls(template)
    closings = [t.closing for t in template.values()] + [ROLE_CLOSING]
    parts = F.split(formatted, "|".join(rf"\Q{c}\E" for c in closings), -1)

    def turn(part: Column) -> Column:
        end = F.instr(part, ROLE_END)
        found = F.struct(
            unescape(F.substring(part, F.lit(len(ROLE_OPENING) + 1), end - len(ROLE_OPENING) - 1), controls).alias("role"),
            unescape(F.substring(part, end + len(ROLE_END), F.length(part)), controls).alias("text"))
        for name, rule in template.items():
            found = F.when(F.startswith(part, F.lit(rule.opening)), F.struct(
                F.lit(name).alias("role"),
                unescape(F.substring(part, F.lit(len(rule.opening) + 1), F.length(part)), controls).alias("text"))
            ).otherwise(found)
        return found

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def conversation_digests(turns: DataFrame, template: dict[str, Turn] = TEMPLATE) -> DataFrame:
    """Checksums of what a reader of the formatted conversations gets back.

    Per conversation: n_turns, turns_sha256 (role, line break, text, line break
    of each turn), loss_chars and loss_sha256 (the texts under the loss flag),
    formatted_chars and valid_order.
    """
    done = format_conversations(turns, template).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
    back = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], _controls(template)))
    return (done.withColumn("read", read_turns(F.col("formatted"), template))
            .withColumn("learned", F.array_join(learned, ""))
            .select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(back, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid_order"))
