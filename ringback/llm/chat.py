"""Format conversations for training and mark which text the loss covers.

A template says how a turn begins and ends, which roles may follow which, and whose
text is learned.  A finite-state machine over the roles checks the turn order.  Each
conversation becomes a list of text segments, each with a loss flag; joined they are
the training text.  Control strings inside a turn's text are escaped, so that only the
template's own markers delimit turns, and the turns can be read back unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "␛"
ROLE_BREAK = ESCAPE + "1"  # a line break in a role; the first real one ends the role


@dataclass(frozen=True)
class Template:
    """Markers, allowed steps between roles (from ``start``), learned roles and strings to escape."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    steps: tuple[tuple[str, str], ...] = (("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user"))
    learned: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def codes(self) -> list[tuple[str, str]]:
        """Strings to escape and what stands for them; the escape character itself comes first."""
        return [(ESCAPE, ESCAPE + "0"), *((s, ESCAPE + chr(0x61 + i)) for i, s in enumerate(self.reserved))]


CHAT = Template()


def escape(text: Column, template: Template = CHAT) -> Column:
    for plain, code in template.codes():
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column, template: Template = CHAT) -> Column:
    for plain, code in reversed(template.codes()):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """``(conv_id, segments, valid)`` for the conversations in ``turns`` (conv_id, turn, role, text).

    Turns go by ``turn``, equal numbers by role and text, and repeated rows stay.  A null text or role is
    empty.  ``valid`` says whether the roles follow the template's steps; other conversations are
    formatted all the same.  Null ids form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, b in template.steps])
    valid = F.aggregate(
        "turns",
        F.struct(F.lit("start").alias("state"), F.lit(True).alias("valid")),
        lambda s, t: F.struct(t["role"].alias("state"), (s["valid"] & F.array_contains(allowed, F.concat(s["state"], F.lit("\n"), t["role"]))).alias("valid")),
        lambda s: s["valid"],
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    parts = F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.begin), F.replace(escape(t["role"], template), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n")), F.lit(False)),
        segment(escape(t["text"], template), t["role"].isin(*template.learned)),
        segment(F.lit(template.end), F.lit(False)),
    ))
    return talks.select("conv_id", F.flatten(parts).alias("segments"), valid.alias("valid"))


def training_text(segments: Column) -> Column:
    """The joined segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    parts = F.split(text, F.lit(f"\\Q{template.begin}\\E"))
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda p: F.struct(
        unescape(F.replace(F.substring_index(p, "\n", 1), F.lit(ROLE_BREAK), F.lit("\n")), template).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.length(p) - F.instr(p, "\n") - len(template.end)), template).alias("text"),
    ))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read every conversation back from its text and segments, and digest what was read."""
    done = format_conversations(turns).withColumn("formatted", training_text(F.col("segments")))
    done = done.withColumn("turns", read_turns(F.col("formatted")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
