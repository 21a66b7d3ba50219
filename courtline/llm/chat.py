"""Rebuild chat conversations from an event log and render them for training.

A log row is one event: a message is opened with a role, its text arrives in
deltas, an edit replaces the text, a regeneration discards what was streamed
so far.  Events are folded message by message, so a long conversation is spread
over many tasks; only its finished messages meet, in the order they were opened.

The rendered form of a message is

    <turn ROLE>
    TEXT</turn>

Texts and roles are escaped reversibly: a backslash is doubled, and a control
string (``<turn`` or ``</turn``) gets a backslash after its first character, as
does a line end in a role.  So a control string in the output always is one.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, TAIL = "<turn ", "</turn>\n"
#: What is escaped, and how; the backslash comes first and is undone last.
ESCAPES = (("\\", "\\\\"), ("<turn", "<\\turn"), ("</turn", "<\\/turn"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "<\\n>"))


def escape(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, escaped in pairs:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    for plain, escaped in reversed(pairs):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """Fold the events of each message into its last state: conv_id, position, role, text.

    ``events`` has conv_id, seq (order within the conversation), message (which
    message it belongs to), kind, role and text.  Kinds: ``open`` starts a message and
    names its role, ``delta`` appends text, ``edit`` replaces the text, ``regenerate``
    discards it.  An event that was delivered twice counts once.  A null text adds
    nothing, a null role is an empty one.  Messages that were never opened are
    left out; position is the seq of the opening.
    """
    last_reset = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(Window.partitionBy("conv_id", "message"))
    adds = F.col("kind").isin("delta", "edit") & (F.col("last_reset").isNull() | (F.col("seq") >= F.col("last_reset")))
    return (
        events.withColumn("last_reset", last_reset)
        .groupBy("conv_id", "message")
        .agg(
            F.min(F.when(F.col("kind") == "open", F.struct("seq", F.coalesce("role", F.lit("")).alias("role")))).alias("opened"),
            F.collect_set(F.when(adds, F.struct("seq", F.coalesce("text", F.lit("")).alias("text")))).alias("parts"),
        )
        .where("opened is not null")
        .select("conv_id", F.col("opened.seq").alias("position"), "opened.role", F.array_join(F.sort_array("parts")["text"], "").alias("text"))
    )


def render_conversations(messages: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted, segments.

    ``segments`` cuts ``formatted`` into pieces, each with the flag ``loss``: True for
    the text of an assistant's message, the part a model learns to write.  A
    conversation's form is a single value, so it must fit one row.
    """
    turn = F.struct("position", escape(F.col("role"), ROLE_ESCAPES).alias("role"), escape(F.col("text")).alias("text"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = lambda t: F.array(
        piece(F.concat(F.lit(HEAD), t["role"], F.lit(">\n")), F.lit(False)), piece(t["text"], t["role"] == "assistant"), piece(F.lit(TAIL), F.lit(False))
    )
    return (
        messages.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of structs role and text."""
    parts = F.split(formatted, TAIL)

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.substring(head, F.lit(len(HEAD) + 1), F.length(head) - len(HEAD) - 1)
        return F.struct(unescape(role, ROLE_ESCAPES).alias("role"), unescape(F.substring(part, F.length(head) + 2, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def conversation_digests(events: DataFrame) -> DataFrame:
    """Fold and render a log, and read the result back: turns, and text under the loss mask, as counts and digests."""
    rendered = render_conversations(final_messages(events))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (
        rendered.select("conv_id", parse_turns(F.col("formatted")).alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
