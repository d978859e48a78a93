"""Training texts of chats, rebuilt from the log of what happened in them.

A chat service logs events: a message starts, pieces of its text stream in, an
edit replaces it, a regeneration throws it away and streams a new answer.  The log
is folded into the final messages, which are then rendered with control strings
around them.  Control strings inside a message are escaped so that no text can
close its own turn, and the escape can be taken back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Control strings of this and other common chat templates; the first character and the rest.
_CONTROL = r"(\|im_(?:start|sep|end)\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    r"""Put a backslash behind the first character of each control string, before any that is there: ``</s>`` -> ``<\/s>``."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def fold_messages(events: DataFrame) -> DataFrame:
    """The final text of each message of an event log.

    events: (conv_id, seq, message, kind, role, text) where kind is ``start``,
    ``delta`` (text to append), ``edit`` (text that replaces what is there) or
    ``regenerate`` (what is there goes).  Returns (conv_id, message, at, role, text),
    ``at`` being the message's first sequence number.  A null text adds nothing.  Events
    of equal sequence number apply by kind, then text; the role is that of the first event
    that has one.  Unknown kinds add nothing.
    """
    event = F.struct("seq", "kind", "text")
    logs = events.groupBy("conv_id", "message").agg(
        F.min("seq").alias("at"), F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).alias("reset"),
        F.sort_array(F.collect_list(event)).alias("log"))
    live = F.filter("log", lambda e: e["kind"].isin("delta", "edit") & (F.col("reset").isNull() | (e["seq"] >= F.col("reset"))))
    text = F.array_join(F.transform(live, lambda e: F.coalesce(e["text"], F.lit(""))), "")
    return logs.select("conv_id", "message", "at", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text per conversation with the spans whose loss counts.

    messages: (conv_id, message, at, role, text), in order of ``at``, then ``message``.
    Returns (conv_id, formatted, loss): ``loss`` lists (start, length) in code points of the texts by
    ``learn``, escapes included.  A null conversation id is a conversation.
    """
    before = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    parts = messages.select("conv_id", "at", "message", "role", before.alias("head"), escape(F.col("text")).alias("body"))
    piece = F.concat("head", "body", F.lit(END))
    order = W.partitionBy("conv_id").orderBy("at", "message")
    parts = parts.select("conv_id", F.row_number().over(order).alias("n"), piece.alias("piece"), "role",
                         (F.sum(F.length(piece)).over(order.rowsBetween(W.unboundedPreceding, 0))
                          - F.length(piece) + F.length("head")).alias("start"), F.length("body").alias("length"))
    span = F.when(F.col("role") == learn, F.struct("start", "length"))
    chats = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("n", "piece"))).alias("pieces"),
                                         F.sort_array(F.collect_list(span)).alias("loss"))
    return chats.select("conv_id", F.array_join(F.col("pieces.piece"), "").alias("formatted"), "loss")


def format_chats(events: DataFrame, learn: str = "assistant") -> DataFrame:
    """Event log -> (conv_id, formatted, loss); see ``fold_messages`` and ``render``."""
    return render(fold_messages(events), learn)


def parse_chat(formatted: Column) -> Column:
    """The (role, text) turns of a formatted chat, in order."""
    turns = F.split(formatted, r"<\|im_end\|>")
    turns = F.slice(turns, 1, F.size(turns) - 1)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substr(F.substring_index(t, SEPARATOR, 1), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(t, F.length(F.substring_index(t, SEPARATOR, 1)) + F.lit(len(SEPARATOR) + 1))).alias("text")))


def loss_text(formatted: Column, loss: Column) -> Column:
    """What the loss is taken on, as it was written."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per formatted chat, read back from its text: turns, checksums and lengths."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = loss_text(F.col("formatted"), F.col("loss"))
    chats = chats.withColumns({"turns": parse_chat(F.col("formatted")), "learnt": learnt})
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
