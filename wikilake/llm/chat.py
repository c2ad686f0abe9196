"""Chat transcripts rebuilt from an event log and rendered for training.

A log holds what a chat service recorded while conversations went on: streamed pieces of
text, edits and regenerated answers. Folding the events of a message in their order gives
its final text; the messages of a conversation, in the order they began, give the
transcript. All of it is DataFrame expressions.

The template writes a turn as ``<|role|>``, a line feed, the text and ``<|end|>`` with a line
feed. A text that holds ``<|`` itself gets a backslash in between, and one more where there are
some already, so no text can end a turn or start one, and reading back restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

END = "<|end|>\n"

#: Event kinds after which a message's earlier text no longer counts.
RESETS = ("message", "edit", "regenerate")


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log: ``conv_id``, ``message``, ``position``, ``role`` and ``text``.

    Events have ``conv_id``, ``seq`` (their order), ``message`` (the message they belong to),
    ``kind``, ``role`` and ``text``. A ``message`` or ``edit`` sets the text, ``regenerate`` starts it
    afresh, a ``delta`` appends to it; events of any other kind append too. An event delivered
    twice counts once. Null texts are empty, the role is the last one given, and null ids form a
    conversation or message of their own.
    """
    event = F.struct("seq", "kind", "text", "role")
    folded = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin(*RESETS), i))
    last = F.coalesce(F.array_max(resets), F.lit(0))
    folded = folded.withColumn("last", last)
    live = F.slice("log", F.col("last") + 1, F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return folded.select(
        "conv_id",
        "message",
        F.array_min(F.transform("log", lambda e: e["seq"])).alias("position"),
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def format_conversations(events: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Rendered transcripts: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` gives the parts to learn from as ``start`` and ``length`` in bytes of the
    UTF-8 text: each text of ``learn_role`` as it stands in the transcript, without its marks.
    """
    turns = fold_events(events)
    head = F.concat(F.lit("<|"), _escape_role(F.col("role")), F.lit("|>\n"))
    turns = turns.withColumns({"head": head, "body": escape_text(F.col("text"))})
    turns = turns.withColumn("segment", F.concat("head", "body", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("position", "message", "role", "text")
    length = F.octet_length("segment")
    ends = F.sum(length.cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    span = F.struct(
        (ends - length + F.octet_length("head")).alias("start"), F.octet_length("body").cast("bigint").alias("length")
    )
    turns = turns.select(
        "conv_id",
        F.row_number().over(order).alias("n"),
        "segment",
        F.when(F.col("role") == learn_role, span).alias("span"),
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("n", "segment", "span"))).alias("turns"))
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["segment"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered transcript as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, r"<\|end\|>\n", -1)

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        return F.struct(
            _unescape_role(head.substr(F.lit(3), F.char_length(head) - 4)).alias("role"),
            unescape_text(piece.substr(F.char_length(head) + 2, F.char_length(piece))).alias("text"),
        )

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text that the loss spans of a rendered transcript cover, joined."""
    data = F.encode(formatted, "UTF-8")
    texts = F.transform(
        spans, lambda s: unescape_text(F.decode(F.substring(data, (s["start"] + 1).cast("int"), s["length"].cast("int")), "UTF-8"))
    )
    return F.array_join(texts, "")


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of transcripts, read back from their rendered form."""
    turns = formatted.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
