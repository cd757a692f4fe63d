"""Chat transcripts as training examples: one per assistant reply, its past as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Write ``<|`` as ``<\\|`` (and ``<\\|`` as ``<\\\\|``, and so on), so that no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def training_examples(turns: DataFrame) -> DataFrame:
    """Expand every assistant turn into an example of its own.

    Takes rows of ``conv_id, turn, role, text`` and returns, per example, ``conv_id``,
    ``example`` (from 1, in turn order), ``formatted``, and ``loss_start`` and
    ``loss_end``: the characters (code points) of ``formatted`` that are trained on,
    which are the reply's text alone.  All turns before it are context.

    Turns after the last reply, or all turns where there is none, make one more example
    with nothing to train on, so that the examples of a conversation hold all of it.

    Turns follow each other by ``turn`` (null first), then role and text, so repeated
    turns stay and have a fixed order.  A null text or role is an empty one.  Rows with a
    null ``conv_id`` are one conversation.  Other columns are ignored.

    By its definition the output grows with the square of a conversation's length.
    """
    role = F.replace(F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_reply = F.coalesce(F.col("role") == "assistant", F.lit(False))
    rows = turns.select("conv_id", "turn", "role", "text", is_reply.alias("_reply"), head.alias("_head"), body.alias("_body"))
    marked = rows.select(
        "conv_id",
        "_reply",
        "_head",
        "_body",
        F.lead("_reply").over(order).isNull().alias("_last"),
        F.row_number().over(order).alias("_place"),
        F.collect_list(F.concat("_head", "_body", F.lit(END + "\n"))).over(so_far).alias("_turns"),
    )
    formatted = F.array_join("_turns", "")
    end = F.when(F.col("_reply"), F.length(formatted) - len(END) - 1).otherwise(0)
    return marked.where("_reply OR _last").select(
        "conv_id",
        F.row_number().over(Window.partitionBy("conv_id").orderBy("_place")).alias("example"),
        formatted.alias("formatted"),
        F.when(F.col("_reply"), end - F.length("_body")).otherwise(0).alias("loss_start"),
        end.alias("loss_end"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    split = F.split(formatted, r"<\|im_start\|>")
    parts = F.slice(split, F.lit(2), F.size(split))

    def turn(part: Column) -> Column:
        role = F.regexp_replace(F.substring_index(part, "\n", 1), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
        text = part.substr(F.length(F.substring_index(part, "\n", 1)) + 2, F.length(part))
        text = text.substr(F.lit(1), F.length(text) - len(END) - 1)
        return F.struct(unescape(F.replace(role, F.lit("\\\\"), F.lit("\\"))).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def trained_text(example: DataFrame) -> Column:
    """The text under the loss mask, as it was before formatting."""
    length = example["loss_end"] - example["loss_start"]
    return unescape(example["formatted"].substr(example["loss_start"] + 1, length))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read the examples back: per conversation, digests of all turns and of all trained text.

    ``turns_sha256`` covers role, line end, text, line end of each turn; ``loss_sha256``
    all trained texts in order with nothing between.  ``formatted_chars`` adds up the
    lengths of the conversation's examples.
    """
    loss = examples.select("conv_id", "example", "formatted", trained_text(examples).alias("_loss"))
    per_conversation = loss.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("_all"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "_loss"))), lambda x: x["_loss"]), "").alias("_loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    turns = per_conversation.select("*", read_turns(F.col("_all")).alias("_turns"))
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
