"""Chat formatting: one training example per assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """Text in which no marker can occur: ``<|`` gets a backslash, as does ``<\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def prefix_examples(turns: DataFrame) -> DataFrame:
    """Every assistant turn as an example of its own, with all preceding turns as context.

    Input: conv_id, turn, role, text. Output: conv_id, example (from 0), text, loss_start and
    loss_end, the code points of text on which to train: the reply alone. A conversation that
    ends with another role has one more example, without a reply to train on, so that no turn is
    lost. A conversation is the unit of work: every example holds its context in full.

    A turn reads ``<|start|>role<|text|>text<|end|>``. Null roles and texts are empty. Turns are
    ordered by turn (null last), then role and text; repeated rows are turns of their own. Rows
    without a conv_id form one conversation. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct(F.col("turn").isNull().alias("late"), F.col("turn").alias("turn"),
                    role.alias("role"), text.alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    formatted = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escaped(t["role"]), F.lit(TEXT)).alias("head"),
        F.concat(escaped(t["text"]), F.lit(END)).alias("body"),
        (t["role"] == "assistant").alias("reply")))
    places = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                      lambda i: F.get("turns", i)["reply"] | (i == F.size("turns") - 1))
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("place")),
                                       lambda t: F.concat(t["head"], t["body"])), "")
    start = F.length("context") + F.length("last.head")
    return (chats.withColumn("turns", formatted)
            .select("conv_id", "turns", F.posexplode(places).alias("example", "place"))
            .select("conv_id", "example", context.alias("context"), F.get("turns", F.col("place")).alias("last"))
            .select("conv_id", "example", F.concat("context", "last.head", "last.body").alias("text"),
                    start.alias("loss_start"),
                    (start + F.when(F.col("last.reply"), F.length("last.body") - len(END)).otherwise(0)).alias("loss_end")))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation: its turns, and the texts trained on, as the formatted examples hold them.

    Columns: conv_id, turns (array of role and text), losses (array of text), formatted_chars.
    """
    loss = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    one = F.struct("example", unescaped(loss).alias("loss"))
    marks = [m.replace("|", r"\|") for m in (START, TEXT, END)]
    turn = f"(?s){marks[0]}(.*?){marks[1]}(.*?){marks[2]}"
    roles, texts = (F.regexp_extract_all("whole", F.lit(turn), F.lit(k)) for k in (1, 2))
    return (examples.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(one)).alias("ones"), F.max_by("text", "example").alias("whole"),
                 F.sum(F.length("text")).alias("formatted_chars"))
            .select("conv_id", F.zip_with(roles, texts, lambda r, t: F.struct(
                unescaped(r).alias("role"), unescaped(t).alias("text"))).alias("turns"),
                F.transform("ones", lambda x: x["loss"]).alias("losses"), "formatted_chars"))
