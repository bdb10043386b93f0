"""Renders conversations for training, once from the view of each participant.

For each participant the dialogue is written with that speaker as the assistant and all others as named
users. The mask says which characters to learn: the speaker's own turns.

A long conversation is written in sections of SECTION turns, so that its length is never one task's
burden. Each section is rendered for everyone who speaks in the conversation. The sections of a speaker,
one after another, are the whole dialogue from that view, and masks count characters over all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasebook.llm.shared import kept

SECTION = 64
#: Sections whose lengths are added up together; the sums of such blocks are then added up.
BLOCK = 1024
SYSTEM = "system"


def _plain(text: Column) -> Column:
    """Text in which nothing can pass for a marker of the format."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _message(turn: Column, speaker: Column) -> Column:
    """One turn as seen by `speaker`: the line that opens it, what was said, and whether to learn it."""
    own = turn["role"] == speaker
    name = F.regexp_replace(_plain(turn["role"]), r"\s+", " ")
    role = F.when(own, "assistant").when(turn["role"] == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), name))
    return F.struct(
        F.concat(F.lit("<|im_start|>"), role, F.lit("\n")).alias("opening"),
        F.concat(_plain(turn["text"]), F.lit("<|im_end|>")).alias("content"),
        own.alias("learn"),
    )


def _masks(messages: Column, begin: Column) -> Column:
    """Where the contents to learn are, in characters, `end` exclusive, if the first message starts at `begin`."""
    none = F.array().cast("array<struct<start: long, end: long>>")
    start = F.struct(begin.alias("at"), none.alias("spans"))

    def step(state: Column, message: Column) -> Column:
        begin = state["at"] + F.length(message["opening"])
        end = begin + F.length(message["content"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(message["learn"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(messages, start, step, lambda state: state["spans"])


def _joined(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """A left join in which null keys are equal."""
    right = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    return left.join(right, [left[k].eqNullSafe(right[f"right_{k}"]) for k in keys], "left").drop(*(f"right_{k}" for k in keys))


def _numbered(turns: DataFrame) -> DataFrame:
    """The turns of each conversation counted from 0, whatever gaps they have: conv_id, turn, number.

    They are sorted over all tasks and counted in each, so that no task counts a long conversation alone.
    """
    places = turns.select("conv_id", "turn").distinct().repartitionByRange("conv_id", "turn")
    places = kept(places.withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = places.groupBy("conv_id", "part").agg(F.count("turn").alias("size"))
    parts = parts.select("conv_id", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    rank = F.count("turn").over(Window.partitionBy("conv_id", "part").orderBy("turn"))
    places = _joined(places.withColumn("rank", rank), parts, "conv_id", "part")
    return places.select("conv_id", "turn", F.when(F.isnotnull("turn"), F.col("before") + F.col("rank") - 1).alias("number"))


def _begins(turns: DataFrame, numbers: DataFrame, speakers: DataFrame) -> DataFrame:
    """Where the sections of long conversations begin in the text of each speaker: conv_id, number, begins.

    A turn is as long for all who listen, so lengths are summed once for all, with what each speaker's own turns differ.
    """
    long = numbers.where(F.col("number") == SECTION).select("conv_id", F.lit(True).alias("long"))
    numbers = _joined(numbers, long, "conv_id").where("long AND number IS NOT NULL")
    said = _joined(turns, numbers, "conv_id", "turn").where("long")

    def length(speaker: Column) -> Column:
        message = _message(F.struct("role", "text"), speaker)
        return F.length(message["opening"]) + F.length(message["content"]) + 1

    heard, own = length(F.lit(None).cast("string")), length(F.col("role"))
    section = F.floor(F.col("number") / SECTION).alias("section")
    said = said.select("conv_id", section, "turn", "role", F.xxhash64("text"), heard.alias("heard"), (own - heard).alias("change"))
    said = said.distinct().groupBy("conv_id", "section", "role").agg(F.sum("heard").alias("heard"), F.sum("change").alias("change"))
    changes = F.map_from_entries(F.collect_list(F.struct("role", "change"))).alias("changes")
    sizes = said.groupBy("conv_id", "section").agg(F.sum("heard").alias("heard"), changes)
    sizes = _joined(sizes, speakers, "conv_id").withColumn("speaker", F.explode("speakers"))
    size = F.col("heard") + F.coalesce(F.col("changes")[F.col("speaker")], F.lit(0))
    sizes = kept(sizes.select("conv_id", "speaker", "section", F.floor(F.col("section") / BLOCK).alias("block"), size.alias("size")))

    def before(*keys: str, order: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("size").over(window), F.lit(0))

    blocks = sizes.groupBy("conv_id", "speaker", "block").agg(F.sum("size").alias("size"))
    blocks = blocks.select("conv_id", "speaker", "block", before("conv_id", "speaker", order="block").alias("earlier"))
    sizes = sizes.withColumn("before", before("conv_id", "speaker", "block", order="section"))
    begin = (F.col("earlier") + F.col("before")).alias("begin")
    begins = _joined(sizes, blocks, "conv_id", "speaker", "block").select("conv_id", "section", "speaker", begin)
    begins = begins.groupBy("conv_id", (F.col("section") * SECTION).alias("number"))
    return begins.agg(F.map_from_entries(F.collect_list(F.struct("speaker", "begin"))).alias("begins"))


def render_perspectives(conversations: DataFrame) -> DataFrame:
    """Render conversations (conv_id, turn, role, text): conv_id, section, speaker, begin, text, learn.

    Returns one row for each section of a conversation and each role that speaks anywhere in it, but for
    `system`, whose turns all see as such. `begin` is the place of the section in the speaker's whole text, to
    which the places in `learn` refer, too. Rows that repeat count once. Turns with one number follow each other
    by role, then text. A null role is the participant `unknown`, and a null text an empty turn. Rows without a
    turn number have no place in the dialogue: each stands in a section of its own, whose number is null and
    which begins at 0. A null conv_id is one more conversation. Other columns are ignored.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role")
    turns = conversations.select("conv_id", F.col("turn").cast("long"), role, F.col("text").cast("string"))
    numbers = kept(_numbered(turns))
    speakers = turns.where(F.col("role") != SYSTEM).groupBy("conv_id").agg(F.collect_set("role").alias("speakers"))
    firsts = _joined(numbers.where(f"number IS NULL OR number % {SECTION} = 0"), speakers, "conv_id")
    firsts = _joined(firsts, _begins(turns, numbers, speakers), "conv_id", "number").drop("number")
    turns = _joined(turns, _joined(numbers, firsts, "conv_id", "turn"), "conv_id", "turn")
    section = F.floor(F.col("number") / SECTION).alias("section")
    apart = F.when(F.isnull("turn"), F.xxhash64("role", "text")).alias("apart")
    sections = turns.groupBy("conv_id", section, apart).agg(
        F.array_distinct(F.sort_array(F.collect_list(F.struct("turn", "role", "text")))).alias("turns"),
        F.first("speakers", ignorenulls=True).alias("speakers"),
        F.first("begins", ignorenulls=True).alias("begins"),
    )
    views = sections.withColumn("speaker", F.explode("speakers"))
    begin = F.coalesce(F.col("begins")[F.col("speaker")], F.lit(0).cast("long")).alias("begin")
    messages = F.transform("turns", lambda t: _message(t, F.col("speaker"))).alias("messages")
    views = views.select("conv_id", "section", "speaker", begin, messages)
    text = F.transform("messages", lambda m: F.concat(m["opening"], m["content"], F.lit("\n")))
    learn = _masks(F.col("messages"), F.col("begin")).alias("learn")
    return views.select("conv_id", "section", "speaker", "begin", F.array_join(text, "").alias("text"), learn)
