"""Turning reply trees into chat transcripts for supervised training.

Messages form trees by ``parent_id``.  Every path from a root to a leaf is one
possible conversation; the best-scored paths of each tree are formatted.

A transcript marks turns with ``<|im_start|>role``, a line break, the text and
``<|im_end|>``.  Inside texts and roles, ``<|`` gets a backslash between its
two characters (and an escaped one another backslash), so no text can end its
own turn and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """Roles also keep their line breaks out of the header line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best root-to-leaf paths of each tree, one row per message on them.

    ``messages`` has ``tree_id``, ``node_id``, ``parent_id`` (null at a root)
    and ``score``.  A path's score is the mean of its messages' scores, null as
    0; ties go to the smaller leaf.  Columns: ``tree_id``, ``leaf_id``,
    ``node_id`` and ``depth`` (0 at the root).

    Each round joins the paths found so far with links to ancestors twice as
    far away, so a thread of n messages takes log2(n) self-joins.  Messages
    whose parents form a ring, or are missing, lead to no root and are left out.
    """
    nodes = messages.select("tree_id", "node_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("tree_id", F.col("parent_id").alias("node_id")).distinct()
    leaves = nodes.join(parents, ["tree_id", "node_id"], "left_anti")
    paths = stored(leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).cast("long").alias("up")), "paths")
    links = nodes.where("parent_id IS NOT NULL").select("tree_id", "node_id", F.col("parent_id").alias("above"))
    longest, step = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0, 1
    while step < longest and not (links := stored(links, "links")).isEmpty():
        further = paths.join(links, ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", F.col("above").alias("node_id"), (F.col("up") + step).alias("up"))
        paths = stored(paths.unionByName(further), "paths")
        onward = links.select("tree_id", F.col("node_id").alias("above"), F.col("above").alias("beyond"))
        links = links.join(onward, ["tree_id", "above"]).select("tree_id", "node_id", F.col("beyond").alias("above"))
        step *= 2
    scored = paths.join(nodes, ["tree_id", "node_id"]).groupBy("tree_id", "leaf_id").agg(
        F.avg("score").alias("score"), F.max("up").alias("length"), F.max(F.col("parent_id").isNull()).alias("rooted"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    chosen = scored.where("rooted").withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
    return paths.join(chosen, ["tree_id", "leaf_id"]).select(
        "tree_id", "leaf_id", "node_id", (F.col("length") - F.col("up")).alias("depth"))


def format_trees(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """One transcript per chosen path, with the spans that the loss counts.

    ``messages`` also has ``role`` and ``text``; null counts as empty in both.
    Columns: ``tree_id``, ``leaf_id``, ``transcript`` and ``loss_spans``, an
    array of (start, length) in characters from 1, one for each text of the
    role ``learn``.
    """
    texts = messages.select("tree_id", "node_id", F.coalesce("role", F.lit("")).alias("role"),
                            escape(F.coalesce("text", F.lit(""))).alias("text"))
    head = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    turn = F.struct("depth", head.alias("head"), "text", (F.col("role") == learn).alias("learn"))
    talks = reply_paths(messages, branches).join(texts, ["tree_id", "node_id"]).groupBy("tree_id", "leaf_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    nothing = F.struct(F.lit(1).cast("long").alias("next"), F.array().cast("array<struct<start: long, length: long>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        start, length = done["next"] + F.length(turn["head"]), F.length(turn["text"]).cast("long")
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length + len(END)).alias("next"),
                        F.when(turn["learn"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return talks.select(
        "tree_id", "leaf_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "").alias("transcript"),
        F.aggregate("turns", nothing, add, lambda done: done["spans"]).alias("loss_spans"))


def read_turns(transcript: Column) -> Column:
    """The (role, text) pairs of a transcript."""
    turns = F.filter(F.split(transcript, r"<\|im_end\|>\n"), lambda t: t != "")
    body = F.transform(turns, lambda t: F.substring(t, F.lit(len(START) + 1), F.length(t)))
    return F.transform(body, lambda t: F.struct(
        unescape_role(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))).alias("text")))


def read_learned(transcript: Column, spans: Column) -> Column:
    """The texts under the loss mask, joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(transcript, s["start"].cast("int"), s["length"].cast("int")))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations stored by turn as reply trees: each message answers the one before.

    Repeated turns are messages of their own, ordered by role and text; a null
    turn comes first.  A null ``conv_id`` is one conversation of its own.
    """
    in_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", "turn", "role", "text").withColumn(
        "node_id", F.row_number().over(in_turn).cast("long")).select(
        F.coalesce("conv_id", F.lit(-(2**63))).alias("tree_id"), "node_id",
        F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
        F.lit(0.0).alias("score"), "role", "text")


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation says when it is read back.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each
    turn, each followed by a line break), ``loss_chars`` and ``loss_sha256``
    (the text the loss counts) and ``formatted_chars``.
    """
    read = format_trees(stored(threads(conversations), "threads")).select(
        "tree_id", "transcript", read_turns(F.col("transcript")).alias("turns"),
        read_learned(F.col("transcript"), F.col("loss_spans")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.nullif("tree_id", F.lit(-(2**63))).alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("transcript").cast("long").alias("formatted_chars"))
