"""Chat formatting: from reply trees to training conversations.

Messages form trees of replies. Self-joins that double their reach enumerate
the paths from each leaf up to its root and sum their scores; the best branch
of each tree becomes one conversation, written in a chat template together
with the parts that a model is trained on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitwx.llm.store import small, stored

#: Marks of the template around a turn.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: What follows < or [ in the control strings of common templates.
_CONTROL = r"(?<=<){0}(?=\\*(?:/?s>|</?SYS>>|\|))|(?<=\[){0}(?=\\*/?INST\])"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Control strings inside a text get one more backslash after their first character."""
    return F.regexp_replace(text, _CONTROL.format(""), r"\\")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, _CONTROL.format(r"\\"), "")


def threaded(rows: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as trees in which each row answers the one before.

    Rows of equal turn follow each other by role and text; a null conv_id is a
    conversation of its own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order)
    return rows.select(
        F.to_json(F.struct("conv_id")).alias("tree"), node.cast("long").alias("node"), (node - 1).cast("long").alias("parent"),
        F.lit(0.0).alias("score"), "conv_id", "role", "text",
    ).withColumn("parent", F.when(F.col("parent") > 0, F.col("parent")))


def best_branches(messages: DataFrame) -> DataFrame:
    """The messages on the best root-to-leaf path of each tree, with their ``depth`` from 1 at the root.

    ``messages`` has tree, node (unique in its tree), parent (null at a root)
    and score. Branches rank by mean score, then by length, then by leaf.
    Messages whose parents lead to no root belong to no branch.
    """
    known = messages.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    links = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("total"))
    links = links.join(known, ["tree", "parent"], "left").select(
        "tree", "node", "parent", "total", F.lit(1).cast("long").alias("depth"), (F.col("parent").isNotNull() & F.col("known").isNull()).alias("lost")
    )
    hops = [stored(links, "reply-links")]
    most = hops[0].count()
    roots: list[DataFrame] = []
    while True:
        # Trees whose messages have all reached the root leave here, so that deep trees alone go on.
        rows, rooted = hops[-1], hops[-1].where("parent IS NULL AND NOT lost")
        unfinished = stored(rows.where("parent IS NOT NULL AND NOT lost").select("tree").distinct(), "unfinished-trees")
        if (1 << (len(hops) - 1)) > most or unfinished.isEmpty():
            roots.append(rooted)
            break
        unfinished = small(unfinished)
        roots.append(rooted.join(unfinished, "tree", "left_anti"))
        rows = rows.join(unfinished, "tree", "left_semi")
        above = rows.select(
            "tree", F.col("node").alias("parent"), F.col("parent").alias("p2"), F.col("total").alias("t2"), F.col("depth").alias("d2"), F.col("lost").alias("l2")
        )
        further = rows.join(above, ["tree", "parent"], "left").select(
            "tree", "node", F.col("p2").alias("parent"),
            (F.col("total") + F.coalesce("t2", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("d2", F.lit(0))).alias("depth"),
            (F.col("lost") | F.coalesce("l2", F.lit(False))).alias("lost"),
        )
        hops.append(stored(further, "reply-links"))
    rooted = reduce(DataFrame.unionByName, roots)
    leaves = rooted.join(hops[0].select("tree", F.col("parent").alias("node")).distinct(), ["tree", "node"], "left_anti")
    rank = F.struct(F.col("total") / F.col("depth"), "depth", "node")
    path = leaves.groupBy("tree").agg(F.max_by("node", rank).alias("node"))
    for hop in reversed(hops[:-1]):
        up = path.join(hop.where("parent IS NOT NULL"), ["tree", "node"]).select("tree", F.col("parent").alias("node"))
        path = stored(path.union(up).distinct(), "reply-path")
    return messages.join(path.join(rooted.select("tree", "node", "depth"), ["tree", "node"]), ["tree", "node"])


def formatted(branches: DataFrame, *keys: str) -> DataFrame:
    """One conversation per tree: ``segments`` (text, trained) whose texts joined are the formatted conversation.

    ``branches`` has tree, depth, role, text and the columns named in ``keys``.
    Null roles and texts count as empty.
    """
    turn = F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    trees = branches.groupBy("tree", *keys).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def written(t: Column) -> Column:
        role = F.regexp_replace(escaped(t["role"]), "\n", " ")
        return F.array(
            segment(F.concat(F.lit(TURN_START), role, F.lit("\n")), F.lit(False)),
            segment(escaped(t["text"]), t["role"] == TRAINED_ROLE),
            segment(F.lit(TURN_END), F.lit(False)),
        )

    return trees.select(*keys, F.flatten(F.transform("turns", written)).alias("segments"))


def read_back(conversation: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.filter(F.split(conversation, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            unescaped(F.substring(F.substring_index(p, "\n", 1), F.lit(len(TURN_START) + 1), F.length(p))).alias("role"),
            unescaped(F.substring(p, F.length(F.substring_index(p, "\n", 1)) + 2, F.length(p))).alias("text"),
        ),
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations (conv_id, turn, role, text) and sums up what can be read back from them."""
    done = formatted(best_branches(threaded(rows)), "conv_id")
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")
    done = done.select("conv_id", F.array_join("segments.text", "").alias("whole"), trained.alias("trained"))
    done = done.withColumn("turns", read_back(F.col("whole")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"),
    )
