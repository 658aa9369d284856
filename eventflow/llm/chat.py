"""Reply trees as training conversations.

Messages point to the message they answer. Every branch from the root to a leaf is a
conversation; the best branches of a tree are formatted with a template that marks
turns and says which text the model learns from. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.staging import checkpointed, staged

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|`` and so on, so that no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def ranked_paths(messages: DataFrame, best: int) -> DataFrame:
    """Messages on the ``best`` branches of each tree: tree, leaf, node and height above the leaf.

    ``messages`` has tree, node, parent (null or unknown for a root) and score. A
    branch scores the sum of its messages; ties go to the smaller leaf. Each join of
    the table with itself doubles the distance that a message looks up, so a branch
    of n messages takes about log2(n) joins. Messages that answer each other in a
    circle have no root and raise an error.
    """
    known = messages.select("tree", F.col("node").alias("parent"))
    rooted = messages.join(known, ["tree", "parent"], "left_semi").select("tree", "node", F.col("parent").alias("up"), "score")
    roots = messages.join(known, ["tree", "parent"], "left_anti") \
        .select("tree", "node", F.lit(None).cast("long").alias("up"), "score")
    reached = checkpointed(rooted.unionByName(roots))
    count, jumps = reached.count(), []
    while climbing := reached.filter("up IS NOT NULL").count():
        if 1 << len(jumps) > count:
            raise ValueError(f"{climbing} messages answer each other in a circle")
        jumps.append(reached.filter("up IS NOT NULL").select("tree", "node", "up"))
        above = reached.select("tree", F.col("node").alias("up"), F.col("up").alias("_up"), F.col("score").alias("_score"))
        moved = (reached.filter("up IS NOT NULL").join(above, ["tree", "up"])
                 .select("tree", "node", F.col("_up").alias("up"), (F.col("score") + F.col("_score")).alias("score")))
        reached = checkpointed(reached.filter("up IS NULL").unionByName(moved))

    answered = messages.select("tree", F.col("parent").alias("node")).distinct()
    by_score = Window.partitionBy("tree").orderBy(F.desc("score"), "node")
    paths = (reached.join(answered, ["tree", "node"], "left_anti").withColumn("rank", F.row_number().over(by_score))
             .filter(F.col("rank") <= best)
             .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height")))
    for k in reversed(range(len(jumps))):
        higher = paths.join(jumps[k], ["tree", "node"]) \
            .select("tree", "leaf", F.col("up").alias("node"), (F.col("height") + (1 << k)).alias("height"))
        paths = checkpointed(paths.unionByName(higher))
    return paths


def format_trees(messages: DataFrame, best: int = 1, learn_from: str = "assistant") -> DataFrame:
    """Format the best branches of every tree: tree, leaf and segments in reading order.

    ``messages`` also has role and text; nulls count as empty. The segments' texts,
    joined, are the formatted conversation. ``loss`` marks the texts of the role
    ``learn_from``, without any template around them.
    """
    paths = ranked_paths(messages.select("tree", "node", "parent", "score"), best)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    turn = F.array(segment(F.concat(F.lit(TURN), escape(role), F.lit(TEXT)), F.lit(False)),
                   segment(escape(text), role == learn_from), segment(F.lit(END), F.lit(False)))
    turns = messages.select("tree", "node", turn.alias("turn"))
    return (paths.join(turns, ["tree", "node"]).groupBy("tree", "leaf")
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("height")).alias("at"), "turn"))).alias("turns"))
            .select("tree", "leaf", F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments")))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation."""
    pieces = F.split(formatted, r"<\|end\|>", -1)

    def turn(piece: Column) -> Column:
        parts = F.split(piece, r"<\|text\|>", 2)
        return F.struct(unescape(F.substring(parts[0], len(TURN) + 1, 1 << 30)).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Messages of stored conversations, each turn answering the one before.

    Rows that repeat a turn number follow each other, ordered by role and text.
    """
    node = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text") \
        .withColumn("parent", F.col("node") - 1).withColumn("score", F.lit(0.0))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what reads back from the result.

    Turns without a conv_id belong to no conversation and are left out. Returns
    conv_id, n_turns, turns_sha256 (role, text and line ends of all turns), loss_chars
    and loss_sha256 (all text under the loss mask) and formatted_chars.
    """
    trees = format_trees(staged(reply_chains(conversations), "chat-messages"))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = trees.select(F.col("tree").alias("conv_id"), formatted_text(F.col("segments")).alias("formatted"),
                        learned.alias("learned")).withColumn("turns", read_turns(F.col("formatted")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
