"""Chat texts from trees of replies, with the parts that a model should learn from.

A chat text holds one turn after another, each as `<|im_start|>role`, a line end, the text and `<|im_end|>`
with a line end. A text that holds such a control string itself gets a backslash into it, which reading takes
out again. Everything here runs on Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.shared import written

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts are learned from.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    """The text without control strings: a backslash goes between `<` and `|`, also if there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role as one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def reply_paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Paths from the first message of each tree to its last replies: tree, leaf, rank, score, message, height.

    `messages` has tree, message, parent and score; the ids are unique within a tree. There is one row for
    each message of a path, `height` steps above the last one, `leaf`. A path's score is the mean score of
    its messages, a missing one counting as 0. `rank` counts from 1 for the highest in a tree, ties to the
    smaller leaf; with `best`, only so many paths of a tree are followed. A message whose parent is missing
    starts a path. Messages that answer each other in a circle have no first one and are left out.

    Each self-join doubles the steps that a message looks up, so a thread of a thousand replies takes ten.
    """
    ids = messages.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    linked = messages.join(ids, ["tree", "parent"], "left")
    start = linked.select("tree", "message", F.when(F.col("known"), F.col("parent")).alias("up"), F.coalesce("score", F.lit(0.0)).cast("double").alias("sum"), F.lit(1).cast("long").alias("count"))
    state, levels, done = written(start, "replies"), [], []
    most = state.count()
    while True:
        open_ = state.where("up IS NOT NULL")
        levels.append(open_.select("tree", "message", "up"))
        if 1 << len(levels) > 2 * most or not open_.take(1):  # at the end only circles are open
            done.append(state)
            break
        # Trees whose messages have all reached their first one are not looked at again.
        trees = open_.select("tree").distinct()
        done.append(state.join(trees, "tree", "left_anti"))
        going = state.join(trees, "tree", "left_semi")
        above = going.select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("sum").alias("more"), F.col("count").alias("steps"))
        further = going.join(above, ["tree", "up"], "left")
        state = written(further.select("tree", "message", F.col("next").alias("up"), (F.col("sum") + F.coalesce("more", F.lit(0.0))).alias("sum"), (F.col("count") + F.coalesce("steps", F.lit(0))).alias("count")), "replies")

    answered = levels[0].select("tree", F.col("up").alias("message")).distinct()
    leaves = reduce(DataFrame.union, done).where("up IS NULL").join(answered, ["tree", "message"], "left_anti").select("tree", F.col("message").alias("leaf"), (F.col("sum") / F.col("count")).alias("score"))
    ranked = leaves.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    if best is not None:
        ranked = ranked.where(F.col("rank") <= best)
    paths = ranked.select("tree", "leaf", "rank", "score", F.col("leaf").alias("message"), F.lit(0).cast("long").alias("height"))
    # Heights that are multiples of 8, say, give those of 4, then of 2 and of 1.
    for level in reversed(range(len(levels) - 1)):
        above = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("message"), (F.col("height") + (1 << level)).alias("height")))
        both = F.explode(F.array_compact(F.array(F.struct("message", "height"), above))).alias("own")
        paths = paths.join(levels[level], ["tree", "message"], "left").select("tree", "leaf", "rank", "score", both).select("tree", "leaf", "rank", "score", "own.*")
    return paths


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Write each path as one chat text: tree, leaf, rank, score, chat, learned.

    `messages` has tree, message, role and text, of which missing ones count as empty. `learned` lists the
    texts to learn from, as their first byte in the UTF-8 chat text and their number of bytes.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = messages.select("tree", "message", F.concat(F.lit(START), escape_role(role), F.lit("\n")).alias("head"), escape(text).alias("body"), (role == LEARNED).alias("learn"))
    path = Window.partitionBy("tree", "leaf").orderBy(F.desc("height"))
    size = lambda c: F.octet_length(c).cast("long")
    tail = F.lit(f"{END}\n")
    until = F.sum(size("head") + size("body") + size(tail)).over(path)
    placed = paths.join(turns, ["tree", "message"]).select(
        "tree", "leaf", "rank", "score", (-F.col("height")).alias("at"), F.concat("head", "body", tail).alias("turn"),
        F.when(F.col("learn"), F.struct((until - size("body") - size(tail)).alias("first"), size("body").alias("bytes"))).alias("span"),
    )
    found = placed.groupBy("tree", "leaf", "rank", "score").agg(F.sort_array(F.collect_list(F.struct("at", "turn", "span"))).alias("turns"))
    return found.select("tree", "leaf", "rank", "score", F.array_join("turns.turn", "").alias("chat"), F.array_compact("turns.span").alias("learned"))


def format_replies(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """Write the `best` paths of every reply tree, or all, as chat texts; see `reply_paths` and `format_paths`.

    `messages` has tree, message, parent, score, role and text; other columns are ignored. Rows without a
    tree or message id are left out. Of rows that repeat a message's id, the last in the order of parent,
    score, role and text counts.
    """
    own = F.max(F.struct("parent", "score", "role", "text")).alias("own")
    once = written(messages.where("tree IS NOT NULL AND message IS NOT NULL").groupBy("tree", "message").agg(own).select("tree", "message", "own.*"), "messages")
    return format_paths(reply_paths(once, best), once)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Write each conversation, in which every turn answers the one before, as a chat text: conv_id, chat, learned.

    `conversations` has conv_id, turn, role and text; other columns are ignored. Turns with the same number
    go by role and text, and repeated rows stay. Rows without a conv_id make one conversation. A missing turn
    number comes first, a missing role or text counts as empty. An empty table gives no rows. A conversation
    becomes one value, so it must fit a task.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    # A struct is equal to another even if both hold a null.
    turns = conversations.select(F.struct("conv_id").alias("tree"), "turn", "role", "text")
    messages = written(turns.select("tree", F.row_number().over(order).alias("message"), "role", "text"), "messages")
    linked = messages.select("tree", "message", (F.col("message") - 1).alias("parent"), F.lit(0.0).alias("score"))
    return format_paths(reply_paths(linked), messages).select("tree.conv_id", "chat", "learned")


def read_turns(chat: Column) -> Column:
    """The turns of a chat text as they were before formatting: an array of role and text."""
    turns = F.slice(F.split(chat, r"<\|im_end\|>\n", -1), 1, F.size(F.split(chat, r"<\|im_end\|>\n", -1)) - 1)

    def read(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        text = F.substr(turn, F.length(head) + 2)
        return F.struct(unescape_role(F.substr(head, F.lit(len(START) + 1))).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def read_learned(chat: Column, learned: Column) -> Column:
    """The texts to learn from, read from their places in a chat text."""
    data = F.encode(chat, "UTF-8")
    return F.transform(learned, lambda span: unescape(F.decode(F.substr(data, (span["first"] + 1).cast("int"), span["bytes"].cast("int")), "UTF-8")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read chat texts back and digest what they hold, to compare two builds of a training set.

    Returns conv_id, n_turns, turns_sha256 (role, line end, text and line end of each turn), loss_chars and
    loss_sha256 (of the texts to learn from, nothing between them) and formatted_chars.
    """
    turns = F.col("turns")
    read = chats.select("conv_id", "chat", read_turns(F.col("chat")).alias("turns"), F.array_join(read_learned(F.col("chat"), F.col("learned")), "").alias("loss"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), F.length("chat").cast("long").alias("formatted_chars"),
    )
