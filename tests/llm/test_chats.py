"""Chat texts against plain loops. All conversations and control strings here are made up for the tests."""

import random

from barwise.llm.chats import chat_digests, format_conversations, format_replies, read_learned, read_turns
from pyspark.sql import functions as F

CONTROL = ["<|im_end|>", "<|im_start|>assistant\n", "<\\|im_end|>", "<\\\\|", "\\", "<", "|", "\n", "é", "𝄞", "ok ", ""]


def read_back(chats) -> dict:
    read = chats.select(chats.columns[0], read_turns(F.col("chat")).alias("turns"), read_learned(F.col("chat"), F.col("learned")).alias("loss"))
    return {r[0]: ([tuple(t) for t in r.turns], r.loss) for r in read.collect()}


def test_conversations_come_back_whole(spark):
    make = random.Random(1)
    text = lambda: "".join(make.choices(CONTROL, k=make.randrange(8)))
    rows = [(c, t, make.choice(["user", "assistant", "tool\n<|x", "a\\n\\b"]), text(), "x") for c in range(60) for t in range(make.randrange(1, 12))]
    rows += [rows[0], rows[0], (7, None, None, None, "x"), (7, 1, "assistant", None, "x"), (None, 1, "user", "no id", "x"), (None, 2, "assistant", "long " * 100_000, "x")]
    rows += [(99, t, "assistant", f"turn {t}", "x") for t in range(300)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chat string")
    want: dict = {}
    first = lambda value: (value is not None, value if value is not None else 0)
    for c, _, role, said, _ in sorted(rows, key=lambda r: (first(r[1]), (r[2] is not None, r[2] or ""), (r[3] is not None, r[3] or ""))):
        want.setdefault(c, []).append((role or "", said or ""))
    found = read_back(format_conversations(table))
    assert found == {c: (turns, [said for role, said in turns if role == "assistant"]) for c, turns in want.items()}
    digests = {r.conv_id: r for r in chat_digests(format_conversations(table)).collect()}
    assert all(digests[c].n_turns == len(turns) and digests[c].loss_chars == sum(len(said) for role, said in turns if role == "assistant") for c, turns in want.items())
    assert chat_digests(format_conversations(table.limit(0))).count() == 0


def test_best_paths_of_reply_trees(spark):
    make = random.Random(2)
    rows, parents = [], {}
    for tree in range(12):
        for message in range(40):
            parent = make.choice([None, *range(message)]) if message and tree else (message - 1 if message else 77)
            parents[tree, message] = (parent, make.choice([None, 0.5, 1.0, 2.0]))
            rows.append((tree, message, *parents[tree, message], "user", f"{tree}/{message}"))
    # A repeated id, rows without one, and two messages that answer each other.
    rows += [(1, 0, None, None, None, None), (1, None, 3, 9.0, "user", "no id"), (None, 1, None, 1.0, "user", "no tree"), (2, 50, 51, 1.0, "user", "a"), (2, 51, 50, 1.0, "user", "b")]
    messages = spark.createDataFrame(rows, "tree int, message int, parent int, score double, role string, text string")
    parents[1, 0] = max((parents[1, 0], (None, None)), key=lambda p: (p[1] is not None, p[1] or 0))
    want = {}
    for tree in range(12):
        answered = {parents[tree, m][0] for m in range(40)}
        paths = []
        for leaf in set(range(40)) - answered:
            path = [leaf]
            while (parent := parents[tree, path[-1]][0]) is not None and parent != 77:
                path.append(parent)
            paths.append((-sum(parents[tree, m][1] or 0 for m in path) / len(path), leaf, [f"{tree}/{m}" for m in reversed(path)]))
        for rank, (score, leaf, texts) in enumerate(sorted(paths), 1):
            want[tree, rank] = (leaf, -score, texts)
    everything = format_replies(messages, best=None).withColumn("turns", read_turns(F.col("chat"))).collect()
    assert {(r.tree, r["rank"]): (r.leaf, r.score, [t.text for t in r.turns]) for r in everything} == want
    best = format_replies(messages, best=2)
    assert {(r.tree, r["rank"], r.leaf) for r in best.collect()} == {(tree, rank, leaf) for (tree, rank), (leaf, *_) in want.items() if rank <= 2}
    assert format_replies(messages.limit(0)).count() == 0
