"""Conversation repair against a slow plain version; all turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from tarmac.llm import conversations
from tarmac.llm.conversations import cheapest, digest_conversations, inspect_conversations, parse, repair_conversations

TURNS = "conv_id bigint, turn bigint, role string, text string"
GOOD = re.compile(r"(s?(ua)+)?")


def faults_of(turns):
    """(role, text, fault) of each turn in order."""
    seen, found = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def cheapest_edits(turns):
    """Cost, edits and repaired turns, by trying every edit of every turn."""
    best = {"": (0, "", ())}
    def insert(found):
        for _ in range(2):
            for end, (cost, edits, kept) in list(found.items()):
                for role in ("user", "assistant"):
                    if follows(end, role):
                        offer(found, role[0], (cost + 3, edits + "I", (*kept, (role, ""))))
        return found
    def follows(end, role):
        return role[:1] in {"": "su", "s": "u", "u": "a", "a": "u"}[end] and role[:1] != ""
    def offer(found, end, option):
        if end not in found or option[:2] < found[end][:2]:
            found[end] = option
    for role, text, fault in turns:
        after = {}
        for end, (cost, edits, kept) in insert(best).items():
            offer(after, end, (cost + 4, edits + "D", kept))
            if fault in ("blank", "duplicate"):
                continue
            extra = 3 if fault else 0
            for new, price, edit in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                if follows(end, new):
                    offer(after, new[0], (cost + extra + price, edits + edit, (*kept, (new, text))))
        best = after
    best = insert(best)
    return min((best[end] for end in ("", "a") if end in best), key=lambda option: option[:2])


def invent(draw, size):
    roles = ["system", "user", "user", "assistant", "assistant", "tool", ""]
    texts = ["Hello.", "Fine!", "Why?", "cut off", "", " \n", "x", "Yes. "]
    return [(draw.choice([None, *range(size + 2)]), draw.choice(roles), draw.choice(texts)) for _ in range(size)]


def check(spark, rows):
    """Compare all columns for ``rows`` of (conv_id, turn, role, text)."""
    frame = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS block", "'x' AS shape")
    reports = inspect_conversations(frame).persist()
    digests = {row["conv_id"]: row["repaired_sha256"] for row in digest_conversations(repair_conversations(frame, reports)).collect()}
    found = {row["conv_id"]: row for row in reports.collect()}
    assert set(found) == {row[0] for row in rows}
    for conv_id, row in found.items():
        own = [(turn, role or "", text or "") for number, turn, role, text in rows if number == conv_id]
        own.sort(key=lambda each: (each[0] is not None, each[0], each[1], hashlib.md5(each[2].encode()).digest()))
        turns = faults_of(own)
        cost, edits, kept = cheapest_edits(turns)
        assert (row["cost"], row["audit"]) == (cost, edits), own
        for fault in ("blank", "duplicate", "truncated"):
            assert row[fault] == sum(each[2] == fault for each in turns), own
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        numbers = {turn for turn, _, _ in own if turn is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert GOOD.fullmatch("".join(role[0] for role, _ in kept))
        text = "\n".join(f"{role}:{text}" for role, text in kept)
        assert digests.get(conv_id, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_repairs_equal_the_plain_version(spark):
    draw = random.Random(12)
    check(spark, [(number, *turn) for number in range(400) for turn in invent(draw, draw.randint(1, 9))] + [(900, None, None, None)])


def test_long_conversation_is_parsed_in_blocks(spark, monkeypatch):
    draw = random.Random(5)
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 16)
    check(spark, [(1, *turn) for turn in invent(draw, 600)] + [(2, number, "user", "again and again.") for number in range(300)])


def test_no_turns_at_all(spark):
    empty = spark.createDataFrame([], TURNS)
    assert inspect_conversations(empty).count() == 0
    assert repair_conversations(empty, inspect_conversations(empty)).count() == 0


def test_every_split_gives_the_same_cell():
    draw = random.Random(1)
    for _ in range(200):
        turns = "".join(draw.choice("suaSUAxX_-") for _ in range(9))
        whole = parse(turns)
        assert all(conversations.combine(parse(turns[:cut]), parse(turns[cut:])) == whole for cut in range(1, 9))
    assert cheapest(parse("sua")) == (0, "KKK")
