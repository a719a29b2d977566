"""Conversation repair against a search over all edits. All conversations here are made up for the test."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, step int, key string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, 9, "x") for r in rows], SCHEMA)


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        end = text.strip(conversations.SPACE)[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return out


def search(rows):
    """Least (cost, letters) over all edit sequences, found best first, with the repaired turns."""
    found, queue = faults(rows), [(0, "", 0, "", ())]
    while queue:
        cost, letters, at, last, said = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, letters, said
        after = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for who in ("user", "assistant"):
            if who[0] in after:
                heapq.heappush(queue, (cost + 3, letters + "I", at, who[0], (*said, f"{who}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, last, said))
            if found[at] in (None, "truncated"):
                extra = 3 * (found[at] == "truncated")
                if role[:1] and role[:1] in after:
                    heapq.heappush(queue, (cost + extra, letters + "K", at + 1, role[0], (*said, f"{role}:{text}")))
                for who in ("user", "assistant"):
                    if who[0] in after:
                        heapq.heappush(queue, (cost + extra + 3, letters + "R", at + 1, who[0], (*said, f"{who}:{text}")))


def plain(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    cost, letters, said = search(rows)
    found, turns = faults(rows), {r[0] for r in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(found.count(f) for f in conversations.FAULTS), illegal, cost, letters,
            hashlib.sha256("\n".join(said).encode()).hexdigest())


@pytest.fixture(scope="module")
def chats():
    """Short conversations with all kinds of roles and faults."""
    pick = random.Random(5)
    roles, texts = ["user", "assistant", "user", "assistant", "system", None, "", "tool"], ["Yes.", "No", "", " \t", None, "Why? ", "é!"]
    out = {i: [(pick.choice([None, *range(n), n + 3]) if i % 3 else j, pick.choice(roles), pick.choice(texts) if i % 2 else f"{j}.")
               for j in range(n)] for i, n in enumerate(pick.choices(range(1, 8), k=250))}
    out[None] = [(0, "user", "Hello."), (1, "assistant", "Hi.")]
    return out


def test_finds_what_a_search_over_all_edits_finds(spark, chats):
    rows = [(i, *t) for i, turns in chats.items() for t in turns]
    ids = spark.createDataFrame([(i,) for i in [*chats, 999, 999]], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in conversations.audit(frame(spark, rows), ids).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {i: plain(turns) for i, turns in chats.items()}


def test_repaired_turns_match_their_checksum(spark, chats):
    rows = frame(spark, [(i, *t) for i, turns in chats.items() for t in turns])
    out = conversations.repair(rows)
    lines = out.filter("edit != 'D'").groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("step", F.concat("role", F.lit(":"), "text").alias("line")))).alias("s"))
    lines = {r[0]: hashlib.sha256("\n".join(x["line"] for x in r[1]).encode()).hexdigest() for r in lines.collect()}
    told = {r["conv_id"]: r["repaired_sha256"] for r in conversations.audit(rows).filter("audit rlike '[^D]'").collect()}
    assert lines == told


def test_long_conversation_is_repaired_block_by_block(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i} " + "word " * 50 + ".") for i in range(3001) if i != 1500]
    out = conversations.audit(frame(spark, turns)).first()
    assert (out.gaps, out.illegal, out.cost) == (1, 1, 6)
    assert out.audit == ("K" * 1500 + "I") * 2


def test_no_rows(spark):
    assert conversations.audit(frame(spark, [])).count() == 0
    assert conversations.repair(frame(spark, [])).count() == 0
