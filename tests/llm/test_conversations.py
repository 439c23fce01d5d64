"""Repair of transcripts against a search over all edits.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from threadlens.llm import conversations

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
COLUMNS = "conv_id long, turn long, role string, text string, fault string, initial int"


def cheapest(turns):
    """Faults, price, edits and turns of the best repair, by trying the cheapest prefixes first."""
    faults, seen = [], set()
    for _, role, text in turns:
        written = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not written else "duplicate" if (role, text) in seen
                      else "truncated" if written[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, kept = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return faults, cost, audit, kept
        if (at, last) in done:
            continue
        done.add((at, last))
        free = [role for role in ("user", "assistant") if (last, role[0]) in FOLLOWS]
        for role in free:
            heapq.heappush(heap, (cost + 3, audit + "I", at, role[0], kept + ((role, ""),)))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, kept))
            if faults[at] not in ("blank", "duplicate"):
                stay = cost + 3 * (faults[at] == "truncated")
                if role and (last, role[0]) in FOLLOWS:
                    heapq.heappush(heap, (stay, audit + "K", at + 1, role[0], kept + ((role, text),)))
                for new in free:
                    heapq.heappush(heap, (stay + 3, audit + "R", at + 1, new[0], kept + ((new, text),)))


def some_conversations(seed, count, most):
    draw = random.Random(seed)
    rows = []
    for conv_id in range(count):
        for turn in range(draw.randint(1, most)):
            rows.append((conv_id, draw.choice([turn, turn, turn, turn + 3, None]),
                         draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                         draw.choice(["Hi.", "Yes?", "Well", "", " \n", None, "No! ", "So it is."]), "x", 1))
    return rows


def check(spark, rows):
    frame = spark.createDataFrame(rows, COLUMNS).repartition(3)
    summary = {row["conv_id"]: row for row in conversations.repair_summary(frame).collect()}
    turns = defaultdict(list)
    for row in conversations.repaired_turns(frame).orderBy("conv_id", "position").collect():
        assert row["position"] == len(turns[row["conv_id"]]) + 1
        turns[row["conv_id"]].append((row["role"], row["text"]))
    given = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        given[conv_id].append((turn, role or "", text or ""))
    assert set(summary) == set(given)
    for conv_id, listed in given.items():
        listed.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]))
        faults, cost, audit, kept = cheapest(listed)
        found = summary[conv_id]
        numbers = {turn for turn, _, _ in listed if turn is not None}
        assert (found["cost"], found["audit"]) == (cost, audit)
        assert [found[name] for name in ("blank", "duplicate", "truncated")] == [
            faults.count(name) for name in ("blank", "duplicate", "truncated")]
        assert found["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[:1] for _, role, _ in listed]
        assert found["illegal"] == sum(pair not in (("s", "u"), ("u", "a"), ("a", "u"))
                                       for pair in zip(initials, initials[1:]))
        assert turns[conv_id] == list(kept)
        assert found["repaired_sha256"] == hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()


def test_repairs_equal_a_full_search(spark):
    check(spark, some_conversations(1, 250, 9))


def test_a_conversation_of_many_batches(spark):
    check(spark, some_conversations(2, 1, 3000) + [(7, 1, "user", "word " * 50000 + ".", "x", 1), (7, 2, "assistant", "Ok.", "x", 1)])


def test_turns_beyond_memory_wait_in_a_file():
    import pyarrow as pa

    texts = [f"Turn {number}." for number in range(90)]
    one, other = conversations._Conversation(1), conversations._Conversation(1)
    for begin in range(0, 90, 10):
        part = range(89 - begin, 79 - begin, -1)
        batch = pa.record_batch({
            "turn": pa.array(part), "role": pa.array(["user" if n % 3 else "assistant" for n in part]),
            "text": pa.array([texts[n] for n in part]), "initial": pa.array(["u" if n % 3 else "a" for n in part]),
            "fault": pa.array([0] * 10)})
        one.add(batch)
        other.add(batch)
        other._spill()
    assert other.file is not None
    assert list(one.summary()) == list(other.summary())


def test_no_conversations(spark):
    frame = spark.createDataFrame([], COLUMNS)
    assert conversations.repair_summary(frame).collect() == []
    assert conversations.repaired_turns(frame).collect() == []
