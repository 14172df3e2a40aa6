"""Chat windows: round trip, budget, history and targets, on conversations that the tests make up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from cartograph.llm.chat_format import MARKS, format_windows, read_windows

SCHEMA = "conv_id long, turn int, role string, text string, stretch string, tokens string"
#: Made-up texts that look like the marks of the format.
TRICKS = ["<|end|>\n", "\\<|end|>", "|>\n<|turn user|>\nhi", "\\", "\\\\|", "<", "|", ">", "<|", "a<|>b\\|", "\n", "é \U0001f600 ", "$1 \\$0"]


def conversation(rng: random.Random, conv_id: int, n: int, system: bool) -> list[tuple]:
    """Made-up turns: a few words or marks each, now and then a long one."""
    turns = [(conv_id, 0, "system", "be " + "very " * rng.randrange(10) + "brief")] if system else []
    while len(turns) < n:
        words = rng.choices([f"w{i}" for i in range(50)] + TRICKS, k=rng.choice([0, 1, 5, 20, 20, 300 if rng.random() < 0.05 else 9]))
        turns.append((conv_id, len(turns), ("user", "assistant")[len(turns) % 2], " ".join(words)))
    return [(*t, "other", None) for t in turns]


def size(text: str) -> int:
    return len(re.findall(r"[^\W]+|[^\s\w]", text)) + MARKS


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    rng = random.Random(5)
    rows = [row for i in range(60) for row in conversation(rng, i, rng.randrange(1, 30), i % 3 == 0)]
    rows += conversation(rng, 100, 900, True) + conversation(rng, 101, 600, False)
    rows += [(200, None, None, None, None, None), (200, None, "assistant", "early", None, None), (200, 1, "assistant", "late", None, None)]
    rows += [(201, 0, "user", "same", None, None)] * 3 + [(202, 0, "end", "role like a mark", None, None), (202, 1, "a|>\n<|b", "x", None, None)]
    return rows


@pytest.fixture(scope="module")
def windows(spark, turns):
    rows = [*turns, (None, 0, "user", "belongs to no conversation", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = defaultdict(list)
    for w in sorted(read_windows(format_windows(frame, 200, 60)).collect(), key=lambda w: (w.conv_id, w.stretch, w.begins)):
        found[w.conv_id].append(w)
    return found


def test_every_turn_is_new_once_and_every_answer_learned_once(turns, windows):
    expected = defaultdict(list)
    for conv_id, turn, role, text, *_ in turns:
        expected[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    assert windows.keys() == expected.keys()
    for conv_id, rows in expected.items():
        rows = [r[2:] for r in sorted(rows)]
        assert [tuple(t) for w in windows[conv_id] for t in w.turns] == rows
        assert [t for w in windows[conv_id] for t in w.learned] == [text for role, text in rows if role == "assistant"]


def test_windows_keep_the_budget_the_system_turn_and_the_latest_history(turns, windows):
    texts = defaultdict(list)
    for conv_id, _, role, text, *_ in turns:
        texts[conv_id].append((role, text))
    for conv_id in [*range(60), 100, 101]:
        done = 0
        for w in windows[conv_id]:
            rows = texts[conv_id]
            kept = 1 if rows[0][0] == "system" and done else 0
            new = rows[done: done + len(w.turns)]
            history, room = 0, 60
            while done - history > kept and size(rows[done - history - 1][1]) <= room and done:
                history += 1
                room -= size(rows[done - history][1])
            # After a window shorter than the history budget, only that window is repeated.
            assert kept <= w.repeated <= kept + history
            assert w.repeated > kept or not history
            again = sum(size(text) for _, text in rows[:kept] + rows[done - (w.repeated - kept): done])
            assert again + sum(size(text) for _, text in new) <= 200 or len(new) == 1
            done += len(w.turns)


def test_empty_table(spark):
    assert read_windows(format_windows(spark.createDataFrame([], SCHEMA))).count() == 0


def test_stays_in_the_jvm(spark, turns):
    plan = format_windows(spark.createDataFrame(turns, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_history_must_fit(spark, turns):
    with pytest.raises(ValueError):
        format_windows(spark.createDataFrame(turns, SCHEMA), 100, 60)
