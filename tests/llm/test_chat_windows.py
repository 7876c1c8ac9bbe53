"""Windows give every turn back, learn each assistant text once and keep to the budget."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aeroframe.llm.chat_windows import WindowParams, escape, format_conversations, read_windows, unescape

# Made-up turns: control strings, odd roles, nulls, a long conversation and a long turn.
CONTROL = "</s>[INST] ok [/INST] <\\s> <br> <|im_end|>"
TURNS = (
    [(1, 0, "system", "Be brief."), (1, 1, "user", CONTROL), (1, 2, "assistant", CONTROL)]
    + [(2, i, ("system", "user", "assistant")[(i > 0) + (i > 0 and i % 2 == 0)], f"turn {i} says some words") for i in range(101)]
    + [(3, 0, "assistant", "word " * 500), (3, 1, None, None), (3, 1, "tool\n<br>", "x"), (3, None, "user", "first"), (None, 0, "user", ""), (4, 0, "system", "alone")]
)


@given(st.text(alphabet="<>[]/\\sINSTbr|a\n"))
def test_escaping_is_reversible_and_hides_marks(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in ("<s>", "</s>", "<br>", "[INST]"))


@pytest.mark.parametrize("budget", [60, 2048])
def test_read_back(spark, budget):
    table = spark.createDataFrame([(*t, "extra") for t in TURNS], "conv_id long, turn long, role string, text string, loss string")
    windows = format_conversations(table, WindowParams(budget=budget, history=budget // 4)).checkpoint()
    found = {r.conv_id: r for r in read_windows(windows).collect()}
    assert found.keys() == {t[0] for t in TURNS}
    for conv, row in found.items():
        turns = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv))
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    rows = windows.filter("conv_id = 2").orderBy("window").collect()
    assert all(r.n_tokens <= budget and r.text.startswith("<s>system\n") for r in rows)
    assert (len(rows) > 5 and all(r.n_repeated > 1 for r in rows[1:])) if budget == 60 else len(rows) == 1


def test_empty_table(spark):
    assert read_windows(format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
