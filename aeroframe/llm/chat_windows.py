"""Conversations as training windows of a token budget.

A window holds whole turns. Prefix sums of the turns' tokens say how many fit.
Every window after the first repeats the conversation's system turn and some
of its latest history; what it repeats is outside the loss mask, so each
assistant text is learned once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.llm.text import slices
from aeroframe.llm.tokens import encode_texts, tokenizer_file

WINDOWS = "conv_id bigint, window bigint, text string, n_tokens bigint, n_repeated bigint, loss array<struct<start: bigint, end: bigint>>"
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

# A turn is <s>role, a line break, its text and </s>. Inside a role or text, a
# control string gets a backslash behind its first character (one more, if it
# has some there), which reading takes away. <br> is a line break in a role.
CONTROL = r"(?=/?s>|br>|/?INST\]|/?SYS>>|\|[a-z_]+\|>)"
ESCAPE = re.compile(r"([<\[])(\\*)" + CONTROL)
UNESCAPE = re.compile(r"([<\[])\\(\\*)" + CONTROL)
TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)


@dataclass(frozen=True)
class WindowParams:
    """Token budgets. A longer turn has a window of its own and is never cut."""

    budget: int = 2048
    history: int = 512  # of the budget, for repeated turns at most
    marks: int = 4  # tokens of a turn's marks and role


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


@dataclass
class Conversation:
    """The turns of a conversation that a later window may still need."""

    conv_id: int | None
    params: WindowParams
    system: tuple[str, str] | None = None
    system_tokens: int = 0
    turns: list[tuple[str, str]] = field(default_factory=list)
    before: list[int] = field(default_factory=lambda: [0])  # prefix sums of their tokens
    new: int = 0  # the first turn that no window has had
    windows: int = 0

    def add(self, role: str, text: str, tokens: int) -> tuple | None:
        """Take a turn; returns the window that it no longer fits into."""
        if self.system is None and not self.turns and role == "system":
            self.system, self.system_tokens = (role, text), tokens
            return None
        full = None
        start, room = self.start(), self.params.budget - self.system_tokens - tokens
        if self.new < len(self.turns) and self.before[-1] - self.before[start] > room:
            full = self.window()
        self.turns.append((role, text))
        self.before.append(self.before[-1] + tokens)
        return full

    def start(self) -> int:
        """The first repeated turn: the history budget and the first new turn decide."""
        if self.new == len(self.turns):
            return self.new
        first_new = self.before[self.new + 1] - self.before[self.new]
        room = min(self.params.history, self.params.budget - self.system_tokens - first_new)
        return min(self.new, bisect_left(self.before, self.before[self.new] - max(0, room)))

    def window(self) -> tuple:
        """The window of all new turns. Forgets the turns that no window can repeat."""
        start, at = self.start(), 0
        shown = ([self.system] if self.system else []) + self.turns[start:]
        repeated = self.new - start + (self.system is not None and self.windows > 0)
        parts, loss = [], []
        for i, (role, text) in enumerate(shown):
            head, body = f"<s>{escape(role).replace('\n', '<br>')}\n", escape(text)
            if role == "assistant" and i >= repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts.append(f"{head}{body}</s>")
            at += len(parts[-1])
        row = (self.conv_id, self.windows, "".join(parts), self.system_tokens + self.before[-1] - self.before[start], repeated, loss)
        old = bisect_left(self.before, self.before[-1] - self.params.history)
        self.turns, self.before = self.turns[old:], self.before[old:]
        self.new, self.windows = len(self.turns), self.windows + 1
        return row


def format_conversations(turns: DataFrame, params: WindowParams = WindowParams(), tokenizer: str | None = None) -> DataFrame:
    """Training windows of all conversations, from rows of conv_id, turn, role and text.

    Turns go by ``turn`` (null first), and equal ones by role and text. A null
    role or text is empty, and rows with a null conv_id are one conversation.
    ``loss`` has the character spans of ``text`` to learn from; ``n_repeated``
    leading turns were in an earlier window. Other columns are not read.
    """
    path = tokenizer or tokenizer_file()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()), ("n_repeated", pa.int64()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
        rows = lambda found: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), schema.types, strict=True)], schema=schema)
        open_one: Conversation | None = None
        for batch in slices(batches, limit=4 << 20):
            tokens = np.diff(encode_texts(batch.column("text"), path)[1]) + params.marks
            found = []
            for conv, role, text, n in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), tokens.tolist(), strict=True):
                if open_one is None or conv != open_one.conv_id:
                    found += [open_one.window()] if open_one else []
                    open_one = Conversation(conv, params)
                full = open_one.add(role, text, n)
                found += [full] if full else []
            if found:
                yield rows(found)
        if open_one:
            yield rows([open_one.window()])

    clean = turns.select(F.col("conv_id").cast("bigint"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return clean.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn").mapInArrow(run, WINDOWS)


def read_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows say: turns and learned text, each once, as digests."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        started, conv, n, chars, formatted, turns, loss = False, None, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if not started or row["conv_id"] != conv:
                    done += [(conv, n, turns.hexdigest(), chars, loss.hexdigest(), formatted)] if started else []
                    started, conv, n, chars, formatted, turns, loss = True, row["conv_id"], 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                text = row["text"]
                formatted += len(text)
                for i, found in enumerate(TURN.finditer(text)):
                    if i >= row["n_repeated"]:
                        n += 1
                        turns.update(f"{unescape(found[1].replace('<br>', '\n'))}\n{unescape(found[2])}\n".encode())
                for span in row["loss"]:
                    learned = unescape(text[span["start"] : span["end"]])
                    chars += len(learned)
                    loss.update(learned.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in done])
        if started:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (conv, n, turns.hexdigest(), chars, loss.hexdigest(), formatted), strict=True))])

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(run, DIGESTS)
