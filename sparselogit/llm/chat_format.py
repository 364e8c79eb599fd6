"""Write conversations as training text, with any chat template and a mask of what to learn.

The template is a black box: a function from a list of messages to a string. It is called
on one more turn at a time, and comparing each output with the one before shows what the
turn added, where, and whether the template changed text that it had already written.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselogit.llm.tables import column, map_arrow, slices

Message = dict[str, str]

# Stands in for a turn's text to show where the template puts it; a private-use character.
PROBE = "\ue000"

_CONTROL = re.compile(r"<(\\*/?s>)|\[(\\*/?INST\])")
_ESCAPED = re.compile(r"<\\(\\*/?s>)|\[\\(\\*/?INST\])")
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """`text` without control strings: a backslash follows their first character."""
    return _CONTROL.sub(lambda m: f"<\\{m[1]}" if m[1] else f"[\\{m[2]}", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return _ESCAPED.sub(lambda m: f"<{m[1]}" if m[1] else f"[{m[2]}", text)


def instruction_template(messages: list[Message]) -> str:
    """The default template: every turn between <s> and </s>, led by its role in [INST] marks."""
    return "".join([f"<s>[INST]{escape(m['role'])}[/INST]{escape(m['content'])}</s>" for m in messages])


def read_turns(text: str) -> list[Message]:
    """The messages from which `instruction_template` wrote `text`."""
    return [{"role": unescape(role), "content": unescape(content)} for role, content in _TURN.findall(text)]


class Transcript:
    """One conversation's output so far, which grows turn by turn."""

    def __init__(self, template: Callable[[list[Message]], str], context_turns: int | None):
        self.template, self.context_turns = template, context_turns
        self.messages: list[Message] = []
        self.written = ""
        self.dropped = 0  # characters of the output that `written` no longer holds

    def add(self, role: str, text: str) -> tuple[int, str, int | None, int | None, bool]:
        """Where the turn's text starts in the output, that text, the bounds of the turn's own
        words in the output (None if the template leaves them out) and whether older text changed."""
        output = self.template([*self.messages, {"role": role, "content": text}])
        probed = self.template([*self.messages, {"role": role, "content": PROBE}])
        kept = _shared_start(self.written, output)
        at = probed.rfind(PROBE)
        end = len(output) - (len(probed) - at - len(PROBE))
        shown = at >= _shared_start(self.written, probed) and at <= end
        found = (self.dropped + kept, output[kept:], self.dropped + at if shown else None,
                 self.dropped + end if shown else None, kept < len(self.written))
        self.messages.append({"role": role, "content": text})
        self.written = output
        if self.context_turns and len(self.messages) >= 2 * self.context_turns:
            self.messages = self.messages[-self.context_turns:]
            self.written = self.template(self.messages)
            self.dropped += len(output) - len(self.written)
        return found


def _shared_start(a: str, b: str) -> int:
    return len(a) if b.startswith(a) else len(os.path.commonprefix([a, b]))


def format_conversations(turns: DataFrame, template: Callable[[list[Message]], str] = instruction_template,
                         learned_roles: tuple[str, ...] = ("assistant",), context_turns: int | None = None,
                         conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """What each turn adds to its conversation's text: one row per row of `turns`.

    Columns: conv_id, position (from 0), start and added (the output is `added` from
    character `start` on), text_start and text_end (the turn's own text in the output; null if
    the template leaves it out), learned (the turn's own text counts in training) and
    rewrites (the template changed what it had written for earlier turns, so the
    conversation can't be one training text).

    Turns are taken by `turn_col`, nulls first, ties by role and text; repeated rows are
    turns of their own. Null roles and texts are empty. Rows without a conversation id form one
    conversation. Extra columns are ignored. The rows of a conversation come together and in
    order. The template is shown all turns before each one, so a task holds a conversation's turns.

    `context_turns` is for templates that write a turn from no more than that many turns
    before it: they are shown fewer turns, with the same result in less time and memory. The
    default template writes every turn by itself, so it always works that way.
    """
    if template is instruction_template and context_turns is None:
        context_turns = 1
    rows = turns.select(column(turns, conv_col).cast("long").alias("conv_id"), column(turns, turn_col).alias("turn"),
                        *[F.coalesce(column(turns, c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((role_col, "role"), (text_col, "text"))])
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")

    def run(batches):
        conv, transcript, position = None, None, 0
        for part in (x for batch in batches for x in slices(batch, "text")):
            out = []
            for conv_id, role, text in zip(*(part.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if transcript is None or conv_id != conv:
                    conv, transcript, position = conv_id, Transcript(template, context_turns), 0
                start, added, first, last, rewrites = transcript.add(role, text)
                out.append((conv_id, position, start, added, first, last, role in learned_roles, rewrites))
                position += 1
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    names = ["conv_id", "position", "start", "added", "text_start", "text_end", "learned", "rewrites"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
    return map_arrow(ordered.select("conv_id", "role", "text"), run,
                     "conv_id long, position long, start long, added string, text_start long, text_end long, "
                     "learned boolean, rewrites boolean")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from `format_conversations` with the default template, as digests.

    One row per conversation: n_turns, turns_sha256 (of role, text and a line break after
    each), loss_chars and loss_sha256 (the text under the mask, unescaped), formatted_chars
    and rewritten. `formatted` must still be in the order in which it was made.
    """
    def run(batches):
        conv = held = None
        for part in (x for batch in batches for x in slices(batch, "added")):
            done = []
            for row in part.to_pylist():
                if held is None or row["conv_id"] != conv:
                    if held:
                        done.append(held)
                    conv = row["conv_id"]
                    held = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, False]
                for turn in read_turns(row["added"]):
                    held[1] += 1
                    held[2].update(f"{turn['role']}\n{turn['content']}\n".encode())
                if row["learned"] and row["text_start"] is not None:
                    text = unescape(row["added"][row["text_start"] - row["start"]:row["text_end"] - row["start"]])
                    held[3] += len(text)
                    held[4].update(text.encode())
                held[5] = row["start"] + len(row["added"])
                held[6] |= row["rewrites"]
            if done:
                yield table(done)
        if held:
            yield table([held])

    def table(rows):
        columns = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in c] for c in zip(*rows)]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "rewritten"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    return map_arrow(formatted, run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long, rewritten boolean")
