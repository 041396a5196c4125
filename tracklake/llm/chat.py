"""Training text from chat logs.

A log holds events, not final messages: a message is opened, grows by streamed
deltas, may be edited, and an answer may be generated again. The events of a
conversation are put in order and folded into its final messages, which are
then rendered with a template and a loss mask over what the assistant said.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.common import saved

START, END = "<|im_start|>", "<|im_end|>"
PART_CHARS = 1 << 20  # longer conversations are written in several parts
TRAINED_ROLE = "assistant"

# What can pass for control text in this template or in other common ones.
_CONTROL = r"(?=\|(?:im_start|im_end|endoftext)\|>|/?INST\]|/?s>)"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)

EVENTS = ["conv_id", "turn", "seq", "kind", "role", "text"]
PARTS = "conv_id long, part int, number int, formatted string, loss array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """Put a backslash into every control string, one more into those that have some."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def from_turns(conversations: DataFrame) -> DataFrame:
    """A table of finished messages (conv_id, turn, role, text) as a log of one event each."""
    return conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, number, conversation, turn = TaskContext.get().partitionId(), 0, None, None
    message: list | None = None  # role, then the pieces of the text
    rendered, loss, size = [], [], 0

    def close_message():
        nonlocal message, size
        if message:
            role, *text = message
            head, text = f"{START}{_role(role)}\n", escape("".join(text))
            if role == TRAINED_ROLE:
                loss.append((size + len(head), size + len(head) + len(text)))
            rendered.append(f"{head}{text}{END}\n")
            size += len(rendered[-1])
        message = None

    def close_part():
        nonlocal number, rendered, loss, size
        if rendered:
            row = [conversation, part, number, "".join(rendered), [{"start": a, "end": b} for a, b in loss]]
            number += 1
            rendered, loss, size = [], [], 0
            yield pa.RecordBatch.from_arrays([
                pa.array([row[0]], pa.int64()), pa.array([row[1]], pa.int32()), pa.array([row[2]], pa.int32()),
                pa.array([row[3]]), pa.array([row[4]], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ], names=["conv_id", "part", "number", "formatted", "loss"])

    first = True
    for batch in batches:
        for conv_id, at, kind, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "kind", "role", "text"))):
            if first or conv_id != conversation:
                close_message()
                yield from close_part()
                first, conversation, turn = False, conv_id, at
            if kind == "message" or at != turn or message is None:
                close_message()
                if size >= PART_CHARS:
                    yield from close_part()
                message, turn = [role or ""], at
            if kind in ("edit", "regenerate"):
                del message[1:]
            message.append(text or "")
    close_message()
    yield from close_part()


def formatted(events: DataFrame) -> DataFrame:
    """Fold chat events into final messages and render each conversation.

    Events have conv_id, turn (the message they belong to), seq (their order
    within it), role, text and kind:

    - message opens a message with its role and first text;
    - delta adds text to the message;
    - edit replaces its text;
    - regenerate drops the answer so far; deltas with the new one follow.

    Two message events of one turn are two messages. Another kind without a
    message opens one. A null role or text counts as empty; null ids and turns
    form a conversation or turn of their own, before the others. Other columns
    are ignored, and an empty log gives an empty table.

    Returns parts, ordered by (part, number): formatted text and the loss mask,
    as character ranges. Most conversations are one part. The log is dealt by
    conversation and turn, so a very long one is rendered by several tasks.
    """
    log = events.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.col(c) for c in EVENTS[2:]])
    return saved(log.repartitionByRange("conv_id", "turn").sortWithinPartitions(*EVENTS).mapInArrow(_fold, PARTS), "chat")


def parse(text: str) -> list[tuple[str, str]]:
    """The role and text of each message in a formatted text."""
    return [(_read_role(role), unescape(said)) for role, said in _TURN.findall(text)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now, first = None, True
    turns = chars = trained = 0
    said, learnt = hashlib.sha256(), hashlib.sha256()

    def row():
        return pa.RecordBatch.from_arrays([
            pa.array([now], pa.int64()), pa.array([turns], pa.int64()), pa.array([said.hexdigest()]),
            pa.array([trained], pa.int64()), pa.array([learnt.hexdigest()]), pa.array([chars], pa.int64())], names=names)

    for batch in batches:
        for conv_id, text, loss in zip(*(batch.column(c) for c in ("conv_id", "formatted", "loss"))):
            conv_id, text = conv_id.as_py(), text.as_py()
            if not first and conv_id != now:
                yield row()
                turns = chars = trained = 0
                said, learnt = hashlib.sha256(), hashlib.sha256()
            now, first = conv_id, False
            for role, message in parse(text):
                turns += 1
                said.update(f"{role}\n{message}\n".encode())
            for span in loss.as_py():
                message = unescape(text[span["start"]:span["end"]])
                trained += len(message)
                learnt.update(message.encode())
            chars += len(text)
    if not first:
        yield row()


def read_back(parts: DataFrame) -> DataFrame:
    """What formatted conversations say, one row each.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for
    each message), loss_chars and loss_sha256 (of the text under the loss
    mask, without escapes) and formatted_chars. Digests are fed part by part,
    so a conversation of any length needs little memory.
    """
    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
