"""Format conversations for training, with a mask of what the model learns, and read them back.

A turn becomes `<turn ROLE>`, a line feed, its text, `</turn>` and a line feed.  Where
a text holds `<turn` or `</turn` itself, a backslash is put after the `<`, and one
more where backslashes stand there already.  Taking one away again gives the text
back, and all other text, code and markup included, stays as it is.  In roles,
`<`, `>` and `%` are written as in URLs.

The turns of an Arrow batch are laid out together.  The lengths of all headers,
texts and ends give the place of each in the output, and their bytes are
scattered there at once, into one buffer that becomes an Arrow column.

Turns are dealt out by ranges of conversation and turn, so one very long
conversation is spread over many tasks and comes out in several parts; the
text of a conversation is that of its parts, in order.

A null role or text counts as empty.  Turns with the same number are ordered by
role and text, and repeated rows are kept.  Null ids form one conversation.  An empty
table gives no rows.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldveil.functions.arrow_text import ranges, text_array, text_bytes
from fieldveil.llm.frames import stored

END = b"</turn>\n"
#: Bytes of text that are laid out at once; a conversation with more gets several parts.
AT_ONCE = 8_000_000
PARTS = ("conv_id long, part long, whole boolean, n_turns long, text string, "
         "learned array<struct<start: int, end: int>>")

_TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.S)


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*/?turn)", r"<\\\1")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*/?turn)", r"<\1", text)


def _headers(roles: pa.Array) -> pa.Array:
    quoted = [re.sub("[%<>]", lambda c: f"%{ord(c[0]):02X}", role) for role in roles.to_pylist()]
    return pa.array([f"<turn {role}>\n" for role in quoted], pa.string())


def _ids(turns: pa.Table) -> np.ndarray:
    """Conversation ids; null sorts first, as in Spark."""
    return turns["conv_id"].combine_chunks().fill_null(np.iinfo(np.int64).min).to_numpy()


def laid_out(turns: pa.Table, trained_role: str) -> pa.Table:
    """(conv_id, n_turns, text, learned) of sorted turns, a row for each conversation."""
    roles = turns["role"].combine_chunks().dictionary_encode()
    contents = escaped(turns["text"].combine_chunks())
    heads = _headers(roles.dictionary)
    role = roles.indices.to_numpy()
    head_bytes, head_at = text_bytes(heads)
    text_data, text_at = text_bytes(contents)
    # Where each segment goes: header, text and end of every turn, one after the other.
    sizes = np.column_stack([np.diff(head_at)[role], np.diff(text_at), np.full(len(role), len(END))])
    places = np.append(0, np.cumsum(sizes))
    out = np.empty(places[-1], np.uint8)
    head, text, end = places[:-1].reshape(-1, 3).T
    out[ranges(head, sizes[:, 0])] = head_bytes[ranges(head_at[role], sizes[:, 0])]
    out[ranges(text, sizes[:, 1])] = text_data
    out[end[:, None] + np.arange(len(END))] = np.frombuffer(END, np.uint8)
    # The mask counts characters, from the start of each conversation.
    conv = _ids(turns)
    first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    n_turns = np.diff(np.append(first, len(conv)))
    chars = np.column_stack([pc.utf8_length(heads).to_numpy()[role], pc.utf8_length(contents).to_numpy(),
                             np.full(len(role), len(END))]).astype(np.int64)
    before = np.cumsum(chars).reshape(-1, 3)
    starts = before[:, 0] - np.repeat(before[first, 2] - chars[first].sum(1), n_turns)
    learned = role == roles.dictionary.index(trained_role).as_py()
    spans = pa.StructArray.from_arrays([pa.array(starts[learned].astype(np.int32)),
                                        pa.array((starts + chars[:, 1])[learned].astype(np.int32))], ["start", "end"])
    spans_at = np.append(0, np.cumsum(np.add.reduceat(learned.astype(np.int32), first))).astype(np.int32)
    return pa.table({"conv_id": turns["conv_id"].take(first), "n_turns": pa.array(n_turns),
                     "text": text_array(out, np.add.reduceat(sizes.sum(1), first)),
                     "learned": pa.ListArray.from_arrays(spans_at, spans)})


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted turns in portions of whole conversations; one of more than AT_ONCE bytes is cut between turns."""
    kept = None
    for batch in batches:
        table = pa.table(batch) if kept is None else pa.concat_tables([kept, pa.table(batch)])
        while len(table):
            ids = _ids(table)
            fits = max(1, int(np.searchsorted(np.cumsum(pc.binary_length(table["text"]).to_numpy()), AT_ONCE)))
            cut = int(np.searchsorted(ids, ids[min(fits, len(ids) - 1)]))
            if fits >= len(ids) and not cut:
                break
            yield table.slice(0, cut or fits)
            table = table.slice(cut or fits)
        kept = table
    if kept is not None and len(kept):
        yield kept


def _parts(portions: Iterator[pa.Table], first_part: int, trained_role: str) -> Iterator[pa.Table]:
    """Number the formatted texts of one task and mark those that are surely a whole conversation.

    The first and the last conversation of a task may go on in another task, and one may have been cut in two.
    """
    waiting, part = None, first_part
    for portion in portions:
        rows = laid_out(portion, trained_role)
        whole = [True] * len(rows)
        whole[0] = False
        if waiting is not None:
            before, marks = waiting
            whole[0] = before["conv_id"][-1] != rows["conv_id"][0]
            marks[-1] &= whole[0]
            yield before.append_column("whole", pa.array(marks))
        waiting = rows.append_column("part", pa.array(range(part, part + len(rows)))), whole
        part += len(rows)
    if waiting is not None:
        before, marks = waiting
        marks[-1] = False
        yield before.append_column("whole", pa.array(marks))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """The formatted text of every conversation and the spans of it that a model is trained on.

    One row per part: conv_id, part (ascending within a conversation), whole (this is surely its only part), n_turns,
    text, and learned, the spans of the texts of `trained_role` in characters of this part, ends exclusive.
    """

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_part = TaskContext.get().partitionId() << 32
        for rows in _parts(_portions(batches), first_part, trained_role):
            yield from rows.select(["conv_id", "part", "whole", "n_turns", "text", "learned"]).to_batches()

    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(assembled, PARTS)


def turns_of(text: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted text."""
    return [(unquote(role), unescaped(content)) for role, content in _TURN.findall(text)]


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Per conversation the numbers of turns and characters, and digests of its turns and of what a model is trained on.

    All are taken from the formatted text.  Equal digests mean equal turns, so two releases of a data set, or the set
    and its source, are compared without either at hand.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv, group in groupby(rows, key=lambda row: row["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            counts = [0, 0, 0]
            for row in group:
                found = turns_of(row["text"])
                for role, text in found:
                    turns.update(f"{role}\n{text}\n".encode())
                for span in row["learned"]:
                    text = unescaped(row["text"][span["start"]:span["end"]])
                    loss.update(text.encode())
                    counts[1] += len(text)
                counts[0] += len(found)
                counts[2] += len(row["text"])
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv, "n_turns": counts[0], "turns_sha256": turns.hexdigest(), "loss_chars": counts[1],
                "loss_sha256": loss.hexdigest(), "formatted_chars": counts[2]}], result)

    result = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    types = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    split = parts.where("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.where("whole").mapInArrow(digested, types).unionByName(split.mapInArrow(digested, types))


def digests_of_written_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations into the shared folder, and digest what was written."""
    return conversation_digests(stored(format_conversations(turns), "chat-text"))
