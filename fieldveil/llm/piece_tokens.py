"""Encode texts with the merge-type vocabulary of a SentencePiece model, and decode them again.

Encoding starts from single characters.  An agenda holds the adjacent pairs of
symbols that the vocabulary can merge, ordered by the score of the merged piece,
then from left to right; the first pair is merged and its new neighbours join
the agenda until none is left.  No piece reaches across the start of a run of
spaces or across a line break, so texts are cut there, equal segments are merged
once, and many segments are merged side by side in numpy arrays.  Characters
outside the vocabulary become one token per UTF-8 byte.

Every Arrow batch compares its new segments with the sentencepiece library.
Where the two differ the library's ids are used, and a warning is logged.

A null text counts as empty and has no tokens.  Repeated rows are encoded alike,
and an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import logging
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldveil.llm.frames import documents

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
NO_MERGE = np.iinfo(np.int64).max
#: Segments with more symbols are merged one by one, with a heap.
SIDE_BY_SIDE = 48
#: Segments that a worker remembers between batches, and characters that it then cuts into segments at once.
#: Both shrink together where a caller asks for less memory.
REMEMBERED = 500_000
AT_ONCE = 4_000_000

log = logging.getLogger("fieldveil")


class _Symbols(dict):
    """Ids of single characters; one outside the vocabulary gets a negative number made from its code point."""

    def __missing__(self, char: str) -> int:
        return -ord(char) - 1


class MergeVocabulary:
    def __init__(self, model_file: str):
        self.library = library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = library.get_piece_size()
        pieces = {i: library.id_to_piece(i) for i in range(size)
                  if not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i) or library.is_byte(i))}
        ids = {piece: i for i, piece in pieces.items()}
        self.symbols = _Symbols({piece: i for piece, i in ids.items() if len(piece) == 1})
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.piece_bytes = [pieces.get(i, "").encode() for i in range(size)]
        for value, i in enumerate(self.byte_ids):
            self.piece_bytes[i] = bytes([value])
        # Each way to build a piece from two others, ordered by the pair, with the piece's place in the agenda.
        places = {i: n for n, i in enumerate(sorted(pieces, key=library.get_score, reverse=True))}
        pairs = sorted((self._pair(ids[piece[:k]], ids[piece[k:]]), places[i], i) for i, piece in pieces.items()
                       for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids)
        self.pairs, self.places, self.merged = map(np.array, zip(*pairs))
        self.merges = {pair: (place, i) for pair, place, i in pairs}
        # Where no piece can reach across: before a run of spaces, around line breaks, between a letter and these marks.
        def across(pattern: str) -> bool:
            return any(re.search(pattern, piece, re.S) for piece in pieces.values())

        marks = "".join(c for c in ".,;:!?" if not across(f"[^\\W\\d_][{c}]"))
        word = f"{SPACE}*[^\\W\\d_]++(?=[{marks}{SPACE}\n]|\\Z)"
        self.segments = re.compile("(?s).+" if across(f"[^{SPACE}]{SPACE}|.\n|\n.") else
                                   f"{word}|{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+")
        self.line_break = library.encode("\n")
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _pair(left: int, right: int) -> int:
        return (left << 32) + right

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one segment with a heap over its linked symbols."""
        symbols = list(symbols)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(symbols):
                pair = self._pair(symbols[at], symbols[after[at]])
                if pair in self.merges:
                    heapq.heappush(agenda, (self.merges[pair][0], at, pair))

        for at in range(len(symbols) - 1):
            offer(at)
        gone = set()
        while agenda:
            _, at, pair = heapq.heappop(agenda)
            right = after[at]
            if at in gone or right >= len(symbols) or self._pair(symbols[at], symbols[right]) != pair:
                continue
            symbols[at] = self.merges[pair][1]
            gone.add(right)
            after[at] = after[right]
            if after[at] < len(symbols):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [s for at, s in enumerate(symbols) if at not in gone]

    def _merge_side_by_side(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many segments at once; each round merges the first pair of every segment's agenda."""
        done = []
        while len(symbols):
            pair = np.append((symbols[:-1] << 32) + symbols[1:], 0)
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            fits = (self.pairs[found] == pair) & np.append(owner[:-1] == owner[1:], False)
            place = np.where(fits, self.places[found], NO_MERGE)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(place, first)
            size = np.diff(np.append(first, len(owner)))
            at = np.flatnonzero(fits & (place == np.repeat(best, size)))
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])] if len(at) else at
            symbols = symbols.copy()
            symbols[at] = self.merged[found[at]]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            over = np.repeat(best == NO_MERGE, size)
            done.append((symbols[over], owner[over]))
            stay &= ~over
            symbols, owner = symbols[stay], owner[stay]
        symbols, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def merge(self, segments: list[str]) -> list[bytes]:
        """Token ids of each segment as 32-bit integers, by the agenda alone."""
        found = [b""] * len(segments)
        short = np.array([n for n, s in enumerate(segments) if 0 < len(s) <= SIDE_BY_SIDE], np.int64)
        if len(short):
            text = "".join(segments[n] for n in short)
            owner = np.repeat(short, [len(segments[n]) for n in short])
            symbols = np.fromiter(map(self.symbols.__getitem__, text), np.int64, len(text))
            symbols, owner = self._merge_side_by_side(symbols, owner)
            data, ends = symbols.astype(np.int32).tobytes(), 4 * np.searchsorted(owner, short, side="right")
            for n, start, end in zip(short.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                found[n] = data[start:end]
            for n in np.unique(owner[symbols < 0]).tolist():
                found[n] = self._spelled(np.frombuffer(found[n], np.int32).tolist())
        for n, segment in enumerate(segments):
            if len(segment) > SIDE_BY_SIDE:
                found[n] = self._spelled(self._merge_one([self.symbols[c] for c in segment]))
        return found

    def _spelled(self, symbols: list[int]) -> bytes:
        """The ids of `symbols`, with the bytes of characters outside the vocabulary."""
        ids = [i for s in symbols for i in ([s] if s >= 0 else [self.byte_ids[b] for b in chr(-s - 1).encode()])]
        return np.array(ids, np.int32).tobytes()

    def _learn(self, segments: list[str]) -> None:
        """Merge new segments, compare them with the library, and remember them."""
        # The library puts a space before a text; a line break keeps it away from segments that do not start with one.
        theirs = self.library.encode([s[1:] if s[0] == SPACE else "\n" + s for s in segments], num_threads=1)
        ours, skipped = self.merge(segments), len(self.line_break)
        for segment, merged, ids in zip(segments, ours, theirs):
            if segment[0] != SPACE:
                ids = ids[skipped:]
            self.known[segment] = merged
            # A lone space stands before an empty text, which the library leaves empty.
            if segment != SPACE and (packed := pack(f"{len(ids)}i", *ids)) != merged:
                self.known[segment] = packed
                log.warning("the library encodes %r otherwise", segment[:80])

    def encode(self, texts: list[str], remembered: int = REMEMBERED) -> list[np.ndarray]:
        """The ids of each text; about `remembered` segments are kept for the next texts."""
        if len(texts) > 1 and sum(map(len, texts)) > AT_ONCE * remembered // REMEMBERED:
            half = len(texts) // 2
            return self.encode(texts[:half], remembered) + self.encode(texts[half:], remembered)
        cut = [self.segments.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        met = set().union(*cut)
        new = met.difference(self.known)
        if len(self.known) + len(new) > remembered:
            self.known.clear()
            new = met
        if new:
            self._learn(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, segments)), np.int32) for segments in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of `ids`, without the space that encoding puts in front."""
        data = b"".join(map(self.piece_bytes.__getitem__, ids.tolist()))
        return data.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> MergeVocabulary:
    """One vocabulary per worker process, which also keeps the segments it has met."""
    return MergeVocabulary(model_file)


def encode_documents(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", *,
                     decode: bool = True, remembered: int = REMEMBERED) -> DataFrame:
    """(id, ids, decoded): the token ids of every text, and the text that they decode to, null without `decode`.

    `model_file` is a path that every executor can open.  Fewer `remembered` segments take less memory and more time:
    500,000 take some 190 MB in each Python worker, 50,000 some 80 MB.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(model_file)
        for batch in batches:
            ids = words.encode([text or "" for text in batch.to_pylist()], remembered)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([*ids, np.empty(0, np.int32)])
            texts = pa.array([words.decode(i) for i in ids] if decode else [None] * len(ids), pa.string())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, flat), texts], ["ids", "decoded"])

    return (docs.select(id_column, coded(F.col(text_column)).alias("coded"))
            .select(id_column, "coded.ids", "coded.decoded"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def tokens_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text they decode to.

    Two runs, or two releases of a tokenizer, are compared by these without storing the ids.
    """
    coded = encode_documents(documents(spark, data_dir), default_model())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
