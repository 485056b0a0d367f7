"""Pack tokenised texts into training sequences of one length.

Every partition packs its texts as they come, with a fixed number of open windows.
A text's end goes to the window that it fills best.  If it fits in none, it fills up the
fullest window, which is then complete, and what is left of it goes on.  So all windows are full
but the few that are still open when a partition ends; those are merged.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswatch.llm.common import stored

# How the byte-level vocabulary splits a text before merging, and its one special token.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = {"<|endoftext|>": 50256}
# The splitting pattern runs out of stack on white space of some hundred thousand characters.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
RANKS_FILE = "byte_bpe_50k.tiktoken"
SEPARATOR = 0
PIECES_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                 "sequence_id long, offset long, is_open boolean")
# Partitions whose open windows are merged together.
MERGED_PARTITIONS = 64


def read_ranks(tokenizer_dir: str) -> dict[bytes, int]:
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text.  Very long white space is cut out by hand, where the splitting pattern would cut it."""
    parts, start = [], 0
    for space in LONG_SPACE.finditer(text):
        # The last character goes with what follows, if anything does.
        end = space.end() - (space.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[start:space.start()], allowed_special="all"))
        parts.append(np.array(encoding._encode_single_piece(text[space.start():end]), np.uint32))
        start = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[start:], allowed_special="all")])


def best_fit(room: dict[int, int], length: int) -> int | None:
    """The window with the least room that still takes ``length``; the oldest of equals."""
    return min((w for w in room if room[w] >= length), key=lambda w: (room[w], w), default=None)


def place(length: int, room: dict[int, int], numbers: Iterator[int], window: int, most_open: int) -> Iterator[tuple]:
    """Cut a text of ``length`` tokens and yield (start, length, window number, offset) of its pieces.

    ``room`` has the tokens still free in each open window and is kept up to date.
    """
    start = 0
    while start < length:
        left = length - start
        if left >= window:
            yield start, window, next(numbers), 0
            start += window
            continue
        chosen = best_fit(room, left)
        if chosen is None and len(room) < most_open:
            chosen = next(numbers)
            room[chosen] = window
        elif chosen is None:
            chosen = min(room, key=lambda w: (room[w], w))
        taken = min(left, room[chosen])
        yield start, taken, chosen, window - room[chosen]
        start += taken
        room[chosen] -= taken
        if not room[chosen]:
            del room[chosen]


def pack(docs: DataFrame, tokenizer_dir: str, window: int = 1024, open_windows: int = 16) -> DataFrame:
    """Pieces of texts and their places in sequences of at most ``window`` tokens.

    A text is its token ids and then id 0; a null or empty text is id 0 alone.
    Returns a row per piece: ``doc_id``, ``start`` and ``length`` in the text's ids, ``ids_crc32`` of those ids
    (little-endian, 32 bits each), ``doc_tokens``, ``sequence_id`` and ``offset``.  Rows that repeat are packed
    each; no rows give no pieces.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens=END_OF_TEXT)
        numbers = iter(range(TaskContext.get().partitionId() << 32, 1 << 62))
        room: dict[int, int] = {}
        waiting: dict[int, list[tuple]] = {}  # pieces of open windows
        for batch in batches:
            done = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(encoding, text or ""), SEPARATOR).astype("<u4")
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                for start, length, number, offset in place(len(ids), room, numbers, window, open_windows):
                    crc = zlib.crc32(ids[start:start + length].tobytes())
                    waiting.setdefault(number, []).append((doc_id, start, length, crc, len(ids), number, offset))
                    if number not in room:
                        done += [(*piece, False) for piece in waiting.pop(number)]
            yield frame(done)
        yield frame([(*piece, True) for pieces in waiting.values() for piece in pieces])

    pieces = stored(docs.select("doc_id", "text").mapInPandas(fill, PIECES_SCHEMA))

    def merge(left_over: pd.DataFrame) -> pd.DataFrame:
        by_room: list[list[int]] = [[] for _ in range(window + 1)]  # windows by the tokens still free in them
        numbers = iter(sorted(set(left_over["sequence_id"])))
        by_length = left_over.sort_values(["length", "sequence_id", "offset"], ascending=[False, True, True])
        places = []
        for length in by_length["length"]:
            room = next((room for room in range(length, window + 1) if by_room[room]), window)
            number = by_room[room].pop() if by_room[room] else next(numbers, None)
            if number is None:  # the pieces already lie in fewer windows than this order needs
                return left_over
            places.append((number, window - room))
            by_room[room - length].append(number)
        return by_length.assign(sequence_id=[number for number, _ in places], offset=[offset for _, offset in places])

    group = F.shiftright("sequence_id", 32) / MERGED_PARTITIONS
    merged = pieces.where("is_open").groupBy(F.floor(group)).applyInPandas(merge, PIECES_SCHEMA)
    return pieces.where("not is_open").union(merged).drop("is_open")


def frame(pieces: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(pieces, columns=[field.split()[0] for field in PIECES_SCHEMA.split(", ")])
    return out.astype({"doc_id": "Int64"})
