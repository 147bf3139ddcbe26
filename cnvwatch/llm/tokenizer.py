"""Byte-level byte-pair encoding and decoding of texts with a given vocabulary.

A text is cut into pieces (words with their leading blank, numbers, signs,
white space). A piece starts as a doubly linked list of its bytes' symbols, and
a priority queue holds every adjacent pair that the vocabulary can merge, by
merge rank and position. The best pair is merged, its neighbours enter the
queue as new pairs, and entries whose symbols have changed meanwhile are
skipped. Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cnvwatch.llm.batches import kept_by_worker, map_columns

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A blank whose successor is white space or the text's end; without one, every blank starts a piece.
LOOSE_BLANK = regex.compile(r" (?:\p{White_Space}|$)")
#: Encoded pieces and words that a worker remembers; beyond that it starts anew, so memory stays bounded.
REMEMBERED = 400_000
#: Longer ones are rarely met again.
LONGEST_REMEMBERED = 40


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary's strings."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class Remembered(dict):
    """A bounded memory of a function from strings to bytes, which keeps what has been asked for of late."""

    def __init__(self, function: Callable[[str], bytes]) -> None:
        super().__init__()
        self.function = function
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.function(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED // 4:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


class BytePairTokenizer:
    """Encodes and decodes with the vocabulary, merges and added tokens of a tokenizer file's content."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        vocab = spec["model"]["vocab"]
        letters = byte_characters()
        of_letter = {c: b for b, c in letters.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: bytes(of_letter[c] for c in s) for s, i in vocab.items()} | {i: s.encode() for s, i in self.added.items()}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.of_byte = [vocab[letters[b]] for b in range(256)]
        self.ranks: dict[int, int] = {}  # of the pair (left, right), as left << 32 | right
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left] << 32 | vocab[right]] = rank
            self.merged.append(vocab[left + right])
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        self.pieces = Remembered(self.merge)
        self.words = Remembered(lambda word: b"".join(map(self.pieces.__getitem__, PIECES.findall(word))))

    def merge(self, piece: str) -> bytes:
        """The symbols of one piece after all merges, as 32-bit numbers."""
        ranks, merged = self.ranks, self.merged
        symbols = [self.of_byte[b] for b in piece.encode()]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        # An entry is a rank and a position in one number; a rank belongs to one pair of symbols.
        queue = []
        for i in range(n - 1):
            if (rank := ranks.get(symbols[i] << 32 | symbols[i + 1])) is not None:
                queue.append(rank << 32 | i)
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j < 0 or symbols[i] < 0 or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue
            symbol = symbols[i] = merged[rank]
            symbols[j] = -1
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                if (rank := ranks.get(symbol << 32 | symbols[k])) is not None:
                    heapq.heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := ranks.get(symbols[h] << 32 | symbol)) is not None:
                heapq.heappush(queue, rank << 32 | h)
        return array("I", [s for s in symbols if s >= 0]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The text's token numbers."""
        found = []
        for part in self.split_added.split(text) if self.split_added else [text]:
            if part in self.added:
                found.append(array("I", [self.added[part]]).tobytes())
            elif LOOSE_BLANK.search(part):
                found += map(self.pieces.__getitem__, PIECES.findall(part))
            else:
                first, *others = part.split(" ")
                found.append(self.words[first])
                found += map(self.words.__getitem__, [" " + word for word in others])
        return np.frombuffer(b"".join(found), "uint32").astype("int32")

    def decode(self, ids) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the byte-level vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer: str | None = None, text: str = "text", keep: tuple[str, ...] = ("doc_id",), packed: bool = False) -> DataFrame:
    """The `keep` columns of every document with `token_ids`, the token numbers of its whole text.

    With `packed`, they also come as `token_bytes`, four little-endian bytes each. Null and empty texts have none. Repeated rows are repeated; other columns
    are left out. The driver reads the tokenizer file (a few MB) and sends it to
    the executors.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def start():
        tokens = kept_by_worker(BytePairTokenizer, content.value)

        def encode(text: str | None) -> tuple:
            ids = tokens.encode(text or "")
            return (ids, ids.astype("<i4").tobytes()) if packed else (ids,)

        return lambda texts: list(map(encode, texts))

    results = {"token_ids": ("array<int>", pa.list_(pa.int32()))} | ({"token_bytes": ("binary", pa.binary())} if packed else {})
    return map_columns(docs, [text], list(keep), results, start)


def decode_tokens(encoded: DataFrame, tokenizer: str | None = None, ids: str = "token_ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns of every row with `text`, decoded from its token numbers; null gives ''."""
    content = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def start():
        tokens = kept_by_worker(BytePairTokenizer, content.value)
        return lambda rows: [(tokens.decode([] if r is None else r.tolist()),) for r in rows]

    return map_columns(encoded, [ids], list(keep), {"text": ("string", pa.string())}, start)
