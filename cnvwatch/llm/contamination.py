"""Passages of test sets inside documents, by Wu-Manber search over words.

Patterns are the test items' windows of consecutive words. For each block of
two words a shift table tells how far the search may move on without missing a
window; only where the shift is zero are the windows that end in this block
looked up by their words. A document word that no test item holds thus lets
the search skip most of a window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvwatch.llm.batches import kept_by_worker, map_columns, written
from cnvwatch.llm.words import words


class WindowTables:
    """Shift table and suffix buckets for the windows of one length."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.farthest = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: defaultdict[tuple, dict[tuple, set]] = defaultdict(dict)

    def add(self, window: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = window[end - self.block : end]
            self.shifts[block] = min(self.shifts.get(block, self.farthest), self.length - end)
        self.buckets[window[-self.block :]].setdefault(window, set()).add(item)

    def search(self, text: list[bytes]) -> Iterator[tuple[int, set]]:
        """The start of every window in the text, with the items that hold it."""
        shifts, farthest, block, length = self.shifts, self.farthest, self.block, self.length
        end = length
        while end <= len(text):
            last = tuple(text[end - block : end])
            shift = shifts.get(last, farthest)
            if shift:
                end += shift
                continue
            items = self.buckets[last].get(tuple(text[end - length : end]))
            if items:
                yield end - length, items
            end += 1


def window_tables(items: tuple[tuple[str | None, bytes | None], ...], window: int) -> list[WindowTables]:
    """Tables for the items' windows, by length: an item shorter than a window is one of its own length."""
    tables: dict[int, WindowTables] = {}
    for item, text in items:
        found = words(text)
        length = min(window, len(found))
        if length:
            table = tables.setdefault(length, WindowTables(length))
            for start in range(len(found) - length + 1):
                table.add(tuple(found[start : start + length]), item)
    return list(tables.values())


def joined_runs(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching runs made one, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _blocks(tests: DataFrame, most_chars: int) -> Iterator[tuple[tuple[str | None, bytes], ...]]:
    block, size = [], 0
    for item, text in tests.toLocalIterator():
        block.append((item, text.encode()))
        size += len(text)
        if size >= most_chars:
            yield tuple(block)
            block, size = [], 0
    yield tuple(block)


def find_test_passages(
    docs: DataFrame,
    tests: DataFrame,
    window: int = 10,
    text: str = "text",
    item: str = "item_id",
    keep: tuple[str, ...] = ("doc_id",),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """The `keep` columns of every document with the passages of test items that its whole text holds.

    `n_words` counts the document's words, `hits` are its runs of words (start,
    end exclusive) that lie in an occurrence of any window, and `items` the ids,
    as strings, of the items with occurring windows. Null and empty texts have
    none, and items without words or without an id name nothing. Repeated rows
    are repeated; other columns are left out.

    The test set goes to the executors in blocks of at most `block_chars`
    characters and one item, each in a pass of its own with the documents written
    between passes, so a large test set needs more passes, not more memory.
    """
    context = docs.sparkSession.sparkContext
    chosen = tests.select(F.col(f"`{item}`").cast("string"), F.col(f"`{text}`")).where(F.col(f"`{text}`").isNotNull())
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    # Texts are most of the rows, so they travel once: back from a pass only if they are kept or another pass follows.
    source, further = (text, []) if text in keep else ("__text", ["__text"])
    found = docs.select(
        *[F.col(f"`{c}`") for c in keep],
        *[F.col(f"`{text}`").alias(c) for c in further],
        none.alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    results = {
        "n_words": ("bigint", pa.int64()),
        "hits": ("array<struct<start:bigint,end:bigint>>", pa.list_(run)),
        "items": ("array<string>", pa.list_(pa.string())),
    }
    blocks = _blocks(chosen, block_chars)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        shared = context.broadcast(block)

        def start(shared=shared):
            tables = kept_by_worker(window_tables, shared.value, window)

            def search(text, hits, items):
                found = words(text)
                runs, names = [(h["start"], h["end"]) for h in hits], {i.decode() if isinstance(i, bytes) else i for i in items}
                for table in tables:
                    for at, holders in table.search(found):
                        runs.append((at, at + table.length))
                        names |= holders
                joined = [{"start": a, "end": b} for a, b in joined_runs(runs)]
                return len(found), joined, sorted(names - {None})

            return lambda *columns: list(map(search, *columns))

        kept = [*keep] if following is None else [*keep, *further]
        found = map_columns(found, [source, "hits", "items"], kept, results, start, as_bytes=True)
        if following is not None:
            # One pass ends before the next begins, or the tables of all would be in memory at the same time.
            found = written(found)
        block = following
    return found
