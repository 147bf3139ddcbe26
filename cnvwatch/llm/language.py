"""The language of texts by prediction by partial matching.

For each language a context tree counts which byte follows the one, two or
three bytes before it. A byte that a context has not seen costs an escape to
the next shorter context. After training the counts stay as they are, so the
code length of a byte after its context is a fixed number, and all of them are
kept in one table. A text belongs to the language that codes it in fewest bits.

Letters lose their case first. The training texts' most frequent bytes are
told apart, the others and all ASCII signs share one class, so code lengths are
exact for these classes, not for single bytes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvwatch.llm.batches import map_columns

#: Bytes of context.
DEPTH = 3
#: Classes of bytes.
CLASSES = 40
#: Bytes that are counted or scored at a time.
STRETCH = 1 << 18
UNKNOWN = "und"


def byte_classes(used: np.ndarray) -> np.ndarray:
    """The class of each byte, given how often training texts use each."""
    used = used.copy()
    small = np.arange(256)
    small[65:91] += 32
    np.add.at(used, small[65:91], used[65:91])
    letters = np.r_[97:123, 128:256]
    frequent = sorted((b for b in letters if used[b]), key=lambda b: (-used[b], b))[: CLASSES - 1]
    classes = np.zeros(256, "int64")
    classes[frequent] = np.arange(1, len(frequent) + 1)
    return classes[small]


def context_numbers(text: bytes, classes: np.ndarray) -> np.ndarray:
    """For each byte, the number of its context and itself. A text follows after signs."""
    symbols = np.concatenate([np.zeros(DEPTH, "int64"), classes[np.frombuffer(text, "uint8")]])
    numbers = symbols[: len(text)]
    for i in range(1, DEPTH + 1):
        numbers = numbers * CLASSES + symbols[i : len(text) + i]
    return numbers


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each byte after each context, from how often training texts hold them."""
    counts = counts.reshape([CLASSES] * (DEPTH + 1)).astype("float64")
    likely = np.full(CLASSES, 1 / CLASSES)
    for depth in range(DEPTH + 1):
        seen = counts.sum(axis=tuple(range(DEPTH - depth)))
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        likely = np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * likely)
    return -np.log2(likely).reshape(-1)


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths, in bits, of every byte after every context in each language."""

    languages: list[str]
    classes: np.ndarray
    lengths: np.ndarray

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language and its share of all languages' likelihoods; 'und' and 0 for null or a text without letters."""
        if not text or not self.languages or not (re.search(rb"[A-Za-z]", text) or any(map(str.isalpha, text.decode()))):
            return UNKNOWN, 0.0
        bits = np.zeros(len(self.languages))
        for at in range(0, len(text), STRETCH):
            before = min(at, DEPTH)
            numbers = context_numbers(text[at - before : at + STRETCH], self.classes)[before:]
            bits += self.lengths[numbers].sum(axis=0, dtype="float64")
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = 2000) -> LanguageModel:
    """Learn from about `per_language` texts of each language, chosen by a hash of key and text.

    Rows without text or language teach nothing. The driver receives one number
    for each language, context and byte at most.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang"), F.col(f"`{key}`").alias("key"))
    rows = rows.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros(256, "int64"), np.zeros((CLASSES ** (DEPTH + 1), 0), "float32"))
    languages = sorted(sizes)
    shares = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / sizes[name]))])
    chance = F.pmod(F.xxhash64("key", "text"), F.lit(1 << 40)) / float(1 << 40)
    sample = rows.where(chance < shares[F.col("lang")])

    def count(number):
        """Sum, by language, how often each number occurs in the texts."""

        def counted(pending):
            for name, numbers in pending.items():
                found, times = np.unique(np.concatenate(numbers), return_counts=True)
                columns = [pa.array([name] * len(found), pa.string()), pa.array(found.astype("int64")), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "number", "n"])

        def run(batches):
            pending: dict[str, list[np.ndarray]] = {}
            size = 0
            for batch in batches:
                for value, name in zip(batch.column(0).cast(pa.binary()), batch.column(1), strict=True):
                    numbers = number(value.as_py())
                    pending.setdefault(name.as_py(), []).append(numbers)
                    size += len(numbers)
                    if size >= STRETCH:
                        yield from counted(pending)
                        pending, size = {}, 0
            yield from counted(pending)

        found = sample.select("text", "lang").mapInArrow(run, "lang string, number bigint, n bigint")
        return found.groupBy("lang", "number").agg(F.sum("n").alias("n")).toArrow()

    used = np.zeros(256, "int64")
    table = count(lambda value: np.frombuffer(value, "uint8"))
    np.add.at(used, table["number"].to_numpy(), table["n"].to_numpy())
    classes = byte_classes(used)
    width = CLASSES ** (DEPTH + 1)
    table = count(lambda value: context_numbers(value, classes))
    names, numbers, times = np.array(table["lang"].to_pylist()), table["number"].to_numpy(), table["n"].to_numpy()
    lengths = np.empty((width, len(languages)), "float32")
    for i, name in enumerate(languages):
        counts = np.zeros(width, "int64")
        counts[numbers[names == name]] = times[names == name]
        lengths[:, i] = code_lengths(counts)
    return LanguageModel(languages, classes, lengths)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns of every document with `lang_pred` and `score` (0 to 1) for its whole text.

    Null, empty and letterless texts are 'und' with score 0, and so is every text
    if the model has learned no language. Repeated rows are repeated; other
    columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        predict = shared.value.predict
        return lambda texts: list(map(predict, texts))

    results = {"lang_pred": ("string", pa.string()), "score": ("double", pa.float64())}
    return map_columns(docs, [text], list(keep), results, start, as_bytes=True)
