"""Documents with nearly equal fingerprints, found through an index of the fingerprints' bytes.

A text's fingerprint has 64 bits. Each is the majority among that bit of the
hashes of all the text's shingles, so texts that share most shingles share most
bits. Two fingerprints that differ in two bits differ in two of their eight
bytes at most, so six positional bytes agree.

The index posts every fingerprint under the bytes of four positions, for each
way to choose two of the four pairs of neighbouring positions. Two differing
bytes touch two pairs at most, so all fingerprints that link meet in a posting.
(Postings of single bytes would each hold a share of 1/256 of all texts.) For
the pairs of a posting, equal positional bytes are tallied, those that reach six
are kept, and their bits are compared.

Many texts alike can crowd a posting, where pairs would grow with its square.
Crowded fingerprints are filed under themselves and every fingerprint one bit
away instead. Two of them meet there exactly if they differ in two bits or
fewer, and no more than 65 can meet in one place.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cnvwatch.llm.batches import broadcast_if_small, map_columns, written
from cnvwatch.llm.components import connected
from cnvwatch.llm.words import stretches

#: Words of a shingle, and the seed of its hash.
SHINGLE, SEED = 3, 42
#: Bits in which linked fingerprints differ at most. The index and the crowded case both rest on this number.
DIFFERING = 2
#: Fingerprints of a posting that are compared pair by pair.
CROWD = 32


def fingerprint(text: bytes | None, size: int = SHINGLE) -> int:
    """The text's fingerprint as a signed number; 0 for a text without words.

    Words are what white space parts, with A-Z in lower case. Repeated shingles
    count each time; a text of fewer than `size` words is one shingle.
    """
    ones, total, words = np.zeros(64, "int64"), 0, []

    def count(shingles: list[bytes]) -> int:
        hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(shingles))
        ones[:] += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
        return len(shingles)

    for part in stretches(text or b""):
        words += part.lower().split()
        total += count([b" ".join(run) for run in zip(*(words[i:] for i in range(size)), strict=False)])
        words = words[max(0, len(words) - size + 1) :]
    if not total and words:
        total = count([b" ".join(words)])
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """(`a`, `b`) for pairs among distinct fingerprints (`print`) that connect all that differ in DIFFERING bits or fewer."""
    masks = [_signed((0xFFFF << 16 * i) | (0xFFFF << 16 * j)) for i, j in combinations(range(4), 2)]
    keys = F.array(*[F.struct(F.lit(n).cast("tinyint").alias("places"), F.col("print").bitwiseAND(mask).alias("bytes")) for n, mask in enumerate(masks)])
    index = written(prints.select("print", F.explode(keys).alias("key")).select("key.*", "print"))
    sizes = index.groupBy("places", "bytes").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(index.join(sizes, ["places", "bytes"]))

    few = shared.where(F.col("size") <= CROWD)
    pairs = few.select("places", "bytes", F.col("print").alias("a")).join(few.select("places", "bytes", F.col("print").alias("b")), ["places", "bytes"])
    differing = F.col("a").bitwiseXOR(F.col("b"))
    equal_bytes = reduce(Column.__add__, [(differing.bitwiseAND(_signed(0xFF << 8 * i)) == 0).cast("int") for i in range(8)])
    near = pairs.where("a < b").where(equal_bytes >= 8 - DIFFERING).where(F.bit_count(differing) <= DIFFERING).select("a", "b")

    crowded = shared.where(F.col("size") > CROWD).select("print").distinct()
    around = F.array(F.col("print"), *[F.col("print").bitwiseXOR(_signed(1 << i)) for i in range(64)])
    met = crowded.select("print", F.explode(around).alias("place")).groupBy("place").agg(F.collect_set("print").alias("prints")).where("size(prints) > 1")
    return near.union(met.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")).where("a != b")).distinct()


def fingerprint_components(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every row's `key` with `fingerprint`, 16 hexadecimal digits, and `component_id`, the least key that links lead to.

    Null and empty texts and texts of white space have fingerprint 0, which links
    like any other. Rows without a key take part; a component without any key has
    a null id. Repeated rows are repeated; other columns are left out.
    """
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))

    def start():
        return lambda texts: [(fingerprint(t),) for t in texts]

    rows = written(map_columns(rows, ["text"], ["id"], {"print": ("bigint", pa.int64())}, start, as_bytes=True))
    firsts = written(rows.groupBy("print").agg(F.min("id").alias("first")))
    members = firsts.join(connected(fingerprint_links(firsts.select("print"))).withColumnRenamed("node", "print"), "print", "left")
    members = written(members.withColumn("least", F.coalesce("least", "print")))
    names = members.groupBy("least").agg(F.min("first").alias("component_id"))
    named = written(members.join(names, "least").select("print", "component_id"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return rows.join(broadcast_if_small(named), "print").select(F.col("id").alias(key), digits.alias("fingerprint"), "component_id")
