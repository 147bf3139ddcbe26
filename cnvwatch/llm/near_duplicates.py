"""Near copies among documents by Order MinHash and banded alignment.

A text is a sequence of shingles (runs of words), each labelled with how often
it has occurred before. For each of several hash functions the sketch takes the
few shingles of least hash and keeps them in text order; two texts agree there
more often the fewer edits part them. Texts that agree share a bucket.

Within a bucket not all are compared with all. The text that meets most others
in all its buckets leads: an original is closer to each of its edited copies than
they are to one another. All others of like length are compared with it, and
linked texts make a class. Leaders then leave the bucket, since they have met all
in it. The others choose new leaders, more in each round and from the smallest
classes first, who are compared with the texts of other classes. A bucket is done
when all that are left in it are of one class, so no link between two classes is
missed in any bucket.
Texts of large buckets carry a bitmap, each bit of which tells whether an odd
number of their shingles falls on it. Shingles that two texts share cancel out,
however many they are, and each bit in which the texts differ proves a shingle
that only one has. So pairs with too many such bits are left out before their
texts are fetched, and no similar pair is. They
also carry their large buckets, so that a pair is taken from the first that it
shares and not from each.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cnvwatch.llm.batches import broadcast_if_small, map_columns, written
from cnvwatch.llm.components import connected
from cnvwatch.llm.words import mixed, shingle_hashes, word_hashes

SHINGLE = 5
SIMILAR = 0.8
#: Hash functions, and shingles that each of them takes.
SKETCHES, TAKEN = 20, 4
#: Texts of a bucket that lead in the second round, and how many times as many in each one after it; one leads in the first.
LEADERS, MORE_LEADERS = 32, 32
#: Texts of a bucket from which on they carry their bitmaps along.
LARGE = 8
#: Bytes from which on a word counts as a row of characters, so that scripts without blanks have shingles.
LONG_WORD = 100
#: Bytes of texts whose shingles a task remembers.
REMEMBERED = 16 << 20
#: Numbers of 64 bits in a text's bitmap.
BITMAP = 16
_SEEDS = mixed(np.arange(1, SKETCHES + 1, dtype="uint64"))


def labelled_shingles(text: bytes | None) -> np.ndarray:
    """Hashes of the text's shingles in order, with repeated ones told apart by how often they occurred before."""
    shingles = shingle_hashes(word_hashes(text, LONG_WORD), SHINGLE)
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    places = np.arange(len(order))
    before = places - np.maximum.accumulate(np.where(np.diff(ranked, prepend=ranked[:1] + np.uint64(1)) != 0, places, 0))
    if before.any():
        shingles[order] = mixed(ranked + before.astype("uint64") * np.uint64(0xD6E8FEB86659FD93))
    return shingles


def sketch(text: bytes | None) -> tuple[int, list[int], list[int]]:
    """The number of shingles, a bucket for each hash function (none for a text without words) and the bitmap."""
    shingles = labelled_shingles(text)
    places = (shingles % np.uint64(64 * BITMAP)).astype("int64")
    bitmap = np.packbits(np.bincount(places, minlength=64 * BITMAP) % 2).view("int64").tolist()
    if not len(shingles):
        return 0, [], bitmap
    taken = min(TAKEN, len(shingles))
    # One hash function at a time: a long text has millions of shingles.
    least = np.stack([np.sort(np.argpartition(mixed(shingles ^ seed), taken - 1)[:taken]) for seed in _SEEDS])
    buckets = _SEEDS.copy()
    for i in range(taken):
        buckets = mixed(buckets * np.uint64(0x9E3779B97F4A7C15) + shingles[least[:, i]])
    return len(shingles), buckets.view("int64").tolist(), bitmap


class Indexed(NamedTuple):
    """A text's shingles in text order and, to look them up, in order of their hashes."""

    shingles: np.ndarray
    order: np.ndarray
    ranked: np.ndarray


def indexed(text: bytes | None) -> Indexed:
    shingles = labelled_shingles(text)
    order = np.argsort(shingles)
    return Indexed(shingles, order, shingles[order])


class Remembering:
    """`indexed`, which remembers the last texts: a leader meets many others in a row."""

    def __init__(self, most: int = REMEMBERED) -> None:
        self.most, self.held, self.known = most, 0, {}

    def __call__(self, text: bytes) -> Indexed:
        found = self.known.get(text)
        if found is None:
            found = indexed(text)
            self.held += len(text)
            if self.held > self.most:
                self.known, self.held = {}, len(text)
            self.known[text] = found
        return found


def aligned_similarity(left: Indexed, right: Indexed) -> float:
    """Shingles that an alignment of both texts keeps, as a share of all shingles of both.

    The alignment stays in the band that texts similar enough can't leave; below
    SIMILAR the result is only an upper bound.
    """
    a, b = left.shingles, right.shingles
    total = len(a) + len(b)
    if not len(a) or not len(b):
        return 0.0
    at = right.order[np.minimum(np.searchsorted(right.ranked, a), len(b) - 1)]
    band = total * (1 - SIMILAR) / (1 + SIMILAR)
    partner = at[(b[at] == a) & (np.abs(at - np.arange(len(a))) <= band)]
    kept = len(partner)
    if kept >= SIMILAR * (total - kept) and (np.diff(partner) < 0).any():
        ends: list[int] = []  # the least last partner of an ascending chain of each length
        for p in partner.tolist():
            i = bisect_left(ends, p)
            ends[i : i + 1] = [p]
        kept = len(ends)
    return kept / (total - kept)


def near_copy_classes(sketched: DataFrame, texts: DataFrame) -> DataFrame:
    """(`key`, `class`) for the texts that are similar to others; the class is its least key.

    `sketched` has the sketch of each text once (`key`, `length`, `buckets`,
    `bitmap`), `texts` each text at least once (`key`, `text`).
    """
    members = sketched.select("key", "length", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(members.join(sizes, "bucket"))
    large = F.col("size") > LARGE
    ranks = members.groupBy("key").agg(F.sum("size").alias("rank"), F.sort_array(F.collect_set(F.when(large, F.col("bucket")))).alias("shared"))
    bitmaps = sketched.select("key", "bitmap").join(ranks.where("size(shared) > 0").select("key"), "key", "left_semi")
    left = members.join(ranks, "key").join(bitmaps, "key", "left")
    left = written(left.select("bucket", "key", "length", "rank", *[F.when(large, F.col(c)).alias(c) for c in ("bitmap", "shared")]))
    texts = texts.join(broadcast_if_small(left.select("key").distinct()), "key", "left_semi")
    texts = written(texts.dropDuplicates(["key"]))

    def start():
        index = Remembering()
        return lambda a, b: [(aligned_similarity(index(x), index(y)) >= SIMILAR,) for x, y in zip(a, b, strict=True)]

    differing = reduce(Column.__add__, [F.bit_count(F.get("bitmap", F.lit(i)).bitwiseXOR(F.get("leader_bitmap", F.lit(i)))) for i in range(BITMAP)])
    most_differing = (F.col("length") + F.col("leader_length")) * ((1 - SIMILAR) / (1 + SIMILAR)) + 1e-6
    left = left.withColumns({"class": F.col("key"), "members": F.lit(1).cast("bigint")})
    classes = compared = None
    leading = 1
    while True:
        order = Window.partitionBy("bucket").orderBy("members", F.desc("rank"), "key")
        leaders = left.withColumn("place", F.row_number().over(order)).where(F.col("place") <= leading)
        led = F.collect_set(F.when(F.col("shared").isNotNull(), F.col("bucket"))).over(Window.partitionBy("key"))
        carried = ("key", "length", "rank", "bitmap", "class", "members", "led")
        leaders = written(leaders.withColumn("led", led).select("bucket", *[F.col(c).alias(f"leader_{c}") for c in carried]))
        met = left.join(leaders, "bucket").where("class != leader_class")
        met = met.where("(leader_members, -leader_rank, leader_key) < (members, -rank, key)")
        met = met.where(f"least(length, leader_length) >= {SIMILAR} * greatest(length, leader_length)")
        met = met.where(F.coalesce(differing <= most_differing, F.lit(True)))
        # Who no longer is in the first shared bucket has led there, and met the other then.
        met = met.where(F.coalesce(F.get(F.array_intersect("shared", "leader_led"), F.lit(0)) == F.col("bucket"), F.lit(True)))
        pairs = met.select(F.col("leader_key").alias("leader"), "key").distinct()
        if compared is not None:
            # Either of two texts may have led when they met before.
            both = compared.union(compared.select(F.col("key").alias("leader"), F.col("leader").alias("key")))
            pairs = pairs.join(both, ["leader", "key"], "left_anti")
        pairs = written(pairs)
        # Leaders are few, so their texts are mostly small enough for Spark to send them to the others.
        leading_texts = written(texts.join(pairs.select(F.col("leader").alias("key")).distinct(), "key", "left_semi"))
        pairs = pairs.join(texts.select("key", F.col("text").alias("b")), "key")
        pairs = pairs.join(leading_texts.select(F.col("key").alias("leader"), F.col("text").alias("a")), "leader")
        judged = map_columns(pairs, ["a", "b"], ["leader", "key"], {"similar": ("boolean", pa.bool_())}, start, as_bytes=True)
        judged = written(judged)
        found = judged.where("similar").select("leader", "key")
        compared = judged.drop("similar") if compared is None else compared.union(judged.drop("similar"))
        left = left.join(leaders.select("bucket", F.col("leader_key").alias("key")), ["bucket", "key"], "left_anti")
        if classes is None or not found.isEmpty():
            known = found if classes is None else found.union(classes.select(F.col("class").alias("leader"), "key"))
            classes = connected(known.select(F.col("leader").alias("a"), F.col("key").alias("b"))).toDF("key", "class")
            sizes = classes.groupBy("class").agg(F.count("*").alias("members"))
            found_classes = classes.join(sizes, "class").select("key", F.col("class").alias("new_class"), F.col("members").alias("new_members"))
            left = left.join(found_classes, "key", "left")
            left = left.withColumns({c: F.coalesce(f"new_{c}", c) for c in ("class", "members")}).drop("new_class", "new_members")
        several = left.groupBy("bucket").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b").select("bucket")
        left = written(left.join(several, "bucket", "left_semi").select(left.columns))
        if left.isEmpty():
            return classes
        leading = LEADERS if leading == 1 else leading * MORE_LEADERS


def _named_texts(docs: DataFrame, text: str, key: str) -> DataFrame:
    """(`key`, `class_id`, `leads`) for the hash of every distinct text: the least id in its class, and whether it is this text's."""
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"), F.xxhash64(f"`{text}`").alias("key"))
    rows = rows.where("length(text) > 0")
    numbers = ("array<bigint>", pa.list_(pa.int64()))

    def start():
        return lambda texts: list(map(sketch, texts))

    # Sketches are far smaller than texts, so they are made before copies meet.
    sketched = written(map_columns(rows, ["text"], ["id", "key"], {"length": ("int", pa.int32()), "buckets": numbers, "bitmap": numbers}, start, as_bytes=True))
    copies = written(sketched.groupBy("key").agg(F.min("id").alias("id")))
    classes = near_copy_classes(sketched.drop("id").dropDuplicates(["key"]), rows.select("key", "text"))
    named = copies.join(classes, "key", "left").withColumn("class", F.coalesce("class", "key"))
    # Texts with an id come before those without.
    names = named.groupBy("class").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first"))
    return named.join(names, "class").select("key", F.col("first.id").alias("class_id"), (F.col("first.key") == F.col("key")).alias("leads"))


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every row's `key` with `class_id`, the least key among its near copies, and `first`, whether it is that one.

    Two texts are near copies if four fifths of their five-word runs agree in an
    alignment; classes also join what a chain of such pairs connects. Equal texts
    are compared once for all. Null and empty texts are each in a class of their
    own. Rows without a key take part, but name a class only if no other
    member has a key; repeated rows are repeated. Other columns are left out.
    """
    ids = docs.select(F.col(f"`{key}`").alias("id"), F.when(F.length(f"`{text}`") > 0, F.xxhash64(f"`{text}`")).alias("key"))
    found = ids.join(broadcast_if_small(_named_texts(docs, text, key)), "key", "left").select("id", F.coalesce("class_id", "id").alias("class_id"))
    return found.select(F.col("id").alias(key), "class_id", F.expr("id <=> class_id").alias("first"))


def without_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One whole row of each class of near copies, that of the least `key`, and every row with a null or empty text.

    Rows whose keys are null or repeated count by their texts, so none is lost but to a near copy.
    """
    leading = _named_texts(docs, text, key).where("leads").select(F.col("key").alias("__leading"), F.col("class_id").alias("__first"))
    hashed = docs.withColumn("__hash", F.xxhash64(f"`{text}`"))
    is_first = (F.col("__hash") == F.col("__leading")) & F.col(f"`{key}`").eqNullSafe(F.col("__first"))
    kept = hashed.where(F.length(f"`{text}`") > 0).join(broadcast_if_small(leading), is_first, "left_semi").dropDuplicates(["__hash"]).drop("__hash")
    return kept.union(docs.where(F.coalesce(F.length(f"`{text}`"), F.lit(0)) == 0))
