"""Fingerprint groups, draws towards a target and hard negatives, against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cnvwatch.llm.components import connected
from cnvwatch.llm.fingerprints import CROWD, fingerprint, fingerprint_components, fingerprint_links
from cnvwatch.llm.hard_negatives import mine_hard_negatives
from cnvwatch.llm.resampling import features, resample_towards, with_ranks


def groups(nodes, linked):
    """The least node reachable from each one."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (-3, 250)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(links)
    want = groups({n for a, b in links for n in (a, b)}, links)
    got = connected(spark.createDataFrame(links + links[:9], "a bigint, b bigint")).collect()
    assert {r["node"]: r["least"] for r in got} == {n: m for n, m in want.items() if any(n in link and link[0] != link[1] for link in links)}
    assert len(got) == len({r["node"] for r in got})


@pytest.mark.parametrize("text", ["", " \n", "One", "one two", "a b c d a b c d a b c", "Ärger im Über-Maß\x0bund\x85mehr X", "w " * 2000])
def test_fingerprints_are_majorities_of_shingle_hashes(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) % (1 << 64) == want


def test_a_text_longer_than_a_stretch_has_the_same_shingles():
    rng = random.Random(2)
    words = [f"w{rng.randrange(50_000)}" for _ in range(400_000)]
    hashes = np.array([xxh64_intdigest(" ".join(run).encode(), 42) for run in zip(words, words[1:], words[2:], strict=False)], "<u8")
    ones = np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    assert fingerprint(" ".join(words).encode()) == np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0]
    text = " ".join(words[:300_000]).encode()
    assert np.bincount(features(text, 3, 100)[1], minlength=100).tolist() == np.bincount(
        [crc32(" ".join(words[i : i + n]).encode()) % 100 for n in (1, 2, 3) for i in range(300_000 - n + 1)], minlength=100
    ).tolist()


def test_links_connect_what_comparing_all_fingerprints_connects(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for at, bits in [(p, rng.randrange(1, 5)) for p in list(prints)[:150]]:
        prints.add(at ^ sum(1 << b for b in rng.sample(range(64), bits)))
    crowd = rng.getrandbits(64)
    # More fingerprints alike than a posting compares in pairs; 3 differing bits are no link.
    prints |= {crowd ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for _ in range(6 * CROWD)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    near = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= 2]
    links = [(r["a"], r["b"]) for r in fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print bigint")).collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in links)
    assert len(near) > len(links) > 0
    assert groups(signed, links) == groups(signed, near)


def test_components_of_documents(spark):
    rng = random.Random(9)
    base = [f"w{rng.randrange(10_000)}" for _ in range(3000)]
    rows = [(i + 20, " ".join([*base[:i], "edited", *base[i:]]), "x") for i in range(4)]
    rows += [(3, None, "x"), (8, "", "x"), (9, " \t", "x"), (30, "one two three", "x"), (None, "One  two\nthree", "x"), (None, "without key", "x"), (30, "one two three", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = [(r["doc_id"], r["component_id"]) for r in fingerprint_components(docs).collect()]
    want = [(3, 3), (8, 3), (9, 3), (30, 30), (30, 30), (None, 30), (None, None)]
    prints = {i: fingerprint(text.encode()) % (1 << 64) for i, text, _ in rows[:4]}
    least = groups(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2])
    assert Counter(got) == Counter(want + list(least.items()))
    assert fingerprint_components(docs.limit(0)).count() == 0


def test_draw_equals_the_stated_sums(spark):
    rng = random.Random(6)
    vocabulary = [f"wort{i}" for i in range(60)] + ["Ü", "x-y", "Z9"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 19, 20, 21, 60, 200])))) for i in range(400)] + [(900, None), (901, "...")]
    target = [(i, " ".join(rng.choices(vocabulary[:9], k=40))) for i in range(20)] + [(99, None)]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def runs(text, longest):
        found = words(text)
        return [crc32(" ".join(found[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(found) - n + 1)]

    for longest in (1, 2):
        s, t = (Counter(b for _, text in rows for b in runs(text, longest)) for rows in (docs, target))
        s_all, t_all = sum(s.values()), sum(t.values())
        gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 50) / ((s[b] + 1) * (t_all + 50)))) for b in range(50)}
        want = {}
        for i, text in docs:
            found = runs(text, longest)
            weight = sum(gain[b] for b in found) // len(found) if found else 0
            h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
            want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        fit = sorted((i for i, text in docs if len(words(text)) >= 20), key=lambda i: (-want[i][2], i))
        for rank, i in enumerate(fit[: 10 * len(fit) // 100], 1):
            want[i][3] = rank
        frames = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(target, "item_id bigint, text string")
        got = resample_towards(*frames, longest=longest, buckets=50, seed=7).collect()
        assert {r["doc_id"]: list(r)[1:] for r in got} == want


def test_ranks_with_many_ties_and_repeated_rows(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, *range(40)]), rng.randrange(4), rng.random() < 0.8) for _ in range(3000)]
    frame = spark.createDataFrame(rows, "id bigint, score bigint, takes_part boolean").repartition(7)
    order = sorted(((-s, i is None, i or 0) for i, s, fit in rows if fit))
    for percent in (0, 30, 100):
        got = with_ranks(frame, percent).collect()
        ranked = sorted((r["rank"], -r["score"], r["id"] is None, r["id"] or 0) for r in got if r["rank"])
        assert len(got) == len(rows)
        assert ranked == [(n, *key) for n, key in enumerate(order[: len(order) * percent // 100], 1)]
    assert with_ranks(frame.limit(0), 50).count() == 0


def test_hard_negatives_equal_a_full_scan(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    rows = [(i, (centres[i % 6] + rng.normal(size=20)).tolist(), int(i % 5)) for i in range(5000)]
    rows += [(i + 5000, rows[17][1], 2) for i in range(30)]  # ties
    odd = [(9000, None, 1), (9100, [1.0] * 19 + [None], 1), (9200, [float("nan")] * 20, 1), (9300, [1.0] * 20, None), (9400, [float("inf")] * 20, 2), (9500, [0.0] * 20, 2), (None, [1.0] * 20, 2)]
    frame = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id bigint, embedding array<double>, label int, rank string")
    got = mine_hard_negatives(frame, frame.where("vec_id % 500 = 0")).collect()
    whole = {i: np.floor(256 * np.array(v)).astype("int64").tolist() for i, v, _ in rows + odd[5:6]}
    labels = {i: label for i, _, label in rows + odd[5:6]}
    ids = sorted(whole)
    matrix = np.array([whole[i] for i in ids])
    want = []
    for anchor in (i for i in ids if i % 500 == 0):
        scores = matrix @ np.array(whole[anchor])
        ranked = [ids[i] for i in np.lexsort((ids, -scores))]
        score = dict(zip(ids, scores.tolist(), strict=True))
        for positive in [i for i in ranked if i != anchor and labels[i] == labels[anchor]][:5]:
            fit = [i for i in ranked if labels[i] != labels[anchor] and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
            want += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(fit[:10], 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert mine_hard_negatives(frame.limit(0), frame).count() == mine_hard_negatives(frame, frame.limit(0)).count() == 0
