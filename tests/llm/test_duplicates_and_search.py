"""Near copies, recurring lines, nearest vectors and the pipeline, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cnvwatch.llm import batches
from cnvwatch.llm.line_templates import _families, _sums, drop_recurring_lines
from cnvwatch.llm.near_duplicates import SIMILAR, aligned_similarity, indexed, near_duplicate_classes, sketch, without_near_copies
from cnvwatch.llm.vector_search import nearest_vectors


def prose(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def test_classes_of_near_copies(spark):
    rng = random.Random(1)
    rows, want = [], {}
    for group in range(12):
        base = prose(rng, 200)
        for copy in range(1 + group):
            text = list(base)
            for _ in range(min(copy, 2)):
                text[rng.randrange(200)] = "edited"
            rows.append((len(rows), " ".join(text), "x"))
            want[len(rows) - 1] = len(rows) - 1 - copy
    odd = [(900, None, None), (901, "", None), (902, "one two", None), (903, "one two", None), (904, "...", None), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id int, text string, key string")
    got = near_duplicate_classes(docs).collect()
    assert len(got) == len(rows) + len(odd)
    assert {r["doc_id"]: r["class_id"] for r in got} == want | {900: 900, 901: 901, 902: 902, 903: 902, 904: 904}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_classes_join_all_similar_texts_that_share_a_bucket(spark):
    rng = random.Random(0)
    original, texts = prose(rng, 200), []
    for _ in range(100):
        text = list(original)
        for at in rng.sample(range(200), 3):
            text[at] = "".join(rng.choices("klmnop", k=6))
        texts.append(" ".join(text))
    buckets = [set(sketch(t.encode())[1]) for t in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if want[a] != want[b] and buckets[a] & buckets[b] and aligned_similarity(indexed(texts[a].encode()), indexed(texts[b].encode())) >= SIMILAR:
                low, high = sorted((want[a], want[b]))
                want = [low if c == high else c for c in want]
    got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert [r["class_id"] for r in got.orderBy("doc_id").collect()] == want


def test_one_row_of_each_class_stays(spark):
    words = prose(random.Random(3), 100)
    text, edited, other = " ".join(words), " ".join(words[:99] + ["edited"]), " ".join(words[::-1])
    rows = [(2, text), (1, edited), (1, edited), (1, other), (None, "no id"), (None, "no id"), (None, text), (3, None), (4, ""), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("text", "doc_id", "1 as key")
    got = sorted(map(repr, ((r["doc_id"], r["text"]) for r in without_near_copies(docs).collect())))
    assert got == sorted(map(repr, [(1, edited), (1, other), (None, "no id"), (3, None), (4, ""), (4, "")]))
    assert without_near_copies(docs.limit(0)).count() == 0


def test_bitmaps_never_rule_out_similar_texts():
    rng = random.Random(6)
    similar = 0
    for trial in range(300):
        words = prose(rng, rng.choice([6, 40, 150, 3000]))
        edited = [w for w in words if rng.random() > 0.02 * (trial % 3)]
        a, b = " ".join(words).encode(), " ".join(edited).encode()
        if aligned_similarity(indexed(a), indexed(b)) >= SIMILAR:
            similar += 1
            (n, _, left), (m, _, right) = sketch(a), sketch(b)
            differing = sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(left, right, strict=True))
            assert differing <= (n + m) * (1 - SIMILAR) / (1 + SIMILAR) + 1e-6
    assert similar > 100


def test_bitmaps_tell_texts_apart_that_end_in_the_same_long_refrain():
    rng = random.Random(8)
    (n, _, left), (m, _, right) = (sketch(" ".join(prose(rng, 150) + ["fa", "la"] * 280).encode()) for _ in range(2))
    differing = sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(left, right, strict=True))
    assert differing > (n + m) * (1 - SIMILAR) / (1 + SIMILAR)


def test_alignment_counts_runs_kept_in_order():
    words = prose(random.Random(2), 100)
    text = " ".join(words).encode()
    assert aligned_similarity(indexed(text), indexed(text)) == 1
    assert aligned_similarity(indexed(text), indexed(" ".join(words[:50] + ["new"] + words[50:]).encode())) == pytest.approx(92 / (96 + 97 - 92))
    assert aligned_similarity(indexed(text), indexed(" ".join(words[50:] + words[:50]).encode())) < 0.8


def test_recurring_templates_are_dropped_but_for_one_document(spark):
    rng = random.Random(4)
    own = [" ".join(prose(rng, 9)) for _ in range(12)]
    rows = [(i, f"{own[i]}\nPosted by guest on day {i} of the year\n\nAll rights kept.") for i in range(12)]
    rows += [(20 + i, "copied whole\nwith all its lines") for i in range(15)] + [(50, None), (51, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in drop_recurring_lines(docs).collect()}
    assert all(got[i][0].startswith(own[i]) for i in range(12))
    for part in ("Posted by", "All rights kept."):
        assert sum(part in got[i][0] for i in range(12)) == 1
    assert {got[i] for i in range(20, 35)} == {("copied whole\nwith all its lines", 0)}
    assert (got[50], got[51]) == ((None, 0), ("", 0))
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_search_for_recurring_lines_keeps_no_copy_of_the_texts(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    rows = [(i, "\n".join([" ".join(prose(rng, 2000)), f"Posted by guest on day {i} of the year"])) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    docs.write.parquet(f"{tmp_path}/docs")
    monkeypatch.setattr(batches, "shared_root", lambda spark: f"{tmp_path}/kept")
    assert drop_recurring_lines(docs).agg(F.sum("n_dropped")).first()[0] == 99
    texts, kept = (sum(f.stat().st_size for f in (tmp_path / name).rglob("*.parquet")) for name in ("docs", "kept"))
    assert kept < texts / 2


def test_lines_that_differ_in_more_than_numbers_stay(spark):
    rng = random.Random(11)
    signs = [chr(c) for c in range(0x4E00, 0x4F00)]
    rows = []
    for i in range(12):
        unspaced = "".join(rng.choices(signs, k=40)) + str(i) + "".join(rng.choices(signs, k=40))
        rows.append((i, f"{i} {i * 7} 2024-01-{i + 10}\n{unspaced}\nRate: {i}.5\nOn this day: {unspaced[:40]}\n1 2 3"))
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r["doc_id"]: r["text"].removesuffix("\n1 2 3") for r in got} == {i: text.removesuffix("\n1 2 3") for i, text in rows}
    assert sorted(r["n_dropped"] for r in got) == [0] + [1] * 11


def test_families_of_lines_with_the_same_first_words(spark):
    rng = random.Random(13)
    names = prose(rng, 24)
    ends = ["wrote this page for our readers", "sells fresh bread near the station"]
    rows = [(i, f"{' '.join(prose(rng, 9))}\nThe well known {names[i]} {ends[i % 2]}") for i in range(24)]
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [sum(end in r["text"] for r in got) for end in ends] == [1, 1]
    assert sum(r["n_dropped"] for r in got) == 22


def test_families_of_very_long_lines_equal_trying_every_gap(spark):
    """A field of several words lies across the places where sums of a line's tokens are joined."""
    rng = random.Random(12)
    words = ["all", "of", "it", *(f"{rng.choice('bdfgk')}{'a' * rng.randrange(1, 9)}" for _ in range(3000))]
    rows = []
    for i in range(12):
        line = [*words]
        for at in (255, 256, 700):
            line[at] = f"name{chr(97 + i)}"
        own = " ".join("".join(rng.choices("lmnoprst", k=6)) for _ in range(6000))
        rows.append((i, f"{own}\n{' '.join(line)}"))
    variants = spark.createDataFrame([(1, i, text.split("\n")[1].split()) for i, text in rows], "leaf bigint, line bigint, tokens array<string>")
    sums = variants.select("tokens", _sums(F.col("tokens")).alias("sums")).first()
    assert [s["length"] for s in sums["sums"]] == [0, *itertools.accumulate(map(len, sums["tokens"]))]
    held = variants.selectExpr("line", "line as doc")
    assert {tuple(r) for r in _families(variants, held, 10).collect()} == {(i, 0) for i in range(12)}
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(r["n_dropped"] for r in got) == [0] + [1] * 11


def test_long_passages_recur_from_the_second_document_on(spark):
    rng = random.Random(12)
    passage, short = " ".join(prose(rng, 55)), "See also below"
    texts = ["\n".join([" ".join(prose(rng, 90)), passage, short]) for _ in range(3)]
    whole = [" ".join(prose(rng, 60)) for _ in range(3)]
    texts += ["\n".join(whole), "\n".join([*whole[:2], whole[2] + " edited"])]
    got = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert sorted(r["n_dropped"] for r in got[:3]) == [0, 1, 1]
    assert sum(passage in r["text"] for r in got) == 1 and all(short in r["text"] for r in got[:3])
    assert [r["text"] for r in got[3:]] == texts[3:]


def test_nearest_vectors_reach_most_of_the_exact_ones(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    odd = [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, []), (2004, [None] * 32), (2005, [1.0, 2.0]), (2100, None)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id int, embedding array<float>")
    found = nearest_vectors(table, table.where("vec_id % 100 = 0"), block=7).collect()
    vectors, hits = vectors.astype("float32").astype("float64"), 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        distance[query] = np.inf
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(score == pytest.approx(distance[i], abs=1e-12) for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(np.argsort(distance)[:10].tolist()))
    assert len(found) == 150 and hits >= 135


def test_every_query_gets_as_many_vectors_as_there_are(spark):
    rng = np.random.default_rng(7)
    few = rng.normal(size=(9, 64))
    cluster = rng.normal(size=32) + 1e-3 * rng.normal(size=(600, 32))
    apart = rng.normal(size=(20, 32))
    vectors = [*few, *cluster, *apart]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id int, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id < 9 or vec_id >= 609"), block=11).collect()
    for query in [*range(9), *range(609, 629)]:
        others = [i for i in range(len(vectors)) if i != query and len(vectors[i]) == len(vectors[query])]
        exact = sorted(others, key=lambda i: np.square(vectors[i] - vectors[query]).sum())[:10]
        own = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert len(own) == len(exact)
        assert query >= 9 or own == exact


def test_pipeline_drops_copies_passages_and_letterless_texts(spark, scratch):
    rng = random.Random(8)
    passage = prose(rng, 12)
    texts = [" ".join(prose(rng, 60)) for _ in range(30)]
    texts += [texts[0], texts[1] + " more", " ".join(prose(rng, 20) + passage), "123 456", None]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    # Columns named like those of the stages' results.
    clashing = ["lang_pred", "score", "n_words", "hits", "items", "n_dropped", "class", "row", "a name"]
    docs.withColumns({c: F.col("doc_id") for c in clashing}).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()) == list(range(30))
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns and all(r["score"] == r["n_dropped"] == r["hits"] == r["doc_id"] for r in kept.collect())


def test_texts_are_sent_to_python_once(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(["one two three", "four five"])], "doc_id long, text string, lang string")
    spark.createDataFrame([(1, "four five")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    sent, plain = [], type(docs).mapInArrow

    def recorded(self, func, schema, *args, **kwargs):
        back = plain(self, func, schema, *args, **kwargs)
        sent.append((*[df.schema.simpleString().count("text:") for df in (self, back)], len(self.columns)))
        return back

    monkeypatch.setattr(type(docs), "mapInArrow", recorded)
    assert [r["doc_id"] for r in corpus_pipeline.drop_test_passages(spark, docs, scratch).collect()] == [0]
    assert sent == [(1, 1, 4)]  # text, the other columns, hits and items
    assert corpus_pipeline.keep_known_languages(spark, docs, scratch).count() == 2
    assert sent[-1] == (1, 1, 2)


def test_workers_keep_only_what_the_last_task_asked_for():
    made = []

    def task(name):
        return batches.started(lambda: batches.kept_by_worker(made.append, name))

    for name in "aabba":
        task(name)
    assert made == ["a", "b", "a"]


def test_near_copies_stay_whole_until_one_is_left(spark):
    rng = random.Random(12)
    article = [" ".join(prose(rng, 12)) for _ in range(20)]
    rows = []
    for at in range(15):
        lines = list(article)
        lines[at] = " ".join([*lines[at].split()[:-1], "edited"])
        rows.append((at, "\n".join(lines)))
    rows += [(100 + i, "\n".join([" ".join(prose(rng, 60)), "Share this page with all of your friends", " ".join(prose(rng, 60))])) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs.selectExpr("*", "length(text) n_chars"), "")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.keep_one_of_near_copies(spark, cleaned, "").collect()}
    assert left.pop(0) == rows[0][1]
    assert set(left) == set(range(100, 112))
    assert sum("Share this page" in text for text in left.values()) == 1


def test_unspaced_scripts_have_near_copies(spark):
    rng = random.Random(5)
    text = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(1259))
    docs = [(1, text), (2, text[:600] + "新" + text[601:]), (3, text[::-1])]
    got = near_duplicate_classes(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {1: 1, 2: 1, 3: 3}
