"""Lines that recur across documents, found through a tree of line templates.

A line is a row of tokens; numbers in them are variable fields. Lines with little
text beside their numbers, such as rows of a table, have no template: they are the
same only if their numbers are. The tree has
a level for the number of tokens and one for each of the leading tokens. Below
its leaf a line belongs to the leaf's template, set by the leaf's most common
line, if enough tokens agree place by place; where they differ the template has
a variable field. Other lines are templates of their own.

A template that enough different documents hold is boilerplate. It stays in one
of them and is dropped from the others.

The leaf's other lines may hold more families. Each line is filed under all
patterns that leave out one stretch of its tokens, as long as the share that may
differ. Lines that differ only in one field, such as a name, meet in a pattern.

A long line is no coincidence, so it recurs from the second document on. Near
copies of the document that keeps a line keep it as well: there the whole text is
repeated, not a passage. They stay whole, so that they can still be told as copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnvwatch.llm.batches import broadcast_if_small, written

#: Leading tokens that the tree tells apart.
LEADING = 3
#: Share of a line's tokens that agree with its template.
ALIKE = 0.7
#: Share of its characters that these tokens hold.
ALIKE_TEXT = 0.5
#: Documents of different text that hold a template before it counts as recurring.
LEAST_DOCS = 10
#: Characters from which on a line recurs if two unlike documents hold it.
LONG = 150
#: Share of their runs of three words that near copies have in common.
COPIED = 0.7
#: Tokens of a line whose sums are made together.
STRETCH = 256
#: A number, date or time, and what stands for it in a template.
NUMBER, VARIABLE = r"[0-9]++(?:[.,:/-][0-9]++)*+", "<*>"
#: Letters that a template has at least, in all and for each of its numbers.
LEAST_LETTERS, LETTERS_PER_NUMBER = 10, 5


def _has_template(line: Column) -> Column:
    """Whether a line that holds digits has enough text beside its numbers."""
    letters = F.length(F.regexp_replace(line, r"\P{L}+", ""))
    return letters >= F.greatest(F.lit(LEAST_LETTERS), LETTERS_PER_NUMBER * F.regexp_count(line, F.lit(NUMBER)))


def _lines(texts: DataFrame) -> DataFrame:
    """(`doc`, `line_no`, `content`) for every line that isn't blank."""
    return texts.select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "content")).where(r"content rlike '\\S'")


def _tokenized(lines: DataFrame) -> DataFrame:
    """(`doc`, `line_no`, `size`, `long`, `leaf`, `line`, `tokens`) for lines with their `content`; `line` is a hash of the tokens."""
    # Most lines hold no digits, and need none of the slower patterns.
    lines = lines.withColumn("digits", F.col("content").rlike("[0-9]"))
    lines = lines.withColumn("general", F.when(F.col("digits"), _has_template(F.col("content"))).otherwise(True))
    masked = F.when(F.col("digits") & F.col("general"), F.regexp_replace("content", NUMBER, VARIABLE)).otherwise(F.col("content"))
    size = F.length(F.trim("content"))
    lines = lines.select("doc", "line_no", size.alias("size"), "general", F.split(F.trim(masked), r"\s+").alias("tokens"))
    # A line without a template is alone in its leaf.
    leaf = F.xxhash64(F.size("tokens"), F.when(F.col("general"), F.slice("tokens", 1, LEADING)).otherwise(F.col("tokens")))
    return lines.select("doc", "line_no", "size", (F.col("size") >= LONG).alias("long"), leaf.alias("leaf"), F.xxhash64("tokens").alias("line"), "tokens")


def _sums(tokens: Column) -> Column:
    """For each place in a row of tokens, and for its end, the hash and the length of all tokens before it.

    Hashes tell places apart and add up by exclusive or, so those of any stretch follow from two sums.
    Sums are made stretch by stretch, since each one added copies those before it.
    """

    def added(sums: Column, hashed: Column, length: Column) -> Column:
        last = F.element_at(sums, -1)
        return F.concat(sums, F.array(F.struct(last.hash.bitwiseXOR(hashed).alias("hash"), (last.length + length).alias("length"))))

    def within(number: Column) -> Column:
        first = number * STRETCH
        return F.aggregate(F.slice(tokens, first + 1, F.lit(STRETCH)), none, lambda sums, t: added(sums, F.xxhash64(first + F.size(sums), t), F.length(t)))

    none = F.array(F.struct(F.lit(0).cast("bigint").alias("hash"), F.lit(0).alias("length")))
    stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(tokens) - 1) / STRETCH).cast("int")), within)

    def joined(sums: Column, stretch: Column) -> Column:
        last = F.element_at(sums, -1)
        more = F.transform(F.slice(stretch, F.lit(2), F.size(stretch)), lambda s: F.struct(last.hash.bitwiseXOR(s.hash).alias("hash"), (last.length + s.length).alias("length")))
        return F.concat(sums, more)

    return F.aggregate(stretches, none, joined)


def _families(variants: DataFrame, held: DataFrame, least_docs: int) -> DataFrame:
    """(`line`, `keeper`) for those of a leaf's lines that are equal but for one stretch of tokens in enough documents."""
    gap = F.floor(F.size("tokens") * (1 - ALIKE) + 1e-9).cast("int")
    rows = variants.withColumn("gap", gap).where(f"gap > 0 and size(tokens) - gap >= {LEADING}")
    rows = rows.select("leaf", "line", "gap", F.size("tokens").alias("size"), _sums(F.col("tokens")).alias("sums"))

    def pattern(start: Column) -> Column:
        """Hash of the tokens outside the gap, or null if they hold too little of the text."""
        before, behind, all_ = F.get("sums", start), F.get("sums", start + F.col("gap")), F.get("sums", F.col("size"))
        rest = all_.length - behind.length + before.length
        return F.when(rest >= ALIKE_TEXT * all_.length, F.xxhash64("leaf", start, all_.hash.bitwiseXOR(behind.hash).bitwiseXOR(before.hash)))

    found = F.transform(F.sequence(F.lit(LEADING), F.col("size") - F.col("gap")), pattern)
    patterns = written(rows.select("line", F.explode(found).alias("pattern")).where("pattern is not null"))
    in_pattern = patterns.join(held.select("line", "doc"), "line")
    common = in_pattern.groupBy("pattern").agg(F.count_distinct("doc").alias("docs")).where(f"docs >= {least_docs}")
    # A line belongs to the pattern that most documents hold.
    best = patterns.join(common, "pattern").groupBy("line").agg(F.max(F.struct("docs", "pattern")).alias("best"))
    best = written(best.select("line", "best.pattern"))
    keepers = best.join(held.select("line", "doc"), "line").groupBy("pattern").agg(F.min("doc").alias("keeper"))
    return best.join(keepers, "pattern").select("line", "keeper")


def _variants(texts: DataFrame, lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """(`leaf`, `line`, `common`, `tokens`) once for each different line of the leaves (`leaf`, `common`).

    Few lines are in such leaves, so tokens are made again from one place of each and not kept for all lines.
    """
    places = lines.join(broadcast_if_small(leaves), "leaf", "left_semi").groupBy("line").agg(F.min(F.struct("doc", "line_no")).alias("at"))
    places = written(places.select("at.*"))
    holders = texts.join(broadcast_if_small(places.select("doc").distinct()), "doc", "left_semi")
    found = _lines(holders).join(broadcast_if_small(places), ["doc", "line_no"], "left_semi")
    return _tokenized(found).join(broadcast_if_small(leaves), "leaf").select("leaf", "line", "common", "tokens").dropDuplicates(["line"])


def _repeated_passages(texts: DataFrame, lines: DataFrame, few: DataFrame) -> DataFrame:
    """(`line`, `doc`) of the long ones among a few documents' lines (`line`, `keeper`), where `doc` is no near copy of the keeper."""
    held = lines.where("long").select("line", "doc").join(few, "line").where("doc != keeper").distinct()
    held = written(held)
    pairs = held.select("doc", "keeper").distinct()
    wanted = pairs.select("doc").union(pairs.select("keeper")).distinct()
    words = texts.join(broadcast_if_small(wanted), "doc", "left_semi").dropDuplicates(["doc"]).select("doc", F.split("text", r"\s+").alias("words"))
    runs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    words = written(words.select("doc", F.array_distinct(runs).alias("runs")))
    pairs = pairs.join(words, "doc").join(words.select(F.col("doc").alias("keeper"), F.col("runs").alias("kept")), "keeper")
    shared = F.size(F.array_intersect("runs", "kept"))
    unlike = pairs.where(shared < COPIED * (F.size("runs") + F.size("kept") - shared)).select("doc", "keeper")
    return held.join(unlike, ["doc", "keeper"]).select("line", "doc")


def _without_copies(dropped: DataFrame, lines: DataFrame) -> DataFrame:
    """(`doc`, `line_no`) of the lines to drop (`doc`, `line_no`, `size`, `keeper`), but for documents that are near copies of one keeper."""
    shared = dropped.groupBy("doc", "keeper").agg(F.sum("size").alias("shared"))
    shared = shared.groupBy("doc").agg(F.max("shared").alias("shared"))
    whole = lines.select("doc", "line_no", "size").join(broadcast_if_small(shared), "doc").dropDuplicates(["doc", "line_no"])
    copies = whole.groupBy("doc", "shared").agg(F.sum("size").alias("all")).where(f"shared >= {COPIED} * all").select("doc")
    return dropped.join(copies, "doc", "left_anti").select("doc", "line_no")


def recurring_lines(texts: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(`doc`, `line_no`) of the lines to drop from a table of texts (`doc`, `text`), where `doc` is a hash of the text.

    Texts that the table repeats come back as often.
    """
    lines = written(_tokenized(_lines(texts)).drop("tokens"))
    held = lines.select("leaf", "line", "doc").distinct()
    counted = written(held.groupBy("leaf", "line").agg(F.count("*").alias("docs"), F.min("doc").alias("keeper")))
    # Ranks differ between lines, so that every attempt of a task finds the same one.
    rank = F.col("docs") * (1 << 24) + F.pmod("line", F.lit(1 << 24))
    leaves = counted.groupBy("leaf").agg(
        F.sum("docs").alias("docs"), F.count("*").alias("variants"), F.max_by("line", rank).alias("common")
    )
    leaves = written(leaves.where(f"docs >= {least_docs} and variants > 1").select("leaf", "common"))

    variants = written(_variants(texts, lines, leaves))
    common = variants.where("line = common").select("leaf", F.col("tokens").alias("template"))
    same = F.filter(F.zip_with("tokens", "template", lambda a, b: F.when(a == b, a)), lambda token: token.isNotNull())
    agree = (F.size(same) >= ALIKE * F.size("tokens")) & (F.length(F.array_join(same, "")) >= ALIKE_TEXT * F.length(F.array_join("tokens", "")))
    alike = variants.join(common, "leaf").where(agree).select("leaf", "line")
    in_template = lines.join(alike, ["leaf", "line"]).select("leaf", "doc").distinct()
    templates = in_template.groupBy("leaf").agg(F.count("*").alias("docs"), F.min("doc").alias("keeper"))
    templates = alike.join(templates.where(f"docs >= {least_docs}"), "leaf").select("line", "keeper")

    templates = written(templates)
    others = variants.join(templates, "line", "left_anti")
    templates = written(templates.union(_families(others, held, least_docs)))

    own = counted.where(f"docs >= {least_docs}").select("line", "keeper").join(templates, "line", "left_anti")
    recurring = written(templates.union(own))
    dropped = lines.join(broadcast_if_small(recurring), "line").where("doc != keeper").select("doc", "line_no", "size", "keeper")
    dropped = _without_copies(written(dropped.distinct()), lines)
    few = counted.where(f"docs between 2 and {least_docs - 1}").select("line", "keeper").join(recurring, "line", "left_anti")
    passages = written(_repeated_passages(texts, lines, few))
    return dropped.union(lines.join(broadcast_if_small(passages), ["line", "doc"]).select("doc", "line_no"))


def drop_recurring_lines(docs: DataFrame, text: str = "text", least_docs: int = LEAST_DOCS) -> DataFrame:
    """All documents and columns, with `text` freed of recurring lines and `n_dropped`, the number of lines dropped.

    A line recurs if `least_docs` documents of different text hold its template,
    or two that are no near copies if it is long, so copies of a whole document
    count once and stay as they are among themselves. Of each template one document keeps its lines. Blank lines stay.
    Null and empty texts stay as they are; a column `n_dropped` is replaced.
    """
    keyed = docs.drop("n_dropped").withColumn("__doc", F.xxhash64(f"`{text}`"))
    texts = keyed.where(F.length(f"`{text}`") > 0).select(F.col("__doc").alias("doc"), F.col(f"`{text}`").alias("text"))
    dropped = recurring_lines(texts, least_docs).groupBy("doc").agg(F.collect_set("line_no").alias("__dropped"))
    joined = keyed.join(dropped.withColumnRenamed("doc", "__doc"), "__doc", "left")
    lines = F.split(f"`{text}`", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__dropped")
    rest = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    columns = [
        F.when(F.col("__dropped").isNull(), F.col(f"`{c}`")).otherwise(rest).alias(c) if c == text else F.col(f"`{c}`")
        for c in keyed.columns
        if c != "__doc"
    ]
    n_dropped = F.when(F.col("__dropped").isNull(), 0).otherwise(F.size("__dropped")).cast("bigint")
    return joined.select(*columns, n_dropped.alias("n_dropped"))
