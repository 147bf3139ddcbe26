"""Secrets in texts, found through a trigram index.

Each rule is a regular expression. From it a Boolean query over trigrams is
derived that every match must satisfy. Each batch of texts is a segment with
an inverted index, built in one pass, from the rules' trigrams to the texts that
hold them; a rule's query intersects and unites those postings, and only the
texts it leaves are searched with the expression. A rule without mandatory trigrams, such as a run of
hexadecimal digits, is searched for in every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as ops  # the standard library's parse trees of expressions
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cnvwatch.llm.batches import map_columns


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, the least length of the secret part and the group that is that part."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: Reported for every text.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Formats of keys that services and tools issue.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("git_token", r"gh[oprsu]_[A-Za-z0-9]{36,255}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,250}"),
    # A match can't start within a row of its own characters, which would be searched from each of them.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
    Rule("url_login", r"://[^\s/:@]++:[^\s/:@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES
#: More alternatives than this in one stretch of an expression are cut there, which only weakens the query.
MOST_STRINGS = 32
#: Bytes of a text that are indexed at a time.
STRETCH = 1 << 20

# A query is True (every text), a trigram, or ("and" | "or", parts).


def _join(kind: str, parts: list):
    parts = list(dict.fromkeys(parts))
    if kind == "and":
        parts = [p for p in parts if p is not True]
        return True if not parts else parts[0] if len(parts) == 1 else ("and", tuple(parts))
    return True if not parts or True in parts else parts[0] if len(parts) == 1 else ("or", tuple(parts))


def _of_strings(strings: set[str]):
    """The query that a text holding one of the strings satisfies."""
    return _join("or", [_join("and", [s[i : i + 3].encode() for i in range(len(s) - 2)]) for s in sorted(strings)])


def _characters(members: list) -> set[str] | None:
    found: set[str] = set()
    for op, value in members:
        if op is ops.LITERAL:
            found.add(chr(value).lower())
        elif op is ops.RANGE and value[1] - value[0] < 4:
            found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
        else:
            return None
    return found if len(found) <= 4 else None


def _derive(tree) -> tuple[set[str] | None, object]:
    """The strings that a part of an expression matches, if few, and the query that its matches satisfy."""
    queries, run, exact = [], {""}, True

    def cut() -> None:
        nonlocal run, exact
        queries.append(_of_strings(run))
        run, exact = {""}, False

    for op, value in tree:
        strings, query = None, True
        if op is ops.LITERAL:
            strings = {chr(value).lower()}
        elif op is ops.IN:
            strings = _characters(value)
        elif op is ops.SUBPATTERN:
            strings, query = _derive(value[-1])
        elif op is ops.BRANCH:
            parts = [_derive(branch) for branch in value[1]]
            if all(s is not None for s, _ in parts):
                strings = set().union(*(s for s, _ in parts))
            query = _join("or", [q for _, q in parts])
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
            least, most, part = value
            inner, inner_query = _derive(part)
            if inner is not None and (least, most) == (0, 1):
                strings = inner | {""}
            query = inner_query if least else True
        elif op is ops.AT:
            continue
        if strings is None or len(run) * len(strings) > MOST_STRINGS:
            cut()
            queries.append(query)
        else:
            run = {a + b for a in run for b in strings}
    if exact:
        return run, _of_strings(run)
    cut()
    return None, _join("and", queries)


def trigram_query(pattern: str):
    """The Boolean query over lower-case trigrams that every text with a match satisfies."""
    return _derive(_parser.parse(pattern))[1]


def trigrams_of(query) -> set[bytes]:
    """All trigrams that a query names."""
    if isinstance(query, tuple):
        return set().union(*map(trigrams_of, query[1]))
    return set() if query is True else {query}


class Trigrams:
    """The trigrams to index, and which of all numbers of three bytes are theirs."""

    def __init__(self, trigrams: set[bytes]) -> None:
        self.numbers = {t: int.from_bytes(t, "little") for t in trigrams}
        self.wanted = np.zeros(1 << 24, bool)
        self.wanted[list(self.numbers.values())] = True

    def held(self, text: bytes) -> set[int]:
        """Numbers of the wanted trigrams that the text holds."""
        found: set[int] = set()
        codes = np.frombuffer(text, "uint8")
        for at in range(0, len(codes) - 2, STRETCH):
            part = codes[at : at + STRETCH + 2].astype("int32")
            numbers = part[:-2] | part[1:-1] << 8 | part[2:] << 16
            found.update(numbers[self.wanted[numbers]].tolist())
        return found


class TrigramIndex:
    """Postings of one segment: for each wanted trigram, the numbers of the texts that hold it."""

    def __init__(self, texts: list[str | None], trigrams: Trigrams) -> None:
        self.size, self.trigrams = len(texts), trigrams
        self.postings: dict[int, set[int]] = {}
        for i, text in enumerate(texts):
            for number in trigrams.held((text or "").encode().lower()):
                self.postings.setdefault(number, set()).add(i)

    def search(self, query) -> set[int] | range:
        """The texts that satisfy a query."""
        if query is True:
            return range(self.size)
        if isinstance(query, bytes):
            return self.postings.get(self.trigrams.numbers[query], set())
        found = [set(self.search(part)) for part in query[1]]
        return set.intersection(*found) if query[0] == "and" else set.union(*found)


def find_secrets(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The `keep` columns of every document with `secrets`, the spans that the rules find in its whole text.

    A span has kind, start and end in code points, end exclusive; spans are in
    order of start, then of the rules. Matches of one rule do not overlap, those
    of different rules may. Null and empty texts have none. Repeated rows are
    repeated; other columns are left out.
    """

    def start():
        plans = [(rank, rule, rule.compiled(), trigram_query(rule.pattern)) for rank, rule in enumerate(rules)]
        trigrams = Trigrams(set().union(*(trigrams_of(query) for *_, query in plans)))

        def apply(texts):
            index = TrigramIndex(texts, trigrams)
            found: list[list] = [[] for _ in texts]
            for rank, rule, pattern, query in plans:
                for i in index.search(query):
                    for m in pattern.finditer(texts[i] or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[i].append((m.start(), rank, m.end(), rule.kind))
            return [([{"kind": k, "start": a, "end": b} for a, _, b, k in sorted(spans)],) for spans in found]

        return apply

    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    results = {"secrets": ("array<struct<kind:string,start:bigint,end:bigint>>", pa.list_(span))}
    return map_columns(docs, [text], list(keep), results, start)
