"""Finding licence terms in documents.

An Aho-Corasick automaton finds notice phrases and licence identifier tags in one pass
over a text. The expression after a tag (``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``)
is parsed by the shunting-yard method.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rostersync.llm.text import documents

#: Phrases that are counted and placed, with their labels.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Phrases that name one licence, with its identifier.
NAMED_LICENCES = {
    "mit license": "mit",
    "apache license version 2 0": "apache-2.0",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "mozilla public license": "mpl-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl-3.0",
    "gnu affero general public license": "agpl-3.0",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by nd 4 0": "cc-by-nd-4.0",
    "cc0": "cc0-1.0",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"

#: How far a licence restricts reuse, by the start of its identifier: 0 not at all, 1 fully.
RESTRICTION = {
    "cc0": 0.0,
    "public-domain": 0.0,
    "unlicense": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "apache": 0.1,
    "cc-by": 0.2,
    "mpl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "reserved": 1.0,
}
UNKNOWN_RESTRICTION = 1.0
#: What is left of a licence's restriction under an exception.
EXCEPTION = 0.5

_NO_WORD = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_TO_WORDS = bytes.maketrans(_NO_WORD, b" " * len(_NO_WORD))
_TAG_END = re.compile(r"spdx-license-identifier:", re.IGNORECASE)
_PART = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}
_REPORT = (
    "n_words long, n_notices long, first_word long, last_word long, "
    "notices array<string>, labels array<string>, restriction double"
)


def to_postfix(expression: str) -> list[str]:
    """A licence expression in postfix order, in lower case. ``with`` binds closest, then
    ``and``, then ``or``. Raises ValueError where it is malformed."""
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression.lower()):
        if operand_next != (token == "(" or token not in _BINDING and token != ")"):
            raise ValueError(f"{token!r} is out of place in {expression!r}")
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                raise ValueError(f"unopened bracket in {expression!r}")
            waiting.pop()
        elif token in _BINDING:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            output.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        raise ValueError(f"{expression!r} isn't complete")
    return output + waiting[::-1]


def expression_at(text: str, start: int) -> str:
    """The longest well-formed licence expression at ``start``; empty if there is none.

    It ends before the first token that can't continue it, such as the end of a comment or
    prose. After an operator in lower case, a plain word that is no known licence is prose.
    """
    at = end = start
    depth, operand_next, operator = 0, True, ""
    while part := _PART.match(text, at):
        token, at = part[1], part.end()
        word = token.lower()
        if operand_next != (token == "(" or word not in _BINDING and token != ")"):
            break
        if token == "(":
            depth += 1
        elif token == ")":
            depth -= 1
        elif word in _BINDING:
            operand_next, operator = True, token
        elif operator.islower() and word.isalpha() and not word.startswith(tuple(RESTRICTION)):
            break
        else:
            operand_next = False
        if depth < 0:
            break
        if not depth and not operand_next:
            end = at
    return text[start:end]


def licence_restriction(licence: str) -> float:
    known = [start for start in RESTRICTION if licence.startswith(start)]
    return RESTRICTION[max(known, key=len)] if known else UNKNOWN_RESTRICTION


def restriction(postfix: list[str]) -> float:
    """How far an expression restricts reuse: with ``or`` the user picks the freest side, with
    ``and`` both sides hold, ``with`` loosens a licence by an exception."""
    values: list[float] = []
    for token in postfix:
        if token in _BINDING:
            right, left = values.pop(), values.pop()
            values.append({"or": min(left, right), "and": max(left, right), "with": left * EXCEPTION}[token])
        else:
            values.append(licence_restriction(token))
    return values[0]


def licences_in(postfix: list[str]) -> set[str]:
    """The licences that an expression names, without its exceptions."""
    return {t for t, after in zip(postfix, [*postfix[1:], ""]) if t not in _BINDING and after != "with"}


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {*NOTICES, *NAMED_LICENCES, TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> tuple:
    """The licence terms of one text, in the order of the report's columns."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").lower().translate(_TO_WORDS).split()
    joined = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    places, notices, named, labels, limits = [], set(), set(), set(), [0.0]
    tagged, spaces, seen = False, 0, 0
    for end, phrase in _automaton().iter(joined):
        spaces += joined.count(" ", seen, end)
        seen = end
        if phrase in NOTICES:
            places.append(spaces - 1 - phrase.count(" "))
            notices.add(NOTICES[phrase])
        elif phrase in NAMED_LICENCES:
            named.add(NAMED_LICENCES[phrase])
        else:
            tagged = True
    if tagged:
        for tag in _TAG_END.finditer(text):
            try:
                parsed = to_postfix(expression_at(text, tag.end()))
            except ValueError:
                labels.add("malformed")
            else:
                labels |= licences_in(parsed)
                limits.append(restriction(parsed))
    limits += map(licence_restriction, notices | named)
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        sorted(notices),
        sorted(notices | named | labels),
        max(limits),
    )


def _report(texts: pd.Series) -> pd.DataFrame:
    rows = pd.DataFrame([scan(t) for t in texts], columns=re.findall(r"(\w+) [a-z<>]+(?:, |$)", _REPORT))
    return rows.astype({"first_word": "Int64", "last_word": "Int64"})


def licence_terms(text: Column) -> Column:
    """The licence terms of a text as a struct.

    ``n_words``; ``n_notices``, ``first_word`` and ``last_word``: how many notice phrases
    there are and where the first and the last of them start (NULL without any);
    ``notices``: their labels; ``labels``: those and the licences named; ``restriction``:
    how far the strictest of the terms limits reuse, from 0 (no terms, or none that limit it)
    to 1. A tag without a well-formed expression has the label ``malformed``. A NULL text is empty.
    """
    return pandas_udf(_report, _REPORT)(text)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence terms found in every document."""
    found = documents(spark, data_dir).select("doc_id", licence_terms(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.col("found.n_notices").alias("n_base"),
        "found.first_word",
        "found.last_word",
        F.array_join("found.notices", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"),
        F.col("found.restriction").alias("score"),
    )
