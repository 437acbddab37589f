"""The hash tree against one built in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from rostersync.llm.manifest import verify_copies

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, tree string, at int"


def _hash(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(leaves: list[str]) -> tuple[str, list[list[tuple]]]:
    """The root, and for each leaf its siblings (before, after) in every level."""
    level, proofs, step = leaves, [[] for _ in leaves], 1
    while len(level) > 1:
        for i, proof in enumerate(proofs):
            at = i // step
            start = at - at % 16
            proof.append((level[start:at], level[at + 1 : start + 16]))
        level = [_hash(*level[i : i + 16]) for i in range(0, len(level), 16)]
        step *= 16
    return level[0], proofs


def _plain(rows: list[tuple]) -> Counter:
    sources = defaultdict(list)
    for doc_id, source, lang, n_chars, text, received, *_ in rows:
        leaf, copy = (_leaf(doc_id, source, lang, n_chars, t) for t in (text, received))
        sources[source].append((doc_id, leaf, copy))
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append(_climb([leaf for _, leaf, _ in sources[name]]))
    root, tops = _climb([subroot for subroot, _ in trees])
    result: Counter = Counter()
    for name, (subroot, proofs), top in zip(names, trees, tops):
        for (doc_id, leaf, node), proof in zip(sources[name], proofs):
            for before, after in proof + top:
                node = _hash(*before, node, *after)
            digest = _hash(*(d for before, after in proof + top for d in before + after))
            result[doc_id, leaf, subroot, root, digest, node, node == root] += 1
    return result


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """A large source, small ones, a run of one, repeated rows and NULLs; every seventh text differs in the copy."""
    sizes = {"large": 600, "run of one": 17, "b": 16, None: 40, "": 2, "é": 1, "z": 1} | {f"s{i}": 1 for i in range(20)}
    rows = []
    for source, size in sizes.items():
        for i in range(size):
            text = None if i == 5 else f"Text {i} ü"
            received = text if len(rows) % 7 else "changed"
            rows.append((len(rows), source, None if i == 3 else "en", i, text, received, "x", 1))
    return rows + [rows[10], rows[10], (None, "b", None, None, None, None, None, None)]


def test_tree_equals_plain_python(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    assert Counter(map(tuple, verify_copies(docs).collect())) == _plain(rows)


def test_one_document_and_none(spark, rows):
    one = spark.createDataFrame(rows[:1], SCHEMA)
    assert Counter(map(tuple, verify_copies(one).collect())) == _plain(rows[:1])
    assert verify_copies(one.limit(0)).count() == 0
