"""Compressing vectors to a few bytes each, with whole-number arithmetic throughout.

A vector is cut into parts, and each part is replaced by the index of the nearest entry in
that part's codebook. Components become integers first, and distances and means are exact,
so every run gives the same codes, however the rows are spread over tasks.

Distances need the dot products of all parts with all entries. Matrix products are fast for
floats only, so integers are broken into limbs small enough for an exact result, and the
products are put together again as integers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.operators.sizing import bounded_broadcast
from rostersync.sources import read_table
from rostersync.sources.store import shared_work_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Steps per unit: a component x becomes the integer floor(SCALE * x).
SCALE = 4096


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as digits to the base 2**bits, lowest first; the last one carries the sign."""
    limbs = []
    while len(values) and max(-int(values.min()), int(values.max())) > 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``left`` with all rows of ``right``, both int64.

    Sums of products of two limbs stay within 2**53, up to which a float64 holds every integer.
    """
    width = left.shape[1]
    bits = (53 - math.ceil(math.log2(max(width, 1)))) // 2
    products = np.zeros((len(left), len(right)), np.int64)
    high = _limbs(right, bits)
    for i, a in enumerate(_limbs(left, bits)):
        for j, b in enumerate(high):
            products += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return products


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for every row of ``parts`` (the first of equals), and the squared distance."""
    distances = (entries**2).sum(axis=1) - 2 * exact_products(parts, entries)
    codes = distances.argmin(axis=1)
    return codes, distances[np.arange(len(parts)), codes] + (parts**2).sum(axis=1)


def largest_component(length: int) -> float:
    """Up to this size, the squared distance of two vectors of ``length`` components fits in 64 bits."""
    return math.isqrt((1 << 61) // max(length, 1)) // SCALE - 1


@dataclass(frozen=True)
class Codebooks:
    """``entries`` has the axes part, entry and position in the part."""

    entries: np.ndarray

    @property
    def length(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def parts(self, vectors: pa.Array) -> np.ndarray:
        """Lists of numbers as integers, with the axes vector, part and position."""
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        whole = np.floor(values * SCALE).astype(np.int64)
        return whole.reshape(len(vectors), self.entries.shape[0], self.entries.shape[2])

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vectors: DataFrame, parts: int = PARTS) -> tuple[DataFrame, int]:
    """The rows whose ``embedding`` can be coded, and the length that these vectors share.

    A vector that is NULL, or holds NULL, a non-finite component or one beyond
    ``largest_component``, is left out; so is one of another length than most.
    """
    vectors = vectors.where(F.size("embedding") > 0)
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = most.length if most else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    # NaN is larger than any number here.
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= largest_component(length), F.lit(False)))
    return vectors.where((F.size("embedding") == length) & fits), length


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for the usable ``vectors`` (``vec_id``, ``embedding``), learnt from all of them.

    They start as the vectors with the smallest ids; with fewer vectors than ``entries`` there
    are fewer entries. In each round every entry moves to the mean of the parts nearest to it,
    rounded down. An entry that no part is nearest to stays.
    """
    vectors, length = usable(vectors.select("vec_id", "embedding"), parts)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    books = Codebooks(np.zeros((parts, len(first), length // parts), np.int64))
    start = pa.array([r.embedding for r in first], pa.list_(pa.float64()))
    books = Codebooks(books.parts(start).transpose(1, 0, 2))
    for _ in range(rounds if first else 0):
        sums = vectors.select("embedding").mapInArrow(_sums(books), "at long, total long, n long")
        rows = sums.groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect()
        moved = books.entries.copy()
        for at, total, n in rows:
            moved.flat[at] = total // n
        books = Codebooks(moved)
    return books


def _sums(books: Codebooks):
    """Per component of the codebooks: sum and number of the parts nearest to its entry."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(books.entries.shape, np.int64)
        n = np.zeros(books.entries.shape, np.int64)
        for batch in batches:
            vectors = books.parts(batch.column("embedding"))
            for part, entries in enumerate(books.entries):
                codes, _ = nearest(vectors[:, part], entries)
                np.add.at(total[part], codes, vectors[:, part])
                n[part] += np.bincount(codes, minlength=len(entries))[:, None]
        yield pa.RecordBatch.from_pydict({"at": np.arange(n.size), "total": total.ravel(), "n": n.ravel()})

    return sums


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """The usable ``vectors`` (``vec_id``, ``embedding``, ``label``) in short form: ``vec_id``,
    ``label``, ``codes`` (one byte a part, so at most 256 entries) and ``error`` (squared distance
    between vector and code, in steps)."""
    vectors, _ = usable(vectors.select("vec_id", "label", "embedding"), len(books.entries))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = books.parts(batch.column("embedding"))
            found = [nearest(parts[:, part], entries) for part, entries in enumerate(books.entries)]
            codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    pa.array([row.tobytes() for row in codes], pa.binary()),
                    pa.array(sum(errors for _, errors in found)),
                ],
                ["vec_id", "label", "codes", "error"],
            )

    kinds = {field.name: field.dataType.simpleString() for field in vectors.schema}
    return vectors.mapInArrow(encoded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, codes binary, error long")


def decode(coded: DataFrame, books: Codebooks) -> DataFrame:
    """Vectors near the encoded ones: ``vec_id`` and ``embedding``."""
    middle = ((books.entries + 0.5) / SCALE).astype(np.float32)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, len(middle))
            vectors = middle[np.arange(len(middle)), codes].reshape(len(codes), books.length)
            lists = pa.array(list(vectors), pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists], ["vec_id", "embedding"])

    kind = coded.schema["vec_id"].dataType.simpleString()
    return coded.select("vec_id", "codes").mapInArrow(decoded, f"vec_id {kind}, embedding array<float>")


def coding_errors(vectors: DataFrame) -> DataFrame:
    """Every usable vector's code in hex digits, its error, and the error summed over its label.

    Vectors without a label count as one label. Repeated rows are each answered.
    """
    shared_work_dir(vectors.sparkSession)
    books = fit_codebooks(vectors)
    coded = encode(vectors, books).checkpoint()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"),
    )


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``embeddings``, 64 components each, in 8 bytes a vector."""
    return coding_errors(read_table(spark, data_dir, "embeddings"))
