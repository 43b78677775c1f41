"""Link texts that share most of their five-word shingles.

Two texts are linked when the Jaccard similarity of their sets of shingles
(five words in lower case; all words of a shorter text) is at least 0.8.

1. Each text gets ``HASHES`` MinHash values and a digest; texts of equal words
   form one class, and only its first document goes on.
2. Classes that agree in one of ``HASHES / ROWS`` bands are candidates. Their
   values are compared in steps of ``STEP``; a pair is dropped as soon as the
   probability that it reaches the threshold, given the agreement so far and a
   uniform prior, is below ``TOLERANCE``. What remains ties texts to families.
3. Within families, all pairs are compared exactly by their shingles.

A pair at exactly 0.8 is missed by all bands with a probability of 2 in a
million. Null texts and texts without words have no shingles, no links and a class of
their own.
Ties and repeated rows: a class is named by its smallest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.llm.arrays import mix64, text_slices
from patternlab.llm.groups import cells, components, in_cells, pairs_of, smallest_linked

WORDS = 5
SIMILARITY = 0.8
HASHES = 100
ROWS = 4
STEP = 20
TOLERANCE = 1e-4
SIGNED_BLOCK = 1000
TEXT_BLOCK = 400
_BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(5)
    a, b = random.integers(0, 1 << 63, (2, HASHES), np.int64).view(np.uint64)
    return a | np.uint64(1), b


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(2 * n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers


def shingles(words: list[str]) -> np.ndarray:
    """Distinct 64-bit hashes of each ``WORDS`` words in a row, sorted."""
    if not words:
        return np.zeros(0, np.uint64)
    signs = np.frombuffer(" ".join(words).encode("utf-8", "surrogatepass"), np.uint8)
    power, inverse = _power_tables(len(signs) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((signs + np.uint64(1)) * power[: len(signs)])))
    blanks = np.flatnonzero(signs == 32)
    starts, ends = np.concatenate(([0], blanks + 1)), np.concatenate((blanks, [len(signs)]))
    size = min(WORDS, len(starts))
    starts, ends = starts[: len(starts) - size + 1], ends[size - 1 :]
    return np.unique(mix64((sums[ends] - sums[starts]) * inverse[starts]))


def _minhash(own: np.ndarray) -> np.ndarray:
    a, b = _multipliers()
    least = np.full(HASHES, 0xFFFFFFFF, np.uint64)
    for k in range(0, len(own), 4096):
        values = own[k : k + 4096, None] * a
        values += b
        np.minimum(least, values.min(axis=0) >> np.uint64(32), out=least)
    return least.astype("<u4")


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, digest, signature, bands`` for rows ``id, text``; the others are null for texts without words."""
    salt = np.arange(HASHES // ROWS, dtype=np.uint64)
    for batch in batches:
        for start, stop in text_slices(batch.column(1)):
            ids, digests, signatures, bands = [], [], [], []
            for key, text in zip(batch.column(0)[start:stop].to_pylist(), batch.column(1)[start:stop].to_pylist()):
                words = (text or "").lower().split()
                ids.append(key)
                if not words:
                    digests.append(None)
                    signatures.append(None)
                    bands.append(None)
                    continue
                signature = _minhash(shingles(words))
                key_of = salt
                for column in signature.reshape(-1, ROWS).T:
                    key_of = mix64(key_of * np.uint64(_BASE) + column)
                digests.append(hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest())
                signatures.append(signature.tobytes())
                bands.append(key_of.view(np.int64))
            yield pa.record_batch({
                "id": pa.array(ids, pa.int64()), "digest": pa.array(digests, pa.binary()),
                "signature": pa.array(signatures, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64())),
            })


@lru_cache(8)
def least_matches(hashes: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values of ``hashes`` that leave the pair a chance of ``tolerance`` to reach ``similarity``."""
    chance = 0.0
    for matches in range(hashes + 1):
        chance += comb(hashes + 1, matches) * similarity**matches * (1 - similarity) ** (hashes + 1 - matches)
        if chance >= tolerance:
            return matches
    return hashes


def _likely(cell: pa.Table) -> dict:
    """Ties between texts of a cell whose pairs survive the step-by-step comparison."""
    ids = cell.column("id").to_numpy()
    values = np.frombuffer(b"".join(cell.column("signature").to_pylist()), "<u4").reshape(len(ids), HASHES)
    a, b = pairs_of(cell.column("side").to_numpy())
    matches = np.zeros(len(a), np.int16)
    for done in range(0, HASHES, STEP):
        matches += (values[a, done : done + STEP] == values[b, done : done + STEP]).sum(axis=1, dtype=np.int16)
        alive = matches >= least_matches(done + STEP)
        a, b, matches = a[alive], b[alive], matches[alive]
    low = smallest_linked(ids, a, b)
    return {"a": ids[low < ids], "b": low[low < ids]}


def _similar(cell: pa.Table) -> dict:
    """Links of each text of a cell to the others, counted in documents, and the smallest text they lead to."""
    ids, side, copies = (cell.column(c).to_numpy() for c in ("id", "side", "copies"))
    sets = [shingles(t.lower().split()) for t in cell.column("text").to_pylist()]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1  # others are in no intersection
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)  # counts stay far below 2**24
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[rows[a:b], column[a:b] - start] = 1
        both += part @ part.T
    linked = both >= SIMILARITY * (sizes[:, None] + sizes - both) - 1e-6
    np.fill_diagonal(linked, False)
    if side[0] >= 0:
        linked &= side[:, None] != side
    low = smallest_linked(ids, *np.nonzero(linked))
    return {"id": ids, "links": (linked @ copies).astype(np.int64), "low": low}


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_links, class_id, kept`` for every document.

    ``n_links`` counts the other documents linked directly, equal ones included;
    ``class_id`` is the smallest id reachable over links; ``kept`` marks it.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = workspace.write_table(
        rows.mapInArrow(_signed, "id long, digest binary, signature binary, bands array<long>"), "text_signatures"
    )
    classes = workspace.write_table(
        signed.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "text_classes"
    )
    texts = signed.join(classes.select(F.col("first").alias("id"), "copies"), "id").dropDuplicates(["id"])
    texts = workspace.write_table(texts.select("id", "copies", "signature", "bands"), "distinct_texts")

    met = cells(texts.select("id", F.explode("bands").alias("band")), ["band"], "id", SIGNED_BLOCK)
    ties = in_cells(met.join(texts.select("id", "signature"), "id"), ["id", "signature"], _likely, "a long, b long")
    families = workspace.write_table(components(ties), "text_families")

    met = cells(families, ["component"], "id", TEXT_BLOCK).join(texts.select("id", "copies"), "id").join(rows, "id")
    found = workspace.write_table(in_cells(met, ["id", "copies", "text"], _similar, "id long, links long, low long"), "text_links")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))

    first = F.col("first")
    by_text = classes.join(linked, first == linked["id"], "left").drop("id")
    by_text = by_text.join(joined, first == joined["id"], "left").select(
        "digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", first).alias("class_id")
    )
    return signed.join(by_text, "digest", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("class_id", "id").alias("class_id")
    ).withColumn("kept", F.col(key) == F.col("class_id"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class, the one of the smallest id; rows that repeat an id share its fate."""
    dropped = near_copies(docs, key, text).where("not kept").select(F.col(key).alias("_dropped"))
    return docs.join(dropped, F.col(key) == F.col("_dropped"), "left_anti")
