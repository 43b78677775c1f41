"""Language identification by rank-order profiles of letter n-grams.

A profile lists the most frequent 1- to 3-grams of a language's texts. A
document's own list is compared with each profile: an n-gram costs the
distance between its two ranks, or the full profile length where the profile
lacks it. The language with the smallest sum wins, ties by name.

Texts are read whole, in lower case; anything but letters separates words, and
n-grams do not reach across words. Null texts, texts without letters and all
texts when nothing was learned get ``und`` with score 0. The score is 1 minus
the sum over its largest possible value.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patternlab.llm.arrays import map_texts, text_slices

PROFILE = 300
LEAST = 0.7
UNKNOWN = "und"
_FLUSH = 500_000
_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@lru_cache(1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(text: str) -> np.ndarray:
    """Codes of all letter 1- to 3-grams, word ends counting as a sign in the outer places."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes[~_is_letter()[codes]] = 0
    codes = codes[(codes > 0) | np.concatenate(([True], codes[:-1] > 0))]
    if len(codes) < 3:
        return codes[codes > 0]
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    pairs = (codes[:-1] << 21) | codes[1:]
    return np.concatenate((codes[codes > 0], pairs, ((a << 42) | (b << 21) | c)[b > 0]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, n`` for rows ``lang, text``, summed within the task."""
    sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush():
        for lang, (codes, n) in sums.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(codes), pa.string()), "gram": codes, "n": n})
        sums.clear()

    for batch in batches:
        langs, texts = batch.column(0), batch.column(1)
        for a, b in text_slices(texts):
            by: dict[str, list[str]] = {}
            for lang, text in zip(langs[a:b].to_pylist(), texts[a:b].to_pylist()):
                by.setdefault(lang, []).append(text)
            for lang, own in by.items():
                codes, n = np.unique(grams(" ".join(own)), return_counts=True)
                if lang in sums:
                    codes, place = np.unique(np.concatenate((sums[lang][0], codes)), return_inverse=True)
                    n = np.bincount(place, np.concatenate((sums[lang][1], n))).astype(np.int64)
                sums[lang] = codes, n
        if sum(len(c) for c, _ in sums.values()) > _FLUSH:
            yield from flush()
    yield from flush()


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", length: int = PROFILE) -> dict[str, list[int]]:
    """Each language's ``length`` most frequent n-grams over all rows with text and language.

    The result holds ``length`` numbers for each language name, whatever the size of ``docs``.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = rows.mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= length).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def detect(text: Column, profiles: dict[str, list[int]], length: int = PROFILE) -> Column:
    """A struct ``lang, score`` for each whole text."""
    langs = sorted(profiles)
    known = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
    ranks = np.full((len(known), len(langs)), -1, np.int32)
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def one(text: str) -> tuple[str, float]:
        codes, n = np.unique(grams(text), return_counts=True)
        if not len(codes) or not langs:
            return UNKNOWN, 0.0
        top = codes[np.argsort(-n, kind="stable")[:length]]
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        found = np.flatnonzero(known[at] == top)
        theirs = ranks[at[found]]
        cost = np.where(theirs >= 0, np.abs(theirs - found[:, None]), length).sum(axis=0) + length * (len(top) - len(found))
        best = int(np.argmin(cost))
        return langs[best], max(0.0, 1.0 - float(cost[best]) / (length * len(top)))

    def many(texts: list[str]) -> pa.Array:
        pairs = [one(t) for t in texts]
        return pa.StructArray.from_arrays([pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.float64())], ["lang", "score"])

    @F.arrow_udf("struct<lang:string,score:double>")
    def detected(texts: pa.Array) -> pa.Array:
        return map_texts(texts, many, _RESULT)

    return detected(text)


def identify(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``key, lang_pred, score`` for all ``docs``, learned from ``training``."""
    found = docs.select(key, detect(F.col(text), learn_profiles(training, text, lang)).alias("_found"))
    return found.select(key, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))


def least_scores(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", lang: str = "lang") -> dict[str, float]:
    """The score below which a text isn't in the language: ``LEAST`` of what nearly all labelled texts of it reach."""
    found = docs.where(F.col(lang).isNotNull()).select(detect(F.col(text), profiles).alias("found"))
    reached = found.groupBy("found.lang").agg(F.percentile_approx("found.score", F.lit(0.001), F.lit(10_000)).alias("score"))
    # Filtered here, because Spark would take a filter to the texts and detect every language twice.
    return {r["lang"]: LEAST * r["score"] for r in reached.collect() if r["lang"] != UNKNOWN}


def drop_unknown(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without those in none of the languages that ``lang`` names: no letters, or too few of a language's n-grams.

    Without any labelled text, all documents go.
    """
    profiles = learn_profiles(docs, text, lang)
    least = least_scores(docs, profiles, text, lang)
    if not least:
        return docs.where(F.lit(False))
    found = detect(F.col(text), profiles)
    bounds = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    return docs.where(found["score"] >= F.try_element_at(bounds, found["lang"]))
