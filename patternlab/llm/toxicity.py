"""Score toxic texts with boosted trees over a few dense features.

A lexicon of words and word beginnings is learned from labelled documents: those
found far more often in toxic ones. Every text then gets the density and number
of lexicon words, how many stand near a second-person word, and its rates of
capitals, of exclamation and question marks, and of words with signs or digits
inside letters, which are also read with those signs replaced. Gradient-boosted
trees learn from the features, and an isotonic regression on labelled documents
that the trees did not see turns their output into a probability.

At most ``LABELLED`` labelled documents are used to learn, those of the
smallest hashes; every document is scored, by its whole text. Null texts score
like empty ones. With one class of labels only, its share is everyone's score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, log1p

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patternlab import workspace
from patternlab.llm.arrays import map_texts

LABELLED = 20_000
LEXICON = 500
LEAST_DOCUMENTS = 5
LEAST_RATIO = 10.0
STEMS = (7, 6, 5)
NEAR = 5
#: "You" and "your" in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu toi te ton ta tes vous votre vos du dich dir dein deine deiner ihr euch euer tú ti tus usted ustedes vosotros".split()
)
#: Signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
FEATURES = ("density", "hits", "kinds", "weight", "near_you", "capitals", "marks", "disguised", "length")
_TOKEN = re.compile(r"[^\W_](?:[^\W_]|[@$!*](?=[^\W_]))*")
_CAPITAL = re.compile("[A-ZÀ-ÖØ-Þ]")
_RESULT = pa.struct([(f, pa.float64()) for f in FEATURES])


def _plain(word: str) -> str:
    return word if word.isalpha() else word.translate(DISGUISE).replace("*", "")


def _entries(text: str) -> set[str]:
    """Words and word beginnings (marked by ``~``) of a text."""
    words = {_plain(w) for w in set(_TOKEN.findall(text.lower()))}
    return words | {w[:n] + "~" for n in STEMS for w in words if len(w) > n}


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``entry, docs, toxic`` for rows ``text, toxic``, summed by batch."""
    for batch in batches:
        docs, toxic = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = _entries(text or "")
            docs.update(found)
            if label:
                toxic.update(found)
        yield pa.record_batch({"entry": pa.array(docs, pa.string()), "docs": pa.array(docs.values(), pa.int64()), "toxic": pa.array([toxic[e] for e in docs], pa.int64())})


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """The ``LEXICON`` entries most typical of toxic texts, with the logarithm of their odds ratio."""
    total, toxic = labelled.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return {}
    counts = labelled.select("text", "toxic").mapInArrow(_counted, "entry string, docs long, toxic long")
    counts = counts.groupBy("entry").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    share = toxic / total
    ratio = (F.col("toxic") + 0.5) / (F.col("docs") - F.col("toxic") + 0.5) * ((1 - share) / share)
    # A chance of about 1 in 1000 that a neutral entry gets there, at any number of documents.
    sure = F.col("toxic") - F.col("docs") * share > 3 * F.sqrt(F.col("docs") * share * (1 - share)) + 1
    best = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO) & sure).orderBy(F.desc(ratio * F.sqrt("toxic")), "entry")
    return {r["entry"]: log(r["ratio"]) for r in best.select("entry", ratio.alias("ratio")).limit(LEXICON).collect()}


def features(text: Column, lexicon: dict[str, float]) -> Column:
    """A struct of ``FEATURES`` for each whole text."""
    def weight(word: str) -> float:
        return lexicon.get(word) or max((lexicon.get(word[:n] + "~", 0.0) for n in STEMS if len(word) > n), default=0.0)

    known: dict[str, float] = {}

    def one(text: str) -> tuple[float, ...]:
        words = _TOKEN.findall(text.lower())
        for w in set(words).difference(known):
            known[w] = weight(_plain(w))
        hits = [k for k, w in enumerate(words) if known[w]]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - NEAR) : k + NEAR + 1]) for k in hits)
        signs, n = max(1, len(text)), max(1, len(words))
        odd = 0 if text.isascii() and text.isalpha() else sum(not w.isalpha() and not w.isdigit() for w in words)
        capitals = len(_CAPITAL.findall(text))
        return (len(hits) / n, float(len(hits)), float(len({words[k] for k in hits})), sum(known[words[k]] for k in hits) / n,
                near / n, capitals / signs, (text.count("!") + text.count("?")) / signs, odd / n, log1p(n))

    def many(texts: list[str]) -> pa.Array:
        if len(known) > 300_000:
            known.clear()
        rows = [one(t) for t in texts]
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in zip(*rows)], list(FEATURES))

    @F.arrow_udf(f"struct<{','.join(f'{f}:double' for f in FEATURES)}>")
    def measured(texts: pa.Array) -> pa.Array:
        return map_texts(texts, many, _RESULT)

    return measured(text)


def toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """``key, score, predicted`` for every document, learned from ``labels`` (``key, label``) only."""
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("toxic")).dropna().groupBy("_key").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("_key"), "_key").limit(LABELLED)  # bounded, so it may be broadcast
    own = docs.select(F.col(key).alias("_id"), F.col(text).alias("text"))
    labelled = workspace.write_table(own.join(F.broadcast(sample), F.col("_id") == F.col("_key")).select("_id", "text", "toxic"), "labelled_texts")
    lexicon = learn_lexicon(labelled)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def measured(rows: DataFrame, *others: str) -> DataFrame:
        table = rows.select(*others, features(F.col("text"), lexicon).alias("f")).select(*others, "f.*")
        return workspace.write_table(table, "text_features")

    scored = measured(own, "_id")
    learned = vectors.transform(measured(labelled, "_id", "toxic"))
    share = learned.agg(F.avg("toxic")).first()[0] or 0.0
    if 0 < share < 1:
        held = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(4)) == 0
        trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=4, seed=3).fit(learned.where(~held))
        raw = vector_to_array("probability")[1].alias("raw")
        curve = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(
            trees.transform(learned.where(held)).select(raw, F.col("toxic").cast("double"))
        )
        scored = curve.transform(trees.transform(vectors.transform(scored)).select("_id", raw))
    else:
        scored = scored.withColumn("score", F.lit(float(share)))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score")))
    return scored.select(F.col("_id").alias(key), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
