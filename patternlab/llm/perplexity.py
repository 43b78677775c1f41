"""Text quality by a character language model of trusted text.

An interpolated modified Kneser-Ney model of order 4 is counted over all
trusted documents and all their characters. Texts are dealt into blocks of
about ``BLOCK`` characters. Each block gives its distinct n-grams, with their
counts in trusted texts. The counts are summed by n-gram and joined with the
sums of their contexts and with the shorter n-grams, one order after another.
Each block's n-grams are then joined with the probabilities, which go back to
the block and are summed there over each text.

No task holds more than a block and its own n-grams, and an n-gram that every
text has is moved once for each block, not for each text. Texts are compressed
before they are dealt, which takes a third off what the shuffle keeps on disk.

A document is kept if its perplexity lies between a low and a high quantile of
the trusted documents of its language: junk is hard to predict, endless
repetition too easy. Short texts are drawn towards the mean by ``PRIOR`` signs.
The high one comes from one in ``CHECKED`` trusted documents, which the model
doesn't learn from: texts that it has seen are easier to predict than new ones.
A language with few trusted documents says little about its outermost texts, so
its bounds are drawn towards the spread that is usual around a language's
median, as if ``FEW`` more documents had shown that.

Null and empty texts have no perplexity and aren't kept. A null language is one
of its own. Languages without trusted text use the quantiles of all; without
any, every document that has text is kept. Rows that repeat an id are scored
one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patternlab import workspace
from patternlab.llm.arrays import text_slices

BITS = 21  # of a code point
ORDER = 4
BLOCK = 8_000_000
PRIOR = 60
LOW, HIGH = 0.002, 0.99
CHECKED = 5
FEW = 50
_SIGN = (1 << BITS) - 1


@F.arrow_udf(T.BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Each text compressed by itself."""
    return pa.array([pa.compress(t.as_buffer(), "zstd", asbytes=True) for t in texts], pa.binary())


def _unpacked(docs: pa.Table) -> pa.Array:
    """The texts of a block, from ``packed`` and their sizes in ``bytes``."""
    packed, sizes = docs["packed"], docs["bytes"].to_pylist()
    texts = [pa.decompress(t.as_buffer(), n, "zstd", asbytes=True) for t, n in zip(packed, sizes)]
    return pa.array(texts, pa.binary()).cast(pa.string())


def _ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The context and the sign of every n-gram, the first ones after line breaks."""
    signs = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    context = signs[: len(text)]
    for k in range(1, ORDER - 1):
        context = (context << BITS) | signs[k : k + len(text)]
    return context, signs[ORDER - 1 :]


def _summed(context: np.ndarray, sign: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each n-gram once, with the sum of its ``n``."""
    known = np.unique(context)
    codes, place = np.unique((np.searchsorted(known, context) << BITS) | sign, return_inverse=True)
    return known[codes >> BITS], codes & _SIGN, np.bincount(place, n, len(codes)).astype(np.int64)


def _counted(docs: pa.Table, trusted: pa.Table) -> pa.Table:
    """The n-grams of a block's texts, and how often its trusted texts have them."""
    found = (np.zeros(0, np.int64),) * 3
    good = pc.is_in(docs["id"], trusted["id"]).to_numpy().astype(np.int64)
    texts = _unpacked(docs)
    for a, b in text_slices(texts):
        own = [_ngrams(t) for t in texts[a:b].to_pylist()]
        context, sign = map(np.concatenate, zip(*own))
        known = np.unique(context)
        codes = (np.searchsorted(known, context) << BITS | sign) << 1 | np.repeat(good[a:b], [len(c) for c, _ in own])
        codes, times = np.unique(codes, return_counts=True)
        new = known[codes >> (BITS + 1)], (codes >> 1) & _SIGN, times * (codes & 1)
        found = _summed(*map(np.concatenate, zip(found, new)))
    block = np.full(len(found[0]), docs["block"][0].as_py() if len(docs) else 0, np.int64)
    return pa.table({"block": block, "context": found[0], "sign": found[1].astype(np.int32), "n": found[2]})


def _scored(docs: pa.Table, costs: pa.Table) -> pa.Table:
    """The cost of each text of a block, from the costs of the block's n-grams."""
    context, sign, cost = (costs[c].to_numpy() for c in ("context", "sign", "cost"))
    cost = cost.astype(np.float64)
    known = np.unique(context)
    codes = (np.searchsorted(known, context) << BITS) | sign
    order = np.argsort(codes)
    codes, cost = codes[order], cost[order]

    def total(text: str) -> float:
        context, sign = _ngrams(text)
        return float(cost[np.searchsorted(codes, (np.searchsorted(known, context) << BITS) | sign)].sum())

    texts = _unpacked(docs)
    totals = [total(t) if t else 0.0 for a, b in text_slices(texts) for t in texts[a:b].to_pylist()]
    return docs.select(["id", "lang", "length"]).append_column("cost", pa.array(totals, pa.float64()))


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    n1, n2, n3, n4 = (x or 0 for x in counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first())
    if not (n1 and n2 and n3):
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    return tuple(float(np.clip(k - (k + 1) * y * b / a, 0.05, k - 0.05)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def _last(signs: int) -> Column:
    """The last ``signs`` signs of the context."""
    return F.col("context").bitwiseAND((1 << (BITS * signs)) - 1)


def ngram_costs(ngrams: DataFrame) -> DataFrame:
    """``context, sign, cost`` for all ``ngrams``: minus the log-probability, learned from their counts ``n``.

    N-grams with a count of 0 have a cost too, by the shorter ones.
    """
    counts = [workspace.write_table(ngrams.groupBy("context", "sign").agg(F.sum("n").alias("n")), "ngrams")]
    for order in range(ORDER - 1, 0, -1):  # shorter ones count the signs they follow
        counts.insert(0, counts[0].groupBy(_last(order - 1).alias("context"), "sign").agg(F.count_if(F.col("n") > 0).alias("n")))

    n, total = F.col("n"), F.col("total")
    rest, below = F.lit(1.0 / max(1, counts[0].count())), None
    for order, own in enumerate(counts, 1):
        d1, d2, d3 = _discounts(own)
        off = F.when(n == 0, 0.0).when(n == 1, d1).when(n == 2, d2).otherwise(d3)
        sums = own.groupBy("context").agg(F.sum("n").alias("total"), F.sum(off).alias("left"))
        rows = own.join(sums, "context")
        if below is not None:
            rows = rows.withColumn("shorter", _last(order - 2)).join(below, ["shorter", "sign"])
            rest = F.col("p_shorter")
        p = F.when(total > 0, (n - off + F.col("left") * rest) / total).otherwise(rest)
        seen = workspace.write_table(rows.select("context", "sign", p.alias("p")), "ngram_probabilities")
        below = seen.select(F.col("context").alias("shorter"), "sign", F.col("p").alias("p_shorter"))
    return seen.select("context", "sign", (-F.log("p")).cast("float").alias("cost"))  # half the size to shuffle


def document_costs(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``id, lang, length, cost`` for documents ``id, lang, text``: minus the log-probability of each whole text."""
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    spread = lambda column: F.pmod(F.xxhash64(column), F.lit(size // BLOCK + 1)).alias("block")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(
        F.when(F.col("id").isNull(), spread("text")).otherwise(spread("id")).alias("block"),
        "id", "lang", F.length("text").alias("length"), F.octet_length(text).alias("bytes"), _packed(text).alias("packed"),
    )
    blocks = texts.groupBy("block")
    counted = blocks.cogroup(trusted.select(spread("id"), "id").groupBy("block")).applyInArrow(_counted, "block long, context long, sign int, n long")
    ngrams = workspace.write_table(counted, "block_ngrams")
    # N-grams grow with the documents, so they are never broadcast, however few there are.
    costs = ngrams.drop("n").join(ngram_costs(ngrams).hint("merge"), ["context", "sign"])
    kind = T.StructType([*texts.select("id", "lang", "length").schema.fields, T.StructField("cost", T.DoubleType())])
    return workspace.write_table(blocks.cogroup(costs.groupBy("block")).applyInArrow(_scored, kind), "document_costs")


def _bounds(trusted: DataFrame) -> tuple[DataFrame, list[float]]:
    """``_lang, _low, _high`` for each language of trusted ``lang, score, new``, and the bounds of all.

    Only ``new`` texts show how hard to predict a good text can be; those that
    the model learned from show how easy.
    """
    quantile = lambda score, share: F.percentile_approx(score, share, 10_000)
    new = F.when(F.col("new"), F.col("score"))
    both = lambda middle, new_middle: (quantile(F.col("score") - middle, LOW).alias("low"), quantile(new - new_middle, HIGH).alias("high"))
    own = trusted.groupBy(F.col("lang").alias("_lang")).agg(
        *both(F.lit(0), F.lit(0)), quantile("score", 0.5).alias("middle"), quantile(new, 0.5).alias("new_middle"),
        F.count(F.lit(1)).alias("n"), F.count(new).alias("new_n"),
    )
    overall = trusted.agg(*both(F.lit(0), F.lit(0))).first()
    usual = trusted.join(own.select("_lang", "middle", "new_middle"), F.col("lang").eqNullSafe(F.col("_lang")))
    usual = usual.agg(*both(F.col("middle"), F.col("new_middle"))).first()
    drawn = lambda n, bound, middle, around: (F.col(n) * F.col(bound) + FEW * (F.col(middle) + F.lit(around))) / (F.col(n) + FEW)
    bounds = own.select("_lang", drawn("n", "low", "middle", usual.low).alias("_low"), drawn("new_n", "high", "new_middle", usual.high).alias("_high"))
    return bounds, [float("-inf") if overall.low is None else overall.low, float("inf") if overall.high is None else overall.high]


def perplexities(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``key, perplexity, low, high, kept`` for every document; ``trusted`` holds the ids of trusted ones."""
    new = F.pmod(F.xxhash64(F.lit("checked"), "id"), F.lit(CHECKED)) == 0
    ids = trusted.select(F.col(key).alias("id")).dropna().distinct()
    scored = document_costs(docs.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")), ids.where(~new))
    good = scored.join(ids, "id", "left_semi").where("length > 0")
    mean = good.where(new).agg(F.sum("cost") / F.sum("length")).first()[0] or 0.0
    score = F.when(F.col("length") > 0, (F.col("cost") + PRIOR * mean) / (F.col("length") + PRIOR))
    own, overall = _bounds(good.select("lang", score.alias("score"), new.alias("new")))
    low, high = F.coalesce("_low", F.lit(overall[0])), F.coalesce("_high", F.lit(overall[1]))
    return scored.join(own, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        F.col("id").alias(key), F.exp(score).alias("perplexity"), F.exp(low).alias("low"), F.exp(high).alias("high"),
        F.coalesce(score.between(low, high), F.lit(False)).alias("kept"),
    )
