"""Count SentencePiece BPE tokens, mostly without running the merges.

The pieces of the vocabulary never hold a blank after another character, so
merges never cross into the next word, and the tokens of a text are those of
its words, each with the blanks before it. Both facts are proved once per
vocabulary: ``whole_words`` encodes every piece alone and keeps those that
come back as a single token. Words found there count as one; the rest are
encoded by the library, once for each batch, and their counts summed.

A null text counts as an empty one: 0 bytes and 0 tokens. Strings of control
symbols inside a text are ordinary text, as in the library's default.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patternlab.llm.arrays import blank_words, map_texts

BLANK = "▁"
LIMIT = 4096
_KNOWN_WORDS = 200_000


@lru_cache(2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(2)
def whole_words(model: bytes) -> dict[str, int]:
    """Words (without their leading blank) that encode alone as one token.

    Raises ``ValueError`` for a vocabulary whose merges can cross into the
    next word, where counting by words would be wrong.
    """
    sp = _processor(model)
    pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
    if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces) or sp.encode("a  b ", out_type=str)[0] != f"{BLANK}a":
        raise ValueError("pieces of this vocabulary reach across words")
    words = [p[1:] for p in pieces if p[0] == BLANK and BLANK not in p[1:] and len(p) > 1]
    alone = {w: 1 for w, ids in zip(words, sp.encode(words, num_threads=1)) if len(ids) == 1}
    return alone | {"": len(sp.encode("a ")) - len(sp.encode("a"))}  # a blank at the end of a text


class _Counter:
    """Token counts of words, for one task; forgets rare words when it holds many."""

    def __init__(self, model: bytes):
        self.sp, self.whole = _processor(model), whole_words(model)
        self.counts = dict(self.whole)

    def __call__(self, texts: list[str]) -> pa.Array:
        # Blanks are escaped by a sign of their own, which a text may also hold.
        split = [blank_words(t.replace(BLANK, " ")) for t in texts]
        new = list(set().union(*split).difference(self.counts))
        if len(self.counts) > _KNOWN_WORDS:
            self.counts = dict(self.whole)
            new = list(set().union(*split).difference(self.counts))
        self.counts.update(zip(new, map(len, self.sp.encode(new, num_threads=1))))
        get = self.counts.__getitem__
        return pa.array(np.fromiter((sum(map(get, words)) for words in split), np.int64, len(split)))


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of each whole text, without begin and end tokens."""
    made: list[_Counter] = []

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(_Counter(model))
        return map_texts(texts, made[0], pa.int64())

    return counted(text)


def count_tokens(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text", limit: int = LIMIT) -> DataFrame:
    """``key, n_bytes, n_tokens, over_limit`` of each document for the vocabulary in ``model_path``."""
    with open(model_path, "rb") as f:
        model = f.read()
    t = F.coalesce(F.col(text), F.lit(""))
    counts = docs.select(key, F.octet_length(t).cast("long").alias("n_bytes"), token_count(t, model).alias("n_tokens"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
