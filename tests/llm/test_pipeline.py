"""The corpus pipeline over a small made-up corpus; its card numbers and addresses are invented."""

import os
import random

import pytest

import corpus_pipeline
from patternlab.llm import pieces
from patternlab.llm.jobs import vocabulary_path

ENGLISH = "the small cat sat on a warm mat near its old tree and saw one more grey bird while we were having tea at home".split()
GERMAN = "der kleine hund lag auf einer warmen decke und sah noch einen vogel am alten baum als wir zu hause tee tranken".split()
OTHER = {
    900: "La casa è molto bella e il giardino è pieno di fiori che crescono al sole della mattina, mentre i bambini giocano con il cane.",
    901: "Это простой русский текст, в котором есть одна латинская буква a и больше ничего.",
    902: "12 34 !!",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rows, draw = [], random.Random(4)
    for k in range(300):
        words = (ENGLISH, GERMAN)[k % 2]
        rows.append((k, " ".join(draw.choices(words, k=30 + k % 9)), ("en", "de")[k % 2], "abc"[k % 3]))
    rows += [(400 + k, rows[0][1], "en", "a") for k in range(5)]
    rows += [(500, " ".join(draw.choices(GERMAN, k=40)) + " a@example.org", None, None), (501, "write to someone@example.org or call +1 (555) 555-0100 about the small cat and the warm mat", "en", "b")]
    rows += [(k, text, None, "a") for k, text in OTHER.items()] + [(910, None, "en", "a"), (911, "", None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "length(text) AS n_chars")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


def test_stages_keep_their_promises(spark, corpus):
    docs = spark.read.parquet(os.path.join(corpus, "documents.parquet"))
    everything, left = {r.doc_id for r in docs.collect()}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert everything - set(left["language"]) == {*OTHER, 910, 911}
    assert set(left["language"]) - set(left["near copies"]) >= set(range(400, 405))
    assert 501 in left["personal data"] and left["personal data"][501].text == "write to [email] or call [phone] about the small cat and the warm mat"


def test_result_decodes_to_the_masked_texts(spark, corpus):
    found = corpus_pipeline.run(spark, corpus)
    with open(vocabulary_path(), "rb") as f:
        texts = found.select("doc_id", pieces.decode(found["ids"], f.read()).alias("text")).collect()
    assert not {r.doc_id for r in texts} & {*OTHER, 910, 911, *range(400, 405)}
    assert len(texts) > 200 and not any("@" in r.text for r in texts)
