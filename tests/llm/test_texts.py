"""Operators on texts, over rows made up for each test; all personal data is invented."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from patternlab.llm import exact_copies, jobs, language, mixing, near_copies, perplexity, personal_data, pieces, token_counts, toxicity
from tests.oracle import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, score double"
ODD = [(90, None, None, None, 1.0), (91, "", "en", "a", 1.0), (92, " \n", None, "a", None), (93, "x" * 20_000, "en", "b", 1.0)]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def table(spark, texts, lang="en", source="a"):
    return spark.createDataFrame([(k, t, lang, source, 0.5) for k, t in enumerate(texts)] + ODD, SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_language_by_profiles(spark):
    rows = [(1, "the thing and the other thing", "en", "a", 0.0), (2, "der die und das nicht", "de", "a", 0.0)]
    docs = spark.createDataFrame(rows + [(3, "THE OTHER", None, None, 0.0), (4, "123 !", None, None, 0.0)] + ODD, SCHEMA)
    found = by_id(language.identify(docs, docs.where("doc_id < 3")))
    assert [found[k].lang_pred for k in (1, 2, 3, 4, 90, 91)] == ["en", "de", "en", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == 8
    assert by_id(language.identify(docs, docs.limit(0)))[1].lang_pred == "und"


def test_personal_data_spans_and_mask(spark):
    docs = table(spark, ["é a.b@c.org 1.2.3.4 1.2.3.400", "card 4539 1488 0343 6467, +1 (555) 555-0100", "IBAN GB82WEST12345698765432", "4539148803436468", "a@b.c_d@e.fr"])
    found = by_id(personal_data.span_summary(docs))
    assert [found[k].spans for k in range(5)] == ["email:2:11,ip:12:19", "card:5:24,phone:26:43", "iban:5:27", "", "email:0:5,email:5:12"]
    assert found[90].spans == "" and found[93].n_email == 0
    masked = by_id(personal_data.mask(docs))
    assert masked[1].text == "card [card], [phone]" and masked[90].text is None and masked[0].score == 0.5


def test_ibans_end_where_their_country_says(spark):
    texts = ["ES91 2100 0418 4502 0005 1332 BIC X", "BE68 5390 0754 7034 TRANSFER", "AT61 1904 3002 3457 3201 GB82 WEST 1234 5698 7654 32 NOW", "ES91 2100 0418 4502 0005 1333 BIC"]
    masked = by_id(personal_data.mask(table(spark, texts)))
    assert [masked[k].text for k in range(4)] == ["[iban] BIC X", "[iban] TRANSFER", "[iban] [iban] NOW", texts[3]]


def test_mix_reaches_targets(spark):
    rows = [(k, "w " * (k % 7 + 1), None, "abc"[k % 3] if k % 10 else None, 0.0) for k in range(3000)]
    found = mixing.mixed_sizes(spark.createDataFrame(rows, SCHEMA)).toPandas()
    found["source"] = [rows[k][3] or "none" for k in found.doc_id]
    by = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"), all=("source_size", "first"))
    assert (by["size"] == by["all"]).all() and abs(by.target.sum() - 1.5 * found["size"].sum()) < 1
    assert ((by.taken - by.target).abs() < 0.02 * by.target).all() and (found.taken <= 2 * found["size"]).all()
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"seed": F.lit(1), "fraction": F.lit("x"), "whole": F.lit(None), "row": F.lit(2)})
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(docs).agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == found.taken.sum()
    assert mixing.mixed_sizes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("asked", [{"n": 3}, {}])
def test_pieces_round_trip_and_scores(spark, vocabulary, asked):
    texts = ["the cat", "  x é▁ 語\n q ", "a", "<s> [1]"]
    found = by_id(pieces.checked_pieces(table(spark, texts), vocabulary, **asked))
    assert all(r.round_trip for r in found.values()) and found[90].ids == []
    with open(vocabulary, "rb") as f:
        vocab = pieces.vocabulary(f.read())
    score = {vocab.text[i]: float(vocab.score[n]) for n, i in enumerate(vocab.piece.tolist()) if i >= 0}

    def paths(text):
        if not text:
            return [0.0]
        return [score[text[:k]] + s for k in range(1, len(text) + 1) if text[:k] in score for s in paths(text[k:])]

    assert [w.score for w in found[0].n_best] == pytest.approx(sorted(paths("▁the▁cat"), reverse=True)[: asked.get("n", 8)], abs=1e-4)


def test_token_counts_equal_the_library(spark, vocabulary):
    import sentencepiece

    texts = ["the cat", "  x é▁ 語\n q ", "<s>a</s>", "a  b   ", "token = \"9f\""]
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    found = by_id(token_counts.count_tokens(table(spark, texts), vocabulary))
    assert [found[k].n_tokens for k in range(5)] == [len(library.encode(t)) for t in texts]
    assert (found[90].n_tokens, found[91].n_bytes, found[93].over_limit) == (0, 0, True)


def test_equal_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "PREFIX", 5)
    texts = ["Some Words", "some words", "some wordz", "Éa", "éa", "ÉA", "same start, one end", "same start, two end", "lone"] + ["x\n"] * 40
    docs = table(spark, texts)
    groups = {}
    for row in docs.collect():
        plain = "".join(c.lower() if c.isascii() else c for c in row.text or "")
        groups.setdefault(plain, []).append(row.doc_id)
    want = sorted((k, max(own), len(own), k == max(own)) for own in groups.values() for k in own)
    assert sorted(map(tuple, exact_copies.exact_copies(docs).collect())) == want
    found = exact_copies.exact_copies(docs, carry=["score"])
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "score"]
    assert sorted(r.doc_id for r in exact_copies.drop_copies(docs).collect()) == sorted(k for k, keep, _, _ in want if k == keep)
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_equal_documents_match_sql(spark, sf):
    assert_same_rows(jobs.equal_documents(spark, sf), sf, jobs.EQUAL_DOCUMENTS_SQL)


@pytest.mark.parametrize("block", [2, 400])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "TEXT_BLOCK", block)
    monkeypatch.setattr(near_copies, "SIGNED_BLOCK", block)
    base = [f"w{k}" for k in range(120)]
    texts = [" ".join(base[:-k] + [f"n{j}" for j in range(k)]) if k else " ".join(base) for k in range(0, 60, 6)]
    texts += [texts[0].upper(), "two words", "two  words", "other words here"]
    docs = table(spark, texts)
    sets = {}
    for row in docs.collect():
        w = (row.text or "").lower().split()
        sets[row.doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = {a: [b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in sets}
    found = by_id(near_copies.near_copies(docs))
    assert {k: r.n_links for k, r in found.items()} == {k: len(v) for k, v in linked.items()}
    assert all(found[a].class_id == found[b].class_id for a in linked for b in linked[a])
    assert near_copies.drop_near_copies(docs).count() == len({r.class_id for r in found.values()})


def test_perplexity_keeps_clean_text(spark):
    words = "the small cat sat on a warm mat and saw one more bird near its tree".split()
    texts = [" ".join(words[(k * j + k) % len(words)] for j in range(1, 60)) for k in range(1, 300)] + ["#@ %%& zq!! XJ" * 9]
    docs = table(spark, texts)
    scored = perplexity.perplexities(docs, docs.where("doc_id < 200"))
    found = by_id(scored)
    assert sum(found[k].kept for k in range(200, 299)) > 90 and not found[299].kept
    # Two rows have the id 91: one with words and an empty one.
    assert sorted(r.perplexity is None for r in scored.where("doc_id = 91").collect()) == [False, True]
    assert len(found) == docs.select("doc_id").distinct().count()


def test_bounds_take_new_texts_for_hard_and_all_for_easy(spark):
    rows = [("en", k / 1000, k % 2 == 0) for k in range(1001)] + [("en", 9.0, False), (None, 5.0, True), (None, 5.0, False)]
    own, overall = perplexity._bounds(spark.createDataFrame(rows, "lang string, score double, new boolean"))
    found = {r._lang: (r._low, r._high) for r in own.collect()}
    assert found["en"][0] < 0.05 and 0.95 < found["en"][1] < 1.1  # the text at 9 was learned from
    assert found[None][0] < 5 < found[None][1]  # two texts say little: the usual spread holds
    assert overall[0] < 0.05 and overall[1] < 5.1
    assert perplexity._bounds(spark.createDataFrame([], "lang string, score double, new boolean"))[1] == [float("-inf"), float("inf")]


def test_perplexity_of_empty_tables(spark):
    docs = table(spark, ["one small text", "another text"])
    assert perplexity.perplexities(docs.limit(0), docs).count() == 0
    found = by_id(perplexity.perplexities(docs, docs.limit(0)))
    assert found[0].kept and found[1].kept and not found[90].kept


def test_perplexity_tells_rare_letters_apart(spark):
    common = "".join(map(chr, range(0x21, 0x7F)))
    texts = [common * 20] * 20 + ["გამარჯობა ყველას " * 3] * 5 + ["ააბგოჯრამ სალეყავ " * 3]
    found = by_id(perplexity.perplexities(table(spark, texts), table(spark, texts).where("doc_id < 24")))
    assert found[25].perplexity > 1.5 * found[24].perplexity


def plain_costs(texts, trusted):
    """Minus the log-probability of each text by the same model, n-gram by n-gram."""
    grams = lambda t: [("\n\n\n" + t)[k : k + 4] for k in range(len(t))]
    counts = {4: Counter(g for t in trusted for g in grams(t))}
    for order in (3, 2, 1):
        counts[order] = Counter(g[1:] for g in counts[order + 1])
    off, by_context = {}, {}
    for order, own in counts.items():
        n1, n2, n3, n4 = (sum(n == k for n in own.values()) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 and n2 and n3 else None
        pairs = ((1, n1, n2), (2, n2, n3), (3, n3, n4))
        off[order] = [min(max(k - (k + 1) * y * b / a, 0.05), k - 0.05) for k, a, b in pairs] if y else [0.5, 0.75, 0.9]
        for g, n in own.items():
            by_context.setdefault((order, g[:-1]), []).append(n)
    signs = len(set("".join(texts)))

    def p(g):
        if not g:
            return 1 / signs
        followers, n, d = by_context.get((len(g), g[:-1])), counts[len(g)][g], off[len(g)]
        if not followers:
            return p(g[1:])
        return (n - (d[min(n, 3) - 1] if n else 0) + sum(d[min(m, 3) - 1] for m in followers) * p(g[1:])) / sum(followers)

    return [-sum(math.log(p(g)) for g in grams(t)) for t in texts]


@pytest.mark.parametrize("block", [100, 8_000_000])
def test_text_costs_equal_a_plain_model(spark, monkeypatch, block):
    monkeypatch.setattr(perplexity, "BLOCK", block)
    texts = [" ".join("the small cat saw 1 more 😀 bird".split()[k % 5 : k % 7 + 2]) + "é" * (k % 3) for k in range(60)] + ["Zebra 語"]
    docs = spark.createDataFrame([(k, "en", t) for k, t in enumerate(texts)] + [(None, None, texts[0]), (90, None, None)], "id long, lang string, text string")
    found = by_id(perplexity.document_costs(docs, docs.where("id < 40").select("id")), "id")
    expected = plain_costs(texts, texts[:40])
    assert [found[k].cost for k in range(61)] == pytest.approx(expected)
    assert found[None].cost == pytest.approx(expected[0]) and (found[90].cost, found[90].length) == (0, None)


def test_texts_are_dealt_compressed(spark):
    texts = ["", "é語😀", "the small cat sat on a warm mat " * 200]
    packed = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(
        perplexity._packed("text").alias("packed"), F.octet_length("text").alias("bytes")
    ).toArrow()
    assert perplexity._unpacked(packed).to_pylist() == texts
    assert len(packed["packed"][2].as_py()) < packed["bytes"][2].as_py() / 10


def test_toxicity_on_held_out_texts(spark):
    texts = [f"you are a {'dimwit' if k % 4 == 0 else 'friend'} number {k} of many" for k in range(600)]
    docs = spark.createDataFrame([(k, t, None, None, 0.0) for k, t in enumerate(texts)] + [(900, None, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(401, None)], "doc_id long, toxic int")
    found = by_id(toxicity.toxicity(docs, labels))
    assert all(found[k].predicted == (k % 4 == 0) for k in range(400, 600)) and 0 <= found[900].score <= 1
    assert by_id(toxicity.toxicity(docs, labels.limit(0)))[1].score == 0


def test_empty_tables_give_no_rows(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    found = {
        "language": language.identify(none, none), "personal data": personal_data.span_summary(none), "mix": mixing.mixed_sizes(none),
        "tokens": token_counts.count_tokens(none, vocabulary), "pieces": pieces.checked_pieces(none.select("doc_id", "text"), vocabulary),
        "near copies": near_copies.near_copies(none), "exact copies": exact_copies.exact_copies(none), "toxicity": toxicity.toxicity(none, labels),
    }
    assert {name: df.count() for name, df in found.items()} == dict.fromkeys(found, 0)
