"""Language, quality and toxicity: accuracy on documents that were held out."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnmart.llm import language_id, quality_model, toxicity
from churnmart.llm.common import held_out
from tests.llm.conftest import ODD

LABELS = "doc_id long, quality int, toxic int"


def test_languages(make_docs, prose):
    tongues = {"aa": "ka lo mi ren tu sa", "bb": "sch ung eit ver ö ge", "cc": "ción ez os ado ie rr"}
    rows = [(i, prose(i, 5 + i % 60, tongues[sorted(tongues)[i % 3]])) for i in range(600)]
    docs = make_docs(rows).withColumn("lang", F.element_at(F.array(*map(F.lit, sorted(tongues))), (F.col("doc_id") % 3 + 1).cast("int")))
    found = language_id.identify(docs, language_id.learn(docs)).join(docs.select("doc_id", "lang"), "doc_id").where(held_out(F.col("doc_id")))
    share, scores = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score")).first()
    assert share > 0.97 and 0 < scores <= 1


def test_a_language_with_only_long_texts_is_learned(make_docs, prose):
    rows = [(i, prose(i, 40_000 if i < 3 else 50, "ka lo mi ren" if i < 3 else "sch ung eit ver")) for i in range(20)]
    docs = make_docs(rows).withColumn("lang", F.when(F.col("doc_id") < 3, "long").otherwise("short"))
    assert min(len(t) for _, t in rows[:3]) > language_id.DICTIONARY_BYTES
    samples = language_id.learn(docs)
    assert samples.keys() == {"long", "short"}
    assert {r.lang_pred for r in language_id.identify(docs, samples).where("doc_id < 3").collect()} == {"long"}


def test_texts_without_letters_have_no_language(make_docs):
    odd = make_docs([*ODD, (9, "12 !?")])
    found = {(r.doc_id, r.lang_pred) for r in language_id.identify(odd, {"aa": b"one two", "bb": b"eins zwei"}).collect()}
    assert {(1, "und"), (2, "und"), (3, "und"), (9, "und")} <= found and (4, "und") not in found
    assert {r.lang_pred for r in language_id.identify(odd, {}).collect()} == {"und"}


def _labelled(make_docs, spark, rows):
    docs = make_docs([(i, t) for i, t, _ in rows] + ODD)
    labels = spark.createDataFrame([(i, y, y) for i, _, y in rows] + [(None, 1, 1), (1, None, None), (2, 0, 0)], LABELS)
    return docs, labels


def _accuracy(scored, rows, threshold):
    truth = {i: y for i, _, y in rows}
    score = {r.doc_id: r.score for r in scored.where(held_out(F.col("doc_id"))).collect()}
    assert all(0 <= s <= 1 for s in score.values())
    judged = [(score[i] >= threshold) == bool(y) for i, y in truth.items() if i in score]
    return sum(judged) / len(judged)


def test_quality_is_learned(make_docs, spark, prose):
    text = lambda i: prose(i, 40) if i % 3 else prose(i, 40).replace(" ", " | " if i % 2 else "!! ").upper()
    rows = [(i, text(i), int(i % 3 > 0)) for i in range(100, 700)]
    docs, labels = _labelled(make_docs, spark, rows)
    scored = quality_model.score_documents(docs, quality_model.learn(docs, labels))
    assert scored.count() == docs.count()
    assert _accuracy(scored, rows, quality_model.THRESHOLD) > 0.97


def test_one_bad_sentence_makes_a_document_toxic_and_is_located(make_docs, spark, prose):
    def text(i):
        lines = [prose(i * 50 + k, 12) for k in range(12)]
        if i % 4 == 0:
            lines[i % 12] += f" grumpf{'aeiou'[i % 5]} here"  # a made-up insult with changing endings
        return ". ".join(lines)

    rows = [(i, text(i), int(i % 4 == 0)) for i in range(100, 900)]
    docs, labels = _labelled(make_docs, spark, rows)
    model = toxicity.learn(docs, labels)
    scored = toxicity.score_documents(docs, model)
    assert scored.count() == docs.count()
    assert _accuracy(scored, rows, toxicity.THRESHOLD) > 0.97
    texts = {i: t for i, t, _ in rows}
    for row in scored.where("score >= 0.5 AND doc_id >= 100").collect():
        assert any("grumpf" in texts[row.doc_id].encode()[s.start : s.end].decode() for s in row.sentences)
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == scored.where("score < 0.5").count()


def test_length_alone_does_not_make_a_document_toxic(make_docs, spark, prose):
    insult = " grumpf here"  # made up
    rows = [(i, ". ".join(prose(i * 50 + k, 12) + insult * (i % 4 == k == 0) for k in range(12)), int(i % 4 == 0)) for i in range(100, 900)]
    model = toxicity.learn(*_labelled(make_docs, spark, rows))
    long = ". ".join(prose(10**6 + k, 12) for k in range(50_000))
    assert len(long) > 3_000_000
    docs = make_docs([(1, long), (2, long + insult)])
    assert {r.doc_id: r.score >= toxicity.THRESHOLD for r in toxicity.score_documents(docs, model).collect()} == {1: False, 2: True}
    assert [r.doc_id for r in toxicity.drop_toxic(docs, model).select("doc_id").collect()] == [1]


def test_scores_are_the_noisy_or_of_base_rate_and_sentences(make_docs):
    """Compared with a plain loop over sentences and words; several weak sentences add up."""
    weights = {b"grumpf": 6.0, b"blarg": 4.6, b"mild": 0.5}  # made-up insults
    codes = {toxicity.terms([w]).codes[0]: x for w, x in weights.items()}
    order = np.array(sorted(codes), np.uint64)
    model = toxicity.Model(order, np.array([codes[c] for c in order]), -5.0)
    texts = ["calm. words", "a blarg. b blarg! c blarg", "a blarg", "Grumpf mild. mild blarg\nmild", "", None, "calm. " * 50_000, "blarg grumpf."]

    def plain(text):
        clean = 1 - 1 / (1 + math.exp(5))
        for sentence in re.split(r"[.!?\n]", (text or "").lower()):
            evidence = sum(weights.get(w.encode(), 0) for w in sentence.split())
            toxic = 1 / (1 + math.exp(5 - evidence))
            clean *= (1 - toxic) / (1 - 1 / (1 + math.exp(5)))  # beyond the base rate
        return 1 - clean

    scores = {r.doc_id: r.score for r in toxicity.score_documents(make_docs(list(enumerate(texts))), model).collect()}
    assert scores == pytest.approx({i: plain(t) for i, t in enumerate(texts)}, abs=1e-9)
    assert scores[2] < 0.5 < scores[1]


def test_without_labels_nothing_is_toxic(make_docs, spark):
    docs = make_docs(ODD)
    none = spark.createDataFrame([], LABELS)
    assert toxicity.drop_toxic(docs, toxicity.learn(docs, none)).count() == len(ODD)
    assert quality_model.score_documents(docs, quality_model.learn(docs, none)).count() == len(ODD)
    assert toxicity.score_documents(docs.limit(0), toxicity.learn(docs, none)).count() == 0
