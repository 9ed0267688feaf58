"""Toxicity learned from document labels: held-out accuracy, and the sentences found.

Texts and the "toxic" words in them are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ingestkit.llm import toxicity

BAD = ["grumblor", "snarfel", "wozzeck"]
PLAIN = ["the", "river", "carries", "old", "boats", "and", "people", "walk", "slowly", "home", "grumpy", "snail"]


def made_up_documents(seed, n):
    """(text, toxic, start and end of the bad sentence)"""
    rng, rows = random.Random(seed), []
    for i in range(n):
        sentences = [" " + " ".join(rng.choices(PLAIN, k=rng.randint(3, 12))) for _ in range(rng.randint(1, 15))]
        span = None
        if i % 5 == 0:
            at = rng.randrange(len(sentences))
            sentences[at] += f" {rng.choice(BAD)}{rng.choice(['', 's', 'ing', 'ed'])}, home"
            start = sum(len(s) + 1 for s in sentences[:at])
            span = (start, start + len(sentences[at]))
        rows.append((".".join(sentences) + ".", int(i % 5 == 0), span))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, toxic) for text, toxic, _ in made_up_documents(1, 600)] + [(None, 0), ("", 0), ("snail", None)]
    return toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))


def test_unseen_documents_and_their_sentences_are_found(spark, model):
    rows = made_up_documents(2, 300)
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(rows)], "id long, text string")
    judged = docs.select("id", toxicity.judge("text", model).alias("j")).orderBy("id").collect()
    for (_, toxic, span), row in zip(rows, judged, strict=True):
        assert (row["j"]["score"] >= toxicity.TOXIC) == bool(toxic)
        assert [(s["start"], s["end"]) for s in row["j"]["sentences"]] == ([span] if span else [])


def test_odd_texts_have_scores(spark, model):
    texts = [None, "", " \n. .", "x" * 100_000, "İstanbul grumblor", "river " * 50_000]
    scores = [r["s"] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(toxicity.judge("t", model)["score"].alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] < 0.1 and scores[4] > 0.7 and scores[5] < 0.7


def test_without_both_labels_nothing_is_toxic(spark):
    for rows in ([], [("bad", 1)], [("good", 0), ("other", None)]):
        model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
        (row,) = spark.range(1).select(toxicity.judge(F.lit("bad day"), model)["score"].alias("s")).collect()
        assert row["s"] < 0.01


def test_slopes_lead_to_the_likeliest_rate():
    labels = np.array([1] * 30 + [0] * 70)
    _, _, empty = toxicity.fit([[] for _ in labels], labels, 0)
    assert abs(-np.expm1(-toxicity.softplus(empty)) - 0.3) < 0.01
