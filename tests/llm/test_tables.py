"""Licences, address rules and the source mix against plain versions; the pipeline end to end."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ingestkit.llm import licenses, mixing, urls


def plain_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    places = []
    for phrase, label in licenses.PHRASES.items():
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    return len(words), sorted(places)


def test_several_notices_in_one_text(spark, make_docs):
    notices = {label: notice for label, _, notice in licenses.TEMPLATES}
    groups = [group for n in (1, 2, 3, 4, len(notices)) for group in combinations(sorted(notices), n)]
    texts = [" Part of this product: ".join(notices[label] for label in group) for group in groups]
    rows = licenses.find_licenses(make_docs(texts)).collect()
    assert {r["doc_id"]: tuple(r["templates"]) for r in rows} == dict(enumerate(groups))
    assert all(r["score"] == 1 for r in rows)


def test_license_phrases_and_notices(spark, make_docs):
    rng = random.Random(2)
    pieces = ["GNU", "General", "Public License", "apache", "LICENSE", "cc", "by", "mit", "mit license", ",", "-", "é", "é", "\n", "4.0", "software"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(150)]
    texts += [None, "", ".", "Apache License", "(c) CC BY-NC 4.0.", licenses.TEMPLATES[2][2], "x " * 30 + licenses.TEMPLATES[3][2].upper() + " y" * 9]
    texts += ["permission of the software copy is free", "plain words about nothing at all"]
    rows = {r["doc_id"]: r for r in licenses.find_licenses(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        n, places = plain_phrases(text)
        assert (rows[i]["n_words"], sorted((p["at"], p["label"]) for p in rows[i]["places"])) == (n, places), text
        assert 0 <= rows[i]["score"] <= 1
    assert rows[155]["templates"] == ["mit"] and rows[156]["templates"] == ["bsd"]
    assert rows[155]["score"] == 1.0
    assert rows[157]["templates"] == rows[158]["templates"] == [] and rows[158]["score"] == 0
    assert licenses.find_licenses(make_docs([])).count() == 0


def plain_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in urls.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.name)).name if fits else None


def test_address_rules_and_model(spark):
    rng = random.Random(7)
    normal = [f"https://www.{w}.org/{rng.choice(['news', 'docs', 'about'])}/{w[::-1]}" for w in ("".join(rng.choices("abcdefgimnorst", k=7)) for _ in range(300))]
    spam = [f"http://{rng.randint(100, 99999)}-win.{rng.randint(1, 99)}x.info/a/b/c/{rng.getrandbits(60)}?id={rng.getrandbits(40)}&ref={i}" for i in range(300)]
    labelled = spark.createDataFrame([(u, False) for u in normal[:200]] + [(u, True) for u in spam[:200]], "url string, blocked boolean")
    odd = [None, "", "no scheme", "x://", "http://COM", "http://com/", "HTTP://WWW.Example.com/en/1?x#y", "http://a.example.com/en/", "http://notexample.com/en/",
           "http://a.net/es/", "http://a.net/es", "http://h?q=://b.com/", "a://b://c.com/x", "http://a.net/fr/\n"]
    held = normal[200:] + spam[200:]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(odd + held)], "page_id long, url string, host string")
    rows = {r["page_id"]: r for r in urls.filter_urls(pages, keep=("page_id", "host"), labelled=labelled).collect()}
    assert len(rows) == len(odd) + 200
    for i, url in enumerate(odd + held):
        host, path, rule = plain_rule(url)
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule), url
    right = sum((rows[len(odd) + i]["verdict"] == "block") == (i >= 100) for i in range(200))
    assert right >= 190
    # without any label everything without a rule is allowed
    assert {r["verdict"] for r in urls.filter_urls(pages.limit(3)).collect()} == {"allow"}


def test_addresses_learn_from_their_pages(spark):
    rng = random.Random(4)
    prose, junk = "<p>Some plain words about the weather.</p>", "<script>if (A<B) C</script><p>WIN $$$ NOW *** BUY</p>"
    rows = []
    for i in range(1200):
        bad = i % 3 == 0
        name = "".join(rng.choices("abcdefgimnorst", k=7))
        url = f"http://{name}-{rng.randint(100, 999)}.example.{rng.choice(['net', 'org'])}/x{rng.getrandbits(40)}" if bad else f"http://{name}.example.{rng.choice(['net', 'org'])}/en/{i}"
        rows.append((i, url, junk if bad else prose))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    # the pages of every fourth address are not shown to the model
    labelled = urls.labels_from_pages(pages.where("page_id % 4 > 0"))
    assert {r["url"]: r["blocked"] for r in labelled.collect()} == {u: h == junk for i, u, h in rows if i % 4}
    verdicts = {r["page_id"]: r["verdict"] for r in urls.filter_urls(pages, labelled=labelled).collect()}
    held = range(0, 1200, 4)
    assert sum((verdicts[i] == "block") == (i % 3 == 0) for i in held) >= 0.95 * len(held)


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(order)
    while True:
        share = left / sum(weight[s] for s in free) if free else 0
        over = {s for s in free if share * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over


@pytest.mark.parametrize("names", [("b", "a", "é", "Z", None, "c"), ("only",), (None, "x")])
def test_mix_meets_its_targets(spark, make_docs, names):
    rng = random.Random(1)
    texts = [" ".join(["w"] * rng.randint(1, 40)) for _ in range(1500)] + [None, "", " \t\n"]
    sources = [rng.choice(names[: 1 + i % len(names)]) for i in range(len(texts))]
    docs = make_docs(texts, sources)
    rows = mixing.mix_amounts(docs).collect()
    sizes = {}
    for text, source in zip(texts, sources, strict=True):
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want, taken = plain_targets(sizes), dict.fromkeys(sizes, 0)
    assert len(rows) == len(texts)
    for row in rows:
        source = sources[row["doc_id"]]
        assert row["size"] == len((texts[row["doc_id"]] or "").split())
        assert row["source_size"] == sizes[source] and row["target"] == pytest.approx(want[source])
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[source] += row["taken"]
    for source, amount in taken.items():
        assert abs(amount - want[source]) <= 20
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(counts.get(r["doc_id"], 0) * r["size"] == r["taken"] for r in rows)
    assert sorted(map(tuple, mixing.mix_amounts(docs.repartition(7)).collect())) == sorted(map(tuple, rows))


def test_mix_without_keys_and_with_many_symbols(spark, make_docs):
    rng = random.Random(3)
    texts = [" ".join(f"{rng.getrandbits(20)}#" for _ in range(rng.randint(5, 15))) for _ in range(4000)] + [""] * 3
    docs = make_docs(texts, ["a"]).withColumn("doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")))
    words = sum(len(t.split()) for t in texts)
    taken = mixing.mix_amounts(docs, budget=0.7).agg(F.sum("taken")).first()[0]
    assert abs(taken - 0.7 * words) <= 15
    order = mixing.measured(docs, F.lit(1), "text", "doc_id", "source", 11)
    largest = order.where("size > 0").groupBy(mixing.bucket_of(F.col("order"))).count().agg(F.max("count")).first()[0]
    assert largest <= 40
    # at the limit of two epochs nothing is taken a third time
    assert mixing.mix(docs, budget=5).groupBy("doc_id", "text").count().where("text = ''").agg(F.max("count")).first()[0] <= 6
    assert mixing.mix(docs, budget=5).count() == 2 * sum(t != "" for t in texts) + 6


def test_mix_of_nothing(make_docs):
    assert mixing.mix_amounts(make_docs([])).count() == mixing.mix(make_docs([])).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, data_dir):
    import corpus_pipeline

    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns and 0 < docs.count(), name
        assert name == "source mix" or docs.count() < before
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert tokens.count() == docs.count()
