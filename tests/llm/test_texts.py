"""Quality rules, near-duplicates and benchmark leaks against plain versions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ingestkit.llm import components, decontaminate, quality, simhash


def prose(rng, n, letters="abcdefghijklmnoprstu"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def plain_figures(text):
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text or "").split(" ") if w]
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i : i + 3])] > 1}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum((text or "").count(c) for c in "#*$%&|<>"),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(inside),
    }


def test_figures_and_verdicts(spark, make_docs):
    rng = random.Random(3)
    good = [prose(rng, 80) for _ in range(20)]
    junk = ["one two three " * 40, " | ".join(prose(rng, 60).split()), prose(rng, 70).upper(), "x" * 5000]
    odd = [None, "", " \n\t", "a b c " * 3, "a a a a", "same line\nsame line\n \n \nother\r\nother\r\n"]
    texts = good + junk + odd
    rules = quality.order_rules(texts)
    assert set(rules) == set(quality.RULES)
    rows = make_docs(texts).select("doc_id", quality.judge("text", rules).alias("q")).select("doc_id", "q.*").collect()
    for row in rows:
        want = plain_figures(texts[row["doc_id"]])
        assert {k: row[k] for k in want} == want, texts[row["doc_id"]]
        failed = want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"]
        assert row["base_failed"] == failed and row["kept"] == (row["doc_id"] < 20)
    assert {r["doc_id"] for r in quality.keep_good(make_docs(texts)).collect()} == set(range(20))
    assert quality.keep_good(make_docs([])).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """Smallest index reachable, by comparing all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_near_duplicate_groups(spark, make_docs):
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(60)]
    texts += [texts[5], texts[5].upper(), texts[6] + " end", None, "", " \n", "one", "ONE", "a b c", "a  b\tc"]
    for base in (texts[10], texts[11]):  # chains of small edits
        words = base.split()
        for i in range(0, len(words), 9):
            words[i] = "edit"
            texts.append(" ".join(words))
    want_prints = [plain_fingerprint(t) for t in texts]
    want = plain_components(want_prints, 4)
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(make_docs(texts)).collect()}
    assert [rows[i]["fingerprint"] % 2**64 for i in range(len(texts))] == want_prints
    assert [rows[i]["component_id"] for i in range(len(texts))] == want
    kept = simhash.keep_one_per_group(make_docs(texts)).select("doc_id").collect()
    assert sorted(r[0] for r in kept) == sorted(set(want))


def test_one_of_a_group_stays_with_null_and_repeated_keys(spark):
    rng = random.Random(8)
    a, b, c = (prose(rng, 100) for _ in range(3))
    docs = spark.createDataFrame([(None, a), (None, a), (None, b), (3, c), (3, c), (1, b), (None, None)], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 AS text_hash", "2 AS dropped", "3 AS dropped_key")  # names that the search uses itself
    kept = simhash.keep_one_per_group(docs).collect()
    assert sorted(((r[0], r[1]) for r in kept), key=str) == sorted([(None, a), (3, c), (1, b), (None, None)], key=str)
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_group", [7, 20_000])
@pytest.mark.parametrize("plan", [None, ((22, 1), (21, 1), (21, 0)), ((32, 2), (32, 1)), ((20, 2), (22, 0), (22, 0))])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, plan, max_group):
    rng = random.Random(6)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        value = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            value ^= 1 << bit
        values.append(value)
    values = sorted(set(values))
    if plan:
        starts = np.cumsum([0] + [n for n, _ in plan])
        parts = [simhash.Part(tuple(range(s, s + n)), t) for s, (n, t) in zip(starts, plan)]
        monkeypatch.setattr(simhash, "plan_parts", lambda *_: parts)
    table = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "value long")
    links = simhash.near_links(table, 4, max_group)
    labels = {r["node"] % 2**64: r["label"] for r in components.component_labels(links).collect()}
    want = plain_components(values, 4)
    groups = {}
    for i, value in enumerate(values):
        groups.setdefault(want[i], set()).add(value)
    for group in groups.values():
        assert len({labels.get(v, v) for v in group}) == 1
    assert len({labels.get(v, ("alone", v)) for v in values}) == len(groups)


def test_plans_cover_the_distance():
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 2**64, 300, dtype=np.uint64)
    sizes = []
    for rows in (1000, 10**7, 10**10):
        parts = simhash.plan_parts(sample, rows)
        assert sum(p.threshold + 1 for p in parts) == 5
        bits = [b for p in parts for b in p.bits]
        assert len(bits) == len(set(bits))
        sizes.append(min(len(p.bits) for p in parts))
    assert sizes == sorted(sizes) and sizes[0] < sizes[-1]  # more rows ask for longer keys


def plain_leak(text, item):
    """Whether 80% of some twelve words in a row (or the whole item) agree."""
    a, b = (decontaminate.split_words(t) for t in (text, item))
    n = min(12, len(b))
    return n > 0 and any(
        5 * sum(x == y for x, y in zip(a[i : i + n], b[j : j + n])) >= 4 * n
        for i in range(len(a) - n + 1)
        for j in range(len(b) - n + 1)
    )


def test_short_items_are_found_whatever_words_are_replaced(spark, make_docs):
    items = [[f"item{n}word{i}" for i in range(n)] for n in range(1, 12)]
    texts, want = [], set()
    for n, item in enumerate(items, 1):
        allowed = n // 5
        for k in range(min(n, allowed + 1) + 1):
            for places in combinations(range(n), k):
                if k <= allowed:
                    want.add((len(texts), n))
                texts.append(" ".join(["before", *("other" if i in places else w for i, w in enumerate(item)), "after"]))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items, 1)], "item_id long, text string")
    found = decontaminate.find_leaks(make_docs(texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want)


def test_leaks_with_replaced_words(spark, make_docs):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (30, 14, 12, 40, 5)] + [None, ""]
    texts = [prose(rng, 100) for _ in range(10)]
    for k in range(60):
        part = items[k % 4].split()
        start = rng.randint(0, len(part) - 12)
        part = part[start : start + 12]
        for i in rng.sample(range(12), k % 5):
            part[i] = "changed" + str(i)
        texts.append(prose(rng, 40) + " " + " ".join(part).upper() + ", " + prose(rng, 40))
    texts += [items[4], None, "", items[0]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items) if plain_leak(t, item)}
    found = decontaminate.find_leaks(make_docs(texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want)
    clean = decontaminate.drop_leaks(make_docs(texts), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {i for i, _ in want}
    assert clean.columns == make_docs(texts).columns
    assert decontaminate.drop_leaks(make_docs(texts), benchmark.limit(0)).count() == len(texts)
    assert decontaminate.find_leaks(make_docs([]), benchmark).count() == 0


def test_leak_search_runs_python_once_a_text_and_once_a_hit(spark, make_docs, capsys):
    # each further step would hold a Python worker, and its memory, for every core
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven twelve")], "item_id long, text string")
    decontaminate.find_leaks(make_docs(["some text"]), benchmark).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 2
