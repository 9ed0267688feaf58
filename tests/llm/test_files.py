"""Token files and web archives: exact round trips, and records that must be refused."""

from __future__ import annotations

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ingestkit.llm import pfor, token_files, warc


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), min_size=1, max_size=600))
def test_pages_round_trip(ids):
    data = pfor.encode_page(np.array(ids, np.uint32))
    head, body = data[:16], data[16:]
    assert pfor.page_size(head) == len(body)
    assert pfor.decode_page(head, body).tolist() == ids


def test_documents_round_trip_over_pages(monkeypatch):
    monkeypatch.setattr(pfor, "PAGE_IDS", 512)
    rng = np.random.default_rng(1)
    docs = [(k or None, rng.integers(0, 50_000, n).astype("<u4")) for k, n in enumerate((3, 0, 5000, 512, 1, 0, 700))]
    out = io.BytesIO()
    writer = pfor.TokenFileWriter(out)
    for key, ids in docs:
        writer.add(key, ids.tobytes())
    writer.close()
    back = list(pfor.read_documents(io.BytesIO(out.getvalue()), writer.at))
    assert [(k, i.tolist()) for k, i in back] == [(k, i.tolist()) for k, i in docs]
    with pytest.raises(ValueError):
        list(pfor.read_documents(io.BytesIO(out.getvalue()[:-5]), writer.at - 5))


TEXTS = st.lists(
    st.sampled_from(["word", "Straße", "it's", " ", "  ", "\n", "\t", ".", "...", "12", "\u00a0", "a,b", "!?", "<|endoftext|>", "漢字", "é", "\x85", "\x1c"]), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return token_files.Encoder(token_files.default_tokenizer(), limit=50)


@settings(max_examples=500, deadline=None)
@given(text=TEXTS)
def test_word_by_word_ids_equal_whole_text_ids(encoder, text):
    assert encoder.encode(text) == encoder.whole(text)


def test_remembered_words_stay_within_their_bytes(monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK", 20_000)
    encoder = token_files.Encoder(token_files.default_tokenizer(), limit=300_000)
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdef0123", k=size)) for _ in range(40)) for size in (5, 3000, 20) * 30]
    most = 0
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert ids == encoder.whole(text)
        most = max(most, sum(len(word) + len(known) for word, known in encoder.items()))
    # the words of one long text come on top of the limit
    assert most < 300_000 + 40 * 3000 * 5


def test_token_files_hold_all_documents_in_order(spark, make_docs):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "beta,", "Ünï", "x" * 40, "\n"], k=rng.randint(0, 400))) for _ in range(50)] + [None, ""]
    docs = make_docs(texts).repartition(5)
    folder = token_files.new_run_dir(spark, "test-ids")
    manifest = token_files.write_token_files(docs, folder, token_files.default_tokenizer())
    rows = sorted(token_files.read_token_files(manifest, with_ids=True).collect())
    tokenizer, start = Tokenizer.from_file(token_files.default_tokenizer()), 0
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert row["ids"] == ids and (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.tokenise(make_docs([]), token_files.default_tokenizer()).count() == 0


def test_null_and_repeated_keys_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "b"), (None, "a"), (7, "x y"), (7, "x y"), (-1, None)], "doc_id long, text string")
    rows = token_files.tokenise(docs, token_files.default_tokenizer()).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, None, -1, 7, 7]


PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark):
    rng = random.Random(4)
    big = ["<p>" + "".join(rng.choices("abcdé \r\n", k=1500)) for _ in range(4)]
    pages = [(i, f"http://a.example/{i}", big[i % 4] if i % 3 else f"<p>small {i % 2}") for i in range(60)]
    pages += [(100, None, None), (101, "http://b.example/\r\nX: y", ""), (102, "u", "x" * 3_000_000), (None, "n", big[0]), (None, None, "z" * 2000)]
    table = spark.createDataFrame(pages, PAGES).repartition(3)
    folder = warc.new_run_dir(spark, "test-archives")
    back = warc.read_archives(warc.write_archives(table, folder), with_html=True).collect()
    assert len(back) == len(pages)
    latest = {}
    for key, _, html in pages:
        if key is not None and len((html or "").encode()) >= 1000:
            latest[html] = max(key, latest.get(html, key))
    want = []
    for key, _, html in pages:
        html = html or ""
        first = latest.get(html)
        refers = first if first is not None and first != key and len(html.encode()) >= 1000 else None
        digest = hashlib.sha1(html.encode()).hexdigest()
        want.append((key, len(html.encode()), digest, "response" if refers is None else "revisit", refers, html if refers is None else None))
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["html"]) for r in back]
    assert sorted(got, key=str) == sorted(want, key=str)
    empty = warc.write_archives(spark.createDataFrame([], PAGES), folder)
    assert warc.read_archives(empty).count() == 0


def test_damaged_records_are_refused():
    record = warc.make_record(1, "u", b"hello", None, "2026-01-01T00:00:00Z")
    assert warc.parse_record(record)["html"] == "hello"
    for bad in (record[:-1], record.replace(b"hello", b"hallo"), record[3:], record.replace(b"Length: 5", b"Length: 4")):
        with pytest.raises((ValueError, KeyError)):
            warc.parse_record(bad)
    out = io.BytesIO()
    warc.ArchiveWriter(out, [record]).add(record)
    assert list(warc.read_records(io.BytesIO(out.getvalue()))) == [record]
    for bad in (out.getvalue()[8:], out.getvalue()[:-3], b""):
        with pytest.raises(Exception):
            list(warc.read_records(io.BytesIO(bad)))
