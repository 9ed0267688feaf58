"""Patched frame-of-reference coding of token ids, and the file layout around it.

Ids go in blocks of 128.  A block stores its smallest id and the differences from it, packed at the
width that nine tenths of them fit; differences that need more bits are outliers and go whole into
an exception list.  Blocks are gathered in pages, and each page indexes where its blocks start, so
one block can be read by itself.

    file  = magic, page..., document index, page starts, trailer
    page  = counts, block minima, widths and starts, packed bits, exception places and values
    index = documents' keys, whether a key is null, and lengths
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"PFORIDS1"
BLOCK = 128
PAGE_IDS = 1 << 18
FIT = 0.9
PAGE_HEAD = "<IIII"  # ids, blocks, exceptions, packed bytes
TRAILER = "<QQQ"  # documents, pages, start of the document index


def encode_page(ids: np.ndarray) -> bytes:
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1], np.uint32)
    padded[: len(ids)] = ids
    rows = padded.reshape(blocks, BLOCK)
    least = rows.min(axis=1)
    more = rows - least[:, None]
    fitting = np.partition(more, int(FIT * BLOCK), axis=1)[:, int(FIT * BLOCK)]
    widths = np.frexp(fitting.astype(np.float64))[1].astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))]).astype(np.uint32)
    packed = np.zeros(int(starts[-1]), np.uint8)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        bits = np.unpackbits(more[at].astype("<u4").view(np.uint8).reshape(len(at), BLOCK, 4), axis=2, bitorder="little")
        cut = np.packbits(bits[:, :, :width].reshape(len(at), -1), axis=1, bitorder="little")
        packed[starts[at][:, None] + np.arange(cut.shape[1])] = cut
    large = np.flatnonzero((more >> widths[:, None].astype(np.uint32)).ravel())
    head = struct.pack(PAGE_HEAD, len(ids), blocks, len(large), len(packed))
    parts = (least, widths, starts[:-1], packed, large.astype(np.uint32), more.ravel()[large])
    return head + b"".join(part.tobytes() for part in parts)


def page_size(head: bytes) -> int:
    """Bytes that follow a page's counts."""
    _, blocks, exceptions, packed = struct.unpack(PAGE_HEAD, head)
    return 9 * blocks + packed + 8 * exceptions


def decode_page(head: bytes, body: bytes) -> np.ndarray:
    n, blocks, exceptions, n_packed = struct.unpack(PAGE_HEAD, head)
    cuts = np.cumsum([0, 4 * blocks, blocks, 4 * blocks, n_packed, 4 * exceptions, 4 * exceptions])
    least, widths, starts, packed, places, values = (
        np.frombuffer(body[a:b], kind) for a, b, kind in zip(cuts, cuts[1:], ("<u4", "u1", "<u4", "u1", "<u4", "<u4"), strict=False)
    )
    more = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        cut = packed[starts[at][:, None] + np.arange(int(width) * BLOCK // 8)]
        bits = np.zeros((len(at), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(cut, axis=1, bitorder="little").reshape(len(at), BLOCK, width)
        more[at] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    more.ravel()[places] = values
    return (more + least[:, None]).ravel()[:n]


class TokenFileWriter:
    """Writes documents' ids to an open binary stream, a page at a time."""

    def __init__(self, out):
        self.out, self.at = out, 0
        self.pages: list[int] = []
        self.keys: list[int | None] = []
        self.lengths: list[int] = []
        self.held: list[bytes] = []
        self.n_held = self.n_ids = 0
        self._write(MAGIC)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def add(self, key: int | None, ids: bytes) -> None:
        """``ids`` are little-endian unsigned 32-bit integers."""
        n = len(ids) // 4
        self.keys.append(key)
        self.lengths.append(n)
        self.held.append(ids)
        self.n_held += n
        self.n_ids += n
        if self.n_held >= PAGE_IDS:
            self._flush(PAGE_IDS)

    def _flush(self, whole: int) -> None:
        ids = np.frombuffer(b"".join(self.held), "<u4")
        end = len(ids) // whole * whole
        for i in range(0, end, PAGE_IDS):
            self.pages.append(self.at)
            self._write(encode_page(ids[i : min(end, i + PAGE_IDS)]))
        self.held, self.n_held = [ids[end:].tobytes()], len(ids) - end

    def close(self) -> None:
        if self.n_held:
            self._flush(1)
        index = self.at
        self._write(np.array([k or 0 for k in self.keys], "<i8").tobytes())
        self._write(np.array([k is None for k in self.keys], "u1").tobytes())
        self._write(np.array(self.lengths, "<u8").tobytes())
        self._write(np.array(self.pages, "<u8").tobytes())
        self._write(struct.pack(TRAILER, len(self.keys), len(self.pages), index) + MAGIC)


def read_documents(file, size: int):
    """(key, ids) of each document in a seekable file of ``size`` bytes, reading page by page."""
    trailer = struct.calcsize(TRAILER)
    file.seek(0)
    first = file.read(len(MAGIC))
    file.seek(size - trailer - len(MAGIC))
    last = file.read(trailer + len(MAGIC))
    if first != MAGIC or last[trailer:] != MAGIC:
        raise ValueError("not a complete token file")
    n_docs, n_pages, index = struct.unpack(TRAILER, last[:trailer])
    file.seek(index)
    keys = np.frombuffer(file.read(8 * n_docs), "<i8").tolist()
    nulls = file.read(n_docs)
    lengths = np.frombuffer(file.read(8 * n_docs), "<u8").tolist()
    pages = np.frombuffer(file.read(8 * n_pages), "<u8").tolist()
    held, at = np.zeros(0, np.uint32), 0
    pages.reverse()
    for key, null, length in zip(keys, nulls, lengths, strict=True):
        parts = [held[at : at + length]]
        missing, at = length - len(parts[0]), at + length
        while missing:
            file.seek(pages.pop())
            head = file.read(struct.calcsize(PAGE_HEAD))
            held = decode_page(head, file.read(page_size(head)))
            parts.append(held[:missing])
            at, missing = len(parts[-1]), missing - len(parts[-1])
        yield None if null else key, parts[0] if len(parts) == 1 else np.concatenate(parts)
