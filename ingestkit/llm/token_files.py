"""Tokenised corpora as compact binary files (``pfor``), written and read by Spark tasks.

Documents are sorted by key over the whole table, so file after file the ids form one long
sequence.  Each task writes a file of its own name and reports it in a manifest; a task that is run
again writes another file, and files that no manifest row names are never read.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestkit.llm.pfor import TokenFileWriter, read_documents
from ingestkit.llm.shared import stored, table
from ingestkit.storage import new_run_dir
from ingestkit.taskfs import task_filesystem

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
ENCODERS: dict[str, "Encoder"] = {}
# Latin letters.  A character after them that might be a letter of another script is told apart below.
LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
# Byte-level vocabularies write these bytes as the characters from U+0100 on, in this order; other
# bytes stand for themselves.
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
CHUNK = 1 << 21  # characters whose words are looked up together
CHUNK_TEXTS = 10_000


def chunks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in lists of about two million characters; a longer text comes alone."""
    held, size = [], 0
    for text in texts:
        if held and (size + len(text) > CHUNK or len(held) == CHUNK_TEXTS):
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def words_of(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts cut before each space and line feed: the different words, the place of each word of the
    texts among them, and where each text's words end.  A word keeps its line feed, not its space."""
    cut = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n"), " ")
    ends = cut.offsets.to_numpy()[1:] - cut.offsets[0].as_py()
    coded = cut.flatten().dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), ends


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` with these starts and lengths, one after another."""
    before = np.cumsum(lengths) - lengths
    return flat[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


class Encoder(dict):
    """Token ids of texts, as bytes of unsigned 32-bit integers.

    A byte-level tokenizer never joins a word with what stands before its space or line feed, so a
    text's ids are those of its words.  Words repeat, so their ids are remembered until they fill
    ``limit`` bytes.  Texts with white space in other places are encoded whole.
    """

    def __init__(self, path: str, limit: int = 64 << 20):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.limit, self.size = Tokenizer.from_file(path), limit, 0
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model, self.line_feed = self.tokenizer.model, self.whole("\n")

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _keep(self, word: str, ids: bytes) -> bytes:
        self[word] = ids
        self.size += len(word) + len(ids) + 160  # what Python adds to each entry
        return ids

    def __missing__(self, word: str) -> bytes:
        """Ids of a word after a space, or of one that begins with a line feed; empty if white space
        at its ends might join what stands beside it."""
        feed, after = (word[:1], word[1:]) if word[:1] == "\n" else ("", word)
        if not after or after[0].isspace() or after[-1].isspace():
            return b""
        letters = LETTERS.match(after)
        rest = after[letters.end() :] if letters else after
        if rest[:1] > "\u024f" or not letters:
            return self._keep(word, self.whole(word if feed else " " + word))
        if rest:
            # what follows the letters is a unit of its own, kept under a name that no word has
            tail = self.get("\n\n" + rest) or self._keep("\n\n" + rest, self.whole(rest))
            return self._keep(word, self[feed + letters[0]] + tail)
        # letters, with the space before them, are one unit, so the vocabulary alone decides
        plain = after if after.isascii() else after.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        ids = array("I", [token.id for token in self.model.tokenize(plain if feed else "\u0120" + plain)]).tobytes()
        return self._keep(word, self.line_feed + ids if feed else ids)

    def trim(self) -> None:
        """Forget all words once they fill the limit."""
        if self.size > self.limit:
            self.clear()
            self.size = 0

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text.  The texts' different words are looked up once, and their ids put
        together in one step."""
        for some in chunks(texts):
            self.trim()
            # a line feed stands in for the space that the first word lacks; its id is left out again
            words, codes, ends = words_of(["\n" + text for text in some])
            known = [self[word] for word in words]
            lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
            flat, starts = np.frombuffer(b"".join(known), np.uint32), np.cumsum(lengths) - lengths
            ids = gather(flat, starts[codes], lengths[codes])
            upto = np.concatenate([[0], np.cumsum(lengths[codes])])
            apart = np.concatenate([[0], np.cumsum(lengths[codes] == 0)])
            at = 0
            for text, end in zip(some, ends.tolist(), strict=True):
                # only what stands before the first line feed is empty in a text of plain words
                alone = apart[end] - apart[at] == 1
                yield ids[upto[at] + 1 : upto[end]].tobytes() if alone else self.whole(text)
                at = end

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))


def encoder(path: str) -> Encoder:
    if path not in ENCODERS:
        ENCODERS[path] = Encoder(path)
    return ENCODERS[path]


MANIFEST = "shard int, path string, n_docs long, n_tokens long, size long"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, text: str = "text", key: str = "doc_id", end_id: int = END_ID
) -> DataFrame:
    """Write the ids of all texts to ``folder`` in ascending order of ``key``, an end id after each.

    Returns the manifest, one row per file.  ``key`` is an integer; null keys come first, and rows
    with equal keys follow each other in the order of their texts.  A null text is empty, so only its
    end id is written.
    """
    end = array("I", [end_id]).tobytes()

    def write(batches):
        from pyspark import TaskContext

        ids, out, writer = encoder(tokenizer), None, None
        for batch in batches:
            if writer is None and batch.num_rows:
                context = TaskContext.get()
                path = f"{folder}/ids-{context.partitionId():06d}-{context.taskAttemptId()}.pfor"
                files, inner = task_filesystem(path)
                files.create_dir(os.path.dirname(inner), recursive=True)
                out = files.open_output_stream(inner)
                writer = TokenFileWriter(out)
            words = (text.as_py() or "" for text in batch.column(1))
            for doc, found in zip(batch.column(0).to_pylist(), ids.encode_all(words), strict=True):
                writer.add(doc, found + end)
        if writer:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([context.partitionId()], pa.int32()),
                    "path": [path],
                    "n_docs": [len(writer.keys)],
                    "n_tokens": [writer.n_ids],
                    "size": [writer.at],
                }
            )

    ordered = (
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
        .repartitionByRange(F.col("key").asc_nulls_first())
        .sortWithinPartitions(F.col("key").asc_nulls_first(), "text")
    )
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Documents read back from the files of a manifest.

    Columns: ``key``, ``start`` (ids before the document in the whole sequence), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and, if asked for, ``ids``.
    """

    def read(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                files, inner = task_filesystem(shard["path"])
                at, rows = shard["start"], []
                with files.open_input_file(inner) as file:
                    for doc, ids in read_documents(file, shard["size"]):
                        rows.append((doc, at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), *([ids] if with_ids else [])))
                        at += len(ids)
                        if len(rows) >= 2000:
                            yield packed(rows)
                            rows = []
                if rows:
                    yield packed(rows)

    def packed(rows):
        kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * with_ids
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names
        )

    names = [key, "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    schema = ", ".join(f"`{n}` {'array<long>' if n == 'ids' else 'long'}" for n in names)
    # one row per file, so the window is as small as the list of files
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return shards.repartition(max(1, manifest.count())).mapInArrow(read, schema)


def tokenise(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Write token files on shared storage and return what they hold, a row per document."""
    folder = new_run_dir(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, tokenizer, text, key), key)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the token files."""
    return tokenise(table(spark, tables_dir, "documents"), default_tokenizer())
