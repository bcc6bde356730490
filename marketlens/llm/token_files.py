"""Token ids of a corpus in Arrow files that give direct access to equal-length sequences.

Documents are spread by range over their ids, and every task writes one Arrow
file.  Its record batches hold ``BATCH`` sequences each, a column of ``ids``
and one of the ``mask`` that tells ids from padding, both lists of fixed size.
Sequence ``s`` of a file is row ``s % BATCH`` of batch ``s // BATCH``, readable
in place from a mapped file.  An index tells where each document lies.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.frames import fresh_folder, stored
from marketlens.session import ship_package

LENGTH, BATCH = 2_048, 64
#: Pieces of text whose ids a Python worker remembers, also while it does other work; about 90 MB.
REMEMBERED = 400_000
_CUT = re.compile(r"(?<=\S)(?= \S)")


class _Spaced(Exception):
    """A piece has white space at an end, so a text can't be cut at each space."""


class _Alphabet(dict):
    """How a byte-level tokenizer writes each character."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, character: str) -> str:
        value = self[character] = "".join(unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(character))
        return value


class Encoder(dict):
    """Ids of texts as the tokenizer gives them, remembered for pieces between single spaces.

    A byte-level tokenizer never joins what lies on both sides of a space
    between two words, so pieces can be encoded apart.  Keys are pieces without
    the space before them; a piece without one has a space as a prefix of its
    key.  Texts that hold one of the tokenizer's special strings, and tokenizers
    of other kinds, are encoded whole.
    """

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.alphabet = self.tokenizer.model, _Alphabet(self.tokenizer)
        self.in_pieces = self.tokenizer.normalizer is None and type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel"

    def _ids(self, piece: str) -> bytes:
        space, letters = (" ", piece[1:]) if piece[:1] == " " else ("", piece)
        if letters.isalpha():  # one word is one unit for the tokenizer's model
            units = ["".join(map(self.alphabet.__getitem__, space + letters))]
        else:
            units = [unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)]
        return array("H" if self.kind is np.uint16 else "I", [t.id for unit in units for t in self.model.tokenize(unit)]).tobytes()

    def __missing__(self, key: str) -> bytes:
        piece = key[1:] if key[:1] == " " else f" {key}"
        if not key.strip() or key[-1].isspace() or key.lstrip(" ")[0].isspace():
            raise _Spaced
        if key[-1] in ".," and key[:-1].strip().isalpha():  # a unit of its own after a word
            value = self[key[:-1]] + self[f" {key[-1]}"]
        else:
            value = self._ids(piece)
        if len(self) < REMEMBERED:
            self[key] = value
        return value

    def encode(self, text: str) -> bytes:
        if not self.in_pieces or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        try:
            first, *rest = text.split(" ")
            return self[f" {first}"] + b"".join(map(self.__getitem__, rest))
        except _Spaced:
            return b"".join(map(self._ids, _CUT.split(text)))


@lru_cache(maxsize=1)
def shared_encoder(source: str) -> Encoder:
    """The encoder of this Python worker: tasks that it runs in turn share the remembered pieces."""
    return Encoder(source)


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class SequenceWriter:
    """Packs ids into sequences of one length and writes full batches."""

    def __init__(self, sink, kind, length: int):
        item = pa.from_numpy_dtype(kind)
        self.length, self.kind = length, kind
        self.schema = pa.schema({"ids": pa.list_(item, length), "mask": pa.list_(pa.bool_(), length)})
        self.file, self.held, self.size = pa.ipc.new_file(sink, self.schema), [], 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= BATCH * self.length:
            flat, step = np.concatenate(self.held), BATCH * self.length
            for at in range(0, len(flat) - step + 1, step):
                self._write(flat[at : at + step], step)
            self.held = [flat[len(flat) // step * step :].copy()]
            self.size = len(self.held[0])

    def _write(self, ids: np.ndarray, used: int) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, np.arange(len(ids)) < used)]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.size:
            flat = np.concatenate(self.held)
            self._write(np.pad(flat, (0, -len(flat) % self.length)), len(flat))
        self.file.close()


class SequenceReader:
    """Reads ids of a range of positions from a file of sequences."""

    def __init__(self, uri: str):
        system, path = _file_system(uri)
        source = pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
        self.file, self.at, self.flat = pa.ipc.open_file(source), -1, None

    def read(self, start: int, n: int) -> np.ndarray:
        parts = []
        while n:
            if self.at < 0 or not self.first <= start < self.first + len(self.flat):
                length = self.file.schema.field("ids").type.list_size
                self.at = start // (BATCH * length)
                self.first = self.at * BATCH * length
                self.flat = self.file.get_batch(self.at).column("ids").flatten().to_numpy()
            part = self.flat[start - self.first : start - self.first + n]
            parts.append(part)
            start, n = start + len(part), n - len(part)
        return np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, length: int = LENGTH) -> DataFrame:
    """Write the ids of all texts of ``docs`` (doc_id, text, any others) below ``folder``; return the index.

    The index has doc_id, file, at (the document's first id in the file), start
    (ids of all documents before it) and n_tokens.  Documents follow in
    ascending order of id, rows without one first; repeated ids keep all their
    rows.  Every document ends with ``end_id``; a null text is only that.  An
    empty table writes no sequences and gives an empty index.  ``folder`` must
    be one that all executors share.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as f:
        source = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        encoder = shared_encoder(source.value)
        system, base = _file_system(folder)
        system.create_dir(base, recursive=True)
        name = f"part-{part:06d}.arrow"
        draft = posixpath.join(base, f".{name}-{uuid.uuid4().hex}")
        end, at, number = np.array([end_id], encoder.kind), 0, 0
        with system.open_output_stream(draft) as sink:
            writer = SequenceWriter(sink, encoder.kind, length)
            for batch in (b for some in ([first], batches) for b in some):
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = np.concatenate([np.frombuffer(encoder.encode(text.as_py() or ""), encoder.kind), end])
                    writer.add(ids)
                    rows.append((part, doc_id, number, name, at, len(ids)))
                    at, number = at + len(ids), number + 1
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=["part", "doc_id", "number", "file", "at", "n_tokens"])
            writer.close()
        system.move(draft, posixpath.join(base, name))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = stored(rows.mapInArrow(write, "part long, doc_id long, number long, file string, at long, n_tokens long"), "token-index")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("size")).withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    return index.join(files.drop("size"), "part").select("doc_id", "file", "at", (F.col("before") + F.col("at")).alias("start"), "n_tokens")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """The documents of an index read back from their files: doc_id, start, n_tokens and ids_crc32.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, reader = None, None
        for batch in batches:
            sums = []
            for file, at, n in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
                if file != opened:
                    opened, reader = file, SequenceReader(posixpath.join(folder, file))
                sums.append(zlib.crc32(reader.read(at, n).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all texts of ``docs`` to a fresh folder of token files and read them back.

    The tokenizer's file defaults to byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    folder = fresh_folder(docs.sparkSession, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_tokens(write_tokens(docs, folder, tokenizer), folder)


def document_tokens(spark, root: str) -> DataFrame:
    """Token files of the table ``documents``, read back."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"))
