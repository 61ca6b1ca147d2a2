"""Token ids of a corpus in Arrow files of equal sequences, for training jobs that read any sequence at once.

A file holds record batches of ``BATCH`` sequences each (the last has fewer). A sequence is a fixed-size list of
``LENGTH`` ids with a mask of as many bits, which are true but for the padding at the end of the file. So a memory-mapped
file gives every sequence and its mask without copying (``TokenFile``). Ids take two bytes where the vocabulary allows it.
Documents follow each other without gaps, each ended by an id of its own; the ``documents`` column lists those that begin
in each sequence.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm.texts import documents, flat_bytes, slices
from tidewatch.session import new_run_dir

LENGTH = 2048
BATCH = 256
END_ID = 2
#: Pieces whose ids a Python worker remembers, at most; beyond that it starts afresh.
REMEMBERED = 2_000_000

_SPACE, _LETTER, _OTHER, _BEYOND_ASCII = range(4)
_KIND = np.array([_SPACE if chr(b) in " \t\n\v\f\r" else _BEYOND_ASCII if b > 127 else _LETTER if chr(b).isalpha() else _OTHER
                  for b in range(256)], np.uint8)


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bounds of pieces: at the edges of texts and of white space, and between a letter and another ASCII character."""
    kind = _KIND[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1  # second byte of À to ÿ, all letters but the signs for times and divided by
    kind[accented[(data[accented] != 0x97) & (data[accented] != 0xB7)]] = _LETTER
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = ((kind[1:] == _SPACE) != (kind[:-1] == _SPACE)) | ((kind[:-1] == _LETTER) & (kind[1:] == _OTHER))
    cut[offsets] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts with a tokenizer of the tokenizers library, without special tokens.

    With ``by_piece`` each distinct piece of text is encoded once and remembered. That is several times faster and gives
    the same ids if the tokenizer drops white space and never joins a letter with an ASCII character that is none.
    """

    def __init__(self, definition: str, by_piece: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer, self.by_piece = Tokenizer.from_str(definition), by_piece
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.offsets = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]

    def _learn(self, pieces: list[bytes]) -> None:
        new = [piece for piece in pieces if piece not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            new = pieces
        for first in range(0, len(new), 5000):
            some = new[first:first + 5000]
            found = self.tokenizer.encode([piece.decode() for piece in some], is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(some))
            self.ids.append(np.array(found.ids, np.uint32))
            self.offsets.append(self.offsets[-1][-1] + np.cumsum(counts))
            self.known.update(zip(some, range(len(self.known), len(self.known) + len(some))))
        self.ids, self.offsets = [np.concatenate(self.ids)], [np.concatenate(self.offsets)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; null counts as empty."""
        data, offsets = flat_bytes(texts)
        if not self.by_piece or any(token in data.tobytes() for token in self.special):
            found = [self.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts.to_pylist()]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        bounds = _pieces(data, offsets)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        distinct = pieces.dictionary_encode()
        names = distinct.dictionary.to_pylist()
        self._learn(names)
        of_piece = np.array([self.known[name] for name in names])[distinct.indices.to_numpy()]
        first = self.offsets[0][of_piece]
        counts = self.offsets[0][of_piece + 1] - first
        before = np.concatenate(([0], np.cumsum(counts)))
        ids = self.ids[0][np.arange(before[-1]) + np.repeat(first - before[:-1], counts)]
        return ids, np.diff(before[np.searchsorted(bounds, offsets)])


@lru_cache(maxsize=2)
def _encoder(definition: str, by_piece: bool) -> Encoder:
    """The encoder of this Python worker, kept from task to task."""
    return Encoder(definition, by_piece)


class _Writer:
    """Writes the documents of one task to one file. It gets its name only when it is complete, so a repeated task replaces it."""

    def __init__(self, folder: str, name: str, id_type: pa.DataType, kind: str, length: int, batch: int):
        self.store, root = fs.FileSystem.from_uri(folder)
        self.path, self.draft = f"{root}/{name}", f"{root}/_{name}.{uuid.uuid4().hex}"
        self.kind, self.length, self.batch, self.written, self.filled = kind, length, batch, 0, 0
        self.waiting: list[np.ndarray] = []
        self.documents = pa.list_(pa.struct([("id", id_type), ("first", pa.int64())]))
        self.starts: list[tuple[pa.Array, np.ndarray]] = []
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", self.documents)])
        self.stream = self.store.open_output_stream(self.draft)
        self.file = pa.ipc.new_file(self.stream, self.schema)

    def add(self, names: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self.starts.append((names, self.written + self.filled + np.cumsum(counts) - counts))
        self.waiting.append(ids.astype(self.kind))
        self.filled += len(ids)
        if self.filled >= self.batch * self.length:
            self._write(self.filled // (self.batch * self.length) * self.batch)

    def _write(self, sequences: int) -> None:
        ids, size = np.concatenate(self.waiting), sequences * self.length
        names, firsts = pa.concat_arrays([n for n, _ in self.starts]), np.concatenate([f for _, f in self.starts])
        self.waiting, here = [ids[size:]], ids[:size]
        mask = np.arange(size) < len(here)
        here = np.concatenate((here, np.zeros(size - len(here), self.kind)))
        bounds = np.searchsorted(firsts, self.written + np.arange(sequences + 1) * self.length)
        self.starts = [(names[bounds[-1]:], firsts[bounds[-1]:])]
        begun = pa.StructArray.from_arrays([names[:bounds[-1]], pa.array(firsts[:bounds[-1]])], fields=list(self.documents.value_type))
        listed = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), begun)
        table = pa.table([pa.FixedSizeListArray.from_arrays(pa.array(a), self.length) for a in (here, mask)] + [listed], schema=self.schema)
        self.file.write_table(table, self.batch)
        self.written, self.filled = self.written + size, len(self.waiting[0])

    def close(self) -> int:
        """Completes the file and gives the number of ids in it."""
        total = self.written + self.filled
        if self.filled:
            self._write(-(-self.filled // self.length))
        self.file.close()
        self.stream.close()
        self.store.move(self.draft, self.path)
        return total


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, by_piece: bool = False, end_id: int = END_ID,
                 length: int = LENGTH, batch: int = BATCH) -> list[tuple[str, int]]:
    """Writes the ids of ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order; the files and the number of ids in each.

    ``folder`` is shared by all executors (a path or any address that pyarrow can write to). Null texts count as empty
    and have only their end. Rows without an id come first; rows with equal ids follow each other by text. Other columns
    are ignored. An empty table gives no files. One short row for each file comes to the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = "uint16" if max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1) < 1 << 16 else "uint32"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, name, encoder = None, f"part-{TaskContext.get().partitionId():06d}.arrow", _encoder(definition, by_piece)
        for part in slices(batches, "text"):
            writer = writer or _Writer(folder, name, part.schema.field("doc_id").type, kind, length, batch)
            ids, counts = encoder.encode(part.column("text"))
            writer.add(part.column("doc_id"), np.insert(ids, np.cumsum(counts), end_id), counts + 1)
        if writer:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([writer.close()])], ["name", "size"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return sorted((row.name, row.size) for row in ordered.mapInArrow(write, "name string, size long").collect())


class TokenFile:
    """The sequences of one file by number, without copying where the file system can map it into memory."""

    def __init__(self, address: str):
        store, path = fs.FileSystem.from_uri(address)
        self.source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        self.file = pa.ipc.open_file(self.source)
        self.batch = self.file.get_batch(0).num_rows
        self.size = (self.file.num_record_batches - 1) * self.batch + self.file.get_batch(self.file.num_record_batches - 1).num_rows

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, number: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Ids and mask of a sequence, as views of the file."""
        if not 0 <= number < self.size:
            raise IndexError(number)
        rows = self.file.get_batch(number // self.batch)
        return tuple(rows.column(c)[number % self.batch].values for c in ("ids", "mask"))

    def documents(self) -> Iterator[tuple[object, int, int, int]]:
        """Id, first place, number of ids and checksum of each document, one batch of sequences at a time."""
        name, first, check, at = None, None, 0, 0
        for number in range(self.file.num_record_batches):
            rows = self.file.get_batch(number)
            ids = rows.column("ids").flatten().to_numpy()[:rows.column("mask").flatten().true_count].astype("<u4")
            begun = rows.column("documents").flatten()
            starts = begun.field("first").to_numpy()
            cuts = [0, *(starts - at).tolist(), len(ids)]
            for a, b, begins in zip(cuts, cuts[1:], [None, *zip(begun.field("id").to_pylist(), starts.tolist())]):
                if begins:
                    if first is not None:
                        yield name, first, begins[1] - first, check
                    (name, first), check = begins, 0
                check = crc32(ids[a:b], check)
            at += len(ids)
        yield name, first, at - first, check


def read_documents(spark: SparkSession, folder: str, files: list[tuple[str, int]], id_type: str = "long") -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of each document in the files."""
    before = np.cumsum([0, *(size for _, size in files)]).tolist()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows = []
            for name, first, n, check in TokenFile(f"{folder}/{files[number][0]}").documents():
                rows.append({"doc_id": name, "start": before[number] + first, "n_tokens": n, "ids_crc32": check})
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encodes the ``documents`` into files in the shared folder, and tells from the files where each document lies."""
    docs, folder = documents(spark, base_dir), new_run_dir(spark, "tokens")
    files = write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), by_piece=True)
    return read_documents(spark, folder, files, docs.schema["doc_id"].dataType.simpleString())
