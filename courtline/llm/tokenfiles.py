"""Token-id files that open at any document.

A file holds one independent zstandard frame for each document, in ascending
order of the ids, then a skippable frame with the documents' ids, and last a seek
table in the zstandard seekable format: the compressed size, the plain size and a
checksum of every frame.  Any zstandard decoder reads the whole file as one run of
little-endian token ids; a reader that wants some documents reads the table and
decompresses their frames only.

Writers put a file under a temporary name and rename it when it is complete, so a
task that is run again leaves the same file, never half of one.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courtline.llm.pieces import PieceTable, Splitter, code_points, load_tokenizer, special_strings, spread, text_runs
from courtline.plans.storage import fresh_path

END_ID = 2
LEVEL = 3

INDEX_MAGIC, TABLE_MAGIC, SEEK_MAGIC = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_INDEX = np.dtype([("known", "u1"), ("doc_id", "<i8")])


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece once.

    Most pieces repeat; the library encodes new ones, and their ids are remembered.  A
    text that holds the string of an added token is given to the library whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.special, _ = special_strings(self.tokenizer)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.splitter, self.table = Splitter(self.tokenizer), PieceTable(self._learn)
        (self.line_end,) = self._ids("\n")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has.

        A line end is always a piece, and a token, of its own before text.  So pieces with
        text are encoded as lines, many at once, which saves most of the library's time.
        """
        gaps = [k for k, piece in enumerate(pieces) if piece.isspace()]
        lines = np.setdiff1d(np.arange(len(pieces)), gaps).tolist()
        found = np.array(self._ids("\n".join(["", *map(pieces.__getitem__, lines)])), np.int64)
        ends = np.flatnonzero(found == self.line_end)
        single = [self._ids(pieces[k]) for k in gaps]
        ids = np.concatenate([found[found != self.line_end], *single]).astype(np.int64)
        sizes = np.r_[np.diff(np.r_[ends, len(found)]) - 1, np.array([*map(len, single)], np.int64)]
        order = np.argsort(np.r_[lines, gaps], kind="stable")
        return ids[spread((np.cumsum(sizes) - sizes)[order], sizes[order])], sizes[order]

    def encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as the library gives them without adding special tokens."""
        whole = {k: self._ids(text) for k, text in enumerate(texts) if self.special and self.special.search(text)}
        for run in text_runs(texts):
            text, chars, offsets = code_points(["" if k in whole else texts[k] for k in range(run.start, run.stop)])
            starts, ends, _ = self.splitter.split(chars, offsets)
            begins, sizes = self.table.find(text, chars, starts, ends)
            ids = self.table.values[spread(begins, sizes)].astype(f"<u{self.width}")
            cuts = np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, offsets)].tolist()
            for k, begin, end in zip(range(run.start, run.stop), cuts, cuts[1:]):
                yield np.array(whole[k], ids.dtype) if k in whole else ids[begin:end]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def write_file(path: str, documents: Iterator[tuple[int | None, np.ndarray]]) -> tuple[int, int]:
    """Write a file of (doc_id, ids) and return its numbers of documents and ids."""
    place, name = fs.FileSystem.from_uri(path)
    place.create_dir(os.path.dirname(name), recursive=True)
    packer = zstandard.ZstdCompressor(level=LEVEL)
    entries, index, total, width = [], [], 0, 2
    part = f"{name}.{os.urandom(8).hex()}.part"
    with place.open_output_stream(part) as out:
        for doc_id, ids in documents:
            plain = ids.tobytes()
            packed = packer.compress(plain)
            out.write(packed)
            entries.append((len(packed), len(plain), xxh64_intdigest(plain) & 0xFFFFFFFF))
            index.append((doc_id is not None, doc_id or 0))
            total, width = total + len(ids), ids.itemsize
        known = _skippable(INDEX_MAGIC, bytes([width]) + np.array(index, _INDEX).tobytes())
        out.write(known)
        entries.append((len(known), 0, xxh64_intdigest(b"") & 0xFFFFFFFF))
        footer = struct.pack("<IBI", len(entries), CHECKSUMS, SEEK_MAGIC)
        out.write(_skippable(TABLE_MAGIC, np.array(entries, _ENTRY).tobytes() + footer))
    place.move(part, name)
    return len(index), total


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        place, name = fs.FileSystem.from_uri(path)
        self.path, self.file = path, place.open_input_file(name)
        size = self.file.size()
        frames, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEK_MAGIC or flags != CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        self.entries = np.frombuffer(self.file.read_at(frames * _ENTRY.itemsize, size - 9 - frames * _ENTRY.itemsize), _ENTRY)
        self.starts = np.r_[0, np.cumsum(self.entries["packed"], dtype=np.int64)]
        known = self.file.read_at(int(self.entries["packed"][-1]), int(self.starts[-2]))
        self.width, self.index = known[8], np.frombuffer(known, _INDEX, offset=9)

    @property
    def doc_ids(self) -> list[int | None]:
        return [doc_id if known else None for known, doc_id in self.index.tolist()]

    def ids(self, number: int) -> np.ndarray:
        """The ids of the document at a place in the file; only its frame is read, and checked."""
        packed, plain, checksum = self.entries[number].tolist()
        content = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.starts[number])), max_output_size=plain)
        if xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"{self.path}: document {number} is damaged")
        return np.frombuffer(content, f"<u{self.width}")

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The ids of every document with this id."""
        return [self.ids(k) for k in np.flatnonzero((self.index["doc_id"] == doc_id) & (self.index["known"] == 1))]


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> list[tuple[str, int, int]]:
    """Encode all texts, append ``end_id`` to each, and write them in ascending order of doc_id.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text is empty; rows
    that repeat a doc_id follow one another, ordered by text; null ids come first.
    Returns (path, documents, ids) of each file, in order: a row for each task.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                    yield doc_id, np.append(ids, ids.dtype.type(end_id))

        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}.zst"
        documents_written, ids_written = write_file(path, documents())
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "documents": [documents_written], "ids": [ids_written]})

    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "part long, path string, documents long, ids long").collect()
    return [(f.path, f.documents, f.ids) for f in sorted(files) if f.documents]


def read_token_files(spark: SparkSession, files: list[tuple[str, int, int]]) -> DataFrame:
    """Every document of some files in order: doc_id, start (ids before it), n_tokens and ids_crc32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    starts = accumulate((ids for *_, ids in files), initial=0)
    listed = spark.createDataFrame([(path, start) for (path, *_), start in zip(files, starts)], "path string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                file = TokenFile(path)
                doc_ids = file.doc_ids
                sizes = file.entries["plain"][:-1].astype(np.int64) // file.width
                checksums = [zlib.crc32(file.ids(k).astype("<u4")) for k in range(len(doc_ids))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(checksums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return listed.repartition(max(1, len(files)), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents as token-id files in a new shared folder and list them as read back.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(spark, write_token_files(docs, tokenizer_file, fresh_path(spark, "token-files")))


def encoded_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the table of documents; for each one its place, length and checksum in the files."""
    return encoded_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
