"""Token ids of a corpus in Arrow files with sequences of equal length.

Documents are encoded in the order of their ids and laid end to end.  Each file
holds record batches of fixed-size lists: ``ids``, a sequence of tokens;
``mask``, one bit for each token that belongs to a document (the last sequence
of a file is filled up); and ``first``, one bit for each token that begins a
document.  Any sequence can be read in place from a mapped file.  Beside each
file lies a small one with the ids and lengths of its documents.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE = 1024
#: Sequences in a record batch.
BATCH = 512
#: Pieces of text whose ids a worker keeps.
KEPT = 600_000
#: A line break between two characters, and an ASCII mark after an ASCII letter.
BREAK = re.compile(r"\n(?=\S)(?<=\S\n)")
MARK = re.compile(r"[!-/:-@\[-`{-~](?<=[A-Za-z].)")


def pieces_of(text: str) -> list[str]:
    """``text`` cut before single spaces, around single line breaks and between letters and marks."""
    return MARK.sub("\0\\g<0>", BREAK.sub("\0\n\0", text).replace(" ", "\0 ")).split("\0")


class Encoder:
    """Encodes texts with a tokenizer file, piece by piece where that gives the
    same ids: byte-level tokenizers never join what stands before a single
    space, at a line break or before a mark with what follows, so that a piece
    seen before need not be encoded again."""

    def __init__(self, path: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.end = np.array([end], self.kind).tobytes()
        made = json.loads(self.tokenizer.to_str())
        split = made["pre_tokenizer"] or {}
        self.by_piece = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and not made["normalizer"]
        self.special = [x["content"] for x in made["added_tokens"]] + ["\0"]
        self.seen: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.kind).tobytes() for x in found]

    def as_whole(self, text: str) -> bool:
        """Whether a text must not be cut: for its special tokens or runs of white space."""
        return (not self.by_piece or any(x in text for x in self.special) or len(text) > 1 and text[-2:].isspace()
                or bool(re.search(r" \s", text) and re.search(r"\s \s", text)))

    def documents(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, with the end id, as bytes."""
        whole = [self.as_whole(t) for t in texts]
        cut = [[] if w else pieces_of(t) for t, w in zip(texts, whole, strict=True)]
        new = set(chain.from_iterable(cut)).difference(self.seen)
        if len(self.seen) + len(new) > KEPT:
            self.seen.clear()
            new = set(chain.from_iterable(cut))
        new = list(new)
        self.seen.update(zip(new, self.encode(new), strict=True))
        rest = iter(self.encode([t for t, w in zip(texts, whole, strict=True) if w]))
        for parts, w in zip(cut, whole, strict=True):
            yield (next(rest) if w else b"".join(map(self.seen.__getitem__, parts))) + self.end


_encoders: dict[tuple[str, int], Encoder] = {}


def encoder(path: str, end: int) -> Encoder:
    """One encoder for each worker process, which keeps what it has seen."""
    return _encoders.setdefault((path, end), _encoders.get((path, end)) or Encoder(path, end))


class Writer:
    """Writes documents as sequences; the file appears when it is complete."""

    def __init__(self, folder: str, number: int, kind: type, sequence: int):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.path, self.own = f"{root}/part-{number:05d}.arrow", f"{root}/.part-{number:05d}-{uuid.uuid4().hex}"
        self.kind, self.sequence, self.rest, self.marks = np.dtype(kind), sequence, bytearray(), []
        bits = pa.list_(pa.uint8(), sequence // 8)
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(self.kind), sequence), "mask": bits, "first": bits})
        self.out = self.files.open_output_stream(self.own)
        self.file = pa.ipc.new_file(self.out, self.schema)

    def add(self, ids: bytes) -> None:
        self.marks.append(len(self.rest) // self.kind.itemsize)
        self.rest += ids
        full = BATCH * self.sequence * self.kind.itemsize
        while len(self.rest) >= full:
            self.write(bytes(self.rest[:full]))
            del self.rest[:full]

    def write(self, data: bytes) -> None:
        ids = np.frombuffer(data, self.kind)
        size = -(-len(ids) // self.sequence) * self.sequence
        first, mask = np.zeros(size, bool), np.arange(size) < len(ids)
        first[[m for m in self.marks if m < len(ids)]] = True
        self.marks = [m - len(ids) for m in self.marks if m >= len(ids)]
        bits = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(x, bitorder="little")), self.sequence // 8)
        ids = pa.FixedSizeListArray.from_arrays(pa.array(np.pad(ids, (0, size - len(ids)))), self.sequence)
        self.file.write_batch(pa.RecordBatch.from_arrays([ids, bits(mask), bits(first)], schema=self.schema))

    def close(self, documents: pa.Table) -> None:
        if self.rest:
            self.write(bytes(self.rest))
        self.file.close()
        self.out.close()
        with self.files.open_output_stream(f"{self.own}.documents") as out, pa.ipc.new_file(out, documents.schema) as file:
            file.write_table(documents)
        self.files.move(f"{self.own}.documents", f"{self.path}.documents")
        self.files.move(self.own, self.path)


class Sequences:
    """One file of sequences, read in place where it lies on a local disk."""

    def __init__(self, path: str):
        files, path = fs.FileSystem.from_uri(path)
        read = (lambda p: pa.memory_map(p)) if isinstance(files, fs.LocalFileSystem) else files.open_input_file
        self.file = pa.ipc.open_file(read(path))
        self.documents = pa.ipc.open_file(read(f"{path}.documents")).read_all()
        self.size = BATCH * self.file.schema.field("ids").type.list_size

    def batch(self, k: int) -> np.ndarray:
        """All ids of a record batch, without copying them."""
        return self.file.get_batch(k).column("ids").flatten().to_numpy()

    def tokens(self) -> Iterator[np.ndarray]:
        """The ids of each document in turn."""
        at, number, data = 0, -1, np.zeros(0)
        for n in self.documents.column("n_tokens").to_pylist():
            found = []
            while n:
                if at // self.size != number:
                    number = at // self.size
                    data = self.batch(number)
                found.append(data[at % self.size:at % self.size + n])
                at, n = at + len(found[-1]), n - len(found[-1])
            yield found[0] if len(found) == 1 else np.concatenate(found)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int, sequence: int = SEQUENCE) -> DataFrame:
    """Write ``docs`` (doc_id, text) to ``folder`` and return the files, in
    order: path, number, documents and tokens.

    Null texts count as empty: they have their end id only.  Rows without an id
    come first, rows that repeat one stand side by side.  A table without rows
    gives no files."""
    spark = docs.sparkSession
    uri = folder if "://" in folder else folder.replace("file:/", "file:///", 1) if folder.startswith("file:") else f"file://{folder}"
    made, local = fs.FileSystem.from_uri(uri)
    made.create_dir(local)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, own, out = TaskContext.get().partitionId(), encoder(tokenizer, end), None
        ids, sizes = [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                out = out or Writer(uri, number, own.kind, sequence)
                for data in own.documents([t or "" for t in part.column("text").to_pylist()]):
                    out.add(data)
                    sizes.append(len(data) // out.kind.itemsize)
                ids.append(part.column("doc_id"))
        if out:
            out.close(pa.table({"doc_id": pa.chunked_array(ids), "n_tokens": pa.array(sizes, pa.int64())}))
            yield pa.RecordBatch.from_pydict({"number": pa.array([number], pa.int32()), "documents": [len(sizes)], "tokens": [sum(sizes)]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "number int, documents long, tokens long").collect()  # one row for each file
    rows = [(f"{uri}/part-{r[0]:05d}.arrow", *r) for r in sorted(files)]
    return spark.createDataFrame(rows, "path string, number int, documents long, tokens long")


def read_documents(files: DataFrame, kind: str = "long") -> DataFrame:
    """The documents in ``files``, as written: doc_id, start (tokens before it
    in all files), n_tokens and ids_crc32 of its ids as 32-bit integers."""
    rows, start, before = sorted(files.collect(), key=lambda r: r["number"]), 0, []
    for r in rows:
        before.append((r["path"], start))
        start += r["tokens"]

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for path, start in zip(part["path"], part["start"], strict=True):
                file = Sequences(path)
                sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in file.tokens()]
                found = file.documents.to_pandas(integer_object_nulls=True)
                found["start"] = start + found["n_tokens"].cumsum() - found["n_tokens"]
                yield found.assign(ids_crc32=np.array(sums, np.int64))[["doc_id", "start", "n_tokens", "ids_crc32"]]

    places = files.sparkSession.createDataFrame(before, "path string, start long").repartition(max(1, len(before)))
    return places.mapInPandas(read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
