"""Token files: one array of ids for all documents, with coded boundaries.

A file holds the ids of its documents one after another, then the documents'
ends and ids in Elias-Fano code, then a fixed trailer with the lengths of
these parts. Files follow each other in ascending order of document ids.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.elias_fano import EliasFano
from folio.llm.storage import staged
from folio.llm.tokens import piece_tokenizer

MAGIC = b"TOKENIDS"
_TRAILER = struct.Struct("<8sBQQqQ")
READ_IDS = 1 << 20


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Filesystem and inner path of a Hadoop path such as ``file:/data``."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _trailer(*fields: int) -> bytes:
    return _TRAILER.pack(MAGIC, *fields)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode all texts into token files; one row for each file written.

    Every document's ids end in ``end_id``; null texts have no others. Rows
    without an id come first, rows with one id follow each other in any order.
    ``folder`` must be reachable by all executors. A task that runs again
    writes under a new name, and only the files of the returned table count.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, ends, ids, no_id, total = piece_tokenizer(tokenizer_path), [], [], 0, 0
        end, width = tokenizer.pack([end_id]), np.dtype(tokenizer.id_type).itemsize
        path = f"{folder}/{uuid.uuid4().hex}.tokens"
        filesystem, inner = _filesystem(path)
        with filesystem.open_output_stream(inner) as out:
            for frame in frames:
                no_id += int(frame["id"].isna().sum())
                ids.append(frame["id"].dropna().to_numpy(np.int64))
                for text in frame["text"]:
                    packed = tokenizer.packed_text(text or "") + end
                    total += len(packed) // width
                    ends.append(total)
                    out.write(packed)
            ids = np.concatenate(ids) if ids else np.zeros(0, np.int64)
            first = int(ids[0]) if len(ids) else 0
            bounds, names = EliasFano.of(np.array(ends, np.uint64)).to_bytes(), EliasFano.of(ids - first).to_bytes()
            out.write(bounds + names + _trailer(width, len(bounds), len(names), first, no_id))
        if ends:
            yield pd.DataFrame({"path": [path], "part": [TaskContext.get().partitionId()],
                                "documents": [len(ends)], "tokens": [total]})

    return staged(ordered.mapInPandas(write, "path string, part int, documents long, tokens long"), "token-files")


class TokenFile:
    """Random access to the documents of one token file."""

    def __init__(self, path: str):
        filesystem, inner = _filesystem(path)
        self.file = filesystem.open_input_file(inner)
        size = self.file.size()
        magic, self.width, bounds, names, self.first, self.no_id = _TRAILER.unpack(
            self.file.read_at(_TRAILER.size, size - _TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        at = size - _TRAILER.size - names
        self.names = EliasFano.from_bytes(self.file.read_at(names, at))
        self.ends = EliasFano.from_bytes(self.file.read_at(bounds, at - bounds))

    def __len__(self) -> int:
        return self.ends.count

    def name(self, index: int) -> int | None:
        """Document id of a row."""
        return self.names[index - self.no_id] + self.first if index >= self.no_id else None

    def span(self, index: int) -> tuple[int, int]:
        """Where a document's ids begin and end."""
        return self.ends[index - 1] if index else 0, self.ends[index]

    def ids(self, start: int, stop: int) -> np.ndarray:
        data = self.file.read_at((stop - start) * self.width, start * self.width)
        return np.frombuffer(data, f"<u{self.width}")


def read_tokens(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``start``, ``n_tokens`` and ``ids_crc32`` of every document, from the files.

    ``start`` counts the ids of all documents before it, and the checksum runs
    over its ids as little-endian unsigned 32-bit numbers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, shift in zip(frame["path"], frame["before"]):
                file, done = TokenFile(path), 0
                names = pd.Series([None] * file.no_id + list(file.names.part(0, file.names.count) + file.first),
                                  dtype="Int64")
                ends = np.append(0, file.ends.part(0, len(file)))
                while done < len(file):
                    last = max(done + 1, int(np.searchsorted(ends, ends[done] + READ_IDS, side="right")) - 1)
                    ids = file.ids(int(ends[done]), int(ends[last])).astype("<u4")
                    spans = ends[done:last + 1] - ends[done]
                    yield pd.DataFrame({
                        "id": names.iloc[done:last], "start": ends[done:last] + shift, "n_tokens": np.diff(spans),
                        "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(spans[:-1], spans[1:])]})
                    done = last

    number = max(1, files.count())
    return placed.repartition(number).mapInPandas(
        read, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)
