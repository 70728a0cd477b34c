"""Token ids of a corpus as memory-mappable files of equal-length sequences.

The ids of all documents, in ascending order of their ids, form one stream,
cut into sequences of equal length.  Each file is in Arrow's random-access
file format.  Its batches hold two fixed-size lists per row, the ids and a mask
that is false on the padding after a file's last document, so that any
sequence of a memory-mapped file is a view on the file and needs no copy.  A
second small file beside it says where each document begins.

Files are written by tasks under names of their own.  The returned manifest
lists the files of the tasks that succeeded, so a task that is repeated after
the loss of an executor leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.common import file_system, stored
from weblens.llm.tokens import encode, largest_id, tokenizer_file

#: Sequences in a batch: with 2,048 ids each, a batch is 2 or 4 MB.
ROWS = 512
PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceWriter:
    """Writes a stream of ids as batches of equal-length sequences with masks."""

    def __init__(self, path: str, length: int, dtype: np.dtype):
        self.length, self.dtype = length, dtype
        self.types = [pa.list_(pa.from_numpy_dtype(dtype), length), pa.list_(pa.bool_(), length)]
        self.schema = pa.schema([("input_ids", self.types[0]), ("mask", self.types[1])])
        fs, inner = file_system(path)
        self.sink = fs.open_output_stream(inner)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.kept, self.n = [], 0

    def add(self, ids: np.ndarray) -> None:
        self.kept.append(ids.astype(self.dtype))
        self.n += len(ids)
        if self.n >= ROWS * self.length:
            self.flush()

    def flush(self, last: bool = False) -> None:
        ids = np.concatenate([*self.kept, np.empty(0, self.dtype)])
        full = len(ids) if last else len(ids) // (ROWS * self.length) * ROWS * self.length
        for k in range(0, full, ROWS * self.length):
            part = ids[k : min(full, k + ROWS * self.length)]
            padding = -len(part) % self.length
            mask = np.arange(len(part) + padding) < len(part)
            columns = [np.pad(part, (0, padding)), mask]
            arrays = [pa.FixedSizeListArray.from_arrays(pa.array(c), type=t) for c, t in zip(columns, self.types, strict=True)]
            self.file.write_batch(pa.record_batch(arrays, schema=self.schema))
        self.kept, self.n = [ids[full:]], len(ids) - full

    def close(self) -> None:
        self.flush(last=True)
        self.file.close()
        self.sink.close()


class SequenceFile:
    """Random access to a file of equal-length sequences."""

    def __init__(self, path: str):
        fs, inner = file_system(path)
        self.file = pa.ipc.open_file(fs.open_input_file(inner))
        self.length = self.file.schema.field("input_ids").type.list_size
        self.at, self.ids = -1, np.empty(0)

    def sequence(self, k: int) -> tuple[np.ndarray, pa.Array]:
        """The ids and the mask of sequence ``k``, both views on the file."""
        batch = self.file.get_batch(k // ROWS)
        return batch["input_ids"][k % ROWS].values.to_numpy(), batch["mask"][k % ROWS].values

    def tokens(self, start: int, n: int) -> np.ndarray:
        """``n`` ids of the stream from position ``start``, across sequences and batches."""
        parts, size = [], ROWS * self.length
        while n > 0:
            if self.at != start // size:
                self.at = start // size
                self.ids = self.file.get_batch(self.at)["input_ids"].flatten().to_numpy()
            parts.append(self.ids[start % size : start % size + n])
            start, n = start + len(parts[-1]), n - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate([*parts, np.empty(0, self.ids.dtype)])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id``, ``text``) below ``path``; returns the manifest.

    Every text is encoded whole and followed by ``end_id``; a null text counts
    as empty.  Ids take two bytes if all ids of the tokenizer fit, else four.  Null
    doc_ids come first; rows with equal doc_ids are all written, ordered by a
    hash of their text.  Other columns are ignored.  An empty table gives an
    empty manifest.

    The manifest has one row per file: ``shard`` (files in stream order),
    ``file``, ``n_docs``, ``n_tokens`` and ``start``, the number of ids in
    all files before it.
    """
    json = tokenizer_file(docs.sparkSession, tokenizer)
    dtype = np.dtype("<u2" if max(end_id, largest_id(json.value)) < 1 << 16 else "<u4")
    fs, inner = file_system(path)
    fs.create_dir(inner)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        shard = TaskContext.get().partitionId()
        name = f"{path}/{shard:06d}-{uuid.uuid4().hex}"
        writer, total, n_docs = SequenceWriter(f"{name}.arrow", length, dtype), 0, 0
        places, place = file_system(f"{name}.docs.arrow")
        with places.open_output_stream(place) as sink, pa.ipc.new_file(sink, PLACES) as index:
            while first is not None:
                sizes = []
                for ids in encode((text.as_py() for text in first["text"]), json.value, end_id):
                    writer.add(ids)
                    sizes.append(len(ids))
                starts = total + np.cumsum([0, *sizes])
                index.write_batch(pa.record_batch([first["doc_id"].cast(pa.int64()), pa.array(starts[:-1]), pa.array(sizes, pa.int64())], schema=PLACES))
                total, n_docs = int(starts[-1]), n_docs + len(sizes)
                first = next((b for b in batches if b.num_rows), None)
        writer.close()
        yield pa.record_batch({"shard": pa.array([shard]), "file": [name], "n_docs": pa.array([n_docs]), "n_tokens": pa.array([total])})

    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    files = stored(ordered.mapInArrow(write, "shard long, file string, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_digests(files: DataFrame) -> DataFrame:
    """Per document of the files in a manifest: ``doc_id``, ``start`` in the whole stream, ``n_tokens``, ``ids_crc32``.

    The checksum covers the document's ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                sequences = SequenceFile(f"{name}.arrow")
                fs, inner = file_system(f"{name}.docs.arrow")
                index = pa.ipc.open_file(fs.open_input_file(inner))
                for k in range(index.num_record_batches):
                    doc_id, start, n = index.get_batch(k).columns
                    sums = [zlib.crc32(sequences.tokens(s, m).astype("<u4").tobytes()) for s, m in zip(start.to_pylist(), n.to_pylist(), strict=True)]
                    yield pa.record_batch({"doc_id": doc_id, "start": pa.array(start.to_numpy() + before), "n_tokens": n, "ids_crc32": pa.array(sums, pa.int64())})

    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
