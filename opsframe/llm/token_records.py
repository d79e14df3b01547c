"""Token ids as length-delimited binary records with checksums and an index.

Each record has the framing of TFRecord files: the length of the data in 8
bytes, its masked CRC-32C, the data, and the data's masked CRC-32C. The data are
the document id (8 bytes) and the token ids (2 bytes each, or 4 for a vocabulary
of more than 65,536), all little-endian. An index file beside each record file
holds one ``(id, offset, tokens)`` entry of three 8-byte integers a record, so
that records can be read in any order.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.llm import shared_files
from opsframe.llm.checksums import crc32c, masked
from opsframe.llm.words import batches_of
from opsframe.plans.common import materialize
from opsframe.session import run_dir

FRAME = 16                                       # bytes of a record besides its data
INDEX_ENTRY = np.dtype([("id", "<i8"), ("offset", "<i8"), ("tokens", "<i8")])
# Encoded words remembered by a task before it starts afresh.
MEMORY_WORDS = 1_000_000
READ_BYTES = 4 << 20
# Text encoded at once: more of it shares words.
ENCODED_BYTES = 8 << 20
# Byte-level pre-tokens never span a gap between a visible character and white
# space. Runs of other white space are rare and stay with what surrounds them.
WORD = re.compile("[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile("[^\\S \n]")
GAP = re.compile("(?<=[!-~])(?=[ \n])")


def split_words(text: str | None) -> list[str]:
    """Cut a text where no token can span the gap."""
    if not text:
        return []
    return GAP.split(text) if OTHER_SPACE.search(text) else WORD.findall(text)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 where a space or line feed follows a visible character.

    No token spans such a place. Characters of two bytes from U+00C0 on are all
    visible, and so are those of three bytes from U+4000 to U+DFFF.
    """
    at = np.flatnonzero((data[1:] == 32) | (data[1:] == 10))
    last, second, third = data[at], data[np.maximum(at - 1, 0)], data[np.maximum(at - 2, 0)]
    visible = (last > 32) & (last < 127)
    visible |= (last > 127) & (((second >= 0xC3) & (second <= 0xDF)) | ((second > 127) & (third >= 0xE4) & (third <= 0xED)))
    return at[visible] + 1


class ByteTokenizer:
    """A byte-level BPE tokenizer that remembers the ids of words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True    # their names in a text are ordinary text
        self.id_type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        # Struct codes of little-endian integers are quicker than numpy for a few ids.
        self.pack = lambda ids: struct.pack(f"<{len(ids)}{'H' if self.id_type == '<u2' else 'I'}", *ids)
        self.memory: dict[str, bytes] = {}

    def words(self, texts: list[str | None]) -> list[list[str]]:
        """Words of each text, whose ids are in ``memory`` until the next call."""
        if len(self.memory) > MEMORY_WORDS:
            self.memory.clear()
        words = [split_words(t) for t in texts]
        self._learn([w for w in set().union(*words) if w not in self.memory])
        return words

    def _learn(self, fresh: list[str]) -> None:
        for word, coded in zip(fresh, self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)):
            self.memory[word] = self.pack(coded.ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, as integers of ``id_type``; NULL has none.

        Each different word is looked up once, and the ids are put together in numpy.
        """
        coded = [(t or "").encode() for t in texts]
        data, bounds = b"".join(coded), np.cumsum([0, *map(len, coded)])
        if not data:
            return [b""] * len(texts)
        begins = np.zeros(len(data) + 1, bool)
        begins[word_starts(np.frombuffer(data, np.uint8))] = True
        begins[bounds] = True
        offsets = np.flatnonzero(begins).astype(np.int32)
        starts = offsets[:-1]
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        if len(self.memory) > MEMORY_WORDS:
            self.memory.clear()
        known = words.dictionary.to_numpy(zero_copy_only=False).tolist()     # quicker than to_pylist
        self._learn([w for w in known if w not in self.memory])
        ids = [self.memory[w] for w in known]
        width = np.dtype(self.id_type).itemsize
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // width
        flat, firsts = np.frombuffer(b"".join(ids), self.id_type), np.cumsum(sizes) - sizes
        order = words.indices.to_numpy()
        lengths = sizes[order]
        ends = np.cumsum(lengths)
        gathered = flat[np.repeat(firsts[order] - (ends - lengths), lengths) + np.arange(ends[-1])].tobytes()
        cuts = np.append(0, ends)[np.searchsorted(starts, bounds)] * width
        return [gathered[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, read once in each worker process."""
    return ByteTokenizer(path)


def frame(data: list[bytes]) -> list[bytes]:
    """Records for the given data."""
    lengths = [struct.pack("<Q", len(d)) for d in data]
    return [b"".join((length, struct.pack("<I", a), d, struct.pack("<I", b))) for length, d, a, b in
            zip(lengths, data, masked(crc32c(lengths)).tolist(), masked(crc32c(data)).tolist())]


def write_records(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all texts in ascending id order; one row for each file.

    Returns ``(part, path, index_path, id_type, n_records, n_tokens)``. Files go
    to ``folder``, or to a new one under the shared work folder. ``end_id``
    closes each document. NULL and empty texts are records with the end id only,
    a NULL id is stored as 0, and repeated rows are repeated records.
    """
    folder = folder or run_dir(docs.sparkSession, "token-records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer(tokenizer_file)
        end = np.array([end_id], coder.id_type).tobytes()
        path = shared_files.new_part(folder, ".records")
        entries, offset = [], 0
        with shared_files.create(path) as out:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for part in batches_of(texts, ENCODED_BYTES):
                    data = [struct.pack("<q", i or 0) + coded + end
                            for i, coded in zip(ids[part], coder.encode(texts[part]))]
                    for doc_id, record in zip(ids[part], frame(data)):
                        entries.append((doc_id or 0, offset, (len(record) - FRAME - 8) // len(end)))
                        offset += len(record)
                        out.write(record)
        index = np.array(entries, INDEX_ENTRY)
        with shared_files.create(path + ".index") as out:
            out.write(index.tobytes())
        yield pa.RecordBatch.from_pydict({
            "path": [path], "index_path": [path + ".index"], "id_type": [coder.id_type],
            "n_records": [len(index)], "n_tokens": [int(index["tokens"].sum())]})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    written = texts.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(
        write, "path string, index_path string, id_type string, n_records long, n_tokens long")
    return materialize(written.select(F.spark_partition_id().alias("part"), "*"), "record-files")


def _unpack(data: list[bytes], checks: list[tuple[bytes, int, int]]) -> None:
    """Compare the stored checksums of some records with new ones."""
    lengths = masked(crc32c([c[0] for c in checks]))
    bodies = masked(crc32c(data))
    if (lengths != [c[1] for c in checks]).any() or (bodies != [c[2] for c in checks]).any():
        raise ValueError("a record does not match its checksum")


def _records(path: str) -> Iterator[list[bytes]]:
    """Checked data of the records of one file, a few MB at a time."""
    with shared_files.read_from(path) as file:
        data, checks, size = [], [], 0
        while head := file.read(12):
            length, check = struct.unpack("<QI", head)
            data.append(file.read(length))
            checks.append((head[:8], check, struct.unpack("<I", file.read(4))[0]))
            size += length
            if size >= READ_BYTES:
                _unpack(data, checks)
                yield data
                data, checks, size = [], [], 0
        if data:
            _unpack(data, checks)
            yield data


def read_records(files: DataFrame) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every record, read back from its file.

    ``start`` counts the ids of all records before it, over all files.
    ``ids_crc32`` is the CRC-32 of the ids as 32-bit little-endian integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", "id_type", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for data in _records(row["path"]):
                    ids = [np.frombuffer(d, row["id_type"], offset=8) for d in data]
                    sizes = np.array([len(i) for i in ids])
                    yield pa.RecordBatch.from_pydict({
                        "id": np.array([struct.unpack_from("<q", d)[0] for d in data]),
                        "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes,
                        "ids_crc32": np.array([crc32(i.astype("<u4").tobytes()) for i in ids], np.int64)})
                    start += int(sizes.sum())

    # One file a task: the list of files is short, the files are not.
    return placed.repartition(max(1, files.count()), "path").mapInArrow(
        read, "id long, start long, n_tokens long, ids_crc32 long")


def read_shuffled(files: DataFrame, seed: int = 0) -> DataFrame:
    """``(id, ids)`` of every record in an order drawn by ``seed``, through the index."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with shared_files.read_from(row["index_path"]) as file:
                    index = np.frombuffer(file.read(), INDEX_ENTRY)
                yield pa.RecordBatch.from_pydict({
                    "path": [row["path"]] * len(index), "id_type": [row["id_type"]] * len(index),
                    "offset": index["offset"].copy()})

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = {}
        for batch in batches:
            found, data, checks = batch.to_pylist(), [], []
            for row in found:
                if row["path"] not in opened:
                    opened[row["path"]] = shared_files.read_from(row["path"])
                file = opened[row["path"]]
                file.seek(row["offset"])
                head = file.read(12)
                length, check = struct.unpack("<QI", head)
                data.append(file.read(length))
                checks.append((head[:8], check, struct.unpack("<I", file.read(4))[0]))
            _unpack(data, checks)
            yield pa.RecordBatch.from_pydict({
                "id": [struct.unpack_from("<q", d)[0] for d in data],
                "ids": pa.array([np.frombuffer(d, r["id_type"], offset=8).astype(np.int32) for d, r in zip(data, found)],
                                pa.list_(pa.int32()))})

    place = F.xxhash64(F.lit(seed), "path", "offset")
    index = files.select("path", "index_path", "id_type").mapInArrow(
        entries, "path string, id_type string, offset long")
    return index.repartitionByRange(place).sortWithinPartitions(place).mapInArrow(fetch, "id long, ids array<int>")
