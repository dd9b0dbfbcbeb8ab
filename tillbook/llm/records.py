"""Store token ids as length-delimited binary records, with an index for random access.

A record set is a folder with the following layout. All numbers are little-endian.

``<name>.records``
    Per document: the payload length (8 bytes), the masked CRC-32 of those 8 bytes, the payload,
    and the masked CRC-32 of the payload. The payload holds the ``doc_id`` (8 bytes), its not-null
    flag (1 byte), the token id width (1 byte: 2 if all ids fit, otherwise 4) and the token ids.
``<name>.index``
    Three 8-byte integers per record: its byte offset, its size and its token offset in the file.
``manifest``
    A Parquet table listing the files and their global token offsets. Every task attempt writes to
    unique file names and Spark commits the manifest last, so readers never see files from a
    failed or duplicate attempt.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.columns import document_id, document_text
from tillbook.llm.tokens import ID_TYPE, Vocabulary
from tillbook.operators.windows import SlicedWindow
from tillbook.sources.filesystem import Location
from tillbook.workspace import distribute_library, stored

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<q?B")
_INDEX_ENTRY = struct.Struct("<qqq")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_MASK_DELTA = 0xA282EAD8
_BUFFER_BYTES = 4 << 20

_FILES_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(["task", "part", "n_records", "n_tokens", "n_bytes"], pa.int64())
)
_DOCUMENTS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64()) | {"ids": pa.binary()}
)

Document = tuple[int | None, np.ndarray]


class CorruptRecordError(ValueError):
    """Raised when a record file is truncated or fails checksum validation."""


class RecordSet:
    """A folder of record files, on a file system that all executors can access through PyArrow."""

    def __init__(self, spark: SparkSession, folder: str):
        distribute_library(spark)
        self._spark = spark
        self._folder = Location(spark, folder).uri()

    def write(
        self, documents: DataFrame, vocabulary: Vocabulary, file_bytes: int = 256 << 20
    ) -> "RecordSet":
        """Write one record per row, by ascending ``doc_id``, in files of about ``file_bytes``.

        A null or empty text produces only the end token. Rows with a null id come first, duplicate
        rows are all written, and rows that share an id are ordered by a hash of their text. Other
        columns are ignored. Raises ``FileExistsError`` if the folder already holds a record set.
        """
        if Location(self._spark, f"{self._folder}/manifest").exists():
            raise FileExistsError(f"{self._folder} already holds a record set")
        # The row number lets range partitioning split a heavily duplicated row across partitions.
        sort_keys = ["doc_id", xxhash64("text"), "row"]
        file_stats = (
            documents.select(document_id(), document_text())
            .withColumn("row", monotonically_increasing_id())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(_write_files, self._folder, vocabulary, file_bytes),
                from_arrow_schema(_FILES_SCHEMA),
            )
        )
        file_window = SlicedWindow([], ["task", "part"])
        files = file_window.cut(stored(file_stats, "record_files"))
        file_window.running_totals(files, ids=col("n_tokens")).selectExpr(
            "file", "ids_so_far - n_tokens AS start", "n_records", "n_tokens", "n_bytes"
        ).write.parquet(f"{self._folder}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Return a row per file: ``file``, ``start``, ``n_records``, ``n_tokens``, ``n_bytes``."""
        return self._spark.read.parquet(f"{self._folder}/manifest")

    def read(self) -> DataFrame:
        """Scan and verify all files. Return ``doc_id``, ``start``, ``n_tokens`` and binary ``ids``.

        ``start`` is the record's token offset in the whole record set.
        """
        scan = partial(_scan_files, self._folder)
        return self._dealt_files().mapInArrow(
            scan, from_arrow_schema(_DOCUMENTS_SCHEMA)
        )

    def index(self) -> DataFrame:
        """Return a row per record: ``file``, byte ``offset``, ``size`` and ``start``."""
        schema = "file string, offset long, size long, start long"
        return self._dealt_files().mapInArrow(
            partial(_read_indexes, self._folder), schema
        )

    def fetch(self, entries: DataFrame) -> DataFrame:
        """Like ``read``, but fetch only the records for the given index entries, in entry order."""
        seek = partial(_seek_records, self._folder)
        return entries.mapInArrow(seek, from_arrow_schema(_DOCUMENTS_SCHEMA))

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read all records in a pseudo-random order set by ``seed``. Only the index is sorted."""
        return self.fetch(self.index().orderBy(xxhash64(lit(seed), "start"), "start"))

    def _dealt_files(self) -> DataFrame:
        # Each row represents a whole file, so Spark must not coalesce these tiny partitions.
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        return self.manifest().repartitionByRange(n_partitions, "start")


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, rotated and offset to stay reliable on data with embedded checksums."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one document as a binary record."""
    width = 2 if token_ids.max() < 1 << 16 else 4
    payload = _PAYLOAD_HEADER.pack(doc_id or 0, doc_id is not None, width)
    payload += token_ids.astype(f"<u{width}").tobytes()
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_record(stream: pa.NativeFile) -> Document:
    """Read and deserialize the record at the stream's current position."""
    [length] = _LENGTH.unpack(_read_and_verify(stream, _LENGTH.size))
    payload = _read_and_verify(stream, length)
    doc_id, has_id, width = _PAYLOAD_HEADER.unpack_from(payload)
    token_ids = np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD_HEADER.size)
    return doc_id if has_id else None, token_ids


def _read_and_verify(stream: pa.NativeFile, size: int) -> bytes:
    data = stream.read(size)
    if stream.read(_CHECKSUM.size) != masked_checksum(data):
        raise CorruptRecordError("a record is cut off or does not match its checksum")
    return data


@lru_cache(maxsize=8)
def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _write_files(
    folder: str,
    vocabulary: Vocabulary,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    documents = (
        document
        for batch in batches
        for doc_ids, token_ids, offsets in vocabulary.encode(batch)
        for document in zip(doc_ids.to_pylist(), np.split(token_ids, offsets[1:-1]))
    )
    partition_id = TaskContext.get().partitionId()
    for part, first_document in enumerate(documents):
        name = f"tokens-{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}"
        counts = _write_file(
            folder, name, chain([first_document], documents), file_bytes
        )
        row = {"file": name, "task": partition_id, "part": part, **counts}
        yield pa.RecordBatch.from_pylist([row], _FILES_SCHEMA)


def _write_file(
    folder: str, name: str, documents: Iterator[Document], file_bytes: int
) -> dict:
    """Write documents until ``file_bytes`` is reached and return record, token and byte counts."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    n_records = n_tokens = n_bytes = 0
    with (
        fs.open_output_stream(f"{path}/{name}.records", None, _BUFFER_BYTES) as records,
        fs.open_output_stream(f"{path}/{name}.index", None, _BUFFER_BYTES) as index,
    ):
        for doc_id, token_ids in documents:
            size = records.write(serialize_record(doc_id, token_ids))
            index.write(_INDEX_ENTRY.pack(n_bytes, size, n_tokens))
            n_records, n_tokens, n_bytes = (
                n_records + 1,
                n_tokens + len(token_ids),
                n_bytes + size,
            )
            if n_bytes >= file_bytes:
                break
    return {"n_records": n_records, "n_tokens": n_tokens, "n_bytes": n_bytes}


def _scan_files(
    folder: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def scan_file(file: dict) -> Iterator[tuple[int, Document]]:
        start = file["start"]
        file_path = f"{path}/{file['file']}.records"
        with fs.open_input_stream(file_path, None, _BUFFER_BYTES) as stream:
            for _ in range(file["n_records"]):
                doc_id, token_ids = read_record(stream)
                yield start, (doc_id, token_ids)
                start += len(token_ids)

    fs, path = _resolve_filesystem(folder)
    return _batch_documents(chain.from_iterable(map(scan_file, _rows(files))))


def _seek_records(
    folder: str, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def fetch_record(entry: dict) -> tuple[int, Document]:
        with fs.open_input_file(f"{path}/{entry['file']}.records") as stream:
            record = stream.read_at(entry["size"], entry["offset"])
        return entry["start"], read_record(pa.BufferReader(record))

    fs, path = _resolve_filesystem(folder)
    return _batch_documents(map(fetch_record, _rows(entries)))


def _read_indexes(
    folder: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for file in _rows(files):
        with fs.open_input_file(f"{path}/{file['file']}.index") as index:
            entries = index.read()
        if len(entries) != file["n_records"] * _INDEX_ENTRY.size:
            raise CorruptRecordError(f"the index of {file['file']} is incomplete")
        byte_offsets, sizes, token_offsets = (
            np.frombuffer(entries, "<i8").reshape(-1, 3).T
        )
        names = pa.repeat(file["file"], len(byte_offsets))
        yield pa.record_batch(
            {
                "file": names,
                "offset": byte_offsets,
                "size": sizes,
                "start": token_offsets + file["start"],
            }
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batch_documents(
    documents: Iterable[tuple[int, Document]],
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for start, (doc_id, token_ids) in documents:
        encoded_ids = token_ids.astype(ID_TYPE).tobytes()
        rows.append(
            {
                "doc_id": doc_id,
                "start": start,
                "n_tokens": len(token_ids),
                "ids": encoded_ids,
            }
        )
        batch_bytes += len(encoded_ids) + _HEADER_BYTES
        if batch_bytes >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _DOCUMENTS_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _DOCUMENTS_SCHEMA)
