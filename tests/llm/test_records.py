"""Tests for binary records: exact round trips, on-disk format and synthetic corruption."""

import struct
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    numbered,
    make_edge_case_documents_df,
    prose,
)
from tillbook.llm.records import (
    CorruptRecordError,
    RecordSet,
    serialize_record,
    read_record,
)
from tillbook.llm.tokens import ID_TYPE


@pytest.fixture
def records(spark, tmp_path):
    return RecordSet(spark, f"{tmp_path}/token set")


def test_record_is_framed_with_length_and_two_masked_checksums():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack(
            "<I", (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32
        )

    length = struct.pack("<Q", 14)
    payload = struct.pack("<q?BHH", 9, True, 2, 5, 50_000)
    assert serialize_record(9, np.array([5, 50_000])) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)


def test_large_token_ids_round_trip_and_corruption_or_truncation_is_detected():
    record = serialize_record(None, np.array([1, 70_000]))
    doc_id, token_ids = read_record(pa.BufferReader(record))
    assert (doc_id, token_ids.tolist()) == (None, [1, 70_000])
    for pos in range(len(record)):
        for corrupted in (
            record[:pos],
            record[:pos] + bytes([record[pos] ^ 1]) + record[pos + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                read_record(pa.BufferReader(corrupted))


def test_edge_case_documents_round_trip_in_doc_id_order(records, vocabulary, plain_ids):
    rows = (
        records.write(make_edge_case_documents_df(), vocabulary, file_bytes=300)
        .read()
        .sort("start")
        .collect()
    )
    actual = [(row.doc_id, *np.frombuffer(row.ids, ID_TYPE).tolist()) for row in rows]
    assert Counter(actual) == Counter(
        (row[0], *plain_ids(row[1])) for row in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in rows] == [None, -(2**63), 1, 2, 3, 4, 5, 5, 6, 6]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert records.manifest().count() > 2


def test_shuffled_read_returns_each_record_once_in_seeded_order(records, vocabulary):
    records.write(
        numbered(*map(prose, range(40))).repartition(3), vocabulary, file_bytes=2000
    )
    ordered = records.read().sort("start").collect()
    shuffled = records.read_shuffled(1).collect()
    assert sorted(shuffled) == ordered != shuffled
    assert (
        records.read_shuffled(1).collect()
        == shuffled
        != records.read_shuffled(2).collect()
    )


def test_read_ignores_orphan_files_and_fails_on_corrupt_files(
    records, vocabulary, tmp_path
):
    records.write(numbered("one", "two"), vocabulary)
    record_file = next(tmp_path.rglob("*.records"))
    record_file.with_name("tokens-of-a-lost-task.records").write_bytes(
        record_file.read_bytes()
    )
    assert records.read().count() == 2
    record_file.write_bytes(record_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        records.read().collect()


def test_empty_record_set_is_readable_and_cannot_be_overwritten(records, vocabulary):
    assert records.write(make_documents_df(), vocabulary).read().collect() == []
    assert records.read_shuffled(0).collect() == []
    with pytest.raises(FileExistsError):
        records.write(numbered("one"), vocabulary)
