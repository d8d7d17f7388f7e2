"""Tests for token files: exact round trips, selective reads, and detection of deliberately injected corruption."""

import io
import random
import struct
import zlib
from itertools import accumulate

import pytest
import zstandard
from pyspark.errors import PythonException

from siteledger.llm.queries import FILE_VOCABULARY, stored_tokens
from siteledger.llm.seekable import checksum
from siteledger.llm.token_files import read_token_files, write_token_files
from tests.llm.brute_force import packed_ids, encode_full_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_documents,
)
from tests.support import make_df, settings, tuples

RNG = random.Random(1)
TOKEN_IDS_BY_DOC = {
    doc_id: [RNG.randrange(2**16) for _ in range(RNG.randrange(60))]
    for doc_id in range(-40, 400, 4)
}
TOKEN_ROWS = list(
    zip(
        TOKEN_IDS_BY_DOC,
        accumulate(map(len, TOKEN_IDS_BY_DOC.values()), initial=0),
        map(packed_ids, TOKEN_IDS_BY_DOC.values()),
    )
)


@pytest.fixture
def folder(spark, tmp_path):
    doc_ids, _, ids = zip(*random.Random(2).sample(TOKEN_ROWS, len(TOKEN_ROWS)))
    write_token_files(
        make_df(spark, doc_id=doc_ids, ids=ids),
        str(tmp_path / "a b"),
        id_bytes=2,
        file_bytes=1_000,
    )
    return tmp_path / "a b"


def list_manifest_files(spark, folder) -> list:
    return [
        folder / name
        for _, name in tuples(
            spark.read.parquet(f"{folder}/manifest"), "number", "file"
        )
    ]


def test_reads_all_documents_and_ignores_orphan_files(spark, folder):
    (folder / "tokens-left-over.zst").write_bytes(
        list_manifest_files(spark, folder)[0].read_bytes()
    )
    assert tuples(read_token_files(spark, str(folder))) == TOKEN_ROWS


def test_standard_zstd_reader_returns_ids_in_order_and_seek_table_is_valid(
    spark, folder
):
    contents = [file.read_bytes() for file in list_manifest_files(spark, folder)]
    stream = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(b"".join(contents)), read_across_frames=True
    )
    expected_ids = [token for ids in TOKEN_IDS_BY_DOC.values() for token in ids]
    assert len(contents) > 3 and stream.readall() == struct.pack(
        f"<{len(expected_ids)}H", *expected_ids
    )

    num_frames, _, magic = struct.unpack("<IBI", contents[0][-9:])
    compressed_size, decompressed_size, stored_checksum = struct.unpack_from(
        "<III", contents[0], -9 - 12 * num_frames
    )
    first_frame = zstandard.decompress(contents[0][:compressed_size])
    assert (magic, decompressed_size, stored_checksum) == (
        0x8F92EAB1,
        len(first_frame),
        checksum(first_frame),
    )


def test_reads_only_requested_frames_and_detects_corruption(spark, folder):
    file = list_manifest_files(spark, folder)[0]
    corrupted_bytes = bytearray(file.read_bytes())
    corrupted_bytes[12] ^= 1
    file.write_bytes(corrupted_bytes)

    requested_df = make_df(spark, doc_id=[-36, 200, 200, 396, None, 1, -99, 999])
    assert tuples(read_token_files(spark, str(folder), requested_df)) == [
        row for row in TOKEN_ROWS if row[0] in (-36, 200, 396)
    ]
    with pytest.raises(PythonException, match="CorruptTokenFile: Frame 0"):
        read_token_files(spark, str(folder), make_df(spark, doc_id=[-40])).collect()


def test_detects_truncated_file(spark, folder):
    file = list_manifest_files(spark, folder)[-1]
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="seek table"):
        read_token_files(spark, str(folder)).collect()


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark, tmp_path):
    wide_ids = packed_ids([2**32 - 1, 0])
    narrow_ids = packed_ids([1])
    input_df = make_df(
        spark,
        doc_id=[5, None, 5, 7, None],
        ids=[wide_ids, narrow_ids, wide_ids, None, narrow_ids],
    )
    write_token_files(
        with_conflicting_columns(input_df, "frame", "start", "file"),
        str(tmp_path),
        file_bytes=1,
    )
    expected = [
        (None, 0, narrow_ids),
        (None, 1, narrow_ids),
        (5, 2, wide_ids),
        (5, 4, wide_ids),
        (7, 6, b""),
    ]
    assert tuples(read_token_files(spark, str(tmp_path))) == expected
    assert tuples(read_token_files(spark, str(tmp_path), input_df)) == expected[2:]

    with pytest.raises(FileExistsError):
        write_token_files(input_df, str(tmp_path))
    with pytest.raises(PythonException, match="does not fit 2 bytes"):
        write_token_files(input_df, str(tmp_path / "narrow"), id_bytes=2)


@pytest.mark.parametrize("hot_id", [None, 1_500])
@pytest.mark.parametrize("file_bytes", [2**28, 2_000])
def test_skewed_id_is_spread_across_tasks_and_files(
    spark, as_on_a_cluster, tmp_path, hot_id, file_bytes
):
    doc_ids = [hot_id if index % 10 else index for index in range(3_000)]
    input_df = make_df(
        spark, doc_id=doc_ids, ids=[packed_ids([index]) for index in range(3_000)]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "10"}):
        manifest = write_token_files(input_df, str(tmp_path), file_bytes=file_bytes)
    assert max(tuples(manifest, "documents")) < (700,)

    stored_table = read_token_files(spark, str(tmp_path)).toArrow()
    assert tuples(stored_table, "doc_id", "ids") == tuples(input_df)
    assert tuples(stored_table, "start", "doc_id") == [
        (start, doc_id) for start, (doc_id, _) in enumerate(tuples(input_df))
    ]
    selected_df = read_token_files(
        spark, str(tmp_path), make_df(spark, doc_id=[0, 1_490, 1_500, 1_505, 1_510])
    )
    assert tuples(selected_df) == [
        row for row in tuples(stored_table) if row[0] in (0, 1_490, 1_500, 1_510)
    ]


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, generate_text(RNG, 50_000), *EDGE_CASE_TEXTS]],
    ids=["empty", "odd"],
)
def test_query_returns_offsets_lengths_and_checksums_of_stored_tokens(
    spark, tmp_path, texts
):
    encoded = [encode_full_text(text, FILE_VOCABULARY) for text in texts]
    token_spans = zip(
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(packed_ids, encoded),
    )
    expected = [
        (doc_id, start, length, zlib.crc32(ids))
        for doc_id, (start, length, ids) in enumerate(token_spans)
    ]
    assert tuples(stored_tokens(spark, write_documents(tmp_path, texts))) == expected
