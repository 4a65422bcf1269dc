import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from jobtide.llm import jobs
from jobtide.llm.token_files import TokenFiles
from jobtide.llm.tokenizing import DocumentEncoder, vocabulary_path
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    make_document_rows,
    sample_rows,
)
from tests.support import assert_same_rows, collect_dicts, sample_dir, collect_tuples

VOCABULARY_PATH = vocabulary_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_PATH)
TEXTS = [f"document number {'x' * number}" for number in range(10)]


def pack_token_ids(text, end_id=2, width=4):
    ids = REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], f"<u{width}").tobytes()


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(VOCABULARY_PATH, end_id=2)


@pytest.fixture
def one_shard(spark, tmp_path, encoder):
    files = TokenFiles(spark, str(tmp_path / "with space"))
    files.write(documents(spark, make_document_rows(TEXTS)[::-1]), encoder, shards=1)
    return files, next(tmp_path.glob("*/*.zst"))


def test_export_token_files_matches_reference_tokenizer(spark):
    rows = sorted(sample_rows(), key=lambda row: row["doc_id"])
    packed_ids = [pack_token_ids(row["text"]) for row in rows]
    lengths = [len(packed) // 4 for packed in packed_ids]
    result = jobs.export_token_files(spark, sample_dir("sf0.001"))
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert sorted(collect_tuples(result)) == list(
        zip(
            (row["doc_id"] for row in rows),
            accumulate([0, *lengths]),
            lengths,
            map(zlib.crc32, packed_ids),
        )
    )


def test_edge_case_rows_and_32_bit_ids_round_trip_across_shards(spark, tmp_path):
    rows = make_edge_case_rows()
    encoder = DocumentEncoder(VOCABULARY_PATH, end_id=70_000)
    files = TokenFiles(spark, str(tmp_path)).write(
        documents(spark, rows), encoder, shards=4
    )
    actual = sorted(collect_dicts(files.read()), key=lambda row: row["start"])
    assert len(list(tmp_path.glob("*.zst"))) == 4
    assert [row["doc_id"] for row in actual] == [
        None,
        *sorted(r["doc_id"] for r in rows if r["doc_id"]),
    ]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(row["n_tokens"] for row in actual[:-1]),
    ]
    assert_same_rows(
        [(row["doc_id"], row["ids"]) for row in actual],
        [(row["doc_id"], pack_token_ids(row["text"], 70_000)) for row in rows],
    )


def test_shard_conforms_to_zstd_seekable_format(one_shard):
    data = one_shard[1].read_bytes()
    uncompressed_frames = [pack_token_ids(text, width=2) for text in TEXTS]
    reader = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True)
    assert reader.read() == b"".join(uncompressed_frames)
    assert struct.unpack("<IBI", data[-9:]) == (11, 0x80, 0x8F92EAB1)
    entries = list(struct.iter_unpack("<III", data[-9 - 12 * 11 : -9]))
    assert struct.unpack_from("<II", data, sum(entry[0] for entry in entries)) == (
        0x184D2A5E,
        141,
    )
    assert [entry[1:] for entry in entries] == [
        (len(frame), xxh64_intdigest(frame) % 2**32)
        for frame in [*uncompressed_frames, b""]
    ]


def test_reads_only_requested_frames_and_detects_corruption(spark, one_shard):
    files, shard = one_shard
    (frame,) = collect_dicts(files.directory().where("doc_id = 4"))
    # Simulate a corrupted frame and a partial file left by a lost task.
    data = bytearray(shard.read_bytes())
    data[frame["position"] + frame["stored"] - 1] ^= 1
    shard.write_bytes(data)
    shard.with_name("shard-000000-lost.zst").write_bytes(data[:20])

    requested_df = spark.createDataFrame(
        [(2,), (3,), (3,), (5,), (99,), (None,)], "doc_id long"
    )
    actual = [
        (row["doc_id"], row["ids"]) for row in collect_dicts(files.read(requested_df))
    ]
    assert_same_rows(
        actual, [(doc_id, pack_token_ids(TEXTS[doc_id])) for doc_id in (2, 3, 5)]
    )
    with pytest.raises(PythonException, match="is damaged at byte"):
        files.read().toArrow()
    shard.write_bytes(data[:-1])
    with pytest.raises(PythonException, match="does not end in a seek table"):
        files.directory().toArrow()


def test_write_fails_if_output_directory_exists(spark, one_shard, encoder):
    with pytest.raises(AnalysisException, match="already exists"):
        one_shard[0].write(documents(spark, make_document_rows(["again"])), encoder)
