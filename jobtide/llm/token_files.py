"""Token ID storage in seekable Zstandard files, with random access to individual documents.

Each shard is a valid Zstandard stream in the published seekable format, little-endian throughout:

1. one independent frame per document, storing its token IDs in two or four bytes each;
2. a skippable frame with the token ID width, the null ``doc_id`` count and every ``doc_id``;
3. the seek table: each frame's compressed size, decompressed size and checksum, then a footer.

Shards are range-partitioned by ascending ``doc_id``. Each task attempt writes to a unique file
name, and readers only use shards listed in the manifest, which Spark commits last. This makes
failed or duplicate task attempts safe. Tasks access the folder through ``pyarrow.fs``.
"""

import struct
from collections.abc import Iterator
from itertools import chain, groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from xxhash import xxh64_intdigest

from jobtide.errors import JobtideError
from jobtide.llm.tasks import (
    lengths_to_offsets,
    release_memory,
    broadcast_model,
    slice_bounds,
    iter_slices,
    text_of,
)
from jobtide.llm.tokenizing import ENCODE_BYTES, ID_TYPE, DocumentEncoder
from jobtide.sources.files import Folder

# Magic numbers and layouts for the Zstandard seekable format and the document ID frame.
_DOC_IDS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_DOC_IDS_HEADER = "<II"
_FOOTER = "<IBI"
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

_READ_BYTES = 4 << 20
_FRAMES_PER_BATCH = 50_000

_MANIFEST_SCHEMA = "shard int, file string, n_documents long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long"
_FRAME_SCHEMA = "position long, stored long, width int, checksum long, file string"


class CorruptShardError(JobtideError):
    """Raised when a shard's contents do not match its seek table."""


class TokenFiles:
    """Reads and writes a folder of token shards and their manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._uri = Folder(spark, path).uri()

    def write(
        self,
        docs: DataFrame,
        encoder: DocumentEncoder,
        shards: int | None = None,
        level: int = 1,
    ) -> "TokenFiles":
        """Tokenize each row's ``text`` and write it in ascending order of the integer ``doc_id``.

        Null or empty text encodes to just the end token. Null IDs sort first, and rows with
        duplicate IDs are all kept, ordered by text hash. Other columns are ignored, and empty input
        produces no shards. ``shards`` defaults to the partition count chosen by Spark. The write
        fails if the folder already has a manifest.
        """
        broadcast_encoder = broadcast_model(self._spark, encoder)
        uri = self._uri

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if (first := next(batches, None)) is not None:
                yield _write_shard(
                    uri, chain([first], batches), broadcast_encoder.value, level
                )

        df = docs.select(col("doc_id").cast("long"), text_of("text").alias("text"))
        sort_keys = ["doc_id", xxhash64("text")]
        partitioned_df = df.repartitionByRange(
            *([shards] if shards else []), *sort_keys
        )
        manifest = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            write_shard, _MANIFEST_SCHEMA
        )
        manifest.write.parquet(f"{uri}/manifest")
        return self

    def directory(self) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and frame metadata from the seek tables.

        Returns one row per document. ``start`` is its global token offset across all shards.
        """
        uri = self._uri

        def read_seek_tables(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                frames = _read_shard_index(uri, shard["file"], shard["start"])
                for chunk in frames.to_batches(_FRAMES_PER_BATCH):
                    yield chunk.append_column(
                        "file", pa.repeat(shard["file"], len(chunk))
                    )

        manifest = self._spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/manifest")
        # An unpartitioned window is safe here because there is only one row per shard.
        start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        shards = manifest.select("file", start.alias("start")).repartition(
            manifest.count() or 1
        )
        return shards.mapInArrow(
            read_seek_tables, f"{_DOCUMENT_SCHEMA}, {_FRAME_SCHEMA}"
        )

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

        If ``doc_ids`` is given, only frames matching its ``doc_id`` column are fetched and
        decompressed. A frame that fails its checksum raises :class:`CorruptShardError`.
        """
        uri, frames = self._uri, self.directory()
        if doc_ids is not None:
            frames = frames.join(
                doc_ids.select("doc_id").distinct(), "doc_id", "left_semi"
            )
            frames = frames.sortWithinPartitions("file", "position")

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in slice_bounds(batch["stored"].to_numpy(), _READ_BYTES):
                    chunk = batch[start:end]
                    ids = pa.array(_read_frames(uri, chunk), pa.binary())
                    yield chunk.select(["doc_id", "start", "n_tokens"]).append_column(
                        "ids", ids
                    )

        return frames.mapInArrow(read_frames, f"{_DOCUMENT_SCHEMA}, ids binary")


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI, treating local ones as plain paths because Hadoop leaves them unescaped."""
    return FileSystem.from_uri(uri.removeprefix("file:"))


def _checksum(data: bytes | np.ndarray) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _write_shard(
    uri: str, batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, level: int
) -> pa.RecordBatch:
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid4().hex}.zst"
    width = 2 if encoder.largest_id < 1 << 16 else 4
    compressor = zstandard.ZstdCompressor(level=level)
    file_system, folder = _resolve_uri(uri)
    doc_ids, seek_table = [], []
    with file_system.open_output_stream(f"{folder}/{name}", compression=None) as file:
        for batch in batches:
            # Copy the IDs, because a view would keep the batch's texts in memory.
            doc_ids.append(pa.array(batch["doc_id"].to_pylist(), pa.int64()))
            for texts in iter_slices(batch["text"], ENCODE_BYTES):
                ids, offsets = encoder.encode(texts)
                documents = np.split(ids.astype(f"<u{width}"), offsets[1:-1])
                frames = list(map(compressor.compress, documents))
                file.write(b"".join(frames))
                entries = zip(
                    map(len, frames),
                    np.diff(offsets) * width,
                    map(_checksum, documents),
                )
                seek_table.append(np.fromiter(entries, _SEEK_ENTRY_DTYPE))
            release_memory()
        entries = np.concatenate(seek_table)
        file.write(_build_trailer(pa.concat_arrays(doc_ids), width, entries))
    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "file": [name],
            "n_documents": [len(entries)],
            "n_tokens": [int(entries["plain"].sum()) // width],
        }
    )


def _build_trailer(doc_ids: pa.Array, width: int, entries: np.ndarray) -> bytes:
    """Build the document ID frame and the seek table.

    The document ID frame ends with a checksum of its payload and the seek entries.
    """
    payload = struct.pack(_DOC_IDS_HEADER, width, doc_ids.null_count)
    payload += doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
    payload += _checksum(payload + entries.tobytes()).to_bytes(4, "little")
    frame = _build_skippable_frame(_DOC_IDS_MAGIC, payload)
    entries = np.append(
        entries, np.array([(len(frame), 0, _checksum(b""))], _SEEK_ENTRY_DTYPE)
    )
    footer = struct.pack(_FOOTER, len(entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
    return frame + _build_skippable_frame(_SEEK_TABLE_MAGIC, entries.tobytes() + footer)


def _read_trailer(uri: str, name: str) -> tuple[bytes, np.ndarray]:
    """Validate the trailer and return the document ID payload and per-document seek entries."""
    file_system, folder = _resolve_uri(uri)
    footer_size = struct.calcsize(_FOOTER)
    header_size = struct.calcsize(_SKIPPABLE_HEADER)
    with file_system.open_input_file(f"{folder}/{name}") as file:
        table_end = max(file.size() - footer_size, 0)
        footer = file.read_at(footer_size, table_end).ljust(footer_size)
        num_frames, _, magic = struct.unpack(_FOOTER, footer)
        table_size = num_frames * _SEEK_ENTRY_DTYPE.itemsize
        if magic != _FOOTER_MAGIC or not 0 < table_size <= table_end:
            raise CorruptShardError(f"{name} does not end in a seek table.")
        table = np.frombuffer(
            file.read_at(table_size, table_end - table_size), _SEEK_ENTRY_DTYPE
        )
        *_, start, end = lengths_to_offsets(table["stored"]).tolist()
        if end + header_size + table_size != table_end:
            raise CorruptShardError(f"The seek table of {name} does not fit its size.")
        payload = file.read_at(end - start, start)[header_size:]
    if _checksum(payload[:-4] + table[:-1].tobytes()) != int.from_bytes(
        payload[-4:], "little"
    ):
        raise CorruptShardError(f"The seek table of {name} fails its checksum.")
    return payload[:-4], table[:-1]


def _read_shard_index(uri: str, name: str, token_offset: int) -> pa.Table:
    payload, entries = _read_trailer(uri, name)
    width, null_count = struct.unpack_from(_DOC_IDS_HEADER, payload)
    doc_ids = np.frombuffer(payload, "<i8", offset=struct.calcsize(_DOC_IDS_HEADER))
    n_tokens = entries["plain"].astype(np.int64) // width
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=np.arange(len(doc_ids)) < null_count),
            "start": token_offset + lengths_to_offsets(n_tokens)[:-1],
            "n_tokens": n_tokens,
            "position": lengths_to_offsets(entries["stored"])[:-1],
            "stored": entries["stored"].astype(np.int64),
            "width": np.full(len(entries), width, np.int32),
            "checksum": entries["checksum"].astype(np.int64),
        }
    )


def _read_frames(uri: str, frames: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the token IDs in each frame, coalescing adjacent frames into a single read."""
    file_system, folder = _resolve_uri(uri)
    decompressor = zstandard.ZstdDecompressor()
    names, positions, sizes, widths, checksums = (
        frames[column].to_pylist()
        for column in ("file", "position", "stored", "width", "checksum")
    )
    skipped_bytes = positions - lengths_to_offsets(sizes)[:-1]
    for name, file_rows in groupby(range(len(names)), names.__getitem__):
        with file_system.open_input_file(f"{folder}/{name}") as file:
            for _, (*rows,) in groupby(file_rows, skipped_bytes.__getitem__):
                compressed = file.read_at(
                    sum(sizes[row] for row in rows), positions[rows[0]]
                )
                stream = pa.BufferReader(compressed)
                for row in rows:
                    try:
                        decompressed = decompressor.decompress(stream.read(sizes[row]))
                    except zstandard.ZstdError:
                        decompressed = None
                    if (
                        decompressed is None
                        or _checksum(decompressed) != checksums[row]
                    ):
                        raise CorruptShardError(
                            f"{name} is damaged at byte {positions[row]}."
                        )
                    yield np.frombuffer(decompressed, f"<u{widths[row]}").astype(
                        ID_TYPE
                    ).tobytes()
