"""Read and write token IDs as seekable Zstandard files with random access to individual documents.

Files use the public Zstandard Seekable Format, so any zstd tool can decompress them to little-endian token IDs:

    one frame per document, in ascending document ID order
    a skippable frame with the bytes per token (32 bits) and the document IDs (64 bits each)
    the seek table: each frame's compressed size, decompressed size and checksum

The Parquet table `manifest` in the same folder lists the files. It is written last and lists only complete files.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger.llm.arrays import find_in_sorted, lengths_to_offsets, pack, run_offsets
from viewledger.llm.corpus import (
    MEGABYTE,
    compute_id_bounds,
    select_id_and_text,
    deduplicate_by_id,
    configure_session,
    repartition_by_shard,
)
from viewledger.llm.text import iter_batch_slices
from viewledger.llm.tokens import Encoder
from viewledger.storage import Folder
from viewledger.workers import resolve_file_system

# Magic numbers and layouts from the format spec, plus this library's skippable-frame magic number for document IDs.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_IDS_MAGIC = 0x184D2A50
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")

_FRAMES_SCHEMA = (
    "part long, doc_id long, frame binary, n_tokens long, width long, checksum long"
)
_MANIFEST_SCHEMA = (
    "part long, first_doc_id long, last_doc_id long, documents long, n_tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_PER_BATCH = 1 << 20


class CorruptTokenFileError(OSError):
    """Raised when a token file's seek table is missing or does not match its contents."""


class TokenFile:
    """Reader for an open token file. Loads only the metadata up front and reads documents on demand."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.size() - _FOOTER.size
        num_frames, flags, magic = (
            _FOOTER.unpack(source.read_at(_FOOTER.size, footer_offset))
            if footer_offset >= 0
            else (0, 0, 0)
        )
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) or not 0 < num_frames * _ENTRY.size < footer_offset:
            raise CorruptTokenFileError("The file does not end in a seek table")
        seek_table = source.read_at(
            num_frames * _ENTRY.size, footer_offset - num_frames * _ENTRY.size
        )
        compressed_sizes, decompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._positions = lengths_to_offsets(compressed_sizes)
        ids_payload = self._frame(num_frames - 1)[_SKIPPABLE_HEADER.size :]
        self._dtype = np.dtype(f"<u{int.from_bytes(ids_payload[:4], 'little')}")
        self.doc_ids = np.frombuffer(ids_payload[4:], "<i8")
        self.starts = (
            lengths_to_offsets(decompressed_sizes[:-1]) // self._dtype.itemsize
        )

    def tokens(self, index: int) -> np.ndarray:
        """Return the token IDs of the document at `index`, after verifying their checksum."""
        try:
            content = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"Document {self.doc_ids[index]} cannot be decompressed"
            ) from error
        if _checksum(content) != self._checksums[index]:
            raise CorruptTokenFileError(
                f"Document {self.doc_ids[index]} fails its checksum"
            )
        return np.frombuffer(content, self._dtype)

    def _frame(self, index: int) -> bytes:
        start, end = self._positions[index : index + 2].tolist()
        return self._source.read_at(end - start, start)


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, documents_per_file: int = 8192
) -> None:
    """Tokenize documents and write them in ascending `doc_id` order to a new folder accessible to all executors.

    Null text is treated as empty, and IDs are handled as in `deduplicate_by_id`. Empty input gives an empty manifest.
    Frames are compressed before the shuffle, and a task keeps only the current file's seek table in memory.
    """
    spark = configure_session(docs.sparkSession)
    target = Folder(spark, folder)
    if target.exists():
        raise FileExistsError(f"{target.path} already exists")
    unique_docs = deduplicate_by_id(select_id_and_text(docs))
    broadcast = spark.sparkContext.broadcast(
        (encoder, compute_id_bounds(unique_docs, documents_per_file))
    )
    target.make()

    frames = unique_docs.mapInArrow(
        lambda batches: _compress(*broadcast.value, batches), _FRAMES_SCHEMA
    )
    sorted_frames = repartition_by_shard(
        frames, "part", len(broadcast.value[1])
    ).sortWithinPartitions("doc_id")
    manifest = sorted_frames.mapInArrow(
        partial(_write_parts, target.path), _MANIFEST_SCHEMA
    )
    # This unpartitioned window processes only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    manifest.withColumn("start", start).write.parquet(f"{target.path}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only those in the `doc_id` column of `doc_ids`. Unknown and null IDs are skipped.

    Returns `doc_id`, `start` (the total token count of preceding documents), `n_tokens` and `ids` (token IDs packed
    as unsigned 32-bit little-endian integers).
    """
    root = Folder(configure_session(spark), folder).path
    manifest = spark.read.parquet(f"{root}/manifest")
    if doc_ids is None:
        requests = manifest.withColumn("wanted", F.lit(None).cast("array<long>"))
    else:
        requests = manifest.join(_requests_by_part(doc_ids, manifest), "part")
    requests = repartition_by_shard(
        requests.select("part", "start", "wanted"), "part", manifest.count()
    )
    return requests.mapInArrow(partial(_read_parts, root), _DOCUMENTS_SCHEMA)


def _requests_by_part(doc_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    bounds = np.sort(manifest.select("last_doc_id").toArrow()[0].to_numpy())

    def group_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            part = np.searchsorted(bounds, ids)
            offsets = run_offsets(part).astype(np.int32)
            yield pa.record_batch(
                {
                    "part": part[offsets[:-1]],
                    "wanted": pa.ListArray.from_arrays(offsets, ids),
                }
            )

    requested_ids = (
        doc_ids.select(F.col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .orderBy("doc_id")
    )
    return requested_ids.mapInArrow(group_by_part, "part long, wanted array<long>")


def _checksum(content: bytes | np.ndarray) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _part_path(root: str, part: int) -> str:
    return f"{root}/part-{part:08d}.zst"


def _compress(
    encoder: Encoder, bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"], 4 * MEGABYTE)
    ):
        token_ids = encoder.encode(batch["text"])
        yield pa.record_batch(
            {
                "part": np.searchsorted(bounds, batch["doc_id"].to_numpy()),
                "doc_id": batch["doc_id"],
                "frame": pa.array(map(compressor.compress, token_ids), pa.binary()),
                "n_tokens": token_ids.lengths,
                "width": np.full(len(token_ids), encoder.dtype.itemsize),
                "checksum": pa.array(map(_checksum, token_ids), pa.int64()),
            }
        )


def _write_parts(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for part, frames in groupby(rows, itemgetter("part")):
        fs, path = resolve_file_system(_part_path(root, part))
        # Writes are idempotent: every task attempt produces the same bytes, so the order of renames does not matter.
        temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=MEGABYTE
        ) as sink:
            summary = _write_frames(sink, frames)
        fs.move(temp_path, path)
        yield pa.RecordBatch.from_pylist([{"part": part, **summary}])


def _write_frames(sink: pa.NativeFile, rows: Iterable[dict]) -> dict[str, int]:
    entries, doc_ids, n_tokens, width = [], [], 0, 0
    for row in rows:
        sink.write(row["frame"])
        width = row["width"]
        entries.append(
            _ENTRY.pack(len(row["frame"]), row["n_tokens"] * width, row["checksum"])
        )
        doc_ids.append(row["doc_id"])
        n_tokens += row["n_tokens"]
    ids_frame = _build_skippable_frame(
        _IDS_MAGIC, struct.pack(f"<I{len(doc_ids)}q", width, *doc_ids)
    )
    entries.append(_ENTRY.pack(len(ids_frame), 0, _checksum(b"")))
    footer = _FOOTER.pack(len(entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC)
    sink.write(
        ids_frame
        + _build_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(entries) + footer)
    )
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "documents": len(doc_ids),
        "n_tokens": n_tokens,
    }


def _read_parts(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for request in (row for batch in batches for row in batch.to_pylist()):
        fs, path = resolve_file_system(_part_path(root, request["part"]))
        with fs.open_input_file(path) as source:
            file = TokenFile(source)
            indices = find_in_sorted(
                file.doc_ids,
                (
                    file.doc_ids
                    if request["wanted"] is None
                    else np.array(request["wanted"])
                ),
            )
            indices = indices[indices >= 0]
            lengths = np.diff(file.starts)[indices]
            for start, end in pairwise(
                run_offsets(np.cumsum(lengths) // _TOKENS_PER_BATCH)
            ):
                batch_indices = indices[start:end]
                token_ids = np.concatenate(
                    [file.tokens(index) for index in batch_indices.tolist()],
                    dtype="<u4",
                )
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[batch_indices],
                        "start": request["start"] + file.starts[batch_indices],
                        "n_tokens": lengths[start:end],
                        "ids": pack(token_ids, lengths_to_offsets(lengths[start:end])),
                    }
                )
