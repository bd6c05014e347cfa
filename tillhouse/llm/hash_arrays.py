"""Counts keyed by 64-bit hash, aggregated by Spark, stored as sorted arrays and memory-mapped for lookups.

Hashes are sharded by their leading bits. Each hash is stored as one 64-bit entry holding its remaining bits, with
the lowest bits replaced by an index into the shard's deduplicated count rows. A hash therefore takes eight bytes
regardless of the number of counts, and all tasks on a machine share one copy in the page cache. Because hashes are
uniformly distributed, a small directory narrows each lookup to a few entries.
"""

import hashlib
import math
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise, repeat
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import factorize_hashes, counts_to_offsets, run_offsets, salts
from tillhouse.llm.documents import Columns, flat_map_texts

# Extracts hashes from texts, along with one array of per-hash increments for each count column.
ExtractCountsFn = Callable[[list[bytes]], tuple[np.ndarray, list[np.ndarray]]]

_PIECE_BYTES = 1 << 21
_ENTRIES_PER_SLOT = 8


@dataclass(frozen=True)
class HashArrays:
    """Table of ``width`` counts per hash in ``2 ** shard_bits`` shards. ``folder`` has a file per ``filled`` shard."""

    folder: str
    shard_bits: int
    width: int
    filled: tuple[int, ...]


class HashArrayReader:
    """Looks up counts by hash, memory-mapping each shard on first access."""

    def __init__(self, arrays: HashArrays):
        self.arrays = arrays
        self.shards: dict[int, list[np.ndarray] | None] = dict.fromkeys(arrays.filled)

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row of counts per hash, with zeros for missing hashes."""
        unique_hashes, inverse = factorize_hashes(hashes)
        counts = np.zeros((len(unique_hashes), self.arrays.width))
        for shard, span in _shard_slices(unique_hashes, self.arrays.shard_bits):
            if shard in self.shards:
                entries, directory, rows = self._shard(shard)
                prefixes = _hash_prefixes(
                    unique_hashes[span], self.arrays.shard_bits, len(rows)
                )
                row_idx = _lower_bound(entries, directory, prefixes) - prefixes
                counts[span] = rows.take(
                    np.minimum(row_idx, len(rows) - 1).view(np.int64), axis=0
                )
        return counts.take(inverse, axis=0)

    def _shard(self, shard: int) -> list[np.ndarray]:
        if self.shards[shard] is None:
            mapped = np.asarray(
                np.memmap(
                    ensure_local_path(_file(self.arrays.folder, shard)), np.uint64, "r"
                )
            )
            _, entries, rows, directory = np.split(
                mapped, np.cumsum([2, *mapped[:2].tolist()])
            )
            self.shards[shard] = [
                entries,
                directory.view(np.int32),
                rows.view(float).reshape(-1, self.arrays.width),
            ]
        return self.shards[shard]


def count_hashes(
    texts: DataFrame,
    extract_counts: ExtractCountsFn,
    summarise: Callable[[np.ndarray], list[int]],
    folder: str,
    shard_bits: int,
    width: int,
) -> tuple[HashArrays, list[int]]:
    """Sum the ``width`` columns from ``extract_counts`` by hash and write the shards. Sums must be whole numbers.

    Tasks pre-aggregate each chunk of text and emit one packed row per shard, so a frequent hash shuffles only one
    entry per chunk. Returns the table and the element-wise sum of ``summarise`` applied to each shard's counts.
    """

    def pre_aggregate(documents: list[bytes], _: pa.RecordBatch) -> Columns:
        hashes, sums = _sum_by_hash(*extract_counts(documents))
        slices = _shard_slices(hashes, shard_bits)
        return list(
            zip(
                *(
                    (shard, len(sums[span]), _pack(hashes[span], sums[span]))
                    for shard, span in slices
                )
            )
        )

    def merge_shard(partials: pa.Table) -> pa.Table:
        shard = partials["shard"][0].as_py()
        unpacked = map(
            _unpack,
            partials["packed"].to_pylist(),
            partials["entries"].to_pylist(),
            repeat(width),
        )
        hashes, counts = map(np.concatenate, zip(*unpacked))
        hashes, sums = _sum_by_hash(hashes, counts.T)
        _write_shard(folder, shard, shard_bits, hashes, sums.round(out=sums))
        return pa.table(
            {
                "shard": pa.array([shard], pa.int32()),
                "summary": [list(map(int, summarise(sums)))],
            }
        )

    partials = flat_map_texts(
        texts,
        pre_aggregate,
        "shard int, entries int, packed array<binary>",
        _PIECE_BYTES,
    )
    shards = (
        partials.groupBy("shard")
        .applyInArrow(merge_shard, "shard int, summary array<long>")
        .collect()
    )
    summaries = [summarise(np.zeros((0, width))), *(row.summary for row in shards)]
    arrays = HashArrays(
        folder, shard_bits, width, tuple(sorted(row.shard for row in shards))
    )
    return arrays, [sum(map(int, column)) for column in zip(*summaries)]


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path."""
    if urlsplit(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def ensure_local_path(uri: str) -> str:
    """Return a local path for ``uri``: the file itself on a shared mount, otherwise a copy cached on this executor."""
    filesystem, path = file_system(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return path
    local_path = os.path.join(
        os.path.abspath(SparkFiles.getRootDirectory()),
        hashlib.sha256(uri.encode()).hexdigest(),
    )
    if not os.path.exists(local_path):
        temp_path = f"{local_path}.{uuid.uuid4().hex}"
        fs.copy_files(
            path,
            temp_path,
            source_filesystem=filesystem,
            destination_filesystem=fs.LocalFileSystem(),
        )
        os.replace(temp_path, local_path)
    return local_path


def _file(folder: str, shard: int) -> str:
    """Return a shard's file path. File layout: header (lengths of entries and counts), entries, counts, directory."""
    return f"{folder}/{shard:05d}.bin"


def _sum_by_hash(
    hashes: np.ndarray, increments: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, inverse = factorize_hashes(hashes)
    return unique_hashes, np.column_stack(
        [np.bincount(inverse, column, len(unique_hashes)) for column in increments]
    )


def _pack(sorted_hashes: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Compress hashes and counts. Hashes are delta-encoded and byte-shuffled so the zero high bytes compress well."""
    deltas = (
        np.diff(sorted_hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    )
    return [
        pa.compress(array.tobytes(), "zstd", asbytes=True) for array in (deltas, counts)
    ]


def _unpack(
    packed: list[bytes], entries: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = (
        pa.decompress(part, 8 * entries * n_cols, "zstd")
        for part, n_cols in zip(packed, (1, width))
    )
    deltas = np.frombuffer(deltas, np.uint8).reshape(8, -1).T.flatten().view(np.uint64)
    return deltas.cumsum(), np.frombuffer(counts).reshape(-1, width)


def _shard_slices(
    sorted_hashes: np.ndarray, shard_bits: int
) -> list[tuple[int, slice]]:
    shards = sorted_hashes >> 1 >> 63 - shard_bits
    return [
        (int(shards[start]), slice(start, end))
        for start, end in pairwise(run_offsets(shards).tolist())
    ]


def _hash_prefixes(hashes: np.ndarray, shard_bits: int, rows: int) -> np.ndarray:
    return hashes << shard_bits >> rows.bit_length() << rows.bit_length()


def _directory_slot(keys: np.ndarray, n_slots: int) -> np.ndarray:
    return ((keys >> 32) * n_slots >> 32).view(np.int64)


def _lower_bound(
    entries: np.ndarray, directory: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Return the first entry >= each key in ``wanted``, or the last entry if there is none."""
    positions = directory.take(_directory_slot(wanted, len(directory))).astype(np.int64)
    for step in (8, 4, 2, 1):
        positions += step * (entries.take(positions + (step - 1), mode="clip") < wanted)
    result = entries.take(positions, mode="clip")
    unresolved = np.flatnonzero(result < wanted)
    result[unresolved] = entries.take(
        entries.searchsorted(wanted[unresolved]), mode="clip"
    )
    return result


def _write_shard(
    folder: str, shard: int, shard_bits: int, hashes: np.ndarray, counts: np.ndarray
) -> None:
    """Write a shard to a temporary file, then rename it. Retries are safe: every attempt writes the same content."""
    row_hashes = counts.astype(np.uint64) @ salts(counts.shape[1], seed=4)
    unique_row_hashes, row_idx = factorize_hashes(row_hashes)
    # The last row is an all-zero sentinel, returned for missing hashes.
    rows = np.zeros((len(unique_row_hashes) + 1, counts.shape[1]))
    rows[row_idx] = counts
    entries = np.sort(
        _hash_prefixes(hashes, shard_bits, len(rows)) | row_idx.view(np.uint64)
    )
    n_slots = 2 * math.ceil(len(entries) / _ENTRIES_PER_SLOT / 2)
    directory = np.int32(
        counts_to_offsets(
            np.bincount(_directory_slot(entries, n_slots), minlength=n_slots)
        )[:-1]
    )

    filesystem, path = file_system(_file(folder, shard))
    temp_path = f"{path}.{uuid.uuid4().hex}"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path) as stream:
        for array in (
            np.uint64([len(entries), rows.size]),
            entries,
            rows.ravel(),
            directory,
        ):
            stream.write(array)
    filesystem.move(temp_path, path)
