"""Bundle many small records into a single Spark row.

A corpus produces one or two records per token, so with one Spark row per record the row overhead
would outweigh the computation. Instead, each task packs all its records for a hash shard into one
row. As the shard count grows, the cost approaches one row per record but never exceeds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from authlens.llm.arrays import to_binary_array, runs

BUNDLE_SCHEMA = "sender long, shard long, records binary"


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each hash to a shard id. The mapping is monotonic, so it preserves sort order."""
    return ((hashes >> 32) * num_shards >> 32).view(np.int64)


def bundle_records(sender: int, shard_ids: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack ``records`` into one row per run of equal ``shard_ids``."""
    starts, lengths = runs(shard_ids)
    senders = np.full(len(starts), sender)
    return pa.table(
        {
            "sender": senders,
            "shard": shard_ids[starts],
            "records": to_binary_array(records, lengths),
        }
    )


def unbundle_records(bundles: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(bundles["records"].to_pylist()), dtype)


def build_response_bundles(
    requests: pa.Table, dtype: np.dtype, responses: np.ndarray
) -> pa.Table:
    """Return ``requests`` with each record, of type ``dtype``, replaced by its response.

    If a sender's requests were sorted by key, sorting its response bundles by shard restores that
    order.
    """
    lengths = (
        pc.binary_length(requests["records"]).to_numpy() // np.dtype(dtype).itemsize
    )
    return requests.drop_columns("records").append_column(
        "records", to_binary_array(responses, lengths)
    )


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with zstd, splitting it into byte planes so small values compress well."""
    values = np.ascontiguousarray(values)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def decompress_array(compressed: bytes, dtype: np.dtype) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    itemsize = np.dtype(dtype).itemsize
    values = np.empty((len(planes) // itemsize, itemsize), np.uint8)
    for byte_index, plane in enumerate(planes.reshape(itemsize, -1)):
        values[:, byte_index] = plane
    return values.ravel().view(dtype)
