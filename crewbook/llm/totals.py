"""Compute corpus-wide totals of hashed keys and return them to each shard that holds the key.

A `groupBy` and a join would shuffle one row per key three times. Instead, each shard pre-aggregates
its amounts and sends its sorted keys in compressed requests, one per key range. Responses list the
totals in the same order, so keys are never sent back, and a hot key costs one entry per shard.

A task receives requests from at most `fan` senders and emits at most about `fan` messages. With
more shards than that, intermediate relays compute partial sums, as in Zhao and Canny, "Kylix: a
sparse allreduce for commodity clusters" (2014). This keeps tasks shard-sized and messages large:
100 TB needs three levels.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.llm.arrays import RaggedArray, sizes_to_offsets, run_start_mask
from crewbook.llm.hashing import HashGroups

REQUEST_SCHEMA = "sender long, prefix long, gaps binary, amounts binary"
_RESPONSE_SCHEMA = "sender long, prefix long, totals binary"

# At most one key in 2**_SPARE_BITS collides with another after `truncate_keys`.
_SPARE_BITS = 7


def truncate_keys(hashes: np.ndarray, max_keys: int) -> np.ndarray:
    """Zero the low bits to halve the compressed key size. Use only if overcounting is harmless."""
    dropped_bits = max(64 - max_keys.bit_length() - _SPARE_BITS, 0)
    return hashes >> dropped_bits << dropped_bits


@dataclass(frozen=True)
class TotalsExchange:
    """Sparse allreduce over `senders` shards: `ask` per shard, `answer` in Spark, then `read`."""

    senders: int
    fan: int = 512
    routed_bits: int = 0

    @property
    def _bits(self) -> int:
        """Number of additional leading key bits used for routing at this level."""
        return max(min(self.senders, self.fan) - 1, 1).bit_length()

    def ask(self, sender: int, keys: np.ndarray, amounts: np.ndarray) -> pa.Table:
        """Build `REQUEST_SCHEMA` rows from sorted, distinct, uniformly distributed 64-bit keys."""
        prefixes = keys >> 64 - self.routed_bits - self._bits
        starts = np.flatnonzero(run_start_mask(prefixes))
        offsets = np.append(starts, len(keys))
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        return pa.table(
            {
                "sender": np.full(len(starts), sender),
                "prefix": prefixes[starts].astype(np.int64),
                "gaps": _pack(RaggedArray(deltas, offsets)),
                "amounts": _pack(RaggedArray(amounts, offsets)),
            }
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the responses to all requests, each tagged with its destination `shard`."""
        return self._replies(requests).withColumnRenamed("sender", "shard")

    @staticmethod
    def read(responses: pa.Table) -> np.ndarray:
        """Decode all responses to one sender into the total for each requested key."""
        chunks = _unpack(responses.sort_by("prefix")["totals"])
        return np.concatenate([np.zeros(0, np.uint64), *chunks]).view(np.int64)

    def _replies(self, requests: DataFrame) -> DataFrame:
        by_relay = requests.withColumn("relay", F.expr(f"sender div {self.fan}"))
        grouped = by_relay.groupBy("relay", "prefix")

        def build_responses(group: pa.Table) -> pa.Table:
            merged = _MergedRequests(group)
            return merged.replies(merged.sums())

        if self.senders <= self.fan:
            return grouped.applyInArrow(build_responses, _RESPONSE_SCHEMA)

        num_relays = -(-self.senders // self.fan)
        parent = replace(
            self, senders=num_relays, routed_bits=self.routed_bits + self._bits
        )

        def forward_requests(key: tuple, group: pa.Table) -> pa.Table:
            merged = _MergedRequests(group)
            return parent.ask(key[0].as_py(), merged.keys, merged.sums())

        def forward_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
            return _MergedRequests(group).replies(parent.read(responses))

        parent_responses = parent._replies(
            grouped.applyInArrow(forward_requests, REQUEST_SCHEMA)
        )
        routed = parent_responses.withColumn(
            "asked_by", F.shiftright("prefix", parent._bits)
        )
        return grouped.cogroup(routed.groupBy("sender", "asked_by")).applyInArrow(
            forward_responses, _RESPONSE_SCHEMA
        )


class _MergedRequests:
    """Requests from multiple senders for one key range, merged by key."""

    def __init__(self, requests: pa.Table):
        requested_keys = [
            np.cumsum(deltas, out=deltas) for deltas in _unpack(requests["gaps"])
        ]
        self._parcels = requests
        self._bounds = sizes_to_offsets([len(keys) for keys in requested_keys])
        self._grouped = HashGroups.of(np.concatenate(requested_keys))
        self.keys = self._grouped.keys

    def sums(self) -> np.ndarray:
        return self._grouped.sums(np.concatenate(_unpack(self._parcels["amounts"])))

    def replies(self, totals: np.ndarray) -> pa.Table:
        packed = _pack(RaggedArray(self._grouped.spread(totals), self._bounds))
        return self._parcels.select(["sender", "prefix"]).append_column(
            "totals", packed
        )


def _pack(values: RaggedArray) -> pa.Array:
    """Compress each row with one zstd block per byte plane, so zero high bytes compress away."""
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_row(row: np.ndarray) -> bytes:
        stream = compressor.compressobj(size=8 * len(row))
        blocks = [
            stream.compress(plane.tobytes())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in row.astype("<u8").view(np.uint8).reshape(-1, 8).T
        ]
        return b"".join(blocks) + stream.flush()

    return pa.array(map(compress_row, values.rows()), pa.binary())


def _unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = (np.frombuffer(decompress(row), np.uint8) for row in column.to_pylist())
    return [row.reshape(8, -1).T.copy().view("<u8").ravel() for row in planes]
