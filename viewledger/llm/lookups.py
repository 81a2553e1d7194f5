"""Distributed key counting and value lookup for texts whose key table is too large for a single machine.

Texts are partitioned into blocks and keys into shards. Each block sends its distinct keys, with their counts in its
training rows, to the corresponding shards, which return values in request order. A key is shuffled once per block
regardless of its frequency, which avoids skew from hot keys. This follows the batching in Brants et al., "Large
Language Models in Machine Translation" (2007).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from viewledger.llm.arrays import Ragged, deal, mix64, pack, sum_by_key, unpack
from viewledger.llm.corpus import MEGABYTE, repartition_by_shard
from viewledger.llm.text import Texts, iter_batch_slices

RESPONSE_SCHEMA = "block long, shard long, values binary"


@dataclass(frozen=True)
class KeyTable:
    """A sharded lookup table over the 64-bit keys that `keys_of` extracts from texts.

    Each block is a table with `block`, `text` and `training` columns.
    """

    keys_of: Callable[[Texts], Ragged]
    shards: int

    def requests(self, blocks: DataFrame) -> GroupedData:
        """Build lookup requests for each block's distinct keys, grouped by shard."""

        def build_requests(block: pa.Table) -> pa.Table:
            sharded_keys = pa.table(self._distinct_keys(block))
            return sharded_keys.append_column(
                "block", pa.repeat(block["block"][0], len(sharded_keys))
            )

        requests_df = blocks.groupBy("block").applyInArrow(
            build_requests, "shard long, keys binary, counts binary, block long"
        )
        return repartition_by_shard(requests_df, "shard", self.shards).groupBy("shard")

    def values(self, block: pa.Table, responses: pa.Table) -> Iterator[Ragged]:
        """Yield the value of every key for each text in a block, in batches of rows."""
        key_index = pd.Index(
            unpack(self._distinct_keys(block)["keys"], np.uint64).values
        )
        values = unpack(responses.sort_by("shard")["values"], np.float64).values
        for batch_slice in iter_batch_slices(block["text"], MEGABYTE):
            keys = self.keys_of(block["text"][batch_slice])
            yield Ragged(values[key_index.get_indexer(keys.values)], keys.offsets)

    def _distinct_keys(self, block: pa.Table) -> pa.RecordBatch:
        partial_counts = []
        for is_training in (True, False):
            texts = block["text"].filter(pc.equal(block["training"], is_training))
            for batch_slice in iter_batch_slices(texts, 2 * MEGABYTE):
                keys, counts = np.unique(
                    self.keys_of(texts[batch_slice]).values, return_counts=True
                )
                partial_counts.append((keys, counts * is_training))
        keys, counts = sum_by_key(*map(np.concatenate, zip(*partial_counts)))
        return deal(
            mix64(keys), self.shards, keys=keys, counts=counts.astype(np.uint32)
        )


def count_training_keys(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's distinct keys in ascending order and their occurrence counts in training rows."""
    return sum_by_key(
        unpack(requests["keys"], np.uint64).values,
        unpack(requests["counts"], np.uint32).values,
    )


def lookup_values(requests: pa.Table, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    """Look up the values for the keys in each of a shard's requests."""
    requested_keys = unpack(requests["keys"], np.uint64)
    matched_values = values.astype(np.float64)[
        pd.Index(keys).get_indexer(requested_keys.values)
    ]
    return requests.select(["block", "shard"]).append_column(
        "values", pack(matched_values, requested_keys.offsets)
    )
