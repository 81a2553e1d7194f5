"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every suffix of every benchmark item. Documents are never shuffled. The benchmark is stored in blocks that tasks
read one at a time, so it does not need to fit in memory.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from viewledger.llm.corpus import (
    MEGABYTE,
    configure_session,
    shard_count,
    store,
    make_text_udf,
)
from viewledger.llm.text import ALPHANUMERIC, hashed_words
from viewledger.workers import resolve_file_system

_MATCH_SCHEMA = "struct<item_id string, item_start long, doc_start long, length long>"
_OVERLAP_SCHEMA = f"struct<n_words long, n_hit long, matches array<{_MATCH_SCHEMA}>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination thresholds, and limits on how much text a task indexes and searches at a time.

    A word is a hit if it lies in an n-gram of `window` words shared with a benchmark item, or in a full match of a
    shorter item. A document is contaminated if at least `min_percent` percent of its words, and at least one, are
    hits. Words are runs of ASCII alphanumeric and non-ASCII characters, compared by 64-bit hash with A-Z lower-cased.
    """

    window: int = 13
    min_percent: int = 5
    shard_bytes: int = 2 * MEGABYTE
    block_bytes: int = 4 * MEGABYTE


class SuffixArray:
    """A word-level suffix array over a batch of documents. Matches never cross document boundaries."""

    def __init__(self, words: Ragged):
        encoded = pa.array(words.values).dictionary_encode()
        self._vocabulary = encoded.dictionary
        separators = len(self._vocabulary) + np.arange(len(words))
        self._symbols = np.insert(
            encoded.indices.to_numpy().astype(np.int64), words.offsets[1:], separators
        )
        self._order = _sort_suffixes(self._symbols)
        self.starts = words.offsets + np.arange(len(words) + 1)

    def matches(
        self, items: Ragged, window: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield (item positions, shard positions, length) for maximal matches that cover a window or a whole item.

        All item suffixes narrow their suffix array ranges together, one word at a time. An entry that drops out of
        a range has a match length equal to the number of words searched before that step.
        """
        item_symbols = (
            pc.index_in(items.values, self._vocabulary).fill_null(-1).to_numpy()
        )
        item = items.owners
        item_start = items.offsets[item]
        item_end = items.offsets[item + 1]
        min_length = np.minimum(items.lengths, window)[item]
        suffix = np.arange(len(item_symbols))
        low = np.zeros_like(suffix)
        high = np.full_like(suffix, len(self._order))
        depth = 0
        while len(suffix):
            symbol = np.where(
                suffix + depth < item_end[suffix],
                item_symbols.take(suffix + depth, mode="clip"),
                -1,
            )
            next_low = self._first_at_least(symbol, low, high, depth)
            next_high = self._first_at_least(symbol + 1, next_low, high, depth)
            for start, stop in ((low, next_low), (next_high, high)):
                counts = (stop - start) * (depth >= min_length[suffix])
                if counts.any():
                    item_pos = np.repeat(suffix, counts)
                    shard_pos = self._order[concat_ranges(start, counts)]
                    is_left_maximal = (item_pos == item_start[item_pos]) | (
                        item_symbols[item_pos - 1] != self._symbols[shard_pos - 1]
                    )
                    yield item_pos[is_left_maximal], shard_pos[is_left_maximal], depth
            active = next_low < next_high
            suffix = suffix[active]
            low = next_low[active]
            high = next_high[active]
            depth = depth + 1

    def _first_at_least(
        self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = self._symbols[self._order[middle] + depth] < symbol[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied. The last symbol must be unique."""
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.copy()
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length *= 2
    return order


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add or replace the `n_words`, `n_hit`, `matches` and `contaminated` columns.

    `benchmark` must have `item_id` and `text` columns. `matches` holds the longest verbatim match for each matching
    item, with ties broken by earliest position: `item_id` as a string, then `item_start`, `doc_start` and `length`
    in words. Null and empty texts have no words. Benchmark rows are deduplicated; items with a null id still match.
    """
    overlap = _overlap_column(benchmark, rule)
    columns = {name: overlap[name] for name in ("n_words", "n_hit")}
    matches = F.sort_array(overlap["matches"])
    return docs.withColumns(
        {**columns, "matches": matches, "contaminated": _is_contaminated(overlap, rule)}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated rows and return the rest unchanged. Each row is evaluated on its own text only."""
    return docs.where(~_is_contaminated(_overlap_column(benchmark, rule), rule))


def _is_contaminated(overlap: Column, rule: ContaminationRule) -> Column:
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= rule.min_percent * overlap["n_words"]
    )


def _overlap_column(benchmark: DataFrame, rule: ContaminationRule) -> Column:
    configure_session(benchmark.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(
        F.col("text") != ""
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    stored_items = store(
        items.repartition(
            shard_count(total_bytes, rule.block_bytes), "item_id", "text"
        ).distinct()
    )
    blocks = sorted(map(unquote, stored_items.inputFiles()))
    return make_text_udf(
        partial(_search_shard, blocks, rule.window), _OVERLAP_SCHEMA, rule.shard_bytes
    )("text")


@lru_cache(maxsize=2)
def _read_block(location: str) -> tuple[pa.Array, Ragged]:
    file_system, path = resolve_file_system(location)
    with file_system.open_input_file(path) as source:
        items = pq.ParquetFile(source).read(use_threads=False)
    return items["item_id"].combine_chunks(), hashed_words(items["text"], ALPHANUMERIC)


def _search_shard(blocks: Sequence[str], window: int, texts: pa.Array) -> pa.Array:
    words = hashed_words(texts, ALPHANUMERIC)
    index = SuffixArray(words)
    match_ends = np.zeros(index.starts[-1], np.int64)
    longest_matches = []
    for item_ids, items in map(_read_block, blocks):
        block_matches = [
            np.stack([item_pos, shard_pos, np.full_like(shard_pos, n)])
            for item_pos, shard_pos, n in index.matches(items, window)
        ]
        item_pos, shard_pos, length = np.hstack(
            [np.zeros((3, 0), np.int64), *block_matches]
        )
        np.maximum.at(match_ends, shard_pos, shard_pos + length)
        doc = np.searchsorted(index.starts, shard_pos, "right") - 1
        item = np.searchsorted(items.offsets, item_pos, "right") - 1
        order = np.lexsort((item_pos, shard_pos, -length, item, doc))
        match_starts = {
            "item_start": item_pos - items.offsets[item],
            "doc_start": shard_pos - index.starts[doc],
        }
        rows = pa.table(
            {
                "doc": doc,
                "item_id": item_ids.take(item),
                **match_starts,
                "length": length,
            }
        )
        longest_matches.append(
            rows.take(order[run_start_mask(doc[order]) | run_start_mask(item[order])])
        )

    rows = pa.concat_tables(longest_matches).sort_by("doc")
    offsets = lengths_to_offsets(
        np.bincount(rows["doc"].to_numpy(), minlength=len(words))
    ).astype(np.int32)
    fields = [column.combine_chunks() for column in rows.columns[1:]]
    matches = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, rows.column_names[1:])
    )
    hit_positions = np.flatnonzero(
        np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    )
    n_hit = np.diff(np.searchsorted(hit_positions, index.starts))
    return pa.StructArray.from_arrays(
        [words.lengths, n_hit, matches], ["n_words", "n_hit", "matches"]
    )
