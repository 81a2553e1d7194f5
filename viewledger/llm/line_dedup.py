"""Line-level deduplication across documents using pairwise alignment.

Each shared line or passage is matched only to the earliest document that contains it, so the number of pairs grows
linearly rather than quadratically with its document frequency. The earliest occurrence of a line is never deleted.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import lengths_to_offsets
from viewledger.llm.corpus import (
    select_id_and_text,
    let,
    deduplicate_by_id,
    configure_session,
    store,
)
from viewledger.operators.joins import join_lookup

Lines = Sequence[int]

_PASSAGES_SCHEMA = "doc_id long, size int, number int, line long, chars int"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for duplicate detection. Lines are compared after trimming surrounding whitespace.

    Two documents overlap if they share a rare line: a non-blank line of any length that occurs in at most
    `rare_documents` documents. More frequent lines must total at least `passage_chars`, so a lone menu or licence
    line does not trigger deletion, while a passage is removed regardless of its frequency. For each overlapping pair,
    aligned blocks of at least `block_chars` are deleted, as are reordered passages that fall outside the alignment.
    """

    rare_documents: int = 50
    block_chars: int = 40
    passage_chars: int = 200


def delete_repeated_lines(
    docs: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove blocks of lines from `text` that also occur in a document with a lower id.

    Adds `deleted_lines` (zero-based) and `earlier_doc_ids`, replacing any existing columns with those names. Every
    document keeps its row, even if all its lines are deleted. Null and empty texts are left unchanged, as are
    duplicates within a single document. Ids are handled as in `deduplicate_by_id`.
    """
    configure_session(docs.sparkSession)
    docs = deduplicate_by_id(docs)
    lines = store(_hash_lines(select_id_and_text(docs)))
    pairs = _with_lines(_find_overlapping_pairs(lines, overlap), lines)
    blocks = pairs.mapInArrow(
        partial(_align_pairs, overlap), "doc_id long, earlier long, lines array<int>"
    )
    deletions = blocks.groupBy("doc_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("lines")))).alias(
            "lines"
        ),
        F.sort_array(F.collect_list("earlier")).alias("earlier"),
    )

    def drop_deleted_lines(text_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), "lines"
        )
        return F.array_join(
            F.transform(retained_indices, lambda idx: text_lines[idx]), "\n"
        )

    text = F.col("row.text")
    cleaned = F.when(F.col("lines").isNull(), text).otherwise(
        let(F.split(text, "\n"), drop_deleted_lines)
    )
    row = (
        F.col("row")
        .withField("text", cleaned)
        .withField("deleted_lines", F.coalesce("lines", F.array()))
        .withField("earlier_doc_ids", F.coalesce("earlier", F.array()))
    )
    # Deletions grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    deletions = store(deletions).hint("shuffle_hash")
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        deletions, "doc_id", "left"
    )
    return joined.select(row.alias("row")).select("row.*")


def _hash_lines(texts: DataFrame) -> DataFrame:
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return texts.select("doc_id", trimmed.alias("lines")).select(
        "doc_id",
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("lines", F.length).alias("chars"),
    )


def _hash_passages(
    least_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the shortest passage of at least `least_chars` starting at each non-blank line, if it spans multiple lines.

    Line hashes alone can miss the earliest document with a passage, since each line may first occur in another one.
    """
    for batch in batches:
        hashes, chars = (
            batch[name].flatten().to_numpy() for name in ("hashes", "chars")
        )
        sizes = batch["hashes"].value_lengths().to_numpy()
        doc_offsets = lengths_to_offsets(sizes)
        doc_idx = np.repeat(np.arange(len(sizes)), sizes)
        char_offsets = lengths_to_offsets(chars)
        ends = np.searchsorted(char_offsets, char_offsets[:-1] + least_chars)
        starts = np.flatnonzero(
            (chars > 0) & (chars < least_chars) & (ends <= doc_offsets[doc_idx + 1])
        )
        ends, doc_idx = ends[starts], doc_idx[starts]
        digests = (
            xxhash.xxh3_64_intdigest(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "size": sizes[doc_idx].astype(np.int32),
                "number": (starts - doc_offsets[doc_idx]).astype(np.int32),
                "line": np.fromiter(digests, np.uint64).view(np.int64),
                "chars": (char_offsets[ends] - char_offsets[starts]).astype(np.int32),
            }
        )


def _find_overlapping_pairs(lines: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return overlapping document pairs and, for each side, the range to align around their shared lines.

    A block cannot be longer than the other document. This bound avoids aligning all of a very long document
    against every short one it overlaps.
    """
    exploded = F.posexplode(F.arrays_zip("hashes", "chars")).alias("number", "entry")
    occurrences = (
        lines.select("doc_id", F.size("hashes").alias("size"), exploded)
        .where(F.col("entry.chars") > 0)
        .select(
            "doc_id",
            "size",
            "number",
            F.col("entry.hashes").alias("line"),
            "entry.chars",
        )
        .unionByName(
            lines.mapInArrow(
                partial(_hash_passages, overlap.passage_chars), _PASSAGES_SCHEMA
            )
        )
        .groupBy("doc_id", "size", "line", "chars")
        .agg(F.min("number").alias("first"), F.max("number").alias("last"))
    )
    line_stats = occurrences.groupBy("line").agg(
        F.count("*").alias("documents"),
        F.min("doc_id").alias("earlier"),
        *(
            F.min_by(name, "doc_id").alias(f"earlier_{name}")
            for name in ("size", "first", "last")
        ),
    )
    shared_lines = join_lookup(
        occurrences, line_stats.where(F.col("documents") > 1), ["line"], "inner"
    )
    is_rare = F.col("documents") <= overlap.rare_documents

    def range_columns(prefix: str, other_prefix: str) -> list[Column]:
        start = F.min(
            F.greatest(F.col(f"{prefix}first") - F.col(f"{other_prefix}size"), F.lit(0))
        )
        end = F.max(F.col(f"{prefix}last") + F.col(f"{other_prefix}size"))
        return [start.alias(f"{prefix}start"), (end - start).alias(f"{prefix}length")]

    has_overlap = F.bool_or(is_rare) | (F.sum("chars") >= overlap.passage_chars)
    pairs = shared_lines.where(F.col("earlier") < F.col("doc_id")).groupBy(
        "doc_id", "earlier"
    )
    return pairs.agg(
        has_overlap.alias("found"),
        *range_columns("", "earlier_"),
        *range_columns("earlier_", ""),
    ).where("found")


def _with_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    def slice_to_range(name: str, prefix: str) -> Column:
        return F.slice(
            f"{prefix}{name}", F.col(f"{prefix}start") + 1, f"{prefix}length"
        )

    later = pairs.join(lines, "doc_id").withColumns(
        {name: slice_to_range(name, "") for name in ("hashes", "chars")}
    )
    earlier = lines.select(
        F.col("doc_id").alias("earlier"), F.col("hashes").alias("earlier_hashes")
    )
    return later.join(earlier, "earlier").withColumn(
        "earlier_hashes", slice_to_range("hashes", "earlier_")
    )


def _align_pairs(
    overlap: OverlapConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(
            *(batch[name].to_pylist() for name in ("earlier_hashes", "hashes", "chars"))
        )
        starts = batch["start"].to_pylist()
        lines = [
            [start + line for line in _find_repeated_lines(*pair, overlap)]
            for start, pair in zip(starts, pairs)
        ]
        result = batch.select(["doc_id", "earlier"]).append_column(
            "lines", pa.array(lines, pa.list_(pa.int32()))
        )
        yield result.filter(pa.array(map(bool, lines), pa.bool_()))


def _find_repeated_lines(
    earlier: Lines, later: Lines, chars: Sequence[int], overlap: OverlapConfig
) -> list[int]:
    def select_lines(blocks: Iterator[list[int]], min_block_chars: int) -> set[int]:
        return {
            line
            for block in blocks
            if sum(chars[line] for line in block) >= min_block_chars
            for line in block
        }

    # Gaps and islands: within a contiguous block, both line numbers have a constant offset from the match index.
    runs = groupby(
        enumerate(patience_diff(earlier, later)),
        lambda item: [line - item[0] for line in item[1]],
    )
    aligned = ([line for _, (_, line) in run] for _, run in runs)
    seen = set(earlier)
    moved = (
        list(run)
        for is_shared, run in groupby(
            range(len(later)), lambda line: later[line] in seen
        )
        if is_shared
    )
    return sorted(
        select_lines(aligned, overlap.block_chars)
        | select_lines(moved, overlap.passage_chars)
    )


def patience_diff(left: Lines, right: Lines) -> list[tuple[int, int]]:
    """Return the index pairs of matching lines, in ascending order on both sides.

    The common prefix and suffix are matched first. Among lines that occur once on each side, the longest common
    subsequence provides the anchors, and the ranges between anchors are aligned in the same way.
    """
    matches = []
    pending_ranges = [(0, len(left), 0, len(right))]
    while pending_ranges:
        left_start, left_end, right_start, right_end = pending_ranges.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start = left_start + 1
            right_start = right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if left_start == left_end or right_start == right_end:
            continue
        left_unique, right_unique = _unique_lines(
            left, left_start, left_end
        ), _unique_lines(right, right_start, right_end)
        if anchors := _longest_increasing_subsequence(
            [
                (left_unique[line], idx)
                for line, idx in right_unique.items()
                if line in left_unique
            ]
        ):
            matches += anchors
            bounds = pairwise(
                [(left_start - 1, right_start - 1), *anchors, (left_end, right_end)]
            )
            pending_ranges += [
                (lower[0] + 1, upper[0], lower[1] + 1, upper[1])
                for lower, upper in bounds
            ]
    return sorted(matches)


def _unique_lines(lines: Lines, start: int, end: int) -> dict[int, int]:
    counts = Counter(lines[start:end])
    return {lines[idx]: idx for idx in range(start, end) if counts[lines[idx]] == 1}


def _longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest increasing subsequence by patience sorting, then backtracking through predecessors."""
    pile_tops: list[tuple[int, int]] = []
    predecessors = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair)
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
