"""Exact substring deduplication using suffix arrays (Lee et al., 2022).

Building a single suffix array over the corpus would shuffle many times the corpus size. Instead, documents are
partitioned once into *chunks*, which exchange blocks of packed values with an equal number of *shards*:

1. Chunks emit the anchors of their windows, and shards identify the anchors that occur in multiple documents.
2. Chunks emit the text snippets around those anchors. Identical windows are routed to the same shard, which builds a
   suffix array by bucket-pointer refinement, finds the first document containing each window, and returns the spans
   that occur in later documents.
3. Chunks remove those spans.

Hashes are only used for routing; windows are compared byte by byte. To prevent shard skew, snippets are deduplicated
across the documents of a chunk before the shuffle, and the windows of a hot anchor are routed individually.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.functions.numbers import total
from tallyward.llm.anchors import (
    WindowRuns,
    find_anchored_runs,
    gram_offsets,
    split_into_single_windows,
)
from tallyward.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    find_run_starts,
)
from tallyward.llm.bucket_pointers import GRAM_BYTES, encode_grams, sort_suffixes
from tallyward.llm.documents import (
    DOC,
    DOCUMENT_KEY,
    MAX_DOC_ID,
    TEXT,
    add_document_keys,
)

WINDOW_BYTES = 50

_ALONE, _SHARED, _HOT = range(3)
_ROW_BYTES = 32
# Approximate amount of text per suffix array. Each shard processes its 256 lanes (hash buckets) a few at a time.
_SORT_BYTES = 1 << 20

# A block is a row keyed by (chunk, shard). Its remaining columns hold packed arrays with these dtypes.
_PACKED_DTYPES = {
    "tags": np.uint32,
    "runs": np.uint32,
    "several": np.bool_,
    "verdicts": np.uint8,
    "lanes": np.uint8,
    "docs": np.int64,
    "places": np.uint32,
    "sizes": np.uint32,
    "snippets": np.uint8,
    "starts": np.uint32,
    "ends": np.uint32,
}


def _build_block_schema(*columns: str) -> pa.Schema:
    return pa.schema(
        {
            "chunk": pa.int64(),
            "shard": pa.int64(),
            **dict.fromkeys(columns, pa.binary()),
        }
    )


_ANCHOR_SCHEMA = _build_block_schema("tags", "runs", "several")
_VERDICT_SCHEMA = _build_block_schema("verdicts")
_SNIPPET_SCHEMA = _build_block_schema(
    "lanes", "docs", "places", "sizes", "snippets", "starts", "ends"
)
_SPAN_SCHEMA = _build_block_schema("starts", "ends")
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def dedup_substrings(
    docs: DataFrame,
    *,
    length: int = WINDOW_BYTES,
    chunk_bytes: int = 4 << 20,
    hot_runs: int = 50_000,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a lower ID.

    Each output row has the ``doc_id``, the UTF-8 size of the text (``n_bytes``), the maximal ``removed`` spans
    (``start`` inclusive, ``end`` exclusive) and the ``kept`` bytes. Removal may split a multi-byte character. Matches
    are computed on the original text and never cross document boundaries. Null text is treated as empty and null IDs
    sort last. Rows with the same ID are not deduplicated against each other, so duplicate rows get identical results.
    Other columns are ignored.

    ``chunk_bytes`` controls how much data is held in memory at once, and anchors that occur more than ``hot_runs``
    times are treated as hot keys. Neither affects the result.
    """
    if length < GRAM_BYTES:
        raise ValueError(f"length must be at least {GRAM_BYTES}")
    texts = add_document_keys(docs).select(
        *DOCUMENT_KEY, "doc_id", F.col(TEXT).cast("binary")
    )
    corpus_bytes = texts.agg(total(F.length(TEXT).cast("long") + _ROW_BYTES)).first()[0]
    num_chunks = max(
        math.ceil(corpus_bytes / chunk_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    stages = _DedupStages(length, num_chunks, hot_runs)

    # The documents are shuffled once, and all three steps reuse the shuffle output.
    chunks = texts.withColumn(
        "chunk", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(num_chunks))
    ).groupBy("chunk")
    anchors = chunks.applyInArrow(
        lambda rows: stages.send_anchors(rows), from_arrow_schema(_ANCHOR_SCHEMA)
    )
    anchor_statuses = anchors.groupBy("shard").applyInArrow(
        lambda blocks: stages.count_anchors(blocks), from_arrow_schema(_VERDICT_SCHEMA)
    )
    cogrouped = chunks.cogroup(anchor_statuses.groupBy("chunk"))
    snippets = cogrouped.applyInArrow(
        lambda rows, blocks: stages.send_snippets(rows, blocks),
        from_arrow_schema(_SNIPPET_SCHEMA),
    )
    spans = snippets.groupBy("shard").applyInArrow(
        lambda blocks: stages.find_copies(blocks), from_arrow_schema(_SPAN_SCHEMA)
    )
    return chunks.cogroup(spans.groupBy("chunk")).applyInArrow(
        _remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


class _Chunk:
    """A chunk's texts, concatenated in ascending ID order so that byte offsets are consistent across steps."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
        self.number = rows["chunk"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self._docs = rows[DOC].to_numpy()
        self.data, self.bounds = flatten_bytes(rows[TEXT])

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def docs_at(self, positions: np.ndarray) -> np.ndarray:
        return self._docs[self.rows_at(positions)]

    def snippets(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        views = pa.LargeListViewArray.from_arrays(starts, sizes, pa.array(self.data))
        return to_binary_array(views.flatten().to_numpy(), sizes_to_offsets(sizes))


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side deduplication stages, each of which processes one chunk or one shard."""

    length: int
    shards: int
    hot_runs: int

    def send_anchors(self, rows: pa.Table) -> pa.Table:
        """Emit each distinct anchor in a chunk with its run count and whether it occurs in multiple documents."""
        chunk = _Chunk(rows)
        runs, addresses = self._by_address(
            find_anchored_runs(chunk.data, chunk.bounds, self.length)
        )
        if not len(addresses):
            return _ANCHOR_SCHEMA.empty_table()
        group_starts = find_run_starts(addresses)
        doc_ids = chunk.docs_at(runs.starts)
        is_multi_doc = np.minimum.reduceat(
            doc_ids, group_starts
        ) != np.maximum.reduceat(doc_ids, group_starts)
        counts = np.diff(group_starts, append=len(doc_ids))
        addresses = addresses[group_starts]
        return _pack_blocks(
            _ANCHOR_SCHEMA,
            chunk.number,
            addresses >> 32,
            tags=addresses,
            runs=counts,
            several=is_multi_doc,
        )

    def count_anchors(self, blocks: pa.Table) -> pa.Table:
        """Classify each anchor as single-document, shared or hot, preserving input order."""
        _, anchor_ids = np.unique(_unpack_column(blocks, "tags"), return_inverse=True)
        is_shared = np.bincount(anchor_ids, 1 + _unpack_column(blocks, "several")) > 1
        is_hot = np.bincount(anchor_ids, _unpack_column(blocks, "runs")) > self.hot_runs
        statuses = np.where(is_shared, np.where(is_hot, _HOT, _SHARED), _ALONE)[
            anchor_ids
        ]
        return _pack_blocks(
            _VERDICT_SCHEMA,
            _get_source_chunks(blocks, "tags"),
            blocks["shard"][0].as_py(),
            verdicts=statuses,
        )

    def send_snippets(self, rows: pa.Table, blocks: pa.Table) -> pa.Table:
        """Emit snippets for runs with shared anchors, and spans for duplicates already found within the chunk."""
        chunk = _Chunk(rows)
        runs, addresses = self._by_address(
            find_anchored_runs(chunk.data, chunk.bounds, self.length)
        )
        runs_per_anchor = np.diff(find_run_starts(addresses), append=len(addresses))
        statuses = np.repeat(
            _unpack_column(blocks.sort_by("shard"), "verdicts"), runs_per_anchor
        )
        shared_runs, shared_duplicates = self._split_off_copies(
            chunk, runs.take(statuses == _SHARED)
        )
        hot_anchor_runs, hot_duplicates = self._split_off_copies(
            chunk, runs.take(statuses == _HOT)
        )
        windows, window_duplicates = self._split_off_copies(
            chunk, split_into_single_windows(chunk.data, hot_anchor_runs, self.length)
        )

        candidates, addresses = self._by_address(_concat_runs(shared_runs, windows))
        metadata = {
            "lanes": addresses,
            "docs": chunk.docs_at(candidates.starts),
            "places": candidates.starts,
        }
        sizes = self._sizes(candidates)
        duplicates = _concat_runs(shared_duplicates, hot_duplicates, window_duplicates)
        snippets = chunk.snippets(candidates.starts, sizes)
        snippet_blocks = _pack_blocks(
            _SNIPPET_SCHEMA,
            chunk.number,
            addresses >> 32,
            **metadata,
            sizes=sizes,
            snippets=snippets,
        )
        starts, ends = _merge_spans(
            chunk, duplicates.starts, duplicates.starts + self._sizes(duplicates)
        )
        local_span_blocks = _pack_blocks(
            _SNIPPET_SCHEMA,
            chunk.number,
            np.full(len(starts), chunk.number),
            starts=starts,
            ends=ends,
        )
        return pa.concat_tables([snippet_blocks, local_span_blocks])

    def find_copies(self, blocks: pa.Table) -> pa.Table:
        """Return the spans of windows that also occur in a lower-ID document. Chunk-local spans pass through."""
        lanes = _unpack_column(blocks, "lanes")
        doc_ids = _unpack_column(blocks, "docs")
        positions, sizes = (
            _unpack_column(blocks, name).astype(np.int64)
            for name in ("places", "sizes")
        )
        snippets = to_binary_array(
            _unpack_column(blocks, "snippets"), sizes_to_offsets(sizes)
        )
        batch_ids = (np.cumsum(np.bincount(lanes, sizes)) // _SORT_BYTES)[lanes]
        matches = [np.empty((3, 0), np.int64)]
        for batch_id in np.unique(batch_ids):
            batch_indices = np.flatnonzero(batch_ids == batch_id)
            snippet_indices, first_offsets, last_offsets = _find_duplicate_windows(
                snippets.take(batch_indices), doc_ids[batch_indices], self.length
            )
            matches.append(
                np.stack(
                    [
                        batch_indices[snippet_indices],
                        first_offsets,
                        last_offsets + self.length,
                    ]
                )
            )
        matches = np.concatenate(matches, axis=1)
        snippet_indices, starts, ends = matches[:, np.argsort(matches[0])]
        source_chunks = _get_source_chunks(blocks, "docs")[snippet_indices]
        shard = blocks["shard"][0].as_py()
        span_blocks = _pack_blocks(
            _SPAN_SCHEMA,
            source_chunks,
            shard,
            starts=positions[snippet_indices] + starts,
            ends=positions[snippet_indices] + ends,
        )
        local_span_blocks = blocks.select(_SPAN_SCHEMA.names).filter(
            np.diff(flatten_bytes(blocks["starts"])[1]) > 0
        )
        return pa.concat_tables([span_blocks, local_span_blocks.cast(_SPAN_SCHEMA)])

    def _by_address(self, runs: WindowRuns) -> tuple[WindowRuns, np.ndarray]:
        """Sort ``runs`` by routing address: the shard ID in the high bits, followed by a 32-bit tag."""
        addresses = (
            (runs.routes >> 32) % self.shards << 32 | runs.routes & 0xFFFFFFFF
        ).astype(np.int64)
        order = np.argsort(addresses)
        return runs.take(order), addresses[order]

    def _sizes(self, runs: WindowRuns) -> np.ndarray:
        return runs.counts + self.length - 1

    def _split_off_copies(
        self, chunk: _Chunk, runs: WindowRuns
    ) -> tuple[WindowRuns, WindowRuns]:
        """Split ``runs`` into those from the chunk's first document with that exact text, and their duplicates."""
        doc_ids = chunk.docs_at(runs.starts)
        _, codes, min_doc_ids = _deduplicate_snippets(
            chunk.snippets(runs.starts, self._sizes(runs)), doc_ids
        )
        is_first = doc_ids == min_doc_ids[codes]
        return runs.take(is_first), runs.take(~is_first)


def _find_duplicate_windows(
    snippets: pa.Array, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the snippet index, first offset and last offset of each run of windows also in a lower-ID document."""
    unique_snippets, codes, min_doc_ids = _deduplicate_snippets(snippets, doc_ids)
    text, offsets = flatten_bytes(unique_snippets)
    counts = np.diff(offsets) - length + 1
    is_window = np.zeros(len(text), bool)
    is_window[concat_ranges(offsets[:-1], counts)] = True
    suffixes = sort_suffixes(text, length)
    windows = suffixes[is_window[suffixes]]

    grams = encode_grams(text)
    duplicate_indices = np.arange(1, len(windows))
    for gram_offset in gram_offsets(length):
        duplicate_indices = duplicate_indices[
            grams[windows[duplicate_indices] + gram_offset]
            == grams[windows[duplicate_indices - 1] + gram_offset]
        ]
    group_starts = np.delete(np.arange(len(windows)), duplicate_indices)
    source_doc_ids = np.repeat(min_doc_ids, np.diff(offsets))
    source_doc_ids[windows] = np.repeat(
        np.minimum.reduceat(source_doc_ids[windows], group_starts),
        np.diff(group_starts, append=len(windows)),
    )

    snippet_indices = np.repeat(np.arange(len(doc_ids)), counts[codes])
    positions = concat_ranges(offsets[codes], counts[codes])
    is_duplicate = source_doc_ids[positions] < doc_ids[snippet_indices]
    run_starts = find_run_starts(2 * snippet_indices + is_duplicate)
    run_ends = (
        np.append(run_starts[1:], len(snippet_indices))[is_duplicate[run_starts]] - 1
    )
    run_starts = run_starts[is_duplicate[run_starts]]
    snippet_starts = offsets[codes[snippet_indices[run_starts]]]
    return (
        snippet_indices[run_starts],
        positions[run_starts] - snippet_starts,
        positions[run_ends] - snippet_starts,
    )


def _remove_spans(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    chunk = _Chunk(rows)
    starts, ends = _merge_spans(
        chunk,
        *(_unpack_column(blocks, name).astype(np.int64) for name in ("starts", "ends")),
    )
    segment_sizes = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(chunk.data)
    )
    kept_bytes = chunk.data[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    span_offsets = np.searchsorted(starts, chunk.bounds)
    doc_starts = chunk.bounds[chunk.rows_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], fields=list(_SPAN_TYPE)
    )
    removed_spans = pa.ListArray.from_arrays(span_offsets, spans)
    kept_offsets = chunk.bounds - sizes_to_offsets(ends - starts)[span_offsets]
    return pa.table(
        [
            chunk.doc_ids,
            np.diff(chunk.bounds),
            removed_spans,
            to_binary_array(kept_bytes, kept_offsets),
        ],
        schema=_RESULT_SCHEMA,
    )


def _merge_spans(
    chunk: _Chunk, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans and merge those that overlap or are adjacent within the same document."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (np.diff(chunk.rows_at(starts)) > 0)
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _deduplicate_snippets(
    snippets: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct snippets, each input's index into them, and the lowest document ID per distinct snippet."""
    encoded = snippets.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), MAX_DOC_ID)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return encoded.dictionary, codes, min_doc_ids


def _concat_runs(*runs: WindowRuns) -> WindowRuns:
    return WindowRuns(*map(np.concatenate, zip(*runs)))


def _pack_blocks(
    schema: pa.Schema, chunks: np.ndarray | int, shards: np.ndarray | int, **columns
) -> pa.Table:
    """Pack consecutive items with the same chunk and shard into one block. Omitted columns are left empty."""
    chunks, shards = np.broadcast_arrays(chunks, shards)
    block_starts = find_run_starts(chunks << 32 | shards)
    offsets = np.append(block_starts, len(chunks))

    def pack_column(name: str) -> pa.Array:
        if name not in columns:
            return to_binary_array(np.empty(0, np.uint8), np.zeros_like(offsets))
        if isinstance(columns[name], pa.Array):
            data, item_offsets = flatten_bytes(columns[name])
            return to_binary_array(data, item_offsets[offsets])
        return to_binary_array(columns[name].astype(_PACKED_DTYPES[name]), offsets)

    return pa.table(
        [
            chunks[block_starts],
            shards[block_starts],
            *map(pack_column, schema.names[2:]),
        ],
        schema=schema,
    )


def _unpack_column(blocks: pa.Table, name: str) -> np.ndarray:
    return flatten_bytes(blocks[name])[0].view(_PACKED_DTYPES[name])


def _get_source_chunks(blocks: pa.Table, name: str) -> np.ndarray:
    """Return the source chunk ID of each item in a packed column."""
    counts = (
        np.diff(flatten_bytes(blocks[name])[1])
        // np.dtype(_PACKED_DTYPES[name]).itemsize
    )
    return np.repeat(blocks["chunk"].to_numpy(), counts)
