"""Exact substring deduplication using suffix arrays.

Candidate duplicate passages are shuffled to the same task (see ``passages``), which builds suffix arrays over them.
Suffixes with a common prefix of the minimum length are adjacent in the array, and all but those of the earliest
document are duplicates. When a very frequent passage is split across tasks, each task's first occurrences are
searched in a second pass, with whole windows as anchors. Any that are still split are resolved with a group-by.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    when,
    zip_with,
)

from siftline.errors import InvalidInput
from siftline.llm.frames import (
    left_join_null_safe,
    alias_passthrough_columns,
    document_keys,
    alias_columns,
    materialize,
    restore_columns,
)
from siftline.llm.groups import map_groups
from siftline.llm.passages import find_candidate_passages
from siftline.llm.suffix_array import common_prefix_lengths, suffix_array
from siftline.llm.texts import Texts, chunk_bounds, find_segment_indices, find_true_runs
from siftline.sources.scratch import frees_scratch
from siftline.sources.tables import create_empty_df

MIN_LENGTH = 50
PIECE_BYTES = 4096
SUFFIX_ARRAY_BYTES = 256 << 10

# A byte range that duplicates an earlier document, or an unresolved candidate whose bytes are in ``unsettled``.
_MATCH_SCHEMA = "doc_id bigint, text_key bigint, start int, end int, unsettled binary"
_SEPARATOR = 0xFF


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split the texts into overlapping chunks, so that each window is contained in exactly one chunk."""
    return (
        docs.select(
            *alias_columns(document_keys()), col("text").cast("binary").alias("bytes")
        )
        .filter(f"doc_id IS NOT NULL AND length(bytes) >= {length}")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(bytes) - {length}, {PIECE_BYTES})) AS start",
        )
        .withColumn(
            "bytes", expr(f"substring(bytes, start + 1, {PIECE_BYTES + length - 1})")
        )
    )


def _find_repeats(passages: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate and unresolved byte ranges of the passages, using one suffix array over all of them."""
    raw = Texts.of(passages["bytes"])
    texts = Texts(
        np.insert(raw.data, raw.offsets[1:], _SEPARATOR),
        raw.offsets + np.arange(len(raw.offsets)),
    )
    is_window = np.ones(len(texts.data), bool)
    is_window[texts.offsets[1:, None] - np.arange(1, length + 1)] = False
    doc_ids = np.where(
        is_window,
        np.repeat(passages["doc_id"].to_numpy(), texts.lengths),
        np.iinfo(np.int64).max,
    )

    order = suffix_array(texts.data, length)
    group_starts = np.flatnonzero(
        common_prefix_lengths(texts.data, order, length) < length
    )
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], group_starts),
        np.diff(group_starts, append=len(order)),
    )
    is_duplicate = is_window & (min_doc_ids < doc_ids)
    is_candidate = (
        is_window
        & ~is_duplicate
        & np.repeat(passages["is_split"].to_numpy(), texts.lengths)
    )

    for window_mask, is_resolved in ((is_duplicate, True), (is_candidate, False)):
        starts, ends = find_true_runs(window_mask)
        ends = ends + length - 1
        passage_idx = find_segment_indices(texts.offsets, starts)
        shift = passages["start"].to_numpy()[passage_idx] - texts.offsets[passage_idx]
        yield pa.record_batch(
            {
                "doc_id": passages["doc_id"].to_numpy()[passage_idx],
                "text_key": passages["text_key"].to_numpy()[passage_idx],
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
                "unsettled": (
                    pa.nulls(len(starts), pa.binary())
                    if is_resolved
                    else texts.cut(starts, ends)
                ),
            }
        )


def _search_chunks(chunks: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Search the chunks for duplicate substrings and materialize the matches as ``_MATCH_SCHEMA`` rows."""
    batch_bytes, (total_bytes,) = (
        SUFFIX_ARRAY_BYTES,
        chunks.agg(F.sum(F.length("bytes"))).first(),
    )
    if not total_bytes:
        return create_empty_df(chunks.sparkSession, _MATCH_SCHEMA)

    def search_routes(
        rows: pa.Table, route_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, end in chunk_bounds(
            Texts.of(rows["bytes"]).offsets[route_offsets], batch_bytes
        ):
            yield from _find_repeats(
                rows[route_offsets[start] : route_offsets[end]], length
            )

    passages = find_candidate_passages(chunks, total_bytes, length, anchor_length)
    return materialize(map_groups(passages, "route", search_routes, _MATCH_SCHEMA))


def _find_repeats_across_splits(matches: DataFrame, length: int) -> DataFrame:
    """Find windows that are the first occurrence in their part of a split route, but not across all parts."""
    windows = (
        matches.filter("unsettled IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, length(unsettled) - {length})) AS at")
        .selectExpr(
            "doc_id",
            "text_key",
            "start + at AS start",
            f"substring(unsettled, at + 1, {length}) AS window",
        )
    )
    id_bounds = windows.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    shared_windows = materialize(id_bounds.filter("earliest < latest").drop("latest"))
    duplicates = windows.join(shared_windows, "window").filter("earliest < doc_id")
    return duplicates.selectExpr(
        "doc_id", "text_key", "start", f"start + {length} AS end"
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into ``repeated_spans``.

    Starts and ends are sorted independently, and a span ends wherever an end is less than the next start.
    """
    bounds = ranges.groupBy("doc_id", "text_key").agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    starts = "filter(starts, (start, i) -> i = 0 OR get(ends, i - 1) < start)"
    ends = "filter(ends, (end, i) -> i = size(ends) - 1 OR end < get(starts, i + 1))"
    spans = f"zip_with({starts}, {ends}, (start, end) -> named_struct('start', start, 'end', end))"
    return bounds.selectExpr("doc_id", "text_key", f"{spans} AS repeated_spans")


@frees_scratch
def mark_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Add ``repeated_spans``: the maximal ``[start, end)`` ranges of duplicate UTF-8 bytes.

    A byte is a duplicate if it lies in a substring of ``min_length`` bytes that also occurs in a document with a
    smaller ``doc_id``. Substrings never cross documents and are always matched against the original input. Null, empty
    and short texts have no spans. Rows that share an id are each evaluated on their own text and are not deduplicated
    against each other. Rows with a null id are excluded from matching.
    """
    if min_length < 8:
        raise InvalidInput(f"min_length must be at least 8 bytes, got {min_length}")
    # Anchors just over half the window length are selective enough, yet each is shared by about a dozen windows.
    first_pass = _search_chunks(
        _split_into_chunks(docs, min_length),
        min_length,
        anchor_length=max(8, min_length * 9 // 16),
    )
    unresolved = first_pass.filter("unsettled IS NOT NULL").selectExpr(
        "doc_id", "text_key", "start", "unsettled AS bytes"
    )
    second_pass = _search_chunks(unresolved, min_length, anchor_length=min_length)
    resolved = (
        first_pass.union(second_pass).filter("unsettled IS NULL").drop("unsettled")
    )
    spans = materialize(
        _merge_ranges(
            resolved.unionByName(_find_repeats_across_splits(second_pass, min_length))
        )
    )
    marked = left_join_null_safe(docs, spans, document_keys())
    return marked.withColumn("repeated_spans", coalesce("repeated_spans", array()))


def bytes_outside_spans(whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` outside its ``repeated_spans``, optionally dropping partially covered characters."""
    data = coalesce(col("text"), lit("")).cast("binary")
    spans = col("repeated_spans")

    def remove_spans(data: Column) -> Column:
        def align_to_char(position: Column, step: int) -> Column:
            candidates = sequence(position, position + 3 * step)
            boundaries = F.filter(
                candidates,
                lambda pos: ~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"),
            )
            return (
                coalesce(get(boundaries, 0), position) if whole_characters else position
            )

        starts = transform(
            array_prepend(spans["end"], 0), lambda pos: align_to_char(pos, 1)
        )
        ends = transform(
            array_append(spans["start"], F.length(data)),
            lambda pos: align_to_char(pos, -1),
        )
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(parts, "").cast("binary")

    # Bind the text to a lambda argument so that it is cast once instead of once per span.
    return transform(array(data), remove_spans)[0]


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text``, keeping all rows and columns. Null texts stay null.

    Characters that a span only partially covers are also removed, so that the text remains valid UTF-8.
    """
    marked = mark_repeats(alias_passthrough_columns(docs, "doc_id", "text"), min_length)
    deduplicated = when(
        size("repeated_spans") > 0,
        bytes_outside_spans(whole_characters=True).cast("string"),
    )
    return restore_columns(
        marked.withColumn("text", coalesce(deduplicated, "text")), docs
    )
