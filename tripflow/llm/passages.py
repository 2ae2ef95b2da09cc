"""Substring deduplication: find exact and near-duplicate passages across documents and remove the later occurrences.

1. Compute each document's compact windows for every hash function. An interval join over a band of hashes yields
   the ranges whose passages agree on all min-hashes of the band.
2. Ranges with the same signature are candidates. Each is paired with the earliest document that has the
   signature, so the number of pairs is linear rather than quadratic in the number of documents sharing a passage.
3. Verify the candidates by comparing the shingles of each passage.
4. The earliest document may contain only part of what two others share, so passages that fail verification are
   checked against the other source documents, earliest first, until one matches or none is left. A match lacks only
   a few of a passage's shingles, so it must fully contain one of a few disjoint triples: a rare shingle, one from
   the start and one from the end. Sources are looked up by a shingle pair from each triple, which also encodes how
   often its second shingle must occur. This skips sources that share only a frequent line, or too short a run of
   one repeated word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_columns
from tripflow.llm.buckets import (
    BUCKET_SCHEMA,
    MATCH_DTYPE,
    POSITION_DTYPE,
    COUNT_DTYPE,
    as_records,
    bucket_count,
    lookup_counts,
    pack_records,
    bucket_counts_by_key,
    unpack_records,
)
from tripflow.llm.compact_windows import (
    TokenSequences,
    Windows,
    count_common_tokens,
    join_intervals,
    shared_token_mask,
)
from tripflow.llm.corpus import (
    DOCUMENT_KEY,
    join_results,
    select_keyed_texts,
    split_by_candidate_keys,
    select_binary_texts,
)
from tripflow.llm.shingles import (
    combine_hashes,
    shingle_hashes,
    word_hashes,
    word_starts,
)
from tripflow.llm.window_matches import (
    SEGMENT_WORDS,
    WINDOW_DTYPE,
    match_with_earliest,
    merge_aligned,
    windows_to_rows,
)
from tripflow.llm.workers import (
    Columns,
    annotate_texts,
    to_list_array,
    map_batches,
    map_texts,
    slice_by_size,
    get_texts,
)
from tripflow.session import materialise, drop_materialised
from tripflow.sources.tables import schema_to_ddl

# Each pass checks this many times more sources per shingle pair, so even millions of sources take few passes.
_SOURCE_GROWTH_FACTOR = 32
# 32-bit word hashes are sufficient for comparing two passages.
_WORD_DTYPE = np.dtype("<i4")
_TRIPLE_SCHEMA = dict.fromkeys((*DOCUMENT_KEY, "with_first", "with_last"), "bigint") | {
    "start": "int",
    "place": "int",
}
_UNRESOLVED_SCHEMA = f"verbatim boolean, shingles array<bigint>, rare array<bigint>, triples array<struct<{schema_to_ddl(_TRIPLE_SCHEMA)}>>"
_CONTEXT_SCHEMA = "surroundings bigint, doc_id bigint, text_key bigint, place int"
_SOURCE_SCHEMA = "source_id bigint, source_place int, pairs array<bigint>"
_DUPLICATE_KEY_COLUMNS = (*DOCUMENT_KEY, "source_id", "source_key")
_DUPLICATE_RANGE_COLUMNS = (
    "start",
    "end",
    "shared_start",
    "shared_end",
    "source_start",
    "source_end",
)
_PASSAGES_TYPE = "array<struct<start: int, end: int, removed: boolean>>"


@dataclass(frozen=True)
class PassageSettings:
    """Passages of ``min_words`` words are duplicates if their shingle multisets meet the Jaccard ``threshold``.

    A pair with similarity s shares a signature with probability 1 - (1 - s^band_hashes)^bands. With the defaults,
    that is 0.96 for a single passage exactly at the threshold, and higher for longer or more similar ones.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    bands: int = 4
    band_hashes: int = 2

    def __post_init__(self) -> None:
        if self.min_words <= self.shingle_words or not 0 < self.threshold <= 1:
            raise ValueError(
                "A passage must be longer than a shingle, and the threshold above 0 and at most 1."
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_common(self) -> int:
        """The number of shingles that two passages must have in common."""
        return math.ceil(2 * self.width * self.threshold / (1 + self.threshold))


def find_duplicate_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return verified word ranges in which every passage duplicates one in a document with a smaller id.

    Each range runs from ``start`` to ``end``. A near-duplicate may begin and end with a few unmatched words, which
    ``shared_start`` and ``shared_end`` exclude. The earlier document, identified by ``source_id`` and ``source_key``,
    contains the shared part from ``source_start`` to ``source_end``. Word offsets are zero-based, ends are exclusive,
    and ranges may overlap. Rows with a null id are ignored, and a row never matches itself or a row with the same id.
    """
    texts = select_keyed_texts(documents).filter("doc_id IS NOT NULL")
    n_buckets = bucket_count(texts)
    # A window's bucket depends on its batch, so a retried task must produce the same batches.
    sorted_texts = texts.drop("text_key").sortWithinPartitions("doc_id", "text")
    windows = map_batches(
        sorted_texts,
        partial(_bucketed_windows, settings=settings, n_buckets=n_buckets),
        BUCKET_SCHEMA,
    )
    matches = match_with_earliest(windows)

    range_expr = f"struct(first AS start, last + {settings.min_words} AS end, source_id < doc_id AS is_later)"
    matched_ranges = matches.groupBy("doc_id").agg(
        *named_columns(stretches=f"collect_set({range_expr})")
    )
    candidate_texts, _ = split_by_candidate_keys(texts, matches, "doc_id")
    hashed_texts = annotate_texts(candidate_texts, _pack_word_hashes, "words binary")
    matched_docs = materialise(
        hashed_texts.join(matched_ranges, "doc_id").dropDuplicates(list(DOCUMENT_KEY))
    )

    duplicates = _verified(matches.filter("source_id < doc_id"), matched_docs, settings)
    return reduce(
        DataFrame.union,
        _search_remaining_sources(matched_docs, duplicates, settings, n_buckets),
        duplicates,
    )


def remove_duplicate_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove every passage that duplicates one in an earlier document.

    Each output row has ``doc_id``, ``n_words``, ``repeated_words`` (shared with earlier or later documents),
    ``removed_words`` (a subset of those), ``passages`` (word ranges with a ``removed`` flag) and the remaining
    ``text``. Texts without duplicates are returned unchanged, and null texts become empty strings.
    """
    duplicate_fields = "doc_id, text_key, shared_start, shared_end, true"
    source_fields = "source_id, source_key, source_start, source_end, false"
    spans = (
        find_duplicate_passages(documents, settings)
        .selectExpr(
            f"stack(2, {duplicate_fields}, {source_fields}) AS (doc_id, text_key, start, end, removed)"
        )
        .groupBy(*DOCUMENT_KEY, "start", "removed")
        .agg(*named_columns(end="max(end)"))
        .groupBy(*DOCUMENT_KEY)
        .agg(*named_columns(spans="collect_list(struct(start, end, removed))"))
    )
    texts_with_spans = select_binary_texts(
        join_results(documents, materialise(spans)).select(
            "doc_id", "document.text", "spans"
        ),
        "spans",
    )
    counts_ddl = "n_words bigint, repeated_words bigint, removed_words bigint"
    deduplicated = map_texts(
        texts_with_spans,
        _remove_spans_batch,
        f"doc_id bigint, {counts_ddl}, passages {_PASSAGES_TYPE}, text binary",
    )
    return deduplicated.selectExpr("* EXCEPT (text)", "string(text) AS text")


def _bucketed_windows(
    batch: pa.RecordBatch, settings: PassageSettings, n_buckets: int
) -> Iterator[Columns]:
    parts = slice_by_size(batch, pc.binary_length(batch["text"]).to_numpy())
    yield windows_to_rows(
        np.concatenate([_band_windows(part, settings) for part in parts]), n_buckets
    )


def _band_windows(batch: pa.RecordBatch, settings: PassageSettings) -> np.ndarray:
    sequences = TokenSequences(
        [
            shingle_hashes(word_hashes(text), settings.shingle_words)
            for text in get_texts(batch)
        ]
    )
    hash_ids = (
        np.arange(settings.bands * settings.band_hashes)
        .reshape(settings.bands, -1)
        .tolist()
    )
    bands = [
        join_intervals(
            [sequences.compact_windows(hash_id, settings.width) for hash_id in band]
        )
        for band in hash_ids
    ]
    windows = Windows(*map(np.concatenate, zip(*bands)))
    text_indices = sequences.text_of[windows.anchor]
    positions = {
        name: getattr(windows, name) - sequences.starts[text_indices]
        for name in ("first", "last", "anchor")
    }
    return as_records(
        WINDOW_DTYPE,
        windows.signature.view(np.int64),
        doc_id=batch["doc_id"].to_numpy()[text_indices],
        **positions,
    )


def _pack_word_hashes(texts: list[bytes]) -> Columns:
    """Pack each text's word hashes into bytes, so Spark transfers them as one value rather than element by element."""
    return {
        "words": [word_hashes(text).astype(_WORD_DTYPE).tobytes() for text in texts]
    }


def _word_counts(packed_words: pa.BinaryArray) -> np.ndarray:
    return (
        pc.binary_length(packed_words).to_numpy().astype(np.int64)
        // _WORD_DTYPE.itemsize
    )


def _compute_shingles(
    packed_words: pa.BinaryArray, settings: PassageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingles of all rows and the shingle count per row."""
    words, lengths = unpack_records(packed_words, _WORD_DTYPE)
    shingles = shingle_hashes(words.astype(np.uint64), settings.shingle_words)
    counts = np.maximum(lengths - settings.shingle_words + 1, 0)
    is_within_row = np.repeat(
        np.tile([True, False], len(counts)),
        np.column_stack([counts, lengths - counts]).ravel(),
    )
    return shingles[is_within_row[: len(shingles)]], counts


def _search_remaining_sources(
    matched_docs: DataFrame,
    duplicates: DataFrame,
    settings: PassageSettings,
    n_buckets: int,
) -> Iterator[DataFrame]:
    """Yield matches for the passages that ``duplicates`` leaves unresolved, pass by pass, until no sources remain."""
    passages = _find_unresolved_passages(matched_docs, duplicates, settings, n_buckets)
    if passages.isEmpty():
        return
    sources = _find_distinct_sources(matched_docs, passages, settings, n_buckets)
    probes = materialise(_build_probes(passages, sources))
    drop_materialised(passages)
    rank_expr = (
        "row_number() OVER (PARTITION BY pair ORDER BY source_id, source_place) AS turn"
    )
    alignment_exprs = (
        "source_place - place AS shift",
        "array_min(starts) AS first",
        "array_max(starts) AS last",
    )
    is_resolved = f"exists(IF(verbatim, cut, similar), own -> at BETWEEN own.start AND own.end - {settings.min_words})"
    checked_rank, max_rank = 0, 2
    while not probes.isEmpty():
        ranked_sources = (
            split_by_candidate_keys(sources, probes, "pair")[0]
            .selectExpr("*", rank_expr)
            .filter(f"turn <= {max_rank}")
        )
        pairs = probes.join(
            ranked_sources.filter(f"turn > {checked_rank}"), "pair"
        ).filter("source_id < doc_id")
        candidates = materialise(
            merge_aligned(pairs.selectExpr("doc_id", "source_id", *alignment_exprs))
        )
        if candidates.isEmpty():
            return
        candidate_docs, _ = split_by_candidate_keys(
            matched_docs,
            candidates.selectExpr("explode(array(doc_id, source_id)) AS doc_id"),
            "doc_id",
        )
        duplicates = _verified(candidates, candidate_docs, settings)
        drop_materialised(candidates)
        yield duplicates
        probes = materialise(
            _with_ranges(probes, duplicates, settings)
            .selectExpr(
                "* EXCEPT (starts, similar, cut)",
                f"filter(starts, at -> {is_resolved} IS NOT TRUE) AS starts",
            )
            .filter("size(starts) > 0")
        )
        checked_rank = max_rank
        max_rank = max_rank * _SOURCE_GROWTH_FACTOR


def _with_ranges(
    df: DataFrame, duplicates: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Add each document's word ranges that match earlier passages (``similar``) and those to remove (``cut``)."""
    similar_expr = _merged_ranges("start", "end", settings)
    cut_expr = _merged_ranges("shared_start", "shared_end", settings)
    return df.join(
        duplicates.groupBy(*DOCUMENT_KEY).agg(
            *named_columns(similar=similar_expr, cut=cut_expr)
        ),
        list(DOCUMENT_KEY),
        "left",
    )


def _merged_ranges(
    start_column: str, end_column: str, settings: PassageSettings
) -> str:
    """Build a SQL aggregate that merges a group's ranges into the fewest that contain exactly the same passages."""
    has_passage = f"{end_column} - {start_column} >= {settings.min_words}"
    ranges_expr = f"collect_set(struct({start_column} AS start, {end_column} AS end)) FILTER (WHERE {has_passage})"
    can_merge = f"own.start <= get(merged, 0).end - {settings.min_words - 1}"
    extended_range = "named_struct('start', merged[0].start, 'end', greatest(merged[0].end, own.end))"
    merge_expr = f"IF({can_merge}, array({extended_range}) || slice(merged, 2, size(merged)), array(own) || merged)"
    return f"aggregate(sort_array({ranges_expr}), array()::array<struct<start: int, end: int>>, (merged, own) -> {merge_expr})"


def _find_unresolved_passages(
    matched_docs: DataFrame,
    duplicates: DataFrame,
    settings: PassageSettings,
    n_buckets: int,
) -> DataFrame:
    """Return batches of passages that may still have a match, with their ``shingles``, ``rare`` shingles and ``triples``.

    A passage that is not fully removed may still have a ``verbatim`` match, even if it already has a similar one.
    """
    shingle_counts = map_batches(
        matched_docs,
        partial(_count_shared_shingles, settings=settings, n_buckets=n_buckets),
        BUCKET_SCHEMA,
    )
    later_docs = matched_docs.selectExpr(
        "* EXCEPT (stretches)", "filter(stretches, own -> own.is_later) AS stretches"
    )
    later_docs = _with_ranges(
        later_docs.filter("size(stretches) > 0"), duplicates, settings
    )
    unresolved_docs = _with_shingles(
        later_docs, _unresolved_mask, settings, "stretches", "similar", "cut"
    )
    docs_with_counts = materialise(
        _filter_by_min_shingles(
            lookup_counts(unresolved_docs, shingle_counts, n_buckets),
            MATCH_DTYPE,
            settings,
        )
    )
    passages = materialise(
        map_batches(
            docs_with_counts,
            partial(_with_triples, settings=settings),
            _UNRESOLVED_SCHEMA,
        )
    )
    drop_materialised(docs_with_counts)
    return passages


def _find_distinct_sources(
    matched_docs: DataFrame,
    passages: DataFrame,
    settings: PassageSettings,
    n_buckets: int,
) -> DataFrame:
    """Find where each ``pair`` from the triples occurs near enough unresolved shingles for a match to be possible.

    Other shingles cannot affect the result, so positions whose contexts differ only in those are deduplicated,
    keeping the earliest.
    """
    rare_counts = map_batches(
        passages.select("shingles", "rare"),
        partial(_count_rare_shingles, n_buckets=n_buckets),
        BUCKET_SCHEMA,
    )
    docs_with_counts = lookup_counts(
        _with_shingles(matched_docs, _shared_signature_mask, settings),
        rare_counts,
        n_buckets,
    )
    source_docs = materialise(
        _filter_by_min_shingles(docs_with_counts, MATCH_DTYPE, settings)
    )
    selected_docs = (
        map_batches(
            source_docs,
            partial(_hash_shingle_contexts, settings=settings),
            _CONTEXT_SCHEMA,
        )
        .groupBy("surroundings")
        .agg(*named_columns(earliest="min(struct(doc_id, place, text_key))"))
        .select("earliest.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(*named_columns(chosen="collect_list(place)"))
        .join(source_docs, list(DOCUMENT_KEY))
    )
    pair_lists = map_batches(
        selected_docs, partial(_build_selected_pairs, settings=settings), _SOURCE_SCHEMA
    )
    source_pairs = pair_lists.selectExpr(
        "explode(pairs) AS pair", "source_id", "source_place"
    )
    probe_pairs = passages.selectExpr(
        "explode(concat(triples.with_first, triples.with_last)) AS pair"
    )
    sources = materialise(split_by_candidate_keys(source_pairs, probe_pairs, "pair")[0])
    drop_materialised(source_docs)
    return sources


def _build_probes(passages: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the shingle pairs to look up in ``sources``, each with its ``place`` and the ``starts`` of its passages.

    A triple is kept only if both of its pairs have an earlier source. The less frequent pair becomes the join key.
    """
    pair_stats = sources.groupBy("pair").agg(
        *named_columns(first_id="min(source_id)", uses="count(*)")
    )
    triples = passages.selectExpr("verbatim", "inline(triples)")
    for pair_column in ("with_first", "with_last"):
        triples = triples.join(
            pair_stats.toDF(pair_column, "first_id", f"uses_{pair_column}"), pair_column
        )
        triples = triples.filter("first_id < doc_id").drop("first_id")
    rarer_pair = named_columns(
        pair="IF(uses_with_first < uses_with_last, with_first, with_last)"
    )
    return triples.groupBy(*DOCUMENT_KEY, "verbatim", "place", *rarer_pair).agg(
        *named_columns(starts="collect_list(start)")
    )


def _iter_shingled_slices(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for part in slice_by_size(batch, 8 * _word_counts(batch["words"])):
        yield part, *_compute_shingles(part["words"], settings)


def _shared_signature_mask(
    part: pa.RecordBatch, lengths: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Return a mask of the shingles in passages that share a signature with another document."""
    return _shingles_in_ranges(part["stretches"], lengths, settings.shingle_words)


def _unresolved_mask(
    part: pa.RecordBatch, lengths: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Return a mask of the shingles in passages that lie within ``stretches`` but not fully within a ``cut`` range."""
    is_matched, is_removed = (
        _shingles_in_ranges(part[name], lengths, settings.min_words)
        for name in ("stretches", "cut")
    )
    run_starts, run_ends = _find_true_runs(is_matched & ~is_removed).T
    return _coverage_mask(run_starts, run_ends + settings.width - 1, lengths.sum())


def _with_shingles(
    documents: DataFrame,
    mask_fn: Callable[..., np.ndarray],
    settings: PassageSettings,
    *passthrough_columns: str,
) -> DataFrame:
    """Pack the shingles selected by ``mask_fn`` into a ``records`` column of ``POSITION_DTYPE`` values.

    Documents with too few selected shingles to contain a duplicate are dropped.
    """
    passthrough_schema = documents.select(
        *DOCUMENT_KEY, *passthrough_columns
    ).schema.toNullable()

    def pack_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        for part, shingles, lengths in _iter_shingled_slices(batch, settings):
            records = pack_records(
                *_build_position_records(
                    shingles, lengths, mask_fn(part, lengths, settings)
                )
            )
            yield {name: part[name] for name in passthrough_schema.names} | {
                "records": records
            }

    return _filter_by_min_shingles(
        map_batches(
            documents, pack_shingles, f"{passthrough_schema.toDDL()}, records binary"
        ),
        POSITION_DTYPE,
        settings,
    )


def _filter_by_min_shingles(
    documents: DataFrame, dtype: np.dtype, settings: PassageSettings
) -> DataFrame:
    return documents.filter(
        f"length(records) >= {settings.min_common * dtype.itemsize}"
    )


def _build_position_records(
    shingles: np.ndarray, lengths: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles selected by ``mask`` with their positions, and the record count per document."""
    indices = np.flatnonzero(mask)
    ends = np.cumsum(lengths)
    sizes = np.diff(np.searchsorted(indices, ends), prepend=0)
    return (
        as_records(
            POSITION_DTYPE,
            shingles[indices].view(np.int64),
            place=indices - np.repeat(ends - lengths, sizes),
        ),
        sizes,
    )


def _count_shared_shingles(
    batch: pa.RecordBatch, settings: PassageSettings, n_buckets: int
) -> Iterator[Columns]:
    counts = []
    for part, shingles, lengths in _iter_shingled_slices(batch, settings):
        records, sizes = _build_position_records(
            shingles, lengths, _shared_signature_mask(part, lengths, settings)
        )
        counts.append(
            as_records(
                COUNT_DTYPE,
                records["key"],
                first_id=np.repeat(part["doc_id"].to_numpy(), sizes),
                uses=1,
            )
        )
    yield bucket_counts_by_key(np.concatenate(counts), n_buckets)


def _count_rare_shingles(batch: pa.RecordBatch, n_buckets: int) -> Iterator[Columns]:
    """Yield count records for all shingles of unresolved passages, counting only their uses as a rare shingle."""
    all_shingles, rare_shingles = (
        batch[name].flatten().to_numpy() for name in ("shingles", "rare")
    )
    yield bucket_counts_by_key(
        np.concatenate(
            [
                as_records(COUNT_DTYPE, all_shingles),
                as_records(COUNT_DTYPE, rare_shingles, uses=1),
            ]
        ),
        n_buckets,
    )


def _iter_dense_slices(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each slice with its matched shingles, their row indices and their flattened positions.

    Only shingles in passages with at least ``min_common`` matches are included.
    """
    width = settings.width
    for part in slice_by_size(batch, pc.binary_length(batch["records"]).to_numpy()):
        matches, sizes = unpack_records(part["records"], MATCH_DTYPE)
        rows, _ = _flattened_positions(sizes)
        # No passage spans a gap of its own width, so cap longer gaps at that width and use it to separate documents.
        gaps = np.minimum(np.diff(matches["place"], prepend=0), width)
        positions = np.cumsum(np.where(np.diff(rows, prepend=-1), width, gaps))
        first_positions = positions[: len(positions) - settings.min_common + 1]
        last_positions = positions[settings.min_common - 1 :]
        run_starts, run_ends = _find_true_runs(
            last_positions - first_positions < width
        ).T
        is_dense = _coverage_mask(
            run_starts, run_ends + settings.min_common - 1, len(positions)
        )
        yield part, matches.compress(is_dense), rows[is_dense], positions[is_dense]


def _hash_shingle_contexts(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[Columns]:
    """Hash the context of each rare shingle in a passage with enough matches, deduplicating per row within a chunk."""
    radius = settings.width - 1
    for part, matches, rows, positions in _iter_dense_slices(batch, settings):
        padded = np.zeros(positions.max(initial=0) + radius + 1, np.uint64)
        rare_indices = np.flatnonzero(matches["uses"])
        padded[positions] = matches["key"].view(np.uint64)
        for offset in range(0, len(rare_indices), SEGMENT_WORDS):
            chunk = rare_indices[offset : offset + SEGMENT_WORDS]
            context_hashes = combine_hashes(
                list(
                    sliding_window_view(padded, 2 * radius + 1)[
                        positions[chunk] - radius
                    ].T
                )
            )
            unique_indices = np.unique(
                context_hashes + rows[chunk].astype(np.uint64), return_index=True
            )[1]
            keys = {
                name: part[name].take(rows[chunk[unique_indices]])
                for name in DOCUMENT_KEY
            }
            yield keys | {
                "surroundings": context_hashes[unique_indices].view(np.int64),
                "place": matches["place"][chunk[unique_indices]],
            }


def _build_selected_pairs(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[Columns]:
    """Pair the shingle at each ``chosen`` position with the shingles in its context."""
    for part, matches, rows, positions in _iter_dense_slices(batch, settings):
        selected_rows, _ = _flattened_positions(
            part["chosen"].value_lengths().to_numpy()
        )
        selected_keys = np.sort(
            selected_rows << 32 | part["chosen"].flatten().to_numpy()
        )
        rare_indices = np.searchsorted(rows << 32 | matches["place"], selected_keys)
        for chunk, pairs in _iter_context_pairs(
            positions, matches["key"].copy(), rare_indices, settings.width - 1
        ):
            yield {
                "source_id": part["doc_id"].take(rows[chunk]),
                "source_place": matches["place"][chunk],
                "pairs": pairs,
            }


def _iter_context_pairs(
    positions: np.ndarray, shingles: np.ndarray, rare_indices: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
    """Yield chunks of ``rare_indices`` with the hashes of each shingle's pairs within ``radius``."""
    length = positions.max(initial=0) + radius + 1
    index_by_position = np.full(length, -1)
    index_by_position[positions] = np.arange(len(positions))
    shingle_offsets = np.unique(shingles, return_inverse=True)[1] * length
    sorted_keys = np.sort(shingle_offsets + positions)
    cumulative_counts = np.searchsorted(
        sorted_keys, shingle_offsets + positions, "right"
    )
    for offset in range(0, len(rare_indices), SEGMENT_WORDS):
        chunk = rare_indices[offset : offset + SEGMENT_WORDS]
        contexts = sliding_window_view(index_by_position, 2 * radius + 1)[
            positions[chunk] - radius
        ]
        sizes = (contexts >= 0).sum(axis=1)
        neighbours = contexts[contexts >= 0]
        centres = np.repeat(chunk, sizes)
        window_starts = np.maximum(positions[centres], positions[neighbours]) - radius
        occurrences = cumulative_counts[neighbours] - np.searchsorted(
            sorted_keys, shingle_offsets[neighbours] + window_starts
        )
        pairs = _hash_pair(shingles[centres], shingles[neighbours], occurrences)
        yield chunk, pa.ListArray.from_arrays(
            np.cumsum([0, *sizes], dtype=np.int32), pairs
        )


def _hash_pair(
    rare: np.ndarray, other: np.ndarray, min_count: np.ndarray
) -> np.ndarray:
    """Compute the join key for passages with the ``rare`` shingle and at least ``min_count`` occurrences of ``other``."""
    return combine_hashes(
        [values.astype(np.uint64) for values in (rare, other, min_count)]
    ).view(np.int64)


def _with_triples(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[Columns]:
    """Build triples for each unresolved passage: one more than the number of shingles a match may lack."""
    width = settings.width
    for part in slice_by_size(batch, 8 * _extents(batch, width)):
        lengths = _extents(part, width)
        rows, positions = _flattened_positions(lengths)
        ranks, shingles = _rank_known_shingles(part, lengths)
        cumulative_unseen = np.append(0, np.cumsum(ranks < 0))
        n_unseen = cumulative_unseen[width:] - cumulative_unseen[:-width]
        is_within_row = rows[: len(n_unseen)] == rows[width - 1 :]
        is_matched = _shingles_in_ranges(part["stretches"], lengths, settings.min_words)
        for resolved_column, max_missing in (
            ("similar", width - settings.min_common),
            ("cut", 0),
        ):
            is_unresolved = is_matched & ~_shingles_in_ranges(
                part[resolved_column], lengths, settings.min_words
            )
            starts = np.flatnonzero(
                is_unresolved[: len(n_unseen)]
                & is_within_row
                & (n_unseen <= max_missing)
            )
            for offset in range(0, len(starts), SEGMENT_WORDS):
                chunk = starts[offset : offset + SEGMENT_WORDS]
                passage_ranks, passage_shingles = (
                    sliding_window_view(values, width)[chunk]
                    for values in (ranks, shingles)
                )
                passage_starts, rare_indices, *pairs = _build_triples(
                    passage_ranks, passage_shingles, chunk, max_missing + 1
                )
                keys = [part[name].take(rows[passage_starts]) for name in DOCUMENT_KEY]
                columns = [
                    *keys,
                    *pairs,
                    positions[passage_starts].astype(np.int32),
                    positions[rare_indices].astype(np.int32),
                ]
                triples = pa.StructArray.from_arrays(columns, list(_TRIPLE_SCHEMA))
                yield {
                    "verbatim": [resolved_column == "cut"],
                    "shingles": to_list_array(
                        [np.unique(passage_shingles[passage_ranks >= 0])]
                    ),
                    "rare": to_list_array([np.unique(shingles[rare_indices])]),
                    "triples": pa.ListArray.from_arrays([0, len(triples)], triples),
                }


def _extents(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Return, for each document, the end position of the passage that starts at its last matched shingle."""
    matches, sizes = unpack_records(batch["records"], MATCH_DTYPE)
    return matches["place"][np.cumsum(sizes) - 1].astype(np.int64) + width


def _rank_known_shingles(
    part: pa.RecordBatch, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank (rarest first) and shingle at each position. Shingles in no earlier document get rank -1."""
    matches, sizes = unpack_records(part["records"], MATCH_DTYPE)
    is_known = matches["first_id"] < np.repeat(part["doc_id"].to_numpy(), sizes)
    known = matches.compress(is_known)
    positions = (
        np.repeat(np.cumsum(lengths) - lengths, sizes)[is_known] + known["place"]
    )
    ranks = np.full(lengths.sum(), -1)
    shingles = np.zeros(lengths.sum(), np.int64)
    ranks[positions[np.lexsort((known["key"], known["uses"]))]], shingles[positions] = (
        np.arange(len(known)),
        known["key"],
    )
    return ranks, shingles


def _build_triples(
    ranks: np.ndarray, shingles: np.ndarray, starts: np.ndarray, n_triples: int
) -> list[np.ndarray]:
    """Return each triple's passage start, its rare shingle's position, and that shingle's pairs with the other two.

    Each of the ``n_triples`` rarest shingles is grouped with two others, taken from both ends of the passage inwards
    until they run out. Shingles of rank -1 are missing from every match, so they sort as the rarest and need no triple.
    Each triple requires one fewer occurrence of a shingle than the previous one, so a missing occurrence invalidates
    only one triple.
    """
    rank_order = np.argsort(ranks)
    rare_positions = rank_order[:, :n_triples][:, ::-1]
    other_positions = np.sort(rank_order[:, n_triples:])
    first = rare_positions.copy()
    last = rare_positions.copy()
    n_complete = min(n_triples, other_positions.shape[1] // 2)
    first[:, :n_complete], last[:, :n_complete] = (
        other_positions[:, :n_complete],
        other_positions[:, ::-1][:, :n_complete],
    )
    members = np.stack(
        [
            np.take_along_axis(shingles, positions, axis=1)
            for positions in (rare_positions, first, last)
        ]
    )
    is_member = (members[1:, :, :, None] == members[:, None, :, None, :]).any(axis=0)
    min_counts = (members[1:, :, :, None] == shingles[:, None, :]).sum(
        axis=-1
    ) - np.tril(is_member, -1).sum(axis=-1)

    is_known = np.take_along_axis(ranks, rare_positions, axis=1) >= 0
    rare_shingles, *end_shingles = members[:, is_known]
    pairs = np.stack(
        [
            _hash_pair(rare_shingles, other, min_count)
            for other, min_count in zip(end_shingles, min_counts[:, is_known])
        ]
    )
    # In a run of one repeated word, every position pairs a shingle with itself, so the other pair is far more selective.
    pairs = np.where(np.stack(end_shingles) == rare_shingles, pairs[::-1], pairs)
    passage_starts = starts[np.nonzero(is_known)[0]]
    return [passage_starts, passage_starts + rare_positions[is_known], *pairs]


def _flattened_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list index and the position within that list for each element of a flattened list array."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]


def _shingles_in_ranges(
    ranges: pa.ListArray, lengths: np.ndarray, n_words: int
) -> np.ndarray:
    """Return, for each shingle, whether the ``n_words`` words starting there lie within one of its row's word ranges."""
    rows = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0))
    flat_ranges = ranges.flatten()
    row_offsets = (np.cumsum(lengths) - lengths)[rows]
    ends = np.minimum(flat_ranges.field("end").to_numpy() - n_words + 1, lengths[rows])
    return _coverage_mask(
        row_offsets + flat_ranges.field("start").to_numpy(),
        row_offsets + ends,
        lengths.sum(),
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    for start, end in zip(starts.tolist(), np.maximum(ends, 0).tolist()):
        mask[start:end] = True
    return mask


def _verified(
    candidates: DataFrame, matched_docs: DataFrame, settings: PassageSettings
) -> DataFrame:
    schema = schema_to_ddl(
        dict.fromkeys(_DUPLICATE_KEY_COLUMNS, "bigint")
        | dict.fromkeys(_DUPLICATE_RANGE_COLUMNS, "int")
    )
    candidates_with_words = _attach_candidate_words(candidates, matched_docs, settings)
    return materialise(
        map_batches(
            candidates_with_words,
            partial(_verify_candidates, settings=settings),
            schema,
        )
    )


def _attach_candidate_words(
    candidates: DataFrame, matched_docs: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Join each candidate to its word hashes in both documents, with a margin of one passage length on each side."""
    words = matched_docs.select(*DOCUMENT_KEY, "words")
    start_expr = f"greatest(first - {settings.width}, 0)"
    end_expr = f"last + {settings.width + settings.min_words}"
    ranges = candidates.selectExpr(
        "* EXCEPT (first, last)",
        f"{start_expr} AS start",
        f"{end_expr} - {start_expr} AS length",
    )

    def slice_words(offset_expr: str) -> str:
        return f"substring(words, {_WORD_DTYPE.itemsize} * {offset_expr} + 1, {_WORD_DTYPE.itemsize} * length)"

    return (
        ranges.join(words.toDF("source_id", "source_key", "words"), "source_id")
        .selectExpr(
            "* EXCEPT (words)",
            f"{slice_words('greatest(start + shift, 0)')} AS earlier",
        )
        .join(words, "doc_id")
        .selectExpr("* EXCEPT (words, length)", f"{slice_words('start')} AS later")
    )


def _verify_candidates(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[Columns]:
    """Yield each candidate's runs of similar passages, with the range their shared shingles span in both documents."""
    width = settings.width
    trailing_words = settings.shingle_words - 1
    for part in slice_by_size(batch, 16 * _word_counts(batch["later"])):
        starts = part["start"].to_numpy()
        shifts = part["shift"].to_numpy()
        doc_shingles, lengths = _compute_shingles(part["later"], settings)
        source_shingles, source_lengths = _compute_shingles(part["earlier"], settings)
        rows, positions = _flattened_positions(lengths)
        doc_tokens, source_shingles = (
            (shingles >> np.uint64(33)).view(np.int64)
            for shingles in (doc_shingles, source_shingles)
        )
        source_tokens = _shingles_at(
            source_shingles,
            source_lengths,
            rows,
            positions + np.minimum(starts + shifts, 0)[rows],
        )
        # Candidates are concatenated, so salt the hashes with the row index to prevent matches across candidates.
        doc_tokens = doc_tokens ^ rows
        source_tokens = source_tokens ^ rows

        shared_masks = shared_token_mask(doc_tokens, source_tokens, width)
        is_similar = (
            count_common_tokens(doc_tokens, source_tokens, shared_masks, width)
            >= settings.min_common
        )
        run_starts, run_ends = _find_true_runs(
            is_similar & (rows[: len(is_similar)] == rows[width - 1 :])
        ).T
        ranges = [run_starts, run_ends + width - 1 + trailing_words]
        for shared_indices, shift in zip(
            map(np.flatnonzero, shared_masks), (0, shifts[rows[run_starts]])
        ):
            ranges.append(
                shared_indices[np.searchsorted(shared_indices, run_starts)] + shift
            )
            ranges.append(
                shared_indices[
                    np.searchsorted(shared_indices, run_ends + width - 1) - 1
                ]
                + 1
                + trailing_words
                + shift
            )
        word_ranges = (
            np.array(ranges)
            - run_starts
            + positions[run_starts]
            + starts[rows[run_starts]]
        )
        yield {
            name: part[name].take(rows[run_starts]) for name in _DUPLICATE_KEY_COLUMNS
        } | dict(zip(_DUPLICATE_RANGE_COLUMNS, word_ranges))


def _shingles_at(
    shingles: np.ndarray, lengths: np.ndarray, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Look up shingles by row and position. Out-of-bounds positions return the sentinel -1, which matches nothing."""
    in_bounds = (positions >= 0) & (positions < lengths[rows])
    return np.append(shingles, -1)[
        np.where(in_bounds, (np.cumsum(lengths) - lengths)[rows] + positions, -1)
    ]


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def _remove_spans_batch(batch: pa.RecordBatch) -> Columns:
    column_names = ("n_words", "repeated_words", "removed_words", "passages", "text")
    results = map(_remove_spans, get_texts(batch), batch["spans"].to_pylist())
    return {"doc_id": batch["doc_id"]} | dict(zip(column_names, zip(*results)))


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[int, int, int, list[dict], bytes]:
    """Merge a text's spans and delete those flagged as removed, along with their trailing whitespace."""
    if not spans:
        return len(text.split()), 0, 0, [], text
    offsets = np.append(word_starts(text), len(text))
    is_repeated, is_removed = np.zeros((2, len(offsets) - 1), bool)
    for span in spans:
        is_repeated[span["start"] : span["end"]] = True
        is_removed[span["start"] : span["end"]] |= span["removed"]
    runs = sorted(
        _find_true_runs(is_removed).tolist()
        + _find_true_runs(is_repeated & ~is_removed).tolist()
    )
    passages = [
        {"start": start, "end": end, "removed": bool(is_removed[start])}
        for start, end in runs
    ]
    remaining_text = text[: offsets[0]] + b"".join(
        text[offsets[start] : offsets[end]]
        for start, end in _find_true_runs(~is_removed)
    )
    return (
        len(is_removed),
        int(is_repeated.sum()),
        int(is_removed.sum()),
        passages,
        remaining_text,
    )
