"""Block-max WAND over a few shards of an inverted index.

Implements the three steps of Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max
Indexes" (2011), vectorized over all documents and a batch of queries instead of using cursors:

1. Pivot selection. Long posting lists whose upper bounds sum to less than the top-k threshold (the
   k-th best score) cannot put a document in the top k on their own, so they are skipped. The pivots
   are the documents in the other lists that could reach the threshold with those upper bounds.
2. The block-max test replaces each skipped list's bound with its maximum in the pivot's block.
3. The pivots that pass are fully scored, which raises the threshold for subsequent shards.

Reading posting lists dominates the cost of long queries, so long lists are read only as block
maxima. The further a query's threshold is above the shards' typical scores, the larger its blocks.
If too many pivots pass, the query is retried with smaller blocks. Queries with similar mean scores
are batched, and the lists they share are read with a single matrix multiplication.

Term scores are quantized to integer multiples of `SCORE_UNIT`. Full scores are therefore exact in
any summation order, and identical documents tie exactly across shards. Bounds are floats, widened
to allow for rounding error.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from searchtrail.llm.arrays import counts_to_offsets, flag_run_starts, concat_ranges
from searchtrail.llm.text import Texts, Words

SCORE_UNIT = 2.0**-20
BLOCK_DOCUMENTS = 32
# Document indices are 16-bit, both within a shard and across the shards of a searcher.
MAX_DOCUMENTS = 1 << 16
# A posting's bound exceeds its score by at most this factor, as 16 bits store the document index.
_UPPER_BOUND_FACTOR = 1 + 2.0**-7

# The constants below only tune performance and do not affect results.
# A list with at least this fraction of the documents is "long" and stored densely for random access.
_LONG_LIST_FRACTION = 1 / 40
# The cost of accumulating one posting, in cells of a dense row and of a matrix product.
_ROW_CELLS, _PRODUCT_CELLS = 10, 160
# Estimates of how much a query's sum of block maxima grows when the block size doubles, and of
# how many standard deviations its top score lies above the mean.
_BLOCK_GROWTH, _DEVIATIONS = 1.55, 3.2
# Skipped lists may account for this fraction of the top-k threshold. Allowing all of it would be
# correct, but would make nearly every document a pivot.
_UNREAD_FRACTION = 0.3
# With more pivots than this, retrying with smaller blocks is faster than scoring them.
_MAX_PIVOTS = 48
# Per-task memory limits. Lists that do not fit in `_MAX_DENSE_CELLS` are treated as short.
_MAX_DENSE_CELLS = 7_000_000
_CELL_BATCH_SIZE = 500_000
_PAIR_BATCH_SIZE = 3_000_000
_QUERY_BATCH_SIZE = 256
_LIST_BATCH_SIZE = 200_000
_POSTING_BATCH_SIZE = 100_000
_PIVOTS_AT_ONCE = 200_000


def term_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term hash and frequency per (text, term) pair, and the text lengths."""
    words = Words.normalized(texts)
    terms = words.hashes().view(np.int64)
    for start, stop in pairwise(words.offsets.tolist()):
        terms[start:stop].sort()
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    run_starts = np.flatnonzero(flag_run_starts(text_indices, terms))
    return (
        text_indices[run_starts],
        terms[run_starts],
        np.diff(run_starts, append=len(terms)),
        words.counts,
    )


@dataclass(frozen=True)
class Shard:
    """The posting lists for a subset of the corpus.

    Attributes:
        doc_ids: Document ids; postings are indices into this array.
        lengths: Length of each document, in terms.
        terms: Sorted hashes of the distinct terms.
        list_sizes: Document frequency of each term.
        postings: Concatenated posting lists, in term order.
        frequencies: Term frequency of each posting.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    list_sizes: np.ndarray
    postings: np.ndarray
    frequencies: np.ndarray


def _term_scores(
    shard: Shard, idfs: np.ndarray, avg_doc_length: float, k1: float, b: float
) -> np.ndarray:
    """Return the BM25 score of each posting in units of `SCORE_UNIT`, with a minimum of 1."""
    scores = (k1 * (1 - b + b * shard.lengths / avg_doc_length))[shard.postings]
    scores += shard.frequencies
    np.divide(shard.frequencies, scores, out=scores)
    scores *= np.repeat(idfs * (k1 + 1) / SCORE_UNIT, shard.list_sizes)
    return np.rint(scores, out=scores).astype(np.int32).clip(min=1)


def _pack_upper_bounds(scores: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Round each score up to the next float whose low 16 bits equal its document index."""
    bits = scores.astype("<f4").view("<u4")
    bits += doc_indices - bits.astype(np.uint16)
    return bits.view("<f4")


def _as_binary_array(bounds: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View posting lists as binary values, so Arrow can concatenate them with one copy per list."""
    buffers = [None, pa.py_buffer(offsets * bounds.itemsize), pa.py_buffer(bounds)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _concat_bounds(packed_lists: pa.Array, list_ids: np.ndarray) -> np.ndarray:
    """Concatenate the given lists' bounds, using the system pool so NumPy can reuse the memory."""
    selected = pc.take(packed_lists, list_ids, memory_pool=pa.system_memory_pool())
    return np.frombuffer(
        selected.buffers()[2], "<f4", selected.total_values_length // 4
    )


def _accumulate_max_scores(
    maxima: np.ndarray,
    list_ids: np.ndarray,
    query_offsets: np.ndarray,
    sums: np.ndarray,
) -> None:
    """Add each query's block maxima to its row of `sums`; `query_offsets` delimits `list_ids`."""
    ones = np.ones(_CELL_BATCH_SIZE // maxima.shape[1], np.float32)
    for total, (start, stop) in zip(
        sums, pairwise(query_offsets.tolist()), strict=True
    ):
        for batch_start in range(start, stop, len(ones)):
            rows = maxima.take(
                list_ids[batch_start : min(batch_start + len(ones), stop)], axis=0
            )
            total += np.dot(ones[: len(rows)], rows)


def _merge_top_k(
    query_indices: np.ndarray,
    scores: np.ndarray,
    doc_ids: np.ndarray,
    top_scores: np.ndarray,
    top_ids: np.ndarray,
) -> None:
    """Merge scored documents into each query's top-k results, in place."""
    meets_threshold = scores >= top_scores[query_indices, -1]
    rows = np.unique(query_indices[meets_threshold])
    k = top_scores.shape[1]
    query_indices = np.concatenate([np.repeat(rows, k), query_indices[meets_threshold]])
    scores = np.concatenate([top_scores[rows].ravel(), scores[meets_threshold]])
    doc_ids = np.concatenate([top_ids[rows].ravel(), doc_ids[meets_threshold]])
    order = np.lexsort((doc_ids, -scores, query_indices))
    top_k = order[np.searchsorted(query_indices[order], rows)[:, None] + np.arange(k)]
    top_scores[rows], top_ids[rows] = scores[top_k], doc_ids[top_k]


@dataclass(frozen=True)
class _ScoredShard:
    """A shard's exact term scores, in posting lists delimited by `offsets`.

    `places` maps each list to its index in the searcher's terms, or -1 if the term is not searched.
    """

    doc_ids: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    postings: np.ndarray
    scores: np.ndarray

    def by_document(
        self, doc_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each document's term indices and scores. `doc_indices` must be sorted and unique."""
        is_selected = np.zeros(len(self.doc_ids), bool)
        is_selected[doc_indices] = True
        posting_indices = np.flatnonzero(is_selected.take(self.postings))
        term_indices = np.repeat(self.places, np.diff(self.offsets))[posting_indices]
        posting_docs = self.postings[posting_indices]
        scores = self.scores[posting_indices]
        order = np.argsort(posting_docs, kind="stable")
        term_indices = term_indices[order]
        scores = scores[order]
        counts = np.bincount(posting_docs, minlength=len(is_selected))[doc_indices]
        for start, stop in pairwise(counts_to_offsets(counts).tolist()):
            yield term_indices[start:stop], scores[start:stop]


class BM25Searcher:
    """Top-k search over the posting lists of given terms, using BM25 with corpus-wide statistics.

    Args:
        shards: One shard, or several with at most `MAX_DOCUMENTS` documents in total. Their
            posting lists are merged so that a query looks up each term only once.
        terms: Sorted hashes of the terms that will be searched.
        idfs: Inverse document frequency of each term.
        avg_doc_length: Average number of terms per document.
        k1: BM25 term frequency saturation parameter.
        b: BM25 document length normalization parameter.
    """

    def __init__(
        self,
        shards: Shard | Iterable[Shard],
        terms: np.ndarray,
        idfs: np.ndarray,
        avg_doc_length: float,
        k1: float,
        b: float,
    ) -> None:
        self._shards, self.scored_in_full = [], 0
        for shard in [shards] if isinstance(shards, Shard) else shards:
            term_indices = (
                np.searchsorted(terms, shard.terms)
                .clip(max=len(terms) - 1)
                .astype(np.int32)
            )
            scores = _term_scores(shard, idfs[term_indices], avg_doc_length, k1, b)
            term_indices[terms[term_indices] != shard.terms] = -1
            posting_data = (
                term_indices,
                counts_to_offsets(shard.list_sizes),
                shard.postings.copy(),
                scores,
            )
            self._shards.append(_ScoredShard(shard.doc_ids.copy(), *posting_data))
        self.doc_ids = np.concatenate([shard.doc_ids for shard in self._shards])
        self._firsts = counts_to_offsets(
            [len(shard.doc_ids) for shard in self._shards]
        ).tolist()
        self._width = -(-len(self.doc_ids) // BLOCK_DOCUMENTS) * BLOCK_DOCUMENTS
        self._lay_out_long_lists(self._join_lists(len(terms)))

    def _join_lists(self, terms: int) -> np.ndarray:
        """Merge the shards' lists, assign list ids by descending size, and return packed postings."""
        term_indices = np.concatenate([shard.places for shard in self._shards])
        sizes = np.concatenate([np.diff(shard.offsets) for shard in self._shards])
        searched_lists = np.flatnonzero(term_indices >= 0)
        doc_freqs = np.bincount(
            term_indices[searched_lists], sizes[searched_lists], terms
        ).astype(np.int32)
        order = np.argsort(-doc_freqs)[: np.count_nonzero(doc_freqs)]
        self._sizes, self._numbers = doc_freqs[order], np.full(terms + 1, -1, np.int32)
        self._numbers[order] = np.arange(len(order))
        shards_with_offsets = zip(self._shards, self._firsts, strict=False)
        packed_postings = np.concatenate(
            [
                _pack_upper_bounds(shard.scores, shard.postings + offset)
                for shard, offset in shards_with_offsets
            ]
        )
        searched_lists = searched_lists[
            np.argsort(self._numbers[term_indices[searched_lists]])
        ]
        packed_postings = _concat_bounds(
            _as_binary_array(packed_postings, counts_to_offsets(sizes)), searched_lists
        )
        self._lists = _as_binary_array(packed_postings, counts_to_offsets(self._sizes))
        return packed_postings

    def _lay_out_long_lists(self, packed_postings: np.ndarray) -> None:
        n_long = min(
            (self._sizes >= _LONG_LIST_FRACTION * self._width).sum(),
            _MAX_DENSE_CELLS // self._width,
        )
        self._long, doc_indices = (
            np.zeros((n_long, self._width), np.float32),
            packed_postings.view("<u2")[::2],
        )
        for row, (start, stop) in zip(
            self._long, pairwise(counts_to_offsets(self._sizes[:n_long])), strict=True
        ):
            row[doc_indices[start:stop]] = packed_postings[start:stop]
        self._block_max = self._maxima(BLOCK_DOCUMENTS)
        self._upper_bounds = self._block_max.max(axis=1)
        self._means = np.append(self._long.mean(axis=1), np.float32(0))
        self._usual_score = (
            self._means.sum() * self._width / max(1, self._sizes[:n_long].sum())
        )

    def _maxima(self, block_size: int) -> np.ndarray:
        """Return the long lists' block maxima. A block is `block_size` evenly strided documents."""
        strided = self._long.reshape(
            len(self._long), block_size, self._width // block_size
        )
        return strided.max(axis=1) if block_size > 1 else self._long

    def improve(
        self, queries: Sequence[np.ndarray], top_scores: np.ndarray, top_ids: np.ndarray
    ) -> None:
        """Merge the shards' documents into each query's running top-k results, in place.

        Each query is an array of indices into the searcher's terms. Results are sorted by score
        descending, then id ascending. Empty slots have score 0, or any score too low to matter.
        """
        queries, mean_scores = self._lists_of(queries)
        pending, n_pending = {}, 0
        for query_index, pivots in self._candidates(queries, mean_scores, top_scores):
            pending[query_index], n_pending = pivots, n_pending + len(pivots)
            if n_pending >= _PIVOTS_AT_ONCE:
                _merge_top_k(
                    *self._score_in_full(queries, pending), top_scores, top_ids
                )
                pending, n_pending = {}, 0
        if n_pending:
            _merge_top_k(*self._score_in_full(queries, pending), top_scores, top_ids)

    def _lists_of(
        self, queries: Sequence[np.ndarray]
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each query's posting list ids and its mean document score from the long lists."""
        query_lists = []
        mean_scores = np.zeros(len(queries))
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[batch_start : batch_start + _QUERY_BATCH_SIZE]
            list_ids = self._numbers.take(np.concatenate(batch))
            present = np.flatnonzero(list_ids >= 0)
            list_ids, offsets = list_ids[present], np.searchsorted(
                present, counts_to_offsets(list(map(len, batch)))
            )
            query_lists += [
                list_ids[start:stop] for start, stop in pairwise(offsets.tolist())
            ]
            nonempty = np.flatnonzero(np.diff(offsets))
            list_means = self._means.take(list_ids, mode="clip")
            mean_scores[batch_start + nonempty] = np.add.reduceat(
                list_means, offsets[nonempty]
            )
        return query_lists, mean_scores

    def _candidates(
        self, queries: list[np.ndarray], mean_scores: np.ndarray, top_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and pivots, using the largest block size that prunes enough."""
        thresholds = top_scores[:, -1].clip(min=1)
        k = top_scores.shape[1]
        order = np.argsort(mean_scores)
        max_level = BLOCK_DOCUMENTS.bit_length() - 1
        list_counts = np.array(list(map(len, queries)))
        headroom = (
            thresholds - _DEVIATIONS * np.sqrt(thresholds * self._usual_score)
        ) / (mean_scores + 1)
        levels = np.searchsorted(_BLOCK_GROWTH ** np.arange(1, max_level + 1), headroom)
        skip_budgets = (
            thresholds - _BLOCK_GROWTH**max_level * mean_scores
        ) * _UNREAD_FRACTION
        for level in range(max_level, -1, -1):
            pending = order[levels[order] == level]
            maxima = self._maxima(1 << level)
            batch_size = min(_QUERY_BATCH_SIZE, _PAIR_BATCH_SIZE // maxima.shape[1])
            batch_ids = (
                counts_to_offsets(
                    list_counts[pending].clip(min=_LIST_BATCH_SIZE // batch_size)
                )[:-1]
                // _LIST_BATCH_SIZE
            )
            for batch in np.split(pending, np.flatnonzero(flag_run_starts(batch_ids)))[
                1:
            ]:
                query_lists = [queries[query_index] for query_index in batch.tolist()]
                for row, pivots in self._pivots(
                    query_lists, thresholds[batch], skip_budgets[batch], maxima, k
                ):
                    if level and len(pivots) > _MAX_PIVOTS:
                        levels[batch[row]], skip_budgets[batch[row]] = level // 2, 0
                    else:
                        yield batch[row], pivots

    def _pivots(
        self,
        queries: list[np.ndarray],
        thresholds: np.ndarray,
        skip_budgets: np.ndarray,
        maxima: np.ndarray,
        k: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each query with pivots, yield its batch row and those that pass the block-max test."""
        list_counts = np.array(list(map(len, queries)))
        list_ids = np.concatenate(queries, dtype=np.intp)
        is_long = list_ids < len(self._long)
        offsets = counts_to_offsets(list_counts)
        long_indices = np.flatnonzero(is_long)
        query_indices = np.repeat(
            np.arange(len(queries)), np.diff(np.searchsorted(long_indices, offsets))
        )
        is_skipped = self._unread(query_indices, list_ids[long_indices], skip_budgets)
        skipped_bounds = np.bincount(
            query_indices[is_skipped],
            self._upper_bounds[list_ids[long_indices[is_skipped]]],
            len(skip_budgets),
        )
        skipped_indices = long_indices[is_skipped]
        read_indices = long_indices[~is_skipped]

        sums, is_shared = self._read_common(
            query_indices[~is_skipped], list_ids[read_indices], len(queries), maxima
        )
        remaining = read_indices[~is_shared]
        sparse_reads = ~is_long
        sparse_reads[remaining] = (
            self._sizes[list_ids[remaining]] * _ROW_CELLS < maxima.shape[1]
        )
        dense_reads = remaining[~sparse_reads[remaining]]
        sparse_reads = np.flatnonzero(sparse_reads)
        _accumulate_max_scores(
            maxima, list_ids[dense_reads], np.searchsorted(dense_reads, offsets), sums
        )
        postings = self._read_postings(
            list_ids[sparse_reads], np.searchsorted(sparse_reads, offsets)
        )

        error_margins = 1 + 2 * (list_counts + 4) * float(np.finfo(np.float32).eps)
        pivot_thresholds = (thresholds / error_margins - skipped_bounds).tolist()
        skipped_offsets = np.searchsorted(skipped_indices, offsets)
        block_buffer = np.empty(self._width, np.float32).reshape(-1, maxima.shape[1])
        partial_bounds = block_buffer.ravel()[: len(self.doc_ids)]
        for row, (doc_indices, bounds) in enumerate(postings):
            block_buffer[:] = sums[row]
            np.add.at(partial_bounds, doc_indices.astype(np.intp), bounds)
            if partial_bounds[partial_bounds.argmax()] >= pivot_thresholds[row]:
                pivots = np.flatnonzero(partial_bounds >= pivot_thresholds[row])
                pivot_bounds = partial_bounds[pivots]
                threshold = thresholds[row] / error_margins[row]
                if len(block_buffer) == 1 and len(pivots) > k:
                    # Bounds are tight at block size 1, so the k-th largest can raise the threshold.
                    min_kth_score = (
                        float(np.partition(pivot_bounds, -k)[-k]) / _UPPER_BOUND_FACTOR
                    )
                    threshold = max(threshold, min_kth_score / error_margins[row] ** 2)
                if skipped_bounds[row]:
                    skipped_maxima = self._block_max[
                        list_ids[
                            skipped_indices[
                                skipped_offsets[row] : skipped_offsets[row + 1]
                            ]
                        ]
                    ]
                    pivot_bounds += skipped_maxima.sum(axis=0)[
                        pivots % skipped_maxima.shape[1]
                    ]
                yield row, pivots[pivot_bounds >= threshold]

    def _unread(
        self,
        query_indices: np.ndarray,
        long_list_ids: np.ndarray,
        skip_budgets: np.ndarray,
    ) -> np.ndarray:
        """Flag each query's longest lists as skipped while their summed bounds fit its budget."""
        order = np.flatnonzero((skip_budgets > 0)[query_indices])
        order = order[
            np.argsort(query_indices[order] * len(self._long) + long_list_ids[order])
        ]
        cumulative_bounds = counts_to_offsets(self._upper_bounds[long_list_ids[order]])
        baselines = cumulative_bounds[
            np.searchsorted(query_indices[order], np.arange(len(skip_budgets)))
        ]
        is_skipped = np.zeros(len(long_list_ids), bool)
        is_skipped[order] = (
            cumulative_bounds[1:] <= (baselines + skip_budgets)[query_indices[order]]
        )
        return is_skipped

    def _read_common(
        self,
        query_indices: np.ndarray,
        long_list_ids: np.ndarray,
        n_queries: int,
        maxima: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-query sums of `maxima` over widely shared long lists, and a mask of those lists."""
        cost = (
            self._sizes[: len(maxima)].clip(max=maxima.shape[1] / _ROW_CELLS)
            * _PRODUCT_CELLS
        )
        is_common_list = (
            np.bincount(long_list_ids, minlength=len(maxima)) * cost
            > n_queries * maxima.shape[1]
        )
        indicators = np.zeros((n_queries, is_common_list.sum()), np.float32)
        is_shared = is_common_list[long_list_ids]
        indicators[
            query_indices[is_shared],
            np.cumsum(is_common_list)[long_list_ids[is_shared]] - 1,
        ] = 1
        sums = np.empty((n_queries, maxima.shape[1]), np.float32)
        batch_size = max(1, _CELL_BATCH_SIZE // max(1, indicators.shape[1]))
        for batch_start in range(0, maxima.shape[1], batch_size):
            blocks = slice(batch_start, batch_start + batch_size)
            np.matmul(indicators, maxima[is_common_list, blocks], out=sums[:, blocks])
        return sums, is_shared

    def _read_postings(
        self, list_ids: np.ndarray, query_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's document indices and bounds; `query_offsets` delimits `list_ids`."""
        posting_offsets = counts_to_offsets(self._sizes[list_ids])[query_offsets]
        batch_starts = np.flatnonzero(
            flag_run_starts(posting_offsets[:-1] // _POSTING_BATCH_SIZE)
        ).tolist()
        for batch_start, batch_stop in pairwise(
            [*batch_starts, len(query_offsets) - 1]
        ):
            bounds = _concat_bounds(
                self._lists,
                list_ids[query_offsets[batch_start] : query_offsets[batch_stop]],
            )
            doc_indices = bounds.view("<u2")[::2]
            for start, stop in pairwise(
                (
                    posting_offsets[batch_start : batch_stop + 1]
                    - posting_offsets[batch_start]
                ).tolist()
            ):
                yield doc_indices[start:stop], bounds[start:stop]

    def _score_in_full(
        self, queries: list[np.ndarray], pivots: dict[int, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score `pivots` document-at-a-time and return their query indices, exact scores and ids."""
        doc_indices = np.concatenate(list(pivots.values()))
        query_indices = np.repeat(list(pivots), list(map(len, pivots.values())))[
            np.argsort(doc_indices)
        ]
        doc_indices, counts = np.unique(doc_indices, return_counts=True)
        self.scored_in_full += len(query_indices)
        query_lists = [queries[query_index] for query_index in query_indices.tolist()]
        query_offsets = counts_to_offsets(list(map(len, query_lists)))
        doc_spans = pairwise(counts_to_offsets(counts).tolist())
        # The last slot is a sentinel for terms that appear in no query.
        term_scores = np.zeros(len(self._sizes) + 1, np.int64)
        full_scores = np.zeros(len(query_indices), np.int64)
        for shard, (shard_start, shard_stop) in zip(
            self._shards, pairwise(self._firsts), strict=True
        ):
            local_indices = (
                doc_indices[(doc_indices >= shard_start) & (doc_indices < shard_stop)]
                - shard_start
            )
            for term_indices, scores in shard.by_document(local_indices):
                (start, stop), list_ids = next(doc_spans), self._numbers.take(
                    term_indices
                ).astype(np.intp)
                term_scores[list_ids] = scores
                for batch_start in range(start, stop, _QUERY_BATCH_SIZE):
                    batch = slice(
                        batch_start, min(batch_start + _QUERY_BATCH_SIZE, stop)
                    )
                    matched_scores = term_scores.take(
                        np.concatenate(query_lists[batch])
                    )
                    full_scores[batch] = np.add.reduceat(
                        matched_scores,
                        query_offsets[batch] - query_offsets[batch_start],
                    )
                term_scores[list_ids] = 0
        return query_indices, full_scores, np.repeat(self.doc_ids[doc_indices], counts)
