"""Exact nearest-neighbour search by cosine similarity, using a block-max inverted index.

Examples are partitioned into blocks, and every posting list stores its maximum weight per block.
These maxima give an upper bound on a query's similarity to a block, which is skipped unless the bound
reaches the current k-th best similarity (Ding and Suel, "Faster top-k document retrieval using
block-max indexes", 2011). Similar queries are batched and scan the most promising blocks first, so the
long posting lists that they share are scored in a single matrix multiplication.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from signalyard.llm.batches import concat_ranges

# A hit is packed into one integer: fixed-point similarity in the high bits, the complement of the
# example id in the low bits. Larger hits are more similar, with ties going to the lowest id.
_EXAMPLE_ID_BITS = 22
_SIMILARITY_SCALE = 1 << 40
MAX_EXAMPLES = (1 << _EXAMPLE_ID_BITS) - 1
# Approximate cost of traversing one posting, in matrix multiplication steps.
_POSTING_COST = 300
# Cost of populating one matrix cell, in the same unit.
_CELL_COST = 64
_VECTORS_PER_BATCH = 768
# A group is batched separately if it fills at least this fraction of a block or query batch.
_MIN_GROUP_FRACTION = 0.1
_STRIPES_PER_HIT = 8
# Sized so that a batch of postings stays in the CPU cache during scoring.
_POSTINGS_PER_BATCH = 1 << 15


class Vectors(NamedTuple):
    """Sparse vectors in CSR format; entries ``offsets[i]`` to ``offsets[i + 1]`` belong to vector ``i``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def norms(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.rows, self.weights**2, len(self.lengths)))

    def normalised(self) -> "Vectors":
        return Vectors(
            self.offsets,
            self.terms,
            self.weights / np.repeat(self.norms(), self.lengths),
        )

    def take(self, rows: np.ndarray) -> "Vectors":
        lengths = self.lengths[rows]
        entries = concat_ranges(self.offsets[rows], lengths)
        return Vectors(
            np.append(0, np.cumsum(lengths)), self.terms[entries], self.weights[entries]
        )


class Block(NamedTuple):
    """Posting lists for a block of examples; ``terms[i]`` spans ``starts[i]`` to ``starts[i + 1]``.

    A posting stores a slot (an index into ``members``) and a dictionary-encoded weight (an index into
    ``values``), which must be multiplied by that member's scale. Term frequencies have low
    cardinality, so a posting takes about three bytes.
    """

    members: np.ndarray
    scales: np.ndarray
    values: np.ndarray
    terms: np.ndarray
    maxima: np.ndarray
    starts: np.ndarray
    slots: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, vectors: Vectors, members: np.ndarray, scales: np.ndarray) -> "Block":
        order = np.argsort(vectors.terms, kind="stable")
        slots = vectors.rows[order]
        weights = vectors.weights[order]
        terms, starts = np.unique(vectors.terms[order], return_index=True)
        values, codes = np.unique(weights, return_inverse=True)
        maxima = np.maximum.reduceat(weights * scales[slots], starts).astype(np.float32)
        term_index = (
            terms,
            np.nextafter(maxima, np.inf),
            np.append(starts, len(order)).astype(np.int32),
        )
        postings = (
            column.astype(np.min_scalar_type(column.max())) for column in (slots, codes)
        )
        return cls(members, scales, values, *term_index, *postings)


class PostingLists:
    """Posting lists with optional weights, stored as byte strings so that each fetch is a single copy."""

    def __init__(self, starts: np.ndarray, *columns: np.ndarray):
        self.sizes = np.diff(starts).astype(np.int64)
        self._types = [column.dtype for column in columns]
        self._columns = [
            pa.Array.from_buffers(
                pa.large_binary(),
                len(self.sizes),
                [
                    None,
                    pa.py_buffer(starts * np.int64(column.itemsize)),
                    pa.py_buffer(column),
                ],
            )
            for column in columns
        ]

    def add_to(
        self,
        matrix: np.ndarray,
        rows: np.ndarray,
        list_ids: np.ndarray,
        factors: np.ndarray,
    ) -> None:
        """Scatter-add each list ``list_ids[i]``, scaled by ``factors[i]``, into ``matrix[rows[i]]``."""
        nonempty = np.flatnonzero(self.sizes[list_ids])
        offsets = rows[nonempty] * matrix.shape[1]
        list_ids = list_ids[nonempty]
        factors = factors[nonempty]
        sizes = self.sizes[list_ids]
        batch_starts = np.flatnonzero(
            np.diff(np.cumsum(sizes) // _POSTINGS_PER_BATCH, prepend=-1)
        )
        for batch in starmap(slice, pairwise([*batch_starts, len(list_ids)])):
            cells = offsets[batch].repeat(sizes[batch])
            products = factors[batch].repeat(sizes[batch])
            slots, *weights = self._fetch(pa.array(list_ids[batch]), len(cells))
            cells += slots
            if weights:
                products *= weights[0]
            np.add.at(matrix.ravel(), cells, products)

    def _fetch(self, list_ids: pa.Array, count: int) -> Iterator[np.ndarray]:
        for column, dtype in zip(self._columns, self._types, strict=True):
            yield np.frombuffer(column.take(list_ids).buffers()[2], dtype, count)


class ScoringBlock:
    """A block decoded for scoring.

    Most postings have the minimum weight (a term frequency of one), so they are stored separately as
    slots without weights.
    """

    def __init__(self, block: Block):
        self.members = block.members
        self.scales = block.scales
        self.terms = block.terms
        self.maxima = block.maxima
        self.sizes = np.diff(block.starts).astype(np.int64)
        self._least = block.values[0]
        weighted = np.flatnonzero(block.codes)
        weighted_starts = np.searchsorted(weighted, block.starts)
        self._bare = PostingLists(
            block.starts - weighted_starts, block.slots[block.codes == 0]
        )
        self._heavy = PostingLists(
            weighted_starts, block.slots[weighted], block.values[block.codes[weighted]]
        )

    def add_to(
        self,
        matrix: np.ndarray,
        rows: np.ndarray,
        list_ids: np.ndarray,
        factors: np.ndarray,
    ) -> None:
        """Scatter-add postings as in ``PostingLists.add_to``, without applying the members' scales."""
        self._bare.add_to(matrix, rows, list_ids, factors * self._least)
        self._heavy.add_to(matrix, rows, list_ids, factors)


class BlockMaxIndex:
    """An inverted index over vectors with positive weights, organised by block and term.

    Cosine similarity is the dot product of a query and an example, multiplied by the example's entry in
    ``scales``. Omit ``scales`` for unit vectors.
    """

    def __init__(
        self,
        examples: Vectors,
        term_count: int,
        block_size: int = 4096,
        scales: np.ndarray | None = None,
    ):
        if len(examples.lengths) > MAX_EXAMPLES:
            raise ValueError(f"an index holds at most {MAX_EXAMPLES} examples")
        scales = np.ones(len(examples.lengths)) if scales is None else scales
        self._holders = np.bincount(examples.terms, None, term_count).astype(np.int32)
        batches = _batch_by_group(
            *_order_by_similarity(examples, self._holders), block_size
        )
        self._blocks = [
            Block.of(examples.take(rows), rows, scales[rows]) for rows in batches
        ]
        self.block_count = len(self._blocks)

    @cached_property
    def _open_blocks(self) -> list[ScoringBlock]:
        return [ScoringBlock(block) for block in self._blocks]

    def nearest(
        self, queries: Vectors, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(query, example, cosine)`` for each query's ``k`` nearest examples, nearest first.

        Examples that share no terms with a query are excluded.
        """
        top_hits = np.zeros((len(queries.lengths), k), np.int64)
        for rows in _batch_by_group(
            *_order_by_similarity(queries, self._holders), _VECTORS_PER_BATCH
        ):
            top_hits[rows] = self._best_hits(queries.take(rows), k)
        is_hit = top_hits > MAX_EXAMPLES
        similarity, id_complement = np.divmod(top_hits[is_hit], MAX_EXAMPLES + 1)
        return (
            is_hit.nonzero()[0],
            MAX_EXAMPLES - id_complement,
            similarity / _SIMILARITY_SCALE,
        )

    def _best_hits(self, queries: Vectors, k: int) -> np.ndarray:
        top_hits = np.zeros((len(queries.lengths), k), np.int64)
        query_rows = queries.rows
        term_to_list_id = np.full(len(self._holders), -1, np.int32)
        term_weights = np.bincount(queries.terms, queries.weights, len(self._holders))
        for block in sorted(
            self._open_blocks, key=lambda b: -term_weights[b.terms] @ b.sizes
        ):
            term_to_list_id[block.terms] = np.arange(len(block.terms))
            list_ids = term_to_list_id[queries.terms]
            term_to_list_id[block.terms] = -1
            matched = np.flatnonzero(list_ids >= 0)
            offsets = np.searchsorted(matched, queries.offsets)
            block_queries = Vectors(
                offsets, list_ids[matched].astype(np.int64), queries.weights[matched]
            )

            term_bounds = block_queries.weights * block.maxima[block_queries.terms]
            upper_bounds = np.bincount(query_rows[matched], term_bounds, len(top_hits))
            cutoffs = ((top_hits[:, -1] >> _EXAMPLE_ID_BITS) - 1).clip(
                0
            ) / _SIMILARITY_SCALE
            if len(active := np.flatnonzero(upper_bounds > cutoffs)):
                cosines = self.score_block(block_queries, active, block)
                top_hits[active] = _update_top_hits(
                    top_hits[active], cosines, cutoffs[active], block.members
                )
        return top_hits

    def score_block(
        self, queries: Vectors, active: np.ndarray, block: ScoringBlock
    ) -> np.ndarray:
        """Compute cosine similarities between the ``active`` queries and the block's members.

        Query terms must already be mapped to the block's posting list ids.
        """
        active_queries = (
            queries if len(active) == len(queries.lengths) else queries.take(active)
        )
        block_size = len(block.members)
        list_sizes = block.sizes
        query_rows = active_queries.rows
        list_ids = active_queries.terms
        weights = active_queries.weights
        posting_visits = np.bincount(list_ids, minlength=len(list_sizes)) * list_sizes
        is_dense = (
            posting_visits * _POSTING_COST > (len(active) + _CELL_COST) * block_size
        )
        dense_ids = np.flatnonzero(is_dense)
        dense_index = np.cumsum(is_dense) - 1
        dense = np.flatnonzero(is_dense[list_ids])
        sparse = np.flatnonzero(~is_dense[list_ids])

        left = np.zeros((len(active), len(dense_ids)))
        right = np.zeros((len(dense_ids), block_size))
        left.ravel()[
            query_rows[dense] * len(dense_ids) + dense_index[list_ids[dense]]
        ] = weights[dense]
        block.add_to(right, dense_index[dense_ids], dense_ids, np.ones(len(dense_ids)))
        products = left @ right
        block.add_to(products, query_rows[sparse], list_ids[sparse], weights[sparse])
        return np.multiply(products, block.scales, out=products)


def _update_top_hits(
    top_hits: np.ndarray, cosines: np.ndarray, cutoffs: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Merge the cosines above each row's cutoff with ``top_hits`` and return the top k, descending."""
    k = top_hits.shape[1]
    if not cutoffs.all() and len(members) > k:
        # The k-th largest per-stripe maximum is a lower bound on the top k similarities.
        stripe_starts = np.arange(
            0, len(members), max(1, len(members) // (_STRIPES_PER_HIT * k))
        )
        stripe_maxima = np.maximum.reduceat(cosines, stripe_starts, axis=1)
        cutoffs = np.maximum(
            cutoffs, np.partition(stripe_maxima, -k)[:, -k] - 2 / _SIMILARITY_SCALE
        )
    rows, slots = np.divmod(np.flatnonzero(cosines > cutoffs[:, None]), len(members))
    fixed_point = np.rint(cosines[rows, slots] * _SIMILARITY_SCALE).astype(np.int64)
    hits = np.append(
        top_hits, fixed_point << _EXAMPLE_ID_BITS | MAX_EXAMPLES - members[slots]
    )
    hit_rows = np.append(np.repeat(np.arange(len(top_hits)), k), rows)
    order = np.lexsort((-hits, hit_rows))
    return hits[order][
        np.searchsorted(hit_rows[order], np.arange(len(top_hits)))[:, None]
        + np.arange(k)
    ]


def _order_by_similarity(
    vectors: Vectors, doc_freqs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and group keys of non-empty vectors, ordered to keep block bounds tight.

    A vector's group key is its highest-weighted term among those with a high document frequency, such
    as an article in its language.
    """
    nonempty = np.flatnonzero(vectors.lengths)
    terms = np.zeros(len(nonempty), np.int64)
    weights = np.zeros(len(nonempty))
    for start in range(0, len(nonempty), _VECTORS_PER_BATCH):
        batch_slice = slice(start, start + _VECTORS_PER_BATCH)
        batch = vectors.take(nonempty[batch_slice])
        scores = batch.weights * doc_freqs[batch.terms] ** 4.0
        max_entries = np.flatnonzero(
            scores == np.maximum.reduceat(scores, batch.offsets[:-1])[batch.rows]
        )
        argmax = max_entries[np.searchsorted(max_entries, batch.offsets[:-1])]
        terms[batch_slice], weights[batch_slice] = (
            batch.terms[argmax],
            batch.weights[argmax],
        )
    order = np.lexsort((-weights, terms))
    return nonempty[order], terms[order]


def _batch_by_group(
    rows: np.ndarray, groups: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield ``rows`` in per-group batches of at most ``batch_size``, pooling small groups together."""
    _, group_ids, counts = np.unique(groups, return_inverse=True, return_counts=True)
    group_ids = np.where(
        counts[group_ids] >= _MIN_GROUP_FRACTION * batch_size, group_ids, -1
    )
    for group_id in np.unique(group_ids):
        members = rows[group_ids == group_id]
        yield from np.array_split(members, -(-len(members) // batch_size))
