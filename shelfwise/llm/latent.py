"""Latent semantic indexing of passages, using a distributed randomised SVD of their TF-IDF matrix.

The matrix has one row per corpus or query passage and one column per query term, since no other
word can make a passage similar to a query. Query rows are weighted to count as much as the whole
corpus, so the latent space still distinguishes the queries regardless of corpus size.

The matrix is never materialised. Each task computes ``A.T @ A @ test_matrix`` for its own passages
``A`` and a random test matrix, Spark sums the results, and the right singular vectors are recovered
from that one small sketch (the Nyström form of Halko, Martinsson and Tropp, 2011).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfwise.llm.arrays import to_list_array, flatten_lists
from shelfwise.llm.blocks import Batches, iter_blocks, map_batches
from shelfwise.llm.passages import Passages, EncodedTexts

_OVERSAMPLING = 16
_QUERY_BATCH_SIZE = 512

# Terms rarer than this get the same IDF, so that weights do not drift as the corpus grows.
_MIN_DOC_FREQUENCY = 1e-4


@dataclass(frozen=True)
class LatentIndex:
    """A similarity search index of query passages embedded in a latent space."""

    idf: np.ndarray
    term_vectors: np.ndarray
    queries: np.ndarray
    starts: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray

    def search(
        self, texts: EncodedTexts, min_cosine: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, query index, offset, cosine) for each pair of similar passages.

        The offset is the word position in the text at which the aligned query would start.

        A passage that shares one rare word with a query has a similar direction but a much smaller
        norm. Such a vector must therefore reach ``min_cosine`` when normalised by the query's norm.
        """
        for passages in texts.passages():
            vectors = passages.times(self.term_vectors)
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            for start in range(0, len(self.queries), _QUERY_BATCH_SIZE):
                query_slice = slice(start, start + _QUERY_BATCH_SIZE)
                projections = vectors @ self.directions[query_slice].T
                flat_indices = np.flatnonzero(
                    projections > min_cosine * self.lengths[query_slice]
                )
                rows, columns = np.divmod(flat_indices, projections.shape[1])
                cosines = projections.ravel()[flat_indices] / norms[rows]
                is_similar = cosines >= min_cosine
                rows = rows[is_similar]
                columns = start + columns[is_similar]
                offsets = passages.starts[rows] - self.starts[columns]
                hits = (
                    passages.texts[rows],
                    self.queries[columns],
                    offsets,
                    cosines[is_similar],
                )
                yield from zip(*(column.tolist() for column in hits))


def build_index(
    corpus: DataFrame,
    queries: EncodedTexts,
    vocabulary: np.ndarray,
    rank: int,
    seed: int,
) -> LatentIndex:
    """Fit a latent index of ``rank`` dimensions in two passes over the corpus ``text`` column."""
    vocab_size = len(vocabulary)
    query_passages = list(queries.passages())

    def count_terms(passages: Passages) -> np.ndarray:
        return np.append(passages.term_totals(vocab_size), 2 * len(passages.texts))[
            :, None
        ]

    corpus_counts = _sum_over_corpus(
        corpus, vocabulary, count_terms, (vocab_size + 1, 1)
    )[:, 0]
    query_counts = sum(map(count_terms, query_passages))[:, 0]
    totals = corpus_counts + query_counts
    idf = 1 - np.log(np.maximum(totals[:-1] / totals[-1], _MIN_DOC_FREQUENCY))
    query_weight = max(corpus_counts[:-1] @ idf**2 / (query_counts[:-1] @ idf**2), 1)

    sketch_width = min(rank + _OVERSAMPLING, vocab_size)
    test_matrix = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((vocab_size, sketch_width))
    ).Q
    weighted_test_matrix = (idf[:, None] * test_matrix).astype(np.float32, order="C")

    def sketch_passages(passages: Passages) -> np.ndarray:
        return passages.transposed_times(
            passages.times(weighted_test_matrix), vocab_size
        )

    sketch = _sum_over_corpus(corpus, vocabulary, sketch_passages, test_matrix.shape)
    sketch += query_weight * sum(map(sketch_passages, query_passages))
    components, singular_values = svd_from_sketch(idf[:, None] * sketch, test_matrix)

    # Singular values larger than a single query could produce reflect what most passages share,
    # such as their language. Damp those components, or all these passages would appear similar.
    query_norm = np.sqrt(
        query_weight * (query_counts[:-1] @ idf**2) / (len(queries.offsets) - 1)
    )
    basis = (components / np.sqrt(np.maximum(singular_values / query_norm, 1)))[
        :, :rank
    ]
    term_vectors = (idf[:, None] * basis).astype(np.float32, order="C")
    vectors = np.concatenate(
        [passages.times(term_vectors) for passages in query_passages]
    )
    norms = np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(np.float32).eps)
    return LatentIndex(
        idf,
        term_vectors,
        np.concatenate([passages.texts for passages in query_passages]),
        np.concatenate([passages.starts for passages in query_passages]),
        vectors / norms[:, None],
        norms,
    )


def svd_from_sketch(
    sketch: np.ndarray, test_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the right singular vectors and singular values of ``A``, largest first.

    Expects ``sketch = A.T @ A @ test_matrix``.
    """
    core = test_matrix.T @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-6
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(factor, full_matrices=False)[:2]


def _sum_over_corpus(
    corpus: DataFrame,
    vocabulary: np.ndarray,
    map_fn: Callable[[Passages], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the fixed-``shape`` output of ``map_fn`` over all passages, pre-aggregating per task."""

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for block in iter_blocks(batches):
            for passages in EncodedTexts.of(block["text"], vocabulary).passages():
                total += map_fn(passages)
        rows = np.flatnonzero(total.any(axis=1))
        offsets = shape[1] * np.arange(len(rows) + 1)
        values = to_list_array(total[rows].astype(np.float32).ravel(), offsets)
        yield pa.record_batch({"row": rows, "values": values})

    partial_sums = map_batches(
        corpus.select("text"), sum_partition, "row long, values array<float>"
    )
    elementwise_sum = expr(
        f"array({', '.join(f'sum(values[{column}])' for column in range(shape[1]))})"
    )
    totals = (
        partial_sums.groupBy("row")
        .agg(elementwise_sum.cast("array<float>").alias("values"))
        .toArrow()
    )
    result = np.zeros(shape)
    values, _ = flatten_lists(totals["values"].combine_chunks())
    result[totals["row"].to_numpy()] = values.reshape(-1, shape[1])
    return result
