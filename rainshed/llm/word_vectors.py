"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000).

Every term has a sparse random index vector of +1s and -1s. Its word vector is the sum of the index
vectors of its neighbors across the corpus. The most frequent words get their own terms;
out-of-vocabulary words are represented by shape, such as "capitals, then two exclamation marks".
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from rainshed.llm.words import Words, to_list_array, to_numpy_views, text_slices

_SIGNS = (1, -1, 1, -1)
_TERMS_PER_BLOCK = 16
_BLOCKS_DDL = "first bigint, sums array<bigint>"
# Pooling adds this many zero vectors to each document, to smooth the features of short ones.
_PRIOR_WORDS = 8

# Character classes: lowercase, uppercase, digit, and one per punctuation mark. Anything else is 0.
_CHAR_CLASSES = np.zeros(256, np.int32)
for _class, _characters in enumerate(
    [ascii_lowercase, ascii_uppercase, digits, *punctuation]
):
    _CHAR_CLASSES[list(_characters.encode())] = _class
_SHAPE_AXES = (4, 4, _CHAR_CLASSES.max() + 1, 4)
_NUM_SHAPES = int(np.prod(_SHAPE_AXES))


def word_shapes(words: Words) -> np.ndarray:
    """Encode each word's first, middle and last character class and length bucket as a shape id."""
    lengths = words.ends - words.starts
    first, middle, last = (
        _CHAR_CLASSES[words.bytes[offsets]]
        for offsets in (words.starts, words.starts + lengths // 2, words.ends - 1)
    )
    return np.ravel_multi_index(
        (first, middle, last, lengths // 6), _SHAPE_AXES, mode="clip"
    )


def _lookup_term_ids(
    hashes: np.ndarray, shapes: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    """Return each word's term id. Shape ids come first, followed by vocabulary ids."""
    ranks = (
        pc.index_in(hashes.view(np.int64), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    return np.where(ranks < 0, shapes, _NUM_SHAPES + ranks)


@dataclass(frozen=True)
class WordVectors:
    """A ``vocabulary`` of word hashes and an embedding ``table`` of unit or zero term vectors."""

    vocabulary: np.ndarray
    table: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each full text into its mean word vector, repetition features and length.

        Repetition is measured both as the mean pairwise cosine similarity of its word vectors and
        as the fraction of words that repeat the previous word. A text without words gives zeros.
        """
        words = Words(texts)
        hashes = words.hashes()
        terms = _lookup_term_ids(hashes, word_shapes(words), self.vocabulary)
        sums = np.zeros((len(texts), self.table.shape[1]))
        repeats = np.zeros(len(texts))
        for row, word_slice in enumerate(words.by_text()):
            unique_terms, counts = np.unique(terms[word_slice], return_counts=True)
            sums[row] = counts.astype(np.float32) @ self.table[unique_terms]
            repeats[row] = np.count_nonzero(
                hashes[word_slice][1:] == hashes[word_slice][:-1]
            )
        word_counts = np.diff(words.bounds)
        weights = 1 / (word_counts + _PRIOR_WORDS)
        similarity = ((sums**2).sum(axis=1) - word_counts) * weights**2
        # The constants scale all features to roughly the same variance.
        means = 3 * np.column_stack([sums, repeats]) * weights[:, None]
        return np.column_stack([means, similarity, np.log1p(word_counts) / 10])


def learn_word_vectors(
    docs: DataFrame, vocabulary_size: int = 30_000, dimensions: int = 64, seed: int = 0
) -> WordVectors:
    """Learn word vectors in two passes over the corpus: count words, then sum their contexts.

    Only the vocabulary and vectors are collected to the driver.
    """
    texts = docs.select("text").toDF("text")
    counts = texts.mapInArrow(_count_words, "word bigint, count bigint")
    counts = counts.groupBy("word").sum("count")
    top_words = counts.orderBy(desc("sum(count)"), "word").limit(vocabulary_size)
    vocabulary = np.array(
        [word for word, count in top_words.collect() if count > 1], np.int64
    )

    nonzero_dims = np.random.default_rng(seed).integers(
        dimensions, size=(len(_SIGNS), _NUM_SHAPES + len(vocabulary)), dtype=np.int32
    )
    sum_contexts = partial(
        _sum_contexts, vocabulary=vocabulary, places=nonzero_dims, width=dimensions
    )
    blocks = texts.mapInArrow(sum_contexts, _BLOCKS_DDL).repartition("first")
    totals = blocks.mapInArrow(_sum_blocks, _BLOCKS_DDL).toArrow()
    contexts = np.zeros(nonzero_dims.shape[1] * dimensions, np.float32)
    for start, sums in zip(totals["first"].to_numpy(), totals["sums"].to_numpy()):
        contexts[start : start + len(sums)] = sums
    return WordVectors(
        vocabulary, _center_and_normalize(contexts.reshape(-1, dimensions))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (texts,) in (batch.columns for batch in batches):
        hashes = np.concatenate(
            [Words(texts[chunk]).hashes() for chunk in text_slices(texts)]
        )
        unique_hashes, counts = np.unique(hashes.view(np.int64), return_counts=True)
        yield pa.record_batch({"word": unique_hashes, "count": counts})


def _sum_contexts(
    batches: Iterator[pa.RecordBatch],
    vocabulary: np.ndarray,
    places: np.ndarray,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Sum the term and shape index vectors of each word's two neighbors within a partition."""
    sums = np.zeros(places.shape[1] * width, np.int64)
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in text_slices(batch["text"])
    ):
        words = Words(texts)
        shapes = word_shapes(words)
        terms = _lookup_term_ids(words.hashes(), shapes, vocabulary)
        has_previous = np.ones(len(terms) + 1, bool)
        has_previous[words.bounds] = False
        right = np.flatnonzero(has_previous)
        for target, neighbor in ((right, right - 1), (right - 1, right)):
            row_offsets = terms[target] * width
            for context in (terms[neighbor], shapes[neighbor]):
                for sign, dims in zip(_SIGNS, places):
                    np.add.at(sums, row_offsets + dims[context], sign)
    starts = np.arange(0, len(sums), _TERMS_PER_BLOCK * width)
    offsets = np.append(starts, len(sums)).astype(np.int32)
    yield pa.record_batch(
        {"first": starts, "sums": pa.ListArray.from_arrays(offsets, sums)}
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partitions' partial sums, keeping one running total per block in memory."""
    totals = defaultdict(int)
    for batch in batches:
        for start, sums in zip(
            batch["first"].to_pylist(), to_numpy_views(batch["sums"])
        ):
            totals[start] += sums
    if totals:
        sums = to_list_array(list(totals.values()), np.int64)
        yield pa.record_batch({"first": list(totals), "sums": sums})


def _center_and_normalize(contexts: np.ndarray) -> np.ndarray:
    """Project out the mean direction of the context vectors and scale them to unit length."""

    def normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6
        )

    mean_direction = normalize(contexts.sum(axis=0))
    return normalize(contexts - np.outer(contexts @ mean_direction, mean_direction))
