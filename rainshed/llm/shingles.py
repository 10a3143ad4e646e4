"""Word shingle sets and prefix-filter signatures for set similarity joins.

The signatures use the partitioned k-wise scheme of Wang et al., "Local Similarity Search for
Unstructured Text" (SIGMOD 2016), with the number of partitions scaled to the set size.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rainshed.llm.words import Words, splitmix64

_HASH_MULTIPLIER = 0xD1342543DE82EF95


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, and a text
    with no words has none.
    """
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams = _ngram_hashes(hashes, width)
    for text_slice in words.by_text():
        if text_slice.stop - text_slice.start >= width:
            shingles = np.sort(ngrams[text_slice.start : text_slice.stop - width + 1])
            yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
        else:
            yield _ngram_hashes(
                hashes[text_slice], max(1, text_slice.stop - text_slice.start)
            )


def _ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    ngrams = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for shift in range(width):
        ngrams = ngrams * _HASH_MULTIPLIER + hashes[shift : shift + len(ngrams)]
    return splitmix64(ngrams)


def prefix_signatures(
    tokens: list[int], arities: list[int], size: int, threshold: Fraction
) -> dict[int, int]:
    """Map each signature of a set to the maximum overlap if it is the first shared signature.

    ``tokens`` holds those of the set's ``size`` tokens that also occur in other sets, rarest first;
    the rest are unique and cannot match. A token of arity k is indexed in combinations of k tokens
    from its partition. A set that shares no such combination matches at most k - 1 tokens of that
    partition, and the prefix is extended until the guaranteed mismatches exceed what the threshold
    allows. Two similar sets therefore always share a signature.

    Larger sets use more partitions, which keeps the number of combinations linear in the set size.
    Two sets match at the smaller set's partition count, so signatures are generated for every set
    size that could match.
    """
    min_overlap = ceil(threshold * size)
    unary_signatures = list(zip(tokens, range(len(tokens), min_overlap - 1, -1)))
    num_rare = arities.count(1)
    if num_rare >= len(unary_signatures):
        return dict(unary_signatures)

    signatures = unary_signatures[:num_rare]
    for size_bits in range(min_overlap.bit_length(), size.bit_length() + 1):
        num_partitions = max(1, int(2**size_bits * (1 - threshold) / 2))
        seen_by_partition = defaultdict(list)
        max_overlap = len(tokens) - num_rare
        for token, arity in zip(tokens[num_rare:], arities[num_rare:]):
            partition_tokens = seen_by_partition[arity, token % num_partitions]
            if len(partition_tokens) >= arity - 1:
                for other_tokens in combinations(partition_tokens, arity - 1):
                    signatures.append(
                        (_to_signed_int64(sum(other_tokens, token)), max_overlap)
                    )
                max_overlap -= 1
                if max_overlap < min_overlap:
                    break
            partition_tokens.append(token)
        else:
            # Too few tokens to extend the prefix far enough; fall back to single-token signatures.
            signatures += unary_signatures
    return dict(sorted(signatures, key=lambda entry: entry[1]))


def _to_signed_int64(number: int) -> int:
    return (number + 2**63) % 2**64 - 2**63
