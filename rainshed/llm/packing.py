"""Pack documents into training sequences with little padding and no unnecessary splits.

Only documents longer than a sequence are split, into full sequences and a remainder. Piece lengths
are aggregated into a histogram, a cutting-stock solver chooses how often to use each combination of
lengths, and each piece is assigned to a sequence by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rainshed.functions.literals import collection_literal
from rainshed.llm.cutting_stock import Pattern, choose_patterns
from rainshed.llm.rows import Queues, broadcast_if_small, stage_result, staging_settings
from rainshed.llm.tokens import ID_TYPE, TokenEncoder
from rainshed.llm.words import broadcast_per_worker, text_slices
from rainshed.storage.scratch import stage_counting

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    length_classes: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document piece, assigned to a sequence of at most ``capacity`` tokens.

    The columns are ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, the token ``ids`` as little-endian uint32 values, ``sequence_id`` and ``offset``.
    Sequence ids and offsets start at 0 and have no gaps.

    ``end_id`` is appended to every document and is the only token of a null or empty text. Null
    document ids are preserved, duplicate rows are packed separately, and empty input returns no
    rows. For planning, lengths are rounded up into ``length_classes`` buckets; the seed determines
    the order of pieces within a bucket.
    """
    spark = docs.sparkSession
    with staging_settings(spark):
        pieces = tokenize_into_pieces(docs, tokenizer_path, end_id, capacity)
        helper_columns = {
            "piece": monotonically_increasing_id(),
            "draw": xxhash64(lit(seed), "doc_id", "start", "ids"),
        }
        pieces, num_pieces = stage_counting(
            pieces.withColumns(helper_columns), "pieces"
        )
    num_classes = min(length_classes, capacity)
    layout = stage_result(
        spark,
        "layout",
        lambda: _assign_sequence_positions(pieces, capacity, num_classes),
    )
    return pieces.join(broadcast_if_small(layout, num_pieces), "piece").drop(
        *helper_columns
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids``, ``tokens`` and ``offsets``.

    A sequence is padded to ``capacity`` unless its token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    pad_length = when(bit_count("tokens") == 1, 0).otherwise(capacity - col("tokens"))
    padding = repeat(
        lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length.cast("int")
    )
    # An array of binary values cannot be concatenated in one step, so join them as hex strings.
    hex_ids = array_join(transform("pieces", lambda piece: F.hex(piece["ids"])), "")
    return sequences.select(
        "sequence_id",
        unhex(concat(hex_ids, padding)).alias("ids"),
        "tokens",
        col("pieces.offset").alias("offsets"),
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents and split them every ``capacity`` tokens.

    The tokenizer file is read only here, on the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = broadcast_per_worker(docs.sparkSession, TokenEncoder(file.read()))
    texts = docs.select("doc_id", "text").toDF("doc_id", "text")
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts.mapInArrow(
        partial(_tokenize_and_split, encoder=encoder, end_id=end_id, capacity=capacity),
        schema,
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoder: Callable, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        ids, bounds = encoder().encode(docs["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        doc_tokens = np.diff(bounds) + 1

        piece_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
        starts = (
            np.arange(len(doc_indices))
            - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
        ) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        byte_offsets = np.concatenate(
            [[0], np.cumsum(lengths) * ID_TYPE.itemsize]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
            }
        )


def _assign_sequence_positions(
    pieces: DataFrame, capacity: int, num_classes: int
) -> DataFrame:
    """Assign each ``piece`` a ``sequence_id`` and ``offset`` using only the piece lengths."""
    length_class = ceil(col("length") * num_classes / capacity).alias("queue")
    queues = Queues.of(
        pieces.select("piece", "length", "draw", length_class, lit(1).alias("amount"))
    )
    patterns = choose_patterns(dict(queues.lengths().collect()), num_classes)

    schema = "queue bigint, first_rank bigint, end_rank bigint, first_sequence bigint, each bigint"
    slots = pieces.sparkSession.range(1).select(
        inline(
            collection_literal(
                list(_iter_pattern_slots(patterns)), f"array<struct<{schema}>>"
            )
        )
    )
    assigned_pieces = (
        queues.with_positions("length")
        .join(broadcast(slots), "queue")
        .filter("position >= first_rank AND position < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (position - first_rank) DIV each")
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("queue"), "position"
    )
    offset = F.sum("length").over(sequence_window) - col("length")
    return assigned_pieces.select("piece", "sequence_id", offset.alias("offset"))


def _iter_pattern_slots(patterns: list[tuple[Pattern, int]]) -> Iterator[dict]:
    """Yield the piece rank range and first sequence id for each pattern and length class."""
    next_ranks, sequence_id = Counter(), 0
    for pattern, num_sequences in patterns:
        for length_class, pieces_per_sequence in pattern.items():
            first_rank = next_ranks[length_class]
            next_ranks[length_class] += pieces_per_sequence * num_sequences
            yield {
                "queue": length_class,
                "first_rank": first_rank,
                "end_rank": next_ranks[length_class],
                "first_sequence": sequence_id,
                "each": pieces_per_sequence,
            }
        sequence_id += num_sequences
