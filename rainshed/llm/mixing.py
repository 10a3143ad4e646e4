"""Mix sources to target weights, in blocks with a fixed number of words.

1. A source's documents are shuffled by a seeded hash, concatenated into a circular sequence and
   split into blocks.
2. Sainte-Lague apportionment gives each source a whole number of blocks in each shard. It is
   applied to cumulative totals, so rounding errors do not accumulate across shards.
3. The seed selects each source's starting block, and the shards read their quotas consecutively
   from there, wrapping around at the end. After the shuffle, contiguous blocks are as random as
   scattered ones, but they keep documents intact except at the two ends of a quota.

No word is repeated until all words of its source have been sampled equally often.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, pairwise
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rainshed.functions.literals import collection_literal
from rainshed.llm.apportion import allocate_capped_shares, allocate_sainte_lague
from rainshed.llm.rows import BROADCAST_ROWS, Queues, staging_settings
from rainshed.llm.text import word_count, slice_words
from rainshed.storage.scratch import stage


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a mix of sources.

    ``weights`` is either a mapping from source to weight, where missing sources get zero, or a
    sequence that is cycled over the sources in code point order, nulls last. The mix contains
    ``volume`` times the corpus word count, with each source capped at ``max_epochs`` epochs. Any
    shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 128
    shards: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(self.volume, *weights) < 0:
            raise ValueError("A mix needs weights and a volume, none of them negative")
        if min(self.max_epochs, self.block_words, self.shards) < 1:
            raise ValueError(
                "A mix needs at least one epoch, one word per block and one shard"
            )

    def weights_of(self, sources: Sequence[str | None]) -> list[Fraction]:
        if isinstance(self.weights, Mapping):
            return [Fraction(self.weights.get(source, 0)) for source in sources]
        return [Fraction(weight) for _, weight in zip(sources, cycle(self.weights))]


@dataclass(frozen=True)
class Quota:
    """A source's target word count, number of blocks per shard and starting block."""

    source: str | None
    size: int
    target: float
    blocks: list[int]
    first_block: int


def apportion_blocks(sizes: Mapping[str | None, int], config: MixConfig) -> list[Quota]:
    """Compute quotas from per-source word counts. Shard sizes differ by at most one block."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = allocate_capped_shares(
        Fraction(config.volume) * sum(sizes.values()),
        config.weights_of(sources),
        [config.max_epochs * sizes[source] for source in sources],
    )
    total_blocks = round(sum(targets) / config.block_words)
    cumulative_blocks = [
        allocate_sainte_lague(targets, total_blocks * i // config.shards)
        for i in range(config.shards + 1)
    ]
    return [
        Quota(
            source,
            sizes[source],
            float(target),
            [end - start for start, end in pairwise(block_offsets)],
            Random(f"{config.seed}/{source}").randrange(
                max(1, sizes[source] // config.block_words)
            ),
        )
        for source, target, block_offsets in zip(
            sources, targets, zip(*cumulative_blocks)
        )
    ]


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Plan the spans to sample from each row of ``doc_id``, ``text`` and ``source``.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the
    number of words ``taken`` including repeats, and the sampled ``spans``. Each span has its
    ``shard``, the ``block`` of the source's sample in which it begins, its ``start`` word offset
    and its length in ``words``. No text is shuffled.

    Null sources and ids are treated like any other value. Null and blank texts have size 0 and are
    never sampled. Duplicate rows count as separate documents. Empty input returns no rows.
    """
    with staging_settings(docs.sparkSession):
        planned = _with_spans(
            stage(_measure_documents(docs, col("doc_id"), config), "sizes"), config
        )
    sampled_words = aggregate(
        "spans", lit(0).cast("bigint"), lambda acc, span: acc + span["words"]
    )
    return planned.select(
        "doc_id",
        col("queue").alias("source"),
        col("amount").alias("size"),
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "spans",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, shard_column: str | None = None
) -> DataFrame:
    """Return one row of ``docs`` per span of ``plan_mix``, with ``text`` sliced to that span.

    A document that is sampled twice appears twice. If ``shard_column`` is given, it receives the
    shard number, replacing any column of that name.
    """
    with staging_settings(docs.sparkSession):
        planned = _with_spans(
            _measure_documents(docs, struct("*").alias("row"), config), config
        )
    spans = planned.select("row", "amount", inline("spans"))
    text = col("row.text")
    num_words = col("words")
    span_text = when(
        num_words < col("amount"), slice_words(text, col("start"), num_words)
    ).otherwise(text)
    row = col("row").withField("text", span_text)
    if shard_column:
        row = row.withField(shard_column, col("shard"))
    return spans.select(row.alias("row")).select("row.*")


def _measure_documents(
    docs: DataFrame, passthrough_col: Column, config: MixConfig
) -> DataFrame:
    return docs.select(
        passthrough_col,
        col("source").cast("string").alias("queue"),
        word_count("text").alias("amount"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    )


def _with_spans(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    queues = Queues.of(doc_sizes)
    max_sources = BROADCAST_ROWS // config.shards
    sizes = dict(queues.lengths().limit(max_sources + 1).collect())
    if len(sizes) > max_sources:
        raise ValueError(
            f"{config.shards} shards can be mixed from at most {max_sources} sources"
        )

    offsets = [
        _quota_to_word_offsets(quota, config)
        for quota in apportion_blocks(sizes, config)
    ]
    schema = "source string, source_size bigint, target double, entry bigint, bounds array<bigint>"
    offsets_df = doc_sizes.sparkSession.range(1).select(
        inline(collection_literal(offsets, f"array<struct<{schema}>>"))
    )
    positioned_docs = queues.with_positions("amount").join(
        broadcast(offsets_df), col("queue").eqNullSafe(col("source"))
    )
    # Reading can start mid-source and wrap around, so it spans up to max_epochs + 1 passes.
    spans_by_epoch = transform(
        sequence(lit(0), lit(config.max_epochs)),
        lambda epoch: _spans_for_epoch(epoch, config),
    )
    return positioned_docs.withColumn("spans", flatten(spans_by_epoch))


def _quota_to_word_offsets(quota: Quota, config: MixConfig) -> dict:
    """Convert a quota to a starting word offset and shard boundaries relative to that offset."""
    max_words = config.max_epochs * quota.size
    return {
        "source": quota.source,
        "source_size": quota.size,
        "target": quota.target,
        "entry": quota.first_block * config.block_words,
        "bounds": [
            min(n * config.block_words, max_words)
            for n in accumulate(quota.blocks, initial=0)
        ],
    }


def _spans_for_epoch(epoch: Column, config: MixConfig) -> Column:
    """Return a document's overlap with each shard's quota in one pass over its source."""
    doc_start = col("position") - col("entry") + epoch * col("source_size")
    bounds = col("bounds")

    def span_start(shard: Column) -> Column:
        return greatest(doc_start, bounds[shard])

    def span_length(shard: Column) -> Column:
        return least(doc_start + col("amount"), bounds[shard + 1]) - span_start(shard)

    shards = sequence(lit(0), lit(config.shards - 1))
    return transform(
        F.filter(shards, lambda shard: span_length(shard) > 0),
        lambda shard: struct(
            shard.alias("shard"),
            floor(span_start(shard) / config.block_words).alias("block"),
            (span_start(shard) - doc_start).alias("start"),
            span_length(shard).alias("words"),
        ),
    )
