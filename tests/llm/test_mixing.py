"""Tests for quota apportionment and source mixing."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from rainshed.llm.apportion import allocate_capped_shares, allocate_sainte_lague
from rainshed.llm.mixing import MixConfig, apportion_blocks, mix_documents, plan_mix
from rainshed.llm.queries import SHARDED_MIX, source_mix
from tests.llm.support import documents
from tests.support import collect_rows, sample_dir, collect_sorted_rows

MIX = MixConfig(weights=(5, 2, 1), volume=1.5, block_words=16, shards=3)


def make_corpus_rows() -> list[tuple]:
    """Build rows of source-prefixed words that are unique except in the duplicated row."""
    random = Random(2)
    rows = [
        (
            n,
            " \n".join(f"{source}/{n}/{i}" for i in range(random.randint(1, 60))),
            "en",
            source,
        )
        for n, source in enumerate(
            random.choices(["a", "B", "é", None], [5, 1, 3, 2], k=200)
        )
    ]
    long_text = " ".join(f"a/long/{i}" for i in range(30_000))
    edge_case_rows = [
        (200, None, None, "a"),
        (201, " ", None, "blank"),
        (None, long_text, None, "a"),
    ]
    return [*rows, *edge_case_rows, *[(202, "B/twice", None, "B")] * 2]


def test_sainte_lague_matches_sequential_allocation():
    random = Random(1)
    for _ in range(40):
        votes = [Fraction(random.choice([0, 1, 3, 5, 15, 99])) for _ in range(6)] + [
            Fraction(1, 3)
        ]
        expected = [0] * len(votes)
        for seats in range(60):
            assert allocate_sainte_lague(votes, seats) == expected
            expected[
                max(range(len(votes)), key=lambda n: votes[n] / (2 * expected[n] + 1))
            ] += 1


def test_redistributes_excess_until_all_shares_are_within_caps():
    weights = [Fraction(weight) for weight in (5, 2, 1, 1, 0)]
    assert allocate_capped_shares(Fraction(90), weights, [10, 30, 99, 99, 99]) == [
        10,
        30,
        25,
        25,
        0,
    ]
    assert allocate_capped_shares(Fraction(90), weights, [1, 2, 3, 0, 99]) == [
        1,
        2,
        3,
        0,
        0,
    ]


def test_shards_are_balanced_and_match_source_weights():
    quotas = apportion_blocks(
        {"a": 10**13, "b": 10**13, "c": 7}, MixConfig({"a": 3, "b": 1}, shards=7)
    )
    shard_sizes = [sum(blocks) for blocks in zip(*(quota.blocks for quota in quotas))]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    assert all(abs(a - 3 * b) <= 4 for a, b in zip(quotas[0].blocks, quotas[1].blocks))
    assert quotas[2].blocks == [0] * 7


def test_query_meets_every_target_within_one_block(spark):
    plan = source_mix(spark, sample_dir("sf0.01")).toPandas()
    sources = plan.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    assert sources["target"].sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (sources["taken"] - sources["target"]).abs().max() <= SHARDED_MIX.block_words
    assert (sources["target"] <= 2 * sources["size"]).all()
    assert (plan["taken"] <= 2 * plan["size"]).all()


def test_mix_matches_plan_and_samples_words_evenly(spark):
    docs = documents(spark, make_corpus_rows())
    plan = plan_mix(docs, MIX).collect()
    mixed_df = mix_documents(docs, MIX, shard_column="shard")
    assert len(plan) == len(make_corpus_rows()) and mixed_df.columns == [
        *docs.columns,
        "shard",
    ]

    planned_sizes = Counter()
    actual_sizes = Counter()
    word_counts = Counter()
    for row in plan:
        for span in row.spans:
            planned_sizes[row.doc_id, span.shard] += span.words
    for doc_id, text, shard in collect_rows(mixed_df, "doc_id", "text", "shard"):
        actual_sizes[doc_id, shard] += len(text.split())
        word_counts.update(text.split())
    assert actual_sizes == planned_sizes
    assert word_counts.pop("B/twice") == 4

    sources = {(row.source, row.source_size, row.target) for row in plan}
    for source, size, target in sources:
        sampled_words = sum(row.taken for row in plan if row.source == source)
        # Divisor method error bound: half a block plus the source's share of total rounding error.
        share = target / sum(source_target for *_, source_target in sources)
        assert (
            abs(sampled_words - target)
            <= MIX.block_words * (1 + share * (len(sources) + 1)) / 2
        )
        repeat_counts = {
            n for word, n in word_counts.items() if word.startswith(f"{source}/")
        }
        assert all(abs(n - sampled_words / size) < 1 for n in repeat_counts)


def test_mix_depends_on_seed_but_not_partitioning(spark, settings):
    def collect_sample_sizes(docs, seed):
        return collect_sorted_rows(
            plan_mix(docs, MixConfig((1,), 0.5, seed=seed)), "doc_id", "taken"
        )

    docs = documents(spark, make_corpus_rows())
    baseline = collect_sample_sizes(docs, seed=0)
    settings("spark.sql.shuffle.partitions", "3")
    assert (
        baseline
        == collect_sample_sizes(docs.repartition(5), seed=0)
        != collect_sample_sizes(docs, seed=1)
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), MIX).isEmpty()
