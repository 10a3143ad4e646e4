"""An exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are deduplicated into one node.
2. A node whose prefix contains only shingles unique to it cannot match and is pruned. A third of
   the hash range is enough to prune most nodes, so only those shingles are counted at first.
3. The remaining nodes' shingles are counted in full, sorted by frequency and turned into
   signatures: rare ones individually, frequent ones in pairs or triples from an extended prefix.
4. Nodes that share a signature are verified by comparing their sets. Grouping skips nodes that are
   already connected, so a large group costs about one comparison per member.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    zeroifnull,
)

from rainshed.llm.copies import build_distinct_nodes, with_components
from rainshed.llm.rows import (
    broadcast_if_small,
    document_key,
    filter_documents,
    stage_result,
    uniform,
)
from rainshed.llm.shingles import prefix_signatures, shingle_sets
from rainshed.llm.words import to_list_array, to_numpy_views, text_udf
from rainshed.operators.combine import skew_join
from rainshed.operators.components import connected_components
from rainshed.storage.scratch import stage, stage_counting, stage_with_metrics

# Fraction of the hash range used for screening, as a multiple of the prefix-to-set size ratio.
_SCREEN_MARGIN = Fraction(5, 3)
# Factor by which the number of probes per bucket grows with each pass.
_PROBE_GROWTH = 64


@dataclass(frozen=True)
class JaccardSimilarityRule:
    """Documents match if the similarity of their ``width``-word shingle sets meets ``threshold``.

    A shingle in more sets than the first of ``class_limits`` is indexed in pairs, in more than the
    second in triples, and so on. The limits affect only performance, never the result.
    """

    threshold: float = 0.8
    width: int = 5
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must be in (0, 1] and a shingle at least one word"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def surplus(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return the integer-scaled margin over the threshold, non-negative if the sets match."""
        union = size + other_size - overlap
        return self.ratio.denominator * overlap - self.ratio.numerator * union


def find_near_duplicate_groups(
    docs: DataFrame, rule: JaccardSimilarityRule | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` per row.

    Matching rows form connected components, each identified by its smallest document id. Exactly
    one row with that id is kept, even if rows are duplicated; null ids sort last. ``set_id`` is the
    smallest id among rows with identical shingle sets.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than a
    shingle counts as one shingle. Null and blank texts have none and never match, not even each
    other. Full texts are compared, using 64-bit shingle hashes. Empty input returns no rows.
    """
    return _compute_groups(docs, rule or JaccardSimilarityRule()).drop("key")


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardSimilarityRule | None = None
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns."""
    return filter_documents(
        docs, _compute_groups(docs, rule or JaccardSimilarityRule())
    )


def find_similar_pairs(
    docs: DataFrame, rule: JaccardSimilarityRule | None = None
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for every matching pair of distinct sets.

    A set is represented by the smallest id among its rows, which ``find_near_duplicate_groups``
    reports as ``set_id``. Prefer the groups where they suffice: the number of pairs grows
    quadratically with the number of near duplicates.
    """
    rule = rule or JaccardSimilarityRule()

    def compute() -> DataFrame:
        _, nodes, sets = _prepare_candidate_sets(docs, rule)
        members = _build_bucket_members(sets, rule)
        ids = nodes.select("node", "first.id")
        edges = _verify_candidate_pairs(members, members, sets, rule)
        doc_pairs = edges.join(ids.toDF("a", "doc_id"), "a").join(
            ids.toDF("b", "other_id"), "b"
        )
        return doc_pairs.select("doc_id", "other_id", "jaccard")

    return stage_result(docs.sparkSession, "similar-pairs", compute)


def _compute_groups(docs: DataFrame, rule: JaccardSimilarityRule) -> DataFrame:
    def compute() -> DataFrame:
        rows, nodes, sets = _prepare_candidate_sets(docs, rule)
        nodes = nodes.withColumn("set_id", col("first.id"))
        return with_components(rows, nodes, _find_components(sets, rule)).select(
            col("id").alias("doc_id"),
            col("size").alias("n_shingles"),
            "component_id",
            "component_size",
            col("leads").alias("kept"),
            "set_id",
            "key",
        )

    return stage_result(docs.sparkSession, "near-duplicates", compute)


def _prepare_candidate_sets(
    docs: DataFrame, rule: JaccardSimilarityRule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows, their nodes, and the shingle sets of nodes that could match another."""
    rows = stage_result(
        docs.sparkSession, "screened", lambda: _screen_candidates(docs, rule)
    )
    nodes = stage(build_distinct_nodes(rows), "nodes")
    candidates = rows.filter("suspect").selectExpr("row AS node", "key", "size")
    sets = stage(
        _build_shingle_sets(docs, candidates.join(nodes, "node", "left_semi"), rule),
        "sets",
    )
    return rows, nodes, stage(_find_shared_tokens(sets, rule), "shared")


def _build_shingle_profiles(docs: DataFrame, rule: JaccardSimilarityRule) -> DataFrame:
    """Compute each row's shingle set ``size``, ``digest`` and tokens in the ``screened`` range."""
    max_hash = min(2**64 - 1, int(2**64 * (1 - rule.ratio) * _SCREEN_MARGIN))

    def compute_profiles(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, rule.width))
        digests = [
            xxhash.xxh3_128_digest(tokens) if len(tokens) else None for tokens in sets
        ]
        fields = {
            "size": pa.array([len(tokens) for tokens in sets], pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "screened": to_list_array(
                [tokens[tokens <= max_hash] for tokens in sets], np.int64
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    profile_udf = text_udf(
        compute_profiles, "size bigint, digest binary, screened array<bigint>"
    )
    keyed = docs.select(
        document_key(docs).alias("key"), profile_udf("text").alias("set")
    )
    return keyed.select(
        "key",
        col("key.doc_id").alias("id"),
        col("key.text_hash").alias("content"),
        monotonically_increasing_id().alias("row"),
        "set.*",
    )


def _screen_candidates(docs: DataFrame, rule: JaccardSimilarityRule) -> DataFrame:
    """Profile each row and flag it as ``suspect`` unless it has too many unique tokens to match."""
    profiles = stage(_build_shingle_profiles(docs, rule), "profiles")
    postings = profiles.select("row", explode("screened").alias("token"))
    doc_freqs = postings.groupBy("token").agg(
        count("*").alias("rows"), F.min("row").alias("row")
    )
    unique_counts = (
        doc_freqs.filter("rows = 1").groupBy("row").agg(count("*").alias("own"))
    )
    max_overlap = col("size") - zeroifnull("own")
    can_match = rule.surplus(max_overlap, col("size"), max_overlap) >= 0
    return (
        profiles.join(unique_counts, "row", "left")
        .withColumn("suspect", can_match)
        .drop("screened", "own")
    )


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, rule: JaccardSimilarityRule
) -> DataFrame:
    candidates = broadcast_if_small(*stage_counting(candidates, "suspects"))
    texts = docs.select(document_key(docs).alias("key"), "text").join(candidates, "key")
    shingle_udf = text_udf(
        lambda batch: to_list_array(list(shingle_sets(batch, rule.width)), np.int64),
        "array<bigint>",
    )
    return texts.dropDuplicates(["node"]).select(
        "node", "size", shingle_udf("text").alias("tokens")
    )


def _find_shared_tokens(sets: DataFrame, rule: JaccardSimilarityRule) -> DataFrame:
    """Return ``size``, shared ``tokens`` and ``arities`` (rarest first) for sets that can match."""
    postings = sets.select("node", "size", explode("tokens").alias("token"))
    counts = postings.groupBy("token").agg(count("*").alias("sets")).filter("sets > 1")
    limits_exceeded = ((col("sets") > limit).cast("int") for limit in rule.class_limits)
    ranked_token = struct("sets", "token", sum(limits_exceeded, lit(1)).alias("arity"))
    tokens_by_node = (
        skew_join(postings, counts, ["token"])
        .groupBy("node", "size")
        .agg(sort_array(collect_list(ranked_token)).alias("ranked"))
    )
    num_shared = F.size("ranked").cast("bigint")
    return tokens_by_node.filter(
        rule.surplus(num_shared, col("size"), num_shared) >= 0
    ).selectExpr("node", "size", "ranked.token AS tokens", "ranked.arity AS arities")


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = zip(
            to_numpy_views(batch["tokens"]),
            to_numpy_views(batch["arities"]),
            batch["size"],
        )
        signatures, overlap_bounds = [], []
        for tokens, arities, size in sets:
            bound_by_signature = prefix_signatures(
                tokens.tolist(), arities.tolist(), size.as_py(), threshold
            )
            signatures.append(np.fromiter(bound_by_signature.keys(), np.int64))
            overlap_bounds.append(np.fromiter(bound_by_signature.values(), np.int64))
        row_indices = np.repeat(
            np.arange(len(batch)), [len(part) for part in signatures]
        )
        yield (
            batch.select(["node", "size"])
            .take(row_indices)
            .append_column("signature", pa.array(np.concatenate(signatures)))
            .append_column("reach", pa.array(np.concatenate(overlap_bounds)))
        )


def _build_bucket_members(sets: DataFrame, rule: JaccardSimilarityRule) -> DataFrame:
    """Return one row per ``node`` and ``signature``, with each node in its own ``component``."""
    schema = "node bigint, size bigint, signature bigint, reach bigint"
    signatures = stage(
        sets.mapInArrow(partial(_compute_signatures, threshold=rule.ratio), schema),
        "signatures",
    )
    return signatures.withColumn("component", col("node"))


def _find_components(sets: DataFrame, rule: JaccardSimilarityRule) -> DataFrame:
    """Assign each ``node`` to its connected ``component``.

    Nodes that share a signature form a bucket. Each pass selects some members of every bucket as
    probes, compares them with all its members in other components, then removes them from it. The
    first probe is the most central member; later passes sample increasingly many members outside
    the bucket's largest component. Once none remain outside, every pair is either connected or
    known not to match.
    """
    members = _build_bucket_members(sets, rule)
    components = sets.selectExpr("node", "node AS component")
    num_probes = 1
    while True:
        members, counts = stage_with_metrics(
            _filter_active_buckets(members, num_probes, rule),
            "buckets",
            count_if("probes").alias("probing"),
            count_if(col("outside") & ~col("probes")).alias("waiting"),
        )
        if counts["probing"]:
            edges = _verify_candidate_pairs(
                members.filter("probes"), members, sets, rule
            )
            components = stage(
                _merge_components(components, connected_components(edges)), "components"
            )
        if not counts["waiting"]:
            return components
        members = members.filter("NOT probes").drop("component", "outside", "probes")
        members = members.join(components, "node")
        num_probes *= _PROBE_GROWTH


def _filter_active_buckets(
    members: DataFrame, num_probes: int, rule: JaccardSimilarityRule
) -> DataFrame:
    """Keep the bucket members that could still connect two components.

    ``outside`` flags those not in the bucket's largest component, and ``probes`` those selected as
    probes for this pass.
    """
    overlap_bound = col("reach")
    size = col("size")
    component_stats = members.groupBy("signature", "component").agg(
        count("*").alias("members"),
        F.max(rule.surplus(overlap_bound, size, size)).alias("centrality"),
        F.min("size").alias("least_size"),
    )
    buckets = component_stats.groupBy("signature").agg(
        F.max(struct("members", "centrality", "component"))["component"].alias(
            "largest"
        ),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.min("least_size").alias("least_size"),
    )
    active_members = skew_join(members, buckets.filter("outsiders > 0"), ["signature"])
    candidates = active_members.filter(
        rule.surplus(overlap_bound, size, col("least_size")) >= 0
    )
    is_outside = col("component") != col("largest")
    is_probe = (
        ~is_outside
        if num_probes == 1
        else is_outside & (uniform("node") * col("outsiders") < num_probes)
    )
    return candidates.select(
        *members.columns, is_outside.alias("outside"), is_probe.alias("probes")
    )


def _verify_candidate_pairs(
    probes: DataFrame, members: DataFrame, sets: DataFrame, rule: JaccardSimilarityRule
) -> DataFrame:
    """Return components ``a`` and ``b`` and the ``jaccard`` of each matching probe-member pair."""
    columns = ["node", "component", "size", "reach"]
    probes = probes.select("signature", struct(columns).alias("one"))
    others = members.select("signature", struct(columns).alias("other"))
    left, right = col("one"), col("other")

    def meets_threshold(overlap: Column) -> Column:
        return rule.surplus(overlap, left["size"], right["size"]) >= 0

    candidates = (
        probes.join(others, "signature")
        .filter(left["component"] != right["component"])
        .filter(meets_threshold(least(left["reach"], right["reach"])))
        .select(
            least(left, right).dropFields("reach").alias("one"),
            greatest(left, right).dropFields("reach").alias("other"),
        )
        .distinct()
    )
    tokens = sets.select("node", "tokens")
    pairs = candidates.join(
        tokens.toDF("one_node", "one_tokens"), left["node"] == col("one_node")
    ).join(
        tokens.toDF("other_node", "other_tokens"), right["node"] == col("other_node")
    )
    overlap = F.size(array_intersect("one_tokens", "other_tokens")).cast("bigint")
    return pairs.filter(meets_threshold(overlap)).select(
        left["component"].alias("a"),
        right["component"].alias("b"),
        (overlap / (left["size"] + right["size"] - overlap)).alias("jaccard"),
    )


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    joined = skew_join(
        components, merges.toDF("component", "merged"), ["component"], "left"
    )
    return joined.select("node", coalesce("merged", "component").alias("component"))
