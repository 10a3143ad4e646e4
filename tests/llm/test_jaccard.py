"""Tests for the Jaccard similarity join on shingles, checked against a brute-force comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from rainshed.llm.jaccard import (
    JaccardSimilarityRule,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from rainshed.llm.queries import shingle_groups
from rainshed.llm.shingles import prefix_signatures
from rainshed.llm.words import Words
from tests.llm.support import documents, compute_component_labels, prose, run_sql_file
from tests.support import (
    assert_same_rows,
    collect_rows,
    sample_dir,
    collect_sorted_rows,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(bool(words), len(words) - width + 1))
    }


def generate_similarity_texts() -> list[str | None]:
    """Generate a cluster, a chain, near-threshold pairs, small-vocabulary texts and edge cases."""
    random = Random(5)
    base_words = prose(1, 70).split()
    chain_words = prose(2, 200).split()

    def make_variant():
        edits = {
            random.randrange(70): random.choice("xyz")
            for _ in range(random.randint(1, 3))
        }
        return " ".join(edits.get(i, word) for i, word in enumerate(base_words))

    long_text = prose(3, 60_000)
    return [
        *(make_variant() for _ in range(250)),
        *(
            " ".join(chain_words[start : start + 50])
            for start in random.sample(range(0, 150, 4), 30)
        ),
        *(prose(4, 44), prose(4, 54), prose(5, 43), prose(5, 53)),
        *(" ".join(random.choices("ab", k=random.randint(1, 14))) for _ in range(120)),
        *(None, None, "", " \n", "Hello  World", "hello\tworld", "É", "é", "a\xa0b"),
        *(long_text, "new start " + long_text, long_text[: len(long_text) // 2]),
    ]


@pytest.mark.parametrize(
    "rule",
    [JaccardSimilarityRule(), JaccardSimilarityRule(0.6, 3, class_limits=(2, 20))],
)
def test_groups_and_pairs_match_brute_force(spark, rule):
    texts = generate_similarity_texts()
    shingle_sets = [shingles(text, rule.width) for text in texts]

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and overlap >= rule.ratio * (len(left) + len(right) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    component_ids = compute_component_labels(len(shingle_sets), edges)
    docs = documents(spark, enumerate(texts))
    set_ids = [
        shingle_sets.index(shingle_set) if shingle_set else None
        for shingle_set in shingle_sets
    ]
    assert collect_sorted_rows(find_near_duplicate_groups(docs, rule)) == [
        (
            n,
            len(shingle_sets[n]),
            component_id,
            component_ids.count(component_id),
            n == component_id,
            set_ids[n],
        )
        for n, component_id in enumerate(component_ids)
    ]
    assert sorted(
        (*sorted(ids), similarity)
        for *ids, similarity in collect_rows(find_similar_pairs(docs, rule))
    ) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in edges
        if (set_ids[a], set_ids[b]) == (a, b)
    ]


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_same_rows(
        shingle_groups(spark, data_dir), run_sql_file("shingle_groups", data_dir)
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = prose(1, 100)
    rows = [
        (None, text),
        *[(2, text + " x")] * 2,
        (2, "other"),
        (None, "alone"),
        (3, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.toArrow(), documents(spark, rows[2:]).toArrow())


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(threshold):
    random = Random(1)
    for _ in range(1_500):
        universe = [
            random.getrandbits(63) for _ in range(random.choice([2, 5, 12, 40, 140]))
        ]
        arities = sorted(
            random.choices([1, 2, 3], [random.random() ** 4, 1, 1], k=len(universe))
        )
        overlap = -(-len(universe) * threshold // 1)
        memberships = random.choices(
            random.choice(["a", "ab"]), k=len(universe) - overlap
        )
        memberships += ["ab"] * overlap
        random.shuffle(memberships)
        signatures = []
        for set_name in "ab":
            elements = [
                pair
                for *pair, membership in zip(universe, arities, memberships)
                if set_name in membership
            ]
            signatures.append(
                prefix_signatures(*map(list, zip(*elements)), len(elements), threshold)
            )
        left, right = signatures
        assert (
            max(min(left[key], right[key]) for key in left.keys() & right.keys())
            >= overlap
        )


def test_word_hashes_match_iff_words_are_equal():
    words = [
        ("x" * length + suffix)
        for length in range(70)
        for suffix in ("a", "b", "a\0", "é")
    ]
    texts = pa.array(["skipped", " ".join(words), None, "\r\n".join(words)])[1:]
    tokenized = Words(texts)
    assert tokenized.bounds.tolist() == [0, len(words), len(words), 2 * len(words)]
    hashes = tokenized.hashes().tolist()
    assert hashes == hashes[: len(words)] * 2 and len(set(hashes)) == len(words)
