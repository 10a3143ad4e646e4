"""Test the edit-distance join against brute-force pairwise comparison."""

from random import Random

import pytest

from rainshed.operators.spelling import fuzzy_join_names
from tests.support import collect_sorted_rows, table

LETTERS = "ab é\U0001f327"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def misspell(rng: Random, name: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(name))
        name = name[:pos] + rng.choice(["", *LETTERS]) + name[pos + rng.randint(0, 1) :]
    return name


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_returns_exactly_the_pairs_within_max_edits(spark, max_edits):
    rng = Random(max_edits)
    lengths = [*range(15)] * 8 + [90, 91]
    reference_names = [
        (rng.randrange(2), "".join(rng.choices(LETTERS, k=n))) for n in lengths
    ]
    input_names = [(group, misspell(rng, name)) for group, name in reference_names * 3]
    expected = {
        (group, input_name, reference_name, edits)
        for group, input_name in input_names
        for reference_group, reference_name in reference_names
        if group == reference_group
        and (edits := edit_distance(input_name, reference_name)) <= max_edits
    }
    result_df = fuzzy_join_names(
        table(spark, "g int, typed string", input_names),
        table(spark, "g int, known string", reference_names),
        max_edits,
        by=["g"],
    )
    assert collect_sorted_rows(result_df) == sorted(expected)
