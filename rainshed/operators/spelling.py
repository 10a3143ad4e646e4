"""An exact edit-distance join that uses blocking keys to avoid comparing every pair of names.

Each name is split into segments. With k edits, at most k segments change, so the others appear
intact in the edited name, shifted by at most k positions. Both sides therefore hash the name with
each combination of segments omitted, and only names that share a hash are compared. The number of
hashes per name is independent of its length.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    length,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from rainshed.functions.literals import collection_literal

# With three segments per edit, every hash covers two thirds of its name.
_PIECES_PER_EDIT = 3


def fuzzy_join_names(
    typed_df: DataFrame, known_df: DataFrame, max_edits: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs of ``typed`` and ``known`` names within Levenshtein distance ``max_edits``.

    The inputs have a ``typed`` and a ``known`` column respectively, and ``by`` lists additional
    equi-join keys. An edit inserts, deletes or replaces one code point. Each distinct pair is
    returned once, with its distance as ``edits``.
    """
    if max_edits < 1:
        raise ValueError("Allow at least one edit; equal names need only a plain join")
    all_deltas = product(range(-max_edits, max_edits + 1), repeat=max_edits)
    length_deltas = [
        deltas for deltas in all_deltas if sum(map(abs, deltas)) <= max_edits
    ]
    candidates = _hash_name_variants(typed_df, "typed", by, length_deltas).join(
        _hash_name_variants(known_df, "known", by, [(0,) * max_edits]).hint("merge"),
        [*by, "hash"],
    )
    edit_distance = levenshtein("typed", "known", max_edits).alias("edits")
    return (
        candidates.select(*by, "typed", "known", edit_distance)
        .filter("edits >= 0")
        .distinct()
    )


def _hash_name_variants(
    df: DataFrame,
    name_col: str,
    by: Sequence[str],
    length_deltas: Sequence[tuple[int, ...]],
) -> DataFrame:
    """Hash each name once per combination of omitted segments and their changes in length."""
    num_gaps = len(length_deltas[0])
    num_segments = num_gaps * _PIECES_PER_EDIT
    layouts = [
        {"left_out": omitted, "growth": deltas, "total_growth": sum(deltas)}
        for omitted in combinations(range(num_segments), num_gaps)
        for deltas in length_deltas
    ]
    layout_type = (
        "array<struct<left_out: array<int>, growth: array<int>, total_growth: int>>"
    )

    base_length = length(name_col) - col("total_growth")
    substrings, start, offset = [], lit(0), lit(0)
    for gap in range(num_gaps):
        segment = col("left_out")[gap]
        end = (base_length * segment / num_segments).cast("int")
        substrings.append(substring(name_col, start + offset + 1, end - start))
        start = (base_length * (segment + 1) / num_segments).cast("int")
        offset = offset + col("growth")[gap]
    substrings.append(substring(name_col, start + offset + 1, base_length - start))

    variants = (
        df.select(*by, name_col)
        .distinct()
        .select("*", inline(collection_literal(layouts, layout_type)))
    )
    return variants.select(
        *by, name_col, xxhash64(base_length, "left_out", *substrings).alias("hash")
    )
