"""Language identification in two steps: first the family, then the language within it.

Both steps use voting among one-vs-one linear support vector machines (SVMs) over hashed byte
n-grams of the full text. A classifier that only has to distinguish two closely related languages
can focus on the few features that separate them.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    floor,
    inline,
    isnotnull,
    lit,
    posexplode,
    rlike,
    row_number,
    when,
)

from rainshed.functions.literals import collection_literal
from rainshed.llm.calibration import sigmoid
from rainshed.llm.rows import sampling_rate, staging_settings, uniform
from rainshed.llm.svm import fit_svm
from rainshed.llm.text import or_empty, word_count, slice_words
from rainshed.llm.words import (
    to_list_array,
    to_numpy_views,
    broadcast_per_worker,
    text_udf,
)

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1_000
MAX_LANGUAGES = 100

# Closely related languages, by ISO 639-1 code.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "turkic": "az kk ky tk tr tt uz",
    "indic": "bn gu hi mr ne pa ur",
    "malayic": "id jv ms su",
}

_HASH_BITS = 14
_WIDTH = 2**_HASH_BITS
_LONGEST_NGRAM = 4
_WINDOW = 2**20
_SVM_COST = 5.0
# Also train on short excerpts of each example; otherwise predictions on short texts are unreliable.
_EXCERPT_WORDS = (2, 5, 12)
# Sigmoid slope that converts an SVM margin to a confidence; the training margin of 1 gives 0.98.
_CONFIDENCE_SLOPE = 4.0

# Lookup table that maps non-letter ASCII characters to a space.
_LETTERS = np.array(
    [c if c > 127 or chr(c).isalpha() else 32 for c in range(256)], np.uint8
)


def compute_ngram_profiles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's hashed byte n-gram indices and their L2-normalised weights."""
    for text in pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist():
        letters = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
        letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))]
        counts = sum(
            _count_ngrams(letters, start) for start in range(0, len(letters), _WINDOW)
        )
        indices = np.flatnonzero(counts > 0)
        counts = counts[indices]
        yield indices, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _count_ngrams(letters: np.ndarray, start: int) -> np.ndarray:
    """Count the n-grams that start in one window, to limit memory use on long texts."""
    letters = letters[start : start + _WINDOW + _LONGEST_NGRAM - 1]
    ngrams = [letters.astype(np.uint32)]
    for length in range(1, _LONGEST_NGRAM):
        ngrams.append(ngrams[-1][:-1] << 8 | letters[length:])
    codes = np.concatenate([ngram_codes[:_WINDOW] for ngram_codes in ngrams])
    return np.bincount(
        codes * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS), minlength=_WIDTH
    )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A classifier over ``names`` with one column of ``weights`` per class pair, in order."""

    names: Sequence[str]
    weights: np.ndarray

    def winner(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most pairwise votes, and its confidence.

        A class's minimum margin breaks ties (highest wins) and determines the confidence.
        """
        if len(self.names) == 1:
            return self.names[0], 1.0
        class_margins = defaultdict(list)
        margins = (values @ self.weights[indices]).tolist()
        for (positive, negative), margin in zip(combinations(self.names, 2), margins):
            class_margins[positive].append(margin)
            class_margins[negative].append(-margin)
        best = max(
            class_margins,
            key=lambda name: (
                sum(m > 0 for m in class_margins[name]),
                min(class_margins[name]),
            ),
        )
        return best, float(sigmoid(_CONFIDENCE_SLOPE * min(class_margins[best])))


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def identify(self, texts: pa.Array) -> pa.Array:
        """Predict ``lang``, ``family`` and ``score`` for each text. Null texts are undetermined."""
        predictions = []
        for is_valid, profile in zip(
            texts.is_valid().to_pylist(), compute_ngram_profiles(texts)
        ):
            if is_valid and self.languages:
                family, family_score = self.families.winner(*profile)
                language, score = self.languages[family].winner(*profile)
                predictions.append((language, family, family_score * score))
            else:
                predictions.append((UNDETERMINED, None, 0.0))
        fields = {"lang": pa.string(), "family": pa.string(), "score": pa.float64()}
        return pa.array(predictions, pa.struct(fields))


def identify_language(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Return a struct with the full text's ``lang``, its ``family`` and a ``score`` from 0 to 1.

    Texts that are null or contain no letters get ``und`` with score 0 and a null family. The same
    applies to every text if the model has no languages.
    """
    get_model = broadcast_per_worker(spark, model)
    identify_udf = text_udf(
        lambda texts: get_model().identify(texts),
        "lang string, family string, score double",
    )
    return identify_udf(when(_has_letter(text), or_empty(text)))


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Each SVM uses at most ``examples_per_language`` distinct texts per class, sampled by hash, and
    the SVMs are trained in parallel tasks. A language not listed in ``families`` forms its own
    family.
    """
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), col("text").alias("text")
    )
    labelled = labelled.filter(isnotnull("lang") & _has_letter("text"))
    distinct_count = approx_count_distinct("text", 0.02)
    counts = dict(
        labelled.groupBy("lang").agg(distinct_count).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart")

    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages_by_family = defaultdict(list)
    for language in sorted(counts):
        languages_by_family[family_by_language.get(language, language)].append(language)
    class_maps = [
        languages_by_family,
        *({code: [code] for code in codes} for codes in languages_by_family.values()),
    ]
    class_pairs = [
        pair for classes in class_maps for pair in combinations(classes.values(), 2)
    ]

    with staging_settings(docs.sparkSession):
        examples = _build_training_examples(labelled, counts, examples_per_language)
        svm_weights = iter(
            _train_pairwise_classifiers(examples, class_pairs, examples_per_language)
            if class_pairs
            else []
        )
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(
            list(classes),
            np.array([next(svm_weights) for _ in combinations(classes, 2)]).T,
        )
        for classes in class_maps
    )
    return LanguageModel(
        family_classifier, dict(zip(languages_by_family, language_classifiers))
    )


def _has_letter(text: Column | str) -> Column:
    return rlike(text, lit(r"\p{L}"))


def _build_training_examples(
    labelled: DataFrame, counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Profile each language's sampled texts and their excerpts, keyed by ``rank`` and ``part``."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        indices, values = zip(*compute_ngram_profiles(texts))
        arrays = [to_list_array(indices, np.int16), to_list_array(values, np.float32)]
        return pa.StructArray.from_arrays(arrays, ["columns", "values"])

    rates = {
        language: sampling_rate(limit, count) for language, count in counts.items()
    }
    is_sampled = (
        uniform("text") < collection_literal(rates, "map<string, double>")[col("lang")]
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(uniform("text")))
    sample = labelled.filter(is_sampled).distinct().withColumn("rank", rank)

    text = col("text")
    excerpts = [
        slice_words(
            text, floor(uniform(text, lit(length)) * word_count(text)), lit(length)
        )
        for length in _EXCERPT_WORDS
    ]
    passages = sample.filter(col("rank") <= limit).select(
        "lang", "rank", posexplode(array(text, *excerpts)).alias("part", "passage")
    )
    profile_udf = text_udf(
        compute_profiles, "columns array<smallint>, values array<float>"
    )
    return passages.select(
        "lang", "rank", "part", profile_udf("passage").alias("profile")
    )


def _train_pairwise_classifiers(
    examples: DataFrame, class_pairs: Sequence[tuple[list[str], list[str]]], limit: int
) -> list[np.ndarray]:
    """Fit SVM weights per class pair, splitting ``limit`` evenly among each class's languages."""
    assignments = [
        {
            "duel": pair_id,
            "lang": language,
            "sign": sign,
            "share": -(-limit // len(languages)),
        }
        for pair_id, pair in enumerate(class_pairs)
        for languages, sign in zip(pair, (1, -1))
        for language in languages
    ]
    assignments_df = examples.sparkSession.range(1).select(
        inline(
            collection_literal(
                assignments, "array<struct<duel int, lang string, sign int, share int>>"
            )
        )
    )

    def train(rows: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            rows, [(name, "ascending") for name in ("lang", "rank", "part")]
        )
        indices, values = (
            [view for chunk in rows[name].chunks for view in to_numpy_views(chunk)]
            for name in ("columns", "values")
        )
        indices, values = (
            [views[i] for i in order.to_pylist()] for views in (indices, values)
        )
        weights = fit_svm(
            indices, values, rows["sign"].take(order).to_numpy(), _WIDTH, _SVM_COST
        )
        return pa.table(
            {"duel": rows["duel"][:1], "weights": to_list_array([weights], np.float32)}
        )

    training_df = examples.join(broadcast(assignments_df), "lang").filter(
        "rank <= share"
    )
    weights_df = (
        training_df.select("duel", "sign", "lang", "rank", "part", "profile.*")
        .repartition(len(class_pairs), "duel")
        .groupBy("duel")
        .applyInArrow(train, "duel int, weights array<float>")
    )
    return list(weights_df.toArrow().sort_by("duel")["weights"].to_numpy())
