"""PII detection: regexes generate overlapping candidate spans, and boosted trees classify them.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are the
*base* spans, which are always redacted. Broader patterns generate additional PII candidates.
Gradient-boosted trees score those on format and context features, and a span is added if its
calibrated probability exceeds the threshold for its kind.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    conv,
    exists,
    explode,
    forall,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    tanh,
    transform,
    try_element_at,
    when,
)

from rainshed.functions.literals import collection_literal
from rainshed.llm.calibration import (
    fit_temperature,
    find_threshold_at_precision,
    sigmoid,
)
from rainshed.llm.rows import bounded_sample, uniform
from rainshed.llm.spans import (
    count_matches,
    find_matches,
    mask_spans,
    contains_any_word,
    sort_spans,
)
from rainshed.llm.text import or_empty
from rainshed.llm.trees import TreeEnsemble, feature_array, fit_boosted_trees
from rainshed.storage.scratch import scratch_scope, stage

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "national_id", "iban", "birth_date", "address"]
MAX_CANDIDATES = 200_000
_CALIBRATION_SHARE = 0.3

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows on long runs of letters or digits.
_BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

_AT = r"(?: ?[\[({] ?(?i:at) ?[\])}] ?| (?i:at) | @ )"
_DOT = r"(?: ?[\[({] ?(?i:dot) ?[\])}] ?| (?i:dot) |\.)"
_STREETS = "Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Way|Court|Place"
_SPELLED_EMAIL = (
    rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{2,63}}+){{1,4}}"
)
_SPELLED_EMAIL_MARKERS = [
    "at]",
    "at)",
    "at}",
    "AT]",
    "AT)",
    "AT}",
    " @ ",
    " dot ",
    " DOT ",
]
_NUMERIC_PATTERNS = {
    "ip": r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    "card": r"\d(?<!\w\d)\d{3}(?:[ .-]?\d{4}){2}[ .-]?\d{1,4}(?!\w)",
    "phone": r"[+(\d](?<![\w+].)\d(?:[ ./)-]{0,2}\(?\d){5,14}+(?!\w)",
    "national_id": r"\d(?<![\w-]\d)\d\d[ -]?\d\d[ -]?\d{4}(?![\w-])",
    "iban": r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "birth_date": r"\d(?<![\w./-]\d)(?:\d?[./-]\d\d?[./-]\d{4}|\d{3}-\d\d-\d\d)(?!\w)",
    "address": rf"\d(?<!\w\d)\d{{0,4}} (?:\p{{Lu}}\p{{Ll}}+ ){{1,3}}(?:{_STREETS})\b",
}

# Keywords preceding a span that indicate its kind, and keywords that indicate a non-PII number.
_CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach correo courriel",
    "ip": "ip ipv host client address addr from login",
    "card": "card visa mastercard amex credit debit cc karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax whatsapp telefon téléphone teléfono",
    "national_id": "ssn social security national taxpayer passport",
    "iban": "iban account bank transfer konto compte cuenta",
    "birth_date": "born birth birthday dob geboren naissance né née nacimiento",
    "address": "lives live living home address ship deliver resides",
}
_NON_PII_KEYWORDS = """order invoice tracking serial isbn sku part item ticket ref version build
    total price population published released updated expires page room time code"""


@dataclass(frozen=True)
class PersonalDataModel:
    """A tree ensemble with its calibration temperature and per-kind probability thresholds."""

    trees: TreeEnsemble
    temperature: float
    thresholds: Mapping[str, float]


def fit_personal_data_model(
    annotated: DataFrame,
    precision: float = 0.98,
    max_candidates: int = MAX_CANDIDATES,
    seed: int = 0,
) -> PersonalDataModel:
    """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches an annotated span. At most ``max_candidates`` are
    sampled. Those from 30% of the texts are held out to calibrate the probabilities and to select
    the per-kind threshold with the best recall at the given precision. A kind with no held-out
    positives is never added, so a model trained on no examples detects only the base spans.
    """

    def add_label(candidate: Column) -> Column:
        def is_exact_match(span: Column) -> Column:
            same_offsets = (span["start"] == candidate["start"]) & (
                span["end"] == candidate["end"]
            )
            return same_offsets & (span["kind"] == candidate["kind"])

        return candidate.withField(
            "label", exists("spans", is_exact_match).eqNullSafe(True)
        )

    candidates = annotated.select(
        (uniform("text", lit(seed)) < _CALIBRATION_SHARE).alias("set_aside"),
        explode(transform(_find_candidate_spans(or_empty("text")), add_label)).alias(
            "found"
        ),
    )
    with scratch_scope(annotated.sparkSession):
        sample = bounded_sample(
            stage(candidates, "candidates"), ["found"], max_candidates
        )
        features = _extract_features(col("found")).alias("features")
        examples = sample.select("set_aside", "found.kind", "found.label", features)
        examples = stage(examples, "examples")
        trees = fit_boosted_trees(
            examples.filter("NOT set_aside"), trees=12, depth=5, seed=seed
        )
        log_odds = trees.evaluate(col("features"))
        held_out = (
            examples.filter("set_aside").select("kind", log_odds, "label").collect()
        )

    kinds, logits, labels = (
        np.array([row[field] for row in held_out]) for field in range(3)
    )
    temperature = fit_temperature(logits, labels)
    scores = sigmoid(logits / temperature)
    thresholds = {
        kind: find_threshold_at_precision(
            scores[kinds == kind], labels[kinds == kind], precision
        )
        for kind in sorted(set(kinds.tolist()))
    }
    return PersonalDataModel(trees, temperature, thresholds)


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` sorted by start and kind, and ``redacted`` text.

    A span has ``kind``, ``start``, ``end``, a ``base`` flag, and a ``score``, which is 1 for base
    spans. All base spans are kept; a model-detected span nested within another span is dropped.

    Each row is scanned in full and independently, so null ids and duplicate rows pass through. Null
    text has no spans and stays null, and empty input returns no rows.
    """

    def build_span(match: Column, is_base: bool, score: Column) -> Column:
        return struct(
            match["start"].alias("start"),
            _kind_index(match["kind"]).alias("kind_number"),
            match["end"].alias("end"),
            match["kind"].alias("kind"),
            lit(is_base).alias("base"),
            score.alias("score"),
        )

    def predict_proba(match: Column) -> Column:
        return 0.5 + 0.5 * tanh(
            model.trees.evaluate(_extract_features(match)) / model.temperature / 2
        )

    text = or_empty("text")
    thresholds = collection_literal(model.thresholds, "map<string, double>")
    base = transform(
        find_base_spans(text), lambda match: build_span(match, True, lit(1.0))
    )
    scored = transform(
        _find_candidate_spans(text),
        lambda match: build_span(match, False, predict_proba(match)),
    )
    accepted = F.filter(
        scored, lambda s: s["score"] > try_element_at(thresholds, s["kind"])
    )
    selected = F.filter(
        sort_spans(concat(base, accepted)),
        lambda s: s["base"] | (s["end"] > s["reached"]),
    )
    spans = transform(
        sort_array(selected), lambda s: s.dropFields("kind_number", "reached")
    )
    scanned = docs.select("doc_id", "text", spans.alias("spans"))
    return scanned.withColumn("redacted", mask_spans(col("text"), col("spans"))).drop(
        "text"
    )


def find_base_spans(text: Column) -> Column:
    """Return the base pattern matches that pass validation for their kind, dropping the rest."""

    def is_valid(match: Column) -> Column:
        kind, value = match["kind"], match["value"]
        num_digits = length(_extract_digits(value))
        return (
            when(
                kind == "ip",
                forall(split(value, r"\."), lambda n: n.cast("double") <= 255),
            )
            .when(kind == "card", when(num_digits.between(14, 19), _passes_luhn(value)))
            .when(kind == "phone", num_digits.between(10, 15))
            .otherwise(True)
        )

    email, *numeric = (
        find_matches(text, _BASE_PATTERNS[kind], kind) for kind in BASE_KINDS
    )
    matches = concat(
        _matches_when(text.contains("@"), email),
        _matches_when(_has_digit(text), *numeric),
    )
    return F.filter(matches, is_valid)


def _find_candidate_spans(text: Column) -> Column:
    has_email_marker = exists(
        lit(_SPELLED_EMAIL_MARKERS), lambda marker: text.contains(marker)
    )
    numeric = (
        find_matches(text, pattern, kind) for kind, pattern in _NUMERIC_PATTERNS.items()
    )
    return concat(
        _matches_when(has_email_marker, find_matches(text, _SPELLED_EMAIL, "email")),
        _matches_when(_has_digit(text), *numeric),
    )


def _extract_features(candidate: Column) -> Column:
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    left_context = substring(substring_index(before, "\n", -1), -28, 28)
    has_keyword = coalesce(
        *(
            when(kind == k, contains_any_word(left_context, _CONTEXT_KEYWORDS[k]))
            for k in KINDS
        )
    )
    group_lengths = transform(
        split(value, "[^0-9A-Za-z]+"), lambda group: length(group)
    )
    return feature_array(
        _kind_index(kind),
        length(value),
        *(
            count_matches(value, pattern)
            for pattern in ("[0-9]", "[A-Za-z]", " ", "-", r"\.", r"[\[({]")
        ),
        size(group_lengths),
        get(group_lengths, 0),
        try_element_at(group_lengths, lit(-1)),
        array_max(group_lengths),
        value.rlike("^[+0]"),
        when(kind == "card", _passes_luhn(value)).when(
            kind == "iban", _passes_mod_97(value)
        ),
        has_keyword,
        contains_any_word(left_context, _NON_PII_KEYWORDS),
        before.rlike(r"(?:[$€£#]|\d[ .,:-])\z"),
        after.rlike(r"^(?: ?[%€]|[ .,:-]\d)"),
    )


def _matches_when(condition: Column, *matches: Column) -> Column:
    return when(condition, concat(*matches)).otherwise(array())


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


def _kind_index(kind: Column) -> Column:
    return array_position(lit(KINDS), kind)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(char: Column, index: Column) -> Column:
        digit = (F.ascii(char) - ord("0")) * (index % 2 + 1)
        return when(digit > 9, digit - 9).otherwise(digit)

    terms = transform(split(reverse(_extract_digits(value)), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    compact = replace(value, lit(" "))
    rotated = concat(substr(compact, lit(5)), substring(compact, 1, 4))

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1
