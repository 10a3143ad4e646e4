"""Secret scanning: broad regexes find candidates, and a random forest filters out false positives.

The forest is trained on labelled findings. To get them, label a sample of the output of
``find_secret_candidates``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from rainshed.llm.rows import bounded_sample
from rainshed.llm.spans import (
    count_matches,
    find_matches,
    let,
    mask_spans,
    contains_any_word,
    sort_spans,
)
from rainshed.llm.text import or_empty
from rainshed.llm.trees import TreeEnsemble, feature_array, fit_forest
from rainshed.storage.scratch import scratch_scope, stage

MAX_FINDINGS = 200_000

# Prefixes of well-known credential formats.
_ISSUER_PREFIXES = r"A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_|SG\.|eyJ"
_TOKEN = "[A-Za-z0-9+/_-]"
_URL_USER = r"://[^\s:/@]{0,64}:"

# Candidate kind -> (prefilter substrings, regex). The regex runs only if a substring is present.
_CANDIDATE_PATTERNS = {
    "private_key": (
        ["PRIVATE KEY-----"],
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=:,\s\\]|-(?!----))*+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    "url_password": (["://"], rf"(?<=:)(?<={_URL_USER})[^\s/@]{{3,}}+(?=@)"),
    "assigned_value": (
        ["=", ":"],
        rf"""(?<=[=:][ \t]{{0,2}}["']?)(?<!{_URL_USER})(?!\w*+:?//)[^\s"'`,;()]{{6,}}+""",
    ),
    "token": (
        [""],
        rf"(?<!{_TOKEN})(?![A-Za-z][a-z]*+(?!{_TOKEN})){_TOKEN}{{16,}}+(?:\.{_TOKEN}{{6,}}+)*+=*+",
    ),
}

# Common words in identifiers and placeholders. A value made of these is not randomly generated.
DICTIONARY = """
    access account admin api application auth base bucket build cache change class client code
    config connection content context controller create data database default delete demo dummy
    enter environment error event example factory fake false file form handler here host http image
    index input insert internal item key list local login main manager message model name none null
    number object option page password path placeholder private provider public read redacted
    replace request response sample secret server service session settings string system test text
    this time todo token true type undefined update user value version view with write your
""".split()

# Keywords near a candidate or in its file path that make it more or less likely to be a secret.
_NEIGHBOUR_CUES = (
    "secret token key apikey password passwd pwd pass auth authorization bearer credentials",
    "sha md commit checksum hash digest etag integrity revision fingerprint uuid guid id",
    "example sample dummy fake placeholder test mock",
    "public name file path url class type version",
)
_PATH_CUES = (
    "test tests spec fixture fixtures mock example examples sample doc docs readme",
    "env config conf settings secrets credentials properties ini yml yaml deploy",
    "lock sum min map svg vendor dist",
)


@dataclass(frozen=True)
class SecretModel:
    """A random forest, the dictionary used for its features, and its classification threshold."""

    forest: TreeEnsemble
    dictionary: Sequence[str]
    threshold: float = 0.5


def find_secret_candidates(docs: DataFrame, path: str = "path") -> DataFrame:
    """Return each candidate's ``doc_id``, ``path``, span, ``value``, ``before`` and ``after``."""
    candidates = inline(_candidate_spans(or_empty("text")))
    return docs.select("doc_id", col(path).alias("path"), candidates).drop("reached")


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = tuple(DICTIONARY),
    max_findings: int = MAX_FINDINGS,
    seed: int = 0,
) -> SecretModel:
    """Train on at most ``max_findings`` labelled rows from ``find_secret_candidates``.

    The label is the boolean ``is_secret`` column, and rows with a null label are ignored. With no
    labelled rows, the model classifies every candidate as a secret.
    """
    input_cols = ["value", "before", "after", "path"]
    with scratch_scope(findings.sparkSession):
        labelled = findings.select(*input_cols, "is_secret").dropna(subset="is_secret")
        labelled = stage(labelled, "findings")
        examples = bounded_sample(labelled, labelled.columns, max_findings).select(
            _build_features(*map(or_empty, input_cols), dictionary).alias("features"),
            col("is_secret").alias("label"),
        )
        forest = fit_forest(stage(examples, "examples"), trees=31, depth=9, seed=seed)
    return SecretModel(forest, dictionary, 0.5 if forest.roots else 0.0)


def scan_secrets(docs: DataFrame, model: SecretModel, path: str = "path") -> DataFrame:
    """Return each row's ``doc_id``, scored ``candidates``, ``secrets`` and ``redacted`` text.

    A secret nested within another is dropped. Each row is scanned in full and independently, so
    null ids and duplicate rows pass through. Null text has no candidates and stays null, a null
    path is treated as empty, and empty input returns no rows.
    """

    def score_span(span: Column) -> Column:
        context = (span["value"], span["before"], span["after"], or_empty(path))
        score = model.forest.evaluate(_build_features(*context, model.dictionary))
        return struct(
            *(span[field].alias(field) for field in ("kind", "start", "end")),
            least(score, lit(1.0)).alias("score"),
        )

    candidates = transform(_candidate_spans(or_empty("text")), score_span).alias(
        "candidates"
    )
    accepted = F.filter("candidates", lambda span: span["score"] >= model.threshold)
    outermost = F.filter(
        sort_spans(accepted), lambda span: span["end"] > span["reached"]
    )
    secrets = transform(outermost, lambda span: span.dropFields("reached"))
    scanned = docs.select("doc_id", "text", candidates).withColumn("secrets", secrets)
    return scanned.withColumn("redacted", mask_spans(col("text"), col("secrets"))).drop(
        "text"
    )


def _candidate_spans(text: Column) -> Column:
    """Return sorted, possibly overlapping matches, keeping the first for each (start, end)."""

    def deduplicate(spans: Column) -> Column:
        def is_first_occurrence(span: Column, index: Column) -> Column:
            prev = get(spans, index - 1)
            return (
                prev.isNull()
                | (span["start"] != prev["start"])
                | (span["end"] != prev["end"])
            )

        return F.filter(spans, is_first_occurrence)

    matches = [
        when(
            exists(lit(markers), lambda marker: text.contains(marker)),
            find_matches(text, pattern, kind),
        ).otherwise(array())
        for kind, (markers, pattern) in _CANDIDATE_PATTERNS.items()
    ]
    return let(sort_spans(concat(*matches)), deduplicate)


def _build_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    length = greatest(F.length(value), lit(1))
    char_classes = translate(
        value,
        ascii_lowercase + ascii_uppercase + digits,
        "a" * 26 + "A" * 26 + "0" * 10,
    )
    word_pattern = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )
    # The last three words before the candidate on the same line.
    left_context = regexp_extract(before, r"(?:\w++[^\w\n]*+){0,3}\z", 0)
    return feature_array(
        length,
        # Rates of character class transitions and of consecutive repeated characters.
        (count_matches(char_classes, "a+|A+|0+|[^aA0]+") - 1) / length,
        count_matches(value, r"(.)(?=\1)") / length,
        *(
            count_matches(char_classes, pattern) / length
            for pattern in ("0", "A", "[^aA0]")
        ),
        # Dictionary coverage.
        1 - F.length(regexp_replace(lower(value), word_pattern, "")) / length,
        value.rlike(f"^(?:{_ISSUER_PREFIXES}|-----BEGIN)"),
        value.rlike(r"^[<{$%\[]"),
        *(contains_any_word(path, keywords) for keywords in _PATH_CUES),
        *(contains_any_word(left_context, keywords) for keywords in _NEIGHBOUR_CUES),
        contains_any_word(substring_index(after, "\n", 1), _NEIGHBOUR_CUES[2]),
        before.rlike(r"""["']\z"""),
        after.startswith("@"),
    )
