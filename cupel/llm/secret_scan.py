"""Find credentials in texts, with built-in functions only.

Generous patterns propose candidates. A random forest, trained on findings that someone has labelled, then removes
the false positives: checksums, identifiers, long words and placeholders. It sees a candidate's length, its
transitions between kinds of characters, how much of it is dictionary words, the path, and the neighbouring words.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from cupel.llm.columns import (
    extract_all_matches,
    let,
    find_match_spans,
    evaluate_once,
    null_to_empty,
    safe_divide,
    accumulate_array,
)
from cupel.llm.forest import fit_forest
from cupel.session import materialize

MAX_FINDINGS = 50_000
MIN_PROBABILITY = 0.5
CONTEXT_CHARS = 32

_DICTIONARY_WORDS = 400
_CONTEXT_WORDS = 24
_PATH_WORDS = 8
_WORD = "[a-z]{3,20}"


@dataclass(frozen=True)
class Detector:
    """A candidate is a match of `value` that directly follows a match of `lead`."""

    kind: str
    value: str
    lead: str = ""

    def candidates(self, text: Column, rank: int) -> Column:
        def candidate(match: Column, lead: Column) -> Column:
            return struct(
                (match["start"] + length(lead)).alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                lit(self.kind).alias("kind"),
                substr(match["value"], length(lead) + 1).alias("value"),
                right(concat(match["before"], lead), lit(CONTEXT_CHARS)).alias(
                    "before"
                ),
                match["after"].alias("after"),
            )

        def without_lead(match: Column) -> Column:
            return let(
                regexp_extract(match["value"], rf"\A{self.lead}", 0),
                lambda lead: candidate(match, lead),
            )

        return transform(
            find_match_spans(text, self.lead + self.value, CONTEXT_CHARS), without_lead
        )


DETECTORS = (
    Detector(
        "private_key",
        r"[A-Za-z0-9+/=\r\n]{40,}",
        lead=r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----\s{0,4}+",
    ),
    Detector("url_password", r"[^\s/@]{4,}+(?=@)", lead=r"://[^\s/:@]++:"),
    Detector(
        "assignment",
        r"""[^\s"'`,;]{8,}""",
        lead=r"""(?i:key|token|secret|password|passwd|pwd)["']?[ \t]{0,4}[=:][ \t]{0,4}+["']?+""",
    ),
    Detector(
        "token",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:\.[A-Za-z0-9_-]{10,}+)*+={0,2}",
    ),
)


@dataclass(frozen=True)
class Features:
    """The word lists behind a candidate's features. All are in lower case."""

    dictionary: Sequence[str]
    neighbour_words: Sequence[str]
    path_words: Sequence[str]

    def of_candidate(self) -> Column:
        """An array of doubles, from the columns `value`, `before`, `after` and `path`."""
        value = null_to_empty("value")
        longest_first = "|".join(
            rf"\Q{word}\E" for word in sorted(self.dictionary, key=len, reverse=True)
        )
        uncovered = length(regexp_replace(lower(value), longest_first or "(?!)", ""))
        measures = array(
            length(value),
            1 - safe_divide(uncovered, length(value)),
            *_char_transition_features(value),
        )
        flags = [
            _multi_hot_encode(_extract_context_words(), self.neighbour_words),
            _multi_hot_encode(_extract_words("path"), self.path_words),
        ]
        return concat(measures.cast("array<double>"), *flags)


@dataclass(frozen=True)
class SecretModel:
    """Plain strings, which `dataclasses.asdict` turns into JSON. `forest` is SQL over the features."""

    features: Features
    forest: str


def find_secret_candidates(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, path: str = "path"
) -> DataFrame:
    """The candidates in the `text` of each row, ready to be labelled.

    Each has `doc_id`, `path`, `kind`, `start` and `end` (code points from 0, the end exclusive), its `value`, and
    the text `before` and `after` it. A candidate inside an earlier one is left out; at one start, the earlier
    detector goes first. A null or empty text has none, and a repeated row repeats its candidates.
    """

    def without_overlaps(ordered: Column) -> Column:
        return let(
            accumulate_array(ordered["end"], greatest),
            lambda reached: F.filter(
                ordered, lambda candidate, i: candidate["end"] > reached[i]
            ),
        )

    found = concat(
        *(
            detector.candidates(null_to_empty("text"), rank)
            for rank, detector in enumerate(detectors)
        )
    )
    candidates = inline(let(sort_array(found), without_overlaps))
    return docs.select("doc_id", col(path).alias("path"), candidates).drop("rank")


def fit(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    max_findings: int = MAX_FINDINGS,
    trees: int = 40,
    depth: int = 10,
) -> SecretModel:
    """Train on candidates (`value`, `before`, `after`, `path`) with the boolean label `is_secret`.

    At most `max_findings` are used, drawn by their hash, and unlabelled ones are ignored. The most frequent words
    outside true secrets extend the given `dictionary`. Without any finding, every candidate counts as a secret.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled = findings.select(*columns).filter("is_secret IS NOT NULL")
    sample = materialize(
        labelled.orderBy(xxhash64(*columns)).limit(max_findings), "findings"
    )
    share = sample.agg(avg(col("is_secret").cast("int"))).first()[0]
    if share is None:
        return SecretModel(Features((), (), ()), "1D")

    def leading(words: Column, weight: Column, count: int) -> list[str]:
        uses = sample.select(
            explode(array_distinct(words)).alias("word"), weight.alias("weight")
        )
        ranked = (
            uses.groupBy("word")
            .agg(F.abs(F.sum("weight")).alias("weight"))
            .orderBy(desc("weight"), "word")
        )
        return [row.word for row in ranked.limit(count).collect()]

    prose = _extract_words(
        concat_ws(" ", "before", when(~col("is_secret"), col("value")), "after")
    )
    # Summed over a word's findings, this tells how far their labels are from the average.
    telling = col("is_secret").cast("int") - lit(share).cast("decimal(7, 6)")
    features = Features(
        dictionary=sorted(
            {*map(str.lower, dictionary), *leading(prose, lit(1), _DICTIONARY_WORDS)}
        ),
        neighbour_words=leading(_extract_context_words(), telling, _CONTEXT_WORDS),
        path_words=leading(_extract_words("path"), telling, _PATH_WORDS),
    )
    examples = sample.select(
        features.of_candidate().alias("features"), col("is_secret").alias("label")
    )
    return SecretModel(
        features, fit_forest(materialize(examples, "examples"), trees, depth)
    )


def scan(
    docs: DataFrame,
    model: SecretModel,
    min_probability: float = MIN_PROBABILITY,
    detectors: Sequence[Detector] = DETECTORS,
    path: str = "path",
) -> DataFrame:
    """The candidates of `propose` with the forest's `probability`, and `is_secret` from `min_probability` on.

    So that the result does not spread the secrets, it holds a `value_sha256` instead of the value and its context.
    """
    featured = find_secret_candidates(docs, detectors, path).withColumn(
        "features", evaluate_once(model.features.of_candidate())
    )
    return featured.withColumn("probability", expr(model.forest)).select(
        "doc_id",
        "path",
        "kind",
        "start",
        "end",
        sha2("value", 256).alias("value_sha256"),
        "probability",
        (col("probability") >= min_probability).alias("is_secret"),
    )


def _char_transition_features(value: Column) -> list[Column]:
    """Per character, how often the next one is of each other kind, the same again, or the next in the alphabet."""
    changes = (
        "[a-z](?=[a-z])",
        "[A-Z](?=[A-Z])",
        "[0-9](?=[0-9])",
        "[a-z](?=[A-Z])|[A-Z](?=[a-z])",
        "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
        "[A-Za-z0-9](?=[^A-Za-z0-9])",
        r"(.)(?=\1)",
    )
    ascending = let(
        transform(split(value, ""), lambda character: F.ascii(character)),
        lambda codes: size(
            F.filter(codes, lambda code, i: get(codes, i + 1) == code + 1)
        ),
    )
    counts = [*(regexp_count(value, lit(change)) for change in changes), ascending]
    return [safe_divide(count, length(value)) for count in counts]


def _extract_words(text: Column | str) -> Column:
    return extract_all_matches(lower(null_to_empty(text)), _WORD)


def _extract_context_words() -> Column:
    return _extract_words(concat_ws(" ", "before", "after"))


def _multi_hot_encode(present: Column, listed: Sequence[str]) -> Column:
    wanted = lit(list(listed)).cast("array<string>")
    return let(
        present,
        lambda words: transform(
            wanted, lambda word: array_contains(words, word).cast("double")
        ),
    )
