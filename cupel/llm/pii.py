"""Find and mask personal data, with built-in functions only.

A regular expression proposes a span, a validator such as a checksum confirms it, and the words around it
raise or lower its score. Everything happens within the row, so nothing is shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    greatest,
    least,
    left,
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
    transform,
    upper,
    when,
)

from cupel.llm.columns import (
    let,
    find_match_spans,
    contains_any_word,
    null_to_empty,
    accumulate_array,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.1

# Words that announce a number which is not personal.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "sku",
    "tracking",
    "version",
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def has_digit_count(fewest: int, most: int) -> Callable[[Column], Column]:
    return lambda value: length(_extract_digits(value)).between(fewest, most)


def matches_pattern(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def passes_luhn(value: Column) -> Column:
    """The check digit of payment cards: with every second digit from the right doubled, the digits sum to tens."""
    digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    weighted = transform(digits, lambda digit, place: digit * (place % 2 + 1))
    total = aggregate(
        weighted,
        lit(0),
        lambda total, term: total + when(term > 9, term - 9).otherwise(term),
    )
    return total % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """The check of an IBAN: with its first four characters moved to the end and A as 10, it leaves 1 by 97."""
    compact = replace(value, lit(" "))
    characters = split(concat(substr(compact, lit(5)), left(compact, lit(4))), "")
    numbers = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    rest = aggregate(
        numbers,
        lit(0),
        lambda rest, n: (rest * when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return length(compact).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    A match of `pattern` that passes all `validators`, in order, starts with `score`; one of the `context` words
    nearby adds to it. A text without the literal `marker` cannot match and is not searched.
    """

    kind: str
    pattern: str
    score: float
    validators: Sequence[Callable[[Column], Column]] = ()
    context: Sequence[str] = ()
    marker: str = ""

    def spans(self, text: Column) -> Column:
        proposed = find_match_spans(
            when(text.contains(self.marker), text).otherwise(""),
            self.pattern,
            CONTEXT_CHARS,
        )
        return transform(
            F.filter(proposed, lambda match: self._confirmed(match["value"])),
            lambda match: struct(
                lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                self._scored(concat_ws(" ", match["before"], match["after"])).alias(
                    "score"
                ),
            ),
        )

    def _confirmed(self, value: Column) -> Column:
        verdict = lit(True)
        for validator in reversed(self.validators):
            verdict = when(validator(value), verdict).otherwise(False)
        return verdict

    def _scored(self, nearby: Column) -> Column:
        support = when(
            contains_any_word(nearby, self.context), CONTEXT_BOOST
        ).otherwise(0.0)
        doubt = when(
            contains_any_word(nearby, NEGATIVE_CONTEXT_WORDS), CONTEXT_PENALTY
        ).otherwise(0.0)
        return F.round(least(self.score + support, lit(1.0)) - doubt, 2)


_IPV4_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CARD_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "kreditkarte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "móvil",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# The look-behinds and possessive quantifiers keep a search linear, and off the stack, on very long runs.
# These four kinds score so high that no context puts them below `MIN_SCORE`.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        context=("contact", "correo", "courriel", "email", "mail"),
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.6,
        validators=(
            matches_pattern(rf"{_IPV4_OCTET_PATTERN}(?:\.{_IPV4_OCTET_PATTERN}){{3}}"),
        ),
        context=("address", "client", "host", "ip", "login"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        validators=(has_digit_count(16, 19), passes_luhn),
        context=_CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        validators=(has_digit_count(8, 15),),
        context=_PHONE_WORDS,
        marker="+",
    ),
)
# The last three kinds look like many other numbers, so they reach `MIN_SCORE` only with a context word.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)(?!\w)",
        score=0.8,
        validators=(passes_mod_97,),
        context=("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "short_card",
        r"[3-6](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,14}(?![ -]?[0-9])",
        score=0.35,
        validators=(passes_luhn,),
        context=_CARD_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"[(0-9](?<![0-9+].)(?<![0-9][ .-].)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![ .-]?[0-9])",
        score=0.3,
        validators=(has_digit_count(9, 12),),
        context=_PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        score=0.3,
        validators=(matches_pattern("(?!000|666|9)...-(?!00)..-(?!0000)...."),),
        context=("social security", "ssn"),
        marker="-",
    ),
)


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The spans (`kind`, `start`, `end`, `score`) of a text, in the order of the recognizers and then by start.

    Positions are code points from 0, the end exclusive. Spans of one kind never overlap; those of different
    kinds may. A null or empty text has none.
    """
    spans = concat(
        *(recognizer.spans(null_to_empty(text)) for recognizer in recognizers)
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def mask_spans(text: Column, spans: Column) -> Column:
    """`text` with each span replaced by its kind, as in `[EMAIL]`. Overlapping spans share the first one's mask."""

    def rewrite(characters: Column, ordered: Column, reached: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return concat_ws("", F.slice(characters, start + 1, end - start))

        pieces = transform(
            ordered,
            lambda span, i: when(
                span["start"] >= reached[i],
                concat(
                    between(reached[i], span["start"]),
                    lit("["),
                    upper(span["kind"]),
                    lit("]"),
                ),
            ),
        )
        return concat_ws("", pieces, between(element_at(reached, -1), size(characters)))

    def mask(ordered: Column) -> Column:
        return let(
            split(text, ""),
            lambda characters: let(
                accumulate_array(ordered["end"], greatest),
                lambda reached: rewrite(characters, ordered, reached),
            ),
        )

    order = ("start", "end", "kind")
    by_position = transform(
        spans, lambda span: struct(*(span[name].alias(name) for name in order))
    )
    return let(
        sort_array(by_position),
        lambda ordered: when(size(ordered) > 0, mask(ordered)).otherwise(text),
    )


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Add `personal_spans` as the column `pii` to every row, repeated ones included."""
    return docs.withColumn("pii", find_pii_spans(text, recognizers, min_score))


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Mask the personal data in the column `text` of every row. A null text stays null."""
    return docs.withColumn(
        text, mask_spans(col(text), find_pii_spans(text, recognizers, min_score))
    )
