"""Judge texts by a table of thresholds that is compiled into one projection of built-in functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cupel.llm.columns import (
    WORD,
    extract_all_matches,
    index_array,
    let,
    null_to_empty,
    safe_divide,
)

REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with".split(),
    "de": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "es": "a al como con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "à au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}


@dataclass(frozen=True)
class Threshold:
    """A text of at least `from_words` words fails if the count `measure`, divided by `per`, is out of bounds."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def broken(self, counts: Column) -> Column:
        value = (
            counts[self.measure]
            if self.per is None
            else safe_divide(counts[self.measure], counts[self.per])
        )
        too_low = lit(False) if self.at_least is None else value < self.at_least
        too_high = lit(False) if self.at_most is None else value > self.at_most
        return (
            counts[self.measure].isNotNull()
            & (counts["n_words"] >= self.from_words)
            & (too_low | too_high)
        )


PROSE_THRESHOLDS = (
    Threshold("too_short", "n_words", at_least=10),
    Threshold("repeated_passages", "n_repeat_words", per="n_words", at_most=0.2),
    Threshold(
        "word_length", "word_chars", per="n_words", at_least=2, at_most=12, from_words=1
    ),
    Threshold("symbols", "n_symbols", per="n_words", at_most=0.1),
    Threshold(
        "few_stop_words", "n_stop_words", per="n_words", at_least=0.04, from_words=50
    ),
    Threshold("shouting", "n_capital_words", per="n_words", at_most=0.5),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Threshold("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def with_quality_result(
    docs: DataFrame, thresholds: Sequence[Threshold] = PROSE_THRESHOLDS
) -> DataFrame:
    """Add the `verdict` on `text` and `lang` as the struct `quality`. Each row is judged alone, so repeats stay."""
    return docs.withColumn("quality", evaluate_thresholds("text", "lang", thresholds))


def filter_by_quality_rules(
    docs: DataFrame, thresholds: Sequence[Threshold] = PROSE_THRESHOLDS
) -> DataFrame:
    """The rows that break no threshold, with all their columns."""
    return docs.filter(
        coalesce(evaluate_thresholds("text", "lang", thresholds)["kept"], lit(False))
    )


def evaluate_thresholds(
    text: str,
    lang: str,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> Column:
    """A struct of the counts of `text_counts`, the names of the `failed_rules`, and `kept`.

    A null or empty text has no words. A value right at a bound passes.
    """

    def judged(counts: Column) -> Column:
        broken = array(
            *(when(rule.broken(counts), rule.name) for rule in thresholds)
        ).cast("array<string>")
        return let(
            array_compact(broken),
            lambda failed: counts.withField("failed_rules", failed).withField(
                "kept", size(failed) == 0
            ),
        )

    return let(text_counts(null_to_empty(text), col(lang), stop_words), judged)


def text_counts(
    text: Column, lang: Column, stop_words: Mapping[str, Sequence[str]]
) -> Column:
    """A struct of everything that a threshold can measure.

    Only lines with a word count. `n_stop_words` is null, which breaks no rule, if `lang` is null or has no list.
    """

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": _stop_word_count(words, lang, stop_words),
            "n_capital_words": regexp_count(text, lit(r"\p{Lu}{2,}")),
            "n_repeat_words": _repeated_word_count(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: left(ltrim(line), lit(1)).isin(*"-*•"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    filled_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        extract_all_matches(text, WORD),
        lambda words: let(filled_lines, lambda lines: count(words, lines)),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _stop_word_count(
    words: Column, lang: Column, stop_words: Mapping[str, Sequence[str]]
) -> Column:
    def among(listed: Sequence[str]) -> Column:
        spellings = [*listed, *(word.capitalize() for word in listed)]
        return size(F.filter(words, lambda word: word.isin(spellings)))

    counts = (
        when(lang == language, among(listed)) for language, listed in stop_words.items()
    )
    return coalesce(*counts, lit(None))


def _repeated_word_count(words: Column) -> Column:
    """The words that lie in a window which occurs twice. Sorting the windows puts equal ones side by side."""

    def repeated_starts(windows: Column) -> Column:
        numbered = transform(
            windows,
            lambda window, start: struct(window.alias("words"), start.alias("start")),
        )
        twice = let(
            sort_array(numbered),
            lambda ordered: F.filter(
                ordered,
                lambda window, i: window["words"].isin(
                    get(ordered, i - 1)["words"], get(ordered, i + 1)["words"]
                ),
            ),
        )
        return sort_array(twice["start"])

    def covered(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_words, lit(0), lambda total, more: total + more)

    return let(
        transform(
            index_array(size(words) - REPEAT_WINDOW + 1),
            lambda start: concat_ws(
                " ", *(words[start + step] for step in range(REPEAT_WINDOW))
            ),
        ),
        lambda windows: when(
            size(array_distinct(windows)) == size(windows), 0
        ).otherwise(let(repeated_starts(windows), covered)),
    )
