"""Document quality rules, evaluated as a short-circuit cascade of built-in expressions.

Rules are profiled on a sample to measure their run time and which documents they reject. They are
then ordered by rejections per unit cost among the documents that pass earlier rules, as in Babu et
al., "Adaptive ordering of pipelined stream filters" (2004). The order affects only how early a
document is rejected and which rule is reported, never whether it is rejected.

A word is a run of characters other than ASCII whitespace.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.expressions import let

SAMPLE_ROWS = 2000

_SPACE = r"\x20\x09-\x0D"


def _split_words(text: Column) -> Column:
    words = F.array_remove(F.split(text, f"[{_SPACE}]+"), "")
    return F.struct(text.alias("text"), words.alias("words"))


def _non_blank_lines(doc: Column) -> Column:
    return F.filter(F.split(doc["text"], "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))


def _count_duplicate_lines(doc: Column) -> Column:
    return let(
        _non_blank_lines(doc),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _count_repeated_words(doc: Column) -> Column:
    """Count the words covered by duplicate trigrams, which are found by sorting their hashes."""
    words = doc["words"]

    def hash_trigram(word: Column, position: Column) -> Column:
        key = F.xxhash64(word, words[position + 1], words[position + 2])
        return F.struct(key.alias("key"), position.alias("place"))

    def find_duplicate_positions(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            previous = F.get(trigrams, index - 1)
            following = F.get(trigrams, index + 1)
            return (trigram["key"] == previous["key"]) | (
                trigram["key"] == following["key"]
            )

        return F.sort_array(F.filter(trigrams, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        def count_new_words(position: Column, index: Column) -> Column:
            return F.least(F.lit(3), position - F.get(positions, index - 1))

        return F.aggregate(
            F.transform(positions, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(
        let(
            F.sort_array(F.transform(start_words, hash_trigram)),
            find_duplicate_positions,
        ),
        count_covered_words,
    )


def _count_word_chars(doc: Column) -> Column:
    return F.length(F.array_join(doc["words"], ""))


def _make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda doc: F.regexp_count(doc["text"], F.lit(pattern))


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda doc: F.size(doc["words"]),
    "word_chars": _count_word_chars,
    "n_symbols": _make_match_counter("[#*$%&|<>]"),
    "n_lines": lambda doc: F.size(_non_blank_lines(doc)),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
    "n_letter_words": _make_match_counter(rf"\p{{L}}[^{_SPACE}]*+"),
    "n_capital_runs": _make_match_counter(r"\p{Lu}{2,}+"),
}

Measure = Callable[[str], Column]


@dataclass(frozen=True)
class QualityRule:
    """A named filter. ``rejects`` takes a function that looks up a document's ``MEASURES`` by name."""

    name: str
    rejects: Callable[[Measure], Column]


def _is_out_of_range(ratio: Column, low: float, high: float) -> Column:
    return let(ratio, lambda value: ~value.between(low, high))


BASE_RULES = (
    QualityRule("too_short", lambda measure: measure("n_words") < 50),
    QualityRule(
        "repetitive",
        lambda measure: 100 * measure("n_repeat_words") > 50 * measure("n_words"),
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "symbols", lambda measure: 10 * measure("n_symbols") > measure("n_words")
    ),
    QualityRule(
        "duplicate_lines",
        lambda measure: 2 * measure("n_dup_lines") > measure("n_lines"),
    ),
    QualityRule(
        "word_length",
        lambda measure: _is_out_of_range(
            F.try_divide(measure("word_chars"), measure("n_words")), 2, 12
        ),
    ),
    QualityRule(
        "few_letters",
        lambda measure: 10 * measure("n_letter_words") < 6 * measure("n_words"),
    ),
    QualityRule(
        "shouting", lambda measure: 2 * measure("n_capital_runs") > measure("n_words")
    ),
)


@dataclass(frozen=True)
class ProfileResult:
    """Count, rule results and total nanoseconds per rule for sampled documents with equal results."""

    documents: int
    rejects: Sequence[bool]
    costs: Sequence[int]


def _with_document(
    body: Callable[[Measure], Column], precomputed: Sequence[str] = ()
) -> Column:
    """Split the text once. ``precomputed`` measures are evaluated once, the rest on demand."""

    def bind_document(doc: Column) -> Column:
        def compute_measure(name: str) -> Column:
            return MEASURES[name](doc).cast("long")

        def bind_measures(values: Column) -> Column:
            return body(
                lambda name: (
                    values[name] if name in precomputed else compute_measure(name)
                )
            )

        return let(
            F.struct(*(compute_measure(name).alias(name) for name in precomputed)),
            bind_measures,
        )

    return let(_split_words(F.coalesce(F.col("text"), F.lit(""))), bind_document)


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int
) -> list[ProfileResult]:
    """Run and time every rule on about ``sample_rows`` documents."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))

    def profile_document(measure: Measure) -> Column:
        def time_rule(rule: QualityRule) -> Column:
            start, end = (
                F.expr("bigint(reflect('java.lang.System', 'nanoTime'))") for _ in "se"
            )
            is_rejected = F.coalesce(rule.rejects(measure), F.lit(False))
            return F.struct(
                start.alias("start"), is_rejected.alias("rejects"), end.alias("end")
            )

        return F.array(*map(time_rule, rules))

    runs = (
        docs.select("text")
        .sample(fraction, seed=0)
        .select(_with_document(profile_document).alias("runs"))
    )
    costs = (
        F.expr(f"sum(runs[{index}].end - runs[{index}].start)")
        for index in range(len(rules))
    )
    results = runs.groupBy("runs.rejects").agg(F.count("*"), F.array(*costs)).collect()
    return [
        ProfileResult(doc_count, rejects, costs)
        for rejects, doc_count, costs in results
    ]


def order_rules(
    rules: Sequence[QualityRule], results: Sequence[ProfileResult]
) -> list[QualityRule]:
    """Order rules greedily by rejections per unit cost on the remaining sample.

    Ties go to the cheaper rule.
    """

    def score_rule(index: int) -> tuple[float, int]:
        cost = 1 + sum(result.costs[index] for result in results)
        return (
            sum(result.documents * result.rejects[index] for result in results) / cost,
            -cost,
        )

    order = []
    while remaining := [index for index in range(len(rules)) if index not in order]:
        order.append(max(remaining, key=score_rule))
        results = [result for result in results if not result.rejects[order[-1]]]
    return [rules[index] for index in order]


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[QualityRule]:
    """Profile the rules on a sample of ``docs`` and order them to reduce filtering cost."""
    return order_rules(rules, profile_rules(docs, rules, sample_rows)) if rules else []


def _first_rejection(cascade: Sequence[QualityRule], measure: Measure) -> Column:
    rejections = (F.when(rule.rejects(measure), rule.name) for rule in cascade)
    return F.coalesce(*rejections, F.lit(None).cast("string"))


def assess_quality(
    docs: DataFrame, cascade: Sequence[QualityRule], measures: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, the requested ``measures``, ``kept`` and ``rejected_by``.

    Each row is evaluated independently on its full text, so duplicates get identical results and
    no shuffle is needed. Null or empty text has 0 for every measure and counts as too short.
    """

    def build_report(measure: Measure) -> Column:
        measure_cols = (measure(name).alias(name) for name in measures)
        return F.struct(
            *measure_cols, _first_rejection(cascade, measure).alias("rejected_by")
        )

    rows = docs.select(
        "doc_id", F.inline(F.array(_with_document(build_report, measures)))
    )
    return rows.select(
        "doc_id", *measures, F.isnull("rejected_by").alias("kept"), "rejected_by"
    )


def drop_low_quality(docs: DataFrame, cascade: Sequence[QualityRule]) -> DataFrame:
    """Return the rows that pass every rule, short-circuiting on a row's first rejection."""
    return docs.filter(
        _with_document(lambda measure: _first_rejection(cascade, measure)).isNull()
    )
