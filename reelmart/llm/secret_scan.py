"""Credential detection and redaction using only built-in expressions.

A broad regex finds candidates, and a random forest filters out the false positives. Spark ML
trains the forest on labelled findings. Its trees are then compiled to SQL, so each text is
scanned, classified and redacted within its own row.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.expressions import let
from reelmart.llm.secret_examples import generate_synthetic_findings
from reelmart.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    CANDIDATE_PREFILTER_PATTERN,
    find_common_words,
    feature_sql,
)
from reelmart.runtime.scratch import materialize

NUM_TREES = 15
TREE_DEPTH = 9
TRAINING_ROWS = 50_000
MIN_SECRET_SCORE = 0.5
REDACTION = "[REDACTED]"

_FINDING_FIELDS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class SecretForest:
    """The feature dictionary and one SQL expression per tree, mapping ``features`` to 0 or 1."""

    dictionary: Sequence[str]
    trees: Sequence[str]

    def scores(self, findings_col: str) -> Column:
        """Score each finding in an array column by the fraction of trees that predict a secret."""
        features = (
            f"transform({findings_col}, finding -> {feature_sql(self.dictionary)})"
        )
        vote_fraction = f"({' + '.join(self.trees)}) / {len(self.trees)}"
        return F.expr(f"transform({features}, features -> {vote_fraction})")


def _tree_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a Spark ML tree's debug string to a SQL expression."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\d)", line):
        return leaf[1]
    feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_sql(lines)
    _ = next(lines)
    right_sql = _tree_sql(lines)
    return f"if(features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"


def fit_secret_forest(
    labelled_findings: DataFrame,
    dictionary: Sequence[str],
    training_rows: int = TRAINING_ROWS,
) -> SecretForest:
    """Train a forest on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    At most ``training_rows`` rows are sampled by hash. Null strings are treated as empty, and
    unlabelled rows are dropped. If there is only one class, every candidate gets that label; if
    there are no labels, every candidate is classified as a secret.
    """
    if not all(word.isalnum() for word in dictionary):
        raise ValueError("dictionary words must consist of letters and digits")
    finding = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in _FINDING_FIELDS)
    )
    label = F.col("is_secret").cast("double")
    rows = labelled_findings.select(finding.alias("finding"), label.alias("label"))
    sample = rows.dropna().orderBy(F.xxhash64("finding", "label")).limit(training_rows)
    features = array_to_vector(F.expr(feature_sql(dictionary))).alias("features")
    examples = materialize(sample.select(features, "label"), "findings")
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return SecretForest(dictionary, ["0" if max_label == 0 else "1"])
    forest = RandomForestClassifier(
        numTrees=NUM_TREES, maxDepth=TREE_DEPTH, featureSubsetStrategy="0.5", seed=0
    ).fit(examples)
    trees = [
        _tree_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    ]
    return SecretForest(dictionary, trees)


def fit_synthetic_forest(docs: DataFrame) -> SecretForest:
    """Train a forest for an unlabelled corpus, using its common words and synthetic findings."""
    dictionary = find_common_words(docs)
    examples = materialize(
        generate_synthetic_findings(docs.sparkSession, dictionary), "examples"
    )
    return fit_secret_forest(examples, dictionary)


def _score_candidates(
    docs: DataFrame, passthrough_col: Column, forest: SecretForest, path: str | None
) -> DataFrame:
    """Return each row's ``findings``, their ``scores``, and the text around them (``gaps``)."""
    text = F.col("text")
    doc_path = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")

    def build_findings(split_text: Column) -> Column:
        gaps = split_text["gaps"]
        values = split_text["values"]

        def build_finding(value: Column, index: Column) -> Column:
            # Include the previous candidate, which may be a long variable name for this value.
            prefix = F.concat_ws("", F.get(values, index - 1), gaps[index])
            before = F.right(prefix, F.lit(CONTEXT_CHARS))
            after = F.left(gaps[index + 1], F.lit(CONTEXT_CHARS))
            fields = zip((value, before, after, doc_path), _FINDING_FIELDS)
            return F.struct(*(field.alias(name) for field, name in fields))

        return F.struct(
            gaps.alias("gaps"), F.transform(values, build_finding).alias("findings")
        )

    values = F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0).alias("values")
    split_text = F.struct(F.split(text, CANDIDATE_PATTERN).alias("gaps"), values)
    parts = F.when(
        text.rlike(CANDIDATE_PREFILTER_PATTERN),
        F.array(let(split_text, build_findings)),
    )
    candidates = docs.select(passthrough_col, F.inline_outer(parts))
    return candidates.withColumn("scores", forest.scores("findings"))


def scan_secrets(
    docs: DataFrame, forest: SecretForest, path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end``, ``score`` and ``is_secret`` for each candidate.

    Offsets are in code points. The four finding fields are included so that reviewed rows can be
    used for retraining. ``path`` names the column holding the document's source. Null or empty text
    has no candidates, and candidates from duplicate rows are deduplicated.
    """
    key = F.xxhash64("doc_id", "text", *([path] if path else [])).alias("key")
    scored_docs = _score_candidates(
        docs, F.struct("doc_id", key).alias("doc"), forest, path
    )
    gap_lengths = F.transform("gaps", lambda gap: F.length(gap)).alias("gap")
    entries = F.arrays_zip("findings", "scores", gap_lengths)
    rows = scored_docs.select(
        "doc.*", F.posexplode_outer(entries).alias("number", "entry")
    )
    rows = rows.selectExpr(
        "doc_id",
        "key",
        "number",
        "entry.gap",
        "entry.scores AS score",
        "entry.findings.*",
    )
    rows = rows.filter("value IS NOT NULL").distinct()
    end = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("key").orderBy("number")
    )
    return rows.select(
        "doc_id",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        "score",
        (F.col("score") >= MIN_SECRET_SCORE).alias("is_secret"),
        *_FINDING_FIELDS,
    )


def redact_secrets(
    docs: DataFrame, forest: SecretForest, path: str | None = None
) -> DataFrame:
    """Redact each secret in ``text`` without a shuffle, preserving all rows and null text."""
    scored_docs = _score_candidates(docs, F.struct("*").alias("row"), forest, path)

    def redact_if_secret(value: Column, score: Column) -> Column:
        return F.when(score >= MIN_SECRET_SCORE, REDACTION).otherwise(value)

    values = F.zip_with("findings.value", "scores", redact_if_secret)
    segments = F.zip_with(
        "gaps", values, lambda gap, value: F.concat_ws("", gap, value)
    )
    redacted_text = F.coalesce(F.array_join(segments, ""), "row.text")
    return scored_docs.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
