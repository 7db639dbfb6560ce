"""Language identification from TF-IDF character n-grams, with calibrated scores."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.llm.ftrl import Ftrl, fit_temperature, log_softmax
from reelmart.llm.text import (
    iter_chunks,
    to_lowercase_code_points,
    select_id_and_text,
    is_mark,
    sanitize_text,
)
from reelmart.runtime.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_SIZE = 3
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS
# With NUM_FEATURES fixed, this limits the broadcast weights to 64 MiB.
MAX_LANGUAGES = 256
SAMPLE_ROWS = 8000
CALIBRATION_SHARE = 5

Batches = Iterable[pa.RecordBatch]


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format; text *i* has the entries ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        is_nonempty = np.diff(self.bounds) > 0
        sums = np.zeros(len(is_nonempty), terms.dtype)
        sums[is_nonempty] = np.add.reduceat(terms, self.bounds[:-1][is_nonempty])
        return sums


def _is_letter_or_mark(character: str) -> bool:
    return character.isalpha() or is_mark(character)


def count_ngrams(texts: Sequence[str]) -> SparseVectors:
    """Count the hashed character n-grams in each text of a chunk.

    N-grams are lowercased and do not span words. A word boundary counts as one character.
    """
    code_points, starts = to_lowercase_code_points(texts, _is_letter_or_mark)
    code_points = np.append(code_points, np.zeros(MAX_NGRAM_SIZE, np.uint64)).astype(
        np.uint32
    )
    letter_indices = np.flatnonzero(code_points)
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    letter_row_keys = np.repeat(
        row_keys[:-1], np.diff(np.searchsorted(letter_indices, starts))
    )
    keys = []
    hashes = np.zeros(len(letter_indices), np.uint32)
    # Extend the n-gram around each letter, alternating between left and right.
    for offset in sorted(
        range(-(MAX_NGRAM_SIZE // 2), (MAX_NGRAM_SIZE + 1) // 2), key=abs
    ):
        hashes = (
            hashes ^ hashes >> 15 ^ code_points[letter_indices + offset]
        ) * np.uint32(0x9E3779B1)
        keys.append(letter_row_keys | hashes >> 32 - FEATURE_BITS)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return SparseVectors(
        (keys & NUM_FEATURES - 1).astype(np.intp),
        counts,
        np.searchsorted(keys, row_keys),
    )


def tf_idf(texts: Sequence[str], idf: np.ndarray) -> SparseVectors:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency scaling."""
    ngrams = count_ngrams(texts)
    values = (1 + np.log(ngrams.values.astype(np.float32))) * idf[ngrams.features]
    norms = np.sqrt(ngrams.row_sums(values**2)).clip(min=1e-9)
    return ngrams._replace(values=values / np.repeat(norms, np.diff(ngrams.bounds)))


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """``weights`` has a row per language and, like ``idf``, a column per hashed n-gram."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, vectors: SparseVectors) -> np.ndarray:
        terms = (weights[vectors.features] * vectors.values for weights in self.weights)
        return np.stack([*map(vectors.row_sums, terms)], axis=1).astype(np.float64)


_UNTRAINED_MODEL = LanguageModel(
    (), np.zeros(NUM_FEATURES, np.float32), np.zeros((0, NUM_FEATURES), np.float32)
)


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write a model to a new directory as a Parquet table with one row per language."""
    num_languages = len(model.languages)
    vector_type = pa.list_(pa.float32())
    columns = {
        "lang": pa.array(model.languages, pa.string()),
        "weights": pa.array([*model.weights], vector_type),
        "idf": pa.array([model.idf] * num_languages, vector_type),
        "temperature": pa.array([model.temperature] * num_languages, pa.float64()),
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    table = spark.read.parquet(path).toArrow().sort_by("lang")
    if not len(table):
        return _UNTRAINED_MODEL
    return LanguageModel(
        languages=tuple(table["lang"].to_pylist()),
        idf=table["idf"][0].values.to_numpy(),
        weights=np.stack(table["weights"].to_numpy()),
        temperature=table["temperature"][0].as_py(),
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _compute_idf(labelled: DataFrame, num_docs: int) -> np.ndarray:
    """Compute IDF over all labelled texts. Unseen n-grams are uninformative and get weight 0."""

    def count_doc_freqs(batches: Batches) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for chunk in iter_chunks(batches):
            doc_freqs += np.bincount(
                count_ngrams(chunk["text"].to_pylist()).features, minlength=NUM_FEATURES
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    features, doc_freqs = map(
        np.asarray, partial_counts.groupBy("feature").sum("texts").toArrow().columns
    )
    idf = np.zeros(NUM_FEATURES, np.float32)
    idf[features] = 1 + np.log((1 + num_docs) / (1 + doc_freqs))
    return idf


def _stratified_sample(
    labelled: DataFrame, lang_counts: dict[str, int], idf: np.ndarray, sample_rows: int
) -> DataFrame:
    """Sample distinct texts by hash, with an equal quota per language, and vectorize them."""
    quota = max(1, sample_rows // len(lang_counts))
    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")).cast("int") - 1
    fractions = F.lit([min(1.0, quota / count) for count in lang_counts.values()])
    sampled = labelled.select(
        "text", label.alias("label"), F.xxhash64("text", "lang").alias("draw")
    )
    sampled = sampled.filter(
        F.pmod("draw", F.lit(2**40)) < fractions[F.col("label")] * 2**40
    )

    def vectorize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            features, values, bounds = tf_idf(chunk["text"].to_pylist(), idf)
            list_arrays = (
                pa.ListArray.from_arrays(bounds, flat) for flat in (features, values)
            )
            columns = [chunk["label"], chunk["draw"], *list_arrays]
            yield pa.record_batch(
                columns, names=["label", "draw", "features", "values"]
            )

    schema = "label int, draw long, features array<long>, values array<float>"
    vectors = sampled.mapInArrow(vectorize, schema).dropDuplicates(["label", "draw"])
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("draw"))
    )
    return vectors.withColumn("number", row_number).filter(F.col("number") <= quota)


def _calibrate(model: LanguageModel, holdout: DataFrame) -> LanguageModel:
    def compute_logits(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bounds = np.cumsum([0, *batch["features"].value_lengths().to_numpy()])
            flat_arrays = (
                batch[name].flatten().to_numpy() for name in ("features", "values")
            )
            logits = model.logits(SparseVectors(*flat_arrays, bounds))
            yield pa.record_batch({"label": batch["label"], "logits": [*logits]})

    rows = holdout.mapInArrow(
        compute_logits, "label int, logits array<double>"
    ).collect()
    logits = np.reshape([row.logits for row in rows], (len(rows), len(model.languages)))
    labels = np.array([row.label for row in rows])
    return replace(model, temperature=fit_temperature(logits, labels))


def fit_language_model(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, trainer: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. The classifier is fitted on a stratified
    sample of at most ``sample_rows`` full texts, with an equal quota of at least one row per
    language. Every fifth sampled row is held out for temperature scaling.
    """
    labelled = docs.select(sanitize_text(), "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return _UNTRAINED_MODEL
    idf = _compute_idf(labelled, sum(lang_counts.values()))
    sample = materialize(
        _stratified_sample(labelled, lang_counts, idf, sample_rows), "language-sample"
    )
    is_holdout = F.col("number") % CALIBRATION_SHARE == 0
    weights = trainer.fit(sample.filter(~is_holdout), NUM_FEATURES, len(lang_counts))
    model = LanguageModel(tuple(lang_counts), idf, np.ascontiguousarray(weights.T))
    return _calibrate(model, sample.filter(is_holdout))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language ``lang_pred`` and confidence ``score``.

    Predictions use only the text. The result is ``und`` with a score of 0 if the text is null or
    has no letters, or if the model is untrained. Ties go to the language that sorts first.
    """
    texts = select_id_and_text(docs).withColumn("has_letter", _has_letter())
    if not model.languages:
        return texts.selectExpr(
            "doc_id", f"'{UNDETERMINED_LANGUAGE}' AS lang_pred", "0D AS score"
        )

    def predict(batches: Batches) -> Iterator[pa.RecordBatch]:
        languages = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
        for chunk in iter_chunks(batches):
            logits = model.logits(tf_idf(chunk["text"].to_pylist(), model.idf))
            probs = np.exp(log_softmax(logits / model.temperature))
            has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)
            predictions = languages.take(
                np.where(has_letter, probs.argmax(axis=1), len(model.languages))
            )
            scores = probs.max(axis=1) * has_letter
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": predictions, "score": scores}
            )

    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")
