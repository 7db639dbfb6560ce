"""Predefined corpus jobs over a folder with ``documents``, ``benchmark`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.byte_pairs import get_vocabulary_path
from reelmart.llm.decontamination import build_contamination_report
from reelmart.llm.language_id import fit_language_model, predict_languages
from reelmart.llm.main_text import extract_main_text
from reelmart.llm.mentions import KINDS
from reelmart.llm.near_duplicates import cluster_near_duplicates
from reelmart.llm.packing import build_packing_plan
from reelmart.llm.personal_data import find_personal_data
from reelmart.llm.quality import BASE_RULES, assess_quality, plan_cascade
from reelmart.llm.secret_scan import scan_secrets, fit_synthetic_forest
from reelmart.llm.token_counts import count_tokens, load_vocabulary
from reelmart.runtime.session import configure

PACKING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return configure(spark).read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near duplicates, flagging documents represented by one with a lower id."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def plan_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document's tokens to positions in training sequences of at most 1024 tokens."""
    return build_packing_plan(
        read_table(spark, folder, "documents"), get_vocabulary_path(PACKING_VOCABULARY)
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = predict_languages(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count words and greedily matched subword tokens per document, to size a training budget."""
    vocabulary = load_vocabulary(get_vocabulary_path(COUNTING_VOCABULARY))
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)


def report_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items, and its closest match."""
    docs, benchmark = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def assess_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's measures, whether it is too short or repetitive, and if it is kept."""
    docs = read_table(spark, folder, "documents")
    assessments = assess_quality(docs, plan_cascade(docs), REPORTED_MEASURES)
    base_failed = F.greatest(*(rule.rejects(F.col) for rule in BASE_RULES)).alias(
        "base_failed"
    )
    return assessments.select("doc_id", *REPORTED_MEASURES, base_failed, "kept")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's article text, removing boilerplate."""
    return extract_main_text(read_table(spark, folder, "pages"))


def report_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule-based spans, plus all spans."""

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.format_string("%s:%s:%s", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_seeds(kind: str) -> Column:
        return F.size(F.filter(seeds, lambda span: span["kind"] == kind)).cast("long")

    seeds = F.filter("spans", lambda span: span["is_seed"])
    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_seeds(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def report_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each candidate secret with the forest's prediction and a digest instead of its value."""
    docs = read_table(spark, folder, "documents")
    findings = scan_secrets(docs, fit_synthetic_forest(docs), path="source")
    digest = F.sha2("value", 256).alias("value_sha256")
    return findings.select("doc_id", "start", "end", "score", "is_secret", digest)
