"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All
stages except the last preserve their input columns. Null text is treated as empty and rejected
by the first stage. Texts are never truncated, duplicate rows are removed in the second stage, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.byte_pairs import get_vocabulary_path
from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.near_duplicates import drop_near_duplicates
from reelmart.llm.packing import build_packing_plan
from reelmart.llm.quality import drop_low_quality, plan_cascade
from reelmart.llm.queries import PACKING_VOCABULARY, read_table
from reelmart.llm.secret_scan import REDACTION, redact_secrets, fit_synthetic_forest
from reelmart.runtime.files import Folder
from reelmart.runtime.scratch import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return drop_low_quality(docs, plan_cascade(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the redacted documents."""
    redacted_df = redact_secrets(docs, fit_synthetic_forest(docs), path="source")
    n_chars = F.when(F.col("text").contains(REDACTION), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a plan that packs all documents into sequences of at most 1024 tokens."""
    return build_packing_plan(docs, get_vocabulary_path(PACKING_VOCABULARY))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Each stage's output is published atomically under the stage name, either in scratch space or
    persistently in ``work_dir``. A rerun after a failure resumes from the first stage missing
    from ``work_dir``, so that directory must not be reused for different input.
    """
    output_dir = (
        Folder(spark, work_dir)
        if work_dir
        else create_scratch_folder(spark, "pipeline")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            output_dir.publish(name, stage(spark, docs, sf_dir).write.format("parquet"))
        docs = spark.read.parquet((output_dir / name).path)
    return docs
