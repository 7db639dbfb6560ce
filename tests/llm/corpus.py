"""Test helpers for generating synthetic text and document DataFrames."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Extra input columns whose names collide with the operators' internal column names.
CONFLICTING_COLUMNS = """row class_id words size key keys score scores spans length copy text_key findings gaps
    features value start end piece kept n_words label draw _lane _shard finding x""".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(count)
    ]


def prose(seed: int, num_words: int = 100) -> str:
    return " ".join(words(seed, num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split()
    positions = random.Random(seed).sample(range(len(tokens)), num_edits)
    for position, word in zip(positions, words(seed, num_edits)):
        tokens[position] = f"{word}z"
    return " ".join(tokens)


def documents(spark, texts, clashing: bool = False):
    """Create a documents DataFrame from (doc_id, text) pairs or plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    return with_conflicting_columns(docs_df) if clashing else docs_df


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
