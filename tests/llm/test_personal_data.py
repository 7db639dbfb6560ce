"""All addresses and numbers are synthetic test data."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.mentions import KINDS, find_mentions
from reelmart.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.corpus import documents, prose
from tests.support import as_dict, collect_rows


def passes_luhn(digits: str) -> bool:
    doubled = (
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(digits[::-1])
    )
    return sum(map(int, "".join(doubled))) % 10 == 0


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and passes_luhn(digits)
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in patterns
        for match in re.finditer(patterns[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


TEXT_FRAGMENTS = [
    *"@.+- (\n🎬²a0",
    "a@b.c",
    "1.2.3",
    "255",
    "256",
    "4111 1111 1111 1111",
    "+4930",
    "1234",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_seed_mentions_match_reference_regexes(text):
    seeds = [
        (mention.kind, mention.start, mention.end)
        for mention in find_mentions(text)
        if mention.kind
    ]
    assert sorted(seeds) == sorted(find_reference_spans(text))


def test_sample_corpus_report_includes_reference_spans(spark, small_dir):
    texts = as_dict(queries.read_table(spark, small_dir, "documents"), "doc_id", "text")
    rows = collect_rows(queries.report_personal_data(spark, small_dir))
    assert len(rows) == len(texts) and any(row[-1] for row in rows)
    for doc_id, *counts, digest, spans in rows:
        reference_spans = find_reference_spans(texts[doc_id])
        serialized = [":".join(map(str, span)) for span in reference_spans]
        assert counts == [
            [kind for kind, *_ in reference_spans].count(name) for name in KINDS
        ]
        assert digest == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        assert set(serialized) <= set(spans.split(","))


def test_learns_unseen_format_from_context_and_generalizes_by_shape(spark):
    def embed_in_prose(seed: int, phrase: str) -> str:
        return f"{prose(seed, 9)} {phrase} {prose(-seed - 1000, 9)}, and on and on on on me"

    seed_phrases = [f"ring me on +44 20 7946 0{n:03}" for n in range(20)]
    unseen = [f"ring me on 020-7946-0{n:03}" for n in range(6)] + ["020-7946-0999"]
    distractors = ["built on 2020-01-01", "order 123456", "ticket 98765"]
    distractors += ["ticket +44 20 7946 0000"] * 30
    texts = [
        embed_in_prose(n, phrase)
        for n, phrase in enumerate(seed_phrases + unseen + distractors)
    ]
    texts += ["on " * 200]
    learned = {
        (texts[doc_id][span.start : span.end], span.kind)
        for doc_id, spans in find_personal_data(documents(spark, texts)).collect()
        for span in spans
        if not span.is_seed
    }
    assert learned == {(phrase.split()[-1], "phone") for phrase in unseen}


def test_trusted_contexts_detect_whole_tokens_regardless_of_digit_count(spark):
    seed_phrases = [f"ring me on +44 20 7946 0{n:03}" for n in range(20)]
    seed_phrases += [f"write to user{n}@mail.example" for n in range(20)]
    seed_phrases += [f"10.0.0.{n} was blocked" for n in range(20)]
    unseen = [
        ("write to {}", "jane [at] example [dot] com", "email"),
        ("🎬 write to {}", "jane.doe at example dot com", "email"),
        ("write to\n{}", "janedoe", "email"),
        ("ring me on {}", "AB-123", "phone"),
        ("ring me on {}", "(017) 555-7713", "phone"),
        ("{} was blocked", "host-7", "ip"),
    ]
    distractors = [
        "ring me on Monday",
        "write to them",
        "ring me on 5 May",
        "5 of them " * 20,
    ]
    phrases = (
        seed_phrases
        + [template.format(value) for template, value, _ in unseen]
        + distractors
    )
    texts = [
        f"{prose(n, 9)} {phrase} {prose(n + 1000, 9)}"
        for n, phrase in enumerate(phrases)
    ]
    learned = [
        (texts[doc_id][span.start : span.end], span.kind)
        for doc_id, spans in find_personal_data(
            documents(spark, [*enumerate(texts)] * 2)
        ).collect()
        for span in spans
        if not span.is_seed
    ]
    assert sorted(learned) == sorted([(value, kind) for _, value, kind in unseen] * 2)


def test_edge_case_rows_are_masked_independently(spark):
    long_prefix = f"{'a' * 300_000} {'1' * 300_000} x "
    expected_by_row = {
        (1, None): None,
        (2, ""): "",
        (3, "🎬 a@b.example"): "🎬 [EMAIL]",
        (3, "x@10.0.0.1 or 10.0.0.256"): "[EMAIL] or 10.0.0.256",
        (4, f"{long_prefix}4111-1111-1111-1111"): f"{long_prefix}[CARD]",
        (None, "+1 (555) 555-0100."): "[PHONE].",
    }
    docs = documents(spark, [*expected_by_row] * 2, clashing=True)
    masked = mask_personal_data(docs)
    assert masked.dtypes == docs.dtypes
    expected = documents(
        spark, [(doc_id, text) for (doc_id, _), text in expected_by_row.items()] * 2
    )
    assert collect_rows(masked, "doc_id", "text") == collect_rows(expected)
