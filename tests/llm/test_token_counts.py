from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from reelmart.llm import queries
from reelmart.llm.byte_pairs import get_vocabulary_path
from reelmart.llm.token_counts import LongestMatchCounter, count_tokens, load_vocabulary
from tests.llm.corpus import documents, get_executed_plan
from tests.support import as_dict, collect_rows

VOCABULARIES = st.sets(st.from_regex(r" ?[abc]{0,4}", fullmatch=True), max_size=25)


def count_tokens_greedily(word: str, pieces: set[str]) -> int:
    remaining, count = f" {word}", 0
    while remaining:
        lengths = [
            length
            for length in range(1, len(remaining) + 1)
            if remaining[:length] in pieces
        ]
        if not lengths:
            return 0
        remaining, count = remaining[max(lengths) :], count + 1
    return count


@settings(max_examples=300, deadline=None, database=None)
@given(
    VOCABULARIES,
    st.sets(st.sampled_from(" abc")),
    st.lists(st.text("abc", min_size=1, max_size=12)),
)
def test_longest_match_counter_matches_greedy_tokenization(pieces, letters, words):
    counter = LongestMatchCounter(pieces | letters)
    assert [*map(counter.count, words)] == [
        count_tokens_greedily(word, pieces | letters) for word in words
    ]


def test_token_counts_match_wordpiece_tokenizer(spark, small_dir, tmp_path):
    pieces = load_vocabulary(get_vocabulary_path(queries.COUNTING_VOCABULARY))
    tokens = [
        piece[1:] if piece[0] == " " else f"##{piece}"
        for piece in pieces
        if piece.strip()
    ]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(dict.fromkeys(["[UNK]", *tokens]))
    }
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.save(path := str(tmp_path / "pieces.json"))

    docs = queries.read_table(spark, small_dir, "documents")
    expected = {
        i: len(tokenizer.encode(text))
        for i, text in collect_rows(docs, "doc_id", "text")
    }
    token_counts = count_tokens(docs, load_vocabulary(path))
    assert as_dict(token_counts, "doc_id", "n_tokens") == expected
    assert "Exchange" not in get_executed_plan(token_counts)


def test_count_tokens_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "ab,a 語a"),
        (4, "ab,a 語a"),
        (5, "a" + "b" * 10**6),
    ]
    docs = documents(spark, [*rows, (None, "ba")], clashing=True)
    token_counts = count_tokens(docs, [" a", "b", "bb"])
    assert collect_rows(token_counts) == [
        *((doc_id, 0, 0, 0) for doc_id in (1, 2, 3)),
        *[(4, 5, 6, 2)] * 2,
        (5, 1, 500_001, 0),
        (None, 1, 1, 1),
    ]
