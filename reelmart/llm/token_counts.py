"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Based on Song et al., "Fast WordPiece tokenization" (2021). When the vocabulary trie has no edge
for the next character, a failure link pops the longest pieces already matched and resumes from
the remaining suffix, so no character is read twice. Only the number of popped pieces is stored.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from reelmart.llm.text import iter_chunks, select_id_and_text

WORD_START = " "
# Each distinct word is tokenized only once per chunk of this size.
CHUNK_BYTES = 2**23

_ROOT, _NOWHERE = 0, -1
# Each punctuation mark, ASCII symbol and ideograph is treated as a separate word.
_STANDALONE_CHARS = r"\p{P}\p{Ideographic}$+<=>^`|~"
_WORD = regex.compile(rf"[{_STANDALONE_CHARS}]|[^{_STANDALONE_CHARS}]+")


def load_vocabulary(path: str) -> list[str]:
    """Load a subword vocabulary, with word-initial pieces prefixed by ``WORD_START``.

    Supports a SentencePiece ``.model``, a WordPiece ``.json`` from ``tokenizers``, or a text file
    with one piece per line and a ``##`` prefix on continuation pieces.
    """
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = model.is_control, model.is_unknown, model.is_byte
        ids = (
            id_
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        )
        return [model.id_to_piece(id_).replace("▁", WORD_START) for id_ in ids]
    text = Path(path).read_text(encoding="utf-8")
    model = (
        json.loads(text)["model"] if path.endswith(".json") else {"vocab": text.split()}
    )
    if not (prefix := model.get("continuing_subword_prefix", "##")):
        raise ValueError(f"{path} doesn't mark the pieces that continue a word")
    return [
        piece.removeprefix(prefix) if piece.startswith(prefix) else WORD_START + piece
        for piece in model["vocab"]
    ]


class LongestMatchCounter:
    """A vocabulary trie with ``edges``, a ``failure`` link and a ``pops`` count for each node."""

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self.failure, self.pops = [_NOWHERE] * len(self.edges), [0] * len(self.edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                link = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, character)
                )
                self.failure[node], self.pops[node] = link
                queue.append(node)

    def _insert(self, piece: str) -> int:
        node = _ROOT
        for character in piece:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _fall_back(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until ``character`` matches; return the next node and pop count."""
        num_popped = 0
        while True:
            num_popped = num_popped + self.pops[node]
            node = self.failure[node]
            if node == _NOWHERE:
                return _NOWHERE, 0
            if character in self.edges[node]:
                return self.edges[node][character], num_popped

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if longest-match tokenization fails."""
        edges, node, num_pieces = self.edges, _ROOT, 0
        for character in WORD_START + word:
            if character in edges[node]:
                node = edges[node][character]
                continue
            node, num_popped = self._fall_back(node, character)
            if node == _NOWHERE:
                return 0
            num_pieces += num_popped
        while node > _ROOT:
            num_pieces = num_pieces + self.pops[node]
            node = self.failure[node]
        return num_pieces if node == _ROOT else 0

    def tally(self, span: str) -> tuple[int, int, int]:
        """Return the word, token and unknown-word counts for a text span without whitespace."""
        words = [span] if span.isascii() and span.isalnum() else _WORD.findall(span)
        counts = [*map(self.count, words)]
        num_unknown = counts.count(0)
        return len(counts), sum(counts) + num_unknown, num_unknown


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Words are split on whitespace and punctuation, preserving case. A word that can't be tokenized
    counts as one unknown token, and there is no word length limit. Null or empty text has no
    tokens. Rows are counted independently, even with null or duplicate IDs, and without a shuffle.
    """
    counter = LongestMatchCounter(vocabulary)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            row_spans = pc.utf8_split_whitespace(chunk["text"])
            spans, starts = (
                row_spans.flatten().dictionary_encode(),
                row_spans.offsets.to_numpy()[:-1],
            )
            counts = np.array(
                [*map(counter.tally, spans.dictionary.to_numpy(False))], np.int64
            )
            totals = (
                np.add.reduceat(metric[spans.indices.to_numpy()], starts)
                for metric in counts.T
            )
            names = ["doc_id", "n_words", "n_tokens", "n_unknown"]
            yield pa.record_batch([chunk["doc_id"], *totals], names=names)

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return select_id_and_text(docs).mapInArrow(count_partition, schema)
