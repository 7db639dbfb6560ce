import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmart.llm.bin_completion import best_fit_decreasing, pack_bins
from reelmart.llm.byte_pairs import SEGMENT_CHARS, Encoder, get_vocabulary_path
from reelmart.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    build_packing_plan,
    pack_pieces,
)
from reelmart.llm.queries import PACKING_VOCABULARY
from tests.llm.corpus import documents, prose
from tests.support import collect_rows


@cache
def tokenizer(name: str) -> Tokenizer:
    loaded = Tokenizer.from_file(get_vocabulary_path(name))
    loaded.encode_special_tokens = True
    return loaded


def ids_of(text: str | None, name: str = PACKING_VOCABULARY) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]


@cache
def fewest_bins(
    sizes: tuple[int, ...], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    options = [(*loads, sizes[0])]
    options += [
        (*loads[:i], load + sizes[0], *loads[i + 1 :]) for i, load in enumerate(loads)
    ]
    feasible = (tuple(sorted(option)) for option in options if max(option) <= capacity)
    return min(fewest_bins(sizes[1:], capacity, option) for option in feasible)


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, get_vocabulary_path(PACKING_VOCABULARY))


def test_exhaustive_search_is_optimal_and_can_beat_best_fit():
    rng, num_improved = random.Random(0), 0
    for _ in range(1500):
        capacity = rng.randint(12, 31)
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 10))]
        bins = pack_bins(sizes, capacity, steps=10**6)
        assert Counter(sum(bins, ())) == Counter(sizes)
        assert all(sum(items) <= capacity for items in bins)
        assert len(bins) == fewest_bins(tuple(sorted(sizes, reverse=True)), capacity)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
        fewest_bins.cache_clear()
    assert num_improved >= 10


@pytest.mark.parametrize("steps", [0, 1, 7, 100, 3000])
def test_step_limited_search_packs_every_item(steps):
    sizes = random.Random(steps).choices(range(20, 50), k=300)
    bins = pack_bins(sizes, 100, steps)
    assert Counter(sum(bins, ())) == Counter(sizes) and max(map(sum, bins)) <= 100
    assert len(bins) <= len(best_fit_decreasing(sizes, 100))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text(st.sampled_from(" \n\t\r\xa0 \x1c's9é語🎬.aB\0"), max_size=30),
    st.integers(0, 30),
)
def test_encoder_matches_tokenizer_across_segment_boundaries(
    encoder, text, boundary_offset
):
    for input_text in (text, prose(0, 1000)[: SEGMENT_CHARS - boundary_offset] + text):
        assert encoder.encode(input_text, 2).tolist() == ids_of(input_text)


def test_encoder_handles_special_tokens_long_runs_and_other_vocabularies(
    spark, encoder
):
    for text in ("a <|endoftext|> b", "x" + " " * 30_000 + "y z", "ab" * 20_000):
        assert encoder.encode(text, 2).tolist() == ids_of(text)
    other_vocabulary = "word_bpe_49k.json"
    encoded = Encoder(spark, get_vocabulary_path(other_vocabulary)).encode(
        "Two Words", 2
    )
    assert encoded.tolist() == ids_of("Two Words", other_vocabulary)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [None, "", prose(0, 9000), *(prose(n, n % 45) for n in range(300))]
    pieces = split_into_pieces(
        documents(spark, texts), get_vocabulary_path(PACKING_VOCABULARY), capacity=64
    )
    packed = pack_pieces(pieces, capacity=64, per_shard=250)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(ids_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        ids_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert ids_by_doc == dict(enumerate(map(ids_of, texts)))
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        max(map(len, sequences.values())) == 64 * 4
        and len(sequences) <= 1.02 * total_tokens / 64
    )


def test_sharded_packing_is_independent_of_partition_count(spark):
    def run_packing(num_partitions: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        pieces = session.range(600).selectExpr(
            "id AS doc_id", "id * id % 61 + 1 AS length"
        )
        packed = pack_pieces(pieces, capacity=64, per_shard=20)
        assert packed.rdd.getNumPartitions() == num_partitions
        return collect_rows(packed)

    assert run_packing(2) == run_packing(5)


def test_packing_plan_includes_edge_case_rows_with_checksums(spark):
    rows = [(1, "same"), (1, "same"), (None, "no id"), (2, None)]
    plan = build_packing_plan(
        documents(spark, rows, clashing=True), get_vocabulary_path(PACKING_VOCABULARY)
    )
    checksums = [
        (i, zlib.crc32(np.array(ids_of(text), "<u4").tobytes())) for i, text in rows
    ]
    assert Counter(collect_rows(plan, "doc_id", "ids_crc32")) == Counter(checksums)
    assert (
        len(set(collect_rows(plan, "sequence_id"))) == 1
        and len(set(collect_rows(plan, "offset"))) == 4
    )
