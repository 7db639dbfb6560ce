"""Packing documents into training sequences of a fixed number of tokens.

``split_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns the pieces to
sequences, and ``assemble_sequences`` concatenates their token ids. Token ids are stored as binary,
four little-endian bytes each.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.bin_completion import pack_bins
from reelmart.llm.byte_pairs import Encoder
from reelmart.llm.text import iter_chunks, select_id_and_text
from reelmart.runtime.scratch import materialize
from reelmart.runtime.session import get_shuffle_partitions

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
PIECES_PER_SHARD = 20_000
STEPS_PER_PIECE = 10
_SALTS_PER_LENGTH = 16

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split the tokens into pieces.

    Returns rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only documents longer
    than ``capacity`` are split, and only the first piece may be shorter than ``capacity``. A null
    or empty text produces one piece containing just ``eos_token_id``. Each input row is treated as
    a separate document, even if its id is null or duplicated.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path)

    def iter_pieces(text: str) -> Iterator[tuple[int, int, int, bytes]]:
        token_ids = encoder.encode(text, eos_token_id)
        for piece_index, end in enumerate(
            range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield piece_index, start, end - start, token_ids[start:end].tobytes()

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2**20):
            texts = enumerate(chunk["text"].to_pylist())
            pieces = [
                (row_index, *piece)
                for row_index, text in texts
                for piece in iter_pieces(text)
            ]
            row_indices, piece_indices, starts, lengths, token_ids = map(
                pa.array, zip(*pieces)
            )
            columns = [
                chunk["doc_id"].take(row_indices),
                piece_indices.cast("int32"),
                starts,
                lengths,
                token_ids,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def _assign_shards(pieces: DataFrame, num_shards: int) -> DataFrame:
    """Assign pieces of each length round-robin, so all shards get the same length distribution.

    The window partition key is salted to avoid skew when one length is very common.
    """
    num_salts = max(_SALTS_PER_LENGTH, num_shards // _SALTS_PER_LENGTH)
    salted = pieces.withColumn(
        "_lane", F.pmod(F.xxhash64(*pieces.columns), F.lit(num_salts))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "_lane").orderBy(*pieces.columns)
    )
    shard_id = F.pmod(
        F.hash("length", "_lane").cast("long") + row_number, F.lit(num_shards)
    )
    return salted.select(*pieces.columns, shard_id.alias("_shard"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    per_shard: int = PIECES_PER_SHARD,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Bin-pack pieces into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Shards of about ``per_shard`` pieces are packed using bin completion. If the search exhausts
    its step budget before proving optimality, it uses the best packing found; every piece is
    still assigned. Sequences are filled from offset 0 without gaps. Pieces of equal length are
    ordered by their other columns, so task retries give the same result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    columns = pieces.columns
    num_shards = max(1, math.ceil(pieces.count() / per_shard))
    sort_order = [(name, "ascending") for name in ["length", *columns]]

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.select(columns).sort_by(sort_order)
        bins = pack_bins(
            shard["length"].to_pylist(), capacity, steps_per_piece * len(shard)
        )
        lengths = np.concatenate(bins)
        bin_indices = np.repeat(np.arange(len(bins)), [len(items) for items in bins])
        starts = np.cumsum(lengths) - lengths
        offsets = starts - starts[np.searchsorted(bin_indices, bin_indices)]
        length_order = np.argsort(lengths, kind="stable")
        shard = shard.append_column(
            "sequence_id", [bin_indices[length_order] * num_shards + key[0].as_py()]
        )
        return shard.append_column("offset", [offsets[length_order]])

    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    # Repartition explicitly, or Spark would coalesce these small shards and pack them sequentially.
    num_partitions = min(2 * num_shards, get_shuffle_partitions(pieces.sparkSession))
    sharded = _assign_shards(pieces, num_shards).repartition(num_partitions, "_shard")
    return sharded.groupBy("_shard").applyInArrow(pack_shard, schema)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def build_packing_plan(
    docs: DataFrame, tokenizer_path: str, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign pieces to sequences, replacing token ids with a checksum to avoid shuffling them."""
    pieces = split_into_pieces(docs, tokenizer_path, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
