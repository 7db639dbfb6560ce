"""Tokenization with a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SEGMENT_CHARS = 4096
# No token spans the end of a word and the following space, so it is safe to split there.
_SEGMENT = re.compile(rf".{{1,{SEGMENT_CHARS}}}(?:.*?(?<=\S)(?= )|.*)", re.DOTALL)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if these ranks alone can't reproduce the tokenizer."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        config["normalizer"]
        or "merges" not in model
        or not required.items() <= pre_tokenizer.items()
    ):
        return None
    if not all(token["special"] for token in config["added_tokens"]):
        return None
    # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100 up.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    char_to_byte = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    char_to_byte |= {
        chr(256 + offset): byte for offset, byte in enumerate(remapped_bytes)
    }
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }


class Encoder:
    """Encodes text to the same ids as ``tokenizers``, treating special tokens as ordinary text.

    Compatible vocabularies use ``tiktoken``, which produces identical ids several times faster.
    It can't handle unbroken runs of thousands of characters, so those fall back to ``tokenizers``.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self._ranks = spark.sparkContext.broadcast(
            _extract_merge_ranks(json.loads(tokenizer_json))
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

    def _encode_segment(self, text: str) -> np.ndarray:
        if self._ranks.value and len(text) <= 2 * SEGMENT_CHARS:
            return self._quick.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def encode(self, text: str, eos_id: int) -> np.ndarray:
        """Return the text's token ids followed by ``eos_id``, as little-endian 32-bit integers."""
        segments = _SEGMENT.findall(text) if self._ranks.value else [text]
        eos = np.array([eos_id], np.uint32)
        return np.concatenate([*map(self._encode_segment, segments), eos], dtype="<u4")
