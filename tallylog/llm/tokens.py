"""Tokenize documents and split them into pieces that fit a model's context window."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallylog.llm.arrays import (
    ragged_to_binary,
    iter_chunk_slices,
    sizes_to_offsets,
    get_positions_in_row,
    offsets_to_row_indices,
)
from tallylog.llm.frames import Batches, text_of

_CHUNK_BYTES = 1 << 20
_PART_LENGTH = 1 << 14
_MAX_TOKENIZER_BYTES = 128 << 20

# The byte-level pre-tokenization regex, and the bytes that byte-level BPE maps to themselves.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S) ")


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents into pieces of at most ``capacity`` tokens.

    Returns the document id, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` per piece.

    Each text is encoded in full without adding special tokens, then ``end_id`` is appended. Only
    documents longer than ``capacity`` are split, and only the first piece can be partial. ``start``
    is the piece's token offset in the document, and ``ids`` holds little-endian uint32 values.
    ``tokenizer_file`` is a ``tokenizers`` library file; it is only needed on the driver.

    A null or empty text yields only ``end_id``. Every row is tokenized, including duplicates and
    rows with a null id. Other columns are not read, and empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    if Path(tokenizer_file).stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to send to every executor")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(Encoder(definition))
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    pieces = texts.mapInArrow(
        partial(
            _tokenize_batches,
            shared=broadcast_encoder,
            capacity=capacity,
            end_id=end_id,
        ),
        f"id {id_type}, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )
    return pieces.withColumnRenamed("id", id_col)


class Encoder:
    """Tokenizer wrapper that uses the much faster ``tiktoken`` for plain byte-level BPE.

    On this fast path, long texts are encoded in chunks split at guaranteed token boundaries.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.fast = _to_tiktoken_encoding(self._tokenizer)

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Yield the token ids of ``text``, one array per chunk."""
        start = 0
        while start < len(text):
            boundary = self.fast and _SAFE_SPLIT_PATTERN.search(
                text, start + _PART_LENGTH
            )
            chunk = text[start : boundary.start() if boundary else None]
            start += len(chunk)
            # Very long words or whitespace runs can exceed the limits of tiktoken's regex engine.
            if self.fast and len(chunk) <= 2 * _PART_LENGTH:
                yield self.fast.encode_to_numpy(chunk, allowed_special="all")
            else:
                encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
                yield np.array(encoding.ids, np.uint32)


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert to a tiktoken encoding, or return None if identical token ids are not guaranteed.

    tiktoken merges the adjacent pair that forms the token with the lowest id. This is equivalent to
    applying the merge list if ids increase along that list and each token's text encodes to itself.
    """
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    added_tokens = config["added_tokens"]
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    is_plain_bpe = (
        model["type"] == "BPE"
        and expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        and not config["normalizer"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and all(re.fullmatch(r"<[^<> ]+>", token["content"]) for token in added_tokens)
    )
    if not is_plain_bpe:
        return None

    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(code): code for code in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + i): code for i, code in enumerate(non_printable_bytes)}
    tokens = [*char_to_byte, *map("".join, model["merges"])]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    if any(len(tokenizer.model.tokenize(token)) > 1 for token in tokens):
        return None
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks={
            bytes(map(char_to_byte.get, token)): rank
            for token, rank in zip(tokens, ids)
        },
        special_tokens={token["content"]: token["id"] for token in added_tokens},
    )


def _tokenize_batches(
    batches: Batches, shared: Broadcast, capacity: int, end_id: int
) -> Batches:
    end_token = np.array([end_id], np.uint32)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
            texts = batch["text"][chunk].to_pylist()
            encoded = [
                np.concatenate([*shared.value.encode(text), end_token])
                for text in texts
            ]
            ids = np.concatenate(encoded, dtype="<u4")
            sizes = np.array(list(map(len, encoded)))
            piece_offsets = sizes_to_offsets(-(-sizes // capacity))
            doc_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = get_positions_in_row(piece_offsets)
            ends = (sizes[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": ragged_to_binary(ids, sizes_to_offsets(lengths)),
                }
            )
