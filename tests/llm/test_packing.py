"""Tests that token IDs match the reference tokenizer and packing is lossless, contiguous and dense."""

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallylog.llm import tokens
from tallylog.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from tallylog.llm.queries import default_tokenizer
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, random_text
from tests.support import row_multiset, make_df, collect_tuples

TEXT_FRAGMENTS = [
    *"ab Z.,\n\t'1é漢🙂\u00a0\u2003\u3000\x85\x1c<",
    "  ",
    " the",
    "'s",
    "\n\n",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fast_encoder_matches_reference_tokenizer(name, monkeypatch):
    tokenizer_json = Path(default_tokenizer()).with_name(name).read_text()
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert bool(encoder.fast) == name.startswith("byte")
    rng = random.Random(1)
    for part_length in (1000, 4):
        monkeypatch.setattr(tokens, "_PART_LENGTH", part_length)
        for text in (
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(5000)
        ):
            ids = [token_id for part in encoder.encode(text) for token_id in part]
            assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    rng, packer, gaps = random.Random(2), SumOfSquaresPacker(20), []
    for size in rng.choices(range(1, 21), k=400):
        candidates = [
            (sum_of_squares([*gaps[:i], gap - size, *gaps[i + 1 :]]), gap)
            for i, gap in enumerate(gaps)
            if gap >= size
        ]
        bin_index, offset = packer.place(size)
        gaps += [] if candidates else [20]
        assert 20 - offset == gaps[bin_index] == min(candidates, default=(0, 20))[1]
        gaps[bin_index] -= size


def test_packing_is_lossless_and_near_optimal(spark):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = [*EDGE_CASE_TEXTS, " a" * 255, " a" * 256, random_text(rng, 30_000)]
    rows = list(
        enumerate(texts + [random_text(rng, rng.randrange(90)) for _ in range(600)])
    )
    rows += [rows[-1], (None, "no id")]
    docs_df = make_df(spark, rows, DOCS_SCHEMA).withColumns(
        {"length": F.lit("x"), "pool": F.lit("y")}
    )
    packed_df = pack_documents(
        docs_df.repartition(3), default_tokenizer(), capacity=256, pool_size=900
    )
    chunks = packed_df.collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    assert Counter(chunk[:5] for chunk in chunks) == expected

    sequences = {
        row[0]: row[1] for row in collect_tuples(assemble_sequences(packed_df))
    }
    assert all(
        sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )
    assert max(map(len, sequences.values())) == 4 * 256
    assert len(sequences) <= 1.01 * math.ceil(
        sum(chunk.length for chunk in chunks) / 256
    )

    plan_df = pack_documents(
        docs_df, default_tokenizer(), capacity=256, pool_size=900, with_ids=False
    )
    assert row_multiset(plan_df) == Counter(chunk[:-1] for chunk in chunks)
