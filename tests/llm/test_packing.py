"""Test token IDs against the tokenizer, packing plans against known optima, and the sequence packing round trip."""

import math
import os
import random
import struct
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stockwarden.llm import jobs, tokens
from stockwarden.llm.configurations import pack_best_fit_decreasing, plan_sequences
from stockwarden.llm.packing import assemble_sequences, pack_pieces
from stockwarden.llm.tokens import WordTokenCache, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_rows,
    write_tables,
)
from tests.support import records, sorted_tuples


def tokenizer_file(name=jobs.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    rng = random.Random(1)
    fragments = [
        *"ab Z'st1. \t\n\x0b\x1c\x85 ́İΣß🚚",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        random_text(1),
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
    ]
    latin1_chars = [*map(chr, range(160, 256)), *"abcXYZ    .,;:!?#$%&*" * 3]
    texts += ["".join(rng.choices(latin1_chars, k=60)) for _ in range(300)]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    cache = WordTokenCache(Path(tokenizer_file(name)).read_text("utf-8"))
    for text in texts:
        assert cache.encode(text.encode()) == pack_token_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert len(cache) <= 50


def test_plan_assigns_every_piece_exactly_once():
    rng = random.Random(2)
    for capacity in (1, 2, 7, 30, 64) * 6:
        histogram = {
            rng.randint(1, capacity): rng.choice([1, 3, 50, 10**11])
            for _ in range(rng.randrange(12))
        }
        assigned_counts = Counter()
        for configuration, num_sequences in plan_sequences(histogram, capacity).items():
            assert (
                num_sequences > 0
                and 0
                < sum(length * count for length, count in configuration)
                <= capacity
            )
            assigned_counts.update(
                {length: count * num_sequences for length, count in configuration}
            )
        assert assigned_counts == histogram


def test_planner_finds_optimum_that_best_fit_misses():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        pack_best_fit_decreasing(histogram, 100).total(),
        plan_sequences(histogram, 100).total(),
    ) == (1100, 900)


def test_splits_and_packs_sample_and_edge_cases_near_optimally(
    spark, sample_dir, tmp_path
):
    edge_cases = [*EDGE_CASE_TEXTS, "a " * 2047, "a " * 2048, random_text(1, 6000)]
    docs = read_rows(sample_dir, "documents")[:300] + list(enumerate(edge_cases, -50))
    tokenizer, expected = Tokenizer.from_file(tokenizer_file()), []
    for doc_id, text, *_ in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = [
            token_ids[start : start + 2048] for start in range(0, len(token_ids), 2048)
        ]
        expected += [
            (doc_id, n, 2048 * n, len(piece), crc32(pack_token_ids(piece)))
            for n, piece in enumerate(pieces)
        ]
    actual = jobs.packed_pieces(spark, write_tables(tmp_path, documents=docs)).toArrow()
    assert sorted_tuples(
        actual, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert (
        count_sequences(records(actual), 2048)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 2
    )


def test_sequences_round_trip_all_pieces_with_duplicate_and_null_rows(spark):
    rows = [
        (1, random_text(1)),
        (1, random_text(1)),
        (None, None),
        (None, "two words"),
        *((n, "the same") for n in range(2, 200)),
    ]
    pieces_df = tokenize_into_pieces(
        make_df(spark, "documents", rows, clashing="piece length ids"),
        tokenizer_file(),
        max_tokens=32,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            {name: lit("stale") for name in ("offset", "rank", "row")}
        ),
        32,
    )
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    }
    actual = records(packed_df)
    assert count_sequences(actual, 32) == len(sequences) and sum(
        row["piece"] == 0 for row in actual
    ) == len(rows)
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in actual
    )


def test_packing_is_independent_of_partitioning(spark):
    def pack_with_partitions(num_partitions):
        range_df = spark.range(500, numPartitions=num_partitions)
        return sorted_tuples(
            pack_pieces(
                range_df.selectExpr(
                    "id AS doc_id", "0 AS piece", "1 + id % 9 AS length"
                ),
                16,
            )
        )

    assert pack_with_partitions(1) == pack_with_partitions(3)


def test_rejects_oversized_piece_and_accepts_empty_input(spark, tmp_path):
    with pytest.raises(ValueError, match="1 to 16"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 17 AS length"), 16)
    assert jobs.packed_pieces(spark, write_tables(tmp_path)).collect() == []
