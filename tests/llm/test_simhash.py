"""Test SimHash fingerprints, Hamming distance search and connected components against brute force."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from stockwarden.llm import jobs
from stockwarden.llm.hamming import find_hamming_pairs
from stockwarden.llm.simhash import fingerprint, near_duplicates
from stockwarden.operators.frames import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_rows,
    write_tables,
)
from tests.support import sorted_tuples

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_implementation(size):
    for text in [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c a b c a b c x",
        random_text(1),
        random_text(2, 6000),
        "x" + " " * 600_000 + "y",
    ]:
        assert fingerprint((text or "").encode(), size) == signed(
            reference_fingerprint(text, size)
        )


@pytest.mark.parametrize(("distance", "segments"), [(0, 2), (1, 2), (2, 2), (4, 3)])
def test_hamming_pairs_match_brute_force_with_skewed_buckets(
    spark, no_broadcast, distance, segments
):
    rng = random.Random(1)
    centres = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(30))]
    neighbours = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in centres * 15
    }
    skewed_values = {
        centres[2] ^ rng.getrandbits(11) << shift
        for shift in (0, 53)
        for _ in range(800)
    }
    fingerprints = sorted(
        map(
            signed,
            neighbours
            | skewed_values
            | {value ^ 1 << 40 for value in list(skewed_values)[:50]},
        )
    )
    expected_pairs = [
        (high, low)
        for low, high in combinations(fingerprints, 2)
        if ((low ^ high) & ALL_BITS).bit_count() <= distance
    ]
    fingerprints_df = materialize(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), "fingerprints"
    )
    assert sorted_tuples(
        find_hamming_pairs(fingerprints_df, distance, segments)
    ) == sorted(expected_pairs)


def test_connected_components_match_brute_force_on_sample_and_edge_cases(
    spark, sample_dir, tmp_path
):
    similar_texts = [random_text(1, num_sentences) for num_sentences in range(200, 240)]
    rows = read_rows(sample_dir, "documents") + list(
        enumerate([*EDGE_CASE_TEXTS, *similar_texts], 10**12)
    )
    fingerprints = {row[0]: reference_fingerprint(row[1]) for row in rows}
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    assert any(
        len({fingerprints[doc_id] for doc_id in component}) > 1
        for component in components.values()
    )
    expected = [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            min(component),
            doc_id == min(component),
        )
        for doc_id, component in sorted(components.items())
    ]
    assert (
        sorted_tuples(
            jobs.near_duplicate_groups(spark, write_tables(tmp_path, documents=rows))
        )
        == expected
    )


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(spark, no_broadcast):
    rows = [(5, random_text(1))] * 2 + [
        (None, random_text(1)),
        (5, random_text(2)),
        (None, random_text(3)),
        (9, None),
        (8, " "),
    ]
    result_df = near_duplicates(
        make_df(spark, "documents", rows, clashing="fingerprint kept root _row _leader")
    )
    assert sorted_tuples(result_df, "doc_id", "component_id", "kept") == [
        *[
            (None, None, True),
            (None, 5, False),
            (5, 5, False),
            (5, 5, True),
            (5, 5, True),
        ],
        *[(8, 8, True), (9, 8, False)],
    ]


def test_handles_empty_input(spark):
    assert near_duplicates(make_df(spark, "documents", [])).collect() == []
