"""Test the corpus pipeline stages with injected duplicates, low-quality documents and edge-case rows."""

import os
from struct import pack

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stockwarden.llm.corpus import DOCUMENT_COLUMNS
from stockwarden.llm.jobs import TOKENIZER_FILE
from stockwarden.llm.packing import assemble_sequences
from stockwarden.llm.simhash import fingerprint
from tests.llm.corpus import make_df, random_text, write_tables
from tests.support import records, sorted_tuples

LONG_TEXT = random_text(1, 300)
EDGE_CASE_ROWS = [
    (None, None),
    (None, ""),
    (1, LONG_TEXT, None, "a"),
    (1, LONG_TEXT, None, "a"),
    (1, random_text(2), "en"),
    (None, random_text(3)),
]


def make_near_duplicate(text):
    def hamming_distance(candidate):
        return (
            (fingerprint(text.encode(), 3) ^ fingerprint(candidate.encode(), 3))
            % (1 << 64)
        ).bit_count()

    return next(
        candidate
        for seed in range(99)
        if 0 < hamming_distance(candidate := f"{text} {random_text(seed, 1)}") <= 2
    )


def test_each_stage_passes_filtered_output_downstream(spark, tmp_path, monkeypatch):
    clean_rows = [
        (n, random_text(n), "en", "hot" if n % 4 else "rare") for n in range(100, 300)
    ]
    injected_rows = [
        (1, "Too short."),
        (2, LONG_TEXT.upper()),
        (3, f"Home | News | About\n{LONG_TEXT}"),
        (4, make_near_duplicate(LONG_TEXT)),
    ]
    stage_inputs = []

    def capture_input(stage):
        def run_stage(spark, docs_df, data_dir):
            stage_inputs.append(docs_df.toArrow())
            return stage(spark, docs_df, data_dir)

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    data_dir = write_tables(
        tmp_path, documents=clean_rows + [(*row, "en", "hot") for row in injected_rows]
    )
    pieces_df = corpus_pipeline.run(spark, data_dir)

    assert all(tuple(docs.column_names) == DOCUMENT_COLUMNS for docs in stage_inputs)
    _, filtered, exact_deduped, near_deduped, mixed = (
        {row["doc_id"]: row for row in records(docs)} for docs in stage_inputs
    )
    clean_ids = {row[0] for row in clean_rows}
    assert (
        filtered.keys() - clean_ids,
        exact_deduped.keys() - clean_ids,
        near_deduped.keys(),
    ) == ({2, 3, 4}, {3, 4}, clean_ids | {3})
    assert (near_deduped[3]["text"], near_deduped[3]["n_chars"]) == (
        LONG_TEXT,
        len(LONG_TEXT),
    )
    rare_count = sum(row["source"] == "rare" for row in mixed.values())
    assert (
        mixed.keys() < near_deduped.keys()
        and rare_count / 50 > 1.2 * (len(mixed) - rare_count) / 151
    )
    assert sorted_tuples(pieces_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in sorted(mixed)
    ]


def test_output_is_sufficient_to_assemble_sequences_of_cleaned_text(spark, tmp_path):
    texts = {1: LONG_TEXT, **{doc_id: random_text(doc_id) for doc_id in range(2, 20)}}
    rows = [
        (doc_id, f"Home | News | About\n{text}", "en", "a")
        for doc_id, text in texts.items()
    ]
    pieces_df = corpus_pipeline.run(spark, write_tables(tmp_path, documents=rows))
    sequences = dict(sorted_tuples(assemble_sequences(pieces_df), "sequence_id", "ids"))
    token_bytes_by_doc = {}
    for doc_id, _, sequence_id, offset, length in sorted_tuples(
        pieces_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        token_bytes_by_doc[doc_id] = (
            token_bytes_by_doc.get(doc_id, b"")
            + sequences[sequence_id][4 * offset : 4 * (offset + length)]
        )
    assert token_bytes_by_doc
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    for doc_id, token_bytes in token_bytes_by_doc.items():
        token_ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        assert token_bytes == pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 1, 1, 1]),
        ("exact_dedup", [None, None, 1, 1]),
        ("simhash_near_dedup", [None, None, 1, 1]),
        ("source_mixing", None),
        ("best_fit_packing", [None, None, None, 1, 1, 1]),
    ],
)
@pytest.mark.filterwarnings("ignore:The targets were not met")
def test_stage_handles_nulls_duplicates_and_column_collisions(spark, name, ids):
    docs_df = make_df(
        spark,
        "documents",
        EDGE_CASE_ROWS,
        clashing="kept selected topic clean_text _row_key length",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
    if name == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    if ids is None:
        assert set(sorted_tuples(result_df)) <= set(
            sorted_tuples(docs_df, *DOCUMENT_COLUMNS)
        )
    else:
        assert [doc_id for (doc_id,) in sorted_tuples(result_df, "doc_id")] == ids


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
