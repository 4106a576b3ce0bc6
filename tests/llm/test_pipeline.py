from collections import Counter

import pytest

import corpus_pipeline
from rostermend.llm import bpe
from rostermend.storage.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.llm.test_bpe import build_tiktoken_encoding

EDGE_CASE_ROWS = [
    *corpus.make_edge_case_rows(0),
    (20, generate_text("unknown", 40), None, None),
]
EDGE_CASE_ID_COUNTS = Counter(row[0] for row in EDGE_CASE_ROWS)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    clean_texts = {n: generate_text(n, 100) for n in range(60)}
    footer = "Follow us for more stories"
    rows = [
        *((n, text, "en", "abbccc"[n % 6]) for n, text in clean_texts.items() if n > 1),
        (0, f"{clean_texts[0]}\n{footer}", "en", "a"),
        (1, f"{clean_texts[1]}\n{footer}!", "en", "b"),
        (
            -1,
            f"{generate_text('junk', 300).replace(' ', ' | ')}\n{clean_texts[2]}",
            "en",
            "a",
        ),
        (100, clean_texts[3], "en", "a"),
        (101, f"{clean_texts[4]} with three more", "en", "a"),
        (102, generate_text("rare", 20), "en", "d"),
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    actual = corpus_pipeline.run(spark, folder).collect()
    decode = build_tiktoken_encoding(bpe.read_ranks()).decode
    expected = clean_texts | {
        0: f"{clean_texts[0]}\n{footer}",
        102: generate_text("rare", 20),
    }
    assert all(decode(row.token_ids) == expected[row.doc_id] for row in actual)
    assert all(row.round_trips for row in actual)
    id_counts = Counter(row.doc_id for row in actual)
    assert id_counts.pop(102) == 3
    assert len(id_counts) >= len(clean_texts) - 3


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.drop_poor_documents, {4: 1, 10: 3, 20: 1, None: 1}),
        (corpus_pipeline.drop_repeated_lines, EDGE_CASE_ID_COUNTS),
        (corpus_pipeline.drop_near_duplicates, EDGE_CASE_ID_COUNTS - Counter([10])),
        (corpus_pipeline.mix_sources, EDGE_CASE_ID_COUNTS + Counter([20, 20])),
        (corpus_pipeline.tokenize, EDGE_CASE_ID_COUNTS),
    ],
)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, folder, stage, expected):
    base_docs = documents(spark, EDGE_CASE_ROWS)
    docs = corpus.with_conflicting_columns(
        base_docs, "kept", "size", "n_lines", "first", "token_ids"
    )
    actual = stage(spark, docs, folder)
    assert Counter(row.doc_id for row in actual.collect()) == expected
    assert actual.dtypes == base_docs.dtypes or stage is corpus_pipeline.tokenize


def test_all_stages_handle_empty_input(spark, folder):
    docs = materialize(documents(spark, []), "empty")
    assert all(
        stage(spark, docs, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
