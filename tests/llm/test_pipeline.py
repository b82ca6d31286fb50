"""End-to-end tests for the five-stage pipeline, using a corpus with one test case per stage."""

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from shelfwise.llm.staging import materialise
from shelfwise.llm.vocabulary import Vocabulary
from tests.helpers import create_df, collect_tuples
from tests.llm.corpus import create_documents_df, replace_random_words, generate_prose
from tests.llm.test_packing import assert_contiguous_sequences
from tests.llm.test_quality_classifier import generate_examples, create_labels_df
from tests.llm.test_tokens import BYTE_BPE
from tests.test_lost_executors import simulate_executor_loss

BENCHMARK_ITEM = generate_prose("item", 30)
TEXT_WITH_PII = f"{generate_prose('private', 150)} Write to someone@mail.example today."


def write_corpus(spark, output_dir, documents_df):
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
    )
    labels_df = create_labels_df(spark, range(400))
    for name, df in {
        "documents": documents_df,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    injected_rows = [
        (1001, generate_prose(101, 161)),
        (1002, replace_random_words(generate_prose(102, 162), 0, 1)),
        (1003, f"{generate_prose('leak', 120)} {BENCHMARK_ITEM}"),
        (1005, TEXT_WITH_PII),
    ]
    documents_df = create_documents_df(
        spark, [*generate_examples(range(120)), *injected_rows]
    )
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, documents_df))
    simulate_executor_loss(spark)
    pieces = sorted(packed_df.collect())
    assert_contiguous_sequences(pieces, 1024)

    tokens_by_doc = {}
    for piece in pieces:
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4")
        )
    tokenizer = tokenizers.Tokenizer.from_buffer(Vocabulary.load(BYTE_BPE).content)
    expected = {
        doc_id: text for doc_id, text in generate_examples(range(120)) if doc_id % 4
    }
    expected[1005] = TEXT_WITH_PII.replace("someone@mail.example", "<EMAIL>")
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_rows(spark, odd_documents, tmp_path, stage):
    result_df = materialise(
        stage(spark, odd_documents, write_corpus(spark, tmp_path, odd_documents))
    )
    assert result_df.filter("doc_id = 101").count() == 1
    if stage is not corpus_pipeline.pack:
        assert result_df.dtypes == odd_documents.dtypes


def test_handles_empty_corpus(spark, no_documents, tmp_path):
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, no_documents))
        )
        == []
    )
