"""Test token IDs, counts and files against reference tokenizers run on unsplit texts."""

import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import queries, varbytes
from shelfwise.llm.encoder import CachingEncoder
from shelfwise.llm.token_counts import count_tokens
from shelfwise.llm.token_files import read_frames, read_token_files, write_token_files
from shelfwise.llm.vocabulary import Vocabulary, decode_spans, tokenizer_for
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\r\t.,'!aAsé1\u00a0\u2003\u3000\u0085\u0301▁Σ漢😀",
    "  ",
    "the",
    "<|endoftext|>",
]


@cache
def library_encoder(name):
    content = Vocabulary.load(name).content
    if name == PIECE_BPE:
        return sentencepiece.SentencePieceProcessor(model_proto=content).encode
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_token_ids(name, text):
    return library_encoder(name)(text or "")


@cache
def forgetful_encoder(name):
    return CachingEncoder(tokenizer_for(Vocabulary.load(name)), capacity=64)


def assert_matches_reference_encoder(name, texts):
    ids, offsets = forgetful_encoder(name).encode(
        pa.array(texts, pa.string()), end_id=7
    )
    actual = [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == [[*reference_token_ids(name, text), 7] for text in texts]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECE_BPE])
class TestSplittingAndCaching:
    def test_splits_texts_into_segments(self, name):
        tokenizer = tokenizer_for(Vocabulary.load(name))
        segments = decode_spans(tokenizer.split(pa.array(["one two", ""])))
        assert [segment.strip() for segment in segments] == ["one", "two", ""]
        assert (
            tokenizer.split(
                pa.array([generate_prose(1, 5000)]), spacing=500
            ).lengths.max()
            < 1100
        )

    def test_edge_case_texts_match_reference_ids(self, name):
        assert_matches_reference_encoder(
            name, [*EDGE_CASE_TEXTS[1:], generate_prose(1, 3000), *EDGE_CASE_TEXTS[1:]]
        )

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
        )
    )
    def test_mixed_whitespace_matches_reference_ids(self, name, texts):
        assert_matches_reference_encoder(name, texts)


def test_multiword_token_disables_splitting():
    tokenizer = tokenizers.Tokenizer.from_buffer(Vocabulary.load(BYTE_BPE).content)
    tokenizer.add_tokens(["New York"])
    extended_tokenizer = tokenizer_for(Vocabulary(".json", tokenizer.to_str().encode()))
    assert decode_spans(extended_tokenizer.split(pa.array(["in New York today"]))) == [
        "in New York today"
    ]


@pytest.mark.parametrize("name", [PIECE_BPE, BYTE_BPE])
def test_segmented_token_counts_match_unsplit_texts(odd_documents, name):
    counts_df = count_tokens(
        odd_documents, Vocabulary.load(name), 200, 1000, segment_bytes=16
    )
    sizes = [
        (i, len((t or "").encode()), len(reference_token_ids(name, t)))
        for i, t in make_edge_case_rows()
    ]
    assert_same_rows(counts_df.collect(), [(*row, row[2] > 200) for row in sizes])


def test_token_limit_is_inclusive(spark, no_documents):
    vocabulary = Vocabulary.load(PIECE_BPE)
    counts_df = count_tokens(
        create_documents_df(spark, ["a b", "a b c"]), vocabulary, limit=2
    )
    assert sorted(collect_tuples(counts_df)) == [(0, 3, 2, False), (1, 5, 3, True)]
    assert collect_tuples(count_tokens(no_documents, vocabulary)) == []


def test_varbyte_encoding_matches_documented_layout():
    control, data = varbytes.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 11), 255, 0, 0, 0]


@settings(max_examples=200)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 2**16, 2**24 - 1, 2**24])
    )
)
def test_varbyte_encoding_round_trips(numbers):
    assert (
        varbytes.decode(*varbytes.encode(np.array(numbers)), len(numbers)).tolist()
        == numbers
    )


@pytest.fixture(scope="module")
def token_folder(odd_documents, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "a folder"
    write_token_files(
        odd_documents, Vocabulary.load(WORD_BPE), str(output_dir), 1, shard_tokens=300
    )
    return output_dir


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, token_folder):
    rows = read_token_files(spark, str(token_folder)).orderBy("start").collect()
    actual = [(row.doc_id, bytes(row.token_ids)) for row in rows]
    expected = [
        (doc_id, [*reference_token_ids(WORD_BPE, text), 1])
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(actual) == Counter(
        (i, np.array(token_ids, "<u4").tobytes()) for i, token_ids in expected
    )

    non_null_doc_ids = sorted(doc_id for doc_id, _ in expected if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *non_null_doc_ids]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_token_files_are_readable_without_spark(token_folder):
    ids_by_rank = np.fromfile(token_folder / "ids_by_rank.bin", "<u4")
    manifest = pq.read_table(token_folder / "manifest").sort_by("start")
    paths = [
        token_folder / "shards" / name for name in manifest["file_name"].to_pylist()
    ]
    token_counts = np.zeros(len(ids_by_rank), int)
    for path in paths:
        with path.open("rb") as shard:
            for _, ids, _ in read_frames(shard, ids_by_rank):
                token_counts += np.bincount(ids, minlength=len(token_counts))

    assert len(paths) > 3
    assert token_counts.sum() == sum(
        len(reference_token_ids(WORD_BPE, text)) + 1
        for _, text in make_edge_case_rows()
    )
    assert ids_by_rank.tolist() == sorted(
        range(len(token_counts)),
        key=lambda token_id: (-token_counts[token_id], token_id),
    )
    assert sum(path.stat().st_size for path in paths) < 1.4 * token_counts.sum()


def test_ignores_shards_from_failed_attempts(spark, token_folder):
    (token_folder / "shards" / "0000000000000000-lost.bin").write_bytes(
        b"SWTK half a frame"
    )
    assert read_token_files(spark, str(token_folder)).count() == len(
        make_edge_case_rows()
    )


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, no_documents, output
):
    write_token_files(no_documents, Vocabulary.load(WORD_BPE), output, end_id=1)
    assert collect_tuples(read_token_files(spark, output)) == []
    assert not list(Path(output, "shards").iterdir())
    with pytest.raises(FileExistsError):
        write_token_files(no_documents, Vocabulary.load(WORD_BPE), output, end_id=1)


def test_queries_match_reference_on_sample_corpus(spark, data_dir):
    documents = (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    expected_index, expected_counts, start = [], [], 0
    for row in documents:
        ids = np.array([*reference_token_ids(WORD_BPE, row["text"]), 1], "<u4")
        expected_index.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
        count = len(reference_token_ids(PIECE_BPE, row["text"]))
        expected_counts.append(
            (row["doc_id"], len(row["text"].encode()), count, count > 4096)
        )
    assert (
        sorted(collect_tuples(queries.token_file_index(spark, data_dir)))
        == expected_index
    )
    assert (
        sorted(collect_tuples(queries.document_token_counts(spark, data_dir)))
        == expected_counts
    )
