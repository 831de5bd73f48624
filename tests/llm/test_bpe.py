import json
import sys
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import bpe
from starmart.llm.arrays import split_rows
from starmart.llm.automaton import NO_TOKEN, TokenAutomaton
from starmart.llm.folders import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_words
from tests.support import nulls_first, collect_sorted_tuples

FRAGMENTS = [
    *" .,\n\t\r'sTa1é\u0301\u00a0\u3000\x1c\x85Σİ😀",
    "  ",
    "'ll",
    "the",
    "</w>",
]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>"]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request):
    return bpe.resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@cache
def compiled(path):
    return bpe.compile_tokenizer(Path(path).read_text(encoding="utf-8"))


def assert_encoding_matches_library(path, library, texts):
    actual = [
        ids.tolist() for ids in split_rows(*compiled(path)[0].encode(pa.array(texts)))
    ]
    assert actual == [
        encoding.ids
        for encoding in library.encode_batch_fast(texts, add_special_tokens=False)
    ]


def apply_merges_sequentially(tokens, merges):
    for left, right, merged_id in merges:
        merged_tokens = []
        for token in tokens:
            merged_tokens[-1:] = (
                [merged_id]
                if (merged_tokens[-1:], token) == ([left], right)
                else [*merged_tokens[-1:], token]
            )
        tokens = merged_tokens
    return tokens


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=20),
    st.lists(st.integers(0, 1)),
)
def test_automaton_matches_sequential_merges(random_pairs, word):
    merges = [
        (left % merged_id, right % merged_id, merged_id)
        for merged_id, (left, right) in enumerate(random_pairs, start=2)
    ]
    tokens = TokenAutomaton.compile([0, 1], merges, len(merges) + 2).paths(
        np.array([*word, NO_TOKEN])
    )
    assert tokens[tokens != NO_TOKEN].tolist() == apply_merges_sequentially(
        word, merges
    )


@settings(deadline=None, database=None)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_encoding_matches_library_for_edge_case_texts(path, library, texts):
    assert_encoding_matches_library(path, library, texts)


def test_encoding_matches_library_across_unicode_planes(path, library):
    code_points = [
        *range(0x600),
        *range(0x600, 0xD800, 61),
        *range(0xE000, sys.maxunicode, 997),
    ]
    assert_encoding_matches_library(
        path,
        library,
        [f"a{chr(code)}b {chr(code) * 2}. {chr(code)} a" for code in code_points],
    )


def test_document_encoding_and_decoding_match_library(spark, path, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(generate_words(1, 40_000))),
        (2, "".join(generate_words(2, 1000))),
        (3, "a" * 9999),
    ]
    encoded = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert collect_sorted_tuples(
        bpe.decode(bpe.encode(create_documents_df(spark, rows), path), path)
    ) == sorted(expected, key=nulls_first)


def test_decode_handles_null_unknown_and_malformed_ids(path, library):
    ids = pa.array([None, [70, 999_999, None, -5, 71], [127]], pa.list_(pa.int32()))
    decoded = compiled(path)[1].decode(ids)
    assert decoded.to_pylist() == ["", library.decode([70, 71]), library.decode([127])]


def test_empty_input_returns_no_rows(spark):
    path = bpe.resolve_tokenizer_path(WORD_TOKENIZER)
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), path, packed=True), path
        ).collect()
        == []
    )


def test_rejects_unsupported_pre_tokenizer_config():
    spec = json.loads(Path(bpe.resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="pre-tokenizer"):
        bpe.compile_tokenizer(json.dumps(spec))
