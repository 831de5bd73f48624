"""End-to-end tests for the LLM jobs and the corpus pipeline."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import jobs, stages
from starmart.llm.bpe import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SCHEMA,
    create_documents_df,
    replace_words,
    generate_words,
    word_ngrams,
    tokenize,
)
from tests.support import create_df_from_tuples, collect_sorted_tuples


@pytest.fixture(scope="module")
def given(small_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    }


def is_in_fold(doc_id, fold, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def write_data_folder(spark, data_dir, rows, labels):
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_df_from_tuples(spark, labels, ["doc_id", "quality"]).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_token_digests_match_reference_tokenizer(spark, small_dir, given):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    for doc_id, row in given.items():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted_tuples(jobs.token_digests(spark, small_dir)) == sorted(
        expected
    )


def test_network_beats_unigram_baseline_on_held_out_documents(spark, small_dir):
    scores = jobs.document_likelihoods(spark, small_dir).collect()
    assert all(row.held_out == is_in_fold(row.doc_id, 1, 5) for row in scores)
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9


def test_predicts_held_out_quality_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    scores = jobs.document_quality(spark, medium_dir).collect()
    assert all(row.held_out == is_in_fold(row.doc_id, 1, 3) for row in scores)
    eval_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.97


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, tmp_path):
    clean = {doc_id: " ".join(generate_words(doc_id, 150)) for doc_id in range(40)}
    low_quality = {
        doc_id: "### ".join(generate_words(doc_id, 150)).upper()
        for doc_id in range(40, 60)
    }
    unique_text = " ".join(generate_words(61, 100))
    # The password is a dummy test value.
    duplicates = {
        60: " ".join(replace_words(generate_words(0, 150), 70)),
        61: f"{unique_text} {' '.join(generate_words(1, 150)[20:90])} password=made-up-for-this",
    }
    rows = [*(clean | low_quality | duplicates).items(), (5, clean[5]), *EDGE_CASE_ROWS]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(60)]
    chunks_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, rows, labels)
    ).filter("doc_id < 9000")

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    ids_by_doc = {}
    for doc_id, _, packed in collect_sorted_tuples(chunks_df, "doc_id", "start", "ids"):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(packed, "<u4").tolist())
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == clean | {61: f"{unique_text}  password=[REDACTED]"}


def test_text_modifying_stage_preserves_columns_and_recomputes_n_chars(spark):
    text = " ".join(generate_words(0, 60))
    deduplicated_df = stages.cut_repeated_passages(
        spark,
        create_documents_df(spark, [(1, text), (2, f"é {text}"), (3, None)]),
        "unused",
    )
    assert deduplicated_df.columns == SCHEMA.names
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "n_chars") == [
        (1, text, len(text)),
        (2, "é ", 2),
        (3, None, 0),
    ]
    assert (
        collect_sorted_tuples(deduplicated_df, "key", "spans")
        == [("extra", "extra")] * 3
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, [], [(1, 1)])
        ).collect()
        == []
    )


def test_removes_all_fifty_word_duplicates_and_leaves_other_documents_unchanged(
    spark, small_dir, given
):
    seen_passages, seen_shingles = set(), set()
    for row in jobs.deduplicated_texts(spark, small_dir).orderBy("doc_id").collect():
        words = tokenize(given[row.doc_id]["text"])
        is_seen = [shingle in seen_shingles for shingle in word_ngrams(words, 5)]
        assert seen_passages.isdisjoint(word_ngrams(tokenize(row.text), 50))
        assert (
            row.n_removed_chars == 0
            or max(map(sum, word_ngrams(is_seen, 46))) >= 0.7 * 46
        )
        seen_passages.update(word_ngrams(words, 50))
        seen_shingles.update(word_ngrams(words, 5))
