"""Test chunked token counting against tokenizing each text in a single pass."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import to_pandas
from tillguard.llm.token_counts import count_tokens

# Fragments whose tokenization depends on the surrounding text.
FRAGMENTS = (*" \n\u00a0'ls7é😀漢!,.", "  ", "'ll", "the", "<|endoftext|>", "<|")


@pytest.mark.parametrize(
    ("name", "chunk_chars", "overlap"),
    [
        ("byte_bpe_50k.json", 97, 48),
        ("byte_bpe_50k.json", 10_000, 48),
        ("word_bpe_49k.json", 101, 64),
    ],
)
def test_counts_are_independent_of_chunk_boundaries(spark, name, chunk_chars, overlap):
    rng = random.Random(1)
    path = brute_force.tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(300))) for _ in range(300)),
    ]
    counts = to_pandas(
        count_tokens(make_documents_df(spark, texts), path, chunk_chars, overlap),
        "doc_id",
    )
    assert counts.n_tokens.tolist() == brute_force.token_counts(texts, path)


def test_widens_overlap_only_at_misaligned_chunk_boundaries(spark):
    texts = [
        prose(0, 900),
        *(f"{prose(1, 400)} {'ab' * n} {prose(2, 400)}" for n in (50, 300)),
        " " * 900,
    ]
    path = brute_force.tokenizer_path()
    counts = to_pandas(
        count_tokens(
            make_documents_df(spark, texts), path, chunk_chars=200, overlap=100
        ),
        "doc_id",
    )
    assert counts.n_tokens.tolist() == brute_force.token_counts(texts, path)
    n_merged = [
        -(-(len(text) - 100) // 200) - n_chunks
        for text, n_chunks in zip(texts, counts.n_chunks)
    ]
    assert n_merged[:2] == [0, 0] and 2 <= n_merged[2] <= 3 and counts.n_chunks[3] == 1


def test_long_run_in_large_duplicated_text_merges_only_affected_chunks(spark):
    text = f"{prose(1, 150_000)} {'ab' * 100_000} {prose(2, 150_000)}"
    path = brute_force.tokenizer_path()
    docs_df = make_documents_df(spark, [text])
    counts = to_pandas(count_tokens(docs_df.union(docs_df), path))
    assert counts.n_tokens.tolist() == brute_force.token_counts([text], path) * 2
    assert (len(text) // 16_384 - counts.n_chunks).between(10, 13).all()
