"""Byte-pair encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm import byte_bpe

RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY_FILE))
VOCABULARY = byte_bpe.Vocabulary(RANKS)
LIBRARY = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})


def test_perfect_hash_is_minimal_and_exact():
    assert len(VOCABULARY.whole.keys) == len(RANKS)
    assert all(VOCABULARY.whole.get(piece) == rank for piece, rank in RANKS.items())
    assert VOCABULARY.whole.get(b"not in there at all") is None
    assert byte_bpe.PerfectHash.build({}).get(b"a") is None


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab é\n\t'stS1!#🙂漢́\x1c\x85|", max_size=60))
def test_encodes_like_the_library(text):
    ids = VOCABULARY.encode(text)
    assert ids == LIBRARY.encode_ordinary(text)
    assert VOCABULARY.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 100_000, "xyz" * 30_000, "漢字" * 20_000, " " * 50_000, "\n \n" * 9_000])
def test_very_long_pieces(text):
    assert VOCABULARY.encode(text) == LIBRARY.encode_ordinary(text)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_corpus_digests(spark, data_root, which):
    folder = f"{data_root}/{which}"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = byte_bpe.token_digests_at(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for row in rows:
        ids = LIBRARY.encode_ordinary(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()


def test_rows_with_nulls_and_extra_columns(spark):
    shared = byte_bpe.share_vocabulary(spark)
    docs = spark.createDataFrame([(1, None, 7), (None, "hi hi", 8), (1, "", 9)],
                                 "doc_id long, text string, n_tokens int")
    rows = byte_bpe.tokenise(docs, shared).collect()
    assert [(r["doc_id"], r["n_tokens"]) for r in rows] == [(1, 0), (None, 2), (1, 0)]
    assert byte_bpe.tokenise(docs.limit(0), shared).count() == 0
