"""Aligned tokens against a comparison of every pair of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketlens.llm.token_alignment import align_texts, alignment_measures, byte_level_bytes

TEXTS = ["The quick brown fox", "The quick brown fox", "naïve café déjà vu 🙂 12345", "", None, "a", "two  spaces\n\nline",
         "<|endoftext|> <s> </s> <unk> ▁ x", "▁", "tab\tand\x00zero", "ＦＵＬＬ width ﬁ", "The quick fox " * 300,
         "x" * 3000, " lead and trail ", "中文字符 и кириллица"]


def _tokens(text: str | None):
    """(id, first byte, end) of the tokens of both, or None."""
    folder, to_byte = os.environ["TOKENIZER_DIR"], byte_level_bytes()
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    if not text:
        return None
    known = [(i, bytes(to_byte[c] for c in first.id_to_token(i)))
             for i in first.encode(" " + text, add_special_tokens=False).ids]
    pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
    pieces = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
              for i, p in pieces]
    placed = []
    for tokens in (known, pieces):
        if b"".join(t for _, t in tokens) != (" " + text).encode():
            return None
        at, spans = 0, []
        for i, token in tokens:
            spans.append((i, at, at + len(token)))
            at += len(token)
        placed.append(spans)
    return placed


def _groups(a, b) -> list[str]:
    shared = sorted({end for *_, end in a} & {end for *_, end in b})
    groups, start = [], 0
    for end in shared:
        groups.append("|".join(",".join(str(i) for i, first, last in side if start <= first and last <= end)
                               for side in (a, b)))
        start = end
    return groups


def test_measures_match_brute_force(spark):
    placed = [_tokens(text) for text in TEXTS]
    links = [[(i, j) for i, s, e in p[0] for j, t, f in p[1] if s < f and t < e] if p else [] for p in placed]
    count = Counter(pair for found in links for pair in found)
    best = Counter()
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(TEXTS)], "doc_id long, text string, text_key string")
    found = {r.doc_id: r for r in alignment_measures(docs).collect()}
    assert len(found) == len(TEXTS)
    for i, p in enumerate(placed):
        groups = _groups(*p) if p else []
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if p else ""
        want = (len(p[0]) if p else 0, len(p[1]) if p else 0, len(groups), len(links[i]),
                sum(count[pair] == best[pair[1]] for pair in links[i]), sum(count[pair] for pair in links[i]), digest)
        assert tuple(found[i])[1:] == want, TEXTS[i]
    assert any(p is None for t, p in zip(TEXTS, placed) if t) and sum(p is not None for p in placed) > 8


def test_each_distinct_text_is_aligned_once(spark):
    docs = spark.createDataFrame([(None, "same text")] * 5 + [(1, "other")], "doc_id long, text string")
    assert sorted(r.copies for r in align_texts(docs).collect()) == [1, 5]
    assert [r.n_a for r in alignment_measures(docs).collect() if r.doc_id is None] == [2] * 5
    assert alignment_measures(docs.limit(0)).count() == 0
