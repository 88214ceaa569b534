"""Alignments of two tokenizers against a plain statement, byte by byte."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linecraft.llm import token_alignment
from linecraft.llm.token_alignment import add_link_counts, align_tokens, piece_bytes

FILES = os.environ["TOKENIZER_DIR"]
#: Made up to be hard to align: mixed scripts, marks that look special, long blanks, characters a tokenizer changes.
ODD = [
    None, "", " ", "  two  blanks ", "a", "\n\n\tx\r\n", "<|endoftext|> <s> </s> <unk>", "naïve café ﬁne", "日本語のテキスト", "🙂🙂 👩‍👩‍👧",
    "under▁score", "ＡＢＣ ½", "x" * 3000, " " * 60_000 + "end", "don't we'll I'd", "1234567890 3.14", "é ​ zero", "\x00 \x01",
]


@pytest.fixture(scope="module")
def models():
    with open(f"{FILES}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{FILES}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def plain(models, texts):
    """The expected columns, from each byte's a and b token."""
    a_model = Tokenizer.from_str(models[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    b_bytes = piece_bytes(b_model)
    byte_of = {c: bytes([b]) for b, c in enumerate(_byte_characters())}
    rows = []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = [(i, b"".join(byte_of[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, b_bytes[i]) for i in b_model.encode(text)] if text else []
        if any(b"".join(t for _, t in side) != whole for side in (a, b)):
            a, b = [], []
        owners = [[k for k, (_, t) in enumerate(side) for _ in t] for side in (a, b)]
        ends = [{sum(len(t) for _, t in side[: k + 1]) for k in range(len(side))} if len(side) < 4000 else None for side in (a, b)]
        if None in ends:
            ends = [{i + 1 for i in range(len(o)) if i + 1 == len(o) or o[i] != o[i + 1]} for o in owners]
        cuts = sorted(ends[0] & ends[1])
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(side[k][0]) for k in dict.fromkeys(o[start:cut])) for side, o in zip((a, b), owners)))
            start = cut
        links = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(*owners)))]
        rows.append((len(a), len(b), len(groups), len(links), ";".join(groups), links))
    held = Counter(pair for row in rows for pair in set(row[5]))
    highest = {}
    for (a_id, _), n in held.items():
        highest[a_id] = max(n, highest.get(a_id, 0))
    return [(*row[:5], sum(held[p] == highest[p[0]] for p in row[5]), sum(held[p] for p in row[5])) for row in rows]


def _byte_characters():
    """The character that a byte-level vocabulary writes for each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


@pytest.mark.parametrize("pairs_in_block,remembered", [(2_000_000, 200_000), (700, 10)])
def test_equals_plain_statement(spark, sf001, models, monkeypatch, pairs_in_block, remembered):
    monkeypatch.setattr(token_alignment, "PAIRS_IN_BLOCK", pairs_in_block)
    monkeypatch.setattr(token_alignment, "REMEMBERED", remembered)
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(60).collect()]
    texts = [t[:5000] if t else t for t in texts] + ODD + ODD[:8]
    random.Random(3).shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    aligned = align_tokens(docs, *models, keep=["doc_id"])
    got = {r[0]: tuple(r)[1:] for r in add_link_counts(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect()}
    for i, want in enumerate(plain(models, texts)):
        assert got[i] == want, repr(texts[i])[:200]
    assert got[texts.index("under▁score")][0] == 0 and got[texts.index("a")][0] > 0


def test_repeated_and_empty_rows(spark, models):
    docs = spark.createDataFrame([(None, "same text", 1), (1, "same text", 2), (1, "same text", 2)], "doc_id long, text string, N_A int")
    counted = add_link_counts(align_tokens(docs, *models))
    assert [c.lower() for c in counted.columns].count("n_a") == 1
    assert {(r.n_links, r.n_best, r.count_sum) for r in counted.collect()} == {(2, 2, 6)} and counted.count() == 3
    assert add_link_counts(align_tokens(docs.where(F.lit(False)), *models)).count() == 0
