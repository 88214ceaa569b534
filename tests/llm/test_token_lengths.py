import base64

from linecraft.llm import token_lengths
from linecraft.llm.token_lengths import add_token_count, length_report

#: A vocabulary of single bytes and one merge, so that lengths can be counted by hand.
RANKS = b"\n".join(base64.b64encode(b) + b" " + str(k).encode() for k, b in enumerate([*(bytes([k]) for k in range(256)), b"ab"]))


def test_counts_whole_texts(spark):
    docs = spark.createDataFrame([(1, "ab ab"), (2, "é"), (3, ""), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in add_token_count(docs, RANKS).collect()} == {1: 3, 2: 2, 3: 0, 4: 0}


def test_counts_texts_with_very_long_blanks(spark):
    docs = spark.createDataFrame([(1, " " * 1_200_000 + "ab"), (2, "ab" + "\n" * 1_200_000)], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in add_token_count(docs, RANKS).collect()} == {1: 1_200_001, 2: 1_200_001}


def test_report_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_lengths, "BLOCK", 4)
    lengths = [0, 0, 1, 3, 3, 3, 4, 7, 8, 21, 21]
    table = spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")
    rows = length_report(table).collect()
    assert sorted(r.context for r in rows) == sorted(set(lengths))
    for r in rows:
        longer = [n for n in lengths if n > r.context]
        assert (r.n_documents, r.n_longer, r.tokens_in_longer) == (lengths.count(r.context), len(longer), sum(longer))
        assert r.truncated_tokens == sum(min(n, r.context) for n in lengths)
        assert abs(r.share_within - (1 - len(longer) / len(lengths))) < 1e-12
    assert length_report(table.limit(0)).count() == 0
