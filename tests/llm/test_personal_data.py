"""All names, addresses and numbers here are made up for the tests."""

import hashlib
import random
import re
import time

from linecraft.llm.personal_data import find_personal_data, find_spans, fixed_spans, luhn, mod97, personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_equals_the_plain_patterns():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "@", ".", "b.c", "1", "25", "256", "_", " ", "é", "-", "+"]) for _ in range(rng.randrange(30)))
        fixed = fixed_spans(text)
        assert fixed["email"] == [m.span() for m in EMAIL.finditer(text)]
        assert fixed["ip"] == [m.span() for m in IP.finditer(text) if max(map(int, m[0].split("."))) < 256]


def test_checksums():
    assert luhn("4539578763621486") and not luhn("4539578763621487")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")


def test_added_spans_need_a_checksum_or_context():
    kinds = lambda text: [(kind, text[a:b], fixed) for kind, a, b, _, fixed in find_spans(text)]
    assert kinds("é +1 (269) 555-3296 4539578763621486 end") == [
        ("card", "4539578763621486", False),
        ("phone", "+1 (269) 555-3296", False),
    ]
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32.") == [("iban", "GB82 WEST 1234 5698 7654 32", False)]
    assert kinds("call 269 555 3296") == [("phone", "269 555 3296", False)]
    assert kinds("part 269 555 3296 or 123-45-6789") == []


def test_account_numbers_end_where_their_country_says():
    accounts = lambda text: [text[a:b] for kind, a, b, *_ in find_spans(text) if kind == "iban"]
    spain, austria = "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201"
    assert accounts(f"{spain} BIC CAIXESBB") == [spain]
    assert accounts(f"{austria} 2024 EUR") == [austria]
    assert accounts(f"{spain} {austria} {spain.replace(' ', '')} BANK") == [spain, austria, spain.replace(" ", "")]
    assert accounts(f"AB12 CDEF {austria}") == [austria]
    assert accounts(f"{spain}9 BIC") == accounts("ES92 2100 0418 4502 0005 1332 BIC") == []


def test_long_runs_take_linear_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" + " " * 300_000, "a@" * 150_000, "ES91 " * 60_000):
        find_spans(run)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "x@y.zz")], "doc_id long, text string").selectExpr("*", "0 AS Spans")
    found = {(r.doc_id, len(r.spans)) for r in find_personal_data(docs).collect()}
    assert found == {(1, 0), (2, 0), (3, 1)}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_digest(spark, workdir):
    rows = [(1, "é a@b.cc 1.2.3.4 and 5.6.7.8"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    one, two = personal_data(spark, workdir).orderBy("doc_id").collect()
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (1, 2, 0, 0)
    assert one.spans == "email:2:8,ip:9:16,ip:21:28"
    assert one.base_sha256 == hashlib.sha256(one.spans.encode()).hexdigest()
    assert (two.n_email, two.spans, two.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())


def test_a_text_of_many_spans_takes_seconds():
    text = "".join(f"account GB82WEST12345698765432, call +49 30 {1000000 + k} or x{k}@a.test " for k in range(100_000))
    start = time.monotonic()
    spans = find_spans(text)
    assert time.monotonic() - start < 60
    assert len(spans) == 300_000
    ordered = sorted((s[1], s[2]) for s in spans)
    assert all(a[1] <= b[0] for a, b in zip(ordered, ordered[1:]))
