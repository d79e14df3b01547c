"""Record files, archives and fingerprints: round trips and plain recomputation."""

import gzip
import os
import random
from base64 import b32encode
from hashlib import sha1, sha256
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from opsframe.llm import multiset_hash, token_records, warc
from opsframe.llm.checksums import crc32c
from opsframe.llm.token_records import ByteTokenizer


def test_crc32c_known_values():
    def slow(data):
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
        return crc ^ 0xFFFFFFFF

    assert crc32c([b"123456789"]).tolist() == [0xE3069283]
    rng = random.Random(1)
    parts = [rng.randbytes(n) for n in (4, 5, 8, 31, 32, 33, 1000, 4097)]
    assert crc32c(parts).tolist() == [slow(p) for p in parts]


def test_token_records_round_trip(spark, scratch, small):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").limit(300).collect()]
    rows += [(-5, None), (-4, ""), (-3, "  a\n\n b \t c\x1c d's <|endoftext|> 　x  "), (10**12, "é à\n" * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    files = token_records.write_records(docs, path, 2, folder=f"{scratch}/records")
    want, start = {}, 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want[doc_id] = (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.id: (r.start, r.n_tokens, r.ids_crc32) for r in token_records.read_records(files).collect()} == want
    mixed = token_records.read_shuffled(files, seed=3).collect()
    assert {r.id: crc32(np.array(r.ids, "<u4").tobytes()) for r in mixed} == {i: v[2] for i, v in want.items()}
    assert [r.id for r in mixed] != sorted(want)
    none = token_records.write_records(docs.limit(0), path, 2, folder=f"{scratch}/none")
    assert token_records.read_records(none).count() == 0


def test_archives_hold_each_payload_once(spark, scratch):
    pages = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, "<p>é</p>"), (4, "http://a/ 4\n", None),
             (5, "http://a/5", ""), (6, "http://a/6", "\r\n\r\nContent-Length: 9\r\n\r\n" * 3), (7, "http://a/7", "x" * 3_000_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    files = warc.write_archives(frame, folder=f"{scratch}/warc")
    got = {r.page_id: r for r in warc.read_archives(files).collect()}
    groups = {1: 3, 2: 3, 4: 5}
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), b32encode(sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", groups[page_id]) if page_id in groups else ("response", None))
        assert r.payload == (None if page_id in groups else payload)
    first = files.first().path.removeprefix("file:")
    assert gzip.open(first).read(8) in (b"WARC/1.1", b"")
    nameless = warc.write_archives(frame.selectExpr("CAST(NULL AS LONG) AS page_id", "url", "html"), folder=f"{scratch}/nameless")
    assert [r.page_id for r in warc.read_archives(nameless).collect()] == [None] * frame.count()
    longer = warc.write_archives(frame, folder=f"{scratch}/longer", least_bytes=5)
    assert {r.page_id for r in warc.read_archives(longer).filter("record_type = 'revisit'").collect()} == {1, 2}


def test_fingerprints_ignore_order_and_follow_edits(spark):
    row = spark.createDataFrame([("one, two.\nthree\nthree", "three\none, two.\nthree", "one, two.\nthree", "three")],
                                "a string, b string, c string, d string")
    marks = row.select(*[multiset_hash.fingerprint(F.col(c)).alias(c) for c in "abcd"])
    a, b, c, d = (F.col(name) for name in "abcd")
    r = marks.select(*[multiset_hash.as_text(mark).alias(name) for name, mark in {
        "a": a, "b": b, "c": c, "inserted": multiset_hash.combine(c, d), "deleted": multiset_hash.combine(a, d, -1)}.items()]).first()
    assert r.a == r.b == r.inserted and r.c == r.deleted != r.a


def test_next_documents_and_edited_texts(spark):
    rng = random.Random(4)
    rows = [(i * i - 50, "".join(rng.choice("ab é😀\n., ") for _ in range(rng.choice([0, 1, 2, 7, 400])))) for i in range(60)]
    rows[5] = (rows[5][0], None)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {r.id: r for r in multiset_hash.with_next_halves(docs).collect()}
    texts = [(i, t or "") for i, t in sorted(rows, key=lambda r: r[0])]
    marks = {r.text: r.mark for r in spark.createDataFrame(texts, "id long, text string").select(
        "text", multiset_hash.fingerprint(F.col("text")).alias("mark")).collect()}
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i].next_mark == marks[following]
        assert (got[i].n_chars, sha256(got[i].edited.encode()).hexdigest()) == (
            len(text), sha256(edited.encode()).hexdigest())
    assert multiset_hash.with_next_halves(docs.limit(0)).count() == 0


def test_likeness_follows_the_shared_part(spark):
    # Invented sentences; the second text shares half of the first one's.
    words = [f"w{k}" for k in range(900)]
    sentence = lambda rng: " ".join(rng.choices(words, k=6)) + ". "
    rng = random.Random(6)
    rows = []
    for _ in range(60):
        common = [sentence(rng) for _ in range(20)]
        rows.append(("".join(common + [sentence(rng) for _ in range(20)]),
                     "".join(common + [sentence(rng) for _ in range(20)]), "".join(sentence(rng) for _ in range(40))))
    pairs = spark.createDataFrame(rows, "a string, b string, c string")
    marks = pairs.select(*[multiset_hash.fingerprint(F.col(c)).alias(c) for c in "abc"])
    half, none, same = marks.select(*[F.avg(multiset_hash.likeness(F.col("a"), F.col(c))) for c in "bca"]).first()
    assert abs(half - 0.5) < 0.08 and none < 0.12 and same == 1


def test_ids_equal_encoding_whole_texts():
    # Texts of random pieces, made up for the test: kinds of white space next to letters of many scripts.
    coder = ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(8)
    pieces = ["a", " ", "\n", "\t", "é", " ", " ", "中", "　", "ж", "don't", "12", "!", "😀", "\x85", "<|endoftext|>", "퟿"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(2000)] + [None, ""]
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, coder.id_type).tolist() == coder.tokenizer.encode(text or "", add_special_tokens=False).ids
