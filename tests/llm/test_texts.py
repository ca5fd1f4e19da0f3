"""Personal data, tokens, licenses, languages, web pages and archives."""

import base64
import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersmith.llm import bpe, language, licenses, pii, warc

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def passes_luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    for kind, (pattern, check) in rules.items():
        out += [(kind, *m.span()) for m in re.finditer(pattern, text) if check(m)]
    return out


def test_strict_spans_match_plain_patterns(spark):
    # Made-up addresses and numbers, mixed with random signs.
    rng = random.Random(5)
    signs = [*"ab0123456789" * 2, *"@.+ -()_%é\n" * 2, "a@b.co", "4111111111111111", "+49 30 1234567", "1.2.3.4"]
    texts = [None, "", "1" * 50_000, "a@" + "b." * 5_000 + "c", "+" + "1 " * 5_000]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(1_500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pii.with_spans(docs).orderBy("doc_id").collect()
    assert [[(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["strict"]] for r in rows] == list(map(plain_spans, texts))
    assert pii.with_spans(docs.limit(0)).count() == 0


def test_numbers_side_by_side_are_found_and_masked(spark):
    # Made-up numbers. The strict phone pattern runs on into the address behind it.
    rows = [(i, f"é call +1 (555) 555-{i:04d} now, or mail n{i}@shop.test") for i in range(60)]
    rows.append((99, "é reach +1 (555) 555-0199 203.0.113.9 today"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = pii.with_spans(docs).select("doc_id", pii.masked(F.col("text"), F.col("spans")).alias("text"))
    texts = dict(map(tuple, masked.collect()))
    assert texts[7] == "é call [PHONE] now, or mail [EMAIL]"
    assert texts[99] == "é reach [PHONE] [IP] today"


def test_tokens_equal_the_library_and_round_trip(spark):
    rng = random.Random(2)
    letters = [chr(rng.randrange(32, 0x2500)) for _ in range(900)] + [*"  \n\t'sdt<>|"] * 30
    texts = [None, "", "a" * 3_000, "</w> x</w>y <|endoftext|>hi", "ΣΑΣ é ½ é 🎉🎉", "don't WE'LL"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(50))) for _ in range(1_500)]
    library = Tokenizer.from_file(VOCABULARY)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", bpe.encoded(F.col("text"), VOCABULARY).alias("ids"))
    rows = docs.withColumn("text", bpe.decoded(F.col("ids"), VOCABULARY)).orderBy("id").collect()
    both = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", bpe.round_trip(F.col("text"), VOCABULARY).alias("r"))
    assert [(r["ids"], r["decoded"]) for r in both.orderBy("id").select("r.*").collect()] == [(r["ids"], r["text"]) for r in rows]
    assert [r["ids"] for r in rows] == want
    assert [r["text"] for r in rows] == [library.decode(ids, skip_special_tokens=False) for ids in want]


def test_licenses_are_found_exact_and_changed(spark):
    notice = licenses.NOTICES["mit"][0]
    cases = [
        (None, 0, None, None, [], []),
        ("", 0, None, None, [], []),
        ("cc by nc, CC-BY-NC", 2, 0, 3, ["cc-by-nc"], ["cc-by-nc"]),
        ("under the under the MIT license", 1, 2, 2, ["mit"], ["mit"]),
        ("under the mİt license", 0, None, None, [], []),
        (notice.replace("free of charge", "free of any charge"), 0, None, None, [], ["mit"]),
        (licenses.NOTICES["gpl-2"][0], 0, None, None, [], ["gpl-2"]),
        ("permission is granted to copy", 0, None, None, [], []),
    ]
    docs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id long, text string")
    rows = licenses.with_licenses(docs.union(docs)).orderBy("doc_id")
    got = rows.select("text", "n_base", "first_word", "last_word", "base_labels", "labels").collect()
    assert list(map(tuple, got)) == [c for c in cases for _ in range(2)]


def test_short_notices_are_found_with_one_word_changed(spark):
    bsd = licenses.NOTICES["bsd"][0]
    cases = [
        (bsd.replace("source and", "source or"), ["bsd"]),
        (bsd.replace("binary forms", "binary or other forms"), []),
        (bsd.replace("following conditions", "conditions"), ["bsd"]),
        (licenses.NOTICES["bsd"][1].replace("binary form must", "any form should"), ["bsd"]),
        ("Distributed under CC BY-SA 4.0", ["cc-by-sa"]),
        ("Licensed under CC BY-ND 4.0", []),
        ("Unlike the MIT License", []),
        ("Licensed under the GNU General Public License, version 3", ["gpl-3"]),
    ]
    docs = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id long, text string")
    rows = licenses.with_licenses(docs).orderBy("doc_id").collect()
    assert [(r["text"], r["labels"]) for r in rows] == cases


def test_licenses_in_random_texts_equal_a_plain_search(spark):
    rng = random.Random(8)
    phrases = {p: (label, p.split()) for p, label in licenses.PHRASES.items()}
    short = {(label, tuple(re.findall("[a-z0-9]+", t.lower()))) for label, ts in licenses.NOTICES.items() for t in ts}
    short = sorted(s for s in short if len(s[1]) - 2 < licenses.SHORT)
    texts = []
    for _ in range(150):
        parts = [rng.choice(["the", "license", "mit", "under", "version", "2", "cc", "by", "nc", "apache", "all"]) for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = rng.choice([w for _, w in phrases.values()] + [list(w) for _, w in short])
        texts.append(" ".join(parts))
    columns = "doc_id long, text string, score string, hash int, template int, near int"
    docs = spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in enumerate(texts)], columns)
    rows = licenses.with_licenses(docs).orderBy("doc_id").collect()
    assert len(rows) == len(texts) and {(r["hash"], r["template"], r["near"]) for r in rows} == {(1, 2, 3)}
    for row in rows:
        words = row["text"].split()
        places = lambda wanted: [i for i in range(len(words)) if words[i : i + len(wanted)] == list(wanted)]
        found = [(i, label) for label, wanted in phrases.values() for i in places(wanted)]
        assert (row["n_words"], row["n_base"]) == (len(words), len(found))
        assert (row["first_word"], row["last_word"]) == ((min(found)[0], max(found)[0]) if found else (None, None))
        assert row["base_labels"] == sorted({label for _, label in found})
        assert {label for label, wanted in short if places(wanted)} <= set(row["labels"])


def test_no_documents_have_no_licenses(spark):
    assert licenses.with_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_languages_are_told_apart_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    samples = language.language_samples(docs.where(~held_out))
    found = docs.where(held_out).select("lang", language.predicted_language(F.col("text"), samples)["lang"].alias("told"))
    right, n = found.select(F.count_if(F.col("lang") == F.col("told")), F.count("*")).first()
    assert right >= 0.95 * n > 0


def test_texts_without_letters_or_samples_have_no_language():
    known = language.Classifier({"en": "the and with", "de": "der und mit"}, 0.02)
    assert [known.predict(t)[0] for t in (None, "", "123 !?", "the and with the")] == ["und", "und", "und", "en"]
    assert language.Classifier({}, 0.02).predict("text") == ("und", 0.0, False)


def page(text, menu="Home", more=""):
    return (
        f"<html><head><title>t</title></head><body><nav><ul><li>{menu}</ul></nav><div class='ad'>Buy</div><div>Follow us</div>"
        f"<div><p>{text} &amp; more<p>second<br>line</div><div id=comments><p>first!</div><script>x='</p>'</script>{more}"
    )


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.mark.parametrize("min_bytes", [0, 10])
def test_archives_round_trip(spark, scratch, min_bytes):
    long = "<p>é" + "x é" * 40_000
    pages = [None, "", "WARC/1.1\r\nWARC/1.1WARC/1.1\r\n\r\n", long, long, "\r\n\r\n", "\r\n\r\n", "0\r\n\r\n"]
    rows = [(i, "http://a.test/b c\r\nX: y" if i % 2 else None, html) for i, html in enumerate(pages)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archive", min_bytes)
    found = {r["page_id"]: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    contents = [(html or "").encode() for html in pages]
    assert len(found) == len(pages)
    for i, content in enumerate(contents):
        record, first = found[i], contents.index(content) if len(content) >= min_bytes else i
        assert record["complete"] and record["payload_bytes"] == len(content)
        assert record["digest"] == base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert (record["kind"], record["refers"]) == (("response", None) if first == i else ("revisit", found[first]["id"]))
        assert bytes(record["payload"]) == (content if first == i else b"")


def test_repeated_rows_of_several_segments_all_come_back(spark, scratch):
    long, other = "<p>é" + "x é" * 40_000, "y" * 150_000
    rows = [(1, long), (1, long), (1, other), (2, long), (None, long), (None, long), (None, other), (None, "")]
    pages = spark.createDataFrame([(i, None, html) for i, html in rows], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive")
    found = warc.read_archive(spark, f"{scratch}/archive").collect()
    assert len({r["id"] for r in found}) == len(rows) and all(r["complete"] for r in found)
    got = [(r["page_id"], bytes(r["payload"]).decode()) for r in found if r["kind"] == "response"]
    assert sorted(got, key=str) == sorted([row for row in rows if row != (2, long)], key=str)
    (revisit,) = (r for r in found if r["kind"] == "revisit")
    assert revisit["page_id"] == 2 and revisit["refers"] in {r["id"] for r in found if r["page_id"] == 1}


def test_a_missing_segment_is_reported(spark, scratch):
    records = warc.records_of(1, None, "x" * 200_000, "D", 200_000, None)
    spark.createDataFrame([(r,) for r in records[:-2] + records[-1:]], "value string").write.option("lineSep", "\r\n\r\n").text(f"{scratch}/cut")
    row = warc.read_archive(spark, f"{scratch}/cut").first()
    assert (row["complete"], row["payload"]) == (False, None)


def test_changed_content_of_the_right_length_is_reported(spark, scratch):
    # The second record's content is corrupted on purpose.
    digest = base64.b32encode(hashlib.sha1(b"right").digest()).decode()
    records = [warc.records_of(i, None, html, digest, 5, None)[0] for i, html in enumerate(["right", "wrong"])]
    spark.createDataFrame([(r,) for r in records], "value string").write.option("lineSep", "\r\n\r\n").text(f"{scratch}/changed")
    rows = warc.read_archive(spark, f"{scratch}/changed").orderBy("page_id").collect()
    assert [(r["complete"], r["payload"]) for r in rows] == [(True, b"right"), (False, None)]


def foreign_record(kind, number, block, length=None, version="1.0", **fields):
    """A record as other programs write it."""
    lines = [f"WARC/{version}", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", "WARC-Target-URI: <http://a.test/WARC/1.0/x>"]
    lines += [f"{name.replace('_', '-')}:{value}" for name, value in fields.items()]
    lines.append(f"Content-Length: {len(block) if length is None else length}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def http(body, *fields):
    return "\r\n".join(["HTTP/1.1 200 OK", *fields]).encode() + b"\r\n\r\n" + body


@pytest.mark.parametrize("zipped", [True, False])
def test_archives_of_other_writers_are_read(spark, tmp_path, zipped):
    # Made-up archives; records 4, 6 and 9 are damaged on purpose.
    sha1 = lambda value: "sha1:" + base64.b32encode(hashlib.sha1(value).digest()).decode()
    inner = foreign_record("response", 99, http(b"inner"))
    chunked = b"3\r\nabc\r\n2;x=y\r\nde\r\n0\r\n\r\n"
    form = {"Content_Type": "application/http; msgtype=response"}
    records = [
        foreign_record("warcinfo", 1, b"format: WARC File Format 1.0\r\nsee WARC/1.0\r\n", Content_Type="application/warc-fields"),
        foreign_record("response", 2, http(b"\xff\x00page"), **form),
        foreign_record("response", 3, http(inner + b"WARC/1.1\r\nA: b" + inner), version="1.1", **form),
        foreign_record("response", 4, http(b"cut"), length=300, **form),
        foreign_record("response", 5, http(chunked, "Transfer-Encoding: chunked"), WARC_Payload_Digest=sha1(chunked), **form),
        foreign_record("response", 6, http(b"5\r\nab", "Transfer-Encoding: chunked"), **form),
        foreign_record("response", 7, http(b"plain", "Transfer-Encoding: chunked"), WARC_Payload_Digest=sha1(b"plain"), **form),
        foreign_record("response", 8, b"192.0.2.1", Content_Type="text/dns"),
        foreign_record("response", 9, http(b"end"), length=10**30, **form),
    ]
    rng = random.Random(4)
    signs = [b"WARC/1.", b"0\r\nA:", b"\r\n\r\n", b"WAR", b"C/1", b"x"]
    more = [b"".join(rng.choices(signs, k=rng.randrange(600))) for _ in range(60)]
    files = {"a": records, "b": [foreign_record("response", 100 + i, http(body), **form) for i, body in enumerate(more)]}
    for name, content in files.items():
        path = tmp_path / f"{name}.warc{'.gz' if zipped else ''}"
        path.write_bytes(b"".join(gzip.compress(r) if zipped else r for r in content))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        rows = warc.read_archive(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = {int(r["id"].removeprefix("urn:uuid:")): r["payload"] and bytes(r["payload"]) for r in rows}
    assert len(rows) == len(found) == 69 and {r["url"] for r in rows} == {"http://a.test/WARC/1.0/x"}
    assert {i: found[i] for i in range(2, 10)} == {
        2: b"\xff\x00page", 3: inner + b"WARC/1.1\r\nA: b" + inner, 4: None, 5: b"abcde", 6: None, 7: b"plain", 8: b"192.0.2.1", 9: None
    }
    assert [found[100 + i] or b"" for i in range(60)] == more
    assert {r["id"] for r in rows if not r["complete"]} == {f"urn:uuid:{i}" for i in (4, 6, 9)}


def test_no_pages_make_an_empty_archive(spark, scratch):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archive(spark, f"{scratch}/none").collect() == []
