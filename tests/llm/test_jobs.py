"""Every job over whole small tables with odd rows, each column against a plain version."""

import base64
import hashlib
import os
import random
import re
import tempfile
import zlib

import pytest
from test_filters import lowered, plain_fingerprint, plain_groups, plain_passages
from test_texts import plain_spans
from tokenizers import Tokenizer

from ordersmith.llm import jobs, licenses

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, score string, hash int, words string, slot int, _piece int, found int",
    "benchmark": "item_id string, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string, digest string, size int, copy int",
    "embeddings": "vec_id long, label int, embedding array<float>",
}
PER_DOCUMENT = (
    jobs.quality_rules, jobs.document_shards, jobs.benchmark_passages, jobs.near_duplicates, jobs.token_digests,
    jobs.personal_data, jobs.license_labels, jobs.document_languages,
)
ITEMS = [("q2", "Which river flows past the old town"), ("q10", " ".join(f"q{i}" for i in range(20))), ("none", None), ("empty", "")]


def texts():
    # Made-up sentences, addresses and numbers.
    rng = random.Random(11)
    parts = [
        "The river and the town", "der Fluss und die Stadt", "under the MIT license", "CC-BY-NC", "Apache License, Version 2",
        "mail a.b@shop.test", "203.0.113.9", "4111 1111 1111 1111", "+49 30 1234567", "é½ ", "\n", "\t# <b>", *(t for _, t in ITEMS if t),
    ]
    made = [" ".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(60)]
    copies = [made[3], made[3] + " x"]
    return [None, "", " \n", "1234 !?", "x" * 30_000, "the town " * 9_000, *made, *copies]


def save(spark, **tables):
    folder = tempfile.mkdtemp(prefix="ordersmith-test-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def rows():
    return [(i, t, [None, "en", "de"][i % 3], "s", i, "w", 1, 2, 3) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def folder(spark, rows):
    return save(spark, documents=rows, benchmark=ITEMS, labels=[(i, i % 2, None) for i in range(30)] + [(None, None, None)])


def result(job, spark, folder):
    return {r["doc_id"]: r for r in job(spark, folder).collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", PER_DOCUMENT)
def test_repeated_rows_and_rows_without_an_id_are_kept(spark, job):
    docs = [(1, "the same text", "en"), (1, "the same text", "en"), (1, None, None), (None, "no id", "de"), (None, None, None)]
    found = job(spark, save(spark, documents=[(*d, None, None, None, None, None, None) for d in docs])).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["1", "1", "1", "None", "None"]


@pytest.mark.parametrize("job", [*PER_DOCUMENT, jobs.page_texts, jobs.archived_pages, jobs.nearest_vectors])
def test_empty_tables_give_no_rows(spark, job):
    assert job(spark, save(spark)).collect() == []


def test_base_rules_bind_the_verdict(spark, folder, rows):
    found = result(jobs.quality_rules, spark, folder)
    assert len(found) == len(rows)
    for r in found.values():
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_shards_describe_each_text(spark, folder, rows):
    found = result(jobs.document_shards, spark, folder)
    for i, text, *_ in rows:
        raw, r = (text or "").encode(), found[i]
        assert (r["size"], r["text_crc32"], r["law"]) == (len(raw) + 1, zlib.crc32(raw), "key")
        assert r["grown_shard"] in (r["shard"], 8)
    for shard in range(8):
        slots = sorted(r["slot"] for r in found.values() if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_benchmark_passages(spark, folder, rows):
    found = result(jobs.benchmark_passages, spark, folder)
    for i, text, *_ in rows:
        n_words, n_hit, items = plain_passages(text, ITEMS)
        want = (n_words, n_hit, len(items), sha256(",".join(items)), n_hit > 0 and 20 * n_hit >= n_words)
        assert tuple(found[i])[1:6] == want


def test_near_duplicates(spark, folder, rows):
    prints = {i: plain_fingerprint(text) for i, text, *_ in rows}
    groups = plain_groups(set(prints.values()), 2)
    first = {}
    for i in sorted(prints):
        first.setdefault(groups[prints[i]], i)
    want = {i: (i, f"{p:016x}", first[groups[p]]) for i, p in prints.items()}
    assert {i: tuple(r) for i, r in result(jobs.near_duplicates, spark, folder).items()} == want


def test_token_digests(spark, folder, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = result(jobs.token_digests, spark, folder)
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(found[i]) == (i, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))


def test_personal_data(spark, folder, rows):
    found = result(jobs.personal_data, spark, folder)
    for i, text, *_ in rows:
        spans = plain_spans(text)
        written = [":".join(map(str, s)) for s in spans]
        counts = tuple(sum(kind == s[0] for s in spans) for kind in ("email", "ip", "card", "phone"))
        assert tuple(found[i])[1:6] == (*counts, sha256(",".join(written)))
        assert set(written) <= set(found[i]["spans"].split(",")) | {""}


def test_license_labels(spark, folder, rows):
    found = result(jobs.license_labels, spark, folder)
    for i, text, *_ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        labels = sorted({label for _, label in places})
        first, last = (min(places)[0], max(places)[0]) if places else (None, None)
        assert tuple(found[i])[1:6] == (len(words), len(places), first, last, ",".join(labels))
        assert set(labels) <= set(found[i]["labels"].split(",")) and 0 <= found[i]["score"] <= 1


def test_document_languages(spark, folder, rows):
    found = result(jobs.document_languages, spark, folder)
    for i, text, *_ in rows:
        assert found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= found[i]["score"] <= 1
        assert (found[i]["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))


def test_archived_pages(spark):
    # The last two pages hold record marks.
    html = [None, "", "<p>é", "<p>é", "x" * 200_000, "x" * 200_000, "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "WARC/1.0" * 20_000]
    pages = [(10 - i, None if i % 2 else f"http://a.test/{i}", h, "d", 1, 2) for i, h in enumerate(html)]
    found = {r["page_id"]: tuple(r) for r in jobs.archived_pages(spark, save(spark, pages=pages)).collect()}
    assert len(found) == len(pages)
    for i, _, text, *_ in pages:
        raw = (text or "").encode()
        first = min(j for j, _, other, *_ in pages if (other or "") == (text or ""))
        digest = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert found[i] == (i, len(raw), digest, *(("response", None) if i == first else ("revisit", first)))


def test_page_texts(spark):
    html = "<nav>Home</nav><article><p>One &amp;\n two<p>three</article>"
    pages = [(1, "http://a.test", html, "d", 1, 2), (1, "http://a.test", html, "d", 1, 2), (None, None, None, None, None, None)]
    found = sorted(map(tuple, jobs.page_texts(spark, save(spark, pages=pages)).collect()), key=str)
    assert found == [(1, "http://a.test", "One & two\nthree", 15)] * 2 + [(None, None, "", 0)]


def test_nearest_vectors(spark):
    rng = random.Random(6)
    vectors = [(i, 0, [rng.randrange(-8, 8) / 4 for _ in range(6)]) for i in range(160)]
    odd = [(200, 0, None), (250, 0, [1.0, None]), (300, 0, [float("nan")] * 6)]
    found = [tuple(r)[:4] for r in jobs.nearest_vectors(spark, save(spark, embeddings=vectors + odd)).collect()]
    score = lambda a, b: int(sum(256 * x * 256 * y for x, y in zip(a, b, strict=True)))
    want = []
    for i, _, v in vectors[::50]:
        best = sorted((-score(v, w), j) for j, _, w in vectors if j != i)[:5]
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted(found) == want
