"""Write web pages as WARC archives and read archives back.

Pages with equal content are stored once; the others become revisit records that refer to it.
A large record is split into segments, which reading puts together again: continuation records
are grouped by the record they continue, ordered by segment number, checked against the total
length, and freed of their chunked transfer framing.

Spark's text format does the file work: a file is cut at its record marks and streams through one task,
however large it is. A mark may also stand inside a page, so a record ends where its
``Content-Length`` says, and the pieces up to there are joined again. Archives of versions 1.0 and 1.1
are read, whoever wrote them. The writer makes one gzipped file per partition.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.llm.common import send_library

#: What records of every version begin with.
MARK = "WARC/1."
CHUNK = 16_384
SEGMENT = 65_536
DIGITS32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD = "kind string, id string, page_id long, url string, digest string, refers string, origin string, number int, total long, http boolean, block binary, complete boolean"
#: A value of Spark cannot hold more bytes than this.
MOST_BYTES = 2**31 - 1
#: Records handed on at once: so many, or those that hold so many bytes.
BATCH_ROWS, BATCH_BYTES = 1_000, 16_000_000
_FIRST_LINES = re.compile(rb"[01]\r?\n[A-Za-z-]+:")
_HEAD_END = re.compile(rb"\r?\n\r?\n")


def base32_sha1(value: Column) -> Column:
    """SHA-1 in upper-case base 32: twenty bits, or four digits, at a time."""
    hexadecimal = F.sha1(value)
    groups = (F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5))
    return F.translate(F.concat(*groups), DIGITS32, BASE32)


def _framed(text: str) -> Iterator[str]:
    """Chunks with their lengths in front."""
    for at in range(0, len(text), CHUNK):
        piece = text[at : at + CHUNK]
        yield f"{len(piece.encode('utf-8', 'replace')):x}\r\n{piece}\r\n"
    yield "0\r\n\r\n"


def _record(kind: str, record_id: str, block: str, **fields: object) -> str:
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    named = ((name.replace("_", "-"), value) for name, value in fields.items() if value is not None)
    lines += [f"{name if name == 'Content-Type' else f'WARC-{name}'}: {value}" for name, value in named]
    lines.append(f"Content-Length: {len(block.encode('utf-8', 'replace'))}")
    return f"{MARK}1\r\n" + "\r\n".join(lines) + f"\r\n\r\n{block}"


def records_of(
    page_id: object, url: str | None, html: str | None, digest: str, size: int, first: object, copy: object = 1
) -> list[str]:
    """The records of one page: a revisit of page ``first``, or a response in segments.

    ``copy`` tells rows with the same ``page_id`` and content apart."""
    page = None if pd.isna(page_id) else int(page_id)
    name = f"urn:page:{'' if page is None else page}:{digest}:{copy}"
    fields = {"Page_ID": page, "Target_URI": None if url is None else quote(url, safe="/:?#[]@!$&'()*+,;=%~"), "Payload_Digest": f"sha1:{digest}"}
    fields["Content_Type"] = "application/http;msgtype=response"
    if not pd.isna(first):
        block = f"HTTP/1.1 200 OK\r\nContent-Length: {size}\r\n\r\n"
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record("revisit", name, block, Profile=profile, Refers_To=f"<urn:page:{int(first)}:{digest}:1>", **fields)]
    block = "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + "".join(_framed(html or ""))
    parts = [block[i : i + SEGMENT] for i in range(0, len(block), SEGMENT)]
    if len(parts) == 1:
        return [_record("response", name, block, **fields)]
    out = [_record("response", name, parts[0], Segment_Number=1, **fields)]
    for number, part in enumerate(parts[1:], 2):
        total = len(block.encode("utf-8", "replace")) if number == len(parts) else None
        more = {"Segment_Origin_ID": f"<{name}>", "Segment_Number": number, "Segment_Total_Length": total}
        out.append(_record("continuation", f"{name}:{number}", part, **more))
    return out


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files in ``path``.

    Of pages with equal content of at least ``min_bytes`` bytes, the one with the smallest
    ``page_id`` is a response and the others revisit it. A null page is an empty one. Repeated
    rows and rows without a ``page_id`` each get records of their own. Only digests are grouped;
    page contents are dealt out by ``page_id``, so a page with very many copies burdens no task."""
    send_library()
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumns({"digest": base32_sha1(F.col("html")), "size": F.octet_length("html").cast("long")})
    facts = pages.select("page_id", "digest", "size")
    firsts = facts.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    revisits = facts.join(firsts, "digest").where("page_id <> first").select("page_id", "digest", "first").distinct()
    records = F.pandas_udf(
        lambda *columns: pd.Series([records_of(*row) for row in zip(*columns, strict=True)], dtype=object), "array<string>"
    )
    # The join has brought equal rows together in order, so counting them moves nothing again.
    equal = Window.partitionBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = pages.where("page_id is not null").join(revisits, ["page_id", "digest"], "left")
    named = named.withColumn("copy", F.count("*").over(equal).cast("string"))
    # No page revisits one without an id, so those need no number that others can tell.
    unnamed = pages.where("page_id is null").withColumns({"first": F.lit(None).cast("long"), "copy": F.uuid()})
    rows = named.unionByName(unnamed)
    rows = rows.select(F.explode(records("page_id", "url", "html", "digest", "size", "first", "copy")))
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _number(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("-?[0-9]{1,18}", text) else None


def _head(record: bytes | bytearray) -> tuple[dict[str, str], int] | None:
    """The header fields of a record and where its block begins; None if the header has no end."""
    end = _HEAD_END.search(record)
    if not end:
        return None
    lines = (line.partition(":") for line in record[: end.start()].decode("utf-8", "replace").splitlines()[1:])
    return {name.strip().lower(): text.strip() for name, _, text in lines}, end.end()


def whole_records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The records of one file, each without its mark, from the ``pieces`` between its marks.

    Pieces are joined until the record has its stated length and only line ends follow. If no
    join gives that, the record is damaged: it comes with its first piece of content alone, and the search
    goes on at the next piece that begins like a record."""
    source, ahead = iter(pieces), deque()
    mark = MARK.encode()

    def piece(i: int) -> bytes | None:
        while len(ahead) <= i:
            if (more := next(source, None)) is None:
                return None
            ahead.append(more)
        return ahead[i]

    while (first := piece(0)) is not None:
        used = 1
        if _FIRST_LINES.match(first):
            record, joined, head = bytearray(first), 1, _head(first)
            while head is None and (more := piece(joined)) is not None:
                record += mark + more
                joined, head = joined + 1, _head(record)
            # What is kept of a damaged record, up to the first mark in its block.
            rest, used = bytes(record), joined
            end = head[1] + (_number(head[0].get("content-length")) or 0) if head else 0
            while len(record) < end <= MOST_BYTES and (more := piece(joined)) is not None:
                record += mark + more
                joined += 1
            if head and end <= len(record) and not record[end:].strip(b"\r\n"):
                rest, used = bytes(record), joined
            yield rest
        for _ in range(used):
            ahead.popleft()


def parsed_record(value: bytes) -> dict:
    """The fields and block of one record, without its mark; ``complete`` if it has its stated length."""
    fields, start = _head(value) or _head(value + b"\r\n\r\n")
    length = _number(fields.get("content-length"))
    block = value[start:] if length is None else value[start : start + length]
    bare = lambda name: fields.get(name, "").strip("<>") or None
    kind, form = fields.get("warc-type"), fields.get("content-type", "").lower()
    return {
        "kind": kind,
        "id": bare("warc-record-id"),
        "page_id": _number(fields.get("warc-page-id")),
        "url": bare("warc-target-uri"),
        "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "refers": bare("warc-refers-to"),
        "origin": bare("warc-segment-origin-id"),
        "number": _number(fields.get("warc-segment-number")),
        "total": _number(fields.get("warc-segment-total-length")),
        "http": form.startswith("application/http") or (not form and kind in ("response", "revisit")),
        "block": block,
        "complete": len(block) == length,
    }


def _without_chunks(body: bytes) -> bytes:
    """``body`` without chunked transfer framing; a ValueError if it has none or breaks off."""
    at, parts = 0, []
    while True:
        end = body.index(b"\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = end + 1 + size
        if size < 0 or at > len(body):
            raise ValueError("a chunk breaks off")
        parts.append(body[end + 1 : at])
        at = body.index(b"\n", at) + 1


def http_payload(block: bytes, digest: str | None) -> tuple[bytes | None, int | None]:
    """The content of an HTTP response without transfer framing, and its stated length.

    Some writers take the digest of the framed content, and some remove the framing but keep its header
    field, so content that has its digest as it stands is right too. Otherwise there is none."""
    head = _HEAD_END.search(block)
    lines, body = (block[: head.start()], block[head.end() :]) if head else (block, b"")
    fields = {name.strip().lower(): text.strip() for name, _, text in (x.partition(b":") for x in lines.splitlines()[1:])}
    payload: bytes | None = body
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        try:
            payload = _without_chunks(body)
        except ValueError:
            payload = body if digest and has_digest(body, digest) else None
    if payload is not None and not has_digest(payload, digest) and not has_digest(body, digest):
        payload = None
    return payload, _number(fields.get(b"content-length", b"").decode("latin-1"))


def has_digest(payload: bytes, digest: str | None) -> bool:
    """Whether ``payload`` has this SHA-1, in base 32 or hexadecimal. Without a digest, or with
    one of another method (``method:value``), there is nothing to compare."""
    if digest is None or ":" in digest:
        return True
    found = hashlib.sha1(payload)
    return digest.upper() in (base64.b32encode(found.digest()).decode(), found.hexdigest().upper())


def _records_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parsed records from the pieces of files, which follow each other in order."""
    rows = (row for batch in batches for row in zip(batch["file"], batch["piece"], strict=True))
    found, size = [], 0
    for _, pieces in groupby(rows, key=itemgetter(0)):
        for record in map(parsed_record, whole_records(piece for _, piece in pieces)):
            found.append(record)
            size += len(record["block"])
            if size > BATCH_BYTES or len(found) == BATCH_ROWS:
                yield _frame(found)
                found, size = [], 0
    if found:
        yield _frame(found)


def _frame(records: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(records).astype({"page_id": "Int64", "number": "Int32", "total": "Int64"})


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``, one row for each but continuations.

    Columns: ``kind``, ``id``, ``page_id`` (null unless a number), ``url``, ``digest`` and
    ``refers`` from the header, ``payload`` (binary, empty for revisits), ``payload_bytes`` as
    counted, or as stated by revisits, and ``complete``: false if the record is damaged, segments are
    missing or a response's content does not have the SHA-1 that its header states, in which case the
    payload is null. An archive without records gives no rows.

    A gzipped file is read in one task and nothing of it is moved. Other files are read in parallel
    parts, which are then brought together by file and sorted, as a record may lie in two of them."""
    send_library()
    pieces = spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").endswith(".gz").alias("gzipped"),
        F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("piece"),
    )
    split = pieces.where("not gzipped").withColumn("place", F.monotonically_increasing_id())
    split = split.repartition("file").sortWithinPartitions("file", "part", "place")
    parse = lambda df: df.select("file", "piece").mapInPandas(_records_in, RECORD)
    records = parse(pieces.where("gzipped")).union(parse(split))
    facts = ("kind", "id", "page_id", "url", "digest", "refers", "http")
    whole = records.where("number is null").select(*facts, F.array("block").alias("blocks"), "complete")
    segments = records.where("number is not null").groupBy(F.coalesce("origin", "id").alias("id"))
    segments = segments.agg(
        *(F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in facts if c != "id"),
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("segments"),
        F.max("total").alias("total"),
    )
    held = F.aggregate("segments", F.lit(0).cast("long"), lambda n, p: n + F.length(p["block"]))
    complete = F.coalesce(held == F.col("total"), F.lit(False)).alias("complete")
    joined = segments.select(*facts, F.transform("segments", lambda p: p["block"]).alias("blocks"), complete)

    def decode(kinds: pd.Series, digests: pd.Series, http: pd.Series, blocks: pd.Series, complete: pd.Series) -> pd.DataFrame:
        rows = []
        for kind, digest, is_http, parts, ok in zip(kinds, digests, http, blocks, complete, strict=True):
            payload, stated = None, None
            if ok:
                block = b"".join(parts)
                digest = digest if kind == "response" else None
                payload, stated = http_payload(block, digest) if is_http else (block if has_digest(block, digest) else None, None)
            size = stated if kind == "revisit" or payload is None else len(payload)
            rows.append((payload, None if payload is None else size, payload is not None))
        return pd.DataFrame(rows, columns=["payload", "payload_bytes", "complete"]).astype({"payload_bytes": "Int64", "complete": "bool"})

    decode_blocks = F.pandas_udf(decode, "payload binary, payload_bytes long, complete boolean")
    out = whole.union(joined).withColumn("_http", decode_blocks("kind", "digest", "http", "blocks", "complete"))
    return out.select(*facts[:-1], "_http.*")
