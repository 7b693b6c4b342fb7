"""Derived web-archive records.

From each archived HTTP response two records are made: a ``metadata`` record
that describes the response and a ``conversion`` record with the page's plain
text.  Both name the response in ``WARC-Refers-To`` and keep its address and
date; the metadata keep its HTTP headers and digests.  A response that is no text,
such as an image, has a metadata record only.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import small_batches, small_batches_for

#: Columns of a response; ``http`` is the record's block: status line, headers,
#: an empty line and the body.
RESPONSE = "record_id string, target_uri string, date string, block_digest string, payload_digest string, http binary"
RECORD = ("type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
          "block_digest string, source_payload_digest string, content_length long, block string")

_UNSEEN = {b: re.compile(e, re.I) for b, e in {
    "<!--": "-->", **{f"<{n}": rf"</{n}\s*>" for n in ("script", "style", "template", "noscript", "head")}}.items()}
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|main|aside|blockquote|pre|hr|title|form|dl|dt|dd)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title", re.I)
_ANCHOR = re.compile(r"<a\b[^>]*>", re.I)
_LINK = re.compile(r"\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_TEXT = re.compile(r"text/|application/(?:[\w.-]+\+)?(?:xml|json)\b|application/(?:java|ecma)script|$", re.I)


def digest(data: bytes) -> str:
    """A labelled digest as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _without_unseen(page: str) -> str:
    """The page without comments, scripts and the like, in one pass.  An opening
    tag that is never closed is left, and the others of its kind are not looked at."""
    kinds, done, at = dict(_UNSEEN), [], 0
    while kinds:
        begin = re.compile("|".join(k if k == "<!--" else rf"{k}\b" for k in kinds), re.I)
        for opening in iter(lambda: begin.search(page, at), None):
            kind = opening[0].lower()
            closing = kinds[kind].search(page, opening.end())
            if not closing:
                # Nothing before this place is open, so the others go on from here.
                done.append(page[at:opening.start()])
                at = opening.start()
                del kinds[kind]
                break
            done += [page[at:opening.start()], " "]
            at = closing.end()
        else:
            break
    return "".join(done) + page[at:]


def _without(tags: re.Pattern, text: str, instead: str) -> str:
    """``text`` with ``tags`` replaced.  Behind the last ">" no tag can end."""
    end = text.rfind(">") + 1
    return tags.sub(instead, text[:end]) + text[end:]


def plain_text(page: str) -> str:
    """The text a reader sees: a line for each block, entities resolved.  It takes
    time in proportion to the page, whatever tags are left open."""
    text = html.unescape(_without(_TAG, _without(_BREAK, _without_unseen(page.replace("\n", " ")), "\n"), ""))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def page_title(page: str) -> str | None:
    """What stands in the page's first title element."""
    closing = _TITLE_END.search(page)
    head = page[:closing.start()] if closing else ""
    opening = _TITLE.search(head, 0, head.rfind(">") + 1)
    return " ".join(html.unescape(head[opening.end():]).split()) if opening else None


def page_links(page: str) -> list[str]:
    """The addresses that the page links to."""
    links = (_LINK.search(tag[0]) for tag in _ANCHOR.finditer(page, 0, page.rfind(">") + 1))
    return [html.unescape(link[1] or link[2] or link[3] or "") for link in links if link]


def split_response(http: bytes) -> tuple[str, list[list[str]], bytes]:
    """Status line, headers in their order, and body."""
    head, _, body = http.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [[name.strip(), value.strip()] for name, _, value in (line.partition(":") for line in lines)], body


def header(headers: list[list[str]], name: str) -> str:
    """The value of a header, or "" without one."""
    return next((value for key, value in headers if key.lower() == name), "")


def unpack(headers: list[list[str]], body: bytes) -> bytes:
    """The body as it was before transfer: chunks joined and decompressed.

    A damaged body is used as far as it can be read; one in an unknown coding is
    left as it is."""
    if "chunked" in header(headers, "transfer-encoding").lower():
        at, parts = 0, []
        while (end := body.find(b"\r\n", at)) >= 0:
            size = re.match(rb"\s*([0-9a-fA-F]+)", body[at:end])
            if not size or not int(size[1], 16):
                break
            parts.append(body[end + 2:end + 2 + int(size[1], 16)])
            at = end + 4 + int(size[1], 16)
        body = b"".join(parts) or body  # some archives keep the header but not the chunks
    for coding in reversed(header(headers, "content-encoding").lower().replace(" ", "").split(",")):
        if coding in ("gzip", "x-gzip", "deflate"):
            for window in (47, -15):  # with a header of either kind, or without
                unpacker, parts = zlib.decompressobj(window), []
                try:
                    for at in range(0, len(body), 1 << 16):
                        parts.append(unpacker.decompress(body[at:at + (1 << 16)]))
                except zlib.error:
                    pass
                if any(parts):
                    body = b"".join(parts)
                    break
    return body


def decode(headers: list[list[str]], body: bytes) -> str:
    """The body as text, by the character set that the headers or the page name, else UTF-8."""
    found = _CHARSET.search(header(headers, "content-type").encode()) or _CHARSET.search(body[:2048])
    try:
        return body.decode(found[1].decode() if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _derived(response: dict) -> Iterator[tuple]:
    status, headers, body = split_response(response["http"] or b"")
    is_text = bool(_TEXT.match(header(headers, "content-type").strip()))
    page = decode(headers, unpack(headers, body)) if is_text else ""
    facts = {"status": status, "headers": headers, "block_digest": response["block_digest"],
             "payload_digest": response["payload_digest"] or digest(body), "payload_length": len(body),
             "title": page_title(page), "links": page_links(page)}
    for kind, media, block in (("metadata", "application/json", json.dumps(facts, ensure_ascii=False)),
                               ("conversion", "text/plain; charset=utf-8", plain_text(page)))[:1 + is_text]:
        source = response["record_id"] or f"{response['target_uri']} {response['date']} {facts['payload_digest']}"
        data = block.encode("utf-8", "replace")
        yield (kind, f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>", response["record_id"],
               response["target_uri"], response["date"], media, digest(data), facts["payload_digest"], len(data), data.decode())


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata record and, for texts, a conversion record (columns ``RECORD``)
    for each response (columns ``RESPONSE``; others are ignored).

    Ids of derived records follow from the response's id, so a repeated run, and
    a repeated row, gives the same ones.  An empty or NULL block gives records
    with no headers and no text; a missing payload digest is computed.
    """
    names = [field.split()[0] for field in RESPONSE.split(", ")]

    def derive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "http"):
            rows = [r for response in batch.to_pylist() for r in _derived(response)]
            columns = list(zip(*rows)) or [()] * 10
            kinds = [pa.int64() if f.endswith(" long") else pa.string() for f in RECORD.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [f.split()[0] for f in RECORD.split(", ")])

    return small_batches_for(responses).select(*names).mapInArrow(derive, RECORD)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """The responses (columns ``RESPONSE``) in WARC files, compressed or not.

    Spark cuts the files where a record's end meets the next one's version, so a
    record that holds another archive in its block ends early."""
    record = F.col("value")
    head = F.substring_index(record, "\r\n\r\n", 1)

    def named(name: str) -> Column:
        found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t\r]*$", 1)
        return F.when(found != "", found)

    block = F.substring(record.cast("binary"), F.octet_length(head) + 5, named("Content-Length").cast("int"))
    columns = {"record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
               "block_digest": "WARC-Block-Digest", "payload_digest": "WARC-Payload-Digest"}
    return (spark.read.option("lineSep", "\r\n\r\nWARC/1.").text(path).filter(named("WARC-Type") == "response")
            .select(*[named(name).alias(c) for c, name in columns.items()], block.alias("http")))


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as compressed WARC/1.1 files in the folder ``path``."""
    fields = {"WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
              "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Block-Digest": "block_digest",
              "Content-Type": "content_type", "Content-Length": "content_length"}
    # A record without a value has no such line.
    lines = [F.concat(F.lit(f"{name}: "), F.col(c).cast("string")) for name, c in fields.items()]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    (records.select(F.concat(head, F.lit("\r\n\r\n"), "block"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
