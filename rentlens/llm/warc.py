"""Derive metadata and plain-text conversion records from the WARC responses in a web crawl.

Both are WARC 1.1 records (ISO 28500). They reference the source response in ``WARC-Refers-To``, copy its URI and
date, and have their own digests; the metadata record also preserves all of the response's headers and digests.
Record IDs are derived deterministically from the response bytes, so task retries are idempotent. No shuffle is needed.
"""

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rentlens.llm.html_text import ParsedPage, parse_page

RECORD_END = b"\r\n\r\n"
HTML_TYPES = ("text/html", "application/xhtml+xml")
MAX_DECOMPRESSED_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_DERIVATIVE_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "warc_type": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "block_digest": pa.string(),
        "content_length": pa.int64(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


class Message(NamedTuple):
    """A parsed WARC record or HTTP response: start line, ordered header fields and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Parse a message, splitting headers from the body at the first blank line and unfolding multiline headers."""
        header_bytes, *body = _BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = re.sub(
            r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace")
        ).split("\n")
        pairs = (line.split(":", 1) for line in lines if ":" in line)
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, value in pairs],
            b"".join(body),
        )

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the value of the first header matching ``name`` (case-insensitive), or ``default``."""
        return next(
            (value for field, value in self.fields if field.lower() == name.lower()),
            default,
        )


def build_derivatives(records_df: DataFrame) -> DataFrame:
    """Build derivative records for the WARC responses in the binary ``record`` column (one record per row).

    Each output row contains one new ``record`` and its main headers. Every response produces a ``metadata`` record.
    Responses with an HTML or plain-text payload, even an empty one, also produce a ``conversion`` record, which the
    metadata record references in ``WARC-Concurrent-To``. ``problem`` reports truncation, digest mismatches and
    decoding errors; a payload that decompresses to more than ``MAX_DECOMPRESSED_BYTES`` is a decoding error.

    Other record types are skipped. A row that is null or not a WARC record with an ID produces a single row with
    only ``problem`` set. Responses are not deduplicated, and other input columns are ignored.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in (record for batch in batches for record in batch["record"]):
            for row in _derive_records(record.as_py() or b""):
                rows.append(row)
                buffered_bytes += len(row.get("record", b"")) + 256
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _DERIVATIVE_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _DERIVATIVE_SCHEMA)

    return records_df.select(F.col("record").cast("binary")).mapInArrow(
        convert_batches, from_arrow_schema(_DERIVATIVE_SCHEMA)
    )


def write_archives(derivatives_df: DataFrame, path: str) -> None:
    """Write ``build_derivatives`` output to a new directory as gzipped WARC files, partitioned by ``warc_type``."""
    stripped_record = F.expr(
        f"string(substring(record, 1, length(record) - {len(RECORD_END)}))"
    )
    output_df = derivatives_df.where("record IS NOT NULL").select(
        "warc_type", stripped_record.alias("record")
    )
    output_df.write.partitionBy("warc_type").text(
        path, compression="gzip", lineSep=RECORD_END.decode()
    )


def digest(data: bytes) -> str:
    """Return a labeled digest in the conventional WARC format: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _derive_records(data: bytes) -> Iterator[dict]:
    source = Message.parse(data)
    length_match = re.fullmatch(r"\d{1,18}", source.get("Content-Length", ""))
    if not (
        source.first_line.startswith("WARC/")
        and source.get("WARC-Record-ID")
        and length_match
    ):
        yield {"problem": "not a WARC record"}
        return
    if source.get("WARC-Type", "").lower() != "response":
        return
    block = source.body[: int(length_match[0])]
    response = (
        Message.parse(block)
        if block.startswith(b"HTTP/")
        else Message("", source.fields, block)
    )
    problems = (
        ["truncated"]
        if len(block) < int(length_match[0]) or source.get("WARC-Truncated")
        else []
    )
    digests = {}
    for part, content in (("Block", block), ("Payload", response.body)):
        declared_digest = source.get(f"WARC-{part}-Digest")
        digests[part] = declared_digest or digest(content)
        if declared_digest and _is_digest_mismatch(declared_digest, content):
            problems.append(f"{part.lower()} digest mismatch")
    try:
        page = _read_payload(response)
    except ValueError as error:
        page = None
        problems.append(str(error))

    namespace = uuid.UUID(bytes=hashlib.sha256(data).digest()[:16])
    conversion_id, metadata_id = (
        f"<{uuid.uuid5(namespace, warc_type).urn}>"
        for warc_type in ("conversion", "metadata")
    )
    source_info = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "source_block_digest": digests["Block"],
        "source_payload_digest": digests["Payload"],
        "problem": "; ".join(problems) or None,
    }
    envelope = json.dumps(
        _build_metadata_envelope(source, response, digests, page),
        ensure_ascii=False,
        separators=(",", ":"),
    )
    yield _build_record(
        source_info,
        "metadata",
        metadata_id,
        "application/json",
        envelope,
        conversion_id if page else None,
    )
    if page:
        yield _build_record(
            source_info,
            "conversion",
            conversion_id,
            "text/plain; charset=utf-8",
            page.text,
        )


def _is_digest_mismatch(declared_digest: str, content: bytes) -> bool:
    """Return True if a Base32 or hex digest does not match ``content``. Unknown algorithms return False."""
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _read_payload(response: Message) -> ParsedPage | None:
    """Parse an HTML or plain-text payload, or return None for other types. A missing Content-Type defaults to HTML."""
    content_type = response.get("Content-Type", HTML_TYPES[0])
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return None
    body = (
        _decode_chunked(response.body)
        if "chunked" in response.get("Transfer-Encoding", "").lower()
        else response.body
    )
    body = _decompress_body(body, response.get("Content-Encoding", "").lower())
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    return (
        parse_page(text) if media_type in HTML_TYPES else ParsedPage(text, None, [], [])
    )


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding. Return the body unchanged if the crawler already decoded it."""
    chunks, offset = [], 0
    while (header := _CHUNK_HEADER.match(body, offset)) and (
        chunk_size := int(header[1], 16)
    ):
        offset = header.end() + chunk_size
        chunks.append(body[header.end() : offset])
    return b"".join(chunks) if chunks or header else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                body, MAX_DECOMPRESSED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) <= MAX_DECOMPRESSED_BYTES:
            return decompressed
    raise ValueError("payload can't be inflated")


def _build_metadata_envelope(
    source: Message, response: Message, digests: dict[str, str], page: ParsedPage | None
) -> dict:
    """Build the metadata record body. Headers are stored as lists of pairs to preserve order and duplicates."""
    is_http = bool(response.first_line)
    return {
        "WARC-Header-Metadata": source.fields,
        "Block-Digest": digests["Block"],
        "HTTP-Response-Metadata": (
            {"Status-Line": response.first_line, "Headers": response.fields}
            if is_http
            else None
        ),
        "Payload-Digest": digests["Payload"],
        "Payload-Length": len(response.body),
        "HTML-Metadata": page
        and {"Title": page.title, "Metas": page.metas, "Links": page.links},
    }


def _build_record(
    source_info: dict,
    warc_type: str,
    record_id: str,
    content_type: str,
    content: str,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode(errors="replace")
    record_info = {
        "record_id": record_id,
        "warc_type": warc_type,
        "block_digest": digest(block),
        "content_length": len(block),
    }
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source_info["warc_date"],
        "WARC-Target-URI": source_info["target_uri"],
        "WARC-Refers-To": source_info["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Source-Block-Digest": source_info["source_block_digest"],
        "WARC-Source-Payload-Digest": source_info["source_payload_digest"],
        "WARC-Block-Digest": record_info["block_digest"],
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        source_info
        | record_info
        | {"record": f"WARC/1.1\r\n{header_text}\r\n".encode() + block + RECORD_END}
    )
