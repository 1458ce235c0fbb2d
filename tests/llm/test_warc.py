"""Tests for WARC derivatives. All captures, including the malformed ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import json
from http.client import parse_headers

import pytest

from rentlens.llm.html_text import parse_page
from rentlens.llm.warc import build_derivatives, write_archives
from rentlens.operators.frames import create_local_df
from tests.helpers import get_physical_plan
from tests.llm.corpora import random_text, with_conflicting_columns

PAGE = (
    '<!DOCTYPE html><html><head><meta name=author content="A &amp; B"><title>Caf&eacute;</title>'
    '<script src=/x.js>var t="</p>";</script></head><body><!-- <p>hidden --><h1>Größe</h1>'
    "<p>One <b>bo</b>ld\n line, 1 < 2<br><A title=\"a > b\" HREF='/next?a=1&amp;b=2'>Next <i>page</i></a>"
)
TEXT = "Größe\nOne bold line, 1 < 2\nNext page"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(name, payload, http_headers="Content-Type: text/html", kind="response"):
    block = (
        f"HTTP/1.1 200 OK\r\nVia: a\r\nVia: b\r\n{http_headers}\r\n\r\n".encode()
        + payload
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: https://example.org/{name}\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(payload)}\r\nX-Note: folded\r\n line\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def read_records(data):
    """Yield the headers and block of each WARC record, using the standard library's header parser."""
    stream = io.BytesIO(data)
    while version := stream.readline():
        headers = parse_headers(stream)
        block = stream.read(int(headers["Content-Length"]))
        assert (version, stream.read(4), headers["WARC-Block-Digest"]) == (
            b"WARC/1.1\r\n",
            b"\r\n\r\n",
            sha1(block),
        )
        yield headers, block


def build_derivatives_from_records(spark, records):
    return build_derivatives(
        with_conflicting_columns(
            create_local_df(spark, [[record] for record in records], "record binary")
        )
    )


def test_written_records_are_valid_linked_and_preserve_source_headers(spark, tmp_path):
    derivatives_df = build_derivatives_from_records(
        spark, [response("a", PAGE.encode()), response("b", b"")]
    ).coalesce(1)
    assert "Exchange" not in get_physical_plan(derivatives_df)
    write_archives(derivatives_df, str(tmp_path / "out"))
    [(metadata, envelope_json), _], [(conversion, text), (_, empty_text)] = (
        read_records(
            gzip.decompress(
                next(tmp_path.glob(f"out/warc_type={kind}/*.gz")).read_bytes()
            )
        )
        for kind in ("metadata", "conversion")
    )
    assert (text.decode(), empty_text) == (TEXT, b"")
    assert (
        metadata["WARC-Concurrent-To"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    for headers in (metadata, conversion):
        assert (headers["WARC-Refers-To"], headers["WARC-Target-URI"]) == (
            "<urn:test:a>",
            "https://example.org/a",
        )
        assert headers["WARC-Date"] == "2020-01-02T03:04:05Z"
        assert headers["WARC-Source-Payload-Digest"] == sha1(PAGE.encode())
    envelope = json.loads(envelope_json)
    assert len(envelope["WARC-Header-Metadata"]) == 8
    assert ["X-Note", "folded line"] in envelope["WARC-Header-Metadata"]
    assert envelope["HTTP-Response-Metadata"]["Headers"] == [
        ["Via", "a"],
        ["Via", "b"],
        ["Content-Type", "text/html"],
    ]
    assert envelope["HTML-Metadata"] == {
        "Title": "Café",
        "Metas": [{"name": "author", "content": "A & B"}],
        "Links": [
            {"path": "SCRIPT@/src", "url": "/x.js"},
            {"path": "A@/href", "url": "/next?a=1&b=2", "text": "Next page"},
        ],
    }


def test_handles_edge_case_and_malformed_records(spark):
    gzipped = gzip.compress(PAGE.encode())
    long_text = random_text(0, 900_000)
    chunked_body = b"5\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    cases = {
        "chunked": (
            chunked_body,
            "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
        ),
        "latin": (
            "<meta charset=latin-1>Größe".encode("latin-1"),
            "Content-Type: text/html",
        ),
        "plain": (b"a <b> \xff", "Content-Type: text/plain; charset=nonsense"),
        "image": (b"\x89PNG\r\n\r\n", "Content-Type: image/png"),
        "garbled": (b"not gzip", "Content-Encoding: gzip"),
        "long": (long_text.encode(), "Content-Type: text/html"),
    }
    records = [response(name, *case) for name, case in cases.items()] + [
        response("altered", b"good").replace(b"good", b"evil"),
        response("cut", b"whole text")[:-9],
        response("twice", b"same"),
        response("twice", b"same"),
        response("request", b"", kind="request"),
        None,
        b"junk",
    ]
    rows = build_derivatives_from_records(spark, records).collect()
    named_rows = [
        (row.refers_to[len("<urn:test:") : -1], row) for row in rows if row.record
    ]
    texts = {
        name: next(read_records(row.record))[1].decode()
        for name, row in named_rows
        if row.warc_type == "conversion"
    }
    assert texts == {
        "chunked": TEXT,
        "latin": "Größe",
        "plain": "a <b> �",
        "long": long_text,
        "altered": "evil",
        "cut": "whole",
        "twice": "same",
    }
    assert {name for name, row in named_rows if row.warc_type == "metadata"} == {
        *texts,
        "image",
        "garbled",
    }
    assert {name: row.problem for name, row in named_rows if row.problem} == {
        "garbled": "payload can't be inflated",
        "altered": "block digest mismatch; payload digest mismatch",
        "cut": "truncated; block digest mismatch; payload digest mismatch",
    }
    assert len({row.record_id for _, row in named_rows}) == len(named_rows) - 2
    assert [row.problem for row in rows if not row.record] == ["not a WARC record"] * 2
    assert build_derivatives_from_records(spark, []).isEmpty()


@pytest.mark.parametrize(
    "opening", ["<!--", "<script>", "<a href='", "<a ", "<title", "</", "<a x=", "<?"]
)
def test_unclosed_markup_skips_remaining_input_in_linear_time(opening):
    assert parse_page("shown" + opening * 200_000).text == "shown"
