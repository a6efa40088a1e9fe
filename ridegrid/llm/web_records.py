"""Derived records of a web crawl: a metadata and a plain-text conversion record for each response.

Both are WARC/1.1 records. They name the response they come from in
WARC-Refers-To and repeat its target address, so that a text can be traced to
the page it was taken from. Every record has its own identifier, which depends
only on the response, and digests of its block; a re-run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm.corpus import table

RECORDS = "response_id string, payload_digest string, metadata_id string, metadata string, conversion_id string, conversion string, text string"
# Between two records of a WARC file.
RECORD_END = "\r\n\r\n"

_DROPPED = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|nav|svg|head)\b.*?(?:</\1\s*>|$)", re.S | re.I)
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
_LANG = re.compile(r"<html[^>]*\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\s[^>]*?href\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|blockquote|pre|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*(?:>|$)")


def plain_text(page: str) -> str:
    """The readable text of a page, one line for each block; markup, scripts and menus are left out."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", re.sub(r"\s+", " ", _DROPPED.sub(" ", page)))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def record_id(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(10).join(parts))}>"


def record(kind: str, identifier: str, refers_to: str, address: str, date: str, content_type: str, block: str) -> str:
    """One WARC record: headers, an empty line and the block."""
    data = block.encode()
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": identifier,
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": re.sub(r"\s", "%20", address),
        "WARC-Date": date,
        "WARC-Block-Digest": digest(data),
        "Content-Type": content_type,
        "Content-Length": str(len(data)),
    }
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n" + block


def derived(key: str, address: str, page: str, date: str) -> tuple[str, ...]:
    """A row of ``RECORDS`` for one response."""
    payload = digest(page.encode())
    response = record_id("response", key, address, payload)
    title, lang = _TITLE.search(page), _LANG.search(page)
    fields = {
        "source-payload-digest": payload,
        "source-content-length": str(len(page.encode())),
        "title": " ".join(html.unescape(title[1]).split()) if title else "",
        "language": lang[1] if lang else "",
    }
    links = ["outlink: " + " ".join(html.unescape("".join(found)).split()) for found in _LINK.findall(page)]
    metadata = "".join(f"{line}\r\n" for line in [*(f"{k}: {v}" for k, v in fields.items() if v), *links])
    text = plain_text(page)
    about, converted = record_id("metadata", response), record_id("conversion", response)
    return (
        response, payload,
        about, record("metadata", about, response, address, date, "application/warc-fields", metadata),
        converted, record("conversion", converted, response, address, date, "text/plain; charset=utf-8", text),
        text,
    )


def derivatives(key: Column, address: Column, page: Column, date: str) -> Column:
    """A struct column of ``RECORDS`` for each response.

    ``date`` (ISO 8601, UTC) is when the derived records count as made. Null
    addresses and pages are empty; an empty page gives records with an empty text.
    Responses alike in key, address and page have the same identifiers.
    """

    @F.pandas_udf(RECORDS)
    def build(keys: pd.Series, addresses: pd.Series, pages: pd.Series) -> pd.DataFrame:
        given = zip(keys.fillna(""), addresses.fillna(""), pages.fillna(""), strict=True)
        return pd.DataFrame([derived(*row, date) for row in given], columns=[c.split()[0] for c in RECORDS.split(", ")])

    return build(key.cast("string"), address, page)


def write(found: DataFrame, path: str) -> None:
    """Write the records of ``page_derivatives`` as compressed WARC files, each response's two side by side."""
    both = found.select(F.explode(F.array("metadata", "conversion")).alias("value"))
    both.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def page_derivatives(spark: SparkSession, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Metadata and conversion records of every page."""
    found = derivatives(F.col("page_id"), F.col("url"), F.col("html"), date)
    return table(spark, folder, "pages").select("page_id", "url", found.alias("r")).select("page_id", "url", "r.*")
