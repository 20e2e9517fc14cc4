"""Download URLs, select the latest successful responses, and extract links from HTML pages.

A response table has one row per attempt: ``response_id``, ``url``, ``fetched_at``, ``status`` and ``body``.
"""

from __future__ import annotations

import ftplib
import html
import http.client
import netrc
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import names
from tideline.operators.tables import keep_latest
from tideline.runtime import checkpoint, columns_except
from tideline.sources.files import expand_rows
from tideline.storage import Entry

HTTP_OK = 200
HTTP_NOT_FOUND_STATUSES = (404, 410)
ATTEMPT_ORDER_COLUMNS = ["fetched_at", "response_id"]
MAX_CONNECTIONS_PER_HOST = 8
CHUNK_SIZE_BYTES = 1 << 20

_NOT_FOUND_ERRORS = (
    FileNotFoundError,
    NotADirectoryError,
    IsADirectoryError,
    ftplib.error_perm,
)

# Pages are scanned in a single pass. Comments and raw-text elements are consumed whole to skip anchors
# inside them, and all other tags are consumed whole to skip markup inside their attribute values.
_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES_PATTERN = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE_PATTERN})*+"
_MARKUP_PATTERN = (
    r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))"
    rf"|<(script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES_PATTERN}>.*?(?:</\1(?=[\s/>])|\z)"
    rf"|<a(?=[\s/>])({_ATTRIBUTES_PATTERN})>"
    rf"|<[a-z]{_ATTRIBUTES_PATTERN}(?:>|\z)"
)
_NON_HREF_ATTRIBUTE_PATTERN = (
    rf"(?!href(?![^\s/=]))[^\s/][^\s/=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?+"
)
_FIRST_HREF_PATTERN = rf"(?is)\A(?:[\s/]++|{_NON_HREF_ATTRIBUTE_PATTERN})*+href\s*+=\s*+({_ATTRIBUTE_VALUE_PATTERN})"
_QUOTED_VALUE_PATTERN = r"""(?s)\A(["'])(.*)\1\z"""


def get_latest_bodies(responses: DataFrame) -> DataFrame:
    """Return the ``body`` of the latest HTTP 200 response for each ``url`` that has one. Null bodies become empty."""
    ok_responses = responses.filter(F.col("status") == HTTP_OK).select(
        "url", *ATTEMPT_ORDER_COLUMNS, "body"
    )
    return keep_latest(ok_responses, ["url"], ATTEMPT_ORDER_COLUMNS).select(
        "url", F.coalesce("body", F.lit(b"")).alias("body")
    )


def extract_links(pages: DataFrame, suffix: str) -> DataFrame:
    """Replace each page's ``body`` with one row per anchor whose ``href`` ends in ``suffix``, indexed by ``link_no``."""
    anchors = F.array_remove(
        F.regexp_extract_all(F.col("body").cast("string"), F.lit(_MARKUP_PATTERN), 2),
        "",
    )
    hrefs = F.arrow_udf(_decode_entities, "array<string>")(F.transform(anchors, _href))
    links = F.filter(hrefs, lambda href: href.endswith(suffix))
    return pages.select(
        *columns_except(pages, "body"), F.posexplode(links).alias("link_no", "href")
    )


def _href(attributes: Column) -> Column:
    return F.regexp_replace(
        F.regexp_extract(attributes, _FIRST_HREF_PATTERN, 1),
        _QUOTED_VALUE_PATTERN,
        "$2",
    )


def _decode_entities(hrefs: pa.Array) -> pa.Array:
    has_ampersand = pc.match_substring(hrefs.values, "&")
    decoded = pa.array(
        map(html.unescape, hrefs.values.filter(has_ampersand).to_pylist()),
        hrefs.values.type,
    )
    return pa.ListArray.from_arrays(
        hrefs.offsets, pc.replace_with_mask(hrefs.values, has_ampersand, decoded)
    )


class TransferError(Exception):
    """A failed download. Records the error type as ``kind`` but omits the message, which could leak a password."""

    def __init__(self, status: int | None, kind: str) -> None:
        super().__init__(status, kind)
        self.status, self.kind = status, kind

    @property
    def is_final(self) -> bool:
        """Whether the error is permanent and should not be retried."""
        return (
            self.status is not None
            and self.status < 500
            and self.status != http.client.TOO_MANY_REQUESTS
        )


def download(
    urls: DataFrame,
    connections: int = MAX_CONNECTIONS_PER_HOST,
    attempts: int = 3,
    timeout: float = 60.0,
) -> DataFrame:
    """Fetch each distinct ``url`` (http, https, ftp or file) and return the responses, with any ``error``.

    Failures are returned as rows instead of raised. At most ``connections`` downloads per host run concurrently,
    and the result is checkpointed to avoid refetching. FTP credentials come from each executor's ``~/.netrc``,
    and credentials embedded in URLs are stripped from the result. For bodies too large to fit in a row, use
    :class:`tideline.sinks.landing.LandingZone`.
    """
    targets = repartition_by_host(
        urls.select(F.col("url").alias("target")).distinct(), "target", connections
    )
    fetch = partial(_fetch, attempts=attempts, timeout=timeout)
    responses = expand_rows(
        targets.withColumn("url", names.strip_credentials_col("target")),
        ["target"],
        fetch,
        "fetched_at timestamp, status int, body binary, error string",
        batch_rows=8,
    )
    return checkpoint(
        responses.select(F.xxhash64("url", "fetched_at").alias("response_id"), "*")
    )


def repartition_by_host(requests: DataFrame, url: str, connections: int) -> DataFrame:
    """Repartition requests so that each host spans at most ``connections`` partitions, regardless of other hosts."""
    host = F.lower(F.regexp_extract(names.strip_credentials_col(url), "://([^/]*)", 1))
    n_partitions = max(
        connections, requests.sparkSession.sparkContext.defaultParallelism
    )
    partition_key = F.pmod(F.hash(host), n_partitions) + F.pmod(
        F.hash(url), connections
    )
    return requests.repartitionById(n_partitions, F.pmod(partition_key, n_partitions))


def stream(url: str, timeout: float) -> Iterator[bytes]:
    """Yield a response body in chunks, for use on executors. Raises :class:`TransferError` on failure or truncation."""
    try:
        with urllib.request.urlopen(
            _add_ftp_credentials(url), timeout=timeout
        ) as response:
            remaining_bytes = int(response.headers.get("Content-Length") or 0)
            while chunk := response.read(CHUNK_SIZE_BYTES):
                remaining_bytes -= len(chunk)
                yield chunk
    except urllib.error.HTTPError as error:
        raise TransferError(error.code, type(error).__name__) from None
    except (
        ValueError,
        http.client.HTTPException,
        netrc.NetrcParseError,
        *ftplib.all_errors,
    ) as error:
        causes = (getattr(error, "reason", None), error.__cause__)
        is_not_found = any(isinstance(cause, _NOT_FOUND_ERRORS) for cause in causes)
        raise TransferError(
            int(http.client.NOT_FOUND) if is_not_found else None, type(error).__name__
        ) from None
    if remaining_bytes > 0:
        raise TransferError(None, http.client.IncompleteRead.__name__)


def pauses(attempts: int) -> Iterator[int]:
    """Yield attempt numbers, sleeping with exponential backoff before each retry."""
    for attempt in range(attempts):
        time.sleep(2**attempt - 1)
        yield attempt


def list_ftp_folder(root_url: str, path: str, timeout: float = 60.0) -> list[Entry]:
    """List a directory under an FTP URL non-recursively, for use on executors."""
    url_parts = urllib.parse.urlsplit(_add_ftp_credentials(root_url))
    with ftplib.FTP(timeout=timeout) as ftp:
        ftp.connect(url_parts.hostname, url_parts.port or ftplib.FTP_PORT)
        ftp.login(
            *[
                urllib.parse.unquote(part or "")
                for part in (url_parts.username, url_parts.password)
            ]
        )
        ftp.cwd("." + urllib.parse.unquote(url_parts.path) + path)
        try:
            entries = [
                (name, facts)
                for name, facts in ftp.mlsd()
                if facts["type"].lower() in ("file", "dir")
            ]
        except ftplib.error_perm:
            entries = [
                (name, _probe_ftp_facts(ftp, name))
                for name in ftp.nlst()
                if name not in (".", "..")
            ]
    return [_parse_ftp_entry(name, facts) for name, facts in entries]


def _probe_ftp_facts(ftp: ftplib.FTP, name: str) -> dict[str, str]:
    """Detect an entry's type on older servers that only list names. It is a directory if ``CWD`` succeeds."""
    original_dir = ftp.pwd()
    try:
        ftp.cwd(name)
    except ftplib.error_perm:
        return {"type": "file"}
    ftp.cwd(original_dir)
    return {"type": "dir"}


def _parse_ftp_entry(name: str, facts: dict[str, str]) -> Entry:
    modified_at = (
        datetime.strptime(facts["modify"][:14] + "Z", "%Y%m%d%H%M%S%z")
        if "modify" in facts
        else None
    )
    return Entry(
        name,
        facts["type"].lower() == "dir",
        int(facts["size"]) if "size" in facts else None,
        modified_at,
    )


def _fetch(url: str | None, attempts: int, timeout: float) -> Iterator[tuple]:
    for _ in pauses(attempts):
        try:
            body = b"".join(stream(url or "", timeout))
        except TransferError as error:
            yield datetime.now(UTC), error.status, None, error.kind
            if error.is_final:
                return
        else:
            yield datetime.now(UTC), HTTP_OK, body, None
            return


def _add_ftp_credentials(url: str) -> str:
    url_parts = urllib.parse.urlsplit(url)
    if url_parts.scheme != "ftp" or url_parts.username:
        return url
    try:
        credentials = netrc.netrc().authenticators(url_parts.hostname)
    except FileNotFoundError:
        return url
    if credentials is None:
        return url
    user, _, password = (
        urllib.parse.quote(part or "", safe="") for part in credentials
    )
    return url_parts._replace(netloc=f"{user}:{password}@{url_parts.netloc}").geturl()
