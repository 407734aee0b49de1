"""Write web pages as WARC 1.1 archives, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from almoner.functions.sql import literal
from almoner.llm.staging import stage
from almoner.operators.frames import summarize
from almoner.operators.salting import join_lookup

PAGE_ID_HEADER = "WARC-Page-ID"
# Standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base 32 alphabets used by `conv` and by RFC 4648, respectively.
NUMERIC_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per `(page_id, url, html)` row to a new directory, one archive per partition.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the highest id
    is a `response` and the others are `revisit` records that refer to it. Payloads are deduplicated
    by SHA-256, so a SHA-1 collision causes no data loss. Spark's text writer commits the files, so a
    retried task leaves no partial archive.

    Null html becomes an empty payload and a null url becomes `about:blank`; line breaks in a url are
    percent-encoded. A page without an id is always a response, and duplicate rows are each
    written. Empty input produces an empty archive, and extra columns are ignored.
    """
    hashed_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).selectExpr("*", "sha2(payload, 256) AS identity")
    eligible_df = hashed_df.filter(f"length(payload) >= {min_revisit_bytes}")
    counts_df = summarize(
        eligible_df,
        ["identity"],
        {"original": "max(page_id)", "pages": "count(page_id)"},
    )
    joined_df = join_lookup(
        hashed_df,
        stage(counts_df.filter("pages > 1").drop("pages")),
        ["identity"],
        "left",
        "page_id",
    )
    date = literal(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    http_head = _format_headers(
        "'HTTP/1.1 200 OK'",
        {
            "Content-Type": "'text/html; charset=utf-8'",
            "Content-Length": "length(payload)",
        },
    )
    blocks_df = joined_df.selectExpr(
        "*", "page_id < original AS is_revisit"
    ).selectExpr("*", f"IF(is_revisit, {http_head}, {http_head} || payload) AS block")
    warc_head = _format_headers(
        "'WARC/1.1'",
        {
            "WARC-Type": "IF(is_revisit, 'revisit', 'response')",
            "WARC-Record-ID": _record_id("page_id", date),
            "WARC-Date": date,
            "WARC-Target-URI": r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')",
            "WARC-Payload-Digest": f"'sha1:' || {base32_sha1('payload')}",
            "WARC-Profile": f"IF(is_revisit, '{REVISIT_PROFILE}', NULL)",
            "WARC-Refers-To": f"IF(is_revisit, {_record_id('original', date)}, NULL)",
            PAGE_ID_HEADER: "page_id",
            "Content-Type": "'application/http; msgtype=response'",
            "Content-Length": "length(block)",
        },
    )
    blocks_df.selectExpr(f"string({warc_head} || block)").write.text(
        output_dir, compression="none", lineSep="\r\n\r\n"
    )


def base32_sha1(payload: str) -> str:
    """Return SQL for the uppercase base 32 SHA-1 of an expression. Ten hex digits map to eight characters."""
    groups = (
        f"lpad(conv(substring(sha1({payload}), {start}, 10), 16, 32), 8, '0')"
        for start in (1, 11, 21, 31)
    )
    return (
        f"translate(concat({', '.join(groups)}), '{NUMERIC_DIGITS}', '{BASE32_DIGITS}')"
    )


def _format_headers(first_line: str, fields: dict[str, str]) -> str:
    """Return SQL for the header lines and trailing blank line, as binary. Null fields are omitted."""
    lines = ", ".join(f"'{name}: ' || {value}" for name, value in fields.items())
    return rf"binary(concat_ws('\r\n', {first_line}, {lines}, '', ''))"


def _record_id(page_id: str, date: str) -> str:
    """Return SQL for a name-based UUID, so a revisit can derive its response's record id without a join."""
    digest = f"md5(concat_ws(' ', coalesce(string({page_id}), url), identity, {date}))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
