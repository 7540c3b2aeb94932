"""Convert web pages to and from WARC records, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    octet_length,
    replace,
    row_number,
    sequence,
    sha2,
    substring,
    try_element_at,
    when,
)

from airshed.llm.tables import lasting_table, skew_join
from airshed.llm.warc import CHUNK_BYTES

MIN_REVISIT_BYTES = 100

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each ``(page_id, url, html)`` row to a WARC record, split into chunk rows for ``warc.write_archives``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest id becomes the response and
    the others become revisit records with no payload. Smaller payloads are always stored as responses.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``; line breaks in URLs are
    percent-encoded. Null ids sort last. Duplicate rows each get a unique record id, and their revisits refer to
    the first occurrence. Empty input produces no records.
    """
    records = _build_records(pages, min_revisit_bytes)
    is_revisit = col("revisit")
    escaped_url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(escaped_url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Refers-To": when(is_revisit, _record_id(col("first_id"), lit(1))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (octet_length("http_head") + col("stored_bytes")).cast(
            "string"
        ),
    }
    headers = map_from_arrays(array(*map(lit, fields)), array(*fields.values()))

    last_chunk_no = greatest(ceil(col("stored_bytes") / chunk_bytes) - 1, lit(0))
    is_first_chunk = col("chunk_no") == 0
    data = substring(
        "payload", (col("chunk_no") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    return records.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    ).select(
        "record_id",
        "chunk_no",
        (col("chunk_no") == last_chunk_no).alias("last"),
        when(is_first_chunk, headers).alias("headers"),
        when(is_first_chunk, col("http_head")).alias("http_head"),
        when(is_revisit, lit(b"")).otherwise(data).alias("data"),
    )


def chunks_to_pages(chunks: DataFrame) -> DataFrame:
    """Convert the output of ``warc.read_chunks`` to one row per response or revisit record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the original page of
    a revisit), ``url`` and ``intact``. Length and digest are computed from the bytes read; a revisit takes them from
    the response it refers to. ``intact`` is true if that digest matches the declared one. For a revisit whose
    response is missing, length and digest are null and ``intact`` is false.
    """

    def get_header(name: str) -> Column:
        return try_element_at("headers", lit(name))

    records = lasting_table(
        chunks.filter(
            col("last") & get_header("warc-type").isin("response", "revisit")
        ).select(
            get_header("page-id").try_cast("long").alias("page_id"),
            get_header("warc-type").alias("record_type"),
            get_header("warc-target-uri").alias("url"),
            get_header("warc-payload-digest").alias("declared"),
            coalesce(get_header("warc-refers-to"), "record_id").alias("holder"),
            "bytes_so_far",
            "digest_so_far",
        )
    )
    responses = records.filter("record_type = 'response'").select(
        "holder",
        col("page_id").alias("holder_page"),
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
    )
    revisit_counts = records.filter("record_type = 'revisit'").groupBy("holder").count()
    return skew_join(
        records, responses, ["holder"], "page_id", sizes=revisit_counts, how="left"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("holder_page")).alias("refers_to"),
        "url",
        coalesce(
            col("declared") == concat(lit("sha256:"), "payload_digest"), lit(False)
        ).alias("intact"),
    )


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payloads = pages.select(
        "page_id",
        "url",
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    payloads = payloads.withColumns(
        {"size": octet_length("payload"), "digest": sha2("payload", 256)}
    )
    digest_stats = payloads.groupBy("digest").agg(
        count("*").alias("count"), F.min("page_id").alias("first_id")
    )
    duplicates = lasting_table(digest_stats.filter("count > 1"))
    joined = skew_join(
        payloads, duplicates, ["digest"], "page_id", sizes=duplicates, how="left"
    )

    copy_window = Window.partitionBy("digest", "salt", "page_id").orderBy("url")
    is_original = isnull("count") | (
        col("page_id").eqNullSafe(col("first_id")) & (col("copy") == 1)
    )
    is_revisit = ~is_original & (col("size") >= min_revisit_bytes)
    return joined.withColumn("copy", row_number().over(copy_window)).withColumns(
        {
            "record_id": _record_id(col("page_id"), col("copy")),
            "revisit": is_revisit,
            "stored_bytes": when(is_revisit, 0).otherwise(col("size")),
            "http_head": format_string(_HTTP_HEAD, "size").cast("binary"),
        }
    )


def _record_id(page_id: Column, copy_number: Column) -> Column:
    """Derive a deterministic version 8 UUID from the page, so a revisit can refer to its response without a lookup."""
    hex_digest = sha2(concat_ws("/", "digest", copy_number, page_id), 256)
    parts = [
        substring(hex_digest, start, size)
        for start, size in ((1, 8), (9, 4), (13, 3), (16, 3), (19, 12))
    ]
    return format_string("<urn:uuid:%s-%s-8%s-8%s-%s>", *parts)
