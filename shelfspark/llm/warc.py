"""Web archives: writing captures as WARC records, and assembling captures from records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.joins import broadcast_if_small

# Every record begins with this line, and archives are cut at it when they are read.
VERSION = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write it: every five hexadecimal digits are four letters."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, *parts: Column) -> Column:
    digest = F.md5(F.to_json(F.struct(F.lit(kind), *parts)).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """A whole record; headers that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v) for name, v in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block))
    return F.concat(F.lit(VERSION), F.concat_ws("\r\n", *lines, length), F.lit(GAP), block)


def _chunked(payload: Column) -> Column:
    """The payload in HTTP chunks that split each line which looks like the start of a record."""
    chunks = F.split(payload, r"(?<=WARC/)(?=1\.1\r\n)")
    sized = F.transform(chunks, lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit("\r\n"), c, F.lit("\r\n")))
    return F.concat(F.array_join(sized, ""), F.lit("0" + GAP))


def _unchunked(body: Column) -> Column:
    """What HTTP chunks hold (binary)."""
    def take(state: Column, _: Column) -> Column:
        head = F.substring_index(state["rest"].cast("string"), "\r\n", 1)
        size = F.coalesce(F.conv(F.regexp_extract(head, "^[0-9A-Fa-f]+", 0), 16, 10).cast("int"), F.lit(0))
        first = F.octet_length(head) + 3
        return F.struct(F.when(size > 0, F.substr(state["rest"], first + size + 2)).otherwise(F.lit(b"")).alias("rest"),
                        F.concat(state["done"], F.substr(state["rest"], first, size)).alias("done"))

    start = F.struct(body.alias("rest"), F.lit(b"").alias("done"))
    lines = F.sequence(F.lit(0), F.regexp_count(body.cast("string"), F.lit("\r\n")))
    return F.aggregate(lines, start, take, lambda state: state["done"])


def write_archives(pages: DataFrame, path: str, date: str, shortest_revisit: int = 0) -> None:
    """Write the captured ``pages`` (``page_id``, ``url``, ``html``) as compressed WARC files in the new folder ``path``.

    Every page gives three records that belong together: the request, the
    response and metadata, which holds its ``page_id``; request and metadata name
    the response as concurrent.  Of pages with the same payload of at least
    ``shortest_revisit`` bytes, the one with the largest ``page_id`` (of repeated
    ones, the last row) is stored; the others become revisits that refer to it,
    without the payload.  ``date`` is the time of capture (``2026-01-31T00:00:00Z``).

    Payloads are compared by narrow rows, one for each payload that occurs more
    than once, so pages are written as they are read, without a shuffle, unless
    those rows are too many to be sent to all tasks.  Spark's own text files hold
    the records, so lost tasks leave nothing behind and any file system will do.

    ``pages`` is read twice and must give its rows in the same order, as stored
    tables do.  A NULL ``html`` is empty, and empty payloads are equal.  NULL ids
    and urls are left out of the records.  Other columns are not read.
    """
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("long").alias("page"),
                        F.regexp_replace(F.col("url").cast("string"), r"[\x00-\x20\x7F]", "%20").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumns({"print": F.sha2("payload", 256), "id": _record_id("response", F.lit(date), F.col("row"),
                                                                              F.col("page"), F.col("url"))})
    shared = (rows.filter(F.octet_length("payload") >= shortest_revisit).groupBy("print")
                  .agg(F.max(F.struct("page", "row", "id", "url")).alias("stored"), F.count(F.lit(1)).alias("n"))
                  .filter("n > 1").select("print", "stored").checkpoint())
    rows = rows.join(broadcast_if_small(shared), "print", "left")

    again = F.coalesce(F.col("stored.row") != F.col("row"), F.lit(False))
    address = r"^[^:/?#]*://([^/?#]*)([^#]*)"
    host, target = (F.coalesce(F.regexp_extract("url", address, k), F.lit("")) for k in (1, 2))
    request = F.concat(F.lit("GET "), F.when(F.startswith(target, F.lit("/")), target).otherwise(F.concat(F.lit("/"), target)),
                       F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(GAP))
    cut = F.contains(F.col("payload"), F.lit(VERSION))
    coding = F.when(cut & ~again, F.lit("Transfer-Encoding: chunked"))
    http = F.concat(F.concat_ws("\r\n", F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.coalesce(
        coding, F.concat(F.lit("Content-Length: "), F.octet_length("payload")))), F.lit(GAP))
    body = F.when(again, F.lit("")).when(cut, _chunked(F.col("payload"))).otherwise(F.col("payload"))
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    records = [
        _record({"WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col("id")), **common,
                 "WARC-Concurrent-To": F.col("id"), "Content-Type": "application/http; msgtype=request"}, request),
        _record({"WARC-Type": F.when(again, F.lit("revisit")).otherwise("response"), "WARC-Record-ID": F.col("id"), **common,
                 "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))),
                 "WARC-Profile": F.when(again, F.lit(REVISIT_PROFILE)), "WARC-Refers-To": F.when(again, F.col("stored.id")),
                 "WARC-Refers-To-Target-URI": F.when(again, F.col("stored.url")),
                 "Content-Type": "application/http; msgtype=response"}, F.concat(http, body)),
        _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col("id")), **common,
                 "WARC-Concurrent-To": F.col("id"), "Content-Type": "application/warc-fields"},
                F.concat(F.lit("page-id: "), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit("\r\n")))]
    rows.select(F.concat_ws(GAP, *records)).write.option("lineSep", GAP).text(path, compression="gzip")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, compressed ones too, one row each.

    Returns ``type``, ``id``, ``concurrent_to``, ``refers_to``, ``url``,
    ``digest`` (as written), ``content_length`` and ``block`` (binary).  Spark
    splits large files, and a task holds one record at a time.  A record ends
    where the next begins with the line ``WARC/1.1``; one whose block has this
    line inside is cut short there, which ``content_length`` shows.
    """
    pieces = spark.read.schema("value string").option("lineSep", VERSION).text(path).filter("value != ''")
    head = F.substring_index("value", GAP, 1)
    pieces = pieces.select(head.alias("head"), F.col("value").cast("binary").alias("all"))

    def field(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
        return F.when(found != "", found)

    length = field("Content-Length").cast("int")
    return pieces.select(
        field("WARC-Type").alias("type"), field("WARC-Record-ID").alias("id"), field("WARC-Concurrent-To").alias("concurrent_to"),
        field("WARC-Refers-To").alias("refers_to"), field("WARC-Target-URI").alias("url"),
        field("WARC-Payload-Digest").alias("digest"), length.alias("content_length"),
        F.substr("all", F.octet_length("head") + len(GAP) + 1, length).alias("block"))


def with_payload(responses: DataFrame) -> DataFrame:
    """Add ``http`` (the head of the HTTP message in ``block``) and ``payload`` (what follows it, chunks put together)."""
    http = F.substring_index(F.col("block").cast("string"), GAP, 1)
    body = F.substr("block", F.octet_length("http") + len(GAP) + 1)
    chunked = F.rlike(F.col("http"), F.lit(r"(?i)\r\nTransfer-Encoding:[ \t]*chunked"))
    return responses.withColumn("http", http).withColumn("payload", F.when(chunked, _unchunked(body)).otherwise(body))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture, with its records nested: ``capture_id``, ``request``, ``response``, ``metadata``.

    The records of a capture are joined through their ids: all name the same one
    of them as concurrent, whichever it is, and that one names none.  A
    ``response`` is a record of type response or revisit.  Records that a capture
    lacks are NULL; of several of a kind, the one with the smallest id stays.
    Records without an id, and those of other kinds, are left out.
    """
    capture = F.coalesce("concurrent_to", "id").alias("capture_id")
    fields = [c for c in records.columns if c != "concurrent_to"]

    def of(name: str, *types: str) -> DataFrame:
        chosen = records.filter(F.col("type").isin(*types) & F.col("id").isNotNull()).select(capture, *fields)
        first = chosen.groupBy("capture_id").agg(F.min("id").alias("first"))
        chosen = chosen.join(first, "capture_id").filter("id = first") if name != "response" else chosen
        return chosen.select("capture_id", F.struct(*fields).alias(name))

    sides = [of("response", "response", "revisit"), of("request", "request"), of("metadata", "metadata")]
    joined = reduce(lambda a, b: a.join(b, "capture_id", "full"), sides)
    return joined.select("capture_id", "request", "response", "metadata")


def captured_pages(records: DataFrame) -> DataFrame:
    """What archives say of each page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Size and digest are those of the stored payload; for a revisit, which has
    none, of the payload it refers to, as its own headers state them.
    ``refers_to`` is the ``page_id`` of the capture that a revisit refers to.
    Payloads are measured before the records of a capture are joined, so that
    they need not be shuffled.
    """
    stored = F.col("type") == "response"
    told = F.regexp_extract("http", r"(?i)\r\nContent-Length:[ \t]*(\d+)", 1)
    page = F.regexp_extract(F.col("block").cast("string"), r"(?m)^page-id: (-?\d+)", 1)
    measured = with_payload(records).select(
        "type", "id", "concurrent_to", "refers_to", F.when(F.col("type") == "metadata", page).alias("page"),
        F.when(stored, F.octet_length("payload").cast("string")).when(F.col("type") == "revisit", told).alias("bytes"),
        F.when(stored, base32_sha1(F.col("payload"))).otherwise(F.regexp_replace("digest", "^sha1:", "")).alias("digest"))
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast("long")
    rows = assemble_captures(measured).filter("response is not null").select(
        "response.id", F.col("response.refers_to").alias("stored_id"), number("metadata.page").alias("page_id"),
        number("response.bytes").alias("payload_bytes"), F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type")).checkpoint()
    # Many revisits may refer to one capture: it is looked up once.
    targets = rows.filter("stored_id is not null").select("stored_id").distinct()
    targets = targets.join(rows.select(F.col("id").alias("stored_id"), F.col("page_id").alias("refers_to")), "stored_id")
    return rows.join(broadcast_if_small(targets), "stored_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
