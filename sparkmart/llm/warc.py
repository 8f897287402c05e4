"""Web archives: WARC files written and read by Spark, and their captures merged into one ordered index.

Pages are written as WARC/1.1 records by Spark's text writer, on any file
system it knows.  Equal payloads are stored once: the others are revisit
records that name the first.  Every archive file yields a run of index lines,
``url-key timestamp page ...``, sorted within the file.  The runs are cut at
sampled keys into ranges of bounded size, and a loser tree merges the pieces of
each range, which gives the captures of all files in order of URL and time.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.session import shuffle_partitions

LEAST_SHARED_BYTES = 100
# Limits of an archive, which one task reads whole.
RECORDS_PER_FILE, FILE_BYTES = 2000, 64 << 20
CAPTURES_PER_RANGE = 20_000
_SAMPLES_PER_RANGE = 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF = "\r\n"
_SHIFT = 1 << 63


def with_originals(pages: DataFrame) -> DataFrame:
    """Adds ``refers_to``: the smallest page_id with the same payload, where that is another page.

    ``pages``: page_id, payload, payload_bytes, payload_digest.  Payloads under
    ``LEAST_SHARED_BYTES`` are never shared, nor are those of pages without id.
    """
    shared = pages.filter(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("payload_digest").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).filter("first_id < last_id")
    later = F.col("page_id") > F.col("first_id")
    return pages.join(shared.drop("last_id"), "payload_digest", "left").withColumn(
        "refers_to", F.when(later, F.col("first_id"))).drop("first_id")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(_CRLF)), F.lit(""))


def _page_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, html_col: str, captured: Column) -> None:
    """Writes a record per row of ``pages`` into gzipped WARC files below ``folder``, which must be new.

    A page without html has an empty payload, one without a URL no target.
    Files hold about ``FILE_BYTES`` of payload at most, or one larger page.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    # The mean size of a page, weighed by size, so that a few large pages count.
    size = F.octet_length(payload).cast("double")
    typical = pages.agg(F.try_divide(F.sum(size * size), F.sum(size))).first()[0] or 1.0
    records = max(1, min(RECORDS_PER_FILE, int(FILE_BYTES / max(typical, 1.0))))
    rows = with_originals(pages.select(
        F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"),
        F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"),
        F.octet_length(payload).alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _header("Content-Length", F.col("payload_bytes")), F.lit(_CRLF))
    revisit = F.col("refers_to").isNotNull()
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", _page_name(F.col("page_id"))), _header("WARC-Date", F.col("captured")),
        _header("WARC-Target-URI", F.col("url")), F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        _header("WARC-Refers-To", _page_name(F.col("refers_to"))), _header("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        _header("Content-Length", F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))),
        F.lit(_CRLF), http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    # The writer ends every record with the two line breaks that the format asks for.
    rows.select(record.alias("value")).write.option("lineSep", 2 * _CRLF).option("compression", "gzip").option(
        "maxRecordsPerFile", records).text(folder)


def _fields(head: bytes) -> dict[bytes, bytes]:
    return dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)


def url_key(url: str) -> str:
    """A sortable form of a URL: host parts from the last to the first, then the path; no scheme, ``www.`` or blanks."""
    m = re.match(r"(?s)(?:[a-zA-Z][\w+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(?::\d+)?(.*)", url)
    host = ",".join(reversed(m[1].lower().split(".")))
    return re.sub(r"\s", lambda s: "".join(f"%{b:02X}" for b in s[0].encode()), f"{host}){m[2].split('#')[0] or '/'}")


def read_records(data: bytes) -> Iterator[tuple[dict, bytes, int]]:
    """Headers, block and offset of each record of an archive; raises ValueError where it is not one."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if not data.startswith(b"WARC/1.", at) or end < 0:
            raise ValueError(f"no WARC record at byte {at}")
        fields = _fields(data[at:end])
        stop = end + 4 + int(fields[b"Content-Length"])
        if data[stop:stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} does not end where it says")
        yield fields, data[end + 4:stop], at
        at = stop + 4


def index_line(fields: dict[bytes, bytes], block: bytes, file: str, offset: int) -> str:
    """One capture: URL key, time, page, type, digest, payload bytes, original page, file and offset.

    The digest of a stored payload is taken anew and must be the one on record.
    """
    def page(name: bytes) -> str:
        return fields[name].decode().removeprefix("<urn:page:").removesuffix(">") if name in fields else "-"

    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = fields[b"WARC-Type"].decode(), fields[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")
    size = int(_fields(http)[b"Content-Length"])
    if kind == "response" and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
        raise ValueError(f"the payload at byte {offset} of {file} is damaged")
    key = url_key(fields.get(b"WARC-Target-URI", b"").decode())
    time = re.sub(r"\D", "", fields[b"WARC-Date"].decode())
    number = page(b"WARC-Record-ID")
    # Shifted, so that negative ids come first in text order, too.
    number = number if number == "-" else f"{int(number) + _SHIFT:020}"
    return f"{key} {time} {number} {kind} {digest} {size} {page(b'WARC-Refers-To')} {file} {offset}"


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            file = path.rsplit("/", 1)[-1]
            lines = sorted(index_line(f, block, file, at) for f, block, at in read_records(gzip.decompress(content)))
            yield pd.DataFrame({"run": [lines]})


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, so the next winner replays one path."""

    def __init__(self, runs: list[list[str]]) -> None:
        self._runs = [iter(r) for r in runs]
        self._heads = [next(r, None) for r in self._runs]
        self._losers = [-1] * len(runs)
        for i in range(len(runs)):
            self._replay(i)

    def _beats(self, a: int, b: int) -> bool:
        x, y = self._heads[a], self._heads[b]
        return y is None or (x is not None and (x, a) < (y, b))

    def _replay(self, winner: int) -> None:
        at = (winner + len(self._losers)) // 2
        while at > 0:
            other = self._losers[at]
            if other < 0:
                # While the tree is built, the first to arrive waits here.
                self._losers[at] = winner
                return
            if self._beats(other, winner):
                self._losers[at], winner = winner, other
            at //= 2
        self._losers[0] = winner

    def __iter__(self) -> Iterator[str]:
        while self._losers and self._heads[self._losers[0]] is not None:
            winner = self._losers[0]
            yield self._heads[winner]
            self._heads[winner] = next(self._runs[winner], None)
            self._replay(winner)


def _merge(pieces: pd.DataFrame) -> pd.DataFrame:
    lines = list(LoserTree([list(p) for p in pieces["run"]]))
    return pd.DataFrame({"range": pieces["range"].iloc[0], "place": range(len(lines)), "line": lines})


def merged_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives below ``folder``.

    Ordered by ``range`` and ``place`` they are in order of URL key, time and
    page.  Columns: range, place, url_key, captured, page_id, record_type,
    payload_digest, payload_bytes, refers_to, file, offset.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = files.mapInPandas(_runs, "run array<string>").checkpoint()
    count = runs.agg(F.sum(F.size("run"))).first()[0] or 0
    ranges = count // CAPTURES_PER_RANGE + 1
    chance = min(1.0, ranges * _SAMPLES_PER_RANGE / max(count, 1))
    drawn = runs.select(F.explode("run").alias("line")).filter(
        F.pmod(F.xxhash64("line"), F.lit(1 << 30)) < int(chance * (1 << 30))) if ranges > 1 else None
    sample = sorted(r[0] for r in drawn.collect()) if drawn is not None else []
    cuts = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch["run"]:
                lines = list(run)
                ends = [0, *(bisect_left(lines, c) for c in cuts), len(lines)]
                yield pd.DataFrame([(i, lines[a:b]) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if a < b],
                                   columns=["range", "run"])

    pieces = runs.mapInPandas(cut, "range int, run array<string>")
    merged = pieces.repartition(max(ranges, shuffle_partitions(spark)), "range").groupBy("range").applyInPandas(
        _merge, "range int, place int, line string")
    part = F.split("line", " ")
    return merged.select(
        "range", "place", part[0].alias("url_key"), F.to_timestamp(part[1], "yyyyMMddHHmmss").alias("captured"),
        F.expr(f"cast(try_cast(split(line, ' ')[2] as decimal(20, 0)) - {_SHIFT} as bigint)").alias("page_id"), part[3].alias("record_type"),
        part[4].alias("payload_digest"), part[5].cast("bigint").alias("payload_bytes"),
        F.expr("try_cast(split(line, ' ')[6] as bigint)").alias("refers_to"), part[7].alias("file"),
        part[8].cast("bigint").alias("offset"))
