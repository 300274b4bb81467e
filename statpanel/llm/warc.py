"""Web archives of pages: WARC records in seekable Zstandard files.

A file is a bundle of independent Zstandard frames, each holding some whole
records. Behind them stand two frames that decoders skip: a map from record
identifiers to frame and offset, and the seek table that the seekable format
ends with. A standard tool unpacks the whole file; a reader that looks for one
record decompresses one frame.

Spark's text writer writes the files, so they land on any storage that Spark
knows and a lost task leaves none behind. Each row is one file but for its last
four bytes, the format's closing magic number, which the writer appends as the
row's line end.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.tables import store
from statpanel.session import run_folder, small_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 32 << 20
LEVEL = 3

# Magic numbers of skippable frames (the second for seek tables) and the seek table's last four bytes.
RECORD_MAP, SEEK_TABLE, CLOSING = 0x184D2A50, 0x184D2A5E, b"\xb1\xea\x92\x8f"

IDENTIFIER = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

FOUND = "key string, uri string, type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
PLACES = "key string, file string, frame int, offset long, length long"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: str | None, uri: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit without the payload if ``first`` names the page that holds it."""
    own = "" if key is None else quote(key)
    http = HTTP.format(len(payload)).encode()
    block = http if first is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <{IDENTIFIER}{own}>",
        f"WARC-Target-URI: {quote(uri or IDENTIFIER + own, safe=_URI)}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{IDENTIFIER}{quote(first)}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


_URI = "%:/?#[]@!$&'()*+,;=~"


def _skipped(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class Bundle:
    """A file in the making: records gather to frames, frames to a file."""

    def __init__(self) -> None:
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.places: list[tuple[str | None, int, int, int]] = []
        self.open: list[bytes] = []
        self.filled = self.packed = 0

    def add(self, key: str | None, content: bytes) -> None:
        self.places.append((key, len(self.frames), self.filled, len(content)))
        self.open.append(content)
        self.filled += len(content)
        if self.filled >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        frame = zstandard.ZstdCompressor(LEVEL).compress(b"".join(self.open))
        self.frames.append(frame)
        self.sizes.append((len(frame), self.filled))
        self.packed += len(frame)
        self.open, self.filled = [], 0

    def finish(self) -> bytes:
        """The file without its ``CLOSING`` bytes."""
        if self.open:
            self._close_frame()
        names = _skipped(RECORD_MAP, zstandard.compress(json.dumps(self.places).encode()))
        table = b"".join(struct.pack("<II", *s) for s in [*self.sizes, (len(names), 0)])
        footer = struct.pack("<IB", len(self.sizes) + 1, 0)
        magic = struct.pack("<II", SEEK_TABLE, len(table) + len(footer) + len(CLOSING))
        return b"".join([*self.frames, names, magic, table, footer])


def frame_starts(file: bytes) -> list[int]:
    """Where each frame of a file begins, and last where the seek table does, read from its footer."""
    if not file.endswith(CLOSING):
        raise ValueError("no seek table at the end of the file")
    count = struct.unpack_from("<I", file, len(file) - 9)[0]
    table = len(file) - 9 - 8 * count
    starts = [0]
    for packed, _ in struct.iter_unpack("<II", file[table : len(file) - 9]):
        starts.append(starts[-1] + packed)
    return starts


def record_places(file: bytes) -> list[tuple[str | None, int, int, int]]:
    """``(key, frame, offset, length)`` of every record, read from the file's record map alone."""
    starts = frame_starts(file)
    return [tuple(p) for p in json.loads(zstandard.decompress(file[starts[-2] + 8 : starts[-1]]))]


def frame(file: bytes, number: int) -> bytes:
    """The records of one frame; no other is decompressed."""
    starts = frame_starts(file)
    return zstandard.decompress(file[starts[number] : starts[number + 1]])


def parse(content: bytes) -> tuple:
    """The fields of ``FOUND`` of one record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rsplit(b": ", 1)[1])

    def key(name: str) -> str | None:
        return unquote(fields[name][1 + len(IDENTIFIER) : -1]) if name in fields else None

    kind = fields["WARC-Type"]
    return (
        key("WARC-Record-ID") or None, fields["WARC-Target-URI"], kind, key("WARC-Refers-To"),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"), size, payload if kind == "response" else None,
    )


def first_with_payload(pages: DataFrame, key: str, payload: Column, least: int) -> DataFrame:
    """``(_same, _first)``: for every payload that occurs on several pages, its smallest key. Shorter ones have none."""
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    sums = pages.select(F.col(f"`{key}`").alias("_key"), F.sha1(body).alias("_same"), F.octet_length(body).alias("_size"))
    firsts = sums.where(F.col("_size") >= least).groupBy("_same").agg(F.min("_key").alias("_first"), F.count(F.lit(1)).alias("_n"))
    return firsts.where((F.col("_n") > 1) & F.col("_first").isNotNull()).drop("_n")


def write(
    pages: DataFrame, path: str, key: str = "page_id", uri: str = "url", payload: str = "html",
    least: int = 0, date: datetime | None = None,
) -> None:
    """Writes one record for every row of ``pages`` into new archives below ``path``.

    Of equal payloads of at least ``least`` bytes, the page with the smallest
    key holds it in a response and all others are revisits that refer to it.
    Null payloads count as empty. Rows that repeat the smallest key are
    responses too. Null keys come last; payloads that only such rows have are
    all responses. An empty key reads back as null.
    """
    body = F.col(f"`{payload}`")
    repeated = store(first_with_payload(pages, key, body, least), "repeated-payloads")
    own = F.col("_own")
    rows = pages.select(
        F.col(f"`{key}`").alias("_own"), F.col(f"`{uri}`").cast("string").alias("_uri"),
        F.coalesce(body.cast("binary"), F.lit(b"")).alias("_payload"),
    ).join(small_table(repeated), F.sha1("_payload") == F.col("_same"), "left")
    first = F.when(~own.eqNullSafe(F.col("_first")), F.col("_first")).cast("string")
    rows = rows.select(own.cast("string").alias("key"), "_uri", "_payload", first.alias("first"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = Bundle()
        for batch in batches:
            for key, uri, payload, first in zip(*batch.columns):
                key = key.as_py()
                bundle.add(key, record(key, uri.as_py(), payload.as_py(), first.as_py(), stamp))
                if bundle.packed >= BUNDLE_BYTES:
                    yield pa.RecordBatch.from_pydict({"file": [bundle.finish()]})
                    bundle = Bundle()
        if bundle.places:
            yield pa.RecordBatch.from_pydict({"file": [bundle.finish()]})

    # The writer doesn't look into texts, so the bytes of a file pass through one unchanged.
    files = rows.mapInArrow(bundles, "file binary").select(F.col("file").cast("string"))
    closing = {"lineSep": CLOSING.decode("latin-1"), "encoding": "ISO-8859-1"}
    files.write.options(maxRecordsPerFile=1, **closing).text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, in the columns of ``FOUND``; revisits have no payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(1):
                yield from _found(file.as_py(), None)

    return _files(spark, path).mapInArrow(run, FOUND)


def _found(file: bytes, wanted: set[str] | None) -> Iterator[pa.RecordBatch]:
    """Records of a file, a frame at a time; frames without a wanted record stay packed."""
    frames: dict[int, list[tuple[int, int]]] = {}
    for key, number, offset, length in record_places(file):
        if wanted is None or key in wanted:
            frames.setdefault(number, []).append((offset, length))
    names = [c.split()[0] for c in FOUND.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    for number, places in frames.items():
        content = frame(file, number)
        rows = zip(*[parse(content[a : a + n]) for a, n in places])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], names=names)


def catalogue(spark: SparkSession, path: str) -> DataFrame:
    """``PLACES``: where every record stands. No frame of records is decompressed."""
    names = [c.split()[0] for c in PLACES.split(", ")]
    types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, file in zip(*batch.columns):
                rows = [(key, name.as_py(), *place) for key, *place in record_places(file.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return _files(spark, path).mapInArrow(run, PLACES)


def fetch(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The records of a few pages; only the frames that hold them are decompressed."""
    wanted = set(map(str, keys))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(1):
                yield from _found(file.as_py(), wanted)

    return _files(spark, path).mapInArrow(run, FOUND)


def archive(pages: DataFrame, name: str = "warc", **options) -> DataFrame:
    """Writes ``pages`` to new archives in the shared folder and reads all records back."""
    path = run_folder(pages.sparkSession, name)
    write(pages, path, **options)
    return read(pages.sparkSession, path)
