"""Web archives in Zstandard form: one compressed frame per WARC record.

An archive file starts with a skippable frame that holds the compression dictionary, then has
one frame for each record, so that any record can be read on its own.  Archives are written and
read through Spark's own file sources and work on every store that Spark can reach.

Pages with the same payload are stored once: the smallest page_id is a ``response`` record, the
others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.llm.words import slices
from lossweave.session import checkpoint_root, fresh_path
from lossweave.sources.sinks import write_once
from lossweave.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
ZSTANDARD_FRAME = 0xFD2FB528
# Spark's text writer ends each row with a separator.  An empty skippable frame is a legal one
# between Zstandard frames, and all its bytes are ASCII.
ROW_END = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES, SAMPLE_CHARS = 256, 16_384
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = {"response": ["content-length", "warc-payload-digest"],
          "revisit": ["content-length", "warc-payload-digest", "warc-refers-to"]}


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from at most 256 page starts; it affects sizes only."""
    rows = pages.select(F.substring("html", 1, SAMPLE_CHARS).alias("html")).where(
        "html != ''").limit(SAMPLE_PAGES).collect()
    samples = [row.html.encode() for row in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples: use them as they are
        return b"".join(samples)[-DICTIONARY_BYTES:]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           is_revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode() + (b"" if is_revisit else payload)
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = [("WARC-Type", "revisit" if is_revisit else "response"),
              ("WARC-Record-ID", name(page_id)), ("WARC-Date", date), ("WARC-Target-URI", target),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if is_revisit:
        fields += [("WARC-Refers-To", name(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def archive_frames(batches: Iterable[pa.RecordBatch], dictionary: bytes, date: str
                   ) -> Iterator[pa.RecordBatch]:
    """The frames of one archive: its dictionary, then one per page."""
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    yield pa.RecordBatch.from_arrays(
        [pa.array([struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary])], ["frame"])
    for batch in batches:
        for part in slices(batch, "html"):
            frames = [packer.compress(record(*row[:2], (row[2] or "").encode(), *row[3:], date))
                      for row in zip(*(part.column(c).to_pylist() for c in (
                          "page_id", "url", "html", "refers_to", "is_revisit")), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])


def write_archives(pages: DataFrame, path: str, captured: dt.datetime | None = None) -> str:
    """Write one archive per partition of ``pages`` (``page_id, url, html``) under ``path``.

    Null html has an empty payload.  Pages with equal payloads refer to the first of them; rows
    that repeat a page are revisits of it.
    """
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = write_once(pages.select(
        F.monotonically_increasing_id().alias("row_no"), pages["page_id"].cast("long").alias(
            "page_id"), pages["url"].cast("string").alias("url"), pages["html"],
        F.sha1(F.coalesce(pages["html"], F.lit(""))).alias("digest")), "pages")
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row_no")
    # Written first: then the join can spread a payload that very many pages share.
    first = write_once(rows.groupBy("digest").agg(F.min(order).alias("first"), F.count("row_no").alias(
        "n")).where("n > 1").select("digest", "first"), "shared_payloads")
    dictionary = train_dictionary(rows)
    linked = rows.join(first, "digest", "left").select(
        "page_id", "url", "html", F.col("first.page_id").alias("refers_to"),
        F.coalesce(F.col("first.row_no") != F.col("row_no"), F.lit(False)).alias("is_revisit"))
    frames = linked.mapInArrow(lambda batches: archive_frames(batches, dictionary, date),
                               "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", ROW_END).text(path)
    return path


def frames_of(data: memoryview) -> Iterator[bytes]:
    """Decode an archive frame by frame; raises ValueError where it is damaged."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError(f"incomplete frame at byte {at}")
        magic, size = struct.unpack_from("<II", data, at)
        if magic in SKIPPABLE_FRAMES:
            if magic == DICTIONARY_FRAME and at == 0:
                content = bytes(data[8:8 + size])
                if content[:4] == struct.pack("<I", ZSTANDARD_FRAME):
                    content = zstandard.ZstdDecompressor().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, out = reader.decompressobj(), []
        try:
            while not frame.eof:
                if at >= len(data):
                    raise ValueError("incomplete last frame")
                out.append(frame.decompress(data[at:at + 65_536]))
                at += min(65_536, len(data) - at)
        except zstandard.ZstdError as error:
            raise ValueError(f"damaged frame before byte {at}: {error}") from error
        at -= len(frame.unused_data)
        yield b"".join(out)


def parse_record(data: bytes) -> dict:
    """A record's page_id, type, payload and digest; ``problem`` says what is wrong with it."""
    found = dict.fromkeys(("page_id", "url", "record_type", "refers_to", "payload_bytes",
                           "payload_digest", "payload", "problem"))
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    number = lambda name: int(m[1]) if (m := re.fullmatch(
        r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    found |= {"page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"),
              "record_type": fields.get("warc-type"), "refers_to": number("warc-refers-to")}
    missing = [f for f in FIELDS.get(found["record_type"], ["warc-type"]) if f not in fields]
    if not version.startswith("WARC/") or found["record_type"] not in FIELDS or missing:
        return found | {"problem": f"bad header: {version[:20]!r}, missing {missing}"}
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 \
            or not rest.endswith(b"\r\n\r\n"):
        return found | {"problem": "record length differs from its header"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    found |= {"payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
              "payload_bytes": int(length[1]) if length else len(payload)}
    if found["record_type"] == "response":
        if len(payload) != found["payload_bytes"] or payload_digest(payload) != found[
                "payload_digest"]:
            return found | {"problem": "payload differs from its length or digest"}
        found["payload"] = payload
    return found


def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("payload", pa.binary()),
                      ("problem", pa.string())])
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            try:
                for data in frames_of(memoryview(content.as_buffer())):
                    rows.append(parse_record(data))
                    held += len(data)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, held = [], 0
            except ValueError as error:
                rows.append({"problem": str(error)})
            yield pa.RecordBatch.from_pylist(rows, kind)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (of the full payload, for revisits too), ``payload`` (null for revisits)
    and ``problem``: null, or why a record or the rest of its archive cannot be trusted.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        read_files, "page_id long, url string, record_type string, refers_to long, "
        "payload_bytes long, payload_digest string, payload binary, problem string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page of a folder, then read the archives back."""
    path = fresh_path(checkpoint_root(spark), "archives")
    write_archives(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest",
                                             "record_type", "refers_to", "problem")
