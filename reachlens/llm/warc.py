"""WARC archives compressed with a Zstandard dictionary.

Each record is compressed on its own with a dictionary made from records of the
same set. Every file starts with a skippable frame that holds the dictionary, so it
can be read alone, and an empty skippable frame follows each record. Readers of
Zstandard pass over those; here they serve as line ends. That lets Spark's text sink
write the archives, with its commit protocol and on any store it reaches, and its
text source read a large file in splits.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.session import sampled

#: An empty skippable frame.
SEPARATOR = b"P*M\x18" + bytes(4)
#: First bytes of the skippable frame that holds a dictionary.
DICTIONARY = b"]*M\x18"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: the response, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(body))}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": PROFILE}
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """(fields, length of the full payload, payload held here) of a record."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def compressed(data: bytes, dictionary: zstandard.ZstdCompressionDict, level: int) -> bytes:
    """One frame; several if a single one would contain the separator."""
    frame = zstandard.ZstdCompressor(level=level, dict_data=dictionary).compress(data)
    if SEPARATOR not in frame + SEPARATOR[:-1]:
        return frame
    cut = data.find(SEPARATOR) + 4 if SEPARATOR in data else len(data) // 2
    return compressed(data[:cut], dictionary, level) + compressed(data[cut:], dictionary, level)


def make_dictionary(records: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the records themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, records)
    except zstandard.ZstdError:
        raw = b"".join(records)[-size:] or record(0, "", b"", "", None, "")
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, level: int = 3,
                   dictionary_bytes: int = 65_536, examples: int = 500, date: str | None = None) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``folder``.

    Among rows whose html is equal and has ``least_bytes`` bytes or more, the one with
    the smallest page_id is a response and the others revisit it. The dictionary is made
    from the ``examples`` records whose ids have the smallest hashes, up to 20,000
    characters of each. A null html is an empty payload, a null url is left out; rows
    that repeat a page_id become records of the same name.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    first = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))

    some = sampled(pages.select("page_id", "url", F.substring(html, 1, 20_000).alias("html")), "page_id", examples).collect()
    trained = make_dictionary([record(*row[:2], row.html.encode(), 64 * "0", None, date) for row in some], dictionary_bytes)
    raw = trained.as_bytes().replace(SEPARATOR, b"." * len(SEPARATOR))
    kind = zstandard.DICT_TYPE_FULLDICT if trained.dict_id() else zstandard.DICT_TYPE_RAWCONTENT

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = zstandard.ZstdCompressionDict(raw, dict_type=kind)
        yield pa.RecordBatch.from_arrays([pa.array([DICTIONARY + struct.pack("<I", len(raw)) + raw], pa.binary())], ["value"])
        for batch in batches:
            columns = batch["page_id"], batch["url"], batch["html"].cast(pa.binary()), batch["digest"], batch["refers_to"]
            frames = [compressed(record(*row, date), dictionary, level) for row in zip(*(c.to_pylist() for c in columns))]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])

    (rows.mapInArrow(compress, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", SEPARATOR.decode()).option("maxRecordsPerFile", 0).text(folder))


def read_archives(spark: SparkSession, folder: str, page_type: str = "long") -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, payload) of every
    record that ``write_archives`` wrote below ``folder``.

    The first two concern the full payload, also for revisits, whose own payload is null.
    A response whose payload doesn't match its digest is an error.
    """
    frames = (spark.read.option("lineSep", SEPARATOR.decode()).text(folder)
              .select(F.col("value").cast("binary").alias("value")))
    leading = F.substring("value", 1, 4) == F.lit(DICTIONARY)
    raw = bytes(frames.where(leading).first()["value"])[8:]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
        for batch in batches:
            rows = []
            for frame in batch["value"].to_pylist():
                with reader.stream_reader(io.BytesIO(frame), read_across_frames=True) as stream:
                    fields, size, payload = parsed(stream.read())
                number = lambda key: fields.get(key, "")[10:-1] or None
                digest, response = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "response"
                if response and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
                rows.append((number("WARC-Record-ID"), size, digest, fields["WARC-Type"], number("WARC-Refers-To"),
                             payload if response else None))
            kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    return (frames.where(~leading)
            .mapInArrow(expand, "page_id string, payload_bytes long, payload_digest string, record_type string, "
                                "refers_to string, payload binary")
            .withColumns({name: F.col(name).cast(page_type) for name in ("page_id", "refers_to")}))


def new_folder(parent: str) -> str:
    return f"{parent.rstrip('/')}/warc-{uuid.uuid4().hex}"
