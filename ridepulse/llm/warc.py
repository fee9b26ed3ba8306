"""Web archives in Zstandard: one frame per WARC record, the shared dictionary in a leading skippable frame."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.sampling import bounded_sample

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
#: Compressed bytes after which a task starts another archive, so that a reader can hold a whole one.
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 16 << 10


def train_dictionary(pages: DataFrame, id_col: str, body_col: str, samples: int = 1_000,
                     size: int = 64 << 10) -> bytes | None:
    """A compression dictionary from the starts of about ``samples`` pages; None if they are too few or too alike."""
    chosen = bounded_sample(pages, id_col, samples).select(F.left(F.col(body_col), F.lit(8192)).alias("body"))
    found = [r.body.encode() for r in chosen.where("body > ''").collect()]
    try:
        return zstandard.train_dictionary(size, found, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return None


def warc_record(page_id: int, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit of an earlier page with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"{PAGE_URN}{page_id}"
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{PAGE_URN}{page_id}>"),
            ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if refers_to is not None:
        head += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>")]
    head += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"".join([b"WARC/1.1\r\n", *(f"{k}: {v}\r\n".encode() for k, v in head), b"\r\n", block, b"\r\n\r\n"])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   body_col: str = "html", least_revisit: int = 100) -> int:
    """Write one record per page into ``*.warc.zst`` files under ``folder``; returns the number of records.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the smallest id is the
    response and the others revisit it. A NULL body is an empty payload. ``folder`` is a new folder that all
    executors share, as a path or a URI of a store that pyarrow can write to; ``s3a`` counts as ``s3``. Files appear under their names only when
    complete, and a repeated task writes the same ones again.
    """
    dictionary = train_dictionary(pages, id_col, body_col)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(body_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Copies are told by ids and digests alone; the payloads move by page id, however many are equal.
    digests = rows.where(F.octet_length("payload") >= least_revisit).select(F.col("id").alias("_id"), F.col("digest").alias("_digest"))
    first = digests.groupBy("_digest").agg(F.min("_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(first, "_digest").where("_id != refers_to").distinct()
    records = (rows.join(revisits, (F.col("id") == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
               .select("id", "url", "payload", "digest", "refers_to")
               .sortWithinPartitions("id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        place, root = fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))
        place.create_dir(root, recursive=True)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        number, size, count, out, draft = 0, 0, 0, None, ""

        def close() -> None:
            out.close()
            place.move(draft, f"{root}/part-{task.partitionId():06d}-{number:04d}.warc.zst")

        for batch in batches:
            for id_, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    draft = f"{root}/draft-{task.taskAttemptId()}-{number}"
                    out, size = place.open_output_stream(draft), 0
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                frame = packer.compress(warc_record(id_, url, date, payload, digest, refers_to))
                out.write(frame)
                size, count = size + len(frame), count + 1
                if size >= ARCHIVE_BYTES:
                    close()
                    out, number = None, number + 1
        if out is not None:
            close()
        yield pa.record_batch({"n": pa.array([count], pa.int64())})

    return records.mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


def archive_frames(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each frame. The dictionary is taken from the leading skippable frame."""
    view, at, dictionary = memoryview(archive), 0, None
    if len(archive) >= 8 and struct.unpack_from("<I", archive)[0] == DICTIONARY_MAGIC:
        size = struct.unpack_from("<I", archive, 4)[0]
        held, at = archive[8:8 + size], 8 + size
        if len(held) < size:
            raise ValueError("the dictionary frame is cut off")
        if held.startswith(FRAME_MAGIC):  # the dictionary may itself be compressed
            held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
        dictionary = zstandard.ZstdCompressionDict(held)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while at < len(archive):
        if at + 8 <= len(archive) and struct.unpack_from("<I", archive, at)[0] in SKIPPABLE:
            at += 8 + struct.unpack_from("<I", archive, at + 4)[0]
            continue
        begin, frame, parts = at, reader.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError(f"the frame at byte {begin} is cut off")
            parts.append(frame.decompress(view[at:at + READ_BYTES]))
            at = min(at + READ_BYTES, len(archive))
        at -= len(frame.unused_data)
        yield begin, b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Fields of a record; raises ValueError where headers, lengths or digests do not fit the content."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not gap or not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        raise ValueError("no WARC header")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if not fields.get(name):
            raise ValueError(f"header {name} is missing")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"the block has {len(rest) - 4} bytes, not {size}")
    http, gap, payload = rest[:size].partition(b"\r\n\r\n")
    declared = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    if not gap or not declared:
        raise ValueError("no HTTP header with a length")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if fields["warc-type"] == "response" and (len(payload) != int(declared[1]) or sha256(payload).hexdigest() != digest):
        raise ValueError("the payload does not match its length or digest")
    return {"record_type": fields["warc-type"], "record_id": fields["warc-record-id"].strip("<>"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_bytes": int(declared[1]), "payload_digest": digest, "payload": payload}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of all ``*.warc.zst`` files under ``folder``, in any store that Spark reads.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits, which hold none.
    A damaged or inconsistent record fails the job with its file and offset. A folder without archives has no rows.
    """
    kinds = {"archive": pa.string(), "offset": pa.int64(), "record_type": pa.string(), "record_id": pa.string(),
             "target_uri": pa.string(), "refers_to": pa.string(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), **({"payload": pa.binary()} if with_payload else {})}

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, size = [], 0
                try:
                    for offset, record in archive_frames(content.as_py()):
                        rows.append({"archive": path, "offset": offset} | parse_record(record))
                        size += len(record) if with_payload else 500
                        if size > ARCHIVE_BYTES // 2:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))
                            rows, size = [], 0
                except (ValueError, zstandard.ZstdError) as problem:
                    raise ValueError(f"{path}, after {len(rows)} records: {problem}") from problem
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    names = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("path", "content"))
    return files.mapInArrow(parse, ", ".join(f"{n} {names[k]}" for n, k in kinds.items()))
