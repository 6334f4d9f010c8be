"""Archive web pages as dictionary-compressed WARC files, and read them back.

A file starts with a skippable frame that holds a Zstandard dictionary built
from the file's own first records; every record follows as a frame of its own,
compressed with that dictionary. Pages with the same payload are stored once:
the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import posixpath
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 1000
# Uncompressed size from which on a file is closed.
ARCHIVE_BYTES = 16 << 20
# Records the dictionary is built from, by size, and the size of the dictionary.
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
# First bytes of the frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
CAPTURED = "2025-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_records(pages: DataFrame) -> DataFrame:
    """Decide for every row of ``pages`` (page_id, url, html) how it is stored.

    Columns: page_id, url, payload, record_type, refers_to. Of equal payloads of
    at least 1000 bytes, the one with the largest page_id is the response; rows
    that repeat that page_id are responses too. A null html is an empty payload.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        # Short payloads are never shared; their page's id, as a key of its own, spreads them over the tasks.
        "digest", F.when(F.length("payload") >= MIN_REVISIT_BYTES, F.sha1("payload")).otherwise(F.col("page_id").cast("string")))
    shared = (records.filter(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("kept_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    return records.join(shared, "digest", "left").select(
        "page_id", "url", "payload", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("kept_id")).alias("refers_to"))


def _record_name(page_id: int | str | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def render_record(page_id: int | str | None, url: str | None, payload: bytes, record_type: str,
                  refers_to: int | str | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, not the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if record_type == "response" else http
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    header = ["WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: {_record_name(page_id)}",
              f"WARC-Date: {CAPTURED}", f"WARC-Payload-Digest: sha1:{digest}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:  # white space would end the header line
        header.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    if record_type == "revisit":
        header += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_name(refers_to)}"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``records``; their plain text where they are too few to train on."""
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, records)) // 16))
    try:
        return zstandard.train_dictionary(size, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-size:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def pack_archive(records: list[bytes]) -> bytes:
    """The bytes of one archive file."""
    sample, size = [], 0
    for record in records:
        sample.append(record[:SAMPLE_BYTES])
        size += len(sample[-1])
        if size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(sample)
    data = dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(data)), data, *map(compressor.compress, records)])


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record in the bytes of an archive file."""
    mark, size = struct.unpack_from("<II", data)
    if mark != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with its dictionary")
    raw = data[8:8 + size]
    trained = raw[:4] == struct.pack("<I", 0xEC30A437)  # the magic number of trained dictionaries
    dictionary = zstandard.ZstdCompressionDict(
        raw, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT)
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        io.BytesIO(memoryview(data)[8 + size:]), read_across_frames=True), 1 << 20)
    while reader.readline():  # the version line
        fields = {}
        while (line := reader.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        block = reader.read(int(fields["Content-Length"]))
        reader.read(4)
        yield fields, block


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``plan_records`` as archive files in ``folder``.

    Returns one row per file: name, n_records. A repeated task writes the same
    names again, each file whole or not at all. No rows make no files.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part, n_files, waiting, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pd.DataFrame:
            name = f"pages-{part:06d}-{n_files:06d}.warc.zst"
            unfinished = posixpath.join(root, f".{name}.{uuid.uuid4().hex}")
            with store.open_output_stream(unfinished, compression=None) as out:
                out.write(pack_archive(waiting))
            store.move(unfinished, posixpath.join(root, name))
            return pd.DataFrame({"name": [name], "n_records": [len(waiting)]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                waiting.append(render_record(row.page_id, row.url, row.payload, row.record_type, row.refers_to))
                size += len(waiting[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    n_files, waiting, size = n_files + 1, [], 0
        if waiting:
            yield close()

    # Ids travel as text: pandas would round large ones next to a null.
    ids = {name: F.col(name).cast("string") for name in ("page_id", "refers_to")}
    return records.withColumns(ids).mapInPandas(write, "name string, n_records long")


def _page_id(name: str | None) -> str | None:
    digits = re.search(r"(-?\d+)>$", name or "")
    return digits[1] if digits else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record in the archive files of ``folder``.

    Columns: page_id, url, payload_bytes, payload_digest (hex SHA-1 of the full
    payload), record_type, refers_to, payload (null for revisits). A response
    whose payload does not have the digest in its header is an error.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = []
                for fields, block in read_archive(data):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                    whole = fields["WARC-Type"] == "response"
                    if whole and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    rows.append((_page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), length,
                                 digest.hex(), fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To")),
                                 payload if whole else None))
                yield pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest",
                                                  "record_type", "refers_to", "payload"])

    files = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format(
        "binaryFile").option("pathGlobFilter", "pages-*.warc.zst").load(folder)
    found = files.select("content").mapInPandas(read, "page_id string, url string, payload_bytes long, "
                                                "payload_digest string, record_type string, refers_to string, "
                                                "payload binary")
    return found.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})
