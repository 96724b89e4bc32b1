"""Web archives compressed with a dictionary of their own.

Pages become WARC 1.1 records, written by parallel tasks into .warc.zst files. Each file begins
with a skippable frame that holds a Zstandard dictionary built from the file's own first records;
then each record is a frame of its own, so a reader that knows an offset can read one record. Of
pages with equal payloads one is archived in full and the others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagestar.llm.tables import saved, sized
from vintagestar.workspace import fresh_folder

#: The magic number of the frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
#: A file's dictionary is built from its first records, up to so many bytes.
SAMPLE_BYTES = 8 * 1024 * 1024
#: After so many compressed bytes a task begins the next file.
FILE_BYTES = 256 * 1024 * 1024
LEVEL = 6
ARCHIVED_AT = "2027-01-01T00:00:00Z"

INDEX = "page_id bigint, path string, at bigint, size bigint"
READ = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def _uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit has no payload of its own."""
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_uri(page_id)}>",
        f"WARC-Date: {ARCHIVED_AT}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {size}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{_uri(refers_to)}>",
        ]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (b"" if revisit else payload)
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record, as ``READ`` names them; the payload's figures are taken anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2]
    revisit = fields["WARC-Type"] == "revisit"

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from sample records; with too few to train on, the records' own beginning."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES] or b"WARC/1.1\r\n"


def as_dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_AUTO)


class ArchiveFile:
    """One file being written; ``add`` returns where a record went."""

    def __init__(self, folder: str, sample: list[bytes]):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, place = pafs.FileSystem.from_uri(self.path)
        store.create_dir(place.rpartition("/")[0], recursive=True)
        self.file = store.open_output_stream(place)
        dictionary = build_dictionary(sample)
        self.compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=as_dictionary(dictionary)).compress
        self.at = self.file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)

    def add(self, record: bytes) -> tuple[str, int, int]:
        frame = self.compress(record)
        start, self.at = self.at, self.at + len(frame)
        self.file.write(frame)
        return self.path, start, len(frame)


def _write(folder: str):
    """A function that archives the rows of one task and yields the index of what it wrote."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        for batch in batches:
            for r in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "size", "digest", "refers_to", "revisit")), strict=True):
                page_id, url, payload, size, digest, refers_to, revisit = (x.as_py() for x in r)
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                yield page_id, record_bytes(page_id, url, payload or b"", size, digest, refers_to, revisit)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("path", pa.string()), ("at", pa.int64()), ("size", pa.int64())])
        rows, waiting, held, file = [], [], 0, None
        source = records(batches)
        while True:
            item = next(source, None)
            if item and file is None:
                waiting.append(item)
                held += len(item[1])
            if file is None and waiting and (item is None or held >= SAMPLE_BYTES):
                file = ArchiveFile(folder, [record for _, record in waiting])
                rows += [(page_id, *file.add(record)) for page_id, record in waiting]
                waiting, held = [], 0
            elif item and file is not None:
                rows.append((item[0], *file.add(item[1])))
            if file is not None and (item is None or file.at >= FILE_BYTES):
                file.file.close()
                file = None
            if len(rows) >= 10_000 or (rows and item is None):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                rows = []
            if item is None:
                return

    return write


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes every page into archives under ``folder`` and returns their index.

    ``pages`` needs page_id, url and html; the payload is the html in UTF-8, none if null. Of pages
    whose equal payloads have at least ``least_bytes`` bytes, that with the greatest page_id is
    archived as response and the others as revisits of it; a repeated row of that page is a response
    too, and pages without an id revisit nothing. The index (page_id, path, at, size) lists only the
    files of tasks that ended well, so what a lost executor left behind is never read.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("bigint").alias("size"), F.sha1(payload).alias("digest"))
    long_enough = rows.where(F.col("size") >= least_bytes)
    groups = long_enough.groupBy(F.col("digest").alias("same")).agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    groups = sized(saved(groups.where("n > 1 and last is not null").drop("n"), "payloads"))
    revisit = F.coalesce(F.col("last") > F.col("page_id"), F.lit(False))
    marked = rows.join(groups, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", F.when(~revisit, F.col("payload")).alias("payload"), "size", "digest",
        F.when(revisit, F.col("last")).alias("refers_to"), revisit.alias("revisit"),
    )
    return saved(marked.mapInArrow(_write(folder), INDEX), "archive-index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads whole archives from beginning to end, given their paths."""
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [field.strip().split(" ")[0] for field in READ.split(",")]

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds, strict=True)], names=names)

    for paths in batches:
        for path in paths.column("path").to_pylist():
            store, place = pafs.FileSystem.from_uri(path)
            with store.open_input_stream(place) as file:
                magic, size = struct.unpack("<II", file.read(8))
                if magic != DICTIONARY_FRAME:
                    raise ValueError(f"{path} does not begin with a dictionary")
                reader = zstandard.ZstdDecompressor(dict_data=as_dictionary(file.read(size)))
                rows, held, frame = [], 0, reader.decompressobj()
                record, data = [], file.read(1 << 20)
                while data:
                    record.append(frame.decompress(data))
                    if not frame.eof:
                        data = file.read(1 << 20)
                        continue
                    rows.append(parse_record(b"".join(record)))
                    held += rows[-1]["payload_bytes"]
                    data, frame, record = frame.unused_data or file.read(1 << 20), reader.decompressobj(), []
                    if held >= 1 << 24 or len(rows) >= 5000:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the archives that an index lists: page_id, url, record_type, refers_to,
    payload_digest, payload_bytes, payload (null for revisits). Digests are checked on the way."""
    paths = saved(index.select("path").distinct(), "archive-paths")
    return paths.repartition(max(1, paths.count())).mapInArrow(_read, READ)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives in the cluster's shared folder."""
    return fresh_folder(pages.sparkSession, "archives")
