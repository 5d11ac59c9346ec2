"""WARC 1.1 files (ISO 28500): writing records, and reading archives into a DataFrame."""

import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, nullif, regexp_extract, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery import settings
from smeltery.llm.arc import read_up_to
from smeltery.llm.corpus import materialize_step
from smeltery.llm.files import open_file
from smeltery.llm.groups import Batches
from smeltery.operators.skew import lookup_join

RECORD_SCHEMA = (
    "path string, record_id string, record_type string, url string, date string, "
    "refers_to string, payload_digest string, http_headers string, payload_bytes bigint"
)

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_ROWS_PER_BATCH = 256


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` of each non-empty file in a directory or glob, without opening any."""
    return spark.read.format("binaryFile").load(path).select("path")


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open an uncompressed or multi-member gzip file as a stream of uncompressed bytes."""
    with open_file(path) as source:
        is_gzip = source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        source.seek(0)
        try:
            raw = pa.CompressedInputStream(source, "gzip") if is_gzip else source
            yield io.BufferedReader(raw, 1 << 18)
        except (OSError, ValueError) as error:
            error.add_note(f"while reading {path}")
            raise


def scan_archives(
    archives: DataFrame,
    read_rows: Callable[[str, BinaryIO], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Build a DataFrame from the dicts ``read_rows(path, stream)`` yields per distinct ``path``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def scan_partition(batches: Batches) -> Batches:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_archive(path) as stream:
                rows = read_rows(path, stream)
                while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    paths = archives.select("path").dropna().distinct()
    num_partitions = settings.shuffle_partitions(paths.sparkSession)
    return paths.repartition(num_partitions).mapInArrow(scan_partition, schema)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers, including the final blank line, and raw payload."""
    match = _END_OF_HEADERS.search(block)
    return (block[: match.end()], block[match.end() :]) if match else (block, b"")


def extract_http_header(headers: Column | str, name: str) -> Column:
    """Extract a header value from a column of raw HTTP headers; null if missing or empty."""
    pattern = rf"(?im)^\Q{name}\E:[ \t]*(.*?)[ \t]*$"
    return nullif(regexp_extract(headers, pattern, 1), lit(""))


def compute_digest(content: bytes) -> str:
    """Return a SHA-256 digest in the ``algorithm:value`` format of WARC digest fields."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def build_compressed_record(
    fields: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, adding its length and block digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}\r\n".encode(errors="replace")
    return zlib.compress(b"".join([header, block, b"\r\n\r\n"]), level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ValueError if a record is malformed, is truncated or doesn't match its block digest.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record can't begin with {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", ""))
        block = read_up_to(stream, length)
        if len(block) < length or not _matches_digest(
            block, fields.get("warc-block-digest", "")
        ):
            raise ValueError(f"record {fields.get('warc-record-id')} is damaged")
        yield fields, block


def read_warc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the files in the ``path`` column into one `RECORD_SCHEMA` row per record.

    Adds a ``payload`` column if `with_payload` is set. ``payload_bytes`` is the size of the payload
    stored in the record itself, so it is 0 for a revisit record.
    """

    def read_rows(path: str, stream: BinaryIO) -> Iterator[dict]:
        for fields, block in read_records(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            headers, payload = split_http(block) if is_http else (b"", block)
            yield {
                "path": path,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": fields.get("warc-payload-digest"),
                "http_headers": headers.decode("latin-1") or None,
                "payload_bytes": len(payload),
                "payload": payload if with_payload else None,
            }

    return scan_archives(
        archives, read_rows, RECORD_SCHEMA + ", payload binary" * with_payload
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the `columns` of the record referenced by ``refers_to``."""
    records = materialize_step(records).rows
    referenced_ids = (
        records.select(col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals = records.join(referenced_ids, "record_id").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    has_reference = isnotnull("refers_to")
    resolved = lookup_join(records.where(has_reference), originals, ["refers_to"])
    return records.where(~has_reference).unionByName(resolved, allowMissingColumns=True)


def _matches_digest(content: bytes, labelled_digest: str) -> bool:
    """Check content against a hex or Base32 digest. Unsupported algorithms always pass."""
    algorithm, _, expected = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        b32encode(digest).decode().lower().rstrip("="),
    )
