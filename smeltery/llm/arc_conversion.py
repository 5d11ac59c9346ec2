"""Convert legacy ARC files to WARC, deduplicating payloads.

Payloads are never shuffled. The first pass computes a digest per capture, and an aggregation picks
the original capture for each payload. The second pass rewrites each file, merging it with a sorted
list of its captures that should become revisit records.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from smeltery import settings
from smeltery.llm.arc import ArcRecord, read_arc
from smeltery.llm.corpus import lookup_stored, materialize_step
from smeltery.llm.files import create_file, create_output_folder
from smeltery.llm.groups import Batches, stream_groups
from smeltery.llm.warc import (
    build_compressed_record,
    compute_digest,
    open_archive,
    scan_archives,
    split_http,
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_METRIC_NAMES = ("records", "revisits", "truncated", "wrong_checksums", "skipped_lines")
_UNKNOWN_ADDRESSES = ("-", "0", "0.0.0.0")


def convert_arc_to_warc(
    archives: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
    compression_level: int = 3,
) -> DataFrame:
    """Convert each ARC file in the ``path`` column to a WARC file in the empty folder `path`.

    The version block becomes a ``warcinfo`` record, HTTP and DNS captures become ``response``
    records, and all others become ``resource`` records. Among HTTP captures with identical payloads
    of at least `min_revisit_bytes`, the first by `precedence` is kept and the rest become
    ``revisit`` records. `precedence` is an expression over ``url``, ``date`` and ``http_headers``
    that defaults to the date; ties are broken by file and offset. Record ids are derived from file
    and offset, so reruns produce byte-identical output.

    Returns one row per file with its ``source``, its output ``path`` and counts of ``records``,
    ``revisits``, ``truncated`` records, ``wrong_checksums`` and ``skipped_lines``. Null paths are
    ignored and duplicate paths are converted once. Empty files and payloads are converted as usual.
    """
    spark = archives.sparkSession
    folder = create_output_folder(spark, path)

    def convert_group(source: str, batches: Batches) -> Batches:
        revisits = (row for batch in batches for row in batch.drop_null().to_pylist())
        stem = re.sub(r"(\.arc)?(\.gz)?$", "", source.rpartition("/")[2])
        target = f"{folder}/{stem}-{uuid5(NAMESPACE_URL, source).hex[:12]}.warc.gz"
        metrics = _convert_file(source, target, revisits, compression_level)
        row = {"source": source, "path": target} | {
            name: metrics[name] for name in _METRIC_NAMES
        }
        yield pa.RecordBatch.from_pylist([row])

    sort_key = col("date") if precedence is None else precedence
    revisits = _find_revisits(archives, min_revisit_bytes, sort_key)
    input_df = (
        archives.select("path").dropna().unionByName(revisits, allowMissingColumns=True)
    )
    schema = "source string, path string, " + ", ".join(
        f"{name} bigint" for name in _METRIC_NAMES
    )
    num_partitions = settings.shuffle_partitions(spark)
    return materialize_step(
        stream_groups(
            input_df, ["path"], convert_group, schema, ["offset"], num_partitions
        )
    ).rows


def _find_revisits(
    archives: DataFrame, min_bytes: int, precedence: Column
) -> DataFrame:
    """Return the ``path``, ``offset`` and ``original`` of each capture with a duplicate payload."""

    def read_captures(path: str, stream: BinaryIO) -> Iterator[dict]:
        for record in filter(_is_http, read_arc(stream)):
            http_headers, payload = split_http(record.content)
            if len(payload) >= min_bytes and not record.truncated:
                yield {
                    "path": path,
                    "offset": record.offset,
                    "url": _encode_uri(record),
                    "date": record.date,
                    "http_headers": http_headers.decode("latin-1"),
                    "digest": hashlib.sha256(payload).digest(),
                }

    scanned = scan_archives(
        archives,
        read_captures,
        "path string, offset bigint, url string, date string, http_headers string, digest binary",
    )
    capture = struct(precedence.alias("rank"), "path", "offset", "url", "date").alias(
        "capture"
    )
    captures = materialize_step(scanned.select("digest", capture)).rows
    originals = materialize_step(
        captures.groupBy("digest")
        .agg(
            F.min("capture").dropFields("rank").alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    return (
        lookup_stored(captures, originals, "digest")
        .where(col("capture").dropFields("rank") != col("original"))
        .select("capture.path", "capture.offset", "original")
    )


def _convert_file(
    source: str, target: str, revisits: Iterator[dict], compression_level: int
) -> Counter:
    metrics = Counter()
    next_revisit = next(revisits, None)
    warcinfo_id = None
    with open_archive(source) as stream, create_file(target) as output:
        for record in read_arc(stream):
            fields = {
                "WARC-Record-ID": _record_id(source, record.offset),
                "WARC-Date": record.date,
            }
            if record.describes_file:
                warcinfo_id, (extra_fields, block) = fields[
                    "WARC-Record-ID"
                ], _as_warcinfo(record, target)
            elif next_revisit and next_revisit["offset"] == record.offset:
                extra_fields, block = _as_revisit(
                    record, warcinfo_id, next_revisit["original"]
                )
                next_revisit = next(revisits, None)
                metrics["revisits"] += 1
            else:
                extra_fields, block = _as_capture(record, warcinfo_id)
            output.write(
                build_compressed_record(extra_fields | fields, block, compression_level)
            )
            metrics["records"] += 1
            metrics["truncated"] += record.truncated
            metrics["wrong_checksums"] += _has_wrong_checksum(record)
            metrics["skipped_lines"] += record.skipped_lines
    return metrics


def _as_warcinfo(record: ArcRecord, target: str) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Filename": target.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    lines = [
        b"format: WARC File Format 1.1",
        f"converted-from: {_encode_uri(record)}".encode(),
    ]
    lines += [
        b"arc-version-block: " + line for line in record.content.splitlines() if line
    ]
    return fields, b"".join(line + b"\r\n" for line in lines)


def _as_capture(record: ArcRecord, warcinfo_id: str) -> tuple[dict, bytes]:
    if _is_http(record):
        record_type = "response"
        media_type = "application/http;msgtype=response"
    else:
        record_type = "response" if record.url.startswith("dns:") else "resource"
        has_valid_media_type = (
            "/" in record.media_type and record.media_type.isprintable()
        )
        media_type = (
            record.media_type if has_valid_media_type else "application/octet-stream"
        )
    fields = {
        "WARC-Type": record_type,
        "WARC-Target-URI": _encode_uri(record),
        "WARC-IP-Address": (
            None if record.address in _UNKNOWN_ADDRESSES else record.address
        ),
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Payload-Digest": compute_digest(_extract_payload(record)),
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": media_type,
    }
    return fields, record.content


def _as_revisit(
    record: ArcRecord, warcinfo_id: str, original: dict
) -> tuple[dict, bytes]:
    fields = _as_capture(record, warcinfo_id)[0] | {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["path"], original["offset"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return fields, split_http(record.content)[0]


def _is_http(record: ArcRecord) -> bool:
    return record.content.startswith(b"HTTP/")


def _extract_payload(record: ArcRecord) -> bytes:
    return split_http(record.content)[1] if _is_http(record) else record.content


def _has_wrong_checksum(record: ArcRecord) -> bool:
    """Check for an ARC v2 MD5 mismatch. Crawlers hash either the content or just the payload."""
    if record.checksum is None or len(record.checksum) != 32:
        return False
    parts = (_extract_payload(record), record.content)
    return all(
        hashlib.md5(part).hexdigest() != record.checksum.lower() for part in parts
    )


def _encode_uri(record: ArcRecord) -> str:
    """Percent-encode spaces, control characters and non-ASCII bytes in the record's URL."""
    return quote(record.url, punctuation, errors="surrogateescape")


def _record_id(source: str, offset: int) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{source}#{offset}')}>"
