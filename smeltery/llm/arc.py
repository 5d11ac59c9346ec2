"""Reader for the legacy ARC web archive format, versions 1 and 2.

A file begins with a ``filedesc://`` record that declares the version. Every record starts with a
header line whose last field is the length of the content that follows.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Header line fields for each version. Old crawlers left spaces in URLs and media types, and wrote
# dates with fewer or more than 14 digits. The atomic group prevents backtracking past the first
# date: if the rest of the line doesn't match after it, it won't match after a later one.
_COMMON_FIELDS = (
    r"(?>(?P<url>\S.*?) (?P<address>\S+) (?P<date>\d{8,17}) )(?P<media_type>.*?)"
)
_HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS} (?P<length>\d{{1,18}})", re.ASCII),
    2: re.compile(
        rf"{_COMMON_FIELDS} (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+)"
        r" (?P<file_name>\S+) (?P<length>\d{1,18})",
        re.ASCII,
    ),
}
_URL_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:\S")
_VERSION_BLOCK = "filedesc:"
_MAX_LINE_BYTES = 1 << 20
_BYTES_PER_READ = 16 << 20


@dataclass(frozen=True)
class ArcRecord:
    """A single record from an ARC file.

    Attributes:
        offset: the byte offset of the header line in the uncompressed file.
        date: the capture time in ISO 8601, or the Unix epoch if the header's date is invalid.
        truncated: whether the file ends before the declared content length.
        checksum: the checksum from a version 2 header, if present.
        skipped_lines: the number of non-blank, non-header lines skipped before this record.
    """

    offset: int
    url: str
    address: str
    date: str
    media_type: str
    content: bytes
    truncated: bool
    checksum: str | None
    skipped_lines: int

    @property
    def describes_file(self) -> bool:
        """Whether this is a version block rather than a capture."""
        return self.url.startswith(_VERSION_BLOCK)


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from an uncompressed ARC file, or from several concatenated files.

    Content is delimited only by its declared length. If that is wrong, parsing resumes at the next
    header line whose URL has a scheme, so numeric lines in the content aren't mistaken for headers.
    Raises ValueError if content is not preceded by a version block with a supported version.
    """
    version = None
    position = 0
    skipped_lines = 0
    expect_header = False
    while raw_line := stream.readline(_MAX_LINE_BYTES):
        offset = position
        position = position + len(raw_line)
        line = raw_line.decode(errors="surrogateescape").strip(" \r\n")
        content = None
        if line.startswith(_VERSION_BLOCK) and (
            header := _HEADER_PATTERNS[1].fullmatch(line)
        ):
            content = read_up_to(stream, int(header["length"]))
            version = {b"1": 1, b"2": 2}.get(content.partition(b" ")[0])
        if line and version is None:
            raise ValueError("not an ARC file of version 1 or 2")
        is_header_candidate = line[-1:].isdigit() and (
            expect_header or _URL_SCHEME.match(line)
        )
        expect_header = not line and not skipped_lines
        if not (
            is_header_candidate
            and (header := _HEADER_PATTERNS[version].fullmatch(line))
        ):
            skipped_lines += bool(line)
            continue
        if content is None:
            content = read_up_to(stream, int(header["length"]))
        position += len(content)
        checksum = header.groupdict().get("checksum", "-")
        yield ArcRecord(
            offset,
            header["url"],
            header["address"],
            _to_iso_date(header["date"]),
            header["media_type"],
            content,
            truncated=len(content) < int(header["length"]),
            checksum=None if checksum == "-" else checksum,
            skipped_lines=skipped_lines,
        )
        skipped_lines = 0


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot cause a huge preallocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BYTES_PER_READ))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _to_iso_date(digits: str) -> str:
    try:
        timestamp = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}")
    except ValueError:
        timestamp = datetime(1970, 1, 1)
    return f"{timestamp.isoformat()}Z"
