"""Sequential encoding and decoding of compressed WARC files (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

MAX_HEADER_BYTES = 16 * 1024 * 1024
MAX_BLOCK_BYTES = 2**31 - 2**20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 8 * 1024
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one well-formed record."""


@dataclass(frozen=True)
class WarcRecord:
    """A record's byte range in its file, header fields (names lowercased), content block and any parse error."""

    offset: int
    length: int
    fields: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    damage: str | None = None

    @property
    def payload(self) -> bytes | None:
        """The block without its HTTP header. ``None`` for corrupt records and for revisits, which only reference one."""
        if self.damage or self.fields.get("warc-type") == "revisit":
            return None
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_HEADER_TERMINATOR)[2] if is_http else self.block

    @property
    def error(self) -> str | None:
        """The parse error or first digest mismatch, or ``None`` if the record is valid."""
        for name, content in (
            ("warc-block-digest", self.block),
            ("warc-payload-digest", self.payload),
        ):
            if (
                name in self.fields
                and content is not None
                and not _matches_digest(content, self.fields[name])
            ):
                return f"{name} does not match"
        return self.damage


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting ``None`` fields and percent-encoding control characters in headers."""
    block_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    ]
    escaped_lines = [
        re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    ]
    header = "\r\n".join(["WARC/1.1", *escaped_lines]).encode()
    return zlib.compress(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, level, _GZIP_WBITS
    )


def read_records(file: io.BufferedReader) -> Iterator[WarcRecord]:
    """Stream a file's records, holding one in memory at a time. After a corrupt member, reading resumes at the next."""
    while file.peek(1):
        offset = file.tell()
        try:
            fields, block = _read_member(_GzipMemberReader(file))
        except (CorruptRecordError, zlib.error) as exc:
            _seek_next_member(file, offset + 1)
            yield WarcRecord(offset, file.tell() - offset, damage=str(exc))
        else:
            yield WarcRecord(offset, file.tell() - offset, fields, block)


class _GzipMemberReader:
    """Decompresses a gzip member on demand and, once it is fully read, leaves the file positioned just after it."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.content = bytearray()

    def inflate(self, size: int) -> bool:
        """Decompress until ``content`` holds ``size`` bytes. Return ``False`` if the member ends first."""
        while len(self.content) < size and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            if not compressed:
                raise CorruptRecordError("the file ends inside a member")
            self.content += self._inflater.decompress(
                compressed, size - len(self.content)
            )
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        return len(self.content) >= size


def _read_member(member: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    has_more = True
    while (header_end := member.content.find(_HEADER_TERMINATOR)) < 0:
        if not has_more or len(member.content) > MAX_HEADER_BYTES:
            raise CorruptRecordError("the header does not end")
        has_more = member.inflate(2 * len(member.content) + _READ_BYTES)
    version, *lines = re.split(
        r"\r\n(?![ \t])", member.content[:header_end].decode(errors="replace")
    )
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if not (
        version.startswith("WARC/")
        and re.fullmatch("[0-9]{1,10}", length)
        and int(length) <= MAX_BLOCK_BYTES
    ):
        raise CorruptRecordError(
            "the header lacks a version or a usable content-length"
        )
    block_start = header_end + len(_HEADER_TERMINATOR)
    block_end = block_start + int(length)
    member.inflate(block_end + len(_HEADER_TERMINATOR) + 1)
    if member.content[block_end:] != _HEADER_TERMINATOR:
        raise CorruptRecordError(
            "the record does not end where its content-length says"
        )
    return fields, bytes(member.content[block_start:block_end])


def _seek_next_member(file: BinaryIO, position: int) -> None:
    """Seek to the next gzip magic number at or after ``position``, or to the end of the file if there is none."""
    while True:
        file.seek(position)
        chunk = file.read(_READ_BYTES)
        if _GZIP_MAGIC in chunk:
            file.seek(position + chunk.index(_GZIP_MAGIC))
            return
        if len(chunk) < _READ_BYTES:
            return
        position += _READ_BYTES - len(_GZIP_MAGIC)


def _matches_digest(content: bytes, declared_digest: str) -> bool:
    """Check ``content`` against an ``algorithm:value`` digest, with the value in hex or base32."""
    label, _, value = declared_digest.lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
