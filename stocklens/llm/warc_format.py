"""Streaming reader and writer for WARC 1.1 records, so that no record has to fit in memory."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import count
from typing import BinaryIO, NamedTuple

_MAX_LINE_BYTES = 2**20
_FASTEST_COMPRESSION = 1
_GZIP_WBITS = 31


class MalformedArchiveError(ValueError):
    """Raised when an archive is truncated or is not a valid WARC file."""


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative size and SHA-256 up to and including this chunk."""

    record_id: str | None
    chunk_number: int
    chunk: bytes
    payload_bytes: int
    payload_digest: str
    is_last: bool
    # Set on the last chunk only: the WARC headers with lowercased names, and whether the declared digest matches.
    headers: dict[str, str] | None
    intact: bool | None


def write_record(
    archive: BinaryIO, headers: Mapping[str, object], block: Iterable[bytes]
) -> None:
    """Append a record as a separate gzip member. Headers whose value is None are omitted."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
        "",
        "",
    ]
    compressor = zlib.compressobj(_FASTEST_COMPRESSION, wbits=_GZIP_WBITS)
    archive.write(compressor.compress("\r\n".join(lines).encode()))
    for chunk in block:
        archive.write(compressor.compress(chunk))
    archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def read_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield payload chunks from an uncompressed WARC stream. An empty payload yields one empty chunk."""
    while line := archive.readline(_MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            headers = _read_headers(archive)
            if not headers.get("content-length", "").isdecimal():
                raise MalformedArchiveError(
                    f"Record {headers.get('warc-record-id')} has no length"
                )
            length = int(headers["content-length"])
            if headers.get("content-type", "").startswith("application/http"):
                length -= _skip_http_headers(archive, length)
            yield from _read_payload_chunks(archive, headers, length, chunk_bytes)
        elif line.strip():
            raise MalformedArchiveError(
                f"Expected the start of a record, found {line[:40]!r}"
            )


def _read_headers(archive: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while (line := archive.readline(_MAX_LINE_BYTES).decode(errors="replace")).strip():
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers


def _skip_http_headers(archive: BinaryIO, block_bytes: int) -> int:
    bytes_skipped = 0
    while line := archive.readline(min(block_bytes - bytes_skipped, _MAX_LINE_BYTES)):
        bytes_skipped += len(line)
        if line in (b"\r\n", b"\n"):
            break
    return bytes_skipped


def _read_payload_chunks(
    archive: BinaryIO, headers: dict[str, str], length: int, chunk_bytes: int
) -> Iterator[Chunk]:
    record_id = headers.get("warc-record-id")
    algorithm, _, expected = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    # A revisit record declares the digest of a payload it does not contain, so it cannot be verified.
    can_verify = (
        algorithm in ("md5", "sha1", "sha256", "sha512")
        and headers.get("warc-type") != "revisit"
    )
    hashers = {
        name: hashlib.new(name)
        for name in ("sha256", *([algorithm] if can_verify else []))
    }
    bytes_read = 0
    for chunk_number in count():
        read_size = min(chunk_bytes, length - bytes_read)
        chunk = archive.read(read_size)
        if len(chunk) < read_size:
            raise MalformedArchiveError(
                f"Record {record_id} ends {length - bytes_read - len(chunk)} bytes early"
            )
        for hasher in hashers.values():
            hasher.update(chunk)
        bytes_read += read_size
        fields = (
            record_id,
            chunk_number,
            chunk,
            bytes_read,
            hashers["sha256"].hexdigest(),
        )
        if bytes_read == length:
            yield Chunk(
                *fields,
                True,
                headers,
                (
                    _digest_matches(expected, hashers[algorithm].digest())
                    if can_verify
                    else None
                ),
            )
            return
        yield Chunk(*fields, False, None, None)


def _digest_matches(expected: str, digest: bytes) -> bool:
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
