"""WARC 1.1 record serialization and Zstandard framing for `.warc.zst` archives.

An archive is a skippable frame containing the dictionary, followed by one frame per record.
"""

import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# The magic number reserved for the dictionary frame, and the layout of a skippable frame header.
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"

_RECORD_END = b"\r\n\r\n"


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record from its header `fields` and content `block`."""
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _RECORD_END
    )


def parse_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Parse the next header into its first line and its fields, keyed by lowercase name."""
    first_line, fields = stream.readline(), {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return first_line, fields


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable dictionary frame that starts an archive."""
    return (
        struct.pack(_SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(dictionary)) + dictionary
    )


def make_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary id."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block, keeping only one record in memory."""
    magic, size = struct.unpack(
        _SKIPPABLE_HEADER, archive.read(struct.calcsize(_SKIPPABLE_HEADER))
    )
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive.read(size))
    )
    stream = io.BufferedReader(
        decompressor.stream_reader(archive, read_across_frames=True)
    )
    while stream.peek(1):
        version, fields = parse_header(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if (
            not version.startswith(b"WARC/")
            or stream.read(len(_RECORD_END)) != _RECORD_END
        ):
            raise ValueError("the archive has a malformed record")
        yield fields, block
