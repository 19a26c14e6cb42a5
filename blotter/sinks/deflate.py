"""Build a single gzip member from independently compressed blocks (RFC 1951 and 1952).

Gzip files can be concatenated, but browsers may stop reading after the first member. Flushed
deflate blocks can also be concatenated, and their checksums combine into the overall checksum.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable

# Magic number and deflate method, with no flags, modification time or operating system.
GZIP_HEADER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff"
_EMPTY_LAST_BLOCK = b"\x03\x00"
# The CRC-32 polynomial and x^8, both in reflected bit order.
_POLYNOMIAL, _ONE_BYTE = 0xEDB88320, 1 << 23
_LEVEL = 4


def deflate(data: bytes) -> bytes:
    """Compress `data` into a byte-aligned, non-final block with no references to earlier blocks."""
    compressor = zlib.compressobj(_LEVEL, wbits=-zlib.MAX_WBITS)
    return compressor.compress(data) + compressor.flush(zlib.Z_FULL_FLUSH)


def inflate(block: bytes) -> bytes:
    """Decompress a block produced by `deflate`."""
    return zlib.decompressobj(-zlib.MAX_WBITS).decompress(block)


def build_gzip_trailer(blocks: Iterable[tuple[int, int]]) -> bytes:
    """Build the final block and gzip trailer from each block's uncompressed length and CRC-32."""
    size, checksum = combine_block_checksums(blocks)
    return _EMPTY_LAST_BLOCK + struct.pack("<II", checksum, size & 0xFFFFFFFF)


def combine_block_checksums(blocks: Iterable[tuple[int, int]]) -> tuple[int, int]:
    """Combine per-block lengths and CRC-32s into those of the concatenated data."""
    size = checksum = 0
    for length, crc in blocks:
        size = size + length
        checksum = _crc32_shift(checksum, length) ^ crc
    return size, checksum


def _crc32_shift(checksum: int, length: int) -> int:
    """Shift a CRC-32 to account for `length` appended bytes."""
    factor = _ONE_BYTE
    while length:
        if length & 1:
            checksum = _gf2_multiply(checksum, factor)
        factor = _gf2_multiply(factor, factor)
        length = length >> 1
    return checksum


def _gf2_multiply(a: int, b: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= b * (a >> bit & 1)
        b = (b >> 1) ^ _POLYNOMIAL * (b & 1)
    return product
