"""Length-delimited binary records with masked checksums, the framing of TFRecord files.

A record is its length (unsigned 64-bit), the masked CRC-32C of the length, the payload
and the masked CRC-32C of the payload, all little-endian.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np

POLYNOMIAL = 0x82F63B78  # CRC-32C, reflected
LANE = 256  # bytes


class CorruptRecord(ValueError):
    """A length or payload that does not have its checksum."""


@lru_cache(maxsize=1)
def _table() -> np.ndarray:
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ (np.uint32(POLYNOMIAL) * (crc & np.uint32(1)))
    return crc


@lru_cache(maxsize=1)
def _shift_tables() -> np.ndarray:
    """For each byte of a checksum, what it becomes after ``LANE`` further zero bytes."""
    table = _table()
    crc = (np.arange(256, dtype=np.uint32)[None, :] << (np.arange(4, dtype=np.uint32) * 8)[:, None]).ravel()
    for _ in range(LANE):
        crc = table[crc & np.uint32(255)] ^ (crc >> np.uint32(8))
    return crc.reshape(4, 256)


def crc32c(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32C of many stretches of ``data`` at once.

    All stretches are cut into lanes of equal length, from their ends; the lanes advance
    together, one byte a step, and then each stretch joins its lanes in order.
    """
    table, shift = _table(), _shift_tables()
    data = np.frombuffer(data, np.uint8)
    lanes = np.maximum(1, -(-lengths // LANE))
    of = np.repeat(np.arange(len(starts)), lanes)
    k = np.arange(len(of)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    end = starts[of] + lengths[of] - (lanes[of] - 1 - k) * LANE
    begin = np.maximum(end - LANE, starts[of])
    crc = np.where(k == 0, np.uint32(0xFFFFFFFF), np.uint32(0)).astype(np.uint32)
    size = end - begin
    # A first lane may be shorter than the others: it starts later.
    for step in range(LANE):
        due = size >= LANE - step
        at = end - LANE + step
        if due.all():
            crc = table[(crc ^ data[at]) & np.uint32(255)] ^ (crc >> np.uint32(8))
        elif due.any():
            some = crc[due]
            crc[due] = table[(some ^ data[at[due]]) & np.uint32(255)] ^ (some >> np.uint32(8))
    out = crc[np.cumsum(lanes) - lanes]
    for j in range(1, int(lanes.max(initial=1))):
        more = np.flatnonzero(lanes > j)
        c = out[more]
        moved = shift[0][c & np.uint32(255)] ^ shift[1][(c >> np.uint32(8)) & np.uint32(255)]
        moved ^= shift[2][(c >> np.uint32(16)) & np.uint32(255)] ^ shift[3][c >> np.uint32(24)]
        out[more] = moved ^ crc[(np.cumsum(lanes) - lanes)[more] + j]
    return out ^ np.uint32(0xFFFFFFFF)


def masked(crc: np.ndarray) -> np.ndarray:
    """Rotated and shifted checksums, so that data that holds checksums keeps theirs apart."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def frame(payload: bytes, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The records of consecutive payloads, and the size of each record in bytes."""
    lengths = lengths.astype(np.int64)
    heads = lengths.astype("<u8").tobytes()
    n = len(lengths)
    head_crc = masked(crc32c(heads, np.arange(n) * 8, np.full(n, 8))).astype("<u4").tobytes()
    ends = np.cumsum(lengths)
    data_crc = masked(crc32c(payload, ends - lengths, lengths)).astype("<u4").tobytes()
    view, parts = memoryview(payload), []
    for i, (end, size) in enumerate(zip(ends.tolist(), lengths.tolist())):
        parts += (heads[8 * i:8 * i + 8], head_crc[4 * i:4 * i + 4], view[end - size:end], data_crc[4 * i:4 * i + 4])
    return b"".join(parts), lengths + 16


def payloads(records: list[bytes]) -> list[bytes]:
    """The payloads of whole records, after checking every length and checksum."""
    if not records:
        return []
    data, sizes = b"".join(records), np.array([len(r) for r in records], np.int64)
    if (sizes < 16).any():
        raise CorruptRecord("a record is cut off")
    starts = np.cumsum(sizes) - sizes
    lengths = np.array([struct.unpack_from("<Q", r)[0] for r in records], np.uint64)
    stored = np.array([(struct.unpack_from("<I", r, 8)[0], struct.unpack_from("<I", r, len(r) - 4)[0]) for r in records], np.uint32)
    good = (lengths == (sizes - 16).astype(np.uint64)) & (stored[:, 0] == masked(crc32c(data, starts, np.full(len(records), 8))))
    good &= stored[:, 1] == masked(crc32c(data, starts + 12, sizes - 16))
    if not good.all():
        raise CorruptRecord(f"{int((~good).sum())} of {len(good)} records do not have their checksum")
    return [r[12:-4] for r in records]
