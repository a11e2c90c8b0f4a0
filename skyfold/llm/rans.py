"""Static range asymmetric numeral system over many interleaved lanes.

Position ``i`` of a block belongs to lane ``i % lanes``, and all lanes advance together as one
NumPy step.  A state lies in ``[2**31, 2**63)``; bits leave and enter it 32 at a time.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PRECISION = 20  # frequencies sum to 2 ** PRECISION
LANES = 4096
LOW = 1 << 31
STEPS_BETWEEN_CHECKPOINTS = 128
HEADER = struct.Struct("<4sIIIII")  # magic, ids, lanes, words, checkpoints, checksum of the rest
MAGIC = b"RANS"


def shared_frequencies(counts: np.ndarray, precision: int = PRECISION) -> np.ndarray:
    """Counts scaled to sum to ``2 ** precision``, every id that occurs getting one at least."""
    frequencies = np.zeros(len(counts), np.int64)
    seen = counts > 0
    if not seen.any():
        return frequencies
    spare = (1 << precision) - int(seen.sum())
    if spare < 0:
        raise ValueError("more distinct ids than the precision can tell apart")
    frequencies[seen] = 1 + (counts[seen] / counts.sum() * spare).astype(np.int64)
    frequencies[np.argmax(counts)] += (1 << precision) - frequencies.sum()
    return frequencies


class Coder:
    """Encodes and decodes blocks of ids by one table of frequencies."""

    def __init__(self, frequencies: np.ndarray, precision: int = PRECISION):
        self.precision = np.uint64(precision)
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray, lanes: int = LANES) -> bytes:
        """One block: header, checkpoints (word position, checksum of the ids up to the next, states), words."""
        lanes = max(1, min(lanes, len(ids)))
        states = np.full(lanes, LOW, np.uint64)
        limit = np.uint64(LOW >> int(self.precision) << 32)
        chunks, checkpoints = [], []
        steps = -(-len(ids) // lanes)
        for step in range(steps - 1, -1, -1):
            row = ids[step * lanes:(step + 1) * lanes]
            frequency, state = self.frequencies[row], states[:len(row)]
            full = state >= limit * frequency
            chunks.append((state[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            state = np.where(full, state >> np.uint64(32), state)
            quotient = state // frequency
            states[:len(row)] = (quotient << self.precision) + (state - quotient * frequency) + self.starts[row]
            if step % STEPS_BETWEEN_CHECKPOINTS == 0:
                covered = ids[step * lanes:(step + STEPS_BETWEEN_CHECKPOINTS) * lanes].astype("<u4")
                checkpoints.append((len(chunks), zlib.crc32(covered.tobytes()), states.copy()))
        total = sum(map(len, chunks))
        written = np.cumsum([0, *map(len, chunks)])
        body = [struct.pack("<II", total - int(written[n]), crc) + s.astype("<u8").tobytes()
                for n, crc, s in reversed(checkpoints)]
        body += [c.tobytes() for c in reversed(chunks)]
        joined = b"".join(body)
        return HEADER.pack(MAGIC, len(ids), lanes, total, len(checkpoints), zlib.crc32(joined)) + joined

    def decode(self, block: bytes, part: int | None = None) -> np.ndarray:
        """The ids of a block, or only those between checkpoint ``part`` and the next."""
        magic, n, lanes, total, checkpoints, checksum = HEADER.unpack_from(block)
        if magic != MAGIC or zlib.crc32(memoryview(block)[HEADER.size:]) != checksum:
            raise ValueError("damaged block")
        entry = 8 + 8 * lanes
        words = np.frombuffer(block, "<u4", total, HEADER.size + checkpoints * entry)
        if not checkpoints:
            return np.empty(0, np.uint32)
        where = HEADER.size + (part or 0) * entry
        at, covered = struct.unpack_from("<II", block, where)
        states = np.frombuffer(block, "<u8", lanes, where + 8).copy()
        first = (part or 0) * STEPS_BETWEEN_CHECKPOINTS
        last = -(-n // lanes) if part is None else min(-(-n // lanes), first + STEPS_BETWEEN_CHECKPOINTS)
        out, mask = np.empty(min(n, last * lanes) - first * lanes, np.uint32), np.uint64((1 << int(self.precision)) - 1)
        for step in range(first, last):
            width = min(lanes, n - step * lanes)
            state = states[:width]
            slot = state & mask
            row = self.symbols[slot]
            state = self.frequencies[row] * (state >> self.precision) + slot - self.starts[row]
            hungry = np.flatnonzero(state < LOW)
            state[hungry] = state[hungry] << np.uint64(32) | words[at:at + len(hungry)]
            at += len(hungry)
            states[:width] = state
            out[(step - first) * lanes:(step - first) * lanes + width] = row
        if part is not None and zlib.crc32(out.astype("<u4").tobytes()) != covered:
            raise ValueError("ids differ from their checksum")
        return out
