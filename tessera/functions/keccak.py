"""Keccak-256 (the pre-standard padding used for chain addresses), vectorised with NumPy.

Used inside one Arrow-batched pandas UDF over the distinct addresses of a
job, never per row on the driver.  The round constants and rotation offsets
are generated from the rules of the Keccak specification (an LFSR for the
constants, the (x, y) -> (y, 2x + 3y) walk for the rotations).
"""

from __future__ import annotations

import numpy as np

RATE_BYTES = 136  # 1088-bit rate of Keccak-256


def _round_constants() -> list:
    out, r = [], 1
    for _ in range(24):
        c = 0
        for j in range(7):
            r = ((r << 1) ^ ((r >> 7) * 0x71)) % 256
            if r & 2:
                c ^= 1 << ((1 << j) - 1)
        out.append(np.uint64(c))
    return out


def _rho_pi_walk() -> list:
    steps, x, y = [], 1, 0
    for t in range(24):
        x, y = y, (2 * x + 3 * y) % 5
        steps.append((x, y, ((t + 1) * (t + 2) // 2) % 64))
    return steps


_RC = _round_constants()
_WALK = _rho_pi_walk()


def _rol(a: np.ndarray, n: int) -> np.ndarray:
    if n == 0:
        return a
    return (a << np.uint64(n)) | (a >> np.uint64(64 - n))


def _permute(lanes: list) -> None:
    """Keccak-f[1600] in place over ``lanes[x][y]`` arrays of uint64 (one entry per message)."""
    for rc in _RC:
        c = [lanes[x][0] ^ lanes[x][1] ^ lanes[x][2] ^ lanes[x][3] ^ lanes[x][4] for x in range(5)]
        d = [c[(x - 1) % 5] ^ _rol(c[(x + 1) % 5], 1) for x in range(5)]
        for x in range(5):
            for y in range(5):
                lanes[x][y] = lanes[x][y] ^ d[x]
        current = lanes[1][0]
        for x, y, r in _WALK:
            current, lanes[x][y] = lanes[x][y], _rol(current, r)
        for y in range(5):
            row = [lanes[x][y] for x in range(5)]
            for x in range(5):
                lanes[x][y] = row[x] ^ (~row[(x + 1) % 5] & row[(x + 2) % 5])
        lanes[0][0] = lanes[0][0] ^ rc


def keccak256_batch(messages: list) -> list:
    """Keccak-256 digests (32 bytes each) of a list of equal-length byte strings shorter than 136 bytes."""
    if not messages:
        return []
    size = len(messages[0])
    if size >= RATE_BYTES or any(len(m) != size for m in messages):
        return [keccak256(m) for m in messages]
    block = np.zeros((len(messages), RATE_BYTES), dtype=np.uint8)
    block[:, :size] = np.frombuffer(b"".join(messages), dtype=np.uint8).reshape(len(messages), size)
    block[:, size] ^= 0x01
    block[:, RATE_BYTES - 1] ^= 0x80
    words = block.view("<u8")
    lanes = [[np.zeros(len(messages), dtype=np.uint64) for _ in range(5)] for _ in range(5)]
    for i in range(RATE_BYTES // 8):
        lanes[i % 5][i // 5] = words[:, i].astype(np.uint64)
    _permute(lanes)
    out = np.stack([lanes[i % 5][i // 5] for i in range(4)], axis=1).astype("<u8")
    raw = out.view(np.uint8).reshape(len(messages), 32)
    return [bytes(r) for r in raw]


def keccak256(message: bytes) -> bytes:
    """Keccak-256 of one message of any length."""
    padded = bytearray(message)
    pad = RATE_BYTES - len(padded) % RATE_BYTES
    padded += b"\x00" * pad
    padded[len(message)] ^= 0x01
    padded[-1] ^= 0x80
    lanes = [[np.zeros(1, dtype=np.uint64) for _ in range(5)] for _ in range(5)]
    for off in range(0, len(padded), RATE_BYTES):
        words = np.frombuffer(bytes(padded[off:off + RATE_BYTES]), dtype="<u8")
        for i in range(RATE_BYTES // 8):
            lanes[i % 5][i // 5] = lanes[i % 5][i // 5] ^ np.uint64(words[i])
        _permute(lanes)
    out = np.array([lanes[i % 5][i // 5][0] for i in range(4)], dtype="<u8")
    return out.tobytes()


def checksum_addresses(addresses: list) -> list:
    """Mixed-case checksummed form of lower-case ``0x`` addresses (None passes through).

    Hex digit i is upper-cased when nibble i of Keccak-256 of the 40 lower-case
    hex characters is 8 or more.
    """
    idx = [i for i, a in enumerate(addresses) if isinstance(a, str) and len(a) == 42]
    out = list(addresses)
    bodies = [addresses[i][2:].lower() for i in idx]
    digests = keccak256_batch([b.encode("ascii") for b in bodies])
    for i, body, dig in zip(idx, bodies, digests):
        nibbles = dig.hex()
        out[i] = "0x" + "".join(ch.upper() if int(n, 16) >= 8 else ch for ch, n in zip(body, nibbles))
    return out
