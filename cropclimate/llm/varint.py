"""Byte-aligned variable-length integers with separate control bytes.

This is the Stream VByte layout (Lemire, Kurz and Rupp, 2018). A number below 2**32 takes one to
four little-endian data bytes. Each control byte holds four 2-bit codes (byte length minus one),
with the first number in the lowest bits. Decoding is branchless, using a lookup table of lengths.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS_BY_CONTROL = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_BYTE_MASKS_BY_CONTROL = (np.arange(4) < _LENGTHS_BY_CONTROL[..., None]).reshape(
    256, 16
)


def _used_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS_BY_CONTROL.take(control, axis=0).ravel()[: 4 * count]


def encode(numbers: np.ndarray) -> bytes:
    """Encode ``numbers`` as all control bytes followed by all data bytes."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[: len(numbers)] = numbers
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        length_codes[index::4] << shift for index, shift in enumerate(_SHIFTS)
    )
    data = (
        padded[: len(numbers)]
        .view(np.uint8)
        .compress(_used_byte_mask(control, len(numbers)))
    )
    return control.tobytes() + data.tobytes()


def decode(coded: bytes, count: int) -> np.ndarray:
    """Decode ``count`` numbers from :func:`encode`; raise ``ValueError`` on a size mismatch."""
    control, data = np.split(np.frombuffer(coded, np.uint8), [-(-count // 4)])
    byte_indices = np.flatnonzero(_used_byte_mask(control, count))
    if len(byte_indices) != len(data) or len(data) < count:
        raise ValueError(f"{len(coded)} bytes are not the code of {count} numbers")
    decoded = np.zeros(4 * count, np.uint8)
    decoded[byte_indices] = data
    return decoded.view("<u4")
