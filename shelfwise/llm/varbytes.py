"""Variable-byte encoding of 32-bit integers, with separate control and data streams.

This is the Stream VByte layout (Lemire, Kurz and Rupp, 2018). Each integer takes one to four *data*
bytes, least significant first. A *control* byte stores the lengths of four integers in two bits
each, starting from the low bits. A lookup table maps each control byte to a mask over its group's
16 unpacked bytes, so encoding and decoding each take one lookup and one masked copy.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_DATA_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    codes = (groups >= 2**8).view(np.uint8) + (groups >= 2**16) + (groups >= 2**24)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, groups.view(np.uint8).ravel()[_data_byte_indices(control)]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers."""
    unpacked = np.zeros(16 * len(control), np.uint8)
    unpacked[_data_byte_indices(control)] = data
    return unpacked.view("<u4")[:count]


def _data_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0))
