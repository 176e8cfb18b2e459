"""Extract one numeric array from a Level 5 MAT-file. The recording reader runs this in tasks."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

_HEADER_BYTES = 128
# The header ends with the format version and a byte order mark.
_BYTE_ORDERS = {b"\x00\x01IM": "<", b"\x01\x00MI": ">"}
# Maps MAT-file numeric type codes to NumPy dtypes.
_NUMBER_TYPES = {
    1: "i1",
    2: "u1",
    3: "i2",
    4: "u2",
    5: "i4",
    6: "u4",
    7: "f4",
    9: "f8",
    12: "i8",
    13: "u8",
}
_MATRIX, _COMPRESSED = 14, 15
_NUMERIC_CLASSES = range(6, 16)
_COMPLEX_FLAG = 0x800


def read_signal(content: bytes, channel: str) -> np.ndarray:
    """Read the first variable whose name contains ``channel``, falling back to the first variable.

    The values are flattened in row-major order. Raises ``ValueError`` if the file is truncated or
    the variable is not a real numeric array.
    """
    byte_order = _BYTE_ORDERS.get(content[_HEADER_BYTES - 4 : _HEADER_BYTES])
    if byte_order is None:
        raise ValueError("not a Level 5 MAT-file")
    try:
        variables = list(
            _iter_variables(memoryview(content)[_HEADER_BYTES:], byte_order)
        )
        if not variables:
            raise ValueError("the file holds no variable")
        matches = (
            elements
            for elements in variables
            if channel.encode() in bytes(elements[2][1])
        )
        return _decode_values(next(matches, variables[0]), byte_order)
    except (struct.error, zlib.error, LookupError) as error:
        raise ValueError("the file is cut off or damaged") from error


def _elements(data: memoryview, byte_order: str) -> Iterator[tuple[int, memoryview]]:
    """Yield the type code and payload of each tagged element in ``data``."""
    offset = 0
    while offset < len(data):
        type_code, size = struct.unpack_from(f"{byte_order}II", data, offset)
        if type_code >> 16:
            # Small data element format: up to four payload bytes are packed into the 8-byte tag.
            type_code, size, start, offset = (
                type_code & 0xFFFF,
                type_code >> 16,
                offset + 4,
                offset + 8,
            )
        else:
            start = offset + 8
            offset = start + size + (0 if type_code == _COMPRESSED else -size % 8)
        if start + size > len(data):
            raise ValueError("the file is cut off or damaged")
        yield type_code, data[start : start + size]


def _iter_variables(
    data: memoryview, byte_order: str
) -> Iterator[list[tuple[int, memoryview]]]:
    """Yield each variable's elements: flags, dimensions, name and values."""
    for type_code, payload in _elements(data, byte_order):
        if type_code == _COMPRESSED:
            type_code, payload = list(
                _elements(memoryview(zlib.decompress(payload)), byte_order)
            )[0]
        if type_code != _MATRIX:
            raise ValueError("the file holds something other than variables")
        yield list(_elements(payload, byte_order))


def _decode_values(
    elements: list[tuple[int, memoryview]], byte_order: str
) -> np.ndarray:
    (flags,) = struct.unpack_from(f"{byte_order}I", elements[0][1])
    if flags & 0xFF not in _NUMERIC_CLASSES or flags & _COMPLEX_FLAG:
        raise ValueError("the signal is not a real numeric array")
    shape = np.frombuffer(elements[1][1], f"{byte_order}i4")
    type_code, payload = elements[3]
    column_major = np.frombuffer(payload, byte_order + _NUMBER_TYPES[type_code])
    return column_major.reshape(shape, order="F").astype(np.float64).ravel()
