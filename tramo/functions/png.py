"""Pixels of greyscale PNG files."""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"


class ImageError(ValueError):
    """The bytes are not a whole PNG file of the supported kind."""


def _undo_filters(lines: np.ndarray) -> np.ndarray:
    """Each line starts with the number of the filter that predicts its bytes from those left and above."""
    height, width = lines.shape[0], lines.shape[1] - 1
    out = np.zeros((height + 1, width + 1), np.int64)  # one line above and one column to the left, both zero
    for y, line in enumerate(lines, start=1):
        kind, data = line[0], line[1:].astype(np.int64)
        if kind == 0:
            out[y, 1:] = data
        elif kind == 1:
            out[y, 1:] = np.cumsum(data) % 256
        elif kind == 2:
            out[y, 1:] = (data + out[y - 1, 1:]) % 256
        elif kind in (3, 4):
            for x in range(1, width + 1):
                left, up, corner = out[y, x - 1], out[y - 1, x], out[y - 1, x - 1]
                if kind == 3:
                    guess = (left + up) // 2
                else:
                    guess = min((left, up, corner), key=lambda near: abs(left + up - corner - near))
                out[y, x] = (data[x - 1] + guess) % 256
        else:
            raise ImageError(f"unknown line filter {kind}")
    return out[1:, 1:].astype(np.uint8)


def grey_pixels(file: bytes) -> np.ndarray:
    """Height x width array of an 8-bit greyscale PNG file without interlacing."""
    if file[:8] != _SIGNATURE:
        raise ImageError("not a PNG file")
    at, header, packed = 8, None, b""
    while at + 8 <= len(file):
        size, kind = struct.unpack(">I4s", file[at : at + 8])
        body = file[at + 8 : at + 8 + size]
        if kind == b"IHDR" and len(body) == 13:
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            packed += body
        at += size + 12
    if header is None or (header[2], header[3], header[6]) != (8, 0, 0):
        raise ImageError("only 8-bit greyscale without interlacing is supported")
    width, height = header[:2]
    try:
        lines = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(height, width + 1)
    except (zlib.error, ValueError) as error:
        raise ImageError("the file is cut off or damaged") from error
    return _undo_filters(lines)
