"""Read and write single-band, north-up float32 GeoTIFF files in EPSG:4326."""

from __future__ import annotations

import struct

import numpy as np

NO_DATA = "-9.96920996838686905e+36"

# TIFF field type IDs, keyed by NumPy dtype string.
_FIELD_TYPES = {"S1": 2, "<u2": 3, "<u4": 4, "<f8": 12}
# IDs of the TIFF and GeoTIFF tags whose values vary between files.
_WIDTH = 256
_HEIGHT = 257
_ROW_OFFSETS = 273
_ROW_BYTES = 279
_PIXEL_SCALE = 33550
_TIE_POINT = 33922
_NO_DATA = 42113
_FIXED_TAGS = {
    258: [32],  # bits per sample
    259: [1],  # no compression
    262: [1],  # zero is black
    277: [1],  # one band
    278: [1],  # one row per strip
    339: [3],  # floating-point samples
    34735: [
        1,
        1,
        0,
        3,
        1024,
        0,
        1,
        2,
        1025,
        0,
        1,
        1,
        2048,
        0,
        1,
        4326,
    ],  # GeoKeys: geographic, PixelIsArea, EPSG code
}


def write_file(
    values: np.ndarray, west: float, north: float, dx: float, dy: float
) -> bytes:
    """Encode a 2D array as a GeoTIFF, writing NaN as no-data.

    ``west`` and ``north`` locate the outer corner of the top-left pixel. ``dx`` and ``dy`` give the pixel size.
    """
    with np.errstate(over="ignore"):
        pixels = values.astype("<f4")
    pixels[~np.isfinite(pixels)] = float(NO_DATA)
    height, width = pixels.shape
    fields = {tag: ("<u2", tag_values) for tag, tag_values in _FIXED_TAGS.items()} | {
        _WIDTH: ("<u4", [width]),
        _HEIGHT: ("<u4", [height]),
        _ROW_OFFSETS: ("<u4", range(8, 8 + pixels.nbytes, 4 * width)),
        _ROW_BYTES: ("<u4", [4 * width] * height),
        _PIXEL_SCALE: ("<f8", [dx, dy, 0]),
        _TIE_POINT: ("<f8", [0, 0, 0, west, north, 0]),
        _NO_DATA: ("S1", list(f"{NO_DATA}\0")),
    }
    ifd_entries = b""
    overflow = b""
    overflow_offset = 8 + pixels.nbytes + 6 + 12 * len(fields)
    for tag, (dtype, tag_values) in sorted(fields.items()):
        packed = np.array(tag_values, dtype).tobytes()
        if len(packed) > 4:
            packed, overflow = (
                struct.pack("<I", overflow_offset + len(overflow)),
                overflow + packed,
            )
        ifd_entries += struct.pack(
            "<HHI4s", tag, _FIELD_TYPES[dtype], len(tag_values), packed
        )
    header = struct.pack("<2sHI", b"II", 42, 8 + pixels.nbytes)
    return b"".join(
        [
            header,
            pixels.tobytes(),
            struct.pack("<H", len(fields)),
            ifd_entries,
            bytes(4),
            overflow,
        ]
    )


def read_file(content: bytes) -> tuple[np.ndarray, float, float, float, float]:
    """Decode :func:`write_file` output into (values, west, north, dx, dy). Other TIFF layouts are not supported."""
    (ifd_offset,), dtypes, fields = (
        struct.unpack_from("<I", content, 4),
        {field_type: dtype for dtype, field_type in _FIELD_TYPES.items()},
        {},
    )
    for entry_offset in range(
        ifd_offset + 2,
        ifd_offset + 2 + 12 * struct.unpack_from("<H", content, ifd_offset)[0],
        12,
    ):
        tag, field_type, count, value_offset = struct.unpack_from(
            "<HHII", content, entry_offset
        )
        is_inline = count * np.dtype(dtypes[field_type]).itemsize <= 4
        fields[tag] = np.frombuffer(
            content,
            dtypes[field_type],
            count,
            entry_offset + 8 if is_inline else value_offset,
        )
    pixels = np.stack(
        [
            np.frombuffer(content, "<f4", fields[_WIDTH][0], offset)
            for offset in fields[_ROW_OFFSETS]
        ]
    )
    values = np.where(
        pixels == np.float32(float(b"".join(fields[_NO_DATA]))),
        np.nan,
        pixels.astype(float),
    )
    return values, *fields[_TIE_POINT][3:5].tolist(), *fields[_PIXEL_SCALE][:2].tolist()
