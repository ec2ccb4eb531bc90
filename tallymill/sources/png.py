"""Decode PNG files from bytes, supporting every colour type and bit depth (ISO/IEC 15948).

Spark's image source requires a file path, accepts some truncated files and corrupts 16-bit greyscale images.
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict

import numpy as np

MAX_PIXELS = 2**27

# PNG signature; channel count and bit depths per colour type; start row, start column and strides per Adam7 pass.
_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_COLOUR_TYPES = {
    0: (1, (1, 2, 4, 8, 16)),
    2: (3, (8, 16)),
    3: (1, (1, 2, 4, 8)),
    4: (2, (8, 16)),
    6: (4, (8, 16)),
}
_PALETTE_COLOUR_TYPE = 3
_ADAM7_PASSES = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)
_SUB, _UP, _PAETH = 1, 2, 4


def decode_png(content: bytes, max_pixels: int = MAX_PIXELS) -> np.ndarray:
    """Decode a PNG to greyscale or RGB (row, column, channel) samples: 16-bit if stored that way, otherwise 8-bit.

    Raises ValueError unless ``content`` is a complete, valid PNG of at most ``max_pixels``. Transparency is dropped.
    """
    chunks = _parse_chunks(content)
    if len(chunks[b"IHDR"]) != 13:
        raise ValueError("no header")
    width, height, bit_depth, colour_type, _, _, is_interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    channels, valid_depths = _COLOUR_TYPES.get(colour_type, (0, ()))
    if bit_depth not in valid_depths or not width * height:
        raise ValueError("unknown colour type, or no pixels")
    if width * height > max_pixels:
        raise ValueError(f"more than {max_pixels:,} pixels")

    samples = np.empty(
        (height, width, channels), np.uint16 if bit_depth == 16 else np.uint8
    )
    subimages = (
        [samples[y::y_step, x::x_step] for y, x, y_step, x_step in _ADAM7_PASSES]
        if is_interlaced
        else [samples]
    )
    decompressor = zlib.decompressobj()
    remaining = chunks[b"IDAT"]
    for subimage in (subimage for subimage in subimages if subimage.size):
        n_bytes = len(subimage) * (1 + -(-subimage[0].size * bit_depth // 8))
        try:
            decompressed, remaining = (
                decompressor.decompress(remaining, n_bytes),
                decompressor.unconsumed_tail,
            )
        except zlib.error as error:
            raise ValueError("damaged pixel data") from error
        if len(decompressed) < n_bytes:
            raise ValueError("incomplete")
        scanlines = _unfilter_scanlines(
            np.frombuffer(decompressed, np.uint8).reshape(len(subimage), -1),
            max(channels * bit_depth // 8, 1),
        )
        subimage[:] = _unpack_samples(scanlines, bit_depth)[
            :, : subimage[0].size
        ].reshape(subimage.shape)

    if colour_type == _PALETTE_COLOUR_TYPE:
        if samples.max() >= len(chunks[b"PLTE"]) // 3:
            raise ValueError("a colour is missing from the palette")
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[:, :, 0]]
    return samples[:, :, : 3 if channels > 2 else 1] * max(255 // (2**bit_depth - 1), 1)


def _parse_chunks(content: bytes) -> dict[bytes, bytearray]:
    if not content.startswith(_SIGNATURE):
        raise ValueError("not a PNG" if content else "empty")
    chunks = defaultdict(bytearray)
    offset = len(_SIGNATURE)
    while b"IEND" not in chunks:
        data_end = offset + 8 + int.from_bytes(content[offset : offset + 4])
        if data_end + 4 > len(content):
            raise ValueError("incomplete")
        if zlib.crc32(content[offset + 4 : data_end]) != int.from_bytes(
            content[data_end : data_end + 4]
        ):
            raise ValueError("wrong checksum")
        chunks[content[offset + 4 : offset + 8]] += content[offset + 8 : data_end]
        offset = data_end + 4
    return chunks


def _unfilter_scanlines(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    """Reverse each scanline's filter. Pixels depend on those to the left and above, so this vectorises by diagonal."""
    filter_types = scanlines[:, 0]
    height = len(scanlines)
    width = (scanlines.shape[1] - 1) // bytes_per_pixel
    if filter_types.max() > _PAETH:
        raise ValueError("unknown row filter")
    padded = np.zeros((height + 1, width + 1, bytes_per_pixel), np.int16)
    padded[1:, 1:] = scanlines[:, 1:].reshape(height, width, bytes_per_pixel)
    if filter_types.max() <= _UP:
        padded[1:][filter_types == _SUB] = padded[1:][filter_types == _SUB].cumsum(
            axis=1
        )
        for row in np.flatnonzero(filter_types == _UP):
            padded[row + 1] += padded[row]
    else:
        pixels = padded.reshape(-1, bytes_per_pixel)
        for diagonal in range(height + width - 1):
            start_row, end_row = max(diagonal - width + 1, 0), min(diagonal + 1, height)
            upper_left, above, left, current = (
                pixels[diagonal + offset :: width][start_row:end_row]
                for offset in (0, 1, width + 1, width + 2)
            )
            dist_left = abs(above - upper_left)
            dist_above = abs(left - upper_left)
            dist_upper_left = abs(left + above - 2 * upper_left)
            paeth_predictor = np.where(dist_above <= dist_upper_left, above, upper_left)
            paeth_predictor = np.where(
                dist_left <= np.minimum(dist_above, dist_upper_left),
                left,
                paeth_predictor,
            )
            current += filter_types[start_row:end_row, None].choose(
                [0, left, above, (left + above) >> 1, paeth_predictor]
            )
            current &= 255
    return padded[1:, 1:].astype(np.uint8).reshape(height, -1)


def _unpack_samples(scanlines: np.ndarray, bit_depth: int) -> np.ndarray:
    if bit_depth >= 8:
        return scanlines.view(f">u{bit_depth // 8}")
    return (
        scanlines[:, :, None] >> np.arange(8 - bit_depth, -1, -bit_depth)
        & 2**bit_depth - 1
    ).reshape(len(scanlines), -1)
