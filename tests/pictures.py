"""Helpers for encoding test images and computing their expected tensors."""

import struct
import zlib

import numpy as np

# The PNG colour type for each number of channels.
_COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def encode_png(samples, depth=8, palette=None, interlaced=False, n_filters=5):
    """Encode a (row, column, channel) array as PNG. Scanlines cycle through the first ``n_filters`` filter types."""

    def encode_chunk(chunk_type, data):
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    def encode_scanlines(image):
        bits = (
            image.reshape(len(image), -1, 1).astype(int) >> np.arange(depth)[::-1] & 1
        )
        rows = np.packbits(bits.reshape(len(image), -1), axis=1).astype(int)
        stride = max(channels * depth // 8, 1)
        padded = np.pad(rows, ((1, 0), (stride, 0)))
        left, above, upper_left = neighbours = np.array(
            [padded[1:, :-stride], padded[:-1, stride:], padded[:-1, :-stride]]
        )
        paeth = np.choose(
            np.abs(left + above - upper_left - neighbours).argmin(axis=0), neighbours
        )
        filtered = (
            (rows - [0 * rows, left, above, (left + above) // 2, paeth]) % 256
        ).astype(np.uint8)
        return b"".join(
            bytes([row % n_filters]) + filtered[row % n_filters, row].tobytes()
            for row in range(len(image))
        )

    height, width, channels = samples.shape
    passes = (
        np.s_[::8, ::8],
        np.s_[::8, 4::8],
        np.s_[4::8, ::4],
        np.s_[::4, 2::4],
        np.s_[2::4, ::2],
        np.s_[::2, 1::2],
    )
    subimages = (
        [*(samples[pass_slices] for pass_slices in passes), samples[1::2]]
        if interlaced
        else [samples]
    )
    colour_type = _COLOUR_TYPES[channels] if palette is None else 3
    chunks = [
        encode_chunk(
            b"IHDR",
            struct.pack(">IIBB2xB", width, height, depth, colour_type, interlaced),
        )
    ]
    chunks += [] if palette is None else [encode_chunk(b"PLTE", palette.tobytes())]
    chunks += [
        encode_chunk(
            b"IDAT",
            zlib.compress(
                b"".join(encode_scanlines(image) for image in subimages if image.size)
            ),
        ),
        encode_chunk(b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunks)


def encode_jpeg(spark, samples):
    """Encode a (row, column, channel) array as JPEG using Java's ImageIO."""
    java_io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio.ImageIO
    output_stream = java_io.ByteArrayOutputStream()
    image_io.write(
        image_io.read(java_io.ByteArrayInputStream(encode_png(samples))),
        "jpg",
        output_stream,
    )
    return bytes(output_stream.toByteArray())


def resize_to_tensor(rgb, output_size):
    """Convert an RGB image to greyscale, resize it with a triangle filter and normalize it to [-1, 1]."""
    grey = rgb @ [0.299, 0.587, 0.114]

    def triangle_weights(index, input_size):
        centre = (index + 0.5) * input_size / output_size
        radius = max(1, input_size / output_size)
        return [
            max(0, 1 - abs(source + 0.5 - centre) / radius)
            for source in range(input_size)
        ]

    kernels = (
        np.outer(triangle_weights(y, grey.shape[0]), triangle_weights(x, grey.shape[1]))
        for y, x in np.ndindex(output_size, output_size)
    )
    return np.array(
        [(np.average(grey, weights=kernel) / 255 - 0.5) / 0.5 for kernel in kernels]
    )
