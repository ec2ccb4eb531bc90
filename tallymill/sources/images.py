"""Read image folders with one subfolder per class. Every file is either accepted or rejected."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    contains,
    lit,
    lower,
    regexp_extract,
    startswith,
    substring_index,
    when,
)

from tallymill.functions.text import index_of
from tallymill.operators.cleaning import REASON_COLUMN, ValidationResult
from tallymill.runtime import files
from tallymill.runtime.arrays import ddl_to_arrow_schema
from tallymill.runtime.scratch import materialize
from tallymill.sources.folders import Folder
from tallymill.sources.png import MAX_PIXELS, decode_png

_JPEG_ENDINGS = (".jpg", ".jpeg")
# JPEG start and end markers, checked explicitly because the decoder accepts some truncated files.
_JPEG_START = b"\xff\xd8\xff"
_JPEG_END = b"\xff\xd9"
_FILES_PER_BATCH = 32


@dataclass(frozen=True)
class ImageExtractor:
    """The ``columns`` that ``describe`` extracts from an image's 8- or 16-bit (row, column, channel) samples."""

    columns: str
    describe: Callable[[np.ndarray], tuple]


def to_rgb(samples: np.ndarray) -> np.ndarray:
    """Convert greyscale or colour samples to RGB in the range 0 to 255."""
    return np.broadcast_to(
        samples / (np.iinfo(samples.dtype).max // 255), (*samples.shape[:2], 3)
    )


def _extract_image_fields(samples: np.ndarray) -> tuple:
    channel_means = to_rgb(samples).mean(axis=0).mean(axis=0)
    return (
        *samples.shape[:2],
        *channel_means,
        samples.shape[2],
        8 * samples.itemsize,
        samples.tobytes(),
    )


WHOLE_PICTURE = ImageExtractor(
    "height int, width int, mean_red double, mean_green double, mean_blue double, "
    "channels int, bits int, samples binary",
    _extract_image_fields,
)


@dataclass(frozen=True)
class ImageFolder:
    """The images under ``root`` whose file extension is in ``endings``, ignoring case.

    A small PNG can decompress to more than a task's memory, so PNGs over ``max_pixels`` are rejected as too large.
    """

    spark: SparkSession
    root: str
    endings: Sequence[str] = (".png", *_JPEG_ENDINGS)
    max_pixels: int = MAX_PIXELS

    @cached_property
    def class_names(self) -> list[str]:
        """Subfolder names in code-point order, regardless of content. A class's label is its index in this list."""
        return files.list_subfolders(self.spark, self.root)

    def read(self, description: ImageExtractor = WHOLE_PICTURE) -> ValidationResult:
        """Return each valid image's ``file_path``, ``class_name``, ``label`` and extracted fields, plus rejected files.

        Extraction runs in the task that reads the image, so only the extracted fields are materialized.
        """
        folder = Folder(self.spark, self.root)
        path = col("file_path")
        extension = lower(regexp_extract(path, r"\.[^.]*\z", 0))
        reject_reason = when(~path.contains("/"), "outside the class folders")
        reject_reason = reject_reason.when(
            ~extension.isin(*self.endings), "not a picture"
        )
        is_candidate = reject_reason.isNull()
        is_jpeg = extension.isin(*_JPEG_ENDINGS)

        listing = folder.listing()
        contents = (
            folder.scan("binaryFile").filter(is_candidate).select(path, "content")
        )
        images = _decode_and_extract(
            contents.filter(~is_jpeg),
            partial(_decode_png_batch, self.max_pixels),
            description,
        )
        if not listing.filter(is_candidate & is_jpeg).isEmpty():
            decoded_df = (
                folder.scan("image")
                .filter(is_candidate & is_jpeg)
                .select(path, "image.*")
            )
            has_jpeg_markers = startswith("content", lit(_JPEG_START)) & contains(
                "content", lit(_JPEG_END)
            )
            corrupt_df = contents.filter(is_jpeg & ~has_jpeg_markers).select(path)
            jpegs = _decode_and_extract(
                decoded_df, _decode_spark_image_batch, description
            ).join(corrupt_df, "file_path", "left_anti")
            images = images.union(jpegs)
        images = materialize(images)
        class_name = substring_index(path, "/", 1)
        class_cols = class_name.alias("class_name"), index_of(
            class_name, self.class_names
        ).alias("label")
        valid_df = images.filter(col(REASON_COLUMN).isNull()).select(
            path, *class_cols, *images.columns[2:]
        )
        unread_df = listing.join(images.select(path), "file_path", "left_anti")
        unread_df = unread_df.withColumn(
            REASON_COLUMN, reject_reason.otherwise("empty or incomplete")
        )
        return ValidationResult(
            valid_df, unread_df.union(images.select(path, REASON_COLUMN).dropna())
        )


_DecodedImages = Iterator[tuple[str, np.ndarray | str]]
"""Pairs of a file path and either its decoded samples or a rejection reason."""


def _decode_and_extract(
    rows: DataFrame,
    decode: Callable[[pa.RecordBatch], _DecodedImages],
    description: ImageExtractor,
) -> DataFrame:
    output_ddl = f"file_path string, {REASON_COLUMN} string, {description.columns}"
    arrow_schema = ddl_to_arrow_schema(output_ddl)

    def build_record(path: str, result: np.ndarray | str) -> dict:
        values = (
            (path, result)
            if isinstance(result, str)
            else (path, None, *description.describe(result))
        )
        return dict(zip(arrow_schema.names, values, strict=False))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            build_record(*decoded) for batch in batches for decoded in decode(batch)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
            for chunk in batched(records, _FILES_PER_BATCH)
        )

    return rows.mapInArrow(process_batches, output_ddl)


def _decode_png_batch(max_pixels: int, batch: pa.RecordBatch) -> _DecodedImages:
    for path, content in zip(
        batch["file_path"].to_pylist(), batch["content"], strict=True
    ):
        try:
            result = decode_png(content.as_py(), max_pixels)
        except ValueError as error:
            result = str(error)
        yield path, result


def _decode_spark_image_batch(batch: pa.RecordBatch) -> _DecodedImages:
    for path, height, width, data in zip(
        *batch.select(["file_path", "height", "width", "data"]).columns, strict=True
    ):
        if (height.as_py() or 0) > 0:
            bgr_samples = np.frombuffer(data.as_buffer(), np.uint8).reshape(
                height.as_py(), width.as_py(), -1
            )
            yield path.as_py(), bgr_samples[:, :, 2::-1]
        else:
            yield path.as_py(), "incomplete or damaged"
