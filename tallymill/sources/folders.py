"""Read an external folder through Spark's file sources without silently skipping any file.

Spark ignores empty files and names that start with a dot or an underscore. To account for them, the folder is also
listed directly, and files with ignored names are read from renamed copies.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, substr, url_decode

from tallymill.runtime import files
from tallymill.runtime.parallel import map_concurrently, get_task_slots
from tallymill.runtime.scratch import scratch_folder
from tallymill.runtime.sizes import estimate_size_bytes

# Paths that Spark's file sources skip or treat as their own metadata.
_IGNORED_PATH_PATTERN = r"(?:\A|/)[._]|\._COPYING_(?:/|$)"
_FILES_PER_TASK = 2_000
_BYTES_PER_TASK = 128 * 2**20


@dataclass(frozen=True)
class Folder:
    """The files under ``root`` and all its subfolders, on any file system that Spark supports."""

    spark: SparkSession
    root: str

    def listing(self) -> DataFrame:
        """Return the relative ``file_path`` of every file."""
        return self.spark.createDataFrame(
            pa.table({"file_path": pa.array(self._paths, pa.string())})
        )

    def scan(
        self, file_format: str, schema: str | None = None, **options: str
    ) -> DataFrame:
        """Read the files, adding each row's relative ``file_path`` and ``split_start`` byte offset.

        Rows from the same split stay contiguous and ordered. Small files are coalesced into shared partitions.
        """
        read_options = {
            "recursiveFileLookup": "true",
            **files.NO_CHECKSUM_OPTIONS,
            **options,
        }

        def read_folder(folder: str, is_copy: bool) -> DataFrame:
            reader = self.spark.read.format(file_format).options(**read_options)
            df = (reader.schema(schema) if schema else reader).load(
                re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
            )
            path = _relative_file_path(files.qualify_path(self.spark, folder))
            path = regexp_replace(path, "x([^/]*)x", "$1") if is_copy else path
            return df.select(
                path.alias("file_path"),
                col("_metadata.file_block_start").alias("split_start"),
                "*",
            )

        df = read_folder(self.root, is_copy=False).filter(
            ~col("file_path").rlike(_IGNORED_PATH_PATTERN)
        )
        if self._copies:
            df = df.union(read_folder(self._copies, is_copy=True))
        n_tasks = max(
            len(self._paths) // _FILES_PER_TASK,
            estimate_size_bytes(df) // _BYTES_PER_TASK,
        )
        return df.coalesce(max(n_tasks, get_task_slots(self.spark)))

    @cached_property
    def _paths(self) -> list[str]:
        paths, prefixes = [], [""]
        while prefixes:
            listings = map_concurrently(
                self.spark,
                lambda subfolder: files.list_entries(
                    self.spark, f"{self.root}/{subfolder}"
                ),
                prefixes,
            )
            level = zip(prefixes, listings, strict=True)
            prefixes = []
            for prefix, (file_names, folder_names) in level:
                paths += [prefix + name for name in file_names]
                prefixes += [f"{prefix}{name}/" for name in folder_names]
        return paths

    @cached_property
    def _copies(self) -> str | None:
        """A scratch folder of copies of ignored files, each path segment wrapped in ``x``; None if there are none."""
        ignored_paths = [
            path for path in self._paths if re.search(_IGNORED_PATH_PATTERN, path)
        ]
        staging_folder = scratch_folder(self.spark, "files")

        def copy_file(path: str) -> None:
            files.copy(
                self.spark,
                f"{self.root}/{path}",
                f"{staging_folder}/x{path.replace('/', 'x/x')}x",
            )

        map_concurrently(self.spark, copy_file, ignored_paths)
        return staging_folder if ignored_paths else None


def _relative_file_path(qualified_folder: str) -> Column:
    """Convert a row's source file URL to a path relative to ``qualified_folder``."""
    origin_pattern = r"\A[^/]*(?://[^/]*)?"
    path = url_decode(
        replace(
            regexp_replace("_metadata.file_path", origin_pattern, ""),
            lit("+"),
            lit("%2B"),
        )
    )
    return substr(
        path, lit(len(re.sub(origin_pattern, "", qualified_folder).rstrip("/")) + 2)
    )
