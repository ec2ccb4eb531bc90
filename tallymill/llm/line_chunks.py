"""Removing runs of lines that repeat anywhere in a corpus, in built-in functions only.

A rolling hash runs over the hashes of each text's lines, and a chunk ends wherever it has a local minimum. A boundary
depends only on the few lines around it, so a repeated run is cut alike wherever it stands. Chunks are counted by
fingerprint; only those whose fingerprint repeats are fetched, and these are compared byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from tallymill.functions.columns import optimizer_barrier
from tallymill.llm.documents import KEY, KeyedDocuments, sanitize_text
from tallymill.runtime.scratch import materialize

_PLACE = [*KEY, "first_line", "n_lines"]


@dataclass(frozen=True)
class Chunking:
    """The rolling hash covers ``window`` lines, and a boundary's hash is the lowest within ``radius`` lines.

    Chunks then average 2 ``radius`` + 1 lines and have more than ``radius``, unless the whole text has fewer.
    """

    window: int = 2
    radius: int = 1

    def __post_init__(self):
        if self.window < 1 or self.radius < 1:
            raise ValueError("window and radius must be positive")


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: Chunking = Chunking(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut every chunk of two or more non-blank lines that also occurs earlier: under a smaller id, or higher up.

    Returns every row with its remaining lines as the text, and with ``n_removed_chunks`` and ``n_removed_lines``. Lines
    end at line feeds. A text that loses nothing is unchanged, a null or empty one included; one that loses everything
    becomes empty. Texts of any length are chunked whole. Rows equal in id and text are one document and fare alike;
    a null id comes last, and a tie in id is broken by a hash of the text. An empty table gives an empty one. Other
    columns pass through, except those named like the two counts.
    """
    documents = KeyedDocuments(docs, id_column, text_column)
    chunks = split_line_chunks(documents.texts(), chunking).filter(
        col("chunk").rlike(r"\S[^\S\n]*+\n\s*+\S")
    )
    places = materialize(
        chunks.select(*_PLACE, _fingerprint(col("chunk")).alias("fingerprint"))
    )
    # Stored apart from its aggregation, this side lets adaptive execution split a frequent fingerprint's rows.
    repeated = materialize(
        places.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    suspects = places.join(repeated, "fingerprint", "left_semi").select(_PLACE)

    fetched = documents.texts_with(suspects).withColumn(
        "lines", optimizer_barrier(split("text", "\n"))
    )
    fetched = fetched.select(*KEY, "lines", inline("notes")).select(
        struct(*_PLACE).alias("place"), _chunk_column()
    )
    earliest = fetched.groupBy("chunk").agg(F.min("place").alias("earliest"))
    # Joining on the bytes gives the aggregate a shuffle of its own, so that a frequent chunk can be split here too.
    same_bytes = col("chunk").cast("binary") == col("bytes")
    compared = fetched.join(
        earliest.select(col("chunk").cast("binary").alias("bytes"), "earliest"),
        same_bytes,
    )
    copies = compared.filter(col("place") != col("earliest")).select("place.*")

    rows = documents.rows_with(copies).withColumn(
        "lines", optimizer_barrier(split(sanitize_text(documents.original_text), "\n"))
    )
    counts = {
        "n_removed_chunks": size("notes").cast("long"),
        "n_removed_lines": aggregate(
            "notes.n_lines", lit(0).cast("long"), lambda total, n: total + n
        ),
    }
    return documents.restored(
        rows, counts, text=_remove_line_ranges(col("lines"), col("notes"))
    )


def split_line_chunks(texts: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Cut keyed texts into chunks: the key, ``first_line`` from 0, ``n_lines`` and the ``chunk`` itself."""
    lines = col("lines")
    hashes = col("hashes")
    rolling = col("rolling")
    radius = chunking.radius

    def rolled(_: Column, line: Column) -> Column:
        """Buzhash: the window's line hashes, each rotated by its age, under exclusive or."""
        aged = (
            _rotate_left(coalesce(get(hashes, line - age), lit(0)), age)
            for age in range(chunking.window)
        )
        return reduce(lambda total, term: total.bitwiseXOR(term), aged)

    def starts_chunk(line: Column) -> Column:
        own = get(rolling, line - 1)
        lowest = (
            (own < get(rolling, line - 1 - gap)) & (own <= get(rolling, line - 1 + gap))
            for gap in range(1, radius + 1)
        )
        return (line == 0) | reduce(
            and_, lowest, (line > radius) & (line < size(lines) - radius)
        )

    def extent(start: Column, number: Column) -> Column:
        end = coalesce(get("starts", number + 1), size(lines))
        return struct(start.alias("first_line"), (end - start).alias("n_lines"))

    return (
        texts.select(*KEY, optimizer_barrier(split("text", "\n")).alias("lines"))
        .withColumn(
            "hashes", optimizer_barrier(transform(lines, lambda line: xxhash64(line)))
        )
        .withColumn("rolling", optimizer_barrier(transform(hashes, rolled)))
        .withColumn(
            "starts",
            optimizer_barrier(
                F.filter(sequence(lit(0), size(lines) - 1), starts_chunk)
            ),
        )
        .withColumn("extents", optimizer_barrier(transform("starts", extent)))
        .select(*KEY, "lines", inline("extents"))
        .select(*_PLACE, _chunk_column())
    )


def _chunk_column() -> Column:
    return optimizer_barrier(
        array_join(F.slice("lines", col("first_line") + 1, col("n_lines")), "\n")
    ).alias("chunk")


def _fingerprint(chunk: Column) -> Column:
    return xxhash64(chunk)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))


def _remove_line_ranges(lines: Column, cuts: Column) -> Column:
    """The text of the gaps around sorted ``cuts``, in time linear in its length."""

    def gap(number: Column) -> Column:
        before = get(cuts, number - 1)
        after = get(cuts, number)
        start = coalesce(before["first_line"] + before["n_lines"], lit(0))
        return F.slice(
            lines, start + 1, coalesce(after["first_line"], size(lines)) - start
        )

    return array_join(flatten(transform(sequence(lit(0), size(cuts)), gap)), "\n")
