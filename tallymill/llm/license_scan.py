"""Finding license statements with MinHash bands over overlapping windows, in built-in functions only.

Templates are cut into pieces of ``stride`` word shingles. Texts are cut into windows of twice that, one every
``stride``, so a piece that occurs in a text lies wholly inside some window. Pieces and windows that agree in a band of
MinHash values make a candidate, and the exact share of the template's shingles in the text around it decides. Windows
stream through a broadcast join within the scan; only the text around candidates is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymill.functions.columns import as_column, optimizer_barrier
from tallymill.functions.randomness import DEFAULT_SEED, seeded_hash
from tallymill.llm.documents import sanitize_text
from tallymill.llm.license_templates import TEMPLATES, Template
from tallymill.runtime.sizes import ResultTooLargeError, create_small_df

MAX_TEMPLATE_CHARS = 2_000_000
# Two matches are of one statement if they begin within this percentage of its length of each other.
_SAME_MATCH_TOLERANCE = 80


@dataclass(frozen=True)
class Banding:
    """Band settings under which an intact piece misses the window around it with at most ``miss_probability``.

    A piece of n distinct shingles has a Jaccard similarity of at least n / ``window`` with that window, so it misses
    all b bands of r rows with a probability of at most (1 - (n / window)^r)^b. There are enough bands for a piece of
    one shingle at one row, and larger pieces use as many rows as that promise allows, to retrieve less by chance.
    """

    shingle_words: int = 3
    stride: int = 3
    miss_probability: float = 1e-4
    seed: int = DEFAULT_SEED

    @property
    def window(self) -> int:
        """The shingles in a window."""
        return 2 * self.stride

    @property
    def n_bands(self) -> int:
        """The number of bands."""
        return math.ceil(
            math.log(self.miss_probability) / math.log(1 - 1 / self.window)
        )

    def n_rows(self, piece_shingles: int) -> int:
        """The rows per band for a piece with that many distinct shingles."""
        needed = 1 - self.miss_probability ** (1 / self.n_bands)
        return max(
            math.floor(math.log(needed) / math.log(piece_shingles / self.window)), 1
        )

    def collision_probability(self, piece_shingles: int) -> float:
        """The least chance that such a piece is retrieved where it occurs."""
        return (
            1
            - (1 - (piece_shingles / self.window) ** self.n_rows(piece_shingles))
            ** self.n_bands
        )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    banding: Banding = Banding(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per id and license found: ``doc_id``, ``license``, ``wording``, ``containment`` and an ``excerpt``.

    Words are runs of letters and digits, in lower case. A template matches where at least ``min_containment`` of its
    distinct shingles occur in a stretch of about twice its length. Where templates of one wording match at the same
    place, only the highest containment counts, and all that tie for it stay. Templates shorter than a shingle match
    nothing; all together may have ``MAX_TEMPLATE_CHARS``, which bounds the broadcast.

    Whole texts are scanned. Null and empty texts, texts without a license and empty tables give no rows. Rows with the
    same id, null included, are reported together. Other columns are ignored.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ResultTooLargeError(
            f"more than {MAX_TEMPLATE_CHARS:,} characters of templates; scan for them in parts"
        )
    numbered = [(number, *template) for number, template in enumerate(templates)]
    known = create_small_df(
        docs.sparkSession,
        numbered,
        "template int, license string, wording string, text string",
    )
    known = _with_shingles(known, banding)
    texts = docs.select(
        as_column(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    excerpts = _retrieve_candidates(
        _with_shingles(texts, banding), _build_band_index(known, banding), banding
    )

    def shingles(words: Column) -> Column:
        return _map_shingles(words, banding, lambda *parts: concat_ws(" ", *parts))

    wanted = known.select(
        "template",
        "license",
        "wording",
        F.max(F.size("words"))
        .over(Window.partitionBy("wording"))
        .alias("wording_words"),
        array_distinct(shingles(col("words"))).alias("wanted"),
    )
    n_found = F.size(array_intersect("wanted", shingles(col("words"))))
    matches = (
        excerpts.join(broadcast(wanted), "template")
        .withColumn("words", optimizer_barrier(split("excerpt", " ")))
        .withColumn("containment", optimizer_barrier(n_found / F.size("wanted")))
        .filter(col("containment") >= min_containment)
        .withColumn("place", floor(100 * (col("position") / col("wording_words"))))
        .select("doc_id", "license", "wording", "containment", "excerpt", "place")
    )
    nearby = (
        Window.partitionBy("doc_id", "wording")
        .orderBy("place")
        .rangeBetween(-_SAME_MATCH_TOLERANCE, _SAME_MATCH_TOLERANCE)
    )
    closest = matches.withColumn("highest", F.max("containment").over(nearby)).filter(
        "containment = highest"
    )
    best = F.max(struct("containment", "wording", "excerpt")).alias("best")
    return (
        closest.groupBy("doc_id", "license")
        .agg(best)
        .select("doc_id", "license", "best.wording", "best.containment", "best.excerpt")
    )


def _with_shingles(texts: DataFrame, banding: Banding) -> DataFrame:
    """Replace ``text`` by its ``words`` and the ``hashes`` of their shingles."""
    words = array_remove(split(lower("text"), r"[^\p{L}\p{N}]+"), "")
    hashes = _map_shingles(col("words"), banding, xxhash64)
    return (
        texts.withColumn("words", optimizer_barrier(words))
        .drop("text")
        .withColumn("hashes", optimizer_barrier(hashes))
    )


def _map_shingles(words: Column, banding: Banding, combine) -> Column:
    n = banding.shingle_words
    starts = sequence(lit(0), F.size(words) - n)
    shingles = transform(
        starts,
        lambda start: combine(*(get(words, start + shift) for shift in range(n))),
    )
    return when(F.size(words) >= n, shingles)


def _compute_band_hashes(
    shingled: DataFrame, starts: Column, width: int, banding: Banding
) -> DataFrame:
    """One row per stretch of ``width`` shingles and ``band``. A stretch that the text cuts short repeats its last."""
    last = F.size("hashes") - 1
    members = {
        f"shingle_{at}": get("hashes", least(col("start") + at, last))
        for at in range(width)
    }
    bands = array(
        *(
            seeded_hash(banding.seed, "band", lit(band))
            for band in range(banding.n_bands)
        )
    )
    return (
        shingled.withColumn("start", explode(starts))
        .withColumns(members)
        .withColumn("band", explode(bands))
    )


def _min_hash(width: int, row: int) -> Column:
    salt = col("band").bitwiseXOR(row)
    return least(
        *(
            xxhash64(col(f"shingle_{at % width}").bitwiseXOR(salt))
            for at in range(max(width, 2))
        )
    )


def _build_band_index(known: DataFrame, banding: Banding) -> DataFrame:
    """Each band of each piece, with nulls in the rows that a small piece does not use."""
    stride = banding.stride
    n_shingles = F.size("hashes")
    last_start = greatest(n_shingles - stride, lit(0))
    starts = transform(
        sequence(lit(0), n_shingles - 1, lit(stride)),
        lambda start: least(start, last_start),
    )
    n_distinct = F.size(array_distinct(F.slice("hashes", col("start") + 1, stride)))
    n_rows = element_at(
        lit([banding.n_rows(size + 1) for size in range(stride)]), n_distinct
    )
    return _compute_band_hashes(known, starts, stride, banding).select(
        "template",
        col("start").alias("piece_start"),
        F.size("words").alias("template_words"),
        *(
            when(n_rows > row, _min_hash(stride, row)).alias(f"row_{row}")
            for row in range(banding.n_rows(stride))
        ),
    )


def _retrieve_candidates(
    texts: DataFrame, index: DataFrame, banding: Banding
) -> DataFrame:
    """The distinct ``excerpt`` around each collision. A band's later rows are computed only if its first one agrees."""
    starts = sequence(lit(0), F.size("hashes") - 1, lit(banding.stride))
    windows = _compute_band_hashes(texts, starts, banding.window, banding)
    later_rows = (
        coalesce(col(f"row_{row}") == _min_hash(banding.window, row), lit(True))
        for row in range(1, banding.n_rows(banding.stride))
    )
    collides = reduce(and_, later_rows, col("row_0") == _min_hash(banding.window, 0))

    # Excerpts begin on a grid, so that the many collisions of one statement yield only a few different ones.
    margin = shiftright("template_words", 2) + banding.stride
    origin = greatest(col("start") - col("piece_start") - margin, lit(0))
    excerpt = F.slice(
        "words",
        origin - origin % margin + 1,
        col("template_words") + 3 * margin + banding.stride,
    )
    found = windows.join(broadcast(index), collides)
    by_excerpt = found.groupBy(
        "doc_id", "template", array_join(excerpt, " ").alias("excerpt")
    )
    return by_excerpt.agg(F.min(col("start") - col("piece_start")).alias("position"))
