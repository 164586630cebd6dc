"""Licence detection: retrieve templates with MinHash LSH, then verify by exact containment.

Each text is split into overlapping windows of word shingles, and each template into pieces short
enough that any occurrence falls entirely within some window. This gives a lower bound on their
Jaccard similarity, which determines the LSH banding. A collision locates a candidate passage, whose
actual shingles are then compared with the template's. Only built-in Spark functions are used, and
only the candidate passages are shuffled.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from earshot.llm.expressions import let, split_words
from earshot.llm.license_templates import TEMPLATES, LicenseTemplate
from earshot.session import create_local_table

SHINGLE_WORDS = 3
WINDOW = 8
STRIDE = 6
PIECE_SIZE = WINDOW - STRIDE + 1

# Maximum number of template band keys to broadcast; a larger index uses a sort-merge join.
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: sets collide if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def guaranteeing(
        cls, recall: float, similarity: float, max_hashes: int = 160
    ) -> LshBanding:
        """Return the most selective banding that achieves ``recall`` at the given similarity."""
        if not 0 < recall < 1:
            raise ValueError(f"recall must lie between 0 and 1, not {recall}")
        settings = [
            cls(math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows))), rows)
            for rows in (4, 3, 2, 1)
        ]
        return next(
            (s for s in settings if s.bands * s.rows <= max_hashes), settings[-1]
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def min_jaccard_similarity(n_shingles: int, containment: float) -> float:
    """Return a lower bound on Jaccard similarity for a matching template's best piece and window."""
    piece_size = min(PIECE_SIZE, n_shingles)
    n_shared = math.ceil(containment * piece_size)
    return n_shared / (WINDOW + piece_size - n_shared)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Return ``terms``, ``containment`` and ``passage`` for each ``doc_id`` and ``license``.

    A template matches if a single passage contains at least ``min_containment`` of its three-word
    shingles, ignoring case, punctuation and line breaks. Such a passage is retrieved with
    probability at least ``recall``, and passages below the threshold are never reported. The
    passage with the highest containment is returned, with ties broken by earliest position.

    Null texts, empty texts and empty input yield no rows, and long texts are scanned in full. Rows
    with the same id, including null, are treated as one document. Other columns are ignored.
    """
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    schema = "template int, license string, terms string, text string"
    templates_df = create_local_table(docs.sparkSession, rows, schema).withColumn(
        "words", _words("text")
    )
    shingle_counts = [
        n - SHINGLE_WORDS + 1 for (n,) in templates_df.select(size("words")).collect()
    ]
    if min(shingle_counts, default=0) < 1:
        raise ValueError(f"templates of at least {SHINGLE_WORDS} words are needed")
    min_similarity = min(
        min_jaccard_similarity(count, min_containment) for count in shingle_counts
    )
    banding = LshBanding.guaranteeing(recall, min_similarity)
    join_hint = (
        "broadcast"
        if sum(shingle_counts) * banding.bands <= MAX_BROADCAST_KEYS
        else "merge"
    )

    texts = docs.select("doc_id", _words("text").alias("words"))
    template_index = _band_keys(
        templates_df.select("template", "words"), PIECE_SIZE, 1, banding
    ).select(
        "key", "template", col("start").alias("offset"), size("words").alias("length")
    )
    collisions = _band_keys(texts, WINDOW, STRIDE, banding).join(
        template_index.hint(join_hint), "key"
    )

    template_shingles = array_distinct(_shingles(col("words"))).alias("wanted")
    candidates = _extract_candidate_passages(collisions).join(
        templates_df.select("template", "license", "terms", template_shingles).hint(
            join_hint
        ),
        "template",
    )
    shared_shingles = array_intersect("wanted", _shingles(split("passage", " ")))
    scored = candidates.withColumn(
        "containment", size(shared_shingles) / size("wanted")
    )
    best_passage = F.min(struct(-col("containment"), "first", "passage"))["passage"]
    return (
        scored.filter(col("containment") >= min_containment)
        .groupBy("doc_id", "license", "terms")
        .agg(F.max("containment").alias("containment"), best_passage.alias("passage"))
    )


def _words(text: str) -> Column:
    return split_words(lower(text), r"[^\p{L}\p{N}]+")


def _shingles(words: Column) -> Column:
    return let(
        words,
        lambda bound_words: transform(
            _shingle_structs(bound_words), _shingle_to_string
        ),
    )


def _shingle_structs(words: Column) -> Column:
    """Return each n-gram of ``SHINGLE_WORDS`` words as a struct with fields 0, 1 and so on."""
    count = greatest(size(words) - (SHINGLE_WORDS - 1), lit(0))
    return arrays_zip(*(F.slice(words, i + 1, count) for i in range(SHINGLE_WORDS)))


def _shingle_to_string(shingle: Column) -> Column:
    return concat_ws(" ", *(shingle[str(i)] for i in range(SHINGLE_WORDS)))


def _band_keys(
    texts: DataFrame, width: int, stride: int, banding: LshBanding
) -> DataFrame:
    """Explode each row by window and band, adding the window ``start`` and the band ``key``.

    A window's hashes become scalar columns, so its bands run as a tight loop in generated code and
    the exploded rows are never materialized. Each MinHash function multiplies by an odd number
    modulo 2^32.
    """
    shingles = _shingle_structs(col("words"))
    hashes = transform(
        shingles, lambda shingle: shiftrightunsigned(xxhash64(shingle), 33)
    )
    last_start = greatest(size("hashes") - width + stride - 1, lit(0))
    windows = texts.withColumn("hashes", hashes).withColumn(
        "start", explode(sequence(lit(0), last_start, lit(stride)))
    )
    last_index = size("hashes") - 1
    hash_cols = {
        f"hash_{i}": coalesce(
            get("hashes", least(col("start") + i, last_index)), lit(0)
        )
        for i in range(width)
    }
    rng = random.Random(0)
    factors = [
        [rng.randrange(1 << 31, 1 << 32) | 1 for _ in range(banding.rows)]
        for _ in range(banding.bands)
    ]
    banded = windows.withColumns(hash_cols).withColumn(
        "band", explode(lit(list(range(banding.bands))))
    )
    factor_cols = {
        f"factor_{i}": lit(list(row))[col("band")]
        for i, row in enumerate(zip(*factors))
    }
    minhashes = [
        least(
            *(
                (col(hash_col) * col(factor_col)).bitwiseAND(0xFFFFFFFF)
                for hash_col in hash_cols
            )
        )
        for factor_col in factor_cols
    ]
    key = xxhash64("band", *minhashes).alias("key")
    return banded.withColumns(factor_cols).select(*texts.columns, "start", key)


def _extract_candidate_passages(collisions: DataFrame) -> DataFrame:
    """Extract the passage at each colliding template's estimated position, padded for insertions.

    Start offsets are rounded down so that collisions from one occurrence yield the same passage.
    """
    padding = WINDOW + shiftright("length", 3)
    earliest_start = greatest(col("start") - col("offset") - padding, lit(0))
    aligned_start = earliest_start - earliest_start % padding
    passage = concat_ws(
        " ", F.slice("words", aligned_start + 1, col("length") + 4 * padding)
    )
    columns = (
        "doc_id",
        "template",
        aligned_start.alias("first"),
        passage.alias("passage"),
    )
    return collisions.select(*columns).distinct()
