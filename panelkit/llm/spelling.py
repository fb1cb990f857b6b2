"""Group a corpus's rare spellings under much more frequent words at edit distance 1."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.near_words import find_near_words
from panelkit.llm.words import lower_ascii, sanitize_text
from panelkit.runtime import materialize

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for grouping spelling variants.

    Words need at least ``min_length`` code points and ``min_count`` occurrences. A preferred spelling must be at least
    ``ratio`` times as frequent as its variant. ``block_rows`` caps the number of words compared pairwise and only
    affects performance.
    """

    min_length: int = 7
    min_count: int = 2
    ratio: int = 10
    block_rows: int = 2048

    def __post_init__(self):
        if self.ratio < 2 or min(self.min_length, self.min_count, self.block_rows) < 1:
            raise ValueError(
                "The ratio must be at least 2, and the other settings at least 1"
            )


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin-1 letters, lowercasing A-Z.

    Texts are never truncated, and null or empty texts yield no words. Rows with a null or duplicate id are included.
    Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{_LETTER_PATTERN}{{{min_length},}}+"), F.lit(0)
    )
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lower_ascii("word")
    )


def group_spellings(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Aggregate ``word`` occurrences into one row per word with ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its
    preferred spelling: its most frequent neighbour, with ties broken by code point order. If no neighbour is frequent
    enough, ``form`` and ``form_n`` are null. ``root`` is the end of the chain of forms, or the word itself if it has no
    form.

    Null and empty words are skipped, words are never truncated, and other columns are ignored. Empty input gives empty
    output.
    """
    eligible_words = occurrences.select(sanitize_text("word").alias("word")).where(
        F.length("word") >= config.min_length
    )
    word_counts = materialize(
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(f"n >= {config.min_count}")
    )
    has_form = F.col("near_n") >= config.ratio * F.col("n")
    with_forms = word_counts.join(
        find_near_words(word_counts, config.block_rows), "word", "left"
    ).select(
        "word",
        F.when(has_form, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("near_n")).alias("form_n"),
    )
    with_forms = materialize(with_forms)
    with_roots = with_forms.join(
        _resolve_roots(with_forms.where("form IS NOT NULL"), config.ratio),
        "word",
        "left",
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_roots(variants: DataFrame, ratio: int) -> DataFrame:
    """Resolve the ``root`` of each word that has a form.

    Counts grow by a factor of at least ``ratio`` along each edge, which bounds the chain length. In each iteration, a
    word inherits the root of its form. Only a form's direct neighbours share it as a join key, so the joins are not
    skewed, however large a group is.
    """
    min_count, max_count = variants.agg(F.min("n"), F.max("form_n")).first()
    edges = variants.select("word", "form")
    roots, depth = edges.toDF("word", "root"), 1
    while min_count and min_count * ratio ** (depth + 1) <= max_count:
        with_parent_roots = edges.join(roots.toDF("form", "root"), "form", "left")
        roots = with_parent_roots.select(
            "word", F.coalesce("root", "form").alias("root")
        )
        depth = depth + 1
    return roots
