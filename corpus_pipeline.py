"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import queries
from panelkit.llm.frames import nest_columns
from panelkit.llm.jaccard import drop_near_duplicates
from panelkit.llm.mixing import MixtureConfig, cyclic_weights, mix_sources
from panelkit.llm.packing import pack_documents
from panelkit.llm.substrings import remove_repeated_passages
from panelkit.llm.toxicity import drop_toxic
from panelkit.runtime import repartition_small_scan
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(
        repartition_small_scan(docs),
        queries.train_toxicity_model(spark, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Texts with no words are always kept. Rows with the same id and text are deduplicated to one.
    """
    return drop_near_duplicates(repartition_small_scan(docs))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a lower id.

    Documents that lose all their words are dropped, and ``n_chars`` is updated to match the new text. Rows with no
    words or no id are left unchanged.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", nest_columns(docs, without="text"))
    )
    retained_df = deduped_df.where("n_removed = 0 OR n_removed < n_words")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return retained_df.select(*(row[name].alias(name) for name in docs.columns))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to the cyclic weights 5, 2, 1, with at most three epochs per source.

    Upsampled copies keep their ``doc_id``. The null source is assigned its weight last, and duplicate input rows are
    counted separately.
    """
    return mix_sources(
        repartition_small_scan(docs),
        MixtureConfig(cyclic_weights(docs, queries.SOURCE_WEIGHTS)),
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null texts, into padded sequences of 2,048 tokens.

    Returns one row per sequence. ``ids`` holds the token ids as little-endian 32-bit integers; ``doc_ids`` and
    ``lengths`` describe the document segments in order.
    """
    return pack_documents(
        repartition_small_scan(docs), queries.load_packing_encoder(spark)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed_to_weights),
    ("packing", packed),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet under ``output_dir`` and read back as input to the next stage.
    """
    workspace = Workspace.open(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.save(name, stage(spark, docs, sf_dir))
    return docs
