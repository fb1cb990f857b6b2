"""Corpus processing jobs over the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables of a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import (
    jaccard,
    licenses,
    mixing,
    neighbours,
    packing,
    sharding,
    substrings,
    token_files,
    toxicity,
)
from panelkit.llm.batches import text_bytes
from panelkit.llm.fingerprints import Chunker, fingerprint
from panelkit.llm.frames import text_digest
from panelkit.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from panelkit.llm.shingles import ShingleConfig
from panelkit.llm.spelling import SpellingConfig, group_spellings, extract_words
from panelkit.llm.tokens import Encoder, resolve_tokenizer_path
from panelkit.llm.url_filters import classify_urls, parse_rules
from panelkit.llm.words import SPACE_PATTERN
from panelkit.runtime import create_small_df, repartition_small_scan
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import Workspace

TOKENIZER_FILENAME = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
URL_RULES = ("||net/", "@@||example.net/en/", "||example.com/de/", "@@||org/fr/")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it for parallelism if it is a single small file."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the test split, which holds out one third of the documents."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def license_report(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Detect the licence declared in each document and return it with every matching passage."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return licenses.scan_licenses(docs, threshold=threshold).drop("text")


def document_fingerprints(
    spark: SparkSession, data_dir: str, *, chunker: Chunker = Chunker()
) -> DataFrame:
    """Fingerprint every document so that ``containment`` can later measure how much of it appears in another text."""
    return read_documents(spark, data_dir).select(
        "doc_id", fingerprint("text", chunker).alias("fingerprint")
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Train on two thirds of the labels and return each document's toxicity score and toxic passages."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "passages",
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded token files, read it back and return each document's offset and checksum."""
    path = Workspace.open(spark, "token_files", output_dir).new_child().root
    encoder = Encoder.load(
        spark, resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir), end_id
    )
    token_files.write_token_files(read_documents(spark, data_dir), path, encoder)
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 50
) -> DataFrame:
    """Remove passages seen in earlier documents and return per-document word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str, *, max_epochs: int = 3) -> DataFrame:
    """Plan a data mixture the size of the corpus and return the number of words sampled from each document."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        repartition_small_scan(docs),
        mixing.MixtureConfig(
            mixing.cyclic_weights(docs, SOURCE_WEIGHTS), 1.0, max_epochs
        ),
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8
) -> DataFrame:
    """Assign each document a shard and a slot, balancing shards by bytes and co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    return sharding.assign_shards(
        docs, shards, F.col("size"), F.col("digest")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, every: int = 100, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours in ``embeddings`` for each row whose id is a multiple of ``every``."""
    vectors = neighbours.filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    return neighbours.nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % every == 0), k
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, width: int = 4, similarity: float = 0.85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near-duplicates."""
    groups = jaccard.jaccard_groups(
        read_documents(spark, data_dir), ShingleConfig(width, similarity)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def load_packing_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Encoder:
    """Load the tokenizer with the end-of-document id used in packed sequences."""
    return Encoder.load(
        spark, resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir), end_id=1
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the tokenized corpus into training sequences and return each chunk's position and checksum."""
    chunks = packing.chunk_documents(
        read_documents(spark, data_dir),
        load_packing_encoder(spark, tokenizer_dir),
        capacity,
    )
    checksummed = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_chunks_to_sequences(checksummed, capacity)


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: Sequence[str] | str = URL_RULES
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. ``rules`` is a list of lines or a file path."""
    if isinstance(rules, str):
        rule_lines = spark.read.text(rules)
    else:
        rule_lines = create_small_df(
            spark, ({"value": line} for line in rules), "value string"
        )
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        parse_rules(rule_lines),
    ).drop("url")


def infilling_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    infilling: InfillingConfig = InfillingConfig(),
) -> DataFrame:
    """Apply the fill-in-the-middle transform to each document and return digests of the output and the restored text."""
    return fill_in_middle(
        read_documents(spark, data_dir).select("doc_id", "text"), infilling
    ).select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_original_text("text", "form", infilling), 256).alias(
            "restored_sha256"
        ),
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, *, grouping: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """List the corpus's longer words, each with its much more frequent spelling at edit distance 1, if one exists."""
    return group_spellings(
        extract_words(read_documents(spark, data_dir), grouping.min_length), grouping
    )
