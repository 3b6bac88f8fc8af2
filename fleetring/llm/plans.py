"""Entry points that run the corpus operators with production settings on a directory of Parquet tables.

The input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``pages`` (page_id, url). Pages are joined to labels on ``page_id = doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from fleetring.llm import (
    mixing,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    token_counts,
    toxicity,
    urls,
)
from fleetring.llm.columns import text_or_empty
from fleetring.llm.frames import broadcast_if_small, stored
from fleetring.llm.vocabulary import resolve_tokenizer_path
from fleetring.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
N_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
URL_LIST_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def _join_labels(docs: DataFrame, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents with exactly one distinct non-null label."""
    labels = read(docs.sparkSession, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("greatest")
    )
    consistent_labels = stored(
        labels.filter(col("label") == col("greatest")).drop("greatest")
    )
    return docs.select("doc_id", "text").join(
        broadcast_if_small(consistent_labels, 32), "doc_id"
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> quality.LikelihoodRatio:
    """Fit a likelihood ratio model of the documents labelled high quality against all documents."""
    return quality.fit_likelihood_ratio(
        docs, _join_labels(docs, data_dir, "quality").filter(col("label") == 1)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, similarity to trusted text, and filter result."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality.evaluate_quality(docs, fit_quality_model(docs, data_dir)).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix, capped at three epochs."""
    plan_df = mixing.plan_mix(
        read(spark, data_dir, "documents"), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_LIST_RULES``, falling back to rules mined from low-quality and toxic pages."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    is_unwanted = (col("quality") == 0) | (col("toxic") == 1)
    labels = read(spark, data_dir, "labels").select(
        col("doc_id").alias("page_id"), is_unwanted.alias("unwanted")
    )
    return urls.filter_urls(
        pages, urls.mine_block_rules(pages.join(labels, "page_id")), URL_LIST_RULES
    ).drop("url")


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 contiguous shards of roughly equal byte size."""
    docs = read(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "text", crc32(text_or_empty().cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A 25% split, chosen by id hash, is held out of training to measure accuracy."""
    docs = read(spark, data_dir, "documents")
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )
    model = toxicity.fit_toxicity(
        _join_labels(docs.filter(~is_held_out), data_dir, "toxic")
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into context-length sequences, returning each piece with its token ids and their checksum."""
    config = packing.BestFitConfig(tokens=CONTEXT_TOKENS)
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), config.longest_piece
    )
    # Compute the checksum before packing so the token ids are shuffled only if the caller selects them.
    packed_df = packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")), config
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return pack_with_checksums(read(spark, data_dir, "documents")).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (word bigrams, Jaccard threshold 0.8) and whether it is kept."""
    docs = read(spark, data_dir, "documents")
    groups = near_duplicates.group_near_duplicates(
        docs, near_duplicates.MinHash(shingle_words=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates spans of 50+ bytes from an earlier one, and a hash of the rest."""
    return repeats.find_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        (length("kept_bytes") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_prefix_tokens(
        docs, resolve_tokenizer_path(TOKENIZER_FILE)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
