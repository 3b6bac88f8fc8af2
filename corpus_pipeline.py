"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.
See the operators in ``fleetring.llm`` for how nulls, duplicate rows and empty tables are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from fleetring.llm import mixing, near_duplicates, plans, quality, repeats
from fleetring.llm.columns import WORD_PATTERN
from fleetring.llm.frames import materialize_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or rejected by the quality model."""
    return quality.drop_low_quality(docs, plans.fit_quality_model(docs, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicates.drop_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more bytes that appear in an earlier document, and drop rows with no words left."""
    deduped_df = repeats.remove_repeats(docs).filter(col("text").rlike(WORD_PATTERN))
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled copies keep their ``doc_id``."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(plans.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents. Returns one row per chunk, with its token ids and position."""
    return plans.pack_with_checksums(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("passage_dedup", passage_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = plans.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
