import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import (
    SCHEMA,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_data_folder(spark, data_dir, rows, labels):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("kept", "key", "spans", "copies", "length")}
    )
    docs.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, encode):
    rng = random.Random(12)
    clean_texts = [generate_text(rng, 200) for _ in range(60)]
    rows = [(1000 + i, text, f"s{i % 3}") for i, text in enumerate(clean_texts)]
    # Synthetic text, deliberately corrupted for this test.
    rows += [
        (2000 + i, generate_text(rng, 200).replace(" ", "### "), "s0") for i in range(6)
    ]
    unique_prefix = generate_text(rng, 150) + "."
    rows += [
        (3000, clean_texts[0], "s1"),
        (3001, apply_random_edits(rng, clean_texts[1], 1), "s1"),
        (3002, unique_prefix + clean_texts[2][:400], "s1"),
    ]
    labels = [(1000 + i, 1, 0) for i in range(40)] + [(None, 1, None)]
    data_dir = write_data_folder(spark, tmp_path, rows + make_edge_case_rows(), labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs.append(docs.collect())

    tracked_ids = {row[0] for row in rows}
    filtered, deduplicated, trimmed = (
        {row.doc_id: row.text for row in output if row.doc_id in tracked_ids}
        for output in stage_outputs[:3]
    )
    assert filtered.keys() == {*range(1000, 1060), 3000, 3001, 3002}
    assert deduplicated.keys() == filtered.keys() - {3000, 3001}
    assert trimmed == deduplicated | {3002: unique_prefix}
    assert all(
        row.n_chars == len(row.text) and row.copies == row.kept == "mine"
        for row in stage_outputs[3]
    )
    assert (
        set(stage_outputs[3]) < set(stage_outputs[2])
        and max(Counter(stage_outputs[3]).values()) == 3
    )
    assert sum(row.length for row in stage_outputs[4]) == sum(
        len(encode(row.text)) + 1 for row in stage_outputs[3]
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, "too short", "s")]])
def test_empty_or_fully_filtered_corpus_produces_no_sequences(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, rows, [])
        ).collect()
        == []
    )
