import zlib
from collections import Counter

import pytest

from fleetring.llm.ordering import range_partition_id
from fleetring.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import sort_rows, make_edge_case_rows


def compute_expected_layout(rows, n_shards):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    total_bytes = sum(len(data) + 1 for _, data in encoded_docs)
    byte_offset = 0
    shard_row_counts = Counter()
    for doc_id, data in sorted(
        encoded_docs,
        key=lambda doc: (doc[0] is not None, doc[0] or 0, zlib.crc32(doc[1])),
    ):
        size = len(data) + 1
        shard = (2 * byte_offset + size) * n_shards // (2 * total_bytes)
        yield doc_id, size, byte_offset, shard, shard_row_counts[shard]
        byte_offset += size
        shard_row_counts[shard] += 1


def collect_shard_layout(docs_df, n_shards):
    sharded_df = assign_shards(docs_df, n_shards)
    return sort_rows(
        sharded_df.select("doc_id", "size", "byte_offset", "shard", "slot").collect()
    )


@pytest.mark.parametrize("n_shards", [1, 16, 500])
def test_assigns_shards_by_global_cumulative_size(odd_docs, n_shards):
    assert collect_shard_layout(odd_docs, n_shards) == sort_rows(
        compute_expected_layout(make_edge_case_rows(), n_shards)
    )


def test_skewed_doc_id_is_split_across_range_partitions(table):
    rows = [(i if i % 3 == 0 else 450, f"text {i}", "s") for i in range(900)]
    docs_df = table(rows)
    assert (
        max(
            row["count"]
            for row in docs_df.groupBy(range_partition_id(docs_df)).count().collect()
        )
        < 60
    )
    assert collect_shard_layout(docs_df, 7) == sort_rows(
        compute_expected_layout(rows, 7)
    )


def test_write_shards_preserves_all_rows(spark, odd_docs, tmp_path):
    write_shards(odd_docs, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_rows(written_df.select(*odd_docs.columns).collect()) == sort_rows(
        make_edge_case_rows()
    )
    assert (tmp_path / "shards" / "shard=0").is_dir()
