import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, lit

from spokehouse.llm.queries import document_shards
from spokehouse.llm.sharding import (
    find_moved_records,
    assign_shard,
    with_shards,
    write_shards,
)
from tests.llm.helpers import make_documents, executed_plan, generate_text


@pytest.fixture(scope="module")
def records(spark):
    return spark.range(20_000).toDF("doc_id")


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(counts) for n in range(counts[s])
    ]


def test_shard_sizes_match_weights_and_slots_are_contiguous(records):
    rows = with_shards(records, {0: 1, 5: 3, 9: 4}).collect()
    assert Counter(row.shard for row in rows) == pytest.approx(
        {0: 2500, 5: 7500, 9: 10_000}, rel=0.05
    )
    assert_contiguous_slots(rows)
    assert sorted(
        with_shards(records.repartition(3), {9: 4, 5: 3, 0: 1}).collect()
    ) == sorted(rows)


def test_resharding_minimises_data_movement(records):
    moved_rows = find_moved_records(records, 8, 9).collect()
    assert {row.shard for row in moved_rows} == {8} and len(
        moved_rows
    ) == pytest.approx(20_000 / 9, rel=0.1)
    assert {
        row.old_shard for row in find_moved_records(records, 3, {0: 1, 2: 1}).collect()
    } == {1}
    assert {
        row.shard
        for row in find_moved_records(records, 3, {0: 1, 1: 2.5, 2: 1}).collect()
    } == {1}


def test_part_files_contain_contiguous_slots(records, tmp_path):
    manifest = dict(
        write_shards(records, str(tmp_path / "out"), 2, rows_per_part=4000).collect()
    )
    assert sum(manifest.values()) == 20_000
    for shard, n_records in manifest.items():
        parts = sorted(tmp_path.glob(f"out/shard={shard}/part=*/*.parquet"))
        assert [
            slot for part in parts for slot in pq.read_table(part)["slot"].to_pylist()
        ] == list(range(n_records))


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    rows = [
        (None, None, None, None),
        (None, ""),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, generate_text(1, 50_000)),
    ]
    documents_df = make_documents(spark, rows).withColumns(
        dict.fromkeys(("Shard", "slot", "_cell", "_position"), lit("mine"))
    )
    result = with_shards(documents_df, 4).collect()
    assert_contiguous_slots(result)
    assert len({(row.doc_id, row.shard) for row in result}) == 3 and {
        row["_cell"] for row in result
    } == {"mine"}
    assert Counter(row[:4] for row in result) == Counter(
        row[:4] for row in documents_df.collect()
    )
    assert set(with_shards(documents_df.orderBy(desc("text")), 4).collect()) == set(
        result
    )
    assert with_shards(documents_df.limit(0), 4).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        assign_shard(col("doc_id"), {0: 0})


def test_query_computes_checksums_after_shuffle(spark, tmp_path):
    make_documents(spark, [(1, generate_text(1))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    after, shuffle, before = executed_plan(
        document_shards(spark, str(tmp_path))
    ).partition("Exchange hashpartitioning")
    assert shuffle and "crc32(" in after and "crc32(" not in before


def test_query_computes_checksum_for_every_document(spark, tmp_path):
    texts = [None, "", "é😀", *(generate_text(n, 3) for n in range(200))]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(document_shards(spark, str(tmp_path)).collect())
    contents = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in rows] == [
        (len(content) + 1, zlib.crc32(content), "key") for content in contents
    ]
    assert {row.shard for row in rows} == set(range(8)) and all(
        row.grown_shard in (row.shard, 8) for row in rows
    )
    assert_contiguous_slots(rows)
