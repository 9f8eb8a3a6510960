from spokehouse.llm.hashing import apply_bloom_filter


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    null_key_df = spark.createDataFrame([(None,)], "id bigint")
    df = spark.range(100_000).union(null_key_df)
    keys_df = spark.range(0, 100_000, 20).union(null_key_df)
    matched_rows = apply_bloom_filter(df, keys_df.union(keys_df), "id").collect()
    assert set(keys_df.collect()) <= set(matched_rows)
    assert len(set(matched_rows)) == len(matched_rows) < 5_010


def test_empty_bloom_filter_matches_no_rows(spark):
    assert apply_bloom_filter(spark.range(100), spark.range(0), "id").isEmpty()
