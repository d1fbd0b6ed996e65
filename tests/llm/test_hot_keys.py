"""Test skewed joins where one hot key accounts for a third of all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowcast.llm import frames
from rowcast.llm.contamination import find_leaks
from rowcast.llm.frames import salt_hot_keys
from rowcast.session import create_local_df
from tests.llm.corpus import create_documents_df, generate_words
from tests.support import assert_same_rows


def test_salting_splits_only_hot_key_and_preserves_join_result(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 100) AS key"
    )
    lookup_df = spark.range(-2, 180).selectExpr("floor(id / 2) AS key", "id AS value")
    salted_df, replicated_df = salt_hot_keys(
        skewed_df, lookup_df, "key", "id", rows_per_salt=100
    )
    assert (
        max(
            group["count"]
            for group in salted_df.groupBy("key", "salt").count().collect()
        )
        < 150
    )
    assert {row.key for row in replicated_df.filter("salt > 0").collect()} == {-1}
    actual_df = salted_df.join(replicated_df, ["key", "salt"])
    expected_df = skewed_df.join(lookup_df, "key")
    assert_same_rows(
        actual_df.select("id", "value").collect(),
        expected_df.select("id", "value").collect(),
    )


def test_skew_join_broadcasts_only_hot_keys_and_preserves_join_result(
    spark, monkeypatch
):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 500) AS key"
    )
    broadcast_keys = []
    counts_df = frames.settle(skewed_df.groupBy("key").count())
    original_broadcast = F.broadcast

    def broadcast_spy(df):
        broadcast_keys.extend(row.key for row in df.collect())
        return original_broadcast(df)

    monkeypatch.setattr(frames, "FREQUENT_KEYS", 100)
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    assert_same_rows(
        frames.join_skewed(skewed_df, counts_df, "key").collect(),
        skewed_df.join(counts_df, "key").collect(),
    )
    assert broadcast_keys == [-1]


def test_frequently_leaked_item_is_reported_once_per_document(spark, many_tasks):
    items = {1: generate_words(1001, 30), 2: generate_words(1002, 30)}
    leaked_item_by_doc = {doc_id: 1 for doc_id in range(0, 150, 3)} | {1: 2}
    texts = {
        doc_id: generate_words(doc_id, doc_id)
        + items.get(leaked_item_by_doc.get(doc_id), [])
        for doc_id in range(150)
    }
    docs_df = create_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    benchmark_df = create_local_df(
        spark,
        [(item_id, " ".join(items[item_id])) for item_id in items],
        "item_id bigint, text string",
    )
    leaks_df = find_leaks(docs_df, benchmark_df, rows_per_salt=8).selectExpr(
        "doc_id", "item_id", "tiles[0].doc_start"
    )
    assert_same_rows(
        leaks_df.collect(),
        [(doc_id, item_id, doc_id) for doc_id, item_id in leaked_item_by_doc.items()],
    )
