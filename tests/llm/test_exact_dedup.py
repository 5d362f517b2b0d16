import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.llm.corpus import generate_text
from tests.rows import assert_rows
from wardlake.llm.exact_dedup import (
    DEDUP_RESULTS_TABLE,
    duplicate_groups,
    start_deduplication,
)

LONG_TEXT = generate_text(100_000, "long")


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "new files").mkdir()
    return tmp_path / "new files"


def write_feed_file(feed_dir, name: str, rows: list[tuple]) -> None:
    ids, texts = ([row[n] for row in rows] for n in range(2))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    conflicting_cols = dict.fromkeys(
        ("digest", "owner", "document", "_metadata"), columns["text"]
    )
    pq.write_table(pa.table(columns | conflicting_cols), feed_dir / f"{name}.parquet")


def test_groups_are_unaffected_by_hash_collisions_and_crash(
    spark, lake, feed, crash_before_publishing
):
    """A one-byte digest forces hash collisions for most of these texts."""
    first_batch = [(1000 + n, f"text {n % 300}") for n in range(400)] + [
        (2000, None),
        (2001, LONG_TEXT),
    ]
    second_batch = [(n, f"text\t\r\n{n + 200}") for n in range(300)]
    second_batch += [
        (2002, ""),
        (2003, " "),
        (2004, LONG_TEXT),
        (2005, LONG_TEXT + "!"),
        (2006, "text\xa01"),
    ]

    def run_stream():
        start_deduplication(lake, str(feed), digest_bytes=1).awaitTermination()

    write_feed_file(feed, "first", first_batch)
    run_stream()
    write_feed_file(feed, "second", second_batch)
    crash_before_publishing(DEDUP_RESULTS_TABLE.name)
    with pytest.raises(StreamingQueryException, match="the job was stopped"):
        run_stream()
    run_stream()

    ids_by_text = {}
    for doc_id, text in first_batch + second_batch:
        ids_by_text.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    expected = [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert_rows(duplicate_groups(lake), expected)

    results_table = lake.table(DEDUP_RESULTS_TABLE)
    first_seen_df = (
        results_table.read().where("NOT is_duplicate").select("document.doc_id")
    )
    assert_rows(first_seen_df, [ids[:1] for ids in ids_by_text.values()])
    assert results_table.read().where("collided").count() > 100


def test_handles_empty_input_duplicate_rows_and_null_ids(lake, feed):
    start_deduplication(lake, str(feed)).awaitTermination()
    assert duplicate_groups(lake).collect() == []

    write_feed_file(feed, "empty", [])
    start_deduplication(lake, str(feed)).awaitTermination()
    assert duplicate_groups(lake).collect() == []

    write_feed_file(
        feed, "odd", [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (5, "c")]
    )
    start_deduplication(lake, str(feed)).awaitTermination()
    assert_rows(
        duplicate_groups(lake).drop("text_sha256"),
        [(5, 5, 3, True), (5, 5, 3, False), (None, 5, 3, False)]
        + [(None, None, 1, True), (5, 5, 1, True)],
    )
