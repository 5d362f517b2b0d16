import re

import pytest

from tests.llm.corpus import documents, with_conflicting_columns
from tests.rows import assert_rows
from wardlake.llm import workspace
from wardlake.llm.line_dedup import remove_repeated_lines

# (doc_id, input lines, expected lines). Each character is one line; a dot is a blank line.
TEST_CASES = [
    (1, "abcde", "abcde"),
    (2, "xabcdy", "xy"),
    (3, "abc", ""),
    (4, "abzde", "abzde"),
    (5, "abcqcdeabc", "q"),
    (6, "mnomno", "mno"),
    (7, "rrrrr", "r"),
    (8, "s....t", "s....t"),
    (9, "ab", "ab"),
    (10, "uvw", "uvw"),
    (10, "uvw", "uvw"),
    (10, "bcdk", "k"),
    (None, "fgh", "fgh"),
    (-4, "fghi", "i"),
]


def lines(chars: str) -> str:
    return "\n".join(chars).replace(".", "")


@pytest.mark.parametrize("broadcast_limit", [0, 100_000])
def test_removes_repeated_spans_and_merges_overlaps(
    spark, settings, monkeypatch, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ENTRIES", broadcast_limit)
    long_text = "\n".join(
        f"line {n % 100_000}" if n % 4 else f"own {n}" for n in range(200_000)
    )
    deduped_text = "\n".join(
        line
        for n, line in enumerate(long_text.split("\n"))
        if n < 100_000 or n % 4 == 0
    )
    rows = [(doc_id, lines(original)) for doc_id, original, _ in TEST_CASES]
    rows += [(20, None), (21, ""), (22, long_text)]
    result_df = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows), "N_LINES", "high")
    )

    expected = [
        (i, lines(deduped), len(original), len(original) - len(deduped))
        for i, original, deduped in TEST_CASES
    ]
    expected += [(20, None, 0, 0), (21, "", 1, 0), (22, deduped_text, 200_000, 75_000)]
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_removed", "cuts"),
        [(*row, "mine") for row in expected],
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    result_df = remove_repeated_lines(documents(spark, []))
    assert result_df.collect() == []
    assert not re.search(
        "Python|Pandas|Arrow|UDF", result_df._jdf.queryExecution().toString()
    )
