import pytest

from kilocast.llm.jobs import repeated_line_report
from kilocast.llm.jobs_sql import REPEATED_LINE_REPORT_SQL
from kilocast.llm.line_dedup import drop_repeated_lines
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    create_df_with_conflicting_columns,
)
from tests.support import assert_rows_equal, run_sql


def test_report_matches_reference_sql(spark, corpus):
    expected = run_sql(corpus, REPEATED_LINE_REPORT_SQL)
    assert any(expected["n_dropped"].to_pylist())
    assert_rows_equal(repeated_line_report(spark, corpus), expected)


@pytest.mark.parametrize("max_filter_bytes", [8, 2**20])
def test_handles_edge_cases_regardless_of_bloom_filter_size(spark, max_filter_bytes):
    rows = [
        (1, "menu\nown one\n MENU\t"),
        (2, "Menu\r\n\npair\nééé\n"),
        (3, "menu"),
        (4, "pair\nééé\nMENU"),
        (4, "pair\nééé\nMENU"),
        (4, "menu\npair"),
        (5, None),
        (6, "ééé\nonce\nonce\nonce"),
        (None, "pair\nmenu"),
    ]
    deduped_df = drop_repeated_lines(
        create_df_with_conflicting_columns(spark, rows),
        min_chars=4,
        min_documents=3,
        max_filter_bytes=max_filter_bytes,
    )
    expected = [
        (1, "menu\nown one\n MENU\t", 3, 0),
        (2, "\npair\nééé\n", 5, 1),
        (3, "", 1, 1),
        (4, "pair\nééé", 3, 1),
        (4, "pair\nééé", 3, 1),
        (4, "pair", 2, 1),
        (5, None, 1, 0),
        (6, "ééé\nonce\nonce\nonce", 4, 0),
        (None, "pair", 2, 1),
    ]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
    )
    assert_extra_columns_preserved(deduped_df, "n_lines")
