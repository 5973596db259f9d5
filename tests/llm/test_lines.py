"""Tests for line deduplication against hand-computed results and reference SQL."""

from collections import Counter

from launchlens.llm import queries, sql
from launchlens.llm.lines import drop_common_lines
from tests.comparing import assert_frame_equal, assert_scalable, collect_sorted_rows
from tests.llm.corpora import (
    frame,
    make_edge_case_rows,
    run_sql,
    add_conflicting_columns,
)

REPORT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_drops_all_lines_whose_key_reaches_min_documents(spark):
    rows = [
        (1, "MENU\nfirst\n\n menu\r\ntwice\nÉ"),
        (2, "twice\n\tMenu\x0b\n\né"),
        (3, "menu"),
        (4, "own\nown\nown\n \n\u00a0menu\né\n"),
    ]
    assert collect_sorted_rows(
        drop_common_lines(frame(spark, rows), min_documents=3), *REPORT_COLUMNS
    ) == [
        (1, "first\n\ntwice\nÉ", 6, 2),
        (2, "twice\n\né", 4, 1),
        (3, "", 1, 1),
        (4, rows[3][1], 7, 0),
    ]


def test_keeps_lines_with_keys_shorter_than_min_chars(spark):
    docs = frame(spark, [(1, "漢字\nabc"), (2, "漢字\nabc")])
    cleaned = drop_common_lines(docs, min_documents=2, min_chars=3)
    assert collect_sorted_rows(cleaned, "text") == [("漢字",), ("漢字",)]


def test_document_frequency_ignores_duplicate_rows_and_includes_null_ids(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "b\nc"), (None, "c\nd")]
    assert collect_sorted_rows(
        drop_common_lines(frame(spark, rows), min_documents=2), "doc_id", "text"
    ) == [
        (None, ""),
        (None, "d"),
        (1, "a"),
        (1, "a"),
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = add_conflicting_columns(frame(spark, make_edge_case_rows()))
    cleaned = drop_common_lines(docs)
    assert cleaned.columns == [*docs.columns, "n_dropped"]
    texts = [(doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()]
    expected = [
        (doc_id, text, text.count("\n") + 1, 0, "extra") for doc_id, text in texts
    ]
    assert Counter(collect_sorted_rows(cleaned, *REPORT_COLUMNS, "cut")) == Counter(
        expected
    )
    assert_scalable(cleaned)


def test_preserves_line_order_in_large_document(spark):
    unique_lines = [f"line {n}" for n in range(50_000)]
    docs = frame(spark, [(1, "\nfooter\n".join(unique_lines)), (2, "footer")])
    actual = collect_sorted_rows(
        drop_common_lines(docs, min_documents=2), *REPORT_COLUMNS
    )
    assert actual == [(1, "\n".join(unique_lines), 99_999, 49_999), (2, "", 1, 1)]


def test_empty_table(spark):
    assert drop_common_lines(frame(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(sql.COMMON_LINE_REPORT_SQL, sample_dir)
    assert_frame_equal(queries.common_line_report(spark, sample_dir), expected)
