"""Tests for quality rules and boilerplate line removal."""

import duckdb

from tests.llm.conftest import EDGE_CASE_IDS, collect_by_id, generate_text
from townledger.llm import queries, queries_sql
from townledger.llm.line_rules import RuleThresholds, apply_rules

PAGES_SCHEMA = "doc_id bigint, text string, source string"


def test_metrics_match_hand_computed_values(frame):
    texts = [
        "a b c d e x a b c d e",
        "😀# <b>\n \n \n😀# <b>\n😀# <b> ",
        "o o o o o o",
        "a b c d e",
    ]
    rows = collect_by_id(
        apply_rules(
            frame(
                PAGES_SCHEMA, [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
            )
        )
    )
    assert [rows[doc_id][1:7] for doc_id in range(4)] == [
        (11, 11, 0, 0, 10, True),
        (6, 15, 9, 1, 0, True),
        (6, 6, 0, 0, 6, True),
        (5, 5, 0, 0, 0, True),
    ]


def test_allows_up_to_20_percent_repeated_words(frame):
    def make_text(num_filler_words: int) -> str:
        return " ".join(["a b c d e", *map(str, range(num_filler_words)), "a b c d e"])

    rows = collect_by_id(
        apply_rules(
            frame(PAGES_SCHEMA, [(1, make_text(40), "s"), (2, make_text(39), "s")])
        )
    )
    assert (rows[1].kept, rows[2].kept) == (True, False)


def test_removes_boilerplate_only_when_repeated_within_host(frame):
    footer = "Page {} of the Example Gazette, printed daily"
    duplicate_text = generate_text(99, 20)
    pages = [
        (doc_id, f"{generate_text(doc_id, 20)}\n\n{footer.format(doc_id * 7)}", "a")
        for doc_id in range(3)
    ]
    pages += [
        (3, f" {footer.format(1).upper().replace(' ', '  ')}\r\nonly three words", "a"),
        (4, f"{generate_text(4, 20)}\n{footer.format(1)}", "b"),
        (5, f"{generate_text(5, 20)}\n{footer.format(1)}", None),
        *((doc_id, duplicate_text, "a") for doc_id in range(10, 20)),
    ]
    rows = collect_by_id(
        apply_rules(frame(PAGES_SCHEMA, pages), RuleThresholds(max_line_documents=3))
    )
    assert [rows[doc_id].clean_text for doc_id in range(3)] == [
        f"{generate_text(doc_id, 20)}\n" for doc_id in range(3)
    ]
    assert rows[3][6:] == (False, False, 1, 8, "only three words")
    assert all(
        rows[doc_id].kept and rows[doc_id].clean_text == text
        for doc_id, text, _ in pages[4:]
    )
    assert all(rows[doc_id].kept for doc_id in range(3))


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, landing):
    conn = duckdb.connect()
    conn.read_parquet(f"{landing}/documents.parquet").create_view("documents")
    expected = conn.sql(queries_sql.RULE_VERDICTS)
    result = queries.rule_verdicts(spark, landing)
    assert result.columns == expected.columns
    assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_handles_edge_cases(odd_docs, no_docs):
    rows = apply_rules(odd_docs).collect()
    assert sorted(row.doc_id for row in rows) == EDGE_CASE_IDS
    assert sorted(row.doc_id for row in rows if row.kept) == [4, 4, 5, 7]
    assert {row[1:7] for row in rows if row.doc_id in (1, 2, 3)} == {
        (0, 0, 0, 0, 0, True)
    }
    zero_threshold_rows = apply_rules(
        odd_docs, RuleThresholds(max_line_documents=0)
    ).collect()
    assert len(zero_threshold_rows) == len(rows)
    assert all(
        row.n_removed_words == row.n_words and not row.kept
        for row in zero_threshold_rows
    )
    assert apply_rules(no_docs).collect() == []
