"""Tests for repetition metrics against reference implementations."""

import random
import re
from collections import Counter

import duckdb
import pytest

from playledger.llm.queries import document_quality
from playledger.llm.repetition import (
    MAX_NGRAM_COVERAGE,
    REPETITION_COUNTS_SQL,
    drop_repetitive,
    evaluate_repetition,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_text,
    collect_records,
)
from tests.support import to_multiset, physical_plan


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def covered_words(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
    return [
        words[index]
        for index in {start + offset for start in starts for offset in range(n)}
    ]


def reference_metrics(text):
    words = split(text)
    line_counts = Counter(line for line in text.split("\n") if split(line))
    word_chars = sum(map(len, words))
    duplicate_line_chars = sum(
        n * sum(map(len, split(line))) for line, n in line_counts.items() if n > 1
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": len(covered_words(words, 5)),
        "line_coverage": duplicate_line_chars / max(word_chars, 1),
    } | {
        f"gram_coverage_{n}": sum(map(len, covered_words(words, n)))
        / max(word_chars, 1)
        for n in MAX_NGRAM_COVERAGE
    }


def assert_metrics_match(row, text):
    expected = reference_metrics(text or "")
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_counts_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(REPETITION_COUNTS_SQL)
        actual_df = document_quality(spark, data_dir).select(*expected.columns)
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def test_metrics_match_reference_and_do_not_cross_document_boundaries(spark):
    choices = random.Random(1).choices
    fragments = ["a ", "a ", "bb\n", "é€ ", "#| ", "\n", " \r\n"]
    texts = ["".join(choices(fragments, k=size % 70)) for size in range(300)] + [
        "v w x y z"
    ] * 2
    for doc_id, row in collect_by_id(
        evaluate_repetition(documents(spark, texts))
    ).items():
        assert_metrics_match(row, texts[doc_id])


def test_base_failed_and_kept_flags(spark):
    unique_words = [f"w{n:03}" for n in range(100)]
    phrase = "a b c d e"
    expected = {
        generate_text(1, 200): (False, True),
        " ".join(unique_words[:9]): (True, False),
        " ".join(unique_words[:10]): (False, True),
        " ".join([phrase, *unique_words[:40], phrase]): (False, True),
        " ".join([phrase, *unique_words[:39], phrase]): (True, False),
        " ".join(f"buy cheap pills {word}" for word in unique_words): (False, False),
        "\nadvertisement\n".join(unique_words): (False, False),
    }
    actual = collect_by_id(evaluate_repetition(documents(spark, expected)))
    flags = [
        (actual[n]["base_failed"], actual[n]["kept"]) for n in range(len(expected))
    ]
    assert flags == list(expected.values())


def test_keeps_long_text_with_random_bigram_repeats_but_drops_long_spam(spark):
    ranks = range(1, 501)
    book = random.Random(2).choices(
        [f"w{n}" for n in ranks], [1 / n for n in ranks], k=150_000
    )
    spam = (f"buy cheap pills today {n}" for n in range(30_000))
    actual = collect_by_id(
        evaluate_repetition(documents(spark, map(" ".join, (book, spam))))
    )
    assert actual[0]["gram_coverage_2"] > MAX_NGRAM_COVERAGE[2] and actual[0]["kept"]
    assert not actual[1]["base_failed"] and not actual[1]["kept"]


def test_filter_computes_metrics_once_without_shuffle(spark):
    filtered_df = drop_repetitive(edge_case_documents(spark))
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [(5,), (7,), (7,), (-8,), (None,)]
    )
    plan = physical_plan(filtered_df)
    assert plan.count("run(") == 1 and "Exchange" not in plan


def test_edge_cases_and_empty_table(spark):
    texts = {row[0]: row[1] for row in edge_case_rows()}
    actual = collect_records(evaluate_repetition(edge_case_documents(spark)))
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row[0] for row in edge_case_rows()
    )
    for row in actual:
        assert_metrics_match(row, texts[row["doc_id"]])
        assert row["kept"] == (row["doc_id"] in (5, 7, -8, None))
    assert collect_records(evaluate_repetition(documents(spark, []))) == []
