"""Tests for language identification: held-out accuracy, backoff order and edge cases."""

import zlib

from playledger.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from playledger.llm.queries import document_languages
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_documents,
    collect_records,
    create_df_from_rows,
)


def test_held_out_documents_are_identified(spark, data_dir, stored_documents):
    actual = collect_records(document_languages(spark, data_dir))
    assert len(actual) == len(stored_documents)
    for row in actual:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        assert 0 <= row["score"] <= 1
    held_out = [row for row in actual if row["held_out"]]
    n_correct = sum(
        row["lang_pred"] == stored_documents[row["doc_id"]]["lang"] for row in held_out
    )
    assert n_correct >= 0.99 * len(held_out)


def test_backs_off_from_known_words_to_shorter_ngrams(spark):
    examples = [
        ("banana bananas bandana " * 9, "a"),
        ("nan kiwi kiwis zzq", "b"),
        ("жж", None),
    ]
    model = fit_language_model(
        create_df_from_rows(spark, "text string, lang string", examples)
    )
    expected = {
        "NAN!": "b",  # A known word in b, although its n-grams are far more frequent in a.
        "bananal": "a",
        "aaaaakiwis": "b",  # The only known 5-gram takes precedence over all shorter n-grams.
        "xqx": "b",
        "жжж": "a",
    }
    actual = collect_by_id(identify_languages(documents(spark, expected), model))
    assert [actual[n]["lang_pred"] for n in range(len(expected))] == list(
        expected.values()
    )
    assert actual[4]["score"] == 0 < actual[3]["score"]


def test_model_respects_max_entries_and_handles_edge_cases(spark):
    docs = edge_case_documents(spark)
    model = fit_language_model(docs, max_entries=3_000)
    assert 0 < sum(len(table.keys) for table in model.tables) <= 3_000
    actual = collect_records(identify_languages(docs, model))
    assert len(actual) == docs.count()
    for row in actual:
        has_letters = row["doc_id"] not in (1, 2, 3, 4)
        assert row["lang_pred"] in (("en", "de") if has_letters else ("und",))
        assert (row["score"] > 0) == has_letters


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(spark, ["plain words", None, "", "12 + 34", "слова"], lang=None)
    filtered_df = drop_unidentified(docs, fit_language_model(docs))
    assert filtered_df.dtypes == docs.dtypes and collect_by_id(filtered_df).keys() == {
        0,
        4,
    }


def test_empty_training_set_and_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_records(identify_languages(documents(spark, []), model)) == []
    actual = collect_records(identify_languages(documents(spark, ["words"]), model))
    assert actual == [{"doc_id": 0, "lang_pred": "und", "score": 0.0}]
