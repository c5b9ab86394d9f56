"""Tests for domain posteriors on held-out texts and sampling rates fitted to a target mixture."""

import numpy as np
import pytest

from playledger.llm import mixing
from playledger.llm.queries import (
    LOW_QUALITY_DOMAIN,
    LOW_QUALITY_WEIGHT,
    document_mixture,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_documents,
    generate_text,
    collect_records,
    create_df_from_rows,
)
from tests.support import to_multiset, physical_plan

MEMBERSHIPS_SCHEMA = "doc_id long, tokens long, posteriors map<string,double>"


def weighted_tokens_by_domain(rows, weight_col="rate"):
    domains = dict(rows[0]["posteriors"])
    return {
        name: sum(
            row[weight_col] * row["tokens"] * dict(row["posteriors"])[name]
            for row in rows
        )
        for name in domains
    }


def test_posteriors_are_confident_for_single_domain_texts_and_split_for_mixed(spark):
    styles = {"news": "ba ne", "code": "if do"}
    examples = [
        (generate_text(n, 200, style), name)
        for name, style in styles.items()
        for n in range(5)
    ]
    labelled_df = create_df_from_rows(
        spark, "text string, domain string", [*examples, ("other", None)]
    )
    news, code = (generate_text(99, 50, style) for style in styles.values())
    docs = documents(spark, [news, code, f" {news}\r\n\t{code} ", "unseen", None])
    memberships_df = mixing.predict_domain_posteriors(
        docs, mixing.fit_domain_classifier(labelled_df)
    )
    actual = collect_by_id(memberships_df)
    assert [actual[n]["tokens"] for n in range(5)] == [50, 50, 100, 1, 0]
    news_posteriors = [dict(actual[n]["posteriors"])["news"] for n in range(5)]
    assert news_posteriors == pytest.approx([1, 0, 0.5, 0.5, 0.5], abs=0.01)
    assert not any(
        keyword in physical_plan(memberships_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_domains_beyond_max_domains_are_merged(spark):
    examples = [("a b c d", "big"), ("a b", "mid"), ("c", "x"), ("d", "y")]
    labelled_df = create_df_from_rows(spark, "text string, domain string", examples)
    classifier = mixing.fit_domain_classifier(labelled_df, max_domains=3)
    shares = dict(zip(classifier.domains, classifier.token_shares))
    assert shares == {"big": 0.5, "mid": 0.25, "other": 0.25}


def test_soft_memberships_meet_targets_in_expectation_and_after_sampling(spark):
    rng = np.random.default_rng(0)
    tokens = rng.integers(1, 500, 4_000)
    posteriors = rng.dirichlet([2, 0.6, 0.3], 4_000)
    rows = [(n, tokens[n], dict(zip("abc", posteriors[n]))) for n in range(4_000)]
    rates_df = mixing.fit_sampling_rates(
        create_df_from_rows(spark, MEMBERSHIPS_SCHEMA, rows),
        {"a": 5, "b": 3, "c": 4},
        0.5,
    )
    actual = collect_records(mixing.sample_copy_counts(rates_df))
    target_tokens = {
        "a": tokens.sum() * 5 / 24,
        "b": tokens.sum() * 3 / 24,
        "c": tokens.sum() * 4 / 24,
    }
    assert weighted_tokens_by_domain(actual) == pytest.approx(target_tokens, rel=0.005)
    assert weighted_tokens_by_domain(actual, "copies") == pytest.approx(
        target_tokens, rel=0.06
    )
    assert min(row["rate"] for row in actual) == 0
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in actual)


def test_infeasible_target_is_capped_by_max_rate(spark):
    sizes = {"big": 900, "small": 50, "unwanted": 50, "absent": 0}
    rows = [
        (n, sizes[domain], {name: name == domain for name in sizes})
        for n, domain in enumerate(sizes)
    ]
    memberships_df = create_df_from_rows(spark, MEMBERSHIPS_SCHEMA, rows)
    actual = collect_by_id(
        mixing.fit_sampling_rates(
            memberships_df, {"big": 1, "small": 1, "absent": 1}, max_rate=2
        )
    )
    assert [actual[n]["rate"] for n in range(3)] == pytest.approx([500 / 900, 2, 0])
    with pytest.raises(ValueError, match="negative"):
        mixing.fit_sampling_rates(memberships_df, {"big": -1})


def test_default_mixture_preserves_token_count_and_downsamples_low_quality(
    spark, data_dir, stored_documents
):
    actual = collect_records(document_mixture(spark, data_dir))
    word_counts = {
        doc_id: len(doc["text"].split()) for doc_id, doc in stored_documents.items()
    }
    assert {row["doc_id"]: row["tokens"] for row in actual} == word_counts
    shares = {
        name: n / sum(word_counts.values())
        for name, n in weighted_tokens_by_domain(actual).items()
    }
    assert sum(shares.values()) == pytest.approx(1, abs=0.005)
    assert shares[LOW_QUALITY_DOMAIN] == pytest.approx(LOW_QUALITY_WEIGHT, abs=0.002)


def test_edge_case_rows_are_replicated_by_copy_count_with_all_columns(spark):
    docs = edge_case_documents(spark)
    classifier = mixing.fit_domain_classifier(docs.withColumnRenamed("lang", "domain"))
    rates_df = mixing.fit_sampling_rates(
        mixing.predict_domain_posteriors(docs, classifier), {"en": 9, "de": 1}, 2
    )
    sampled_df = mixing.sample_copy_counts(rates_df)
    copies = {
        doc_id: row["copies"] for doc_id, row in collect_by_id(sampled_df).items()
    }
    expected = (
        row for row in to_multiset(docs).elements() for _ in range(copies[row[0]])
    )
    assert to_multiset(mixing.replicate_documents(docs, sampled_df)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("texts", [[], ["some words"]])
def test_rates_equal_budget_share_without_labels(spark, texts):
    classifier = mixing.fit_domain_classifier(
        create_df_from_rows(spark, "text string, domain string", [])
    )
    rates_df = mixing.fit_sampling_rates(
        mixing.predict_domain_posteriors(documents(spark, texts), classifier), {}, 0.5
    )
    assert [row["rate"] for row in collect_records(rates_df)] == [0.5] * len(texts)
