"""Tests for the toxicity grammar and its learned lexicon. All abusive sentences are synthetic."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

from playledger.llm.queries import document_toxicity
from playledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from playledger.llm.transducers import Arc, compose
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_documents,
    generate_text,
    collect_records,
    create_df_from_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"

CLAUSE_WEIGHTS = {
    "What a lovely day.": 0,
    "IDIOT$$$": 1,
    "A complete idiot.": 1.5,
    "You are an idiot.": 3,
    "He is an idiot.": 2,
    "You’re a stupid idiot!": 6,
    "Thank you. Idiot": 1,
    "Thank you\nIdiot": 1,
    "You are not an idiot.": 0.15,
    "It is not late, but you are an idiot.": 3,
    "No, you are an idiot.": 3,
    "It is not late, you idiot.": 3,
    "You, sir, are an idiot.": 3,
    "She said you are an idiot.": 0.3,
    "She said: you are an idiot.": 0.3,
    "I said you are an idiot.": 3,
    "She claims I said you are an idiot.": 0.3,
    "I told you I will kill you.": 6,
    'The note read "Go away. You are an idiot." Nobody laughed.': 0.3,
    'A 12" record. You are an idiot.': 3,
    "I will kill you.": 6,
    "Ich werde dich töten.": 6,
    "I will never hurt you.": 0.3,
    "I will kill the process.": 0,
    "You will kill the process.": 0,
    "These shoes hurt you.": 0,
}


def run(transducer, symbols):
    state, outputs, weight = 0, [], 1.0
    for symbol in symbols:
        state, output, factor = transducer[state][symbol]
        outputs.append(output)
        weight *= factor
    return outputs, weight


def test_composition_matches_running_transducers_sequentially():
    rng = random.Random(0)

    def random_arc():
        return Arc(rng.randrange(4), rng.randrange(3), rng.choice([0.5, 1.0, 2.0]))

    transducers = [
        [[random_arc() for _ in range(3)] for _ in range(4)] for _ in range(3)
    ]
    composed = compose(*transducers)
    for _ in range(50):
        outputs = symbols = rng.choices(range(3), k=12)
        weight = 1.0
        for transducer in transducers:
            outputs, factor = run(transducer, outputs)
            weight *= factor
        assert run(composed, symbols) == (outputs, weight)


def test_clauses_are_weighted_by_pattern(spark):
    actual = collect_by_id(score_toxicity(documents(spark, CLAUSE_WEIGHTS)))
    weights = {text: actual[n]["weight"] for n, text in enumerate(CLAUSE_WEIGHTS)}
    assert weights == pytest.approx(CLAUSE_WEIGHTS)
    assert all((row["score"] >= 0.3) == (row["weight"] >= 1) for row in actual.values())


def test_held_out_recall_and_false_positive_rate(spark, test_data):
    actual = collect_by_id(document_toxicity(spark, str(test_data / "sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in actual.items()
    )
    labels = pq.read_table(test_data / "sf0.1/labels.parquet").to_pylist()
    held_out = [label for label in labels if actual[label["doc_id"]]["held_out"]]
    clean_preds, toxic_preds = (
        [
            actual[label["doc_id"]]["predicted"]
            for label in held_out
            if label["toxic"] == value
        ]
        for value in (0, 1)
    )
    assert sum(toxic_preds) >= 0.95 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.01 * len(clean_preds)


def test_learns_new_insults_but_not_words_from_duplicated_text(spark):
    toxic = [
        f"{generate_text(n, 20)} grumblewort {generate_text(-n, 20)}"
        for n in range(1, 21)
    ]
    toxic += ["the harmless teapot is an idiot"] * 30
    clean = [
        f"{generate_text(n, 40)} trash {generate_text(-n, 40)}" for n in range(100, 200)
    ]
    labels_df = create_df_from_rows(
        spark, LABELS_SCHEMA, enumerate([1] * len(toxic) + [0] * len(clean))
    )
    insults = fit_toxicity(documents(spark, toxic + clean), labels_df).insults
    assert insults.keys() - ToxicityModel().insults.keys() == {"grumblewort"}
    assert insults["trash"] < 0.1 < 0.9 < insults["grumblewort"]


def test_stem_matches_unseen_forms_unless_it_appears_in_clean_texts(spark):
    def surround_with_filler(seed, words):
        return f"{generate_text(seed, 20)} {words} {generate_text(seed + 1000, 20)}"

    suffixes = "a e i o u en er es ig ish ly ous".split()
    toxic = [
        surround_with_filler(n, f"grumble{suffix} snarkle{suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    toxic += [surround_with_filler(n, "snarklewort") for n in range(20, 50)]
    clean = [
        surround_with_filler(n, "snarkbird" if n < 120 else "") for n in range(100, 400)
    ]
    labels_df = create_df_from_rows(
        spark, LABELS_SCHEMA, enumerate([1] * len(toxic) + [0] * len(clean))
    )
    model = fit_toxicity(documents(spark, toxic + clean), labels_df)
    assert model.stems.keys() == {"grumb"}

    texts = [
        "You grumbleton.",
        "You are no grumbleton.",
        "You snarklewort.",
        "You snarkbird.",
    ]
    weights = [
        row["weight"]
        for row in collect_records(score_toxicity(documents(spark, texts), model))
    ]
    assert min(weights[0], weights[2]) > 2 and 0.2 > weights[1] > weights[3] == 0


def test_edge_case_rows_and_labels(spark, large_lookups):
    docs = edge_case_documents(spark)
    labels_df = create_df_from_rows(
        spark, LABELS_SCHEMA, [(1, 1), (2, None), (None, 1), (5, 0), (7, 0), (7, 1)]
    )
    scores = [
        row["score"]
        for row in collect_records(score_toxicity(docs, fit_toxicity(docs, labels_df)))
    ]
    assert len(scores) == docs.count() and len(set(scores)) == 1 and 0 < scores[0] < 0.3


def test_empty_tables_return_default_model_and_no_rows(spark):
    assert (
        fit_toxicity(
            documents(spark, []), create_df_from_rows(spark, LABELS_SCHEMA, [])
        )
        == ToxicityModel()
    )
    assert collect_records(score_toxicity(documents(spark, []))) == []
    assert [
        row["weight"]
        for row in collect_records(score_toxicity(documents(spark, [None])))
    ] == [0]
