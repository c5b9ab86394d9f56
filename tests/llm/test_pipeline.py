"""End-to-end tests of the pipeline stages on synthetic, edge-case and empty corpora."""

import pytest

import corpus_pipeline
from playledger.session import checkpoint
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    edge_case_rows,
    generate_text,
    collect_records,
    create_df_from_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_drops_the_expected_documents(spark, tmp_path, large_lookups):
    clean_docs = {100 + n: (generate_text(100 + n, 80), "en") for n in range(300)}
    clean_docs |= {
        400 + n: (generate_text(n, 80, "ich und sch ge ber keit zu ach"), "de")
        for n in range(60)
    }
    bad_docs = {
        900: ("1234 " * 30, "en"),
        901: ("bane " * 30, "en"),
        902: clean_docs[100],
    }
    bad_docs[903] = (clean_docs[101][0].upper().replace(" ", "\t"), "en")
    rows = [
        (n, text, lang, "web", len(text))
        for n, (text, lang) in (clean_docs | bad_docs).items()
    ]
    rows += [row for row in edge_case_rows() if row[0] != 5]
    labels_df = create_df_from_rows(
        spark, LABELS_SCHEMA, ((n, 1, 0) for n in clean_docs if n % 2)
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = input_df = with_conflicting_columns(
        create_df_from_rows(spark, DOCUMENTS_SCHEMA, rows)
    )

    stage_ids = [[row[0] for row in rows]]
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, docs, str(tmp_path)))
        assert name == "packing" or docs.dtypes == input_df.dtypes
        stage_ids.append(
            [row["doc_id"] for row in collect_records(docs.select("doc_id"))]
        )
    dropped_ids = [
        set(before) - set(after) for before, after in zip(stage_ids, stage_ids[1:])
    ]
    assert dropped_ids[:3] == [{1, 2, 3, 4, 900}, {6, 901}, {None, 902, 903}]
    assert len(stage_ids[3]) == len(set(stage_ids[3])) and sorted(
        stage_ids[5]
    ) == sorted(stage_ids[4])
    assert len(stage_ids[4]) / len(stage_ids[3]) == pytest.approx(
        corpus_pipeline.MIXTURE_SHARE, abs=0.08
    )
    assert sum(n >= 400 for n in stage_ids[4]) / len(stage_ids[4]) > 0.2


def test_empty_corpus(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        create_df_from_rows(spark, schema, []).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
