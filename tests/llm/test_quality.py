"""Test the quality classifier, which must reject low-quality text without any negative training labels."""

from __future__ import annotations

import random

import pandas as pd
import pyarrow as pa
import pytest

from leadsmith.llm import queries
from leadsmith.llm.quality import ACCEPTANCE_THRESHOLD, QualityModel, fit_quality_model
from leadsmith.runtime import create_small_dataframe
from tests.llm.corpora import sort_rows, create_documents_df, junk, prose, write_tables


def make_mixed_quality_rows(seed: int, good: int, bad: int) -> list[tuple]:
    rng = random.Random(seed)
    return list(
        enumerate(
            make_text(rng, rng.randrange(40, 400))
            for make_text in [prose] * good + [junk] * bad
        )
    )


def create_trusted_ids_df(spark, ids):
    return create_small_dataframe(spark, [(doc_id,) for doc_id in ids], "doc_id long")


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rows = make_mixed_quality_rows(1, good=600, bad=400)
    junk_duplicates = [(5000 + i, rows[-1][1]) for i in range(600)]
    return fit_quality_model(
        create_documents_df(spark, [*rows, *junk_duplicates, (1, None)]),
        create_trusted_ids_df(spark, [*range(200), 1, None]),
        500,
    )


def test_estimates_positive_class_prior(model):
    assert model.prior == pytest.approx(0.6, abs=0.05)


def test_filters_unseen_documents_by_quality_and_preserves_columns(spark, model):
    docs_df = create_documents_df(spark, make_mixed_quality_rows(2, good=200, bad=200))
    accepted_pdf = model.keep_good(docs_df).toPandas()
    assert list(accepted_pdf) == docs_df.columns and set(accepted_pdf.score) == {"mine"}
    assert len(set(accepted_pdf.doc_id) ^ set(range(200))) <= 4


def test_end_of_long_text_affects_score(spark, model):
    rng = random.Random(3)
    rows = [(1, prose(rng, 300) + " BUY!! NOW!!" * 100_000)]
    assert (
        model.score(create_documents_df(spark, rows)).first().score
        < ACCEPTANCE_THRESHOLD
    )


def test_edge_case_rows_are_scored_by_text_only(
    model, odd_documents, odd_rows, no_documents
):
    scores_pdf = model.score(odd_documents).toPandas()
    assert len(scores_pdf) == len(odd_rows) and scores_pdf.score.between(0, 1).all()
    assert set(scores_pdf.score[scores_pdf.text.fillna("").str.strip() == ""]) == {0}
    assert scores_pdf.groupby("text").score.std().max() < 1e-12
    assert model.score(no_documents).collect() == []


def test_model_without_trusted_documents_accepts_all_non_blank_text(
    spark, no_documents
):
    fallback_model = fit_quality_model(no_documents, create_trusted_ids_df(spark, []))
    assert sort_rows(
        fallback_model.keep_good(
            create_documents_df(spark, [(1, "!!! ###"), (2, "")])
        ).select("doc_id")
    ) == [(1,)]


def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, sample_documents, tmp_path
):
    scores_pdf = (
        queries.quality_scores(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    eval_pdf = scores_pdf.merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    assert (
        len(scores_pdf) == len(sample_documents)
        and (eval_pdf.quality == eval_pdf.predicted)[eval_pdf.held_out].mean() > 0.95
    )

    flipped_labels = pa.table(
        {
            "doc_id": eval_pdf.doc_id,
            "quality": eval_pdf.quality.where(~eval_pdf.held_out, 1 - eval_pdf.quality),
        }
    )
    data_dir = write_tables(
        tmp_path,
        documents=pa.table(sample_documents[["doc_id", "text"]]),
        labels=flipped_labels,
    )
    rescored_pdf = (
        queries.quality_scores(spark, data_dir).toPandas().sort_values("doc_id")
    )
    assert rescored_pdf.score.tolist() == pytest.approx(scores_pdf.score.tolist())
