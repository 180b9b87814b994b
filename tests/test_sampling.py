"""Tests that splits, folds and samples are correctly sized, unbiased and independent of row order."""

from __future__ import annotations

from collections import Counter

import pytest

from leadsmith.functions.sql import assign
from leadsmith.operators.sampling import (
    fold_expr,
    inner_fold_expr,
    shuffle_within_classes,
    stratified_folds,
)
from leadsmith.plans import splitting
from leadsmith.schema import ID_COLUMNS
from tests import made_up
from tests.support import (
    TIGHT_LIMITS,
    assert_same_table,
    parametrize_queries,
    override_limits,
    run_sql,
)

SPLIT_FUNCTIONS = (
    splitting.random_split,
    splitting.stratified_split,
    splitting.stratified_folds,
)
LABELLED_LEADS_SQL = "SELECT prospect_id, lead_number, coalesce(converted = 1, false)::INT AS label FROM leads"


@parametrize_queries(*SPLIT_FUNCTIONS)
def test_split_keeps_each_row_exactly_once(result_on, awkward_dir, query):
    assert_same_table(
        result_on(awkward_dir).select([*ID_COLUMNS, "label"]),
        run_sql(awkward_dir, LABELLED_LEADS_SQL),
    )


@parametrize_queries(*SPLIT_FUNCTIONS, splitting.seeded_sample)
def test_result_is_independent_of_row_order_and_query_plan(
    spark, result_on, awkward_dir, tmp_path, query
):
    expected = result_on(awkward_dir)
    reordered_dir = made_up.write_tables(
        tmp_path, {"leads": made_up.make_edge_case_tables()["leads"][::-1]}, parts=5
    )
    with override_limits(spark, **TIGHT_LIMITS):
        assert_same_table(query(spark, reordered_dir).toArrow(), expected)


def test_stratified_split_holds_out_20_percent_per_label(spark, awkward_dir):
    for _, group in (
        splitting.stratified_split(spark, awkward_dir).toPandas().groupby("label")
    ):
        assert (group.subset == "test").sum() == round(0.2 * len(group))


def test_folds_are_balanced_largest_first_and_duplicates_span_folds(spark, awkward_dir):
    folds_pdf = splitting.stratified_folds(spark, awkward_dir).toPandas()
    for _, group in folds_pdf.groupby("label"):
        assert group.fold.value_counts().sort_index().tolist() == [
            len(group[start::5]) for start in range(5)
        ]
    assert (
        folds_pdf[
            folds_pdf.lead_number == folds_pdf.lead_number.mode()[0]
        ].fold.nunique()
        == 5
    )


def test_random_split_is_unbiased_for_labels_and_most_frequent_prospect(
    spark, sample_dir
):
    split = splitting.random_split(spark, sample_dir).toPandas()
    for group in (
        split,
        split[split.label == 1],
        split[split.prospect_id == split.prospect_id.mode()[0]],
    ):
        assert (group.subset == "test").sum() == pytest.approx(
            0.2 * len(group), abs=1.5 * len(group) ** 0.5
        )


def test_sample_draws_without_replacement(spark, sample_dir):
    sample = splitting.seeded_sample(spark, sample_dir).toArrow()
    source_lead_numbers = run_sql(sample_dir, LABELLED_LEADS_SQL)[
        "lead_number"
    ].to_pylist()
    assert sorted(sample["sample_no"].to_pylist()) == list(range(1, 501))
    assert Counter(sample["lead_number"].to_pylist()) <= Counter(source_lead_numbers)


def test_sample_returns_all_rows_of_small_table(spark, awkward_dir):
    sample = splitting.seeded_sample(spark, awkward_dir).select(*ID_COLUMNS).toArrow()
    assert_same_table(
        sample, run_sql(awkward_dir, LABELLED_LEADS_SQL).select(ID_COLUMNS)
    )


def test_folds_after_test_split_and_nested_folds_are_balanced(spark):
    df = spark.range(103).selectExpr("id", "0 AS label")
    folds_pdf = assign(
        shuffle_within_classes(df), {"fold": fold_expr(3, 0.2)}
    ).toPandas()
    assert folds_pdf.fold.value_counts().sort_index().tolist() == [21, 28, 27, 27]
    nested_pdf = assign(
        stratified_folds(df).where("fold != 2"), {"inner": inner_fold_expr("2")}
    ).toPandas()
    assert nested_pdf.inner.value_counts().sort_index().tolist() == [17, 17, 16, 16, 16]
