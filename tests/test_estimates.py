"""Test that approximate results are within their stated error bounds of brute-force results."""

from __future__ import annotations

import numpy as np
import pytest

from leadsmith.functions.tails import chi_square_tail, kolmogorov_tail
from leadsmith.plans import preparing, profiling
from leadsmith.schema import NUMERIC_COLUMNS
from tests.support import finite_values, override_limits, load


def test_distinct_counts(spark, awkward_dir):
    leads = load(awkward_dir, "leads")
    estimates = profiling.approx_distinct_counts(spark, awkward_dir).collect()
    assert [row.column_name for row in estimates] == list(leads.columns)
    for row in estimates:
        column = leads[row.column_name]
        values = list(
            column.dropna() if column.dtype == object else finite_values(column)
        )
        assert row.present_count == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05)
        assert row.id_like == (row.distinct_estimate > len(leads) / 2)


def test_quartiles(spark, awkward_dir):
    leads = load(awkward_dir, "leads")
    for row in profiling.approx_numeric_quantiles(spark, awkward_dir).collect():
        values = finite_values(leads[row.column_name])
        assert row.value_count == len(values)
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert estimate in values
            assert (
                (values < estimate).sum() - 1
                <= quantile * len(values)
                <= (values <= estimate).sum() + 1
            )
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_density_curves(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    leads = load(data_dir, "leads")
    curves = profiling.density_curves(spark, data_dir).toPandas()
    assert set(curves.column_name) == set(NUMERIC_COLUMNS)
    for column, curve in curves.sort_values("point_no").groupby("column_name"):
        values = finite_values(leads[column])
        points = np.linspace(values[0], values[-1], 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        exact = kernels.mean(axis=1)
        assert curve.x.to_numpy() == pytest.approx(points, abs=1e-6)
        assert curve.density.to_numpy() == pytest.approx(exact, abs=0.005 * exact.max())


@pytest.mark.parametrize("leaf_points", [8, 1000], ids=["many_leaves", "one_leaf"])
def test_approx_knn_imputation(spark, awkward_dir, leaf_points):
    uploads = load(awkward_dir, "new_leads")
    index_by_key = {
        key: index for index, key in enumerate(zip(uploads.upload_id, uploads.row_no))
    }
    points = np.ma.masked_invalid(uploads[list(NUMERIC_COLUMNS)].to_numpy(float))
    with override_limits(spark, leafPoints=leaf_points):
        imputations = preparing.approx_knn_imputation(spark, awkward_dir).collect()

    assert (
        len(imputations) == len({row[:3] for row in imputations}) == points.mask.sum()
    )
    for row in imputations:
        values = points[:, NUMERIC_COLUMNS.index(row.column_name)]
        distances = ((points - points[index_by_key[row[:2]]]) ** 2).mean(axis=1)
        distances[values.mask] = np.ma.masked
        nearest_distances = np.sort(distances.compressed())[:3]
        donor_indices = list({index_by_key[tuple(donor)] for donor in row.donors})
        assert (
            len(donor_indices)
            == distances[donor_indices].count()
            == len(nearest_distances)
        )
        assert row.filled_value == pytest.approx(
            (values[donor_indices] if donor_indices else values).mean()
        )
        assert (
            not donor_indices
            or distances[donor_indices].max() <= 2 * nearest_distances[-1] + 1e-6
        )


def test_tail_probabilities_match_reference_tables(spark):
    expected_by_expr = {
        chi_square_tail("3.841459D", "1"): 0.05,
        chi_square_tail("9.210340D", "2"): 0.01,
        chi_square_tail("14.067140D", "7"): 0.05,
        chi_square_tail("124.342113D", "100"): 0.05,
        chi_square_tail("5000D", "3"): 0,
        kolmogorov_tail("1.358099D"): 0.05,
        kolmogorov_tail("0D"): 1,
    }
    assert list(spark.range(1).selectExpr(*expected_by_expr).first()) == pytest.approx(
        list(expected_by_expr.values()), abs=1e-6
    )
