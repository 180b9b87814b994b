"""Test rare category grouping with non-default settings."""

from __future__ import annotations

from collections import Counter

import pytest

from leadsmith.operators.encoding import replace_rare_levels
from leadsmith.runtime import create_small_dataframe

CITIES = [*"aaaccbbd", None, "Select", "Select", None]


@pytest.mark.parametrize(
    ("common_share", "most_levels", "expected"),
    [
        (0.3, 3, {"Unknown": 4, "Other": 8}),
        (0.1, 3, {"Unknown": 4, "a": 3, "b": 2, "Other": 3}),
        (0.1, 20, {"Unknown": 4, "a": 3, "b": 2, "c": 2, "Other": 1}),
        (0, 0, {"Other": 12}),
    ],
)
def test_keeps_only_top_levels_meeting_frequency_threshold(
    spark, common_share, most_levels, expected
):
    df = create_small_dataframe(spark, zip(CITIES), "city string")
    result_df = replace_rare_levels(df, ["city"], common_share, most_levels)
    assert Counter(row.city for row in result_df.collect()) == expected
