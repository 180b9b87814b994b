"""Survival functions (upper tails) of the chi-square and Kolmogorov distributions, which Spark SQL lacks."""

from __future__ import annotations

import math

from leadsmith.functions.sql import literal

MIN_P_VALUE = 1e-9


def _clamp_p_value(p_value: str) -> str:
    return f"IF({p_value} < {literal(MIN_P_VALUE)}, 0D, least({p_value}, 1D))"


def _gamma_series_sum(x: str, shape: str, log_gamma: str, num_terms: str) -> str:
    """Sum ``num_terms`` terms of x^s e^-x / Gamma(s + 1) from s = ``shape``, computing each term in log space."""
    return f"""IF({num_terms} < 1, 0D, aggregate(
        sequence(1L, bigint({num_terms})),
        named_struct('term', {shape} * ln({x}) - {x} - {log_gamma}, 'total', 0D),
        (s, j) -> named_struct('term', s.term + ln({x} / ({shape} + j)), 'total', s.total + exp(s.term)),
        s -> s.total))"""


def chi_square_tail(statistic: str, dof: str) -> str:
    """Compute P(X >= statistic) using the finite series in Abramowitz and Stegun, 26.4.4 and 26.4.5."""
    x = f"({statistic} / 2)"
    num_terms = f"({dof} DIV 2)"
    log_gamma = literal(math.lgamma(1.5))
    erfc = f"IF({x} > 40, 0D, 1 - {_gamma_series_sum(x, '0.5D', log_gamma, '160')})"
    odd_dof_tail = f"{erfc} + {_gamma_series_sum(x, '0.5D', log_gamma, num_terms)}"
    tail = f"IF({dof} % 2 = 1, {odd_dof_tail}, {_gamma_series_sum(x, '0D', '0D', num_terms)})"
    return f"IF({statistic} <= 0 OR {dof} < 1, 1D, {_clamp_p_value(tail)})"


def kolmogorov_tail(x: str) -> str:
    """Compute P(K >= x). Below 0.15 it is 1 to machine precision; otherwise the series converges within 40 terms."""
    series = f"aggregate(sequence(1, 40), 0D, (s, k) -> s - 2 * pow(-1, k) * exp(-2 * pow(k * {x}, 2)))"
    return f"CASE WHEN {x} < 0.15D THEN 1D WHEN {x} IS NOT NULL THEN {_clamp_p_value(series)} END"
