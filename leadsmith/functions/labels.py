"""SQL expressions that convert recorded outcomes to labels and probabilities to predictions."""

from __future__ import annotations

from leadsmith.functions.numbers import parse_double, parse_integer_literal, truncate
from leadsmith.functions.sql import literal
from leadsmith.schema import TARGET_COLUMN

# Values that indicate a conversion in a file or sales record.
POSITIVE_TOKENS = ("Yes", "True", "1", "1.0")

# Label for a stored lead: 1 if the target is exactly 1, otherwise 0.
LABEL = f"IF({TARGET_COLUMN} = 1, 1, 0)"

SCORE_BANDS = 10


def token_label(text: str) -> str:
    """Parse a label for ingestion: 1 for a positive token, otherwise 0."""
    return f"IF({text} IN ({', '.join(map(literal, POSITIVE_TOKENS))}), 1, 0)"


def strict_label(text: str) -> str:
    """Parse a label for training: 1 if the string parses to the number 1, otherwise 0."""
    return f"IF({parse_double(text)} = 1, 1, 0)"


def truncated_label(text: str) -> str:
    """Parse a label for drift detection: the number truncated toward zero, or 0 if parsing fails."""
    return (
        f"coalesce({parse_integer_literal(text)}, {truncate(parse_double(text))}, 0L)"
    )


def predicted(probability: str) -> str:
    return f"IF({probability} > 0.5D, 1, 0)"


def prediction_label(probability: str) -> str:
    return f"IF({probability} > 0.5D, 'Converted', 'Not Converted')"


def format_percentage(probability: str) -> str:
    return f"format_string('%.2f%%', 100 * {probability})"


def score_band(probability: str) -> str:
    """Bucket a probability into one of ten equal-width bins, with 0 as the lowest."""
    return f"least({SCORE_BANDS - 1}, int({probability} * {SCORE_BANDS}))"
