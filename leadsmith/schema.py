"""Schemas and column roles for the lead table and related tables."""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns of the stored lead table and their types, in stored order.
LEAD_TYPES = {
    "prospect_id": "string",
    "lead_number": "bigint",
    "lead_origin": "string",
    "lead_source": "string",
    "do_not_email": "string",
    "do_not_call": "string",
    "converted": "int",
    "total_visits": "double",
    "total_time_spent_on_website": "int",
    "page_views_per_visit": "double",
    "last_activity": "string",
    "country": "string",
    "specialization": "string",
    "how_did_you_hear_about_x_education": "string",
    "what_is_your_current_occupation": "string",
    "what_matters_most_to_you_in_choosing_a_course": "string",
    "search": "string",
    "magazine": "string",
    "newspaper_article": "string",
    "x_education_forums": "string",
    "newspaper": "string",
    "digital_advertisement": "string",
    "through_recommendations": "string",
    "receive_more_updates_about_our_courses": "string",
    "tags": "string",
    "lead_quality": "string",
    "update_me_on_supply_chain_content": "string",
    "get_updates_on_dm_content": "string",
    "lead_profile": "string",
    "city": "string",
    "asymmetrique_activity_index": "string",
    "asymmetrique_profile_index": "string",
    "asymmetrique_activity_score": "double",
    "asymmetrique_profile_score": "double",
    "i_agree_to_pay_the_amount_through_cheque": "string",
    "a_free_copy_of_mastering_the_interview": "string",
    "last_notable_activity": "string",
}

ID_COLUMNS = ("prospect_id", "lead_number")
TARGET_COLUMN = "converted"

# Maps alternative source column names to their canonical names.
COLUMN_ALIASES = {"totalvisits": "total_visits"}

SCORE_COLUMNS = ("asymmetrique_activity_score", "asymmetrique_profile_score")
NUMERIC_COLUMNS = (
    "total_visits",
    "total_time_spent_on_website",
    "page_views_per_visit",
    *SCORE_COLUMNS,
)

# Long-tailed counts, which are modelled as log(1 + x).
LOG_TRANSFORM_COLUMNS = ("total_visits", "page_views_per_visit")

# Yes/No columns and their two levels, encoded as 0 and 1.
BINARY_COLUMNS = (
    "do_not_email",
    "do_not_call",
    "search",
    "newspaper_article",
    "x_education_forums",
    "newspaper",
    "digital_advertisement",
    "through_recommendations",
    "a_free_copy_of_mastering_the_interview",
)
BINARY_LEVELS = ("No", "Yes")

# Ordinal columns and their levels in ascending order, starting at rank 0.
ORDINAL_LEVELS = {
    "lead_quality": (
        "Worst",
        "Low in Relevance",
        "Not Sure",
        "Might be",
        "High in Relevance",
    ),
    "asymmetrique_activity_index": ("03.Low", "02.Medium", "01.High"),
    "asymmetrique_profile_index": ("03.Low", "02.Medium", "01.High"),
}

# These columns are 'No' for every lead, so no model uses them.
CONSTANT_COLUMNS = (
    "magazine",
    "receive_more_updates_about_our_courses",
    "update_me_on_supply_chain_content",
    "get_updates_on_dm_content",
    "i_agree_to_pay_the_amount_through_cheque",
)

TEXT_FEATURES = tuple(
    c for c, dtype in LEAD_TYPES.items() if dtype == "string" and c not in ID_COLUMNS
)
NOMINAL_COLUMNS = tuple(
    c
    for c in TEXT_FEATURES
    if c not in (*BINARY_COLUMNS, *ORDINAL_LEVELS, *CONSTANT_COLUMNS)
)

# The default value of an unselected drop-down, and the levels for missing values and grouped rare levels.
PLACEHOLDER = "Select"
UNKNOWN = "Unknown"
OTHER = "Other"

# Model input schema for scoring.
INPUT_TYPES = {
    column: dtype for column, dtype in LEAD_TYPES.items() if column != TARGET_COLUMN
}

# Keys of an uploaded row, a landed CSV line and a warehouse record.
UPLOAD_KEY_TYPES = {"upload_id": "bigint", "row_no": "int"}
LINE_KEY_TYPES = {"file_id": "bigint", "line_no": "int"}
RECORD_KEY_TYPES = {"statement_id": "string", "page_no": "int", "record_no": "int"}
UPLOAD_KEY = tuple(UPLOAD_KEY_TYPES)
LINE_KEY = tuple(LINE_KEY_TYPES)
RECORD_KEY = tuple(RECORD_KEY_TYPES)

# The upload form omits these lead columns and adds some of its own.
UPLOAD_EXCLUDED_COLUMNS = ("magazine", "specialization")
UPLOAD_NUMERIC_COLUMNS = (*NUMERIC_COLUMNS, "quoted_fee", "callback_asked")
UPLOAD_TEXT_COLUMNS = tuple(
    c for c in TEXT_FEATURES if c not in UPLOAD_EXCLUDED_COLUMNS
)
UPLOAD_NOMINAL_COLUMNS = tuple(
    c for c in NOMINAL_COLUMNS if c not in UPLOAD_EXCLUDED_COLUMNS
)

UPLOAD_TYPES = {**UPLOAD_KEY_TYPES, "received_at": "timestamp_ntz", **INPUT_TYPES}
LINE_TYPES = {**LINE_KEY_TYPES, "line_text": "string"}
OUTCOME_TYPES = {
    "lead_number": "bigint",
    "converted": "string",
    "recorded_at": "timestamp_ntz",
}
SCORE_LOG_TYPES = {
    "lead_number": "bigint",
    "model_version": "string",
    "scored_at": "timestamp_ntz",
    "score": "double",
}


def to_ddl(types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{column}` {dtype}" for column, dtype in types.items())


@dataclass(frozen=True)
class ColumnRoles:
    """A model's feature columns, grouped by role. The defaults describe the lead table."""

    numeric: tuple[str, ...] = NUMERIC_COLUMNS
    logged: tuple[str, ...] = LOG_TRANSFORM_COLUMNS
    binary: tuple[str, ...] = BINARY_COLUMNS
    ordinal: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: dict(ORDINAL_LEVELS)
    )
    nominal: tuple[str, ...] = NOMINAL_COLUMNS

    @classmethod
    def from_json(cls, data: dict) -> ColumnRoles:
        ordinal = {column: tuple(levels) for column, levels in data["ordinal"].items()}
        columns_by_role = {
            role: tuple(columns) for role, columns in data.items() if role != "ordinal"
        }
        return cls(ordinal=ordinal, **columns_by_role)

    @property
    def ranked(self) -> dict[str, tuple[str, ...]]:
        """The binary and ordinal columns, mapped to their levels in encoding order."""
        return {**dict.fromkeys(self.binary, BINARY_LEVELS), **self.ordinal}

    @property
    def text(self) -> tuple[str, ...]:
        return (*self.binary, *self.ordinal, *self.nominal)

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.text)

    def role_of(self, column: str) -> str:
        roles = ("numeric", "binary", "ordinal", "nominal")
        return next(role for role in roles if column in getattr(self, role))


LEAD_ROLES = ColumnRoles()
