"""Tying what was later recorded about a lead to its uploads and its scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadsmith.functions.labels import LABEL, strict_label, token_label, truncated_label
from leadsmith.functions.sql import aggregate, assign, quote_identifiers
from leadsmith.operators.joins import LookupTable, join_lookup
from leadsmith.operators.ordering import top_n_per_key
from leadsmith.schema import TARGET_COLUMN, UPLOAD_KEY


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per lead: how many entries it has, and the label and time of the latest. A sale wins a tie.

    ``outcomes`` may be a stream.
    """
    # Time and label are packed into one number, which keeps the aggregate in a fixed-width hash table.
    moment = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01 00:00:00', recorded_at)"
    )
    return aggregate(
        outcomes.where("lead_number IS NOT NULL"),
        ["lead_number"],
        "count(1) AS entry_count",
        f"int(max(2 * {moment} + {token_label(TARGET_COLUMN)}) % 2) AS label",
        "max(recorded_at) AS recorded_at",
    )


def attach_outcomes(uploads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``entry_count`` and ``label`` to every upload row. Without entries the label is null."""
    attached = join_lookup(
        uploads, get_latest_outcomes(outcomes).drop("recorded_at"), ["lead_number"]
    )
    return assign(attached, {"entry_count": "coalesce(entry_count, 0)"})


def get_labelled_uploads(uploads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The upload rows whose outcome is known, with that outcome as target."""
    return (
        attach_outcomes(uploads.drop(TARGET_COLUMN), outcomes)
        .where("label IS NOT NULL")
        .withColumnRenamed("label", TARGET_COLUMN)
    )


def get_holdout_cases(labelled: DataFrame, *trained_on: DataFrame) -> DataFrame:
    """Of `labelled_uploads` the first row of each lead that is in no training table, so that cases are independent."""
    cases = top_n_per_key(
        labelled, ["lead_number"], ", ".join(["received_at", *UPLOAD_KEY]), 1
    ).drop("rank_no")
    for table in trained_on:
        cases = cases.join(
            table.select("lead_number").distinct(), "lead_number", "left_anti"
        )
    return cases


def outcome_delays(uploads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """By days since a lead's first upload: the share of leads that have an outcome (Kaplan and Meier, 1958).

    A lead without one counts as waiting until the last day on which any of these leads arrived or got
    its first, so recent uploads do not drag the share down. An outcome from before the upload took 0 days.
    """

    def first_days(table: DataFrame, event: str) -> DataFrame:
        numbered = table.where("lead_number IS NOT NULL")
        return aggregate(
            numbered, ["lead_number"], f"to_date(min({event}_at)) AS {event}"
        )

    leads = first_days(uploads, "received").join(
        first_days(outcomes, "recorded"), "lead_number", "left"
    )
    # From here on the calendar bounds the rows.
    dates = aggregate(leads, ["received", "recorded"], "count(1) AS n")
    days = "greatest(datediff(coalesce(recorded, max(greatest(received, recorded)) OVER ()), received), 0)"
    ends = aggregate(
        assign(dates, {"days": days}),
        ["days"],
        "sum(n) AS n",
        "sum(IF(recorded IS NULL, 0, n)) AS recorded_count",
    )
    counted = ends.selectExpr(
        "days", "sum(n) OVER (ORDER BY days DESC) AS waiting_count", "recorded_count"
    )
    unrecorded = "exp(sum(ln(1 - recorded_count / waiting_count)) OVER (ORDER BY days))"
    return assign(
        counted,
        {"recorded_share": f"IF(recorded_count = waiting_count, 1D, 1 - {unrecorded})"},
    )


def build_label_lookup(leads: DataFrame, traits: Sequence[str] = ()) -> LookupTable:
    """Per lead number: 1 if any of its stored rows converted, and the greatest value of each of the ``traits``."""
    figures = (
        f"max({LABEL}) AS label",
        *(f"max({column}) AS {column}" for column in quote_identifiers(traits)),
    )
    labels = aggregate(
        leads.where("lead_number IS NOT NULL"), ["lead_number"], *figures
    )
    return LookupTable(labels, ["lead_number"])


def join_scores_to_labels(scores: DataFrame, labels: LookupTable) -> DataFrame:
    """The logged scores that lie from 0 to 1 and belong to a known lead, with that lead's label."""
    return labels.attach(
        scores.where("score BETWEEN 0 AND 1 AND lead_number IS NOT NULL"), "inner"
    )


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Each model version's last usable score of each lead, so that cases are independent. The higher wins a tie."""
    usable = scores.where("score BETWEEN 0 AND 1")
    return aggregate(
        usable,
        ["model_version", "lead_number"],
        "max(struct(scored_at, score)).score AS score",
    )


def compare_label_rules(outcomes: DataFrame) -> DataFrame:
    """How the loading, training and drift rules each read every spelling of the outcome."""
    spellings = aggregate(
        outcomes.selectExpr(f"{TARGET_COLUMN} AS raw_text"),
        ["raw_text"],
        "count(1) AS row_count",
    )
    rules = {
        "token_label": token_label,
        "strict_label": strict_label,
        "truncated_label": truncated_label,
    }
    read = assign(spellings, {name: rule("raw_text") for name, rule in rules.items()})
    return assign(
        read, {"agree": "token_label = strict_label AND strict_label = truncated_label"}
    )
