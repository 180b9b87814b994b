"""Detect licence statements and licence texts in documents using the Dice coefficient over word bigrams."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadsmith.llm.licence_templates import TEMPLATES
from leadsmith.llm.tables import select_id_and_text
from leadsmith.llm.texts import (
    LOWERCASE_PUNCTUATION_SPLIT_TABLE,
    Batches,
    ngram_hashes,
    offsets_to_row_indices,
    find_run_starts,
    slice_batches,
    split_words,
)

_MATCH_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "stop": pa.int32(),
        "licence": pa.string(),
        "dice": pa.float64(),
    }
)
_MATCH_ARRAY_TYPE = (
    "array<struct<start: int, stop: int, licence: string, dice: double>>"
)
# The no-break space, the copyright sign, and typographic spaces, dashes and quotes.
_TYPOGRAPHY_PATTERN = r"[\x{A0}\x{A9}\x{2000}-\x{206F}]"
_REQUIRED_PHRASE_PATTERN = re.compile(r"\[\[(.*?)]]", re.DOTALL)


class LicenceMatch(NamedTuple):
    start: int
    stop: int
    licence: str
    dice: float


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word bigram's hash, row and position, ignoring case, punctuation and licence/license spelling."""
    normalised = pc.ascii_lower(
        pc.replace_substring_regex(texts, _TYPOGRAPHY_PATTERN, " ")
    )
    words = split_words(
        pc.replace_substring(normalised, "licenc", "licens"),
        LOWERCASE_PUNCTUATION_SPLIT_TABLE,
    )
    row_indices = offsets_to_row_indices(words.bounds)
    starts = np.flatnonzero(row_indices[1:] == row_indices[:-1])
    return (
        ngram_hashes(words.hashes(), 2)[starts],
        row_indices[starts],
        starts - words.bounds[row_indices[starts]],
    )


def _build_bigram_sets(texts: list[str]) -> list[frozenset]:
    hashes, row_indices, _ = _hash_bigrams(pa.array(texts, pa.string()))
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    return [frozenset(hashes[start:stop].tolist()) for start, stop in pairwise(offsets)]


class TemplateIndex:
    """An index of template bigram sets, sorted by size, with the ``required`` bigrams for each template."""

    def __init__(self, templates: Iterable[tuple[str, str]], threshold: float):
        templates = [(licence, text) for licence, text in templates if licence and text]
        bigram_sets = _build_bigram_sets([text for _, text in templates])
        required_sets = _build_bigram_sets(
            [
                match[1] if (match := _REQUIRED_PHRASE_PATTERN.search(text)) else ""
                for _, text in templates
            ]
        )
        non_empty = (
            (bigrams, licence)
            for bigrams, (licence, _) in zip(bigram_sets, templates)
            if bigrams
        )
        self.sets = sorted(non_empty, key=lambda entry: len(entry[0]))
        self.required = dict(zip(bigram_sets, required_sets))
        self.sizes = [len(bigrams) for bigrams, _ in self.sets]
        self.known = np.fromiter(frozenset().union(*bigram_sets), np.uint64)
        self.threshold = threshold
        self.least_share = threshold / (2 - threshold) - 1e-9

    def candidates(self, query_bigrams: set[int]) -> list[tuple[frozenset, str]]:
        """Return the templates that could match a passage containing only ``query_bigrams``.

        To reach the threshold, the overlap must cover at least a ``least_share`` fraction of each set.
        This allows templates to be pruned by size before comparing any bigrams.
        """
        size_filtered = self.sets[
            : bisect_right(self.sizes, len(query_bigrams) / self.least_share)
        ]
        phrase_filtered = [
            (bigrams, licence)
            for bigrams, licence in size_filtered
            if self.required[bigrams] <= query_bigrams
        ]
        return [
            (bigrams, licence)
            for bigrams, licence in phrase_filtered
            if len(bigrams & query_bigrams) >= self.least_share * len(bigrams)
        ]

    def _passages(
        self, bigrams: list[int], start: int, template: frozenset, licence: str
    ) -> Iterator[tuple]:
        """Yield (score, match) for passages from ``start`` that reach the threshold, stopping once too long to match.

        The score is dominated by similarity, but a full licence text still outranks a statement within it.
        """
        shared, unmatched = set(), set()
        for last in range(
            start,
            min(start + 2 * math.ceil(len(template) / self.least_share), len(bigrams)),
        ):
            if bigrams[last] in template:
                shared.add(bigrams[last])
                dice = 2 * len(shared) / (len(shared) + len(unmatched) + len(template))
                if dice >= self.threshold and self.required[template] <= shared:
                    yield (dice**8 * len(shared), last - start), LicenceMatch(
                        start, last + 2, licence, dice
                    )
            else:
                unmatched.add(bigrams[last])
                if len(template) + len(unmatched) > len(template) / self.least_share:
                    return

    def matches(self, span: np.ndarray, query_bigrams: set[int]) -> list[LicenceMatch]:
        """Return the best non-overlapping matches in ``span``. ``query_bigrams`` are its bigrams found in any template."""
        candidates = self.candidates(query_bigrams)
        bigrams = span.tolist() if candidates else []
        # Adding a template bigram never lowers the score, so only start at the beginning of a run of them.
        scored_matches = [
            scored_match
            for template, licence in candidates
            for start, bigram in enumerate(bigrams)
            if bigram in template and not (start and bigrams[start - 1] in template)
            for scored_match in self._passages(bigrams, start, template, licence)
        ]
        selected = []
        covered = np.zeros(len(bigrams) + 1, bool)
        for _, match in sorted(
            scored_matches, key=lambda scored_match: scored_match[0], reverse=True
        ):
            if not covered[match.start : match.stop].any():
                covered[match.start : match.stop] = True
                selected.append(match)
        return sorted(selected)


def _scan_batches(templates: TemplateIndex, batches: Batches) -> Batches:
    min_hits = min(templates.sizes, default=1) * templates.least_share
    for batch in slice_batches(batches):
        bigrams, row_indices, positions = _hash_bigrams(batch["text"])
        is_known = pc.is_in(bigrams, pa.array(templates.known)).to_numpy(
            zero_copy_only=False
        )
        hits = np.flatnonzero(is_known)
        run_starts = find_run_starts(row_indices[hits])
        counts = np.diff(run_starts, append=len(hits))
        matches_by_row = [[] for _ in range(len(batch))]
        for run_start, count in zip(
            run_starts[counts >= min_hits].tolist(), counts[counts >= min_hits].tolist()
        ):
            row_hits = hits[run_start : run_start + count]
            first_hit = row_hits[0]
            offset = int(positions[row_hits[0]])
            for match in templates.matches(
                bigrams[first_hit : row_hits[-1] + 1], set(bigrams[row_hits].tolist())
            ):
                matches_by_row[row_indices[first_hit]].append(
                    match._replace(start=match.start + offset, stop=match.stop + offset)
                )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "matches": pa.array(matches_by_row, pa.list_(_MATCH_ARROW_TYPE)),
            }
        )


def scan_licences(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find the passages of each text whose Dice coefficient with a template is at least ``threshold``.

    ``templates`` are (licence, template text) pairs. Statements for different licences often differ
    only in the licence name, so a template may mark one required phrase ``[[like this]]``, whose
    bigrams must all appear in the passage. A passage may cover all or any part of a text.

    Returns one row per input row with ``doc_id``, ``matches`` in text order (word positions ``start``
    and ``stop``, ``licence``, ``dice``), and the ``licence`` and ``dice`` of the most similar match.
    Ties are broken by longest match, then alphabetically.

    Null, empty and unlicensed texts have no matches, a null ``licence`` and a ``dice`` of 0. Texts are
    never truncated. Null and duplicate ids are passed through. Other columns are ignored, and empty
    input returns no rows.
    """
    texts_df = select_id_and_text(documents).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )
    matches_df = texts_df.mapInArrow(
        partial(_scan_batches, TemplateIndex(templates, threshold)),
        f"doc_id long, matches {_MATCH_ARRAY_TYPE}",
    )
    best_match_expr = "array_min(transform(matches, m -> struct(-m.dice, m.start - m.stop, m.licence AS licence)))"
    dice_expr = "coalesce(array_max(matches.dice), 0) AS dice"
    return matches_df.selectExpr(
        "doc_id", f"{best_match_expr}.licence AS licence", dice_expr, "matches"
    )
