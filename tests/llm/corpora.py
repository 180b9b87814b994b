"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from leadsmith.runtime import create_small_dataframe

SYLLABLES = {
    "north": ("ka", "lo", "mi", "ren", "tu", "sa", "vik", "ol", "ne", "ha"),
    "south": ("zé", "ço", "bra", "qui", "do", "ñu", "pé", "gua", "xi", "fô"),
    "east": ("да", "ми", "ро", "шу", "ле", "вич", "ко", "ты", "же", "ба"),
}
# Input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row_key",
    "key",
    "_key",
    "spans",
    "kept",
    "score",
    "start",
    "first",
    "words",
    "hit_words",
    "row",
    "count",
)


def prose(dice: random.Random, words: int, language: str = "north") -> str:
    """Generate sentences and paragraphs of synthetic words."""
    parts, is_sentence_start = [], True
    for _ in range(words):
        word = "".join(dice.choices(SYLLABLES[language], k=dice.randint(1, 4)))
        separator = dice.choices([" ", ", ", ". ", ".\n"], [84, 6, 8, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip()


def junk(dice: random.Random, words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, repetitive or a keyword list."""
    tokens = prose(dice, words).split()
    return dice.choice(
        [
            " ".join(f"{word.upper()}!!" for word in tokens),
            " ".join(word + dice.choice("#$%&") * 3 for word in tokens),
            " ".join(word for word in tokens[: words // 8] for _ in range(8)),
            " | ".join(tokens),
        ]
    )


def apply_random_edits(dice: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[dice.randrange(len(words))] = f"edit{dice.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build (id, text) pairs covering exact, near and partial duplicates, nulls, empty and very long texts, and repeated rows."""
    rng = random.Random(7)
    article = prose(rng, 900)
    passage = prose(rng, 70, "south")
    long_text = prose(rng, 180_000)
    texts = [
        *(
            prose(rng, rng.randrange(1, 120), language)
            for language in SYLLABLES
            for _ in range(8)
        ),
        *[article] * 20,
        *(
            apply_random_edits(rng, article, num_edits)
            for num_edits in (1, 1, 2, 3, 40)
        ),
        article.replace(" ", " \t\r\n"),
        article.upper(),
        f" {article}",
        *(f"{prose(rng, 30)} {passage} {prose(rng, 30, 'east')}" for _ in range(12)),
        f"{long_text} {passage}",
        "spam " * 500,
        "spam " * 30 + prose(rng, 20),
        "x" * 3000,
        *(
            None,
            None,
            "",
            " \n",
            "one",
            "no\u00a0break\u2003here",
            "\0 nul",
            "😀 " * 40,
            "12345 ?!",
        ),
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    duplicate_row = (2000, prose(rng, 100))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, article),
        (None, prose(rng, 90)),
        (None, None),
        (2**62, passage),
    ]


def create_documents_df(spark, rows: list[tuple]):
    """Create a three-partition DataFrame from (id, text) pairs, with the `CONFLICTING_COLUMNS` added."""
    conflicting_exprs = (f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        create_small_dataframe(spark, rows, "doc_id long, text string")
        .selectExpr("*", *conflicting_exprs)
        .repartition(3)
    )


def write_tables(output_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/documents.parquet')"
        )
        return sort_rows(connection.sql(sql).fetchall())


def sort_rows(rows) -> list[tuple]:
    """Return the rows of an iterable or DataFrame as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
