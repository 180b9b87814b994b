"""End-to-end pipeline tests on a synthetic corpus seeded with rows for each stage to filter out."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from leadsmith.llm.tables import save, scratch_tables
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, create_documents_df, junk, prose, write_tables

CLEAN_DOC_COUNT = 300


@pytest.fixture(scope="module")
def tables(spark) -> dict[str, pa.Table]:
    rng = random.Random(11)
    clean_texts = [prose(rng, rng.randrange(100, 900)) for _ in range(CLEAN_DOC_COUNT)]
    question = prose(rng, 40)
    original = max(clean_texts, key=len)
    variants = (f"{original} {word}" for word in prose(rng, 50).split())
    injected_docs = {
        1000: clean_texts[0].replace(". ", ".  "),
        2000: next(
            t
            for t in variants
            if 0
            < (brute_force.simhash(t) ^ brute_force.simhash(original)).bit_count()
            <= 4
        ),
        3000: f"{prose(rng, 200)} {question}",
    }
    low_quality_rows = [
        (500, None),
        (501, ""),
        *((doc_id, junk(rng, 200)) for doc_id in range(502, 600)),
    ]
    rows = [
        *enumerate(clean_texts),
        (1, clean_texts[1]),
        (None, prose(rng, 300)),
        *low_quality_rows,
        *injected_docs.items(),
    ]
    return {
        "documents": create_documents_df(spark, rows).toArrow(),
        "labels": pa.table(
            {
                "doc_id": [*range(CLEAN_DOC_COUNT), None, 502],
                "quality": [1] * (CLEAN_DOC_COUNT + 1) + [None],
            }
        ),
        "benchmark": pa.table({"item_id": [1], "text": [question]}),
    }


def test_each_stage_drops_only_expected_rows(spark, tables, tmp_path):
    data_dir = write_tables(tmp_path, **tables)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_rows = set(docs_df.collect())
    clean_ids = [None, *range(CLEAN_DOC_COUNT)]
    expected_by_stage = (
        [*clean_ids, 1, 1000, 2000, 3000],
        [*clean_ids, 2000, 3000],
        [*clean_ids, 3000],
        clean_ids,
    )
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = save(stage(spark, docs_df, data_dir))
        assert set(docs_df.collect()) <= input_rows and sort_rows(
            docs_df.select("doc_id")
        ) == sort_rows(zip(expected_ids))
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert sort_rows(packed_df.where("piece = 0").select("doc_id")) == sort_rows(
        zip(clean_ids)
    )


def test_empty_tables_pass_through_all_stages(spark, tables, tmp_path):
    data_dir = write_tables(
        tmp_path, **{name: table.slice(0, 0) for name, table in tables.items()}
    )
    assert corpus_pipeline.run_pipeline(spark, data_dir).collect() == []


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    original_conf = dict(spark.conf.getAll)
    with scratch_tables(spark) as scratch:
        path, *_ = scratch.save(spark.range(9).repartition(2)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in path
    assert (
        not Path(scratch.folder).exists() and dict(spark.conf.getAll) == original_conf
    )
