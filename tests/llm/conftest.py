from __future__ import annotations

import pandas as pd
import pytest

from leadsmith.llm.tables import save
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return corpora.make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return save(corpora.create_documents_df(spark, odd_rows))


@pytest.fixture(scope="session")
def no_documents(spark):
    return save(corpora.create_documents_df(spark, []))


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="session")
def sample_rows(sample_documents) -> list[tuple]:
    return list(zip(sample_documents.doc_id.tolist(), sample_documents.text))
