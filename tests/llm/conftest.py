import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    CLASHING_COLUMNS,
    NO_BROADCAST,
    create_documents_df,
    make_edge_case_rows,
)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Edge-case documents with extra columns that collide with the operators' internal names."""
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, lit("extra"))
    return create_documents_df(spark, make_edge_case_rows()).withColumns(extra_columns)


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so lookups use the same join strategy as on a large corpus."""
    for name, value in NO_BROADCAST.items():
        spark.conf.set(name, value)
    yield
    for name in NO_BROADCAST:
        spark.conf.unset(name)
