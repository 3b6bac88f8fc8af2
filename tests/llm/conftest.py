import pytest
from tokenizers import Tokenizer

from fleetring.llm.plans import TOKENIZER_FILE
from fleetring.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import SCHEMA, make_edge_case_rows


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory that writes rows to three Parquet files and reads them back as a DataFrame."""

    def make_parquet_df(rows, schema=SCHEMA):
        path = str(tmp_path_factory.mktemp("corpus") / "rows")
        spark.createDataFrame(rows, schema).coalesce(3).write.parquet(path)
        return spark.read.parquet(path)

    return make_parquet_df


@pytest.fixture(scope="session")
def odd_docs(table):
    return table(make_edge_case_rows())


@pytest.fixture(scope="session")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
