import pytest
from tokenizers import Tokenizer

from haulcast.llm.queries import load_bpe_vocabulary
from tests.support import override_spark_conf


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def encode_whole():
    """Return a reference encoder that runs `tokenizers` on the full text and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(load_bpe_vocabulary().path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
