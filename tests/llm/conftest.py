import pytest

from meteolake.llm.common import with_library


@pytest.fixture(autouse=True)
def library_on_workers(spark):
    with_library(spark)
