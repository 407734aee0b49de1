import os
from pathlib import Path

import pytest

from almoner.llm.tokens import Vocabulary
from tests.llm.corpora import LARGE_DATA_SETTINGS
from tests.support import settings


@pytest.fixture(params=["broadcast", "salted"])
def either_plan(request, spark):
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "salted" else {}):
        yield request.param


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file()
