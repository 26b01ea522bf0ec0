import os
from pathlib import Path

import pytest

from leafline.llm.plans import get_piece_model
from tests.support.tables import Tables


@pytest.fixture(scope="session")
def model():
    return get_piece_model()


@pytest.fixture(scope="session")
def corpus(spark):
    return Tables(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
