import os
import random
from pathlib import Path

import pytest


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
