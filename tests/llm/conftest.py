import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from samplelink.llm import cluster
from samplelink.llm.tokenizing import DEFAULT_TOKENIZER_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference function that encodes a whole text directly with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_broadcasts(monkeypatch, settings):
    """Disable broadcast joins to exercise the join strategies used for large tables."""
    monkeypatch.setattr(cluster, "MAX_BROADCAST_ROWS", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
