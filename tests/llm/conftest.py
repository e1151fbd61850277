import os
from pathlib import Path

import pytest


@pytest.fixture(scope="package")
def spark(spark):
    """Return a session with auto-broadcast off and few shuffle partitions, as these operators run many small stages."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def tokenizers():
    return Path(os.environ["TOKENIZER_DIR"])
