import os
import tempfile

import pytest

from eventflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventflow-llm-tests-")
    session = build_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=scratch + "/checkpoints",
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, source]) tuples, with columns whose names may clash."""
    def build(*rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), 7, "x", 0, "y") for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, "
                                           "size int, shard string, slot int, `group` string")
    return build
