import os
import tempfile
from pathlib import Path

import pytest

from traintrack.session import build_session


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    if name == "odd":
        return str(Path(root).parent / "odd") if not (Path(root) / "odd").exists() else str(Path(root) / "odd")
    return str(Path(root) / name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        "local[4]",
        shuffle_partitions=4,
        **{"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.driver.memory": "4g"},
    )
    yield session
    session.stop()
