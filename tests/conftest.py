from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from tabwright.session import build_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root: Path) -> str:
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session = build_session("local[4]", 4, "tabwright-tests", {"tabwright.store.dir": str(scratch / "store")})
    session.conf.set("tabwright.store.dir", str(scratch / "store"))
    session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path_factory) -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
