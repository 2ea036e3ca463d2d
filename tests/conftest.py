import pytest

from donorscope.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("spark-work")
    session = build_session("local[8]", 8, "donorscope-tests",
                            extra={"spark.checkpoint.dir": str(work / "checkpoints"),
                                   "spark.sql.warehouse.dir": str(work / "warehouse")})
    yield session
    session.stop()
