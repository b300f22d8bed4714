import pytest

from marketbars.llm import corpus
from marketbars.sources.workspace import session_setting


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
