import pytest

from homefeed.operators import joins as join_helpers

_AUTOMATIC_BROADCASTS = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that every join shuffles, as it would with two large inputs."""
    monkeypatch.setattr(join_helpers, "is_small", lambda *_: False)
    spark.conf.set(_AUTOMATIC_BROADCASTS, "-1")
    yield
    spark.conf.unset(_AUTOMATIC_BROADCASTS)


@pytest.fixture(params=["broadcast", "shuffled"])
def joins(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")
