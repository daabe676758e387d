import pytest

from switchcast.llm import skew


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force the large-input code paths on small data: disable broadcast joins and salt keys."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "CROWDED_FROM_ROWS", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
