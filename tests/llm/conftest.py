import pytest


@pytest.fixture
def without_broadcasts(configure):
    """Disable automatic broadcast joins so that small tables use shuffle joins, as large ones do."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
