import pytest

from topicmill.operators.bounds import BROADCAST_SETTING


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable broadcasts to exercise the code paths for tables above the broadcast threshold."""
    configure(BROADCAST_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
