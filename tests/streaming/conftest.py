import pytest

from tests.streaming.feed import Feed


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "landing")
