import pytest

from tallyhouse.operators.hot_keys import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS_SETTING
from tests.support import settings


@pytest.fixture(
    params=[DEFAULT_MAX_GROUP_ROWS, 40], ids=["one window", "hot keys split"]
)
def either_plan(request, spark):
    """Run a test with the default hot-key threshold and a low one that splits larger groups."""
    with settings(spark, {MAX_GROUP_ROWS_SETTING: request.param}):
        yield
