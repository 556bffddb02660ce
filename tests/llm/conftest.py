import pytest

from airshed.session import using_settings

pytest.register_assert_rewrite("tests.llm.made_up")


@pytest.fixture
def scattered(spark):
    """Force large-data code paths: no auto-broadcast, no partition coalescing, tiny Arrow batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with using_settings(spark, settings):
        yield
