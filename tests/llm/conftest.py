import pytest


@pytest.fixture
def tiny_partitions(settings):
    """Disable broadcast joins and shrink partitions so that AQE treats a few thousand rows of one key as skew."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 16)
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        settings(f"spark.sql.adaptive.{name}", "8k")
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "8k")
