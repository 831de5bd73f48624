import pytest

from starmart.session import setting_held


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Use three shuffle partitions to limit Python task overhead while still spreading rows across partitions."""
    with setting_held(spark, "spark.sql.shuffle.partitions", "3"):
        yield
