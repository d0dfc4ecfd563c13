"""A warehouse whose tables the session's catalog doesn't know."""

import tempfile
import uuid

import pytest

from strata.sources import tables
from strata.sources.tables import Warehouse


def rows(spark, month, n):
    return spark.createDataFrame([(month, i, 1.5) for i in range(n)], "_partition_month string, id int, v double")


@pytest.mark.parametrize("noted", [True, False])
def test_appends_of_two_sessions_add_up(spark, noted):
    """Dropping the namespace leaves the files, as a new session with its own catalog finds them."""
    root = tempfile.mkdtemp(prefix="wh-")
    if not noted:
        rows(spark, "2023-05", 3).write.partitionBy("_partition_month").parquet(f"{root}/t")
    first, second = (Warehouse(root=root, namespace=f"s_{uuid.uuid4().hex[:8]}") for _ in range(2))
    if noted:
        tables.append(spark, first, "t", rows(spark, "2023-05", 3), sort_by=["id"])
    tables.append(spark, second, "t", rows(spark, "2023-05", 2).unionByName(rows(spark, "2023-06", 1)))
    found = tables.read_table(spark, Warehouse(root=root, namespace=f"s_{uuid.uuid4().hex[:8]}"), "t")
    assert {r[0]: r[1] for r in found.groupBy("_partition_month").count().collect()} == {"2023-05": 5, "2023-06": 1}
    if noted:
        assert found.columns == ["_partition_month", "id", "v"]
        assert tables.layout_of(spark, second, "t")["sort_by"] == ["id"]
