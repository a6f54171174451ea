import pytest
from pyspark.sql import DataFrameWriter

from curbline import scratch


@pytest.fixture
def cluster_folder(spark, tmp_path, monkeypatch):
    """Simulate a multi-node Spark session and return its scratch directory."""
    monkeypatch.setattr(scratch, "runs_on_one_machine", lambda _: False)
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.curbline.neverSet")
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: str(tmp_path / "scratch")
    )
    return tmp_path / "scratch"


def test_shared_directory_is_probed_once_and_left_empty(
    spark, cluster_folder, monkeypatch
):
    assert scratch.get_shared_root(spark) == str(cluster_folder)
    assert list(cluster_folder.iterdir()) == []
    monkeypatch.delattr(DataFrameWriter, "parquet")
    assert scratch.get_shared_root(spark) == str(cluster_folder)


def test_rejects_node_local_directory(spark, cluster_folder, monkeypatch):
    write_parquet = DataFrameWriter.parquet
    local_dir = str(cluster_folder.with_name("own disk"))
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda writer, _: write_parquet(writer, local_dir)
    )
    with pytest.raises(ValueError, match="do not share"):
        scratch.spill(spark.range(10))


def test_cluster_requires_configured_scratch_directory(
    spark, cluster_folder, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="all executors can reach"):
        scratch.get_shared_root(spark)
