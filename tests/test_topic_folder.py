"""A topic export is streamed alike from one file and from a folder with the same name."""

from pyspark.sql import functions as F

from towerflow.plans import stream_queries as S


def test_folder_export_streams_like_a_file(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{source}/device_messages.parquet").repartition(3).write.parquet(str(tmp_path / "device_messages.parquet"))
    spark.read.parquet(f"{source}/user_metadata.parquet").write.parquet(str(tmp_path / "user_metadata.parquet"))

    def rows(root):
        archived = S.archive_events(spark, root)
        return sorted(archived.select(F.to_json(F.struct(*archived.columns), {"ignoreNullFields": "false"})).toPandas().iloc[:, 0])

    found = rows(str(tmp_path))
    assert found and found == rows(source)
