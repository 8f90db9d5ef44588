"""Tests for partition sizing and cleanup of intermediate tables."""

from pathlib import Path

from pyspark.sql import functions as F

from tallyhouse.analytics.learners import learner_rfm_scores
from tallyhouse.sources.scratch import coalesce_by_input_size


def test_partition_count_scales_with_input_size(spark, tmp_path):
    min_partitions = 2 * spark.sparkContext.defaultParallelism
    spark.range(50_000).select(F.xxhash64("id").alias("key")).write.parquet(
        str(tmp_path / "keys")
    )
    input_bytes = sum(
        part_file.stat().st_size for part_file in tmp_path.glob("keys/*.parquet")
    )
    shuffled = spark.read.parquet(str(tmp_path / "keys")).repartition(
        5 * min_partitions, "key"
    )

    def count_partitions(bytes_per_task: int) -> int:
        return coalesce_by_input_size(shuffled, bytes_per_task).rdd.getNumPartitions()

    assert [
        count_partitions(input_bytes),
        count_partitions(input_bytes // (3 * min_partitions)),
        count_partitions(1),
    ] == [min_partitions, 3 * min_partitions, 5 * min_partitions]


def test_partition_count_is_unchanged_when_input_size_is_unknown(spark):
    num_partitions = 5 * spark.sparkContext.defaultParallelism
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)], num_partitions), "key int"
    )
    assert (
        coalesce_by_input_size(unknown_size_df).rdd.getNumPartitions() == num_partitions
    )


def test_rfm_scoring_retains_only_scratch_table_backing_its_result(spark, messy):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("tallyhouse-*"))
    scores = learner_rfm_scores(spark, messy)
    (retained_dir,) = set(checkpoint_dir.glob("tallyhouse-*")) - existing_paths
    assert scores.count() > 0 and all(
        retained_dir.name in file for file in scores.inputFiles()
    )
