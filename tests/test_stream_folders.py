import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyrank.plans import integer_stream


@pytest.fixture()
def folders(spark, data_root, scratch):
    """The stream table as one file and, in order of its batches, as part files."""
    table = spark.read.parquet(f"{data_root}/sf0.001/int_stream.parquet")
    cuts = [-1, *(int(x) for x in table.approxQuantile("batch_id", [0.25, 0.5, 0.75], 0.0)), 10**9]
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        table.where((F.col("batch_id") > low) & (F.col("batch_id") <= high)).coalesce(1).write.mode("append").parquet(f"{scratch}/int_stream.parquet")
    return f"{data_root}/sf0.001", scratch


@pytest.mark.parametrize("job", ["stream_running_max", "stream_minute_window_max", "stream_dedup_running_stats"])
def test_part_files_give_the_rows_of_a_single_file(spark, folders, job):
    single, parts = (sorted(map(str, getattr(integer_stream, job)(spark, d).collect())) for d in folders)
    assert parts == single and parts


def test_bounded_epochs_give_the_same_rows(spark, folders):
    single = sorted(map(str, integer_stream.stream_running_max(spark, folders[0]).collect()))
    spark.conf.set(integer_stream.MAX_FILES_SETTING, "1")
    try:
        assert sorted(map(str, integer_stream.stream_running_max(spark, folders[1]).collect())) == single
    finally:
        spark.conf.unset(integer_stream.MAX_FILES_SETTING)


def test_missing_input_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        integer_stream.stream_minute_window_max(spark, f"{scratch}/nothing").collect()
