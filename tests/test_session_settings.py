from pyspark.sql import functions as F

from saldo.constants import QUARTER
from saldo.session import LEDGER_CONF, apply_ledger_conf


def test_a_task_can_write_a_quarter_without_sorting_its_rows_by_day():
    assert int(LEDGER_CONF["spark.sql.maxConcurrentOutputFileWriters"]) > (QUARTER[1] - QUARTER[0]).days + 1


def test_a_task_reads_a_part_of_a_large_file_that_does_not_grow_with_it(spark, tmp_path):
    apply_ledger_conf(spark)
    path = str(tmp_path / "rows")
    # Random numbers take 8 bytes each, so this one file has 40 MB.
    spark.range(0, 5_000_000, 1, 1).select(F.xxhash64("id").alias("n")).write.option("parquet.block.size", 4 << 20).parquet(path)
    # As on one core: more cores would split the file anyway.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
