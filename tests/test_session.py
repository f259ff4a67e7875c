"""Session helpers: sizing from input volume and the shared working folder."""

from rsvpflow.session import run_dir, shared_dir, sizing_conf


def test_sizing_scales_with_input_and_cores():
    small = sizing_conf(1 << 30, 8)
    big = sizing_conf(100 << 40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(128 << 20)


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))
