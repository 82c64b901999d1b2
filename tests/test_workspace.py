from ledgerlake.plans import workspace


def test_run_folders_are_new_and_under_the_shared_root(spark, scratch):
    previous = spark.conf.get("ledgerlake.output.dir", None)
    spark.conf.set("ledgerlake.output.dir", scratch)
    try:
        a = workspace.run_folder(spark, "job")
        b = workspace.run_folder(spark, "job")
        assert a != b and a.startswith(scratch) and b.startswith(scratch)
    finally:
        if previous is None:
            spark.conf.unset("ledgerlake.output.dir")
        else:
            spark.conf.set("ledgerlake.output.dir", previous)


def test_checkpoint_folder_is_kept_when_set(spark):
    before = spark.sparkContext.getCheckpointDir()
    workspace.ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() == before
