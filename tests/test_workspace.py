from tripflow.workspace import new_folder, work_root


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    configured = spark.sparkContext.getCheckpointDir()
    assert configured and root == configured.rstrip("/")
    a, b = new_folder(spark, "x"), new_folder(spark, "x")
    assert a != b and a.startswith(root + "/tripflow/x-")
