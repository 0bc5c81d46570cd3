from types import SimpleNamespace

import pytest

from kilocast import session


def test_checkpoints_and_outputs_use_shared_folder(spark):
    shared_folder = spark.conf.get(session.CHECKPOINT_SETTING)
    assert session.resolve_output_folder(spark).startswith(shared_folder)
    assert session.resolve_output_folder(spark) != session.resolve_output_folder(spark)
    assert session.materialize(spark.range(3)).count() == 3
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_cluster_never_falls_back_to_local_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(cluster_session)


def test_only_small_tables_are_broadcast(spark):
    df = spark.range(5)
    assert session.broadcast_if_small(df, max_rows=4) is df
    assert session.broadcast_if_small(df, max_rows=5).collect() == df.collect()


def test_task_count_scales_with_data_between_default_parallelism_and_shuffle_partitions(
    spark,
):
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", "5000")
    task_counts = [
        session.task_count(test_session.range(num_rows))
        for num_rows in (10, 2**27, 10**12)
    ]
    assert task_counts == [spark.sparkContext.defaultParallelism, 1024, 5000]
