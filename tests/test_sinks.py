"""Result writers: named reports, one-row dicts and keyed upserts."""

from quarry.sources.sinks import merge_by_key, report_dict, save_result


def test_save_result_replaces_earlier_run(spark, scratch_dir):
    save_result(spark.createDataFrame([(1,), (2,)], "n int"), "report", scratch_dir)
    stored = save_result(spark.createDataFrame([(3,)], "n int"), "report", scratch_dir)
    assert [r.n for r in stored.collect()] == [3]
    assert report_dict(stored) == {"n": 3}


def test_merge_by_key_upserts(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    merge_by_key(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path, "k", buckets=4)
    merged = merge_by_key(spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int"),
                          path, "k", buckets=4)
    assert sorted((r.k, r.v) for r in merged.collect()) == [("a", 1), ("b", 20), ("c", 30)]
    again = merge_by_key(spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int"),
                         path, "k", buckets=4)
    assert again.count() == 3
