"""Hot-key spreading: the join result is unchanged and a dominant key reaches several tasks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cadenza.operators.skew import hot_keys, spread_hot_keys


def test_spread_join_equals_plain_join(spark):
    # Made-up rows: key 'hot' holds most of the big side, some keys are null.
    big = spark.createDataFrame(
        [("hot", i % 5, i) for i in range(2000)] + [("a", 1, 1), ("a", 1, 1), (None, 1, 2), ("b", None, 3), ("zz", 9, 4)],
        "k string, j int, v int",
    )
    small = spark.createDataFrame([("hot", 1, "x"), ("hot", 1, "y"), ("hot", 2, "z"), ("a", 1, "w"), (None, 1, "n")], "k2 string, j2 int, w string")
    cond = (F.col("k") == F.col("k2")) & (F.col("j") == F.col("j2"))
    for how in ("left", "inner"):
        plain = Counter(map(tuple, big.join(small, cond, how).collect()))
        spread = spread_hot_keys(big, small, [F.col("k"), F.col("j")], [F.col("k2"), F.col("j2")], cond, how, partitions=8)
        assert Counter(map(tuple, spread.collect())) == plain


def test_hot_key_reaches_several_tasks(spark):
    big = spark.createDataFrame([("hot", i) for i in range(4000)] + [(f"k{i}", i) for i in range(400)], "k string, v int")
    hot = {r._k0: r._salts for r in hot_keys(big, [F.col("k")], 8).collect()}
    assert set(hot) == {"hot"} and hot["hot"] == 8
    small = spark.createDataFrame([("hot", "x")], "k2 string, w string")
    # A shuffle join, without coalescing, shows where the rows of the hot key are joined.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = spread_hot_keys(big, small, [F.col("k")], [F.col("k2")], F.col("k") == F.col("k2"), "inner", partitions=8)
        parts = out.select(F.spark_partition_id().alias("p")).distinct().count()
        assert out.count() == 4000 and parts > 1
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_salted_and_broadcast_matches_agree(spark, small_dir, monkeypatch):
    import cadenza.operators.match as match
    from cadenza.jobs.warehouse import staging_events, staging_songs
    from cadenza.plans import star

    ev, ss = staging_events(spark, small_dir), staging_songs(spark, small_dir)
    broadcast = Counter(map(tuple, star.songplays_without_id(ev, ss).collect()))
    monkeypatch.setattr(match, "CATALOG_BROADCAST_MAX_ROWS", 10)
    salted_plan = star.songplays_without_id(ev, ss)
    assert "BroadcastHashJoin" in salted_plan._jdf.queryExecution().executedPlan().toString()
    assert Counter(map(tuple, salted_plan.collect())) == broadcast


def test_marked_user_joins_agree_when_salted(spark, small_dir, monkeypatch):
    import cadenza.plans.activity as activity
    from cadenza.sources import raw

    log = raw.listen_log(spark, small_dir)
    expected = (Counter(map(tuple, activity.upgrade_conversions(log).collect())),
                Counter(map(tuple, activity.churned_users(log).collect())))
    monkeypatch.setattr(activity, "MARKS_BROADCAST_MAX_ROWS", 1)
    salted = (Counter(map(tuple, activity.upgrade_conversions(log).collect())),
              Counter(map(tuple, activity.churned_users(log).collect())))
    assert salted == expected and sum(expected[0].values()) > 0


def test_a_very_active_user_is_published_in_several_files(spark):
    from cadenza.plans.layout import publish_star
    from cadenza.schemas import SONGPLAYS
    from cadenza.session import new_folder

    start = F.expr("TIMESTAMP_NTZ'2020-01-01 00:00:00'") + F.col("id") * F.expr("INTERVAL '1' SECOND")
    user = F.when(F.col("id") % 4 < 3, "busy").otherwise(F.concat(F.lit("u"), F.col("id") % 50))
    known = {"songplay_id": F.col("id"), "start_time": start, "user_id": user}
    plays = spark.range(20_000).select(*[known.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in SONGPLAYS.schema])
    root = new_folder(spark, "layout")
    name = "busy_" + root.rsplit("-", 1)[-1]
    publish_star(spark, {"songplays": plays}, root, name, buckets=8)
    busy = spark.table(f"`{name}`.songplays").where("user_id = 'busy'")
    files = busy.groupBy(F.input_file_name()).agg(F.min("start_time").alias("a"), F.max("start_time").alias("b")).orderBy("a").collect()
    assert len(files) > 3 and busy.count() == 15_000
    assert all(x.b < y.a for x, y in zip(files, files[1:]))
