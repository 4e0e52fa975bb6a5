"""Replaying the lookup log under several snapshot lifetimes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.operators.lookups import host_answers, requests
from fleetbook.operators.skew import running_max, split_hot_join
from fleetbook.session import checkpoint_dir

_EARLIER = (Window.unboundedPreceding, -1)


def _hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def _within_hour(frame: tuple[int, int], backwards: bool = False):
    """A frame of instants; backwards, what is earlier in it is later in time, so that Spark keeps a running value."""
    micros = F.unix_micros("at")
    return Window.partitionBy("hour").orderBy(-micros if backwards else micros).rangeBetween(*frame)


def _other_hours(hours: DataFrame, **values: Column) -> DataFrame:
    """What earlier or later hours come to; ``hours`` has one row per hour of the log, so it is broadcast."""
    return F.broadcast(hours.select("hour", *[value.alias(name) for name, value in values.items()]))


def _instants(lookups: DataFrame, maps: DataFrame) -> DataFrame:
    """Requests counted per instant: all, missed ones and those before the first missed one.

    ``last_miss`` and ``next_miss`` are the nearest earlier and later instants with a missed request.
    The requests are dealt by hour once, which serves all steps after that.
    """
    known = host_answers(maps).select("target", "found")
    asked = split_hot_join(requests(lookups).select("request_id", "requested_at", "kind", "target"), known, "target", counted=lookups)
    dealt = (asked.where(F.col("requested_at").isNotNull())
             .select(_hour("requested_at").alias("hour"), F.col("requested_at").alias("at"), "request_id",
                     ((F.col("kind") == "host") & F.col("found").isNull()).alias("missed")).repartition("hour"))
    first = F.min(F.when(F.col("missed"), F.col("request_id"))).over(Window.partitionBy("hour", "at"))
    counts = (dealt.withColumn("first", first).groupBy("hour", "at")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("missed").alias("n_missed"),
                   F.count_if(F.col("first").isNull() | (F.col("request_id") < F.col("first"))).alias("n_before"))
              .withColumn("miss", F.when(F.col("n_missed") > 0, F.col("at"))))
    near = (counts.withColumn("_last", F.max("miss").over(_within_hour(_EARLIER)))
            .withColumn("_next", F.min("miss").over(_within_hour(_EARLIER, backwards=True))).checkpoint(eager=True))
    hours = near.groupBy("hour").agg(F.min("miss").alias("low"), F.max("miss").alias("top"))
    around = _other_hours(hours, before=F.max("top").over(Window.orderBy("hour").rowsBetween(*_EARLIER)),
                          after=F.min("low").over(Window.orderBy(F.desc("hour")).rowsBetween(*_EARLIER)))
    return (near.join(around, "hour")
            .select("hour", "at", "n", "n_missed", "n_before", F.coalesce("_last", "before").alias("last_miss"),
                    F.coalesce("_next", "after").alias("next_miss")))


def _next_expiry(steps: DataFrame) -> DataFrame:
    """(max_age, at, next): when a snapshot built at an instant is found expired, unless a miss replaces it before.

    The first request at or after the expiry is the latest one on a reversed time axis. Only instants
    without a miss for a whole lifetime after them, or before them, can be the two ends of such a span.
    """
    micros, age = F.unix_micros("at"), F.col("max_age") * 1_000_000
    lasting = F.col("next_miss").isNull() | (F.unix_micros("next_miss") >= micros + age)
    quiet = F.col("last_miss").isNull() | (F.unix_micros("last_miss") <= micros - age)
    seen = steps.where(quiet).select("max_age", F.timestamp_micros(-micros).alias("back"),
                                     F.struct((-micros).alias("order"), "at", "last_miss").alias("seen"))
    built = steps.where(lasting).select("max_age", "at", F.timestamp_micros(-micros - age).alias("back"))
    found = running_max(seen.unionByName(built, allowMissingColumns=True), "max_age", "back", F.col("seen"))
    return (found.where(F.col("at").isNotNull() & F.col("latest").isNotNull())
            .where(F.col("latest.last_miss").isNull() | (F.col("latest.last_miss") <= F.col("at")))
            .select("max_age", "at", F.col("latest.at").alias("next")).checkpoint(eager=True))


def _rebuilds(starts: DataFrame, following: DataFrame) -> DataFrame:
    """All instants reached from the starts; each round doubles the length of the jumps."""
    reached, jumps = starts.checkpoint(eager=True), following
    size = reached.count()
    while True:
        ahead = reached.join(jumps, ["max_age", "at"]).select("max_age", F.col("next").alias("at"))
        reached = reached.unionByName(ahead).distinct().checkpoint(eager=True)
        grown = reached.count()
        if grown == size:
            return reached
        size = grown
        jumps = (jumps.withColumnRenamed("next", "via")
                 .join(jumps.withColumnRenamed("at", "via"), ["max_age", "via"])
                 .select("max_age", "at", "next").checkpoint(eager=True))


def _ages(instants: DataFrame, expired: DataFrame, lifetimes: list[int]) -> DataFrame:
    """Per lifetime, how often a snapshot had expired, and the mean and greatest age of those that had not.

    A snapshot is built where one had expired and at each miss. All lifetimes are worked out on the
    same row of an instant, so the log is dealt by hour once and not once for each of them.
    """
    marks = expired.select(_hour("at").alias("hour"), "at",
                           *[F.when(F.col("max_age") == a, F.col("at")).alias(f"e{a}") for a in lifetimes])
    hours = (instants.select("hour").distinct().join(
        marks.groupBy("hour").agg(*[F.max(f"e{a}").alias(f"e{a}") for a in lifetimes]), "hour", "left"))
    carried = _other_hours(hours, **{f"c{a}": F.max(f"e{a}").over(Window.orderBy("hour").rowsBetween(*_EARLIER)) for a in lifetimes})
    rows = instants.drop("next_miss").unionByName(marks, allowMissingColumns=True)
    placed = rows.select("*", *[F.max(f"e{a}").over(_within_hour(_EARLIER)).alias(f"b{a}") for a in lifetimes],
                         *[F.max(f"e{a}").over(_within_hour((0, 0))).alias(f"x{a}") for a in lifetimes])
    aged = placed.where(F.col("n").isNotNull()).join(carried, "hour")

    def stats(a: int) -> Column:
        built = F.greatest("last_miss", f"b{a}", f"c{a}")
        age = F.when(F.col(f"x{a}").isNull() & (F.col("n_before") > 0), F.unix_micros("at") - F.unix_micros(built))
        return F.struct(
            F.lit(a).cast("bigint").alias("max_age"), F.count(f"x{a}").alias("n_expired"),
            (F.coalesce(F.sum((age * F.col("n_before")).cast("double")), F.lit(0)) / F.sum("n") / 1_000_000).alias("mean_age_s"),
            (F.coalesce(F.max(age), F.lit(0)) / 1_000_000).alias("top_age_s"))

    return aged.agg(F.array(*[stats(a) for a in lifetimes]).alias("stats")).select(F.inline("stats"))


def simulate_refresh_windows(lookups: DataFrame, maps: DataFrame, lifetimes: list[int]) -> DataFrame:
    """Rebuilds and snapshot ages that each lifetime in seconds would have given.

    A snapshot is rebuilt when a request finds it expired, and at each missed host request.
    With a lifetime of 0 every request rebuilds it. An empty log has no ages.
    """
    spark = lookups.sparkSession
    checkpoint_dir(spark)
    instants = _instants(lookups, maps)
    total = instants.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("n_missed"), F.lit(0)).alias("n_missed"),
                         F.min("at").alias("first")).first()
    ages = spark.createDataFrame([(a,) for a in lifetimes], "max_age BIGINT")
    lasting = sorted({a for a in lifetimes if a > 0})
    if total.n and lasting:
        steps = instants.withColumn("max_age", F.explode(F.array(*[F.lit(a).cast("bigint") for a in lasting])))
        following = _next_expiry(steps)
        opening = F.col("at") == F.lit(total.first)
        starts = steps.where(opening | (F.col("n_missed") > 0)).select("max_age", "at").join(following, ["max_age", "at"], "left_semi")
        expired = (_rebuilds(starts, following).join(following, ["max_age", "at"]).select("max_age", F.col("next").alias("at"))
                   .unionByName(steps.where(opening).select("max_age", "at")).distinct().checkpoint(eager=True))
        stats = _ages(instants, expired, lasting)
    else:
        stats = spark.createDataFrame([], "max_age BIGINT, n_expired BIGINT, mean_age_s DOUBLE, top_age_s DOUBLE")
    no_age = F.lit(0.0 if total.n else None).cast("double")
    return (ages.join(stats, "max_age", "left")
            .select("max_age", F.coalesce("n_expired", F.lit(total.n)).cast("bigint").alias("n_expired"),
                    F.lit(total.n_missed).cast("bigint").alias("n_missed"),
                    F.coalesce("mean_age_s", no_age).alias("mean_age_s"), F.coalesce("top_age_s", no_age).alias("top_age_s")))
