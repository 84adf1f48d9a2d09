"""The at-least-once observation feed: copies, revisions and late rows.

A record may be delivered more than once with the same ``record_id`` and
identical content, and a (site, day, parameter) may be revised by later
records.  Every operator here is an aggregation that combines partially before
its shuffle, so the demonstration farm, which sends a large share of the feed,
is folded down inside each map task instead of landing whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroweather.functions.dates import day_start_micros, parse_compact_dates
from agroweather.operators.cleaning import enough_partitions, with_site_hash
from agroweather.schemas import FILL_VALUE, KEY, MEASURES, ORDER_COLUMNS, SITE, SITE_HASH

FEED_KEY = [*SITE, "date", "parameter"]
DAY_HASH = "day_hash"


def with_feed_date(feed: DataFrame) -> DataFrame:
    """Add ``date``, the parsed compact ``day``."""
    return feed.withColumn("date", parse_compact_dates(F.col("day")))


def usable_condition() -> Column:
    """A record counts as an observation when its day parses and its value is
    neither null nor the fill code."""
    v = F.col("value")
    return F.col("date").isNotNull() & v.isNotNull() & (v != F.lit(FILL_VALUE))


def usable_records(feed: DataFrame) -> DataFrame:
    return with_feed_date(feed).where(usable_condition())


def dedupe_records(feed: DataFrame) -> DataFrame:
    """One row per ``record_id``; copies are identical, so any one will do."""
    return feed.dropDuplicates(["record_id"])


def latest_values(feed: DataFrame) -> DataFrame:
    """Latest usable value per site, date and parameter.

    The winner has the latest ``received_at``, then the greatest ``record_id``;
    ``deliveries`` counts the distinct usable records of the key.  Late
    records are never dropped.
    """
    usable = usable_records(feed)
    latest = F.max(F.struct("received_at", "record_id", "value")).alias("_w")
    out = usable.groupBy(*FEED_KEY).agg(latest, F.count_distinct("record_id").alias("deliveries"))
    return out.select(*SITE, "date", "parameter", F.col("_w.value").alias("value"),
                      F.col("_w.received_at").alias("received_at"), "deliveries")


def wide_by_parameter(long: DataFrame, how: str = "avg", variable: str = "parameter") -> DataFrame:
    """Long rows (``date``, site, ``variable``, ``value``) to one row per site and
    date with one column per measure, in one conditional aggregation.

    ``how`` is ``avg`` (mean of every value) or ``max`` (for inputs already
    unique per key).  Variables other than the four measures are ignored.
    """
    agg = F.avg if how == "avg" else F.max
    rows = long.where(F.col(variable).isin(MEASURES))
    return rows.groupBy(*KEY).agg(
        *[agg(F.when(F.col(variable) == m, F.col("value"))).alias(m) for m in MEASURES])


def pivot_feed_daily(feed: DataFrame) -> DataFrame:
    """Mean of every delivered value per site, date and measure; repeated
    records, revisions and fill codes all count."""
    rows = with_feed_date(feed).where(F.col("date").isNotNull() & F.col("value").isNotNull())
    return wide_by_parameter(rows, "avg")


def by_day(df: DataFrame, rows: int) -> DataFrame:
    """Rows dealt by site and date, with the ``day_hash`` that they are dealt by.

    Partitions hold about the same number however many ``rows`` there are, and a site that
    sends much is spread by its dates. Steps that keep the hash among their keys need no
    further shuffle.
    """
    hashed = with_site_hash(df).withColumn(DAY_HASH, F.xxhash64(SITE_HASH, "date")).drop(SITE_HASH)
    return hashed.repartition(*enough_partitions(df.sparkSession, rows), DAY_HASH)


def latest_daily(feed: DataFrame, rows: int = 0) -> DataFrame:
    """Daily wide table where each measure is its latest revision, built in partitions for so many ``rows``."""
    newest = _newest(by_day(_measured(feed), rows), [DAY_HASH, *KEY])
    return newest.select(*KEY, *[F.col(m).value.alias(m) for m in MEASURES])


def newest_readings(feed: DataFrame) -> DataFrame:
    """One row per site and date with the newest usable record of each measure.

    A measure is a struct ``received_at, record_id, value``. Of two such rows for one key
    the greater struct is the newer record, so they merge in any order, and a
    redelivered record changes nothing (see ``merge_newest``).
    """
    return _newest(_measured(feed), KEY)


def _measured(feed: DataFrame) -> DataFrame:
    return usable_records(feed).where(F.col("parameter").isin(MEASURES))


def _newest(usable: DataFrame, keys: list[str]) -> DataFrame:
    record = F.struct("received_at", "record_id", "value")
    return usable.groupBy(*keys).agg(*[F.max(F.when(F.col("parameter") == m, record)).alias(m) for m in MEASURES])


def merge_newest(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Newest records of two tables made by ``newest_readings``."""
    return stored.unionByName(changes).groupBy(*KEY).agg(*[F.max(m).alias(m) for m in MEASURES])


def merge_into_daily(target: DataFrame, source_wide: DataFrame, rows: int = 0) -> DataFrame:
    """Upsert: source values replace matching target measures; source days the
    target lacks become new rows. The source has one row per site and date.

    Hidden columns of the target, such as its stored order, are kept.
    Rows of both tables meet in partitions for so many ``rows``; ``origin`` is ``daily`` (untouched),
    ``merged`` (at least one measure replaced) or ``feed`` (new row).
    """
    hidden = [c for c in ORDER_COLUMNS if c in target.columns]
    t = target.select(*KEY, *hidden, *[F.col(m).alias(f"_t_{m}") for m in MEASURES], F.lit(True).alias("_t"))
    s = source_wide.select(*KEY, *[F.col(m).alias(f"_s_{m}") for m in MEASURES], F.lit(True).alias("_s"))
    day = Window.partitionBy(DAY_HASH, *KEY)
    j = by_day(t.unionByName(s, allowMissingColumns=True), rows).withColumns({
        "_known": F.max("_t").over(day), **{c: F.max(c).over(day) for c in s.columns if c not in KEY},
    }).where(F.col("_t").isNotNull() | F.col("_known").isNull())
    replaced = None
    for m in MEASURES:
        hit = F.col(f"_s_{m}").isNotNull()
        replaced = hit if replaced is None else replaced | hit
    origin = (F.when(F.col("_t").isNull(), F.lit("feed"))
              .when(F.col("_s").isNotNull() & replaced, F.lit("merged"))
              .otherwise(F.lit("daily")))
    values = [F.when(F.col(f"_s_{m}").isNotNull(), F.col(f"_s_{m}")).otherwise(F.col(f"_t_{m}")).alias(m)
              for m in MEASURES]
    return j.select(*KEY, *values, origin.alias("origin"), *hidden)


def quality_report(feed: DataFrame, late_days: int = 7) -> DataFrame:
    """Per parameter: stored rows, distinct records, copies, and over distinct
    records the null, fill-code, badly dated and late counts."""
    # Copies share every column, so grouping by (record_id, parameter) groups
    # by record; the day is parsed first so the per-record buffers are all
    # fixed-width and the step hash-aggregates.
    per_record = with_feed_date(feed).groupBy("record_id", "parameter").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in ["date", "value", "received_at"]])
    r = per_record
    late_after = day_start_micros(F.col("date")) + F.lit(int(late_days) * 86_400_000_000)
    late = F.col("date").isNotNull() & (F.unix_micros("received_at") >= late_after)
    out = r.groupBy("parameter").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("value") == F.lit(FILL_VALUE)).alias("fill_values"),
        F.count_if(F.col("date").isNull()).alias("bad_days"),
        F.count_if(late).alias("late_records"))
    return out.select("parameter", "rows", "records",
                      (F.col("rows") - F.col("records")).alias("redelivered"),
                      "null_values", "fill_values", "bad_days", "late_records")


def revision_report(feed: DataFrame) -> DataFrame:
    """Per site: usable distinct records, keys, revised keys and the largest
    revision (largest minus smallest value of one key)."""
    # One row per usable record: copies share their key, so grouping by the
    # record and its key keeps only a numeric buffer and hash-aggregates.
    usable = usable_records(feed).groupBy("record_id", *FEED_KEY).agg(F.any_value("value").alias("value"))
    per_key = usable.groupBy(*FEED_KEY).agg(F.count(F.lit(1)).alias("n"),
                                             F.min("value").alias("lo"), F.max("value").alias("hi"))
    return per_key.groupBy(*SITE).agg(
        F.sum("n").cast("long").alias("records"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("hi") > F.col("lo")).alias("revised_keys"),
        F.coalesce(F.max(F.col("hi") - F.col("lo")), F.lit(0.0)).alias("max_revision"))


def busiest_sites(feed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sites with the most distinct records and their share of all
    distinct records.  The top ``n`` is taken per partition before the final
    merge, and the total is a scalar subquery, so nothing large moves."""
    records = feed.groupBy("record_id").agg(*[F.any_value(c).alias(c) for c in SITE])
    per_site = records.groupBy(*SITE).agg(F.count(F.lit(1)).alias("records"))
    total = records.agg(F.count(F.lit(1)).alias("total")).scalar()
    order = [F.desc("records"), F.asc("latitude"), F.asc("longitude")]
    top = per_site.orderBy(*order).limit(n)
    # The table now has at most n rows; ranking it in one partition is free.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *SITE, "records",
                      (F.col("records") / total).alias("share"))


def approx_distinct_keys(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per parameter: exact rows and HyperLogLog estimates of distinct sites
    and site-days (null days excluded), in one pass with fixed-size state."""
    site = F.struct(*SITE)
    site_day = F.when(F.col("day").isNotNull(), F.struct(*SITE, "day"))
    return feed.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(site, rsd).alias("sites_approx"),
        F.approx_count_distinct(site_day, rsd).alias("site_days_approx"))


def latency_by_site(feed: DataFrame) -> DataFrame:
    """Per site, how many days after midnight of their day the distinct records arrive.

    Percentiles are delays that occur: the least one that the given share of the records
    doesn't exceed. Records are counted per delay; running counts are taken per minute of
    delay and then inside each minute, so that no task holds all records of a busy site.
    """
    micros = F.unix_micros("received_at") - day_start_micros(F.col("date"))
    delays = with_feed_date(feed).where(F.col("date").isNotNull()) \
        .select("record_id", *SITE, micros.alias("delay")).distinct() \
        .groupBy(*SITE, "delay").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("minute", F.floor(F.col("delay") / 60_000_000))
    site = Window.partitionBy(*SITE)
    minutes = delays.groupBy(*SITE, "minute").agg(F.sum("n").alias("_in")).select(
        *SITE, "minute", (F.sum("_in").over(site.orderBy("minute")) - F.col("_in")).alias("before"),
        F.sum("_in").over(site).alias("records"))
    inside = F.sum("n").over(Window.partitionBy(*SITE, "minute").orderBy("delay"))
    placed = delays.join(minutes, [*SITE, "minute"]).withColumn("upto", F.col("before") + inside)

    def days(delay: Column) -> Column:
        return delay / F.lit(86_400_000_000.0)

    def least(percent: int) -> Column:
        return days(F.min(F.when(F.col("upto") * 100 >= F.col("records") * percent, F.col("delay"))))

    return placed.groupBy(*SITE).agg(
        F.max("records").alias("records"), days(F.min("delay")).alias("min_days"),
        least(50).alias("median_days"), least(90).alias("p90_days"), least(99).alias("p99_days"),
        days(F.max("delay")).alias("max_days"))


def reading_history(feed: DataFrame) -> DataFrame:
    """Per site, date and parameter: when its latest value arrived, and ``changes``, the
    moments at which the value then known became, or ceased to be, the latest one.

    Only those moments are gathered, not every delivery.
    """
    arrivals = Window.partitionBy(*FEED_KEY).orderBy("received_at", "record_id")
    whole = arrivals.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    records = usable_records(feed).select(
        *FEED_KEY, "received_at", "record_id", F.last("received_at").over(whole).alias("_last"),
        (F.col("value") == F.last("value").over(whole)).alias("is_final"))
    before = F.coalesce(F.lag("is_final").over(arrivals), F.lit(False))
    turns = records.withColumn("_turns", F.col("is_final") != before).where("_turns")
    return turns.groupBy(*FEED_KEY).agg(
        F.max("_last").alias("received_at"),
        F.collect_list(F.struct("received_at", "record_id", "is_final")).alias("changes"))
