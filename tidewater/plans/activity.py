"""Who is active when: monthly users, how cohorts return, which channel won them, and what each day held.

The first three start from the session summary: channel rows joined with session times on the session id.
The last one reads the summary's stored history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import date_literal
from tidewater.plans.settings import HISTORY_DATE
from tidewater.sources.tables import read_table


def session_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """(userid, sessionid, month) of the summary rows that have a time, each once."""
    times = read_table(spark, data_dir, "session_times").where("sessionid is not null and ts is not null") \
        .select("sessionid", F.trunc("ts", "month").alias("month")).distinct()
    return read_table(spark, data_dir, "session_channels").select("userid", "sessionid").distinct().join(times, "sessionid")


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and sessions of each month, and the users who had no session before it.

    Users and sessions go through one aggregation: each is reduced to the set of its months, which also
    shows its first one. Months without a session have no row.
    """
    who = F.explode(F.array(F.struct(F.lit("user").alias("kind"), F.col("userid").cast("string").alias("id")),
                            F.struct(F.lit("session").alias("kind"), F.col("sessionid").alias("id")))).alias("who")
    active = session_months(spark, data_dir).select("month", who).groupBy("who").agg(F.collect_set("month").alias("months")) \
        .select("who.*", F.array_min("months").alias("first"), F.explode("months").alias("month"))
    user = (F.col("kind") == "user") & F.col("id").isNotNull()
    return active.groupBy("month").agg(F.count_if(user).alias("users"), F.count_if(F.col("kind") == "session").alias("sessions"),
                                       F.count_if(user & (F.col("month") == F.col("first"))).alias("new_users"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen in each month, how many are active in it and in every later month.

    Each task first reduces a user to the set of active months, so a very active user makes few rows.
    """
    months = session_months(spark, data_dir).where("userid is not null").groupBy("userid").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("active_month")) \
        .groupBy("cohort_month", "active_month").agg(F.count("*").alias("users"))
    first = F.max(F.when(F.col("cohort_month") == F.col("active_month"), F.col("users")))
    return active.withColumn("cohort_users", first.over(Window.partitionBy("cohort_month")))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the users whose first session came through each channel went on to do.

    Channels compare in lower case and without outer white space; no channel is one of its own. Rows are
    reduced per session before they are reduced per user.
    """
    channel = F.lower(F.regexp_replace("channel", r"^\s+|\s+$", ""))
    rows = read_table(spark, data_dir, "session_channels").where("userid is not null and sessionid is not null") \
        .select("userid", "sessionid", F.struct(channel.isNull().alias("missing"), channel.alias("name")).alias("via"))
    times = read_table(spark, data_dir, "session_times").where("ts is not null").groupBy("sessionid") \
        .agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    sessions = rows.groupBy("userid", "sessionid").agg(F.min("via").alias("via"), F.max("via").alias("last_via")).join(times, "sessionid")
    users = sessions.groupBy("userid").agg(
        F.min(F.struct("start", "via")).alias("first"), F.count("*").alias("sessions"),
        (F.to_date(F.min("start")) < F.to_date(F.max("end"))).alias("returns"), (F.min("via") != F.max("last_via")).alias("switches"))
    return users.groupBy(F.col("first.via.name").alias("channel")).agg(
        F.count("*").alias("users"), F.sum("sessions").alias("sessions"),
        F.count_if("returns").alias("returning_users"), F.count_if("switches").alias("switching_users"))


def held_by_day(versions: DataFrame, until: str) -> DataFrame:
    """Distinct sessions and users per channel among the versions that hold at the end of each day up to ``until``.

    No version is repeated for every day that it holds. Each session and user of a channel is reduced to
    one row per day on which versions begin; of these, only the days not covered before count, as one
    change up and one down. Running sums over the changes then give the numbers of every day.
    """
    first = versions.agg(F.to_date(F.min("valid_from"))).first()[0]
    end = F.date_add(date_literal(until), 1)

    def day(moment: str) -> Column:     # the first day that ends at or after the moment
        return F.to_date(F.col(moment) - F.expr("interval 1 microsecond"))

    who = F.explode(F.array(F.struct(F.lit("session").alias("kind"), F.col("sessionid").alias("id")),
                            F.struct(F.lit("user").alias("kind"), F.col("userid").cast("string").alias("id")))).alias("who")
    channel = F.lower(F.regexp_replace("channel", r"^\s+|\s+$", "")).alias("channel")
    spans = versions.select(channel, who, F.greatest(day("valid_from"), F.lit(first)).alias("start"),
                            F.least(F.coalesce(day("valid_to"), end), end).alias("end")) \
        .where("who.id is not null and start < end").groupBy("channel", "who", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("channel", "who").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = spans.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")
    change = F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("by")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("by"))))
    changes = fresh.select("channel", "who.kind", change.alias("change")).groupBy("channel", "change.day") \
        .agg(*[F.sum(F.when(F.col("kind") == kind, F.col("change.by")).otherwise(0)).alias(name) for kind, name in [("session", "sessions"), ("user", "users")]])
    line = Window.partitionBy("channel").orderBy("day")
    return changes.select("channel", F.sum("sessions").over(line).alias("sessions"), F.sum("users").over(line).alias("users"),
                          "day", F.lead("day").over(line).alias("next")).where("sessions > 0") \
        .select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "channel", "sessions", "users")


def session_history_by_day(spark: SparkSession, data_dir: str, as_of: str = HISTORY_DATE) -> DataFrame:
    """The sessions and users per channel that the session summary held at the end of each day up to ``as_of``."""
    return held_by_day(read_table(spark, data_dir, "session_versions"), as_of)


# ---------------------------------------------------------------- reference SQL

_SUMMARY = """WITH summary AS (SELECT c.userid, c.sessionid, c.channel, t.ts, CAST(date_trunc('month', t.ts) AS DATE) AS month
  FROM session_channels c JOIN session_times t ON c.sessionid = t.sessionid WHERE t.ts IS NOT NULL),
firsts AS (SELECT userid, min(month) AS first FROM summary WHERE userid IS NOT NULL GROUP BY userid)
"""

MONTHLY_ACTIVE_USERS_SQL = _SUMMARY + """
SELECT month, count(DISTINCT userid) AS users, count(DISTINCT sessionid) AS sessions,
       count(DISTINCT CASE WHEN first = month THEN userid END) AS new_users
FROM summary LEFT JOIN firsts USING (userid) GROUP BY month
"""

USER_RETENTION_SQL = _SUMMARY + """
SELECT first AS cohort_month, month AS active_month, count(DISTINCT userid) AS users,
       (SELECT count(*) FROM firsts f WHERE f.first = firsts.first) AS cohort_users
FROM summary JOIN firsts USING (userid) GROUP BY first, month
"""

CHANNEL_ATTRIBUTION_SQL = _SUMMARY + r""",
named AS (SELECT userid, sessionid, ts, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS via FROM summary WHERE userid IS NOT NULL),
won AS (SELECT userid, via AS channel FROM named QUALIFY row_number() OVER (PARTITION BY userid ORDER BY ts, via NULLS LAST) = 1),
did AS (SELECT userid, count(DISTINCT sessionid) AS sessions, count(DISTINCT CAST(ts AS DATE)) > 1 AS returns,
               count(DISTINCT coalesce('=' || via, '')) > 1 AS switches FROM named GROUP BY userid)
SELECT channel, count(*) AS users, sum(sessions)::BIGINT AS sessions, count(*) FILTER (WHERE returns) AS returning_users,
       count(*) FILTER (WHERE switches) AS switching_users FROM won JOIN did USING (userid) GROUP BY channel
"""

SESSION_HISTORY_BY_DAY_SQL = r"""
WITH days AS (SELECT CAST(unnest(generate_series((SELECT min(valid_from)::DATE FROM session_versions)::TIMESTAMP, TIMESTAMP '2026-05-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel, count(DISTINCT sessionid) AS sessions, count(DISTINCT userid) AS users
FROM days JOIN session_versions ON valid_from <= day + INTERVAL 1 DAY AND (valid_to IS NULL OR valid_to > day + INTERVAL 1 DAY) GROUP BY ALL
"""
