"""Playback reports: sessions, account sharing, service load and category switching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmart.operators import plays
from viewmart.queries import sql_parts as sql
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.tables import viewing_log

_PLAYS = f"""
    (SELECT record_id, contract, device_id, total_duration, date_trunc('second', started_at) AS began,
            began + to_seconds(total_duration) AS ended
     FROM {sql.DEDUPLICATED_LOG} WHERE started_at IS NOT NULL AND total_duration BETWEEN 1 AND 86400)"""


def viewing_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each contract's plays, merging those that overlap or are at most 30 minutes apart."""
    return plays.contract_sessions(viewing_log(spark, sf_dir))


VIEWING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, began <= max(ended) OVER earlier + INTERVAL 1800 SECOND AS continues
    FROM {_PLAYS} WHERE contract IS NOT NULL
    WINDOW earlier AS (PARTITION BY contract ORDER BY began, record_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY contract ORDER BY began, record_id) AS number FROM marked)
SELECT contract AS Contract, min(began) AS session_start, max(ended) AS session_end, count(*) AS plays,
       sum(total_duration)::BIGINT AS watched_seconds
FROM numbered GROUP BY contract, number
"""


def concurrent_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find contracts with concurrent playback on two or more devices."""
    return plays.peak_device_concurrency(viewing_log(spark, sf_dir)).filter(
        F.col("peak_devices") >= 2
    )


CONCURRENT_DEVICES_SQL = f"""
WITH plays AS (SELECT * FROM {_PLAYS} WHERE contract IS NOT NULL AND device_id IS NOT NULL),
by_day AS (SELECT *, unnest(list_distinct([began::DATE, ended::DATE])) AS day FROM plays),
moments AS (
    SELECT a.contract, a.began, count(DISTINCT b.device_id) AS playing
    FROM (SELECT DISTINCT contract, began FROM plays) a
    JOIN by_day b ON b.contract = a.contract AND b.day = a.began::DATE AND b.began <= a.began AND a.began < b.ended
    GROUP BY ALL)
SELECT contract AS Contract, playing AS peak_devices, began AS peak_at, devices
FROM moments JOIN (SELECT contract, count(DISTINCT device_id) AS devices FROM plays GROUP BY ALL) USING (contract)
WHERE playing >= 2 QUALIFY row_number() OVER (PARTITION BY contract ORDER BY playing DESC, began) = 1
"""


def hourly_viewing_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the play count, seconds watched and peak concurrency for each clock hour."""
    return plays.hourly_load(viewing_log(spark, sf_dir))


HOURLY_VIEWING_LOAD_SQL = f"""
WITH pieces AS (
    SELECT hour_start, greatest(began, hour_start) AS began, least(ended, hour_start + INTERVAL 1 HOUR) AS ended
    FROM (SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS hour_start FROM {_PLAYS})),
moments AS (
    SELECT a.hour_start, a.began, count(*) AS playing
    FROM (SELECT DISTINCT hour_start, began FROM pieces) a
    JOIN pieces b ON b.hour_start = a.hour_start AND b.began <= a.began AND a.began < b.ended GROUP BY ALL)
SELECT hour_start, count(*) AS plays, sum(date_diff('second', began, ended))::BIGINT AS watched_seconds, peak_plays
FROM pieces JOIN (SELECT hour_start, max(playing) AS peak_plays FROM moments GROUP BY ALL) USING (hour_start)
GROUP BY ALL
"""


def category_switching(
    spark: SparkSession, sf_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count category transitions between consecutive plays on a device that start at most 30 minutes apart."""
    return plays.category_switches(viewing_log(spark, sf_dir), rules=rules)


CATEGORY_SWITCHING_SQL = f"""
WITH starts AS (
    SELECT device_id, date_trunc('second', started_at) AS began, {sql.CATEGORY} AS from_category, record_id,
           min(record_id) OVER (PARTITION BY device_id, began, from_category) AS first_record
    FROM {sql.DEDUPLICATED_LOG} WHERE device_id IS NOT NULL AND started_at IS NOT NULL),
steps AS (
    SELECT from_category, lead(from_category) OVER w AS to_category FROM starts
    WINDOW w AS (PARTITION BY device_id ORDER BY began, first_record, record_id)
    QUALIFY lead(began) OVER w <= began + INTERVAL 1800 SECOND)
SELECT *, count(*) AS switches, count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share
FROM steps GROUP BY 1, 2
"""
