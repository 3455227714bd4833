"""SQL fragments shared by the report queries.

The default rules are hard-coded rather than imported, so that a bug in the rules shows up as a result mismatch.
"""

IS_MAPPED_APP = (
    "app_name IN ('KPLUS', 'RELAX', 'FIMS', 'CHILD', 'SPORT', 'CHANNEL', 'VOD')"
)

CATEGORY = """
    CASE WHEN app_name IN ('KPLUS', 'RELAX') THEN 'Giải trí'
         WHEN app_name = 'FIMS' THEN 'Phim ảnh'
         WHEN app_name = 'CHILD' THEN 'Trẻ em'
         WHEN app_name = 'SPORT' THEN 'Thể thao'
         WHEN app_name IN ('CHANNEL', 'VOD') THEN 'Truyền hình'
         ELSE 'Khác' END"""

MEASURE_NAMES = "TVDuration, MovieDuration, ChildDuration, SportDuration, RelaxDuration"

MEASURES = """
    coalesce(sum(total_duration) FILTER (app_name IN ('KPLUS', 'RELAX')), 0)::BIGINT AS TVDuration,
    coalesce(sum(total_duration) FILTER (app_name = 'FIMS'), 0)::BIGINT AS MovieDuration,
    coalesce(sum(total_duration) FILTER (app_name = 'CHILD'), 0)::BIGINT AS ChildDuration,
    coalesce(sum(total_duration) FILTER (app_name = 'SPORT'), 0)::BIGINT AS SportDuration,
    coalesce(sum(total_duration) FILTER (app_name IN ('CHANNEL', 'VOD')), 0)::BIGINT AS RelaxDuration"""

MAPPED_TOTAL = f"coalesce(sum(total_duration) FILTER ({IS_MAPPED_APP}), 0)::BIGINT"
ALL_APPS_TOTAL = "coalesce(sum(total_duration), 0)::BIGINT"
TOTAL_DURATION = (
    "(TVDuration + MovieDuration + ChildDuration + SportDuration + RelaxDuration)"
)
PEAK_DURATION = f"greatest({MEASURE_NAMES})"

MOST_WATCH = f"""
    CASE {PEAK_DURATION}
         WHEN TVDuration THEN 'TVDuration' WHEN MovieDuration THEN 'MovieDuration'
         WHEN ChildDuration THEN 'ChildDuration' WHEN SportDuration THEN 'SportDuration'
         ELSE 'RelaxDuration' END"""

TASTE = """
    concat_ws('-', if(TVDuration <> 0, 'TVDuration', NULL), if(MovieDuration <> 0, 'MovieDuration', NULL),
              if(ChildDuration <> 0, 'ChildDuration', NULL), if(SportDuration <> 0, 'SportDuration', NULL),
              if(RelaxDuration <> 0, 'RelaxDuration', NULL))"""

GROUP = """
    CASE WHEN ActiveNess < 10 THEN 'Group1:Nhóm người dùng ít sử dụng'
         WHEN ActiveNess < 30 THEN 'Group2:Nhóm người dùng trung bình'
         WHEN ActiveNess < 60 THEN 'Group3:Nhóm người dùng nhiều sử dụng'
         ELSE 'Group4:Nhóm người dùng rất nhiều sử dụng' END"""

MONTH = "date_trunc('month', log_date)::DATE"
WEEK = "date_trunc('week', log_date)::DATE"
FIRST_DAY = "(SELECT min(log_date) FROM viewing_log)"
LAST_DAY = "(SELECT max(log_date) FROM viewing_log)"
CALENDAR = f"(SELECT unnest(generate_series({FIRST_DAY}, {LAST_DAY}, INTERVAL 1 DAY))::DATE AS day)"

LOG_WITH_CONTRACT = "(SELECT * FROM viewing_log WHERE contract IS NOT NULL)"

DEDUPLICATED_LOG = """
    (SELECT * FROM viewing_log QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY log_date) = 1)"""

EXPORTS = """
    (SELECT DISTINCT period_start, period_end, contract AS Contract,
            coalesce(tv_duration, 0) AS TVDuration, coalesce(movie_duration, 0) AS MovieDuration,
            coalesce(child_duration, 0) AS ChildDuration, coalesce(sport_duration, 0) AS SportDuration,
            coalesce(relax_duration, 0) AS RelaxDuration, export_id
     FROM summary_exports)"""

WAREHOUSE = f"""
    (SELECT * FROM {EXPORTS}
     QUALIFY export_id = max(export_id) OVER (PARTITION BY period_start, period_end) AND Contract IS NOT NULL)"""


def tier(total: str = TOTAL_DURATION) -> str:
    return f"""
    CASE WHEN {total} < 10000 THEN 'Low_Engagement' WHEN {total} > 50000 THEN 'High_Engagement'
         ELSE 'Normal_Engagement' END"""


def parse_date_sql(text: str) -> str:
    return f"""
    CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') AND {text} >= '0001'
         THEN try_strptime({text}, '%Y%m%d')::DATE END"""


def profiles(log_table: str, window_days: str, group_keys: str = "") -> str:
    """Build a subquery that computes all profile attributes per non-null contract in ``log_table``.

    ``group_keys`` lists additional grouping expressions, each followed by a comma.
    """
    return f"""
    (SELECT *, {MOST_WATCH} AS Most_Watch, {TASTE} AS Customer_Taste, {tier()} AS Type_Contract,
            {GROUP} AS "Group", {TOTAL_DURATION} AS total_duration
     FROM (SELECT {group_keys} contract AS Contract, {MEASURES}, count(DISTINCT log_date) AS active_days,
                  count(DISTINCT log_date) / any_value({window_days}) * 100 AS ActiveNess
           FROM {log_table} WHERE contract IS NOT NULL GROUP BY ALL))"""


def daily_lines_sql(extension: str) -> str:
    return f"""
    (SELECT line_text, {parse_date_sql("left(file_name, 8)")} AS log_date FROM {extension}_log_lines
     WHERE substr(file_name, 9) = '.{extension}' AND log_date IS NOT NULL)"""


MONTHLY_PROFILES = profiles(
    "viewing_log", "day(last_day(log_date))", f"{MONTH} AS month_start,"
)

JSON_OBJECT = (
    "CASE WHEN json_valid(line_text) AND ltrim(line_text) LIKE '{%' THEN line_text END"
)
JSON_PAYLOAD = f"CASE WHEN json_type({JSON_OBJECT}, '$._source') = 'OBJECT' THEN {JSON_OBJECT} -> '$._source' END"

STRICT_DURATION = """
    CASE WHEN json_type(payload, '$.TotalDuration') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(payload ->> '$.TotalDuration' AS BIGINT) END"""

JSON_RECORDS = f"""
    (SELECT *, payload ->> '$.Contract' AS contract, payload ->> '$.AppName' AS app_name,
            {STRICT_DURATION} AS total_duration
     FROM (SELECT log_date, {JSON_PAYLOAD} AS payload FROM {daily_lines_sql("json")} WHERE trim(line_text, ' ') <> ''))"""
