"""Reference SQL (DuckDB dialect) for the event-line queries over ``event_lines``."""

_SHAPE = "[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_LINE = ",".join([_FIELD] * 5)


def _time(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_SHAPE}') "
            f"THEN try_strptime({text}, '%d-%m-%Y %H:%M:%S') END")


def _unquote(field: str) -> str:
    return (f"CASE WHEN starts_with({field}, '\"') "
            f"THEN replace(substr({field}, 2, length({field}) - 2), '\"\"', '\"') "
            f"ELSE {field} END")


_EVENT_TS = _time(f"regexp_extract(value, '({_SHAPE})', 1)")

_PARSE_STEPS = f"""
split AS (
  SELECT *, regexp_full_match(line, '{_LINE}') AS shaped,
         {_unquote(f"regexp_extract(line, '^{_LINE}$', 1)")} AS f_product,
         {_unquote(f"regexp_extract(line, '^{_LINE}$', 2)")} AS f_price,
         {_unquote(f"regexp_extract(line, '^{_LINE}$', 3)")} AS f_time,
         {_unquote(f"regexp_extract(line, '^{_LINE}$', 4)")} AS f_category,
         {_unquote(f"regexp_extract(line, '^{_LINE}$', 5)")} AS f_ip
  FROM stripped
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(f_price, '[+-]?[0-9]+(\\.[0-9]{{1,2}})?')
              THEN TRY_CAST(f_price AS DECIMAL(18,2)) END AS price,
         {_time("f_time")} AS purchase_ts
  FROM split
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
              WHEN NOT shaped THEN 'fields'
              WHEN price IS NULL THEN 'price'
              WHEN purchase_ts IS NULL THEN 'time' END AS reason
  FROM typed
)"""


def parsed_lines_cte(source: str) -> str:
    """CTEs ending in ``parsed``: each row of ``source`` with fields, price, time, reason."""
    return f"""
stripped AS (
  SELECT *, regexp_replace(value, '\\r$', '') AS line FROM {source}
),""" + _PARSE_STEPS


PARSED_LINES = parsed_lines_cte("event_lines")

EXTRACT_EVENT_TIME_SQL = f"""
SELECT seq, event_ts, CAST(event_ts AS DATE) AS pd
FROM (SELECT seq, {_EVENT_TS} AS event_ts FROM event_lines) t"""

PARSE_CSV_LINES_SQL = "WITH " + PARSED_LINES + """
SELECT seq, f_product AS product, price, purchase_ts, f_category AS category, f_ip AS ip
FROM parsed WHERE reason IS NULL"""

MALFORMED_LINE_REPORT_SQL = "WITH " + PARSED_LINES + """
SELECT reason, count(*) AS line_count FROM parsed WHERE reason IS NOT NULL GROUP BY reason"""

LATE_LINES_BY_DAY_SQL = f"""
SELECT event_day, arrival_day, count(*) AS line_count FROM (
  SELECT CAST({_EVENT_TS} AS DATE) AS event_day,
         CAST(timezone('UTC', received_at) AS DATE) AS arrival_day
  FROM event_lines) t
WHERE arrival_day > event_day GROUP BY event_day, arrival_day"""

REPEATED_LINES_SQL = """
SELECT value, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM event_lines GROUP BY value HAVING count(*) >= 2"""

#: Per-category counts and per-day revenue over the well-formed lines.
STREAM_CATEGORY_COUNTS_SQL = "WITH " + PARSED_LINES + """
SELECT f_category AS category, count(*) AS purchase_count FROM parsed
WHERE reason IS NULL GROUP BY f_category"""

STREAM_DAILY_CATEGORY_REVENUE_SQL = "WITH " + PARSED_LINES + """
SELECT CAST(purchase_ts AS DATE) AS pd, f_category AS category, count(*) AS purchase_count,
       CAST(sum(price) AS DOUBLE) AS total_money_sum
FROM parsed WHERE reason IS NULL GROUP BY CAST(purchase_ts AS DATE), f_category"""
