"""DuckDB SQL for the queries of :mod:`airshed.plans.feeds`."""

from airshed.plans.views_sql import format_per_column
from airshed.schema import MEASURES, POLLUTANTS, POLLUTION, WEATHER


def _parse_payloads_sql(table: str) -> str:
    return f"SELECT *, try_cast(payload AS JSON) AS body FROM (SELECT DISTINCT * FROM {table})"


def _json_number_sql(json_expr: str) -> str:
    return f"CASE WHEN json_type({json_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({json_expr})::DOUBLE END"


def _parse_local_time_sql(text_expr: str) -> str:
    return rf"""
        CASE WHEN regexp_full_match({text_expr}, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d)?')
             THEN timezone('UTC', try_cast({text_expr} AS TIMESTAMP)) - to_seconds(utc_offset) END
    """


def _parse_iso_time_sql(text_expr: str) -> str:
    pattern = r"(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):?(\d\d)?)?"
    local_time, sign, hours, minutes = (
        f"regexp_extract({text_expr}, '^{pattern}$', {group})" for group in range(1, 5)
    )
    offset_minutes = (
        f"({sign} || '0' || {hours})::INT * 60 + ({sign} || '0' || {minutes})::INT"
    )
    return f"timezone('UTC', try_cast({local_time} AS TIMESTAMP)) - to_minutes({offset_minutes})"


_UTC_OFFSET = f"""coalesce({_json_number_sql("body -> '$.utc_offset_seconds'")}, 0)::BIGINT AS utc_offset"""
_WEATHER_FIELDS = dict(
    zip(
        WEATHER,
        ("temperature_2m", "relative_humidity_2m", "pressure_msl", "wind_speed_10m"),
    )
)
_POLLUTION_PATHS = {"aqi": "$.list[0].main.aqi"} | {
    name: f"$.list[0].components.{name}" for name in POLLUTANTS
}

_CURRENT_WEATHER = ", ".join(
    _json_number_sql(f"body -> '$.current.{field}'") + f" AS {name}"
    for name, field in _WEATHER_FIELDS.items()
)

WEATHER_DECODE = f"""
    SELECT response_id, city, fetched_at, {_parse_local_time_sql("(body ->> '$.current.time')")} AS timestamp, {_CURRENT_WEATHER}
    FROM (SELECT *, {_UTC_OFFSET} FROM ({_parse_payloads_sql("weather_polls")}))
    WHERE timestamp IS NOT NULL
"""

_CURRENT_POLLUTION = ", ".join(
    f"CASE WHEN json_exists(body, '{path}') THEN "
    + _json_number_sql(f"body -> '{path}'")
    + f" ELSE 0 END AS {name}"
    for name, path in _POLLUTION_PATHS.items()
)

POLLUTION_DECODE = f"""
    SELECT response_id, city, fetched_at, to_timestamp(dt) AS timestamp, {_CURRENT_POLLUTION}
    FROM (SELECT *, {_json_number_sql("body -> '$.list[0].dt'")} AS dt FROM ({_parse_payloads_sql("pollution_polls")}))
    WHERE dt = floor(dt)
"""

COMPLETE_POLLS = f"""
    SELECT city, fetched_at, p.timestamp, {format_per_column("w.{c}", WEATHER)}, {format_per_column("p.{c}", POLLUTION)}
    FROM ({WEATHER_DECODE}) w JOIN ({POLLUTION_DECODE}) p USING (city, fetched_at)
    QUALIFY row_number() OVER (PARTITION BY city, fetched_at ORDER BY w.response_id DESC, p.response_id DESC) = 1
"""

WEATHER_POLLUTION_JOIN = f"""
    SELECT city, fetched_at, latitude, longitude, polls.* EXCLUDE (city, fetched_at)
    FROM ({COMPLETE_POLLS}) polls LEFT JOIN sites USING (city)
"""

INCOMPLETE_POLLS = f"""
    WITH polls AS (SELECT city, fetched_at FROM weather_polls UNION SELECT city, fetched_at FROM pollution_polls),
    gaps AS (
        SELECT *, 'weather' AS feed FROM polls ANTI JOIN ({WEATHER_DECODE}) USING (city, fetched_at)
        UNION ALL
        SELECT *, 'pollution' FROM polls ANTI JOIN ({POLLUTION_DECODE}) USING (city, fetched_at)
    )
    SELECT city, fetched_at, CASE WHEN count(*) = 2 THEN 'both' ELSE min(feed) END AS missing
    FROM gaps GROUP BY city, fetched_at
"""

_VALID_ARCHIVES = f"""
    SELECT *, {_UTC_OFFSET} FROM ({_parse_payloads_sql("weather_archives")})
    WHERE {format_per_column("json_type(body, '$.hourly.{c}') = 'ARRAY'", ("time", *_WEATHER_FIELDS.values()), " AND ")}
      AND list_unique([{format_per_column("json_array_length(body, '$.hourly.{c}')", ("time", *_WEATHER_FIELDS.values()))}]) = 1
"""

_HOURLY_WEATHER = ", ".join(
    f"{_json_number_sql(field)} AS {name}" for name, field in _WEATHER_FIELDS.items()
)

WEATHER_ARCHIVE_EXPLODE = f"""
    SELECT response_id, position::INT AS position, city, fetched_at, {_parse_local_time_sql("local_time")} AS timestamp,
           {_HOURLY_WEATHER}
    FROM (
        SELECT response_id, city, fetched_at, utc_offset,
               generate_subscripts(body -> '$.hourly.time[*]', 1) AS position,
               unnest(body ->> '$.hourly.time[*]') AS local_time,
               {format_per_column("unnest(body -> '$.hourly.{c}[*]') AS {c}", _WEATHER_FIELDS.values())}
        FROM ({_VALID_ARCHIVES})
    )
    WHERE timestamp IS NOT NULL
"""

_VALID_PAGES = f"SELECT * FROM ({_parse_payloads_sql('measurement_pages')}) WHERE json_type(body, '$.results') = 'ARRAY'"

MEASUREMENT_FLATTEN = f"""
    WITH latest AS (
        SELECT *, json_extract(body, '$.results[*]') AS items FROM ({_VALID_PAGES})
        QUALIFY response_id = max(response_id) OVER (PARTITION BY city, country, fetched_at, page)
    )
    SELECT response_id, position::INT AS position, city, country, fetched_at,
           {_parse_iso_time_sql("(item ->> '$.date.utc')")} AS timestamp,
           item ->> '$.parameter' AS parameter, {_json_number_sql("item -> '$.value'")} AS value
    FROM (
        SELECT response_id, city, country, fetched_at, generate_subscripts(items, 1) AS position, unnest(items) AS item
        FROM latest
    )
    WHERE timestamp IS NOT NULL AND parameter IS NOT NULL AND value IS NOT NULL
"""

_VALID_RESPONSES = {
    "weather_polls": WEATHER_DECODE,
    "pollution_polls": POLLUTION_DECODE,
    "weather_archives": _VALID_ARCHIVES,
    "measurement_pages": _VALID_PAGES,
}

FEED_QUARANTINE = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, response_id, city, fetched_at,
           CASE WHEN payload IS NULL THEN 'no_body' WHEN NOT json_valid(payload) THEN 'not_json'
                ELSE 'bad_shape' END AS reason
    FROM (SELECT DISTINCT * FROM {feed}) ANTI JOIN ({valid_sql}) USING (response_id)
    """ for feed, valid_sql in _VALID_RESPONSES.items())

_NAMED_FIELDS = f"""
    WITH split AS (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) AS fields
        FROM history_lines
    )
    SELECT l.file_id, l.line_no, l.line, h.fields AS header, len(l.fields) = len(h.fields) AS fits,
           {format_per_column("l.fields[list_position(h.fields, '{c}')] AS {c}_text", ("city", "timestamp", *MEASURES, "source"))}
    FROM split l LEFT JOIN split h ON h.file_id = l.file_id AND h.line_no = 1
"""

CSV_SCAN = f"""
    SELECT file_id, line_no, city_text AS city, {_parse_iso_time_sql("timestamp_text")} AS timestamp,
           {format_per_column("if(isfinite(try_cast({c}_text AS DOUBLE)), try_cast({c}_text AS DOUBLE), NULL) AS {c}", MEASURES)},
           nullif(source_text, '') AS source
    FROM ({_NAMED_FIELDS})
    WHERE line_no > 1 AND fits AND city <> '' AND timestamp IS NOT NULL
"""

CSV_REFUSED_LINES = f"""
    SELECT file_id, line_no,
           CASE WHEN header IS NULL THEN 'no_header'
                WHEN NOT list_has_all(header, ['city', 'timestamp']) THEN 'no_key_columns'
                WHEN NOT fits THEN 'field_count' WHEN city_text = '' THEN 'no_city'
                ELSE 'bad_timestamp' END AS reason,
           line
    FROM ({_NAMED_FIELDS}) ANTI JOIN ({CSV_SCAN}) USING (file_id, line_no)
    WHERE line_no <> 1 OR reason = 'no_key_columns'
"""
