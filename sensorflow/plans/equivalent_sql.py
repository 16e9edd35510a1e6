"""Equivalent SQL (DuckDB dialect) stating what the jobs return, for tests.

Each statement reads the input tables registered as views under their own names
(``sensor_messages``, ``sensors``, ...) with the session time zone set to UTC, and
restates a job's result independently of the Spark code. Jobs without a single
correct answer (approximate sketches, generated ids) have no entry here.

The statements share a chain of common table expressions: ``decoded`` (the message log
parsed with the wire rules), ``enriched`` (quality, score, level, latency), and the keyed
tables built from them.
"""

from __future__ import annotations

# ISO-8601 date-time accepted for the wire timestamp (same rule as the decoder).
_ISO = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?\s*$"


def _text(field: str) -> str:
    """A wire field read as text: strings as themselves, other JSON values as their JSON text."""
    t = f"json_type(j, '$.{field}')"
    return (f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL WHEN {t} = 'VARCHAR' THEN j ->> '$.{field}' "
            f"ELSE json_extract(j, '$.{field}')::VARCHAR END")


def _double(field: str) -> str:
    t = f"json_type(j, '$.{field}')"
    v = f"(j ->> '$.{field}')"
    return (f"CASE WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {v}::DOUBLE "
            f"WHEN {t} = 'VARCHAR' AND {v} = 'NaN' THEN 'NaN'::DOUBLE "
            f"WHEN {t} = 'VARCHAR' AND {v} = 'Infinity' THEN 'Infinity'::DOUBLE "
            f"WHEN {t} = 'VARCHAR' AND {v} = '-Infinity' THEN '-Infinity'::DOUBLE END")


def _int(field: str) -> str:
    t = f"json_type(j, '$.{field}')"
    return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.{field}' AS INTEGER) END"


def _round3(x: str) -> str:
    """Half-up rounding of a double's shortest decimal form to 3 places (NaN and NULL kept)."""
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN'::DOUBLE "
            f"ELSE round(({x})::VARCHAR::DECIMAL(38, 18), 3)::DOUBLE END")


_MEASURES = "pm25, pm10, co2, temperature, humidity, aqi"

DECODED_CTE = f"""
parsed AS (
    SELECT seq, arrived_at, msg_key, msg_value, try(decode(msg_value)) AS txt FROM sensor_messages
),
objects AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                   THEN txt::JSON END AS j
    FROM parsed
),
fields AS (
    SELECT seq, arrived_at, msg_key, msg_value, j,
           {_text('deviceId')} AS device_id,
           {_text('locationId')} AS location_id,
           {_text('timestamp')} AS ts_text,
           {_double('pm25')} AS pm25, {_double('pm10')} AS pm10, {_double('co2')} AS co2,
           {_double('temperature')} AS temperature, {_double('humidity')} AS humidity, {_int('aqi')} AS aqi
    FROM objects
),
timed AS (
    SELECT *, CASE WHEN regexp_matches(ts_text, '{_ISO}')
                   THEN date_trunc('millisecond', TRY_CAST(trim(ts_text) AS TIMESTAMPTZ)) END AS ts
    FROM fields
),
decoded AS (
    SELECT seq, arrived_at, device_id, location_id, ts, CAST(ts AS DATE) AS day, {_MEASURES}, msg_value
    FROM timed
    WHERE j IS NOT NULL AND device_id IS NOT NULL AND location_id IS NOT NULL AND ts IS NOT NULL
)"""

_VALID = """(pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 BETWEEN 0 AND 500
     AND pm10 IS NOT NULL AND NOT isnan(pm10) AND pm10 BETWEEN 0 AND 600
     AND co2 IS NOT NULL AND NOT isnan(co2) AND co2 BETWEEN 250 AND 10000
     AND temperature IS NOT NULL AND NOT isnan(temperature) AND temperature BETWEEN -50 AND 70
     AND humidity IS NOT NULL AND NOT isnan(humidity) AND humidity BETWEEN 0 AND 100
     AND aqi IS NOT NULL AND aqi BETWEEN 0 AND 500)"""

_SCORE_RAW = ("greatest(abs(pm25 - 12) / 35, abs(pm10 - 25) / 80, abs(co2 - 420) / 800, "
              "abs(temperature - 20) / 20, abs(humidity - 50) / 35)")

ENRICHED_CTE = DECODED_CTE + f""",
scored AS (
    SELECT *, {_round3('raw_score')} AS anomaly_score,
           CASE WHEN {_VALID} THEN 'VALID' ELSE 'INVALID' END AS quality_status
    FROM (SELECT *, {_SCORE_RAW} AS raw_score FROM decoded)
),
enriched AS (
    SELECT seq, arrived_at, device_id, location_id, ts, day, {_MEASURES}, anomaly_score,
           CASE WHEN quality_status = 'INVALID' THEN 'DATA_QUALITY'
                WHEN aqi >= 151 OR co2 >= 2000 THEN 'CRITICAL'
                WHEN aqi >= 101 OR co2 >= 1200 OR anomaly_score >= 2.5 THEN 'WARNING'
                ELSE 'NORMAL' END AS alert_level,
           quality_status, arrived_at AS processed_at,
           greatest((epoch_us(arrived_at) // 1000) - (epoch_us(ts) // 1000), 0)::BIGINT AS processing_latency_ms,
           epoch_us(arrived_at) // 60000000 AS batch_id
    FROM scored
),
valid AS (SELECT * FROM enriched WHERE quality_status = 'VALID')"""

_READING_COLS = ("device_id, day, ts, location_id, pm25, pm10, co2, temperature, humidity, aqi, anomaly_score, "
                 "alert_level, quality_status, processed_at, processing_latency_ms")
_LATEST_COLS = ("device_id, location_id, ts, pm25, pm10, co2, temperature, humidity, aqi, anomaly_score, "
                "alert_level, quality_status, processed_at, processing_latency_ms")

TABLES_CTE = ENRICHED_CTE + f""",
by_device AS (
    SELECT {_READING_COLS}, seq FROM valid
    QUALIFY row_number() OVER (PARTITION BY device_id, day, ts ORDER BY seq DESC) = 1
),
by_location AS (
    SELECT {_READING_COLS}, seq FROM valid
    QUALIFY row_number() OVER (PARTITION BY location_id, day, ts, device_id ORDER BY seq DESC) = 1
),
latest AS (
    SELECT {_LATEST_COLS}, seq FROM valid
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, seq DESC) = 1
),
alerts AS (
    SELECT device_id, day, ts, 'AIR_QUALITY' AS alert_type, location_id, alert_level,
           'Air quality ' || alert_level || ': AQI ' || aqi::VARCHAR || ', CO2 '
               || CASE WHEN co2 = floor(co2) AND abs(co2) < 1e7 THEN printf('%.1f', co2) ELSE co2::VARCHAR END
               || ' ppm' AS message,
           'AQI' AS metric, aqi::DOUBLE AS metric_value,
           CASE WHEN alert_level = 'CRITICAL' THEN 151.0 ELSE 101.0 END AS threshold, anomaly_score
    FROM valid WHERE alert_level IN ('WARNING', 'CRITICAL')
    QUALIFY row_number() OVER (PARTITION BY device_id, day, ts ORDER BY seq DESC) = 1
),
metrics AS (
    SELECT batch_id, max(arrived_at) AS updated_at, count(*) AS records_processed,
           count(*) FILTER (WHERE quality_status = 'INVALID') AS invalid_records,
           count(*) FILTER (WHERE quality_status = 'VALID' AND alert_level IN ('WARNING', 'CRITICAL'))
               AS alerts_generated,
           avg(processing_latency_ms) AS avg_latency_ms, max(processing_latency_ms) AS max_latency_ms
    FROM enriched GROUP BY batch_id
),
windowed AS (
    SELECT v.*, (epoch_us(ts) // 10000000) * 10000000 - k * 10000000 AS start_us
    FROM valid v, range(6) r(k)
),
windows AS (
    SELECT device_id, location_id, CAST(to_timestamp(start_us // 1000000) AS DATE) AS day,
           to_timestamp(start_us // 1000000) AS window_start, to_timestamp((start_us + 60000000) // 1000000) AS window_end,
           count(*) AS sample_count, avg(pm25) AS avg_pm25, avg(pm10) AS avg_pm10, avg(co2) AS avg_co2,
           avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(aqi::DOUBLE) AS avg_aqi,
           max(aqi) AS max_aqi
    FROM windowed GROUP BY device_id, location_id, start_us
),
per_batch_newest AS (
    SELECT device_id, batch_id AS emitted_batch, ts, seq, location_id, pm25, pm10, co2, temperature, humidity,
           aqi, anomaly_score, alert_level, arrived_at
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY device_id, batch_id ORDER BY ts DESC, seq DESC) = 1
),
changes AS (
    SELECT * FROM (
        SELECT *, max(ts) OVER (PARTITION BY device_id ORDER BY emitted_batch
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ts
        FROM per_batch_newest)
    WHERE before_ts IS NULL OR ts > before_ts
),
live AS (
    SELECT emitted_batch, device_id, location_id, ts, alert_level,
           'Air quality ' || alert_level || ': AQI ' || aqi::VARCHAR AS message
    FROM changes WHERE alert_level IN ('WARNING', 'CRITICAL')
)"""


def _q(body: str, cte: str = TABLES_CTE) -> str:
    return f"WITH {cte}\n{body}"


_DIRECT = """direct AS (
    SELECT request_id, received_at, device_id, date_trunc('millisecond', coalesce(ts, received_at)) AS ts,
           location_id, pm25, pm10, co2, temperature, humidity, aqi
    FROM direct_readings
),
direct_rows AS (
    SELECT device_id, CAST(ts AS DATE) AS day, ts, location_id, pm25, pm10, co2, temperature, humidity, aqi,
           NULL::DOUBLE AS anomaly_score, NULL::VARCHAR AS alert_level, NULL::VARCHAR AS quality_status,
           NULL::TIMESTAMPTZ AS processed_at, NULL::BIGINT AS processing_latency_ms, request_id, received_at
    FROM direct
    QUALIFY row_number() OVER (PARTITION BY device_id, CAST(ts AS DATE), ts ORDER BY request_id DESC) = 1
)"""

_BOX = """box AS (
    SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE min(latitude) - 0.01 END AS min_latitude,
           CASE WHEN count(*) = 0 THEN 1.0 ELSE max(latitude) + 0.01 END AS max_latitude,
           CASE WHEN count(*) = 0 THEN 0.0 ELSE min(longitude) - 0.01 END AS min_longitude,
           CASE WHEN count(*) = 0 THEN 1.0 ELSE max(longitude) + 0.01 END AS max_longitude
    FROM stations
)"""

_STATION_BOX = _BOX + """,
positions AS (
    SELECT location_id,
           12 + (longitude - min_longitude) / greatest(max_longitude - min_longitude, 0.001) * 76 AS x,
           88 - (latitude - min_latitude) / greatest(max_latitude - min_latitude, 0.001) * 76 AS y
    FROM stations, box
),
health AS (
    SELECT s.location_id, s.name, count(d.device_id) AS device_count,
           CASE max(CASE l.alert_level WHEN 'CRITICAL' THEN 2 WHEN 'WARNING' THEN 1 ELSE 0 END)
               WHEN 2 THEN 'CRITICAL' WHEN 1 THEN 'WARNING' ELSE 'NORMAL' END AS worst_level
    FROM stations s LEFT JOIN sensors d ON d.location_id = s.location_id
    LEFT JOIN latest l ON l.device_id = d.device_id
    GROUP BY s.location_id, s.name
)"""

_PLACE = ("nullif(concat_ws(', ', nullif(city, ''), nullif(country, '')), '')")

_TRIM = r"regexp_replace({c}, '^[\s\x{{00A0}}\x{{FEFF}}\x{{2000}}-\x{{200B}}\x{{3000}}]+|[\s\x{{00A0}}\x{{FEFF}}\x{{2000}}-\x{{200B}}\x{{3000}}]+$', '', 'g')"


def _trim(c: str) -> str:
    return _TRIM.format(c=c)


EQUIVALENT_SQL: dict[str, str] = {
    "decode_messages": _q(f"SELECT seq, arrived_at, device_id, location_id, ts, day, {_MEASURES} FROM decoded",
                          DECODED_CTE),
    "enrich_readings": _q("SELECT * EXCLUDE (batch_id) FROM enriched", ENRICHED_CTE),
    "readings_by_device_day": _q("SELECT * FROM by_device"),
    "readings_by_location_day": _q("SELECT * FROM by_location"),
    "latest_reading_by_device": _q("SELECT * FROM latest"),
    "latest_reading_by_arrival": _q(f"""SELECT {_LATEST_COLS}, seq FROM valid
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY batch_id DESC, ts DESC, seq DESC) = 1"""),
    "alerts_by_device_day": _q("SELECT * FROM alerts"),
    "batch_metrics": _q("SELECT * FROM metrics"),
    "latest_metrics": _q("SELECT 'latest' AS metric_id, * FROM metrics ORDER BY batch_id DESC LIMIT 1"),
    "rolling_window_stats": _q("SELECT * FROM windows"),
    "rolling_window_stream": _q("""SELECT device_id, location_id, CAST(to_timestamp(start_us // 1000000) AS DATE) AS day,
           to_timestamp(start_us // 1000000) AS window_start, to_timestamp((start_us + 60000000) // 1000000) AS window_end,
           count(*) AS sample_count, avg(pm25) AS avg_pm25, avg(pm10) AS avg_pm10, avg(co2) AS avg_co2,
           avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(aqi::DOUBLE) AS avg_aqi,
           max(aqi) AS max_aqi
        FROM (
            SELECT w.*, m.watermark FROM windowed w LEFT JOIN (
                SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       - INTERVAL 120 SECOND AS watermark
                FROM (SELECT batch_id, max(ts) AS bmax FROM valid GROUP BY batch_id)) m USING (batch_id))
        WHERE watermark IS NULL OR start_us + 60000000 > epoch_us(watermark)
        GROUP BY device_id, location_id, start_us"""),
    "hourly_station_rollup": _q("""SELECT location_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
           count(DISTINCT device_id) AS devices, avg(aqi::DOUBLE) AS avg_aqi, avg(pm25) AS avg_pm25,
           avg(co2) AS avg_co2, max(aqi) AS max_aqi,
           count(*) FILTER (WHERE alert_level = 'CRITICAL') AS critical_readings,
           count(*) FILTER (WHERE alert_level = 'WARNING') AS warning_readings
        FROM by_device GROUP BY location_id, date_trunc('hour', ts)"""),
    "recompute_aqi": _q("""SELECT seq, device_id, ts, pm25, pm10, aqi, aqi_computed, aqi = aqi_computed AS agrees
        FROM (SELECT *, CASE WHEN pm25 IS NULL OR pm10 IS NULL OR isnan(pm25) OR isnan(pm10) THEN NULL
                   ELSE least(greatest(floor(greatest(pm25 / 35.4 * 100, pm10 / 154 * 100) + 0.5), 1), 500)::INTEGER
                   END AS aqi_computed FROM decoded)""", DECODED_CTE),
    "invalid_message_quarantine": _q("""SELECT seq, arrived_at, try(decode(msg_key)) AS msg_key, msg_value,
           CASE WHEN j IS NULL THEN 'not json' WHEN device_id IS NULL THEN 'missing device'
                WHEN location_id IS NULL THEN 'missing location' ELSE 'bad timestamp' END AS reason
        FROM timed WHERE NOT (j IS NOT NULL AND device_id IS NOT NULL AND location_id IS NOT NULL
                              AND ts IS NOT NULL)""", DECODED_CTE),
    "read_stored_readings": "SELECT * FROM stored_readings",
    "ingest_direct": f"WITH {_DIRECT} SELECT * EXCLUDE (received_at) FROM direct_rows",
    "upsert_readings": _q(f"""SELECT {_READING_COLS} FROM (
            SELECT {_READING_COLS}, 1 AS side FROM by_device
            UNION ALL SELECT {_READING_COLS}, 0 AS side FROM stored_readings)
        QUALIFY row_number() OVER (PARTITION BY device_id, day, ts ORDER BY side DESC) = 1"""),
    "history_rebuild": _q(f"""SELECT {_READING_COLS}, origin FROM (
            SELECT {_READING_COLS}, 'stored' AS origin, 0 AS tier, NULL::TIMESTAMPTZ AS written, 0 AS pref
            FROM stored_readings
            UNION ALL SELECT {_READING_COLS}, 'direct', 1, received_at, 0 FROM direct_rows
            UNION ALL SELECT {_READING_COLS}, 'stream', 1, processed_at, 1 FROM by_device)
        QUALIFY row_number() OVER (PARTITION BY device_id, day, ts
                                   ORDER BY tier DESC, written DESC NULLS LAST, pref DESC) = 1""",
                          TABLES_CTE + ",\n" + _DIRECT),
    "device_readings": _q("""SELECT device_id, day, rank, ts, location_id, pm25, pm10, co2, temperature, humidity,
           aqi, anomaly_score, alert_level, quality_status, processed_at, processing_latency_ms FROM (
           SELECT *, row_number() OVER (PARTITION BY device_id, day ORDER BY ts DESC)::INTEGER AS rank
           FROM by_device) WHERE rank <= 100"""),
    "location_readings": _q("""SELECT location_id, day, rank, ts, device_id, pm25, pm10, co2, temperature, humidity,
           aqi, anomaly_score, alert_level, quality_status, processed_at, processing_latency_ms FROM (
           SELECT *, row_number() OVER (PARTITION BY location_id, day ORDER BY ts DESC, device_id)::INTEGER AS rank
           FROM by_location) WHERE rank <= 100"""),
    "device_alerts": _q("""SELECT device_id, day, rank, ts, alert_type, location_id, alert_level, message, metric,
           metric_value, threshold, anomaly_score FROM (
           SELECT *, row_number() OVER (PARTITION BY device_id, day ORDER BY ts DESC, alert_type)::INTEGER AS rank
           FROM alerts) WHERE rank <= 20"""),
    "device_aggregates": _q("""SELECT device_id, day, rank, window_start, window_end, location_id, sample_count,
           avg_pm25, avg_pm10, avg_co2, avg_temperature, avg_humidity, avg_aqi, max_aqi FROM (
           SELECT *, row_number() OVER (PARTITION BY device_id, day ORDER BY window_start DESC, location_id)::INTEGER
               AS rank FROM windows) WHERE rank <= 30"""),
    "latest_reading_lookup": _q(f"""SELECT {_LATEST_COLS} FROM latest
        WHERE device_id IN (SELECT device_id FROM subscriptions)"""),
    "list_devices": """SELECT device_id,
           row_number() OVER (ORDER BY name COLLATE "C", device_id COLLATE "C")::INTEGER AS position,
           row_number() OVER (PARTITION BY location_id ORDER BY name COLLATE "C", device_id COLLATE "C")::INTEGER
               AS station_position,
           name, external_id, location_id, status, metrics, installed_at, last_seen_at FROM sensors""",
    "list_locations": """SELECT location_id,
           row_number() OVER (ORDER BY name COLLATE "C", location_id COLLATE "C")::INTEGER AS position,
           name, description, latitude, longitude, address, city, country FROM stations""",
    "api_reading_export": """SELECT device_id AS deviceId, location_id AS locationId, ts AS timestamp, pm25, pm10, co2,
           temperature, humidity, aqi, anomaly_score AS anomalyScore, alert_level AS alertLevel,
           quality_status AS qualityStatus, processed_at AS processedAt,
           coalesce(processing_latency_ms::DOUBLE, 0.0) AS processingLatencyMs FROM stored_readings""",
    "api_alert_export": _q("""SELECT device_id AS deviceId, location_id AS locationId, ts AS timestamp,
           alert_level AS alertLevel, alert_type AS alertType, message, metric, metric_value AS metricValue,
           threshold, anomaly_score AS anomalyScore FROM alerts"""),
    "api_aggregate_export": _q("""SELECT device_id AS deviceId, location_id AS locationId,
           window_start AS windowStart, window_end AS windowEnd, sample_count AS sampleCount, avg_pm25 AS avgPm25,
           avg_pm10 AS avgPm10, avg_co2 AS avgCo2, avg_temperature AS avgTemperature,
           avg_humidity AS avgHumidity, avg_aqi AS avgAqi, max_aqi AS maxAqi FROM windows"""),
    "api_metrics_export": _q("""SELECT updated_at AS updatedAt, batch_id AS batchId,
           records_processed AS recordsProcessed, invalid_records AS invalidRecords,
           alerts_generated AS alertsGenerated, avg_latency_ms AS avgLatencyMs,
           max_latency_ms::DOUBLE AS maxLatencyMs FROM metrics ORDER BY batch_id DESC LIMIT 1"""),
    "reading_series": _q("""SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY ts)::INTEGER AS position,
           ts, aqi, pm25, floor(co2 / 10 + 0.5)::BIGINT AS co2_tens FROM by_device"""),
    "aggregate_series": _q("""SELECT device_id,
           row_number() OVER (PARTITION BY device_id ORDER BY window_start, location_id)::INTEGER AS position,
           location_id, window_start, floor(avg_aqi + 0.5)::BIGINT AS avg_aqi_rounded, max_aqi FROM windows"""),
    "merge_history": _q("""SELECT device_id, (count(*) OVER (PARTITION BY device_id) - newest + 1)::INTEGER AS position,
           ts, source, location_id, pm25, pm10, co2, temperature, humidity, aqi FROM (
           SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC) AS newest FROM (
               SELECT * FROM (
                   SELECT device_id, ts, source, location_id, pm25, pm10, co2, temperature, humidity, aqi,
                          row_number() OVER (PARTITION BY device_id, ts ORDER BY pref DESC) AS r
                   FROM (SELECT *, 'incoming' AS source, 1 AS pref FROM by_device
                         UNION ALL BY NAME SELECT *, 'current' AS source, 0 AS pref FROM stored_readings))
               WHERE r = 1))
        WHERE newest <= 60"""),
    "merge_latest": _q("""SELECT coalesce(i.device_id, c.device_id) AS device_id,
           CASE WHEN i.device_id IS NOT NULL AND (c.device_id IS NULL OR i.ts >= c.ts) THEN 'incoming'
                ELSE 'current' END AS source,
           CASE WHEN i.device_id IS NOT NULL AND (c.device_id IS NULL OR i.ts >= c.ts) THEN i.location_id ELSE c.location_id END AS location_id,
           CASE WHEN i.device_id IS NOT NULL AND (c.device_id IS NULL OR i.ts >= c.ts) THEN i.ts ELSE c.ts END AS ts,
           CASE WHEN i.device_id IS NOT NULL AND (c.device_id IS NULL OR i.ts >= c.ts) THEN i.pm25 ELSE c.pm25 END AS pm25,
           CASE WHEN i.device_id IS NOT NULL AND (c.device_id IS NULL OR i.ts >= c.ts) THEN i.pm10 ELSE c.pm10 END AS pm10,
           CASE WHEN i.device_id IS NOT NULL AND (c.device_id IS NULL OR i.ts >= c.ts) THEN i.co2 ELSE c.co2 END AS co2,
           CASE WHEN i.device_id IS NOT NULL AND (c.device_id IS NULL OR i.ts >= c.ts) THEN i.temperature ELSE c.temperature END AS temperature,
           CASE WHEN i.device_id IS NOT NULL AND (c.device_id IS NULL OR i.ts >= c.ts) THEN i.humidity ELSE c.humidity END AS humidity,
           CASE WHEN i.device_id IS NOT NULL AND (c.device_id IS NULL OR i.ts >= c.ts) THEN i.aqi ELSE c.aqi END AS aqi,
           CASE WHEN i.device_id IS NOT NULL AND (c.device_id IS NULL OR i.ts >= c.ts) THEN i.alert_level ELSE c.alert_level END AS alert_level
        FROM (SELECT * FROM stored_readings QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC) = 1) c
        FULL OUTER JOIN latest i ON i.device_id = c.device_id"""),
    "recent_alerts": _q("""SELECT device_id, rank, ts, source, alert_level, message, alert_type, metric, metric_value,
           threshold, anomaly_score FROM (
           SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC)::INTEGER AS rank FROM (
               SELECT * FROM (
                   SELECT *, row_number() OVER (PARTITION BY device_id, ts ORDER BY pref DESC) AS r FROM (
                       SELECT device_id, ts, 'stored' AS source, alert_level, message, alert_type, metric,
                              metric_value, threshold, anomaly_score, 1 AS pref FROM alerts
                       UNION ALL
                       SELECT device_id, ts, 'live', alert_level, message, 'AIR_QUALITY', 'AQI', 0.0, 0.0, 0.0, 0
                       FROM live))
               WHERE r = 1))
        WHERE rank <= 5"""),
    "sensor_metadata": """SELECT d.device_id, d.external_id, d.name, d.location_id, s.name AS location_name, d.status,
           list_sort(list_distinct(d.metrics)) AS metrics, d.installed_at, d.last_seen_at, d.updated_at
        FROM sensors d JOIN stations s ON s.location_id = d.location_id""",
    "sensor_last_seen": _q("""SELECT coalesce(m.device_id, l.device_id) AS device_id, m.external_id, m.name,
           m.location_id, m.location_name, m.status, m.metrics, m.installed_at,
           greatest(m.last_seen_at, l.ts) AS last_seen_at, greatest(m.updated_at, l.processed_at) AS updated_at
        FROM (SELECT d.device_id, d.external_id, d.name, d.location_id, s.name AS location_name, d.status,
                     list_sort(list_distinct(d.metrics)) AS metrics, d.installed_at, d.last_seen_at, d.updated_at
              FROM sensors d JOIN stations s ON s.location_id = d.location_id) m
        FULL OUTER JOIN latest l ON l.device_id = m.device_id"""),
    "device_status": _q("""SELECT d.device_id, d.name, d.status, d.location_id,
           coalesce(s.name, 'Unknown location') AS location_name, l.ts, l.pm25, l.pm10, l.co2, l.temperature,
           l.humidity, l.aqi, coalesce(l.alert_level, 'NORMAL') AS alert_level
        FROM sensors d LEFT JOIN stations s ON s.location_id = d.location_id
        LEFT JOIN latest l ON l.device_id = d.device_id"""),
    "station_sensors": _q(f"""SELECT s.location_id, s.name AS station_name, {_PLACE} AS place, d.device_id,
           d.name AS device_name, l.ts, l.aqi, l.pm25, l.co2, l.temperature,
           coalesce(l.alert_level, 'NORMAL') AS alert_level
        FROM stations s JOIN sensors d ON d.location_id = s.location_id
        LEFT JOIN latest l ON l.device_id = d.device_id"""),
    "station_health": _q("SELECT * FROM health", TABLES_CTE + ",\n" + _STATION_BOX),
    "fleet_summary": _q("""SELECT (SELECT count(*) FROM stations) AS stations, (SELECT count(*) FROM sensors) AS devices,
           (SELECT count(*) FROM latest WHERE alert_level IN ('WARNING', 'CRITICAL')) AS alerting_devices,
           (SELECT floor(avg_latency_ms + 0.5)::BIGINT FROM metrics ORDER BY batch_id DESC LIMIT 1)
               AS last_batch_latency_ms"""),
    "station_extent": f"WITH {_BOX} SELECT * FROM box",
    "station_positions": _q("SELECT * FROM positions", TABLES_CTE + ",\n" + _STATION_BOX),
    "station_map": _q(f"""SELECT s.location_id, s.name, {_PLACE} AS place, p.x, p.y, h.device_count, h.worst_level
        FROM stations s JOIN positions p USING (location_id) JOIN health h USING (location_id)""",
                      TABLES_CTE + ",\n" + _STATION_BOX),
    "silent_devices": _q("""SELECT d.device_id, d.name, d.status, d.location_id, l.ts AS last_ts,
           (epoch_us(TIMESTAMPTZ '2026-03-05 00:00:00+00') // 1000) - (epoch_us(l.ts) // 1000) AS silent_ms
        FROM sensors d LEFT JOIN latest l USING (device_id)
        WHERE l.ts IS NULL OR l.ts < TIMESTAMPTZ '2026-03-05 00:00:00+00' - INTERVAL 1 HOUR"""),
    "inactive_devices_reporting": _q("""SELECT d.device_id, d.status, count(*) AS readings, max(b.ts) AS last_ts
        FROM sensors d JOIN by_device b USING (device_id) WHERE d.status <> 'ACTIVE'
        GROUP BY d.device_id, d.status"""),
    "device_daily_summary": _q("""SELECT device_id, day, count(*) AS readings,
           count(*) FILTER (WHERE alert_level = 'NORMAL') AS normal,
           count(*) FILTER (WHERE alert_level = 'WARNING') AS warning,
           count(*) FILTER (WHERE alert_level = 'CRITICAL') AS critical,
           avg(aqi::DOUBLE) AS avg_aqi, max(aqi) AS max_aqi, avg(co2) AS avg_co2, min(ts) AS first_ts,
           max(ts) AS last_ts
        FROM by_device GROUP BY device_id, day"""),
    "station_daily_summary": _q("""SELECT location_id, day, count(*) AS readings, count(DISTINCT device_id) AS devices,
           count(*) FILTER (WHERE alert_level IN ('WARNING', 'CRITICAL')) AS alerts,
           (count(*) FILTER (WHERE alert_level IN ('WARNING', 'CRITICAL')))::DOUBLE / count(*) AS alert_share,
           avg(pm25) AS avg_pm25, avg(pm10) AS avg_pm10, max(aqi) AS max_aqi
        FROM by_location GROUP BY location_id, day"""),
    "device_relocations": _q("""SELECT device_id, location_id, readings, first_ts, last_ts, registered FROM (
           SELECT b.device_id, b.location_id, count(*) AS readings, min(b.ts) AS first_ts, max(b.ts) AS last_ts,
                  b.location_id = any_value(d.location_id) AS registered,
                  count(*) OVER (PARTITION BY b.device_id) AS places,
                  max(CASE WHEN b.location_id <> any_value(d.location_id) THEN 1 ELSE 0 END)
                      OVER (PARTITION BY b.device_id) AS away
           FROM by_device b JOIN sensors d ON d.device_id = b.device_id
           GROUP BY b.device_id, b.location_id)
        WHERE places >= 2 OR away = 1"""),
    "reading_gaps": _q("""SELECT device_id, prev AS gap_start, ts AS gap_end, (epoch_us(ts) // 1000) - (epoch_us(prev) // 1000) AS gap_ms
        FROM (SELECT device_id, ts, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS prev
              FROM (SELECT DISTINCT device_id, ts FROM by_device))
        WHERE prev IS NOT NULL AND (epoch_us(ts) // 1000) - (epoch_us(prev) // 1000) > 600000"""),
    "subscription_fanout": """SELECT s.device_id, count(DISTINCT client_id) AS clients, count(*) AS subscriptions,
           count(*) FILTER (WHERE subscribed_at <= TIMESTAMPTZ '2026-03-05 00:00:00+00'
                            AND (unsubscribed_at IS NULL OR unsubscribed_at > TIMESTAMPTZ '2026-03-05 00:00:00+00'))
               AS open_at,
           s.device_id IN (SELECT device_id FROM sensors) AS registered
        FROM subscriptions s GROUP BY s.device_id""",
    "top_polluted_stations": _q("""SELECT day, rank, location_id, name, avg_aqi, readings FROM (
           SELECT b.day, b.location_id, avg(b.aqi::DOUBLE) AS avg_aqi, count(*) AS readings,
                  row_number() OVER (PARTITION BY b.day ORDER BY avg(b.aqi::DOUBLE) DESC, b.location_id)::INTEGER AS rank
           FROM by_location b GROUP BY b.day, b.location_id HAVING count(*) >= 10) t
        LEFT JOIN stations s USING (location_id) WHERE rank <= 10"""),
    "critical_alert_leaders": _q("""SELECT row_number() OVER (ORDER BY critical_alerts DESC, device_id)::INTEGER AS rank,
           device_id, critical_alerts, last_ts FROM (
           SELECT device_id, count(*) AS critical_alerts, max(ts) AS last_ts FROM alerts
           WHERE alert_level = 'CRITICAL' GROUP BY device_id)
        ORDER BY critical_alerts DESC, device_id LIMIT 20"""),
    "duplicate_delivery_report": _q("""SELECT device_id, ts, count(*) AS copies, count(DISTINCT seq) AS distinct_seqs,
           count(DISTINCT msg_value) AS distinct_payloads, min(seq) AS first_seq, max(seq) AS last_seq,
           (count(DISTINCT (pm25, pm10, co2, temperature, humidity, aqi)) > 1) AS conflicting
        FROM decoded GROUP BY device_id, ts HAVING count(*) >= 2""", DECODED_CTE),
    "late_arrival_report": _q("""SELECT device_id, count(*) AS readings, count(*) FILTER (WHERE lag_ms > 120000)
               AS late_readings, max(lag_ms) AS max_lag_ms,
           quantile_disc(lag_ms, 0.5) AS median_lag_ms,
           count(*) FILTER (WHERE ts < newest_before) AS out_of_order
        FROM (SELECT *, (epoch_us(arrived_at) // 1000) - (epoch_us(ts) // 1000) AS lag_ms,
                     max(ts) OVER (PARTITION BY device_id ORDER BY seq
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
              FROM decoded)
        GROUP BY device_id""", DECODED_CTE),
    "device_clock_skew": _q("""SELECT device_id, count(*) AS future_readings, max(lead_ms) AS max_lead_ms,
           min(seq) AS first_seq
        FROM (SELECT *, (epoch_us(ts) // 1000) - (epoch_us(arrived_at) // 1000) AS lead_ms FROM decoded) WHERE lead_ms > 300000
        GROUP BY device_id""", DECODED_CTE),
    "unregistered_reporters": _q("""SELECT device_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
           list_sort(list_distinct(list(location_id))) AS location_ids
        FROM decoded WHERE device_id NOT IN (SELECT device_id FROM sensors) GROUP BY device_id""", DECODED_CTE),
    "alert_episodes": _q("""SELECT device_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS alerts,
           count(*) FILTER (WHERE alert_level = 'CRITICAL') AS critical_alerts, max(metric_value)::INTEGER AS peak_aqi,
           arg_min(location_id, (ts, location_id)) AS location_id
        FROM (SELECT *, sum(start) OVER (PARTITION BY device_id ORDER BY ts, location_id) AS episode FROM (
                  SELECT *, CASE WHEN prev IS NULL OR (epoch_us(ts) // 1000) - (epoch_us(prev) // 1000) > 300000 THEN 1 ELSE 0 END
                      AS start
                  FROM (SELECT *, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS prev FROM alerts)))
        GROUP BY device_id, episode"""),
    "station_latest_rollup": _q("""SELECT s.location_id, s.name, s.latitude, s.longitude, count(l.device_id) AS reporting_devices,
           avg(l.aqi::DOUBLE) AS mean_aqi, max(l.aqi) AS peak_aqi, max(l.ts) AS last_ts
        FROM stations s LEFT JOIN sensors d ON d.location_id = s.location_id LEFT JOIN latest l ON l.device_id = d.device_id
        GROUP BY s.location_id, s.name, s.latitude, s.longitude"""),
    "remove_devices": """SELECT * FROM sensors WHERE device_id IN
           (SELECT device_id FROM sensor_changes WHERE op = 'remove')""",
    "remove_locations": """SELECT * FROM stations WHERE location_id IN
           (SELECT location_id FROM station_changes WHERE op = 'remove')""",
}
