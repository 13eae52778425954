"""Reference SQL (DuckDB dialect) stating what the ingest job loads."""

LOAD_PROBE_RECORDS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM probe_records),
v AS (
    SELECT *, regexp_extract(data_time,
               '^([A-Z][a-z]{2}) (\d{2}), (\d{4}) (\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))? ([A-Z]+)$',
               ['mon', 'dd', 'yyyy', 'hh', 'mi', 'ss', 'fracdot', 'frac', 'zone']) AS m
    FROM d
    WHERE regexp_full_match(sequence, '\d+/\d+')
      AND TRY_CAST(split_part(sequence, '/', 1) AS BIGINT) BETWEEN 0 AND 65535
      AND TRY_CAST(split_part(sequence, '/', 2) AS BIGINT) BETWEEN 0 AND 65535
      AND epoch IS NOT NULL AND isfinite(epoch)
)
SELECT probe, src, dst, flow, CAST(split_part(sequence, '/', 1) AS INTEGER) AS seq,
       CAST(round(epoch * 1000000) AS BIGINT) AS t_us,
       CASE WHEN regexp_full_match(data_time, '([A-Z][a-z]{2}) (\d{2}), (\d{4}) (\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))? ([A-Z]+)')
                 AND m.zone = 'UTC'
                 AND list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], m.mon) IS NOT NULL
            THEN epoch_us(try_strptime(m.yyyy || '-' || m.mon || '-' || m.dd || ' ' || m.hh || ':' || m.mi || ':' || m.ss,
                                       '%Y-%b-%d %H:%M:%S'))
                 + CAST(rpad(left(m.frac, 6), 6, '0') AS BIGINT) END AS payload_us,
       nullif(gtp_src, 'NA') AS gtp_src, nullif(gtp_dst, 'NA') AS gtp_dst, written_at,
       CAST(make_timestamp(CAST(round(epoch * 1000000) AS BIGINT)) AS DATE) AS day
FROM v
"""
