"""Reference SQL (DuckDB dialect) stating what the backup and retention jobs return."""

EXPORT_MEASUREMENTS_CSV_SQL = r"""
SELECT 'records_' || probe AS measurement, count(*) AS rows FROM probe_records GROUP BY probe
UNION ALL SELECT 'rtts_' || probe, count(*) FROM probe_rtts GROUP BY probe
UNION ALL SELECT 'clock_lines', count(*) FROM clock_lines HAVING count(*) > 0
"""

SNAPSHOT_TABLES_SQL = r"""
SELECT 'probe_records' AS table_name, count(*) AS rows FROM probe_records
UNION ALL SELECT 'probe_rtts', count(*) FROM probe_rtts
UNION ALL SELECT 'clock_lines', count(*) FROM clock_lines
UNION ALL SELECT 'ping_lines', count(*) FROM ping_lines
UNION ALL SELECT 'frames', count(*) FROM frames
UNION ALL SELECT 'devices', count(*) FROM devices
UNION ALL SELECT 'path_steps', count(*) FROM path_steps
UNION ALL SELECT 'endpoints', count(*) FROM endpoints
"""

APPLY_RETENTION_SQL = r"""
SELECT probe, src, dst, data_time, epoch, identifier, sequence, htime, gtp_src, gtp_dst, flow, written_at
FROM probe_records WHERE epoch >= epoch(TIMESTAMPTZ '2026-03-06 00:00:00+00')
"""
