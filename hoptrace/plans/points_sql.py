"""Reference SQL (DuckDB dialect) stating what the exported points hold."""

from hoptrace.plans.segmentation_sql import WITH_SEGMENTS

FIELDS = ["start", "end", "rtt", "offset", "ue_xran", "xran_epc", "epc_cloudlet", "cloudlet_proc", "cloudlet_epc", "epc_xran", "xran_ue", "ue_xran_adjust", "xran_ue_adjust"]

EXPORT_DASHBOARD_POINTS_SQL = WITH_SEGMENTS + "SELECT flow, sequence, start AS time, " + ", ".join(f'"{f}" / 1000000.0 AS "{f}"' for f in FIELDS) + " FROM segments"
