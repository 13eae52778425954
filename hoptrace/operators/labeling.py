"""Attach path steps to probe sightings.

Addresses get a *role*: an infrastructure role from the endpoint table, or
``UE`` for any device address. A sighting at probe P on link (src role, dst
role) is the step of the path with that (probe, src role, dst role).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptrace.functions.timefns import epoch_to_us
from hoptrace.operators.common import bounded_broadcast

UE_ROLE = "UE"
UNKNOWN_LEG = "unknown"


def address_roles(endpoints: DataFrame, devices: DataFrame) -> DataFrame:
    """(addr, role): the endpoint role of an address, else 'UE' for a device address.

    One aggregation over both tables: each address keeps its endpoint role if
    it has one (the smallest, should an address repeat), else 'UE'.
    """
    infra = endpoints.where(F.col("addr").isNotNull() & F.col("role").isNotNull()).select(
        "addr", F.struct(F.lit(0).alias("rank"), F.col("role").alias("role")).alias("_r")
    )
    ue = devices.where(F.col("ue_addr").isNotNull()).select(
        F.col("ue_addr").alias("addr"), F.struct(F.lit(1).alias("rank"), F.lit(UE_ROLE).alias("role")).alias("_r")
    )
    return infra.unionByName(ue).groupBy("addr").agg(F.min("_r").alias("_r")).select("addr", "_r.role")


def with_roles(records: DataFrame, roles: DataFrame) -> DataFrame:
    """Add src_role and dst_role (NULL for addresses of no known role)."""
    r = bounded_broadcast(roles)
    src = r.select(F.col("addr").alias("_src_addr"), F.col("role").alias("src_role"))
    dst = r.select(F.col("addr").alias("_dst_addr"), F.col("role").alias("dst_role"))
    out = records.join(src, records["src"] == src["_src_addr"], "left").drop("_src_addr")
    return out.join(dst, out["dst"] == dst["_dst_addr"], "left").drop("_dst_addr")


def step_table(path_steps: DataFrame) -> DataFrame:
    """One row per (probe, src_role, dst_role); repeated path rows are copies."""
    return (
        path_steps.select("probe", "src_role", "dst_role", "step", "direction", "leg", "offset_sign")
        .where(F.col("step").isNotNull())
        .groupBy("probe", "src_role", "dst_role")
        .agg(F.min_by(F.struct("step", "direction", "leg", "offset_sign"), F.col("step")).alias("_s"))
        .select("probe", "src_role", "dst_role", "_s.*")
    )


def label_steps(records: DataFrame, path_steps: DataFrame, roles: DataFrame, keep_unmatched: bool = True) -> DataFrame:
    """Records with src_role, dst_role, step, direction, leg (and offset_sign).

    With ``keep_unmatched`` every record is kept and an unmatched one has leg
    'unknown' with NULL step; otherwise unmatched records are dropped.
    """
    steps = bounded_broadcast(step_table(path_steps), bound=path_steps)
    labelled = with_roles(records, roles).join(
        steps, ["probe", "src_role", "dst_role"], "left" if keep_unmatched else "inner"
    )
    if keep_unmatched:
        labelled = labelled.withColumn("leg", F.coalesce(F.col("leg"), F.lit(UNKNOWN_LEG)))
    return labelled


def labelled_sightings(records: DataFrame, path_steps: DataFrame, roles: DataFrame,
                       extra: list[str] | None = None) -> DataFrame:
    """Sightings on a step of the path: flow, sequence, probe, src, dst, step, t (µs), plus ``extra`` columns."""
    extra = list(extra or [])
    base = records.select("probe", "src", "dst", "flow", "sequence", epoch_to_us("epoch").alias("t"), *extra)
    return label_steps(base, path_steps, roles, keep_unmatched=False).select(
        "flow", "sequence", "probe", "src", "dst", "step", "t", *extra
    )


# Address rules of the older labeller: the edge server and the three core
# addresses it treated as one core.
RULE_EDGE = "172.18.0.10"
RULE_CORE = ("172.16.5.20", "172.16.9.1", "172.16.9.2")


def label_by_rules(records: DataFrame, edge: str = RULE_EDGE, core: tuple[str, ...] = RULE_CORE) -> DataFrame:
    """Direction and step of device, core and edge sightings from fixed address rules.

    Direction, first match wins: dst = edge is uplink, src = edge downlink,
    dst in core uplink, src in core downlink. The core probe's step depends on
    whether the packet is headed into the core.
    """
    src, dst = F.col("src"), F.col("dst")
    dst_core = dst.isin(*core)
    direction = (
        F.when(dst == edge, "uplink").when(src == edge, "downlink")
        .when(dst_core, "uplink").when(src.isin(*core), "downlink")
    )
    up = direction == "uplink"
    probe = F.col("probe")
    step = (
        F.when(direction.isNull(), F.lit(None))
        .when(probe == "ue", F.when(up, 0).otherwise(7))
        .when(probe == "cloudlet", F.when(up, 3).otherwise(4))
        .when(probe == "magma", F.when(up, F.when(dst_core, 1).otherwise(2)).otherwise(F.when(dst_core, 5).otherwise(6)))
    )
    return records.where(probe.isin("ue", "magma", "cloudlet")).select(
        "probe", "src", "dst", "flow", "sequence", "epoch", direction.alias("direction"), step.cast("int").alias("step")
    )


def address_names(endpoints: DataFrame, devices: DataFrame) -> DataFrame:
    """(addr, name): endpoint role, else the host of the device with that address."""
    infra = endpoints.where(F.col("addr").isNotNull()).groupBy("addr").agg(F.min("role").alias("name"))
    hosts = (
        devices.where(F.col("ue_addr").isNotNull())
        .groupBy(F.col("ue_addr").alias("addr")).agg(F.min_by("host", "device_id").alias("name"))
        .join(infra, "addr", "left_anti")
    )
    return infra.unionByName(hosts)


def name_endpoints(records: DataFrame, names: DataFrame) -> DataFrame:
    """Add src_name and dst_name: a known name, else the address itself."""
    n = bounded_broadcast(names)
    s = n.select(F.col("addr").alias("_sa"), F.col("name").alias("_sn"))
    d = n.select(F.col("addr").alias("_da"), F.col("name").alias("_dn"))
    out = records.join(s, records["src"] == s["_sa"], "left")
    out = out.join(d, out["dst"] == d["_da"], "left")
    return out.withColumn("src_name", F.coalesce("_sn", "src")).withColumn("dst_name", F.coalesce("_dn", "dst")).drop(
        "_sa", "_sn", "_da", "_dn"
    )
