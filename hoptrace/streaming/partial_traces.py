"""Sum up sightings in the task that reads them, so that a stream keeps and moves few rows.

The sightings of one ping arrive close together, from up to every step of the
path. Those of one key within one span of ``gap_us`` surely belong to the same
trace, so they become one row with the times that the trace needs. Spark then
joins these rows into traces as it would join single sightings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hoptrace.operators.topology import Topology

ROWS_AT_ONCE = 250_000  # some 100 MB while they are sorted and grouped


def partial_traces(sightings: DataFrame, topo: Topology, gap_us: int) -> DataFrame:
    """One row per key and span of time of each task's ``sightings`` (flow, sequence, t, step, probe, src).

    Columns: flow, sequence, the earliest time ``t`` and the latest one ``last_t``,
    the earliest time of each step, ``ue_addr`` of the earliest first step,
    and whether each probe saw it. Sightings without a step belong to no trace;
    a row with ``on_path`` false gives the latest time among all sightings.
    """
    steps = [topo.step_column(s) for s in topo.step_ids]
    seen = [f"_seen{i}" for i, _ in enumerate(topo.probes)]
    types = ["flow long", "sequence string", "t long", "last_t long", *[f"{s} long" for s in steps], "ue_addr string", *[f"{s} boolean" for s in seen], "on_path boolean"]
    return sightings.select("flow", "sequence", "t", "step", "probe", "src").mapInArrow(
        _summing(list(topo.step_ids), steps, topo.first.step, list(topo.probes), seen, gap_us), ", ".join(types))


def _summing(step_ids: list[int], steps: list[str], first: int, probes: list[str], seen: list[str],
             gap_us: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = ["flow", "sequence", "span"]
    # Rows are in order of time, so the first value of a column is its earliest.
    wanted = [("t", "first"), ("t", "last"), *[(s, "first") for s in steps], ("ue_addr", "first"), *[(s, "any") for s in seen]]

    def summed(rows: pa.Table) -> Iterable[pa.RecordBatch]:
        latest = pc.max(rows["t"])
        rows = rows.filter(pc.is_valid(rows["step"])).sort_by([("t", "ascending"), ("src", "ascending")])
        columns = {"flow": rows["flow"], "sequence": rows["sequence"], "span": pc.divide(rows["t"], gap_us), "t": rows["t"]}
        at = {s: pc.equal(rows["step"], s) for s in step_ids}
        columns |= {c: pc.if_else(at[s], rows["t"], None) for s, c in zip(step_ids, steps, strict=True)}
        columns["ue_addr"] = pc.if_else(at[first], rows["src"], None)
        columns |= {c: pc.equal(rows["probe"], p) for p, c in zip(probes, seen, strict=True)}
        groups = pa.table(columns).group_by(keys, use_threads=False).aggregate(wanted)
        out = pa.table({"flow": groups["flow"], "sequence": groups["sequence"], "t": groups["t_first"], "last_t": groups["t_last"],
                        **{c: groups[f"{c}_{how}"] for c, how in wanted[2:]}, "on_path": pa.repeat(True, len(groups))})
        yield from out.to_batches()
        yield pa.RecordBatch.from_pylist([{"t": latest.as_py(), "on_path": False}], schema=out.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= ROWS_AT_ONCE:
                yield from summed(pa.Table.from_batches(held))
                held, n = [], 0
        if n:
            yield from summed(pa.Table.from_batches(held))

    return run
