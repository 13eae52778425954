"""The measured path as data.

A topology is the ordered list of steps a ping passes, each seen by one probe
on one (source role, destination role) link. Step 0 is the send at the device;
every later step ends a *leg*, the delay since the previous step. Legs whose
delay spans the device clock carry an ``offset_sign`` telling how the device
clock offset corrects them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoptrace.operators.common import collect_bounded

MAX_STEPS = 256


@dataclass(frozen=True)
class Step:
    step: int
    probe: str
    src_role: str
    dst_role: str
    direction: str
    leg: str
    legacy_leg: str | None
    offset_sign: int


@dataclass(frozen=True)
class Topology:
    steps: tuple[Step, ...]

    @classmethod
    def from_table(cls, path_steps: DataFrame) -> "Topology":
        """Read the (small) path table; repeated rows of one step are copies."""
        rows = collect_bounded(path_steps.dropDuplicates(["step"]), MAX_STEPS, "path_steps")
        steps = sorted(
            (
                Step(r["step"], r["probe"], r["src_role"], r["dst_role"], r["direction"], r["leg"],
                     r["legacy_leg"] if "legacy_leg" in r else None, int(r["offset_sign"] or 0))
                for r in rows
            ),
            key=lambda s: s.step,
        )
        if len(steps) < 2:
            raise ValueError("a path needs at least two steps")
        return cls(tuple(steps))

    @property
    def first(self) -> Step:
        return self.steps[0]

    @property
    def last(self) -> Step:
        return self.steps[-1]

    @property
    def step_ids(self) -> list[int]:
        return [s.step for s in self.steps]

    @property
    def leg_steps(self) -> list[Step]:
        """Steps that end a leg (all but the first)."""
        return list(self.steps[1:])

    @property
    def legs(self) -> list[str]:
        return [s.leg for s in self.leg_steps]

    @property
    def adjusted(self) -> list[Step]:
        """Legs corrected by the device clock offset."""
        return [s for s in self.leg_steps if s.offset_sign != 0]

    @property
    def probes(self) -> list[str]:
        return sorted({s.probe for s in self.steps})

    def step_column(self, step: int) -> str:
        return f"s{step}"

    def report_legs(self) -> list[str]:
        """Columns a latency report covers: raw legs with their adjusted twins, then the round trip."""
        out: list[str] = []
        for s in self.leg_steps:
            out.append(s.leg)
            if s.offset_sign != 0:
                out.append(f"{s.leg}_adjust")
        return out + ["rtt"]
