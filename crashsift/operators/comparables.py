"""The most similar crashes of the same model, as comparison cases for a reconstruction.

Delta-V has one decimal and model years are whole, so vehicles fall into cells of equal values. A
cell's neighbourhood is searched once, outwards from the cell, and serves all vehicles in it. Each
cell needs only its first few cases, which Spark cuts down before moving rows, so neither the search
nor the join compares all pairs, and the size of a search depends on how many different values a
model has, not on how many vehicles.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashsift.constants import VEHICLE_KEY
from crashsift.operators.filters import preferred_delta_v
from crashsift.session import checkpoint_root

K = list(VEHICLE_KEY)
_MODEL = ["MAKE", "MODEL", "PLANE"]
_CELL = [*_MODEL, "MODELYR", "TENTHS"]
_NEAR = "array<struct<DISTANCE:bigint,YEAR:int,CASEID:bigint,VEHNO:bigint,MODELYR:bigint,TENTHS:bigint>>"
_VEHICLE = [pa.field(name, pa.int32() if name == "YEAR" else pa.int64()) for name in ("DISTANCE", *K, "MODELYR", "TENTHS")]


def _outwards(lines: dict[int, list[int]], year: int, tenths: int):
    """(distance in tenths, model year, delta-V in tenths) of all cells, nearest first."""
    waiting = sorted((10 * abs(other - year), other) for other in lines)
    heap: list[tuple] = []
    opened = 0
    while heap or opened < len(waiting):
        # A model year is opened only when its own distance is next.
        while opened < len(waiting) and (not heap or waiting[opened][0] <= heap[0][0]):
            base, other = waiting[opened]
            at = bisect_left(lines[other], tenths)
            for i, step in ((at, 1), (at - 1, -1)):
                if 0 <= i < len(lines[other]):
                    heapq.heappush(heap, (base + abs(lines[other][i] - tenths), other, i, step))
            opened += 1
        distance, other, i, step = heapq.heappop(heap)
        yield distance, other, lines[other][i]
        if 0 <= i + step < len(lines[other]):
            heapq.heappush(heap, (10 * abs(other - year) + abs(lines[other][i + step] - tenths), other, i + step, step))


def _near_rows(key: tuple, rows: Iterable[tuple], count: int) -> Iterator[tuple]:
    """For one model and plane: each cell with its nearest vehicles, enough for any vehicle in it."""
    members = defaultdict(list)
    for year, tenths, *vehicle in rows:
        members[year, tenths].append(tuple(vehicle))
    lines = defaultdict(list)
    for year, tenths in sorted(members):
        lines[year].append(tenths)
    for year, tenths in members:
        near, cases, last = [], set(), -1
        for distance, *cell in _outwards(lines, year, tenths):
            # The own case and ``count`` others suffice; equal distances must be complete.
            if len(cases) > count and distance > last:
                break
            last = distance
            near += [(distance, *vehicle, *cell) for vehicle in members[tuple(cell)]]
            cases.update(vehicle[:2] for vehicle in members[tuple(cell)])
        yield (*key, year, tenths, _first_cases(sorted(near), count))


def _near_cells(count: int):
    """The search over Arrow batches in which the rows of one model and plane follow each other."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = (cell for key, group in groupby(rows, lambda row: row[:3]) for cell in _near_rows(key, (row[3:] for row in group), count))
        while part := list(islice(found, 2000)):
            *keys, near = zip(*part)
            ends = np.cumsum([0, *map(len, near)], dtype=np.int32)
            vehicles = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chain(*near)), _VEHICLE)], fields=list(_VEHICLE))
            columns = [pa.array(c, pa.string() if name == "PLANE" else pa.int64()) for c, name in zip(keys, _CELL)]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, vehicles)], [*_CELL, "NEAR"])

    return search


def _first_cases(near: list[tuple], count: int) -> list[tuple]:
    """Vehicles of the first ``count + 1`` cases, at most ``count`` of each."""
    taken: dict[tuple, int] = {}
    kept = []
    for vehicle in near:
        case = vehicle[1:3]
        if case in taken or len(taken) <= count:
            taken[case] = taken.get(case, 0) + 1
            if taken[case] <= count:
                kept.append(vehicle)
    return kept


def comparable_crashes(values: DataFrame, vehicles: DataFrame, count: int = 5) -> DataFrame:
    """For each damaged vehicle and plane, the ``count`` nearest vehicles of the same model and plane.

    ``values`` holds delta-V per vehicle key and PLANE, ``vehicles`` MAKE, MODEL and MODELYR per key;
    vehicles without one of them or without a delta-V are left out. DISTANCE adds the differences in
    delta-V (mph) and in model year. Vehicles of the same case are not compared. Ties go to the
    smaller OTHER_YEAR, OTHER_CASEID and OTHER_VEHNO. RANK 1 is the nearest.
    """
    checkpoint_root(values.sparkSession)
    rows = (
        values.select(*K, "PLANE", F.round(preferred_delta_v() * 10).cast("bigint").alias("TENTHS"))
        .join(vehicles, K)
        .dropna(subset=_CELL)
        .select(*K, *_CELL)
        .checkpoint()  # read by the search for near cells and by the join with them
    )
    case = F.dense_rank().over(Window.partitionBy(*_CELL).orderBy("YEAR", "CASEID"))
    place = F.row_number().over(Window.partitionBy(*_CELL, "YEAR", "CASEID").orderBy("VEHNO"))
    members = rows.withColumn("CASE_RANK", case).where(F.col("CASE_RANK") <= count + 1)
    members = members.withColumn("PLACE", place).where(F.col("PLACE") <= count).select(*_CELL, *K)
    near = members.repartition(*_MODEL).sortWithinPartitions(*_MODEL).mapInArrow(
        _near_cells(count), f"MAKE bigint, MODEL bigint, PLANE string, MODELYR bigint, TENTHS bigint, NEAR {_NEAR}"
    )
    others = F.filter("NEAR", lambda o: (o["YEAR"] != F.col("YEAR")) | (o["CASEID"] != F.col("CASEID")))
    ranked = rows.join(near, _CELL).select(*K, "PLANE", F.posexplode(F.slice(others, 1, count)).alias("AT", "OTHER"))
    return ranked.select(
        *K,
        "PLANE",
        (F.col("AT") + 1).cast("int").alias("RANK"),
        *[F.col(f"OTHER.{c}").alias(f"OTHER_{c}") for c in (*K, "MODELYR")],
        (F.col("OTHER.TENTHS") / 10).alias("OTHER_DV_MPH"),
        (F.col("OTHER.DISTANCE") / 10).alias("DISTANCE"),
    )
