"""Years in which a series changes its level or trend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.functions import envelopes as env
from statpanel.sources.responses import REQUEST, latest_responses

LEAST = 5  # points of a segment
FLOOR = 1e-9  # of the sum of squared values: less counts as an exact fit
PENALTY = 3
FOUND = "year int, jump double, slope_before double, slope_after double"


def _segment_errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``[a, b]``: squared distances of the points from ``a`` up to ``b`` to their own line; too few points are infinite."""
    n = len(x)
    sums = [np.append(0, np.cumsum(v)) for v in (x, y, x * x, x * y, y * y)]
    count = np.arange(n + 1) - np.arange(n + 1)[:, None]
    sx, sy, sxx, sxy, syy = (s - s[:, None] for s in sums)
    fits = count >= LEAST
    size = np.where(fits, count, 1)
    xx, xy, yy = sxx - sx * sx / size, sxy - sx * sy / size, syy - sy * sy / size
    with np.errstate(divide="ignore", invalid="ignore"):
        errors = yy - xy * xy / xx
    return np.where(fits, np.maximum(errors, 0), np.inf)


def find_cuts(years: np.ndarray, values: np.ndarray) -> list[int]:
    """The first points of all segments but the first, in the split that best pays for its number of segments.

    ``best[k][a]`` is the least error of the points from ``a`` on with ``k``
    cuts, built up from their ends. Of splits that fit equally well, the one
    with fewer, then earlier cuts counts.
    """
    n, total = len(years), float(values @ values)
    if n < 2 * LEAST or total == 0:
        return []
    errors = _segment_errors(years - years.mean(), values)
    best = [errors[:, n]]
    for _ in range(n // LEAST - 1):
        best.append((errors[:, :n] + best[-1][:n]).min(axis=1))
    left = np.maximum([b[0] for b in best], FLOOR * total)
    k = int(np.argmin(n * np.log(left / n) + PENALTY * np.arange(len(best)) * np.log(n)))
    cuts, room = [], left[k] * (1 + 1e-12)
    for more in range(k - 1, -1, -1):
        start = cuts[-1] if cuts else 0
        cost = errors[start, :n] + best[more][:n]
        cuts.append(int(np.flatnonzero(cost <= max(room, cost.min()))[0]))
        room -= errors[start, cuts[-1]]
    return cuts


def series_breaks(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """``(request, year, jump, slope_before, slope_after)``: one row per cut of a request's latest series.

    A series is cut into stretches of at least five points that each lie near
    a line of their own. ``jump`` is the distance between the two lines in the
    later one's first year. Series of fewer than ten points have no row.

    A response holds its whole series, so each is searched where it lies.
    """
    point = F.transform(env.group_by_year(F.col("points")), lambda g: F.struct(
        g["year"].alias("year"), env.items_mean(g["items"]).alias("value")
    ))
    series = latest_responses(responses, endpoints).select(*REQUEST, F.sort_array(point).alias("s"))
    series = series.filter(F.size("s") >= 2 * LEAST).select(*REQUEST, F.col("s.year").alias("years"), F.col("s.value").alias("values"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for *request, years, values in zip(*(c.to_pylist() for c in batch.columns)):
                x, y = np.array(years, float), np.array(values, float)
                cuts = find_cuts(x, y)
                parts = [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(x)])]
                lines = [np.polyfit(x[p] - x[p].mean(), y[p], 1) for p in parts] if cuts else []
                for k, cut in enumerate(cuts):
                    before, after = (np.polyval(lines[j], x[cut] - x[parts[j]].mean()) for j in (k, k + 1))
                    rows.append((*request, years[cut], after - before, lines[k][0], lines[k + 1][0]))
            if rows:
                types = [pa.string()] * 3 + [pa.int32()] + [pa.float64()] * 3
                names = [*REQUEST, *(f.split()[0] for f in FOUND.split(", "))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return series.mapInArrow(run, ", ".join(f"{c} string" for c in REQUEST) + ", " + FOUND)
