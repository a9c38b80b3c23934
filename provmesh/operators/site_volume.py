"""Weeks in which a site's number of encounters changes lastingly."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provmesh.functions.time import utc_date

MIN_WEEKS = 4
MIN_SCORE = 10.0


def shifts(counts: np.ndarray, min_weeks: int = MIN_WEEKS, min_score: float = MIN_SCORE) -> list[tuple[int, float, float, float]]:
    """(first week after it, mean before, mean after, score) of every lasting change of a weekly series.

    The score is the likelihood ratio of two Poisson rates against one. The best split of a stretch
    is a shift if its score is high enough, and then both sides are examined in the same way.
    """
    def weighted(total, weeks):  # total * ln(total / weeks), 0 for no encounters
        return total * np.log(np.maximum(total, 1) / weeks)

    found, stretches = [], [(0, len(counts))]
    while stretches:
        a, b = stretches.pop()
        n = b - a
        if n < 2 * min_weeks:
            continue
        k = np.arange(min_weeks, n - min_weeks + 1)
        sums = np.cumsum(counts[a:b])
        before, total = sums[k - 1], sums[-1]
        scores = 2 * (weighted(before, k) + weighted(total - before, n - k) - weighted(total, n))
        at = int(np.flatnonzero(scores > scores.max() - 1e-9)[0])
        if scores[at] >= min_score:
            found.append((a + int(k[at]), before[at] / k[at], (total - before[at]) / (n - k[at]), float(scores[at])))
            stretches += [(a, a + int(k[at])), (a + int(k[at]), b)]
    return sorted(found)


def site_volume_shifts(visits: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """Lasting changes of each site's weekly encounters between two Mondays; weeks without any count as 0.

    Encounters are counted per site and week first, so a site is one short row when it is examined.
    """
    weeks = (last_week - first_week).days // 7 + 1
    week = F.floor(F.date_diff(utc_date("encounter_ts"), F.lit(first_week)) / 7).cast("int")
    series = (visits.groupBy("std_site_id", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("week").between(0, weeks - 1))
              .groupBy("std_site_id").agg(F.collect_list("week").alias("weeks"), F.collect_list("n").alias("counts")))

    def examine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for site in batch.itertuples():
                counts = np.zeros(weeks)
                counts[site.weeks] = site.counts
                rows += [(site.std_site_id, first_week + dt.timedelta(7 * at), *rest) for at, *rest in shifts(counts)]
            yield pd.DataFrame(rows, columns=["std_site_id", "shift_week", "mean_before", "mean_after", "score"])

    return series.mapInPandas(examine, "std_site_id string, shift_week date, mean_before double, mean_after double, score double")
