"""Colour bands of the monitoring dashboard, with inclusive lower bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert total: green below 1,000, yellow from 1,000, red from 10,000.
TOTAL_ALERT_BANDS = [(10000, "red"), (1000, "yellow")]
TOTAL_ALERT_BASE = "green"
# Average risk per rule: green below 50, orange from 50, red from 80.
RISK_BANDS = [(80, "red"), (50, "orange")]
RISK_BASE = "green"


def band(value: Column, bands: list[tuple[float, str]], base: str) -> Column:
    """The first band whose lower bound ``value`` reaches, else ``base``.

    ``bands`` lists (lower bound, name) from the highest bound down.
    """
    expr = None
    for bound, name in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(base) if expr is None else expr.otherwise(F.lit(base))
