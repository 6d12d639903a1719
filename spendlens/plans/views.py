"""Named SQL views over the master tables, the agency-year panel and the KPI tables.

Analysts query these with ``spark.sql``; each view is a lazy plan, so a query over a view reads
only the columns and partitions it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import kpi
from ..operators.aggregates import sum_by
from ..schema import AGENCY, SOURCE_YEAR
from .master import lean

# Example analyst query over the views: the yearly KPI line with each year's CR-4.
YEARLY_KPI_SQL = """
SELECT y.source_fiscal_year,
       y.total_obligation,
       y.yoy_growth_pct,
       c.cr_pct AS cr4_pct,
       (SELECT COUNT(*) FROM agency_year_panel p
         WHERE p.source_fiscal_year = y.source_fiscal_year AND p.row_count > 0) AS agencies
FROM yearly_totals y
LEFT JOIN concentration_by_year c
  ON c.source_fiscal_year = y.source_fiscal_year AND c.n = 4
ORDER BY y.source_fiscal_year
"""


def register_kpi_views(spark: SparkSession, full: DataFrame) -> dict[str, DataFrame]:
    """Register the clean/lean masters, the panel and the KPI tables as temporary views."""
    totals = kpi.agency_year_totals(full).checkpoint(eager=True)
    frame = kpi.agency_year_frame(totals, aggregated=True)
    panel = kpi.agency_panel(frame)
    growth = kpi.agency_growth(panel)
    period = kpi.agency_period(frame)
    views = {
        "master_full": full,
        "master_lean": lean(full),
        "agency_year_panel": panel,
        "yearly_totals": kpi.yearly_totals(frame),
        "agency_totals": sum_by(full, [AGENCY], keep_null=False, row_count=None),
        "agency_growth": growth,
        "agency_period": period,
        "agency_share": kpi.agency_shares(totals, aggregated=True),
        "concentration_by_year": kpi.concentration(
            kpi.agency_shares(totals, by_year=True, aggregated=True), group=[SOURCE_YEAR]
        ),
        "spending_volatility": kpi.volatility(growth),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
