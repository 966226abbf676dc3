"""Expose a stored warehouse and its KPI reports as Spark SQL views."""

from salesmart.reports.kpis import (
    KPI_REPORTS,
    revenue_overview,
    status_mix,
    top_customers,
)
from salesmart.storage.store import Snapshot
from salesmart.warehouse.schema import STAR_TABLES
from salesmart.warehouse.stored import StoredMart, register_views

KPI_VIEWS = {f"kpi_{report.__name__}": report for report in KPI_REPORTS}

_REVENUE_COLUMNS = {
    revenue_overview: "total_net_revenue",
    top_customers: "lifetime_value",
    status_mix: "gross_revenue_at_risk",
}
# Row count and total revenue per view, for a quick reconciliation of the reports.
VIEW_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count, "
    f"sum({_REVENUE_COLUMNS.get(report, 'net_revenue')}) AS revenue FROM {name}"
    for name, report in KPI_VIEWS.items()
)


def register_warehouse_views(snapshot: Snapshot) -> None:
    """Register the snapshot's tables as temp views, plus the ten KPIs if it has the star schema.

    The views depend only on the store and stay pinned to this snapshot while later loads run.
    """
    register_views(snapshot)
    if all(table.name in snapshot.tables for table in STAR_TABLES):
        mart = StoredMart.of(snapshot)
        for name, report in KPI_VIEWS.items():
            report(mart).createOrReplaceTempView(name)
