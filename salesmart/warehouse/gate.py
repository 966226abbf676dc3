"""Data quality gate for strict loads: invalid rows block the load instead of being quarantined."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import explode_rows, union_all
from salesmart.plans.current import CurrentRecords, segment_ok
from salesmart.plans.sales import NO_ORDER, breaks, enrich_items
from salesmart.sources.csv_records import REJECTED_RECORDS, accepted_sources
from salesmart.sources.landing import Sources
from salesmart.storage.store import Snapshot, Store
from salesmart.warehouse.refresh import refresh

log = logging.getLogger(__name__)

# Orphan items, whose order has not arrived, are skipped even in a strict load.
_NON_BLOCKING_RULE = "item_orphan"


class LoadBlockedError(ValueError):
    """Raised when the source data for a strict load fails validation."""


def _count_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    counts = df.agg(
        *(F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items())
    )
    return counts.select(
        explode_rows({"rule": rule, "violations": F.col(rule)} for rule in rules)
    )


def rule_report(sources: Sources) -> DataFrame:
    """Count violations per strict rule, including superseded rows. A row may fail several rules."""
    has_order = ~breaks(NO_ORDER)
    has_missing_value = F.expr(
        "product_id is null or quantity is null or unit_price is null or discount is null"
    )
    item_rules = {
        "order_id_missing": F.isnull("order_id"),
        _NON_BLOCKING_RULE: F.isnotnull("order_id") & ~has_order,
        "value_missing": has_order & has_missing_value,
        "customer_unknown": has_order & breaks("no_customer"),
        "product_unknown": has_order & F.isnotnull("product_id") & breaks("no_product"),
    }
    report = union_all(
        [
            _count_violations(sources.orders, {"date_missing": F.isnull("order_date")}),
            _count_violations(
                sources.products, {"cost_missing": F.isnull("unit_cost")}
            ),
            _count_violations(sources.customers, {"segment_invalid": ~segment_ok()}),
            _count_violations(
                enrich_items(sources.order_items, CurrentRecords.of(sources)),
                item_rules,
            ),
        ]
    )
    blocks_load = (F.col("violations") > 0) & (F.col("rule") != _NON_BLOCKING_RULE)
    return report.withColumn("blocks_load", blocks_load)


def _blocking_rules(report: DataFrame) -> str:
    return ", ".join(sorted(row.rule for row in report.filter("blocks_load").collect()))


def refuse_faulty_records(ingested: Snapshot) -> None:
    """Raise if any CSV record was rejected, or if the accepted records violate a blocking rule."""
    if rejected := ingested.read(REJECTED_RECORDS).orderBy("record_no").first():
        error_detail = " ".join(filter(None, (rejected.reason, rejected.field_name)))
        raise LoadBlockedError(
            f"{rejected.source_name} record {rejected.record_no} has {error_detail}"
        )
    if blocking_rules := _blocking_rules(rule_report(accepted_sources(ingested))):
        raise LoadBlockedError(f"the load is blocked by {blocking_rules}")


def strict_refresh(store: Store, sources: Sources) -> DataFrame:
    """Refresh the warehouse only if no rule blocks the load; return the rule report either way.

    The report is saved to a separate store in the ``gate`` subdirectory, so a blocked load does not
    create a new warehouse version.
    """
    report = store.beside("gate").save("load_rules", rule_report(sources))
    if blocking_rules := _blocking_rules(report):
        log.warning("the load is blocked by %s", blocking_rules)
    else:
        refresh(store, sources)
    return report
