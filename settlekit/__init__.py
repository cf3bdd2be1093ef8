"""settlekit: trade-settlement back-office analytics on Spark.

The library turns a fact table of trade deliveries and its calendar, counterparty,
employee and FX dimensions into cleaned trades, KPI tables, analytic views,
dashboard datasets, data-quality checks and business-rule audits. Every operator
takes and returns DataFrames so Catalyst can plan the whole chain; only quality
gates, exact medians and sinks run actions.
"""

__all__ = ["schemas"]
