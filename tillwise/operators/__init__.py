"""Operators: DataFrame-to-DataFrame steps of the retail analytics.

cleaning (first arrival, filled discounts, parsed dates), quality checks,
exact quantiles, row features, entity roll-ups and the master table,
warehouse reports, exploratory summaries, customer analytics, cross-sell
co-occurrence and chart aggregates.
"""
