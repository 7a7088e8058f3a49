"""Retail analytics and table maintenance for a multi-store shop, built on Spark DataFrames.

Reports (spend, loyalty, staff sales and bonuses, price bands, stock levels), whole-table
maintenance jobs (restocking, order placement, product retirement), change-driven logs and
Parquet lookup layouts. Every job takes whole tables and answers for every key at once.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
