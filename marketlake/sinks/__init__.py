"""Sinks: appends and keyed tables on Parquet, and the relational export."""
