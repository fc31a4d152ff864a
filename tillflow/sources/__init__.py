"""Readers for the landing inputs and the stored warehouse tables.

Every reader binds an explicit schema and returns a lazy DataFrame, so
Catalyst prunes columns and pushes filters into the Parquet scans.
"""

from tillflow.sources.files import (
    read_sales_csv,
    read_sales_feed,
    read_stored_table,
    read_user_docs,
    read_user_responses,
    read_users_json,
    read_weather_obs,
    table_path,
)

__all__ = [
    "read_sales_csv",
    "read_sales_feed",
    "read_stored_table",
    "read_user_docs",
    "read_user_responses",
    "read_users_json",
    "read_weather_obs",
    "table_path",
]
