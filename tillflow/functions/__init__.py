"""Column functions: date parsing, money, coordinates and weather payloads."""

from tillflow.functions.columns import (
    amount,
    decimal_text_to_double,
    month_index,
    month_start,
    money_to_double,
    sale_date,
    strip_space,
    utc_date,
)
from tillflow.functions.weather import main_weather, parse_payload, payload_to_json

__all__ = [
    "amount",
    "decimal_text_to_double",
    "main_weather",
    "money_to_double",
    "month_index",
    "month_start",
    "parse_payload",
    "payload_to_json",
    "sale_date",
    "strip_space",
    "utc_date",
]
