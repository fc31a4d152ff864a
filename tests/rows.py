"""Small hand-built input rows for the rule tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tillflow import schemas


def ts(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


def sale(order_id, customer_id, product_id, quantity, price, order_date, source_file, line_no, ingested_at):
    price = None if price is None else Decimal(price)
    return (order_id, customer_id, product_id, quantity, price, order_date, source_file, line_no, ingested_at)


def feed(spark, rows, partitions: int | None = None):
    df = spark.createDataFrame(rows, schemas.SALES_FEED)
    return df.repartition(partitions) if partitions else df


def user(uid, name, city="Vey", lat="1.5000", lng="2.5000", company=("Acme", "We build", "synergy"),
         fetched=ts(1), source="users-1.jsonl", line=1, **extra):
    address = None if city is None and lat is None else (
        extra.get("street", "1 Main St"), extra.get("suite"), city, extra.get("zipcode", "12345"),
        None if lat is None and lng is None else (lat, lng),
    )
    comp = None if company is None else company
    return (uid, name, extra.get("username", f"u{uid}"), extra.get("email"), address, extra.get("phone"),
            extra.get("website"), comp, fetched, source, line)


def docs(spark, rows):
    return spark.createDataFrame(rows, schemas.USER_DOCS)


def obs(spark, rows):
    return spark.createDataFrame(rows, schemas.WEATHER_OBS)


def payload(main="Clouds", temp=290.0, humidity=50, lat=1.5, lon=2.5, quote='"'):
    """A weather reply in JSON (or Python-literal quoting); made up for the tests."""
    q = quote
    text = (
        f"{{{q}coord{q}: {{{q}lon{q}: {lon}, {q}lat{q}: {lat}}}, {q}weather{q}: [{{{q}id{q}: 1, {q}main{q}: {q}{main}{q}, "
        f"{q}description{q}: {q}{main.lower()}{q}, {q}icon{q}: {q}01d{q}}}], {q}main{q}: {{{q}temp{q}: {temp}, "
        f"{q}humidity{q}: {humidity}}}}}"
    )
    return text
