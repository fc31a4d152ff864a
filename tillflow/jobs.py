"""Ready-to-run jobs: each reads the landing and warehouse tables from a folder.

Every function takes ``(spark, folder)``, where ``folder`` holds the input
tables as Parquet folders named after the table (``sales_feed.parquet``,
``user_docs.parquet``, ``weather_obs.parquet``, ``wh_companies.parquet``,
...), and returns a lazy DataFrame.  Jobs that write files put them in a
fresh run folder under the session's checkpoint folder and return what
they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.plans import analytics, baskets, enrich, export, model, nearest, outlook, pipeline, reports, sales, users, warehouse, weather
from tillflow.session import work_area
from tillflow.sources import read_sales_feed, read_stored_table, read_user_docs, read_weather_obs, table_path
from tillflow.tables import TableSet


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return sales.kept_sales(read_sales_feed(spark, folder))


def _users(spark: SparkSession, folder: str) -> DataFrame:
    return users.current_users(read_user_docs(spark, folder))


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    snapshot = weather.weather_by_coordinate(read_weather_obs(spark, folder))
    return enrich.customer_profiles(_users(spark, folder), snapshot)


# Landing sales lines.


def dedup_orders_first(spark: SparkSession, folder: str) -> DataFrame:
    """First line per order id in file order, values unchanged."""
    return sales.dedup_orders_first(read_sales_feed(spark, folder))


def sales_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing line labelled valid or with its first failing rule; rejects go to quarantine.

    The labelled lines are written once; the quarantine table is cut from
    that written table, and the returned rows are read back from it.
    """
    run = work_area(spark, "sales_line_validation")
    sales.sales_line_validation(read_sales_feed(spark, folder)).write.parquet(f"{run}/labelled")
    labelled = spark.read.parquet(f"{run}/labelled")
    labelled.where(~F.col("valid")).write.parquet(f"{run}/quarantine")
    return labelled


def sales_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts and duplicate counts of the landing lines."""
    return sales.sales_quality_summary(read_sales_feed(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Kept sales that arrived more than a week after their order date."""
    return sales.late_arrivals(read_sales_feed(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files whose lines were delivered more than once."""
    return sales.redelivered_files(read_sales_feed(spark, folder))


def conflicting_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids on several lines, their versions and the kept line."""
    return sales.conflicting_duplicate_orders(read_sales_feed(spark, folder))


# Reports over kept sales.


def total_sales_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales amount per customer."""
    return reports.total_sales_per_customer(_kept(spark, folder))


def avg_quantity_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Average order quantity per product."""
    return reports.avg_quantity_per_product(_kept(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The best-selling product by units."""
    return reports.top_products(_kept(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The best customer by sales amount."""
    return reports.top_customers(_kept(spark, folder))


def top_k_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products by units, ranked."""
    return reports.top_k_products(_kept(spark, folder), 10)


def top_k_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best customers by sales amount, ranked."""
    return reports.top_k_customers(_kept(spark, folder), 10)


def revenue_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and revenue per product."""
    return reports.revenue_per_product(_kept(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free monthly sales amounts."""
    return reports.monthly_sales_trend(_kept(spark, folder))


def cumulative_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free monthly sales with a running total."""
    return reports.cumulative_revenue_by_month(_kept(spark, folder))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Relative change of monthly sales against the previous month."""
    return reports.month_over_month_growth(_kept(spark, folder))


# Users and weather.


def user_directory_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Current user document per id, written as the users table and read back."""
    path = f"{work_area(spark, 'user_directory_ingest')}/users"
    table = users.user_directory_ingest(read_user_docs(spark, folder))
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def user_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Current users' coordinates as text and as numbers."""
    return users.user_coordinates(read_user_docs(spark, folder))


def parse_weather_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved weather reply parsed into typed fields."""
    return weather.parse_weather_payload(read_weather_obs(spark, folder))


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Kept sales with profile fields and weather."""
    return enrich.enrich_sales(_kept(spark, folder), _profiles(spark, folder))


# Normalized tables.


def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return weather.weather_by_coordinate(read_weather_obs(spark, folder))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The 13-column customer table of buying customers."""
    return model.dim_customers(_kept(spark, folder), _users(spark, folder))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product prices of their first kept sale."""
    return model.dim_products(_kept(spark, folder))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The orders table."""
    return model.fact_orders(_kept(spark, folder))


def dim_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buyer companies in first-seen order."""
    return model.dim_companies(_kept(spark, folder), _users(spark, folder))


def weather_records(spark: SparkSession, folder: str) -> DataFrame:
    """One weather record per kept sale that has weather."""
    return model.weather_records(_kept(spark, folder), _users(spark, folder), _snapshot(spark, folder))


def weather_snapshot_build(spark: SparkSession, folder: str) -> DataFrame:
    """Weather snapshot per buyer coordinate, written as a table and read back."""
    path = f"{work_area(spark, 'weather_snapshot_build')}/snapshot"
    table = weather.weather_snapshot_build(_kept(spark, folder), _users(spark, folder), read_weather_obs(spark, folder))
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def company_id_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest stored company id per company name."""
    return model.company_id_by_name(read_stored_table(spark, folder, "wh_companies"))


def resolve_company_id(spark: SparkSession, folder: str) -> DataFrame:
    """Stored company id of each buying customer."""
    customers = model.dim_customers(_kept(spark, folder), _users(spark, folder))
    return model.resolve_company_id(customers, read_stored_table(spark, folder, "wh_companies"))


def customers_without_company(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers whose company is not stored."""
    customers = model.dim_customers(_kept(spark, folder), _users(spark, folder))
    return model.customers_without_company(customers, read_stored_table(spark, folder, "wh_companies"))


def catalogue_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """First sale price against the stored product price."""
    return model.catalogue_price_drift(
        model.dim_products(_kept(spark, folder)), read_stored_table(spark, folder, "wh_products")
    )


# Analytics.


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer purchase summary."""
    return analytics.customer_order_summary(_kept(spark, folder))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers per month."""
    return analytics.monthly_active_customers(_kept(spark, folder))


def monthly_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per month of first purchase."""
    return analytics.monthly_new_customers(_kept(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers by cohort month and months since."""
    return analytics.cohort_retention(_kept(spark, folder))


def rolling_3_month_revenue_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Three-month rolling revenue per customer and month."""
    return analytics.rolling_3_month_revenue_per_customer(_kept(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price range and first and last price per product."""
    return analytics.product_price_history(_kept(spark, folder))


def customer_revenue_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked by revenue with cumulative share."""
    return analytics.customer_revenue_pareto(_kept(spark, folder))


def unknown_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of customers without a user document."""
    return analytics.unknown_customer_sales(_kept(spark, folder), read_user_docs(spark, folder))


def sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, sales and revenue per city."""
    return analytics.sales_by_city(_kept(spark, folder), _users(spark, folder))


def sales_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, sales and revenue per company name."""
    return analytics.sales_by_company(_kept(spark, folder), _users(spark, folder))


def avg_sales_per_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sale amount per weather condition."""
    return analytics.avg_sales_per_weather(_kept(spark, folder), _users(spark, folder), _snapshot(spark, folder))


def temperature_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and mean amount per 5-kelvin band."""
    return analytics.temperature_band_sales(_kept(spark, folder), _users(spark, folder), _snapshot(spark, folder))


def monthly_sales_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and revenue per month and weather condition."""
    return analytics.monthly_sales_by_weather(_kept(spark, folder), _users(spark, folder), _snapshot(spark, folder))


def sales_temperature_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of sale amount on temperature."""
    return analytics.sales_temperature_regression(
        _kept(spark, folder), _users(spark, folder), _snapshot(spark, folder)
    )


def product_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and revenue per product and month."""
    return analytics.product_sales_by_month(_kept(spark, folder))


def landing_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest outcome per landing file."""
    feed = read_sales_feed(spark, folder)
    return analytics.landing_file_summary(feed, sales.kept_sales(feed))


def sales_by_zipcode(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, sales and revenue per five-digit zip code."""
    return analytics.sales_by_zipcode(_kept(spark, folder), _users(spark, folder))


def monthly_lapsed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per month of their last dated purchase."""
    return analytics.monthly_lapsed_customers(_kept(spark, folder))


def approx_distinct_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return analytics.approx_distinct_customers_per_month(_kept(spark, folder))


def approx_amount_quantiles_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per month."""
    return analytics.approx_amount_quantiles_per_month(_kept(spark, folder))


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least 1% of all units."""
    return analytics.approx_heavy_hitter_products(_kept(spark, folder))


def product_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought by the same customers, with support, confidence and lift."""
    return baskets.product_association_rules(_kept(spark, folder))


def price_outlier_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales priced at more than ten times the usual price of their product."""
    return baskets.price_outlier_sales(_kept(spark, folder))


def nearest_weather_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Weather of the nearest known place for buyers' coordinates without any, written as a table."""
    coordinates = weather.buyer_coordinates(_kept(spark, folder), _users(spark, folder))
    filled = nearest.nearest_weather_fill(coordinates, _snapshot(spark, folder))
    out = f"{work_area(spark, 'nearest_weather_fill')}/weather"
    filled.write.parquet(out)
    return spark.read.schema(filled.schema).parquet(out)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and revenue scores per customer."""
    return outlook.customer_rfm_scores(_kept(spark, folder))


def product_first_sale_month(spark: SparkSession, folder: str) -> DataFrame:
    """First month each product sold, with its units then."""
    return outlook.product_first_sale_month(_kept(spark, folder))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units per product for the latest month, as a test, and the one after."""
    return outlook.product_demand_forecast(_kept(spark, folder))


# Ingest jobs that write tables.


def sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean typed sales table plus quarantine of unreadable dates; returns the clean table."""
    run = work_area(spark, "sales_ingest")
    sales.write_ingest(read_sales_feed(spark, folder), f"{run}/sales", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/sales")


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Recover quarantined sales whose date came in another known format; returns all quarantined lines."""
    run = work_area(spark, "quarantine_repair")
    sales.write_ingest(read_sales_feed(spark, folder), f"{run}/sales", f"{run}/quarantine")
    store = TableSet(spark, f"{run}/tables", {"sales": sales.CLEAN_SALES, "quarantine": sales.QUARANTINE})
    store.create({"sales": f"{run}/sales", "quarantine": f"{run}/quarantine"})
    return sales.repair_quarantine(store)


def customer_scd_history(
    spark: SparkSession, folder: str, stored: str | None = None, out: str | None = None
) -> DataFrame:
    """Customer history with validity intervals, written as a new version of the stored history.

    ``stored`` is the folder of the version before, if there is one; the new
    version goes to the new folder ``out``, and the one before stays as it is.
    """
    out = out or f"{work_area(spark, 'customer_scd_history')}/history"
    before = spark.read.parquet(stored) if stored else None
    users.customer_history(read_user_docs(spark, folder), before).write.parquet(out)
    return spark.read.parquet(out).select(*users.HISTORY_COLUMNS)


def normalize_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write customers, products, orders, companies and weather records; return their sizes.

    One enrichment of the kept sales (sale plus current user document and
    weather snapshot) is written once, and the five tables are cut from it.
    Customers and companies share a table of buyers, so the enriched sales
    are read four times.
    """
    run = work_area(spark, "normalize_tables")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    profiles = stored("profiles", _profiles(spark, folder))
    # A merge join leaves the sales of a customer together, so that their equal documents take little space.
    enriched = stored("enriched", enrich.enrich(_kept(spark, folder), profiles.hint("merge")))
    buyers = stored("buyers", model.known_buyers(enriched, profiles))
    company = F.col("user_data.company")
    employed = buyers.where(company.getField("name").isNotNull()).select(
        "first", company.getField("name").alias("name"), company.getField("catchPhrase").alias("catch_phrase"), company.getField("bs").alias("bs")
    )
    with_weather = enriched.where(F.col("weather").isNotNull()).select("customer_id", "order_date", "weather.*")
    tables = {
        "customers": model.flat_customers(buyers.select("user_data.*")),
        "products": model.dim_products(enriched),
        "orders": model.fact_orders(enriched),
        "companies": model.number_companies(employed),
        "weather_records": model.weather_rows(with_weather),
    }
    counts = []
    for name, table in tables.items():
        written = stored(name, table)
        counts.append(written.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# File exports.


def enriched_extract_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched sales written as a headed CSV folder with JSON documents, read back."""
    path = f"{work_area(spark, 'enriched_extract_csv')}/extract"
    snapshot = weather.weather_by_coordinate(read_weather_obs(spark, folder), with_payload=True)
    return export.enriched_extract_csv(spark, _kept(spark, folder), _users(spark, folder), snapshot, path)


def _report_input(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Kept sales with the columns the reports read, written once and read back."""
    columns = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]
    _kept(spark, folder).select(*columns).write.parquet(f"{run}/kept_sales")
    return spark.read.parquet(f"{run}/kept_sales")


def report_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """All six sales reports in one long table, computed from one materialized input."""
    kept = _report_input(spark, folder, work_area(spark, "report_bundle"))
    return export.report_bundle(kept, _users(spark, folder), _snapshot(spark, folder))


def report_files_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the five report CSV folders below ``out``, in place of earlier ones, and return their row counts."""
    run = work_area(spark, "report_files_export")
    kept = _report_input(spark, folder, run)
    tables = export.report_tables(kept, _users(spark, folder), _snapshot(spark, folder))
    return export.replace_report_files(spark, tables, out or f"{run}/reports")


# Stored warehouse tables.

STORED_NAMES = ["wh_companies", "wh_products", "wh_product_avg_qty", "wh_orders", "wh_customer_totals"]


def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_stored_table(spark, folder, name) for name in STORED_NAMES}


def table_row_count(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Row count per stored warehouse table; names that are not warehouse tables give no row."""
    wanted = [n for n in (names or STORED_NAMES) if n in STORED_NAMES]
    parts = [
        read_stored_table(spark, folder, n).agg(F.count("*").alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in wanted
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Key, not-null and foreign-key violations in the stored tables."""
    return warehouse.check_constraints(_stored(spark, folder))


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that the stored table lacks, has too much or has with other values than the sales."""
    stored = read_stored_table(spark, folder, "wh_orders")
    return warehouse.order_reconciliation(stored, model.fact_orders(_kept(spark, folder)))


def open_warehouse(spark: SparkSession, folder: str, name: str, root: str | None = None) -> warehouse.Warehouse:
    """The warehouse under ``root``, by default a fresh folder, seeded with the stored tables of ``folder`` if new.

    Customers and WeatherRecord start empty.
    """
    wh = warehouse.Warehouse(spark, root or f"{work_area(spark, name)}/warehouse")
    seed = {table: table_path(folder, stored) for stored, (table, _) in schemas.STORED_TABLES.items()}
    wh.create(seed)
    return wh


def load_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Companies after appending unseen buyer companies with dense ids."""
    wh = open_warehouse(spark, folder, "load_companies")
    new = warehouse.new_companies(wh.table("Companies"), model.dim_companies(_kept(spark, folder), _users(spark, folder)))
    wh.publish(appended={"Companies": wh.stage("Companies", new)})
    return wh.table("Companies")


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers after a strict insert of buyers with a resolved company; rejects are written aside."""
    wh = open_warehouse(spark, folder, "load_customers")
    customers = model.dim_customers(_kept(spark, folder), _users(spark, folder))
    companies = read_stored_table(spark, folder, "wh_companies")
    warehouse.customer_candidates(customers, companies).write.parquet(f"{wh.root}/_customer_candidates")
    rows, rejected = warehouse.accepted_and_rejected(spark.read.parquet(f"{wh.root}/_customer_candidates"))
    warehouse.check_keys(rows, "customer_id", "Customers", not_null=("name",))
    rejected.write.parquet(f"{wh.root}/_rejected_customers")
    staged = wh.stage("Customers", rows)
    wh.publish(appended={"Customers": staged})
    return wh.table("Customers")


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products after inserting unseen products; stored prices are kept."""
    wh = open_warehouse(spark, folder, "load_products")
    new = warehouse.unseen(model.dim_products(_kept(spark, folder)), wh.table("Products"), "product_id")
    warehouse.check_keys(new, "product_id", "Products")
    wh.publish(appended={"Products": wh.stage("Products", new)})
    return wh.table("Products")


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders after insert-or-ignore of the kept sales' orders."""
    wh = open_warehouse(spark, folder, "load_orders")
    new = warehouse.unseen(model.fact_orders(_kept(spark, folder)), wh.table("Orders"), "order_id")
    wh.publish(appended={"Orders": wh.stage("Orders", new)})
    return wh.table("Orders")


def load_weather_records(spark: SparkSession, folder: str) -> DataFrame:
    """WeatherRecord after appending records with dense ids in file order of their sales."""
    wh = open_warehouse(spark, folder, "load_weather_records")
    feed = read_sales_feed(spark, folder)
    # The kept lines are dealt by order id already, so loaded sales are left out before the others meet their weather.
    fresh = sales.kept_sales(feed).join(warehouse.weather_order_ids(wh), "order_id", "left_anti")
    records = model.weather_records(fresh, _users(spark, folder), _snapshot(spark, folder), keep_position=True)
    stored = wh.table("WeatherRecord", warehouse.WEATHER_RECORD_STORED)
    new = warehouse.number_records(records, warehouse.max_id(stored, "weather_id"), sales.small_partitions(feed))
    wh.publish(appended={"WeatherRecord": wh.stage("WeatherRecord", new)})
    return wh.table("WeatherRecord")


def upsert_total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """TotalSalesPerCustomer after replacing stored totals with new ones."""
    wh = open_warehouse(spark, folder, "upsert_total_sales")
    merged = warehouse.upsert(
        wh.table("TotalSalesPerCustomer"), reports.total_sales_per_customer(_kept(spark, folder)), "customer_id"
    )
    wh.publish(replaced={"TotalSalesPerCustomer": wh.stage("TotalSalesPerCustomer", merged)})
    return wh.table("TotalSalesPerCustomer")


def upsert_avg_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """AverageOrderQuantityPerProduct after replacing stored averages with new ones."""
    wh = open_warehouse(spark, folder, "upsert_avg_quantity")
    merged = warehouse.upsert(
        wh.table("AverageOrderQuantityPerProduct"), reports.avg_quantity_per_product(_kept(spark, folder)), "product_id"
    )
    wh.publish(replaced={"AverageOrderQuantityPerProduct": wh.stage("AverageOrderQuantityPerProduct", merged)})
    return wh.table("AverageOrderQuantityPerProduct")


def _run(spark: SparkSession, folder: str, wh: warehouse.Warehouse, name: str, stop: bool = False):
    return pipeline.run_load(
        spark,
        read_sales_feed(spark, folder),
        read_user_docs(spark, folder),
        read_weather_obs(spark, folder),
        wh,
        work_area(spark, name),
        stop_before_publish=stop,
    )


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end run into a warehouse seeded with the stored tables; row count per table."""
    wh = open_warehouse(spark, folder, "warehouse_load")
    _run(spark, folder, wh, "warehouse_load_run")
    return wh.row_counts()


def complete_sales_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The end-to-end run with all its files and tables below ``out``; tells where each output lies.

    Another run with the same ``out`` continues its warehouse and replaces
    the files.  A run that fails leaves everything as it was.
    """
    out = (out or work_area(spark, "complete_sales_run")).rstrip("/")
    wh = open_warehouse(spark, folder, "complete_sales_run", f"{out}/warehouse")
    feeds = (read_sales_feed(spark, folder), read_user_docs(spark, folder), read_weather_obs(spark, folder))
    pipeline.run_load(spark, *feeds, wh, f"{out}/runs/{uuid.uuid4().hex}")
    return pipeline.run_outputs(wh)


def warehouse_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Run, stop a second run just before it publishes, run again: the warehouse must not change.

    Returns the row counts after the last run, which equal those of a
    single run; raises if any table's contents changed.
    """
    wh = open_warehouse(spark, folder, "warehouse_rerun")
    _run(spark, folder, wh, "warehouse_rerun_first")
    first_version, first = wh.state()
    try:
        _run(spark, folder, wh, "warehouse_rerun_stopped", stop=True)
    except pipeline.StoppedBeforePublish:
        pass
    if wh.state() != (first_version, first):
        raise RuntimeError("a stopped run changed the published warehouse")
    # Published folders are never modified, so these reads stay the first run's rows.
    # Those that both versions consist of hold the same rows, so only the others are compared.
    _run(spark, folder, wh, "warehouse_rerun_second")
    for name in schemas.WAREHOUSE_TABLES:
        folders = wh.state()[1][name]
        after = wh.rows(name, [path for path in folders if path not in first[name]])
        old = wh.rows(name, [path for path in first[name] if path not in folders])
        if not after.exceptAll(old).isEmpty() or not old.exceptAll(after).isEmpty():
            raise RuntimeError(f"rerun changed table {name}")
    return wh.row_counts()
