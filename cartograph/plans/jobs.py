"""Jobs over a folder of stored input tables.

Each job takes a session and the folder holding the Parquet tables
(``purchase_events``, ``event_feed``, ``ip_blocks``, ``locations``) and returns
its result as a DataFrame.  Jobs that store intermediates or write reports do
so in a fresh folder under the session's checkpoint root and return what they
stored, read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartograph import config
from cartograph.functions import (
    event_date_columns,
    parse_purchase_line,
    register_sql_functions,
    strip_quotes,
)
from cartograph.functions.ipv4 import fenced
from cartograph.functions.text import iso_timestamp
from cartograph.operators import sketches
from cartograph.operators.ranges import coalesce_ranges, one_value_ranges, overlapping_pairs
from cartograph.plans import blocks as block_plans
from cartograph.plans import enrich, lookup, profiles, reports
from cartograph.plans.publish import Target, publish, run_reports, stacked, write_products
from cartograph.schemas import PURCHASE_FIELDS
from cartograph.sinks import files, tables
from cartograph.sources.tables import shop_tables


def _ranges(spark: SparkSession, data_dir: str, hosts_only: bool = True) -> DataFrame:
    """The country lookup, checkpointed: it is measured once and then joined, never rebuilt."""
    t = shop_tables(spark, data_dir)
    return config.checkpointed(lookup.country_ranges(t.blocks, t.locations, hosts_only))


def stored_country_ranges(spark: SparkSession, blocks: DataFrame, locations: DataFrame,
                          hosts_only: bool = True, name: str = "country_ranges") -> DataFrame:
    """Build the lookup through a staging table of raw bounds and store it as table ``name``.

    The stored rows are range-partitioned and sorted by start address; an
    earlier table of that name is replaced and the staging table is dropped.
    """
    root = config.scratch_dir(spark, name)
    staging = f"{name}_bounds_staging"
    tables.store_table(lookup.cidr_ranges(blocks, hosts_only), staging, f"{root}/staging")
    ranges = lookup.country_ranges(spark.table(staging), locations, hosts_only)
    clustered = ranges.repartitionByRange("start_ip").sortWithinPartitions("start_ip")
    tables.store_table(clustered, name, f"{root}/lookup")
    tables.drop_table(spark, staging)
    return spark.table(name)


# --- addresses and lookup -------------------------------------------------------------------

def purchases_with_ip_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.purchases_with_ip_number(shop_tables(spark, data_dir).purchases)


def sql_ip_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL functions and build block bounds with a SQL query."""
    register_sql_functions(spark)
    shop_tables(spark, data_dir).blocks.createOrReplaceTempView("ip_blocks")
    return spark.sql(
        "SELECT network, ip_range, ip_range[0] AS start_ip, ip_range[1] AS end_ip "
        "FROM (SELECT network, cidr_bounds(network) AS ip_range FROM ip_blocks)"
    )


def cidr_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.cidr_ranges(shop_tables(spark, data_dir).blocks, hosts_only=True)


def join_blocks_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = shop_tables(spark, data_dir)
    return lookup.blocks_with_location(t.blocks, t.locations)


def filter_named_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup.named_locations(shop_tables(spark, data_dir).locations)


def country_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = shop_tables(spark, data_dir)
    return stored_country_ranges(spark, t.blocks, t.locations, hosts_only=True)


def country_ranges_whole_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranges(spark, data_dir, hosts_only=False)


def clean_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    locs = shop_tables(spark, data_dir).locations
    return locs.select("geoname_id", strip_quotes("country_name").alias("country_name"))


def check_disjoint_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_pairs(_ranges(spark, data_dir), ["start_ip", "end_ip", "country_name"])


def disjoint_country_ranges(spark: SparkSession, data_dir: str, hosts_only: bool = True) -> DataFrame:
    """The lookup flattened so that every address has one country."""
    return one_value_ranges(_ranges(spark, data_dir, hosts_only))


def coalesce_adjacent_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return coalesce_ranges(_ranges(spark, data_dir, hosts_only=False), "country_name").select(
        "country_name", "start_ip", "end_ip"
    )


def block_address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return block_plans.block_address_counts(_ranges(spark, data_dir, hosts_only=False))


def block_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = shop_tables(spark, data_dir)
    return block_plans.block_quality_report(t.blocks, t.locations)


def most_specific_block_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = shop_tables(spark, data_dir)
    return block_plans.most_specific_block(t.purchases, t.blocks)


def proxy_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = shop_tables(spark, data_dir)
    return block_plans.proxy_purchases(t.purchases, t.blocks)


def cluster_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lookup range-partitioned and sorted by start address; return the stored rows."""
    path = config.scratch_dir(spark, "clustered_ranges")
    files.write_clustered_parquet(_ranges(spark, data_dir), path, "start_ip")
    return spark.read.parquet(path)


def sorted_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the lookup in (start, end, name) order and store it in that order."""
    path = config.scratch_dir(spark, "sorted_ranges")
    positioned = files.with_global_position(_ranges(spark, data_dir), ["start_ip", "end_ip", "country_name"])
    files.write_in_position_order(positioned.select("position", "start_ip", "end_ip", "country_name"), path)
    return spark.read.parquet(path)


# --- locating purchases ---------------------------------------------------------------------

def range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = shop_tables(spark, data_dir)
    return enrich.range_join_report(t.purchases, _ranges(spark, data_dir))


def range_lookup(spark: SparkSession, data_dir: str, default=None) -> DataFrame:
    t = shop_tables(spark, data_dir)
    return enrich.purchases_with_one_country(t.purchases, _ranges(spark, data_dir), default)


def stored_purchases_with_country(spark: SparkSession, data_dir: str, hosts_only: bool = True) -> DataFrame:
    """Build the stored lookup, then store the enriched purchases as a table and return it."""
    t = shop_tables(spark, data_dir)
    ranges = stored_country_ranges(spark, t.blocks, t.locations, hosts_only)
    root = config.scratch_dir(spark, "purchases_with_country")
    tables.store_table(enrich.purchases_with_country(t.purchases, ranges), "purchases_with_country", root)
    return spark.table("purchases_with_country")


def purchases_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_purchases_with_country(spark, data_dir)


def unmatched_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = shop_tables(spark, data_dir)
    return enrich.unmatched_purchases(t.purchases, _ranges(spark, data_dir))


def country_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.country_spend(enrich.purchases_with_country(shop_tables(spark, data_dir).purchases, _ranges(spark, data_dir)))


def top_countries_by_spend(spark: SparkSession, data_dir: str, k: int = 10, hosts_only: bool = True,
                           target: Target | None = None) -> DataFrame:
    """Flagship report: store lookup and enriched purchases, rank countries, publish the report."""
    spend = enrich.country_spend(stored_purchases_with_country(spark, data_dir, hosts_only))
    # k rows: checkpointed so the report is computed once for the folder, the table and the caller.
    report = config.checkpointed(enrich.top_countries_by_spend(spend, k))
    publish(report, ["country_name"], config.scratch_dir(spark, "top_countries_by_spend"), target)
    return report


def money_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    t = shop_tables(spark, data_dir)
    return enrich.money_rounding(enrich.purchases_with_country(t.purchases, _ranges(spark, data_dir)))


def spend_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = shop_tables(spark, data_dir)
    return enrich.spend_by_continent(t.purchases, lookup.location_ranges(t.blocks, t.locations))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = shop_tables(spark, data_dir)
    return enrich.top_products_per_country(enrich.purchases_with_country(t.purchases, _ranges(spark, data_dir)))


def daily_country_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per country and day, stored partitioned by purchase_date and read back."""
    t = shop_tables(spark, data_dir)
    return stored_daily_country_spend(spark, t.purchases, _ranges(spark, data_dir),
                                      config.scratch_dir(spark, "daily_country_spend"))


def approx_distinct_clients_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    t = shop_tables(spark, data_dir)
    located = enrich.located_purchases(t.purchases, _ranges(spark, data_dir), ["client_ip"])
    return enrich.distinct_clients_per_country(located)


def top_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.top_client_ips(shop_tables(spark, data_dir).purchases)


# --- count reports --------------------------------------------------------------------------

def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_counts(shop_tables(spark, data_dir).purchases)


def top_categories(spark: SparkSession, data_dir: str, k: int = 10, target: Target | None = None) -> DataFrame:
    """The top-k categories, checked and published to a report folder and the target table, if given."""
    report = config.checkpointed(reports.top_categories(shop_tables(spark, data_dir).purchases, k))
    publish(report, ["product_category"], config.scratch_dir(spark, "top_categories"), target)
    return report


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_counts(shop_tables(spark, data_dir).purchases)


def product_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_ranks(reports.product_counts(shop_tables(spark, data_dir).purchases))


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 2, target: Target | None = None) -> DataFrame:
    """The top-k products of each category, checked and published like ``top_categories``."""
    counts = reports.product_counts(shop_tables(spark, data_dir).purchases)
    report = config.checkpointed(reports.top_products_per_category(counts, k))
    publish(report, ["product_category", "product_name"], config.scratch_dir(spark, "top_products"), target, write_products)
    return report


def top_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_product_lists(reports.product_counts(shop_tables(spark, data_dir).purchases))


def distribute_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top-products report with each category in one file, sorted; return its rows."""
    counts = reports.product_counts(shop_tables(spark, data_dir).purchases)
    report = config.checkpointed(reports.top_products_per_category(counts, 2, keep_rank=True))
    files.write_grouped_sorted(report, config.scratch_dir(spark, "distribute_sorted"), ["product_category"],
                               ["product_category", "product_rank"])
    return report


def daily_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_purchase_counts(shop_tables(spark, data_dir).purchases)


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_price_stats(shop_tables(spark, data_dir).purchases)


def hourly_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_purchase_profile(shop_tables(spark, data_dir).purchases)


def top_categories_for_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_categories_for_days(shop_tables(spark, data_dir).purchases)


def dedupe_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the landed days without repeats, with a copy count; return the rewritten table."""
    from cartograph.operators.dedupe import collapse_copies
    from cartograph.plans.maintenance import write_day_partitions

    deduped = collapse_copies(shop_tables(spark, data_dir).purchases)
    path = config.scratch_dir(spark, "deduped_purchases")
    write_day_partitions(deduped, path)
    return spark.read.schema(deduped.schema).parquet(path).select(*PURCHASE_FIELDS, "purchase_date", "copies")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.product_catalog(shop_tables(spark, data_dir).purchases)


def purchase_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    return profiles.purchase_sessions(shop_tables(spark, data_dir).purchases, gap_minutes)


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.buyer_retention(shop_tables(spark, data_dir).purchases)


def products_bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return profiles.products_bought_together(shop_tables(spark, data_dir).purchases, k)


# --- raw lines ------------------------------------------------------------------------------

def parse_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_tables(spark, data_dir).feed.select(*parse_purchase_line("value"))


def event_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_tables(spark, data_dir).feed.select("value", *event_date_columns("value"))


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from cartograph.functions.text import csv_field

    parsed = shop_tables(spark, data_dir).feed.select(*parse_purchase_line("value"))
    # A filter on the plain column would move below the parse and split the line again for each field it tests.
    good = fenced(parsed, ["_corrupt_record"]).where(F.col("_corrupt_record").isNull())
    fields = [
        csv_field("product_name"),
        csv_field(F.col("product_price").cast("string")),
        csv_field(iso_timestamp("purchase_timestamp")),
        csv_field("product_category"),
        csv_field("client_ip"),
    ]
    return good.select(F.concat_ws(",", *fields).alias("line"))


# --- approximate and sampled views ----------------------------------------------------------

def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(shop_tables(spark, data_dir).purchases, "product_category")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.price_quantiles(shop_tables(spark, data_dir).purchases)


def sample_purchases(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    from cartograph.operators.sampling import bernoulli_sample

    return bernoulli_sample(shop_tables(spark, data_dir).purchases, fraction, seed)


def report_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    from cartograph.sinks.checks import report_violations as violations

    counts = reports.product_counts(shop_tables(spark, data_dir).purchases)
    return violations(counts, ["product_category", "product_name"], 50, "purchase_count")


def materialize_table(spark: SparkSession, data_dir: str, mode: str = "overwrite", staging: str = "purchases_staging") -> DataFrame:
    """Save the enriched purchases twice with ``mode`` and drop the table ``staging``, if there is one; return the table."""
    t = shop_tables(spark, data_dir)
    # Located once, however often they are saved.
    enriched = config.checkpointed(enrich.purchases_with_country(t.purchases, _ranges(spark, data_dir)))
    root = config.scratch_dir(spark, "materialized")
    suffix = root.rsplit("-", 1)[-1]
    table = f"enriched_{suffix}"
    tables.store_table(enriched, table, f"{root}/table", mode)
    tables.store_table(enriched, table, f"{root}/table", mode)
    tables.drop_table(spark, staging)
    return spark.table(table)



# --- exports --------------------------------------------------------------------------------

def export_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the top-products report to a folder twice (the second run replaces); read it back."""
    counts = reports.product_counts(shop_tables(spark, data_dir).purchases)
    report = reports.top_products_per_category(counts)
    path = path or config.scratch_dir(spark, "export_csv")
    files.write_report(report, path)
    files.write_report(report, path)
    schema = T.StructType([
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("purchase_count", T.LongType()),
    ])
    return files.read_report(spark, path, schema)


def export_report_jdbc(report: DataFrame, keys: list[str], url: str, table: str,
                       properties: dict[str, str] | None = None) -> None:
    """Check the report against the target's rules, then replace the target's rows."""
    from cartograph.sinks.checks import assert_exportable
    from cartograph.sinks.jdbc import text_limits, write_jdbc

    assert_exportable(report, keys, max_key_length=text_limits(report.sparkSession, url, table, properties))
    write_jdbc(report, url, table, "overwrite", properties)


def read_target(spark: SparkSession, url: str, table: str, columns: list[str],
                properties: dict[str, str] | None = None) -> DataFrame:
    """A relational table read back with the report's column names."""
    from cartograph.sinks.jdbc import read_jdbc

    target = read_jdbc(spark, url, table, properties)
    return target.select(*[F.col(c).alias(n) for c, n in zip(target.columns, columns)])


def export_top_countries_jdbc(spark: SparkSession, data_dir: str, url: str, table: str,
                              properties: dict[str, str] | None = None) -> DataFrame:
    """Export the top-countries report twice into an existing keyed table; return the table."""
    spend = enrich.country_spend(enrich.purchases_with_country(
        shop_tables(spark, data_dir).purchases, _ranges(spark, data_dir)))
    report = config.checkpointed(enrich.top_countries_by_spend(spend))
    for _ in range(2):
        export_report_jdbc(report, ["country_name"], url, table, properties)
    return read_target(spark, url, table, ["country_name", "money_spending"], properties)


def export_category_folder_jdbc(spark: SparkSession, data_dir: str, url: str, table: str,
                                properties: dict[str, str] | None = None) -> DataFrame:
    """Write the top-categories folder, bulk-load it twice into an existing table; return the table."""
    from cartograph.sinks.jdbc import export_directory

    path = config.scratch_dir(spark, "top_categories_folder")
    files.write_report(reports.top_categories(shop_tables(spark, data_dir).purchases), path)
    schema = T.StructType([T.StructField("product_category", T.StringType()),
                           T.StructField("purchase_count", T.LongType())])
    for _ in range(2):
        export_directory(spark, path, schema, url, table, properties)
    return read_target(spark, url, table, ["product_category", "purchase_count"], properties)


# --- stored daily tables --------------------------------------------------------------------

def stored_daily_country_spend(spark: SparkSession, purchases: DataFrame, ranges: DataFrame,
                               path: str) -> DataFrame:
    """Write daily country spend partitioned by purchase_date; return it read back."""
    from cartograph.plans.maintenance import write_day_partitions

    daily = enrich.daily_country_spend(enrich.located_purchases(purchases, ranges))
    write_day_partitions(daily, path)
    return spark.read.schema(daily.schema).parquet(path).select("purchase_date", "country_name", "purchase_count", "money_spending")


def backfill_day_spend(spark: SparkSession, purchases: DataFrame, ranges: DataFrame, path: str,
                       day) -> DataFrame:
    """Recompute one day of stored daily country spend in place; return the whole table."""
    from cartograph.plans.maintenance import backfill_day

    daily = enrich.daily_country_spend(enrich.located_purchases(
        purchases.where(F.col("purchase_date") == F.lit(day)), ranges))
    backfill_day(daily, path, day)
    return spark.read.schema(daily.schema).parquet(path).select("purchase_date", "country_name", "purchase_count", "money_spending")


def upsert_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every landed day's product counts, then merge the last three days again.

    The second merge of a day replaces its share, so totals count each day once.
    """
    from cartograph.plans.maintenance import merge_day_counts, running_totals

    purchases = shop_tables(spark, data_dir).purchases
    days = [r[0] for r in purchases.select("purchase_date").where(F.col("purchase_date").isNotNull())
            .distinct().orderBy("purchase_date").collect()]
    store = config.scratch_dir(spark, "product_count_store")
    merge_day_counts(purchases, store, days)
    merge_day_counts(purchases, store, days[-3:])
    return running_totals(spark, store)


# --- synthetic load and fitted models -------------------------------------------------------

def fit_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    from cartograph.functions import parse_price
    from cartograph.operators.fitting import fit_truncated_normal, price_statistics

    prices = shop_tables(spark, data_dir).purchases.select(parse_price("product_price").alias("p"))
    n, s1, s2 = price_statistics(prices, "p", 99.0, 9999.99)
    mu, sigma = fit_truncated_normal(n, s1, s2, 99.0, 9999.99) if n else (None, None)
    return spark.createDataFrame([(n, mu, sigma)], "n bigint, mu double, sigma double")


def fit_purchase_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from cartograph.functions import parse_timestamp
    from cartograph.operators.fitting import fit_floored_normal, value_counts

    ts = shop_tables(spark, data_dir).purchases.select(parse_timestamp("purchase_timestamp").alias("t"))
    times = ts.where(F.col("t").isNotNull()).select(F.hour("t").alias("hour"), F.minute("t").alias("minute"))
    times = config.checkpointed(times.groupBy("hour", "minute").count())
    rows = []
    for field, upper in (("hour", 24), ("minute", 60)):
        counts = value_counts(times, field)
        mu, sigma = fit_floored_normal(counts, upper) if counts else (None, None)
        rows.append((field, sum(counts.values()), mu, sigma))
    return spark.createDataFrame(rows, "field string, n bigint, mu double, sigma double")


def _load_size(spark: SparkSession, data_dir: str) -> int:
    """Synthetic rows per run: 100 per block row, so the load grows with the block table."""
    return 100 * shop_tables(spark, data_dir).blocks.count()


def synthetic_purchases(spark: SparkSession, data_dir: str, seed: int = 2019, n: int | None = None,
                        end_date: datetime.date = datetime.date(2019, 4, 5)) -> DataFrame:
    """``n`` purchases (by default as many as the block table asks for) in the week before ``end_date``."""
    from cartograph.operators.synthetic import synthesize_purchases

    return synthesize_purchases(spark, _load_size(spark, data_dir) if n is None else n, shop_tables(spark, data_dir).blocks, seed, end_date)


def sampled_client_ips(spark: SparkSession, data_dir: str, seed: int = 2019, n: int | None = None) -> DataFrame:
    from cartograph.operators.synthetic import sampled_client_ips as sample

    return sample(spark, _load_size(spark, data_dir) if n is None else n, shop_tables(spark, data_dir).blocks, seed)


def calibrated_synthetic_purchases(spark: SparkSession, data_dir: str, seed: int = 2019, n: int | None = None) -> DataFrame:
    """``n`` synthetic purchases, by default as many as landed ones, following the observed mix and fitted models."""
    from cartograph.operators.synthetic import calibrated_purchases

    t = shop_tables(spark, data_dir)
    price = fit_price_distribution(spark, data_dir).first()
    times = {r["field"]: (r["mu"], r["sigma"]) for r in fit_purchase_time_profile(spark, data_dir).collect()}
    pairs = reports.product_counts(t.purchases)
    return calibrated_purchases(spark, t.purchases.count() if n is None else n, pairs, t.blocks, seed, (price["mu"], price["sigma"]),
                                times["hour"], times["minute"])


# --- the nightly command --------------------------------------------------------------------

def nightly_reports(spark: SparkSession, data_dir: str, out: str | None = None,
                    targets: dict[str, Target] | None = None) -> DataFrame:
    """Publish the three reports, each to its own folder below ``out``, and return them in one table."""
    done, failed = run_reports(shop_tables(spark, data_dir), out or config.scratch_dir(spark, "nightly"), targets)
    if failed:
        raise RuntimeError(f"reports failed: {failed}")
    return stacked(spark, done)
