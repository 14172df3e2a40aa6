"""What the purchases tell about products and buyers: the product master table and visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartograph.config import checkpointed
from cartograph.functions import parse_price, parse_timestamp
from cartograph.functions.ipv4 import with_ipv4_number
from cartograph.operators.partners import top_partners
from cartograph.operators.sizing import bounded_broadcast
from cartograph.schemas import MONEY

#: Purchases of one client that a single task puts in order, at most.
CLIENT_ROWS = 10_000
MAX_BROADCAST_ROWS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def label_key(label: str) -> Column:
    """A label without outer spaces and with A-Z lower-cased; accents and inner spaces stay."""
    return F.translate(F.trim(label), UPPER, LOWER)


def product_catalog(purchases: DataFrame) -> DataFrame:
    """One row per product however it is spelled, with its usual spelling and home category.

    The most frequent spelling and category win, ties going to the smaller text.
    """
    # Rows collapse to one per spelling and category before anything is compared.
    counted = checkpointed(purchases.where(F.col("product_name").isNotNull()).groupBy("product_name", "product_category").agg(
        F.count("*").alias("n"), F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"),
    ).withColumns({"product_key": label_key("product_name"), "category_key": label_key("product_category")}))
    spellings = counted.groupBy("product_key", "product_name").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    products = spellings.groupBy("product_key").agg(
        F.min_by("product_name", F.struct(-F.col("n"), "product_name")).alias("product_name"),
        F.count("*").alias("spellings"), F.sum("n").alias("purchase_count"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"))
    categories = counted.where("category_key is not null").groupBy("product_key", "category_key").agg(F.sum("n").alias("n"))
    homes = categories.groupBy("product_key").agg(F.min_by("category_key", F.struct(-F.col("n"), "category_key")).alias("category_key"))
    return products.join(homes, "product_key", "left").select(
        "product_key", "product_name", "spellings", "category_key", "purchase_count", "first_date", "last_date")


def _with_session_start(times: DataFrame, gap_minutes: int) -> DataFrame:
    """Add ``session_start``, the first time of the visit that a client's time ``at`` belongs to."""
    order = Window.partitionBy("client_ip_number").orderBy("at")
    before = F.lag("at").over(order)
    follows = F.col("at") <= before + F.make_dt_interval(mins=F.lit(gap_minutes))
    marked = times.withColumn("start", F.when(~F.coalesce(follows, F.lit(False)), F.col("at")))
    return marked.withColumn("session_start", F.last("start", ignorenulls=True).over(order)).drop("start")


def _sessions_by_client(timed: DataFrame, gap_minutes: int) -> DataFrame:
    """Visits of clients whose purchases fit a task each: sent to it once, they are ordered and added up there."""
    visit = Window.partitionBy("client_ip_number", "session_start")
    by_product = visit.orderBy("product_name")
    other_product = F.coalesce(F.col("product_name") != F.lag("product_name").over(by_product), F.col("product_name").isNotNull())
    numbered = _with_session_start(timed, gap_minutes).select(
        "*", other_product.alias("other_product"), F.row_number().over(by_product).alias("row"))
    # Windows, as a distinct count would keep four hash tables of the task's rows.
    return numbered.select(
        "client_ip_number", "session_start", F.max("at").over(visit).alias("session_end"),
        F.count("*").over(visit).alias("purchase_count"), F.count_if("other_product").over(visit).alias("distinct_products"),
        F.sum("price").over(visit).cast(MONEY).alias("money_spending"), "row").where("row = 1").drop("row")


def _sessions_by_moment(timed: DataFrame, gap_minutes: int) -> DataFrame:
    """Visits of busy clients: only the distinct purchase times of a client are put in order by one task."""
    moments = checkpointed(timed.groupBy("client_ip_number", "at", "product_name").agg(
        F.count("*").alias("n"), F.sum("price").alias("spent")))
    visits = _with_session_start(moments.select("client_ip_number", "at").distinct(), gap_minutes)
    return moments.join(visits, ["client_ip_number", "at"]).groupBy("client_ip_number", "session_start").agg(
        F.max("at").alias("session_end"), F.sum("n").alias("purchase_count"),
        F.count_distinct("product_name").alias("distinct_products"), F.sum("spent").cast(MONEY).alias("money_spending"))


def purchase_sessions(purchases: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each client address: purchases at most ``gap_minutes`` after the one before.

    Rows without a clean address or a time are left out.  A client's purchases
    are shuffled once, except those of clients with more than ``CLIENT_ROWS``:
    a busy gateway costs a task its minutes, not its purchases.
    """
    numbered = with_ipv4_number(purchases.select("product_name", "product_price", "purchase_timestamp", "client_ip"),
                                "client_ip", "client_ip_number")
    timed = checkpointed(numbered.select("client_ip_number", parse_timestamp("purchase_timestamp").alias("at"), "product_name",
                                         parse_price("product_price").alias("price")).where("client_ip_number is not null and at is not null"))
    counts = timed.groupBy("client_ip_number").agg(F.count("*").alias("n"))
    busy = bounded_broadcast(checkpointed(counts.where(F.col("n") > CLIENT_ROWS).select("client_ip_number")), MAX_BROADCAST_ROWS)
    return _sessions_by_client(timed.join(busy, "client_ip_number", "left_anti"), gap_minutes).union(
        _sessions_by_moment(timed.join(busy, "client_ip_number", "left_semi"), gap_minutes))


def products_bought_together(purchases: DataFrame, k: int = 5) -> DataFrame:
    """For every product, the ``k`` products that most baskets hold with it.

    A basket is what one address bought on one day, each product once however
    it is spelled.  ``share`` is the part of the product's baskets that hold
    the other one too.
    """
    bought = with_ipv4_number(purchases.select("product_name", "purchase_date", "client_ip"), "client_ip", "client_ip_number").where(
        "product_name is not null and purchase_date is not null and client_ip_number is not null")
    baskets = bought.select(F.struct("client_ip_number", "purchase_date").alias("basket"), label_key("product_name").alias("item"))
    return top_partners(baskets, k).select(
        F.col("item").alias("product_key"), F.col("other").alias("other_key"), "pair_rank", "baskets", "share")


def buyer_retention(purchases: DataFrame) -> DataFrame:
    """Of the buyers who first bought on a day, how many bought again how many days later.

    A buyer is a client address; purchases without a clean address or a day are left out.
    """
    numbered = with_ipv4_number(purchases.select("purchase_date", "client_ip"), "client_ip", "buyer").where(
        "buyer is not null and purchase_date is not null")
    # A gateway's many purchases of a day are one row before anything is shuffled.
    days = checkpointed(numbered.groupBy("buyer", "purchase_date").agg(F.lit(1).alias("bought")))
    cohorts = days.groupBy("buyer").agg(F.min("purchase_date").alias("first_date"))
    later = days.join(cohorts, "buyer").groupBy("first_date", F.date_diff("purchase_date", "first_date").alias("days_later")).agg(
        F.count("*").alias("buyers"))
    # One row a day.
    sizes = later.where("days_later = 0").select("first_date", F.col("buyers").alias("cohort_size"))
    return later.join(sizes, "first_date").select(
        "first_date", "days_later", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention"))
