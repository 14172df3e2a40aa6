"""DuckDB statements stating what the jobs in ``jobs.py`` return.

Tests run them over the same tables (registered as views under their table
names) and compare the rows with the Spark jobs.  They restate each rule
plainly, without the bucketing, sketches or layout tricks of the jobs.
"""

from cartograph.functions.ipv4 import (
    CIDR_END_DUCKDB,
    CIDR_HOSTS_END_DUCKDB,
    CIDR_HOSTS_START_DUCKDB,
    CIDR_PREFIX_DUCKDB,
    CIDR_START_DUCKDB,
    IPV4_NUMBER_DUCKDB,
)
from cartograph.functions.parsing import (
    CSV_FIELDS_DUCKDB,
    DATE_PARTS_DUCKDB,
    FIELD_TEXT_DUCKDB,
    PRICE_DUCKDB,
    TIMESTAMP_DUCKDB,
)

_IP = IPV4_NUMBER_DUCKDB.format(x="client_ip")
_PRICE = PRICE_DUCKDB.format(x="product_price")
_NAMED = "(country_name IS NOT NULL AND length(ltrim(country_name, ' ')) > 0)"
_FIELDS = "product_name, product_price, purchase_timestamp, product_category, client_ip"


def _ranges_cte(hosts_only: bool) -> str:
    start = (CIDR_HOSTS_START_DUCKDB if hosts_only else CIDR_START_DUCKDB).format(x="network")
    end = (CIDR_HOSTS_END_DUCKDB if hosts_only else CIDR_END_DUCKDB).format(x="network")
    return f"""ranges AS (
  SELECT DISTINCT b.start_ip, b.end_ip, l.country_name
  FROM (SELECT {start} AS start_ip, {end} AS end_ip, geoname_id FROM ip_blocks) b
  JOIN locations l ON b.geoname_id = l.geoname_id
  WHERE b.start_ip IS NOT NULL AND {_NAMED.replace('country_name', 'l.country_name')})"""


_HOST_RANGES = _ranges_cte(True)
_WHOLE_RANGES = _ranges_cte(False)
_NUMBERED = f"numbered AS (SELECT *, {_IP} AS client_ip_number FROM purchase_events)"
_JOINED = f"""{_HOST_RANGES},
{_NUMBERED},
joined AS (
  SELECT p.*, r.start_ip, r.end_ip, r.country_name FROM numbered p
  JOIN ranges r ON p.client_ip_number BETWEEN r.start_ip AND r.end_ip)"""

PURCHASES_WITH_IP_NUMBER_SQL = f"SELECT *, {_IP} AS client_ip_number FROM purchase_events"

BLOCK_HOST_BOUNDS_SQL = f"""
SELECT network,
  CASE WHEN {CIDR_HOSTS_START_DUCKDB.format(x='network')} IS NOT NULL
       THEN [{CIDR_HOSTS_START_DUCKDB.format(x='network')}, {CIDR_HOSTS_END_DUCKDB.format(x='network')}] END AS ip_range,
  {CIDR_HOSTS_START_DUCKDB.format(x='network')} AS start_ip,
  {CIDR_HOSTS_END_DUCKDB.format(x='network')} AS end_ip
FROM ip_blocks"""

CIDR_RANGES_SQL = f"""
SELECT network, geoname_id, {CIDR_HOSTS_START_DUCKDB.format(x='network')} AS start_ip,
  {CIDR_HOSTS_END_DUCKDB.format(x='network')} AS end_ip FROM ip_blocks"""

RANGE_JOIN_SQL = f"""WITH {_JOINED}
SELECT {_FIELDS}, client_ip_number, start_ip, end_ip, country_name FROM joined"""

PURCHASES_WITH_COUNTRY_SQL = f"WITH {_JOINED} SELECT {_FIELDS}, country_name FROM joined"

NARROWEST_COUNTRY_SQL = f"""WITH {_HOST_RANGES}, {_NUMBERED},
best AS (
  SELECT client_ip_number, arg_min(country_name, (end_ip - start_ip, -start_ip, country_name)) AS country_name
  FROM (SELECT DISTINCT client_ip_number FROM numbered WHERE client_ip_number IS NOT NULL) p
  JOIN ranges r ON p.client_ip_number BETWEEN r.start_ip AND r.end_ip
  GROUP BY client_ip_number)
SELECT {_FIELDS}, n.client_ip_number, b.country_name FROM numbered n
LEFT JOIN best b ON n.client_ip_number = b.client_ip_number"""

UNMATCHED_PURCHASES_SQL = f"""WITH {_HOST_RANGES}, {_NUMBERED},
hit AS (SELECT DISTINCT client_ip_number FROM numbered p JOIN ranges r
        ON p.client_ip_number BETWEEN r.start_ip AND r.end_ip)
SELECT reason, count(*)::BIGINT AS purchase_rows, sum(price)::DECIMAL(22,2) AS spend FROM (
  SELECT CASE WHEN n.client_ip_number IS NULL THEN 'invalid_ip'
              WHEN h.client_ip_number IS NULL THEN 'no_range' END AS reason,
         {PRICE_DUCKDB.format(x='n.product_price')} AS price
  FROM numbered n LEFT JOIN hit h ON n.client_ip_number = h.client_ip_number)
WHERE reason IS NOT NULL GROUP BY reason"""

MOST_SPECIFIC_BLOCK_SQL = f"""WITH {_NUMBERED},
blocks AS (SELECT network, geoname_id, is_anonymous_proxy, {CIDR_PREFIX_DUCKDB.format(x='network')} AS prefix,
           {CIDR_START_DUCKDB.format(x='network')} AS start_ip, {CIDR_END_DUCKDB.format(x='network')} AS end_ip
           FROM ip_blocks),
pts AS (SELECT DISTINCT client_ip_number FROM numbered WHERE client_ip_number IS NOT NULL),
ranked AS (
  SELECT p.client_ip_number, b.network, b.geoname_id, b.is_anonymous_proxy,
    row_number() OVER (PARTITION BY p.client_ip_number
      ORDER BY b.prefix DESC NULLS LAST, b.geoname_id ASC NULLS LAST, b.network ASC, b.is_anonymous_proxy) AS rn
  FROM pts p LEFT JOIN blocks b ON b.start_ip IS NOT NULL AND p.client_ip_number BETWEEN b.start_ip AND b.end_ip)
SELECT client_ip_number, network, geoname_id, is_anonymous_proxy FROM ranked WHERE rn = 1"""

_ISLANDS = """flagged AS (
  SELECT *, CASE WHEN start_ip > max(end_ip) OVER (PARTITION BY country_name ORDER BY start_ip, end_ip
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1
              OR max(end_ip) OVER (PARTITION BY country_name ORDER BY start_ip, end_ip
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL THEN 1 ELSE 0 END AS new_run
  FROM ranges),
runs AS (SELECT *, sum(new_run) OVER (PARTITION BY country_name ORDER BY start_ip, end_ip
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM flagged),
merged AS (SELECT country_name, min(start_ip) AS start_ip, max(end_ip) AS end_ip FROM runs GROUP BY country_name, run)"""

COALESCED_RANGES_SQL = f"WITH {_WHOLE_RANGES}, {_ISLANDS} SELECT country_name, start_ip, end_ip FROM merged"

BLOCK_ADDRESS_COUNTS_SQL = f"""WITH {_WHOLE_RANGES}, {_ISLANDS}
SELECT m.country_name, b.blocks, m.addresses FROM
  (SELECT country_name, sum(end_ip - start_ip + 1)::BIGINT AS addresses FROM merged GROUP BY country_name) m
  JOIN (SELECT country_name, count(*)::BIGINT AS blocks FROM (SELECT DISTINCT country_name, start_ip, end_ip FROM ranges)
        GROUP BY country_name) b ON m.country_name = b.country_name"""

BLOCK_QUALITY_SQL = f"""WITH b AS (
  SELECT *, {CIDR_START_DUCKDB.format(x='network')} AS s, {CIDR_END_DUCKDB.format(x='network')} AS e,
    {IPV4_NUMBER_DUCKDB.format(x="split_part(network, '/', 1)")} AS addr FROM ip_blocks),
bounds AS (SELECT DISTINCT s, e FROM b WHERE s IS NOT NULL),
overl AS (SELECT DISTINCT x.s, x.e FROM bounds x JOIN bounds y ON x.s <= y.e AND y.s <= x.e AND (x.s <> y.s OR x.e <> y.e)),
rep AS (SELECT count(*) - 1 AS extra FROM ip_blocks
  GROUP BY network, geoname_id, registered_country_geoname_id, represented_country_geoname_id,
           is_anonymous_proxy, is_satellite_provider)
SELECT 'invalid_network' AS problem, count(*) FILTER (WHERE s IS NULL)::BIGINT AS blocks FROM b
UNION ALL SELECT 'host_bits_set', count(*) FILTER (WHERE s IS NOT NULL AND addr <> s)::BIGINT FROM b
UNION ALL SELECT 'null_location', count(*) FILTER (WHERE geoname_id IS NULL)::BIGINT FROM b
UNION ALL SELECT 'unknown_location', count(*) FILTER (WHERE geoname_id IS NOT NULL AND geoname_id NOT IN (SELECT geoname_id FROM locations))::BIGINT FROM b
UNION ALL SELECT 'blank_country', (SELECT count(*) FROM b JOIN locations l ON b.geoname_id = l.geoname_id WHERE NOT {_NAMED.replace('country_name', 'l.country_name')})::BIGINT
UNION ALL SELECT 'repeated_row', coalesce(sum(extra), 0)::BIGINT FROM rep
UNION ALL SELECT 'overlapping', (SELECT count(*) FROM b JOIN overl o ON b.s = o.s AND b.e = o.e)::BIGINT"""

SORTED_RANGES_SQL = f"""WITH {_HOST_RANGES}
SELECT row_number() OVER (ORDER BY start_ip, end_ip, country_name)::BIGINT AS position, start_ip, end_ip, country_name
FROM ranges"""

COUNTRY_RANGES_SQL = f"WITH {_HOST_RANGES} SELECT * FROM ranges"
WHOLE_BLOCK_RANGES_SQL = f"WITH {_WHOLE_RANGES} SELECT * FROM ranges"

OVERLAPPING_RANGE_PAIRS_SQL = f"""WITH {_HOST_RANGES}
SELECT a.start_ip AS a_start_ip, a.end_ip AS a_end_ip, a.country_name AS a_country_name,
       b.start_ip AS b_start_ip, b.end_ip AS b_end_ip, b.country_name AS b_country_name
FROM ranges a JOIN ranges b ON a.start_ip <= b.end_ip AND b.start_ip <= a.end_ip
 AND (a.start_ip, a.end_ip, a.country_name) < (b.start_ip, b.end_ip, b.country_name)"""

BLOCKS_WITH_LOCATION_SQL = """
SELECT b.network, b.geoname_id, l.country_iso_code, l.country_name, l.continent_code, l.is_in_european_union
FROM ip_blocks b JOIN locations l ON b.geoname_id = l.geoname_id"""

NAMED_LOCATIONS_SQL = f"SELECT * FROM locations WHERE {_NAMED}"

CLEAN_COUNTRY_NAMES_SQL = """
SELECT geoname_id, replace(replace(replace(country_name, '"', ''), '''', ''), '|', '') AS country_name FROM locations"""

CATEGORY_COUNTS_SQL = """
SELECT product_category, count(*)::BIGINT AS purchase_count FROM purchase_events
WHERE product_category IS NOT NULL GROUP BY product_category"""

TOP_CATEGORIES_SQL = CATEGORY_COUNTS_SQL + " ORDER BY purchase_count DESC, product_category LIMIT 10"

PRODUCT_COUNTS_SQL = """
SELECT product_category, product_name, count(*)::BIGINT AS purchase_count FROM purchase_events
WHERE product_category IS NOT NULL AND product_name IS NOT NULL GROUP BY product_category, product_name"""

PRODUCT_RANKS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY purchase_count DESC, product_name)::INT AS product_rank
FROM ({PRODUCT_COUNTS_SQL})"""

TOP_PRODUCTS_WITH_RANK_SQL = f"SELECT * FROM ({PRODUCT_RANKS_SQL}) WHERE product_rank <= 2"

TOP_PRODUCTS_SQL = f"SELECT product_category, product_name, purchase_count FROM ({TOP_PRODUCTS_WITH_RANK_SQL})"

TOP_PRODUCT_LISTS_SQL = f"""
SELECT product_category,
  list({{'product_name': product_name, 'purchase_count': purchase_count}} ORDER BY product_rank) AS top_products
FROM ({TOP_PRODUCTS_WITH_RANK_SQL}) GROUP BY product_category"""

COUNTRY_SPEND_SQL = f"""WITH {_JOINED}
SELECT country_name, sum({_PRICE})::DECIMAL(22,2) AS money_spending, count(*)::BIGINT AS purchase_count
FROM joined GROUP BY country_name"""

TOP_COUNTRIES_SQL = f"""
SELECT country_name, round(money_spending, 2)::DECIMAL(22,2) AS money_spending FROM ({COUNTRY_SPEND_SQL})
ORDER BY money_spending DESC NULLS LAST, country_name LIMIT 10"""

MONEY_ROUNDING_SQL = f"""WITH {_JOINED},
p AS (SELECT country_name, {_PRICE} AS price FROM joined),
a AS (SELECT country_name, count(price) AS n, sum(price * 100)::HUGEINT AS c FROM p GROUP BY country_name)
SELECT country_name, n::BIGINT AS price_rows,
  CASE WHEN n > 0 THEN (sign(c) * ((abs(c) * 2 + n) // (2 * n)) / 100)::DECIMAL(12,2) END AS mean_half_up,
  CASE WHEN n > 0 THEN (((c - (c % n + n) % n) // n) / 100)::DECIMAL(12,2) END AS mean_floor
FROM a"""

DAILY_PURCHASE_COUNTS_SQL = f"""
SELECT purchase_date, count(*)::BIGINT AS purchase_count, sum({_PRICE})::DECIMAL(22,2) AS spend
FROM purchase_events GROUP BY purchase_date"""

TOP_CATEGORIES_FOR_DAYS_SQL = """
SELECT product_category, count(*)::BIGINT AS purchase_count FROM purchase_events
WHERE product_category IS NOT NULL AND purchase_date BETWEEN DATE '2019-03-29' AND DATE '2019-04-04'
GROUP BY product_category ORDER BY purchase_count DESC, product_category LIMIT 10"""

DAILY_COUNTRY_SPEND_SQL = f"""WITH {_JOINED}
SELECT purchase_date, country_name, count(*)::BIGINT AS purchase_count, sum({_PRICE})::DECIMAL(22,2) AS money_spending
FROM joined GROUP BY purchase_date, country_name"""

SPEND_BY_CONTINENT_SQL = f"""WITH {_NUMBERED},
lr AS (
  SELECT DISTINCT b.start_ip, b.end_ip, b.geoname_id, l.continent_code, l.continent_name, l.is_in_european_union
  FROM (SELECT {CIDR_HOSTS_START_DUCKDB.format(x='network')} AS start_ip, {CIDR_HOSTS_END_DUCKDB.format(x='network')} AS end_ip,
               geoname_id FROM ip_blocks) b
  JOIN locations l ON b.geoname_id = l.geoname_id
  WHERE b.start_ip IS NOT NULL AND {_NAMED.replace('country_name', 'l.country_name')})
SELECT continent_code, max(continent_name) AS continent_name, count(*)::BIGINT AS purchase_count,
  sum({_PRICE})::DECIMAL(22,2) AS money_spending,
  sum(CASE WHEN is_in_european_union = 1 THEN {_PRICE} END)::DECIMAL(22,2) AS eu_spending
FROM numbered n JOIN lr ON n.client_ip_number BETWEEN lr.start_ip AND lr.end_ip GROUP BY continent_code"""

TOP_PRODUCTS_PER_COUNTRY_SQL = f"""WITH {_JOINED},
c AS (SELECT country_name, product_name, count(*)::BIGINT AS purchase_count FROM joined
      WHERE product_name IS NOT NULL GROUP BY ALL)
SELECT country_name, product_name, purchase_count FROM (
  SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY purchase_count DESC, product_name) AS rn FROM c)
WHERE rn <= 3"""

PROXY_PURCHASES_SQL = f"""WITH {_NUMBERED},
blocks AS (SELECT {CIDR_START_DUCKDB.format(x='network')} AS s, {CIDR_END_DUCKDB.format(x='network')} AS e,
           is_anonymous_proxy, is_satellite_provider FROM ip_blocks),
flags AS (
  SELECT n.client_ip_number,
    bool_or(is_anonymous_proxy = 1) AS proxy, bool_or(is_satellite_provider = 1) AS sat
  FROM (SELECT DISTINCT client_ip_number FROM numbered WHERE client_ip_number IS NOT NULL) n
  JOIN blocks b ON b.s IS NOT NULL AND n.client_ip_number BETWEEN b.s AND b.e GROUP BY n.client_ip_number),
j AS (SELECT f.proxy, f.sat, {PRICE_DUCKDB.format(x='n.product_price')} AS price FROM numbered n
      JOIN flags f ON n.client_ip_number = f.client_ip_number)
SELECT 'anonymous_proxy' AS kind, count(*) FILTER (WHERE proxy)::BIGINT AS purchase_count,
  sum(price) FILTER (WHERE proxy)::DECIMAL(22,2) AS money_spending FROM j
UNION ALL
SELECT 'satellite_provider', count(*) FILTER (WHERE sat)::BIGINT, sum(price) FILTER (WHERE sat)::DECIMAL(22,2) FROM j"""

TOP_CLIENT_IPS_SQL = f"""WITH {_NUMBERED}
SELECT client_ip_number, count(*)::BIGINT AS purchase_count, count(DISTINCT product_name)::BIGINT AS distinct_products,
  sum({_PRICE})::DECIMAL(22,2) AS money_spending
FROM numbered WHERE client_ip_number IS NOT NULL GROUP BY client_ip_number
ORDER BY purchase_count DESC, client_ip_number LIMIT 20"""

CATEGORY_PRICE_STATS_SQL = f"""
SELECT product_category, count(*)::BIGINT AS purchase_count, count(price)::BIGINT AS priced_count,
  min(price) AS min_price, max(price) AS max_price, avg(price)::DOUBLE AS avg_price
FROM (SELECT product_category, {_PRICE} AS price FROM purchase_events WHERE product_category IS NOT NULL)
GROUP BY product_category"""

HOURLY_PROFILE_SQL = f"""
SELECT hour, count(*)::BIGINT AS purchase_count, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT hour({TIMESTAMP_DUCKDB.format(x='purchase_timestamp')})::INT AS hour FROM purchase_events)
WHERE hour IS NOT NULL GROUP BY hour"""

DEDUPED_EVENTS_SQL = f"SELECT {_FIELDS}, purchase_date, count(*)::BIGINT AS copies FROM purchase_events GROUP BY ALL"

def parsed_feed_cte(where: str = "TRUE") -> str:
    """CTEs ``f``, ``t`` and ``parsed``: feed lines split into fields, price and time parsed."""
    return _PARSED_FEED.replace("FROM event_feed)", f"FROM event_feed WHERE {where})", 1)


_PARSED_FEED = f"""f AS (SELECT value, arrived_at, sink_file, {CSV_FIELDS_DUCKDB.format(x='value')} AS flds FROM event_feed),
t AS (SELECT value, arrived_at, sink_file, len(flds) AS n,
  {FIELD_TEXT_DUCKDB.format(x='flds[1]')} AS f1, {FIELD_TEXT_DUCKDB.format(x='flds[2]')} AS f2,
  {FIELD_TEXT_DUCKDB.format(x='flds[3]')} AS f3, {FIELD_TEXT_DUCKDB.format(x='flds[4]')} AS f4,
  {FIELD_TEXT_DUCKDB.format(x='flds[5]')} AS f5 FROM f),
parsed AS (SELECT *, {PRICE_DUCKDB.format(x='f2')} AS price, {TIMESTAMP_DUCKDB.format(x='f3')} AS ts FROM t)"""

PARSED_PURCHASES_SQL = f"""WITH {_PARSED_FEED}
SELECT f1 AS product_name, price AS product_price, ts AS purchase_timestamp, f4 AS product_category, f5 AS client_ip,
  CASE WHEN n <> 5 OR (f2 IS NOT NULL AND price IS NULL) OR (f3 IS NOT NULL AND ts IS NULL) THEN value END
    AS _corrupt_record
FROM parsed"""

EVENT_DATE_PARTS_SQL = f"""WITH {_PARSED_FEED},
parts AS (SELECT value,
  CASE WHEN regexp_matches(f3, '^([0-9]+)[^0-9]([0-9]+)[^0-9]([0-9]+)[^0-9]') THEN {DATE_PARTS_DUCKDB.format(x='f3', i=1)} END AS y,
  CASE WHEN regexp_matches(f3, '^([0-9]+)[^0-9]([0-9]+)[^0-9]([0-9]+)[^0-9]') THEN {DATE_PARTS_DUCKDB.format(x='f3', i=2)} END AS m,
  CASE WHEN regexp_matches(f3, '^([0-9]+)[^0-9]([0-9]+)[^0-9]([0-9]+)[^0-9]') THEN {DATE_PARTS_DUCKDB.format(x='f3', i=3)} END AS d
  FROM parsed)
SELECT value, y AS event_year, m AS event_month, d AS event_day,
  CASE WHEN TRY_CAST(y AS INT) BETWEEN 1 AND 9999 AND TRY_CAST(m AS INT) BETWEEN 1 AND 12 AND TRY_CAST(d AS INT) BETWEEN 1 AND 31
       THEN try(make_date(TRY_CAST(y AS INT), TRY_CAST(m AS INT), TRY_CAST(d AS INT))) END AS purchase_date
FROM parts"""

_CSV_OUT = "coalesce(CASE WHEN regexp_matches({x}, '[,\"\\r\\n]') THEN '\"' || replace({x}, '\"', '\"\"') || '\"' ELSE {x} END, '')"

PURCHASE_LINES_SQL = f"""WITH {_PARSED_FEED},
good AS (SELECT * FROM parsed WHERE NOT (n <> 5 OR (f2 IS NOT NULL AND price IS NULL) OR (f3 IS NOT NULL AND ts IS NULL))),
r AS (SELECT f1, CAST(price AS VARCHAR) AS p,
  strftime(ts, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(ts) % 1000000 = 0 THEN ''
    ELSE '.' || rtrim(lpad(CAST(microsecond(ts) % 1000000 AS VARCHAR), 6, '0'), '0') END AS t, f4, f5 FROM good)
SELECT {_CSV_OUT.format(x='f1')} || ',' || {_CSV_OUT.format(x='p')} || ',' || {_CSV_OUT.format(x='t')} || ','
  || {_CSV_OUT.format(x='f4')} || ',' || {_CSV_OUT.format(x='f5')} AS line FROM r"""

REPORT_VIOLATIONS_SQL = f"""WITH c AS ({PRODUCT_COUNTS_SQL}),
d AS (SELECT product_category, product_name FROM c GROUP BY ALL HAVING count(*) > 1)
SELECT product_category, product_name, purchase_count, 'key_too_long' AS rule FROM c
  WHERE length(product_category) > 50 OR length(product_name) > 50
UNION ALL SELECT product_category, product_name, purchase_count, 'null_key' FROM c
  WHERE product_category IS NULL OR product_name IS NULL
UNION ALL SELECT c.product_category, c.product_name, c.purchase_count, 'duplicate_key' FROM c JOIN d USING (product_category, product_name)
UNION ALL SELECT product_category, product_name, purchase_count, 'count_out_of_range' FROM c
  WHERE purchase_count > 2147483647 OR purchase_count < 0"""

UPSERTED_PRODUCT_COUNTS_SQL = """
SELECT product_category, product_name, count(*)::BIGINT AS purchase_count, max(purchase_date) AS last_date
FROM purchase_events
WHERE purchase_date IS NOT NULL AND product_category IS NOT NULL AND product_name IS NOT NULL
GROUP BY product_category, product_name"""

NIGHTLY_REPORTS_SQL = f"""
SELECT 'categories' AS report, product_category, NULL::VARCHAR AS product_name, NULL::VARCHAR AS country_name,
  purchase_count, NULL::DECIMAL(22,2) AS money_spending FROM ({TOP_CATEGORIES_SQL})
UNION ALL
SELECT 'products', product_category, product_name, NULL, purchase_count, NULL FROM ({TOP_PRODUCTS_SQL})
UNION ALL
SELECT 'countries', NULL, NULL, country_name, NULL, money_spending FROM ({TOP_COUNTRIES_SQL})"""


_PRODUCT_KEY = "translate(trim(product_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

PRODUCT_CATALOG_SQL = f"""WITH p AS (
  SELECT *, {_PRODUCT_KEY} AS product_key, {_PRODUCT_KEY.replace('product_name', 'product_category')} AS category_key
  FROM purchase_events WHERE product_name IS NOT NULL),
names AS (SELECT product_key, product_name, row_number() OVER (PARTITION BY product_key ORDER BY count(*) DESC, product_name) AS rn
          FROM p GROUP BY product_key, product_name),
homes AS (SELECT product_key, category_key, row_number() OVER (PARTITION BY product_key ORDER BY count(*) DESC, category_key) AS rn
          FROM p WHERE category_key IS NOT NULL GROUP BY product_key, category_key)
SELECT p.product_key, n.product_name, count(DISTINCT p.product_name)::BIGINT AS spellings, h.category_key,
  count(*)::BIGINT AS purchase_count, min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM p JOIN names n ON p.product_key = n.product_key AND n.rn = 1
LEFT JOIN homes h ON p.product_key = h.product_key AND h.rn = 1
GROUP BY p.product_key, n.product_name, h.category_key"""

PURCHASE_SESSIONS_SQL = f"""WITH {_NUMBERED},
t AS (SELECT client_ip_number, {TIMESTAMP_DUCKDB.format(x='purchase_timestamp')} AS ts, product_name, {_PRICE} AS price FROM numbered),
gaps AS (SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY client_ip_number ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
         FROM t WHERE client_ip_number IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY client_ip_number ORDER BY ts) AS visit FROM gaps)
SELECT client_ip_number, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS purchase_count,
  count(DISTINCT product_name)::BIGINT AS distinct_products, sum(price)::DECIMAL(22,2) AS money_spending
FROM s GROUP BY client_ip_number, visit"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {_NUMBERED},
b AS (SELECT DISTINCT client_ip_number AS c, purchase_date AS d, {_PRODUCT_KEY} AS k FROM numbered
      WHERE product_name IS NOT NULL AND purchase_date IS NOT NULL AND client_ip_number IS NOT NULL),
n AS (SELECT k, count(*) AS n FROM b GROUP BY k),
pairs AS (SELECT x.k, y.k AS other, count(*) AS baskets FROM b x JOIN b y ON x.c = y.c AND x.d = y.d AND x.k <> y.k GROUP BY x.k, y.k),
ranked AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY baskets DESC, other) AS pair_rank FROM pairs)
SELECT k AS product_key, other AS other_key, pair_rank::INT AS pair_rank, baskets::BIGINT AS baskets, baskets / n AS share
FROM ranked JOIN n USING (k) WHERE pair_rank <= 5"""

REPORTS_OF_DAYS_SQL = f"""WITH purchase_events AS (
  SELECT * FROM main.purchase_events WHERE purchase_date BETWEEN DATE '2019-03-29' AND DATE '2019-04-04'),
counted AS (SELECT product_category, product_name, count(purchase_timestamp)::BIGINT AS n FROM purchase_events
            WHERE product_category IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL),
products AS (SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY n DESC, product_name) AS place FROM counted)
SELECT * FROM ({NIGHTLY_REPORTS_SQL}) WHERE report <> 'products'
UNION ALL SELECT 'products', product_category, product_name, NULL, n, NULL FROM products WHERE place <= 2"""

BUYER_RETENTION_SQL = f"""WITH {_NUMBERED},
d AS (SELECT DISTINCT client_ip_number AS c, purchase_date AS d FROM numbered WHERE client_ip_number IS NOT NULL AND purchase_date IS NOT NULL),
f AS (SELECT c, min(d) AS first_date FROM d GROUP BY c),
n AS (SELECT first_date, count(*) AS cohort_size FROM f GROUP BY first_date)
SELECT first_date, (d - first_date)::INT AS days_later, cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS buyers, count(*) / cohort_size AS retention
FROM d JOIN f USING (c) JOIN n USING (first_date) GROUP BY first_date, d, cohort_size"""

DISJOINT_COUNTRIES_SQL = f"""WITH {_HOST_RANGES},
cuts AS (SELECT start_ip AS cut FROM ranges UNION SELECT end_ip + 1 FROM ranges),
pieces AS (SELECT cut AS start_ip, lead(cut) OVER (ORDER BY cut) - 1 AS end_ip FROM cuts),
held AS (SELECT p.*, r.country_name, row_number() OVER (PARTITION BY p.start_ip ORDER BY r.end_ip - r.start_ip, r.start_ip DESC, r.country_name) AS rn
         FROM pieces p JOIN ranges r ON p.start_ip BETWEEN r.start_ip AND r.end_ip),
o AS (SELECT *, CASE WHEN lag(end_ip) OVER w + 1 = start_ip AND lag(country_name) OVER w = country_name THEN 0 ELSE 1 END AS new
      FROM held WHERE rn = 1 WINDOW w AS (ORDER BY start_ip)),
runs AS (SELECT *, sum(new) OVER (ORDER BY start_ip) AS run FROM o)
SELECT min(start_ip)::BIGINT AS start_ip, max(end_ip)::BIGINT AS end_ip, country_name FROM runs GROUP BY run, country_name"""

REPORT_DATABASE_SQL = f"""SELECT *, coalesce(length(product_category), 0) <= 50 AND coalesce(length(product_name), 0) <= 50
  AND coalesce(length(country_name), 0) <= 50 AS stored FROM ({NIGHTLY_REPORTS_SQL})"""
