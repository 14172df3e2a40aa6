-- The shop's three reports over the landed days ${first_day} to ${last_day}.
-- Run by cartograph.plans.sql_reports, which fills in the ${names} and registers
-- the functions ipv4_number and cidr_bounds.  Running it again replaces its results.

CREATE DATABASE IF NOT EXISTS ${database};

-- Files that lie there already: nothing is copied.
CREATE TABLE IF NOT EXISTS ${database}.purchases (
  product_name STRING, product_price STRING, purchase_timestamp STRING, product_category STRING, client_ip STRING, purchase_date DATE)
USING parquet PARTITIONED BY (purchase_date) LOCATION '${purchases}';

-- Days that have landed since the last run.
ALTER TABLE ${database}.purchases RECOVER PARTITIONS;

CREATE TABLE IF NOT EXISTS ${database}.ip_blocks USING parquet LOCATION '${blocks}';

CREATE TABLE IF NOT EXISTS ${database}.locations USING parquet LOCATION '${locations}';

-- A filter on the partition column, so only the folders of these days are read.
CREATE OR REPLACE TEMPORARY VIEW asked_purchases AS
SELECT * FROM ${database}.purchases WHERE purchase_date BETWEEN DATE '${first_day}' AND DATE '${last_day}';

CREATE TABLE IF NOT EXISTS ${database}.country_ranges (start_ip BIGINT, end_ip BIGINT, country_name STRING)
USING parquet LOCATION '${out}/country_ranges';

INSERT OVERWRITE TABLE ${database}.country_ranges
SELECT DISTINCT b.hosts[0], b.hosts[1], l.country_name
FROM (SELECT cidr_bounds(network) AS hosts, geoname_id FROM ${database}.ip_blocks) b
JOIN ${database}.locations l ON b.geoname_id = l.geoname_id
WHERE b.hosts IS NOT NULL AND length(ltrim(l.country_name)) > 0;

INSERT OVERWRITE DIRECTORY '${out}/categories' USING csv OPTIONS (${csv})
SELECT product_category, count(*) AS purchase_count
FROM asked_purchases WHERE product_category IS NOT NULL
GROUP BY product_category ORDER BY purchase_count DESC, product_category LIMIT 10;

INSERT OVERWRITE DIRECTORY '${out}/products' USING csv OPTIONS (${csv})
SELECT product_category, product_name, purchase_count
FROM (SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY purchase_count DESC, product_name) AS place
      FROM (SELECT product_category, product_name, count(purchase_timestamp) AS purchase_count
            FROM asked_purchases WHERE product_category IS NOT NULL AND product_name IS NOT NULL
            GROUP BY product_category, product_name))
WHERE place <= 2
DISTRIBUTE BY product_category SORT BY product_category, purchase_count DESC, product_name;

-- Ranges are spread over the stretches of 2^${stretch_bits} addresses that they touch,
-- so each purchase is compared with the ranges of its own stretch only.
-- The array of one element has each address parsed once, however often it is used.
INSERT OVERWRITE DIRECTORY '${out}/countries' USING csv OPTIONS (${csv})
WITH stretches AS (
  SELECT *, explode(sequence(shiftright(start_ip, ${stretch_bits}), shiftright(end_ip, ${stretch_bits}))) AS stretch FROM ${database}.country_ranges),
numbered AS (
  SELECT product_price, explode(array(number)) AS number
  FROM (SELECT product_price, ipv4_number(client_ip) AS number FROM asked_purchases))
SELECT country_name, sum(CASE WHEN product_price RLIKE r'${price}' THEN try_cast(product_price AS DECIMAL(12,2)) END) AS money_spending
FROM numbered JOIN stretches ON shiftright(number, ${stretch_bits}) = stretch AND number BETWEEN start_ip AND end_ip
GROUP BY country_name ORDER BY money_spending DESC NULLS LAST, country_name LIMIT 10;
