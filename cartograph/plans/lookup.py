"""The country lookup: CIDR blocks joined to named locations, as numeric ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions import is_named
from cartograph.functions.ipv4 import with_cidr_bounds

# The location table has one row per place.  It carries no broadcast hint:
# the planner broadcasts it when its file statistics are under
# spark.sql.autoBroadcastJoinThreshold, and adaptive execution re-plans from
# the measured size at run time, so no extra counting job is needed.


def cidr_ranges(blocks: DataFrame, hosts_only: bool = True) -> DataFrame:
    """One row per block row: network, geoname_id and its numeric first and last address.

    Invalid networks (IPv6 included) get null bounds; with ``hosts_only`` the
    network and broadcast addresses are excluded and /31 and /32 get null.
    """
    return with_cidr_bounds(blocks.select("network", "geoname_id"), "network", hosts_only)


def named_locations(locations: DataFrame) -> DataFrame:
    """Locations whose country name is not null and not only leading spaces."""
    return locations.where(is_named("country_name"))


def blocks_with_location(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join on geoname_id; a null id matches nothing and there is no fallback."""
    locs = locations.select("geoname_id", "country_iso_code", "country_name", "continent_code",
                            "is_in_european_union")
    return blocks.select("network", "geoname_id").join(locs, "geoname_id").select(
        "network", "geoname_id", "country_iso_code", "country_name", "continent_code", "is_in_european_union"
    )


def country_ranges(blocks: DataFrame, locations: DataFrame, hosts_only: bool = True) -> DataFrame:
    """Distinct (start_ip, end_ip, country_name) of blocks located in a named country."""
    bounds = cidr_ranges(blocks, hosts_only).where(F.col("start_ip").isNotNull())
    names = named_locations(locations).select("geoname_id", "country_name")
    return bounds.join(names, "geoname_id").select("start_ip", "end_ip", "country_name").distinct()


def location_ranges(blocks: DataFrame, locations: DataFrame, hosts_only: bool = True) -> DataFrame:
    """Distinct (start_ip, end_ip, geoname_id) of named locations, with their continent and EU flag."""
    bounds = cidr_ranges(blocks, hosts_only).where(F.col("start_ip").isNotNull())
    locs = named_locations(locations).select("geoname_id", "continent_code", "continent_name",
                                             "is_in_european_union")
    ranges = bounds.select("start_ip", "end_ip", "geoname_id").distinct()
    return ranges.join(locs, "geoname_id")
