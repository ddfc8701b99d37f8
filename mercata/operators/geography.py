"""Where customers and sellers are, and how far items travel between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.operators.analytics import seller_states
from mercata.operators.cleaning import dedupe_exact
from mercata.operators.quantiles import exact_quantiles
from mercata.session import pinned

# Bounds of the country in degrees; points outside them are recording errors.
LATITUDES = (-34, 6)
LONGITUDES = (-74, -32)

EARTH_RADIUS_KM = 6371


def geolocation_points(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix: the exact medians of its latitudes and longitudes.

    Exact repeated rows count once and points outside the country not at all.
    The medians come from range-partitioned values, so a prefix that holds a
    large share of all rows is spread over many tasks.
    """
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    counted = pinned(dedupe_exact(geolocation).where(lat.between(*LATITUDES) & lng.between(*LONGITUDES))
                     .select(F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
                             lat.alias("lat"), lng.alias("lng")))
    values = counted.unpivot("zip_prefix", ["lat", "lng"], "axis", "degrees")
    medians = exact_quantiles(values, "degrees", [0.5], by=["zip_prefix", "axis"])
    points = medians.groupBy("zip_prefix").agg(*[
        F.max(F.when(F.col("axis") == axis, F.col("value"))).alias(axis) for axis in ("lat", "lng")])
    return (points.join(counted.groupBy("zip_prefix").agg(F.count(F.lit(1)).alias("points")), "zip_prefix")
            .select("zip_prefix", "lat", "lng", "points"))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance in km between two points in degrees, by the haversine formula."""
    half_lat, half_lng = F.radians(lat2 - lat1) / 2, F.radians(lng2 - lng1) / 2
    chord = F.sin(half_lat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lng) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def shipping_routes(staged_items: DataFrame, staged_orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                    points: DataFrame) -> DataFrame:
    """Items, mean distance and mean freight per seller state and customer state.

    ``customers`` are staged with their zip prefix and ``points`` come from
    :func:`geolocation_points`. Items whose order has no customer are left
    out. Unknown states form rows of their own, and shipments without a known
    distance count in ``items`` only.
    """
    def located(rows: DataFrame, zip_prefix: str, side: str) -> DataFrame:
        at = points.select(F.col("zip_prefix").alias(zip_prefix), F.col("lat").alias(f"{side}_lat"),
                           F.col("lng").alias(f"{side}_lng"))
        return rows.join(at, zip_prefix, "left").drop(zip_prefix)

    buyers = located(customers.select("customer_id", "customer_state", "customer_zip_code_prefix"),
                     "customer_zip_code_prefix", "customer")
    origins = located(sellers.select("seller_id", "seller_zip_code_prefix")
                      .join(seller_states(sellers), "seller_id"), "seller_zip_code_prefix", "seller")
    orders = staged_orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id").distinct()
    shipments = (staged_items.select("order_id", "seller_id", "freight").join(orders, "order_id")
                 .join(buyers, "customer_id", "left").join(origins, "seller_id", "left"))
    distance = great_circle_km(*[F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")])
    return (shipments.withColumn("distance", distance).groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("items"), F.count("distance").alias("located_items"),
                 F.avg("distance").alias("avg_distance_km"), F.avg("freight").alias("avg_freight")))
