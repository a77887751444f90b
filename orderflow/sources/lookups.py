"""Landed lookup responses: envelopes, successful lookups and typed bodies.

Each per-order lookup (``user``, ``paymentInfo``, ``appliedCouponCodes``,
``deliveryAddress``, ``discounts``) lands as ``key, property, status, body,
fetched_at``.  A single entity is ``{"d": {...}}``; a collection is
``{"d": {"results": [...]}}`` in source order.  A lookup succeeded when it has a
status-200 response; the latest such response counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.json_text import has_entity, results_of

S = T.StringType()

USER = T.StructType([T.StructField(n, S) for n in ("uid", "name", "VACPF", "VAMobile")])
PAYMENT_INFO = T.StructType([T.StructField(n, S) for n in
                             ("VAInstallment", "VAInstallmentValue", "code", "VACardType")])
COUPON = T.StructType([T.StructField("value", S)])
LOCALIZED = T.StructType([T.StructField("language", S), T.StructField("name", S)])
REGION = T.StructType([
    T.StructField("isocodeShort", S), T.StructField("isocode", S), T.StructField("name", S),
    T.StructField("country", T.StructType([T.StructField("isocode", S), T.StructField("name", S)])),
    T.StructField("localizedAttributes", T.StructType([
        T.StructField("results", T.ArrayType(LOCALIZED))])),
])
ADDRESS = T.StructType(
    [T.StructField(n, S) for n in ("id", "integrationKey", "streetname", "streetnumber",
                                   "complement", "town", "postalcode")]
    + [T.StructField("region", REGION)])
DISCOUNT = T.StructType([
    T.StructField("code", S), T.StructField("value", S), T.StructField("absolute", T.BooleanType()),
    T.StructField("currency", S), T.StructField("appliedValue", S)])

ENTITY_SCHEMAS = {"user": USER, "paymentInfo": PAYMENT_INFO, "deliveryAddress": ADDRESS}
COLLECTION_SCHEMAS = {"appliedCouponCodes": COUPON, "discounts": DISCOUNT}


def entity_schema(element: T.StructType) -> T.StructType:
    """Schema of a single-entity body ``{"d": {...}}``."""
    return T.StructType([T.StructField("d", element)])


def collection_schema(element: T.StructType) -> T.StructType:
    """Schema of a collection body ``{"d": {"results": [...]}}``."""
    return T.StructType([T.StructField("d", T.StructType([
        T.StructField("results", T.ArrayType(element))]))])


def body_schema(prop: str) -> T.StructType:
    """Schema of the body of lookup property ``prop``."""
    if prop in ENTITY_SCHEMAS:
        return entity_schema(ENTITY_SCHEMAS[prop])
    return collection_schema(COLLECTION_SCHEMAS[prop])


def successful_bodies(responses: DataFrame, properties: Sequence[str]) -> DataFrame:
    """One row per lookup key with the latest status-200 body of each property.

    Output columns: ``key`` and one ``<property>`` string column per property
    (null when that lookup failed).  Only the needed properties are scanned,
    and the pick is a partial aggregate keyed on the lookup key.
    """
    ok = (responses.where((F.col("status") == 200) & F.col("property").isin(list(properties)))
                   .select("key", "property", "fetched_at", "body"))
    aggs = [F.max(F.when(F.col("property") == p, F.struct("fetched_at", "body")))["body"].alias(p)
            for p in properties]
    return ok.groupBy("key").agg(*aggs)


def parse_body(body: Column, prop: str) -> Column:
    """Typed ``d`` member of a landed body (null for an unreadable body)."""
    return F.from_json(body, body_schema(prop))["d"]


def envelope_state(status: Column, body: Column) -> tuple[Column, Column]:
    """(state, entities) of one landed response.

    ``error`` when the status is not 200 or the body is not a whole JSON object with
    a ``d`` member; ``empty`` when ``d`` holds a results array with no
    elements; otherwise ``ok``.  Entities count the results elements, or 1 for
    a single entity, and are null for errors.
    """
    results = F.array_size(results_of(body))
    error = (status != 200) | ~has_entity(body)
    state = (F.when(error, F.lit("error")).when(results == 0, F.lit("empty")).otherwise(F.lit("ok")))
    return state, F.when(~error, F.coalesce(results, F.lit(1)))


def decode_envelope(responses: DataFrame) -> DataFrame:
    """Classify every landed response (repeats kept) and count its entities."""
    state, entities = envelope_state(F.col("status"), F.col("body"))
    return responses.select("key", "property", "status", "fetched_at",
                            state.alias("state"), entities.cast("int").alias("entities"))
