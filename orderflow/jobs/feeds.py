"""Entry points over the raw order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.plans import feed
from orderflow.plans.feed_load import quarantine
from orderflow.session import fresh_dir
from orderflow.sources.fetch import retry_plan
from orderflow.sources.tables import Tables


def land_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed document per order of the raw feed; unusable responses go to a quarantine table."""
    responses = Tables(spark, data_dir).feed_responses
    quarantine(spark, responses, fresh_dir(spark, "quarantine-feed"))
    return feed.order_documents(responses)


def _items(prop: str, fields: dict[str, str]) -> str:
    """The latest usable response for a collection as a list of typed structs."""
    kinds = {"money": "DECIMAL(18,2)", "timestamp_ntz": "TIMESTAMP", "string": "VARCHAR"}
    typed = ", ".join(f"'{name}': TRY_CAST(x->>'$.{name}' AS {kinds.get(kind, kind)})" for name, kind in fields.items())
    return (f"(SELECT list_transform(arg_max(results, fetched_at), lambda x: {{{typed}}}) FROM g "
            f"WHERE g.property = '{prop}' AND g.key = o.code || '|' || coalesce(o.shop, 'null')) AS \"{prop}\"")


FEED_DOCUMENTS_SQL = f"""
SELECT code, shop AS "shopCode", e->>'$.guid' AS guid,
       epoch_ms(TRY_CAST(regexp_extract(e->>'$.creationtime', '^/Date\\((-?[0-9]+)\\)/$', 1) AS BIGINT)) AS creationtime,
       TRY_CAST(e->>'$.VACreationTime' AS TIMESTAMP) AS "VACreationTime",
       TRY_CAST(e->>'$.totalPrice' AS DECIMAL(18,2)) AS "totalPrice",
       TRY_CAST(e->>'$.totalDiscounts' AS DECIMAL(18,2)) AS "totalDiscounts",
       {", ".join(_items(prop, fields) for prop, fields in feed.CHILDREN.items())}"""

FEED_ORDERS_CTE = """
j AS (SELECT key, property, fetched_at, CASE WHEN status = 200 AND json_valid(body) THEN body END AS body FROM feed_responses),
g AS (SELECT key, property, fetched_at, json_extract(body, '$.d.results[*]') AS results FROM j
      WHERE json_type(body, '$.d.results') = 'ARRAY'),
o AS (SELECT e->>'$.code' AS code, e->>'$.shopCode' AS shop, arg_max(e, fetched_at) AS e
      FROM (SELECT fetched_at, unnest(results) AS e FROM g WHERE property = 'Orders')
      WHERE e->>'$.code' IS NOT NULL GROUP BY 1, 2)"""

LAND_ORDER_FEED_SQL = f"WITH {FEED_ORDERS_CTE} {FEED_DOCUMENTS_SQL} FROM o"


def lookup_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and when to repeat each lookup that never succeeded, from all landed responses."""
    t = Tables(spark, data_dir)
    columns = ["key", "property", "status", "body", "fetched_at"]
    children = t.feed_responses.where(F.col("property") != "Orders")
    return retry_plan(t.link_responses.select(columns).unionByName(children.select(columns)))


LOOKUP_RETRY_PLAN_SQL = """
WITH r AS (SELECT key, property, status, fetched_at, CASE WHEN json_valid(body) THEN body END AS body
           FROM (SELECT key, property, status, body, fetched_at FROM link_responses UNION ALL
                 SELECT key, property, status, body, fetched_at FROM feed_responses WHERE property <> 'Orders')),
l AS (SELECT key, property, count(DISTINCT fetched_at)::BIGINT AS attempts,
             max(struct_pack(t := fetched_at, s := status)) AS last FROM r GROUP BY ALL
      HAVING NOT bool_or(status = 200 AND coalesce(json_type(body) = 'OBJECT' AND json_exists(body, '$.d'), false))),
p AS (SELECT *, attempts < 3 AND (last.s NOT BETWEEN 400 AND 499 OR last.s IN (408, 429)) AS retry FROM l)
SELECT key, property, attempts, last.s AS last_status, last.t AS last_fetched_at, retry,
       CASE WHEN retry THEN last.t + to_seconds(3 * 2 ** (attempts - 1)) END AS next_fetch_at FROM p"""
