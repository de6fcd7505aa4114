"""Landed JSON order payloads: typed columns, top-level kinds, line items and
per-item messages.

Each payload is parsed once per row into a VARIANT; invalid text gives NULL and
never fails the job. Only a valid JSON object is read by path, so a bare string,
a top-level array or truncated text yields NULL fields and no items. Fragments
that must stay JSON (the items array) are cut from the original text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.json import allow_repeated_names, is_object, json_array_items, json_cut, json_fragment, json_kind, json_string, json_typed, parse
from lakeshore.operators.arrays import format_template, template_fields
from lakeshore.sources.raw import read_table
from lakeshore.sources.warehouse import Warehouse

DEFAULT_TEMPLATE = "{name} ordered {qty} x {sku}"


def _parsed(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("_v", parse("raw_payload")).withColumn("_obj", is_object("raw_payload", F.col("_v")))


def flatten_order_payloads(payloads: DataFrame) -> DataFrame:
    """order_id, customer_name, customer_id and total_amount of each payload row."""
    p = _parsed(payloads)
    obj, v = F.col("_obj"), F.col("_v")
    return p.select("order_id",
                    F.when(obj, json_string(v, "$.customer.name")).alias("customer_name"),
                    F.when(obj, json_typed(v, "$.customer.id", "bigint")).alias("customer_id"),
                    F.when(obj, json_typed(v, "$.total", "double")).alias("total_amount"))


def payload_json_kinds(payloads: DataFrame) -> DataFrame:
    """Top-level JSON kind, the items member as compact JSON, and its length.

    What later expressions use more than once is a column of its own, so that each payload is cut once."""
    has_items = F.col("_obj") & F.try_variant_get("_v", "$.items", "variant").isNotNull()
    p = _parsed(payloads).withColumn("_cut", F.when(has_items, json_cut("raw_payload", "$.items")))
    p = p.withColumn("items_json", F.when(F.col("_obj"), json_fragment("raw_payload", F.col("_v"), "$.items", F.col("_cut"))))
    return p.select("order_id", json_kind("raw_payload", F.col("_v")).alias("json_kind"), "items_json",
                    F.when(F.col("items_json").startswith("["), F.json_array_length("items_json")).cast("int").alias("n_items"))


def payload_line_items(payloads: DataFrame, with_customer: bool = False) -> DataFrame:
    """One row per element of each object payload's items array."""
    p = _parsed(payloads)
    items = F.when(F.col("_obj"), json_array_items(F.col("_v"), "$.items"))
    extra = [json_string(F.col("_v"), "$.customer.name").alias("customer_name")] if with_customer else []
    rows = p.select("order_id", *extra, F.posexplode(items).alias("_pos", "_item"))
    return rows.select("order_id", (F.col("_pos") + 1).cast("int").alias("item_index"),
                       json_typed(F.col("_item"), "$.sku", "string").alias("sku"),
                       json_typed(F.col("_item"), "$.qty", "int").alias("qty"),
                       json_typed(F.col("_item"), "$.price", "double").alias("price"),
                       *(["customer_name"] if with_customer else []))


def payload_item_messages(payloads: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per item record with ``template`` filled from the record and the
    customer's name; NULL when a used field is NULL."""
    items = payload_line_items(payloads, with_customer=True)
    fields = {"name": F.col("customer_name"), "customer_name": F.col("customer_name"), "qty": F.col("qty"),
              "sku": F.col("sku"), "price": F.col("price"), "order_id": F.col("order_id"),
              "item_index": F.col("item_index")}
    unknown = [f for f in template_fields(template) if f not in fields]
    if unknown:
        raise ValueError(f"template uses unknown fields: {unknown}")
    return items.select("order_id", "item_index", format_template(template, fields).alias("message"))


def load_payloads(payloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load object payloads into the tables ``orders`` and ``order_items``, put all others into ``quarantine`` with their kind and text,
    and report for each order whether its total agrees with its items. Repeated rows count once; a rerun replaces the tables."""
    landed = warehouse.replace(payloads.distinct(), "raw", "payloads")
    kinds = payload_json_kinds(landed).select("order_id", "json_kind", F.col("items_json").startswith("[").alias("is_list"), "n_items")
    is_order = is_object("raw_payload")
    orders = warehouse.replace(flatten_order_payloads(landed.where(is_order)), "intake", "orders")
    items = warehouse.replace(payload_line_items(landed), "intake", "order_items")
    warehouse.replace(landed.where(~is_order).select("order_id", json_kind("raw_payload").alias("json_kind"), "raw_payload"), "intake", "quarantine")
    worth = F.col("qty") * F.col("price")
    totals = items.groupBy("order_id").agg(F.when(F.count(worth) == F.count("*"), F.sum(worth)).alias("worth"), F.lit(True).alias("has_items"))
    found = kinds.join(orders.select("order_id", "total_amount"), "order_id", "left").join(totals, "order_id", "left").withColumn(
        "items_total", F.when(F.col("has_items"), F.col("worth")).when(F.col("is_list"), 0.0))
    return found.select("order_id", "json_kind", F.coalesce(F.col("json_kind") == "OBJECT", F.lit(False)).alias("loaded"), "n_items", "total_amount",
                        "items_total", (F.abs(F.col("total_amount") - F.col("items_total")) < 0.005).alias("total_matches"))


def products_bought_together(payloads: DataFrame) -> DataFrame:
    """Every two products that an order holds together: orders with both, with each, and how often that is compared with chance."""
    baskets = payload_line_items(payloads.distinct()).where("sku is not null").groupBy("order_id").agg(F.sort_array(F.collect_set("sku")).alias("skus"))
    single = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("n"))
    pairs = baskets.select("skus", F.posexplode("skus").alias("at", "sku_a")).select(
        "sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b")).groupBy("sku_a", "sku_b").agg(F.count("*").alias("n_both"))
    a, b = (single.select(F.col("sku").alias(f"sku_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    return pairs.join(a, "sku_a").join(b, "sku_b").join(F.broadcast(baskets.agg(F.count("*").alias("all")))).select(
        "sku_a", "sku_b", "n_both", "n_a", "n_b", (F.col("n_both") * F.col("all") / (F.col("n_a") * F.col("n_b")).cast("double")).alias("lift"))


# ---------------------------------------------------------------- jobs

def _payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    allow_repeated_names(spark)
    return read_table(spark, source_dir, "order_payloads")


def flatten_order_payloads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten_order_payloads(_payloads(spark, source_dir))


def payload_json_kinds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payload_json_kinds(_payloads(spark, source_dir))


def payload_line_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payload_line_items(_payloads(spark, source_dir))


def load_payloads_job(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return load_payloads(_payloads(spark, source_dir), warehouse or Warehouse(spark, job="payload_intake"))


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_bought_together(_payloads(spark, source_dir))


def payload_item_messages_job(spark: SparkSession, source_dir: str, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    return payload_item_messages(_payloads(spark, source_dir), template)


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

_VALID = "(SELECT order_id, raw_payload, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS j FROM order_payloads)"
_IS_OBJ = "(json_type(j) = 'OBJECT')"

FLATTEN_ORDER_PAYLOADS_SQL = f"""
SELECT order_id,
  CASE WHEN {_IS_OBJ} THEN json_extract_string(j, '$.customer.name') END AS customer_name,
  CASE WHEN {_IS_OBJ} THEN TRY_CAST(json_extract_string(j, '$.customer.id') AS BIGINT) END AS customer_id,
  CASE WHEN {_IS_OBJ} THEN TRY_CAST(json_extract_string(j, '$.total') AS DOUBLE) END AS total_amount
FROM {_VALID}
"""

PAYLOAD_JSON_KINDS_SQL = f"""
SELECT order_id,
  CASE WHEN raw_payload IS NULL THEN NULL WHEN j IS NULL THEN 'INVALID'
       WHEN json_type(j) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'DOUBLE'
       ELSE json_type(j) END AS json_kind,
  CASE WHEN {_IS_OBJ} THEN json_extract(j, '$.items')::VARCHAR END AS items_json,
  CASE WHEN {_IS_OBJ} AND json_type(j, '$.items') = 'ARRAY' THEN json_array_length(j, '$.items')::INTEGER END
    AS n_items
FROM {_VALID}
"""

_ITEMS = f"""(SELECT order_id, j, unnest(range(json_array_length(j, '$.items')::BIGINT)) AS i
            FROM {_VALID} WHERE {_IS_OBJ} AND json_type(j, '$.items') = 'ARRAY')"""

PAYLOAD_LINE_ITEMS_SQL = f"""
SELECT order_id, (i + 1)::INTEGER AS item_index,
  json_extract_string(j, '$.items[' || i || '].sku') AS sku,
  TRY_CAST(json_extract_string(j, '$.items[' || i || '].qty') AS INTEGER) AS qty,
  TRY_CAST(json_extract_string(j, '$.items[' || i || '].price') AS DOUBLE) AS price
FROM {_ITEMS}
"""

PAYLOAD_ITEM_MESSAGES_SQL = f"""
SELECT order_id, (i + 1)::INTEGER AS item_index,
  json_extract_string(j, '$.customer.name') || ' ordered '
  || TRY_CAST(json_extract_string(j, '$.items[' || i || '].qty') AS INTEGER)::VARCHAR || ' x '
  || json_extract_string(j, '$.items[' || i || '].sku') AS message
FROM {_ITEMS}
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, sku FROM ({PAYLOAD_LINE_ITEMS_SQL}) WHERE sku IS NOT NULL),
n AS (SELECT sku, count(*) AS n FROM b GROUP BY sku)
SELECT x.sku AS sku_a, y.sku AS sku_b, count(*)::BIGINT AS n_both, any_value(p.n)::BIGINT AS n_a, any_value(q.n)::BIGINT AS n_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM b) / (any_value(p.n) * any_value(q.n))::DOUBLE AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku JOIN n p ON p.sku = x.sku JOIN n q ON q.sku = y.sku GROUP BY x.sku, y.sku
"""

LOAD_PAYLOADS_SQL = f"""
WITH k AS (SELECT DISTINCT * FROM ({PAYLOAD_JSON_KINDS_SQL})), f AS (SELECT DISTINCT * FROM ({FLATTEN_ORDER_PAYLOADS_SQL})),
i AS (SELECT order_id, CASE WHEN count(qty * price) = count(*) THEN sum(qty * price) END AS worth FROM (SELECT DISTINCT * FROM ({PAYLOAD_LINE_ITEMS_SQL})) GROUP BY order_id)
SELECT order_id, json_kind, coalesce(json_kind = 'OBJECT', false) AS loaded, n_items, total_amount,
       CASE WHEN n_items = 0 THEN 0.0 ELSE worth END AS items_total, abs(total_amount - CASE WHEN n_items = 0 THEN 0.0 ELSE worth END) < 0.005 AS total_matches
FROM k JOIN f USING (order_id) LEFT JOIN i USING (order_id)
"""
