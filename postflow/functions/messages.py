"""Decoding of message values: one JSON object per value, holding a post.

A value is a *valid message* when it is exactly one JSON object whose ``id``
is a JSON integer that fits in 64 bits and whose ``text`` is a JSON string.
The other post fields are taken when they are strings and are null otherwise.

Parsing uses Spark's variant type, which keeps the JSON type of every field,
so a quoted id (``"7"``), a fractional id (``1.0``) or a numeric text are told
apart from the real thing without any Python code. The variant parser stops
after the first complete JSON value, so the value is parsed in an array before
a hash of itself: only if exactly that hash follows it was the value one JSON
value with nothing after it. An object may repeat a key; its last field counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON white space that may surround the object.
_JSON_SPACE = " \t\n\r"

# Reasons a message is rejected, in the order they are tested.
REJECT_REASONS = ("empty", "bad_json", "bad_id", "no_text")


def _doc_field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$[0].{name}", "variant")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def string_field(doc: Column, name: str) -> Column:
    """The field as a string when it is a JSON string, else null."""
    field = _doc_field(doc, name)
    return F.when(_json_type(field) == "STRING", F.variant_get(field, "$", "string"))


def parse_wrapped(value: Column) -> Column:
    """Variant of ``[value, hash]``; null or otherwise shaped when ``value`` is not one JSON value.

    Lets the session accept repeated keys (``spark.sql.variant.allowDuplicateKeys``).
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]")))


def _is_one_value(value: Column, doc: Column) -> Column:
    follows = F.try_variant_get(doc, "$[1]", "bigint") == F.xxhash64(value)
    return F.coalesce(follows & F.variant_get(doc, "$[2]", "variant").isNull(), F.lit(False))


def is_json_object(value: Column, doc: Column) -> Column:
    """True when ``value`` is exactly one JSON object (``doc`` = parse_wrapped)."""
    return _is_one_value(value, doc) & F.btrim(value, F.lit(_JSON_SPACE)).startswith("{")


def decode_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the post fields and a ``reject_reason`` (null for valid messages).

    Adds ``id`` (bigint), ``text``, ``created``, ``user_name``, ``location``
    (strings) and ``reject_reason``: ``empty``, ``bad_json``, ``bad_id`` or
    ``no_text``, the first that applies. Existing columns pass through.
    """
    value = F.col(value_col)
    # The parse is produced by a generator so that it runs once per row: a
    # plain projection would be copied into every pushed-down filter on the
    # decoded fields.
    with_doc = df.select("*", F.explode(F.array(parse_wrapped(value))).alias("_doc"))
    doc = F.col("_doc")
    id_field = _doc_field(doc, "id")
    text_field = _doc_field(doc, "text")
    is_object = is_json_object(value, doc)
    # A missing field has no JSON type at all; it counts as the wrong type.
    id_ok = F.coalesce(_json_type(id_field) == "BIGINT", F.lit(False))
    text_ok = F.coalesce(_json_type(text_field) == "STRING", F.lit(False))
    reason = (
        F.when(value.isNull() | (value == ""), F.lit("empty"))
        .when(~is_object, F.lit("bad_json"))
        .when(~id_ok, F.lit("bad_id"))
        .when(~text_ok, F.lit("no_text"))
    )
    decoded = with_doc.select(
        "*",
        F.when(is_object & id_ok, F.variant_get(id_field, "$", "bigint")).alias("id"),
        F.when(is_object & text_ok, F.variant_get(text_field, "$", "string")).alias("text"),
        F.when(is_object, string_field(doc, "created")).alias("created"),
        F.when(is_object, string_field(doc, "user_name")).alias("user_name"),
        F.when(is_object, string_field(doc, "location")).alias("location"),
        F.coalesce(reason, F.lit(None).cast("string")).alias("reject_reason"),
    )
    return decoded.drop("_doc")


def parse_json_document(value: Column) -> Column:
    """Variant of ``value`` when it is exactly one JSON document, else null."""
    doc = parse_wrapped(value)
    return F.when(_is_one_value(value, doc), F.variant_get(doc, "$[0]", "variant"))


# The valid-message rule stated in DuckDB SQL, as an independent statement
# for tests: a statement over relation ``source`` (with a ``value`` column)
# adding the post fields and ``reason`` (null for valid messages).
def decoded_messages_sql(source: str) -> str:
    v = f"{source}.value"
    return f"""
SELECT {source}.*,
  CASE
    WHEN {v} IS NULL OR {v} = '' THEN 'empty'
    WHEN NOT json_valid({v}) THEN 'bad_json'
    WHEN json_type({v}) <> 'OBJECT' THEN 'bad_json'
    WHEN coalesce(json_type({v}, '$.id') NOT IN ('UBIGINT', 'BIGINT'), true)
      OR try_cast(json_extract_string({v}, '$.id') AS BIGINT) IS NULL THEN 'bad_id'
    WHEN coalesce(json_type({v}, '$.text') <> 'VARCHAR', true) THEN 'no_text'
  END AS reason,
  CASE WHEN reason IS NULL THEN CAST(json_extract_string({v}, '$.id') AS BIGINT) END AS id,
  CASE WHEN reason IS NULL THEN json_extract_string({v}, '$.text') END AS text,
  CASE WHEN reason IS NULL AND json_type({v}, '$.created') = 'VARCHAR'
       THEN json_extract_string({v}, '$.created') END AS created,
  CASE WHEN reason IS NULL AND json_type({v}, '$.user_name') = 'VARCHAR'
       THEN json_extract_string({v}, '$.user_name') END AS user_name,
  CASE WHEN reason IS NULL AND json_type({v}, '$.location') = 'VARCHAR'
       THEN json_extract_string({v}, '$.location') END AS location
FROM {source}
"""

