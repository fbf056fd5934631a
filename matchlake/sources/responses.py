"""Provider responses: acceptance, decoding and record structure.

A response is accepted when its HTTP status is 200 and its whole body parses
as a JSON array; its elements are match records. Each record is parsed into
Spark's VARIANT type on the executors (``try_parse_json``), which every later
step reads. Python only lists the fields that records have.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake import schema
from matchlake.functions.lineage import cut_lineage

REASONS = ("http_status", "malformed", "not_array", "ok")
_JSON_SPACE = " \t\r\n"
_MARKER = "end of body"
# Spark's JSON reader is lenient by default; bodies must be JSON to the letter.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _variant_get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def json_path(keys: tuple[str, ...] | list[str]) -> str:
    """Variant path for a chain of object keys, quoting every key."""
    return "$" + "".join(f'["{k}"]' if "'" in k else f"['{k}']" for k in keys)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``reason``, ``accepted``, ``record_count``, the parsed ``records`` and ``unread``.

    ``reason`` is ``http_status`` for a status other than 200, ``malformed``
    when the body is not one complete JSON value, ``not_array`` for valid JSON
    that is not an array and ``ok`` otherwise. ``records`` holds the array
    elements of accepted responses as variants, NULL for the others.

    A variant can't hold a record that repeats a key or is very large.
    ``unread`` lists those with their text. With repeated keys, the declared
    fields are read all the same, each with its last value; if that fails too,
    the element is NULL.
    """
    body = F.col("body")
    # With a marker behind it in an outer array, the body is the first of exactly
    # two elements only if it is one complete JSON value and nothing follows it.
    framed = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{_MARKER}"]')), "array<string>", _STRICT)
    whole = F.coalesce((F.size(framed) == 2) & (F.get(framed, F.lit(1)) == _MARKER), F.lit(False))
    is_array = F.ltrim(body, F.lit(_JSON_SPACE)).startswith("[")
    ok200 = F.coalesce(F.col("status_code") == 200, F.lit(False))
    reason = (
        F.when(~ok200, F.lit("http_status"))
        .when(~whole, F.lit("malformed"))
        .when(~is_array, F.lit("not_array"))
        .otherwise(F.lit("ok"))
    )
    # Records are parsed one by one, so the size limit of a variant holds for each
    # record and not for the response.
    texts = F.transform(F.from_json(body, "array<string>", _STRICT), lambda x: F.coalesce(x, F.lit("null")))

    def nested(text: Column) -> Column:
        return F.substring(text, 1, 1).isin("{", "[")

    def other(text: Column) -> Column:
        """What can be read of a text that no variant holds: an element that is plain text, or declared fields."""
        declared = F.try_parse_json(F.to_json(F.from_json(text, schema.record_ddl(), _STRICT)))
        return F.when(nested(text), declared).otherwise(text.cast("variant"))

    unread = F.filter(
        F.transform("_texts", lambda text, i: F.struct(i.alias("element_index"), text.alias("text"))),
        lambda x: nested(x["text"]) & F.get("_parsed", x["element_index"]).isNull())
    return (
        responses.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason") == "ok")
        .withColumn("_texts", F.when(F.col("accepted"), texts))
        .withColumn("_parsed", F.transform("_texts", F.try_parse_json))
        .withColumn("record_count", F.when(F.col("accepted"), F.size("_texts")).cast("int"))
        .withColumn("records", F.zip_with("_parsed", "_texts", lambda v, text: F.coalesce(v, other(text))))
        .withColumn("unread", unread).drop("_texts", "_parsed")
    )


def decode_records(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of an accepted response, without those that can't be read.

    Columns: ``keep`` (default the response's id, window, league and request
    time), ``element_index`` (0-based) and ``record`` (variant).
    """
    keep = keep or ["response_id", "window_id", "league_id", "requested_at"]
    # Rejected responses have no records. An outer explode keeps Spark from testing
    # the array for elements first, which would parse every body once more.
    return classified.select(
        *keep, F.posexplode_outer("records").alias("element_index", "record")
    ).where(F.col("record").isNotNull()).withColumn("element_index", F.col("element_index").cast("int"))


def unread_records(classified: DataFrame) -> DataFrame:
    """``response_id``, ``element_index`` and ``text`` of the records that a variant can't hold."""
    return classified.where(F.size("unread") > 0).select("response_id", F.inline("unread"))


def record_structure(records: DataFrame) -> DataFrame:
    """Every field of every record and of every list element, with the kinds of value it has.

    Returns ``list``, ``keys``, ``kind`` and ``n``. ``keys`` leads through objects
    to the field, from the record or, if ``list`` has the path of a list, from
    one of its elements; no keys stand for the record or element itself. ``kind``
    is ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``, and
    ``n`` counts the records or elements. Lists inside elements aren't entered.
    """
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}

    def fields(value, keys: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], str, object]]:
        waiting = [(keys, value)]
        while waiting:
            keys, value = waiting.pop()
            yield keys, kinds.get(type(value), "number"), value
            if isinstance(value, dict):
                waiting += [((*keys, key), inner) for key, inner in value.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text in batch.column("record"):  # one record at a time, as a batch may be large
                for keys, kind, value in fields(json.loads(text.as_py())):
                    seen[None, keys, kind] += 1
                    if kind == "array" and keys:
                        seen.update((keys, inner, k) for element in value for inner, k, _ in fields(element))
            if seen:
                paths = pa.list_(pa.string())
                lists, keys, kind = zip(*seen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists, paths), pa.array(keys, paths), pa.array(kind), pa.array(seen.values())],
                    ["list", "keys", "kind", "n"])

    found = records.select(F.to_json("record").alias("record")).mapInArrow(
        run, "list array<string>, keys array<string>, kind string, n long")
    return found.groupBy("list", "keys", "kind").agg(F.sum("n").alias("n"))


def _scalar_text(v: Column) -> Column:
    """Text of a scalar variant; NULL for an object or array, whose text would begin with a bracket."""
    text = _variant_get(v, "$", "string")
    return F.when(~F.substring(text, 1, 1).isin("{", "[") | (F.schema_of_variant(v) == "STRING"), text)


def _typed(value: Column, type_: T.DataType) -> Column:
    if isinstance(type_, T.ArrayType):
        return F.transform(value, lambda element: _typed(element, type_.elementType))
    if isinstance(type_, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_typed(value[f.name], f.dataType).alias(f.name) for f in type_]))
    return _scalar_text(value)


def typed_records(records: DataFrame, keep: list[str]) -> DataFrame:
    """Cast record variants to the declared record shape.

    Scalars become text (a JSON number gives its text); a value of the wrong
    kind, such as ``substitutions`` given as ``[]`` or a list in a text field,
    becomes NULL; unknown keys are dropped here (see :func:`record_structure`
    for those). Columns are ``keep`` followed by the record fields.
    """
    rec = _variant_get(F.col("record"), "$", schema.record_ddl().replace(":string", ":variant"))
    return records.select(*keep, rec.alias("_r")).select(
        *keep, *[_typed(F.col("_r")[f.name], f.dataType).alias(f.name) for f in schema.RECORD])


def variant_text(v: Column, keys: tuple[str, ...]) -> Column:
    """Text of the scalar at ``keys``; NULL where it is missing, an object or a list."""
    return _scalar_text(_variant_get(v, json_path(keys), "variant"))


def variant_list(v: Column, keys: tuple[str, ...]) -> Column:
    """Elements of the array at ``keys`` as variants; NULL when not an array."""
    return _variant_get(v, json_path(keys), "array<variant>")


def read_feed_files(spark, paths: str | list[str]) -> DataFrame:
    """Records of landed JSON files, each file one array of match records.

    Each file is read whole as one body and decoded like a provider
    response: one row per element (``file``, ``element_index``, ``record``
    variant). A file that is not one complete JSON array fails the read.
    """
    bodies = spark.read.option("wholetext", "true").text(paths).select(
        F.input_file_name().alias("file"), F.col("value").alias("body"), F.lit(200).alias("status_code"))
    c = classify_responses(bodies)
    bad = c.where(~F.col("accepted")).select("file").limit(1).collect()
    if bad:
        raise ValueError(f"not a JSON array of records: {bad[0]['file']}")
    return decode_records(c, ["file"])
