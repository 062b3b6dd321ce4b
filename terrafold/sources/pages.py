"""Landed API response pages: one row per item, in page order, from each service's envelope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where each survey service puts its list of items, and the key of an item's id.
ENVELOPES = {"kobotoolbox": (("results",), "_id"), "odk": (("value",), "__id"), "epicollect": (("data", "entries"), "ec5_uuid")}


#: JSON path of the item list for each kind of envelope.
LISTS = {"results": "$.results", "entries": "$.data.entries", "features": "$.features", "data": "$.data", "value": "$.value"}


def page_items(pages: DataFrame, envelope: str) -> tuple[DataFrame, DataFrame]:
    """Items of pages that share one kind of envelope: ``page_file, ordinal, item``; and the refused pages with a reason.

    ``pages`` has ``page_file, page``. For survey pages of several services see :func:`service_items`.
    """
    opened = pages.select("page_file", F.get_json_object("page", "$.error").isNotNull().alias("failed"), F.from_json(F.get_json_object("page", LISTS[envelope]), "array<string>").alias("items"))
    reason = F.when(F.col("failed"), "the service reports an error").when(F.col("items").isNull(), "no item list")
    rows = opened.where(reason.isNull()).select("page_file", F.posexplode("items").alias("place", "item"))
    return rows.select("page_file", (F.col("place") + 1).cast("long").alias("ordinal"), "item"), opened.where(reason.isNotNull()).select("page_file", reason.alias("reason"))


def _by_service(value) -> Column:
    """``value(path, id_key)`` of the row's service; null for unknown ones."""
    out = F.lit(None)
    for service, envelope in ENVELOPES.items():
        out = F.when(F.col("source") == service, value(*envelope)).otherwise(out)
    return out


def service_items(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items of landed pages, and the pages that are refused, with a reason.

    ``pages`` has ``form_uid, source, page_file, page`` (one JSON document each).
    Items are ``form_uid, page_file, position`` (from 1), ``record_id, item``
    (JSON text). A page is refused whole if it isn't a JSON object, reports an
    error or lacks its list; an empty list is fine.
    """
    keys = pages.withColumn("keys", F.from_json("page", "map<string,string>"))

    def items(path: tuple[str, ...], _: str) -> Column:
        inner = F.col("keys")[path[0]]
        for key in path[1:]:
            inner = F.from_json(inner, "map<string,string>")[key]
        return F.when(F.ltrim(inner).startswith("["), F.from_json(inner, "array<string>"))

    reason = (
        F.when(F.col("keys").isNull(), "not a JSON object")
        .when(F.map_contains_key("keys", "error"), "the service reports an error")
        .when(F.col("items").isNull(), "no item list")
    )
    opened = keys.withColumn("items", _by_service(items)).withColumn("reason", reason)
    refused = opened.where("reason is not null").select("form_uid", "page_file", "reason")
    rows = opened.where("reason is null").select("form_uid", "source", "page_file", F.posexplode("items").alias("place", "item"))
    record_id = _by_service(lambda _, id_key: F.get_json_object("item", f"$.{id_key}"))
    return rows.select("form_uid", "page_file", (F.col("place") + 1).cast("long").alias("position"), record_id.alias("record_id"), "item"), refused
