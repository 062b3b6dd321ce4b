"""Deterministic keys computed from content, inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 name-space identifiers, as hex without dashes.
NAMESPACE_DNS = "6ba7b8109dad11d180b400c04fd430c8"
NAMESPACE_OID = "6ba7b8129dad11d180b400c04fd430c8"


def uuid5(name: Column | str, namespace_hex: str = NAMESPACE_DNS) -> Column:
    """Name-based UUID version 5 (SHA-1) of ``name`` as lower-case text.

    Equal to Python's ``str(uuid.uuid5(namespace, name))`` without a UDF.
    """
    c = F.col(name) if isinstance(name, str) else name
    h = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(c, "UTF-8")))
    variant_digit = F.lower(
        F.conv(((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)).cast("string"), 10, 16)
    )
    out = F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-"),
        F.lit("5"), F.substring(h, 14, 3), F.lit("-"),
        variant_digit, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(out)


def content_key(*cols: Column | str) -> Column:
    """32-hex md5 of the JSON of the given columns, NULLs written as ``null``.

    Equal tuples give equal keys; NULL and empty text stay distinct.
    """
    s = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.md5(F.to_json(s, {"ignoreNullFields": "false"}))
