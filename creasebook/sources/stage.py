"""The JSON stage: an arrival log of match files and the documents they hold.

The stage is a table ``match_files(path, landed_at, body)`` with one row per
arrival of a file. A path's newest arrival is its current content. Bodies are
parsed with ``from_json`` against a declared schema; a body is *readable* when
it is JSON whose top level is an object or an array of objects.

Every body is wrapped as ``{"d": [...]}`` (an object) or ``{"d": ...}`` (an
array), so one schema ``d array<document>`` reads both shapes in one pass and
Spark's corrupt-record column flags truncated uploads. The slower shape checks
run only on the rare rows the typed parse flags.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook.functions.ids import match_id

_CORRUPT = "_corrupt_record"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}


def read_stage(spark: SparkSession, root: str) -> DataFrame:
    """The arrival log ``match_files`` under a table folder.

    ``landed_at`` may be stored without a time zone; it is read as a session
    timestamp (same wall-clock time) so comparisons with caller times agree.
    """
    log = spark.read.parquet(f"{root}/match_files.parquet")
    return log.withColumn("landed_at", F.col("landed_at").cast("timestamp"))


def _first_char(body: Column) -> Column:
    return F.regexp_extract(body, r"^\s*(\S)", 1)


def wrapped_body(body: Column) -> Column:
    """The body as one object whose ``d`` key holds the list of documents."""
    return F.when(_first_char(body) == "[", F.concat(F.lit('{"d":'), body, F.lit("}"))).otherwise(
        F.concat(F.lit('{"d":['), body, F.lit("]}"))
    )


def parse_documents(body: Column, document_ddl: str) -> Column:
    """``struct<d: array<document>, _corrupt_record: string>`` for a body."""
    return F.from_json(wrapped_body(body), f"d array<struct<{document_ddl}>>, {_CORRUPT} string", _PARSE_OPTIONS)


def _closed(body: Column) -> Column:
    """The body as the only element of an array with a key after it.

    Text that adds an element or leaves something open shows. That key holds a checksum
    of the body, so text that closes the array itself can't supply it.
    """
    return F.concat(F.lit('{"d":['), body, F.lit('],"end":"'), F.md5(body), F.lit('"}'))


def _is_closed(probe: Column, body: Column) -> Column:
    return probe[_CORRUPT].isNull() & (F.size(probe["d"]) == 1) & (probe["end"] == F.md5(body))


def _holds(parsed: Column, condition: Callable[[Column], Column]) -> Column:
    """Whether a parsed body meets a condition; false if unknown. A filter too parses the body once, however often the condition names it."""
    return F.coalesce(F.exists(F.array(parsed), condition), F.lit(False))


def is_json(body: Column) -> Column:
    """True when the body is one JSON value with nothing after it."""
    probe = F.from_json(_closed(body), f"d array<string>, end string, {_CORRUPT} string", _PARSE_OPTIONS)
    return _holds(probe, lambda p: _is_closed(p, body))


def _is_object(body: Column) -> Column:
    """True when the body is one JSON object with nothing after it, as nearly all are; one pass over the text shows it."""
    probe = F.from_json(_closed(body), f"d array<struct<_shape_probe:string>>, end string, {_CORRUPT} string", _PARSE_OPTIONS)
    return _holds(probe, lambda p: _is_closed(p, body) & F.get(p["d"], 0).isNotNull())


def _is_document_list(body: Column) -> Column:
    """True when the body is an object or an array of objects (no type checks)."""
    probe = parse_documents(body, "_shape_probe string")
    return _holds(probe, lambda p: p[_CORRUPT].isNull() & ~F.exists(p["d"], lambda d: d.isNull()))


def unreadable_reason(body: Column) -> Column:
    """NULL for a readable body, else ``'empty'``, ``'not_json'`` or ``'bad_shape'``."""
    return (
        F.when(_is_object(body), F.lit(None).cast("string"))
        .when(_first_char(body) == "", F.lit("empty"))
        .when(~is_json(body), F.lit("not_json"))
        .when(_is_document_list(body), F.lit(None).cast("string"))
        .otherwise(F.lit("bad_shape"))
    )


def parsed_reason(parsed: Column, body: Column) -> Column:
    """Readability of a body already parsed with :func:`parse_documents`.

    Only rows that the typed parse flags pay for the shape probes.
    """
    clean = is_json(body) & parsed[_CORRUPT].isNull() & ~F.exists(parsed["d"], lambda d: d.isNull()) & (_first_char(body) != "")
    return F.when(_is_object(body), F.lit(None).cast("string")).when(clean, F.lit(None).cast("string")).otherwise(unreadable_reason(body))


def distinct_arrivals(stage: DataFrame) -> DataFrame:
    """One row per (path, landed_at): identical repeated log rows count once."""
    return stage.select("path", "landed_at", "body").dropDuplicates(["path", "landed_at"])


def current_files(stage: DataFrame, as_of=None, readable_only: bool = False) -> DataFrame:
    """Each path's newest arrival: ``path, landed_at, body, arrivals``.

    One aggregate keyed by path. Partial aggregation keeps a single body per
    path in each map task, so a path that landed many times does not pile up
    in one reducer. With ``readable_only`` the newest *readable* arrival is
    taken instead, and paths without one are absent.
    """
    arrivals = stage.select("path", "landed_at", "body")
    if as_of is not None:
        arrivals = arrivals.filter(F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
    if readable_only:
        arrivals = arrivals.filter(unreadable_reason(F.col("body")).isNull())
    return arrivals.groupBy("path").agg(
        F.max("landed_at").alias("landed_at"),
        F.max_by("body", "landed_at").alias("body"),
        F.count_distinct("landed_at").alias("arrivals"),
    )


def unreadable_error(path: Column, reason: Column) -> Column:
    """An expression that aborts the job, naming the unreadable file."""
    return F.raise_error(F.concat(F.lit("unreadable match file: "), path, F.lit(" ("), reason, F.lit(")")))


def _read_documents(files: DataFrame, document_ddl: str) -> DataFrame:
    """`files` with ``_read``, their documents or why they are unreadable, in place of ``body``."""
    carried = [c for c in files.columns if c != "body"]
    parsed = files.select(*carried, F.col("body"), parse_documents(F.col("body"), document_ddl).alias("_parsed"))
    parsed = parsed.select(*carried, "_parsed", parsed_reason(F.col("_parsed"), F.col("body")).alias("_reason"))
    docs = F.when(F.col("_reason").isNull(), F.col("_parsed.d")).alias("documents")
    return parsed.select(*carried, F.struct(docs, F.col("_reason").alias("reason")).alias("_read"))


def _unnested(files: DataFrame, strict: bool) -> DataFrame:
    """One row per document of files read with :func:`_read_documents`."""
    carried = [c for c in files.columns if c != "_read"]
    otherwise = unreadable_error(F.col("path"), F.col("_read.reason")) if strict else F.array()
    docs = F.when(F.col("_read.reason").isNull(), F.col("_read.documents")).otherwise(otherwise)
    exploded = files.select(*carried, F.posexplode(docs).alias("doc_no", "doc"))
    return exploded.select(
        *carried,
        F.col("doc_no").cast("int").alias("doc_no"),
        match_id(F.col("path")).alias("id"),
        "doc.*",
    )


def documents(files: DataFrame, document_ddl: str, strict: bool = True) -> DataFrame:
    """One row per document of the given files: ``path, doc_no, id, ...sections``.

    ``files`` needs ``path`` and ``body``; other columns are carried along. With
    ``strict`` an unreadable body fails the job at run time; otherwise such
    files give no documents. The check sits in the expression that unnests the
    parsed body, so the body is parsed once and no extra pass is needed.
    """
    return _unnested(_read_documents(files, document_ddl), strict)


def readable_documents(files: DataFrame, document_ddl: str) -> DataFrame:
    """:func:`documents` of files that were found readable before, so their bodies are parsed without another check."""
    carried = [c for c in files.columns if c != "body"]
    read = F.struct(parse_documents(F.col("body"), document_ddl)["d"].alias("documents"), F.lit(None).cast("string").alias("reason"))
    return _unnested(files.select(*carried, read.alias("_read")), strict=False)


def current_documents(stage: DataFrame, document_ddl: str, as_of=None) -> DataFrame:
    """Documents of each path's newest arrival; fails if one of these is unreadable.

    Arrivals are parsed where they are scanned, so only the sections that
    ``document_ddl`` names are shuffled to find the newest, not the file text.
    That pays off for small sections: parsed innings take more room than their text.
    """
    arrivals = stage.select("path", "landed_at", "body")
    if as_of is not None:
        arrivals = arrivals.filter(F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
    newest = _read_documents(arrivals, document_ddl).groupBy("path").agg(
        F.max("landed_at").alias("landed_at"), F.max_by("_read", "landed_at").alias("_read")
    )
    return _unnested(newest, strict=True)


def document_values(files: DataFrame, element_type: str = "string") -> DataFrame:
    """One row per document of the readable files, the whole document in ``doc``.

    ``element_type`` is ``string`` (the document as compact JSON text, keys in
    written order) or ``variant`` (a parsed value whose JSON form has sorted
    keys). Unreadable bodies give no rows.
    """
    carried = [c for c in files.columns if c != "body"]
    parsed = F.from_json(wrapped_body(F.col("body")), f"d array<{element_type}>, {_CORRUPT} string", _PARSE_OPTIONS)
    rows = files.select(*carried, F.col("body"), parsed.alias("_parsed"))
    readable = rows.filter(unreadable_reason(F.col("body")).isNull())
    exploded = readable.select(*carried, F.posexplode("_parsed.d").alias("doc_no", "doc"))
    return exploded.select(*carried, F.col("doc_no").cast("int").alias("doc_no"), match_id(F.col("path")).alias("id"), "doc")
