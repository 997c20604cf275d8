"""Landed files: control rows and their physical lines, read as delimited text, JSON lines or XML.

A landed file is one row of the file-control table plus its lines (``file_id, line_no, line``).
Delimited files (CSV, TXT) carry a header in line 1; their delimiter is decided from the head of
the file; fields may be wrapped in double quotes (a quoted field may hold the delimiter, and a
doubled quote stands for one quote). All parsing here is column expressions evaluated where the
lines are; per-file facts (delimiter, header) are small tables joined back by file id.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.session import broadcast_bounded, spread

# Characters of the file head used to decide the delimiter.
SNIFF_CHARS = 65_536
# Share of sampled lines that must hold a delimiter equally often for it to qualify.
SNIFF_AGREEMENT = 0.9
# Delimiter candidates in tie-break order.
DELIMITERS = (",", "\t", ";", "|")
DELIMITED_FORMATS = ("CSV", "TXT")
# Landing path layout: landing/<source_slug>/<table>/<yyyy-MM-dd>/<name>.<ext>
PATH_RE = r"^landing/([^/]+)/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/]+)\.([^./]+)$"
# Rows per block when numbering records inside a file (see ``number_within``).
NUMBER_BLOCK = 100_000


def parse_paths(landed_files: DataFrame) -> DataFrame:
    """Source slug, table, landing date, name and extension from each dated landing path."""
    p = F.col("file_path")

    def part(i: int) -> Column:
        return F.regexp_extract(p, PATH_RE, i)

    ok = p.rlike(PATH_RE)
    ext = F.lower(part(5))
    kind = (
        F.when(ext == "csv", F.lit("CSV"))
        .when(ext.isin("jsonl", "json"), F.lit("JSON"))
        .when(ext == "xml", F.lit("XML"))
        .otherwise(F.lit("TXT"))
    )
    landed_on = F.try_to_timestamp(part(3), F.lit("yyyy-MM-dd")).cast("date")
    return landed_files.select(
        "file_id",
        F.when(ok, part(1)).alias("slug"),
        F.when(ok, part(2)).alias("table"),
        F.when(ok, landed_on).alias("landed_on"),
        F.when(ok, part(4)).alias("name"),
        F.when(ok, ext).alias("ext"),
        F.when(ok, kind).alias("kind"),
        F.coalesce(ok & (kind == F.col("file_format")) & (part(2) == F.col("table_name")), F.lit(False)).alias("consistent"),
    )


def _regex_quote(d: Column) -> Column:
    return F.concat(F.lit("\\Q"), d, F.lit("\\E"))


# A field that begins with a double quote: the part up to its closing quote, and what follows it.
QUOTED_RE = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?+(.*)$'


def split_fields(line: Column, delimiter: Column) -> Column:
    """Fields of a delimited line: split on delimiters outside wrapped fields, quotes removed.

    Only a field that begins with a double quote is wrapped; any other quote is text. A wrapped field
    without a closing quote runs to the end of the line. Lines without quotes (most) take the plain
    split. The others are read in one forward pass: each match is a delimiter and the field after it,
    and possessive repeats never step back, so long lines take linear time and constant stack.
    """
    d = _regex_quote(delimiter)
    plain = F.concat(F.lit("[^"), d, F.lit("]*+"))
    field = F.concat(d, F.lit('((?:"[^"]*+(?:""[^"]*+)*+"?+)?+'), plain, F.lit(")"))
    quoted = F.transform(
        F.regexp_extract_all(F.concat(delimiter, line), field, F.lit(1)),
        lambda f: F.when(
            f.startswith('"'),
            F.concat(F.replace(F.regexp_extract(f, QUOTED_RE, 1), F.lit('""'), F.lit('"')), F.regexp_extract(f, QUOTED_RE, 2)),
        ).otherwise(f),
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, d, -1))


def count_outside_quotes(line: Column, ch: Column) -> Column:
    """Occurrences of ``ch`` outside double-quoted sections."""
    bare = F.regexp_replace(line, r'"[^"]*"', "")
    return F.length(bare) - F.length(F.replace(bare, ch, F.lit("")))


def delimited_files(landed_files: DataFrame) -> DataFrame:
    return landed_files.filter(F.col("file_format").isin(*DELIMITED_FORMATS))


def detect_delimiters(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """One row per delimited file that has lines: ``file_id, delimiter``.

    A delimiter qualifies when nearly all lines hold it equally often, at least once, outside quotes;
    the header counts like any other line. Only the head of a file is read: lines whose text ends
    within the first 64 KiB of the file (lines joined by newlines). A line number bound is applied
    first, so a very long file costs no more than its head.
    """
    files = delimited_files(landed_files).select("file_id")
    head = file_lines.filter(F.col("line_no") <= SNIFF_CHARS + 1).join(files, "file_id", "left_semi")
    w = Window.partitionBy("file_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.array(*[count_outside_quotes(F.col("line"), F.lit(d)) for d in DELIMITERS])
    head = head.select("file_id", (F.sum(F.length("line") + 1).over(w) - 1).alias("_end"), F.when(F.col("line") != "", found).alias("found"))
    # lines of one file mostly hold the same counts, so few rows are left after the first grouping
    shapes = head.filter((F.col("_end") <= SNIFF_CHARS) & F.col("found").isNotNull()).groupBy("file_id", "found").agg(F.count(F.lit(1)).alias("n"))
    lines = shapes.groupBy("file_id").agg(F.sum("n").alias("lines"))
    times = shapes.select("file_id", "n", F.posexplode("found").alias("i", "times")).filter(F.col("times") > 0)
    agreeing = times.groupBy("file_id", "i", "times").agg(F.sum("n").alias("n"))
    ok = agreeing.join(lines, "file_id").filter(F.col("n") >= SNIFF_AGREEMENT * F.col("lines"))
    # most agreeing lines first, then the earlier candidate
    best = ok.groupBy("file_id").agg(F.max(F.struct("n", (-F.col("i")).alias("i"))).alias("best"))
    chosen = F.coalesce(*[F.when(F.col("best.i") == -i, F.lit(d)) for i, d in enumerate(DELIMITERS)], F.lit(","))
    # a file whose first line alone passes the sniffed head has no candidate and falls back too
    opened = file_lines.filter(F.col("line_no") == 1).select("file_id").distinct().join(files, "file_id", "left_semi")
    return opened.join(best, "file_id", "left").select("file_id", chosen.alias("delimiter"))


def headers(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Per delimited file with lines: delimiter and header names (each stripped of white space)."""
    delim = detect_delimiters(landed_files, file_lines)
    first = file_lines.filter(F.col("line_no") == 1).select("file_id", "line")
    h = delim.join(first, "file_id", "left")
    names = F.transform(split_fields(F.col("line"), F.col("delimiter")), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    return h.select("file_id", "delimiter", F.when(F.col("line").isNotNull(), names).alias("header"))


def registered_names(column_registry: DataFrame) -> DataFrame:
    """Per (source_id, table_name): current registered column names by column order."""
    cur = column_registry.filter(F.col("effective_to").isNull())
    g = cur.groupBy("source_id", "table_name").agg(
        F.sort_array(F.collect_list(F.struct("column_order", "column_name"))).alias("c")
    )
    return g.select("source_id", "table_name", F.transform("c", lambda s: s["column_name"]).alias("expected"))


def _py_repr(c: Column) -> Column:
    s = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"), ("\u0000", "\\x00")):
        s = F.replace(s, F.lit(raw), F.lit(esc))
    dq = c.contains("'") & ~c.contains('"')
    return F.when(dq, F.concat(F.lit('"'), s, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(s, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def check_headers(landed_files: DataFrame, file_lines: DataFrame, column_registry: DataFrame) -> DataFrame:
    """Per delimited file: header_ok, message, delimiter, header and expected names."""
    files = delimited_files(landed_files).select("file_id", "source_id", "table_name")
    h = files.join(headers(landed_files, file_lines), "file_id", "left").join(
        registered_names(column_registry), ["source_id", "table_name"], "left"
    )
    expected = F.coalesce(F.col("expected"), F.array().cast("array<string>"))
    header = F.col("header")
    pairs = F.filter(F.arrays_zip(header.alias("a"), expected.alias("e")), lambda p: p["a"] != p["e"])
    listed = F.concat(
        F.lit("["),
        F.array_join(F.transform(pairs, lambda p: F.concat(F.lit("("), _py_repr(p["a"]), F.lit(", "), _py_repr(p["e"]), F.lit(")"))), ", "),
        F.lit("]"),
    )
    ok = header.isNotNull() & (F.size(header) == F.size(expected)) & (F.size(pairs) == 0)
    message = (
        F.when(header.isNull(), F.lit("empty file"))
        .when(ok, F.lit(None).cast("string"))
        .when(
            F.size(header) != F.size(expected),
            F.concat(
                F.lit("check_1: column count mismatch: file has "),
                F.size(header).cast("string"),
                F.lit(", registry expects "),
                F.size(expected).cast("string"),
            ),
        )
        .otherwise(F.concat(F.lit("check_1: column name mismatch: "), listed))
    )
    return h.select(
        "file_id", "source_id", "table_name", "delimiter", "header", expected.alias("expected"), ok.alias("header_ok"), message.alias("message")
    )


def data_rows(landed_files: DataFrame, file_lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Non-empty data lines (after the header) of delimited files with their parsed fields.

    ``heads`` (file_id, delimiter, header, and any per-file columns to carry) may be passed when
    already computed; its extra columns are kept on every row.
    """
    h = heads if heads is not None else headers(landed_files, file_lines)
    carry = [c for c in h.columns if c not in ("file_id", "delimiter", "header")]
    lines = spread(file_lines.filter((F.col("line_no") > 1) & (F.col("line") != "")))
    # one header row per delimited file: broadcast while the file count bounds it, so the lines
    # stay where they are and are parsed in as many tasks as they arrive in
    j = lines.join(broadcast_bounded(h, delimited_files(landed_files).select("file_id")), "file_id")
    fields = split_fields(F.col("line"), F.col("delimiter"))
    return j.select(
        "file_id", "line_no", "line", "delimiter", F.size("header").alias("width"), fields.alias("fields"), *carry
    )


def ragged(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from the header width."""
    rows = data_rows(landed_files, file_lines).withColumn("n_fields", F.size("fields"))
    return rows.filter(F.col("n_fields") != F.col("width")).select(
        "file_id",
        "line_no",
        F.col("n_fields").cast("int").alias("n_fields"),
        F.when(F.col("n_fields") < F.col("width"), F.lit("short")).otherwise(F.lit("long")).alias("kind"),
        F.col("line").alias("raw_line"),
    )


def schema_drift(checked: DataFrame) -> DataFrame:
    """New, removed and renamed columns of each rejected header against the registry."""
    header, expected = F.coalesce("header", F.array().cast("array<string>")), F.col("expected")

    def change(kind: Column, i: Column, registered: Column, actual: Column) -> Column:
        return F.struct(kind.alias("change_type"), (i + 1).cast("int").alias("ordinal"), registered.alias("expected"), actual.alias("actual"))

    def unknown(h: Column, i: Column) -> Column:
        """The change behind a header name; null for a registered one."""
        at = F.get(expected, i)
        renamed = at.isNotNull() & ~F.array_contains(header, at)
        kind = F.when(renamed, F.lit("RENAMED_COLUMN")).otherwise(F.lit("NEW_COLUMN"))
        return F.when(~F.array_contains(expected, h), change(kind, i, F.when(renamed, at), h))

    def missing(r: Column, j: Column) -> Column:
        """The change behind a registered name; null for one that the header has or renames."""
        at = F.get(header, j)
        renamed = F.coalesce(at.isNotNull() & ~F.array_contains(expected, at), F.lit(False))
        gone = ~F.array_contains(header, r) & ~renamed
        return F.when(gone, change(F.lit("REMOVED_COLUMN"), j, r, F.lit(None).cast("string")))

    # each header is compared in its own row, so what finds the headers runs once
    changes = F.explode(F.concat(F.transform(header, unknown), F.transform(expected, missing))).alias("change")
    return checked.filter(~F.col("header_ok")).select("file_id", changes).filter("change IS NOT NULL").select("file_id", "change.*")


def number_within(df: DataFrame, part: str, order: list[str], name: str, block_col: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row inside its ``part`` group, by ``order``.

    Rows are first numbered inside fixed blocks (``block_col`` // NUMBER_BLOCK) and shifted by the
    row counts of the earlier blocks of the same group, so one very large group is spread over many
    tasks instead of one.
    """
    blk = F.floor(F.col(block_col) / NUMBER_BLOCK)
    d = df.withColumn("_blk", blk)
    counts = d.groupBy(part, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    inner = Window.partitionBy(part, "_blk").orderBy(*order)
    return (
        d.join(offsets, [part, "_blk"])
        .withColumn(name, (F.row_number().over(inner) + F.col("_off")).cast("bigint"))
        .drop("_blk", "_off")
    )


JSON_RECORD = (
    "ok boolean, entry_id string, account_ref string, account_branch string, amount string, entry_date string, "
    "status string, qty string, tags array<string>"
)


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def _text(value) -> str | None:
    """A JSON value as text: strings and numbers as written, null as None."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def parsed_object(text: str) -> dict | None:
    """The JSON object that is all of ``text``, its numbers as written; None for any other text."""
    try:
        found = json.loads(text, parse_float=str, parse_int=str, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def json_records(lines: pd.Series) -> pd.DataFrame:
    """Fields of a ledger record; ``ok`` is false for a line that is not exactly one object."""
    rows = []
    for line in lines:
        found = parsed_object(line)
        ok, found = found is not None, found or {}
        account = found.get("account")
        account = account if isinstance(account, dict) else {}
        tags = found.get("tags")
        named = [_text(found.get(c)) for c in ("amount", "entry_date", "status", "qty")]
        rows.append((ok, _text(found.get("entry_id")), _text(account.get("ref")), _text(account.get("branch")), *named,
                     [_text(t) for t in tags] if isinstance(tags, list) else None))
    return pd.DataFrame(rows, columns=[f.split()[0] for f in JSON_RECORD.split(", ")])


def json_flatten(landed_files: DataFrame, file_lines: DataFrame, table_name: str = "ledger_entries") -> DataFrame:
    """Flatten JSON-lines files: nested object fields become ``parent_child`` columns, the tags
    array becomes one row per element (one row with NULL when empty or absent)."""
    files = landed_files.filter((F.col("file_format") == "JSON") & (F.col("table_name") == table_name)).select("file_id")
    lines = file_lines.join(files, "file_id", "left_semi").filter(F.trim("line") != "")
    flat = lines.select("file_id", "line_no", F.pandas_udf(json_records, JSON_RECORD)("line").alias("r"))
    fields = ("entry_id", "account_ref", "account_branch", "amount", "entry_date", "status", "qty")
    return flat.select("file_id", "line_no", *[f"r.{c}" for c in fields], F.explode_outer("r.tags").alias("tag"), (~F.col("r.ok")).alias("parse_error"))


def xml_faults(landed_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """``file_id, message`` of XML files that are not well-formed, with the place of the fault.

    Each file's lines go through one parser in order; only the parser's state is kept between lines.
    """
    files = landed_files.filter(F.col("file_format") == "XML").select("file_id")
    lines = file_lines.join(files, "file_id", "left_semi").select("file_id", "line_no", "line")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, parser, fault = None, None, None

        def feed(text: str, last: bool) -> str | None:
            try:
                parser.Parse(text, last)
            except expat.ExpatError as e:
                return f"not well-formed XML: {e}"

        def closed() -> Iterator[pd.DataFrame]:
            message = fault or (feed("", True) if parser else None)
            if message:
                yield pd.DataFrame({"file_id": [name], "message": [message]})

        for batch in batches:
            for file_id, line in zip(batch["file_id"], batch["line"]):
                if file_id != name:
                    yield from closed()
                    name, parser, fault = file_id, expat.ParserCreate("utf-8"), None
                fault = fault or feed(line + "\n", False)
        yield from closed()

    ordered = lines.repartition("file_id").sortWithinPartitions("file_id", "line_no")
    return ordered.mapInPandas(check, "file_id string, message string")


def xml_records(lines: DataFrame, element: str) -> DataFrame:
    """``file_id, line_no, pos, rec`` of every ``element`` element, on one line or over several.

    Elements inside one line are taken where they are. For the others, each line learns from the
    lines before it which line opened the element it is in; only these lines are brought together,
    one element at a time. The state is carried over blocks of lines, so a large file is not one task.
    An element that is never closed gives no record.
    """
    opening = rf"<{element}(?=[\s>/])[^>]*"
    complete = rf"(?s){opening}(?<=/)>|{opening}>.*?</{element}\s*>"
    # A tag may itself go on in the next line, so its end is not asked for.
    tail_re = rf"(?s)(<{element}(?:[\s>/].*)?)$"
    head_re = rf"(?s)^(.*?</{element}\s*>)"
    line = F.col("line")
    own = F.regexp_extract_all("line", F.lit(complete), 0)
    single = lines.select("file_id", "line_no", F.posexplode(own).alias("pos", "rec"))

    rest = F.regexp_replace(line, complete, "")
    tail = F.regexp_extract(rest, tail_re, 1)
    marked = lines.select(
        "file_id",
        "line_no",
        "line",
        tail.alias("tail"),
        F.when(tail != "", F.col("line_no")).when(rest.rlike(rf"</{element}\s*>"), F.lit(0)).alias("_state"),
        F.floor(F.col("line_no") / NUMBER_BLOCK).alias("_blk"),
    )
    over_blocks = Window.partitionBy("file_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("file_id", "_blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    ends = marked.groupBy("file_id", "_blk").agg(F.max_by("_state", F.when(F.col("_state").isNotNull(), F.col("line_no"))).alias("_end"))
    carried = ends.select("file_id", "_blk", F.last("_end", ignorenulls=True).over(over_blocks).alias("_carried"))
    opened = F.coalesce(F.last("_state", ignorenulls=True).over(inside), F.col("_carried"), F.lit(0))
    known = marked.join(carried, ["file_id", "_blk"]).withColumn("_opened", opened)

    head = F.regexp_extract("line", head_re, 1)
    going_on = F.when(F.col("_opened") > 0, F.struct(F.col("_opened").alias("at"), F.when(head != "", head).otherwise(line).alias("text")))
    begun = F.when(F.col("tail") != "", F.struct(F.col("line_no").alias("at"), F.col("tail").alias("text")))
    parts = known.select("file_id", "line_no", F.explode(F.array_compact(F.array(going_on, begun))).alias("part"))
    joined = parts.groupBy("file_id", F.col("part.at").alias("at")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "part.text"))).alias("parts")
    )
    text = F.array_join(F.col("parts.text"), "\n")
    # An element that goes on after its line comes after all that are complete in that line.
    several = joined.select("file_id", F.col("at").alias("line_no"), F.lit(2**31 - 1).alias("pos"), text.alias("rec"))
    return single.union(several.filter(F.col("rec").rlike(rf"</{element}\s*>$|/>$")))


def xml_flatten(landed_files: DataFrame, file_lines: DataFrame, element: str = "entry") -> DataFrame:
    """Flatten XML files: one record per ``element`` element, child paths to columns
    (``account/ref`` as ``account_ref``), repeated ``tag`` children to one row each."""
    files = landed_files.filter(F.col("file_format") == "XML").select("file_id")
    lines = file_lines.join(files, "file_id", "left_semi")
    recs = xml_records(lines, element)
    recs = number_within(recs, "file_id", ["line_no", "pos"], "record_no", "line_no")
    schema = "entry_id string, account struct<ref: string>, amount string, entry_date string, status string, tag array<string>"
    x = recs.select(
        "file_id", "record_no", F.from_xml("rec", schema, {"ignoreSurroundingSpaces": "false", "rowTag": element}).alias("x")
    )
    return x.select(
        "file_id",
        "record_no",
        "x.entry_id",
        F.col("x.account.ref").alias("account_ref"),
        "x.amount",
        "x.entry_date",
        "x.status",
        F.explode_outer("x.tag").alias("tag"),
    )
