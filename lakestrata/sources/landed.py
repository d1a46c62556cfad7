"""Raw landing area read as data: folder census, CSV dialect detection and record parsing.

Input frames have the shape of a file listing ``(path, size_bytes, modified_at)`` and of
the files' text, one row per physical line ``(path, line_no, line)``. Real folders are
brought into that shape by ``lakestrata.sources.files``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.sources.records import PATTERNS, join_lines, split_record

# Candidate field separators in tie-break order: \x01, tab, comma, semicolon, pipe.
DELIMITERS = list(PATTERNS)
CSV_KINDS = ("csv", "tsv", "txt")
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS][X]"


def folder_of(path: Column) -> Column:
    return F.substring(path, F.lit(1), F.length(path) - F.length(name_of(path)) - 1)


def name_of(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def kind_of(path: Column) -> Column:
    """Visible kind of a file: last extension after a trailing .gz, csv for tsv and txt,
    NULL for hidden files (name starting with '_' or '.')."""
    name = name_of(path)
    bare = F.regexp_replace(F.lower(name), r"\.gz$", "")
    ext = F.when(bare.contains("."), F.substring_index(bare, ".", -1)).otherwise("")
    kind = F.when(ext.isin(*CSV_KINDS), F.lit("csv")).otherwise(ext)
    return F.when(name.rlike(r"^[_.]"), F.lit(None).cast("string")).otherwise(kind)


def census(files: DataFrame) -> DataFrame:
    """Per folder: the single visible file kind, or 'mixed' / 'empty', with counts."""
    f = files.select(folder_of(F.col("path")).alias("folder"), kind_of(F.col("path")).alias("kind"), "size_bytes")
    agg = f.groupBy("folder").agg(
        F.count("kind").alias("n_files"),
        F.coalesce(F.sum(F.when(F.col("kind").isNotNull(), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.count(F.when(F.col("kind").isNull(), 1)).alias("n_hidden"),
        F.count_distinct("kind").alias("_kinds"), F.max("kind").alias("_kind"))
    fmt = (F.when(F.col("_kinds") == 0, "empty").when(F.col("_kinds") > 1, "mixed").otherwise(F.col("_kind")))
    return agg.select("folder", fmt.alias("format"), "n_files", "n_bytes", "n_hidden")


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of csv-kind files with their folder."""
    return (lines.where(kind_of(F.col("path")) == "csv")
            .withColumn("folder", folder_of(F.col("path"))))


def _outside_quotes(line: Column) -> Column:
    """The line with double-quoted spans removed (an unclosed span runs to line end)."""
    return F.regexp_replace(line, r'"[^"]*("|$)', "")


def detect_delimiters(lines: DataFrame) -> DataFrame:
    """Per folder: the candidate whose non-zero per-line count is shared by most lines.

    ``score(c)`` is the largest number of non-empty lines with one equal non-zero count
    of ``c`` outside quotes; the best score wins, ties go to the earlier candidate and
    a folder where no candidate occurs gets a comma with score 0.
    """
    l = csv_lines(lines).where(F.length("line") > 0)
    bare = _outside_quotes(F.col("line"))
    names = [f"n{i}" for i in range(len(DELIMITERS))]
    bared = l.select("folder", bare.alias("bare"))
    # lines with the same five counts are merged first, so only a small table is unpivoted
    alike = (bared.select("folder", *[(F.length("bare") - F.length(F.replace("bare", F.lit(d), F.lit("")))).alias(n)
                                      for d, n in zip(DELIMITERS, names)])
             .groupBy("folder", *names).agg(F.count(F.lit(1)).alias("lines")))
    counts = F.array(*[F.struct(F.lit(i).alias("i"), F.col(n).alias("n")) for i, n in enumerate(names)])
    per = (alike.select("folder", "lines", F.explode(counts).alias("c")).select("folder", "lines", "c.i", "c.n")
           .where(F.col("n") > 0).groupBy("folder", "i", "n").agg(F.sum("lines").alias("lines"))
           .groupBy("folder", "i").agg(F.max("lines").alias("score")))
    folders = l.select("folder").distinct()
    best = per.groupBy("folder").agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("i"))).alias("b"))
    table = F.array(*[F.lit(d) for d in DELIMITERS])
    return (folders.join(best, "folder", "left")
            .select("folder",
                    F.coalesce(F.element_at(table, F.col("b.i") + 1), F.lit(",")).alias("delimiter"),
                    F.coalesce(-F.col("b.neg"), F.lit(0)).cast("bigint").alias("score")))


def split_line(line: Column, delimiter: Column) -> Column:
    """Fields of one physical line, honouring double quotes within the line.

    The delimiter is prepended so that every field match starts with it; a quoted
    field must be followed by a delimiter or the line end, otherwise the text is read
    as an unquoted field. Quoted fields lose their quotes and doubled quotes become
    one; empty fields become NULL.
    """
    def pattern(d: str) -> str:
        p = PATTERNS[d]
        return f'{p}("(?:[^"]|"")*"(?={p}|$)|[^{p}]*)'

    def fields(d: str) -> Column:
        return F.regexp_extract_all(F.concat(F.lit(d), line), F.lit(pattern(d)), 1)

    raw = F.when(delimiter == DELIMITERS[0], fields(DELIMITERS[0]))
    for d in DELIMITERS[1:]:
        raw = raw.when(delimiter == d, fields(d))
    unquote = lambda x: F.when(x.rlike(r'^".*"$') & (F.length(x) >= 2),
                               F.replace(F.substring(x, 2, F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x)
    return F.transform(raw, lambda x: F.nullif(unquote(x), F.lit("")))


NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_number(x: Column) -> Column:
    """Decimal or scientific notation; a regular expression, so failing values cost no
    exception inside the cast."""
    return x.rlike(NUMBER_TEXT)


def is_timestamp(x: Column) -> Column:
    """A date-time text that parses; the cheap shape test runs first, so only
    candidates reach the parser."""
    return x.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}") & F.try_to_timestamp(x, F.lit(TIMESTAMP_TEXT)).isNotNull()


def detect_headers(lines: DataFrame, delimiters: DataFrame) -> DataFrame:
    """Per csv-kind file: whether line 1 is a header, judged against the body's typed columns.

    A body column (lines 2 onwards) is a number column if at least 95% of its non-empty
    values parse as numbers, else a timestamp column if 95% parse as timestamps. The
    first line is data when the file has a typed column and line 1 parses in every one.
    """
    l = csv_lines(lines).join(delimiters.select("folder", "delimiter"), "folder")
    cells = l.select("path", "line_no", F.posexplode(split_line(F.col("line"), F.col("delimiter"))).alias("pos", "v"))
    body = (cells.where(F.col("line_no") > 1).groupBy("path", "pos")
            .agg(F.count("v").alias("filled"), F.count(F.when(is_number(F.col("v")), 1)).alias("nums"),
                 F.count(F.when(is_timestamp(F.col("v")), 1)).alias("tss")))
    typed = body.select(
        "path", "pos",
        F.when((F.col("nums") > 0) & (F.col("nums") >= 0.95 * F.col("filled")), "number")
        .when((F.col("tss") > 0) & (F.col("tss") >= 0.95 * F.col("filled")), "timestamp").alias("type")
    ).where(F.col("type").isNotNull())
    first = cells.where(F.col("line_no") == 1).select("path", "pos", "v")
    judged = typed.join(first, ["path", "pos"], "left").select(
        "path", F.coalesce(F.when(F.col("type") == "number", is_number(F.col("v")))
                           .otherwise(is_timestamp(F.col("v"))), F.lit(False)).alias("ok"))
    per_file = judged.groupBy("path").agg(F.count(F.lit(1)).alias("typed_columns"),
                                           F.bool_and("ok").alias("first_is_data"))
    files = l.select("path").distinct()
    return (files.join(per_file, "path", "left")
            .select("path", (~F.coalesce(F.col("first_is_data"), F.lit(False))).alias("has_header"),
                    F.coalesce(F.col("typed_columns"), F.lit(0)).cast("int").alias("typed_columns")))


def parse_records(lines: DataFrame, delimiters: DataFrame, headers: DataFrame) -> DataFrame:
    """Records of every csv-kind file, (path, line_no, fields), as arrays of field text; an
    empty field is NULL. A quoted field may span lines, and many tasks share a large file."""
    l = (csv_lines(lines).join(delimiters.select("folder", "delimiter"), "folder")
         .select("path", "line_no", "line", "delimiter"))
    return (join_lines(l).join(headers.select("path", "has_header"), "path")
            .where(~(F.col("has_header") & (F.col("line_no") == 1)))
            .select("path", "line_no", split_record(F.col("text"), F.col("delimiter")).alias("fields")))


def header_names(lines: DataFrame, delimiters: DataFrame, headers: DataFrame) -> DataFrame:
    """(path, names) for files whose first line is a header, names split from line 1."""
    first = (csv_lines(lines).where(F.col("line_no") == 1)
             .join(delimiters.select("folder", "delimiter"), "folder")
             .join(headers.where(F.col("has_header")).select("path"), "path"))
    return first.select("path", split_line(F.col("line"), F.col("delimiter")).alias("names"))


def dialect(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delimiter per folder and header flag per file, as used by the readers."""
    delimiters = detect_delimiters(lines)
    return delimiters, detect_headers(lines, delimiters)
