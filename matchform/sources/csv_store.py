"""Read team histories and rosters kept as CSV files.

Team histories live one file per team, ``<root>/<league>/<team_id>-<team>.csv``,
with an unnamed index column first and the pressing figures as dotted headers
(``ppda.att``).  The order of columns may differ from file to file, so each file is
read by its own header, every value as text, and cast to the declared types; text
that does not convert, and columns that a file lacks, become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.schemas import MATCH_FIELDS, ROSTERS
from matchform.session import new_work_dir

#: Columns that a file can have.
MOST_COLUMNS = 64


def _text_csv(spark: SparkSession, path: str, names: list[str], files: str = "*") -> DataFrame:
    """The columns ``names`` of the files under ``path`` as text, and the ``path`` of each row's file.

    ``files`` is a pattern for file names.  A file's header is its row that holds the
    first three of the names as values.  Headers are looked up among the lines of text,
    and only they, one row for each file, are sent to every task; the rows stay where
    they are read.
    """
    fields = [f"c{i}" for i in range(MOST_COLUMNS)]
    file = F.col("_metadata.file_path").alias("path")
    reader = spark.read.option("pathGlobFilter", files)
    lines = reader.text(path).select(file, "value")
    for name in names[:3]:
        lines = lines.where(F.col("value").contains(name))
    # As a row of its own a line is taken apart once, and not again for every field.
    headers = lines.select("path", F.inline(F.array(F.from_csv("value", ", ".join(f"{c} string" for c in fields)))))
    headers = headers.select("path", F.array(*fields).alias("values"))
    for name in names[:3]:
        headers = headers.where(F.array_contains("values", name))
    places = F.array(*[F.array_position("values", name).cast("int") for name in names])
    width = F.expr("array_max(transform(values, (v, i) -> if(v is null, 0, i + 1)))")
    headers = headers.groupBy("path").agg(F.first(places).alias("places"), F.max(width).alias("width"))
    folder = new_work_dir(spark, "csv-headers")
    headers.write.parquet(folder)
    headers = spark.read.schema(headers.schema).parquet(folder)

    # Rows that are shorter than the declared columns are slow to read.
    fields = fields[: headers.agg(F.max("width")).first()[0] or 1]
    rows = reader.schema(", ".join(f"{c} string" for c in fields)).csv(path).select(file, F.array(*fields).alias("values"))
    values = [F.expr(f"try_element_at(values, nullif(places[{i}], 0))") for i in range(len(names))]
    is_header = F.lit(True)
    for name, value in zip(names[:3], values, strict=False):
        is_header &= value.eqNullSafe(F.lit(name))
    found = rows.join(F.broadcast(headers), "path").where(~is_header)
    return found.select("path", *[value.alias(name) for name, value in zip(names, values, strict=True)])


def _cast(name: str, kind) -> F.Column:
    col = F.col(f"`{name}`")
    if kind.typeName() in ("integer", "long"):  # whole numbers may be written as 81.0
        whole = col.try_cast("double")
        return F.coalesce(col.try_cast(kind), F.when(whole == F.floor(whole), whole).try_cast(kind)).alias(name)
    return col.alias(name) if kind.typeName() == "string" else col.try_cast(kind).alias(name)


def _decoded_path() -> F.Column:
    path = F.col("path")
    return F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_team_history_csv(spark: SparkSession, root: str) -> DataFrame:
    """All team files under ``root`` (one folder per league, not recursive) as team match rows.

    The result has the stored team match shape: ``source_path``, the match
    fields and the ``ppda`` / ``ppda_allowed`` structs.
    """
    dotted = [f"{side}.{part}" for side in ("ppda", "ppda_allowed") for part in ("att", "def")]
    raw = _text_csv(spark, f"{root.rstrip('/')}/*", [*[n for n, _ in MATCH_FIELDS], *dotted], "[0-9]*-*.csv")
    fields = [_cast(n, k) for n, k in MATCH_FIELDS]

    def pressing(prefix):
        att, dfn = F.col(f"`{prefix}.att`").try_cast("double"), F.col(f"`{prefix}.def`").try_cast("double")
        return F.when(att.isNotNull() | dfn.isNotNull(), F.struct(att.alias("att"), dfn.alias("def"))).alias(prefix)

    return raw.select(_decoded_path().alias("source_path"), *fields, pressing("ppda"), pressing("ppda_allowed"))


def read_rosters_csv(spark: SparkSession, path: str) -> DataFrame:
    """The roster files under ``path``, columns taken by header name and cast to the roster types."""
    raw = _text_csv(spark, path, [f.name for f in ROSTERS.fields])
    return raw.select(*[_cast(f.name, f.dataType) for f in ROSTERS.fields])
