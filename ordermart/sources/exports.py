"""Export tables as folders of CSV or JSON files for other tools, and read them back."""

from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.session import configure
from ordermart.sources.storage import Folder

BYTE_ORDER_MARK = "\ufeff"
_EXPORT_MARKER = "_EXPORT"
_TIME_FORMATS = {"dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd HH:mm:ss"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _export(df: DataFrame, path: str, file_format: str, **options) -> None:
    """Write `df`, overwriting any previous export. Raise if the folder contains anything else."""
    folder = Folder(configure(df.sparkSession), path)
    names = set(folder.names()) - {"_SUCCESS", "_temporary"}
    for name in sorted(names - {_EXPORT_MARKER}):
        if _EXPORT_MARKER not in names or not fnmatch(name, f"part-*.{file_format}"):
            raise FileExistsError(
                f"{path} holds {name}, which is not part of an earlier export"
            )
    df.write.save(path, file_format, mode="overwrite", **options)
    (folder / _EXPORT_MARKER).touch()


def write_csv(df: DataFrame, folder: str, bom: bool = True) -> None:
    """Write CSV files with a header. The byte-order mark makes spreadsheets read them as UTF-8."""
    if bom:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    _export(df, folder, "csv", emptyValue="", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a `write_csv` export. Empty strings are read as null."""
    return (
        configure(spark)
        .read.schema(schema)
        .options(multiLine=True, **_CSV_OPTIONS)
        .csv(folder)
    )


def write_json(df: DataFrame, folder: str) -> None:
    """Write JSON Lines files, keeping null fields and leaving non-ASCII text unescaped."""
    _export(df, folder, "json", ignoreNullFields=False, **_TIME_FORMATS)


def read_json(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """Read a `write_json` export, adding each object's key count as `n_keys`."""
    lines = configure(spark).read.text(folder)
    return lines.select(
        F.from_json("value", ddl, _TIME_FORMATS).alias("record"),
        F.expr("size(json_object_keys(value)) AS n_keys"),
    ).selectExpr("record.*", "n_keys")
