"""Classify, parse and summarise uploaded files for the assistant.

Each file is processed independently, so a corrupt file yields an error row and never fails the job.
"""

import math
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.text import any_word_pattern, lower_case, sql_literal
from ordermart.operators.decoding import decode_columns
from ordermart.operators.sizing import repartition_scan
from ordermart.schemas import UPLOADED_FILES, UPLOADED_PDFS
from ordermart.sources.inputs import create_local_dataframe, read_input
from ordermart.sources.office import read_body_paragraphs, read_first_sheet_rows
from ordermart.sources.pdf import page_texts
from ordermart.sources.storage import Folder, resolve_arrow_file_system

# Supported extensions, and limits on how much of each file the assistant is shown.
FILE_KINDS_BY_EXTENSION = {
    "csv": "csv",
    "xlsx": "workbook",
    "xls": "workbook",
    "pdf": "pdf",
    "docx": "word",
}
PREVIEW_ROWS = 50
MAX_TEXT_CHARS = 3000

FOLDER_BYTES_PER_TASK = 32 << 20

UNREADABLE = "unreadable"
UNSUPPORTED = "unsupported"

_PROFILE_SCHEMA = (
    "struct<n_rows: bigint, n_cols: int, column_names: string, preview: string>"
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_RECORD_END = r"\r?(?:\n|\z)"


def read_upload_folder(
    spark: SparkSession, folder: str, parse_prefix: bool = False
) -> DataFrame:
    """Recursively read a folder's files into a DataFrame with the `uploaded_files` schema.

    If `parse_prefix` is set, names matching `<message_id>-<pos>-<file name>` are split into those
    fields; other files get a null `message_id`. Tasks read the files through Arrow because Spark's
    built-in readers skip names that start with `_` or `.`.
    """
    file_system, root = resolve_arrow_file_system(Folder(spark, folder).uri())
    listing = file_system.get_file_info(fs.FileSelector(root, recursive=True))
    paths = [(entry.path, entry.path) for entry in listing if entry.is_file]
    num_partitions = math.ceil(
        sum(entry.size or 0 for entry in listing) / FOLDER_BYTES_PER_TASK
    )

    def read_file(path: str) -> tuple[bytes]:
        with file_system.open_input_stream(path, compression=None) as file:
            return (file.read(),)

    files = create_local_dataframe(
        spark, StructType.fromDDL("path string, source string"), paths
    )
    files = decode_columns(
        files.repartition(max(num_partitions, 1)),
        ["source"],
        read_file,
        "file_bytes binary",
    )
    name_pattern = sql_literal(
        r"/(?:(\d+)-(\d+)-)?([^/]*)\z" if parse_prefix else r"/()()([^/]*)\z"
    )
    return files.selectExpr(
        "xxhash64(path) AS upload_id",
        f"try_cast(regexp_extract(path, {name_pattern}, 1) AS BIGINT) AS message_id",
        f"try_cast(regexp_extract(path, {name_pattern}, 2) AS INT) AS pos",
        f"regexp_extract(path, {name_pattern}, 3) AS file_name",
        "file_bytes",
    )


def classify_uploads(uploads: DataFrame) -> DataFrame:
    """Classify by extension, adding `ext`, `kind` and `n_bytes`. Drop empty and unsupported files."""
    kind_entries = ", ".join(
        f"'{extension}', '{kind}'"
        for extension, kind in FILE_KINDS_BY_EXTENSION.items()
    )
    extension_pattern = sql_literal(rf"\.{any_word_pattern(FILE_KINDS_BY_EXTENSION)}\z")
    return (
        uploads.filter(
            f"file_name RLIKE {extension_pattern} AND length(file_bytes) > 0"
        )
        .withColumn("ext", lower_case("substring_index(file_name, '.', -1)"))
        .selectExpr(
            "*",
            f"map({kind_entries})[ext] AS kind",
            "bigint(length(file_bytes)) AS n_bytes",
        )
    )


def with_csv_profile(files: DataFrame) -> DataFrame:
    """Add `csv_profile`, which is null unless the file is readable CSV.

    Each file has its own schema, which rules out Spark's CSV reader, so it is parsed with regexes.
    """

    def split_fields_sql(record: str) -> str:
        return (
            f"regexp_extract_all({record} || ',', {sql_literal(rf'\G({_FIELD}),')}, 1)"
        )

    def format_record_sql(record: str, separator: str) -> str:
        quoted_content = (
            rf"""replace(regexp_extract(cell, r'\A"((?:[^"]++|"")*+)"'), '""', '"')"""
        )
        unquoted = rf"{quoted_content} || regexp_replace(cell, r'\A{_QUOTED}', '')"
        values = f"""transform({record}, cell -> IF(startswith(cell, '"'), {unquoted}, cell))"""
        padding = f"repeat('{separator}', n_cols - size({record}))"
        return f"array_join({values}, '{separator}') || {padding}"

    text = r"regexp_replace(try_validate_utf8(string(file_bytes)), r'\A\x{FEFF}', '')"
    # Matching stops at an unterminated quote, in which case the lines do not cover the full text.
    lines = f"regexp_extract_all(text, {sql_literal(rf'\G{_RECORD}{_RECORD_END}')}, 0)"
    records = rf"""transform(
        array_remove(transform(lines, line -> regexp_replace(line, r'\r?\n?\z', '')), ''),
        record -> {split_fields_sql("record")})"""
    profile = rf"""struct(
        size(records) - 1L AS n_rows,
        n_cols,
        {format_record_sql("get(records, 0)", ", ")} AS column_names,
        array_join(transform(slice(records, 2, {PREVIEW_ROWS}), r -> {format_record_sql("r", " | ")}), '\n')
            AS preview)"""
    return (
        files.withColumn("text", F.expr(f"IF(kind = 'csv', {text}, NULL)"))
        .withColumn("lines", F.expr(lines))
        .withColumn(
            "records", F.expr(f"IF(array_join(lines, '') = text, {records}, NULL)")
        )
        .withColumn("n_cols", F.expr("size(get(records, 0))"))
        .withColumn(
            "fits", F.expr("n_cols > 0 AND forall(records, r -> size(r) <= n_cols)")
        )
        .selectExpr(*files.columns, f"IF(fits, {profile}, NULL) AS csv_profile")
    )


def _try_read(reader: Callable, *args) -> tuple:
    """Call `reader`, returning `(result, None)` or `(None, error)`. Corrupt input can raise anything."""
    try:
        return reader(*args), None
    except NotImplementedError:
        return None, UNSUPPORTED
    except MemoryError:
        # This does not mean the file is corrupt, and results must not depend on executor memory.
        raise
    except Exception:
        return None, UNREADABLE


def _read_workbook_profile(ext: str, content: bytes) -> tuple:
    if ext == "xls":
        raise NotImplementedError("the binary workbook format")
    first_rows, n_rows, n_cols = [], -1, 0
    for n_rows, row in enumerate(read_first_sheet_rows(content)):
        n_cols = max(n_cols, max(row) + 1)
        if n_rows <= PREVIEW_ROWS:
            first_rows.append(row)
    header, *preview = (
        [row.get(column, "") for column in range(n_cols)] for row in first_rows
    )
    return n_rows, n_cols, ", ".join(header), "\n".join(map(" | ".join, preview))


def _read_document_text(content: bytes) -> str:
    return "\n".join(filter(str.strip, read_body_paragraphs(content)))[:MAX_TEXT_CHARS]


def _read_pdf_text(content: bytes) -> tuple:
    pages = list(page_texts(content))
    return len(pages), "\n".join(filter(None, pages))[:MAX_TEXT_CHARS]


def build_csv_profiles(files: DataFrame) -> DataFrame:
    """Return the shape, column names and preview rows of each classified CSV file."""
    return with_csv_profile(files.filter("kind = 'csv'")).selectExpr(
        "upload_id",
        "file_name",
        "csv_profile.*",
        f"IF(csv_profile IS NULL, '{UNREADABLE}', NULL) AS error",
    )


def build_workbook_profiles(files: DataFrame) -> DataFrame:
    """Return the shape, column names and preview rows of each classified workbook's first sheet."""
    return decode_columns(
        files.filter("kind = 'workbook'").select(
            "upload_id", "file_name", "ext", "file_bytes"
        ),
        ["ext", "file_bytes"],
        lambda ext, content: _try_read(_read_workbook_profile, ext, content),
        f"profile {_PROFILE_SCHEMA}, error string",
    ).selectExpr("upload_id", "file_name", "profile.*", "error")


def parse_documents(files: DataFrame) -> DataFrame:
    """Extract the non-blank body paragraphs of each classified Word document."""
    return decode_columns(
        files.filter("kind = 'word'").select("upload_id", "file_name", "file_bytes"),
        ["file_bytes"],
        lambda content: _try_read(_read_document_text, content),
        "body_text string, error string",
    )


def parse_pdfs(files: DataFrame) -> DataFrame:
    """Extract the page count and text of each classified PDF."""
    return decode_columns(
        files.filter("kind = 'pdf'").select("upload_id", "file_name", "file_bytes"),
        ["file_bytes"],
        lambda content: _try_read(_read_pdf_text, content),
        "pdf struct<n_pages: int, page_text: string>, error string",
    ).selectExpr("upload_id", "file_name", "pdf.*", "error")


def _parse_binary_upload(ext: str, content: bytes | None) -> tuple:
    if ext == "pdf":
        parsed_pdf, error = _try_read(_read_pdf_text, content)
        return None, parsed_pdf and parsed_pdf[1], error
    if ext == "docx":
        return None, *_try_read(_read_document_text, content)
    profile, error = (
        _try_read(_read_workbook_profile, ext, content) if content else (None, None)
    )
    return profile, None, error


def build_upload_summaries(files: DataFrame) -> DataFrame:
    """Build the prompt summary for each classified file, or an error message if parsing failed.

    All file types are parsed in a single pass.
    """
    profiled_files = with_csv_profile(files).withColumn(
        "file_bytes", F.expr("IF(kind = 'csv', NULL, file_bytes)")
    )
    output_schema = f"sheet {_PROFILE_SCHEMA}, body_text string, error string"
    error = f"IF(kind = 'csv' AND csv_profile IS NULL, '{UNREADABLE}', error)"
    # Summary templates for parse errors, PDFs, Word documents and tabular files.
    summary = r"""
        CASE WHEN error IS NOT NULL THEN printf('[Could not parse %s: %s]', file_name, error)
             WHEN kind = 'pdf'
                 THEN printf('### Uploaded file: %s (PDF)\n\n%s', file_name, body_text)
             WHEN kind = 'word'
                 THEN printf('### Uploaded file: %s (Word)\n\n%s', file_name, body_text)
             ELSE printf('### Uploaded file: %s\nShape: %d rows × %d columns\nColumns: %s\n\n%s',
                         file_name, sheet.n_rows, sheet.n_cols, sheet.column_names, sheet.preview)
        END"""
    return (
        decode_columns(
            profiled_files, ["ext", "file_bytes"], _parse_binary_upload, output_schema
        )
        .withColumns(
            {"error": F.expr(error), "sheet": F.expr("nvl(csv_profile, sheet)")}
        )
        .selectExpr(
            "upload_id",
            "message_id",
            "pos",
            "kind",
            f"{summary} AS summary",
            "error IS NOT NULL AS failed",
        )
    )


def load_stored_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and classify the `uploaded_files` table, repartitioned for decoding."""
    return classify_uploads(
        repartition_scan(read_input(spark, data_dir, UPLOADED_FILES))
    )


def scan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every supported, non-empty upload with its extension, kind and size."""
    return classify_uploads(read_input(spark, data_dir, UPLOADED_FILES)).drop(
        "file_bytes"
    )


def profile_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_csv_profiles` on all stored uploads."""
    return build_csv_profiles(load_stored_uploads(spark, data_dir))


def profile_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_workbook_profiles` on all stored uploads."""
    return build_workbook_profiles(load_stored_uploads(spark, data_dir))


def extract_document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `parse_documents` on all stored uploads."""
    return parse_documents(load_stored_uploads(spark, data_dir))


def extract_pdf_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `parse_pdfs` on all stored uploads."""
    return parse_pdfs(load_stored_uploads(spark, data_dir))


def extract_loose_pdf_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `parse_pdfs` on PDF uploads not attached to any message, regardless of file name."""
    files = repartition_scan(read_input(spark, data_dir, UPLOADED_PDFS))
    return parse_pdfs(files.withColumn("kind", F.lit("pdf")))


def summarize_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_upload_summaries` on all stored uploads."""
    return build_upload_summaries(load_stored_uploads(spark, data_dir))
