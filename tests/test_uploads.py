"""Test uploaded file parsing. All file contents, including the corrupt ones, are synthetic."""

import csv
import io
import re
import time
from html import unescape
from zipfile import BadZipFile, ZipFile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.assistant import uploads
from ordermart.schemas import UPLOADED_FILES, UPLOADED_PDFS
from tests import files
from tests.support import (
    assert_rows_equal,
    make_df,
    read_input_records,
    get_executed_plan,
    collect_records,
)

UNREADABLE_TABLE = (None, None, None, None, "unreadable")


def classify_contents(spark, name, contents):
    rows = [(index, 1, index, name, content) for index, content in enumerate(contents)]
    return uploads.classify_uploads(make_df(spark, UPLOADED_FILES.ddl, rows))


def stored(data_dir, extension):
    return [
        (upload["upload_id"], upload["file_name"], upload["file_bytes"])
        for upload in read_input_records(data_dir, UPLOADED_FILES)
        if (upload["file_name"] or "").lower().endswith(extension)
        and upload["file_bytes"]
    ]


def expected_table_profile(rows, width):
    header, *body = (row + [""] * (width - len(row)) for row in rows)
    return (
        len(body),
        width,
        ", ".join(header),
        "\n".join(map(" | ".join, body[:50])),
        None,
    )


def expected_csv_profile(content):
    try:
        # Append a sentinel row to detect an unclosed quote, which would consume it.
        text = content.decode("utf-8-sig") + "\nend"
        *rows, last_row = filter(None, csv.reader(io.StringIO(text, newline="")))
    except UnicodeDecodeError:
        return UNREADABLE_TABLE
    if not rows or last_row != ["end"] or max(map(len, rows)) > len(rows[0]):
        return UNREADABLE_TABLE
    return expected_table_profile(rows, len(rows[0]))


def test_csv_profiles_match_the_csv_module(spark, data_dir):
    expected = [
        (n, name, *expected_csv_profile(content))
        for n, name, content in stored(data_dir, ".csv")
    ]
    result = uploads.profile_csv_files(spark, data_dir)
    assert_rows_equal(result, expected)
    assert "MapInArrow" not in get_executed_plan(result)


csv_like = st.lists(
    st.sampled_from(["a", " é", ",", ",", '"', '""', "\n", "\r\n"]), min_size=1
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(csv_like.map("".join), min_size=60, max_size=80))
def test_parsing_arbitrary_text_matches_the_csv_module(spark, texts):
    contents = [
        f"{header}{text}".encode() for text in texts for header in ("", "a,b,c,d\n")
    ]
    expected = [
        (n, "a.csv", *expected_csv_profile(content))
        for n, content in enumerate(contents)
    ]
    assert_rows_equal(
        uploads.build_csv_profiles(classify_contents(spark, "a.csv", contents)),
        expected,
    )


def test_large_csv_is_read_without_truncation(spark):
    content = b"a,b\n" + b'1,"' + b'x""\n' * 200_000 + b'"\n' + b"2,3\n" * 100_000
    (result,) = collect_records(
        uploads.build_csv_profiles(classify_contents(spark, "a.csv", [content]))
    )
    assert (result["n_rows"], result["n_cols"]) == (100_001, 2)


def test_workbook_edge_cases(spark, odd_dir):
    expected = [
        ("book.xlsx", 1, 4, ", rich,  b , ", "1.50 |  |  | chart", None),
        ("blank.xlsx", *UNREADABLE_TABLE),
        ("cut.xlsx", *UNREADABLE_TABLE),
        ("old.xls", None, None, None, None, "unsupported"),
    ]
    assert_rows_equal(
        uploads.profile_workbooks(spark, odd_dir).drop("upload_id"), expected
    )


def read_zip_part(content, name):
    return ZipFile(io.BytesIO(content)).read(name).decode()


def strip_xml_tags(xml):
    return unescape(re.sub("<f>.*?</f>|<[^>]*>", "", xml))


def test_sample_workbooks_match_regex_reference(spark, sample_dir):
    def profile_workbook(content):
        sheet_rel_id = re.search(
            'r:id="(.*?)"', read_zip_part(content, "xl/workbook.xml")
        )[1]
        rels_xml = read_zip_part(content, "xl/_rels/workbook.xml.rels")
        sheet_match = re.search(f'Id="{sheet_rel_id}".*?Target="(.*?)"', rels_xml)
        shared_strings = re.findall(
            "(?s)<si>.*?</si>", read_zip_part(content, "xl/sharedStrings.xml")
        )
        rows = {}
        cell_pattern = r'(?s)<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>'
        for column, row, attrs, xml in re.findall(
            cell_pattern, read_zip_part(content, f"xl/{sheet_match[1]}")
        ):
            if text := strip_xml_tags(
                shared_strings[int(strip_xml_tags(xml))] if 't="s"' in attrs else xml
            ):
                cells = rows.setdefault(row, [])
                cells += [""] * (ord(column) - ord("A") - len(cells)) + [text]
        return expected_table_profile(rows.values(), max(map(len, rows.values())))

    expected = []
    for upload_id, name, content in stored(sample_dir, ".xlsx"):
        try:
            expected.append((upload_id, name, *profile_workbook(content)))
        except (BadZipFile, KeyError, ValueError):
            expected.append((upload_id, name, *UNREADABLE_TABLE))
    result = uploads.profile_workbooks(spark, sample_dir)
    assert_rows_equal(result.filter("NOT error <=> 'unsupported'"), expected)


def test_document_edge_cases(spark, odd_dir):
    expected = [
        ("letter.docx", " a & b\tlink\n\nreport", None),
        ("long.docx", "🌿" * 3000, None),
        ("empty.docx", "", None),
        ("mislabelled.docx", None, "unreadable"),
    ]
    assert_rows_equal(
        uploads.extract_document_text(spark, odd_dir).drop("upload_id"), expected
    )


def test_sample_documents_match_regex_reference(spark, sample_dir):
    expected = []
    for upload_id, name, content in stored(sample_dir, ".docx"):
        try:
            xml = re.sub(
                "(?s)<w:tbl>.*?</w:tbl>",
                "",
                read_zip_part(content, "word/document.xml"),
            )
        except (BadZipFile, KeyError):
            expected.append((upload_id, name, None, "unreadable"))
            continue
        paragraphs = (
            xml.replace("<w:tab/>", "\t").replace("<w:br/>", "\n").split("</w:p>")
        )
        text = "\n".join(p for p in map(strip_xml_tags, paragraphs) if p.strip())
        expected.append((upload_id, name, text.removeprefix("\n")[:3000], None))
    assert_rows_equal(uploads.extract_document_text(spark, sample_dir), expected)


def test_sample_pdfs_match_regex_reference(spark, sample_dir):
    expected = [
        (
            upload_id,
            b"\n".join(re.findall(rb"\((.*?)\) Tj", content)).decode()[:3000],
            None,
        )
        for upload_id, _, content in stored(sample_dir, ".pdf")
    ]
    result = uploads.extract_pdf_text(spark, sample_dir)
    assert_rows_equal(result.select("upload_id", "page_text", "error"), expected)


def test_extracts_pages_from_standalone_pdfs_unless_corrupt(spark, sample_dir):
    contents = {
        f["upload_id"]: f["file_bytes"]
        for f in read_input_records(sample_dir, UPLOADED_PDFS)
    }
    rows = collect_records(uploads.extract_loose_pdf_text(spark, sample_dir))
    parsed_rows = [row for row in rows if not row["error"]]
    assert len(rows) == len(contents) and len(parsed_rows) > 0.8 * len(rows)
    for row in parsed_rows:
        page_counts = re.findall(rb"/Count (\d+)", contents[row["upload_id"]])
        assert (
            row["n_pages"] == max(map(int, page_counts))
            and "\ufffd" not in row["page_text"]
        )
    assert any(re.search("[ぁ-ん]", row["page_text"]) for row in parsed_rows)


def test_pdf_edge_cases(spark):
    text_stream = rb"BT /F1 9 Tf (a \(b\) (c) \351) Tj 0 -9 Td [(W) 80 (o) -300 <7264>] TJ (next) ' ET"
    cid_stream = b"BT /F1 9 Tf <000100030005> Tj ET"
    cmap = b"""1 beginbfchar <0001> <65E5> endbfchar
        2 beginbfrange <0002> <0003> <0061> <0004> <0005> [<0078> <D83CDF3F>] endbfrange"""
    cases = {
        files.build_pdf(text_stream, b"", b"BT (last) Tj ET"): (
            3,
            "a (b) (c) é\nWo rd\nnext\nlast",
            None,
        ),
        files.build_pdf(b"BT (%s) Tj ET" % (b"x" * 3001)): (1, "x" * 3000, None),
        files.build_pdf(text_stream, font=b"/Subtype /Type0"): (
            None,
            None,
            "unsupported",
        ),
        files.build_pdf(cid_stream, unicode_map=cmap): (1, "\0\1\0\3\0\5", None),
        files.build_pdf(cid_stream, font=b"/Subtype /Type0", unicode_map=cmap): (
            1,
            "日b🌿",
            None,
        ),
        files.build_pdf(text_stream).replace(b"/Root", b"/Encrypt 9 0 R /Root"): (
            None,
            None,
            "unsupported",
        ),
        files.build_pdf(text_stream)[:-30]: (None, None, "unreadable"),
        files.build_pdf(text_stream).replace(b"[100 0 R]", b"[2 0 R]"): (
            None,
            None,
            "unreadable",
        ),
        b"a,b\n": (None, None, "unreadable"),
    }
    expected = [
        (upload_id, "a.pdf", *outcome)
        for upload_id, outcome in enumerate(cases.values())
    ]
    assert_rows_equal(
        uploads.parse_pdfs(classify_contents(spark, "a.pdf", cases)), expected
    )


@pytest.mark.parametrize(
    "name, summary",
    [
        (
            ".csv",
            "### Uploaded file: .csv\nShape: 0 rows × 2 columns\nColumns: only, header\n\n",
        ),
        ("empty.docx", "### Uploaded file: empty.docx (Word)\n\n"),
        ("old.xls", "[Could not parse old.xls: unsupported]"),
        ("page.pdf", "### Uploaded file: page.pdf (PDF)\n\nHello"),
    ],
)
def test_summary_formats(spark, odd_dir, name, summary):
    (content,) = (
        content for _, file_name, content in stored(odd_dir, name) if file_name == name
    )
    (result,) = collect_records(
        uploads.build_upload_summaries(classify_contents(spark, name, [content]))
    )
    assert (result["summary"], result["failed"]) == (summary, summary.startswith("["))


def test_summaries_match_job_output_for_each_file_type(spark, data_dir):
    expected = []
    jobs = (
        uploads.profile_csv_files,
        uploads.profile_workbooks,
        uploads.extract_document_text,
    )
    for job in (*jobs, uploads.extract_pdf_text):
        for record in collect_records(job(spark, data_dir)):
            template = "### Uploaded file: {file_name}"
            if record["error"]:
                template = "[Could not parse {file_name}: {error}]"
            elif "page_text" in record:
                template += " (PDF)\n\n{page_text}"
            elif "body_text" in record:
                template += " (Word)\n\n{body_text}"
            else:
                template += "\nShape: {n_rows} rows × {n_cols} columns"
                template += "\nColumns: {column_names}\n\n{preview}"
            expected.append((record["upload_id"], template.format(**record)))
    assert_rows_equal(
        uploads.summarize_uploads(spark, data_dir).select("upload_id", "summary"),
        expected,
    )


@pytest.mark.parametrize("prefixed", [False, True])
def test_reads_uploads_from_folder(spark, tmp_path, prefixed):
    (tmp_path / "_inner").mkdir()
    for name in ("_a.csv", "_inner/.b c.CSV", "2025-01-report.csv", "7-3-b.png"):
        (tmp_path / name).write_bytes(b"a\n1\n")
    classified_df = uploads.classify_uploads(
        uploads.read_upload_folder(spark, str(tmp_path), prefixed)
    )
    dated_name_parts = (
        (2025, 1, "report.csv") if prefixed else (None, None, "2025-01-report.csv")
    )
    parsed_names = [(None, None, "_a.csv"), (None, None, ".b c.CSV"), dated_name_parts]
    assert_rows_equal(
        classified_df.drop("upload_id"),
        [(*parts, b"a\n1\n", "csv", "csv", 4) for parts in parsed_names],
    )
