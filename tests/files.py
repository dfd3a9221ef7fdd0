"""Builders for minimal XLSX, DOCX and PDF test files."""

import io
import zlib
from zipfile import ZipFile

_SCHEMA_BASE_URI = "http://schemas.openxmlformats.org"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URI}/officeDocument/2006/relationships"


def _build_relationships_xml(*relationships: tuple[str, str, str]) -> str:
    items = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URI}/package/2006/relationships">{items}</Relationships>'


def _build_package(main_part: str, parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels",
            _build_relationships_xml(("main", "officeDocument", main_part)),
        )
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def build_xlsx(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook with `rows_xml` in its first tab, which is stored as `sheet2.xml`."""
    namespace = f'xmlns="{_SCHEMA_BASE_URI}/spreadsheetml/2006/main"'
    sheet_template = f"<worksheet {namespace}><sheetData>{{}}</sheetData></worksheet>"
    sheets_xml = (
        '<sheet name="A" sheetId="2" r:id="b"/><sheet name="B" sheetId="1" r:id="a"/>'
    )
    parts = {
        "xl/workbook.xml": (
            f'<workbook {namespace} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("a", "worksheet", "worksheets/sheet1.xml"),
            ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("s", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f"<sst {namespace}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": sheet_template.format(
            "<row><c><v>999</v></c></row>"
        ),
        "xl/worksheets/sheet2.xml": sheet_template.format(rows_xml),
    }
    return _build_package("xl/workbook.xml", parts)


def document(body_xml: str) -> bytes:
    namespace = f'xmlns:w="{_SCHEMA_BASE_URI}/wordprocessingml/2006/main"'
    document_xml = f"<w:document {namespace}><w:body>{body_xml}</w:body></w:document>"
    return _build_package("word/document.xml", {"word/document.xml": document_xml})


def build_paragraph_xml(text: str) -> str:
    return f"<w:p><w:r><w:t>{text}</w:t></w:r></w:p>"


def build_pdf(
    *pages: bytes, font: bytes = b"/Subtype /Type1", unicode_map: bytes = b""
) -> bytes:
    """Build a PDF with compressed pages stored in reverse reading order."""
    page_object_ids = [100 - 2 * index for index in range(len(pages))]
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] >>"
        % b" ".join(b"%d 0 R" % n for n in page_object_ids),
        3: b"<< /Type /Font %s %s >>" % (font, unicode_map and b"/ToUnicode 4 0 R"),
        4: b"<< >>\nstream\n%s\nendstream" % unicode_map,
        5: b"<< /Font << /F1 3 0 R >> >>",
    }
    for object_id, page in zip(page_object_ids, pages):
        contents = page and b"/Contents %d 0 R" % (object_id + 1)
        objects[object_id] = b"<< /Type /Page /Resources 5 0 R %s >>" % contents
        compressed = zlib.compress(page)
        objects[object_id + 1] = (
            b"<< /Filter /FlateDecode >>\nstream\n%s\nendstream" % compressed
        )
    body = b"".join(
        b"%d 0 obj\n%s\nendobj\n" % item for item in sorted(objects.items())
    )
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"
