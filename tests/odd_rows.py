"""Small input tables covering edge cases.

All names, questions, answers, SQL statements and corrupt files are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from ordermart import schemas
from ordermart.assistant.replay import CUSTOMER_TOOL, REGIONAL_TOOL
from tests import files
from tests.support import write_table

CUSTOMER_IDS = [
    "C001",
    "C001",
    "C001",
    "C005",
    "C006",
    "C007",
    "C008",
    "c001",
    "C005 ",
    "",
    "é1",
    None,
]
NAMES = [
    *(
        "Velmorin Tarskel",
        "Ondrith Quellavo",
        "ondrith quellavo",
        ' A "B", \\ C ',
        "硯嵐",
        "",
    ),
    *(
        "two\nlines",
        "carriage\rreturn",
        "both\r\nends",
        "\uffff",
        "🌿",
        "Mi O'Ka",
        None,
    ),
]
EMAILS = ["a@x.test", " A@X.test ", "É@x.test", "é@x.test", "@", "b@", "none", "", None]
COUNTRIES = [
    "TW",
    "taiwan",
    "jP",
    "Japan",
    "usa",
    " TW",
    "JP\n",
    "taıwan",
    "Unknown",
    "",
    None,
]
AMOUNTS = [
    *(
        10.0,
        10.01,
        0.005,
        0.004,
        1.0049,
        2.675,
        4999.995,
        5000.0,
        33.333333333,
        1e-7,
        12345678.9,
    ),
    *(0.0, -0.0, -5.0, float("nan"), float("inf"), float("-inf"), None),
]
DATE_STRINGS = [
    *(
        "2025-01-05",
        "2025/01/31",
        "20250115",
        "2025-02-01",
        "2025-03-31",
        "2025/04/01",
        "20250630",
    ),
    *(
        "2024-01-01",
        "2024-02-29",
        "2024-03-09",
        "2025-09-30",
        "2025-10-01",
        "2025-12-31",
    ),
    *("1970-01-01", "20991231", "1582-10-10", "0002-01-01", "9999-12-31", "2026-01-01"),
    *(
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "2025/1/5",
        "2025-01/05",
        " 2025-01-05",
    ),
    *("2025-01-05\n", "2025-01-05 09:15:00", "２０２５-01-05", "", None),
]
TIMESTAMPS = [
    datetime(2024, 3, 9, 23, 59, 59, 999999),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 1, 1),
    datetime(2025, 1, 13),
    datetime(2025, 2, 1, 8),
    datetime(2025, 7, 1),
    datetime(2025, 11, 2),
]

RESULT_PAYLOADS = [
    '[{"country": "Japan", "order_month": "2025-02", "total_order_count": 3, "aov": 1204.50}]',
    '[{"country": null, "order_month": "ALL", "aov": null}, {"country": "Japan", "aov": "7"}]',
    '[{"order_month": "2025-01-15 08:00:00", "note": "x", "n": 12345678.90}, {"n": 1e3}]',
    '[{"order_month": "2025-02-30", "n": 1}, {"order_month": 202501, "n": -0.0}]',
    '[{"customer_id": 5, "customer_name": "O\'K \\"\\u00a0\u3000\U000e0067", '
    '"total_order_count": 2.5}]',
    '{"data": [{"a,b": "line\\nbreak", "deep": {"k": [1, 2.50]}, "ok": true, "n": 4}], "rows": 1}',
    '[{"a very long column name": "🌿🌿🌿🌿🌿🌿🌿🌿🌿🌿🌿🌿🌿🌿🌿🌿", "n": 1, "n": 2}]',
    '[{"text": "an ordinary field", "total_order_count": 99999999999999999999}]',
    json.dumps(
        [{"customer_name": f"N{i}", "total_order_amount": i + 0.25} for i in range(40)]
    ),
    *("[]", "[{}]", '[{"a": 1}, 2]'),
    *('{"error": "no"}', '{"error": null, "data": []}', '{"data": 1}'),
    *(
        '[{"a": 1}',
        '[{"a": 1}] tail',
        "[{'a': 1}]",
        "None",
        "503",
        "",
        "\x01\x1f\x0b\x7f\t",
    ),
]
TOOL_ARGUMENTS = [
    *(
        "{}",
        '{"months": ["2025-01", "2025-01", "2025-1", "ALL"]}',
        '{"months": null, "other": 1}',
    ),
    '{"customer_ids": ["C001", "C005", "c001"], "customer_names": ["Ondrith Quellavo", ""]}',
    '{"customer_ids": ["C001"], "customer_names": [], "months": ["2025-01", "2025-02"]}',
    json.dumps({"customer_ids": CUSTOMER_IDS[:-1], "customer_names": NAMES[:-1]}),
    *(
        '{"countries": ["Japan", "japan", "Unknown"]}',
        '{"countries": [], "months": ["2025-01"]}',
    ),
    *(
        '{"months": "2025-01"}',
        '{"months": "[]"}',
        '{"months": [null]}',
        '{"months": ["a", 1]}',
    ),
    *('{"months": 1, "months": []}', '{"Months": 1}'),
    *("{'months': []}", "{} {}", "[]", "null", None),
]
REVIEW_RESPONSES = [
    *(
        '{"verdict": "PASS"}',
        'So:\n```json\n{"verdict": "FAIL",\n"feedback": "a {b}"}\n```',
        "{}",
    ),
    *(
        '{"verdict": "pass"}',
        '{"verdict": null, "feedback": null}',
        '{"Verdict": "FAIL"}',
    ),
    '{"verdict": "PASS", "verdict": "FAIL"}',
    '{"verdict": {"z": [1, true], "a": 2}, "feedback": 3}',
    *(
        "{'verdict': 'FAIL'}",
        '{"verdict": "FAIL",}',
        '{"verdict": "FAIL"} {"a": 1}',
        "} {",
    ),
    *(
        '{"verdict": "FAIL"}, {"seal": ""}] {}',
        '{"verdict": NaN}',
        '{"verdict": "a\nb"}',
        "",
        None,
    ),
]
ANSWERS = [
    "**1,204.50** and `12,345,678.9`, not 1204.51 or 1204.5000000000000001",
    "1.5,2.5 then 3.25.4 and 1,000.0, 0.00, 7.0 or 12",
    *("*" * 10 + "x" * 3000, "🌿" * 3001, "", None),
]
QUESTIONS = [
    *("One PARAGRAPH", "ＰＤＦ", "匯出圖表", "vısual", "q" * 70, "🌿" * 71, "", None),
    *(
        "Taiwan's AOV, 2025-01?",
        "How much did Mi O'Ka / C005 spend?",
        "2,500 largest orders",
    ),
]
SQL_STATEMENTS = [
    *(
        "\u3000```SQL\nselect * from silver.fct_orders_extended;\n```\xa0",
        "```",
        "````",
        None,
    ),
    *(
        "SELECT 'drop' FROM fct_orders",
        "WITH a AS (SELECT 1) merge; delete",
        "SELECT 1; SELECT 2",
    ),
    *("SELECT 1;;", "-- note\nSELECT 1", "SELECTED"),
    "SELECT created_ts AS 最後update FROM dim_customers",
    *(
        "select * from `bronze`.`RAW_CUSTOMER_PROFILE`",
        "SELECT region FROM dim_customers2",
    ),
    *(
        "SELECT amount > 5 FROM fct_orders LIMIT 3",
        "SELECT amount > 6 FROM fct_orders LIMIT 4",
    ),
]

SHEET_XML = (
    '<row r="1"><c r="A1"/></row>'
    '<row r="2"><c r="B2" t="s"><v>0</v></c><c t="inlineStr"><is><t> b </t></is></c></row>'
    '<row r="4"><c r="A4"><v>1.50</v></c><c r="D4" t="str"><f>A4</f><v>chart</v></c></row>'
)
SHARED_STRINGS_XML = (
    "<si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>reading</t></rPh></si>"
)
BODY_XML = (
    "<w:p><w:pPr><w:tabs><w:tab/></w:tabs></w:pPr><w:r><w:t> a &amp; b</w:t><w:tab/></w:r>"
    "<w:hyperlink><w:r><w:t>link</w:t><w:br/></w:r></w:hyperlink></w:p>"
    f"{files.build_paragraph_xml('\u3000 ')}"
    f"<w:tbl><w:tr><w:tc>{files.build_paragraph_xml('cell')}</w:tc></w:tr></w:tbl>"
    f"{files.build_paragraph_xml('report')}"
)
UPLOADS = [
    ("a.CSV", '\ufeffx,"y ""z"""\r\n\r\n"1\r\n\r\n2",\\\r\n3\n \n"a"b,c"d\n,'.encode()),
    ("_long.csv", ("n\n" + "\n".join(map(str, range(51)))).encode()),
    (".csv", b"only,header"),
    *(
        ("bad.csv", text)
        for text in (b"a\n1,2\n", b'a\n"open\n', b"a\n\xff\n", b"\n\r\n", b"")
    ),
    ("book.xlsx", files.build_xlsx(SHEET_XML, SHARED_STRINGS_XML)),
    ("blank.xlsx", files.build_xlsx("")),
    ("cut.xlsx", files.build_xlsx(SHEET_XML, SHARED_STRINGS_XML)[:200]),
    ("old.xls", files.build_xlsx(SHEET_XML, SHARED_STRINGS_XML)),
    ("letter.docx", files.document(BODY_XML)),
    ("long.docx", files.document(files.build_paragraph_xml("🌿" * 3001))),
    ("empty.docx", files.document("")),
    ("mislabelled.docx", files.build_xlsx(SHEET_XML)),
    ("page.pdf", files.build_pdf(b"BT (Hello) Tj ET")),
    *((name, b"a\n") for name in ("csv", "a.csv ", "a.csv\n", "a.csv.bak", None)),
    ("null.csv", None),
]
CUSTOMER_FILES = [
    "\ufeffid,name,mail,land,made\r\nC001, A ,a@x.test,JP,2026/1/2 3:04\r\n\r\n"
    'C009,"Q ""q"", \\",,"",\r\nC010,bare "quote,x\ry,tw,2026/01/02 23:59\n#C011,,,,',
    "h\nC012,a,b,c,2026/2/30 1:00\nC013,a,b,c,2026/1/2 24:00\nC014,a,b,c, 2026/1/2 1:00\n"
    'C015,a,b,c\nC016,a,b,c,,\nC017,"open,b,c,\n,,,,\n',
    *("C018,a header that looks like data,,,\n", "", None),
]
ORDER_FILES = [
    "order_id,customer_id,amount,status,order_dt\nD1,C001,20.01,done,2025-01-06\nD2,C009,-1,,x\n"
    'D3,C009,7,"a,b",20260102\nD4,C009,,done,\nD5,C1,$35.00,,\nD6,C1,"1,204.50",,\nD7,C1,NaN,,\n'
    "D8,C1,1d,,\nD9,C1, 1,,\nD10,C1,1\n",
] * 2


def _randomly_wrap_payload(rng: Random, text: str) -> str | None:
    blocks = [
        {"type": "text", "text": text, "id": None},
        {"type": "text", "text": '[{"z": 1}]'},
    ]
    return rng.choice(
        [text, text, repr(blocks), repr(blocks[:1]), json.dumps(blocks), None]
    )


def _generate_spans(rng: Random) -> list[tuple]:
    # Cover a deep chain, a wide tree, a missing parent, a cycle with a child, and a self-reference.
    parents = {
        1: None,
        **{n: n - 1 for n in range(2, 40)},
        100: None,
        200: 999,
        201: 200,
    }
    parents |= {n: rng.randrange(100, n) for n in range(101, 160)}
    parents |= {300: 302, 301: 300, 302: 301, 303: 300, 400: 400}
    spans = []
    for span_id, parent_id in parents.items():
        started_at = rng.choice(TIMESTAMPS)
        duration = timedelta(microseconds=rng.randrange(-2000, 90000))
        tokens = {"input_tokens": rng.choice([7, 900, None]), "output_tokens": 11}
        spans.append(
            (
                span_id,
                parent_id,
                rng.randrange(70),
                rng.choice(["llm", "llm", "tool"]),
                "step",
                rng.choice(["small", "unlisted", None]),
                started_at,
                rng.choice([started_at + duration] * 4 + [None]),
                rng.choice([tokens, tokens, None]),
                rng.choice([None, None, ""]),
            )
        )
    return spans


def write_edge_case_tables(data_dir: Path) -> str:
    rng = Random(7)
    choice = rng.choice

    def add_duplicates_and_shuffle(rows: list) -> list:
        rows = rows + rng.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    profiles = [
        (
            choice(CUSTOMER_IDS[:7] + CUSTOMER_IDS[9:]),
            choice(NAMES),
            choice(EMAILS[4:]),
            choice(COUNTRIES),
            choice([*TIMESTAMPS, None]),
            choice(TIMESTAMPS),
        )
        for _ in range(60)
    ]
    profiles += [
        (
            f"N{n}",
            name,
            EMAILS[n % len(EMAILS)],
            COUNTRIES[n % 5],
            TIMESTAMPS[0],
            choice(TIMESTAMPS),
        )
        for n, name in enumerate(NAMES)
    ]
    order_customer_ids = [*CUSTOMER_IDS, "É1", *(f"N{n}" for n in range(len(NAMES)))]
    orders = [
        (
            choice([f"O{rng.randrange(500)}"] * 5 + ["", None]),
            choice(order_customer_ids),
            choice(AMOUNTS),
            choice(["done", "DONE", "", None]),
            choice(DATE_STRINGS),
            choice(TIMESTAMPS),
        )
        for _ in range(900)
    ]
    minute_offsets = [0, 0, 10, 30, 60, 90.001, 200, 215, 245]
    messages = [
        (
            n,
            choice(["s", "s", "S", "", None]),
            choice(TIMESTAMPS[-2:]) + timedelta(minutes=choice(minute_offsets)),
            choice(QUESTIONS),
        )
        for n in range(60)
    ]
    delays = [
        timedelta(microseconds=n) for n in (-1, 0, 1999, 600_000_000, 600_000_001)
    ]
    reviews = [
        (
            message_id + 3,
            iteration,
            choice(ANSWERS),
            choice(REVIEW_RESPONSES),
            messages[min(message_id + 3, 59)][2] + choice(delays),
        )
        for message_id in range(60)
        for iteration in rng.sample([1, 2, 3, 4], choice([1, 2, 3]))
    ]
    tool_calls = [
        (
            message_id,
            call_no,
            choice([1, 2, 3]),
            choice([CUSTOMER_TOOL, REGIONAL_TOOL, "other"]),
            choice(TOOL_ARGUMENTS),
            _randomly_wrap_payload(rng, choice(RESULT_PAYLOADS[:9] + RESULT_PAYLOADS)),
            choice(TIMESTAMPS),
        )
        for message_id in range(5, 125)
        for call_no in rng.sample(
            [-1, 1, 2, 3, 4, 5, 5000, 5001, 9000], choice([1, 1, 2, 3, 9])
        )
    ]
    deliveries = [("customers", text) for text in CUSTOMER_FILES]
    deliveries += [("orders", text) for text in ORDER_FILES]
    summary = schemas.CUSTOMER_SUMMARY.name
    regional = schemas.REGIONAL_AOV.name

    tables = {
        schemas.RAW_PROFILES: add_duplicates_and_shuffle(profiles),
        schemas.RAW_ORDERS: add_duplicates_and_shuffle(orders),
        schemas.CHAT_MESSAGES: messages,
        schemas.ANSWER_REVIEWS: add_duplicates_and_shuffle(reviews),
        schemas.TOOL_CALLS: add_duplicates_and_shuffle(tool_calls),
        schemas.TRACE_SPANS: add_duplicates_and_shuffle(_generate_spans(rng)),
        schemas.MODEL_RATES: [("small", 0.45, 2.2), ("unused", 1.0, 1.0)],
        schemas.SQL_STATEMENTS: [
            (n, choice(TIMESTAMPS), sql) for n, sql in enumerate(SQL_STATEMENTS * 2)
        ],
        schemas.UPLOADED_FILES: [
            (n, choice([5, 6, 7, 8, 9, 10, 999]), -n, *upload)
            for n, upload in enumerate(UPLOADS)
        ],
        schemas.LANDING_FILES: [
            (
                n,
                feed,
                "same.csv",
                TIMESTAMPS[n],
                None if text is None else text.encode(),
            )
            for n, (feed, text) in enumerate(deliveries)
        ],
        schemas.SEMANTIC_FIELDS: [
            (summary, "customer_name", "dimension", "string", None, "It's a \\ name"),
            (summary, "order_month", "dimension", "timestamp", None, None),
            (summary, "total_order_count", "dimension", "integer", None, ""),
            (summary, "Country", "dimension", "string", None, "wrong case"),
            (summary, "customer_id", "metric", "string", "sum", None),
            (summary, "avg_order_value", "metric", "double", "avg", None),
            (summary, "total_order_amount", "metric", "double", "max", None),
            (regional, "country", "dimension", "string", None, None),
            (regional, "total_order_count", "metric", "integer", "avg", None),
            (regional, "aov", "metric", "double", "sum", None),
            (
                schemas.FCT_ORDERS.name,
                "amount",
                "metric",
                "double",
                "sum",
                "What was paid",
            ),
            ("no_such_table", "country", "dimension", "string", None, None),
        ],
    }
    for table, rows in tables.items():
        write_table(data_dir, table, rows)
    return str(data_dir)
