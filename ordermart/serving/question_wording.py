"""Number, period and stop word parsing for questions in English, Chinese and Japanese.

All patterns expect text whose ASCII letters are in lower case.
"""

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import sql_literal


def _whole_word_pattern(patterns: list[str]) -> str:
    """Build a whole-word regex that, unlike `\\b`, also matches next to Chinese or Japanese."""
    return f"(?<![a-z])(?=[a-z])(?:{'|'.join(patterns)})(?![a-z])"


# Sentinel month indexes for the bounds of open-ended periods.
EARLIEST, LATEST = 0, 9999 * 12 + 11

_ENGLISH_NUMBERS = (
    "one two three four five six seven eight nine ten eleven twelve".split()
)
_ORDINALS = ("first", "second", "third", "fourth")
# Maps number words to digits, month names to m<number> and quarters to q<number>.
_WORD_REPLACEMENTS = {
    **{word: str(n) for n, word in enumerate(_ENGLISH_NUMBERS, 1)},
    **{"twenty": "20", "thirty": "30", "fifty": "50"},
    **{numeral: str(n) for n, numeral in enumerate("一二三四五六七八九十", 1)},
    **{
        month.name.lower()[:n]: f"m{month.value}"
        for month in calendar.Month
        for n in (3, None)
    },
    **{f"{ordinal} quarter": f"q{n}" for n, ordinal in enumerate(_ORDINALS, 1)},
}
_UNAMBIGUOUS_WORDS = [
    word for word in _WORD_REPLACEMENTS if word.isascii() and word not in ("one", "may")
]
_SPELLED_OUT_PATTERN = _whole_word_pattern(
    [*_UNAMBIGUOUS_WORDS, "(?<=than |top )one", r"may(?=,? \d| to | and |,)"]
) + (r"|(?<![一二三四五六七八九十百千])[一二三四五六七八九十](?=[位名件次回月]|張單|個月|か月)" r"|(?<=第)[一二三四]")

_YEAR_PATTERN = r"(?<!\d|\d[,.]|\$)(?:19|20)\d\d(?![,.]?\d)"
_MONTH_OR_QUARTER_PATTERN = r"(?<![a-z])(?:m(?:1[0-2]|0?[1-9])|q[1-4])(?!\d)"
_RANGE_SEPARATOR_PATTERN = r"\s*+(?:to|through|until|[-–~〜～到至]|から)\s*+"
_DATE_SEPARATOR_PATTERN = (
    rf"(?:{_RANGE_SEPARATOR_PATTERN}|,? (?:and|or) |\s*+[,/、和與と]\s*+)"
)
_DATE_PATTERN = (
    rf"{_YEAR_PATTERN}(?:-{_MONTH_OR_QUARTER_PATTERN}|\s*年|(?![-/]\d\d?(?!\d)))"
)
# Applied in order, these normalize months and quarters to the formats 2025-m3 and 2025-q1.
_DATE_REWRITES = (
    (r"第([1-4])(?:季度?|四半期)", "q$1"),
    (r"(?<!\d)(\d\d?)\s*月", "m$1"),
    (rf"({_YEAR_PATTERN})[-/](1[0-2]|0?[1-9])(?!\d|[-/]\d\d?(?!\d))", "$1-m$2"),
    (rf"({_YEAR_PATTERN})[\s年]++({_MONTH_OR_QUARTER_PATTERN})", "$1-$2"),
    (
        rf"(?<!\d{{4}}-)({_MONTH_OR_QUARTER_PATTERN})(?=(?:{_DATE_SEPARATOR_PATTERN}{_MONTH_OR_QUARTER_PATTERN})++,? (?:of )?({_YEAR_PATTERN}))",
        "$2-$1",
    ),
    (
        rf"(?<!\d{{4}}-)({_MONTH_OR_QUARTER_PATTERN}),? (?:of )?({_YEAR_PATTERN})",
        "$2-$1",
    ),
    (
        rf"({_YEAR_PATTERN})(-{_MONTH_OR_QUARTER_PATTERN}{_DATE_SEPARATOR_PATTERN})({_MONTH_OR_QUARTER_PATTERN})",
        "$1$2$1-$3",
    ),
    (rf"between ({_DATE_PATTERN}) and ({_DATE_PATTERN})", "$1 to $2"),
)
_BEFORE = r"^before |(?:之前|より前)$"
_UNTIL = r"^(?:until|through) |(?:以前|まで)$"
_AFTER = r"^after |後$"
_SINCE = r"^since |(?: on| onwards|起|以降|から)$"
PERIOD_PATTERN = (
    rf"(?:\b(?:before|until|through|since|after) )?{_DATE_PATTERN}(?:{_RANGE_SEPARATOR_PATTERN}{_DATE_PATTERN})?"
    r"(?: onwards| on\b(?! average)|起|之?後|以降|から|之前|より前|以前|まで)?"
)

_NUMBER_PATTERN = r"(?<![\d,.-])\d++(?:,\d{3})*+"
THRESHOLD_PATTERN = (
    rf"(?<=(?:over|than|above|超過) ?\$?){_NUMBER_PATTERN}(?:\.\d++)?+(?![-/]\d)"
    rf"|{_NUMBER_PATTERN}(?:\.\d++)?+(?: ?(?:円|ドル)?以上|(?=回より))"
)
LIMIT_PATTERN = (
    rf"(?<=top |last |上位|最近|直近){_NUMBER_PATTERN}"
    rf"|{_NUMBER_PATTERN}(?= (?:largest|biggest|best|top|customers|buyers)\b|[位名件張])"
)

# Stop words, which do not affect the generated query.
_ENGLISH_STOP_WORDS = """
    a an the of for in on at to by from with over during across and or vs versus is are was were
    be been has have had do does did what which who how much many me us our we i you it that this
    s their there please can could would show tell give get list find see know want need like sum
    up total overall all time ever so far compare also then if possible something help as enough
    add send one paragraph plot chart graph visual visualize report pdf export exporter"""
_CJK_STOP_WORDS = """
    全部期間 全期間 比一比 想知道 趨勢圖 可視化 エクスポート レポート チャート グラフ 請問 幫我
    如何 多少 比較 找出 列出 查詢 加總 合計 圖表 報告 匯出 順便 附上 做成 寫成 畫張圖 ｐｄｆ ＰＤＦ
    整理一下 一共 全部 請 看 查 的 在 於 是 有 和 與 從 要 檔 圖 誰 比 見 知 教 探 付 願 分"""
STOP_WORD_PATTERN = "|".join(
    [_whole_word_pattern(_ENGLISH_STOP_WORDS.split()), *_CJK_STOP_WORDS.split()]
)
# Outside the question sentence itself, only these qualifiers can change the question's meaning.
QUALIFIER_PATTERN = (
    r"\d+|\b(?:not|only|except|exclude|excluding|without)\b|不含|不要|以外|除|だけ|のみ"
)


def normalize_numbers(text: str) -> Column:
    """Replace spelled-out numbers, months and quarters using `_WORD_REPLACEMENTS`."""
    replacements = F.map_from_arrays(
        F.lit(list(_WORD_REPLACEMENTS)), F.lit(list(_WORD_REPLACEMENTS.values()))
    )
    segments = F.split(
        F.regexp_replace(F.translate(text, "¦", " "), _SPELLED_OUT_PATTERN, "¦$0¦"), "¦"
    )
    normalized = F.transform(
        segments,
        lambda segment, i: F.when(i % 2 == 1, replacements[segment]).otherwise(segment),
    )
    return F.array_join(normalized, "")


def normalize_dates(text: str) -> Column:
    """Rewrite dates to the format `PERIOD_PATTERN` expects. Apply `normalize_numbers` first."""
    normalized = F.col(text)
    for pattern, replacement in _DATE_REWRITES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return normalized


def month_range_sql(phrase: str) -> str:
    """Build SQL for the `first` and `last` month index of a phrase matching `PERIOD_PATTERN`."""

    def rlike_sql(pattern: str) -> str:
        return f"{phrase} RLIKE {sql_literal(pattern)}"

    dates = rf"regexp_extract_all({phrase}, r'\d{{4}}(?:-[mq]\d+)?', 0)"
    num_months = "CASE substr(point, 6, 1) WHEN 'm' THEN 1 WHEN 'q' THEN 3 ELSE 12 END"
    end_exclusive = f"12 * int(left(point, 4)) + {num_months} * nvl(try_cast(substr(point, 7) AS INT), 1)"
    first = (
        f"element_at(transform({dates}, point -> {end_exclusive} - {num_months}), 1)"
    )
    last = f"element_at(transform({dates}, point -> {end_exclusive} - 1), -1)"
    is_single_date = f"size({dates}) = 1"
    return f"""named_struct(
        'first', CASE WHEN {rlike_sql(_BEFORE)} OR {is_single_date} AND {rlike_sql(_UNTIL)} THEN {EARLIEST}
                      WHEN {rlike_sql(_AFTER)} THEN {last} + 1 ELSE {first} END,
        'last', CASE WHEN {is_single_date} AND ({rlike_sql(_AFTER)} OR {rlike_sql(_SINCE)}) THEN {LATEST}
                     WHEN {rlike_sql(_BEFORE)} THEN {first} - 1 ELSE {last} END)"""
