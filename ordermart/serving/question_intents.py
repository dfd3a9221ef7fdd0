"""Rule-based parsing of free-text business questions in English, Chinese and Japanese.

Trigger phrases select one of a fixed set of intents. Regexes extract the customers, countries,
periods and numbers that parameterize the intent's SQL. Any remaining text other than stop words is
unparsed, and such a question is left unanswered rather than answered incorrectly.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.text import lower_ascii, sql_literal
from ordermart.serving import question_wording as wording


@dataclass(frozen=True)
class QuerySource:
    """A FROM clause over the published tables, with SQL for the label, time, count and amount.

    Rows are summed per label. If `largest` is set, the maximum amount is used instead.
    """

    name: str
    relation: str
    label: str = "string(NULL)"
    moment: str = "order_month"
    n: str = "total_order_count"
    amount: str = "total_order_amount"
    largest: bool = False

    @property
    def month(self) -> str:
        return f"date_format({self.moment}, 'yyyy-MM')"


@dataclass(frozen=True)
class Intent:
    """A question type. Its result is grouped by the source's label, and by month if `by_month`.

    Rows are sorted by `measure` and then month, both descending. A question may specify a row
    limit if `ranked`, and must specify a threshold for the measure if `above`. `cue` is the regex
    that triggers the intent, and `words` matches the additional vocabulary it accepts.
    """

    name: str
    cue: str
    words: str
    source: QuerySource
    by_month: bool = False
    measure: str = "amount"
    ranked: bool = False
    above: bool = False


CUSTOMER_SOURCE = QuerySource(
    "customers", "diamond.sem_customer_transaction_summary", "customer_id"
)
_REGION_SOURCE = QuerySource("regions", "diamond.sem_regional_monthly_aov", "country")
_GLOBAL_SOURCE = QuerySource("everywhere", _REGION_SOURCE.relation)
_STATUS_SOURCE = QuerySource(
    "statuses", "silver.fct_orders_extended", "status", "order_date", "1", "amount"
)
_ORDER_SOURCE = QuerySource(
    "orders", _STATUS_SOURCE.relation, "order_id", "order_date", "1", "amount", True
)
_BUYER_SOURCE = QuerySource(
    "buyers",
    f"(SELECT DISTINCT country, order_month, customer_id FROM {CUSTOMER_SOURCE.relation})",
    n="int(customer_id IS NOT NULL)",
    amount="double(NULL)",
)
_NON_BUYER_SOURCE = QuerySource(
    "non_buyers",
    "silver.dim_customers ANTI JOIN (SELECT DISTINCT customer_id"
    " FROM golden.agg_customer_monthly_stats) USING (customer_id)",
    "email",
    "created_ts",
    "1",
    "double(NULL)",
)
_AOV_SQL = "try_divide(amount, n)"

_CUSTOMER_PATTERN = "customers?|buyers?|spenders?|accounts|people|哪[位些]|客戶|帳號|顧客|購入者|アカウント|人"
_MARKET_PATTERN = "(?:(?:each|every|per) )?(?:markets?|regions?|countr(?:y|ies))|(?:各|全|所有|哪個)?(?:市場|地區)"
_MONTHLY_PATTERN = "monthly|(?:each|every|per|by) month|trend|develop|moved|每個?月|逐月|變化|趨勢|毎月|月ごと|推移|動"
_AOV_PATTERN = (
    "(?:average )?(?:aov|basket size|order value)|average basket"
    "|客單價|(?:每單)?均價|平均訂單金額|客?単価|平均注文額"
)

CUSTOMER_TOTALS_INTENT = Intent(
    "customer_totals",
    r"\b(?:spen[dt]|spending|buy|bought|purchases|order count)\b"
    "|花了多少|下?了?幾筆單|消費|交易|購入額|何回注文|利用状況",
    f"orders?|revenue|amounts?|accumulated|{_AOV_PATTERN}|{_CUSTOMER_PATTERN}|[總金]+額|錢|累積|訂單數",
    CUSTOMER_SOURCE,
)
# Order matters: the first intent whose cue matches the question is selected.
INTENTS = (
    Intent(
        "never_bought",
        "never (?:bought|ordered)|沒買過|未購入",
        f"addresses|emails?|joined|{_CUSTOMER_PATTERN}|註冊|卻|信箱|登録|メール",
        _NON_BUYER_SOURCE,
        measure="n",
    ),
    Intent(
        "largest_orders",
        "(?:largest|biggest)(?: single)? orders?|金額最大|高額注文",
        "top|張|訂?單|件",
        _ORDER_SOURCE,
        ranked=True,
    ),
    Intent(
        "big_spenders",
        "spent (?:over|above|more than)|消費超過|(?<=以上|§ )使った",
        f"dollars|{_CUSTOMER_PATTERN}|元",
        CUSTOMER_SOURCE,
        above=True,
    ),
    Intent(
        "frequent_customers",
        r"more than +[\d,§]+ +(?:times|orders)|下單超過|回より多く注文",
        f"ordered|placed|{_CUSTOMER_PATTERN}|次",
        CUSTOMER_SOURCE,
        measure="n",
        above=True,
    ),
    Intent(
        "top_customers",
        r"(?:biggest|best|top(?: +[\d,§]+)?) +(?:buyer|customer|spender)s?|spent (?:the )?most"
        r"|highest spend(?:ing)?|買最多|消費(?:金額)?最[多高]|よく買った",
        f"top|{_CUSTOMER_PATTERN}|上位|前|位|名",
        CUSTOMER_SOURCE,
        ranked=True,
    ),
    Intent(
        "orders_by_status",
        "by status|依狀態|状態別|ステータス別",
        "split|count|orders|revenue|訂單|分開算|注文",
        _STATUS_SOURCE,
    ),
    Intent(
        "monthly_buyers",
        "(?:different|distinct|unique) (?:buyers|customers)|不同買家|購入者数",
        _MONTHLY_PATTERN,
        _BUYER_SOURCE,
        by_month=True,
        measure="n",
    ),
    Intent(
        "market_ranking",
        rf"rank the (?:markets|countries)|highest (?:{_AOV_PATTERN})|客單價怎麼排|aov\s*最高|市場を並べ",
        f"{_MARKET_PATTERN}|{_AOV_PATTERN}",
        _REGION_SOURCE,
        measure=_AOV_SQL,
    ),
    Intent(
        "recent_revenue",
        "overall revenue|整體營收|全体売上",
        f"last +§ +months|{_MONTHLY_PATTERN}|[最直]近 § [個か]月",
        _GLOBAL_SOURCE,
        by_month=True,
        measure="double(NULL)",
        ranked=True,
    ),
    Intent(
        "regional_averages",
        _AOV_PATTERN,
        f"{_MONTHLY_PATTERN}|{_MARKET_PATTERN}",
        _REGION_SOURCE,
        by_month=True,
        measure=_AOV_SQL,
    ),
    CUSTOMER_TOTALS_INTENT,
)

# Row limit for a plural top-N question that does not specify N.
DEFAULT_TOP_N = 10
_PLURAL_PATTERN = "(?:customer|buyer|spender|order)s|哪些"
_PATTERNS_BY_COUNTRY = {
    "Japan": "japan|日本(?!語)",
    "Taiwan": "taiwan|[台臺][灣湾]",
    "United States": r"united states|\bu\.s\.(?:a\.)?|\b(?:the us|usa)\b|美國|米国|アメリカ",
    "Unknown": "unknown",
}
_COUNTRY_PATTERN = f"(?:{'|'.join(_PATTERNS_BY_COUNTRY.values())})"
_COUNTRY_LIST_PATTERN = rf"(?:the )??{_COUNTRY_PATTERN}(?:(?:,? (?:and|or) |\s*[,/、和と]\s*)(?:the )??{_COUNTRY_PATTERN})*"
_EXCLUSION_PATTERN = (
    rf"(?:(?:excluding|except(?: for)?|other than|outside(?: of)?|without) |除了){_COUNTRY_LIST_PATTERN}"
    rf"(?:以外)?|{_COUNTRY_LIST_PATTERN}(?:以外|を除)"
)
_US_COUNTRY_PATTERN = r"(?<![A-Za-z]|SHOW |TELL |GIVE )US(?![A-Za-z])"
_ALL_CUSTOMERS_PATTERN = "(?:every|each|all) (?:buyer|customer)s?|(?:每位|所有)(?:客戶|買家)|(?:すべての|全ての|全)(?:員|顧客|購入者)"
_CUSTOMER_ID_PATTERN = r"(?<![A-Za-z])C\d{3,}?(?=\d{4}-\d|\D|\z)"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}[\p{IsLatin}'-]*?(?=(?:'s)?(?![\p{IsLatin}'-]))"
_NAME_PATTERNS = (
    rf'(?<!\p{{IsLatin}})(?=({_CAPITALISED_WORD_PATTERN},? (?:"{_CAPITALISED_WORD_PATTERN}" )?{_CAPITALISED_WORD_PATTERN}))',
    r"(\p{IsKatakana}++ \p{IsKatakana}++)",
    *(rf"(?=(\p{{IsHan}}{{{length}}}))" for length in (2, 3, 4)),
)
# Replaces each span extracted from a question.
_MATCH_PLACEHOLDER = " § "


def _rlike_sql(pattern: str, text: str = "text") -> str:
    return f"{text} RLIKE {sql_literal(pattern)}"


def intent_case_sql(build_expr) -> str:
    """Build a SQL CASE expression that evaluates `build_expr(intent)` for each row's intent."""
    cases = " ".join(
        f"WHEN '{intent.name}' THEN {build_expr(intent)}" for intent in INTENTS
    )
    return f"CASE intent {cases} END"


def _match_customer_names(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Extract candidate names from each message and match them against known customer names."""
    extract_exprs = ", ".join(
        f"regexp_extract_all(question, {sql_literal(pattern)})"
        for pattern in _NAME_PATTERNS
    )
    name_expr = f"explode(array_distinct(concat({extract_exprs}))) AS name"
    candidates = messages.selectExpr("message_id", name_expr)
    known_names = customers.select("customer_name").distinct()
    is_substring_of_other = (
        "exists(found, b -> b.name != a.name AND contains(b.name, a.name))"
    )
    return (
        candidates.withColumn("name", lower_ascii("name"))
        .join(known_names.withColumn("name", lower_ascii("customer_name")), "name")
        .groupBy("message_id")
        .agg(F.expr("sort_array(collect_set(struct(customer_name, name))) AS found"))
        .withColumn("found", F.expr(f"filter(found, a -> NOT {is_substring_of_other})"))
    )


def _consume_matches(
    rows: DataFrame, name: str, pattern: str, only_if: str = "true"
) -> DataFrame:
    """Extract matches from `text` into the array column `name`, leaving placeholders behind."""
    matches = (
        f"IF({only_if}, regexp_extract_all(text, {sql_literal(pattern)}, 0), array())"
    )
    remaining_text = f"IF({only_if}, regexp_replace(text, {sql_literal(pattern)}, '{_MATCH_PLACEHOLDER}'), text)"
    return rows.withColumns({name: F.expr(matches), "text": F.expr(remaining_text)})


def _extract_countries_sql(phrases: str) -> str:
    joined_text = f"array_join({phrases}, ' ')"
    country_exprs = (
        f"IF({_rlike_sql(pattern, joined_text)}, '{country}', NULL)"
        for country, pattern in _PATTERNS_BY_COUNTRY.items()
    )
    return f"array_compact(array({', '.join(country_exprs)}))"


def _unparsed_text() -> Column:
    """Return the tokens left in `text` after removing the intent's vocabulary and stop words."""

    def mask_intent_words_sql(intent: Intent) -> str:
        return f"regexp_replace(text, {sql_literal(f'{intent.cue}|{intent.words}')}, '{_MATCH_PLACEHOLDER}')"

    def extract_unparsed_tokens(sentence: Column, remaining_text: Column) -> Column:
        token_pattern = r"[\p{L}\p{N}&&[^\p{IsHiragana}]]++|ない"
        is_question = sentence.contains(_MATCH_PLACEHOLDER.strip()) | sentence.rlike(
            "|".join(i.cue for i in INTENTS)
        )
        tokens = F.regexp_extract_all(
            F.regexp_replace(remaining_text, wording.STOP_WORD_PATTERN, " "),
            F.lit(token_pattern),
            0,
        )
        qualifiers = F.regexp_extract_all(sentence, F.lit(wording.QUALIFIER_PATTERN), 0)
        return F.when(is_question, tokens).otherwise(qualifiers)

    texts = "text", F.expr(intent_case_sql(mask_intent_words_sql))
    sentences = (F.split(text, r"[?!？！。\n]|\.(?!\d)") for text in texts)
    return F.flatten(F.zip_with(*sentences, extract_unparsed_tokens))


def parse_questions(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Parse each message into an `intent` (null if none matches) and its parameters.

    The parameters are the arrays `ids`, `names`, `countries`, `excluded` (countries) and `periods`
    (`first` to `last` month), plus the limit `top` or threshold `above`. `has_subject` is false if
    the customer could not be identified. `unused` lists the unparsed or ambiguous tokens.
    """
    text_without_ids = f"regexp_replace(nvl(question, ''), {sql_literal(_CUSTOMER_ID_PATTERN)}, '{_MATCH_PLACEHOLDER}')"
    text_without_names = f"reduce(found, text, (rest, own) -> replace(rest, own.name, '{_MATCH_PLACEHOLDER}'))"
    intent_cases = " ".join(
        f"WHEN {_rlike_sql(intent.cue)} THEN '{intent.name}'" for intent in INTENTS
    )
    customer_case = f"size(ids) + size(found) > 0 THEN '{CUSTOMER_TOTALS_INTENT.name}'"
    parsed = (
        messages.select("message_id", "question")
        .join(_match_customer_names(messages, customers), "message_id", "left")
        .select(
            "message_id",
            F.regexp_extract_all("question", F.lit(_CUSTOMER_ID_PATTERN), 0).alias(
                "ids"
            ),
            F.expr("nvl(found, array()) AS found"),
            lower_ascii(
                f"regexp_replace({text_without_ids}, r'{_US_COUNTRY_PATTERN}', 'USA')"
            ).alias("text"),
        )
        .withColumn("text", F.expr(text_without_names))
        .withColumn("text", wording.normalize_numbers("text"))
        .withColumn("intent", F.expr(f"CASE WHEN {customer_case} {intent_cases} END"))
        .withColumn("several", F.expr(_rlike_sql(_PLURAL_PATTERN)))
        .transform(
            _consume_matches,
            "everyone",
            _ALL_CUSTOMERS_PATTERN,
            "size(ids) + size(found) = 0",
        )
        .transform(_consume_matches, "excluded", _EXCLUSION_PATTERN)
        .transform(_consume_matches, "countries", _COUNTRY_PATTERN)
        .transform(
            _consume_matches,
            "above",
            wording.THRESHOLD_PATTERN,
            intent_case_sql(lambda intent: intent.above),
        )
        .transform(
            _consume_matches,
            "top",
            wording.LIMIT_PATTERN,
            intent_case_sql(lambda intent: intent.ranked),
        )
        .withColumn("text", wording.normalize_dates("text"))
        .transform(_consume_matches, "dates", wording.PERIOD_PATTERN)
        .withColumn(
            "periods",
            F.expr(f"transform(dates, date -> {wording.month_range_sql('date')})"),
        )
    )

    def parse_number_sql(phrases: str, data_type: str) -> str:
        return rf"try_cast(regexp_replace(get({phrases}, 0), r'[^\d.]', '') AS {data_type})"

    def default_limit_sql(intent: Intent) -> str:
        is_top_n = intent.ranked and not intent.by_month
        return f"IF(several, {DEFAULT_TOP_N}, 1)" if is_top_n else "NULL"

    limit = parse_number_sql("top", "INT")
    threshold = f"{parse_number_sql('above', 'DECIMAL(24, 4)')} - IF(endswith(get(above, 0), '以上'), 0.0001, 0)"
    is_open_ended = f"p.first = {wording.EARLIEST} OR p.last = {wording.LATEST}"
    ambiguous_tokens = f"""
        IF(size(top) > int({limit} IS NOT NULL), top, array())
        || IF({intent_case_sql(lambda intent: intent.above)} AND (size(above) > 1 OR {threshold} IS NULL),
              array_append(above, 'threshold'), array())
        || IF(exists(periods, p -> p.first > p.last OR size(dates) > 1 AND ({is_open_ended})),
              dates, array())"""
    return parsed.withColumn(
        "unused", F.concat(_unparsed_text(), F.expr(ambiguous_tokens))
    ).selectExpr(
        "message_id",
        "intent",
        "sort_array(array_distinct(ids)) AS ids",
        "found.customer_name AS names",
        f"{_extract_countries_sql('countries')} AS countries",
        f"{_extract_countries_sql('excluded')} AS excluded",
        f"""transform(sort_array(array_distinct(periods)), p -> named_struct(
            'first', {_month_label_sql("p.first")}, 'last', {_month_label_sql("p.last")})) AS periods""",
        f"nvl({limit}, {intent_case_sql(default_limit_sql)}) AS top",
        f"double({threshold}) AS above",
        f"""intent != '{CUSTOMER_TOTALS_INTENT.name}' OR size(ids) + size(found) + size(everyone) > 0
            AS has_subject""",
        "unused",
    )


def _month_label_sql(month: str) -> str:
    return f"printf('%04d-%02d', {month} div 12, {month} % 12 + 1)"


def generated_sql() -> Column:
    """Return a column containing the SQL query for each parsed question."""

    def in_predicate_sql(prefix: str, values: str) -> str:
        escaped = r"""regexp_replace(value, r"['\\]", r'\\$0')"""
        quoted = f"""transform({values}, value -> "'" || {escaped} || "'")"""
        clause = f"{sql_literal(f'{prefix} (')} || array_join({quoted}, ', ') || ')'"
        return f"IF(size({values}) > 0, {clause}, NULL)"

    def or_predicate_sql(*clauses: str) -> str:
        return f"'(' || nullif(concat_ws(' OR ', {', '.join(clauses)}), '') || ')'"

    def intent_fragment_sql(build_fragment) -> str:
        return intent_case_sql(lambda intent: sql_literal(build_fragment(intent)))

    def select_clause_sql(intent: Intent) -> str:
        source = intent.source
        period = source.month if intent.by_month else "string(NULL)"
        n = f"sum({source.n})"
        amount = money.rounded_total_sql(source.amount)
        if source.largest:
            n = "1L"
            amount = f"round(max({source.amount}), 2)"
        return (
            f"WITH totals AS (SELECT {source.label} AS label, {period} AS period,"
            f" {n} AS n, {amount} AS amount FROM {source.relation}"
        )

    month = intent_fragment_sql(lambda intent: intent.source.month)
    measure = intent_fragment_sql(lambda intent: intent.measure)
    period_predicate = (
        f"""printf("%s BETWEEN '%s' AND '%s'", {month}, p.first, p.last)"""
    )
    conditions = [
        or_predicate_sql(
            in_predicate_sql("customer_id IN", "ids"),
            in_predicate_sql("customer_name IN", "names"),
        ),
        in_predicate_sql("country IN", "countries"),
        in_predicate_sql("nvl(country, '') NOT IN", "excluded"),
        or_predicate_sql(f"transform(periods, p -> {period_predicate})"),
    ]
    return F.expr(f"""concat_ws(' ',
        {intent_fragment_sql(select_clause_sql)}, 'WHERE ' || nullif(concat_ws(' AND ', {", ".join(conditions)}), ''),
        'GROUP BY 1, 2) SELECT * FROM totals WHERE nvl(label, period) IS NOT NULL',
        'AND ' || {measure} || ' > ' || above,
        'ORDER BY', {measure}, 'DESC, period DESC, label', 'LIMIT ' || top)""")
