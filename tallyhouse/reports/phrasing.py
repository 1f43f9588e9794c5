"""Parse natural-language finance questions using column expressions.

Each question is tokenized into known phrases that identify its measures, periods and grouping.
It is then validated: every word must belong to a token, no symbol such as % may alter the meaning,
and the tokens must combine unambiguously. Unknown words are spell-corrected, with at most two
corrections per question. A question that still fails validation is rejected with a reason rather
than interpreted as a different question.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import with_columns_once
from tallyhouse.functions import periods
from tallyhouse.functions.text import normalize_text, words
from tallyhouse.operators.categories import STANDARD_CATEGORIES

MAX_REPAIRS = 2
NO_LIMIT = 2**31 - 1
ALL_TIME = "all"
ANY_CATEGORY = NO_BASELINE = ""

MONTHS = (
    *("january", "february", "march", "april", "may", "june"),
    *("july", "august", "september", "october", "november", "december"),
)
SHORT_MONTHS = [name[:3] for name in MONTHS]
NUMBER_WORDS = [
    *("one", "two", "three", "four", "five", "six"),
    *("seven", "eight", "nine", "ten", "eleven", "twelve"),
]
# Suffix for years resolved from "this year" and "last year", so they are never parsed as counts.
YEAR_MARKER = "_"
YEAR_PATTERN = f"(?:19|20)[0-9]{{2}}{YEAR_MARKER}?"
QUARTER_OR_MONTH_PATTERN = f"(?:q[1-4]|{'|'.join([*MONTHS, *SHORT_MONTHS])})"
LOWEST_PATTERN = "lowest|smallest|least|bottom"
SUPERLATIVE_PATTERN = f"top|largest|biggest|highest|most|{LOWEST_PATTERN}"
CATEGORY_WORDS = sorted(
    set(re.findall("[a-z]+", " ".join(STANDARD_CATEGORIES).lower()))
    - {"of", "expenses"}
)
QUALIFIER_PATTERN = f"(?:{'|'.join(CATEGORY_WORDS)})"

MEASURE_PATTERNS = {
    "revenue": "revenues?|sales|income",
    "cogs": "cogs|cost of (?:goods(?: sold)?|sales)",
    "expense": "expenses?",
    "profit": "(?:net )?profits?|net income",
    "performance": "performance",
}
GROUPING_PATTERNS = {
    "account": "accounts?",
    "category": "categor(?:y|ies)",
    "quarter": "quarterly|(?:each |by |per )?quarters?",
    "month": "monthly|(?:each |by |per )?months?",
}

# A year-like number is a count only in contexts such as "top 2000 accounts" or "the 2000 largest".
COUNTED_TERM_PATTERN = "|".join(
    [QUALIFIER_PATTERN, *MEASURE_PATTERNS.values(), *GROUPING_PATTERNS.values()]
)
COUNT_PATTERN = (
    f"(?!{YEAR_PATTERN}(?: |$))[1-9][0-9]*|(?<=(?:{SUPERLATIVE_PATTERN}) )[1-9][0-9]*(?= (?:{COUNTED_TERM_PATTERN})(?: |$))"
    f"|(?<=^|(?:the|our|me|which|show|list) )[1-9][0-9]*(?= (?:{SUPERLATIVE_PATTERN}))"
)
# Symbols that change a question's meaning: percent, currency, comparison and arithmetic.
SIGNIFICANT_SYMBOL_PATTERN = (
    r"[%*\p{Sc}\p{Sm}]|(?<![0-9])/|(?<!\S)-(?=[0-9])|(?<=\p{L}\s{1,9})-(?=\s)"
)

# Normalize category and period synonyms. The last rule expands "Q1 and Q2 2024" to
# "Q1 2024 and Q2 2024".
REWRITE_RULES = {
    "r (?:and )?d": "research",
    "first quarter": "q1",
    "second quarter": "q2",
    "third quarter": "q3",
    f"fourth quarter|last quarter(?= of {YEAR_PATTERN})": "q4",
    f"first month(?= of {YEAR_PATTERN})": "january",
    f"last month(?= of {YEAR_PATTERN})": "december",
    f"(?<!{YEAR_PATTERN} ){QUARTER_OR_MONTH_PATTERN}(?=(?:(?: comma| and){{1,2}} {QUARTER_OR_MONTH_PATTERN}){{1,11}}"
    f" (?:of |in )?({YEAR_PATTERN}))": "$0 $1",
}

# Token patterns in match order, keyed by token kind. A question's ``shape`` is the concatenation
# of its token kinds. Patterns expect lowercase text with commas replaced by the word "comma".
TOKEN_PATTERNS = {
    "W": f"{QUALIFIER_PATTERN}(?: (?:and |of )?{QUALIFIER_PATTERN}){{0,3}}(?= expenses?(?: |$))",
    "N": "|".join([COUNT_PATTERN, *NUMBER_WORDS]),
    "P": f"(?:this|last) (?:quarter|month)|{YEAR_PATTERN} (?:q[1-4]|0[1-9]|1[0-2])|{YEAR_PATTERN}"
    f"|{QUARTER_OR_MONTH_PATTERN}(?: (?:of |in |comma )?{YEAR_PATTERN})?",
    "M": "|".join(MEASURE_PATTERNS.values()),
    "L": f"{GROUPING_PATTERNS['account']}|{GROUPING_PATTERNS['category']}",
    "G": "monthly|quarterly|trends?|over time|(?:each|by|per) (?:month|quarter)",
    "U": "months?|quarters?",
    "R": SUPERLATIVE_PATTERN,
    "I": "increased?|growth|grew|rose",
    "Y": "year over year",
    "C": "compare",
    "V": "compared (?:to|with)|versus|vs",
    "F": "from",
    "T": "to",
    "B": "between",
    "&": "(?:comma )?and",
    ",": "comma",
    "": "what(?: s)?|which|how much|was|were|is|are|had|show|give|list"
    "|me|our|the|total|in|for|of|by",
}
# Token sequences that form a valid subject clause and a valid time clause.
SUBJECT_GRAMMAR = "WM|M(?:[&,V]M){0,4}"
TIME_GRAMMAR = "FPTP|BP&P|P(?:[&,V]P)*+"

# Unknown words at edit distance 1 from these are corrected. Shorter words are too ambiguous.
SPELLCHECK_VOCABULARY = (
    *(
        "account",
        "accounts",
        "biggest",
        "categories",
        "category",
        "compare",
        "expense",
        "expenses",
    ),
    *(
        "highest",
        "increase",
        "largest",
        "monthly",
        "performance",
        "profit",
        "quarter",
        "revenue",
    ),
    *[word for word in (*MONTHS, *CATEGORY_WORDS) if len(word) > 6],
)


def parse_questions(questions: DataFrame, default_top_n: int) -> DataFrame:
    """Parse (question_id, question, as_of) rows into one request per measure and period.

    Each request has a ``category``, a ``grouping``, a ``baseline`` period for increases, and a
    ``direction`` (-1 for descending) and ``limit`` for rankings. ``if_none`` is the default amount
    when no facts match. A rejected question produces a single row with a ``reason``.
    """
    parsed = _read(_correct_spelling(questions))
    validated = with_columns_once(parsed, reason=_refusal_reason())

    def explode_if_valid(array_col: str, default: list[str]) -> Column:
        values = F.when(F.size(array_col) > 0, F.col(array_col)).otherwise(
            F.lit(default)
        )
        return F.explode_outer(F.when(F.isnull("reason"), values))

    spans = F.col("spans")
    is_increase = _shape_matches("[IY]")
    latest_span = F.array_max(spans)
    offset_months = F.when(_shape_matches("Y"), 12).otherwise(latest_span["months"])
    prior_span = latest_span.withField("first", latest_span["first"] - offset_months)
    baseline = _period_label(
        F.when(F.size(spans) > 1, F.array_min(spans)).otherwise(prior_span)
    )
    period_labels = F.transform(
        F.when(is_increase, F.array(latest_span)).otherwise(spans), _period_label
    )
    limit = (
        F.when(_shape_matches("N"), _count())
        .when(~_shape_matches("R"), NO_LIMIT)
        .when(_is_singular() | _shape_matches("U"), 1)
        .otherwise(default_top_n)
    )
    direction = (
        F.when(_has_matching_phrase(LOWEST_PATTERN), 1)
        .when(_shape_matches("[LU]"), -1)
        .otherwise(0)
    )
    request_columns = {
        "periods": F.array_distinct(period_labels),
        "category": F.coalesce(F.get("categories", 0), F.lit(ANY_CATEGORY)),
        "baseline": F.when(is_increase, baseline).otherwise(NO_BASELINE),
        "direction": direction,
        "limit": limit,
        "if_none": F.when(_shape_matches("[IYCV]|P.*P"), 0),
    }
    return (
        with_columns_once(validated, **request_columns)
        .withColumn("period", explode_if_valid("periods", [ALL_TIME]))
        .withColumn(
            "measure", explode_if_valid("measures", ["revenue", "cogs", "expense"])
        )
        .select(
            "question_id",
            "reason",
            "repairs",
            "measure",
            "grouping",
            "period",
            *request_columns,
        )
        .drop("periods")
    )


def _phrase_regex(*patterns: str) -> str:
    return rf"(?<!\S)(?:{'|'.join(patterns)})(?!\S)"


def _correct_spelling(questions: DataFrame) -> DataFrame:
    """Add the corrected ``text``, the ``repairs`` count and the first remaining ``unknown`` word."""
    text = normalize_text(
        F.replace(F.coalesce("question", F.lit("")), F.lit(","), F.lit(" comma ")), " "
    )
    for relative_year, years_back in (("this year", 0), ("last year", 1)):
        year = F.concat(
            (F.year("as_of") - years_back).cast("string"), F.lit(YEAR_MARKER)
        )
        text = F.regexp_replace(text, _phrase_regex(relative_year), year)
    rewritten_text = F.col("written")
    for pattern, replacement in REWRITE_RULES.items():
        rewritten_text = F.regexp_replace(
            rewritten_text, _phrase_regex(pattern), replacement
        )
    unmatched_text = F.regexp_replace(
        "text", _phrase_regex(*TOKEN_PATTERNS.values()), ""
    )
    unknown_word = F.regexp_substr(unmatched_text, F.lit(r"\S+"))
    candidates = F.filter(
        F.lit(list(SPELLCHECK_VOCABULARY)),
        lambda word: F.levenshtein(word, "unknown", 1) == 1,
    )
    typo_pattern = F.format_string(_phrase_regex("%s"), "unknown")
    corrected_columns = {
        "written": F.coalesce(
            F.regexp_replace("text", typo_pattern, F.col("meant")), "text"
        ),
        "repairs": F.col("repairs") + F.isnotnull("meant").cast("int"),
    }

    def rewrite_and_find_unknown(df: DataFrame) -> DataFrame:
        return with_columns_once(
            with_columns_once(df, text=rewritten_text), unknown=unknown_word
        )

    df = with_columns_once(questions, written=text, repairs=F.lit(0))
    for _ in range(MAX_REPAIRS):
        df = with_columns_once(rewrite_and_find_unknown(df), meant=F.get(candidates, 0))
        df = df.withColumns(corrected_columns).drop("text", "unknown", "meant")
    return rewrite_and_find_unknown(df)


def _read(questions: DataFrame) -> DataFrame:
    """Tokenize the text and extract its ``shape``, measures, groupings, periods and categories."""
    token_regex = F.lit(
        _phrase_regex(*[f"({pattern})" for pattern in TOKEN_PATTERNS.values()])
    )
    matches_by_kind = [
        F.regexp_extract_all("text", token_regex, group).alias(f"kind_{group}")
        for group in range(len(TOKEN_PATTERNS) + 1)
    ]

    def to_token(match: Column) -> Column:
        kinds = [
            F.when(match[f"kind_{n}"] != "", kind)
            for n, kind in enumerate(TOKEN_PATTERNS, 1)
        ]
        return F.struct(
            match["kind_0"].alias("words"), F.coalesce(*kinds).alias("kind")
        )

    def find_matching_names(patterns: dict[str, str], kinds: str) -> Column:
        matches = [
            F.when(_has_matching_phrase(pattern, kinds), name)
            for name, pattern in patterns.items()
        ]
        return F.array_compact(F.array(*matches))

    qualifiers = F.array_remove(words(F.get(_phrases_of_kind("W"), 0)), "and")
    default_year = F.when(
        _shape_matches("^[^P]*[IY][^P]*$"), F.array(F.year("as_of").cast("string"))
    )
    parsed = with_columns_once(
        questions, phrases=F.transform(F.arrays_zip(*matches_by_kind), to_token)
    )
    parsed = with_columns_once(
        with_columns_once(parsed, shape=F.array_join("phrases.kind", "")),
        measures=find_matching_names(MEASURE_PATTERNS, "M"),
        groupings=find_matching_names(GROUPING_PATTERNS, "LGU"),
        spans=F.transform(
            F.coalesce(default_year, _phrases_of_kind("P")), _parse_period
        ),
        categories=F.filter(
            F.lit(list(STANDARD_CATEGORIES)),
            lambda name: _shape_matches("W")
            & (F.size(F.array_except(qualifiers, words(name))) == 0),
        ),
    )
    default_grouping = F.when(_shape_matches("G"), "month").otherwise("total")
    return parsed.withColumn(
        "grouping", F.coalesce(F.get("groupings", 0), default_grouping)
    )


def _phrases_of_kind(kinds: str) -> Column:
    return F.filter("phrases", lambda phrase: phrase["kind"].isin(*kinds))["words"]


def _has_matching_phrase(pattern: str, kinds: str = "LUR") -> Column:
    return F.exists(
        _phrases_of_kind(kinds), lambda phrase: phrase.rlike(f"^(?:{pattern})$")
    )


def _shape_matches(pattern: str) -> Column:
    return F.col("shape").rlike(pattern)


def _count() -> Column:
    """Parse the requested row count from the question's number token."""
    token = F.get(_phrases_of_kind("N"), 0)
    word_value = F.nullif(
        F.array_position(F.lit(NUMBER_WORDS), token).cast("int"), F.lit(0)
    )
    return F.coalesce(word_value, token.try_cast("int"), F.lit(NO_LIMIT))


def _is_singular() -> Column:
    return _has_matching_phrase("account|category|month|quarter")


def _refusal_reason() -> Column:
    """Return the first validation error for a parsed question, or null if it is valid."""
    reduced_shape = F.regexp_replace(
        F.regexp_replace("shape", SUBJECT_GRAMMAR, "s"), TIME_GRAMMAR, "t"
    )
    first_start, second_start = (F.get("spans", index)["first"] for index in (0, 1))
    periods_out_of_order = F.when(
        _shape_matches("PVP"), first_start <= second_start
    ).otherwise(first_start >= second_start)
    is_increase = _shape_matches("[IY]")
    is_ranked = _shape_matches("R")
    is_time_grouped = _shape_matches("[GU]")
    is_performance = F.array_contains("measures", "performance")
    groups_month_by_quarter = (F.col("grouping") == "quarter") & (
        F.get("spans", 0)["months"] == 1
    )
    error_conditions = {
        "no date to ask it on": F.isnull("as_of"),
        "nothing to add up": ~_shape_matches("[ML]"),
        "unclear what to add up": reduced_shape.rlike("s.*s|W"),
        "no single category goes by that name": _shape_matches("W")
        & (F.size("categories") != 1),
        "unclear which periods are meant": reduced_shape.rlike("t.*t"),
        "unclear how its parts combine": reduced_shape.rlike("[&VFTB]|R.*R|N.*N|L.*L"),
        "more than one grouping": (F.size("groupings") > 1)
        | (_shape_matches("G") & _shape_matches("[LU]")),
        "only accounts, categories, months and quarters are ranked": is_ranked
        & ~_shape_matches("[LU]"),
        "a number is neither a period nor a count": _shape_matches("N")
        & ~_shape_matches("[LU]"),
        "unclear whether the highest or the lowest are meant": _shape_matches("[NU]")
        & ~is_ranked,
        "unclear how many are meant": _is_singular()
        & _shape_matches("N")
        & (_count() != 1),
        "performance is only totalled or compared": is_performance
        & _shape_matches("[LUGIY]|M.*M"),
        "a range of periods is only understood for an increase": _shape_matches("[FB]")
        & ~is_increase,
        "months and quarters have no single increase": is_time_grouped & is_increase,
        "months and quarters need one period around them": is_time_grouped
        & _shape_matches("P.*P"),
        "a month has no quarters": groups_month_by_quarter,
        "an increase has one period and one before it": is_increase
        & (_shape_matches("(?<!B)P[&,]P|P.*P.*P") | periods_out_of_order),
    }
    word_error = F.concat(F.lit("unknown word: "), "unknown")
    symbol_error = F.concat(
        F.lit("unknown sign: "),
        F.regexp_substr("question", F.lit(SIGNIFICANT_SYMBOL_PATTERN)),
    )
    return F.coalesce(
        word_error,
        symbol_error,
        *[
            F.when(condition, message)
            for message, condition in error_conditions.items()
        ],
    )


def _parse_period(phrase: Column) -> Column:
    """Parse a period into a struct of its start month index (``first``) and length (``months``)."""
    year = F.regexp_substr(phrase, F.lit("[0-9]{4}")).cast("int")
    year_start_index = F.coalesce(year, F.year("as_of")) * 12
    month_from_name = F.array_position(F.lit(SHORT_MONTHS), F.substring(phrase, 1, 3))
    month_from_digits = F.regexp_substr(phrase, F.lit("(?<= )[0-9]{2}$"))
    month = F.coalesce(month_from_digits.cast("int"), month_from_name.cast("int"))
    quarter = F.regexp_substr(phrase, F.lit("(?<=q)[1-4]")).cast("int")
    is_month = (month > 0) | phrase.endswith("month")
    num_months = F.when(is_month, 1).when(phrase.contains("q"), 3).otherwise(12)
    as_of_index = F.year("as_of") * 12 + F.month("as_of") - 1
    start_index = (
        F.when(phrase.startswith("this"), as_of_index - as_of_index % num_months)
        .when(
            phrase.startswith("last"),
            as_of_index - as_of_index % num_months - num_months,
        )
        .otherwise(year_start_index + F.greatest(month - 1, 3 * quarter - 3, F.lit(0)))
    )
    return F.struct(start_index.alias("first"), num_months.alias("months"))


def _period_label(span: Column) -> Column:
    year, quarter = periods.year_and_quarter(F.floor(span["first"] / 3))
    return (
        F.when(span["months"] == 1, periods.month_index_label(span["first"]))
        .when(span["months"] == 3, periods.quarter_label(year, quarter))
        .otherwise(year.cast("string"))
    )
