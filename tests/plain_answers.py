"""Reference implementation that answers common question patterns row by row, without Spark."""

import calendar
import re
from collections import Counter, defaultdict

from tallyhouse.plans.reports import WIDE_LEDGER_SQL
from tests.support import connect_duckdb

MONTHS = [name.lower() for name in calendar.month_name[1:]]
PERIOD = (
    r"(?:\d{4}-q[1-4]|\d{4}-(?:0[1-9]|1[0-2])|\d{4}|(?:this|last) (?:year|quarter|month)"
    rf"|(?:q[1-4]|{'|'.join(MONTHS)})(?: \d{{4}})?)"
)
MEASURE = (
    "(?P<measure>cost of goods sold|cogs|(?:net )?profit|revenue|expenses?|performance)"
)
LINES = f"{MEASURE} (?P<lines>accounts?|category|categories)"
PERIOD_SUFFIX = f"(?: (?:in )?{PERIOD})?"
QUESTION_PATTERNS = [
    (
        "total",
        f"(?:what (?:was|were)|(?:give me our|how much (?:was|were)) total) {MEASURE}{PERIOD_SUFFIX}",
    ),
    ("comparison", f"compare {MEASURE} for {PERIOD}(?:, {PERIOD})? and {PERIOD}"),
    ("comparison", f"compare {PERIOD} and {PERIOD} {MEASURE}"),
    ("comparison", f"what (?:was|were) {MEASURE}{PERIOD_SUFFIX} compared to {PERIOD}"),
    ("trend", f"show me {MEASURE} trends(?: over time|{PERIOD_SUFFIX})"),
    ("trend", f"show the monthly trend of {MEASURE}{PERIOD_SUFFIX}"),
    (
        "ranking",
        rf"(?:list our top|show me the top \d+|what was the largest) {LINES}{PERIOD_SUFFIX}",
    ),
    ("ranking", f"which {LINES} were the highest{PERIOD_SUFFIX}"),
    ("increase", rf"top \d+ {LINES} by increase{PERIOD_SUFFIX}"),
    ("increase", f"which {LINES} had the (?:largest|highest) increase{PERIOD_SUFFIX}"),
    ("increase", f"what was the increase in {MEASURE}{PERIOD_SUFFIX}"),
    ("increase", f"what was the year-over-year increase in {MEASURE}"),
]
SYNONYMS = {"cost of goods sold": "cogs", "net profit": "profit", "expenses": "expense"}
PROFIT_SIGNS = {"revenue": 1, "cogs": -1, "expense": -1}
ALL_TIME = range(12 * 10_000)


def reference_answers(data_dir):
    """Return (question_id, measure, period, label, position, amount, is_refused) rows for a dataset."""
    ledger = defaultdict(list)
    with connect_duckdb(data_dir) as connection:
        select_list = "account_type, 12 * year + month - 1, account_name, account_category, sum(amount)"
        monthly_totals = connection.sql(
            f"SELECT {select_list} FROM ({WIDE_LEDGER_SQL}) GROUP BY ALL"
        )
        for account_type, month, *entry in monthly_totals.fetchall():
            ledger[account_type, month].append(entry)
        questions = connection.sql(
            "SELECT question_id, question, as_of FROM questions"
        ).fetchall()
    return [
        (question_id, *row)
        for question_id, text, as_of in questions
        for row in _answer_question(ledger, text, as_of)
    ]


def _answer_question(ledger, question, as_of):
    text = " ".join((question or "").lower().split()).rstrip("?.")
    matches = (
        (intent, re.fullmatch(pattern, text)) for intent, pattern in QUESTION_PATTERNS
    )
    intent, match = next(
        (candidate for candidate in matches if candidate[1]), (None, None)
    )
    if not match:
        return [(None, None, None, None, None, True)]
    periods = [
        _parse_period(phrase, as_of) for phrase in re.findall(rf"\b{PERIOD}\b", text)
    ]
    periods = set(periods) or {
        _parse_period("this year", as_of) if intent == "increase" else ALL_TIME
    }
    measures = {SYNONYMS.get(match["measure"], match["measure"])}
    if measures == {"performance"}:
        measures = {
            account_type
            for account_type, month in ledger
            if any(month in period for period in periods)
        }
    return [
        (measure, *row, False)
        for measure in measures
        for period in periods
        for row in _answer_rows(ledger, intent, match, measure, period)
    ]


def _answer_rows(ledger, intent, match, measure, period):
    dimension = match.groupdict().get("lines")
    totals = _sum_by_label(ledger, measure, period, dimension or intent)
    if intent == "increase":
        prior_totals = _sum_by_label(
            ledger,
            measure,
            range(period.start - len(period), period.start),
            dimension or intent,
        )
        totals = {
            label: totals[label] - prior_totals[label]
            for label in (totals if dimension else [""])
        }
    if intent == "trend":
        return [(month, None, None, amount) for month, amount in totals.items()]
    if not dimension:
        return [
            (
                _period_label(period),
                None,
                None,
                totals.get("", None if intent == "total" else 0),
            )
        ]
    limit_match = re.search(r"top (\d+)", match[0])
    limit = int(limit_match[1]) if limit_match else 10 if dimension.endswith("s") else 1
    top_labels = sorted(totals, key=lambda label: (-totals[label], label))[:limit]
    return [
        (_period_label(period), label, rank, totals[label])
        for rank, label in enumerate(top_labels, 1)
    ]


def _sum_by_label(ledger, measure, period, group_by):
    signs = PROFIT_SIGNS if measure == "profit" else {measure: 1}
    totals = Counter()
    for (account_type, month), entries in ledger.items():
        if account_type in signs and month in period:
            default_label = (
                _period_label(range(month, month + 1)) if group_by == "trend" else ""
            )
            for name, category, amount in entries:
                label = (
                    name
                    if "account" in group_by
                    else category if "categor" in group_by else default_label
                )
                totals[label] += signs[account_type] * amount
    del totals[None]
    return totals


def _parse_period(phrase, as_of):
    first_word, _, unit = phrase.partition(" ")
    if first_word in ("this", "last"):
        num_months = {"year": 12, "quarter": 3, "month": 1}[unit]
        start = (
            (12 * as_of.year + as_of.month - 1) // num_months - (first_word == "last")
        ) * num_months
        return range(start, start + num_months)
    year = (
        int(year_match[0])
        if (year_match := re.search(r"\d{4}", phrase))
        else as_of.year
    )
    months = range(12 * year, 12 * year + 12)
    if quarter_match := re.search(r"q(\d)", phrase):
        return months[3 * int(quarter_match[1]) - 3 :][:3]
    return months[MONTHS.index(first_word) :][:1] if first_word in MONTHS else months


def _period_label(period):
    year, month = divmod(period.start, 12)
    labels_by_length = {
        1: f"{year}-{month + 1:02}",
        3: f"{year}-Q{month // 3 + 1}",
        12: str(year),
    }
    return labels_by_length.get(len(period), "all")
