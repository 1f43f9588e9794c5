"""Tests for natural-language queries, using synthetic questions and hand-computed answers."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.operators.star import Star
from tallyhouse.plans import upkeep
from tallyhouse.reports.phrasing import parse_questions
from tallyhouse.reports.questions import answer_questions
from tallyhouse.sources.scratch import Scratch
from tests.plain_answers import reference_answers
from tests.support import make_account, make_fact, frame, make_star, values

AS_OF = date(2024, 7, 1)

ACCOUNTS = [
    make_account(1, "Sales", "revenue", "Revenue"),
    make_account(2, "Rent", category="Facilities & Operations"),
    make_account(3, "Wages", category="Payroll & Compensation"),
    make_account(4, "Fees"),
    make_account(5, "Steel", "cogs", "Materials"),
    make_account(6, "Suspense", "other"),
]
FACTS = [
    *[
        make_fact(1, month, amount)
        for month, amount in (("2023-02", 70), ("2023-11", 10))
    ],
    *[
        make_fact(1, month, amount)
        for month, amount in (("2024-01", 100), ("2024-05", 50))
    ],
    *[
        make_fact(2, month, amount)
        for month, amount in (("2023-01", 35), ("2024-02", 40))
    ],
    *[
        make_fact(key, "2024-06", amount)
        for key, amount in {3: 20, 4: 20, 5: 3, 6: 999, 99: 1}.items()
    ],
    make_fact(1, "2024-01", 5000, source_key=77),
]

# Expected rows per question: measure, category, period, label, position and amount, omitting nulls.
ANSWERS = {
    "What was the total profit in Q1?": ["profit 2024-Q1 60"],
    "What was the total profit in 2024?": ["profit 2024 67"],
    "  GIVE me our  total net profit": ["profit all 112"],
    "What were expenses last quarter?": ["expense 2024-Q2 40"],
    "What was cost of goods sold in June, 2024?": ["cogs 2024-06 3"],
    "In 2024-05, what was revenue?": ["revenue 2024-05 50"],
    "What was revenue in the last quarter of 2023?": ["revenue 2023-Q4 10"],
    "Revenue in the first quarter of last year": ["revenue 2023-Q1 70"],
    "What was revenue in 2019?": ["revenue 2019"],
    "Net income, cost of sales and income": [
        "cogs all 3",
        "profit all 112",
        "revenue all 230",
    ],
    "Show me revenue trends for 2024": ["revenue 2024-01 100", "revenue 2024-05 50"],
    "Show the monthly trend of COGS in 2023": [],
    "Profit in each quarter last year": ["profit 2023-Q1 35", "profit 2023-Q4 10"],
    "Compare COGS for 2023, 2025 and 2024": [
        "cogs 2023 0",
        "cogs 2024 3",
        "cogs 2025 0",
    ],
    "Compare COGS for last year and 2023": ["cogs 2023 0"],
    "What was profit in Q4 2023 compared to Q1?": [
        "profit 2023-Q4 10",
        "profit 2024-Q1 60",
    ],
    "Compare sales in Q1 and Q4 last year": [
        "revenue 2023-Q1 70",
        "revenue 2023-Q4 10",
    ],
    "Compare 2024-Q1 and Q4 2023 revenue": [
        "revenue 2023-Q4 10",
        "revenue 2024-Q1 100",
    ],
    "Compare May and June performance": [
        *[
            "cogs 2024-05 0",
            "cogs 2024-06 3",
            "expense 2024-05 0",
            "expense 2024-06 40",
        ],
        *[
            "other 2024-05 0",
            "other 2024-06 999",
            "revenue 2024-05 50",
            "revenue 2024-06 0",
        ],
    ],
    "Compare April and May performance": ["revenue 2024-04 0", "revenue 2024-05 50"],
    "Which expense category had the highest increase this year?": [
        "expense 2024 Payroll & Compensation 1 20"
    ],
    "What is year-over-year revenue growth?": ["revenue 2024 70"],
    "What was the increase in revenue in 2024-Q1?": ["revenue 2024-Q1 90"],
    "Year-over-year increase in revenue in Q1": ["revenue 2024-Q1 30"],
    "What was the increase in revenue in 2024 compared to 2022?": ["revenue 2024 150"],
    "Increase in revenue Q1 2024 vs Q1 2023": ["revenue 2024-Q1 30"],
    "Revenue growth from November 2023 to May 2024": ["revenue 2024-05 40"],
    "Increase in profit between 2023 and 2024": ["profit 2024 22"],
    "What was the increase in expenses this month?": ["expense 2024-07 -40"],
    "What was the largest expense account in Q2?": ["expense 2024-Q2 Fees 1 20"],
    "List our top expense accounts": ["expense all Rent 1 75", "expense all Fees 2 20"],
    "Top 2000 expense accounts in 2024": [
        "expense 2024 Rent 1 40",
        "expense 2024 Fees 2 20",
        "expense 2024 Wages 3 20",
    ],
    "Top 99999999999 revenue accounts": ["revenue all Sales 1 230"],
    "Which account had the biggest increase?": [
        "cogs 2024 Steel 1 3",
        "expense 2024 Fees 1 20",
        "revenue 2024 Sales 1 70",
    ],
    "What were PAYROLL expenses in 2024?": ["expense Payroll & Compensation 2024 20"],
    "Research and development expenses": ["expense Research & Development all"],
    "Show operations expenses by quarter": [
        "expense Facilities & Operations 2023-Q1 35",
        "expense Facilities & Operations 2024-Q1 40",
    ],
    "Top 5 payroll expense accounts": ["expense Payroll & Compensation all Wages 1 20"],
    "Which month had the highest revenue in 2024?": ["revenue 2024-01 1 100"],
    "Which month had the highest expenses?": ["expense 2024-02 1 40"],
    "Which 3 quarters had the lowest profit?": [
        "profit 2024-Q2 1 7",
        "profit 2023-Q4 2 10",
        "profit 2023-Q1 3 35",
    ],
    "Which quarters had the lowest profit?": ["profit 2024-Q2 1 7"],
    "Which expense accounts were the highest last year?": ["expense 2023 Rent 1 35"],
    "Which expense accounts were the highest 2024-Q1?": ["expense 2024-Q1 Rent 1 40"],
    "Show last year top expense accounts": ["expense 2023 Rent 1 35"],
    "In 2023 top expense accounts": ["expense 2023 Rent 1 35"],
    "Show the 2000 largest revenue accounts": ["revenue all Sales 1 230"],
    "Which two months had the highest revenue?": [
        "revenue 2024-01 1 100",
        "revenue 2023-02 2 70",
    ],
    "What's our revenue in Nov last year?": ["revenue 2023-11 10"],
    "R&D expenses in Q1/2024": ["expense Research & Development 2024-Q1"],
    "What was revnue in Febuary 2023?": ["revenue 2023-02 70"],
}

REFUSALS = {
    None: "nothing to add up",
    "Will it rain?": "unknown word: will",
    "Delete all revenue in 2024": "unknown word: delete",
    "What were spaceship expenses?": "unknown word: spaceship",
    "What was marketing revenue?": "unknown word: marketing",
    "What were travel and office expenses?": "no single category goes by that name",
    "What were sales expenses in 2024?": "unclear what to add up",
    "Revenue in 2023 and expenses in 2024": "unclear what to add up",
    "Revenue last quarter in 2023": "unclear which periods are meant",
    "Revenue 2022-2024": "unclear which periods are meant",
    "Revenue from 2022": "unclear how its parts combine",
    "Revenue from 2022 to 2024": "a range of periods is only understood for an increase",
    "Increase in revenue in 2022 vs 2024": "an increase has one period and one before it",
    "Increase in revenue in 2022 and 2024": "an increase has one period and one before it",
    "What was revenue in Q5 2024?": "unknown word: q5",
    "What was revenue in 2024-13?": "a number is neither a period nor a count",
    "What was the % increase in revenue?": "unknown sign: %",
    "What was revenue in € in 2024?": "unknown sign: €",
    "Top expense accounts > 5000": "unknown sign: >",
    "Revenue - expenses in 2024": "unknown sign: -",
    "Revenue/expenses": "unknown sign: /",
    "Top -3 expense accounts": "unknown sign: -",
    "What was gross profit?": "unknown word: gross",
    "Monthly expenses by category": "more than one grouping",
    "What was the highest profit?": "only accounts, categories, months and quarters are ranked",
    "Revenue for 3 months": "unclear whether the highest or the lowest are meant",
    "The largest 2024 expense account": "unclear how many are meant",
    "Which month had the highest revenue growth?": "months and quarters have no single increase",
    "Quarterly revenue in May": "a month has no quarters",
    "Compar revnue in Febuary": "unknown word: febuary",
    "Revenue and " * 5000: "unclear what to add up",
}


@pytest.fixture(scope="module")
def answers(spark):
    questions = [*ANSWERS, *REFUSALS]
    rows = [(question_id, text, AS_OF) for question_id, text in enumerate(questions)]
    answers_df = answer_questions(
        make_star(spark, ACCOUNTS, FACTS), frame(spark, schemas.QUESTIONS, rows), 2
    )
    by_question = defaultdict(list)
    for row in answers_df.orderBy("measure", "position", "period").collect():
        by_question[questions[row.question_id]].append(row)
    return by_question


@pytest.mark.parametrize("question", ANSWERS)
def test_answers_supported_question(answers, question):
    def format_row(row):
        return " ".join(
            str(value) for value in row[1:-1] if value is not None
        ).removesuffix(".00")

    assert list(map(format_row, answers[question])) == ANSWERS[question]
    assert {row.repairs for row in answers[question]} <= {
        2 if "revnue" in question else 0
    }


@pytest.mark.parametrize("question", REFUSALS, ids=lambda question: str(question)[:50])
def test_rejects_unsupported_or_ambiguous_question(answers, question):
    assert [row[1:-1] for row in answers[question]] == [
        (*[None] * 6, REFUSALS[question])
    ]


def test_rejects_only_unanswerable_dataset_questions(spark, data_root, large_tables):
    data_dir = str(data_root / "sf0.01")
    answers_df = upkeep.answer_question(spark, data_dir)
    keys = values(answers_df, "question_id", "measure", "period", "label")
    assert len(set(keys)) == len(keys)
    questions_df = spark.read.parquet(f"{data_root}/sf0.1/questions.parquet")
    reasons = dict(values(parse_questions(questions_df, 10), "question_id", "reason"))
    assert len(reasons) == questions_df.count()
    assert 0.85 < sum(reason is None for reason in reasons.values()) / len(reasons) < 1
    reason_types = {reason.partition(":")[0] for reason in reasons.values() if reason}
    assert reason_types == {"unknown word", "nothing to add up"}


def test_dataset_answers_match_reference_implementation(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    answers_df = upkeep.answer_question(spark, data_dir)
    actual = [(*row, reason is not None) for *row, reason in values(answers_df)]
    assert Counter(actual) == Counter(reference_answers(data_dir))


def test_empty_star_returns_null_amount(spark):
    questions_df = frame(spark, schemas.QUESTIONS, [(1, "Revenue?", AS_OF)])
    assert values(
        answer_questions(make_star(spark, []), questions_df), "period", "amount"
    ) == [("all", None)]


def test_small_top_n_does_not_materialize_totals_per_request_and_account(
    spark, monkeypatch, any_size
):
    keys = range(1, 201)
    months = [f"2024-{month:02}" for month in range(1, 7)]
    accounts = [make_account(key, f"Cost {key}") for key in keys]
    star = make_star(
        spark,
        accounts,
        [make_fact(key, month, key) for key in keys for month in months],
    )
    questions = [
        *[f"Top 2 expense accounts in {month}" for month in months],
        "Expenses by account",
    ]
    questions_df = frame(
        spark,
        schemas.QUESTIONS,
        [(*id_and_text, AS_OF) for id_and_text in enumerate(questions)],
    )
    original_keep, row_counts = Scratch.keep, []

    def keep_spy(scratch, df):
        materialized_df = original_keep(scratch, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(Scratch, "keep", keep_spy)
    actual = values(
        answer_questions(star, questions_df), "period", "position", "label", "amount"
    )
    top_n_rows = [
        (month, 201 - key, f"Cost {key}", key) for month in months for key in (200, 199)
    ]
    full_ranking_rows = [("all", 201 - key, f"Cost {key}", 6 * key) for key in keys]
    assert sorted(actual) == sorted(top_n_rows + full_ranking_rows)
    assert max(row_counts) == len(actual)


def test_ranking_filters_facts_before_aggregating_by_account(spark, monkeypatch):
    facts = [*FACTS, make_fact(3, "2023-06", 7)]
    questions_df = frame(
        spark, schemas.QUESTIONS, [(1, "Top payroll expense accounts last year", AS_OF)]
    )
    original_booked, account_rows = Star.booked, []

    def booked_spy(star, *columns):
        df = original_booked(star, *columns)
        if "account_name" in columns:
            account_rows.extend(values(df, "account_name", "amount"))
        return df

    monkeypatch.setattr(Star, "booked", booked_spy)
    answers_df = answer_questions(make_star(spark, ACCOUNTS, facts), questions_df)
    assert values(answers_df, "label", "amount") == account_rows == [("Wages", 7)]
