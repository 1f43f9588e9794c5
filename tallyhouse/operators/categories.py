"""Standard account categories, and the ordered keyword rules that assign them."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import with_columns_once
from tallyhouse.functions import money
from tallyhouse.sources.dataset import literal_table

FALLBACK_CATEGORY = "Other Expenses"

# Account types that map directly to a category, regardless of keyword rules.
CATEGORY_OF_TYPE = {"revenue": "Revenue", "cogs": "Cost of Goods Sold"}

# Default keywords for each standard category, in order of precedence.
DEFAULT_KEYWORDS = {
    "Revenue": ("income", "revenue", "sales", "service_division"),
    "Cost of Goods Sold": (
        "cogs",
        "cost of goods",
        "freight",
        "material cost",
        "material_cost",
        "shipping",
    ),
    "Payroll & Compensation": (
        "alc",
        "compensation",
        "contribution to fund",
        "employee",
        "gratuity",
        "hiring",
        "incentive",
        "labor expense",
        "labor_expense",
        "payroll",
        "salaries",
        "salary",
        "vacation payout",
        "wages",
    ),
    "Marketing & Advertising": (
        "advertisement",
        "advertising",
        "marketing",
        "promotion",
    ),
    "Technology & IT": (
        "application service",
        "cloud",
        "computer",
        "hosting",
        "internet",
        "it",
        "network",
        "saas",
        "secured storage",
        "software",
        "technology",
    ),
    "Professional Services": (
        "accounting",
        "consultant",
        "consulting",
        "fts",
        "legal",
        "license",
        "licensing",
        "payment to reviewers",
        "processing fee",
        "professional",
    ),
    "Travel & Entertainment": (
        "accommodation",
        "entertainment",
        "flight",
        "hotel",
        "meal",
        "transportation",
        "travel",
        "trip",
    ),
    "Facilities & Operations": (
        "building",
        "cleaning",
        "lease",
        "leasing",
        "maintenance",
        "operations",
        "rent",
        "workplace equipment",
    ),
    "Office & Administrative": (
        "admin",
        "communication",
        "correspondence",
        "equipment",
        "import duty",
        "insurance",
        "membership",
        "office",
        "stationery",
        "supplies",
        "telephone",
    ),
    "Research & Development": ("development", "innovation", "r&d", "rd_", "research"),
    "Depreciation & Amortization": ("amortization", "depreciation"),
    "Taxes & Fees": ("bank", "duty", "fee for", "tax"),
}

STANDARD_CATEGORIES = (*DEFAULT_KEYWORDS, FALLBACK_CATEGORY)

# Rules are supplied by the caller and embedded in the query plan, so their number is capped.
MAX_RULES = 100_000

MATCH_SCHEMA = "struct<account_category: string, matched_on: string, rule_id: bigint>"


def _typed_literal(value: object, sql_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), sql_type)


class Rule(NamedTuple):
    """A case-insensitive substring match that assigns a category. Lower ids take precedence."""

    rule_id: int
    category: str
    keyword: str


class CategoryRules:
    """An ordered set of keyword rules."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = sorted(rules)

    @classmethod
    def from_keywords(cls, keywords: Mapping[str, Iterable[str]]) -> CategoryRules:
        """Build rules from a category-to-keywords mapping, preserving its order."""
        pairs = [
            (category, word) for category, words in keywords.items() for word in words
        ]
        return cls(Rule(rule_id, *pair) for rule_id, pair in enumerate(pairs, 1))

    @classmethod
    def from_table(cls, table: DataFrame) -> CategoryRules:
        """Load rules from a table whose columns match the fields of ``Rule``."""
        rows = table.select(*Rule._fields).take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise ValueError(f"a rule set may hold at most {MAX_RULES:,} rules")
        return cls(Rule(*row) for row in rows)

    def first_match(self, lowercase_col: str, matched_on: str) -> Column:
        """Return a ``MATCH_SCHEMA`` struct for the first rule matching a lowercase column, or null.

        The rules are embedded in the plan as two array literals. One branch per rule would quickly
        make the generated code too large for the JVM to compile.
        """
        matches = [
            {
                "account_category": rule.category,
                "matched_on": matched_on,
                "rule_id": rule.rule_id,
            }
            for rule in self.rules
        ]
        keywords = _typed_literal(
            [rule.keyword.lower() for rule in self.rules], "array<string>"
        )
        match_flags = F.transform(
            keywords, lambda keyword: F.contains(lowercase_col, keyword)
        )
        first_index = F.array_position(match_flags, True).cast("int") - 1
        return F.get(_typed_literal(matches, f"array<{MATCH_SCHEMA}>"), first_index)


DEFAULT_RULES = CategoryRules.from_keywords(DEFAULT_KEYWORDS)


def categorize(
    accounts: DataFrame,
    rules: CategoryRules = DEFAULT_RULES,
    parent: str = "parent_account_name",
) -> DataFrame:
    """Set ``account_category``, and add ``matched_on`` and ``rule_id`` to explain the match.

    Revenue and cost of goods accounts are categorised by type. Other accounts are matched on their
    name first, then on their name plus the parent's. Unmatched accounts get the fallback category.
    """

    def literal_match(category: str, matched_on: str) -> Column:
        return _typed_literal(
            {"account_category": category, "matched_on": matched_on}, MATCH_SCHEMA
        )

    type_matches = [
        F.when(F.col("account_type") == account_type, literal_match(category, "type"))
        for account_type, category in CATEGORY_OF_TYPE.items()
    ]
    match = F.coalesce(
        *type_matches,
        rules.first_match("_name", "name"),
        rules.first_match("_both", "parent"),
        literal_match(FALLBACK_CATEGORY, "default"),
    )
    name_with_parent = F.expr(f"lower(account_name || ' ' || coalesce({parent}, ''))")
    lowercased = with_columns_once(
        accounts, _name=F.lower("account_name"), _both=name_with_parent
    )
    matched = lowercased.drop("account_category").select("*", F.inline(F.array(match)))
    return matched.drop("_name", "_both")


def count_accounts_by_category(accounts: DataFrame) -> DataFrame:
    """Count accounts per category, including null, non-standard and unused standard categories."""
    zero_counts = literal_table(
        accounts.sparkSession,
        {"account_category": "string", "count": "bigint"},
        [(category, 0) for category in STANDARD_CATEGORIES],
    )
    is_standard = F.col("account_category").isin(*STANDARD_CATEGORIES).eqNullSafe(True)
    return (
        accounts.select("account_category", F.lit(1).alias("count"))
        .unionByName(zero_counts)
        .groupBy("account_category", is_standard.alias("is_standard"))
        .agg(F.sum("count").alias("account_count"))
    )


def get_latest_decisions(reviews: DataFrame) -> DataFrame:
    """Return each account's latest non-null reviewed category as ``label``, with its timestamp."""
    decision = F.struct(F.col("category").alias("label"), "reviewed_at")
    latest = F.max_by(decision, F.struct("reviewed_at", "review_id")).alias("latest")
    decisions = reviews.dropna(subset="category").groupBy("account_key").agg(latest)
    return decisions.select("account_key", "latest.*")


def rule_usage(
    accounts: DataFrame, rule_table: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count the accounts each rule categorises, and how often accountants chose the same category.

    This exposes rules that never match and short keywords that match inside other words.
    """
    matched = categorize(accounts, CategoryRules.from_table(rule_table)).dropna(
        subset="rule_id"
    )
    counts = (
        matched.join(get_latest_decisions(reviews), "account_key", "left")
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("account_count"),
            F.count("label").alias("reviewed_count"),
            F.count_if(F.col("label") == F.col("account_category")).alias(
                "agreed_count"
            ),
        )
    )
    usage = rule_table.join(counts, "rule_id", "left").fillna(0)
    return usage.withColumn(
        "agreed_percent", money.percent("agreed_count", "reviewed_count")
    )
