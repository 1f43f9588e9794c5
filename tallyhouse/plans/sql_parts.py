"""DuckDB SQL fragments shared by the plans' ``NAME_SQL`` statements."""

FACTS_WITH_ACCOUNTS = "fact_financials JOIN dim_account USING (account_key)"

FACTS_WITH_DIMENSIONS = f"""(
    SELECT * FROM {FACTS_WITH_ACCOUNTS}
    WHERE source_key IN (SELECT source_key FROM dim_source)
      AND period_start_key IN (SELECT date_key FROM dim_date)
      AND period_end_key IN (SELECT date_key FROM dim_date))"""

YEAR_MONTH = "printf('%d-%02d', year, month)"


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x85\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def number(expr: str, sql_type: str) -> str:
    """Return SQL that trims and casts a decimal string, or null if invalid or out of range."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return (
        f"CASE WHEN regexp_full_match({strip(expr)}, '{pattern}') "
        f"THEN TRY_CAST({strip(expr)} AS {sql_type}) END"
    )


def day(expr: str) -> str:
    """Return SQL that parses the date before any ``T`` separator, or null if invalid."""
    date_part = rf"regexp_extract({expr}, '^(\d{{4}}-\d\d?-\d\d?)(T|$)', 1)"
    return f"CASE WHEN {expr} NOT LIKE '0000%' THEN TRY_CAST({date_part} AS DATE) END"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage, computed in integer cents.

    The result is rounded half away from zero to two decimal places.
    """
    num, denom = (f"(({expr}) * 100)::HUGEINT" for expr in (numerator, denominator))
    basis_points = f"(abs({num}) * 20000 + abs({denom})) // nullif(abs({denom}) * 2, 0)"
    return f"(sign({num}) * sign({denom}) * ({basis_points}))::DOUBLE / 100"


def sum_account_types(*account_types: str) -> str:
    """Return SQL that sums amounts for the given account types, defaulting to 0."""
    in_list = ", ".join(f"'{name}'" for name in account_types)
    return f"coalesce(sum(amount) FILTER (account_type IN ({in_list})), 0)"


def first_matching_rule(expr: str) -> str:
    """Return a subquery for the ID of the first category rule whose keyword occurs in ``expr``."""
    contains_keyword = f"contains(lower({expr}), lower(keyword))"
    return f"(SELECT min(rule_id) FROM category_rules WHERE {contains_keyword})"


def categorized(relation: str, parent_col: str) -> str:
    """Return a subquery that adds new_category, matched_on and winning_rule to a relation."""
    return f"""(
    SELECT matched.*,
           CASE account_type WHEN 'revenue' THEN 'Revenue' WHEN 'cogs' THEN 'Cost of Goods Sold'
                ELSE coalesce(rules.category, 'Other Expenses') END AS new_category,
           CASE WHEN account_type IN ('revenue', 'cogs') THEN 'type'
                WHEN by_name IS NOT NULL THEN 'name'
                WHEN by_parent IS NOT NULL THEN 'parent' ELSE 'default' END AS matched_on,
           CASE WHEN matched_on <> 'type' THEN rules.rule_id END AS winning_rule
    FROM (SELECT *, {first_matching_rule("account_name")} AS by_name,
                 {first_matching_rule(f"account_name || ' ' || coalesce({parent_col}, '')")} AS by_parent
          FROM {relation}) matched
    LEFT JOIN category_rules rules ON rules.rule_id = coalesce(by_name, by_parent))"""


def validation_sql(relation: str = "raw_records") -> str:
    """Return a subquery that adds parsed columns and an error_type to raw records."""
    return f"""(
    SELECT *, {strip("coalesce(account_name, '')")} AS clean_name,
           {day("period_start")} AS start_day, {day("period_end")} AS end_day,
           {number("coalesce(amount, '0')", "DECIMAL(20,2)")} AS cents,
           left(sha256(lower(coalesce(source_system, 'unknown') || ':'
               || coalesce(account_type, 'other') || ':' || clean_name)), 16) AS account_id,
           CASE WHEN start_day IS NULL OR end_day IS NULL THEN 'invalid_dates'
                WHEN cents IS NULL THEN 'invalid_amount'
                WHEN length(clean_name) > 500 OR length(parent_account) > 500
                  OR length(account_type) > 100 OR length(source_system) > 50
                  OR length(currency) > 10 OR length(source_account_id) > 255
                  OR length(source_record_id) > 255 THEN 'too_long' END AS error_type
    FROM {relation})"""


def accepted(relation: str = "raw_records") -> str:
    """Return a subquery that selects and cleans the raw records that pass validation."""
    return f"""(
    SELECT * REPLACE (clean_name AS account_name, start_day AS period_start, end_day AS period_end,
                      cents AS amount, coalesce(account_type, 'other') AS account_type,
                      coalesce(source_system, 'unknown') AS source_system,
                      coalesce(currency, 'USD') AS currency)
    FROM {validation_sql(relation)} WHERE error_type IS NULL)"""


def normalization_sql(relation: str = "raw_records") -> str:
    """Return a subquery that adds account_category to the ``accepted`` rows."""
    categorized_sql = categorized(accepted(relation), "parent_account")
    return f"(SELECT *, new_category AS account_category FROM {categorized_sql})"
