"""Plans for account time series, the account hierarchy and fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import hierarchy, matching, series
from tallyhouse.operators.star import Star
from tallyhouse.plans import sql_parts as sql
from tallyhouse.sources.dataset import read_table

_MONTH_LABEL = "printf('%d-%02d', {0} // 12, {0} % 12 + 1)"

# CTEs that resolve parent names into each account's ancestor path.
_ACCOUNT_TREE = """
links AS (
    SELECT child.account_key, min(parent.account_key) AS parent_key
    FROM dim_account child JOIN dim_account parent USING (source_system, account_type)
    WHERE lower(parent.account_name) = lower(child.parent_account_name) GROUP BY ALL),
reach(account_key, above) AS (
    FROM links
    UNION SELECT reach.account_key, parent_key FROM reach JOIN links ON links.account_key = above),
forest AS (
    SELECT account_key, account_name, above IS NOT NULL AS in_loop,
           if(in_loop, NULL, links.parent_key) AS parent_key
    FROM dim_account LEFT JOIN links USING (account_key)
    LEFT JOIN (FROM reach WHERE account_key = above) USING (account_key)),
tree(account_key, parent_key, line, path, in_loop) AS (
    SELECT account_key, parent_key, [account_key], account_name, in_loop
    FROM forest WHERE parent_key IS NULL
    UNION ALL
    SELECT forest.account_key, forest.parent_key, line || [forest.account_key],
           path || ' > ' || account_name, false
    FROM forest JOIN tree ON tree.account_key = forest.parent_key)
"""


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per account, distinguishing missing months from zeros."""
    return series.gap_filled_series(Star.read(spark, data_dir))


GAP_FILLED_SERIES_SQL = f"""
WITH totals AS (
    SELECT account_key, year * 12 + month - 1 AS n, sum(amount) AS amount
    FROM {sql.FACTS_WITH_ACCOUNTS} GROUP BY ALL),
months AS (
    SELECT account_key, unnest(range(min(n), max(n) + 1)) AS n FROM totals GROUP BY account_key)
SELECT account_key, {_MONTH_LABEL.format("n")} AS year_month, amount, amount IS NULL AS is_gap,
       amount - lag(amount) OVER history AS mom_change,
       coalesce(sum(amount) OVER (history ROWS 11 PRECEDING), 0) AS trailing_12_total
FROM months LEFT JOIN totals USING (account_key, n)
WINDOW history AS (PARTITION BY account_key ORDER BY n)
"""


def account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's active date range and the sparsity of its history."""
    return series.account_coverage(Star.read(spark, data_dir))


ACCOUNT_COVERAGE_SQL = f"""
WITH histories AS (
    SELECT account_key, list_sort(list(DISTINCT year * 12 + month - 1)) AS months
    FROM fact_financials GROUP BY account_key)
SELECT account_key, {_MONTH_LABEL.format("months[1]")} AS first_month,
       {_MONTH_LABEL.format("months[-1]")} AS last_month,
       coalesce(len(months), 0)::INT AS active_months,
       coalesce(list_sum(gaps), 0)::INT AS missing_months,
       coalesce(len([gap FOR gap IN gaps IF gap > 0]), 0)::INT AS gap_count,
       coalesce(list_max(gaps), 0)::INT AS longest_gap,
       {sql.percent("missing_months", "missing_months + active_months")} AS sparsity_percent
FROM dim_account
LEFT JOIN (SELECT *, [months[i + 1] - months[i] - 1 FOR i IN range(1, len(months))] AS gaps
           FROM histories) USING (account_key)
"""


def account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account hierarchy from parent names, to any depth, and flag cycles."""
    return hierarchy.account_hierarchy(read_table(spark, data_dir, "dim_account"))


ACCOUNT_HIERARCHY_SQL = f"""
WITH RECURSIVE {_ACCOUNT_TREE}
SELECT account_key, parent_key, line[1] AS root_key, len(line)::INT - 1 AS depth, path, in_loop
FROM tree
"""


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly totals for each account, including all its descendants."""
    return hierarchy.hierarchy_rollup(Star.read(spark, data_dir))


HIERARCHY_ROLLUP_SQL = f"""
WITH RECURSIVE {_ACCOUNT_TREE}
SELECT above AS account_key, year, sum(if(above = below, amount, 0)) AS own_amount,
       sum(amount) AS subtree_amount, count(*) AS subtree_facts
FROM (SELECT account_key AS below, unnest(line) AS above FROM tree)
JOIN fact_financials ON account_key = below GROUP BY above, year
"""


def account_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of account names across sources for consolidated reporting."""
    return matching.group_name_variants(Star.read(spark, data_dir))


ACCOUNT_NAME_GROUPS_SQL = r"""
WITH RECURSIVE names AS (
    SELECT account_key, account_type,
           regexp_replace(lower(account_name), '[^\pL\p{Nd}]', '', 'g') AS plain
    FROM dim_account WHERE plain <> ''),
patterns AS (
    SELECT account_key, account_type,
           unnest([plain[:i] || '*' || plain[i + 1:], plain[:i] || '*' || plain[i + 2:]]) AS pattern
    FROM (SELECT *, unnest(range(length(plain) + 1)) AS i FROM names)),
links AS (
    SELECT DISTINCT one.account_key, other.account_key AS linked
    FROM patterns one JOIN patterns other USING (account_type, pattern)),
reach(account_key, linked) AS (
    SELECT account_key, account_key FROM dim_account
    UNION
    SELECT reach.account_key, links.linked
    FROM reach JOIN links ON links.account_key = reach.linked),
members AS (SELECT account_key, min(linked) AS group_key FROM reach GROUP BY account_key)
SELECT account_key, group_key, arg_min(account_name, account_key) OVER alike AS group_name,
       count(*) OVER alike AS group_size, coalesce(sum(total) OVER alike, 0) AS group_amount
FROM members JOIN dim_account USING (account_key)
LEFT JOIN (SELECT account_key, sum(amount) AS total FROM fact_financials GROUP BY account_key)
USING (account_key)
WINDOW alike AS (PARTITION BY group_key)
"""


def match_account_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Suggest account matches between the two export sources based on name similarity."""
    return matching.match_names(read_table(spark, data_dir, "dim_account"), threshold)


MATCH_ACCOUNT_NAMES_SQL = r"""
WITH names AS (
    SELECT *, trim(regexp_replace(lower(account_name), '[^\pL\p{Nd}]+', ' ', 'g')) AS plain
    FROM dim_account),
grams AS (
    SELECT account_key, account_type, source_system, len(trigrams) AS size, unnest(trigrams) AS gram
    FROM (SELECT *, list_distinct([plain[i:i + 2] FOR i IN range(1, length(plain) - 1)]) AS trigrams
          FROM names))
SELECT one.account_key AS report_account_key, other.account_key AS statement_account_key,
       count(*) / (one.size + other.size - count(*)) AS similarity
FROM grams one JOIN grams other USING (account_type, gram)
WHERE one.source_system = 'quickbooks' AND other.source_system = 'rootfi'
GROUP BY one.account_key, other.account_key, one.size, other.size HAVING similarity >= 0.8
"""
