"""Tests for validating and flattening both export formats, using valid and malformed synthetic data."""

import hashlib
import json
import random
import re
from collections import Counter
from decimal import Decimal

import pytest

from tallyhouse.functions import nested, oversized
from tallyhouse.operators import cleaning, reconciliation
from tallyhouse.sources import column_reports, exports, period_statements
from tallyhouse.sources.documents import read_export_folder, write_export_folder
from tallyhouse.sources.files import StoragePath
from tests.samples import (
    DECEMBER,
    JANUARY,
    REPORT,
    STATEMENT,
    data_row,
    line_item,
    money_column,
    period,
    make_report,
    section,
    make_statement,
)
from tests.support import documents, values

RECORD_COLUMNS = ("account_name", "account_type", "parent_account", "amount")


def parse_statuses(spark, export_format, cases):
    parsed = export_format.parse(documents(spark, *[body for body, _ in cases]))
    return [status for (status,) in values(parsed.orderBy("doc_id"), "status")]


def collect_in_load_order(records, *columns):
    return values(records.orderBy("position", "period_index"), *columns)


def test_validates_report_envelopes(spark):
    valid_json = json.dumps(REPORT)
    cases = [
        (None, "invalid_json"),
        (" ", "invalid_json"),
        (valid_json[:-1], "invalid_json"),
        (valid_json + " x", "invalid_json"),
        (valid_json + "]", "invalid_json"),
        (valid_json + ',"end of document"] junk', "invalid_json"),
        ("[" * 50_000, "invalid_json"),
        ("[" * 50_000 + "]" * 50_000, "missing_data"),
        (f"{valid_json},{valid_json}", "invalid_json"),
        (f"{valid_json}\n{valid_json}", "invalid_json"),
        ('{"data": NaN}', "invalid_json"),
        ("{'data': 1}", "invalid_json"),
        ("null", "missing_data"),
        ([REPORT], "missing_data"),
        ({"Data": {}, "data": None}, "missing_data"),
        ({"data": "Header"}, "missing_header"),
        ({"data": {"Header": {}, "Columns": None}}, "missing_columns"),
        ({"data": {"Header": {}, "Columns": {}}}, "missing_rows"),
        ({"data": {"Header": "", "Columns": 0, "Rows": []}}, "valid"),
        ('{"data": null, ' + valid_json[1:], "valid"),
        (valid_json[:-1] + ', "data": null}', "missing_data"),
        (f"\n {valid_json}\r\n", "valid"),
    ]
    assert parse_statuses(spark, column_reports, cases) == [
        status for _, status in cases
    ]


def test_validates_statement_envelopes(spark):
    cases = [
        ("<html>", "invalid_json"),
        ({"error": "busy"}, "missing_data"),
        ({"data": period()}, "data_not_list"),
        (make_statement(), "empty_data"),
        (make_statement(7, period()), "missing_period"),
        (make_statement({"period_start": "2024-01-01"}), "missing_period"),
        (make_statement(period(None, ""), 7), "valid"),
    ]
    assert parse_statuses(spark, period_statements, cases) == [
        status for _, status in cases
    ]


def test_extracts_report_records(spark):
    records = column_reports.records(documents(spark, REPORT, "{broken"))
    assert collect_in_load_order(records, *RECORD_COLUMNS, "period_start") == [
        ("Widgets", "revenue", None, "1000.00", "2023-12-01"),
        ("Widgets", "revenue", None, "1500", "2024-01-01"),
        ("Widgets", "revenue", None, "2500", None),
        ("Steel", "cogs", None, "400", "2023-12-01"),
        ("Travel", "expense", None, "200", "2024-01-01"),
        ("Misc", "expense", "Travel", "-50", "2024-01-01"),
        ("Suspense", "other", None, "30", "2024-01-01"),
    ]


def test_periods_use_only_money_columns_and_last_metadata_value(spark):
    restated = money_column("Jan", "1999-01-01", "2024-01-31")
    restated["MetaData"].append({"Name": "StartDate", "Value": "soon"})
    restated["MetaData"].append({"Name": "ColKey", "Value": "k"})
    columns = [
        DECEMBER,
        {"ColType": "Text"},
        7,
        restated,
        {"ColType": "Money", "MetaData": {}},
    ]
    reports = documents(
        spark, make_report([data_row("A", "1", "2", "3", "4")], columns, currency=None)
    )
    assert values(column_reports.periods(reports)) == [
        (1, 1, "Dec 2023", "2023-12-01", "2023-12-31", None),
        (1, 2, "Jan", "soon", "2024-01-31", "k"),
        (1, 3, None, None, None, None),
    ]
    cells = values(
        column_reports.records(reports), "period_index", "amount", "currency"
    )
    assert cells == [(1, "1", "USD"), (2, "2", "USD"), (3, "3", "USD")]


def test_report_rows_inherit_through_unnamed_and_malformed_rows(spark):
    child_rows = [
        data_row(" ", "9", below=[data_row("Under blank", "2")]),
        section("OtherIncomeExpenses", [data_row("Under section", "3")]),
        section("expenses", data_row("Under lower case", "4")),
        data_row("Untyped", "9", below=data_row("Kept", "5"))
        | {"type": None, "group": "COGS"},
        data_row(42, "9"),
        {"type": "Data", "ColData": "none", "Rows": {"Row": "none"}},
        {"type": "Data", "ColData": [], "Rows": [data_row("Lost", "9")]},
        None,
    ]
    body = make_report(section("Expenses", data_row("Parent", "1", below=child_rows)))
    assert collect_in_load_order(
        column_reports.records(documents(spark, body)), *RECORD_COLUMNS
    ) == [
        ("Parent", "expense", None, "1"),
        ("Under blank", "expense", "Parent", "2"),
        ("Under section", "revenue", "Parent", "3"),
        ("Under lower case", "expense", "Parent", "4"),
        ("Kept", "expense", "Parent", "5"),
    ]


def test_extracts_statement_records(spark):
    records = period_statements.records(documents(spark, STATEMENT, None))
    actual = values(
        records, *RECORD_COLUMNS, "currency", "source_account_id", "source_record_id"
    )
    assert Counter(actual) == {
        ("Widgets", "revenue", "Goods", "500", "USD", "r1", "11"): 1,
        ("Bonus", "expense", "Payroll", "60", "USD", None, "11"): 1,
        ("BONUS", "expense", "Marketing", "40", "USD", None, "11"): 1,
    }


def test_handles_malformed_statement_items(spark):
    items = [
        line_item(" Padded ", 0, line_item("Child", 1.005)),
        line_item("Text", "n/a"),
        line_item("Empty", ""),
        line_item("Odd list", " 2 ", line_items={"name": "Lost", "value": 9}),
        line_item("Zero", " -0.00 "),
        line_item(5, 9),
        "no item",
    ]
    ignored = [line_item("Other", 9, line_item("Lost", 9))]
    body = make_statement(
        period(revenue=[line_item(" As is ", 0, *items), None], other_income=ignored)
    )
    records = period_statements.records(documents(spark, body))
    columns = ("account_name", "parent_account", "amount", "source_record_id")
    assert collect_in_load_order(records, *columns) == [
        ("Child", "Padded", "1.005", ""),
        ("Text", " As is ", "n/a", ""),
        ("Empty", " As is ", "", ""),
        ("Odd list", " As is ", " 2 ", ""),
    ]


@pytest.mark.parametrize("depth", [450, 600, 1100])
def test_flattens_deeply_nested_trees(spark, depth):
    row = data_row("Level 0", "1")
    item = line_item("Leaf", 1)
    for level in range(1, depth):
        row = data_row(f"Level {level}", "1", below=row if level % 5 else [row])
        item = line_item(f"Level {level}", 1, item)
    report_df = column_reports.records(documents(spark, make_report(row)))
    parents = dict(values(report_df, "account_name", "parent_account"))
    names = [f"Level {level}" for level in range(depth)]
    assert parents == dict(zip(names, [*names[1:], None], strict=True))
    statement_df = period_statements.records(
        documents(spark, make_statement(period(revenue=[item])))
    )
    assert values(statement_df, "account_name", "parent_account") == [
        ("Leaf", "Level 1")
    ]


def beyond_the_parser(text):
    """Add a field that exceeds Spark's number length limit to a JSON object."""
    return f'{text[:-1]}, "checksum": {"7" * 1200}}}' if text.startswith('{"') else text


def test_reads_large_array_from_fragments(spark):
    padding = " " * (oversized.FRAGMENT_CHARACTERS // 50)
    leaves = [line_item(f"Leaf {number}{padding}", number) for number in range(1, 101)]
    one_leaf = [line_item("S", 0, leaves[0])]
    months = [
        period(rootfi_id=f"{number}{padding}", revenue=one_leaf) for number in range(60)
    ]
    body = json.dumps(
        make_statement(period(revenue=[line_item("S", 0, *leaves)]), *months)
    )
    records = period_statements.records(documents(spark, beyond_the_parser(body)))
    assert collect_in_load_order(records, "period_index", "amount") == [
        *[(1, str(number)) for number in range(1, 101)],
        *[(index, "1") for index in range(2, 62)],
    ]


def test_oversized_names_are_not_truncated_in_either_format(spark):
    name = "é" + "n" * 21_000_000 + "z"
    blank = " " * (oversized.LONG_TEXT_CHARACTERS + 1)
    row = data_row(
        f" {name} ", "1", below=data_row(blank, "9", below=data_row("Child", "2"))
    )
    leaves = [
        line_item(name, 1),
        line_item(f" {name} ", 2, line_item("Child", 2)),
        line_item(blank, 9),
    ]
    tables = {
        "quickbooks": documents(spark, make_report(row)),
        "rootfi": documents(
            spark, make_statement(period(revenue=[line_item(None, 0, *leaves)]))
        ),
    }
    records = exports.extract(tables)
    digests = records.selectExpr("md5(account_name)", "md5(parent_account)", "amount")
    name_md5, child_md5 = (
        hashlib.md5(text.encode()).hexdigest() for text in (name, "Child")
    )
    assert Counter(values(digests)) == {
        (name_md5, None, "1"): 2,
        (child_md5, name_md5, "2"): 2,
    }


def test_all_extracted_fields_support_long_strings(spark):
    padding = "0" * oversized.LONG_TEXT_CHARACTERS
    columns = [money_column(f"t{padding}", f"s{padding}", f"e{padding}")]
    body = make_report(
        section(f"{padding}Income", data_row("A", f"{padding}7")),
        columns,
        f"c{padding}",
    )
    reports = documents(spark, beyond_the_parser(json.dumps(body)))
    leaf = line_item("A", f"{padding}7", account_id=f"a{padding}")
    fields = {"currency_id": f"c{padding}", "rootfi_id": f"r{padding}"}
    body = make_statement(
        period(
            f"s{padding}", f"e{padding}", revenue=[line_item("S", 0, leaf)], **fields
        )
    )
    statements = documents(spark, beyond_the_parser(json.dumps(body)))

    records = exports.extract({"quickbooks": reports, "rootfi": statements})
    shared = ("revenue", f"s{padding}", f"e{padding}", f"{padding}7", f"c{padding}")
    columns = ("account_type", "period_start", "period_end", "amount", "currency")
    assert set(values(records, *columns, "source_account_id", "source_record_id")) == {
        (*shared, None, None),
        (*shared, f"a{padding}", f"r{padding}"),
    }
    assert values(column_reports.periods(reports), "title") == [(f"t{padding}",)]


def test_numeric_ids_are_preserved_verbatim(spark):
    ids = [
        "7" * 45,
        "7" * 44 + "8",
        "7" * 1200,
        "7" * 70_000,
        "0",
        "-0",
        "12",
        "1.50",
        "1E+3",
    ]
    ids += ["1" + "0" * 18, "0.0000001", "-12.5", "1." + "0" * 17 + "1"]
    leaf = line_item("A", 1, account_id="ID")
    body = json.dumps(
        make_statement(period(rootfi_id="ID", revenue=[line_item("S", 0, leaf)])),
        indent=1,
    )
    records = period_statements.records(
        documents(spark, *[body.replace('"ID"', n) for n in ids])
    )
    actual = values(records.orderBy("doc_id"), "source_record_id", "source_account_id")
    assert actual == [(raw_id, raw_id) for raw_id in ids]


def test_only_documents_exceeding_parser_limits_are_flagged_oversized(spark):
    valid_json = json.dumps(REPORT)
    extras = [f'"k": {"[" * depth}{"]" * depth}' for depth in (997, 998, 999, 1000)]
    extras += [f'"k": {"1" * n}.{"1" * n}e{"0" * n}' for n in (300, 333, 334, 335)]
    extras += [f'"{"k" * length}": 1' for length in (49_999, 50_001)]
    large_bodies = [f"{valid_json[:-1]}, {extra}}}" for extra in extras]
    parsed = column_reports.parse(
        documents(spark, valid_json, valid_json[:-9], "<html>", None, *large_bodies)
    )
    actual = values(parsed.orderBy("doc_id"), "status", "is_oversized")
    assert actual[:4] == [("valid", False), *[("invalid_json", False)] * 3]
    assert set(actual[4:]) == {("valid", False), ("valid", True)}


def test_oversized_precheck_count_matches_full_parse(spark):
    entries = [f"{'[' * depth}{']' * depth}" for depth in range(996, 1002)]
    entries += ['{"k":' * depth + "1" + "}" * depth for depth in range(996, 1002)]
    entries += [
        f"{prefix}{'1' * n}"
        for prefix in ("", "-", "0.", "1e")
        for n in range(997, 1003)
    ]
    entries += [
        f'{{"{char * n}": 1}}' for char in ("k", "é", r"\n") for n in (50_000, 50_001)
    ]
    entries += ["'quoted'", '"a\ttab"', "1}, {", f'"{"n" * 60_000}"']
    bodies = [f'{{"{key}": {entry}}}' for key in ("k", "value") for entry in entries]
    df = documents(spark, None, "", *bodies)
    shape = period_statements.SHAPE
    oversized_count = nested.parse(df, shape).where("is_oversized").count()
    assert 0 < nested.count_oversized(df, shape) == oversized_count < len(bodies)


@pytest.mark.parametrize("entry", ["0", "1e0", "[" * 990 + "]" * 990], ids=len)
def test_worst_case_json_within_precheck_limit_is_not_oversized(spark, entry):
    entries = [entry] * ((nested.MAX_PRECHECK_BYTES - 1) // (len(entry) + 1))
    parsed = nested.parse(
        documents(spark, f"[{','.join(entries)}]"), period_statements.SHAPE
    )
    assert values(parsed, "is_oversized") == [(False,)]


def test_amounts_are_rounded_from_exact_json_literals(spark):
    amounts = {
        "1234567890123456.78e0": Decimal("1234567890123456.78"),
        "0.004999999999999999999e0": 0,
        "-0.004" + "9" * 40: 0,
        "12.345" + "0" * 1200: Decimal("12.35"),
        "9" * 1200: None,
    }
    body = json.dumps(
        make_statement(
            period(revenue=[line_item("S", 0, line_item('"value": 1e5', "AMOUNT"))])
        )
    )
    bodies = [body.replace('"AMOUNT"', literal) for literal in amounts]
    validated = cleaning.validate_records(
        period_statements.records(documents(spark, *bodies))
    )
    assert values(validated.orderBy("doc_id"), "account_name", "clean_amount") == [
        ('"value": 1e5', amount) for amount in amounts.values()
    ]


def test_flattening_random_trees_preserves_parents_and_amounts(spark):
    rng = random.Random(2)
    parents = {node: rng.randrange(node) for node in range(1, 400)}
    children = {
        node: [c for c, parent in parents.items() if parent == node]
        for node in range(400)
    }

    def build_row(node):
        return data_row(
            f"n{node}", str(node), below=[build_row(child) for child in children[node]]
        )

    def build_item(node):
        return line_item(f"n{node}", node, *map(build_item, children[node]))

    def build_expected(nodes):
        return sorted((f"n{node}", f"n{parents[node]}", str(node)) for node in nodes)

    columns = ("account_name", "parent_account", "amount")
    report_df = column_reports.records(documents(spark, make_report(build_row(0))))
    statement_df = period_statements.records(
        documents(spark, make_statement(period(revenue=[build_item(0)])))
    )
    assert sorted(values(report_df, *columns)) == build_expected(parents)
    assert sorted(values(statement_df, *columns)) == build_expected(
        n for n in parents if not children[n]
    )


def test_cell_outcome_counts_reconcile(spark):
    reports = documents(
        spark, REPORT, make_report([]), make_report([data_row("", "1")]), "{broken"
    )
    statements = documents(spark, STATEMENT, make_statement(period()))
    assert sorted(values(reconciliation.count_cell_outcomes(reports, statements))) == [
        ("quickbooks", 1, 15, 0, 0, 8, 7),
        ("quickbooks", 2, 0, 0, 0, 0, 0),
        ("quickbooks", 3, 1, 0, 1, 0, 0),
        ("rootfi", 1, 6, 1, 1, 1, 3),
        ("rootfi", 2, 0, 0, 0, 0, 0),
    ]


EDGE_CASE_JSON = [
    "null",
    "true",
    "[]",
    "{}",
    "[[1]]",
    "[null]",
    '{"Row": 1}',
    '""',
    '"\\ud800"',
]
EDGE_CASE_JSON += [
    "-0.0",
    "1e999",
    "1e-999",
    "1" + "0" * 37,
    "9" * 60,
    "0." + "0" * 37 + "1",
]
EDGE_CASE_JSON += ['"1e2147483647"', "9" * 36, '"9e35"']


def corrupt_document(document, rng):
    """Serialize the document, replacing random values at any depth with an edge-case JSON value."""

    def visit(value):
        if rng.random() < 0.04:
            return "strange"
        if isinstance(value, dict):
            return {key: visit(entry) for key, entry in value.items()}
        return [visit(entry) for entry in value] if isinstance(value, list) else value

    replacement = rng.choice(EDGE_CASE_JSON)
    return re.sub('"strange"', lambda _: replacement, json.dumps(visit(document)))


def test_corrupt_documents_do_not_fail_jobs(spark):
    rng = random.Random(10)
    tables = {
        source: documents(spark, *[corrupt_document(sample, rng) for _ in range(3000)])
        for source, sample in zip(exports.FORMATS, (REPORT, STATEMENT), strict=True)
    }
    validated = cleaning.validate_records(exports.extract(tables)).collect()
    outcomes = reconciliation.count_cell_outcomes(*tables.values()).collect()
    assert (
        len(outcomes)
        == exports.validate_documents(tables).where("status = 'valid'").count()
    )
    assert Counter((row.source_system, row.doc_id) for row in validated) == {
        (row.source_system, row.doc_id): row.extracted
        for row in outcomes
        if row.extracted
    }
    assert reconciliation.report_total_differences(tables["quickbooks"]).collect()
    assert reconciliation.statement_total_differences(tables["rootfi"]).collect()


@pytest.mark.parametrize(
    ("source", "sample"), [("quickbooks", REPORT), ("rootfi", STATEMENT)]
)
def test_fragmented_parsing_matches_standard_parsing(spark, source, sample):
    rng = random.Random(11)
    bodies = [corrupt_document(sample, rng) for _ in range(500)]

    def collect_results(texts):
        tables = {source: documents(spark, *texts)}
        records = cleaning.validate_records(exports.extract(tables))
        columns = (
            "doc_id",
            "account_name",
            "parent_account",
            "start_day",
            "clean_amount",
        )
        rows = values(exports.validate_documents(tables), "doc_id", "status") + values(
            records, *columns
        )
        return Counter(rows)

    assert collect_results(map(beyond_the_parser, bodies)) == collect_results(bodies)


def test_report_reconciliation_requires_exactly_one_total_column(spark):
    total = money_column("Total")
    rows = [
        data_row("Right", "0.505", "1.02", "0.505"),
        data_row("Wrong", "$1,000", "n/a", "1e20"),
        data_row("Short", "5"),
        data_row("Absurd", "9e35", "1", "9e35"),
    ]
    reports = documents(
        spark,
        make_report(rows, [DECEMBER, total, JANUARY]),
        make_report(rows, [total] * 3),
    )
    assert values(reconciliation.report_total_differences(reports)) == [
        (1, "Wrong", "other", 0, 10**20 + 1000, -(10**20) - 1000),
        (1, "Absurd", "other", 1, None, None),
    ]


def test_statement_subtotals_are_reconciled_against_leaf_items(spark):
    differences = reconciliation.statement_total_differences(
        documents(spark, STATEMENT)
    )
    assert sorted(values(differences.drop("doc_id"))) == [
        (1, "cogs", "1", "Direct", 99, 0, 99),
        (1, "expense", "1", "Payroll", 0, 69, -69),
        (1, "expense", "2", "Marketing", 0, 40, -40),
    ]


def test_export_folder_round_trip(spark, tmp_path):
    folder = tmp_path / "with space"
    folder.mkdir()
    write_export_folder(
        documents(spark, '{"a": "é🎪"}', None), StoragePath(spark, str(folder)).uri
    )
    assert sorted(values(read_export_folder(spark, str(folder)), "doc_id", "body")) == [
        (1, '{"a": "é🎪"}\n'),
        (2, "\n"),
    ]


def test_reads_empty_and_arbitrarily_named_json_files(spark, tmp_path):
    for name, content in {
        "7.json": "",
        "é +1%.json": "{}",
        "007.json": "[]",
        "a.txt": "x",
    }.items():
        (tmp_path / name).write_text(content)
    actual = {
        row["file_name"]: row
        for row in read_export_folder(spark, str(tmp_path)).collect()
    }
    assert {name: row["body"] for name, row in actual.items()} == {
        "7.json": None,
        "é +1%.json": "{}",
        "007.json": "[]",
    }
    assert actual["7.json"]["doc_id"] == 7
    assert len({row["doc_id"] for row in actual.values()}) == 3


def test_files_load_in_numeric_then_lexicographic_order(spark, tmp_path):
    names = ["9", "10", "2024-01", "2024-02", "2024-03", "2024-04"]
    for name in names:
        (tmp_path / f"{name}.json").write_text(
            json.dumps(make_report(data_row(name, "1")))
        )
    records = column_reports.records(read_export_folder(spark, str(tmp_path)))
    assert collect_in_load_order(records, "account_name") == [(name,) for name in names]
