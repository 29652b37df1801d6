"""Query tests with hand-computed expected results, covering ties, nulls and boundary conditions.

The malformed lines are synthetic test data.
"""

import re
from datetime import date, datetime, timedelta

import pytest

from feedmetrics.catalog import QUERIES
from tests.support import ARRIVAL_TIME, DAY, assert_same_rows, line, write_tables

LATER_ARRIVAL_TIME = ARRIVAL_TIME + timedelta(hours=1)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(
            QUERIES[query](spark, write_tables(tmp_path, tables)), expected
        )

    return assert_query_result


def make_file_rows(file_id, lines, at=ARRIVAL_TIME, day=DAY, sender="relay", step=1):
    """Build the feed_lines rows for one delivered file. Line IDs start at 100 * file_id."""
    return [
        (100 * file_id + index, file_id, 1 + index * step, sender, day, at, text)
        for index, text in enumerate(lines)
    ]


def january_date(day):
    return day and date(2024, 1, day)


def make_record(record_id, store, region, day, visitors=1, at=ARRIVAL_TIME):
    return record_id, store, region, visitors, None, None, january_date(day), at


def expected_report_line(region, total, count, average):
    return f"{region}\tTotal Visitors: {total}\tStores: {count}\tAverage Daily Visitors: {average}"


def test_extended_route_table(check):
    corrections = {
        "nORTH": "North",
        "Nroth": "North",
        "Sout": "South",
        "Easts": "East",
        "Wets": "West",
    }
    unresolved = ["eWst", "aEst", "Sorth", "Nouth", "Wast", "Est", "Coast", "Central"]
    routes = {"North": 0, "South": 1, "East": 2, "West": 7, "Norh": 5}
    check(
        "extended_route_table",
        [(*route, None) for route in routes.items()]
        + [
            (spelling, routes[canonical], canonical)
            for spelling, canonical in corrections.items()
        ],
        feed_lines=make_file_rows(
            1, [line(region=region) for region in [*corrections, *unresolved, "Norh"]]
        ),
        region_routes=[*routes.items()],
    )


def test_suggested_line_fixes(check):
    lines = [
        "\tNorth\t5\t25\t2020-01-01\tx",
        "S1,North, 8.0 ,25,d",
        "S1\tNorth\t5\t25\t",
        "\tS1;North;5;25;d",
        "S1;North|5;25;d",
        "S1,North,9.0,25,d",
    ]
    check(
        "suggested_line_fixes",
        [
            (-4, 101, ARRIVAL_TIME, "S1,North,8,25,d", "ZERO_DECIMALS"),
            (-5, 102, ARRIVAL_TIME, "S1,North,5,25,", "OTHER_SEPARATOR"),
            (-6, 103, ARRIVAL_TIME, "\tS1,North,5,25,d", "OTHER_SEPARATOR"),
        ],
        feed_lines=make_file_rows(1, lines),
        line_fixes=[(-3, 105, ARRIVAL_TIME, None), (101, 999, LATER_ARRIVAL_TIME, "x")],
    )


def test_quarantine_backlog(check):
    fixes = [
        (1, 100, ARRIVAL_TIME, "still bad"),
        (2, 100, ARRIVAL_TIME, line()),
        (3, 101, LATER_ARRIVAL_TIME, None),
        (4, 102, LATER_ARRIVAL_TIME, " "),
        (5, 103, LATER_ARRIVAL_TIME, "spoils a good line"),
        (6, 200, LATER_ARRIVAL_TIME, "still bad"),
        (7, 200, ARRIVAL_TIME, line()),
        (8, 300, LATER_ARRIVAL_TIME, line()),
    ]
    check(
        "quarantine_backlog",
        [("relay", 5, 1, 2, 1, 1, LATER_ARRIVAL_TIME), ("tidy", 1, 1, 0, 0, 0, None)],
        feed_lines=[
            *make_file_rows(1, ["bad", "bad", "bad", line()]),
            *make_file_rows(2, ["bad", "bad"], LATER_ARRIVAL_TIME),
            *make_file_rows(3, ["bad"], sender="tidy"),
            *make_file_rows(4, [line()], sender="clean"),
        ],
        line_fixes=fixes + fixes[:3],
    )


def test_store_reporting_gaps(check):
    days = [1, 4, 8, 8, 20, None]
    check(
        "store_reporting_gaps",
        [
            ("S1", january_date(5), january_date(7), 3),
            ("S1", january_date(9), january_date(19), 11),
        ],
        store_records=[
            *(
                make_record(record_id, "S1", "North", day)
                for record_id, day in enumerate(days)
            ),
            make_record(10, "S1", "North", 15, visitors=-1),
            make_record(11, "S1", None, 16),
            make_record(12, "S2", "North", 10),
        ],
    )


def test_redundant_files(check):
    a, b, c = (
        line(store, visitors=count)
        for store, count in [("A", 1), ("B", 10), ("C", 100)]
    )
    check(
        "redundant_files",
        [(1, 3, 21), (3, 1, 1), (8, 2, 101)],
        feed_lines=[
            *make_file_rows(1, [b, a, b, "bad"], LATER_ARRIVAL_TIME),
            *make_file_rows(2, [a, b]),
            *make_file_rows(3, [f" {a},extra"]),
            *make_file_rows(4, [a, c], LATER_ARRIVAL_TIME),
            *make_file_rows(5, [a], day=None),
            *make_file_rows(6, [a], LATER_ARRIVAL_TIME, day=None),
            *make_file_rows(7, [a], LATER_ARRIVAL_TIME, day=january_date(1)),
            *make_file_rows(8, [a, c], LATER_ARRIVAL_TIME),
            *make_file_rows(9, ["store_id"]),
        ],
    )


def test_resent_files(check):
    check(
        "resent_files",
        [(1, 2, 2), (3, 2, 2), (8, 7, 1)],
        feed_lines=[
            *make_file_rows(
                1, ["a", "b"], LATER_ARRIVAL_TIME, day=None, sender="other"
            ),
            *make_file_rows(2, ["a", "b"]),
            *make_file_rows(3, ["a", "b"], step=10**6),
            *make_file_rows(4, ["b", "a"]),
            *make_file_rows(5, ["a", "a"]),
            *make_file_rows(6, ["b", "b"]),
            *make_file_rows(7, [""]),
            *make_file_rows(8, [""]),
            *make_file_rows(9, ["a", "b "]),
        ],
    )


def test_report_audit(check):
    lines = [
        (1, 0, expected_report_line("North", 1, 8, "0,13")),
        (1, 0, expected_report_line("Central", 1, 8, "0.12")),
        (1, 1, expected_report_line("North", 5, 0, "5.00")),
        (1, 1, expected_report_line("South", 2**63, 1, "1.00")),
        (1, 1, expected_report_line("South", 5, 0, "0.00")),
        (2, 0, expected_report_line("North", 4, 2, "02.00")),
        (2, 0, expected_report_line("", 4, 2, "2.00")),
    ]
    check(
        "report_audit",
        [
            (1, "WRONG_AVERAGE", 1),
            *(
                (2, error_code, 1)
                for error_code in ("WRONG_AVERAGE", "WRONG_FILE", "REPEATED_REGION")
            ),
            (3, "UNREADABLE", 1),
            (6, "UNREADABLE", 2),
        ],
        report_lines=[
            (line_id, 1, run_id, ARRIVAL_TIME, index, 1, text)
            for line_id, (run_id, index, text) in enumerate(lines)
        ],
    )


def test_report_changes(check):
    lines = [
        (1, 9, ARRIVAL_TIME, expected_report_line("North", 10, 1, "0.00")),
        (1, 9, ARRIVAL_TIME, expected_report_line("North", 99, 9, "0.00")),
        (1, 2, LATER_ARRIVAL_TIME, "North\tcut"),
        (1, 4, LATER_ARRIVAL_TIME, expected_report_line("North", 7, 5, "0.00")),
        (1, 3, LATER_ARRIVAL_TIME, expected_report_line("North", 30, 2, "0.00")),
        (2, 5, LATER_ARRIVAL_TIME, expected_report_line("North", 1, 1, "0.00")),
    ]
    check(
        "report_changes",
        [
            (9, "North", 1, 10, 1, None, None, None),
            (3, "North", 1, 30, 2, 9, 20, 1),
            (4, "North", 1, 7, 5, 3, -23, 3),
            (5, "North", 2, 1, 1, None, None, None),
        ],
        report_lines=[
            (line_id, *run_fields, 0, 1, text)
            for line_id, (*run_fields, text) in enumerate(lines)
        ],
    )


def test_store_region_history(check):
    check(
        "store_region_history",
        [
            ("S1", 1, "North", january_date(1), january_date(9), 2),
            ("S1", 2, "East", january_date(9), january_date(10), 1),
            ("S1", 3, "North", january_date(10), None, 1),
        ],
        store_records=[
            *[make_record(1, "S1", "North", 1)] * 2,
            make_record(2, "S1", "North", 5, at=LATER_ARRIVAL_TIME),
            make_record(3, "S1", "West", 5),
            make_record(4, "S1", "West", 9),
            make_record(5, "S1", "East", 9),
            make_record(6, "S1", "North", 10, visitors=0),
            make_record(7, "S1", "West", 11, visitors=None),
            make_record(8, "S1", "West", None),
        ],
    )


def test_register_mismatches(check):
    registered_regions = {
        "moved": "North",
        "blank": None,
        "silent": "East",
        "only bad": None,
    }
    lines = [line("moved"), *[line("moved", "north")] * 2, line("blank"), line("Moved")]
    check(
        "register_mismatches",
        [
            ("moved", "north", "OTHER_REGION", "North", 2),
            ("blank", "North", "NO_REGION", None, 1),
            ("Moved", "North", "UNLISTED", None, 1),
            ("silent", None, "SILENT", "East", 0),
            ("only bad", None, "SILENT", None, 0),
        ],
        feed_lines=make_file_rows(1, [*lines, line("only bad", visitors=-1)]),
        store_register=[
            (store, region, None, ARRIVAL_TIME)
            for store, region in registered_regions.items()
        ],
    )


def test_deduplicated_region_metrics(check):
    check(
        "deduplicated_region_metrics",
        [("North", 4, 1, 2, 1210, 302.5), ("West", 0, 1, 0, 0, 0.0)],
        feed_lines=[
            *make_file_rows(
                1,
                [line(visitors=1), line(visitors=10), line(visitors="bad")],
                LATER_ARRIVAL_TIME,
            ),
            *make_file_rows(2, [line(region="West"), line("S2", visitors=1000)]),
            *make_file_rows(3, [line(visitors=100)] * 2, day=None),
        ],
    )


def test_delivery_completeness(check):
    on_time_arrival = datetime(2024, 1, 2, 23, 59, 59, 999999)
    late_arrival = datetime(2024, 1, 5)
    missing = (0, 0, None, "MISSING")
    check(
        "delivery_completeness",
        [
            ("a", january_date(1), 2, 3, on_time_arrival, "ON_TIME"),
            *(("a", january_date(day), *missing) for day in (2, 3)),
            *(("b", january_date(day), *missing) for day in (1, 2)),
            ("b", january_date(3), 1, 1, late_arrival, "LATE"),
        ],
        feed_lines=[
            *make_file_rows(1, ["", "x"], on_time_arrival, january_date(1), "a"),
            *make_file_rows(2, ["x"], LATER_ARRIVAL_TIME, january_date(1), "a"),
            *make_file_rows(3, ["x"], late_arrival, january_date(3), "b"),
            *make_file_rows(4, ["x"], day=None, sender="undated"),
        ],
    )


def test_subtotal_rollup(check):
    february = date(2024, 2, 1)
    subtotals = [
        *[(1, "North", 10, 1, january_date(31))] * 2,
        (2, "North", 20, 3, january_date(31)),
        (3, "North", 5, 0, february),
        (4, "North", 5, 1, None),
        (5, "East", 2, 1, None),
        (6, None, 9, 9, february),
        (7, "North", -1, 9, february),
        (8, "North", 9, None, february),
    ]
    check(
        "subtotal_rollup",
        [
            ("DAY", "North", january_date(31), 30, 4, 7.5),
            ("DAY", "North", february, 5, 0, 0.0),
            ("MONTH", "North", january_date(1), 30, 4, 7.5),
            ("MONTH", "North", february, 5, 0, 0.0),
            ("REGION", "North", None, 40, 5, 8.0),
            ("REGION", "East", None, 2, 1, 2.0),
            ("ALL", None, None, 42, 6, 7.0),
        ],
        region_subtotals=[(*subtotal, ARRIVAL_TIME) for subtotal in subtotals],
    )


def test_salted_region_metrics(check):
    check(
        "salted_region_metrics",
        [("North", 20, 4, 5.0, 2, 3, 0.75), ("East", 5, 1, 5.0, 1, 1, 1.0)],
        feed_lines=make_file_rows(
            1, [line("S1")] * 3 + [line("S2"), line("S1", "East")]
        ),
    )


def test_same_store_change(check):
    visits = [
        ("stays", "North", 1, 10),
        ("stays", "North", 7, 10),
        ("stays", "North", 8, 17),
        ("stays", "East", 14, 4),
        ("moves", "North", 2, 100),
        ("moves", "East", 9, 200),
        ("opens", "North", 9, 1000),
        ("closes", "North", 3, 5000),
        ("idle", "North", 3, 0),
        ("idle", "North", 10, 1),
        ("opens", "North", 22, 7),
        ("opens", "North", 29, -1),
        ("opens", "North", None, 9),
    ]
    records = [make_record(record_id, *visit) for record_id, visit in enumerate(visits)]
    check(
        "same_store_change",
        [
            ("North", january_date(8), 5120, 1018, -2, 0, 1000, 100, 5000),
            ("East", january_date(8), 0, 204, 0, 204, 0, 0, 0),
            ("North", january_date(15), 1018, 0, 0, 0, 0, 0, 1018),
            ("East", january_date(15), 204, 0, 0, 0, 0, 0, 204),
            ("North", january_date(22), 0, 7, 0, 0, 7, 0, 0),
        ],
        store_records=records + records[:3],
    )


def test_zero_counts_log_warnings(check, caplog):
    subtotals = [
        (1, "Idle", 0, 0),
        (1, "Idle", 0, 0),
        (2, "North", 3, 0),
        (3, "North", 1, 2),
    ]
    reported_counts = [(1, "Busy", 0), (2, "Shut", 0), (2, "Shut", 4), (2, "Busy", 1)]
    tables = {
        "region_subtotals": [(*subtotal, DAY, ARRIVAL_TIME) for subtotal in subtotals],
        "report_lines": [
            (
                line_id,
                1,
                run_id,
                ARRIVAL_TIME,
                0,
                1,
                expected_report_line(region, 6, count, "0.00"),
            )
            for line_id, (run_id, region, count) in enumerate(reported_counts)
        ],
    }
    expected_warnings = [
        ("SUBTOTALS", "Idle", 1, 1, 0, True),
        ("SUBTOTALS", "North", 1, 2, 2, False),
        ("REPORTS", "Shut", 1, 1, 0, True),
    ]
    for query, expected, expected_logged_regions in [
        ("zero_count_warnings", expected_warnings, {"Idle", "Shut"}),
        (
            "consolidate_reports",
            [("Shut", 6, 0, 1, 0.0), ("Busy", 6, 1, 1, 6.0)],
            {"Shut"},
        ),
        (
            "combined_region_metrics",
            [("Idle", 0, 0, 0.0, 1), ("North", 4, 2, 2.0, 1)],
            {"Idle"},
        ),
    ]:
        caplog.clear()
        check(query, expected, **tables)
        assert set(re.findall(r"'(\w+)'", caplog.text)) == expected_logged_regions
