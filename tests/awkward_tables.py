"""Small edge-case input tables with many nulls, ties, duplicates and unusual strings.

All data, including the deliberately malformed lines, is synthetic.
"""

from datetime import date, datetime, timedelta
from random import Random

from feedmetrics.sources.generator import HEADER

REGIONS = [
    *["North"] * 12,
    *["South", "East"] * 4,
    *[
        "north",
        "nORTH east",
        "north  East",
        "Sout",
        "Eest",
        "Wést",
        "ＷEST",
        "İstanbul",
        "ß",
        "7",
    ],
    *[
        "North\u00a0",
        "North\tAnnex",
        "a/b=c%20",
        "NULL",
        "other",
        "__HIVE_DEFAULT_PARTITION__",
    ],
    *[
        "Süd",
        "Su\u0308d",
        "🏬 Mall",
        "\uffee",
        "\ufeffNorth",
        "x\u2028y\u0085",
        "%d %s",
        "r" * 300,
    ],
    "Inner\tTotal Visitors: 1\tStores: 1\tAverage Daily Visitors: 1.00",
]
STORES = [
    *["S1"] * 8,
    *(f"S{number}" for number in range(2, 16)),
    "s1",
    "Ｓ1",
    "🏬",
    "\x7f",
]
EDGE_CASE_NUMBERS = [
    *[
        "",
        "-0",
        "+5",
        "-3",
        "007",
        "0" * 30 + "9",
        "１２",
        "-٣",
        "1٢３",
        "𝟙",
        "²",
        "5.0",
        "1e3",
    ],
    *[
        "+",
        "--5",
        "5 5",
        "\u00a05",
        "5\x7f",
        "5\u2028",
        "0x10",
        "1_000",
        "5L",
        "4294967296",
    ],
    *["9223372036854775808", "-9223372036854775808", "-9223372036854775809"],
]
OPENING_DATES = [
    *[
        "2020-01-15",
        "2024-02-29",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "",
        "2023-02-29",
    ],
    *[
        "0000-01-01",
        "2020-1-5",
        "2020-01-15 ok",
        "２０２０-01-15",
        "2020-01-15\u2028",
        "+020-01-15",
    ],
]
EDGE_CASE_LINES = [
    *[
        "",
        " \t\x00",
        HEADER,
        f"  {HEADER}",
        HEADER.upper(),
        f"\ufeff{HEADER}",
        "store_id",
        ",",
    ],
    *[
        "store_id_7,North,5,1,d",
        ",,,,",
        " , ,-1,1,d",
        "S1,North,5",
        "S1,North,5,1",
        "\u00a0",
    ],
    *['"S,1",North,5,1,d', "S1;North;5;1;d", "\ufeff,North,5,1,d", "S1,\x1f,5,1,d"],
    *[
        "S1|North|-5|1|d",
        "S1\t East\t٣\t1\td",
        'S1,North,"1,725",1,d',
        "S1,North,1.000,1,d",
    ],
]
# The second timestamp falls in New York's daylight saving time gap.
TIMESTAMPS = [datetime(2024, 1, 31, 23, 59, 59, 999999), datetime(2024, 3, 10, 2, 30)]
TIMESTAMPS += [datetime(2024, 2, 1) + timedelta(hours=11 * step) for step in range(12)]
DAYS = [
    date(2024, 1, 24) + timedelta(days=offset)
    for offset in (0, 1, 2, 3, 5, 6, 7, 8, 9, 11, 15)
]
# Never duplicate this record: summing two copies would overflow a 64-bit integer.
LARGE_VALUE_RECORD = (901, "vast", "Vast", 2**62, 2**62, None, DAYS[0], TIMESTAMPS[0])


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    lines = _generate_feed_lines(rng)
    return {
        "feed_lines": lines,
        "line_fixes": _with_duplicates(
            rng, _generate_line_fixes(rng, [row[0] for row in lines])
        ),
        "store_records": [
            *_with_duplicates(rng, _generate_store_records(rng)),
            LARGE_VALUE_RECORD,
        ],
        "store_register": [
            (
                store,
                _random_choice_or_none(rng, REGIONS),
                _random_choice_or_none(rng, DAYS),
                rng.choice(TIMESTAMPS),
            )
            for store in [*sorted(set(STORES))[3:], "silent", " S1"]
        ],
        "region_subtotals": _with_duplicates(rng, _generate_subtotals(rng)),
        "report_lines": _generate_report_lines(rng),
        "region_routes": [
            *[("North", 11), ("South", -3), ("Süd", 5), ("🏬 Mall", 5), ("\uffee", 5)],
            *[(" East", 2), ("Nowhere", 6), ("\ufeffNorth", 7)],
        ],
    }


def _random_choice_or_none(rng: Random, values: list) -> object:
    return None if rng.random() < 0.12 else rng.choice(values)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(all_rows, len(all_rows))


def _random_line(rng: Random) -> str:
    def random_number() -> str:
        is_edge_case = rng.random() < 0.25
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if is_edge_case
            else str(int(rng.lognormvariate(3, 1.5)))
        )

    def random_padding() -> str:
        return rng.choice(["", "", "", "", " ", "\t\x00", "\x1f"])

    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_LINES)
    fields = [rng.choice(STORES), rng.choice(REGIONS), random_number(), random_number()]
    fields += [rng.choice(OPENING_DATES), *rng.choice([[], [], [], [""], ["x", "y"]])]
    return ",".join(random_padding() + field + random_padding() for field in fields)


def _generate_feed_lines(rng: Random) -> list[tuple]:
    files = [[_random_line(rng) for _ in range(rng.randint(3, 70))] for _ in range(35)]
    files += [
        files[0],
        files[0],
        files[1][::-1],
        files[2][:-1],
        [HEADER],
        [HEADER],
        [HEADER],
    ]
    files += [["a", "a", "b"], ["c", "c", "b"], ["a", "b", "a"], ["ab", ""], ["a", "b"]]
    line_ids = iter(rng.sample(range(-(2**61), 2**61), 3000))
    rows = []
    for file_id, lines in zip(rng.sample(range(-50, 2**40), len(files)), files):
        sender = rng.choice(["a", "a", "A", "b ", ""])
        received_at = rng.choice(TIMESTAMPS)
        line_numbers = sorted(rng.sample(range(1, 300_000), len(lines)))
        file_date = rng.choice(DAYS)
        for line_no, line in zip(line_numbers, lines):
            feed_date = _random_choice_or_none(rng, [file_date])
            rows.append(
                (next(line_ids), file_id, line_no, sender, feed_date, received_at, line)
            )
    return rng.sample(rows, len(rows))


def _generate_line_fixes(rng: Random, line_ids: list[int]) -> list[tuple]:
    target_ids = [*line_ids[:200], 1, 2, 3]
    timestamps = TIMESTAMPS[:3]
    return [
        (
            fix_id,
            rng.choice(target_ids),
            rng.choice(timestamps),
            _random_choice_or_none(rng, [_random_line(rng)]),
        )
        for fix_id in range(-5, 400)
    ]


def _generate_store_records(rng: Random) -> list[tuple]:
    rows = [
        (
            record_id,
            _random_choice_or_none(rng, STORES),
            _random_choice_or_none(rng, [*REGIONS[:24], "", " North"]),
            _random_choice_or_none(
                rng,
                [-1, 0, 0, 1, 2, 2, 3, 3, 4, 6, 10, 15, 16, 70_000, 2**40 + record_id],
            ),
            _random_choice_or_none(rng, [-7, 0, 4, 6, 12, 30, 31]),
            _random_choice_or_none(
                rng, [date(1, 1, 1), date(2019, 12, 31), date(2020, 1, 1)]
            ),
            _random_choice_or_none(rng, DAYS),
            rng.choice(TIMESTAMPS),
        )
        for record_id in range(900)
    ]
    rows.append((900, "alone", "Empty", 0, 5, None, DAYS[0], TIMESTAMPS[1]))
    return rows


def _generate_subtotals(rng: Random) -> list[tuple]:
    rows = [
        (
            subtotal_id,
            _random_choice_or_none(rng, [*REGIONS, ""]),
            _random_choice_or_none(rng, [-1, 0, 7, 2**40]),
            _random_choice_or_none(rng, [-1, 0, 1, 8]),
            _random_choice_or_none(rng, DAYS),
            rng.choice(TIMESTAMPS),
        )
        for subtotal_id in range(300)
    ]
    return [*rows, (300, "Zero", 0, 0, None, TIMESTAMPS[0])]


def _generate_report_lines(rng: Random) -> list[tuple]:
    metric_values = [
        *[
            ("7", "8", "0.88"),
            ("1", "8", "0,13"),
            ("1", "8", "0.12"),
            ("0", "0", "0.00"),
        ],
        *[
            ("5", "0", "00.00"),
            ("0010", "04", "002.50"),
            ("9", "3", "3.0"),
            ("-9", "3", "3.00"),
        ],
        *[
            ("٣", "1", "3.00"),
            ("9223372036854775808", "1", "1.00"),
            ("1", "1", "9" * 50 + ".00"),
        ],
        ("9007199254740993", "2", "4503599627370496.50"),
    ]
    rows = []
    for line_id in range(700):
        total, count, average = rng.choice(metric_values)
        line = (
            f"{rng.choice([*REGIONS, '', ' '])}\tTotal Visitors: {total}\tStores: {count}"
            f"\tAverage Daily Visitors: {average}"
        )
        malformed_lines = [
            line + " ",
            line + "\u2028",
            line.replace("\t", " "),
            line.split("\t", 1)[1],
            "",
        ]
        run_id = rng.randrange(24)
        text = rng.choice([line] * 20 + malformed_lines)
        rows.append(
            (
                line_id,
                run_id % 3,
                run_id,
                TIMESTAMPS[run_id % 4],
                rng.randrange(2),
                1,
                text,
            )
        )
    return rng.sample(rows, len(rows))
