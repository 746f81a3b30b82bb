"""Generate edge-case extract tables with ties, duplicates, skewed keys, nulls and extreme values.

All names and malformed CSV lines here are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from stratamart.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from stratamart.sources.extracts import UPDATE_TABLES, LINE_ARCHIVE

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

CUSTOMER_IDS = [*range(1, 40), 1000, 1000, -5, 0, 2**40, 2**63 - 1]
CUSTOMER_NUMBERS = [f"CN{n}" for n in range(30)] + [
    "cn1",
    "CN2 ",
    " CN3",
    "",
    "  ",
    "CNÖ",
    "cnö",
]
NAMES = [
    "Ana",
    "ana ",
    " Ane",
    "Anna",
    "An",
    "Änä",
    "\tAna",
    "Ana ",
    "",
    " ",
    "\U0001d49cna",
    "Ａna",
]
PRODUCT_NUMBERS = [f"P-{n}" for n in range(9)] + ["p-1", "P-2 ", " P-3", ""]
DATES = [
    date(2020, 2, 29),
    date(2021, 3, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 2),
]
BIRTH_DATES = [date(1900, 1, 1)] * 6 + [
    date(1923, 12, 31),
    date(1924, 1, 1),
    date(1992, 2, 29),
    date(1500, 1, 1),
    *DATES,
]
START_TIMESTAMPS = [
    datetime(2021, 1, 1),
    datetime(2021, 1, 1, 12),
    datetime(2022, 3, 1),
    datetime(2023, 6, 1, 23, 59, 59),
]
INT_DATES = [
    *(
        year * 10000 + month_day
        for year in (2021, 2022, 2023, 2024)
        for month_day in (101, 107, 130, 131, 228, 301, 701, 1231)
    ),
    *(
        20240229,
        20230229,
        19000229,
        20231301,
        20230100,
        18991231,
        20500101,
        20500102,
        20250101,
        10000101,
        99991231,
    ),
    *(0, -1, -1234567, 5489, 202301011, INT_MIN, INT_MAX),
]

COLUMN_VALUES: dict[Feed, list[list]] = {
    CUSTOMERS: [
        CUSTOMER_IDS,
        CUSTOMER_NUMBERS,
        NAMES,
        ["Berg", "Berg", "berg ", "Borg", ""],
        ["S", "M", "s", "M ", " S", "Single", ""],
        ["M", "F", "f ", " F", "Male", "X"],
        DATES,
    ],
    PRODUCTS: [
        list(range(40)),
        [
            f"{category}-{number}"
            for category in ("AA-BB", "aa-bb", "CC-DD", "ZZ-ZZ")
            for number in PRODUCT_NUMBERS
        ]
        + ["AA"],
        ["Tent", " Tent", "Tent ", " ", "", "Boot\t"],
        [0, 5, 7, -3, 1000],
        ["M ", "r", " S", "T", "X", ""],
        START_TIMESTAMPS,
        START_TIMESTAMPS,
    ],
    SALES: [
        [f"OR{n}" for n in range(45)] + ["or1", "OR1 ", ""],
        [*PRODUCT_NUMBERS, "P-0", "P-0", "P-1", "UNKNOWN"],
        [*CUSTOMER_IDS, *[1000] * 20, *range(50, 58)],
        INT_DATES,
        INT_DATES,
        INT_DATES,
        [10, 20, 30, 7, -7, 0, INT_MIN, INT_MAX],
        [1, 1, 2, 2, 3, 0, -1, 55555],
        [10, 10, 10, 11, 30, 31, 3, 0, -10, INT_MIN, INT_MAX],
    ],
    DEMOGRAPHICS: [
        [
            prefix + number
            for prefix in ("", "NAS", "nas")
            for number in CUSTOMER_NUMBERS
        ]
        + ["NASNASCN1", " NASCN1"],
        BIRTH_DATES,
        ["M", " male ", "FEMALE", "f", "", "\tM", "U"],
    ],
    LOCATIONS: [
        [number.replace("N", "N-") for number in CUSTOMER_NUMBERS]
        + ["C-N-1", "CN–2", "-"],
        [
            "us",
            " United States",
            "DE",
            "france ",
            "CANADA",
            "United Kingdom",
            "UK",
            "Australia",
            " ",
        ],
    ],
    CATEGORIES: [
        ["AA_BB", "aa_bb ", "CC_DD", " CC_DD", "EE_FF"],
        ["Shelter", " SHELTER", "Footwear "],
        ["Tents", " tents", "Boots", " "],
        ["Yes", "yes ", " No", "NO", "Yearly"],
    ],
}
ROW_COUNTS = {
    CUSTOMERS: 120,
    PRODUCTS: 70,
    SALES: 700,
    DEMOGRAPHICS: 50,
    LOCATIONS: 35,
    CATEGORIES: 7,
}

EDGE_CASE_LINES = {
    CUSTOMERS: [
        "9223372036854775807,K,,,,,2024-02-29",
        '-000000000000000000000012,K,"A,B",S,0001-01-01',
        "9223372036854775808,K,,,,,",
        "+1,K,,,,,",
        "1,K,,,,,2023-02-29",
        "1,K,,,,,2023-1-01",
        "1,K,,,,,0000-01-01",
        "1,K,,,,,2023-01-01\r",
        "1,K,,,,,2023-01-01 00:00:00",
    ],
    PRODUCTS: [
        "1,AA-BB-P-1,N,-2147483648,M,2023-01-31 23:59:59,2023-01-30",
        "1,K,N,2147483648,M,,",
        "1,K,N,1.0,M,,",
        "1,K,N,1,M,2023-01-01 24:00:00,",
        "1,K,N,1,M,,2023-01-01T00:00:00",
    ],
    SALES: [
        ",,,,,,,,",
        "O,P, 1,,,,,,",
        "O,P,١,,,,,,",
        "O,P,-,x,,,,,",
        "O,P,1,,,,,,,",
        "x" * 5000 + ",P,z,,,,,,",
    ],
    DEMOGRAPHICS: [
        " ",
        "\t",
        "#CN1,,M",
        '"CN1",,"',
        "CN1,9999-12-31,a\rb",
        "\0CN1,,\0",
    ],
    LOCATIONS: [
        "CID,COUNTRY",
        "\U0001d49c" * 50 + ",US",
        "\U0001d49c" * 51 + ",US",
        "﻿CN1,\\",
        "CN1",
        " , ",
    ],
    CATEGORIES: ['A,"B,C",D,E'],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {feed.name: _generate_rows(rng, feed, ROW_COUNTS[feed]) for feed in FEEDS}
    for feed, table_name in UPDATE_TABLES.items():
        updates = _generate_rows(rng, feed, ROW_COUNTS[feed] // 4)
        if feed is CUSTOMERS:
            updates += [(rng.randrange(50, 56), *row[1:]) for row in updates[:20]]
        tables[table_name] = [
            (*row, rng.choice([0, 2, 7]), _generate_arrival_time(rng))
            for row in updates
        ]
    tables[LINE_ARCHIVE] = _generate_archive(rng)
    return tables


def _generate_rows(rng: random.Random, feed: Feed, count: int) -> list[tuple]:
    rows = [
        tuple(
            None if rng.random() < 0.08 else rng.choice(values)
            for values in COLUMN_VALUES[feed]
        )
        for _ in range(count)
    ]
    rows += [*rng.choices(rows, k=count // 6), (None,) * len(feed.columns)]
    rng.shuffle(rows)
    return rows


def _generate_arrival_time(rng: random.Random) -> datetime:
    return datetime(2025, 1, 1) + timedelta(
        days=7 * rng.randrange(5), seconds=rng.choice([0, 0, 1, -1])
    )


def _generate_archive(rng: random.Random) -> list[tuple]:
    """Generate CSV lines per feed: files with a valid, reordered, empty or missing header, and a header-only file."""
    archive = [(1, "other_feed", 1, "a,b"), (1, "other_feed", 2, "bad")]
    for feed in FEEDS:
        columns = list(feed.columns)
        headers = {
            1: "﻿" + " ,".join(columns).upper() + "\r",
            2: ",".join(reversed(columns)),
            3: "",
            2**40: columns[0],
        }
        archive += [
            (file_id, feed.name, 1, header) for file_id, header in headers.items()
        ]
        rows = _generate_rows(rng, feed, ROW_COUNTS[feed] // 2)
        lines = [
            ",".join("" if value is None else str(value) for value in row)
            for row in rows
        ]
        for line_no, line in enumerate(
            [*lines, "", "", *EDGE_CASE_LINES[feed]], start=2
        ):
            archive.append(
                (
                    rng.choice([1, 2, 3, -4]),
                    feed.name,
                    line_no,
                    line + rng.choice(["", "\r"]),
                )
            )
    rng.shuffle(archive)
    return archive
