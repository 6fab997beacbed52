"""Small synthetic input tables covering edge cases: nulls, ties, duplicates and malformed values."""

import datetime
import random

from tests.support import (
    MOVEMENT_CSV_HEADER,
    day,
    make_line_rows,
    make_movement,
    make_posting,
)

LONG_NAME = "n" * 51
NAMES = [
    None,
    "",
    " ",
    "A",
    "a",
    "B",
    "NA",
    "Ñandú",
    "N\u0303andu\u0301",
    "\uff21",
    "\U0001d400",
]
NAMES += ['x, "y"', "n" * 50 + " "]
DESCRIPTIONS = [
    None,
    "",
    " padded ",
    "two\nlines",
    "back\\slash",
    'ends in \\"',
    "NULL",
    "d" * 101,
]
# Covers a year end, a leap day, a weekend, a multi-month gap, and the start of DST in the test session's time zone.
DATES = [
    "2023-12-29",
    "2023-12-31",
    "2024-01-01",
    "2024-01-02",
    "2024-01-05",
    "2024-01-31",
    "2024-02-29",
    "2024-09-08",
]
AMOUNTS = ["0", "0.01", "0.02", "5", "5", "-5", "10", "9999999999999.99"]
EDGE_CASE_AMOUNTS = [
    "1.005",
    "-1.005",
    " 2e1\n",
    "+.5",
    "7.",
    "1,000",
    "S/ 1",
    "inf",
    "1e13",
    "\u0663",
    "",
    None,
]

RAW_VALUES = {
    "value_date": [
        *DATES,
        *DATES,
        None,
        "",
        "2024-02-30",
        "2024-1-5",
        " 2024-01-05",
        "05/01/2024",
        "0000-01-01",
    ],
    "product_id": [
        "1",
        "2",
        "3",
        "4",
        "5",
        "01",
        "2.0",
        " 3",
        "99",
        "1.5",
        "P1",
        "",
        None,
    ],
    "direction": [
        *["ingreso", "egreso"] * 4,
        " INGRESO\t",
        "\u00a0Egreso",
        "ajuste",
        " ",
        "ingreso     ",
        None,
    ],
    "amount": [*AMOUNTS, *AMOUNTS, *EDGE_CASE_AMOUNTS],
    "currency": [
        *["PEN", "USD"] * 4,
        "pen",
        "\tusd\u2003",
        "EUR",
        "PEN ",
        "soles",
        " ",
        None,
    ],
    "counterparty": [*NAMES, LONG_NAME],
    "description": DESCRIPTIONS,
}

FILES = {
    10: [
        MOVEMENT_CSV_HEADER,
        "1001,2024-01-01,1,ingreso,1.005,PEN,A,",
        '1002,2024-01-02,,"",2e1,"USD","x, ""y""",back\\slash',
    ],
    20: [
        MOVEMENT_CSV_HEADER,
        "01002,2024-01-02,1,egreso,3,PEN,NA,overlaps the file before",
        "1003,2024-01-02,1,egreso,3,PEN,,",
    ],
    30: [
        MOVEMENT_CSV_HEADER,
        "1003,2024-01-02,2,egreso,40,PEN,None,overlaps only a refused file",
    ],
    40: [MOVEMENT_CSV_HEADER],
    50: [
        MOVEMENT_CSV_HEADER,
        "1004,2024-01-02,1,egreso,3,PEN,,",
        " 1004 ,2024-01-03,1,egreso,3,PEN,,repeats an id",
    ],
    60: [MOVEMENT_CSV_HEADER, "3,2024-01-02,1,egreso,3,PEN,,a stored id"],
    70: [
        MOVEMENT_CSV_HEADER,
        "1005,2024-01-02,1,egreso,3,PEN,,",
        "",
        "1006,2024-01-02,1,egreso,3,PEN",
    ],
    80: [
        MOVEMENT_CSV_HEADER,
        '1007,2024-01-02,1,egreso,3,PEN,"unclosed',
        '1008,2024-01-02,1,egreso,3,PEN,st"ray,',
        "1," * 8,
    ],
    90: [
        '"moneda",monto,extra,fecha,monto,tipo_operacion,id_movimiento',
        'usd,7,x,2024-01-05,8,"INGRESO",1009.0',
        " ",
    ],
    100: [
        'id_movimiento,"fecha',
        "1010,2024-01-02,1,egreso,3,PEN,,under a broken header",
    ],
    110: [MOVEMENT_CSV_HEADER, "1011,2024-01-02,99,egreso,3,PEN,,an unknown product"],
    120: [MOVEMENT_CSV_HEADER, f"1012,2024-01-02,1,egreso,3,PEN,{LONG_NAME},"],
    130: [
        MOVEMENT_CSV_HEADER,
        f"1005,2024-01-02,1,egreso,3,PEN,{LONG_NAME[1:]}  ,an id of an invalid file",
    ],
    140: [MOVEMENT_CSV_HEADER, "1013,2024-02-30,1,egreso,3,PEN,,"],
    150: [MOVEMENT_CSV_HEADER, '1014,2024-01-02,1,egreso,"NaN",PEN,,'],
    160: [MOVEMENT_CSV_HEADER, ",2024-01-02,1,egreso,3,PEN,,no id"],
    170: ["", "one field", ""],
}

SELECTIONS = [
    (None, None, None, None),
    ([], [], "2024-01-01", "2024-01-01"),
    (["PEN", "PEN"], ["Repo", "Repo"], "2024-01-02", None),
    (["PEN", "PEN"], ["Repo", "Repo"], "2024-01-02", None),
    ([None], None, None, None),
    (["USD", None, "EUR"], [None, "Overnight", "Retired"], None, "2024-01-31"),
    (None, ["Overnight", ""], "2024-01-05", "2024-12-31"),
    (None, None, "2024-02-01", "2024-01-01"),
]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    choice = random.Random(seed).choice

    def random_fields() -> dict:
        return {
            "value_date": choice(DATES),
            "amount": choice(AMOUNTS),
            "product_id": choice([1, 2, 3, 4, 99, None]),
            "direction": choice(
                ["ingreso", "ingreso", "egreso", "egreso", "Ingreso", None]
            ),
            "currency": choice(["PEN", "PEN", "PEN", "USD", "USD", "EUR", "", None]),
            "counterparty": choice(NAMES),
            "description": choice(DESCRIPTIONS),
        }

    def random_timestamp() -> datetime.datetime:
        time = choice(
            [
                "00:00:00",
                "00:30:00",
                "09:00:00",
                "09:00:00.000001",
                "09:14:59",
                "09:15:00",
                "23:59:59",
            ]
        )
        return datetime.datetime.fromisoformat(f"{choice(DATES)} {time}")

    def random_raw_id() -> str | None:
        number = choice(range(220))
        edge_case_ids = [
            f"{number}.0",
            f"00{number}",
            f" +{number}\t",
            f"M-{number}",
            f"{number}.5",
            None,
        ]
        return choice([str(number)] * 8 + edge_case_ids)

    movements = [
        make_movement(movement_id, **random_fields()) for movement_id in range(1, 200)
    ]
    movements += [
        choice(movements) | {"movement_id": 2**40 + n, "value_date": day(choice(DATES))}
        for n in range(80)
    ]
    feed = [
        make_posting(movement_id, random_timestamp(), **random_fields())
        for movement_id in range(190, 400)
    ]
    feed += [
        {**movement, "posted_at": random_timestamp()} for movement in movements[:20]
    ]
    feed += [choice(feed) for _ in range(60)]
    raw_movements = [
        {
            "ingest_order": order * 7 % 401,
            "received_at": random_timestamp(),
            "movement_id": random_raw_id(),
        }
        | {column: choice(options) for column, options in RAW_VALUES.items()}
        for order in range(400)
    ]
    raw_movements += [
        {"ingest_order": -1 - order, "received_at": random_timestamp()}
        | {
            column: None if value is None else str(value)
            for column, value in movement.items()
        }
        for order, movement in enumerate(movements[:30])
    ]
    raw_products = [
        ("2.0", "Repo II"),
        ("2", "Repo"),
        ("1", "Overnight"),
        ("3", None),
        ("3", "Repo"),
        (None, "No id"),
    ]
    raw_products += [
        ("P1", "Bad id"),
        ("5", "Overnight"),
        ("05", "Again"),
        ("4", LONG_NAME),
        ("6", LONG_NAME[1:] + " "),
    ]
    return {
        "movements": movements,
        "products": [
            {"product_id": product_id, "product_name": name}
            for product_id, name in enumerate(["Overnight", "Repo", "Repo", ""], 1)
        ],
        "raw_movements": raw_movements,
        "raw_products": [
            {"ingest_order": order, "product_id": key, "product_name": name}
            for order, (key, name) in enumerate(raw_products)
        ],
        "movement_lines": [
            {**line, "line_no": 3 * line["line_no"] - 5}
            for line in reversed(make_line_rows(FILES))
        ],
        "movement_feed": feed,
        "dashboard_filters": [
            {
                "filter_id": filter_id,
                "currencies": currencies,
                "product_names": names,
                "start_date": start and day(start),
                "end_date": end and day(end),
            }
            for filter_id, (currencies, names, start, end) in enumerate(SELECTIONS)
        ],
    }
