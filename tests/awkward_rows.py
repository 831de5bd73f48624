"""Edge-case and boundary-value rows for each table. All rows, including the corrupted ones, are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from math import inf, nan

from tests.support import HEADER, fact, sheet_line, staged_fact, text_line

FIRST = 9_000_000_000
LONG_TEXT = "lorem ipsum dolor " * 12
EMOJI = "\N{TEACUP WITHOUT HANDLE}"

TEXT_CELLS = {
    "invoice_no": [
        None,
        " ",
        "NULL",
        " NULL",
        "x" * 20,
        "x" * 21,
        f"\t{EMOJI * 20}\xa0",
    ],
    "stock_code": [
        None,
        "\N{IDEOGRAPHIC SPACE}",
        " p1\n",
        "straße",
        "ß" * 11,
        "né",
        "nan",
        "~a~",
    ],
    "description": [
        None,
        " ",
        'say "hi",\r\nbye\\',
        LONG_TEXT,
        "\x00",
        "\N{ZERO WIDTH SPACE}a",
    ],
    "customer_id": [None, "", " ", " nAn ", "guest_user", "c1", "2000123.0", "x" * 21],
    "country": [None, " ", "NA", "NORLAND", "x" * 100, "x" * 101],
}
TEXT_EXPORT_CELLS = TEXT_CELLS | {
    "quantity": [
        *(
            None,
            "",
            " ",
            "N/A",
            "6.0",
            "1e2",
            "+3",
            " 7\xa0",
            "5.",
            ".5",
            "-2.5",
            "0",
            "-0",
            "1,200",
            "5d",
            "0x10",
        ),
        *(
            "inf",
            "\N{ARABIC-INDIC DIGIT THREE}",
            "2147483647",
            "2147483648",
            "-2147483648",
            "1e999",
            "1e-999",
            "1\n2",
        ),
    ],
    "unit_price": [
        *(
            None,
            " ",
            "NaN",
            " NaN",
            "Infinity",
            "0",
            "-1",
            "3,75",
            "1f",
            ".",
            "0.001",
            "0.5025",
            "1.005",
            "2.675",
        ),
        *("49999999.997", "49999999.9975", "99999999.995", "1e999", "1e-320"),
    ],
    "invoice_date": [
        *(
            None,
            " ",
            "soon",
            "2/29/2024 0:00",
            "2/29/2023 0:00",
            "13/1/2024 8:26",
            "4/31/2024 1:00",
            "1/1/24 1:00",
        ),
        *(
            "01/02/2024 23:59",
            "1/2/2024 24:00",
            "1/2/2024 3:60",
            "1/2/2024 3:4",
            "1/2/2024 3:04:05",
            "3/10/2024 2:30",
        ),
        *(
            "2024-01-02 03:04:05\t",
            "2024-01-02T03:04:05",
            "2024-1-2 03:04:05",
            "2024-01-02",
            "2024-01-02 23:59:60",
        ),
    ],
}
WORKBOOK_CELLS = TEXT_CELLS | {
    "quantity": [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -0.0,
        2.5,
        -2.5,
        -1.0,
        -3.0,
        2.0**31 - 1,
        2.0**31,
        1e300,
    ],
    "unit_price": [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -1.0,
        0.001,
        0.5025,
        49999999.997,
        49999999.9975,
    ],
    "invoice_date": [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 31, 23, 59, 59, 999999),
    ],
}

CSV_RECORD = "1,p1,Mug,2,3/4/2024 5:06,1.50,c1,Norland"
CSV_TEXTS = [
    "",
    "\n\r\n",
    HEADER,
    f"\N{ZERO WIDTH NO-BREAK SPACE}\r\n\n{HEADER}\r\n\r\n{CSV_RECORD}\r\n\n\n{CSV_RECORD}",
    f'{HEADER}\n1,"p,2","a ""b""\r\n\n,c",2,3/4/2024 5:06,"1.50","NA",""\n"",,,,,,,\n \n1,p1\n{CSV_RECORD},\n',
    f'{HEADER}\r\n1,p1,"""",2,3/4/2024 5:06,1.50,c1,"Norland\r"\r\n',
    'Till,"Country", Quantity,"a,b",,InvoiceNo\n7,Norland,2,x,y,1\n',
    "Country,UnitPrice,InvoiceDate,Quantity,StockCode,InvoiceNo\nNorland,1.005,3/4/2024 5:06,1,p3,1\n",
]

DESCRIPTIONS = [
    *(
        None,
        None,
        "",
        "CAFÉ",
        "Cafe",
        "cafe",
        "Cafe ",
        "CAF",
        "ACFE",
        "A",
        "B",
        "AB",
        "AAB",
        f"A{EMOJI}B",
        f"A{EMOJI}",
    ),
    *(
        LONG_TEXT,
        LONG_TEXT[1:],
        LONG_TEXT + "x",
        LONG_TEXT[:63],
        LONG_TEXT[:64],
        LONG_TEXT[:65],
    ),
]

FACT_VALUES = [
    {
        "time": "2020-11-30 23:59:59.999999",
        "amount": "5.00",
        "customer_id": None,
        "stock_code": None,
    },
    {
        "time": "2020-12-01",
        "amount": "-5.00",
        "customer_id": "",
        "stock_code": "",
        "invoice_no": "",
    },
    {"time": "2021-02-01", "amount": "0.00", "customer_id": "c1", "stock_code": "p1"},
    {
        "time": "2023-03-12 02:30",
        "amount": "99999999.99",
        "quantity": 2**31 - 1,
        "customer_id": "unknown",
    },
    {"time": "2023-09-30 23:59:59", "quantity": -4, "invoice_no": "CR7"},
    {"time": "2023-10-01", "quantity": 0, "invoice_no": "CR007"},
    {
        "time": "2023-10-01",
        "unit_price": Decimal("0.00"),
        "invoice_no": "CR12",
        "stock_code": "unknown",
    },
    {"time": "2024-01-01", "invoice_no": "no number"},
    {"time": "2024-01-05", "customer_id": "GUEST_USER"},
    *[
        {"time": "2023-11-05 01:30", "customer_id": "C2", "amount": amount}
        for amount in ["0.30", "30.00", *"3" * 8]
    ],
    *[
        {
            "amount": "700000.00",
            "customer_id": f"TIE{n % 12}",
            "stock_code": f"D{n}",
            "invoice_no": f"T{n % 3}",
        }
        for n in range(len(DESCRIPTIONS))
    ],
]

STAGED_CELLS = {
    "transaction_id": [None, "", "x" * 50, "x" * 51, "txn_1", "TXN_1 "],
    "invoice_no": [None, "", EMOJI * 20, "x" * 21, 'a"b\\\n'],
    "customer_id": [None, "unknown", "c1", "x" * 21],
    "stock_code": [None, "unknown", "STAGED", "x" * 21],
    "quantity": [None, -(2**31), -(2**31) - 1, 2**31, 2**63 - 1],
    "unit_price": [
        None,
        nan,
        inf,
        -inf,
        1.005,
        -1.005,
        99999999.994,
        -99999999.995,
        1e-300,
    ],
    "total_amount": [None, nan, inf, 0.1 + 0.2, 1e300],
    "transaction_date": [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2019, 1, 1, 0, 0, 0, 120000),
    ],
}

REJECTED_LINE = {
    "InvoiceNo": "1",
    "StockCode": " p1",
    "Description": f'8" {EMOJI}\n',
    "Quantity": 3,
    "InvoiceDate": "2023-03-12 02:30:00",
    "UnitPrice": 0.335,
    "CustomerID": "C1",
}
REJECTED_MEMBERS = {
    "Country": [None, "", "Norland"],
    "CustomerID": [None, "GUEST_USER", "c1", ""],
    "InvoiceNo": [None, "", "x" * 21],
    "Quantity": [None, 0, 2.0, 2.5, 2**31, 1e30],
    "UnitPrice": [0, 1e-7, 4e7],
    "InvoiceDate": [
        None,
        "2023-02-29 00:00:00",
        "3/4/2023 5:06",
        "2023-03-04T05:06:07",
        "2023-03-04 05:06:07\n",
    ],
    "Other": [{"Country": "Norland"}, [1, 2]],
    "country": ["Norland"],
}
MALFORMED_JSON = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{",
    '{"Country": "a"',
    "{} x",
    "{},{}",
    "{}]",
    "{'a':1}",
]
ERROR_TEXTS = [
    None,
    "",
    "Quantity\n  [type=a, b]\nQuantity\n  [type=a, [type=b, c]",
    "heading\nUnit Price\n  [type=a, b]\nCountry\n [type=a, b]\nCountry\n  [type=cut",
    "heading\r\nCountry\r\n  [type=a, b]",
    "first\nsecond\n  x, [type=] [type=a, b]\nQuantity\n  [type=, b]",
]


def _single_cell_variations(values_by_column):
    return [
        {column: value}
        for column, values in values_by_column.items()
        for value in values
    ]


def _build_numbered_rows(row_factory, variations):
    return [
        row_factory(FIRST + 3 * n, **variation)
        for n, variation in enumerate(variations)
    ]


def _build_reject_row(row_idx, error_text="heading", row_data=" {} "):
    return {"row_idx": row_idx, "error_text": error_text, "row_data": row_data}


def _build_staged_rows(key_column, value_column, pairs):
    return [
        {"staged_row": FIRST + n, key_column: key, value_column: value}
        for n, (key, value) in enumerate(pairs)
    ]


EDGE_CASE_ROWS = {
    "raw_lines": [
        *_build_numbered_rows(
            text_line, 2 * _single_cell_variations(TEXT_EXPORT_CELLS)
        ),
        *[{"row_idx": -n} for n in (1, 2)],
        text_line(
            -3,
            stock_code="FIRST",
            description=None,
            quantity="-1",
            unit_price="x",
            country="x" * 101,
        ),
        text_line(-4, stock_code="FIRST", description=None),
        text_line(
            2**62,
            stock_code="FIRST",
            invoice_no="x" * 21,
            quantity="3e9",
            unit_price="1e8",
        ),
    ],
    "sheet_lines": [
        *_build_numbered_rows(sheet_line, 2 * _single_cell_variations(WORKBOOK_CELLS)),
        {"row_idx": -1},
    ],
    "csv_exports": [
        {"file_name": f"{'Zéa'[n % 3]} {n}.csv", "content": text}
        for n, text in enumerate(CSV_TEXTS)
    ],
    "dim_customers": [
        {"customer_id": key, "country": country}
        for key, country in [
            ("C1", "Norland"),
            ("C2", "NORLAND"),
            ("", ""),
            *[(f"TIE{n}", "") for n in range(12)],
        ]
    ],
    "dim_products": [
        {"stock_code": key, "description": text}
        for key, text in [
            ("P1", "Mug"),
            ("", "Mugs"),
            *[(f"D{n}", text) for n, text in enumerate(DESCRIPTIONS)],
        ]
    ],
    "fact_transactions": [
        *_build_numbered_rows(fact, FACT_VALUES),
        *[
            fact(0, transaction_id=malformed_id)
            for malformed_id in (
                "",
                "TXN_",
                "TXN_" + "9" * 19,
                "TXN_-5",
                "txn_99999999999",
            )
        ],
    ],
    "bad_records": _build_numbered_rows(
        _build_reject_row,
        [
            *[
                {"row_data": json.dumps(REJECTED_LINE | override)}
                for override in _single_cell_variations(REJECTED_MEMBERS)
            ],
            *_single_cell_variations(
                {"row_data": MALFORMED_JSON, "error_text": ERROR_TEXTS}
            ),
        ],
    ),
    "staged_customers": _build_staged_rows(
        "customer_id",
        "country",
        [
            ("C1", "Suden"),
            ("C1", "Norland"),
            ("C2", ""),
            ("C2", None),
            ("c1", "x" * 101),
            (None, "a"),
            (None, "a"),
        ],
    ),
    "staged_products": _build_staged_rows(
        "stock_code",
        "description",
        [
            ("P1", "Cup"),
            ("P1", None),
            ("D0", None),
            ("D1", ""),
            ("STAGED", None),
            (None, "a"),
            ("x" * 21, "a"),
        ],
    ),
    "staged_transactions": [
        *[
            staged_fact(FIRST + n, f"NEW{n}", **values)
            for n, values in enumerate(_single_cell_variations(STAGED_CELLS))
        ],
        staged_fact(
            -1,
            FIRST,
            5.0,
            "2020-11-30 23:59:59.999999",
            customer_id=None,
            stock_code=None,
        ),
        staged_fact(-2, FIRST + 3, time="2018-01-01"),
        staged_fact(-3, FIRST + 3, time="2017-01-01"),
        *[
            staged_fact(-4 - n, "TWICE", amount)
            for n, amount in enumerate([nan, 1.0, 2.0, inf])
        ],
    ],
}
