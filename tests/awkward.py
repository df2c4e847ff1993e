"""A small synthetic warehouse of deliberately dirty data for edge-case tests.

Values are sampled from short lists, so nulls, duplicates, ties, zero sums and rounding midpoints are common.
"""

from __future__ import annotations

import random

from tests.support import Record

# Covers months without sales, year boundaries, a leap day, and dates outside the calendar or after the reporting date.
DAYS = [
    None,
    *"2023-02-28 2023-11-30 2024-01-01 2024-01-31 2024-02-29 2024-03-31 2024-04-01 2024-06-29 2024-06-30".split(),
    *"2024-07-15 2024-09-07 2024-10-31 2024-12-30 2024-12-31 2025-01-01 2025-02-28 2025-03-31 2025-04-01".split(),
    *"2025-05-30 2025-05-31 2025-06-01 2025-06-30 2025-07-08 2026-01-02".split(),
]
TIMES = [
    "2024-01-31 23:59:59",
    "2024-06-30 00:00:00",
    "2024-06-30 18:00:00",
    "2025-03-30 02:30:00",
    "2025-06-01",
]
AMOUNTS = [None, 0, 0.01, -0.01, 0.05, 1.25, 10, -10, 10, 20, 33.33, 80, 999.99]
DISCOUNTS = [None, 0, 0, -3, 0.5, 10, 10.01, 20, 50, 100]
NAMES = [
    None,
    "",
    " padded ",
    "Zoë",
    "Zoë",
    "zoe",
    'a "quoted", name',
    "two\nlines",
    "cr\r\nlf",
    "b\\",
    "#1 😀",
]
REGIONS = [None, "North", "north", "South"]
CATEGORIES = [None, "Tools", "Tools ", "Öle"]
CURRENCIES = [None, "EUR", "EUR", "eur", "CHF", "chf", "USD", " CHF", ""]

CUSTOMER_IDS = [f"c{i}" for i in range(23)] + ["", "Ü"]
PRODUCT_IDS = [f"p{i}" for i in range(17)] + ["", "Ä"]
INVOICE_IDS = [
    None,
    "",
    "R-",
    "R-1 ",
    "r-3",
    "R-007",
    "Ü-4",
    "A-" + "9" * 18,
    "A-" + "9" * 19,
    "A-0",
    "R-5\n",
]
INVOICE_IDS += [f"R-{i}" for i in [*range(1, 40), *range(4090, 4100), 20000]]

NUMBERS = [
    "",
    "1",
    "-0",
    "007",
    '"12"',
    "1.5",
    "1.55",
    "1.555",
    "1.",
    ".5",
    "+1",
    " 1",
    "1e3",
    '"1,5"',
    "١",
    "9" * 17,
]
TEXTS = [
    "",
    '""',
    "plain",
    " spaced ",
    '"a,b"',
    '"say ""hi"""',
    '"open',
    'in"side',
    '"after" ',
    "Größe;1",
]
DATES = [
    "",
    "2024-02-29",
    '"2024-03-01"',
    "2025-02-29",
    "1.2.2024",
    "2024-1-2",
    "2024-01-02 ",
    "0000-01-01",
]


def tables(seed: int) -> dict[str, list[Record]]:
    """Generate the rows of every table, to be passed to `write_warehouse`."""
    rng = random.Random(seed)
    choice = rng.choice

    def with_duplicates(records: list[Record]) -> list[Record]:
        all_records = records + rng.choices(records, k=len(records) // 4)
        return rng.sample(all_records, len(all_records))

    def make_customer_attributes() -> Record:
        return {
            "customer_name": choice(NAMES),
            "company_name": choice(NAMES),
            "city": choice(NAMES[:7]),
            "country_code": choice([None, "DE", "DE", "DE", "de", "AT", ""]),
            "region": choice(REGIONS),
            "segment": choice([None, "Enterprise", "Privatkunde", "privatkunde"]),
            "registration_date": choice(DAYS),
            "credit_limit": choice(AMOUNTS),
        }

    def make_invoice_header() -> Record:
        return {
            "invoice_id": choice(INVOICE_IDS),
            "invoice_date": choice(DAYS),
            "customer_id": choice(
                [choice(CUSTOMER_IDS[2:]), "c2", "c2", "c3", None, "C4"]
            ),
            "rep_id": choice([None, "r0", "r1", "r2", "r3", "r4", "r9"]),
        }

    def make_line_item() -> tuple:
        product_id = choice(
            [
                choice(PRODUCT_IDS[1:]),
                choice(PRODUCT_IDS[1:]),
                "p1",
                "p2",
                "p3",
                None,
                "p1 ",
            ]
        )
        return product_id, choice([None, 0, 1, 1, 2, 3, -1, 1000]), choice(DISCOUNTS)

    def make_sale() -> Record:
        return (
            make_invoice_header()
            | dict(
                zip(
                    ("product_id", "quantity", "discount_pct"),
                    make_line_item(),
                    strict=True,
                )
            )
            | {
                name: choice(AMOUNTS)
                for name in ("unit_price", "line_total", "cost_total")
            }
            | {
                "date_key": choice(
                    [
                        None,
                        0,
                        20240230,
                        20231130,
                        20240101,
                        20240907,
                        20241230,
                        20250630,
                    ]
                )
            }
            | {"currency": choice(CURRENCIES), "posted_at": choice(TIMES)}
        )

    def make_csv_records(
        file_name: str, dataset: str, column_values: list[list[str]]
    ) -> list[Record]:
        def make_line() -> str:
            fields = [
                choice(values if rng.random() < 0.15 else values[1:5])
                for values in column_values
            ]
            return ",".join(choice([fields] * 8 + [fields[:-1], [*fields, ""], []]))

        lines = [
            "header",
            *(make_line() for _ in range(0 if "only" in file_name else 120)),
        ]
        return [
            {"file_name": file_name, "line_no": n, "dataset": dataset, "line": line}
            for n, line in enumerate(lines, 1)
        ]

    sales = [make_sale() for _ in range(400)]
    customer_states = [make_customer_attributes() for _ in range(3)]
    integers = NUMBERS[:5] + NUMBERS[5:7] + ["2147483648"]
    strings = TEXTS
    decimals = ["", "2.5", "-3.25", "4", *NUMBERS]
    ids = ["", "c1", "C1", "plain", *CUSTOMER_IDS]
    dates = DATES[:3] + DATES
    countries = ["de", "DE", '"AT"', "", "CH", "FR"]
    segments = ["x", "Enterprise", "", "Privatkunde", '""', "NULL"]
    return {
        "sales": with_duplicates(sales)
        + [record | {"posted_at": choice(TIMES)} for record in sales[:60]],
        "customers": [
            {"customer_id": key} | make_customer_attributes() for key in CUSTOMER_IDS
        ],
        "products": [
            {
                "product_id": key,
                "product_name": choice(NAMES),
                "category": choice(CATEGORIES),
            }
            | {
                "subcategory": choice(CATEGORIES),
                "brand": choice(NAMES),
                "is_active": choice([None, 0, 1]),
            }
            | {"unit_cost": choice(AMOUNTS), "list_price": choice(AMOUNTS)}
            for key in PRODUCT_IDS
        ],
        "reps": [
            {
                "rep_id": f"r{n}",
                "rep_name": choice(NAMES[:2]),
                "team": choice(NAMES[:3]),
                "region": choice(REGIONS),
            }
            for n in range(6)
        ],
        "budget": with_duplicates(
            [
                {
                    "year": choice([None, 2024, 2025]),
                    "month": choice([None, 1, 2, 6, 8, 13]),
                    "category": choice(CATEGORIES),
                }
                | {
                    "region": choice(REGIONS),
                    "budget_amount": choice(AMOUNTS),
                    "currency": choice(CURRENCIES),
                }
                for _ in range(60)
            ]
        ),
        "rates": with_duplicates(
            [
                {
                    "rate_date": day,
                    "currency": currency,
                    "eur_rate": choice([None, 0.5, 1.004999, 1.05, 0.912345]),
                }
                for currency in ("CHF", "USD", "chf", "EUR")
                for day in rng.sample(DAYS[3:-3], 4)
            ]
        ),
        "messages": with_duplicates(
            [
                {
                    "message_id": n,
                    "sent_at": choice(TIMES),
                    "kind": choice(["issue", "issue", "correct", "cancel", "?"]),
                }
                | make_invoice_header()
                | {
                    "positions": choice(
                        [
                            None,
                            [],
                            [make_line_item()],
                            [make_line_item(), None, make_line_item()],
                            [make_line_item() for _ in range(5)],
                        ]
                    )
                }
                for n in range(70)
            ]
        ),
        "updates": with_duplicates(
            [
                {
                    "update_id": n,
                    "changed_at": choice(TIMES + DAYS[1:12]),
                    "is_deleted": rng.random() < 0.25,
                }
                | {
                    "customer_id": choice(
                        [choice(CUSTOMER_IDS), "c2", "c3", "C4", None]
                    )
                }
                | choice(customer_states)
                for n in range(90)
            ]
        ),
        "csv_lines": [
            *make_csv_records(
                "b.csv", "product", [strings] * 5 + [decimals, decimals, integers]
            ),
            *make_csv_records(
                "B.csv", "product", [strings] * 5 + [decimals, decimals, integers]
            ),
            *make_csv_records(
                "budget.csv",
                "budget",
                [
                    integers,
                    integers,
                    strings,
                    strings,
                    decimals,
                    ["", "", "EUR", "eur", *strings],
                ],
            ),
            *make_csv_records("header only.csv", "budget", []),
            *make_csv_records(
                "sales.csv",
                "sales",
                [
                    strings,
                    DATES,
                    integers,
                    strings,
                    strings,
                    strings,
                    integers,
                    *[decimals] * 4,
                    strings,
                ],
            ),
        ],
        "master_csv_lines": [
            *make_csv_records(
                "k.csv",
                "customer",
                [
                    ids,
                    strings,
                    strings,
                    strings,
                    countries,
                    strings,
                    segments,
                    dates,
                    decimals,
                ],
            ),
            *make_csv_records(
                "K.csv",
                "customer",
                [
                    ids,
                    strings,
                    strings,
                    strings,
                    countries,
                    strings,
                    segments,
                    dates,
                    decimals,
                ],
            ),
            *make_csv_records(
                "reps.csv",
                "rep",
                [["", "r1", "r7", *strings], strings, strings, strings, dates],
            ),
            *make_csv_records("reps header only.csv", "rep", []),
        ],
    }
