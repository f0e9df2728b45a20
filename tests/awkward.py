"""Small test tables covering the edge cases allowed in the input.

All names, addresses and numbers are synthetic, and most are deliberately malformed. IDs and values
are sampled from short lists, so duplicates, ties and collisions are common.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import PREVIOUS_LOAD_TIME, utc

NAMES = [
    None,
    "",
    "  ",
    "ada",
    " ADA ",
    "Adam",
    "ad",
    "éVA",
    "Éva",
    "ivo\t",
    "mary jo",
    "ЮЛЯ",
    "🌿da",
    "Unknown",
    'o"neil',
    "a,b",
    "NULL",
    "x" * 50,
]
EMAILS = [
    None,
    "",
    " ",
    "ada@shop.test",
    " ADA@SHOP.TEST ",
    "a@b.test",
    "a b@@cd.test",
    " @cd.test",
    "a@bc.d ",
    "ivo@shop.test",
    "line\n@br\nk.test",
    "no-at.test",
    "🌿@🌿.test",
]
PHONES = [
    None,
    "",
    "   ",
    "(212) 555-0101",
    "212-555-0101 ",
    "212.555.0102",
    "0005550103",
    " 555",
    "+1 212 555 0101",
    "212-555-CALL",
    "2125550104\n",
    "２１２５５５０１０１",
    "212/555/0101",
]
CITIES = [
    None,
    "",
    "reno",
    " RENO",
    "El Paso",
    "two\r\nlines",
    "cr\ronly",
    "\xa0",
    "back\\slash",
]
STATES = [None, "", " ", "NV", " nv ", "n", "Nevada", "nebraska", "n y", "é", "N "]
DATES = [
    None,
    "",
    " ",
    "2021-03-04",
    " 2021-3-4 ",
    "3/4/2021",
    "03/03/2021",
    "12/25/2020",
    "2020/2/29",
    "4-mAr-2021",
    "04-Foo-2021",
    "2021-02-30",
    "13/04/2021",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "03/04/21",
    "1/2/70",
    "20210304",
    "2021-03-04 10:00",
    "2021-03-04\t",
    "2021-03-04\n",
    "2021-03",
    "2021-03/04",
]
AMOUNTS = [
    None,
    "",
    " ",
    "10",
    "10.00",
    " 4.5 ",
    "$1,234.50",
    ".5",
    "+7.",
    "-1.005",
    "-0.001",
    "1,5",
    "1e3",
    "NaN",
    "(5)",
    "$",
    ".",
    "99999999.99",
    "99999999.995",
    "5\t",
    "７",
    "-$ 3",
]
STATUSES = [
    None,
    "",
    " ",
    "Completed",
    "completed ",
    " PENDING",
    "Shipped",
    "Cancelled",
    "canceled",
    "Shipped\t",
    "shipé🌿d",
    "Refunded",
    "on hold, " * 4,
]
STORED_DAYS = [
    None,
    date(2021, 3, 4),
    date(2021, 3, 5),
    date(2020, 12, 25),
    date(1900, 1, 1),
]
STORED_AMOUNTS = [
    None,
    *map(Decimal, ["0", "10", "4.5", "-1.01", "0.01", "99999999.99"]),
]
STORED_STATUSES = [None, "", "Completed", "completed", "Pending", "a/b=c", "none"]
CSV_FIELDS = [
    "",
    '""',
    "7",
    "-7",
    "007",
    '"8"',
    "+7",
    " 7",
    "9223372036854775807",
    "9223372036854775808",
    "a\\",
    '"a,b"',
    '"a""b"',
    '"open',
    'a"b',
    '"a"b',
    "x\ny",
    '""""',
]

EXTREME_IDS = [-(2**63), -5, 0, 2**63 - 1]
HOT_CUSTOMER, HOT_ORDER = 1, 1000


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice
    customer_ids = [*range(1, 120), *EXTREME_IDS]
    order_ids = [*range(1, 500), *EXTREME_IDS]

    def make_customer_fields(names=NAMES):
        return (
            pick(names),
            pick(names),
            *map(pick, (EMAILS, PHONES, CITIES, STATES, DATES)),
        )

    def pick_customer_id():
        return pick(
            [HOT_CUSTOMER, pick(customer_ids), pick([None, 999, *customer_ids])]
        )

    def make_order_fields():
        return (pick_customer_id(), pick(DATES), pick(AMOUNTS), pick(STATUSES))

    def make_refresh_fields():
        extracted_at = utc(2025, 7, 1) + timedelta(
            hours=pick([0, 0.5, 24, 48, 48.5, 72, 96])
        )
        return (extracted_at, date(2025, 7, pick([2, 3, 4, 6, 9])))

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    def make_stored_customer(customer_id):
        first_name = pick(NAMES[3:9] + ["Unknown", "🌿da"])
        last_name = pick(["Li", "li ", "Lu", ""])
        contact = (pick(EMAILS[:6]), pick(PHONES))
        location = (
            pick([None, "Reno", "Reno", "reno"]),
            pick([None, "NV", "NV", "N ", "nv"]),
        )
        return (
            customer_id,
            first_name,
            last_name,
            *contact,
            *location,
            pick(STORED_DAYS),
            PREVIOUS_LOAD_TIME,
        )

    def make_stored_order(order_id):
        values = map(pick, (STORED_DAYS, STORED_AMOUNTS, STORED_STATUSES))
        return (
            order_id,
            pick_customer_id() or HOT_CUSTOMER,
            *values,
            PREVIOUS_LOAD_TIME + timedelta(pick([0, 9])),
        )

    def make_csv_line():
        fields = [
            pick(CSV_FIELDS[:10]),
            pick(CSV_FIELDS[:6]),
            *rng.choices(CSV_FIELDS, k=3),
        ]
        return ",".join(pick([fields] * 6 + [fields[:4], fields + [""]]))

    def pick_nullable_id(upper_bound):
        return pick([None, *range(upper_bound)])

    def make_line_item():
        return (
            pick_nullable_id(60),
            pick_nullable_id(8),
            pick_nullable_id(5),
            pick_nullable_id(4),
            1.5,
            *[None] * 6,
        )

    header = "order_id,customer_id,order_date,order_amount,order_status"
    csv_lines = [header, header + " ", None, "", *(make_csv_line() for _ in range(400))]
    loaded_ids = {HOT_CUSTOMER, *rng.sample(customer_ids, 70)}
    long_names = [*NAMES, "x" * 51]
    return {
        "legacy_customers": add_duplicates(
            [(pick(customer_ids[1:]), *make_customer_fields()) for _ in range(110)]
        )
        + [(HOT_CUSTOMER, *make_customer_fields())],
        "legacy_orders": add_duplicates(
            [(pick(order_ids), *make_order_fields()) for _ in range(500)]
        )
        + [(HOT_ORDER, *make_order_fields()) for _ in range(250)],
        "reporting_customers": [make_stored_customer(n) for n in sorted(loaded_ids)],
        "reporting_orders": [make_stored_order(n) for n in rng.sample(order_ids, 250)],
        "customer_refresh": add_duplicates(
            [
                (
                    pick([None, *customer_ids]),
                    *make_customer_fields(long_names),
                    *make_refresh_fields(),
                )
                for _ in range(300)
            ]
        ),
        "order_refresh": add_duplicates(
            [
                (
                    pick([None] * 9 + order_ids[-150:]),
                    *make_order_fields(),
                    *make_refresh_fields(),
                )
                for _ in range(600)
            ]
        ),
        "order_export": [
            (n, f"store{n % 2}.csv", text) for n, text in enumerate(csv_lines)
        ],
        "duplicate_reviews": [
            (
                n,
                *rng.choices(customer_ids, k=2),
                pick([True, False, None]),
                utc(2025, 3 + n % 4, 1),
            )
            for n in range(200)
        ],
        "customer": [(n, "Buyer", None, 0.5, None) for n in [*range(20), 3, None]],
        "part": [(n, "Part", None, None, 1, 2.5) for n in [*range(7), 0]],
        "supplier": [(n, "Supplier", 1, None) for n in [*range(4), None, None]],
        "orders": [
            (n, pick_nullable_id(22), "O", 9.5, None, None)
            for n in [*range(55), 7, 8, 8, None]
        ],
        "lineitem": add_duplicates([make_line_item() for _ in range(600)]),
    }
