"""Generate a small synthetic extract full of edge cases and dirty data.

Values are sampled from small pools, so ties, duplicates, name collisions, cycles and dates on
window boundaries are common. Only row identifiers are kept non-null and unique.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from datetime import date, datetime, time, timedelta

from stocklens.config import DEFAULT_AS_OF
from stocklens.functions.locations import STAGING_REASONS

PRODUCTS = [
    *(f"P{n}" for n in range(1, 15)),
    "p1",
    " P1",
    "P2 ",
    "M1",
    "M2",
    "S1",
    "",
    "Pé",
    "PＡ",
    "P\U0001f528",
]
BRANCHES = ["BR1", "BR10", "BR2", "DC1", "DC2", "br1", "", "B/R=%:é"]
CATEGORIES = ["Tools", "Décor", "Cement, Sand", 'say "when"', ""]
NAMES = [
    '"Bolt 2""',
    '""',
    "",
    " padded ",
    "a,b",
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash\\",
    "\\N",
    "灰色 🔨",
    "#1\t",
]
ORDER_NAMES = [*(f"PO{n}" for n in range(25)), "po1", " PO1"]
QUANTITIES = [
    1,
    1,
    2,
    2,
    3,
    5,
    40,
    "0.1",
    "0.2",
    "0.0001",
    "2.5",
    0,
    -1,
    -2,
    "-0.3",
    "123456.7891",
]
TIMES = [time(0), time(2, 30), time(16, 59, 59, 999999), time(17), time(23, 59, 59)]

# Window boundaries, in days before the report date. Generated dates also fall one day past each
# boundary, far in the future, and on day 176, when DST starts in the test session's time zone.
WINDOW_ENDS = (-1, 1, 7, 14, 30, 60, 90, 91, 180, 182, 364, 365, 731)
BOUNDARY_AGES = [*WINDOW_ENDS, *(end + 1 for end in WINDOW_ENDS), -29, 176]

# Valid ids. Foreign keys also use the two ids after each range, to create orphaned references.
PRODUCT_IDS = range(1, 41)
BRANCH_IDS = range(1, 12)
LOCATION_IDS = range(1, 41)
ORDER_IDS = range(1, 61)


def generate_messy_tables(seed: int) -> dict[str, list]:
    generator = _RandomDataGenerator(seed)
    headers = [
        generator.header(n, order_type)
        for order_type in ("purchase", "transfer")
        for n in ORDER_IDS
    ]
    master = [generator.master_row() for _ in range(36)]
    master += [
        ("P1", "Tools", "Hand", "Hammer", "1.0001", None),
        ("P2", "Tools", None, None, 3, "P1"),
    ]
    views = ["dc", "branch", "branch", "other"]
    balances = [
        (
            *generator.key(),
            generator.choice(views),
            generator.quantity(),
            generator.quantity(),
        )
        for _ in range(130)
    ]
    purchases = [(*generator.key(), generator.quantity()) for _ in range(50)]
    invoices = [generator.invoice_line(n) for n in range(1500)]
    tables = {
        "erp_branches": [generator.branch(n, erp) for erp in "ab" for n in BRANCH_IDS],
        "erp_products": [
            generator.product(n, erp) for erp in "ab" for n in PRODUCT_IDS
        ],
        "stock_locations": [
            generator.location(n, erp) for erp in "ab" for n in LOCATION_IDS
        ],
        "product_master": master + master[:3],
        "stock_balances": balances + balances[:10],
        "open_purchases": purchases + purchases[:5],
        "stock_quants": [generator.quant(n) for n in range(-5, 700)],
        "order_headers": headers,
        "order_lines": [
            generator.order_line(n, order_type)
            for order_type in ("purchase", "transfer")
            for n in range(250)
        ],
        "stock_pickings": [
            generator.picking(n, generator.choice(headers)) for n in range(1, 121)
        ],
        "stock_moves": [generator.move(n) for n in range(1200)],
        "invoice_lines": invoices + generator.choices(invoices[:40], k=90),
    }
    for header, line in generator.shuttle(range(1000, 1020)):
        tables["order_headers"].append(header)
        tables["order_lines"].append(line)
    for rows in tables.values():
        generator.shuffle(rows)
    lead_times = [0, 0, 1, 1, 2, 14, -1]
    return tables | {
        "freight_rates": [
            (
                n,
                generator.key()[1],
                generator.key()[1],
                generator.pick(lead_times),
                generator.quantity(),
            )
            for n in range(40)
        ],
        "supplier_prices": [
            (
                n,
                generator.key()[0],
                n % 5,
                generator.key()[1],
                generator.pick(lead_times),
                generator.quantity(),
            )
            for n in range(400)
        ],
        "planning_costs": [
            (
                n,
                code,
                generator.quantity(),
                generator.pick(["0.01", 0]),
                generator.pick([50, 900]),
            )
            for n, code in enumerate(PRODUCTS[1:])
        ],
    }


class _RandomDataGenerator(random.Random):
    """Generate random values and rows. Rows are tuples in their table's column order."""

    def pick(self, pool: Sequence, null_probability: float = 0.08):
        return None if self.random() < null_probability else self.choice(pool)

    def pointer(self, ids: range, hot_keys: Sequence[int] = ()) -> int | None:
        return self.pick([*hot_keys, *ids, ids.stop, ids.stop + 1])

    def key(self) -> tuple:
        return self.pick(PRODUCTS), self.pick(BRANCHES)

    def quantity(self):
        return self.pick(QUANTITIES)

    def day(self) -> date:
        age_days = self.choice(
            [
                self.choice(BOUNDARY_AGES),
                self.randrange(12),
                self.randrange(70),
                self.randrange(760),
            ]
        )
        return DEFAULT_AS_OF - timedelta(days=age_days)

    def instant(self, base_time: datetime | None = None) -> datetime:
        day = (
            base_time + timedelta(days=self.randrange(-1, 6))
            if base_time
            else self.day()
        )
        return datetime.combine(day, self.choice(TIMES))

    def branch(self, branch_id: int, erp: str) -> tuple:
        return (
            branch_id,
            erp,
            BRANCHES[branch_id - 1] if branch_id <= 6 else self.pick(BRANCHES, 0.3),
        )

    def product(self, product_id: int, erp: str) -> tuple:
        code = (
            f"P{product_id}"
            if product_id <= 3
            else self.pick(PRODUCTS + [f"PX{product_id}"] * 12)
        )
        return product_id, erp, code, self.pick([*map(str, range(40)), "", "P1"], 0.3)

    def location(self, location_id: int, erp: str) -> tuple:
        usage = self.pick(["internal"] * 4 + ["transit", "view", "Internal"])
        flags = (
            self.pick([True] + [False] * 7, 0.3)
            for _ in range(2 + len(STAGING_REASONS))
        )
        return (
            location_id,
            erp,
            self.pointer(BRANCH_IDS, [1, 2] * 3),
            self.pointer(LOCATION_IDS),
            f"Place {location_id}",
            usage,
            *flags,
        )

    def master_row(self) -> tuple:
        descriptions = self.pick(CATEGORIES, 0.2), self.pick(NAMES), self.pick(NAMES)
        return (
            self.pick(PRODUCTS),
            *descriptions,
            self.quantity(),
            self.pick([*PRODUCTS, "gone"], 0.4),
        )

    def quant(self, quant_id: int) -> tuple:
        return (
            quant_id,
            self.pointer(PRODUCT_IDS),
            self.pointer(LOCATION_IDS),
            self.quantity(),
            self.pick([self.instant()]),
        )

    def header(self, order_id: int, order_type: str) -> tuple:
        status = self.pick(
            ["draft", "done", "done", "purchase", "shipped", "received", "Received"]
        )
        party_ids = (
            self.pick(range(4)),
            self.pointer(BRANCH_IDS),
            self.pointer(BRANCH_IDS),
        )
        ordered_at = self.instant()
        return (
            order_id,
            order_type,
            self.pick(ORDER_NAMES),
            status,
            *party_ids,
            self.pick([ordered_at]),
            self.pick([self.instant(ordered_at)]),
        )

    def order_line(self, line_id: int, order_type: str) -> tuple:
        foreign_keys = (
            self.pointer(ORDER_IDS),
            self.pointer(PRODUCT_IDS, [1, 2, 3] * 12),
            self.pointer(BRANCH_IDS),
        )
        return line_id, order_type, *foreign_keys, self.quantity(), self.quantity()

    def shuttle(self, order_ids: range) -> Iterator[tuple[tuple, tuple]]:
        """Yield (header, line) pairs for transfers of one product back and forth between two branches."""
        received_at = self.instant()
        for order_id in order_ids:
            ordered_at = self.instant(
                received_at + timedelta(days=self.choice([0, 28]))
            )
            received_at = self.instant(ordered_at)
            header = (
                order_id,
                "transfer",
                None,
                "done",
                None,
                1 + order_id % 2,
                2 - order_id % 2,
                ordered_at,
                received_at,
            )
            yield header, (order_id, "transfer", order_id, 1, None, self.quantity())

    def picking(self, picking_id: int, header: tuple) -> tuple:
        _, _, order_name, *_, ordered_at, _ = header
        state = self.pick(["done"] * 4 + ["cancel", "assigned", "Done"])
        return (
            picking_id,
            order_name,
            state,
            self.pick([self.instant(ordered_at)]),
            self.pick([picking_id - 1, self.randrange(1, 130)], 0.2),
        )

    def move(self, move_id: int) -> tuple:
        product_id = self.pointer(PRODUCT_IDS, [1, 2, 3] * 12)
        location_ids = self.pointer(LOCATION_IDS, [8] * 20 + [9] * 4), self.pointer(
            LOCATION_IDS, [9] * 25
        )
        state = self.pick(["done"] * 8 + ["cancel", "Done"])
        return (
            move_id,
            product_id,
            *location_ids,
            self.pick([self.instant()]),
            self.quantity(),
            state,
        )

    def invoice_line(self, n: int) -> tuple:
        hot_key = self.choice(
            [("P1", "BR1"), (self.choice(PRODUCTS[:3]), self.choice(BRANCHES[:2]))]
        )
        key = hot_key if n % 3 else self.key()
        invoice_date = self.day()
        loaded_at = datetime.combine(
            invoice_date + timedelta(days=self.choice([-3, 0, 0, 0, 1, 45])),
            self.choice(TIMES),
        )
        source_system = self.pick(["legacy", "erp_a", "erp_b", "erp_b"])
        return (
            self.choice([n, n, -n - 1, n * 10**15]),
            *key,
            self.pick([invoice_date]),
            self.quantity(),
            source_system,
            loaded_at,
        )
