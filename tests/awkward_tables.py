"""Small tables that keep the promises of the real ones and are awkward in every other way.

All content is made up for the tests, the corrupt payloads and bytes included.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tallylog.sources.tables import SCHEMAS
from tests.support import write_tables

DELIVERIES = ["hot"] * 6 + ["D1", "d1", "D1 ", "D2", "D3", "", "7", "true", "dé"]
ITEMS = [
    "winter",
    "Winter",
    "winter ",
    "",
    "été",
    "e\N{COMBINING ACUTE ACCENT}té",
    "a/b=c",
    "🛞",
]
PLACES = ["north", "south", "", 'L\'Isle <2> & "b" = \\', "tab\there\x1f\x7f", None]
INVALID_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "null",
    "[]",
    "7",
    "plain text",
    '{"deliveryId":"hot"',
]
STORES = [
    "auto-table-0000000003",
    "auto-table-0000000004",
    "auto-count-0000000006",
    "auto-count-0000000012",
    "auto-count-0000000013",
    "auto-count-0000000014",
    "auto-count-0000000015",
    "auto-count-loop",
    "auto-count-into-loop",
    "auto-count-self",
    "Auto-count-x/y %é",
    "",
]
RENAMES = [
    ("auto-table-0000000003", "ITEM_REF_STORE", "named"),
    ("auto-table-0000000004", "ITEM_REF_STORE", "named"),
    ("auto-count-0000000012", "never-written", "shifted"),
    ("never-written", "auto-count-0000000013", None),
    ("auto-count-0000000013", "auto-count-0000000014", "shifted"),
    ("auto-count-0000000014", "ITEM_COUNT_STORE", "named"),
    ("auto-count-0000000015", "ITEM_COUNT_STORE", "named"),
    ("ITEM_COUNT_STORE", "ITEM_COUNT_STORE_V2", "named"),
    ("auto-count-into-loop", "auto-count-loop", "shifted"),
    ("auto-count-loop", "auto-count-pool", "shifted"),
    ("auto-count-pool", "auto-count-loop", "shifted"),
    ("auto-count-self", "auto-count-self", "shifted"),
    ("auto-group-0000000014", "GROUP_BY_ITEM", "named"),
]


def write_empty_tables(folder):
    return write_tables(folder, **{name: [] for name in SCHEMAS})


def write_edge_case_tables(folder, seed):
    rng = random.Random(seed)
    pick = rng.choice

    def moment(month, progress):
        """Mostly rising, often tied, and often exactly on a cut or a microsecond beside it."""
        half_days = max(0, round(progress * 54) + pick([0, 0, 0, 0, -1, -6, 2]))
        offset = timedelta(hours=12 * half_days, microseconds=pick([0, 0, 0, -1, 1]))
        return datetime(2024, month, 1, tzinfo=UTC) + offset

    def log(size, month, key, value, base=0):
        positions = rng.sample(
            [(part, seq) for part in range(4) for seq in range(size)], size
        )
        rows = [
            (p, base + s, moment(month, s / size), key(), value()) for p, s in positions
        ]
        piled = next(row for row in rows if None not in row)
        rows += [piled] * (size // 3) + rng.sample(rows, size // 8)
        rng.shuffle(rows)
        return rows

    def payload():
        if rng.random() < 0.1:
            return pick(INVALID_PAYLOADS)
        if rng.random() < 0.05:
            return (
                "{deliveryId:'D2', 'deliveryId':'hot', DeliveryID:1, x:{\"item\":[]}}"
            )
        fields = {
            "deliveryId": pick([*DELIVERIES, "nobody", "retired", None, 7, True]),
            "truckId": pick(["T1", None]),
            "numberOfTires": pick(
                [4] * 8 + ["4", 4.0, 0, -(2**31), None, 4.5, 2**31, "four"]
            ),
            "destination": pick(PLACES),
            "item": pick([*ITEMS, None]),
        }
        kept = {name: value for name, value in fields.items() if rng.random() < 0.9}
        return json.dumps(kept, ensure_ascii=rng.random() < 0.5)

    def count():
        if rng.random() < 0.2:
            return pick([None, b"", b"\x00\x00\x00\x07", b"\x00" * 9])
        return pick([*range(12), -3, 2**53 + 1]).to_bytes(8, signed=True)

    def item_bytes():
        return pick(
            [item.encode() for item in ITEMS]
            + [None, b"a\xffb", b"a\xfeb", b"\xe2\x82"]
        )

    def binary_payload():
        text = payload()
        return None if text is None else text.encode().replace(b"north", b"n\xe9rth")

    def one_of(*values):
        return lambda: pick(values)

    changelog = []
    for store in STORES:
        is_table = "table" in store
        keys = [*DELIVERIES, "retired"] if is_table else rng.sample(ITEMS, 5)
        rows = log(30, 2, one_of(*keys), item_bytes if is_table else count)
        changelog += [(store, *row) for row in rows]
    backup = {
        (store, part, key): (
            store,
            part,
            pick([None, 9, 17]) if part else None,
            key,
            value,
        )
        for store, part, _, _, key, value in rng.sample(changelog, 250)
        if store in STORES[::3] and part != 3 and value is not None
    }
    stages = {
        "auto-rekey-0000000002": DELIVERIES,
        "auto-group-0000000014": ITEMS,
        "other": ITEMS,
    }
    handoffs = [
        (stage, *row)
        for stage, keys in stages.items()
        for row in log(40, 2, one_of(*keys, None), binary_payload)
    ]
    commits = [
        (
            name,
            pick([0, 1, 2, 9]),
            moment(3, pick([0, 1])),
            base + rng.randrange(30, 120),
        )
        for name, base in {
            "booking_log": 2**40,
            "item_ref_log": 0,
            "click_log": 0,
            "x": 0,
        }.items()
        for _ in range(12)
    ]
    events = [
        (
            number // 3,
            pick([moment(1, number / 240)] * 9 + [None]),
            pick([1, 1, 1, 2, 3, None]),
            pick(["signup", "signup", "view", "purchase", "click", None]),
            pick([*ITEMS, None]),
        )
        for number in range(240)
    ]
    clicked = one_of("/", "/a", "/a", " /a", "a", "", None)
    return write_tables(
        folder,
        booking_log=log(300, 3, one_of("north", "", None), payload, base=2**40),
        item_ref_log=log(120, 3, one_of(*DELIVERIES, None), one_of(*ITEMS, None, None)),
        click_log=log(150, 3, one_of(*ITEMS, *["crawler"] * 5, None), clicked),
        published_counts=log(150, 2, item_bytes, count),
        store_changelog=changelog,
        store_backup=list(backup.values()),
        store_renames=RENAMES,
        handoff_log=handoffs,
        offset_commits=commits + commits[:5],
        events=events + rng.sample(events, 30),
    )
