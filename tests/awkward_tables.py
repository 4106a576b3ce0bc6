"""Generators for small input tables with many nulls, duplicates, near matches and ties.

All people, passwords and corrupt files here are synthetic test data.
"""

import csv
import io
import json
import posixpath
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq

from rostermend.sources.formats import EXPORT_FORMATS
from tests.support import create_arrow_table

START = datetime(2025, 9, 17, tzinfo=timezone.utc)
EXPORT_DATES = [
    date(2025, 7, 1) + timedelta(days) for days in (0, 7, 8, 21, 28, 35, 60)
]

FIRST_NAMES = ["Ann", "Anna", "Bo", "Zoë"]
LAST_NAMES = ["Ash", "Ashe", "Birch"]
EDGE_CASE_NAMES = [
    None,
    "",
    " Ann ",
    "NA",
    "null",
    "Zoe\u0308",
    'A "B", C\\',
    "two\nlines",
    "cr\r\nlf",
]
EDGE_CASE_NAMES += ["\U0001f33f", "Иван", "#1", '"', "x" * 3000]
REGIONS = ["North", "Northeast", "South", "007"]
EDGE_CASE_REGIONS = [
    None,
    "",
    "NORTH",
    "North ",
    "../x",
    "North/A",
    "50%_[a]",
    "Süd",
    "r" * 300,
]
UNITS = ["/", "/Staff", "/Students", "/Students/North/A", "/Students/North/A/Year 7"]
UNITS += [f"/Students/{region}" for region in [*REGIONS, "50%_[a]"]]
EDGE_CASE_UNITS = [
    None,
    "",
    "/students/north",
    "/Students/",
    "/Students/North/",
    "//x",
    "Students/North",
]
EDGE_CASE_UNITS += ["/Students/North/Gone/Year 1", "/Students/50xy[a]"]
FLAGS = ["off", "off", "off", "on"]
EDGE_CASE_FLAGS = [None, "", "ON", "Off", "true", " on"]
GROUPS = [f"g{i}@g.example" for i in range(14)]
ROLE = "Reset Student PW"
# Hot keys: each has dozens of rows in roster, accounts and roster_changes.
SKEWED_ADDRESSES = ["p1@s.example", "p2@s.example", "P2@s.example"]


class RandomDataGenerator(random.Random):
    def mostly(self, common_values, edge_cases, odd_share=0.2):
        return self.choice(edge_cases if self.random() < odd_share else common_values)

    def address(self, n_users=90, domain="s.example", may_be_null=True):
        username = f"p{self.randrange(n_users)}"
        email = f"{username}@{domain}"
        edge_cases = [
            email.upper(),
            email.capitalize(),
            f"{email} ",
            f" {email}",
            f" {email.upper()}",
        ]
        edge_cases += [
            username,
            f"{username}@campus.example",
            f"{username}@alumni.{domain}",
            "",
        ]
        return self.mostly([email], edge_cases + [None] * may_be_null)

    def instant(self):
        """Return a 12-hour boundary +/- 1 microsecond, making ties and boundary cases common."""
        jitter = timedelta(microseconds=self.choice([0, 0, 1, -1]))
        return START + timedelta(hours=12 * self.randrange(24)) + jitter

    def names(self):
        first_name = self.mostly(FIRST_NAMES[:2], FIRST_NAMES + EDGE_CASE_NAMES)
        return first_name, self.mostly(LAST_NAMES[:1], LAST_NAMES + EDGE_CASE_NAMES)

    def unit(self):
        return self.mostly(
            ["/Students/North/A"], UNITS + EDGE_CASE_UNITS, odd_share=0.5
        )

    def region(self):
        return self.mostly(REGIONS, EDGE_CASE_REGIONS)

    def user(self):
        return (
            *self.names(),
            self.unit(),
            self.mostly(FLAGS, EDGE_CASE_FLAGS),
            self.mostly(["000123"], [None, "", 'p,"w']),
            self.choice(["on", "off", None]),
            self.region(),
            self.mostly(GROUPS[:5], [None, "", GROUPS[0].upper(), GROUPS[6]]),
        )

    def account(self):
        return (
            *self.names(),
            self.unit(),
            self.choice([False, False, False, True, True, None]),
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def write_edge_case_tables(output_dir, seed):
    return write_tables(output_dir, generate_edge_case_rows(RandomDataGenerator(seed)))


def write_skewed_tables(output_dir, seed):
    rng = RandomDataGenerator(seed)
    tables = generate_edge_case_rows(rng)
    for row_id, address in enumerate(SKEWED_ADDRESSES * 30):
        tables["roster"].append((address, *rng.user()))
        tables["accounts"].append((address, *rng.account()))
        change = (
            row_id,
            "upsert",
            rng.instant(),
            rng.instant(),
            address,
            None,
            *rng.user(),
        )
        tables["roster_changes"].append(change)
    for row_id in range(1000, 1100):
        command = ("user_update", "North", SKEWED_ADDRESSES[0], "/", "ok", None, 1)
        tables["apply_log"].append((row_id, 0, rng.instant(), *command))
        change = (
            rng.mostly(["upsert"], ["delete"]),
            rng.instant(),
            rng.instant(),
            command[2],
        )
        tables["roster_changes"].append((row_id, *change, None, *rng.user()))
    # Add exact duplicates of three accounts: in sync, needing a rename, and suspended (skipped).
    for name, given_name, flag in [
        ("same", "Ann", "off"),
        ("old", "An", "off"),
        ("gone", "An", "on"),
    ]:
        address = f"{name}@s.example"
        unit = "/Students/North"
        tables["roster"].append(
            (address, "Ann", "Ash", unit, flag, "1", "on", "North", name)
        )
        tables["accounts"] += [(address, given_name, "Ash", unit, flag == "on")] * 20
    return write_tables(output_dir, tables)


def write_long_archive(output_dir, seed):
    """Write tables with too many snapshots to pivot or fit one bitmask word; one has no org unit."""
    rng = RandomDataGenerator(seed)
    days = [EXPORT_DATES[0] + timedelta(offset) for offset in range(130)]
    addresses = (rng.address(4, may_be_null=False) for _ in range(900))
    snapshots = [
        (address, rng.choice(days[:-1]), *rng.account()) for address in addresses
    ]
    snapshots.append(("p0@s.example", days[-1], None, None, None, None))
    return write_tables(
        output_dir, {**generate_edge_case_rows(rng), "account_snapshots": snapshots}
    )


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), f"{output_dir}/{name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(rng):
    def generate_rows(count, make_row):
        return rng.with_repeats([make_row(i) for i in range(count)])

    def random_admin_email():
        return rng.address(12, "staff.example")

    def random_account_email():
        return (
            rng.address(may_be_null=False)
            if rng.random() < 0.85
            else random_admin_email() or ""
        )

    def random_snapshot_email():
        return rng.address(25, may_be_null=False)

    def random_match_label():
        return rng.choice([True, False, None])

    grant_units = UNITS[3:] + EDGE_CASE_UNITS
    rows_by_source = {
        "roster": generate_rows(150, lambda _: (rng.address(), *rng.user())),
        "accounts": generate_rows(
            130, lambda _: (random_account_email(), *rng.account())
        ),
        "wanted_grants": generate_rows(
            60,
            lambda _: (
                random_admin_email(),
                rng.choice([*grant_units, "/Staff"]),
                rng.region(),
            ),
        ),
        "held_grants": generate_rows(
            90,
            lambda _: (
                random_admin_email(),
                rng.choice(grant_units),
                rng.mostly([ROLE], [None, "", ROLE.lower(), "Help Desk"]),
            ),
        ),
    }
    return {
        **rows_by_source,
        "members": generate_rows(
            200,
            lambda _: (
                rng.mostly(GROUPS, [GROUPS[0].upper(), ""], odd_share=0.05),
                rng.mostly([rng.address()], GROUPS, odd_share=0.1),
                rng.mostly(["MEMBER"], [None, "member", "OWNER", "MANAGER"]),
            ),
        ),
        "org_units": [
            ("/", None),
            *((unit, posixpath.dirname(unit)) for unit in UNITS[1:]),
        ],
        "export_files": [
            generate_export_file(rng, i, rows_by_source) for i in range(160)
        ],
        "account_snapshots": generate_rows(
            400,
            lambda _: (
                random_snapshot_email(),
                rng.choice(EXPORT_DATES),
                *rng.account(),
            ),
        ),
        "roster_changes": generate_rows(
            500,
            lambda i: (
                2**62 + i * 7919 % 500,
                rng.mostly(["upsert"], ["delete"]),
                rng.instant(),
                rng.instant(),
                rng.address(),
                rng.mostly([None], [rng.address()], odd_share=0.15),
                *rng.user(),
            ),
        ),
        "apply_log": generate_rows(
            600,
            lambda i: (
                i * 7919 % 600,
                rng.randrange(3),
                rng.instant(),
                rng.choice(["user_create", "user_update", "admin_create"]),
                rng.region(),
                rng.address(40),
                rng.unit(),
                rng.mostly(["ok", "ok", "failed"], [None, "OK"]),
                rng.choice([None, "backend", "duplicate", "rate_limit"]),
                rng.mostly([rng.randrange(500)], [None, 0, 10**7]),
            ),
        ),
        "link_reviews": [
            (
                i,
                rng.instant(),
                random_account_email(),
                random_account_email(),
                random_match_label(),
            )
            for i in range(80)
        ],
        "accounts_after_runs": generate_rows(
            130, lambda _: (random_account_email(), *rng.account())
        ),
    }


def generate_export_file(rng, file_id, rows_by_source):
    export = rng.choice(EXPORT_FORMATS)
    layout = rng.mostly(export.layouts, ["csv", "json_array"], odd_share=0.05)
    rows = rng.choices(rows_by_source[export.source], k=rng.choice([0, 1, 2, 6]))
    records = [
        {**dict(zip(export.columns, row)), "extra": i} for i, row in enumerate(rows)
    ]
    columns = rng.sample(
        [*export.columns, "extra"], len(export.columns) + (rng.random() > 0.2)
    )
    text = serialize_records(rng, layout, columns, records)
    corrupted = [
        None,
        "",
        " \r\n",
        "try again later\n",
        f"{text}\nfinished with warnings\n",
    ]
    corrupted += [text[: rng.randrange(len(text) + 1)], text + text, f"\ufeff{text}"]
    return (
        file_id,
        export.source,
        layout,
        rng.instant(),
        rng.mostly([text], corrupted, 0.3),
    )


def serialize_records(rng, layout, columns, records):
    newline = rng.choice(["\n", "\r\n"])
    if layout == "csv":
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        rows = [columns, *([record[name] for name in columns] for record in records)]
        csv.writer(buffer, lineterminator=newline, quoting=quoting).writerows(rows)
        return buffer.getvalue()
    include_nulls = rng.random() < 0.7
    objects = [
        {
            name: record[name]
            for name in columns
            if include_nulls or record[name] is not None
        }
        for record in records
    ]
    if layout == "json_lines":
        return "".join(
            json.dumps(record, ensure_ascii=False) + newline for record in objects
        )
    if layout == "json_array":
        return json.dumps(objects, indent=rng.choice([None, 2]))
    return json.dumps(
        {
            name: {i: row[name] for i, row in enumerate(objects) if name in row}
            for name in columns
        }
    )
