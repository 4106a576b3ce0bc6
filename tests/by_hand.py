"""Brute-force Python reference implementations for results that have no SQL reference query."""

import csv
import io
import json
from collections import Counter, defaultdict

from rostermend.sources.formats import EXPORT_FORMATS

FORMATS = {export.source: export for export in EXPORT_FORMATS}


def blanked(row):
    return {name: None if value == "" else value for name, value in row.items()}


def accounts_to_directory(accounts):
    """Map each email address to the multiset of its account states."""
    directory = defaultdict(Counter)
    for address, *state in (blanked(row).values() for row in accounts):
        directory[address][tuple(state)] += 1
    return dict(directory)


def directory_to_rows(directory):
    return [
        (address, *row)
        for address, rows in directory.items()
        for row in rows.elements()
    ]


def sync_once(roster, directory):
    existing_emails = {address.lower() for address in directory if address}
    creates = defaultdict(set)
    updates = defaultdict(set)
    for user in map(blanked, roster):
        email, flag = user["email"], user["suspended"]
        attrs = (user["firstname"], user["lastname"], user["org"])
        if user["region"] is None or email is None:
            continue
        if email in directory and email.lower().endswith("@s.example"):
            for row in directory[email]:
                if not (flag == "on" and row[3]) and (
                    None in row or row != (*attrs, flag == "on")
                ):
                    updates[email].add((attrs, flag))
        elif flag == "off" and email.lower() not in existing_emails:
            creates[email.lower()].add(attrs)
    after = dict(directory)
    for address, requests in creates.items():
        if len(requests) == 1:
            after[address] = Counter([(*requests.pop(), False)])
    for address, requests in updates.items():
        if len(requests) == 1:
            attrs, flag = requests.pop()
            flag, flag_to_bool = (flag or "").lower(), {"on": True, "off": False}
            rows = directory[address].elements()
            after[address] = Counter(
                (*attrs, flag_to_bool.get(flag, row[3])) for row in rows
            )
    return after


def count_created_and_changed(before, after):
    return len(after) - len(before), sum(
        after[address] != before[address] for address in before
    )


def sync_until_stable(roster, accounts, max_syncs=10):
    states = [accounts_to_directory(accounts)]
    report = []
    for iteration in range(1, max_syncs + 1):
        state = sync_once(roster, states[-1])
        cycle_start = states.index(state) if state in states else None
        change_counts = count_created_and_changed(states[-1], state)
        report.append(
            (iteration, len(directory_to_rows(state)), *change_counts, cycle_start)
        )
        if cycle_start is not None:
            break
        states.append(state)
    return report


def replay_daily_syncs(changes, accounts):
    """Run one sync per day of changes and return the daily report and final account rows."""
    changes_by_day = defaultdict(dict)
    for change in sorted(
        changes, key=lambda row: (row["changed_at"], row["change_id"])
    ):
        if change["email"]:
            changes_by_day[change["changed_at"].date()][change["email"]] = change
    directory = accounts_to_directory(accounts)
    report = []
    for day, day_changes in changes_by_day.items():
        after = sync_once(
            [row for row in day_changes.values() if row["op"] != "delete"], directory
        )
        rows = directory_to_rows(after)
        n_suspended = sum(row[-1] is True for row in rows)
        report.append(
            (day, *count_created_and_changed(directory, after), len(rows), n_suspended)
        )
        directory = after
    return report, directory_to_rows(directory)


def parse_file(file):
    """Parse a raw export file and return its status and its records as dicts."""
    text = (file["content"] or "").removeprefix("\ufeff")
    export = FORMATS.get(file["source"])
    if not text.strip():
        return "empty", None
    if export is None or file["layout"] not in export.layouts:
        return "malformed", None
    try:
        columns, records = (
            _parse_csv(text) if file["layout"] == "csv" else _parse_json(text, file)
        )
    except (ValueError, csv.Error):
        return "malformed", None
    if columns is not None and set(export.required) - columns:
        return "missing_column", None
    return "ok", records


def load_valid_rows(files, source):
    """Return the rows from a source's valid files, each prefixed with its file ID."""
    export, rows = FORMATS[source], []
    for file in files:
        records = parse_file(file)[1] if file["source"] == source else None
        for record in records or []:
            values = {name: _to_string(record.get(name)) for name in export.columns}
            if source == "held_grants" and "role" not in record:
                values["role"] = "Reset Student PW"
            if source == "accounts":
                str_to_bool = {"true": True, "false": False}
                values["suspended"] = str_to_bool.get(
                    (values["suspended"] or "").lower()
                )
            rows.append((file["file_id"], *values.values()))
    return rows


def edit_distance(left, right):
    while left and right and left[-1] == right[-1]:
        left, right = left[:-1], right[:-1]
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def _parse_csv(text):
    header, *rows = filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
    return set(header), [blanked(dict(zip(header, row, strict=True))) for row in rows]


def _parse_json(text, file):
    def reject_constant(constant):
        raise ValueError(constant)

    def check_type(expected_type, value):
        if not isinstance(value, expected_type):
            raise ValueError(value)
        return value

    decode = json.JSONDecoder(parse_constant=reject_constant).decode
    if file["layout"] == "json_columns":
        records_by_index = defaultdict(dict)
        for name, values in check_type(dict, decode(text)).items():
            for index, value in check_type(dict, values).items():
                records_by_index[index][name] = value
        records = list(records_by_index.values())
    elif file["layout"] == "json_array":
        records = [
            check_type(dict, record) for record in check_type(list, decode(text))
        ]
    else:
        records = [
            check_type(dict, decode(line)) for line in text.split("\n") if line.strip()
        ]
    return set().union(*records) if records else None, records


def _to_string(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)
