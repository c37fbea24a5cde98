"""Generate random change logs and replay them in plain Python to compute the expected SCD Type 2 history."""

import json
from hashlib import sha256
from random import Random

from tests.builders import day, load_timestamp, record
from tests.comparing import sort_rows

HISTORY_COLUMNS = (
    "fhir_id",
    "scd_version",
    "raw_json",
    "load_date",
    "scd_start_date",
    "scd_end_date",
    "scd_is_current",
)


def generate_change_log(seed: int, days: int) -> list[tuple]:
    """Return raw records in load date order, with reverted values, late arrivals, null timestamps, ties and duplicates."""
    rng = Random(seed)
    return [
        record(
            str(rng.randrange(40)),
            load_day,
            rng.choice(
                [
                    None,
                    *[
                        load_timestamp(load_day, hours)
                        for hours in (-40, -18, 6, 6, 12)
                    ],
                ]
            ),
            gender=rng.choice(["female", "male", "other"]),
        )
        for load_day in range(1, days + 1)
        for _ in range(70)
    ]


def expected_history(records: list[tuple], days: int) -> list[tuple]:
    """Return ``HISTORY_COLUMNS`` for every version, assuming each daily run reads all records loaded to date."""

    def recency_key(row: tuple) -> tuple:
        raw_json, _, _, extracted_at, _, load_date, _ = row
        return extracted_at or "", load_date, sha256(raw_json.encode()).hexdigest()

    changes_by_id: dict[str, list[tuple]] = {}
    for run_day in range(1, days + 1):
        loaded_records = sorted(
            (row for row in records if row[5] <= day(run_day).isoformat()),
            key=recency_key,
        )
        for fhir_id, raw_json in {
            json.loads(row[0])["id"]: row[0] for row in loaded_records
        }.items():
            if (
                fhir_id not in changes_by_id
                or changes_by_id[fhir_id][-1][0] != raw_json
            ):
                changes_by_id.setdefault(fhir_id, []).append(
                    (raw_json, day(run_day), load_timestamp(run_day))
                )

    history = []
    for fhir_id, changes in changes_by_id.items():
        end_dates = [start_date for _, _, start_date in changes[1:]] + [None]
        for version, (change, end_date) in enumerate(zip(changes, end_dates), start=1):
            history.append((fhir_id, version, *change, end_date, end_date is None))
    return sort_rows(history)
