"""Generate a directory of small source tables covering a wide range of edge cases.

All data is synthetic, and much of the JSON is deliberately malformed. IDs, timestamps and codes are
sampled from short lists, so ties, duplicates, reference cycles and overlaps are common.
"""

import json
from datetime import date, datetime, timedelta
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from caretables.resources import RESOURCES
from caretables.schemas import LOG_SCHEMA, PAGE_SCHEMA, RAW_SCHEMA
from caretables.sources.local import to_arrow_table

IDS = ["7", "07", "pt-7", "PT-7", "", "ü😀", "a b", *map(str, range(10, 45))]
EXTRA_IDS = [f"fact-{i}" for i in range(200)]
LOAD_DAYS = [
    "2024-05-21",
    "2024-05-25",
    "2024-05-26",
    "2024-05-27",
    "2024-05-31",
    "2024-06-01",
]
INVALID_DAYS = ["2024-02-30", "2024-5-27", "yesterday", ""]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2024",
    "2024-05",
    "2024-05-30",
    "2024-02-30T10:00:00Z",
    "10:00",
    "2099-12-31",
]
FAMILY_NAMES = [
    "smith",
    " Smyth ",
    "SMITHE",
    "o'neil-smith van der",
    "Ødegård",
    "\tng",
    "",
    "😀x",
    "x",
    None,
]
MALFORMED_RECORDS = [
    "",
    "null",
    "[]",
    '[{"id": "7"}]',
    '"7"',
    "{}",
    '{"id": null}',
    '{"id": "7"} {"id": "8"}',
    "{'id': '7'}",
]


class EdgeCaseTableGenerator:
    """Generates random rows for every source table from a single seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def write(self, output_dir: Path, num_rows: int = 300) -> None:
        """Write all tables as Parquet, most with about ``num_rows`` rows."""
        row_counts = {
            "Patient": num_rows,
            "Encounter": num_rows,
            "Observation": 3 * num_rows,
            "Condition": 3 * num_rows,
        }
        raw_by_type = {
            name: self.raw_rows(name, count) for name, count in row_counts.items()
        }
        lines = [
            (row[0], self.pick(name.lower(), name.lower(), name))
            for name in raw_by_type
            for row in raw_by_type[name][::4]
        ]
        tables = {
            f"raw_{name.lower()}": to_arrow_table(rows, RAW_SCHEMA)
            for name, rows in raw_by_type.items()
        } | {
            "bundle_pages": to_arrow_table(
                [self.page(fetch_id) for fetch_id in range(num_rows // 3)], PAGE_SCHEMA
            ),
            "run_log": to_arrow_table(
                self.repeating([self.event() for _ in range(num_rows)]), LOG_SCHEMA
            ),
            "bare_lines": pa.Table.from_pylist(
                [
                    {
                        "line_text": text,
                        "resource_folder": name,
                        "file_name": "a.ndjson",
                    }
                    for text, name in lines
                ]
            ),
            "prior_bronze_encounter": self.inherited(
                raw_by_type["Encounter"], self.bronze_encounter
            ),
            "prior_silver_patient": self.inherited(
                raw_by_type["Patient"], self.silver_patient
            ),
            "deletion_notices": pa.Table.from_pylist(
                self.repeating([self.notice() for _ in range(num_rows // 3)])
            ),
            "raw_redeliveries": pa.concat_tables(
                self.redelivery(name, raw_by_type[name])
                for name in [*raw_by_type, *raw_by_type]
            ),
        }
        for name, table in tables.items():
            pq.write_table(table, output_dir / f"{name}.parquet")

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, default, *alternatives):
        return default if self.random.random() < 0.88 else self.pick(*alternatives)

    def repeating(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def instant(self) -> datetime:
        offset = timedelta(
            days=self.pick(0, 1, 2, 3, 5, 9, 32, 33, 366), hours=self.pick(0, 6, 18)
        )
        return datetime(2024, 6, 2) - offset

    def time_text(self) -> str | None:
        return self.mostly(
            self.instant().isoformat() + self.pick("", "Z", "Z", "+05:30", ".25-08:00"),
            *EDGE_CASE_TIMESTAMPS,
        )

    def link(self, target_type: str):
        fhir_id = self.pick("7", *self.random.choices(IDS, k=2))
        variants = (
            f"https://clinic.example/{target_type}/{fhir_id}",
            f"{target_type}/{fhir_id}/_history/2",
            f"urn:uuid:{fhir_id}",
        )
        reference = {
            "reference": self.mostly(
                f"{target_type}/{fhir_id}", *variants, f"{target_type}/unknown", None
            )
        }
        return self.mostly(reference, reference, [reference], None, "", 7)

    def concept(self, *codes):
        display_names = ("Asthma", "asthma", "Émphysème", "Zoster", None)
        system = self.mostly("urn:example:a", "urn:example:b", None)
        coding = {
            "system": system,
            "code": self.mostly(self.pick(*codes), None, 12),
            "display": self.pick(*display_names),
        }
        return {
            "coding": self.mostly(
                [coding], coding, [], [None, coding], [coding, "stray"]
            ),
            "text": self.pick(*display_names, ""),
        }

    def quantity(self) -> dict:
        value = self.mostly(
            self.pick(1, 2, 2, 2.5, 3, "3.25"),
            900,
            -700,
            "<5",
            "7,4",
            True,
            None,
            "1e2",
            "NaN",
        )
        return {"value": value, "unit": self.mostly("mg", "MG", None)}

    def patient(self) -> dict:
        given = self.mostly(
            [self.pick("Ann", " ann"), "😀"], "Ann", [], [None, "Ann"], [""], None
        )
        name = {"family": self.pick(*FAMILY_NAMES), "given": given}
        links = [
            {
                "type": self.mostly("replaced-by", "seealso"),
                "other": self.link("Patient"),
            }
            for _ in range(2)
        ]
        identifier = {
            "system": self.mostly("chart", "", None),
            "value": self.pick(*IDS, *range(100, 200), None),
        }
        return {
            "gender": self.pick("female", " Female ", "MALE", "male\t", "", None),
            "birthDate": self.mostly(
                self.pick("1900-01-01", "2006-06-01"),
                "2030-01-01",
                "1980",
                "1980-02-30",
                None,
            ),
            "active": self.pick(True, False, "YES", "n", 1, 0, "maybe", "", None),
            "name": self.mostly([name], name, [], None),
            "communication": [{"language": self.concept("en", "de")}],
            "link": self.mostly(links[: self.pick(0, 0, 1, 2)], links[0], None),
            "identifier": self.mostly(
                [identifier], identifier, [identifier, identifier]
            ),
        }

    def encounter(self) -> dict:
        return {
            "status": self.mostly(
                self.pick("finished", " Finished", "in-progress"),
                "planned",
                "finished\t",
                None,
            ),
            "class": self.mostly(
                {"code": self.pick("IMP", "IMP", "AMB", "imp", None)},
                "IMP",
                [{"code": "IMP"}],
            ),
            "type": [self.concept("visit")],
            "subject": self.link("Patient"),
            "partOf": self.pick(self.link("Encounter"), None),
            "period": {"start": self.time_text(), "end": self.time_text()},
        }

    def observation(self) -> dict:
        component = {
            "code": self.concept("high", "low"),
            "valueQuantity": self.quantity(),
        }
        return {
            "status": self.pick("final", "FINAL ", None),
            "code": self.concept("L-1", "L-1", "L-1", "L-1", "L-1", "L-2"),
            "subject": self.link("Patient"),
            "encounter": self.pick(self.link("Encounter"), None),
            "effectiveDateTime": self.time_text(),
            "valueQuantity": self.quantity(),
            "valueString": self.pick(
                None, 'said "no"\n\\', 5, False, {"b": 1, "a": [2]}
            ),
            "component": self.pick(
                None,
                [],
                component,
                [component, component],
                [None, component, {"code": []}],
            ),
        }

    def condition(self) -> dict:
        return {
            "clinicalStatus": self.concept("active", " Active", "resolved"),
            "verificationStatus": self.concept("Confirmed"),
            "code": self.concept("D1", "D2", "D3", "d1"),
            "subject": self.pick(
                self.link("Patient"), {"reference": f"Patient/{self.pick(*IDS[:4])}"}
            ),
            "encounter": self.link("Encounter"),
            "onsetDateTime": self.time_text(),
            "recordedDate": self.pick(
                "2024-01-31", "2024-01", "2024-01-31T08:00:00Z", None
            ),
        }

    def resource(self, resource_type: str) -> dict:
        meta = {
            "versionId": self.mostly(self.pick("1", "9", "10", 3), "v2", "", None),
            "lastUpdated": self.time_text(),
        }
        fields = {
            key: value
            for key, value in getattr(self, resource_type.lower())().items()
            if self.mostly(True, True, False)
        }
        fhir_id = self.mostly(
            self.pick(
                *IDS,
                *(EXTRA_IDS if resource_type in ("Observation", "Condition") else ()),
            ),
            7,
        )
        return {
            "resourceType": self.mostly(resource_type, "OperationOutcome", None),
            "id": fhir_id,
            "meta": meta,
            **fields,
        }

    def raw_rows(self, resource_type: str, count: int) -> list[tuple]:
        resources = [self.resource(resource_type) for _ in range(count // 3)]
        reordered = [dict(reversed(resource.items())) for resource in resources[::4]]
        version_bumped = [
            resource | {"meta": {"versionId": "11"}} for resource in resources[::4]
        ]
        annotated = [
            resource | {"note": [[1.5, None], {"Text": "x"}]}
            for resource in resources[::4]
        ]
        payloads = [
            json.dumps(resource, ensure_ascii=self.pick(True, False))
            for resource in resources + reordered + version_bumped
        ]
        payloads += map(json.dumps, annotated)
        return self.repeating(
            [self.raw_row(resource_type, self.pick(*payloads)) for _ in range(count)]
        )

    def raw_row(self, resource_type: str, payload: str) -> tuple:
        load_date = self.pick(*LOAD_DAYS)
        extracted_at = datetime.fromisoformat(load_date) + timedelta(
            hours=self.pick(6, 6, 12, -66)
        )
        return (
            self.mostly(
                payload, payload[:-1], payload[: len(payload) // 2], *MALFORMED_RECORDS
            ),
            self.pick("b", "", None),
            self.pick(1, 2),
            self.mostly(extracted_at.isoformat(), "n/a", None),
            f"https://clinic.example/r4?page={self.pick(1, 2, 3)}",
            self.mostly(load_date, load_date, load_date, load_date, *INVALID_DAYS),
            self.mostly(resource_type, None, "Bundle"),
        )

    def page(self, fetch_id: int) -> tuple:
        resource_type = self.pick(*RESOURCES).name
        load_date = self.pick(*LOAD_DAYS[-2:])
        page_number = self.random.randint(1, 6)
        resources = [self.resource(resource_type) for _ in range(self.pick(0, 6, 12))]
        bundle = {
            "id": self.pick("b", None),
            "link": [
                {
                    "relation": self.pick("next", "next", "self"),
                    "url": f"https://clinic.example?p={page_number + 1}",
                }
            ],
            "entry": self.mostly(
                [
                    self.mostly({"resource": resource}, resource, {"search": {}})
                    for resource in resources
                ],
                None,
                {},
            ),
        }
        payload = json.dumps(bundle, indent=self.pick(None, 1))
        return (
            fetch_id,
            self.mostly(resource_type, resource_type, resource_type.lower()),
            load_date,
            f"{load_date}T{self.mostly('09', '06')}:00:00",
            page_number,
            f"https://clinic.example?p={page_number}",
            self.mostly(payload, None, payload[:-1], "<html>busy</html>"),
        )

    def event(self) -> tuple:
        offset = timedelta(
            minutes=self.pick(0, 10, 20, 31, 35, 1430, 1439),
            microseconds=self.pick(0, 1),
        )
        return (
            datetime(2024, 5, self.pick(5, 6, 12, 13, 14, 20)) + offset,
            self.pick("Patient", "patient", "gold_patient_summary"),
            self.pick("raw", "gold"),
            self.pick(0, 10, 20, 500, None),
            self.pick("SUCCESS", "SUCCESS", "ERROR", "ERROR", "WARNING", "error"),
            self.pick("", "timed out\n  twice", None),
        )

    def notice(self) -> dict:
        resource_type = self.pick(*RESOURCES).name
        return {
            "resource_type": self.mostly(resource_type, resource_type.lower()),
            "fhir_id": self.mostly(self.pick(*IDS), None, " 7"),
            "deleted_at": self.time_text(),
            "load_date": date.fromisoformat(self.pick(*LOAD_DAYS, "2024-06-02")),
            "reason": self.pick("erasure", "Erasure", "duplicate", None),
        }

    def redelivery(self, resource_type: str, raw_records: list[tuple]) -> pa.Table:
        """Build two redelivered load-date partitions, possibly for missing or future dates, from records of any date."""
        load_dates = self.random.sample([*LOAD_DAYS, "2024-05-20"], 2)
        rows = [
            (*row[:5], self.pick(*load_dates), row[6])
            for row in self.random.choices(raw_records, k=len(raw_records) // 5)
        ]
        landed_on = self.pick(date(2024, 5, 31), date(2024, 6, 2))
        table = to_arrow_table(rows, RAW_SCHEMA).append_column(
            "resource", pa.repeat(resource_type, len(rows))
        )
        return table.append_column("landed_on", pa.repeat(landed_on, len(rows)))

    def inherited(self, raw_records: list[tuple], build_row) -> pa.Table:
        well_formed = [
            payload
            for payload, *_ in raw_records
            if payload not in MALFORMED_RECORDS
            and payload.count("{") == payload.count("}")
        ]
        payloads = [
            payload
            for payload in well_formed
            if json.loads(payload)["id"] not in IDS[-8:]
        ][: len(raw_records) // 5]
        table = pa.Table.from_pylist(
            self.repeating(
                [build_row(payload) for payload in [*payloads, '{"id": "gone"}']]
            )
        )
        utc_type = pa.timestamp("us", "UTC")
        fields = [
            field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
            for field in table.schema
        ]
        return table.cast(
            pa.schema(
                field.with_type(pa.int32()) if field.type == pa.int64() else field
                for field in fields
            )
        )

    def stored(self, payload: str, resource_type: str, fields: dict) -> dict:
        return {
            "fhir_id": str(json.loads(payload)["id"]),
            **fields,
            "raw_json": payload,
            "extraction_timestamp": self.mostly(datetime(2024, 5, 1), None),
            "api_url_or_params": "https://clinic.example/r4",
            "load_date": date(2024, 5, 3 if "gone" in payload else self.pick(1, 2, 21)),
            "resource_type": resource_type,
            "row_hash": sha256(payload.encode()).hexdigest(),
        }

    def bronze_encounter(self, payload: str) -> dict:
        columns = (
            "status",
            "class_code",
            "patient_ref",
            "period_start",
            "period_end",
            "type_display",
        )
        return self.stored(
            payload, "Encounter", {column: self.pick("old", None) for column in columns}
        )

    def silver_patient(self, payload: str) -> dict:
        fixed_fields = {
            "gender": "male",
            "birth_date": date(1980, 1, 1),
            "active": True,
        }
        nullable_fields = {
            column: self.pick("Old", None)
            for column in ("family_name", "given_names", "language")
        }
        return self.stored(payload, "Patient", fixed_fields | nullable_fields) | {
            "scd_start_date": datetime(2024, 5, self.pick(1, 2, 3)),
            "scd_end_date": self.pick(
                None, datetime(2024, 5, 2), datetime(2024, 6, 1, 6)
            ),
            "scd_is_current": self.pick(True, False),
            "scd_version": self.pick(0, 1, 1, 2, 4),
        }
