"""Definitions of the four FHIR resource types and their flattening and cleansing rules.

These definitions drive every layer, so add new fields and resources here.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from caretables.functions.documents import unescaped_json
from caretables.functions.text import (
    name_case,
    normalized,
    parse_flag,
    parse_number,
    true_unless_stated,
)
from caretables.functions.times import parse_day, parse_time

# Takes a column name and returns an expression for the parsed value.
ColumnParser = Callable[[str], Column]

# JSON paths of the server-managed metadata common to all resources.
VERSION_ID_PATH = "meta.versionId"
LAST_UPDATED_PATH = "meta.lastUpdated"


@dataclass(frozen=True)
class Field:
    """A column extracted from a JSON path, with optional bronze and silver transformations."""

    name: str
    path: str
    bronze: ColumnParser | None = None
    silver: ColumnParser | None = None


@dataclass(frozen=True)
class Link:
    """A foreign key column that the silver layer derives from a reference to another resource."""

    name: str
    field: str
    target: str


@dataclass(frozen=True)
class Resource:
    """A resource type with its flattened fields, foreign keys, and the status field that flags erroneous records."""

    name: str
    fields: tuple[Field, ...]
    links: tuple[Link, ...] = ()
    status_field: str | None = None

    def __str__(self) -> str:
        return self.name

    @property
    def folder(self) -> str:
        """The resource's directory name in storage paths."""
        return self.name.lower()

    @property
    def field_names(self) -> list[str]:
        """The flattened column names, in table order."""
        return [field.name for field in self.fields]


PATIENT_LINK = Link("patient_id", "patient_ref", "Patient")
ENCOUNTER_LINK = Link("encounter_id", "encounter_ref", "Encounter")

# Mappings from table columns to their source FHIR R4 elements.
_STATUS_FIELD = Field("status", "status", silver=normalized)
_PATIENT_REF_FIELD = Field("patient_ref", "subject.reference")
_ENCOUNTER_REF_FIELD = Field("encounter_ref", "encounter.reference")
_CODING_FIELDS = (
    Field("code_system", "code.coding[0].system"),
    Field("code_value", "code.coding[0].code"),
    Field("code_display", "code.coding[0].display"),
)

PATIENT = Resource(
    "Patient",
    (
        Field("gender", "gender", silver=normalized),
        Field("birth_date", "birthDate", silver=parse_day),
        Field("active", "active", bronze=parse_flag, silver=true_unless_stated),
        Field("family_name", "name[0].family", silver=name_case),
        Field("given_names", "name[0].given", bronze=unescaped_json),
        Field("language", "communication[0].language.coding[0].code"),
    ),
)

ENCOUNTER = Resource(
    "Encounter",
    (
        _STATUS_FIELD,
        Field("class_code", "class.code"),
        _PATIENT_REF_FIELD,
        Field("period_start", "period.start", silver=parse_time),
        Field("period_end", "period.end", silver=parse_time),
        Field("type_display", "type[0].coding[0].display"),
    ),
    (PATIENT_LINK,),
    status_field="status",
)

OBSERVATION = Resource(
    "Observation",
    (
        _STATUS_FIELD,
        *_CODING_FIELDS,
        _PATIENT_REF_FIELD,
        _ENCOUNTER_REF_FIELD,
        Field("effective_dt", "effectiveDateTime", silver=parse_time),
        Field("value_quantity", "valueQuantity.value", bronze=parse_number),
        Field("value_unit", "valueQuantity.unit"),
        Field("value_string", "valueString"),
    ),
    (PATIENT_LINK, ENCOUNTER_LINK),
    status_field="status",
)

CONDITION = Resource(
    "Condition",
    (
        Field("clinical_status", "clinicalStatus.coding[0].code", silver=normalized),
        Field("verification_status", "verificationStatus.coding[0].code"),
        *_CODING_FIELDS,
        _PATIENT_REF_FIELD,
        _ENCOUNTER_REF_FIELD,
        Field("onset_datetime", "onsetDateTime", silver=parse_time),
        Field("recorded_date", "recordedDate", silver=parse_day),
    ),
    (PATIENT_LINK, ENCOUNTER_LINK),
    status_field="verification_status",
)

RESOURCES = (PATIENT, ENCOUNTER, OBSERVATION, CONDITION)
FACT_RESOURCES = (ENCOUNTER, OBSERVATION, CONDITION)
