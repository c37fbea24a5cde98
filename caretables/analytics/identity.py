"""Entity resolution and reference graphs: duplicate patients, patient merges and encounter hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.functions.documents import (
    evaluate_once,
    extract_json_array,
    extract_json_text,
)
from caretables.functions.text import is_non_empty, normalized, extract_reference_id
from caretables.operators.graph import connected_components, resolve_forest
from caretables.operators.lookup import join_dimension
from caretables.operators.similar import find_similar_pairs
from caretables.resources import ENCOUNTER, PATIENT
from caretables.sources.scratch import checkpoint_df


def find_duplicate_candidates(
    silver_patients: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return patient pairs with the same birth date and first given name, and family names within ``max_edits`` edits."""
    # Spark returns the string "null" when a JSON path ends at a null array element.
    first_given = F.when(
        ~F.col("given_names").startswith("[null"),
        extract_json_text("raw_json", "name[0].given[0]"),
    )
    normalized_patients = silver_patients.withColumn(
        "given", evaluate_once(first_given)
    ).select(
        "fhir_id",
        "birth_date",
        normalized("given").alias("given"),
        F.lower("family_name").alias("family"),
    )
    candidates = normalized_patients.filter(
        F.col("birth_date").isNotNull() & is_non_empty("given") & is_non_empty("family")
    )
    return find_similar_pairs(
        candidates, "fhir_id", ["birth_date", "given"], "family", max_edits
    ).selectExpr(
        "id_a AS patient_id_a",
        "id_b AS patient_id_b",
        "birth_date AS date_of_birth",
        "distance AS name_distance",
    )


def resolve_merge_survivors(silver_patients: DataFrame) -> DataFrame:
    """Follow each patient's replaced-by links to the surviving record, flagging cycles."""
    links = extract_json_array("raw_json", "link").alias("links")
    patients = checkpoint_df(
        silver_patients.select(F.col("fhir_id").alias("node"), links)
    )
    replacements = _get_valid_patient_links(patients).filter("type = 'replaced-by'")
    successors = replacements.groupBy("node").agg(
        F.min_by("neighbour", "position").alias("parent")
    )
    return resolve_forest(patients.join(successors, "node", "left")).selectExpr(
        "node AS patient_id",
        "root AS survivor_id",
        "CAST(depth AS INT) AS hops",
        "CASE WHEN depth = 0 THEN 'kept' WHEN depth > 0 THEN 'merged' ELSE 'cycle' END AS outcome",
    )


def assign_person_ids(silver_patients: DataFrame) -> DataFrame:
    """Cluster patients connected by links or shared identifiers, using the minimum patient id as ``person_id``."""
    patients = checkpoint_df(
        silver_patients.select(
            F.col("fhir_id").alias("node"),
            extract_json_array("raw_json", "link").alias("links"),
            extract_json_array("raw_json", "identifier").alias("identifiers"),
        )
    )
    edges = (
        _get_valid_patient_links(patients)
        .select("node", "neighbour")
        .unionByName(_build_identifier_edges(patients))
    )
    members = checkpoint_df(connected_components(edges))
    components = members.groupBy("component").agg(
        F.min("node").alias("person_id"), F.count("*").alias("records")
    )
    return patients.join(
        join_dimension(members, components, ["component"]), "node", "left"
    ).selectExpr(
        "node AS patient_id",
        "coalesce(person_id, node) AS person_id",
        "coalesce(records, 1) AS records",
    )


def build_encounter_hierarchy(
    silver_encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each encounter's root, depth, and subtree counts of encounters and observations, including its own."""
    parent_id = extract_reference_id(
        extract_json_text("raw_json", "partOf.reference"), ENCOUNTER.name
    )
    encounters = checkpoint_df(
        silver_encounters.select(
            F.col("fhir_id").alias("node"), parent_id.alias("neighbour")
        )
    )
    parents = _filter_valid_links(encounters, encounters).withColumnRenamed(
        "neighbour", "parent"
    )
    observation_counts = observations.groupBy(
        F.col("encounter_id").alias("node")
    ).count()
    nodes = (
        encounters.join(parents, "node", "left")
        .join(observation_counts, "node", "left")
        .selectExpr(
            "node",
            "parent",
            "1L AS subtree_encounters",
            "coalesce(count, 0) AS subtree_observations",
        )
    )
    rollup_columns = ("subtree_encounters", "subtree_observations")
    return resolve_forest(nodes, rollup_columns).selectExpr(
        "node AS encounter_id",
        "root AS root_id",
        "CAST(depth AS INT) AS depth",
        *rollup_columns
    )


def _get_valid_patient_links(patients: DataFrame) -> DataFrame:
    links = patients.select(
        "node", F.posexplode("links").alias("position", "link")
    ).select(
        "node",
        "position",
        extract_json_text("link", "type").alias("type"),
        extract_reference_id(
            extract_json_text("link", "other.reference"), PATIENT.name
        ).alias("neighbour"),
    )
    return _filter_valid_links(links, patients)


def _filter_valid_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop self-links and links to nonexistent nodes."""
    return join_dimension(
        links.filter("node <> neighbour"),
        nodes.selectExpr("node AS neighbour"),
        ["neighbour"],
        "left_semi",
    )


def _build_identifier_edges(patients: DataFrame) -> DataFrame:
    """Link patients sharing an identifier to the minimum id among them, so each needs only one edge per identifier."""
    exploded = patients.select("node", F.explode("identifiers").alias("identifier"))
    identifiers = exploded.select(
        "node", F.json_tuple("identifier", "system", "value").alias("system", "value")
    )
    valid_identifiers = identifiers.filter(
        is_non_empty("system") & is_non_empty("value")
    )
    identifier_groups = valid_identifiers.groupBy("system", "value").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("holders")
    )
    return join_dimension(
        valid_identifiers,
        identifier_groups.filter("holders > 1"),
        ["system", "value"],
        "inner",
    ).select("node", "neighbour")
