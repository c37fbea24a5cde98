"""Data sources and storage: FHIR servers, landed files and lake tables."""
