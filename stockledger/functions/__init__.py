"""Column expressions: validation predicates, GUIDs and JSON helpers."""
