"""Column functions: aggregates by name, text, JSON and UTC calendar helpers."""
