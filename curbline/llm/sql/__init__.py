"""DuckDB reference SQL that the tests use to verify the results of some corpus queries."""

from pathlib import Path


def load_statement(name: str) -> str:
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
