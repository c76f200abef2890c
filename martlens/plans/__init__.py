"""The warehouse analyses, grouped by business area. Each is a function over a Warehouse."""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what each analysis returns, keyed by analysis name."""
    folder = resources.files(__name__).joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
