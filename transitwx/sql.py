"""Access to the DuckDB-dialect SQL files that state what some jobs return.

Each ``.sql`` file sits beside the job it describes and is named for what it
computes; tests run it over the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The text of ``name.sql`` inside ``package`` (e.g. ``transitwx.plans``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names(package: str) -> list[str]:
    """Names of all SQL files inside ``package``."""
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))


def with_relation(body: str, name: str, statement: str) -> str:
    """``body`` made self-contained: ``statement`` becomes the relation ``name`` it reads."""
    lines = [ln for ln in body.strip().splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines)
    if text.upper().startswith("WITH "):
        return f"WITH {name} AS (\n{statement}\n),\n{text[5:]}"
    return f"WITH {name} AS (\n{statement}\n)\n{text}"


def with_enriched(body: str, package: str = "transitwx.plans", snapshots: str | None = None) -> str:
    """A statement over the enriched rows, made self-contained.

    ``body`` reads a relation named ``enriched``; the enrichment statement is
    placed in front of it as a common table expression. ``snapshots``, a
    query, replaces the snapshot table the enrichment reads.
    """
    enriched = sql_text(package, "delay_weather_enriched")
    if snapshots:
        enriched = enriched.replace("FROM status_snapshots", f"FROM ({snapshots})")
    return with_relation(body, "enriched", enriched)
