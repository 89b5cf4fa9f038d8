"""Plain-SQL statements of what each report returns, for testing the jobs.

Each ``<name>.sql`` states one report in portable SQL over the input tables
registered as views under their own names. ``{{FACT}}`` inside a statement
expands to the common table expressions that rebuild the transaction fact,
and ``{{CTE:<name>}}`` to the shared expressions in ``<name>.sql``.
"""

from __future__ import annotations

from importlib import resources

_FACT = "transaction_fact_ctes"


def statement(name: str) -> str:
    """The SQL text of one report, with the fact expressions expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    while "{{CTE:" in text:
        start = text.index("{{CTE:")
        end = text.index("}}", start)
        name = text[start + 6:end]
        part = resources.files(__package__).joinpath(f"{name}.sql").read_text()
        part = "\n".join(line for line in part.splitlines() if not line.startswith("--"))
        text = text[:start] + part + text[end + 2:]
    if "{{FACT}}" in text:
        fact = resources.files(__package__).joinpath(f"{_FACT}.sql").read_text()
        fact = "\n".join(line for line in fact.splitlines() if not line.startswith("--"))
        text = text.replace("{{FACT}}", fact)
    return text


def available() -> list[str]:
    """Names of all report statements."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name[:-4].endswith("_ctes"))
