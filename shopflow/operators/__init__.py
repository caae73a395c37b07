"""DataFrame -> DataFrame operators of the shop's warehouse and enrichment jobs.

Some queries also have a DuckDB statement of what they return, kept as
``<query>.sql`` beside the operators; ``reference_sql`` lists them. They are
independent statements used to test the Spark plans, not code paths.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _raw_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8").strip().rstrip(";") for p in sorted(_HERE.glob("*.sql"))}


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        return [x.strip() for x in first[len("-- uses:"):].split(",") if x.strip()]
    return []


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw tables registered under their names.

    A statement whose first line is ``-- uses: a, b`` reads other statements as
    named subqueries; they are placed, with their own dependencies, in a leading
    WITH clause. Files whose name starts with '_' are such shared parts only.
    """
    raw = _raw_sql()
    out = {}
    for name, text in raw.items():
        order: list[str] = []

        def visit(dep: str) -> None:
            for d in _uses(raw[dep]):
                visit(d)
            if dep not in order:
                order.append(dep)

        for dep in _uses(text):
            visit(dep)
        if order:
            ctes = ",\n".join(f"{d} AS (\nSELECT * FROM (\n{raw[d]}\n))" for d in order)
            out[name] = f"WITH {ctes}\nSELECT * FROM (\n{text}\n)"
        else:
            out[name] = text
    return {k: v for k, v in out.items() if not k.startswith("_")}
