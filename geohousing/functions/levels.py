"""School level derived from the directory's nature code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nature codes recognised for each school level, as published in the school
# directory's nomenclature. Any other code, or a missing one, is unclassified.
LEVEL_CODES: dict[str, list[int]] = {
    "MATERNELLE": [101, 102, 103, 111],
    "PRIMAIRE": [151, 152, 153, 154],
    "COLLEGE": [340, 342, 350, 352],
    "LYCEE": [300, 301, 302, 306, 310, 320, 332, 334, 335, 344],
    "SPECIAL": [160, 162, 169, 170, 312, 315, 349, 370, 390],
}

# Unclassified schools carry this four-letter text (not a SQL NULL), so they stay
# visible as their own group in every report.
UNCLASSIFIED = "null"

LEVELS = list(LEVEL_CODES)
# The levels that have a "nearest school" meaning for a family: SPECIAL and
# unclassified schools are left out of nearest-school reports.
MAIN_LEVELS = ["MATERNELLE", "PRIMAIRE", "COLLEGE", "LYCEE"]


def school_level(code: str | Column = "code_nature_ecole") -> Column:
    """``degre_etude`` for a nature code; unknown or NULL codes give the text 'null'."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for level, codes in LEVEL_CODES.items():
        cond = c.isin(*codes)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit(UNCLASSIFIED))


def level_sql_case(code: str = "code_nature_ecole") -> str:
    """The same classification as a SQL CASE expression (usable in Spark SQL and DuckDB)."""
    arms = " ".join(
        f"WHEN {code} IN ({', '.join(str(c) for c in codes)}) THEN '{level}'"
        for level, codes in LEVEL_CODES.items()
    )
    return f"CASE {arms} ELSE '{UNCLASSIFIED}' END"
