"""DuckDB SQL fragments that restate the column rules, for reference SQL.

The reference SQL beside each job states what the job returns in plain SQL
over the same Parquet tables; tests run it in DuckDB and compare.
"""

from __future__ import annotations


def t(c: str) -> str:
    """Trimmed text, empty as null."""
    return f"NULLIF(trim({c}, ' '), '')"


def title(x: str) -> str:
    """Title case: upper-case the first character of every word piece."""
    pieces = f"regexp_extract_all(lower({x}), '[\\p{{L}}\\p{{N}}'']+|[^\\p{{L}}\\p{{N}}'']+')"
    return f"array_to_string(list_transform({pieces}, lambda w: upper(w[1]) || w[2:]), '')"


def date(x: str) -> str:
    """y-M-d text naming a real day, else null."""
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
    )


def ts(x: str) -> str:
    """yyyy-MM-dd HH:mm:ss text, else null."""
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"
    )


PLAIN = "'[+-]?[0-9]+(\\.[0-9]+)?'"


def whole(x: str) -> str:
    """Plain decimal rounded half up to an integer."""
    return f"CASE WHEN regexp_full_match({x}, {PLAIN}) THEN TRY_CAST(TRY_CAST({x} AS DECIMAL(38,0)) AS INTEGER) END"


def dec(x: str, p: int, s: int) -> str:
    """Plain decimal rounded half up to DECIMAL(p, s)."""
    return f"CASE WHEN regexp_full_match({x}, {PLAIN}) THEN TRY_CAST({x} AS DECIMAL({p},{s})) END"


def flag(x: str, word: str) -> str:
    """True when the upper-cased text equals the word."""
    return f"coalesce(upper({x}) = '{word}', false)"


def pct(part: str, whole_: str) -> str:
    """round(part / whole * 100, 2) half up, exact, on two-decimal amounts."""
    a = f"CAST(round({part} * 100) AS HUGEINT)"
    b = f"CAST(round({whole_} * 100) AS HUGEINT)"
    q = f"((2 * abs({a}) * 10000 + abs({b})) // (2 * abs({b})))"
    return (
        f"CASE WHEN {part} IS NULL OR {whole_} IS NULL OR {whole_} = 0 THEN NULL "
        f"ELSE CAST(sign({a}) * sign({b}) * {q} AS DECIMAL(38,0)) / 100 END"
    )
