"""Derived columns of the training record: name, fiscal period, province code, scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Province codes, keyed by the upper-cased province name.
PROVINCE_CODES: dict[str, str] = {
    "LUSAKA": "LSK",
    "COPPERBELT": "CBP",
    "EASTERN": "EP",
    "CENTRAL": "CP",
    "NORTH-WESTERN": "NW",
    "MUCHINGA": "MP",
    "WESTERN": "WP",
    "LUAPULA": "LP",
    "SOUTHERN": "SP",
    "NORTHERN": "NP",
}

# The extract's financial year: the cutoff instant and the labels before and from it.
FY_CUTOFF = "2024-10-01 00:00:00"
FY_LABELS = ("2024", "2025")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def financial_year(ts: str | Column = "reg_date", cutoff: str = FY_CUTOFF, labels: tuple[str, str] = FY_LABELS) -> Column:
    """The first label before the cutoff, else the second one, also for a NULL date."""
    before = col(ts) < F.lit(cutoff).cast("timestamp_ntz")
    return F.when(before, F.lit(labels[0])).otherwise(F.lit(labels[1]))


def fiscal_quarter(ts: str | Column = "reg_date") -> Column:
    """Q1 for October-December, Q2 January-March, Q3 April-June, Q4 July-September."""
    m = F.month(col(ts))
    return (
        F.when(m >= 10, F.lit("Q1"))
        .when(m <= 3, F.lit("Q2"))
        .when(m <= 6, F.lit("Q3"))
        .when(m <= 9, F.lit("Q4"))
    )


def province_code(name: str | Column = "province_name") -> Column:
    """Code of a province name with outer spaces removed and upper-cased, else NULL."""
    lookup = F.create_map(*[F.lit(x) for kv in PROVINCE_CODES.items() for x in kv])
    return F.try_element_at(lookup, F.upper(F.trim(col(name))))


def same_answer(question: str | Column, answer: str | Column, exact_case: bool = False) -> Column:
    """True when the answer equals the question's option; NULL never matches."""
    q, a = col(question), col(answer)
    if not exact_case:
        q, a = F.lower(q), F.lower(a)
    return F.coalesce(q == a, F.lit(False))


def test_score(items: int, exact_case: bool = False) -> Column:
    """Number of items i in 1..items with question_i equal to answer_i."""
    hits = [same_answer(f"question_{i}", f"answer_{i}", exact_case).cast("int") for i in range(1, items + 1)]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total


def nrc_digits(nrc: str | Column = "nrc") -> Column:
    """The national id with every non-digit removed; NULL when no digit is left."""
    d = F.regexp_replace(col(nrc), r"[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def fold_spaces(text: str | Column) -> Column:
    """Outer spaces removed, inner runs of spaces collapsed, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(col(text)), " +", " "))


def is_manager(staff_type: str | Column = "staff_type") -> Column:
    """Staff type 'manager' ignoring case and outer spaces; NULL is not a manager."""
    return F.coalesce(F.lower(F.trim(col(staff_type))) == F.lit("manager"), F.lit(False))


def is_yes(flag: str | Column) -> Column:
    """'yes' or 'y' ignoring case and outer spaces."""
    return F.coalesce(F.lower(F.trim(col(flag))).isin("yes", "y"), F.lit(False))
