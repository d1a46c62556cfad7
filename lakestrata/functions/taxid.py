"""Brazilian tax ids: personal (CPF, 11 digits) and company (CNPJ, 14 digits)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Check-digit weights of the national modulo-11 rules: first digit, then second digit.
CPF_WEIGHTS = ([10, 9, 8, 7, 6, 5, 4, 3, 2], [11, 10, 9, 8, 7, 6, 5, 4, 3, 2])
CNPJ_WEIGHTS = ([5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])
CPF_PATTERN = r"^\d{3}\.\d{3}\.\d{3}-\d{2}$"
CNPJ_PATTERN = r"^\d{2}\.\d{3}\.\d{3}/\d{4}-\d{2}$"


def trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def digits(c: Column) -> Column:
    """The tax id without surrounding blanks and without '.', '/' and '-'."""
    return F.regexp_replace(trimmed(c), r"[./-]", "")


def kind(c: Column) -> Column:
    d = digits(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.length(d) == 11, "cpf").when(F.length(d) == 14, "cnpj").otherwise("invalid"))


def well_formed(c: Column) -> Column:
    t = trimmed(c)
    return t.rlike(r"^\d+$") | t.rlike(CPF_PATTERN) | t.rlike(CNPJ_PATTERN)


def _check_digit(d: Column, weights: list[int]) -> Column:
    total = sum(F.substring(d, i + 1, 1).try_cast("int") * w for i, w in enumerate(weights))
    rest = total % 11
    return F.when(rest < 2, 0).otherwise(11 - rest)


def _checks(d: Column, weights: tuple[list[int], list[int]]) -> Column:
    first, second = weights
    ok1 = _check_digit(d, first) == F.substring(d, len(first) + 1, 1).try_cast("int")
    ok2 = _check_digit(d, second) == F.substring(d, len(second) + 1, 1).try_cast("int")
    return F.coalesce(ok1 & ok2 & d.rlike(r"^\d+$"), F.lit(False))


def check_ok(c: Column) -> Column:
    """Both check digits right; false for a wrong length, NULL for a NULL id."""
    return check_ok_of_digits(c, digits(c))


def check_ok_of_digits(c: Column, d: Column) -> Column:
    """``check_ok`` given the tax id and its already computed digits column."""
    return (F.when(c.isNull(), F.lit(None).cast("boolean"))
            .when(F.length(d) == 11, _checks(d, CPF_WEIGHTS))
            .when(F.length(d) == 14, _checks(d, CNPJ_WEIGHTS))
            .otherwise(F.lit(False)))


def with_tax_checks(df: DataFrame, column: str = "cpf_cnpj", prefix: str = "") -> DataFrame:
    """Add ``digits``, ``kind``, ``well_formed`` and ``check_ok`` of a tax id column.

    The digits are computed once in a projection and the checks read that column,
    which keeps the generated code of the checks small.
    """
    c = F.col(column)
    staged = df.withColumn("_tax_digits", digits(c))
    d = F.col("_tax_digits")
    return (staged.withColumn(f"{prefix}digits", F.when(c.isNotNull(), d))
            .withColumn(f"{prefix}kind", F.when(c.isNull(), F.lit(None).cast("string"))
                        .when(F.length(d) == 11, "cpf").when(F.length(d) == 14, "cnpj").otherwise("invalid"))
            .withColumn(f"{prefix}well_formed", well_formed(c))
            .withColumn(f"{prefix}check_ok", check_ok_of_digits(c, d))
            .drop("_tax_digits"))


def mask(c: Column) -> Column:
    """Replace every digit but the last two with '*', keeping punctuation."""
    return F.regexp_replace(trimmed(c), r"\d(?=(?:\D*\d){2})", "*")
