"""Small corpora for the tests. All texts, names, numbers and addresses are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo".split()
ODD = [None, "", " \n\t ", "one", "é", "tab\tand\nbreaks\n\n", "日本語のテキスト", "a  b", "x" * 3000, "\x00 nul", "same same same"]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """Documents with ids from 0 and further columns whose names the operators use themselves."""
    rows = [(i, t, None, (sources or ["s"])[i % len(sources or ["s"])], "x", 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, label string, node long, size string")
