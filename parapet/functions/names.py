"""Identifier quoting for column and view names that come from data and may contain dots, spaces or quotes."""

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def all_columns(df: DataFrame, *exclude: str) -> list[str]:
    """Return quoted column names for ``select``, omitting those in ``exclude``."""
    return [quoted(name) for name in df.columns if name not in exclude]
